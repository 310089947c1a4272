"""Byte-level BPE against tiktoken, and the round trip."""

import os
import random

import pytest
import tiktoken

from marketlens.llm import byte_bpe


@pytest.fixture(scope="module")
def pieces(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_ranks(spark)


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, pieces):
    reference = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={}
    )
    rng = random.Random(2)
    alphabet = " \n\t\r  '’sdtéßñ中日😀aB1٣,.<|>\x00\x1f\xa0  "
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["<|endoftext|>", "it's  fine \n\n now ", "word " * 20000, "x" * 5000, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", byte_bpe.encode("text", pieces).alias("ids")).select("*", byte_bpe.decode("ids", pieces).alias("data")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text)
        assert bytes(row.data) == text.encode()


def test_every_piece_is_reached_by_merges(pieces):
    model = byte_bpe.Encoder(pieces).model
    for i in range(0, len(pieces), 97):
        assert model.encode(pieces[i].decode("latin-1").translate(byte_bpe.BYTE_CHARACTERS)) == [i + 1]


def test_ranks_with_gaps_are_refused(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        byte_bpe.read_ranks(spark, str(tmp_path / "ranks"))
