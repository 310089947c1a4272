"""Token alignment against a plain byte-by-byte version."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from marketlens.llm import alignment


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def plain_tokens(folder):
    """A function from a text to both lists of (id, bytes), each text encoded as a whole."""
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    table = alignment.byte_level_characters()

    def tokens(text):
        left = a.encode(f" {text}", add_special_tokens=False)
        right = b.encode(text)
        return (
            [(i, bytes(table[c] for c in t)) for i, t in zip(left.ids, left.tokens)],
            [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in right],
        )

    return tokens


def plain_groups(text, tokens):
    if not text:
        return []
    left, right = tokens(text)
    if not b"".join(t for _, t in left) == b"".join(t for _, t in right) == f" {text}".encode():
        return []
    groups, a, b, a_end, b_end = [], [], [], 0, 0
    left, right = left[::-1], right[::-1]
    while left or right:
        if a_end <= b_end and left:
            token, data = left.pop()
            a.append(token)
            a_end += len(data)
        else:
            token, data = right.pop()
            b.append(token)
            b_end += len(data)
        if a_end == b_end:
            groups.append((a, b))
            a, b = [], []
    return groups


def test_groups_and_weights_equal_plain_version(spark, folder):
    rng = random.Random(5)
    alphabet = "   \n\t\r  ’sdtéßñ中日😀aabBc1٣,.<|>\x00\x1f\xa0 Ⴀ՘<0x41>"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(1500)]
    texts += ["<|endoftext|> </s> x", "it's  fine \n\n now ", " leading", "trailing ", "same same same", "holds ▁ itself", "word " * 20000, "中" * 5000, "", None, " "]
    tokens = plain_tokens(folder)
    expected = [plain_groups(t, tokens) for t in texts]
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'own' as links", "1 as n_a")
    rows = alignment.weigh_links(alignment.align_documents(docs)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        groups = expected[row.doc_id]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), texts[row.doc_id]
        links = [counts[a[-1], b[-1]] for a, b in groups]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups))
        assert row.count_sum == sum(links)
        assert row.n_best == sum(n == highest[b[-1]] for n, (_, b) in zip(links, groups))


def test_empty_table_and_repeated_rows(spark, folder):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two")], "doc_id long, text string")
    assert alignment.weigh_links(alignment.align_documents(docs.limit(0))).collect() == []
    first, second = alignment.weigh_links(alignment.align_documents(docs)).collect()
    assert first == second and first.count_sum == 2 * first.n_links == 4


def test_spans_are_refined_inside_characters():
    import numpy as np

    # Three tokens share the last character, as byte-level tokens do, or have empty spans before it.
    for starts, stops in (([0, 1, 1, 1], [1, 2, 2, 2]), ([0, 1, 1, 1], [1, 1, 1, 2])):
        ends = alignment.token_ends(np.array([1, 1, 1, 1]), np.array(starts), np.array(stops), "a日".encode())
        assert ends.tolist() == [1, 2, 3, 4]


def test_new_units_reach_the_tokenizers_in_small_steps(folder, monkeypatch):
    with open(os.path.join(folder, alignment.BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, alignment.PIECE_FILE), "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    texts = [" ".join(f"word{i}" for i in range(k, k + 20_000)) for k in (0, 10_000)]
    steps, learn = [], aligner.learn
    monkeypatch.setattr(aligner, "learn", lambda units: (steps.append(sum(map(len, units))), learn(units)))
    found = aligner.align(texts)
    assert max(steps) < 100_000 and sum(steps) > 200_000
    for k, text in enumerate(texts):
        aligner.forget()
        assert [c[0] for c in aligner.align([text])] == [c[k] for c in found]
