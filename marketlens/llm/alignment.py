"""Alignment of two tokenizers' ids over the same text, from the spans that their libraries report.

One tokenizer is byte-level (tokenizers), the other works on pieces (sentencepiece). Both start
their tokens afresh at a single space between words, so a text is cut there into units, and the
alignment of a unit, with the space before it, is worked out once and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root, run_scoped_dir

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of text that are aligned together, and of units that a Python worker remembers
#: before it starts afresh; each unit counts ten more.
PART_CHARACTERS, KEPT_CHARACTERS = 1 << 20, 6 << 20
#: Characters of new units that the tokenizers get at once: what they report takes far more memory.
NEW_CHARACTERS = 1 << 16
SPACE = "▁"  # how pieces write a space
#: Where units meet, and what a text holds if that isn't so at all of its spaces.
CUT, UNEVEN = re.compile(r"(?<=\S) (?=\S)").split, r"^ | $|[\s\x0b\x1c-\x1f\x{85}\pZ] | [\s\x0b\x1c-\x1f\x{85}\pZ]"
#: What is known of units: tokens of each kind, groups as text, links.
UNITS = pa.schema({"n_a": pa.int64(), "n_b": pa.int64(), "groups": pa.string(), "links": pa.list_(pa.int64())})


def byte_level_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; all other bytes, in order, for U+0100 and up.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def token_ends(lengths: np.ndarray, starts: np.ndarray, stops: np.ndarray, text: bytes) -> np.ndarray:
    """The byte of `text` (UTF-8) at which each token ends.

    A span of characters is exact where the next token starts at or after its end.
    Tokens that end inside a character share its span or have an empty one; for them
    the lengths of the decoded tokens are counted on from the last exact end.
    """
    at = np.append(np.flatnonzero(np.frombuffer(text, np.int8) >= -64), len(text))  # where characters start
    exact = (starts < stops) & (stops <= np.append(starts[1:], len(at)))
    counted = np.cumsum(lengths)
    last = np.maximum.accumulate(np.where(exact, np.arange(len(exact)), -1))
    return counted + np.where(last < 0, 0, (at[stops] - counted)[last])


class Aligner:
    """Aligns texts, each with a space before it, as both tokenizers see them."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.byte_level = tokenizers.Tokenizer.from_str(byte_level)
        self.byte_level.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        bytes_of, vocabulary = byte_level_characters(), self.byte_level.get_vocab()
        a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a[i] = bytes(map(bytes_of.__getitem__, token))
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        b = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.a, self.b = pa.array(a, pa.binary()), pa.array(b, pa.binary())
        self.lengths = [np.array(list(map(len, tokens)), np.int64) for tokens in (a, b)]
        #: Ids as text with what follows them: inside a group, and at its end.
        self.written = pa.array([f"{i}{end}" for tokens, ends in ((a, ",|"), (b, ",;")) for end in ends for i in range(len(tokens))])
        # A piece with a space behind another character would join two units.
        self.cuts = not any(SPACE in n.lstrip(SPACE) for n in names)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}  # the row of each unit in `rows`, or -1
        self.rows = UNITS.empty_table()
        self.size = 0

    def learn(self, units: list[str]) -> None:
        """Align units; those whose tokens don't give their bytes get no row."""
        if not units:
            return
        spaced = [f" {u}" for u in units]
        found = self.byte_level.encode(spaced, is_pretokenized=True, add_special_tokens=False)
        pieces = self.pieces.encode(units, num_threads=1, return_type="offset_mapping")  # puts the space there itself
        a, b = np.array(found.ids, np.int64), np.fromiter(chain.from_iterable(p["ids"] for p in pieces), np.int64)
        a_counts, b_counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(units)), np.array([len(p["ids"]) for p in pieces])
        text = "".join(spaced).encode()
        if any(tokens.take(pa.array(ids)).buffers()[2].to_pybytes() != text for tokens, ids in ((self.a, a), (self.b, b))):
            if len(units) == 1:
                self.known[units[0]] = -1
            else:
                self.learn(units[: len(units) // 2])
                self.learn(units[len(units) // 2 :])
            return
        # All units as one text: spans and ends count from its start.
        sizes = np.fromiter(map(len, spaced), np.int64)
        before = np.cumsum(sizes) - sizes
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2) + np.repeat(before, a_counts)[:, None]
        a_ends = token_ends(self.lengths[0][a], spans[:, 0], spans[:, 1], text)
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(p["offsets"] for p in pieces)), np.int64).reshape(-1, 2) + np.repeat(before, b_counts)[:, None] + 1
        spans[np.cumsum(b_counts) - b_counts, 0] -= 1  # the library leaves out the first space, which the first piece holds
        b_ends = token_ends(self.lengths[1][b], spans[:, 0], spans[:, 1], text)
        cuts, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links = a[a_last] << 32 | b[b_last]
        # Ids as text: of each group first those of a, then those of b.
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        order = np.empty(len(a) + len(b), np.int64)
        a[a_last] += len(self.a)
        b[b_last] += len(self.b)
        order[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a
        order[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = b + 2 * len(self.a)
        groups = self.written.take(pa.array(order)).buffers()
        text_ends = np.frombuffer(groups[1], np.int32)[np.append(0, np.cumsum(a_counts + b_counts))]
        link_ends = np.append(0, np.searchsorted(cuts, a_ends[np.cumsum(a_counts) - 1], "right")).astype(np.int32)
        found = [
            pa.array(a_counts), pa.array(b_counts), pa.StringArray.from_buffers(len(units), pa.py_buffer(text_ends), groups[2]),
            pa.ListArray.from_arrays(pa.array(link_ends), pa.array(links)),
        ]
        self.known.update(zip(units, range(len(self.rows), len(self.rows) + len(units))))
        self.rows = pa.concat_tables([self.rows, pa.table(found, UNITS)])
        self.size += len(text) + 10 * len(units)

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of UNITS for whole texts; a text without tokens has zeros and nothing."""
        if self.size > KEPT_CHARACTERS:
            self.forget()
        found = pa.array(texts, pa.string())
        # The plain cut at every space is right unless one stands beside other white space.
        if self.cuts and not pc.any(pc.match_substring_regex(found, UNEVEN)).as_py():
            cut = pc.split_pattern(found, " ")
        else:
            cut = pa.array([CUT(t) if self.cuts else [t] for t in texts], pa.list_(pa.string()))
        counts = np.where(pc.equal(found, "").to_numpy(zero_copy_only=False), 0, cut.value_lengths().to_numpy())
        units = cut.filter(pc.not_equal(found, "")).flatten().dictionary_encode()
        distinct = units.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        for new in _parts((u for u in distinct if u not in self.known), NEW_CHARACTERS):
            self.learn(new)
        self.rows = self.rows.combine_chunks()
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64)[units.indices.to_numpy()]
        if at.min(initial=0) < 0:
            text_of = np.repeat(np.arange(len(texts)), counts)
            whole = ~np.isin(text_of, text_of[at < 0])
            at, counts = at[whole], np.bincount(text_of[whole], minlength=len(texts))
        rows, ends = self.rows.take(pa.array(at)).combine_chunks(), np.append(0, np.cumsum(counts))
        n_a, n_b = (np.diff(np.append(0, np.cumsum(rows[c].to_numpy()))[ends]) for c in ("n_a", "n_b"))
        groups = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows["groups"].combine_chunks())
        text = pc.utf8_rtrim(pc.binary_join(groups, ""), ";")
        links = rows["links"].combine_chunks()
        at = np.append(0, np.cumsum(links.value_lengths().to_numpy()))[ends]
        return [pa.array(n_a), pa.array(n_b), text, pa.ListArray.from_arrays(pa.array(at, pa.int32()), links.flatten())]


def _parts(texts: Iterable[str], characters: int = PART_CHARACTERS) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def align_documents(
    docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_a, n_b, n_groups, groups, links) for each row of `docs`.

    `groups` lists the ids of the byte-level tokenizer (a) and of the piece tokenizer (b) as
    `a1,a2|b1;a3|b2,b3`, cut wherever both end a token at the same byte. `links` holds the two ids
    that end there, as a * 2^32 + b. Special tokens are ordinary text. A NULL or empty text, and one
    that either tokenizer doesn't keep byte for byte, has no tokens. Repeated rows give repeated
    results; other columns are ignored. Both files default to those in the folder TOKENIZER_DIR.
    """
    with open(byte_level_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE), encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        pieces = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        for batch in batches:
            done = 0
            for part in _parts(t.as_py() or "" for t in batch.column(1)):
                n_a, n_b, text, links = aligner.align(part)
                ids = batch.column(0).slice(done, len(part))
                yield pa.RecordBatch.from_arrays([ids, n_a, n_b, links.value_lengths().cast(pa.int64()), text, links], names)
                done += len(part)

    names = [id_column, "n_a", "n_b", "n_groups", "groups", "links"]
    kind = docs.select(id_column).schema[0].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>"
    return docs.select(id_column, text_column).mapInArrow(run, schema)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """`aligned` with `n_links`, `n_best` and `count_sum` instead of `links`.

    The count of a pair of ids is the number of links that hold it in all rows. `count_sum` adds up
    the counts of a row's links; `n_best` counts those that are the highest of their piece id.
    The rows are written once to the shared folder, since they are read twice. Of two tokens that
    end together one is the tail of the other, so there are no more pairs than bytes in both
    vocabularies, and their counts fit in every task.
    """
    spark = aligned.sparkSession
    folder = run_scoped_dir(spark, checkpoint_root(spark), "alignment")
    aligned.write.parquet(folder)
    rows = spark.read.parquet(folder)
    table = rows.select(F.explode("links").alias("link")).groupBy("link").count().orderBy("link").toArrow()
    links, counts = table["link"].to_numpy(), table["count"].to_numpy()
    piece = links & 0xFFFFFFFF
    highest = np.zeros(int(piece.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, piece, counts)
    best = counts == highest[piece]

    @F.arrow_udf("struct<n_links: bigint, n_best: bigint, count_sum: bigint>")
    def weigh(lists: pa.Array) -> pa.Array:
        at = np.searchsorted(links, lists.flatten().to_numpy())
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        sums = [np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[ends] for values in (best, counts)]
        return pa.StructArray.from_arrays([pa.array(np.diff(v)) for v in (ends, *sums)], ["n_links", "n_best", "count_sum"])

    others = [c for c in rows.columns if c != "links"]
    return rows.select(*others, weigh("links").alias("links")).select(*others, "links.*")
