"""Spelling variants of frequent words, found by range searches in k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at most one up and
one down. So a word's near words lie in a small box around its own counts: the tree's other
branches are pruned, and only what is left is compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import saved

#: For Latin-1 text: letters are a-z and U+00C0 to U+00FF, A-Z become a-z, and all else is a space.
ONLY_LETTERS = bytes(b if b >= 0xC0 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
#: Words from which the trees are grown, and words in a shard and in a leaf inside it, on average.
SAMPLE, SHARD, LEAF = 100_000, 4096, 16
#: One number for each of a-z and one for all other letters.
LETTERS = np.array([b - 97 if 97 <= b < 123 else 26 for b in range(256)])
DIMENSIONS = 27

#: A leaf's number, or the letter and count to split at and what lies up to and above it.
Tree = int | tuple[int, int, "Tree", "Tree"]


def matrix(words: list[str]) -> np.ndarray:
    """Words of one length as rows of Latin-1 bytes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    at = np.arange(len(letters))[:, None] * DIMENSIONS + LETTERS[letters]
    return np.bincount(at.ravel(), minlength=len(letters) * DIMENSIONS).reshape(-1, DIMENSIONS)


def grow(counts: np.ndarray, leaf_size: float) -> Tree:
    """A k-d tree whose leaves hold at most `leaf_size` of the given rows, or equal ones only.

    Each node splits at the letter and count that halve its rows best.
    """
    leaves = 0

    def node(rows: np.ndarray) -> Tree:
        nonlocal leaves
        if len(rows) > leaf_size:
            below = np.stack([(rows <= cut).sum(axis=0) for cut in range(int(np.median(rows.max(axis=0))) + 1)])
            cut, letter = np.unravel_index(np.abs(below - len(rows) / 2).argmin(), below.shape)
            left = rows[:, letter] <= cut
            if 0 < left.sum() < len(rows):
                return int(letter), int(cut), node(rows[left]), node(rows[~left])
        leaves += 1
        return leaves - 1

    return node(counts)


def visits(tree: Tree, counts: np.ndarray, up: int, down: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and leaves: where counts can lie that differ by at most `up` more and `down` fewer letters."""
    rows, leaves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    stack = [(tree, np.arange(len(counts)), np.full(len(counts), up), np.full(len(counts), down), {})]
    while stack:
        node, at, more, fewer, box = stack.pop()
        if isinstance(node, int):
            rows.append(at)
            leaves.append(np.full(len(at), node))
            continue
        letter, cut, left, right = node
        low, high = box.get(letter, (0, np.iinfo(np.int64).max))
        own = counts[at, letter]
        # What each side costs beyond what this letter has cost already.
        lose = fewer - np.maximum(own - cut, 0) + np.maximum(own - high, 0)
        gain = more - np.maximum(cut + 1 - own, 0) + np.maximum(low - own, 0)
        a, b = lose >= 0, gain >= 0
        stack.append((left, at[a], more[a], lose[a], box | {letter: (low, cut)}))
        stack.append((right, at[b], gain[b], fewer[b], box | {letter: (cut + 1, high)}))
    return np.concatenate(rows), np.concatenate(leaves)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether words (rows of letters) differ by one replaced letter or, if `long` has one more, by that letter."""
    size = short.shape[-1]
    if long.shape[-1] == size:
        return (short != long).sum(axis=-1) == 1
    ahead, behind = short != long[..., :size], short != long[..., 1:]
    first = np.where(ahead.any(axis=-1), ahead.argmax(axis=-1), size)
    last = np.where(behind.any(axis=-1), size - 1 - behind[..., ::-1].argmax(axis=-1), -1)
    return last < first


def near_pairs(indexed: np.ndarray, asking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (asking, indexed) of words one edit apart; `indexed` words are as long or one longer."""
    counts = letter_counts(indexed)
    tree = grow(counts, LEAF)
    row, leaf = visits(tree, counts, 0, 0)
    members = dict(zip(*_groups(leaf, row)))
    row, leaf = visits(tree, letter_counts(asking), 1, int(indexed.shape[1] == asking.shape[1]))
    for leaf, rows in zip(*_groups(leaf, row)):
        found = members[leaf]
        step = max(1, (1 << 22) // (len(found) * indexed.shape[1]))
        for at in range(0, len(rows), step):
            left, right = np.nonzero(one_edit(asking[rows[at : at + step], None], indexed[found][None]))
            yield rows[at + left], found[right]


def _groups(keys: np.ndarray, rows: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """Distinct keys and the rows of each."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return distinct.tolist(), np.split(rows[order], starts[1:]) if len(rows) else []


def words_of(text: str) -> list[bytes]:
    """The runs of letters in a text, in Latin-1; characters beyond it are no letters."""
    return text.encode("latin-1", "replace").translate(ONLY_LETTERS).split()


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5, text_column: str = "text") -> DataFrame:
    """(word, n): runs of Latin letters of at least `min_letters` letters, A-Z lower-cased, found `min_count` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0):
                found.update(words_of(text.as_py() or ""))
            words = {w.decode("latin-1"): n for w, n in found.items() if len(w) >= min_letters}
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    counted = docs.select(text_column).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near): how many words are one edit away, and the most frequent of them as (n, word).

    Of equally frequent ones the first in code-point order is taken; words without a near one are
    left out. Each word length has a tree, grown on about SAMPLE words (by hash) until a shard holds about
    SHARD words; all words are indexed. A word goes to its own shard and asks all shards that can hold near
    words of its length and of one letter more, so shards are searched apart and pairs stay inside them.
    """
    total = words.count()
    sample = [r.word for r in words.where(F.pmod(F.xxhash64("word"), F.lit(max(1, total))) < SAMPLE).select("word").collect()]
    size = max(1.0, SHARD * len(sample) / max(1, total))
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    trees = {length: grow(letter_counts(matrix(found)), size) for length, found in by_length.items()}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(w) for w in batch.column("word").to_pylist()], np.int64)
            for length, rows in zip(*_groups(lengths, np.arange(len(lengths)))):
                counts = letter_counts(matrix(batch.column("word").take(pa.array(rows)).to_pylist()))
                for target, up, down, asks in ((length, 0, 0, False), (length, 1, 1, True), (length + 1, 1, 0, True)):
                    row, shard = visits(trees.get(target, 0), counts, up, down)
                    part = batch.take(pa.array(rows[row]))
                    extra = [pa.array(np.full(len(row), target)), pa.array(shard), pa.array(np.full(len(row), asks))]
                    yield pa.RecordBatch.from_arrays([*extra, part.column("word"), part.column("n")], ["length", "shard", "asks", "word", "n"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)  # so the best near word has the lowest row
        lengths, asks = shard["word"].str.len().to_numpy(), shard["asks"].to_numpy()
        n_near, best = np.zeros(len(shard), np.int64), np.full(len(shard), len(shard))
        index = np.flatnonzero(~asks)
        for length in np.unique(lengths[asks]) if len(index) else ():
            rows = np.flatnonzero(asks & (lengths == length))
            for left, right in near_pairs(matrix(shard["word"][index].tolist()), matrix(shard["word"][rows].tolist())):
                sides = [(rows[left], index[right])]
                if length < lengths[index[0]]:
                    sides.append((index[right], rows[left]))
                for own, other in sides:
                    np.add.at(n_near, own, 1)
                    np.minimum.at(best, own, other)
        found = np.flatnonzero(n_near)
        near = shard.loc[best[found]]
        return pd.DataFrame({"word": shard["word"][found].to_numpy(), "n_near": n_near[found], "near_n": near["n"].to_numpy(), "near": near["word"].to_numpy()})

    found = words.select("word", "n").mapInArrow(route, "length long, shard long, asks boolean, word string, n long")
    found = found.groupBy("length", "shard").applyInPandas(search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("near")).withColumn("near", F.struct((-F.col("near.n")).alias("n"), F.col("near.word").alias("word")))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for distinct `words` (word, n) of Latin letters.

    A word's form is its most frequent near word, if that is at least `ratio` times as frequent;
    `root` is the last word that following forms leads to, or the word itself. Rows with a NULL or
    empty word are ignored, as are other columns.
    """
    words = saved(words.where("word <> ''").select("word", "n"))
    usual = F.col("near.n") >= ratio * F.col("n")
    rows = saved(
        words.join(near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("near.word")).alias("form"), F.when(usual, F.col("near.n")).alias("form_n")
        )
    )
    # Forms grow by `ratio` at each step, so paths are short; every round doubles how far a root looks.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    steps = 1
    while (rows.agg(F.max("n")).first()[0] or 0) >= ratio ** (steps + 1):
        roots = saved(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        steps *= 2
    return rows.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
