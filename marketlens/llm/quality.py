"""Document quality from counted rules and a line labeller (linear-chain conditional random field)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
CONTENT, BOILERPLATE = 0, 1
#: Labelled documents, and lines of each, that the labeller learns from at most.
TRAINING_DOCUMENTS, TRAINING_LINES = 4000, 40


class LineModel(NamedTuple):
    """Weights of the random field: one per line feature (for boilerplate against
    content) and one per pair of neighbouring labels."""

    features: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]]


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text.

    Words end at ASCII white space. Repeated words are those in three-word windows
    that occur at least twice in the text; repeated lines have a word and equal an earlier line.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    repeated = 0
    if len(words) > 3:
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64)
        pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        twice = times[window] > 1
        covered = np.zeros(len(ids), bool)
        for shift in range(3):
            covered[shift : shift + len(twice)] |= twice
        repeated = int(covered.sum())
    return (
        len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated,
    )


def line_features(line: str, repeated: bool) -> tuple[float, ...]:
    """What the labeller sees of a line: 1, length, case, symbols, exclamations, columns, repetition, end."""
    words = line.count(" ") + 1
    return (
        1.0, math.log1p(words) / 4, float(line.isupper()), min(1.0, sum(map(line.count, SYMBOLS)) / words),
        min(1.0, line.count("!") / words), min(1.0, 2 * line.count(" | ") / words), float(repeated), float(line[-1] in ".:?\""),
    )


def _lines(text: str) -> Iterator[tuple[str, bool]]:
    """Lines with a word, and whether an equal line came before."""
    seen: set[str] = set()
    for line in text.split("\n"):
        if line := line.strip(WHITE_SPACE):
            yield line, line in seen
            seen.add(line)


def content_share(text: str, model: LineModel) -> float:
    """Share of a text's words on lines that the best label sequence (Viterbi) marks as content."""
    (stay, leave), (enter, remain) = model.transitions
    good = bad = 0.0
    back: list[tuple[bool, bool]] = []
    words: list[int] = []
    for line, repeated in _lines(text):
        score = sum(w * x for w, x in zip(model.features, line_features(line, repeated)))
        from_bad, to_bad = bad + enter > good + stay, bad + remain > good + leave
        good, bad = (max(good + stay, bad + enter), max(good + leave, bad + remain) + score) if back else (0.0, score)
        back.append((from_bad, to_bad))
        words.append(len(line.split()))
    label, content = int(bad > good), 0
    for step, count in zip(reversed(back), reversed(words)):
        content += count * (label == CONTENT)
        label = int(step[label])
    return content / max(1, sum(words))


def train_line_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit the labeller piece by piece on lines of labelled documents (quality 1 or 0).

    Feature weights come from a ridge logistic regression. Lines of good documents are
    content; those of bad ones start as boilerplate, and the ones that look like content
    are relabelled between fits. Transitions are the smoothed log odds of neighbouring
    labels against chance, as those weights label the same lines. At most
    TRAINING_DOCUMENTS documents, chosen by a hash of their id, and TRAINING_LINES
    evenly spread lines of each are used. Without both labels every line is content.
    """
    sample = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, quality in zip(batch.column("text"), batch.column("quality")):
                found = list(_lines(text.as_py() or ""))
                step = max(1, math.ceil(len(found) / TRAINING_LINES))
                rows.append(([x for line in found[::step] for x in line_features(*line)], int(quality.as_py() == 0)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.list_(pa.float64())), pa.array([r[1] for r in rows], pa.int32())], ["x", "bad"]
            )

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most TRAINING_DOCUMENTS rows
    width = len(line_features("x", False))
    rows = [(np.reshape(r.x, (-1, width)), r.bad) for r in chosen.select("text", "quality").mapInArrow(features, "x array<double>, bad int").collect() if r.x]
    if len({bad for _, bad in rows}) < 2:
        return LineModel((-1.0, *[0.0] * (width - 1)), ((0.0, 0.0), (0.0, 0.0)))
    x, y = np.concatenate([r for r, _ in rows]), np.concatenate([np.full(len(r), bad) for r, bad in rows])
    label, weights = y.astype(float), np.zeros(width)
    for _ in range(5):
        for _ in range(15):  # Newton steps
            p = 1 / (1 + np.exp(-x @ weights))
            weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(width), x.T @ (label - p) - weights)
        label = y * (x @ weights > 0)
    pairs = np.ones((2, 2))
    for r, _ in rows:
        label = (r @ weights > 0).astype(int)
        np.add.at(pairs, (label[:-1], label[1:]), 1)
    pairs /= pairs.sum()
    odds = np.log(pairs / np.outer(pairs.sum(axis=1), pairs.sum(axis=0)))
    return LineModel(tuple(weights.tolist()), tuple(map(tuple, odds.tolist())))


def judge_quality(
    docs: DataFrame, model: LineModel, min_words: int = 50, max_repeated: int = 50, min_content: float = 0.5
) -> DataFrame:
    """`docs` with its counts, `base_failed`, `content_share` and `kept`.

    The base rules fail a text with fewer than `min_words` words or with more than
    `max_repeated` percent repeated words. A text is kept when it passes them and at
    least `min_content` of its words are content. A NULL text counts as empty and
    fails. Each row is judged by itself; columns with the added names are replaced.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = f"struct<{', '.join(f'{c}: bigint' for c in counts)}, content_share: double>"

    @F.arrow_udf(schema)
    def measure(texts: pa.Array) -> pa.Array:
        rows = [(*base_counts(text), content_share(text, model)) for text in (t.as_py() or "" for t in texts)]
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in list(zip(*rows))[:-1] or [[]] * 5] + [pa.array([r[-1] for r in rows], pa.float64())],
            [*counts, "content_share"],
        )

    made = [*counts, "content_share", "base_failed", "kept"]
    rows = docs.drop(*made).withColumn("_measured", measure("text")).select(*[c for c in docs.columns if c not in made], "_measured.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= min_content))
