"""Document quality from a factorisation machine over hashed words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots for hashed words and for hashed metadata, and levels of each structure statistic.
WORD_SLOTS, METADATA_SLOTS, LEVELS = 1 << 16, 1 << 10, 32
SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "words", "words a line", "letters a word", "distinct words", "repeated neighbours", "distinct lines",
    "capitals", "digits", "symbols", "exclamations", "beyond ASCII",
)
SLOTS = WORD_SLOTS + METADATA_SLOTS + LEVELS * len(STATISTICS)
#: Labelled documents to learn from at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 4000
FACTORS, PASSES, BATCH = 8, 6, 128


class Machine(NamedTuple):
    """Offset, weight of each slot, and the factors whose products weigh pairs of slots."""

    offset: float
    weights: np.ndarray
    factors: np.ndarray


def statistics(data: bytes, words: list[bytes], distinct: int) -> list[int]:
    """The level of each of STATISTICS: counts and shares by powers of two."""
    octets = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.strip()]
    letters = max(1, len(data) - int(octets[[9, 10, 11, 12, 13, 32]].sum()))
    counts = [len(words), len(words) // max(1, len(lines)), letters // max(1, len(words))]
    shares = [
        distinct / max(1, len(words)), sum(map(eq, words, words[1:])) / max(1, len(words)), len(set(lines)) / max(1, len(lines)),
        octets[65:91].sum() / letters, octets[48:58].sum() / letters, octets[list(SYMBOLS)].sum() / letters, octets[33] / letters, octets[128:].sum() / letters,
    ]
    return [min(LEVELS - 1, n.bit_length()) for n in counts] + [min(LEVELS - 1, int(-2 * np.log2(s + 2.0**-15.5))) for s in shares]


def slots(text: str, metadata: Sequence[str] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The slots that a document fills, and their values: words share one unit of length."""
    data = text.encode()
    words = data.split()
    distinct = set(words)
    hashed = {h % WORD_SLOTS for h in map(crc32, distinct)}
    others = [WORD_SLOTS + crc32(m.encode()) % METADATA_SLOTS for m in metadata]
    others += [WORD_SLOTS + METADATA_SLOTS + LEVELS * i + level for i, level in enumerate(statistics(data, words, len(distinct)))]
    values = np.full(len(hashed) + len(others), 0.5, np.float32)
    values[: len(hashed)] = 1 / np.sqrt(max(1, len(hashed)))
    return np.fromiter((*hashed, *others), np.int32), values


def margin(machine: Machine, at: np.ndarray, values: np.ndarray) -> float:
    """The machine's log odds.

    The products of all pairs add up to half of the squared sum less the sum of squares,
    so the time grows with the number of slots and not with its square.
    """
    scaled = machine.factors[at] * values[:, None]
    pairs = ((scaled.sum(axis=0) ** 2).sum() - (scaled**2).sum()) / 2
    return float(machine.offset + machine.weights[at] @ values + pairs)


def _metadata(columns: Sequence[str], docs: DataFrame) -> Column:
    """`name=value` of each column, numbers by powers of two."""
    numeric = {f.name for f in docs.schema if f.dataType.typeName() in ("byte", "short", "integer", "long", "float", "double", "decimal")}
    level = {c: F.floor(F.log2(1 + F.abs(F.col(c)))) if c in numeric else F.col(c) for c in columns}
    return F.array(*[F.concat(F.lit(f"{c}="), F.coalesce(v.cast("string"), F.lit(""))) for c, v in level.items()]).cast("array<string>")


def fit(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray) -> Machine:
    """Fit a machine to slots and 0/1 labels by gradient steps (AdaGrad) on the logistic loss."""
    rng = np.random.default_rng(7)
    share = (good.sum() + 0.5) / (len(good) + 1)
    offset, weights = float(np.log(share / (1 - share))), np.zeros(SLOTS, np.float32)
    factors = rng.normal(0, 0.05, (SLOTS, FACTORS)).astype(np.float32)
    seen_w, seen_f = np.full(SLOTS, 1e-3, np.float32), np.full((SLOTS, FACTORS), 1e-3, np.float32)
    for _ in range(PASSES):
        for chosen in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // BATCH)):
            at, x = (np.concatenate([rows[i][part] for i in chosen]) for part in (0, 1))
            starts = np.cumsum([0, *(len(rows[i][0]) for i in chosen[:-1])])
            counts = np.diff([*starts, len(at)])
            scaled = factors[at] * x[:, None]
            sums = np.add.reduceat(scaled, starts)
            pairs = ((sums**2).sum(axis=1) - np.add.reduceat((scaled**2).sum(axis=1), starts)) / 2
            error = 1 / (1 + np.exp(-(offset + np.add.reduceat(weights[at] * x, starts) + pairs))) - good[chosen]
            push = (np.repeat(error, counts) * x).astype(np.float32)
            order = np.argsort(at, kind="stable")
            used, first = np.unique(at[order], return_index=True)
            step_w = np.add.reduceat(push[order], first) + 1e-3 * weights[used]
            step_f = np.add.reduceat((push[:, None] * (np.repeat(sums, counts, axis=0) - scaled))[order], first) + 1e-3 * factors[used]
            seen_w[used] += step_w**2
            seen_f[used] += step_f**2
            weights[used] -= 0.1 * step_w / np.sqrt(seen_w[used])
            factors[used] -= 0.03 * step_f / np.sqrt(seen_f[used])
            offset -= 0.1 * float(error.mean())
    return Machine(offset, weights, factors)


def train_classifier(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ()) -> Machine:
    """Learn from documents labelled good (`quality` 1) or bad (0).

    At most TRAINING_DOCUMENTS documents are used; of several labels of an id the lowest counts.
    `metadata` names columns of `docs` that the score may use. With one class only, or none, every
    document gets the same score.
    """
    sample = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    chosen = docs.select("doc_id", "text", _metadata(metadata, docs).alias("metadata")).join(F.broadcast(sample), "doc_id")  # at most TRAINING_DOCUMENTS rows

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [slots(text or "", extra) for text, extra in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            arrays = [pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays([*arrays, batch.column(2).cast(pa.int32())], ["slots", "x", "good"])

    found = chosen.select("text", "metadata", "_quality").mapInArrow(spread, "slots array<int>, x array<float>, good int").toArrow()
    good = found["good"].to_numpy().astype(np.float64)
    if len(set(good.tolist())) < 2:
        return Machine(float(10 * good.mean() - 5) if len(good) else 0.0, np.zeros(SLOTS, np.float32), np.zeros((SLOTS, FACTORS), np.float32))
    rows = [(a.values.to_numpy(), x.values.to_numpy()) for a, x in zip(found["slots"], found["x"])]
    return fit(rows, good)


def classify(docs: DataFrame, machine: Machine, metadata: Sequence[str] = (), threshold: float = 0.7) -> DataFrame:
    """`docs` with `score` (0 to 1, higher: likelier good) and `predicted` (1 from `threshold` on).

    `metadata` must be the columns that the machine was trained with. A NULL text counts as empty.
    Each row is scored by itself; columns with the added names are replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array, extra: pa.Array) -> pa.Array:
        odds = [margin(machine, *slots(t.as_py() or "", m.as_py())) for t, m in zip(texts, extra)]
        return pa.array(1 / (1 + np.exp(-np.array(odds, np.float64))))

    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted")]
    rows = docs.select(*kept, score.asNondeterministic()("text", _metadata(metadata, docs)).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
