"""Toxicity scores from a weighted lexicon matched by Aho-Corasick in folded text."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek characters that look like Latin letters.
LOOK_ALIKES = str.maketrans(
    {
        "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
        "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
        "τ": "t", "υ": "u", "χ": "x",
    }
)
#: Digits and signs that stand for letters inside words.
SUBSTITUTES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"})
#: Harmless phrases whose words do not count.
EXCEPTIONS = ("clown fish", "idiot proof", "trash bin", "trash can", "trash collection")
#: Lengths of word beginnings considered for the lexicon; shorter words count whole.
STEM_LENGTHS = (4, 5, 6, 7, 8)
#: Labelled documents of each class to learn from, and entries of the lexicon, at most.
TRAINING_DOCUMENTS, LEXICON_SIZE = 3000, 5000


class Lexicon(NamedTuple):
    """Weights of word beginnings, excusing phrases, and the slope and offset of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float
    offset: float


def fold(text: str) -> str:
    """`text` in lower case with look-alikes and substitutes as the letters they stand for.

    Digits and signs are replaced in words that have a letter. Runs of other characters
    become one space, and a space stands at both ends.
    """
    text = unicodedata.normalize("NFKC", text).lower().translate(LOOK_ALIKES)
    text = re.sub(r"(?<![\w@$])[^\W013457]*+[013457@$][\w@$]*+", lambda m: m[0].translate(SUBSTITUTES) if re.search(r"[^\W\d_]", m[0]) else m[0], text)
    return f" {' '.join(re.findall(r'[^\W_]+', text))} "


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Aho-Corasick automaton of word beginnings (with a weight) and exception phrases (without)."""
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.weights.items():
        found.add_word(f" {stem}", (len(stem) + 1, weight))
    for phrase in lexicon.exceptions:
        words = fold(phrase)
        found.add_word(words, (len(words), 0.0))
    found.make_automaton()
    return found


def density(text: str, matcher: ahocorasick.Automaton) -> float:
    """Log of one plus the weight of matched words in a hundred words of `text`.

    A word counts once, with its heaviest entry, and not at all inside an exception phrase.
    """
    folded, words, excused = fold(text), {}, []
    if len(matcher):
        for end, (length, weight) in matcher.iter(folded):
            start = end - length + 1
            if weight:
                words[start] = max(weight, words.get(start, 0.0))
            else:
                excused.append((start, end))
    total, excused_to, excused = 0.0, 0, sorted(excused, reverse=True)
    for at, weight in sorted(words.items()):
        while excused and excused[-1][0] <= at:
            excused_to = max(excused_to, excused.pop()[1])
        total += weight if at >= excused_to else 0.0
    return math.log1p(100 * total / max(1, folded.count(" ") - 1))


def stems(text: str) -> set[str]:
    """The distinct words of a text's folded form, by their beginnings."""
    words = set(fold(text).split())
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n} | {w for w in words if len(w) < STEM_LENGTHS[0]}


def train_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn the lexicon from documents labelled toxic (1) or not (0).

    An entry's weight is the lower 95 % bound of its log odds of being in toxic against
    other documents; entries below 1, and those no better than their own beginning,
    are left out. Slope and offset come from a logistic regression on the same documents.
    At most TRAINING_DOCUMENTS documents of each class are used, chosen by a hash of their
    id; exact copies count once. Without both classes every score is 0.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    halves = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for c in (0, 1)]
    sample = F.broadcast(halves[0].unionByName(halves[1]))  # at most 2 * TRAINING_DOCUMENTS rows
    chosen = docs.select("doc_id", "text").join(sample, "doc_id").groupBy(F.md5("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    chosen = chosen.select("text", "toxic").where("text is not null").persist()
    counts = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        chosen.unpersist()
        return Lexicon({}, exceptions, 0.0, -math.inf)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                found = pa.array(sorted(stems(text.as_py())), pa.string())
                yield pa.RecordBatch.from_arrays([found, pa.array([toxic.as_py()] * len(found), pa.int32())], ["stem", "toxic"])

    bad, good = F.sum("toxic") + 0.5, F.sum(1 - F.col("toxic")) + 0.5
    odds = F.log(bad / (counts[1] + 1)) - F.log(good / (counts[0] + 1)) - 1.96 * F.sqrt(1 / bad + 1 / good)
    ranked = chosen.mapInArrow(spread, "stem string, toxic int").groupBy("stem").agg(odds.alias("weight")).where("weight >= 1")
    weights: dict[str, float] = {}
    for row in sorted(ranked.orderBy(F.desc("weight"), "stem").limit(LEXICON_SIZE).collect(), key=lambda r: (len(r.stem), r.stem)):
        if row.weight > max((weights.get(row.stem[:n], 0.0) for n in STEM_LENGTHS if n < len(row.stem)), default=0.0) + 1e-9:
            weights[row.stem] = row.weight
    lexicon = Lexicon(weights, exceptions, 1.0, 0.0)
    found = chosen.select(_density_column(lexicon).alias("x"), "toxic").collect()
    chosen.unpersist()
    x, y = np.array([[1.0, r.x] for r in found]), np.array([r.toxic for r in found])
    fit = np.zeros(2)
    for _ in range(25):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-x @ fit))
        fit += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * fit)
    return lexicon._replace(slope=float(fit[1]), offset=float(fit[0]))


def _density_column(lexicon: Lexicon) -> Column:
    worker: list[ahocorasick.Automaton] = []

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        if not worker:
            worker.append(automaton(lexicon))
        return pa.array([density(t.as_py() or "", worker[0]) for t in texts], pa.float64())

    return of("text")


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """`docs` with `score` (0 to 1, higher: likelier toxic) and `predicted` (1 from `threshold` on).

    Only the text is looked at. A text without matches, an empty or a NULL one gets the
    lowest score. Each row is scored by itself; columns with the added names are replaced.
    """
    score = 1 / (1 + F.exp(-(lexicon.slope * F.col("_density") + lexicon.offset)))
    rows = docs.drop("score", "predicted").withColumn("_density", _density_column(lexicon))
    return rows.withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop("_density")
