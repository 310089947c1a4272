"""The factorisation machine: all pairs by hand, held-out accuracy and odd rows."""

import os
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import factorisation


def test_margin_adds_up_all_pairs():
    rng = np.random.default_rng(1)
    machine = factorisation.Machine(0.3, rng.normal(size=factorisation.SLOTS), rng.normal(size=(factorisation.SLOTS, 4)))
    at, x = factorisation.slots("Some words, some WORDS\nand 3 lines\n\n!", ["n=4"])
    pairs = sum(machine.factors[at[i]] @ machine.factors[at[j]] * x[i] * x[j] for i, j in combinations(range(len(at)), 2))
    assert np.isclose(factorisation.margin(machine, at, x), 0.3 + machine.weights[at] @ x + pairs)


def test_held_out_documents_are_told_apart(spark, sf_medium):
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_medium, "labels.parquet"))
    apart = F.xxhash64("doc_id") % 3 == 0
    machine = factorisation.train_classifier(docs, labels.where(~apart), ["n_chars"])
    rows = factorisation.classify(docs, machine, ["n_chars"]).join(labels.where(apart), "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == c] for c in (1, 0))
    wins = sum((a > b) + 0.5 * (a == b) for a in good for b in bad) / (len(bad) * len(good))
    assert wins > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", 1.5), (3, "fine words", 2.0), (3, "fine words", 2.0)], "doc_id long, text string, size double")
    docs = docs.withColumn("Score", F.lit("own"))
    labels = spark.createDataFrame([(1, 0), (3, 1), (9, None)], "doc_id long, quality int")
    machine = factorisation.train_classifier(docs, labels, ["size"])
    found = factorisation.classify(docs, machine, ["size"])
    assert found.columns == ["doc_id", "text", "size", "score", "predicted"]
    scores = {r.doc_id: r.score for r in found.collect()}
    assert 0 < scores[1] < scores[3] < 1
    assert factorisation.classify(docs.limit(0), machine).collect() == []
    alike = factorisation.train_classifier(docs, labels.where("quality = 1"))
    assert {r.predicted for r in factorisation.classify(docs, alike).collect()} == {1}
    assert factorisation.train_classifier(docs.limit(0), labels).offset == 0
