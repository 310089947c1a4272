"""Toxicity: folding, matching, exceptions and held-out accuracy."""

import math
import os
import time

import ahocorasick
from pyspark.sql import functions as F

from marketlens.llm import toxicity
from marketlens.llm.queries import held_out


def test_fold_undoes_look_alikes_and_digits():
    # Deliberately disguised words, made up for this test.
    assert toxicity.fold("1D1OT, іdіоt! ｉｄｉｏｔ 2021") == " idiot idiot idiot 2021 "
    assert toxicity.fold("") == "  "


def test_density_counts_words_once_and_honours_exceptions():
    lexicon = toxicity.Lexicon({"tras": 2.0, "trash": 3.0}, ("trash can",), 1.0, 0.0)
    matcher = toxicity.automaton(lexicon)
    assert isinstance(matcher, ahocorasick.Automaton)
    assert math.isclose(toxicity.density("you trash trasher", matcher), math.log1p(100 * 6 / 3))
    assert toxicity.density("the trash can, ultratrash", matcher) == 0
    assert toxicity.density("trash can trash", matcher) > 0


def test_held_out_documents_are_told_apart(spark, sf_medium):
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_medium, "labels.parquet"))
    lexicon = toxicity.train_lexicon(docs, labels.where(~held_out()))
    rows = toxicity.score_toxicity(docs, lexicon).join(labels.where(held_out()), "doc_id").select("score", "toxic").collect()
    bad, good = ([r.score for r in rows if r.toxic == c] for c in (1, 0))
    wins = sum((a > b) + 0.5 * (a == b) for a in bad for b in good) / (len(bad) * len(good))
    assert wins > 0.85


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "fine words"), (3, "fine words")], "doc_id long, text string").withColumn("score", F.lit("own"))
    lexicon = toxicity.train_lexicon(docs, spark.createDataFrame([(1, 1), (9, None)], "doc_id long, toxic int"))
    rows = toxicity.score_toxicity(docs, lexicon).collect()
    assert [(r.score, r.predicted) for r in rows] == [(0.0, 0)] * 4
    assert toxicity.score_toxicity(docs.limit(0), lexicon).collect() == []


def test_long_texts_take_linear_time():
    matcher = toxicity.automaton(toxicity.Lexicon({"trash": 1.0}, ("trash can",), 1.0, 0.0))
    for text in ("x" * 1_000_000, "中" * 1_000_000, "trash can " * 100_000, "a$" * 500_000):
        start = time.process_time()
        assert toxicity.density(text, matcher) == 0
        assert time.process_time() - start < 5
