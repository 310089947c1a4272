"""Quality counts against plain loops, the best label sequence against all sequences, held-out accuracy."""

import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from marketlens.llm import quality


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated)


def test_counts_match_plain_loops():
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices(["a", "b", " ", "\n", "\x1f", "\xa0", "|", "é", "\r", "a b", "\n\n"], k=rng.randrange(40)))
        assert quality.base_counts(text) == slow_counts(text)


def test_viterbi_finds_the_best_sequence():
    rng = random.Random(2)
    lines = ["plain words here.", "BUY!! NOW!!", "a | b | c | d", "plain words here.", "x$$$ y### z", "more of the text"]
    for _ in range(60):
        model = quality.LineModel(tuple(rng.gauss(0, 1) for _ in range(8)), tuple(tuple(rng.gauss(0, 1) for _ in range(2)) for _ in range(2)))
        chosen = rng.choices(lines, k=rng.randrange(1, 7))
        text = "\n".join(chosen)
        seen = list(quality._lines(text))

        def score(labels):
            own = sum(sum(w * x for w, x in zip(model.features, quality.line_features(*line))) for line, y in zip(seen, labels) if y)
            return own + sum(model.transitions[a][b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=len(seen)), key=score)
        sizes = [len(line.split()) for line, _ in seen]
        assert abs(quality.content_share(text, model) - sum(n for n, y in zip(sizes, best) if not y) / sum(sizes)) < 1e-9


def test_held_out_documents_are_judged_well(spark, sf_medium):
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_medium, "labels.parquet"))
    model = quality.train_line_model(docs, labels.where("doc_id % 2 = 0"))
    judged = quality.judge_quality(docs.withColumn("kept", F.lit(7)), model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    hits = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("share")).first().share
    assert hits > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 60), (None, "\n \n"), (3, "word " * 60)], "doc_id long, text string")
    model = quality.train_line_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    rows = quality.judge_quality(docs, model).collect()
    assert len(rows) == 5 and not any(r.kept for r in rows)
    assert quality.judge_quality(docs.limit(0), model).collect() == []
    text = " ".join(f"w{i}" for i in range(60))
    assert quality.judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first().kept


@pytest.mark.parametrize("text", ["", "one", "a b c a b c"])
def test_short_texts(text):
    assert quality.base_counts(text) == slow_counts(text)
