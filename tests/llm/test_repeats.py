"""Removal of repeated passages against a dictionary of all windows."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import repeats


def slow_kept(texts, length):
    """(kept bytes, removed runs) of each text."""
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        drop = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                drop[i : i + length] = True
        out.append((bytes(b for b, x in zip(d, drop) if not x), int((np.diff(drop.astype(int), prepend=0) == 1).sum())))
    return out


def check(spark, texts, length):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit("own column"))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    assert len(found) == len(texts)
    for i, (kept, spans) in enumerate(slow_kept(texts, length)):
        row = found[i]
        assert (bytes(row.kept_text), row.n_spans) == (kept, spans), i
        assert row.n_removed == row.n_bytes - len(kept)


def test_shared_passages_near_copies_and_periodic_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_SEGMENTS", 50)
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 700)
    monkeypatch.setattr(repeats, "KNOWN_SEGMENTS", 30)
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [text(n) for n in (40, 59, 60, 61, 150, 400)]
    texts = [text(rng.randrange(300)) + rng.choice(passages) + text(rng.randrange(90)) + rng.choice(passages) for _ in range(60)]
    texts += [t[:100] + "X" + t[101:] for t in texts[:15]] + texts[:3]
    texts += ["a" * 59, "a" * 60, "b" * 61, "ab" * 200, "ab" * 31, "ba" * 30, None, "", "short", "short"]
    check(spark, texts, 60)


def test_passage_amid_different_texts_is_not_merged_in_one_piece(spark, monkeypatch):
    merge = repeats.repeated_windows

    def merge_few(segments, length):
        anchors = segments[:, length - repeats.GRAM : length]
        assert np.unique(anchors, axis=0, return_counts=True)[1].max() <= 40
        return merge(segments, length)

    monkeypatch.setattr(repeats, "repeated_windows", merge_few)
    monkeypatch.setattr(repeats, "CHUNK_SEGMENTS", 50)
    monkeypatch.setattr(repeats, "CROWDED", 40, raising=False)
    monkeypatch.setattr(repeats, "SAMPLED", 1, raising=False)
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh", k=n))
    shared = text(90)
    texts = [text(rng.randrange(60, 90)) + shared + text(rng.randrange(60, 90)) for _ in range(400)]
    texts += [t[:110] + "X" + t[111:] for t in texts[:60]] + [shared[:70], shared[1:59] + "X", shared * 2]
    check(spark, texts, 60)


def test_production_length(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("etaoin", k=5)) for _ in range(n))
    shared = text(60)
    texts = [text(80), text(50) + shared + text(3), shared + text(70), shared[:199] + "!" + text(20), text(10) + shared[40:250]]
    check(spark, texts, 200)


def test_pipeline_form_keeps_columns_and_rows(spark):
    shared = "é" * 150
    rows = [(1, f"a{shared}b", "en", 152), (2, f"c{shared}", "de", 151), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    found = repeats.drop_repeats(docs)
    assert found.columns == docs.columns
    assert sorted(tuple(r) for r in found.collect()) == [(1, "ab", "en", 2), (2, "c", "de", 1), (3, "", None, 0)]
    assert repeats.remove_repeats(docs.limit(0)).collect() == []
