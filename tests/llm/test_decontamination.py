"""Benchmark leaks against a full edit table."""

import random

from marketlens.llm import decontamination as d


def slow_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def edited(rng, text, edits):
    out = list(text)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at : at + 1] = rng.choice([[], ["#"], [out[at], "#"]])
    return "".join(out)


def test_distance_matches_the_edit_table():
    rng = random.Random(1)
    for _ in range(400):
        item, text = ("".join(rng.choices("ab c", k=rng.randrange(1, 20))) for _ in range(2))
        assert d.best_distance(item, text) == slow_distance(item, text)


def test_finds_exactly_the_items_within_budget(spark, monkeypatch):
    monkeypatch.setattr(d, "BLOCK_CHARACTERS", 300)  # several passes
    rng = random.Random(2)
    words = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta", "iota"]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, prose(14)) for i in range(9)] + [(20, None), (21, "too short"), (22, ""), (5, None)]
    items.append((30, items[0][1].upper().replace(" ", " \n")))
    texts = [prose(30) + " " + edited(rng, items[i % 9][1], edits) + " " + prose(9) for i in range(18) for edits in (0, 2, 4, 6, 9)]
    texts += [None, "", items[1][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        for item, wanted in items:
            if wanted and len(wanted) >= 50:
                wanted = d.normalised(wanted)
                distance = slow_distance(wanted, d.normalised(text or ""))
                if distance <= int(len(wanted) * 0.08):
                    expected[i, item] = distance
    found = d.find_benchmark(docs, bench).collect()
    assert {(r.doc_id, r.item_id): r.distance for r in found} == expected and len(found) == len(expected)
    kept = {r.doc_id for r in d.drop_contaminated(docs, bench).collect()}
    assert kept == set(range(len(texts))) - {i for i, _ in expected}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert d.find_benchmark(docs, none).collect() == []
    assert d.drop_contaminated(docs, none).count() == 1
