"""SimHash near duplicates against brute force."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import simhash
from marketlens.llm.components import connected_components


def slow_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(fingerprints):
    """Smallest key reachable, for fingerprints by key."""
    root = {k: k for k in fingerprints}
    changed = True
    while changed:
        changed = False
        for a in fingerprints:
            for b in fingerprints:
                if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_components_match_brute_force(spark):
    words = [f"w{i}" for i in range(40)] + ["É", "ß", "İ"]
    rng = random.Random(3)
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 80, 400]))) for _ in range(60)]
    texts += [t.replace("w1 ", "w2 ", 1) for t in texts] + [t.upper() for t in texts[:10]] + [None, "", " \n", texts[0]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string").withColumn("fingerprint", F.lit("own column"))
    found = simhash.near_duplicates(docs).collect()
    prints = {i: slow_fingerprint(t) for i, t in rows}
    expected = slow_components(prints)
    assert len(found) == len(rows) + 2
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_trees_lose_no_link(spark, monkeypatch):
    """With tiny leaves the trees are deep, and every close pair must still be connected."""
    monkeypatch.setattr(simhash, "LEAF_SIZE", 8)
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(700)]
    for v in values[:300]:
        bits = rng.sample(range(64), rng.choice([1, 3, 3, 4]))
        values.append(v ^ sum(1 << b for b in bits))
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    for i, a in enumerate(values):
        near = [j for j in range(len(values)) if j != i and (a ^ values[j]).bit_count() <= 3]
        assert all(roots[signed[i]] == roots[signed[j]] for j in near)
        assert near or signed[i] not in roots


def test_empty_table_and_missing_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "other words here")], "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.near_duplicates(rows).collect()) == [(-1, -1), (-1, 4), (4, 4)]
