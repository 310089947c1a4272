"""Spelling variants against a comparison of all pairs of words."""

import random

from marketlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words, ratio=5):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(found, key=lambda v: (-words[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}


def test_equals_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD", 64)  # so that small tables are split as well
    monkeypatch.setattr(spelling, "LEAF", 4)
    rng = random.Random(3)
    words = {}
    for _ in range(500):
        word = "".join(rng.choices("abcéð", k=rng.randrange(6, 9)))
        words[word] = 5 ** rng.randrange(1, 9)
        for _ in range(2):
            at, letter = rng.randrange(len(word)), rng.choice("abcé")
            words.setdefault(rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]]), rng.randrange(5, 50))
    words["x" * 3000], words["x" * 2999] = 7, 70
    table = spark.createDataFrame([*((w, n, "own") for w, n in words.items()), (None, 9, ""), ("", 9, "")], "word string, n long, form string")
    found = [tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for r in spelling.group_variants(table).collect()]
    assert len(found) == len(words) and set(found) == plain_variants(words)


def test_words_are_counted_over_all_texts(spark):
    texts = ["Straße straße, STRAßE ÉCOLES écoles", None, "", "naïve1naïvetł d'accord", "straße-straße ĳsbeer ×÷×÷×÷"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.word: r.n for r in spelling.count_words(docs, min_count=1).collect()}
    assert found == {"straße": 5, "Écoles": 1, "écoles": 1, "naïvet": 1, "accord": 1, "×÷×÷×÷": 1}
    assert {r.word for r in spelling.count_words(docs).collect()} == {"straße"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling.group_variants(spelling.count_words(docs)).collect() == []
    lone = spark.createDataFrame([("lonely", 5)], "word string, n long")
    assert spelling.group_variants(lone).first().root == "lonely"
