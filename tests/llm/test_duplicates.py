"""Exact copies, similar texts and close vectors, each against a brute-force version."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np

from tidewater.llm import embedding_dedup, exact_dedup, ngram_join


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def smallest_reachable(nodes, links):
    """The smallest node that links reach from each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_exact_copies(spark):
    texts = ["Same words", "same WORDS", None, "", "É", "é", " ", "x " * 60_000, "X " * 60_000, *["often"] * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lowered(text)].append(i)
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    for share in (0.001, 0.5):  # frequent texts settled by broadcast, and by a shuffle
        got = exact_dedup.mark_copies(docs, heavy_share=share).collect()
        assert {(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in got} == want
        assert len(got) == len(texts)


def test_one_copy_stays_of_repeated_and_missing_ids(spark):
    rows = [(7, "a", 1), (7, "a", 1), (None, "A", 2), (None, "b", 3), (None, "b", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(7, "a", 1), (None, "b", 3)]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_similar_texts_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_TEXTS", 20)  # so that a gathering is split
    chance = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t", "one", "ONE", "one two", "one two three four five six", "ß ẞ"]
    for length in (8, 30, 120):
        for _ in range(12):
            base = chance.choices(words, k=length)
            for _ in range(chance.choice([1, 2, 6])):
                copy = list(base)
                for _ in range(chance.randrange(0, 4)):
                    copy[chance.randrange(length)] = chance.choice(words)
                texts.append(" ".join(copy))
    texts += [" ".join(["line"] * 9 + chance.choices(words, k=3)) for _ in range(30)]
    many = chance.choices(words, k=80)
    texts += [" ".join([*many[:-1], f"end{i}"]) for i in range(60)]  # a large group of near copies
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for width, percent in ((3, 90), (5, 80)):
        sets = [shingles(t, width) for t in texts]
        links = [
            (a, b) for a in range(len(sets)) for b in range(a)
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
        ]
        least = smallest_reachable(range(len(sets)), links)
        got = ngram_join.similar_texts(docs, width=width, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), least[i]) for i, s in enumerate(sets)}
        kept = ngram_join.drop_similar(docs, width=width, percent=percent).collect()
        assert {r.doc_id for r in kept} == set(least.values())


def test_similar_texts_of_very_different_sizes(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(n))) for i, n in enumerate((32, 80))], "doc_id long, text string")
    assert {r.component_id for r in ngram_join.similar_texts(docs, width=1, percent=40).collect()} == {0}


def test_close_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    chance = np.random.default_rng(3)
    rows = []
    for i in range(25):
        base = chance.normal(size=12)
        rows += [(f"l{i % 3}", (base + chance.normal(size=12) * 0.06).tolist()) for _ in range(4)]
    rows += [("l0", rows[0][1])] * 3 + [(None, rows[0][1]), ("l0", None), ("l0", []), ("l0", [0.0] * 12)]
    rows += [("l0", [float("nan")] * 12), ("l0", [None] * 12), ("l0", [float("inf")] * 12), ("l0", [1.0, 2.0]), ("l0", [2.0, 4.0])]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "vec_id long, label string, embedding array<double>")

    def unit(vector):
        if not vector or None in vector or not np.isfinite(vector).all() or not np.any(vector):
            return None
        return np.array(vector) / np.linalg.norm(vector)

    units = [(label, unit(v)) for label, v in rows]
    links = [
        (a, b) for a in range(len(units)) for b in range(a)
        if units[a][0] and units[a][0] == units[b][0] and units[a][1] is not None and units[b][1] is not None
        and len(units[a][1]) == len(units[b][1]) and units[a][1] @ units[b][1] >= 0.98
    ]
    least = smallest_reachable(range(len(rows)), links)
    number = defaultdict(int)
    for a, b in links:
        number[a] += 1
        number[b] += 1
    got = embedding_dedup.similar_vectors(table).collect()
    assert {tuple(r) for r in got} == {(i, number[i], least[i], least[i] == i) for i in range(len(rows))}
