"""Removal of repeated passages against a search through all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import repeats


def brute_force(texts, length):
    """n_bytes, n_removed, n_spans, kept_sha256 of every text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def texts_with_repeats(seed, length):
    pick = random.Random(seed)

    def prose(n):
        return "".join(pick.choice("abcdeé ,\x00\n") for _ in range(n))

    passages = [prose(pick.randrange(length // 2, 4 * length)) for _ in range(6)]
    texts = [prose(pick.randrange(2 * length)) + pick.choice(passages) + prose(pick.randrange(2 * length)) for _ in range(80)]
    edited = [t[: len(t) // 2] + "X" + t[len(t) // 2 :] for t in texts[:20]]
    return [*texts, *edited, *texts[:5], None, "", "a" * (length - 1), "a" * length, "b" * (3 * length), "abc" * length, passages[0] * 3]


@pytest.mark.parametrize("length", [40, 200])
@pytest.mark.parametrize("shard", [1 << 20, 700])
def test_removed_passages_equal_brute_force(spark, monkeypatch, length, shard):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)  # small ones: anchors that fill several shards
    texts = texts_with_repeats(length, length)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, anchor int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(docs, length=length).collect()}
    assert got == dict(enumerate(brute_force(texts, length)))


def test_suffixes_are_sorted():
    codes = np.array(random.Random(1).choices([0, 1, 2, 256], [1, 5, 5, 1], k=600), np.int16)
    assert repeats.suffix_order(codes).tolist() == sorted(range(600), key=lambda i: codes[i:].tolist())


def test_rows_without_or_with_the_same_id(spark):
    text = "".join(random.Random(2).choices("abcdefgh ", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x"), (None, None), (2, text[:250] + "end")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()), key=str)
    assert got == [(1, 300, 300, b""), (1, 300, 300, b""), (2, 253, 250, b"end"), (None, 0, 0, b""), (None, 1, 0, b"x")]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
