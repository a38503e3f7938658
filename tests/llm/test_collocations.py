"""Phrase counts and scores against SQL, and their packing against a round trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tidewater.llm import collocations
from tidewater.testing import compare_with_sql


@pytest.mark.parametrize("bits", [2, 7, 36, 64])
def test_permuting_is_undone(bits):
    top = 1 << bits
    values = [np.array([random.Random(seed).randrange(top) for _ in range(2000)] + [0, top - 1], np.uint64) for seed in (1, 2)]
    moved = collocations.permuted(*values, bits)
    assert all(int(x.max()) < top for x in moved)
    back = collocations.restored(*moved, bits)
    assert all((a == b).all() for a, b in zip(values, back, strict=True))


def test_phrases_equal_sql(spark, data_dir, scratch):
    got = collocations.language_collocations(spark, f"{data_dir}/sf0.01")
    result = compare_with_sql(got, collocations.LANGUAGE_COLLOCATIONS_SQL, f"{data_dir}/sf0.01", scratch)
    assert result["ok"] and result["want"], result


def test_odd_texts_equal_sql(spark, scratch):
    pick = random.Random(3)
    words = ["New", "york", "É", "é", "\x1f", "a\x00b", "x" * 5000, "of", "the", "und"]
    ends = [" ", "  ", "\t", " ", " ", ". ", ",", "\n", "\x0b", "\r\n", "!?"]
    texts = ["".join(pick.choice(words[: 4 + i % 7]) + pick.choice(ends) for _ in range(i % 90)) for i in range(400)]
    texts += [None, "", " . ", "of the " * 900, *["same row again"] * 40]
    rows = [(t, [None, "und", "en", "", "en"][i % 5], i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "text string, lang string, word int").write.parquet(f"{scratch}/documents.parquet")
    folder = f"{scratch}/lake"
    os.makedirs(folder)  # DuckDB reads one file per table
    spark.read.parquet(f"{scratch}/documents.parquet").toPandas().to_parquet(f"{folder}/documents.parquet")
    result = compare_with_sql(collocations.language_collocations(spark, folder), collocations.LANGUAGE_COLLOCATIONS_SQL, folder, scratch)
    assert result["ok"] and result["want"] > 50, result


def test_runs_that_exceed_a_merge_are_summed_in_steps(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RUN", 2)
    texts = [(f"a b c{i % 3} d",) for i in range(120)]
    docs = spark.createDataFrame(texts, "text string").selectExpr("text", "null AS lang").repartition(6)
    got = {r.phrase: (r.a, r.l, r.r, r.n, r.score) for r in collocations.phrase_scores(docs, inside_percent=101).collect()}
    assert got["a b"] == (120, 120, 120, 480, 1_000_000)
    assert got["a b c1 d"] == (40, 120, 40, 480, 500_000) and len(got) == 1 + 3 * 5


def test_very_long_texts_are_counted_whole(spark):
    docs = spark.createDataFrame([("of the " * 900_000 + "end",)], "text string").selectExpr("text", "'en' AS lang")
    got = {r.phrase: r.a for r in collocations.phrase_scores(docs, inside_percent=101).collect()}
    assert got == {"of the": 900_000, "the of": 899_999, "of the of": 899_999, "the of the": 899_999, "of the of the": 899_999, "the of the of": 899_998}


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.phrase_scores(spark.createDataFrame([], "text string, lang string")).count() == 0
