"""Source targets, apportioned blocks and the mix, and the pipeline that uses them."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import chat, embedding_dedup, exact_dedup, html_text, mixing, ngram_join, packing, personal_data, quality, token_counts


def test_targets_reshare_what_full_sources_cannot_give(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    left = 1.5 * 2010 - 20
    assert got == {"a": 20, "b": pytest.approx(left / 3), None: pytest.approx(left * 2 / 3)}


def test_apportionment_follows_the_highest_quotients(spark):
    shares = [("a", 0, 530.0), ("a", 1, 47.0), ("b", 0, 120.0), ("c", 0, 3.0), ("d", 0, 0.0)]
    got = {(r.source, r.shard): r.quota for r in mixing.apportion(spark.createDataFrame(shares, "source string, shard int, share double"), 10).collect()}
    seats = Counter()
    for _ in range(70):
        seats[max((s for s in shares if s[2]), key=lambda s: s[2] / (2 * seats[s[:2]] + 1))[:2]] += 1
    assert {k: n for k, n in got.items() if n} == dict(seats)


def test_mix_comes_near_its_targets(spark):
    texts = [(i, ["big", "big", "small", None][i % 4 if i % 16 < 4 else 0], " w" * (i % 37)) for i in range(4000)]
    texts += [(5000, "big", None), (5001, "big", ""), (5002, "big", "w " * 3000)]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string").withColumn("mix", F.lit("clash"))
    rows = mixing.mix_sources(docs, mixing.word_count("text")).collect()
    assert len(rows) == len(texts)
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.mix.taken <= 2 * r.mix.size
        taken[r.source] += r.mix.taken
    for r in rows:
        assert taken[r.source] == pytest.approx(r.mix.target, rel=0.02)
    again = mixing.mix_sources(docs.repartition(7), mixing.word_count("text")).collect()
    assert {(r.doc_id, r.mix.taken) for r in again} == {(r.doc_id, r.mix.taken) for r in rows}
    words = Counter()
    for r in mixing.mixed_texts(docs.drop("mix")).collect():
        words[r.source] += len(re.findall(mixing.WORD, r.text))
    assert words == taken


CLASHES = ["key", "hash", "n", "node", "print", "size", "mix", "digest", "row", "block", "words", "label_", "log_chars", "begin"]


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, vec_id long, text string, source string, label string, embedding array<float>, turn int, role string, conv_id string, page_id long, url string, html string, quality int")
    some = spark.createDataFrame([(1, 1, "a few words here " * 20, "s", "l", [1.0], 0, "r", "c", 1, "u", "<p>x</p>", 1)], docs.schema)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    operators = [
        exact_dedup.mark_copies, exact_dedup.drop_copies, ngram_join.similar_texts, ngram_join.drop_similar,
        embedding_dedup.similar_vectors, html_text.extract_text, personal_data.find_personal_data, chat.speaker_views, mixing.mixed_texts,
        lambda d: packing.pack_sequences(d, packing.default_tokenizer()), lambda d: token_counts.count_tokens(d, vocabulary),
        lambda d: quality.score_quality(d, quality.learn_quality(d, d)),
    ]
    for operator in operators:
        assert operator(docs).count() == 0
        assert operator(some.withColumns({c: F.lit("clash") for c in CLASHES})).count() >= 1


def test_pipeline_stages_keep_the_columns_and_clean_texts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.schema.simpleString() == docs.schema.simpleString()
    assert corpus_pipeline.run(spark, root).count() > 0
