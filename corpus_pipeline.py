"""Prepare a corpus for training: drop poor texts and copies, mix the sources, pack sequences.

Each stage takes the documents that the one before kept. All but the last
return the columns of `documents`, which a next stage reads from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.llm.exact_dedup import drop_copies
from tidewater.llm.mixing import mixed_texts
from tidewater.llm.ngram_join import drop_similar
from tidewater.llm.packing import default_tokenizer, pack_sequences
from tidewater.llm.quality import learn_quality, score_quality


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.3; labels come from the `labels` table."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).filter("quality_score >= 0.3").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 of five-word shingles."""
    return drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The copies and cuts of documents that bring each source near its target."""
    return mixed_texts(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, a row for every piece with its token ids."""
    return pack_sequences(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("exact_dedup", keep_one_copy),
    ("similar_texts", keep_one_of_similar),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
