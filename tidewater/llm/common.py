"""Helpers shared by the corpus operators: shared scratch tables, row keys, components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Stands for a missing id, so that rows without one can be joined and sort last.
NO_ID = 2**63 - 1


def shared_folder(spark: SparkSession) -> str:
    """The folder all machines share: `spark.checkpoint.dir`, or one in the warehouse where that is unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch").rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet in the shared folder and read it back.

    Cuts the lineage: a lost executor costs only the tasks it was running. Each
    call writes a new folder, which can go once the final result is written.
    """
    path = f"{shared_folder(df.sparkSession)}/corpus-{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def id_key(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))


def id_value(key: Column) -> Column:
    """The id that `id_key` was made from."""
    return F.when(key != NO_ID, key)


def text_key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of `docs` whose (id, text) is listed in `kept` as columns key and hash.

    Rows that repeat an id with the same text come back once. All columns of
    `docs` stay, whatever their names.
    """
    marks = ("__keep_key", "__keep_hash", "__keep_rank")
    left = docs.withColumns({marks[0]: id_key(id_col), marks[1]: text_key(text_col)})
    right = kept.select(F.col("key").alias(marks[0]), F.col("hash").alias(marks[1])).distinct()
    first = F.row_number().over(Window.partitionBy(*marks[:2]).orderBy(*marks[:2]))
    return left.join(right, list(marks[:2])).withColumn(marks[2], first).filter(F.col(marks[2]) == 1).select(*[F.col(f"`{c}`") for c in docs.columns])


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split record batches that are sorted by `keys` into one table per key."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        rows = list(zip(*(table[k].to_pylist() for k in keys), strict=True))
        start = 0
        for i in range(len(rows)):
            if rows[i] != last:
                if i > start:
                    held.append(table.slice(start, i - start))
                if held:
                    yield pa.concat_tables(held).combine_chunks()
                held, start, last = [], i, rows[i]
        held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held).combine_chunks()


def smallest_reached(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of n rows, the smallest row that pairs connect it with."""
    reached = np.arange(n)
    while True:
        least = np.minimum(reached[pairs[:, 0]], reached[pairs[:, 1]])
        after = reached.copy()
        np.minimum.at(after, pairs[:, 0], least)
        np.minimum.at(after, pairs[:, 1], least)
        after = after[after]
        if (after == reached).all():
            return reached
        reached = after


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node, from links (a, b) of any sortable type.

    Returns node and component. Each pass points every node's neighbours at the
    smallest of them, so long chains shrink by halves and a node with many
    links costs one partly aggregated minimum and a join that Spark can split.
    """
    def pointed(edges: DataFrame) -> DataFrame:
        return edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(pointed(links.select("a", "b")), "links")
    now = state(edges)
    while now[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = pointed(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = stored(large, "large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        edges = stored(pointed(small), "small")
        before, now = now, state(edges)
        if before == now:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
