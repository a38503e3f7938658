"""Reading changes: by version range, by commit-time range, or a whole snapshot.

Ranges are plain filters on the feed columns, so Spark pushes them into the
Parquet scan; a feed written partitioned by `_commit_version` is pruned to the
requested folders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timeutil import utc_literal
from tidewater.operators.changes import COMMIT_TIMESTAMP, COMMIT_VERSION, drop_preimages


class ChangeReadError(RuntimeError):
    """A change feed could not be read."""


def read_feed(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read a change feed folder, plain or partitioned by `_commit_version`.

    Partition discovery would read the version back as `int`; with `schema`
    (the feed's own schema) it keeps its declared type, and filters on the
    version prune whole partition folders.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_feed(feed: DataFrame, path: str, *, partition_by_version: bool = True, mode: str = "errorifexists") -> None:
    """Write a change feed, by default one folder per commit version for range pruning."""
    writer = feed.write.mode(mode)
    if partition_by_version:
        writer = writer.partitionBy(COMMIT_VERSION)
    writer.parquet(path)


def delta_changes(spark: SparkSession, table: str, *, starting_version: int | None = None,
                  ending_version: int | None = None, starting_timestamp: str | None = None,
                  ending_timestamp: str | None = None) -> DataFrame:
    """A Delta Lake table's change data feed as a feed DataFrame.

    Needs the Delta Lake package on the cluster and a table with its change
    feed enabled; it is not available, and so not tested, here.
    """
    reader = spark.read.format("delta").option("readChangeFeed", "true")
    if starting_version is not None:
        reader = reader.option("startingVersion", str(starting_version))
    if ending_version is not None:
        reader = reader.option("endingVersion", str(ending_version))
    if starting_timestamp is not None:
        reader = reader.option("startingTimestamp", starting_timestamp)
    if ending_timestamp is not None:
        reader = reader.option("endingTimestamp", ending_timestamp)
    try:
        return reader.table(table)
    except Exception as err:
        raise ChangeReadError(f"cannot read the change feed of {table}: {err}") from err


def changes_by_version(feed: DataFrame, min_version: int, max_version: int) -> DataFrame:
    """Every change with `min_version <= _commit_version <= max_version`, pre-images removed.

    No de-duplication: repeated rows stay repeated and unknown change types stay.
    """
    try:
        ranged = feed.where(F.col(COMMIT_VERSION).between(F.lit(min_version), F.lit(max_version)))
        return drop_preimages(ranged)
    except Exception as err:
        raise ChangeReadError(f"cannot read changes {min_version}..{max_version}: {err}") from err


def changes_by_timestamp(
    feed: DataFrame,
    min_ts: _dt.datetime | str,
    max_ts: _dt.datetime | str,
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Every change committed in `[min_ts, max_ts]`, both inclusive, pre-images removed.

    Text bounds are read as UTC. `partitions` redistributes the result when a
    caller wants a fixed task count; by default the scan's partitioning is kept.
    """
    try:
        ranged = feed.where(F.col(COMMIT_TIMESTAMP).between(utc_literal(min_ts), utc_literal(max_ts)))
        out = drop_preimages(ranged)
        return out.repartition(partitions) if partitions else out
    except Exception as err:
        raise ChangeReadError(f"cannot read changes {min_ts}..{max_ts}: {err}") from err


def read_snapshot(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """A whole table for a full refresh: a catalog name or a path."""
    if "/" in source or source.endswith(f".{fmt}"):
        return spark.read.format(fmt).load(source)
    return spark.read.table(source)
