"""Checkpoint tables: how far each table has been exported or synced.

Two fixed layouts exist. File exports remember a version per (table,
destination); database syncs remember a commit time per (table, destination).
Both are small tables with one row per pair, stored as versioned Parquet so
an update never disturbs a reader. Updates are set-based: many tables are
checkpointed in one write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidewater.functions.timeutil import utc_date
from tidewater.sinks.tables import VersionedTable, read_table

VERSION_CHECKPOINT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("last_run_time", TimestampType(), True),
    StructField("last_processed_version", LongType(), True),
    StructField("destination_type", StringType(), False),
])

TIMESTAMP_CHECKPOINT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("latest_updated_timestamp", TimestampType(), True),
    StructField("destination_type", StringType(), False),
])

PAIR = ["table_name", "destination_type"]


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_checkpoints(spark: SparkSession, path: str, schema: StructType = VERSION_CHECKPOINT_SCHEMA) -> DataFrame:
    """Every checkpoint row, with exactly the columns of `schema`.

    A missing table is created empty and reads as no rows.
    """
    df = read_table(spark, path)
    if df is None:
        empty = spark.createDataFrame([], schema)
        VersionedTable(spark, path).write(empty)
        return empty
    return _conform(df, schema)


def lookup_checkpoint(checkpoints: DataFrame, table_name: str, destination: str) -> DataFrame:
    """The saved version and last run date of one (table, destination), or no row."""
    hit = checkpoints.where((F.col("table_name") == F.lit(table_name)) & (F.col("destination_type") == F.lit(destination)))
    return hit.select("last_processed_version", utc_date(F.col("last_run_time")).alias("last_run_date")).limit(1)


def saved_version(checkpoints: DataFrame, table_name: str, destination: str) -> int | None:
    """Driver-side value of the saved version for one pair (None when absent or null)."""
    row = lookup_checkpoint(checkpoints, table_name, destination).first()
    return None if row is None else row["last_processed_version"]


def upsert_version_checkpoint(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply version updates `(table_name, destination_type, last_processed_version, last_run_time)`.

    Updates with a null version change nothing. Each remaining update replaces
    version and run time in every existing row of its pair, or adds a row.
    When a pair is updated twice, the later run wins, and one without a run time loses.
    """
    live = updates.where(F.col("last_processed_version").isNotNull())
    latest = live.groupBy(*PAIR).agg(
        F.max(F.struct("last_run_time", "last_processed_version")).alias("u")
    )
    merged = existing.join(latest, PAIR, "left").select(
        "table_name",
        F.when(F.col("u").isNotNull(), F.col("u.last_run_time")).otherwise(F.col("last_run_time")).alias("last_run_time"),
        F.when(F.col("u").isNotNull(), F.col("u.last_processed_version"))
        .otherwise(F.col("last_processed_version")).alias("last_processed_version"),
        "destination_type",
    )
    added = latest.join(existing.select(*PAIR), PAIR, "left_anti").select(
        "table_name", "u.last_run_time", "u.last_processed_version", "destination_type"
    )
    return _conform(merged.unionByName(added), VERSION_CHECKPOINT_SCHEMA)


def upsert_timestamp_checkpoint(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply time updates `(table_name, destination_type, latest_updated_timestamp)`.

    Every existing row of an updated pair is replaced by one row with the new
    time; new pairs are added; when a pair is updated twice the latest time wins.
    """
    latest = updates.groupBy(*PAIR).agg(F.max("latest_updated_timestamp").alias("latest_updated_timestamp"))
    kept = existing.join(latest.select(*PAIR), PAIR, "left_anti")
    return _conform(kept.unionByName(latest.select(*kept.columns)), TIMESTAMP_CHECKPOINT_SCHEMA)


def pending_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """The version updates whose pair has neither their version nor a higher one yet."""
    saved = existing.groupBy(*PAIR).agg(F.max("last_processed_version").alias("saved"))
    ahead = F.coalesce(F.col("saved") >= F.col("last_processed_version"), F.lit(False))
    return updates.join(saved, PAIR, "left").where(~ahead).drop("saved")


class CheckpointStore:
    """A checkpoint table at a path, read and replaced as a whole.

    `seed` names an existing checkpoint table to start from when `path` holds
    none yet, such as the table an earlier deployment kept elsewhere.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType = VERSION_CHECKPOINT_SCHEMA,
                 seed: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.seed = seed

    def _seeded(self) -> DataFrame | None:
        seeded = None if self.seed is None else read_table(self.spark, self.seed)
        return None if seeded is None else _conform(seeded, self.schema)

    def read(self) -> DataFrame:
        seeded = None if VersionedTable(self.spark, self.path).exists() else self._seeded()
        return read_checkpoints(self.spark, self.path, self.schema) if seeded is None else seeded

    def _save(self, upsert: Callable[[DataFrame], DataFrame | None]) -> None:
        def change(current: DataFrame | None) -> DataFrame | None:
            existing = self._seeded() if current is None else _conform(current, self.schema)
            changed = upsert(self.spark.createDataFrame([], self.schema) if existing is None else existing)
            return None if changed is None else changed.coalesce(1)

        VersionedTable(self.spark, self.path).update(change)

    def save_versions(self, updates: DataFrame, *, forward_only: bool = False) -> None:
        """Record finished exports; the new table is complete before readers see it.

        Jobs can save at the same time: each builds on what the others saved.
        With `forward_only`, a pair that has the new version or a higher one
        already stays as it is.
        """
        def upsert(existing: DataFrame) -> DataFrame | None:
            if not forward_only:
                return upsert_version_checkpoint(existing, updates)
            news = pending_updates(existing, updates)
            settled = news.collect()  # a row per finished export
            return upsert_version_checkpoint(existing, self.spark.createDataFrame(settled, news.schema)) if settled else None

        self._save(upsert)

    def save_times(self, updates: DataFrame) -> None:
        """Record finished syncs by commit time."""
        self._save(lambda existing: upsert_timestamp_checkpoint(existing, updates))


class DatabaseCheckpointStore:
    """A checkpoint table kept in a target database (a JDBC or folder target).

    Updates are computed as a whole new table with the same set-based upserts
    and written with the target's replace, keeping the table's own columns. The
    few rows are gathered first, since replace may empty the table it was read from.
    """

    def __init__(self, target, table: str, schema: StructType = TIMESTAMP_CHECKPOINT_SCHEMA):
        self.target = target
        self.table = table
        self.schema = schema

    def read(self) -> DataFrame:
        if not self.target.exists(self.table):
            spark = SparkSession.getActiveSession()
            empty = spark.createDataFrame([], self.schema)
            self.target.replace(empty, self.table, create_table_auto=True)
            return empty
        return _conform(self.target.read(self.table), self.schema)

    def _save(self, rows: DataFrame) -> None:
        settled = rows.sparkSession.createDataFrame(rows.collect(), rows.schema)
        self.target.replace(settled, self.table, create_table_auto=False)

    def save_versions(self, updates: DataFrame) -> None:
        self._save(upsert_version_checkpoint(self.read(), updates))

    def save_times(self, updates: DataFrame) -> None:
        self._save(upsert_timestamp_checkpoint(self.read(), updates))


def version_update(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Updates `(table_name, destination_type, last_processed_version, last_run_time)` from Python values."""
    schema = StructType([
        StructField("table_name", StringType(), False),
        StructField("destination_type", StringType(), False),
        StructField("last_processed_version", LongType(), True),
        StructField("last_run_time", TimestampType(), True),
    ])
    return spark.createDataFrame(rows, schema)


def time_update(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Updates `(table_name, destination_type, latest_updated_timestamp)` from Python values."""
    schema = StructType([
        StructField("table_name", StringType(), False),
        StructField("destination_type", StringType(), False),
        StructField("latest_updated_timestamp", TimestampType(), True),
    ])
    return spark.createDataFrame(rows, schema)
