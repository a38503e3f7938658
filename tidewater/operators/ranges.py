"""Planning what to export: version bounds, time bounds and pending ranges.

These work on the commit history and the checkpoint table for all tables at
once, so planning a run over hundreds of tables is one small Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timeutil import utc_date
from tidewater.operators.changes import COMMIT_VERSION


def version_bounds(tables: DataFrame, history: DataFrame, table_column: str = "source_table") -> DataFrame:
    """Lowest and highest committed version of each listed table; nulls when it has no history."""
    bounds = history.groupBy(F.col("table_name").alias(table_column)).agg(
        F.min("version").alias("min_version"), F.max("version").alias("max_version")
    )
    return tables.select(table_column).join(bounds, table_column, "left")


def commit_time_bounds(history: DataFrame, table_name: str, min_version: int, max_version: int) -> DataFrame:
    """Earliest and latest commit time of one table in an inclusive version range (one row)."""
    hit = history.where(
        (F.col("table_name") == F.lit(table_name)) & F.col("version").between(F.lit(min_version), F.lit(max_version))
    )
    return hit.agg(F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))


def last_processed_version(batch: DataFrame) -> DataFrame:
    """Highest commit version in a batch; null when the batch is empty (one row)."""
    return batch.agg(F.max(COMMIT_VERSION).alias("last_processed_version"))


def checkpoint_per_table(checkpoints: DataFrame, destination: str) -> DataFrame:
    """One checkpoint per table for a destination; if a pair is stored twice, its latest run counts."""
    rows = checkpoints.where(F.col("destination_type") == F.lit(destination))
    return rows.groupBy("table_name").agg(
        F.max_by(
            F.struct("last_processed_version", "last_run_time"),
            F.struct(F.col("last_run_time"), F.col("last_processed_version")),
        ).alias("ckpt")
    )


def pending_ranges(
    tables: DataFrame,
    history: DataFrame,
    checkpoints: DataFrame,
    destination: str,
    table_column: str = "source_table",
) -> DataFrame:
    """Versions not yet exported for every listed table, and the date the window starts.

    No checkpoint version: the whole history, dated from its first commit.
    Behind: from the saved version + 1 to the latest, dated from the last run.
    Up to date, or no history: no row.
    """
    h = history.groupBy(F.col("table_name").alias(table_column)).agg(
        F.min("version").alias("h_min"), F.max("version").alias("h_max"), F.min("timestamp").alias("h_first")
    )
    c = checkpoint_per_table(checkpoints, destination).withColumnRenamed("table_name", table_column)
    joined = tables.select(table_column).join(h, table_column, "inner").join(c, table_column, "left")
    saved = F.col("ckpt.last_processed_version")
    run = F.col("ckpt.last_run_time")
    planned = joined.select(
        table_column,
        F.when(saved.isNull(), F.col("h_min")).otherwise(saved + 1).alias("min_version"),
        F.col("h_max").alias("max_version"),
        F.when(run.isNotNull(), utc_date(run)).when(saved.isNull(), utc_date(F.col("h_first"))).alias("start_date"),
        saved.alias("saved_version"),
    )
    return planned.where(F.col("saved_version").isNull() | (F.col("saved_version") < F.col("max_version")))


def export_lag(tables: DataFrame, history: DataFrame, checkpoints: DataFrame, destination: str,
               table_column: str = "source_table") -> DataFrame:
    """How far each listed table's export is behind its latest commit.

    Versions behind count the history's versions after the saved one (all of
    them when nothing is saved); the time lag runs from the last export run to
    the latest commit, in hours.
    """
    c = checkpoint_per_table(checkpoints, destination).select(
        F.col("table_name").alias(table_column),
        F.col("ckpt.last_processed_version").alias("saved_version"),
        F.col("ckpt.last_run_time").alias("last_run_time"),
    )
    h = history.dropDuplicates(["table_name", "version"]).select(
        F.col("table_name").alias(table_column), "version", "timestamp")
    j = tables.select(table_column).join(c, table_column, "left").join(h, table_column, "left")
    agg = j.groupBy(table_column, "saved_version", "last_run_time").agg(
        F.max("version").alias("latest_version"),
        F.max("timestamp").alias("latest_commit_time"),
        F.count(F.when(F.col("version").isNotNull()
                       & (F.col("saved_version").isNull() | (F.col("version") > F.col("saved_version"))),
                       F.lit(1))).alias("versions_behind"),
    )
    hours = (F.unix_micros(F.col("latest_commit_time")) - F.unix_micros(F.col("last_run_time"))) / F.lit(3.6e9)
    return agg.select(table_column, "saved_version", "latest_version", "versions_behind", "last_run_time",
                      "latest_commit_time", F.greatest(hours, F.lit(0.0)).alias("hours_behind"))
