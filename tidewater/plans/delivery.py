"""Deliveries: a whole change feed as one file per day, with a manifest that says what arrived.

Spark tasks write every day's file into a staging folder, and the files are
counted as written before they are renamed into place. Only then does the
manifest list them, so a delivery that stops halfway lists no unfinished file,
and running it again replaces what it had left.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.functions.encoding import JSON_OPTIONS
from tidewater.functions.timeutil import utc_date
from tidewater.operators.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    drop_change_metadata,
    drop_preimages,
)
from tidewater.plans.export import table_short_name
from tidewater.sinks.files import CSV_OPTIONS, DEFAULT_COMPRESSION, export_format, flat_for_csv, read_export
from tidewater.sinks.fs import FileSystem
from tidewater.sinks.tables import VersionedTable

MANIFEST_SCHEMA = "path string, source_table string, format string, rows bigint, first_version bigint, last_version bigint"

_DAY = "_delivery_day"


class DeliveryError(RuntimeError):
    """Files hold other row counts than the feed they were written from."""


def _write_days(rows: DataFrame, folder: str, fmt: str) -> None:
    """One file per day, each written by one task, into `folder/_delivery_day=<day>`."""
    day = F.col(_DAY)
    if fmt == "json":
        # A day's lines form one array: brackets and commas follow from a line's place.
        values = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != _DAY])
        lines = rows.select(day, F.to_json(values, JSON_OPTIONS).alias("value"))
        by_day = Window.partitionBy(_DAY).orderBy("value")
        first, last = F.lag(F.lit(1)).over(by_day).isNull(), F.lead(F.lit(1)).over(by_day).isNull()
        line = F.concat(F.when(first, "[\n").otherwise(""), F.lit("  "), F.col("value"), F.when(last, "\n]").otherwise(","))
        lines.select(day, line.alias("value")).write.partitionBy(_DAY).text(folder)
        return
    days = rows.repartition(_DAY)
    if fmt == "csv":
        flat_for_csv(days).write.partitionBy(_DAY).options(**CSV_OPTIONS).csv(folder)
    else:
        days.write.partitionBy(_DAY).option("compression", DEFAULT_COMPRESSION).parquet(folder)


def _written(spark: SparkSession, folder: str, fmt: str, columns: list[str]) -> dict[str, int]:
    """Rows of every day's file, read back from the files."""
    schema = None if fmt == "parquet" else StructType([StructField(c, StringType()) for c in (*columns, _DAY)])
    found = read_export(spark, folder, fmt, schema).groupBy(F.col(_DAY).cast("string")).count()
    return {day: n for day, n in found.collect()}


def deliver_daily_files(feed: DataFrame, source_table: str, root: str, prefix: str | None, fmt: str | None,
                        manifest: VersionedTable) -> None:
    """Write a feed's deliverable rows as `prefix/<table>/<table>_<yyyyMMdd>.<format>` under `root` and list the files.

    Pre-images and rows without a change type stay out, repeats stay in, and
    days are those of the commit in UTC. Files carry no feed columns. Several
    tables can be delivered into one manifest at the same time.
    """
    spark, fs = feed.sparkSession, FileSystem(feed.sparkSession)
    fmt, short = export_format(fmt), table_short_name(source_table)
    place = "/".join(p for p in ((prefix or "").strip("/"), short) if p)
    rows = drop_preimages(feed.where(F.col(CHANGE_TYPE).isNotNull()))
    rows = rows.withColumn(_DAY, F.date_format(utc_date(F.col(COMMIT_TIMESTAMP)), "yyyyMMdd"))
    versions = F.min(COMMIT_VERSION).alias("first_version"), F.max(COMMIT_VERSION).alias("last_version")
    # A day's figures: a small table, as long as the feed has days.
    planned = {r[_DAY]: r for r in rows.groupBy(_DAY).agg(F.count(F.lit(1)).alias("rows"), *versions).collect()}
    if not planned:
        return
    staging = f"{root.rstrip('/')}/{place}/_staging-{uuid.uuid4().hex[:12]}"
    data = drop_change_metadata(rows)
    try:
        _write_days(data, staging, fmt)
        written = _written(spark, staging, fmt, [c for c in data.columns if c != _DAY])
        if written != {day: r["rows"] for day, r in planned.items()}:
            raise DeliveryError(f"the files of {source_table} do not hold the rows they should")

        def put(day: str) -> tuple:
            (part,) = fs.list_files(f"{staging}/{_DAY}={day}")
            path, r = f"{place}/{short}_{day}.{fmt}", planned[day]
            fs.replace_file(part, f"{root.rstrip('/')}/{path}")
            return path, source_table, fmt, r["rows"], r["first_version"], r["last_version"]

        with ThreadPoolExecutor(8) as moves:
            listed = list(moves.map(put, sorted(planned)))
    finally:
        if fs.exists(staging):
            fs.delete(staging)
    news = spark.createDataFrame(listed, MANIFEST_SCHEMA).coalesce(1)
    manifest.update(lambda old: news if old is None else old.join(news, "path", "left_anti").select(news.columns).unionByName(news))
