"""Jobs over commit history and checkpoints: bounds, pending work and checkpoint updates."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.functions.timeutil import parse_utc
from tidewater.jobs.finvault import ACCOUNTS, DATABASE_DESTINATION, FILE_DESTINATION, lake, middle_range
from tidewater.operators import ranges
from tidewater.operators.changes import COMMIT_VERSION, drop_preimages
from tidewater.sinks.jdbc import write_partitions
from tidewater.sources import checkpoints as ck
from tidewater.sources.lake import work_dir

#: When the exports of `save_checkpoints_concurrently` finish.
YEAR_END = "2026-12-31T23:59:59Z"


def version_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest committed version of each configured export table."""
    lk = lake(spark, root)
    return ranges.version_bounds(lk.table("export_targets"), lk.table("table_history"))


def commit_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest commit time of the accounts table over the middle version range."""
    lk = lake(spark, root)
    lo, hi = middle_range(lk.table("account_feed"))
    return ranges.commit_time_bounds(lk.table("table_history"), ACCOUNTS, lo, hi)


def last_processed_version(spark: SparkSession, root: str) -> DataFrame:
    """Highest commit version in the middle-range batch of account changes."""
    feed = lake(spark, root).table("account_feed")
    lo, hi = middle_range(feed)
    batch = drop_preimages(feed.where(F.col(COMMIT_VERSION).between(lo, hi)))
    return ranges.last_processed_version(batch)


def pending_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Versions each configured table still has to export to files, and where the window starts."""
    lk = lake(spark, root)
    planned = ranges.pending_ranges(
        lk.table("export_targets"), lk.table("table_history"), lk.table("export_status"), FILE_DESTINATION
    )
    return planned.select("source_table", "min_version", "max_version", "start_date")


def lookup_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """The saved export version and last run date of the accounts table."""
    return ck.lookup_checkpoint(lake(spark, root).table("export_status"), ACCOUNTS, FILE_DESTINATION)


def read_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """The file-export checkpoint table with its fixed columns."""
    return ck.read_checkpoints(spark, lake(spark, root).path("export_status"))


def upsert_timestamp_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Sync checkpoints after every work-list table is recorded at its window end."""
    lk = lake(spark, root)
    tasks = lk.table("sync_tasks")
    updates = tasks.select(
        F.col("source_table").alias("table_name"),
        F.lit(DATABASE_DESTINATION).alias("destination_type"),
        parse_utc(F.col("max_ts")).alias("latest_updated_timestamp"),
    )
    return ck.upsert_timestamp_checkpoint(lk.table("load_status"), updates)


def export_lag(spark: SparkSession, root: str) -> DataFrame:
    """How many versions, and how many hours, each configured file export is behind."""
    lk = lake(spark, root)
    return ranges.export_lag(lk.table("export_targets"), lk.table("table_history"), lk.table("export_status"),
                             FILE_DESTINATION)


def save_checkpoints_concurrently(spark: SparkSession, root: str) -> DataFrame:
    """The export checkpoints after every configured table's export, all done at once, saved its own."""
    lk = lake(spark, root)
    store = ck.CheckpointStore(spark, f"{work_dir(spark, 'save_checkpoints')}/export_status", seed=lk.path("export_status"))
    finished = ranges.version_bounds(lk.table("export_targets"), lk.table("table_history")).where("max_version IS NOT NULL")
    done = parse_utc(F.lit(YEAR_END)).alias("last_run_time")

    def save(export) -> None:
        own = ck.version_update(spark, [(export["source_table"], FILE_DESTINATION, export["max_version"], None)])
        store.save_versions(own.select(*ck.PAIR, "last_processed_version", done), forward_only=True)

    with ThreadPoolExecutor(2) as exports:
        list(exports.map(save, finished.collect()))  # one row per configured table; a save that failed raises here
    return store.read()


def size_for_write(spark: SparkSession, root: str) -> DataFrame:
    """Writer count a database load of each of three tables would use, from its row count."""
    lk = lake(spark, root)
    rows = []
    for name in ("account_feed", "holding_feed", "account_current"):
        n = lk.table(name).count()
        rows.append((name, n, write_partitions(n)))
    schema = StructType([StructField("table_name", StringType()), StructField("rows", LongType()),
                         StructField("partitions", LongType())])
    return spark.createDataFrame(rows, schema)


VERSION_BOUNDS_SQL = """
SELECT t.source_table, min(h.version) AS min_version, max(h.version) AS max_version
FROM export_targets t LEFT JOIN table_history h ON h.table_name = t.source_table
GROUP BY t.source_table
"""

COMMIT_TIME_BOUNDS_SQL = """
SELECT min("timestamp") AS min_ts, max("timestamp") AS max_ts FROM table_history
WHERE table_name = 'finvault.silver.accounts'
  AND version BETWEEN (SELECT max(_commit_version) // 4 FROM account_feed)
                  AND (SELECT max(_commit_version) // 2 FROM account_feed)
"""

LAST_PROCESSED_VERSION_SQL = """
SELECT max(_commit_version) AS last_processed_version FROM account_feed
WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage'
  AND _commit_version BETWEEN (SELECT max(_commit_version) // 4 FROM account_feed)
                          AND (SELECT max(_commit_version) // 2 FROM account_feed)
"""

PENDING_RANGES_SQL = """
WITH h AS (SELECT table_name, min(version) AS h_min, max(version) AS h_max, min("timestamp") AS h_first
           FROM table_history GROUP BY 1),
c AS (SELECT table_name, arg_max(last_processed_version, last_run_time) AS l, max(last_run_time) AS run
      FROM export_status WHERE destination_type = 's3' GROUP BY 1)
SELECT t.source_table,
  CASE WHEN c.l IS NULL THEN h.h_min ELSE c.l + 1 END AS min_version,
  h.h_max AS max_version,
  CASE WHEN c.run IS NOT NULL THEN CAST(c.run AS DATE) WHEN c.l IS NULL THEN CAST(h.h_first AS DATE) END AS start_date
FROM export_targets t JOIN h ON h.table_name = t.source_table LEFT JOIN c ON c.table_name = t.source_table
WHERE c.l IS NULL OR c.l < h.h_max
"""

LOOKUP_CHECKPOINT_SQL = """
SELECT last_processed_version, CAST(last_run_time AS DATE) AS last_run_date FROM export_status
WHERE table_name = 'finvault.silver.accounts' AND destination_type = 's3' LIMIT 1
"""

READ_CHECKPOINTS_SQL = """
SELECT table_name, last_run_time, last_processed_version, destination_type FROM export_status
"""

UPSERT_TIMESTAMP_CHECKPOINT_SQL = """
WITH u AS (
  SELECT source_table AS table_name, 'sqlserver' AS destination_type,
         max(CASE WHEN length(max_ts) = 10 THEN CAST(max_ts || ' 00:00:00+00' AS TIMESTAMPTZ)
                  ELSE CAST(replace(replace(max_ts, 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ) END)
           AS latest_updated_timestamp
  FROM sync_tasks GROUP BY 1, 2)
SELECT table_name, latest_updated_timestamp, destination_type FROM load_status l
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.table_name = l.table_name AND u.destination_type = l.destination_type)
UNION ALL
SELECT table_name, latest_updated_timestamp, destination_type FROM u
"""

EXPORT_LAG_SQL = """
WITH c AS (SELECT table_name, arg_max(last_processed_version, last_run_time) AS saved_version,
                  max(last_run_time) AS last_run_time
           FROM export_status WHERE destination_type = 's3' GROUP BY 1),
h AS (SELECT DISTINCT table_name, version, "timestamp" FROM table_history)
SELECT t.source_table, c.saved_version, max(h.version) AS latest_version,
       count(*) FILTER (WHERE h.version IS NOT NULL AND (c.saved_version IS NULL OR h.version > c.saved_version))
         AS versions_behind,
       c.last_run_time, max(h."timestamp") AS latest_commit_time,
       greatest((epoch_us(max(h."timestamp")) - epoch_us(c.last_run_time)) / 3.6e9, 0.0) AS hours_behind
FROM export_targets t LEFT JOIN c ON c.table_name = t.source_table LEFT JOIN h ON h.table_name = t.source_table
GROUP BY t.source_table, c.saved_version, c.last_run_time
"""

SAVE_CHECKPOINTS_CONCURRENTLY_SQL = """
WITH done AS (SELECT source_table AS t, max(version) AS v FROM export_targets JOIN table_history ON table_name = source_table GROUP BY 1),
saved AS (SELECT table_name AS t, max(last_processed_version) AS v, count(*) AS n FROM export_status WHERE destination_type = 's3' GROUP BY 1),
news AS (SELECT d.t, d.v, s.n FROM done d LEFT JOIN saved s USING (t) WHERE s.v IS NULL OR s.v < d.v)
SELECT table_name,
       CASE WHEN news.t IS NULL THEN last_run_time ELSE TIMESTAMPTZ '2026-12-31 23:59:59+00' END AS last_run_time,
       CASE WHEN news.t IS NULL THEN last_processed_version ELSE news.v END AS last_processed_version, destination_type
FROM export_status LEFT JOIN news ON news.t = table_name AND destination_type = 's3'
UNION ALL
SELECT t, TIMESTAMPTZ '2026-12-31 23:59:59+00', v, 's3' FROM news WHERE n IS NULL
"""
