"""Jobs that watch the accounts feed: volume, skew, lateness, sketches and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.jobs.finvault import ACCOUNTS, lake
from tidewater.operators import monitoring as mon
from tidewater.sinks.tables import VersionedTable
from tidewater.sources.lake import work_dir


def change_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Changes per commit day and change type, with distinct accounts."""
    return mon.change_volume_by_day(lake(spark, root).table("account_feed"), "account_id")


def hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten accounts with the most change rows."""
    return mon.hot_keys(lake(spark, root).table("account_feed"), "account_id", 10)


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes committed over a day after their source event, or before it."""
    return mon.late_changes(lake(spark, root).table("account_feed"), "account_id", "updated_at")


def approx_changed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts changed per month, with exact row counts."""
    return mon.approx_changed_keys(lake(spark, root).table("account_feed"), "account_id")


def commit_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of source-to-commit lag per month."""
    return mon.commit_lag_quantiles(lake(spark, root).table("account_feed"), "updated_at")


def reconcile_feed_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions where the accounts feed and its commit history disagree."""
    lk = lake(spark, root)
    return mon.reconcile_feed_history(lk.table("account_feed"), lk.table("table_history"), ACCOUNTS)


def validate_feed(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined accounts-feed rows with their reason; clean and quarantined rows are both written as tables."""
    lk = lake(spark, root)
    history = lk.table("table_history").where(F.col("table_name") == F.lit(ACCOUNTS)).select("version")
    work = work_dir(spark, "validate_feed")
    labelled = VersionedTable(spark, f"{work}/labelled/account_feed")
    labelled.write(mon.label_feed(lk.table("account_feed"), "account_id", history))
    clean, quarantined = mon.split_labelled(labelled.read())
    VersionedTable(spark, f"{work}/clean/account_feed").write(clean)
    table = VersionedTable(spark, f"{work}/quarantine/account_feed")
    table.write(quarantined)
    return table.read()


def quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per quarantine reason of the accounts feed."""
    lk = lake(spark, root)
    history = lk.table("table_history").where(F.col("table_name") == F.lit(ACCOUNTS)).select("version")
    return mon.reason_counts(mon.label_feed(lk.table("account_feed"), "account_id", history))


CHANGE_VOLUME_BY_DAY_SQL = """
SELECT CAST(_commit_timestamp AS DATE) AS day, _change_type AS change_type, count(*) AS rows,
       count(DISTINCT account_id) AS keys
FROM account_feed GROUP BY 1, 2
"""

HOT_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, account_id) AS INTEGER) AS rank, account_id, changes
FROM (SELECT account_id, count(*) AS changes FROM account_feed WHERE account_id IS NOT NULL GROUP BY 1)
ORDER BY changes DESC, account_id LIMIT 10
"""

LATE_CHANGES_SQL = """
SELECT account_id, _change_type, _commit_version, _commit_timestamp, updated_at,
       epoch_us(_commit_timestamp) - epoch_us(updated_at) AS lag_us
FROM account_feed
WHERE updated_at IS NOT NULL
  AND (epoch_us(_commit_timestamp) - epoch_us(updated_at) > 86400000000
       OR epoch_us(_commit_timestamp) - epoch_us(updated_at) < 0)
"""

RECONCILE_FEED_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT version, "timestamp" AS history_time, operation FROM table_history
           WHERE table_name = 'finvault.silver.accounts'),
f AS (SELECT _commit_version AS version, max(_commit_timestamp) AS feed_time FROM account_feed GROUP BY 1),
j AS (SELECT coalesce(f.version, h.version) AS version, f.feed_time, h.history_time, h.operation
      FROM f FULL OUTER JOIN h ON f.version = h.version)
SELECT version,
  CASE WHEN operation IS NULL THEN 'feed_only'
       WHEN feed_time IS NULL THEN 'empty_data_commit'
       ELSE 'time_mismatch' END AS issue,
  feed_time, history_time
FROM j
WHERE operation IS NULL
   OR (feed_time IS NULL AND operation IN ('WRITE', 'MERGE', 'UPDATE', 'DELETE', 'STREAMING UPDATE'))
   OR (feed_time IS NOT NULL AND feed_time IS DISTINCT FROM history_time)
"""

QUARANTINE_COUNTS_SQL_TEMPLATE = "SELECT reason, count(*) AS rows FROM ({validate}) GROUP BY reason"

VALIDATE_FEED_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, account_no, holder_name, email, status, currency, balance,
           overdraft_limit, opened_on, tags, address, list_sort(map_entries(attributes)), signature, notes,
           updated_at, _change_type, _commit_version, _commit_timestamp) AS copy_no
  FROM account_feed),
known AS (SELECT DISTINCT version FROM table_history WHERE table_name = 'finvault.silver.accounts'),
labeled AS (
  SELECT n.*, CASE
    WHEN account_id IS NULL THEN 'null_key'
    WHEN _change_type IS NULL THEN 'null_change_type'
    WHEN _change_type NOT IN ('insert', 'update_preimage', 'update_postimage', 'delete', 'merge')
      THEN 'unknown_change_type'
    WHEN copy_no > 1 THEN 'repeated_row'
    WHEN _commit_version NOT IN (SELECT version FROM known) THEN 'version_not_in_history'
  END AS reason
  FROM numbered n)
SELECT * EXCLUDE (copy_no) FROM labeled WHERE reason IS NOT NULL
"""

QUARANTINE_COUNTS_SQL = QUARANTINE_COUNTS_SQL_TEMPLATE.format(validate=VALIDATE_FEED_SQL)
