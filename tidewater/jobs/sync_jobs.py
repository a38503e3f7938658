"""Database sync and refresh jobs for the banking lake's work list.

The targets here are a folder database under the run's work folder: each
`schema.table` is a versioned Parquet table, staged and published like a
database transaction. `dbo.accounts` starts as the lake's copy of the
database table (`account_base`); other targets start empty. The same plans
run against a live database through :class:`tidewater.sinks.jdbc.JdbcTarget`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.encoding import nested_to_json
from tidewater.jobs.feed_jobs import ACCOUNT_ROW_ORDER_SQL, HOLDING_ROW_ORDER_SQL
from tidewater.jobs.finvault import ACCOUNT_KEYS, FEEDS, lake, middle_range
from tidewater.operators.changes import COMMIT_VERSION, drop_preimages, net_change_rows
from tidewater.plans import sync
from tidewater.sinks.folder_db import FolderDatabase
from tidewater.sources.checkpoints import TIMESTAMP_CHECKPOINT_SCHEMA, CheckpointStore
from tidewater.sources.lake import work_dir

ACCOUNTS_TARGET = "dbo.accounts"
HOLDINGS_TARGET = "dbo.holdings"
OUTCOME_SCHEMA = "source_table string, target_table string, status string, changes bigint"


def _setup(spark: SparkSession, root: str, job: str):
    lk = lake(spark, root)
    work = work_dir(spark, job)
    db = FolderDatabase(spark, f"{work}/database", seeds={ACCOUNTS_TARGET: lk.path("account_base")})
    store = CheckpointStore(spark, f"{work}/checkpoints/load_status", TIMESTAMP_CHECKPOINT_SCHEMA,
                            seed=lk.path("load_status"))
    feeds = {name: lk.table(table) for name, table in FEEDS.items()}
    return lk, work, db, store, feeds


def _outcomes(spark: SparkSession, outcomes) -> DataFrame:
    rows = [(o.source_table, o.target_table, o.status, o.changes) for o in outcomes]
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


def _run_sync(spark, tasks, feeds, db, store, rollback_on_error):
    try:
        return sync.sync_changes(spark, tasks, feeds, db, store, rollback_on_error=rollback_on_error)
    except sync.SyncRunError as err:
        return err.outcomes


def sync_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge every work-list table's window of net changes, committing each table on its own."""
    lk, _, db, store, feeds = _setup(spark, root, "sync_changes")
    return _outcomes(spark, _run_sync(spark, lk.table("sync_tasks"), feeds, db, store, False))


def sync_changes_atomic(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole work list in one transaction; any failing row leaves every target as before."""
    lk, _, db, store, feeds = _setup(spark, root, "sync_changes_atomic")
    return _outcomes(spark, _run_sync(spark, lk.table("sync_tasks"), feeds, db, store, True))


def _sync_one_target(spark: SparkSession, root: str, target: str, job: str) -> DataFrame:
    lk, _, db, store, feeds = _setup(spark, root, job)
    tasks = lk.table("sync_tasks").where(F.col("target_table") == F.lit(target))
    sync.sync_changes(spark, tasks, feeds, db, store, rollback_on_error=False)
    return db.read(target)


def sync_accounts_target(spark: SparkSession, root: str) -> DataFrame:
    """Contents of dbo.accounts after merging the accounts window of the work list."""
    return _sync_one_target(spark, root, ACCOUNTS_TARGET, "sync_accounts_target")


def sync_holdings_target(spark: SparkSession, root: str) -> DataFrame:
    """Contents of dbo.holdings after merging the holdings window into an empty table."""
    return _sync_one_target(spark, root, HOLDINGS_TARGET, "sync_holdings_target")


def sync_to_file_target(spark: SparkSession, root: str) -> DataFrame:
    """A Parquet folder holding accounts, merged twice with the middle range's net changes."""
    lk = lake(spark, root)
    work = work_dir(spark, "sync_to_file_target")
    feed = lk.table("account_feed")
    lo, hi = middle_range(feed)
    net = net_change_rows(feed.where(F.col(COMMIT_VERSION).between(lo, hi)), ACCOUNT_KEYS)
    db = FolderDatabase(spark, f"{work}/lake", seeds={"silver.accounts": lk.path("account_base")})
    for _ in range(2):
        db.merge(net, "silver.accounts", ACCOUNT_KEYS)
    return db.read("silver.accounts")


def jdbc_merge(spark: SparkSession, root: str) -> DataFrame:
    """The accounts table after merging the middle range's net changes through a staging table."""
    lk = lake(spark, root)
    work = work_dir(spark, "jdbc_merge")
    feed = lk.table("account_feed")
    lo, hi = middle_range(feed)
    net = net_change_rows(feed.where(F.col(COMMIT_VERSION).between(lo, hi)), ACCOUNT_KEYS)
    db = FolderDatabase(spark, f"{work}/database", seeds={ACCOUNTS_TARGET: lk.path("account_base")})
    db.merge(net, ACCOUNTS_TARGET, ACCOUNT_KEYS)
    return db.read(ACCOUNTS_TARGET)


def jdbc_append(spark: SparkSession, root: str) -> DataFrame:
    """Middle-range account changes appended to an empty table, nested values as JSON text."""
    lk = lake(spark, root)
    work = work_dir(spark, "jdbc_append")
    feed = lk.table("account_feed")
    lo, hi = middle_range(feed)
    batch = nested_to_json(drop_preimages(feed.where(F.col(COMMIT_VERSION).between(lo, hi))))
    db = FolderDatabase(spark, f"{work}/database")
    db.append(batch, "dbo.account_changes")
    return db.read("dbo.account_changes")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace every work-list target with a whole copy of its source and report each table."""
    lk, _, db, store, _ = _setup(spark, root, "full_refresh")

    def read_source(name: str):
        return lk.snapshot(name)

    try:
        outcomes = sync.full_refresh(spark, lk.table("sync_tasks"), read_source, db, store)
    except sync.RefreshRunError as err:
        outcomes = err.outcomes
    rows = [(o.source_table, o.target_table, o.status, o.rows) for o in outcomes]
    return spark.createDataFrame(rows, "source_table string, target_table string, status string, rows bigint")


SYNC_ACCOUNTS_TARGET_SQL = f"""
WITH w AS (SELECT min_ts, max_ts FROM sync_tasks WHERE target_table = 'dbo.accounts'),
ranked AS (
  SELECT f.*, row_number() OVER (
    PARTITION BY account_id
    ORDER BY _commit_version DESC, (_change_type <> 'delete') DESC,
             (_change_type IN ('insert', 'delete', 'update_postimage', 'merge')) DESC,
             _commit_timestamp DESC, {ACCOUNT_ROW_ORDER_SQL}) AS rn
  FROM account_feed f, w
  WHERE f._change_type IS NOT NULL AND f._change_type <> 'update_preimage' AND f.account_id IS NOT NULL
    AND f._commit_timestamp BETWEEN CAST(replace(replace(w.min_ts, 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ)
                                AND CAST(replace(replace(w.max_ts, 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ)),
net AS (SELECT * EXCLUDE (rn) FROM ranked
        WHERE rn = 1 AND _change_type IN ('insert', 'delete', 'update_postimage', 'merge'))
SELECT * FROM account_base WHERE account_id NOT IN (SELECT account_id FROM net)
UNION ALL
SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp) FROM net WHERE _change_type <> 'delete'
"""

SYNC_TO_FILE_TARGET_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY account_id
    ORDER BY _commit_version DESC, (_change_type <> 'delete') DESC,
             (_change_type IN ('insert', 'delete', 'update_postimage', 'merge')) DESC,
             _commit_timestamp DESC, {ACCOUNT_ROW_ORDER_SQL}) AS rn
  FROM account_feed
  WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage' AND account_id IS NOT NULL
    AND _commit_version BETWEEN (SELECT max(_commit_version) // 4 FROM account_feed)
                            AND (SELECT max(_commit_version) // 2 FROM account_feed)),
net AS (SELECT * EXCLUDE (rn) FROM ranked
        WHERE rn = 1 AND _change_type IN ('insert', 'delete', 'update_postimage', 'merge'))
SELECT * FROM account_base WHERE account_id NOT IN (SELECT account_id FROM net)
UNION ALL
SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp) FROM net WHERE _change_type <> 'delete'
"""

JDBC_MERGE_SQL = SYNC_TO_FILE_TARGET_SQL

SYNC_HOLDINGS_TARGET_SQL = f"""
WITH w AS (SELECT min_ts, max_ts FROM sync_tasks WHERE target_table = 'dbo.holdings'),
ranked AS (
  SELECT f.*, row_number() OVER (
    PARTITION BY account_id, asset_code
    ORDER BY _commit_version DESC, (_change_type <> 'delete') DESC,
             (_change_type IN ('insert', 'delete', 'update_postimage', 'merge')) DESC,
             _commit_timestamp DESC, {HOLDING_ROW_ORDER_SQL}) AS rn
  FROM holding_feed f, w
  WHERE f._change_type IS NOT NULL AND f._change_type <> 'update_preimage'
    AND f.account_id IS NOT NULL AND f.asset_code IS NOT NULL
    AND f._commit_timestamp BETWEEN CAST(replace(replace(w.min_ts, 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ)
                                AND CAST(replace(replace(w.max_ts, 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ))
SELECT * EXCLUDE (rn, _change_type, _commit_version, _commit_timestamp) FROM ranked
WHERE rn = 1 AND _change_type IN ('insert', 'update_postimage', 'merge')
"""
