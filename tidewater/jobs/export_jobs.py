"""File-export jobs over the accounts and holdings feeds.

Every job writes under a fresh folder inside the cluster's checkpoint folder
and returns what it exported or what it found on reading its files back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.jobs.feed_jobs import ACCOUNT_ROW_ORDER_SQL
from tidewater.jobs.finvault import ACCOUNT_KEYS, ACCOUNTS, FEEDS, HOLDINGS, lake, middle_range, top_version
from tidewater.operators.changes import COMMIT_VERSION, drop_change_metadata, drop_preimages
from tidewater.plans import export as ex
from tidewater.sinks import files
from tidewater.sinks.fs import FileSystem
from tidewater.sources.checkpoints import CheckpointStore
from tidewater.sources.lake import work_dir

UTC = _dt.timezone.utc


def _store(spark: SparkSession, root: str, work: str) -> CheckpointStore:
    lk = lake(spark, root)
    return CheckpointStore(spark, f"{work}/checkpoints/export_status", seed=lk.path("export_status"))


def _middle_batch(feed: DataFrame) -> DataFrame:
    lo, hi = middle_range(feed)
    return drop_preimages(feed.where(F.col(COMMIT_VERSION).between(lo, hi)))


def incremental_export(spark: SparkSession, root: str) -> DataFrame:
    """Export accounts changes committed since the last file export to one JSON array file."""
    lk = lake(spark, root)
    work = work_dir(spark, "incremental_export")
    feed = lk.table("account_feed")
    store = _store(spark, root, work)
    outcome = ex.incremental_export(feed, lk.table("table_history"), store, ACCOUNTS,
                                    f"{work}/exports/silver/accounts", fmt="json")
    if outcome.status != "exported":
        return drop_change_metadata(feed).limit(0)
    return ex.exported_rows(feed, outcome.min_version, outcome.max_version)


#: How a partner wants its CSV: no header, quotes doubled inside quoted text, times to the microsecond.
PARTNER_CSV = {
    "sep": ";",
    "quote": "'",
    "escape": "'",
    "emptyValue": "''",
    "header": "false",
    "compression": "gzip",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def partner_csv_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Pending accounts changes as one gzip CSV file in a partner's own dialect, read back with its types."""
    lk = lake(spark, root)
    work = f"{work_dir(spark, 'partner_csv_delivery')}.har"  # so named, it can show the file's pieces to many tasks
    feed = lk.table("account_feed")
    outcome = ex.incremental_export(feed, lk.table("table_history"), _store(spark, root, work), ACCOUNTS,
                                    f"{work}/exports/partner/accounts", fmt="csv", options=PARTNER_CSV)
    rows = drop_change_metadata(feed)
    if outcome.status != "exported":
        return rows.limit(0)
    return files.read_typed_csv(spark, outcome.path, rows.schema, PARTNER_CSV, pieces=outcome.pieces, archive=work)


def export_net_changes(spark: SparkSession, root: str) -> DataFrame:
    """Export each account's last change in the pending range, keeping the change type."""
    lk = lake(spark, root)
    work = work_dir(spark, "export_net_changes")
    feed = lk.table("account_feed")
    store = _store(spark, root, work)
    outcome = ex.incremental_export(feed, lk.table("table_history"), store, ACCOUNTS,
                                    f"{work}/exports/silver/accounts", fmt="json", net=True, keys=ACCOUNT_KEYS)
    net_columns = [c for c in feed.columns if c != "_commit_timestamp"]
    if outcome.status != "exported":
        return feed.select(*net_columns).limit(0)
    return ex.export_batch(feed, outcome.min_version, outcome.max_version, net=True,
                           keys=ACCOUNT_KEYS).select(*net_columns)


def net_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many accounts a merge of the pending range would insert or update, and delete."""
    lk = lake(spark, root)
    feed = lk.table("account_feed")
    planned = ex.pending_range(lk.table("table_history"), lk.table("export_status"), ACCOUNTS)
    if planned is None:
        return spark.createDataFrame([], "change_type string, keys bigint")
    net = ex.export_batch(feed, planned[0], planned[1], net=True, keys=ACCOUNT_KEYS)
    return net.groupBy(F.col("_change_type").alias("change_type")).agg(F.count(F.lit(1)).alias("keys"))


def export_version_range(spark: SparkSession, root: str) -> DataFrame:
    """Re-export the middle version range of accounts to one file, leaving checkpoints alone."""
    feed = lake(spark, root).table("account_feed")
    lo, hi = middle_range(feed)
    work = work_dir(spark, "export_version_range")
    ex.run_export(feed, ACCOUNTS, lo, hi, f"{work}/exports/silver/accounts", None, fmt="json",
                  file_name=f"accounts_v{lo}_to_v{hi}")
    return ex.exported_rows(feed, lo, hi)


def catch_up_export(spark: SparkSession, root: str) -> DataFrame:
    """Catch a lagging accounts export up in runs of at most a tenth of the feed's versions."""
    lk = lake(spark, root)
    work = work_dir(spark, "catch_up_export")
    feed = lk.table("account_feed")
    step = max(1, (top_version(feed) or 0) // 10)
    outcomes = ex.catch_up(feed, lk.table("table_history"), _store(spark, root, work), ACCOUNTS,
                           f"{work}/exports/silver/accounts", step, fmt="json")
    rows = [(i + 1, o.min_version, o.max_version, o.rows) for i, o in enumerate(outcomes)]
    schema = "run_no int, min_version bigint, max_version bigint, rows bigint"
    return spark.createDataFrame(rows, schema)


def export_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental export for every configured table and report each outcome."""
    lk = lake(spark, root)
    work = work_dir(spark, "export_all_tables")
    feeds = {name: lk.table(table) for name, table in FEEDS.items()}
    outcomes = ex.export_all_tables(spark, lk.table("export_targets"), lk.table("table_history"),
                                    _store(spark, root, work), feeds, f"{work}/exports", raise_on_failure=False)
    rows = [(o.source_table, o.format, o.status, o.min_version, o.max_version, o.rows) for o in outcomes]
    schema = "source_table string, format string, status string, min_version bigint, max_version bigint, rows bigint"
    return spark.createDataFrame(rows, schema)


def export_summary(spark: SparkSession, root: str) -> DataFrame:
    """What a JSON export of the middle-range batch wrote, gathered during the write."""
    feed = lake(spark, root).table("account_feed")
    work = work_dir(spark, "export_summary")
    relative = "exports/silver/accounts/accounts_run.json"
    result = files.export_single_file(_middle_batch(feed), f"{work}/{relative}", "json")
    schema = "path string, format string, record_count bigint, max_commit_version bigint"
    return spark.createDataFrame([(relative, result.format, result.record_count, result.max_commit_version)], schema)


def _holdings_history(spark: SparkSession, root: str) -> DataFrame:
    history = lake(spark, root).table("table_history")
    return history.where(F.col("table_name") == F.lit(HOLDINGS)).orderBy("version")


def export_json_array(spark: SparkSession, root: str) -> DataFrame:
    """The lines of a JSON array file holding the holdings table's commit history."""
    work = work_dir(spark, "export_json_array")
    path = f"{work}/exports/history/holdings.json"
    files.export_single_file(_holdings_history(spark, root), path, "json")
    return files.read_lines(spark, path)


def export_single_file(spark: SparkSession, root: str) -> DataFrame:
    """Export the holdings history twice under one name; exactly one file remains."""
    work = work_dir(spark, "export_single_file")
    run_time = _dt.datetime(2026, 12, 31, 23, 59, 59, tzinfo=UTC)
    prefix = "exports/silver"
    name = files.default_file_name("holdings", run_time, "full")
    fmt = files.export_format("JSON")
    for _ in range(2):
        files.export_single_file(_holdings_history(spark, root), f"{work}/{prefix}/holdings/{name}.{fmt}", fmt)
    fs = FileSystem(spark)
    rows = []
    base = fs._path(f"{work}").toString()
    for full in fs.list_files(f"{work}/{prefix}"):
        rel = full[full.index(base) + len(base) + 1:] if base in full else full
        rows.append((rel, spark.read.text(full).count()))
    return spark.createDataFrame(rows, "path string, lines bigint")


def export_empty(spark: SparkSession, root: str) -> DataFrame:
    """An empty change batch exported in each format, read back."""
    feed = lake(spark, root).table("account_feed")
    top = top_version(feed) or 0
    empty = drop_change_metadata(feed.where(F.col(COMMIT_VERSION) > F.lit(top)))
    work = work_dir(spark, "export_empty")
    fs = FileSystem(spark)
    rows = []
    for fmt in files.FORMATS:
        path = f"{work}/exports/empty/accounts.{fmt}"
        files.export_single_file(empty, path, fmt)
        if fmt == "json":
            text = fs.read_text(path)
            back = 0 if text.strip() == "[]" else files.read_export(spark, path, fmt, empty.schema).count()
            rows.append((fmt, back, text))
        elif fmt == "csv":
            text = fs.read_text(path)
            back = files.read_export(spark, path, fmt).count()
            rows.append((fmt, back, text.splitlines()[0] if text else None))
        else:
            back_df = spark.read.parquet(path)
            if [(f.name, f.dataType) for f in back_df.schema.fields] != [(f.name, f.dataType) for f in empty.schema.fields]:
                raise RuntimeError("empty Parquet export lost its schema")
            rows.append((fmt, back_df.count(), None))
    return spark.createDataFrame(rows, "format string, rows bigint, first_line string")


CSV_COLUMNS = ["account_id", "account_no", "holder_name", "email", "status", "balance", "notes"]


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Middle-range account changes written as CSV and read back as text."""
    feed = lake(spark, root).table("account_feed")
    batch = _middle_batch(feed).select(*CSV_COLUMNS)
    work = f"{work_dir(spark, 'export_csv')}.har"  # so named, it can show the file's pieces to many tasks
    path = f"{work}/exports/silver/accounts/accounts.csv"
    written = files.export_single_file(batch, path, "csv")
    text_schema = StructType([StructField(c, StringType()) for c in CSV_COLUMNS])
    return files.read_csv_pieces(spark, path, written.pieces, work, text_schema)


def export_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Middle-range holdings changes written in parallel as a Parquet folder and read back."""
    feed = lake(spark, root).table("holding_feed")
    batch = drop_change_metadata(_middle_batch(feed))
    work = work_dir(spark, "export_parquet")
    path = f"{work}/exports/silver/holdings"
    files.export_partitioned(batch, path, "parquet")
    return spark.read.parquet(path)


def export_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Middle-range account changes exported as a folder partitioned by change type and currency."""
    feed = lake(spark, root).table("account_feed")
    batch = _middle_batch(feed)
    work = work_dir(spark, "export_partitioned")
    path = f"{work}/exports/silver/accounts_by_type"
    by = "_change_type, currency"
    files.export_partitioned(batch, path, "parquet", partition_by=by, file_count=2)
    return files.read_partitioned(spark, path, batch.schema, by)


def export_file_names(spark: SparkSession, root: str) -> DataFrame:
    """The file each configured export would write at 2026-06-07 02:00 UTC."""
    lk = lake(spark, root)
    run_time = _dt.datetime(2026, 6, 7, 2, 0, 0, tzinfo=UTC)
    return ex.export_file_names(lk.table("export_targets"), lk.table("export_status"), run_time)


EXPORT_VERSION_RANGE_SQL = """
SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp) FROM account_feed
WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage'
  AND _commit_version BETWEEN (SELECT max(_commit_version) // 4 FROM account_feed)
                          AND (SELECT max(_commit_version) // 2 FROM account_feed)
"""

_PENDING_ACCOUNTS_SQL = """
WITH h AS (SELECT min(version) AS h_min, max(version) AS h_max FROM table_history
           WHERE table_name = 'finvault.silver.accounts'),
c AS (SELECT max(last_processed_version) AS l FROM export_status
      WHERE table_name = 'finvault.silver.accounts' AND destination_type = 's3'),
r AS (SELECT CASE WHEN c.l IS NULL THEN h.h_min ELSE c.l + 1 END AS lo, h.h_max AS hi FROM h, c
      WHERE h.h_max IS NOT NULL AND (c.l IS NULL OR c.l < h.h_max))
"""

INCREMENTAL_EXPORT_SQL = _PENDING_ACCOUNTS_SQL + """
SELECT f.* EXCLUDE (_change_type, _commit_version, _commit_timestamp) FROM account_feed f, r
WHERE f._change_type IS NOT NULL AND f._change_type <> 'update_preimage' AND f._commit_version BETWEEN r.lo AND r.hi
"""

EXPORT_NET_CHANGES_SQL = _PENDING_ACCOUNTS_SQL + f""",
ranked AS (
  SELECT f.*, row_number() OVER (
    PARTITION BY account_id
    ORDER BY _commit_version DESC, (_change_type <> 'delete') DESC,
             (_change_type IN ('insert', 'delete', 'update_postimage', 'merge')) DESC,
             _commit_timestamp DESC, {ACCOUNT_ROW_ORDER_SQL}) AS rn
  FROM account_feed f, r
  WHERE f._change_type IS NOT NULL AND f._change_type <> 'update_preimage' AND f.account_id IS NOT NULL
    AND f._commit_version BETWEEN r.lo AND r.hi)
SELECT * EXCLUDE (rn, _commit_timestamp) FROM ranked
WHERE rn = 1 AND _change_type IN ('insert', 'delete', 'update_postimage', 'merge')
"""

EXPORT_CSV_SQL = """
SELECT CAST(account_id AS VARCHAR) AS account_id, account_no, holder_name, email, status,
       CAST(balance AS VARCHAR) AS balance, notes
FROM account_feed
WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage'
  AND _commit_version BETWEEN (SELECT max(_commit_version) // 4 FROM account_feed)
                          AND (SELECT max(_commit_version) // 2 FROM account_feed)
"""

EXPORT_PARQUET_SQL = """
SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp) FROM holding_feed
WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage'
  AND _commit_version BETWEEN (SELECT max(_commit_version) // 4 FROM holding_feed)
                          AND (SELECT max(_commit_version) // 2 FROM holding_feed)
"""

EXPORT_PARTITIONED_SQL = """
SELECT * FROM account_feed
WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage'
  AND _commit_version BETWEEN (SELECT max(_commit_version) // 4 FROM account_feed)
                          AND (SELECT max(_commit_version) // 2 FROM account_feed)
"""

EXPORT_SUMMARY_SQL = """
SELECT 'exports/silver/accounts/accounts_run.json' AS path, 'json' AS format,
       count(*) AS record_count, max(_commit_version) AS max_commit_version
FROM account_feed
WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage'
  AND _commit_version BETWEEN (SELECT max(_commit_version) // 4 FROM account_feed)
                          AND (SELECT max(_commit_version) // 2 FROM account_feed)
"""


def scheduled_group_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every 2026 run of each export schedule group: the versions and feed rows it exports."""
    from tidewater.plans.schedule import plan_group_runs

    lk = lake(spark, root)
    counts = None
    for table, name in FEEDS.items():
        per_version = drop_preimages(lk.table(name)).groupBy(F.col(COMMIT_VERSION).alias("version")).agg(
            F.count(F.lit(1)).alias("rows")).withColumn("source_table", F.lit(table))
        counts = per_version if counts is None else counts.unionByName(per_version)
    start, end = _dt.datetime(2026, 1, 1, tzinfo=UTC), _dt.datetime(2027, 1, 1, tzinfo=UTC)
    return plan_group_runs(spark, lk.table("export_targets"), lk.table("table_history"), lk.table("export_status"),
                           counts, start, end)


EXPORT_FILE_NAMES_SQL = """
WITH c AS (SELECT table_name, max(last_run_time) AS run FROM export_status WHERE destination_type = 's3' GROUP BY 1),
t AS (
  SELECT e.*, regexp_extract(e.source_table, '[^.]+$') AS short,
         CASE WHEN e.output_format IS NULL THEN 'parquet'
              WHEN lower(e.output_format) IN ('json', 'csv', 'parquet') THEN lower(e.output_format) END AS ext,
         c.run
  FROM export_targets e LEFT JOIN c ON c.table_name = e.source_table)
SELECT source_table,
  CASE WHEN ext IS NOT NULL THEN prefix || '/' || short || '/' ||
    CASE WHEN file_name_style = 'weekly_report' AND environment IS NOT NULL
         THEN 'weekly_report_' || strftime(coalesce(CAST(run AS DATE), DATE '2026-01-01'), '%Y-%m-%d')
              || '_to_2026-06-07_east_' || environment
         ELSE short || '_20260607T020000Z' || coalesce('_' || suffix, '') END
    || '.' || ext END AS path
FROM t
"""

EXPORT_ALL_TABLES_SQL = """
WITH h AS (SELECT table_name, min(version) AS mn, max(version) AS mx FROM table_history GROUP BY 1),
c AS (SELECT table_name, arg_max(last_processed_version, last_run_time) AS l
      FROM export_status WHERE destination_type = 's3' GROUP BY 1),
p AS (
  SELECT t.source_table,
         CASE WHEN t.output_format IS NULL THEN 'parquet'
              WHEN lower(trim(t.output_format)) IN ('json', 'csv', 'parquet') THEN lower(trim(t.output_format)) END AS fmt,
         h.mn, h.mx, c.l
  FROM export_targets t LEFT JOIN h ON h.table_name = t.source_table LEFT JOIN c ON c.table_name = t.source_table),
s AS (
  SELECT *, CASE WHEN fmt IS NULL THEN 'invalid_format' WHEN mx IS NULL THEN 'no_history'
                 WHEN l IS NOT NULL AND l >= mx THEN 'up_to_date'
                 WHEN source_table NOT IN ('finvault.silver.accounts', 'finvault.silver.holdings') THEN 'no_feed'
                 ELSE 'exported' END AS status,
            coalesce(l + 1, mn) AS lo
  FROM p)
SELECT source_table, fmt AS format, status,
  CASE WHEN status IN ('no_feed', 'exported') THEN lo END AS min_version,
  CASE WHEN status IN ('no_feed', 'exported') THEN mx END AS max_version,
  CASE WHEN status = 'exported' AND source_table = 'finvault.silver.accounts' THEN
         (SELECT count(*) FROM account_feed f WHERE f._change_type IS NOT NULL
            AND f._change_type <> 'update_preimage' AND f._commit_version BETWEEN s.lo AND s.mx)
       WHEN status = 'exported' THEN
         (SELECT count(*) FROM holding_feed f WHERE f._change_type IS NOT NULL
            AND f._change_type <> 'update_preimage' AND f._commit_version BETWEEN s.lo AND s.mx)
       ELSE 0 END AS rows
FROM s
"""

CATCH_UP_EXPORT_SQL = """
WITH h AS (SELECT min(version) AS mn, max(version) AS mx FROM table_history
           WHERE table_name = 'finvault.silver.accounts'),
c AS (SELECT max(last_processed_version) AS l FROM export_status
      WHERE table_name = 'finvault.silver.accounts' AND destination_type = 's3'),
p AS (SELECT coalesce(c.l + 1, h.mn) AS start, h.mx AS m,
             greatest(1, (SELECT max(_commit_version) FROM account_feed) // 10) AS step
      FROM h, c WHERE h.mx IS NOT NULL AND (c.l IS NULL OR c.l < h.mx)),
r AS (SELECT CAST(k + 1 AS INTEGER) AS run_no, start + k * step AS min_version,
             least(start + k * step + step - 1, m) AS max_version
      FROM p, range(0, CAST(ceil((p.m - p.start + 1) / p.step) AS BIGINT)) t(k))
SELECT run_no, min_version, max_version,
  (SELECT count(*) FROM account_feed f WHERE f._change_type IS NOT NULL AND f._change_type <> 'update_preimage'
     AND f._commit_version BETWEEN r.min_version AND r.max_version) AS rows
FROM r
"""

NET_CHANGE_SUMMARY_SQL = EXPORT_NET_CHANGES_SQL.replace(
    "SELECT * EXCLUDE (rn, _commit_timestamp) FROM ranked", "SELECT _change_type AS change_type, count(*) AS keys FROM ranked"
) + " GROUP BY 1"

# The file holds what the JSON export of the same range holds.
PARTNER_CSV_DELIVERY_SQL = INCREMENTAL_EXPORT_SQL
