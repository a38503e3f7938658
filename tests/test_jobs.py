"""Lake jobs against the test tables: expected-result SQL, sketch error bounds and export side effects."""

from __future__ import annotations

import base64
import decimal
import json
import os

import duckdb
import pytest

from tidewater.jobs import (
    checkpoint_jobs,
    compare_jobs,
    encode_jobs,
    export_jobs,
    feed_jobs,
    history_jobs,
    monitor_jobs,
    report_jobs,
    sync_jobs,
)
from tidewater.testing import compare_with_sql, lake_tables

EXACT = decimal.Context(prec=60)

PAIRS = [
    (feed_jobs.latest_changes, feed_jobs.LATEST_CHANGES_SQL),
    (feed_jobs.latest_changes_composite, feed_jobs.LATEST_CHANGES_COMPOSITE_SQL),
    (feed_jobs.latest_changes_keep_ties, feed_jobs.LATEST_CHANGES_KEEP_TIES_SQL),
    (feed_jobs.latest_changes_null_safe, feed_jobs.LATEST_CHANGES_NULL_SAFE_SQL),
    (feed_jobs.last_commit_per_key, feed_jobs.LAST_COMMIT_PER_KEY_SQL),
    (feed_jobs.apply_changes, feed_jobs.APPLY_CHANGES_SQL),
    (feed_jobs.apply_few_changes, feed_jobs.APPLY_CHANGES_SQL),
    (feed_jobs.state_as_of_version, feed_jobs.STATE_AS_OF_VERSION_SQL),
    (feed_jobs.key_history_intervals, feed_jobs.KEY_HISTORY_INTERVALS_SQL),
    (feed_jobs.drop_preimages, feed_jobs.DROP_PREIMAGES_SQL),
    (feed_jobs.drop_change_metadata, feed_jobs.DROP_CHANGE_METADATA_SQL),
    (feed_jobs.applicable_changes, feed_jobs.APPLICABLE_CHANGES_SQL),
    (feed_jobs.changes_by_version_job, feed_jobs.CHANGES_BY_VERSION_SQL),
    (feed_jobs.changes_by_timestamp_job, feed_jobs.CHANGES_BY_TIMESTAMP_SQL),
    (feed_jobs.dedupe_feed, feed_jobs.DEDUPE_FEED_SQL),
    (feed_jobs.read_snapshot_job, feed_jobs.READ_SNAPSHOT_SQL),
    (feed_jobs.commit_history, feed_jobs.COMMIT_HISTORY_SQL),
    (feed_jobs.commit_history_from_feed, feed_jobs.COMMIT_HISTORY_FROM_FEED_SQL),
    (compare_jobs.columns_match, compare_jobs.COLUMNS_MATCH_SQL),
    (compare_jobs.columns_match_null_safe, compare_jobs.COLUMNS_MATCH_NULL_SAFE_SQL),
    (compare_jobs.columns_differ, compare_jobs.COLUMNS_DIFFER_SQL),
    (compare_jobs.changed_columns, compare_jobs.CHANGED_COLUMNS_SQL),
    (compare_jobs.align_schemas, compare_jobs.ALIGN_SCHEMAS_SQL),
    (compare_jobs.diff_snapshots, compare_jobs.DIFF_SNAPSHOTS_SQL),
    (compare_jobs.diff_similar_snapshots, compare_jobs.DIFF_SNAPSHOTS_SQL),
    (compare_jobs.reconcile_target, compare_jobs.RECONCILE_TARGET_SQL),
    (encode_jobs.binary_to_base64, encode_jobs.BINARY_TO_BASE64_SQL),
    (encode_jobs.standardize_columns, encode_jobs.STANDARDIZE_COLUMNS_SQL),
    (checkpoint_jobs.version_bounds, checkpoint_jobs.VERSION_BOUNDS_SQL),
    (checkpoint_jobs.commit_time_bounds, checkpoint_jobs.COMMIT_TIME_BOUNDS_SQL),
    (checkpoint_jobs.last_processed_version, checkpoint_jobs.LAST_PROCESSED_VERSION_SQL),
    (checkpoint_jobs.pending_ranges, checkpoint_jobs.PENDING_RANGES_SQL),
    (checkpoint_jobs.lookup_checkpoint, checkpoint_jobs.LOOKUP_CHECKPOINT_SQL),
    (checkpoint_jobs.read_checkpoints, checkpoint_jobs.READ_CHECKPOINTS_SQL),
    (checkpoint_jobs.upsert_timestamp_checkpoint, checkpoint_jobs.UPSERT_TIMESTAMP_CHECKPOINT_SQL),
    (export_jobs.incremental_export, export_jobs.INCREMENTAL_EXPORT_SQL),
    (export_jobs.partner_csv_delivery, export_jobs.PARTNER_CSV_DELIVERY_SQL),
    (export_jobs.export_net_changes, export_jobs.EXPORT_NET_CHANGES_SQL),
    (export_jobs.export_version_range, export_jobs.EXPORT_VERSION_RANGE_SQL),
    (export_jobs.export_summary, export_jobs.EXPORT_SUMMARY_SQL),
    (export_jobs.export_csv, export_jobs.EXPORT_CSV_SQL),
    (export_jobs.export_parquet, export_jobs.EXPORT_PARQUET_SQL),
    (export_jobs.export_partitioned, export_jobs.EXPORT_PARTITIONED_SQL),
    (export_jobs.export_file_names, export_jobs.EXPORT_FILE_NAMES_SQL),
    (export_jobs.export_all_tables, export_jobs.EXPORT_ALL_TABLES_SQL),
    (export_jobs.catch_up_export, export_jobs.CATCH_UP_EXPORT_SQL),
    (monitor_jobs.quarantine_counts, monitor_jobs.QUARANTINE_COUNTS_SQL),
    (checkpoint_jobs.export_lag, checkpoint_jobs.EXPORT_LAG_SQL),
    (export_jobs.net_change_summary, export_jobs.NET_CHANGE_SUMMARY_SQL),
    (monitor_jobs.change_volume_by_day, monitor_jobs.CHANGE_VOLUME_BY_DAY_SQL),
    (monitor_jobs.hot_keys, monitor_jobs.HOT_KEYS_SQL),
    (monitor_jobs.late_changes, monitor_jobs.LATE_CHANGES_SQL),
    (monitor_jobs.reconcile_feed_history, monitor_jobs.RECONCILE_FEED_HISTORY_SQL),
    (monitor_jobs.validate_feed, monitor_jobs.VALIDATE_FEED_SQL),
    (sync_jobs.sync_accounts_target, sync_jobs.SYNC_ACCOUNTS_TARGET_SQL),
    (sync_jobs.sync_holdings_target, sync_jobs.SYNC_HOLDINGS_TARGET_SQL),
    (sync_jobs.sync_to_file_target, sync_jobs.SYNC_TO_FILE_TARGET_SQL),
    (sync_jobs.jdbc_merge, sync_jobs.JDBC_MERGE_SQL),
    (history_jobs.daily_balances, history_jobs.DAILY_BALANCES_SQL),
    (history_jobs.holding_changes_with_account, history_jobs.HOLDING_CHANGES_WITH_ACCOUNT_SQL),
    (history_jobs.positions_without_account, history_jobs.POSITIONS_WITHOUT_ACCOUNT_SQL),
    (history_jobs.find_lost_changes, history_jobs.FIND_LOST_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_expected_sql(spark, data_dir, scratch, job, sql):
    root = os.path.join(data_dir, "sf0.01")
    result = compare_with_sql(job(spark, root), sql, root, scratch)
    assert result["ok"], result


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_expected_sql_on_dirty_tables(spark, data_dir, scratch, job, sql):
    root = os.path.join(data_dir, "odd")
    result = compare_with_sql(job(spark, root), sql, root, scratch)
    assert result["ok"], result


@pytest.mark.parametrize("lake_name", ["sf0.01", "odd"])
def test_positions_report_names_owners_and_decodes_amounts(spark, data_dir, scratch, lake_name):
    root = os.path.join(data_dir, lake_name)
    report = report_jobs.refresh_positions_report(spark, root)
    result = compare_with_sql(report.drop("cost", "fee"), report_jobs.POSITION_OWNERS_SQL, root, scratch)
    assert result["ok"], result
    changes = feed_jobs.latest_changes_composite(spark, root).select("account_id", "asset_code", "cost_raw", "fee_b64")
    for row in report.join(changes, ["account_id", "asset_code"]).select("cost", "cost_raw", "fee", "fee_b64").collect():
        cost = None if row["cost_raw"] is None else int.from_bytes(row["cost_raw"], "big", signed=True)
        fee = None if row["fee_b64"] is None else int.from_bytes(base64.b64decode(row["fee_b64"]), "big")
        assert (None if row["cost"] is None else int(row["cost"].scaleb(4, EXACT))) == cost
        assert (None if row["fee"] is None else int(row["fee"].scaleb(2, EXACT))) == fee


def test_typed_csv_keeps_marks_line_breaks_and_blanks(spark, scratch):
    from tidewater.sinks import files

    # Made up for the test: text that CSV could mistake for its own marks.
    texts = ["a;b", "it's", "''", "back\\", "\\'", "two\nlines", " blanks ", "", None, '"']
    rows = spark.createDataFrame([(i, t, [t, "x"], {"k": t}, (t or "").encode()) for i, t in enumerate(texts)],
                                 "n int, t string, l array<string>, m map<string,string>, b binary")
    options = export_jobs.PARTNER_CSV
    done = files.export_single_file(rows, f"{scratch}/texts.csv", "csv", options=options)
    back = files.read_typed_csv(spark, done.path, rows.schema, options)
    assert sorted(back.collect(), key=lambda r: r["n"]) == rows.orderBy("n").collect()


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, path in lake_tables(os.path.join(data_dir, "sf0.01")).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def test_approx_changed_keys_within_five_percent(spark, data_dir):
    got = {r["month"]: r for r in monitor_jobs.approx_changed_keys(spark, os.path.join(data_dir, "sf0.01")).collect()}
    exact = duck(data_dir, "SELECT CAST(date_trunc('month', _commit_timestamp) AS DATE), count(DISTINCT account_id), "
                           "count(*) FROM account_feed WHERE account_id IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for month, keys, rows in exact:
        assert abs(got[month]["keys_estimate"] - keys) <= 0.05 * keys
        assert got[month]["rows"] == rows


def test_lag_quantiles_are_observed_values_of_the_right_rank(spark, data_dir):
    got = monitor_jobs.commit_lag_quantiles(spark, os.path.join(data_dir, "sf0.01")).collect()
    lags = duck(data_dir, "SELECT CAST(date_trunc('month', _commit_timestamp) AS DATE), "
                          "(epoch_us(_commit_timestamp) - epoch_us(updated_at)) / 1e6 FROM account_feed "
                          "WHERE updated_at IS NOT NULL")
    by_month = {}
    for month, lag in lags:
        by_month.setdefault(month, []).append(lag)
    for row in got:
        values = sorted(by_month[row["month"]])
        n = len(values)
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            assert any(abs(v - x) < 1e-6 for x in values)
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_incremental_export_writes_one_file_and_advances(spark, data_dir, scratch):
    from tidewater.jobs.finvault import ACCOUNTS, lake
    from tidewater.plans import export as ex
    from tidewater.sources.checkpoints import CheckpointStore, saved_version

    root = os.path.join(data_dir, "sf0.01")
    lk = lake(spark, root)
    store = CheckpointStore(spark, f"{scratch}/ckpt", seed=lk.path("export_status"))
    folder = f"{scratch}/exports/silver/accounts"
    first = ex.incremental_export(lk.table("account_feed"), lk.table("table_history"), store, ACCOUNTS, folder)
    assert first.status == "exported" and len(os.listdir(folder)) == 1
    assert saved_version(store.read(), ACCOUNTS, "s3") == first.max_version
    with open(first.path) as fh:
        assert len(json.load(fh)) == first.rows
    again = ex.incremental_export(lk.table("account_feed"), lk.table("table_history"), store, ACCOUNTS, folder)
    assert again.status == "up_to_date" and len(os.listdir(folder)) == 1


def test_failed_write_leaves_checkpoint(spark, data_dir, scratch):
    from tidewater.jobs.finvault import ACCOUNTS, lake
    from tidewater.plans import export as ex
    from tidewater.sources.checkpoints import CheckpointStore, saved_version

    root = os.path.join(data_dir, "sf0.01")
    lk = lake(spark, root)
    store = CheckpointStore(spark, f"{scratch}/ckpt", seed=lk.path("export_status"))
    before = saved_version(store.read(), ACCOUNTS, "s3")
    with pytest.raises(Exception):
        ex.incremental_export(lk.table("account_feed"), lk.table("table_history"), store, ACCOUNTS,
                              f"{scratch}/out", fmt="xml")
    assert saved_version(store.read(), ACCOUNTS, "s3") == before


def test_catch_up_runs_cover_the_range(spark, data_dir):
    rows = export_jobs.catch_up_export(spark, os.path.join(data_dir, "sf0.01")).orderBy("run_no").collect()
    assert rows[0]["min_version"] == 432 and rows[-1]["max_version"] == 719
    for a, b in zip(rows, rows[1:]):
        assert b["min_version"] == a["max_version"] + 1
        assert a["max_version"] - a["min_version"] + 1 <= 71
