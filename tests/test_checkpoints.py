"""Commit history, checkpoints and pending ranges."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from tidewater.jobs import checkpoint_jobs
from tidewater.operators import ranges
from tidewater.sinks.tables import ConflictError, VersionedTable
from tidewater.sources import checkpoints as ck
from tidewater.testing import compare_with_sql

UTC = dt.timezone.utc
T = dt.datetime(2026, 3, 1, tzinfo=UTC)


def history(spark, versions, table="t"):
    rows = [(table, v, T + dt.timedelta(days=v)) for v in versions]
    return spark.createDataFrame(rows, "table_name string, version bigint, timestamp timestamp")


def checkpoint(spark, saved, table="t", run=T):
    rows = [] if saved is False else [(table, run, saved, "s3")]
    return spark.createDataFrame(rows, ck.VERSION_CHECKPOINT_SCHEMA)


def pending(spark, versions, saved):
    tables = spark.createDataFrame([("t",)], "source_table string")
    rows = ranges.pending_ranges(tables, history(spark, versions), checkpoint(spark, saved), "s3").collect()
    return None if not rows else (rows[0]["min_version"], rows[0]["max_version"])


def test_pending_range_cases(spark):
    assert pending(spark, range(0, 6), False) == (0, 5)
    assert pending(spark, range(2, 6), False) == (2, 5)
    assert pending(spark, range(0, 6), None) == (0, 5)
    assert pending(spark, range(0, 6), 2) == (3, 5)
    assert pending(spark, range(0, 6), 5) is None
    assert pending(spark, range(0, 6), 9) is None
    assert pending(spark, [], 2) is None


def test_start_date_follows_the_run_or_first_commit(spark):
    tables = spark.createDataFrame([("t",)], "source_table string")
    no_ckpt = ranges.pending_ranges(tables, history(spark, range(3, 6)), checkpoint(spark, False), "s3").first()
    assert no_ckpt["start_date"] == dt.date(2026, 3, 4)
    behind = ranges.pending_ranges(tables, history(spark, range(0, 6)), checkpoint(spark, 1), "s3").first()
    assert behind["start_date"] == dt.date(2026, 3, 1)


def test_bounds(spark):
    h = history(spark, range(0, 10))
    tables = spark.createDataFrame([("t",), ("missing",)], "source_table string")
    got = {r["source_table"]: (r["min_version"], r["max_version"]) for r in ranges.version_bounds(tables, h).collect()}
    assert got == {"t": (0, 9), "missing": (None, None)}
    b = ranges.commit_time_bounds(h, "t", 2, 4).first()
    assert (b["min_ts"].astimezone(UTC), b["max_ts"].astimezone(UTC)) == (T + dt.timedelta(days=2), T + dt.timedelta(days=4))
    empty = ranges.commit_time_bounds(h, "t", 20, 30).first()
    assert empty["min_ts"] is None and empty["max_ts"] is None


def test_version_upsert_ignores_null_versions(spark):
    existing = spark.createDataFrame(
        [("a", T, 1, "s3"), ("a", T, 2, "s3"), ("b", T, 5, "s3")], ck.VERSION_CHECKPOINT_SCHEMA)
    later = T + dt.timedelta(days=1)
    updates = ck.version_update(spark, [("a", "s3", 9, later), ("b", "s3", None, later), ("c", "s3", 3, later)])
    out = sorted((r["table_name"], r["last_processed_version"]) for r in ck.upsert_version_checkpoint(existing, updates).collect())
    assert out == [("a", 9), ("a", 9), ("b", 5), ("c", 3)]


def test_time_upsert_collapses_pairs_and_keeps_latest(spark):
    existing = spark.createDataFrame(
        [("a", T, "db"), ("a", T + dt.timedelta(days=1), "db"), ("b", T, "db"), ("b", T, "db")],
        ck.TIMESTAMP_CHECKPOINT_SCHEMA)
    updates = ck.time_update(spark, [("a", "db", T + dt.timedelta(days=5)), ("a", "db", T + dt.timedelta(days=7)),
                                     ("c", "db", T)])
    out = sorted((r["table_name"], r["latest_updated_timestamp"].astimezone(UTC))
                 for r in ck.upsert_timestamp_checkpoint(existing, updates).collect())
    assert out == [("a", T + dt.timedelta(days=7)), ("b", T), ("b", T), ("c", T)]


def test_missing_checkpoint_table_is_created_empty(spark, scratch):
    path = f"{scratch}/ckpt"
    df = ck.read_checkpoints(spark, path)
    assert df.count() == 0 and df.columns == ["table_name", "last_run_time", "last_processed_version", "destination_type"]
    store = ck.CheckpointStore(spark, path)
    store.save_versions(ck.version_update(spark, [("t", "s3", 4, T)]))
    assert ck.saved_version(store.read(), "t", "s3") == 4


def test_schedule_run_times(spark):
    from tidewater.plans.schedule import run_times, schedule_fields

    assert schedule_fields("0 0 2 ? * SUN *")["weekday"] == {1}
    sched = spark.createDataFrame([("0 30 1 * * ?",), ("0 0 2 ? * SUN *",), ("bad",)], "schedule string")
    start, end = dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2027, 1, 1, tzinfo=UTC)
    runs = run_times(spark, sched, start, end).collect()
    daily = sorted(r["run_time"].astimezone(UTC) for r in runs if r["schedule"] == "0 30 1 * * ?")
    weekly = sorted(r["run_time"].astimezone(UTC) for r in runs if r["schedule"] == "0 0 2 ? * SUN *")
    assert len(daily) == 365 and daily[0] == dt.datetime(2026, 1, 1, 1, 30, tzinfo=UTC)
    assert len(weekly) == 52 and weekly[0] == dt.datetime(2026, 1, 4, 2, 0, tzinfo=UTC)
    assert all(w.weekday() == 6 for w in weekly)


def test_group_runs_match_a_brute_force_plan(spark):
    from tidewater.plans.schedule import plan_group_runs

    start, end = dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 2, 1, tzinfo=UTC)
    targets = spark.createDataFrame([("t", "0 0 2 ? * SUN *"), ("u", "0 30 1 * * ?")], "source_table string, schedule string")
    commits = [("t", v, dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(hours=13 * v)) for v in range(50)]
    commits += [("u", v, dt.datetime(2026, 1, 3, 1, 30, tzinfo=UTC) + dt.timedelta(days=v)) for v in range(5)]
    history = spark.createDataFrame(commits, "table_name string, version bigint, timestamp timestamp")
    ckpt = spark.createDataFrame([("t", None, 3, "s3")], ck.VERSION_CHECKPOINT_SCHEMA)
    counts = spark.createDataFrame([("t", v, 2) for v in range(50)], "source_table string, version bigint, rows bigint")
    got = sorted((r["source_table"], r["run_time"].astimezone(UTC), r["min_version"], r["max_version"], r["rows"])
                 for r in plan_group_runs(spark, targets, history, ckpt, counts, start, end).collect())
    sundays = [dt.datetime(2026, 1, d, 2, tzinfo=UTC) for d in (4, 11, 18, 25)]
    daily = [dt.datetime(2026, 1, d, 1, 30, tzinfo=UTC) for d in range(1, 32)]
    want = []
    for table, runs, saved, per_row in (("t", sundays, 3, 2), ("u", daily, None, 0)):
        prev = None
        for run in runs:
            vs = [v for name, v, ts in commits if name == table and (saved is None or v > saved)
                  and ts <= run and (prev is None or ts > prev)]
            if vs:
                want.append((table, run, min(vs), max(vs), per_row * len(vs)))
            prev = run
    assert got == sorted(want)


def test_checkpoints_in_a_database_target(spark, scratch):
    from tidewater.sinks.folder_db import FolderDatabase

    db = FolderDatabase(spark, f"{scratch}/db")
    store = ck.DatabaseCheckpointStore(db, "meta.load_status")
    assert store.read().count() == 0
    store.save_times(ck.time_update(spark, [("t", "db", T), ("u", "db", T)]))
    store.save_times(ck.time_update(spark, [("t", "db", T + dt.timedelta(days=1))]))
    got = sorted((r["table_name"], r["latest_updated_timestamp"].astimezone(UTC)) for r in store.read().collect())
    assert got == [("t", T + dt.timedelta(days=1)), ("u", T)]


def test_export_all_tables_carries_on_and_raises(spark, scratch):
    import pytest
    from pyspark.sql import functions as F

    from tidewater.plans import export as ex

    targets = spark.createDataFrame(
        [("good", "json", "out/good", "default", None), ("bad", "csv", "out/bad", "default", None),
         ("odd", "xml", "out/odd", "default", None)],
        "source_table string, output_format string, prefix string, file_name_style string, suffix string",
    ).withColumn("environment", F.lit("dev"))
    h = history(spark, range(0, 3), "good").unionByName(history(spark, range(0, 3), "bad")) \
        .unionByName(history(spark, range(0, 3), "odd"))
    feed = spark.createDataFrame([(1, "a", "insert", 1, T)], "id int, v string, _change_type string, "
                                 "_commit_version bigint, _commit_timestamp timestamp")
    broken = feed.select("id", F.when(F.lit(True), F.raise_error(F.lit("source gone"))).alias("v"),
                         "_change_type", "_commit_version", "_commit_timestamp")
    store = ck.CheckpointStore(spark, f"{scratch}/ckpt")
    with pytest.raises(ex.ExportRunError) as err:
        ex.export_all_tables(spark, targets, h, store, {"good": feed, "bad": broken, "odd": feed}, f"{scratch}/x")
    status = {o.source_table: o.status for o in err.value.outcomes}
    assert status == {"good": "exported", "bad": "failed", "odd": "invalid_format"}
    saved = {r["table_name"]: r["last_processed_version"] for r in store.read().collect()}
    assert saved == {"good": 2}


def test_an_update_without_run_time_keeps_its_version(spark):
    existing = spark.createDataFrame([("a", T, 1, "s3")], ck.VERSION_CHECKPOINT_SCHEMA)
    updates = ck.version_update(spark, [("a", "s3", 9, None), ("b", "s3", 4, None)])
    out = ck.upsert_version_checkpoint(existing, updates).collect()
    assert {r["table_name"]: r["last_processed_version"] for r in out} == {"a": 9, "b": 4}


def test_a_read_error_leaves_database_checkpoints_alone(spark, scratch):
    import pytest

    from tidewater.sinks.folder_db import FolderDatabase

    class Unreachable(FolderDatabase):
        down = False

        def read(self, name, schema=None):
            if self.down:
                raise OSError("connection lost")
            return super().read(name, schema)

    db = Unreachable(spark, f"{scratch}/db")
    store = ck.DatabaseCheckpointStore(db, "meta.load_status")
    store.save_times(ck.time_update(spark, [("t", "db", T)]))
    db.down = True
    with pytest.raises(OSError):
        store.save_times(ck.time_update(spark, [("u", "db", T)]))
    db.down = False
    assert [r["table_name"] for r in store.read().collect()] == ["t"]


def test_schedule_fields_with_wraps_and_steps():
    from tidewater.plans.schedule import schedule_fields

    assert schedule_fields("0,30 0/1 22-2 * * ?")["second"] == {0, 30}
    assert schedule_fields("0 0/1 * * * ?")["minute"] == set(range(60))
    assert schedule_fields("0 0 22-2 * * ?")["hour"] == {22, 23, 0, 1, 2}


def test_commits_from_before_the_period_go_out_with_the_first_run(spark):
    from tidewater.plans.schedule import plan_group_runs

    start, end = dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 1, 5, tzinfo=UTC)
    targets = spark.createDataFrame([("t", "0,30 0 3 * * ?")], "source_table string, schedule string")
    commits = [("t", 1, dt.datetime(2025, 6, 1, tzinfo=UTC)), ("t", 2, dt.datetime(2026, 1, 2, 3, 0, 10, tzinfo=UTC)),
               ("t", 3, dt.datetime(2026, 1, 4, 4, tzinfo=UTC))]
    history = spark.createDataFrame(commits, "table_name string, version bigint, timestamp timestamp")
    counts = spark.createDataFrame([("t", 1, 5)], "source_table string, version bigint, rows bigint")
    got = plan_group_runs(spark, targets, history, checkpoint(spark, False), counts, start, end).collect()
    assert sorted((r["run_time"].astimezone(UTC), r["min_version"], r["rows"]) for r in got) == [
        (dt.datetime(2026, 1, 1, 3, tzinfo=UTC), 1, 5), (dt.datetime(2026, 1, 2, 3, 0, 30, tzinfo=UTC), 2, 0)]


def test_a_save_between_reading_and_writing_is_kept(spark, scratch):
    store = ck.CheckpointStore(spark, f"{scratch}/ckpt")
    table, calls = VersionedTable(spark, store.path), []

    def late(current):
        calls.append(current)
        if len(calls) == 1:  # another job saves while this one has read but not written
            store.save_versions(ck.version_update(spark, [("fast", "s3", 1, None)]))
        existing = store.read() if current is None else current
        return ck.upsert_version_checkpoint(existing, ck.version_update(spark, [("slow", "s3", 2, None)]))

    table.update(late)
    assert len(calls) == 2
    assert {(r.table_name, r.last_processed_version) for r in store.read().collect()} == {("fast", 1), ("slow", 2)}


def test_many_saves_at_once_are_all_kept(spark, scratch):
    store = ck.CheckpointStore(spark, f"{scratch}/ckpt")
    with ThreadPoolExecutor(6) as jobs:
        list(jobs.map(lambda i: store.save_versions(ck.version_update(spark, [(f"t{i}", "s3", i, None)])), range(12)))
    assert {(r.table_name, r.last_processed_version) for r in store.read().collect()} == {(f"t{i}", i) for i in range(12)}


def test_an_update_that_never_wins_raises(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/busy")
    rows = spark.range(1)

    def outrun(current):
        table.write(rows)
        return rows

    with pytest.raises(ConflictError):
        table.update(outrun, attempts=2)
    assert table.read().count() == 1


def test_concurrent_saves_of_all_exports_equal_sql(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    result = compare_with_sql(checkpoint_jobs.save_checkpoints_concurrently(spark, root), checkpoint_jobs.SAVE_CHECKPOINTS_CONCURRENTLY_SQL, root, scratch)
    assert result["ok"] and result["want"], result
