"""Daily deliveries: files, their manifest, and deliveries that stop halfway."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidewater.jobs import delivery_jobs
from tidewater.plans import delivery
from tidewater.sinks.files import read_export
from tidewater.sinks.fs import FileSystem
from tidewater.sinks.tables import VersionedTable
from tidewater.testing import compare_with_sql


def feed(spark):
    start = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    rows = [(i % 7, None if i % 5 == 0 else 'a,"b"\n ü', ["insert", "delete", None, "update_preimage", "odd"][i % 5 if i % 2 else 0], i // 4, start + dt.timedelta(hours=i // 4)) for i in range(40)]
    return spark.createDataFrame([*rows, rows[0]], "id bigint, note string, _change_type string, _commit_version bigint, _commit_timestamp timestamp")


@pytest.mark.parametrize("fmt", ["JSON", "csv", None])
def test_the_manifest_lists_the_files_as_written(spark, scratch, fmt):
    changes = feed(spark)
    manifest = VersionedTable(spark, f"{scratch}/_manifest")
    for _ in range(2):  # a repeated delivery replaces the files and their lines
        delivery.deliver_daily_files(changes, "lake.silver.notes", scratch, "out/", fmt, manifest)
    listed = manifest.read().collect()
    assert [f"out/notes/notes_2026030{d}.{(fmt or 'parquet').lower()}" for d in (1, 2)] == sorted(r.path for r in listed)
    for r in listed:
        assert read_export(spark, f"{scratch}/{r.path}", r.format).count() == r.rows
        assert read_export(spark, f"{scratch}/{r.path}", r.format).columns == ["id", "note"]
    assert sum(r.rows for r in listed) == changes.where("_change_type <> 'update_preimage'").count()
    assert not [f for f in os.listdir(f"{scratch}/out/notes") if f.startswith("_staging")]


def test_a_delivery_that_stops_halfway_lists_nothing(spark, scratch, monkeypatch):
    moved = []

    def stops(self, src, dst):
        if moved:
            raise OSError("the store went away")
        moved.append(dst)

    monkeypatch.setattr(FileSystem, "replace_file", stops)
    manifest = VersionedTable(spark, f"{scratch}/_manifest")
    with pytest.raises(OSError):
        delivery.deliver_daily_files(feed(spark), "notes", scratch, None, "csv", manifest)
    assert moved and manifest.read() is None


def test_deliveries_of_both_feeds_equal_sql(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    result = compare_with_sql(delivery_jobs.export_manifest(spark, root), delivery_jobs.EXPORT_MANIFEST_SQL, root, scratch)
    assert result["ok"] and result["want"], result
