"""Streams resume after a restart and end equal to the batch reduction, whatever the arrival order."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tidewater.operators import changes as ch
from tidewater.sinks.tables import BucketedTable
from tidewater.streaming import changes as st

UTC = dt.timezone.utc
FEED = "id int, v string, _change_type string, _commit_version bigint, _commit_timestamp timestamp"


def rows():
    t = lambda v: dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(hours=v)
    return [(1, "a", "insert", 1, t(1)), (1, "b", "update_postimage", 4, t(4)), (2, "x", "insert", 2, t(2)),
            (2, "x", "delete", 5, t(5)), (3, "c", "insert", 3, t(3)), (3, "late", "update_postimage", 2, t(2)),
            (None, "n", "insert", 1, t(1)), (4, "q", None, 6, t(6))]


def arrive(spark, folder, batch, i):
    spark.createDataFrame(batch, FEED).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
    src = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/tmp{i}/{src}", f"{folder}/in/part{i}.parquet")


def run_twice(spark, scratch, start):
    os.makedirs(f"{scratch}/in")
    data = rows()
    newest_first = [data[1], data[3], data[7]], [data[0], data[2], data[4], data[5], data[6]]
    schema = spark.createDataFrame([], FEED).schema
    for i, batch in enumerate(newest_first):
        arrive(spark, scratch, batch, i)
        q = start(st.read_feed_stream(spark, f"{scratch}/in", schema, files_per_batch=1), f"{scratch}/ckpt")
        q.awaitTermination()


def test_latest_state_equals_batch(spark, scratch):
    run_twice(spark, scratch, lambda s, c: st.stream_latest_state(s, ["id"], f"{scratch}/state", c))
    schema = spark.createDataFrame([], FEED).schema
    got = sorted((r["id"], r["v"]) for r in st.latest_state(spark, f"{scratch}/state", ["id"], schema).collect())
    want = sorted((r["id"], r["v"]) for r in ch.latest_changes(spark.createDataFrame(rows(), FEED), "id").collect())
    assert got == want == [(1, "b"), (2, "x"), (3, "c")]


def test_merge_ignores_late_older_rows(spark, scratch):
    base = spark.createDataFrame([(2, "base"), (9, "keep")], "id int, v string")
    run_twice(spark, scratch, lambda s, c: st.stream_merge(s, ["id"], base, f"{scratch}/t", c))
    got = sorted(map(tuple, st.merged_target(spark, f"{scratch}/t", base).collect()))
    assert got == [(1, "b"), (3, "c"), (9, "keep")]


def test_counts_take_late_rows(spark, scratch):
    run_twice(spark, scratch, lambda s, c: st.stream_change_counts(s, f"{scratch}/counts", c))
    got = {(r["change_type"], r["rows"]) for r in st.VersionedTable(spark, f"{scratch}/counts").read().collect()}
    assert got == {("insert", 4), ("update_postimage", 2), ("delete", 1), (None, 1)}


def test_export_has_each_row_once(spark, scratch):
    run_twice(spark, scratch, lambda s, c: st.stream_export(s, f"{scratch}/out", c))
    back = spark.read.parquet(f"{scratch}/out")
    assert back.columns == ["id", "v"] and back.count() == 7
    assert back.where(F.col("v") == "late").count() == 1


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/target", ["id"], buckets=8)
    table.write(spark.range(200).selectExpr("id", "'old' AS note"))
    before = table.log.latest()[1]
    touched = spark.createDataFrame([(7, "new")], "id bigint, note string")
    table.update(touched, lambda rows: rows.where("id <> 7").unionByName(touched))
    folders = [json.loads(text)["folders"] for text in (before, table.log.latest()[1])]
    assert sum(folders[0][b] != folders[1][b] for b in folders[0]) == 1
    assert {r.id: r.note for r in table.read().collect()} == {i: "new" if i == 7 else "old" for i in range(200)}
    table.update(table.read(), lambda rows: rows.limit(0))
    assert table.read().count() == 0 and table.read().columns == ["id", "note"]
