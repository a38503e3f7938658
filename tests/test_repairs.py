"""Merging extracts with other columns, and undoing commits."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tidewater.jobs import repair_jobs
from tidewater.operators.snapshots import merge_extract, revert_changes
from tidewater.sinks.tables import VersionedTable
from tidewater.testing import compare_with_sql


def test_an_extract_with_other_columns_is_merged(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    result = compare_with_sql(repair_jobs.merge_changed_schema(spark, root), repair_jobs.MERGE_CHANGED_SCHEMA_SQL, root, scratch)
    assert result["ok"] and result["want"], result


def test_merging_twice_is_like_once_and_a_failed_merge_changes_nothing(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.write(spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "id int, Name string, old int"))
    extract = spark.createDataFrame([("new", None, 2), ("x", "c", 3)], "extra string, NAME string, id int")
    for _ in range(2):
        table.update(lambda rows: merge_extract(rows, extract, "id"))
        assert table.read().columns == ["id", "Name", "old", "extra"]
        assert sorted(map(tuple, table.read().collect())) == [(1, "a", 5, None), (2, None, 6, "new"), (3, "c", None, "x")]
    with pytest.raises(Exception, match="(?i)divi"):
        table.update(lambda rows: rows.selectExpr("id / 0 AS broken"))
    assert table.read().count() == 3


def test_reverted_versions_equal_a_row_by_row_version(spark):
    pick, rows = random.Random(5), []
    for version in range(30):
        for key in pick.sample(range(40), 12):
            rows.append((key, pick.choice([None, "a", "b"]), {"k": pick.randrange(2)}, pick.choice(["insert", "update_postimage", "merge", "delete", "update_preimage", "odd", None]), version))
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([(*r, when + dt.timedelta(hours=r[4])) for r in rows], "id int, a string, m map<string,int>, _change_type string, _commit_version bigint, _commit_timestamp timestamp")

    def state(top):
        live = {}
        for key, a, m, kind, version in rows:
            if version <= top and kind in ("insert", "update_postimage", "merge", "delete"):
                live[key] = None if kind == "delete" else (a, m)
        return {k: v for k, v in live.items() if v}

    before, after, now, want = state(9), state(20), state(99), {}
    for key in range(40):
        b, a, n = before.get(key), after.get(key), now.get(key)
        if b and not a and not n:
            want[key] = (*b, "insert", None)
        elif not b and a and a == n:
            want[key] = (*n, "delete", None)
        elif b and a and n:
            new = tuple(x if z == y else z for x, y, z in zip(b, a, n, strict=True))
            kept = ",".join(c for c, x, y, z in zip("am", b, a, n, strict=True) if y not in (x, z))
            if new != n:
                want[key] = (*new, "update_postimage", kept or None)
    got = {r.id: (r.a, r.m, r._change_type, r.kept_columns) for r in revert_changes(feed, "id", 10, 20).collect()}
    assert got == want and {"insert", "delete", "update_postimage"} == {w[2] for w in want.values()}
