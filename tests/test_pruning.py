"""Merges and diffs that set unchanged rows aside give what the plain ones give."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.operators import changes as ch
from tidewater.operators import pruning, snapshots

SCHEMA = "id int, part double, v string, l array<string>, m map<string,string>"


def counted(df):
    return Counter(map(str, df.select(*[F.to_json(F.struct(c), {"ignoreNullFields": "false"}) for c in df.columns]).collect()))


@pytest.fixture
def tables(spark):
    rows = [(i, 0.0, f"v{i}", ["a", None], {"k": "1", "l": "2"}) for i in range(500)]
    odd = [(None, 1.0, "no key", None, None), (None, 1.0, "no key", None, None), (900, -0.0, None, [], {})]
    return spark.createDataFrame(rows + odd, SCHEMA), rows, odd


@pytest.mark.parametrize("slots", [64, 1 << 12, pruning.SLOTS])
def test_few_changes_merge_as_all_do(spark, tables, slots):
    target = tables[0]
    net = spark.createDataFrame(
        [(3, 0.0, "new", None, None, "update_postimage"), (4, -0.0, None, None, None, "delete"), (900, 0.0, "x", None, None, "merge"),
         (1000, 2.0, "in", [], {}, "insert"), (1001, 2.0, "in", [], {}, "delete"), (None, 1.0, "no", None, None, "insert")],
        SCHEMA.replace("id int", "id long") + ", _change_type string")
    want = ch.apply_changes(target, net, ["id", "part"])
    got = pruning.apply_few_changes(target, net, ["id", "part"], slots)
    assert got.columns == want.columns and counted(got) == counted(want)
    assert counted(pruning.apply_few_changes(target, net.limit(0), ["id", "part"], slots)) == counted(target)


def test_untouched_rows_are_not_joined(spark, tables):
    """One changed key of 503 rows: at most a few chance companions pass to the join."""
    target = tables[0]
    changed = target.where("id = 7").select(pruning._slot(target, {"id": target.schema["id"].dataType}, 1 << 16).alias("slot"))
    slot = pruning._slot(target, {"id": target.schema["id"].dataType}, 1 << 16)
    inside = pruning._split(target, slot, pruning._bitmap(changed), True)
    assert 1 <= inside.count() <= 3 and inside.where("id = 7").count() == 1
    assert pruning._split(target, slot, pruning._bitmap(changed), False).count() == target.count() - inside.count()


def test_similar_snapshots_differ_as_plain_ones_do(spark, tables):
    old, rows, odd = tables
    changed = [list(r) for r in rows]
    changed[5][3] = [None, "a"]  # the same values in other places
    changed[6][2], changed[7][4] = None, {"l": "2", "k": "1"}  # the last one is an equal map
    changed[8][3], changed[9][3] = ["a"], None
    new = spark.createDataFrame([tuple(r) for r in changed[1:]] + odd[:1] + [odd[2], (2000, 0.0, "new", None, None)], SCHEMA)
    want = snapshots.diff_snapshots(old, new, ["id", "part"])
    for slots in (64, pruning.SLOTS):
        got = pruning.diff_similar_snapshots(old, new, ["id", "part"], slots=slots)
        keyed = [df.where("id is not null") for df in (got, want)]
        assert got.columns == want.columns and counted(keyed[0]) == counted(keyed[1])
    ids = {r["id"] for r in want.where("id is not null").collect()}
    assert ids == {0, 5, 6, 8, 9, 2000}


def test_equal_snapshots_join_no_rows(spark, tables):
    old = tables[0]
    again = old.orderBy(F.col("v").desc())
    assert pruning.differing_slots(old, again, ["id"]).count() == 0
    assert pruning.diff_similar_snapshots(old, again, "id").count() == 0
