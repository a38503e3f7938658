"""Row comparison, schema alignment, snapshot diffs and reconciliation."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.functions.compare import align_schemas, columns_differ, columns_match
from tidewater.operators import changes as ch
from tidewater.operators import snapshots


def test_three_valued_and_null_safe_match(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 1, None), (4, None, None)], "id int, l int, r int")
    pairs = df.select("id", F.struct(F.col("l").alias("a")).alias("tgt"), F.struct(F.col("r").alias("a")).alias("src"))
    out = {r["id"]: r for r in pairs.select(
        "id",
        columns_match(["a"]).alias("p3"), columns_match(["a"], null_safe=True).alias("p4"),
        columns_differ(["a"]).alias("p5"), columns_differ(["a"], null_safe=True).alias("p5n"),
    ).collect()}
    assert [(out[i]["p3"], out[i]["p4"], out[i]["p5"], out[i]["p5n"]) for i in (1, 2, 3, 4)] == [
        (True, True, False, False), (False, False, True, True), (None, False, None, True), (None, True, None, False)]


def test_changed_columns_rules(spark):
    left = spark.createDataFrame(
        [(1, 1.0, {"a": "1", "b": "2"}, "x"), (2, float("nan"), None, None), (3, 2.0, None, "y"), (4, 1.0, None, "z")],
        "id int, d double, m map<string,string>, s string")
    right = spark.createDataFrame(
        [(1, 1.0, {"b": "2", "a": "1"}, "X"), (2, float("nan"), None, None), (3, 3.0, {"k": "v"}, "y")],
        "ID int, D double, M map<string,string>, s string")
    out = {r["id"]: r["changed_columns"] for r in snapshots.changed_columns(left, right, ["id"]).collect()}
    assert out == {1: "s", 2: None, 3: "d,m", 4: None}


def test_align_schemas_case_and_types(spark):
    a = spark.createDataFrame([(1, "x")], "Id int, Name string")
    b = spark.createDataFrame([("y", 2.5, 3)], "name string, score double, id int")
    la, lb = align_schemas(a, b)
    assert la.columns == lb.columns == ["id", "name", "score"]
    assert dict(la.dtypes)["score"] == "double" and dict(lb.dtypes)["id"] == "int"
    assert sorted(map(tuple, la.unionByName(lb).collect())) == [(1, "x", None), (3, "y", 2.5)]


def test_diff_then_apply_round_trips(spark):
    old = spark.createDataFrame(
        [(1, "a", {"k": "1"}), (2, "b", None), (3, "c", {"k": "3"}), (5, None, None)],
        "id int, v string, m map<string,string>")
    new = spark.createDataFrame(
        [(1, "a", {"k": "1"}), (2, "B", None), (4, "d", {"z": "9"}), (5, None, None)],
        "id int, v string, m map<string,string>")
    feed = snapshots.diff_snapshots(old, new, "id")
    kinds = sorted((r["id"], r["_change_type"]) for r in feed.collect())
    assert kinds == [(2, "update_postimage"), (2, "update_preimage"), (3, "delete"), (4, "insert")]
    feed = feed.withColumn("_commit_timestamp", F.current_timestamp())
    rebuilt = ch.apply_changes(old, ch.net_change_rows(feed, "id"), "id")
    norm = lambda df: sorted((r["id"], r["v"], tuple(sorted((r["m"] or {}).items()))) for r in df.collect())
    assert norm(rebuilt) == norm(new)


def test_reconcile_reports_each_problem(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    source = spark.createDataFrame([(1, "a", "extra"), (2, "x", "e"), (4, "d", "e")], "id int, v string, w string")
    out = sorted((r["id"], r["issue"], r["changed_columns"]) for r in snapshots.reconcile(target, source, "id").collect())
    assert out == [(2, "different", "v"), (3, "extra_in_target", None), (4, "missing_in_target", None)]


def test_diff_then_apply_round_trips_on_random_snapshots(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    value = st.sampled_from(["x", "y", "", None])
    snapshot = st.dictionaries(st.integers(0, 12), st.tuples(value, st.sampled_from([None, {"k": "1"}, {"k": "2"}])),
                               max_size=10)

    @settings(max_examples=10, deadline=None)
    @given(snapshot, snapshot)
    def check(old_rows, new_rows):
        schema = "id int, v string, m map<string,string>"
        old = spark.createDataFrame([(k, v, m) for k, (v, m) in old_rows.items()], schema)
        new = spark.createDataFrame([(k, v, m) for k, (v, m) in new_rows.items()], schema)
        feed = snapshots.diff_snapshots(old, new, "id").withColumn("_commit_timestamp", F.current_timestamp())
        rebuilt = ch.apply_changes(old, ch.net_change_rows(feed, "id"), "id")
        got = sorted((r["id"], r["v"], tuple(sorted((r["m"] or {}).items())) if r["m"] is not None else None)
                     for r in rebuilt.collect())
        want = sorted((k, v, tuple(sorted(m.items())) if m is not None else None) for k, (v, m) in new_rows.items())
        assert got == want

    check()
