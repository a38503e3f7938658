"""Reduction to net changes, merging, and their properties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators import changes as ch

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "id int, v string, _change_type string, _commit_version bigint, _commit_timestamp timestamp"


def at(day: int) -> dt.datetime:
    return T0 + dt.timedelta(days=day)


def fixture_feed(spark):
    # Each change is (id, value, type, version, commit day); two nulls and an unknown type included.
    rows = [
        (1, "a", "insert", 1, 1), (1, "a", "update_preimage", 2, 2), (1, "b", "update_postimage", 2, 2),
        (2, "a", "insert", 1, 1), (2, "a", "delete", 2, 2),
        (3, "a", "delete", 1, 1), (3, "c", "insert", 2, 2),
        (4, "a", "delete", 2, 2), (4, "d", "insert", 2, 2),
        (5, "e", "merge", 1, 1),
        (6, "f", "insert", 1, 1), (6, "f", "bogus", 2, 2),
        (7, "g", "insert", 2, 2), (7, "h", "update_postimage", 3, 2),
        (None, "n", "insert", 1, 1),
        (8, "x", None, 5, 5),
    ]
    return spark.createDataFrame([(i, v, t, ver, at(d)) for i, v, t, ver, d in rows], SCHEMA)


def pairs(df):
    return sorted(((r["id"], r["v"], r["_change_type"]) for r in df.collect()),
                  key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


def test_default_one_row_per_key(spark):
    got = pairs(ch.latest_changes(fixture_feed(spark), "id"))
    assert got == [(1, "b", "update_postimage"), (2, "a", "delete"), (3, "c", "insert"), (4, "d", "insert"),
                   (5, "e", "merge"), (7, "h", "update_postimage")]


def test_keep_ties_matches_time_ordering(spark):
    out = ch.latest_changes(fixture_feed(spark), "id", keep_ties=True)
    assert "max_commit_timestamp" in out.columns
    got = pairs(out)
    assert got == [(1, "b", "update_postimage"), (2, "a", "delete"), (3, "c", "insert"), (4, "a", "delete"),
                   (4, "d", "insert"), (5, "e", "merge"), (7, "g", "insert"), (7, "h", "update_postimage")]


def test_null_safe_keeps_null_key(spark):
    got = pairs(ch.latest_changes(fixture_feed(spark), "id", null_safe=True))
    assert got[0] == (None, "n", "insert")
    assert len(got) == 7


def test_null_group_ties_yield_all_distinct_rows(spark):
    rows = [(None, "p", "insert", 3, at(3)), (None, "q", "insert", 3, at(3)), (None, "q", "insert", 3, at(3)),
            (None, "r", "delete", 3, at(3)), (None, "s", "insert", 2, at(2))]
    feed = spark.createDataFrame(rows, SCHEMA)
    assert pairs(ch.latest_changes(feed, "id", null_safe=True)) == [(None, "p", "insert"), (None, "q", "insert")]


def test_exact_repeats_count_once_and_order_does_not_matter(spark):
    feed = fixture_feed(spark)
    doubled = feed.unionByName(feed).repartition(7, F.rand(3))
    assert pairs(ch.latest_changes(doubled, "id")) == pairs(ch.latest_changes(feed, "id"))


def test_conflicting_rows_in_one_version_pick_the_same_row_every_time(spark):
    # Two different post-images of one key in one commit: a made-up conflict.
    rows = [(9, "u", "update_postimage", 4, at(4)), (9, "w", "update_postimage", 4, at(4)),
            (9, "z", "upsert", 4, at(4))]
    feed = spark.createDataFrame(rows, SCHEMA)
    first = pairs(ch.latest_changes(feed, "id"))
    again = pairs(ch.latest_changes(feed.orderBy(F.desc("v")).repartition(3), "id"))
    assert first == again and len(first) == 1 and first[0][2] == "update_postimage"


def test_apply_changes_rules_and_idempotence(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old"), (9, "keep")], "id int, v string")
    net = ch.net_change_rows(fixture_feed(spark), "id")
    once = ch.apply_changes(target, net, "id")
    twice = ch.apply_changes(once, net, "id")
    expected = [(1, "b"), (3, "c"), (4, "d"), (5, "e"), (7, "h"), (9, "keep")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_consecutive_ranges_equal_the_combined_range(spark):
    # Holds for feeds of known change types; an unknown type hides a key only
    # within the range that contains it (key 6 below).
    feed = fixture_feed(spark).where("_change_type <> 'bogus' OR _change_type IS NULL")
    target = spark.createDataFrame([(2, "old")], "id int, v string")
    first = ch.apply_changes(target, ch.net_change_rows(feed.where("_commit_version <= 1"), "id"), "id")
    both = ch.apply_changes(first, ch.net_change_rows(feed.where("_commit_version > 1"), "id"), "id")
    whole = ch.apply_changes(target, ch.net_change_rows(feed, "id"), "id")
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, whole.collect()))
    with_unknown = fixture_feed(spark)
    hidden = ch.apply_changes(target, ch.net_change_rows(with_unknown, "id"), "id")
    assert 6 not in {r["id"] for r in hidden.collect()}


def test_state_as_of_and_intervals(spark):
    feed = fixture_feed(spark)
    assert sorted(tuple(r) for r in ch.state_as_of(feed, "id", 1).collect()) == [
        (1, "a"), (2, "a"), (5, "e"), (6, "f")]
    iv = {(r["id"], r["valid_from_version"]): r for r in ch.key_history_intervals(feed, "id").collect()}
    assert iv[(1, 1)]["valid_to_version"] == 2 and iv[(1, 2)]["is_current"]
    assert (2, 2) not in iv and iv[(2, 1)]["valid_to_version"] == 2
    assert iv[(6, 1)]["is_current"]


def test_filters(spark):
    feed = fixture_feed(spark)
    assert ch.drop_preimages(feed).where("_change_type IS NULL OR _change_type = 'update_preimage'").count() == 0
    assert set(ch.drop_change_metadata(feed).columns) == {"id", "v"}
    assert {r[0] for r in ch.applicable_changes(feed).select("_change_type").distinct().collect()} == {
        "insert", "delete", "update_postimage", "merge"}


def test_reduction_plan_has_no_python_and_one_exchange(spark):
    plan = ch.latest_changes(fixture_feed(spark), "id")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    # Each map task keeps one row per key before the shuffle.
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange hashpartitioning")


def test_intervals_cross_version_blocks(spark):
    # One key changing in every version, with versions spread over several blocks.
    rows = [(1, f"s{v}", "update_postimage" if v else "insert", v, at(v)) for v in range(0, 40)]
    rows += [(1, "gone", "delete", 40, at(40)), (1, "back", "insert", 43, at(43))]
    feed = spark.createDataFrame(rows, SCHEMA)
    got = {r["valid_from_version"]: (r["valid_to_version"], r["is_current"])
           for r in ch.key_history_intervals(feed, "id", block=7).collect()}
    want = {v: (v + 1, False) for v in range(0, 40)}
    want[43] = (None, True)
    assert got == want


def test_version_ranges_prune_partitioned_feeds(spark, scratch):
    from tidewater.sources.feed import changes_by_version, read_feed, write_feed

    feed = fixture_feed(spark)
    write_feed(feed, f"{scratch}/feed")
    back = read_feed(spark, f"{scratch}/feed", schema=feed.schema)
    assert dict(back.dtypes)["_commit_version"] == "bigint"
    ranged = changes_by_version(back, 2, 3)
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_commit_version" in plan
    direct = changes_by_version(feed, 2, 3)
    assert sorted(map(str, ranged.select(*feed.columns).collect())) == sorted(map(str, direct.collect()))
    assert sorted(r["_commit_version"] for r in ranged.collect()) == [2] * 7 + [3]


def test_order_changes_numbers_rows_in_order(spark):
    from tidewater.operators.sequence import with_sequence

    feed = fixture_feed(spark).repartition(5)
    rows = with_sequence(ch.order_changes(feed, "id"), "seq").orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, feed.count() + 1))
    keyed = [((r["id"] is not None), r["id"] or 0, r["_commit_timestamp"], r["_commit_version"]) for r in rows]
    assert keyed == sorted(keyed)


def brute_force_latest(rows):
    """Each key's last applicable change, computed row by row in Python."""
    applicable = {"insert", "delete", "update_postimage", "merge"}
    best = {}
    for r in rows:
        key, value, ctype, version, ts = r
        if key is None or ctype is None or ctype == "update_preimage":
            continue
        rank = (version, ctype != "delete", ctype in applicable, ts, (value is not None, value or ""))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return sorted((r for _, r in best.values() if r[2] in applicable), key=lambda r: r[0])


def test_reduction_matches_brute_force_on_random_feeds(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    row = st.tuples(
        st.sampled_from([1, 2, 3, None]),
        st.sampled_from(["a", "b", "", None]),
        st.sampled_from(["insert", "delete", "update_postimage", "update_preimage", "merge", "upsert", None]),
        st.integers(0, 3),
    )

    @settings(max_examples=12, deadline=None)
    @given(st.lists(row, min_size=0, max_size=25))
    def check(raw):
        rows = [(k, v, t, ver, at(ver)) for k, v, t, ver in raw]
        feed = spark.createDataFrame(rows, SCHEMA)
        got = sorted((tuple(r) for r in ch.latest_changes(feed, "id").collect()), key=lambda r: r[0])
        want = brute_force_latest(rows)
        assert [g[:4] for g in got] == [w[:4] for w in want]

    check()
