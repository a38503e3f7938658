"""File exports: exact JSON array bytes, empty files, CSV text and single-file replacement."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.sinks import files


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as fh:
        return fh.read()


def test_json_array_text(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string").orderBy("id")
    path = f"{scratch}/out/rows.json"
    result = files.export_single_file(df, path, "JSON")
    assert read_bytes(path) == b'[\n  {"id":1,"v":"a"},\n  {"id":2}\n]\n'
    assert result.record_count == 2 and result.format == "json"


def test_json_array_over_many_parts(spark, scratch):
    df = spark.range(0, 1000, 1, 7).select(F.col("id")).orderBy("id")
    path = f"{scratch}/many.json"
    files.export_single_file(df, path, "json")
    lines = read_bytes(path).decode().splitlines()
    assert lines[0] == "[" and lines[-1] == "]" and len(lines) == 1002
    assert lines[1] == '  {"id":0},' and lines[-2] == '  {"id":999}'
    import json

    assert [r["id"] for r in json.loads(read_bytes(path))] == list(range(1000))


def test_empty_exports_are_readable(spark, scratch):
    empty = spark.createDataFrame([], "id int, v string, tags array<string>")
    for fmt in files.FORMATS:
        path = f"{scratch}/empty.{fmt}"
        result = files.export_single_file(empty, path, fmt)
        assert result.record_count == 0
        if fmt == "json":
            assert read_bytes(path) == b"[]"
        elif fmt == "csv":
            assert read_bytes(path) == b"id,v,tags\n"
        else:
            back = spark.read.parquet(path)
            assert back.count() == 0 and back.schema == empty.schema


def test_csv_keeps_spaces_nulls_and_empty_text(spark, scratch):
    rows = [(1, " padded ", None), (2, "", "x,y"), (3, 'q"uote', "é")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    path = f"{scratch}/t.csv"
    files.export_single_file(df, path, "csv")
    text = read_bytes(path).decode()
    assert text.startswith("id,a,b\n") and text.count("\n") == 4
    back = files.read_export(spark, path, "csv", schema=df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_single_file_replaces_earlier_file(spark, scratch):
    folder = f"{scratch}/exports/t"
    path = f"{folder}/t_20261231T235959Z.json"
    files.export_single_file(spark.range(3), path, "json")
    files.export_single_file(spark.range(5), path, "json")
    assert os.listdir(folder) == ["t_20261231T235959Z.json"]
    assert read_bytes(path).decode().count("\n") == 7


def test_parquet_round_trip_keeps_values(spark, scratch):
    rows = [(1, b"\x00\xff", [1, 2], (float("nan"), None)), (2, None, [], None), (3, b"", None, (1.5, "x"))]
    df = spark.createDataFrame(rows, "id int, b binary, l array<bigint>, s struct<x:double,y:string>")
    path = f"{scratch}/t.parquet"
    files.export_single_file(df, path, "parquet", options={"compression": "zstd"})
    back = spark.read.parquet(path)
    assert back.schema == df.schema and back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_partitioned_export_bounds_files(spark, scratch):
    # One heavy partition value and a few light ones.
    df = spark.range(0, 3000).select((F.col("id") % 3 == 0).cast("string").alias("flag"), F.col("id"))
    path = f"{scratch}/parted"
    result = files.export_partitioned(df, path, "parquet", partition_by=" flag , ", file_count=2)
    for sub in os.listdir(path):
        if sub.startswith("flag="):
            assert len([f for f in os.listdir(f"{path}/{sub}") if f.endswith(".parquet")]) <= 2
    assert result.record_count == 3000
    assert spark.read.parquet(path).count() == 3000


def test_file_names():
    import datetime as dt

    t = dt.datetime(2026, 6, 7, 2, 0, tzinfo=dt.timezone.utc)
    assert files.default_file_name("accounts", t) == "accounts_20260607T020000Z"
    assert files.default_file_name("accounts", t, "full") == "accounts_20260607T020000Z_full"
    assert files.weekly_report_name(dt.date(2026, 6, 1), t.date(), "east", "dev") == \
        "weekly_report_2026-06-01_to_2026-06-07_east_dev"


def test_failed_export_keeps_the_earlier_file(spark, scratch):
    folder = f"{scratch}/exports"
    path = f"{folder}/t.json"
    files.export_single_file(spark.range(3), path, "json")
    before = read_bytes(path)
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    try:
        files.export_single_file(failing, path, "json")
        raise AssertionError("the export should have failed")
    except Exception as err:
        assert "boom" in str(err)
    assert read_bytes(path) == before
    assert os.listdir(folder) == ["t.json"]


def test_partitioned_csv_flattens_nested_values(spark, scratch):
    df = spark.createDataFrame([("a", [1, 2], b"\x01"), ("b", None, None)], "k string, l array<int>, raw binary")
    path = f"{scratch}/csv_parts"
    files.export_partitioned(df, path, "csv", partition_by="k")
    back = files.read_export(spark, path, "csv", schema="l string, raw string, k string")
    got = {r["k"]: (r["l"], r["raw"]) for r in back.collect()}
    assert got == {"a": ("[1,2]", "AQ=="), "b": (None, None)}


def test_json_text_escapes_and_keeps_non_ascii(spark, scratch):
    import datetime as dt
    import json

    t = dt.datetime(2026, 3, 4, 5, 6, 7, 891234, tzinfo=dt.timezone.utc)
    rows = [(1, 'quote " back \\ tab \t nl \n', "é 中", True, t), (2, None, "", False, None)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, ok boolean, t timestamp").orderBy("id")
    path = f"{scratch}/esc.json"
    files.export_single_file(df, path, "json")
    text = read_bytes(path).decode("utf-8")
    assert "é 中" in text and '"t":"2026-03-04T05:06:07.891Z"' in text and '"ok":true' in text
    assert text.splitlines()[2] == '  {"id":2,"b":"","ok":false}'
    back = json.loads(text)
    assert back[0]["a"] == rows[0][1] and back[1] == {"id": 2, "b": "", "ok": False}


def test_version_range_export_in_every_format(spark, scratch):
    import datetime as dt

    from tidewater.plans import export as ex

    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame(
        [(1, "a", "insert", 1, t), (1, "a", "update_preimage", 2, t), (1, "b", "update_postimage", 2, t),
         (2, "c", "delete", 3, t), (3, "d", None, 3, t)],
        "id int, v string, _change_type string, _commit_version bigint, _commit_timestamp timestamp")
    for fmt in ("json", "CSV", "Parquet"):
        folder = f"{scratch}/{fmt}"
        out = ex.run_export(feed, "lake.silver.t", 2, 3, folder, None, fmt=fmt, run_time=t)
        assert os.listdir(folder) == [f"t_20260101T000000Z.{fmt.lower()}"]
        assert out.rows == 2 and out.status == "exported"
        back = files.read_export(spark, out.path, fmt, schema="id int, v string")
        assert sorted(map(tuple, back.collect())) == [(1, "b"), (2, "c")]


def test_export_names_follow_the_style_and_fall_back():
    import datetime as dt

    from tidewater.plans.export import export_name

    run = dt.datetime(2026, 6, 7, 2, 0, tzinfo=dt.timezone.utc)
    last = dt.datetime(2026, 5, 31, 23, 0, tzinfo=dt.timezone.utc)
    base = {"source_table": "lake.silver.accounts", "suffix": None, "last_run_time": last}
    assert export_name(dict(base, file_name_style="weekly_report", environment="dev"), run) == \
        "weekly_report_2026-05-31_to_2026-06-07_east_dev"
    assert export_name(dict(base, file_name_style="weekly_report", environment=None), run) == \
        "accounts_20260607T020000Z"
    assert export_name(dict(base, file_name_style="weekly_report", environment="qa", last_run_time=None), run) == \
        "weekly_report_2026-01-01_to_2026-06-07_east_qa"
    assert export_name(dict(base, file_name_style="default", environment="qa", suffix="full"), run) == \
        "accounts_20260607T020000Z_full"


def test_csv_keeps_line_breaks(spark, scratch):
    df = spark.createDataFrame([(1, "a\nb"), (2, "c\r\nd"), (3, "")], "id int, v string")
    files.export_single_file(df, f"{scratch}/lines.csv", "csv")
    assert sorted(map(tuple, files.read_export(spark, f"{scratch}/lines.csv", "csv", df.schema).collect())) == [(1, "a\nb"), (2, "c\r\nd"), (3, "")]


def test_gzip_csv_reads_back(spark, scratch):
    df = spark.range(0, 500, 1, 4).select("id", F.concat(F.lit("v,"), "id").alias("v"))
    for name, rows in (("full", df), ("empty", df.where("id < 0"))):
        out = files.export_single_file(rows, f"{scratch}/{name}.csv", "csv", options={"compression": "gzip"})
        assert out.path == f"{scratch}/{name}.csv.gz"
        back = files.read_export(spark, out.path, "csv", df.schema)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    with pytest.raises(files.ExportFormatError):
        files.export_single_file(df, f"{scratch}/other.csv", "csv", options={"compression": "bzip2"})


def test_reports_of_one_day_have_their_own_names():
    import datetime as dt

    from tidewater.plans.export import export_name

    run = dt.datetime(2026, 6, 7, 9, 0, tzinfo=dt.timezone.utc)
    row = {"source_table": "lake.silver.accounts", "suffix": None, "last_run_time": run, "file_name_style": "weekly_report",
           "environment": "dev", "min_version": 5, "max_version": 8}
    later = dict(row, min_version=9, max_version=9)
    assert export_name(row, run) == "weekly_report_2026-06-07_to_2026-06-07_east_dev_v5_to_v8"
    assert export_name(later, run) != export_name(row, run)


def test_a_missing_prefix_fails_only_its_own_table(spark, scratch):
    import datetime as dt

    from tidewater.plans import export as ex
    from tidewater.sources.checkpoints import CheckpointStore

    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([(1, "a;b", "insert", 1, t)], "id int, v string, _change_type string, _commit_version bigint, _commit_timestamp timestamp")
    targets = spark.createDataFrame(
        [("lake.s.bad", "csv", None, "default", None, None), ("lake.s.good", "csv", "out", "default", None, None)],
        "source_table string, output_format string, prefix string, file_name_style string, suffix string, environment string")
    history = spark.createDataFrame([("lake.s.bad", 1, t), ("lake.s.good", 1, t)], "table_name string, version bigint, timestamp timestamp")
    store = CheckpointStore(spark, f"{scratch}/checkpoints")
    outcomes = ex.export_all_tables(spark, targets, history, store, {"lake.s.bad": feed, "lake.s.good": feed}, scratch, run_time=t,
                                    raise_on_failure=False, options={"lake.s.good": {"sep": ";"}})
    found = {o.source_table: o for o in outcomes}
    assert found["lake.s.bad"].status == "failed" and found["lake.s.good"].status == "exported"
    with open(found["lake.s.good"].path.removeprefix("file:")) as f:
        assert f.read() == 'id;v\n1;"a;b"\n'


def test_empty_text_and_null_stay_apart_in_partition_columns(spark, scratch):
    values = [None, "", " ", "a/b=c", "__EMPTY__", "__EMPTY____EMPTY__x", "__HIVE_DEFAULT_PARTITION__", "EUR"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k string, n int")
    files.export_partitioned(df, f"{scratch}/by_k", partition_by="k", file_count=2)
    back = files.read_partitioned(spark, f"{scratch}/by_k", df.schema, "k")
    assert back.columns == df.columns and {(r.k, r.n) for r in back.collect()} == {(v, i) for i, v in enumerate(values)}


def test_many_tasks_read_one_csv_file(spark, scratch):
    # Made up for the test: text with line breaks, quotes and separators.
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "concat('a\nb \"', id, '\", ', repeat('x', 50)) AS note", "array(id) AS ids")
    for name, options in (("plain", {}), ("packed", {"compression": "gzip", "header": "false"})):
        root = f"{scratch}/{name}.har"
        out = files.export_single_file(rows, f"{root}/out/rows.csv", "csv", options=options)
        back = files.read_typed_csv(spark, out.path, rows.schema, options, pieces=out.pieces, archive=root)
        assert len(out.pieces) == 8 and len(back.inputFiles()) == 8
        assert sorted(back.collect()) == rows.collect()
        whole = files.read_typed_csv(spark, out.path, rows.schema, options)
        assert whole.exceptAll(back).isEmpty() and back.exceptAll(whole).isEmpty()
