"""Helpers for checking results: a local session and exact multiset comparison.

A job's rows are compared with rows computed another way, such as SQL run by
DuckDB over the same Parquet files. The job's result is written to Parquet and
both sides are compared inside DuckDB with `EXCEPT ALL` in both directions, so
every type (decimals, maps, binary, timestamps, NaN) compares exactly.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8) -> SparkSession:
    """A local session in UTC with a private checkpoint folder when none is configured."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tidewater-tests")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = tempfile.mkdtemp(prefix="tidewater-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def lake_tables(root: str) -> dict[str, str]:
    """Every `<name>.parquet` in a lake folder, by name."""
    return {f[: -len(".parquet")]: os.path.join(root, f) for f in os.listdir(root) if f.endswith(".parquet")}


def compare_with_sql(df: DataFrame, sql: str, root: str, scratch: str, show: int = 5) -> dict:
    """Compare a DataFrame's rows with SQL run by DuckDB over the lake at `root`.

    Returns counts of rows on each side and of rows missing from either side;
    `ok` is true when both sides hold the same multiset of rows.
    """
    import duckdb

    spark = df.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    out = os.path.join(scratch, f"result-{uuid.uuid4().hex[:8]}")
    df.write.parquet(out)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, path in lake_tables(root).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TEMP TABLE want AS {sql}")
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    extra = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()
    missing = con.execute("SELECT * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()
    return {
        "ok": not extra and not missing and n_got == n_want,
        "got": n_got,
        "want": n_want,
        "extra": extra[:show],
        "missing": missing[:show],
        "n_extra": len(extra),
        "n_missing": len(missing),
    }
