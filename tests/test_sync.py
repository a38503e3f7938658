"""Database targets: folder database merges and transactions, SQL Server statement text, retries."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from tidewater.plans import sync
from tidewater.sinks.folder_db import FolderDatabase
from tidewater.sinks.jdbc import JdbcTarget, SqlServerDialect, retry, write_partitions
from tidewater.sources.checkpoints import TIMESTAMP_CHECKPOINT_SCHEMA, CheckpointStore

UTC = dt.timezone.utc
FEED = "id int, v string, _change_type string, _commit_version bigint, _commit_timestamp timestamp"


def feed(spark):
    t = lambda d: dt.datetime(2026, 1, d, tzinfo=UTC)
    rows = [(1, "a", "insert", 1, t(1)), (2, "b", "insert", 1, t(1)), (1, "a2", "update_postimage", 2, t(2)),
            (2, "b", "delete", 3, t(3)), (3, "c", "insert", 3, t(3))]
    return spark.createDataFrame(rows, FEED)


def tasks(spark, rows):
    return spark.createDataFrame(rows, "source_table string, target_table string, min_ts string, max_ts string, "
                                       "merge_keys array<string>")


def test_merge_through_staging_is_idempotent(spark, scratch):
    db = FolderDatabase(spark, f"{scratch}/db")
    base = spark.createDataFrame([(2, "old"), (9, "keep")], "id int, v string")
    db.replace(base, "dbo.t")
    from tidewater.operators.changes import net_change_rows

    net = net_change_rows(feed(spark), "id")
    db.merge(net, "dbo.t", ["id"])
    db.merge(net, "dbo.t", ["id"])
    assert sorted(map(tuple, db.read("dbo.t").collect())) == [(1, "a2"), (3, "c"), (9, "keep")]
    assert not db.table("dbo.t_temp_load").fs.exists(db.table("dbo.t_temp_load").path)


def test_sync_commits_valid_rows_and_raises(spark, scratch):
    db = FolderDatabase(spark, f"{scratch}/db")
    store = CheckpointStore(spark, f"{scratch}/ckpt", TIMESTAMP_CHECKPOINT_SCHEMA)
    work = tasks(spark, [("src", "dbo.t", "2026-01-01", "2026-01-02T23:59:59Z", ["ID"]),
                         ("other", "dbo.u", "2026-01-01", "2026-01-02", ["id"]),
                         ("src", "dbo.w", "2026-01-05", "2026-01-01", ["id"])])
    with pytest.raises(sync.SyncRunError) as err:
        sync.sync_changes(spark, work, {"src": feed(spark)}, db, store, rollback_on_error=False)
    status = [(o.target_table, o.status, o.changes) for o in err.value.outcomes]
    assert status == [("dbo.t", "merged", 2), ("dbo.u", "failed", 0), ("dbo.w", "failed", 0)]
    assert sorted(map(tuple, db.read("dbo.t").collect())) == [(1, "a2"), (2, "b")]
    saved = store.read().collect()
    assert [(r["table_name"], r["latest_updated_timestamp"].astimezone(UTC)) for r in saved] == [
        ("src", dt.datetime(2026, 1, 2, 23, 59, 59, tzinfo=UTC))]


def test_atomic_sync_changes_nothing_on_failure(spark, scratch):
    db = FolderDatabase(spark, f"{scratch}/db")
    db.replace(spark.createDataFrame([(7, "x")], "id int, v string"), "dbo.t")
    store = CheckpointStore(spark, f"{scratch}/ckpt", TIMESTAMP_CHECKPOINT_SCHEMA)
    work = tasks(spark, [("src", "dbo.t", "2026-01-01", "2026-01-09", ["id"]),
                         ("src", "dbo.v", "2026-01-01", "2026-01-09", [])])
    with pytest.raises(sync.SyncRunError) as err:
        sync.sync_changes(spark, work, {"src": feed(spark)}, db, store, rollback_on_error=True)
    assert [o.status for o in err.value.outcomes] == ["rolled_back", "failed"]
    assert [tuple(r) for r in db.read("dbo.t").collect()] == [(7, "x")]
    assert store.read().count() == 0


def test_transaction_publishes_all_or_nothing(spark, scratch):
    db = FolderDatabase(spark, f"{scratch}/db")
    db.replace(spark.createDataFrame([(1, "a")], "id int, v string"), "dbo.t")
    db.begin()
    db.replace(spark.createDataFrame([(2, "b")], "id int, v string"), "dbo.t")
    assert [tuple(r) for r in db.read("dbo.t").collect()] == [(1, "a")]
    db.rollback()
    assert [tuple(r) for r in db.read("dbo.t").collect()] == [(1, "a")]
    db.begin()
    db.replace(spark.createDataFrame([(3, "c")], "id int, v string"), "dbo.t")
    db.commit()
    assert [tuple(r) for r in db.read("dbo.t").collect()] == [(3, "c")]


def test_full_refresh_carries_on_and_checkpoints(spark, scratch):
    db = FolderDatabase(spark, f"{scratch}/db")
    store = CheckpointStore(spark, f"{scratch}/ckpt", TIMESTAMP_CHECKPOINT_SCHEMA)
    src = spark.createDataFrame([(1, [1, 2], " Name ")], "ID int, L array<int>, Label string")
    work = tasks(spark, [("gone", "dbo.g", "2026-01-01", "2026-01-02", ["id"]),
                         ("src", "dbo.s", "2026-01-01", "2026-01-02", ["id"])])
    with pytest.raises(sync.RefreshRunError) as err:
        sync.full_refresh(spark, work, {"src": src}.get, db, store)
    assert [(o.status, o.rows) for o in err.value.outcomes] == [("failed", 0), ("refreshed", 1)]
    back = db.read("dbo.s")
    assert back.columns == ["id", "l", "label"] and back.first()["l"] == "[1,2]"
    assert [r["table_name"] for r in store.read().collect()] == ["src"]


def test_sql_server_statements():
    d = SqlServerDialect()
    merge = d.merge("dbo.accounts", "dbo.accounts_temp_load", ["account_id"], ["account_id", "v", "_change_type"])
    assert merge == (
        "MERGE INTO [dbo].[accounts] AS t USING [dbo].[accounts_temp_load] AS s ON t.[account_id] = s.[account_id] "
        "WHEN MATCHED AND s.[_change_type] = 'delete' THEN DELETE "
        "WHEN MATCHED THEN UPDATE SET t.[v] = s.[v] "
        "WHEN NOT MATCHED AND s.[_change_type] <> 'delete' THEN INSERT ([account_id], [v]) "
        "VALUES (s.[account_id], s.[v]);")
    long_name = "dbo." + "x" * 125
    assert len(d.staging_name(long_name).split(".")[-1]) == 128
    assert d.quote("a]b") == "[a]]b]"


def test_create_table_types(spark):
    df = spark.createDataFrame([], "Id bigint, b tinyint, d decimal(38,10), t timestamp, n timestamp_ntz, "
                                   "tags array<string>, raw binary, ok boolean, f float")
    assert SqlServerDialect().create_table("dbo.x", df.schema) == (
        "CREATE TABLE [dbo].[x] ([id] BIGINT, [b] SMALLINT, [d] DECIMAL(38,10), [t] DATETIMEOFFSET, "
        "[n] DATETIME2, [tags] NVARCHAR(MAX), [raw] VARBINARY(MAX), [ok] BIT, [f] REAL)")


def test_write_partitions_and_retry():
    assert write_partitions(1_000_000) is None
    assert write_partitions(2_500_000) == 250
    assert write_partitions(2_500_000, max_writers=64) == 64
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise IOError("transient")
        return "ok"

    assert retry(flaky, first_wait=0.01) == "ok" and len(calls) == 3
    with pytest.raises(IOError):
        retry(lambda: (_ for _ in ()).throw(IOError("down")), first_wait=0.01)


def test_replace_without_recreate_keeps_columns_and_needs_a_table(spark, scratch):
    db = FolderDatabase(spark, f"{scratch}/db")
    db.replace(spark.createDataFrame([(1, "a")], "id bigint, v string"), "dbo.t")
    db.replace(spark.createDataFrame([("z", 9, "extra")], "v string, id int, w string"), "dbo.t",
               create_table_auto=False)
    back = db.read("dbo.t")
    assert back.dtypes == [("id", "bigint"), ("v", "string")]
    assert [tuple(r) for r in back.collect()] == [(9, "z")]
    with pytest.raises(LookupError):
        db.replace(spark.createDataFrame([(1,)], "id int"), "dbo.missing", create_table_auto=False)


def test_two_merges_into_one_table_in_a_transaction_both_count(spark, scratch):
    db = FolderDatabase(spark, f"{scratch}/db")
    schema = "id bigint, v string, _change_type string"
    db.merge(spark.createDataFrame([(1, "a", "insert")], schema), "dbo.t", ["id"])
    db.begin()
    db.merge(spark.createDataFrame([(2, "b", "insert")], schema), "dbo.t", ["id"])
    db.merge(spark.createDataFrame([(3, "c", "insert"), (1, "a", "delete")], schema), "dbo.t", ["id"])
    db.commit()
    assert sorted(map(tuple, db.read("dbo.t").collect())) == [(2, "b"), (3, "c")]
    db.begin()
    db.merge(spark.createDataFrame([(2, "b", "delete")], schema), "dbo.t", ["id"])
    db.rollback()
    assert sorted(map(tuple, db.read("dbo.t").collect())) == [(2, "b"), (3, "c")]


class RecordedTarget(JdbcTarget):
    """Notes statements instead of sending them; the first ones to contain `fails` raise an error."""

    def __init__(self, spark, fails="", times=0):
        super().__init__(spark, "jdbc:none", {})
        self.said, self.fails, self.times = [], fails, times

    def begin(self):
        self._in_transaction = True
        self.said.append("begin")

    def commit(self):
        self._in_transaction = False
        self.said.append("commit")

    def close(self):
        self.said.append("close")

    def execute(self, sql):
        if self.times and self.fails in sql:
            self.times -= 1
            raise OSError("deadlock")
        self.said.append(sql.split(" [")[0])

    def _write(self, df, table, mode, extra=None):
        self.said.append(f"{mode} {table}")


def test_database_writes_repeat_whole_transactions(spark):
    rows = spark.createDataFrame([(1, "a")], "id int, v string")
    target = RecordedTarget(spark, "INSERT", 1)
    target.append(rows, "dbo.t")
    assert target.said == ["overwrite dbo.t_temp_load", "begin", "close", "begin", "INSERT INTO", "DROP TABLE IF EXISTS", "commit"]
    target = RecordedTarget(spark, "INSERT", 1)
    target.replace(rows, "dbo.t", create_table_auto=False)
    assert target.said == ["overwrite dbo.t_temp_load", "begin", "TRUNCATE TABLE", "close", "begin", "TRUNCATE TABLE", "INSERT INTO", "DROP TABLE IF EXISTS", "commit"]
    target = RecordedTarget(spark, "MERGE", 1)
    target.begin()
    with pytest.raises(OSError):
        target.merge(rows, "dbo.t", ["id"])


class ConnectedTarget(JdbcTarget):
    """Notes what it would send: whole statements, transaction marks and the tables that Spark writes."""

    def __init__(self, spark, fails=""):
        super().__init__(spark, "jdbc:none", {})
        self.said, self.fails = [], fails

    def connection(self):
        said = self.said
        return SimpleNamespace(setAutoCommit=lambda on: None, commit=lambda: said.append("commit"), rollback=lambda: said.append("rollback"))

    def execute(self, sql):
        if self.fails and self.fails in sql:
            raise OSError("refused")
        self.said.append(sql)

    def _write(self, df, table, mode, extra=None):
        self.said.append(f"{mode} {table}")


def test_merges_of_one_transaction_never_share_a_staging_table(spark):
    net = spark.createDataFrame([(1, "a", "insert")], "id int, v string, _change_type string")
    target = ConnectedTarget(spark)
    target.begin()
    target.merge(net, "dbo.t", ["id"])
    target.merge(net, "dbo.t", ["id"])
    target.commit()
    # Spark writes over other connections, so no table that the open transaction has used may be written or dropped.
    words = [s.split(" AS ")[0] for s in target.said]
    assert words == ["overwrite dbo.t_1_temp_load", "MERGE INTO [dbo].[t]", "overwrite dbo.t_2_temp_load", "MERGE INTO [dbo].[t]", "commit",
                     "DROP TABLE IF EXISTS [dbo].[t_1_temp_load]", "DROP TABLE IF EXISTS [dbo].[t_2_temp_load]"]
    target.said.clear()
    target.merge(net, "dbo.t", ["id"])
    assert [s.split(" AS ")[0] for s in target.said] == ["overwrite dbo.t_temp_load", "MERGE INTO [dbo].[t]", "DROP TABLE IF EXISTS [dbo].[t_temp_load]", "commit"]


def test_a_staging_table_that_stays_does_not_undo_a_commit(spark):
    target = ConnectedTarget(spark, fails="DROP TABLE")
    target.begin()
    target.append(spark.createDataFrame([(1,)], "id int"), "dbo.t")
    with pytest.warns(UserWarning, match="not dropped"):
        target.commit()
    assert target.said[-1] == "commit"


def test_merge_uses_the_names_of_the_table_it_creates(spark):
    net = spark.createDataFrame([(1, "a", "insert")], "` Id ` int, Name string, _change_type string")
    target = ConnectedTarget(spark)
    target.merge(net, "dbo.t", [" Id "], schema=net.drop("_change_type").schema)
    create, _, merge = target.said[:3]
    assert "([id] INT, [name]" in create
    assert "ON t.[id] = s.[id]" in merge and "SET t.[name] = s.[name]" in merge and "INSERT ([id], [name])" in merge


def test_long_names_have_staging_tables_of_their_own():
    d = SqlServerDialect()
    assert d.staging_name("dbo." + "x" * 126 + "a") != d.staging_name("dbo." + "x" * 126 + "b")


def test_a_table_of_keys_only_merges_without_an_update():
    statement = SqlServerDialect().merge("dbo.links", "dbo.links_temp_load", ["a", "b"], ["a", "b", "_change_type"])
    assert "UPDATE" not in statement and "THEN DELETE WHEN NOT MATCHED" in statement
