"""The archive of a feed: what reads open, sizes of files, and erasure."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidewater.jobs import archive_jobs
from tidewater.sinks.archive import FeedArchive
from tidewater.sinks.tables import VersionLog
from tidewater.testing import compare_with_sql


def changes(spark, n=12_000):
    # Every other change belongs to one busy key.
    return spark.range(n).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 301 = 1 THEN null ELSE id % 997 END AS key", "CASE WHEN id % 3 = 0 THEN '' ELSE 'secret' || id END AS note",
        "'insert' AS _change_type", "id AS _commit_version", "timestamp_seconds(1767225600 + id * 2400) AS _commit_timestamp",
    )


def files_in(folder):
    return [os.path.join(d, f) for d, _, names in os.walk(folder.removeprefix("file:")) for f in names if f.endswith(".parquet")]


def test_reads_of_a_key_or_a_day_open_few_files_of_even_size(spark, scratch):
    feed = changes(spark)
    archive = FeedArchive(spark, f"{scratch}/archive", ["key"], buckets=8)
    archive.write(feed)
    every = files_in(archive.folder())
    rows = [r["count"] for r in spark.read.parquet(*every).groupBy("_metadata.file_path").count().collect()]
    assert sum(rows) == 12_000 and max(rows) <= 4 * sorted(rows)[len(rows) // 2]
    day = dt.date(2026, 5, 17)
    for part, want in ((archive.read(feed.schema, key=[500]), feed.where("key = 500")), (archive.read(feed.schema, key=[None]), feed.where("key IS NULL")),
                       (archive.read(feed.schema, day=day), feed.where("to_date(_commit_timestamp) = '2026-05-17'"))):
        assert sorted(map(tuple, part.collect()), key=str) == sorted(map(tuple, want.collect()), key=str) != []
        opened = part.select("_metadata.file_path").distinct().count()
        assert opened <= len(every) / 6


def test_erased_values_are_in_no_file(spark, scratch):
    feed = changes(spark, 600)
    archive = FeedArchive(spark, f"{scratch}/archive", ["key"], buckets=4)
    archive.write(feed)
    first = archive.folder()
    assert archive.erase(feed.schema, spark.createDataFrame([(1,), (None,)], "key bigint"), ["note"]) == []
    kept = {r.note for r in spark.read.parquet(*files_in(f"{scratch}/archive")).collect()}
    assert kept - {None} == {r.note for r in feed.where("key IS NULL OR key <> 1").collect()} and not os.path.exists(first)
    later = FeedArchive(spark, f"{scratch}/archive", ["key"], buckets=4)
    assert len(later.erase(feed.schema, spark.createDataFrame([(3,)], "key bigint"), ["note"])) == 1  # another run's files are only named


def test_a_stopped_rewrite_leaves_the_archive(spark, scratch, monkeypatch):
    feed = changes(spark, 300)
    archive = FeedArchive(spark, f"{scratch}/archive", ["key"])
    archive.write(feed)

    def stop(self, number, text):
        raise OSError("stopped")

    monkeypatch.setattr(VersionLog, "claim", stop)
    with pytest.raises(OSError):
        archive.erase(feed.schema, feed, ["note"])
    assert archive.read(feed.schema).exceptAll(feed).isEmpty() and archive.read(feed.schema).count() == 300


@pytest.mark.parametrize("job,sql", [(archive_jobs.compact_feed_archive, archive_jobs.COMPACT_FEED_ARCHIVE_SQL), (archive_jobs.erase_closed_accounts, archive_jobs.ERASE_CLOSED_ACCOUNTS_SQL)])
def test_archives_equal_sql(spark, data_dir, scratch, job, sql):
    root = f"{data_dir}/sf0.001"
    result = compare_with_sql(job(spark, root), sql, root, scratch)
    assert result["ok"] and result["want"], result
