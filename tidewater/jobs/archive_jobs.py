"""The long-term archive of account changes: compaction and erasure of personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.jobs.finvault import ACCOUNT_KEYS, lake
from tidewater.operators.changes import CHANGE_TYPE, DELETE, latest_changes
from tidewater.sinks.archive import FeedArchive
from tidewater.sources.lake import work_dir

#: Columns of an account that say who holds it.
PERSONAL_COLUMNS = ("account_no", "holder_name", "email", "address", "signature", "notes")


def compact_feed_archive(spark: SparkSession, root: str) -> DataFrame:
    """All account changes, read back from an archive that is laid out by key and commit time."""
    feed = lake(spark, root).table("account_feed")
    archive = FeedArchive(spark, f"{work_dir(spark, 'archive')}/accounts", ACCOUNT_KEYS)
    archive.write(feed)
    return archive.read(feed.schema)


def erase_closed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The archive of account changes after the holders' data of all deleted accounts is gone from its files."""
    feed = lake(spark, root).table("account_feed")
    archive = FeedArchive(spark, f"{work_dir(spark, 'erasure')}/accounts", ACCOUNT_KEYS)
    archive.write(feed)
    closed = latest_changes(archive.read(feed.schema), ACCOUNT_KEYS).where(f"{CHANGE_TYPE} = '{DELETE}'")
    archive.erase(feed.schema, closed, PERSONAL_COLUMNS)
    return archive.read(feed.schema)


COMPACT_FEED_ARCHIVE_SQL = "SELECT * FROM account_feed"

ERASE_CLOSED_ACCOUNTS_SQL = """
WITH last AS (
  SELECT account_id, _change_type AS c FROM account_feed
  WHERE account_id IS NOT NULL AND _change_type IS NOT NULL AND _change_type <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY _commit_version DESC, _change_type = 'delete') = 1),
closed AS (SELECT account_id FROM last WHERE c = 'delete')
SELECT * EXCLUDE (gone) REPLACE (
  CASE WHEN gone THEN NULL ELSE account_no END AS account_no, CASE WHEN gone THEN NULL ELSE holder_name END AS holder_name,
  CASE WHEN gone THEN NULL ELSE email END AS email, CASE WHEN gone THEN NULL ELSE address END AS address,
  CASE WHEN gone THEN NULL ELSE signature END AS signature, CASE WHEN gone THEN NULL ELSE notes END AS notes)
FROM (SELECT f.*, c.account_id IS NOT NULL AS gone FROM account_feed f LEFT JOIN closed c USING (account_id))
"""
