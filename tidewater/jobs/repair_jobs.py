"""Repairs of the accounts table: merging an extract with other columns, undoing a faulty job's commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.jobs.finvault import ACCOUNT_KEYS, lake, middle_range
from tidewater.operators.snapshots import merge_extract, revert_changes
from tidewater.sinks.tables import VersionedTable
from tidewater.sources.lake import work_dir


def merge_changed_schema(spark: SparkSession, root: str) -> DataFrame:
    """The database's accounts after an extract with a new column, and without an old one, was merged into them."""
    lk = lake(spark, root)
    target = VersionedTable(spark, f"{work_dir(spark, 'merge_changed_schema')}/accounts")
    target.write(lk.table("account_base"))
    target.update(lambda accounts: merge_extract(accounts, lk.table("account_current"), ACCOUNT_KEYS))
    return target.read()


def revert_commits(spark: SparkSession, root: str) -> DataFrame:
    """One correction per account that undoes the middle versions of the accounts feed."""
    feed = lake(spark, root).table("account_feed")
    return revert_changes(feed, ACCOUNT_KEYS, *middle_range(feed))


MERGE_CHANGED_SCHEMA_SQL = """
SELECT account_id, c.account_no, c.holder_name, c.email, c.status, c.currency, c.balance, c.overdraft_limit, c.opened_on, c.tags,
       c.address, c.attributes, b.signature, c.notes, c.updated_at, c.risk_band
FROM account_current c LEFT JOIN account_base b USING (account_id)
UNION ALL
SELECT b.*, NULL FROM account_base b ANTI JOIN account_current c USING (account_id)
"""
