"""Settings of the banking lake the jobs run against.

Two lake tables publish a change feed: accounts (key `account_id`) and
holdings (key `account_id, asset_code`). The lake folder also holds the
database's earlier copy of accounts, a later full extract of accounts, the
lake's commit history, the two checkpoint tables, the database work list and
the per-table export settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changes import COMMIT_VERSION
from tidewater.sources.lake import Lake

ACCOUNTS = "finvault.silver.accounts"
HOLDINGS = "finvault.silver.holdings"
ACCOUNT_KEYS = ["account_id"]
HOLDING_KEYS = ["account_id", "asset_code"]
FILE_DESTINATION = "s3"
DATABASE_DESTINATION = "sqlserver"

FEEDS = {ACCOUNTS: "account_feed", HOLDINGS: "holding_feed"}
SNAPSHOTS = {ACCOUNTS: "account_current"}
KEYS = {ACCOUNTS: ACCOUNT_KEYS, HOLDINGS: HOLDING_KEYS}


def lake(spark: SparkSession, root: str) -> Lake:
    """The lake at `root`, with times shown in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Lake(spark, root, feeds=FEEDS, snapshots=SNAPSHOTS)


def top_version(feed: DataFrame) -> int | None:
    """Highest commit version in a feed (one small aggregate)."""
    return feed.agg(F.max(COMMIT_VERSION)).first()[0]


def middle_range(feed: DataFrame) -> tuple[int, int]:
    """The version range from a quarter to half of the feed's top version, a typical rerun window."""
    m = top_version(feed) or 0
    return m // 4, m // 2
