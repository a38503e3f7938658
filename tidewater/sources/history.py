"""Commit history of lake tables.

A history holds one row per commit: `table_name`, `version`, `timestamp` and
the operation. Commits such as OPTIMIZE change no rows, so a history can list
versions a feed never mentions; when no history is kept, one can be derived
from the feed, though it cannot see commits without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.changes import COMMIT_TIMESTAMP, COMMIT_VERSION

# Operations that write rows; a commit of one of these should have feed rows.
DATA_OPERATIONS = ("WRITE", "MERGE", "UPDATE", "DELETE", "STREAMING UPDATE")


def commit_history(history: DataFrame, table_name: str) -> DataFrame:
    """Commits of one table (exact name), every column as stored."""
    return history.where(F.col("table_name") == F.lit(table_name))


def distinct_commits(history: DataFrame) -> DataFrame:
    """One row per (table, version): repeated history rows are copies of one commit."""
    return history.dropDuplicates(["table_name", "version"])


def commit_history_from_feed(feed: DataFrame) -> DataFrame:
    """One row per version present in a feed, timed by its greatest commit timestamp."""
    return feed.groupBy(F.col(COMMIT_VERSION).alias("version")).agg(F.max(COMMIT_TIMESTAMP).alias("timestamp"))
