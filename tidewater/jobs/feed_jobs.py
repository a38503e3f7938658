"""Jobs that read the change feeds and reduce or reshape them.

Each job takes a Spark session and the lake folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.jobs.finvault import ACCOUNT_KEYS, ACCOUNTS, HOLDING_KEYS, lake, middle_range
from tidewater.operators import changes as ch
from tidewater.operators import pruning
from tidewater.operators.sequence import with_sequence
from tidewater.sources import history
from tidewater.sources.feed import changes_by_timestamp, changes_by_version, read_snapshot


def latest_changes(spark: SparkSession, root: str) -> DataFrame:
    """Last applicable change of every account, one row per key."""
    return ch.latest_changes(lake(spark, root).table("account_feed"), ACCOUNT_KEYS)


def latest_changes_composite(spark: SparkSession, root: str) -> DataFrame:
    """Last applicable change of every (account, asset) holding."""
    return ch.latest_changes(lake(spark, root).table("holding_feed"), HOLDING_KEYS)


def latest_changes_keep_ties(spark: SparkSession, root: str) -> DataFrame:
    """Every change at each account's latest commit time, as a time-ordered merge sees them."""
    return ch.latest_changes(lake(spark, root).table("account_feed"), ACCOUNT_KEYS, keep_ties=True)


def latest_changes_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """Last change per account where a null account id is a key of its own."""
    return ch.latest_changes(lake(spark, root).table("account_feed"), ACCOUNT_KEYS, null_safe=True)


def last_commit_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest commit time at which each account changed."""
    return ch.last_commit_per_key(lake(spark, root).table("account_feed"), ACCOUNT_KEYS)


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """The database copy of accounts after applying the whole feed's net changes."""
    lk = lake(spark, root)
    net = ch.net_change_rows(lk.table("account_feed"), ACCOUNT_KEYS)
    return ch.apply_changes(lk.table("account_base"), net, ACCOUNT_KEYS)


def apply_few_changes(spark: SparkSession, root: str) -> DataFrame:
    """The same merge for a large table of which few rows changed: the others are not shuffled."""
    lk = lake(spark, root)
    net = ch.net_change_rows(lk.table("account_feed"), ACCOUNT_KEYS)
    return pruning.apply_few_changes(lk.table("account_base"), net, ACCOUNT_KEYS)


def state_as_of_version(spark: SparkSession, root: str) -> DataFrame:
    """Accounts as they stood at the middle-range end version, from the feed alone."""
    feed = lake(spark, root).table("account_feed")
    _, hi = middle_range(feed)
    return ch.state_as_of(feed, ACCOUNT_KEYS, hi)


def key_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every state each account held, with the versions and times it began and ended."""
    return ch.key_history_intervals(lake(spark, root).table("account_feed"), ACCOUNT_KEYS)


def drop_preimages(spark: SparkSession, root: str) -> DataFrame:
    """The accounts feed without pre-images and rows lacking a change type."""
    return ch.drop_preimages(lake(spark, root).table("account_feed"))


def drop_change_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The accounts feed without its three feed columns."""
    return ch.drop_change_metadata(lake(spark, root).table("account_feed"))


def applicable_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts changes a merge can apply."""
    return ch.applicable_changes(lake(spark, root).table("account_feed"))


def changes_by_version_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts changes in the middle version range, pre-images removed."""
    feed = lake(spark, root).table("account_feed")
    lo, hi = middle_range(feed)
    return changes_by_version(feed, lo, hi)


def changes_by_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts changes committed in the second quarter of 2026."""
    feed = lake(spark, root).table("account_feed")
    return changes_by_timestamp(feed, "2026-04-01T00:00:00Z", "2026-06-30T23:59:59.999999Z")


def dedupe_feed(spark: SparkSession, root: str) -> DataFrame:
    """The accounts feed with exact repeated rows removed."""
    return ch.dedupe_rows(lake(spark, root).table("account_feed"))


def order_changes(spark: SparkSession, root: str) -> DataFrame:
    """The accounts feed ordered by key then commit time, numbered from 1."""
    ordered = ch.order_changes(lake(spark, root).table("account_feed"), ACCOUNT_KEYS)
    return with_sequence(ordered, "seq")


def read_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """The current accounts extract as a full-refresh source."""
    return read_snapshot(spark, lake(spark, root).path("account_current"))


def commit_history_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """A commit list of accounts derived from its feed."""
    return history.commit_history_from_feed(lake(spark, root).table("account_feed"))


def commit_history(spark: SparkSession, root: str) -> DataFrame:
    """The commits of the accounts table with their times and operations."""
    commits = history.commit_history(lake(spark, root).table("table_history"), ACCOUNTS)
    return commits.select("version", "timestamp", "operation")


# Expected results as SQL (DuckDB dialect) stating what the jobs above return, over views
# named after the lake tables. Used by the test suite to check the jobs.

APPLICABLE_SQL = "('insert', 'delete', 'update_postimage', 'merge')"


def _greater_row_first(columns: list[str]) -> str:
    """ORDER BY terms ranking the greater row value first, as the jobs break ties (nulls lowest)."""
    terms = []
    for c in columns:
        expr = "list_sort(map_entries(attributes))" if c == "attributes" else c
        terms.append(f"{expr} DESC NULLS LAST")
    return ", ".join(terms)


# Tie-break terms for rows of one key in one version, accounts and holdings.
ACCOUNT_ROW_ORDER_SQL = _greater_row_first([
    "account_id", "account_no", "holder_name", "email", "status", "currency", "balance", "overdraft_limit",
    "opened_on", "tags", "address", "attributes", "signature", "notes", "updated_at"])
HOLDING_ROW_ORDER_SQL = _greater_row_first([
    "account_id", "asset_code", "quantity", "cost_raw", "fee_b64", "lot_ids", "valuation", "custodian"])

KEYED_ACCOUNT_CHANGES_SQL = """
SELECT * FROM account_feed
WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage' AND account_id IS NOT NULL
"""

LATEST_CHANGES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY account_id
    ORDER BY _commit_version DESC, (_change_type <> 'delete') DESC,
             (_change_type IN {APPLICABLE_SQL}) DESC, _commit_timestamp DESC, {ACCOUNT_ROW_ORDER_SQL}) AS rn
  FROM ({KEYED_ACCOUNT_CHANGES_SQL}))
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 AND _change_type IN {APPLICABLE_SQL}
"""

LATEST_CHANGES_COMPOSITE_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY account_id, asset_code
    ORDER BY _commit_version DESC, (_change_type <> 'delete') DESC,
             (_change_type IN {APPLICABLE_SQL}) DESC, _commit_timestamp DESC, {HOLDING_ROW_ORDER_SQL}) AS rn
  FROM holding_feed
  WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage'
    AND account_id IS NOT NULL AND asset_code IS NOT NULL)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 AND _change_type IN {APPLICABLE_SQL}
"""

LATEST_CHANGES_KEEP_TIES_SQL = f"""
WITH r AS ({KEYED_ACCOUNT_CHANGES_SQL}),
m AS (SELECT account_id, max(_commit_timestamp) AS max_commit_timestamp FROM r GROUP BY account_id)
SELECT r.*, m.max_commit_timestamp
FROM r JOIN m ON r.account_id = m.account_id AND r._commit_timestamp = m.max_commit_timestamp
WHERE r._change_type IN {APPLICABLE_SQL}
"""

LATEST_CHANGES_NULL_SAFE_SQL = f"""
WITH nul AS (
  SELECT * FROM account_feed
  WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage' AND account_id IS NULL),
top AS (SELECT * FROM nul WHERE _commit_version = (SELECT max(_commit_version) FROM nul)),
best AS (SELECT * FROM top
         WHERE (_change_type <> 'delete') = (SELECT bool_or(_change_type <> 'delete') FROM top))
({LATEST_CHANGES_SQL})
UNION ALL
(SELECT DISTINCT * FROM best WHERE _change_type IN {APPLICABLE_SQL})
"""

LAST_COMMIT_PER_KEY_SQL = f"""
SELECT account_id, max(_commit_timestamp) AS max_commit_timestamp
FROM ({KEYED_ACCOUNT_CHANGES_SQL}) GROUP BY account_id
"""

APPLY_CHANGES_SQL = f"""
WITH net AS ({LATEST_CHANGES_SQL})
SELECT * FROM account_base WHERE account_id NOT IN (SELECT account_id FROM net)
UNION ALL
SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp) FROM net WHERE _change_type <> 'delete'
"""

STATE_AS_OF_VERSION_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY account_id
    ORDER BY _commit_version DESC, (_change_type <> 'delete') DESC,
             (_change_type IN {APPLICABLE_SQL}) DESC, _commit_timestamp DESC, {ACCOUNT_ROW_ORDER_SQL}) AS rn
  FROM ({KEYED_ACCOUNT_CHANGES_SQL})
  WHERE _commit_version <= (SELECT max(_commit_version) // 2 FROM account_feed))
SELECT * EXCLUDE (rn, _change_type, _commit_version, _commit_timestamp) FROM ranked
WHERE rn = 1 AND _change_type IN ('insert', 'update_postimage', 'merge')
"""

KEY_HISTORY_INTERVALS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY account_id, _commit_version
    ORDER BY (_change_type <> 'delete') DESC, (_change_type IN {APPLICABLE_SQL}) DESC,
             _commit_timestamp DESC, {ACCOUNT_ROW_ORDER_SQL}) AS rn
  FROM ({KEYED_ACCOUNT_CHANGES_SQL})),
kept AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 AND _change_type IN {APPLICABLE_SQL}),
nxt AS (
  SELECT *, lead(_commit_version) OVER w AS valid_to_version, lead(_commit_timestamp) OVER w AS valid_to
  FROM kept WINDOW w AS (PARTITION BY account_id ORDER BY _commit_version))
SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp, valid_to_version, valid_to),
       _commit_version AS valid_from_version, _commit_timestamp AS valid_from,
       valid_to_version, valid_to, valid_to_version IS NULL AS is_current
FROM nxt WHERE _change_type <> 'delete'
"""

DROP_PREIMAGES_SQL = """
SELECT * FROM account_feed WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage'
"""

DROP_CHANGE_METADATA_SQL = """
SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp) FROM account_feed
"""

APPLICABLE_CHANGES_SQL = f"SELECT * FROM account_feed WHERE _change_type IN {APPLICABLE_SQL}"

CHANGES_BY_VERSION_SQL = """
SELECT * FROM account_feed
WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage'
  AND _commit_version BETWEEN (SELECT max(_commit_version) // 4 FROM account_feed)
                          AND (SELECT max(_commit_version) // 2 FROM account_feed)
"""

CHANGES_BY_TIMESTAMP_SQL = """
SELECT * FROM account_feed
WHERE _change_type IS NOT NULL AND _change_type <> 'update_preimage'
  AND _commit_timestamp BETWEEN TIMESTAMPTZ '2026-04-01 00:00:00+00'
                            AND TIMESTAMPTZ '2026-06-30 23:59:59.999999+00'
"""

DEDUPE_FEED_SQL = "SELECT DISTINCT * FROM account_feed"

READ_SNAPSHOT_SQL = "SELECT * FROM account_current"

COMMIT_HISTORY_SQL = """
SELECT version, "timestamp", operation FROM table_history WHERE table_name = 'finvault.silver.accounts'
"""

COMMIT_HISTORY_FROM_FEED_SQL = """
SELECT _commit_version AS version, max(_commit_timestamp) AS "timestamp" FROM account_feed GROUP BY 1
"""
