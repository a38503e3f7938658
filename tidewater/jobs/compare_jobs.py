"""Jobs that compare the database copy of accounts with a later extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.compare import align_schemas as align
from tidewater.jobs.feed_jobs import APPLY_CHANGES_SQL
from tidewater.jobs.finvault import ACCOUNT_KEYS, lake
from tidewater.operators import changes as ch
from tidewater.operators import pruning, snapshots

# Columns compared by the row-agreement checks.
MATCH_COLUMNS = ["status", "balance", "email"]


def _flags(spark: SparkSession, root: str) -> DataFrame:
    lk = lake(spark, root)
    return snapshots.match_flags(lk.table("account_base"), lk.table("account_current"), ACCOUNT_KEYS, MATCH_COLUMNS)


def columns_match(spark: SparkSession, root: str) -> DataFrame:
    """Three-valued agreement of status, balance and email per account pair."""
    return _flags(spark, root).select("account_id", "matched")


def columns_match_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """Null-safe agreement of status, balance and email per account pair."""
    return _flags(spark, root).select("account_id", F.col("matched_null_safe").alias("matched"))


def columns_differ(spark: SparkSession, root: str) -> DataFrame:
    """Plain and null-safe difference of status, balance and email per account pair."""
    return _flags(spark, root).select("account_id", "differ_plain", "differ_null_safe")


def changed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Names of the columns that changed between the database copy and the extract."""
    lk = lake(spark, root)
    return snapshots.changed_columns(lk.table("account_base"), lk.table("account_current"), ACCOUNT_KEYS)


def align_schemas(spark: SparkSession, root: str) -> DataFrame:
    """The database copy and the extract stacked with one column set, tagged by side."""
    lk = lake(spark, root)
    left, right = align(lk.table("account_base"), lk.table("account_current"))
    return left.withColumn("side", F.lit("left")).unionByName(right.withColumn("side", F.lit("right")))


def diff_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The change feed that turns the database copy into the later extract."""
    lk = lake(spark, root)
    return snapshots.diff_snapshots(lk.table("account_base"), lk.table("account_current"), ACCOUNT_KEYS)


def diff_similar_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The same change feed, found by joining only the parts whose digests differ."""
    lk = lake(spark, root)
    return pruning.diff_similar_snapshots(lk.table("account_base"), lk.table("account_current"), ACCOUNT_KEYS)


def reconcile_target(spark: SparkSession, root: str) -> DataFrame:
    """Problems left after applying the whole feed to the database copy, against the extract."""
    lk = lake(spark, root)
    net = ch.net_change_rows(lk.table("account_feed"), ACCOUNT_KEYS)
    target = ch.apply_changes(lk.table("account_base"), net, ACCOUNT_KEYS)
    return snapshots.reconcile(target, lk.table("account_current"), ACCOUNT_KEYS)


# Expected results as SQL (DuckDB dialect) over views named after the lake tables.

_PAIRS_SQL = "FROM account_base b JOIN account_current c ON b.account_id = c.account_id"

COLUMNS_MATCH_SQL = f"""
SELECT b.account_id, (b.status = c.status AND b.balance = c.balance AND b.email = c.email) AS matched {_PAIRS_SQL}
"""

COLUMNS_MATCH_NULL_SAFE_SQL = f"""
SELECT b.account_id,
  (b.status IS NOT DISTINCT FROM c.status AND b.balance IS NOT DISTINCT FROM c.balance
   AND b.email IS NOT DISTINCT FROM c.email) AS matched {_PAIRS_SQL}
"""

COLUMNS_DIFFER_SQL = f"""
SELECT b.account_id,
  NOT (b.status = c.status AND b.balance = c.balance AND b.email = c.email) AS differ_plain,
  NOT (b.status IS NOT DISTINCT FROM c.status AND b.balance IS NOT DISTINCT FROM c.balance
       AND b.email IS NOT DISTINCT FROM c.email) AS differ_null_safe {_PAIRS_SQL}
"""

# Shared non-key columns of the two account tables, in ascending order.
_SHARED = ["account_no", "address", "attributes", "balance", "currency", "email", "holder_name", "notes",
           "opened_on", "overdraft_limit", "status", "tags", "updated_at"]


def _differ_terms(left: str, right: str) -> str:
    terms = []
    for c in _SHARED:
        lc, rc = f"{left}.{c}", f"{right}.{c}"
        if c == "attributes":
            lc, rc = f"list_sort(map_entries({lc}))", f"list_sort(map_entries({rc}))"
        terms.append(f"CASE WHEN {lc} IS DISTINCT FROM {rc} THEN '{c}' END")
    return "nullif(concat_ws(',', " + ", ".join(terms) + "), '')"


CHANGED_COLUMNS_SQL = f"""
SELECT b.account_id, CASE WHEN c.account_id IS NULL THEN NULL ELSE {_differ_terms('b', 'c')} END AS changed_columns
FROM account_base b LEFT JOIN account_current c ON b.account_id = c.account_id
"""

_ALIGNED_OLD_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS risk_band FROM account_base"
_ALIGNED_NEW_SQL = """
SELECT account_id, account_no, holder_name, email, status, currency, balance, overdraft_limit, opened_on,
       tags, address, attributes, CAST(NULL AS BLOB) AS signature, notes, updated_at, risk_band
FROM account_current
"""

ALIGN_SCHEMAS_SQL = f"""
SELECT *, 'left' AS side FROM ({_ALIGNED_OLD_SQL})
UNION ALL
SELECT *, 'right' AS side FROM ({_ALIGNED_NEW_SQL})
"""


def _all_differ(left: str, right: str) -> str:
    cols = _SHARED + ["signature", "risk_band"]
    terms = []
    for c in cols:
        lc, rc = f"{left}.{c}", f"{right}.{c}"
        if c == "attributes":
            lc, rc = f"list_sort(map_entries({lc}))", f"list_sort(map_entries({rc}))"
        terms.append(f"{lc} IS DISTINCT FROM {rc}")
    return " OR ".join(terms)


DIFF_SNAPSHOTS_SQL = f"""
WITH o AS ({_ALIGNED_OLD_SQL}), n AS ({_ALIGNED_NEW_SQL}),
changed AS (SELECT o.account_id FROM o JOIN n ON o.account_id = n.account_id WHERE {_all_differ('o', 'n')})
SELECT *, 'insert' AS _change_type, CAST(1 AS BIGINT) AS _commit_version FROM n
  WHERE account_id NOT IN (SELECT account_id FROM o)
UNION ALL
SELECT *, 'delete', CAST(1 AS BIGINT) FROM o WHERE account_id NOT IN (SELECT account_id FROM n)
UNION ALL
SELECT *, 'update_preimage', CAST(1 AS BIGINT) FROM o WHERE account_id IN (SELECT account_id FROM changed)
UNION ALL
SELECT *, 'update_postimage', CAST(1 AS BIGINT) FROM n WHERE account_id IN (SELECT account_id FROM changed)
"""


RECONCILE_TARGET_SQL = f"""
WITH t AS ({APPLY_CHANGES_SQL}), c AS (SELECT * FROM account_current)
SELECT coalesce(t.account_id, c.account_id) AS account_id,
  CASE WHEN t.account_id IS NULL THEN 'missing_in_target'
       WHEN c.account_id IS NULL THEN 'extra_in_target' ELSE 'different' END AS issue,
  CASE WHEN t.account_id IS NOT NULL AND c.account_id IS NOT NULL THEN {_differ_terms('t', 'c')} END
    AS changed_columns
FROM t FULL OUTER JOIN c ON t.account_id = c.account_id
WHERE t.account_id IS NULL OR c.account_id IS NULL OR {_differ_terms('t', 'c')} IS NOT NULL
"""
