"""Jobs that ask what accounts looked like in the past.

Each job takes a Spark session and the lake folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.compare import comparable_columns
from tidewater.jobs.feed_jobs import ACCOUNT_ROW_ORDER_SQL, APPLICABLE_SQL, KEYED_ACCOUNT_CHANGES_SQL
from tidewater.jobs.finvault import ACCOUNT_KEYS, HOLDING_KEYS, lake
from tidewater.operators.changes import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, FEED_COLUMNS, PREIMAGE, dedupe_rows, drop_preimages, source_columns
from tidewater.operators.history import daily_totals, orphaned_periods, with_state_at

#: Versions, and microseconds, of one key's history that a task looks through at once.
VERSIONS, WEEK = 1024, 7 * 86_400_000_000


def daily_balances(spark: SparkSession, root: str) -> DataFrame:
    """Live accounts and their total balance per currency at the end of every day."""
    totals = daily_totals(lake(spark, root).table("account_feed"), ACCOUNT_KEYS, "currency", "balance")
    return totals.select("day", "currency", F.col("live").alias("accounts"), F.col("total").alias("balance"))


def holding_changes_with_account(spark: SparkSession, root: str) -> DataFrame:
    """Every holdings change with the holder, status and currency its account had at that time."""
    lk = lake(spark, root)
    changes = drop_preimages(lk.table("holding_feed")).select("account_id", "asset_code", "quantity", *FEED_COLUMNS)
    time, values = F.unix_micros(COMMIT_TIMESTAMP), ["holder_name", "status", "currency"]
    found = with_state_at(changes, time, lk.table("account_feed"), time, ACCOUNT_KEYS, values, block=WEEK)
    return found.select(*changes.columns, *[F.col(f"state.row.{c}") for c in values], F.col("state.version").alias("account_version"))


def positions_without_account(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a holdings position existed without its account, which a foreign key would refuse."""
    lk = lake(spark, root)
    return orphaned_periods(lk.table("holding_feed"), HOLDING_KEYS, lk.table("account_feed"), ACCOUNT_KEYS, block=WEEK)


def find_lost_changes(spark: SparkSession, root: str) -> DataFrame:
    """Updates whose old values are not those last recorded, which shows that changes were lost.

    When an account was touched is no part of its value, so `updated_at` may differ.
    """
    feed = lake(spark, root).table("account_feed")
    old = dedupe_rows(feed.where((F.col(CHANGE_TYPE) == PREIMAGE) & F.col("account_id").isNotNull()))
    columns = sorted(c for c in source_columns(feed) if c != "updated_at")
    old = old.select("account_id", COMMIT_VERSION, F.struct(*comparable_columns(old, columns)).alias("old"))
    found = with_state_at(old, F.col(COMMIT_VERSION) - 1, feed, F.col(COMMIT_VERSION), ACCOUNT_KEYS, columns, block=VERSIONS)
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"state.row.{c}")), F.lit(c)) for c in columns]))
    found = found.withColumn("differ", F.when(F.col("state").isNotNull(), differ)).where("state is null or size(differ) > 0")
    issue = F.when(F.col("state").isNull(), "no_earlier_state").otherwise("different")
    return found.select("account_id", COMMIT_VERSION, issue.alias("issue"), F.array_join("differ", ",").alias("changed_columns"), F.col("state.version").alias("expected_version"))


# Expected results as SQL (DuckDB dialect): changes are numbered latest first, and the lowest
# number up to a moment is the state at that moment.
NUMBERED_SQL = f"""
numbered AS (
  SELECT *, _change_type IN {APPLICABLE_SQL} AND _change_type <> 'delete' AS live, row_number() OVER (
    ORDER BY _commit_version DESC, (_change_type <> 'delete') DESC,
             (_change_type IN {APPLICABLE_SQL}) DESC, _commit_timestamp DESC, {ACCOUNT_ROW_ORDER_SQL}) AS place
  FROM ({KEYED_ACCOUNT_CHANGES_SQL}))
"""

DAILY_BALANCES_SQL = f"""
WITH {NUMBERED_SQL},
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(_commit_timestamp AS DATE)), max(CAST(_commit_timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM account_feed),
firsts AS (SELECT account_id, CAST(_commit_timestamp AS DATE) AS changed, min(place) AS place FROM numbered GROUP BY ALL),
last AS (SELECT day, account_id, min(place) AS place FROM days JOIN firsts ON changed <= day GROUP BY ALL)
SELECT day, currency, count(*) AS accounts, CAST(sum(coalesce(balance, 0)) AS DECIMAL(38, 2)) AS balance
FROM last JOIN numbered USING (place) WHERE live GROUP BY ALL
"""

HOLDING_CHANGES_WITH_ACCOUNT_SQL = f"""
WITH {NUMBERED_SQL},
moments AS (SELECT DISTINCT account_id, _commit_timestamp AS moment FROM holding_feed),
last AS (
  SELECT m.account_id, moment, min(place) AS place
  FROM moments m JOIN numbered n ON m.account_id = n.account_id AND n._commit_timestamp <= moment GROUP BY ALL)
SELECT h.account_id, asset_code, quantity, h._change_type, h._commit_version, h._commit_timestamp,
       holder_name, status, currency, n._commit_version AS account_version
FROM holding_feed h
LEFT JOIN last ON h.account_id = last.account_id AND h._commit_timestamp = moment
LEFT JOIN numbered n ON n.place = last.place AND live
WHERE h._change_type IS NOT NULL AND h._change_type <> 'update_preimage'
"""

# A position is looked at whenever it or its account changed; the last digit of the greatest
# number so far says whether the last change was no delete.
POSITIONS_WITHOUT_ACCOUNT_SQL = f"""
WITH h AS (
  SELECT account_id, asset_code, _commit_timestamp AS t, _commit_version * 2 + CAST(_change_type <> 'delete' AS INT) AS state
  FROM holding_feed WHERE _change_type IN {APPLICABLE_SQL} AND account_id IS NOT NULL AND asset_code IS NOT NULL),
a AS (
  SELECT account_id, _commit_timestamp AS t, _commit_version * 2 + CAST(_change_type <> 'delete' AS INT) AS state
  FROM account_feed WHERE _change_type IN {APPLICABLE_SQL} AND account_id IS NOT NULL),
moments AS (SELECT account_id, asset_code, t FROM h UNION SELECT h.account_id, asset_code, a.t FROM h JOIN a USING (account_id)),
held AS (
  SELECT m.account_id, m.asset_code, m.t, coalesce(max(state) % 2 = 1, false) AS held
  FROM moments m LEFT JOIN h ON h.account_id = m.account_id AND h.asset_code = m.asset_code AND h.t <= m.t GROUP BY ALL),
both_states AS (
  SELECT m.account_id, m.asset_code, m.t, m.held, coalesce(max(state) % 2 = 1, false) AS owned
  FROM held m LEFT JOIN a ON a.account_id = m.account_id AND a.t <= m.t GROUP BY ALL),
seen AS (
  SELECT account_id, asset_code, t, held AND NOT owned AS orphan,
         coalesce(lag(held AND NOT owned) OVER w, false) AS before,
         min(CASE WHEN NOT (held AND NOT owned) THEN t END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS to_time,
         coalesce(bool_or(owned) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS existed
  FROM both_states WINDOW w AS (PARTITION BY account_id, asset_code ORDER BY t))
SELECT account_id, asset_code, t AS from_time, to_time, CASE WHEN existed THEN 'deleted' ELSE 'not_created' END AS cause
FROM seen WHERE orphan AND NOT before
"""

_COMPARED = ["account_no", "address", "attributes", "balance", "currency", "email", "holder_name", "notes", "opened_on", "overdraft_limit", "signature", "status", "tags"]
_DIFFER = ", ".join(
    f"CASE WHEN {a} IS DISTINCT FROM {b} THEN '{c}' END"
    for c in _COMPARED
    for a, b in [(f"list_sort(map_entries(o.{c}))", f"list_sort(map_entries(n.{c}))") if c == "attributes" else (f"o.{c}", f"n.{c}")]
)
FIND_LOST_CHANGES_SQL = f"""
WITH {NUMBERED_SQL},
old AS (SELECT DISTINCT * FROM account_feed WHERE _change_type = 'update_preimage' AND account_id IS NOT NULL),
moments AS (SELECT DISTINCT account_id, _commit_version AS moment FROM old),
last AS (
  SELECT m.account_id, moment, min(place) AS place
  FROM moments m JOIN numbered n ON m.account_id = n.account_id AND n._commit_version < moment GROUP BY ALL),
checked AS (
  SELECT o.account_id, o._commit_version, n._commit_version AS expected_version, concat_ws(',', {_DIFFER}) AS differ
  FROM old o
  LEFT JOIN last ON o.account_id = last.account_id AND o._commit_version = moment
  LEFT JOIN numbered n ON n.place = last.place AND live)
SELECT account_id, _commit_version, CASE WHEN expected_version IS NULL THEN 'no_earlier_state' ELSE 'different' END AS issue,
       CASE WHEN expected_version IS NOT NULL THEN differ END AS changed_columns, expected_version
FROM checked WHERE expected_version IS NULL OR differ <> ''
"""
