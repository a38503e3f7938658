"""Reporting tables built from the lake's feeds and replaced whole on every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.encoding import decimal_from_base64, decimal_from_bytes
from tidewater.jobs.feed_jobs import LATEST_CHANGES_COMPOSITE_SQL, LATEST_CHANGES_SQL
from tidewater.jobs.finvault import ACCOUNT_KEYS, HOLDING_KEYS, lake
from tidewater.operators.changes import CHANGE_TYPE, DELETE, latest_changes
from tidewater.sinks.tables import VersionedTable
from tidewater.sources.lake import work_dir


def live_positions(holdings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Positions that exist now, with their cost and fee as decimals and the account they belong to."""
    live = F.col(CHANGE_TYPE) != DELETE
    positions = latest_changes(holdings, HOLDING_KEYS).where(live).select(
        *HOLDING_KEYS, "quantity", "custodian",
        decimal_from_bytes(F.col("cost_raw"), 4).alias("cost"),
        decimal_from_base64(F.col("fee_b64"), 2).alias("fee"),
    )
    owners = latest_changes(accounts, ACCOUNT_KEYS).where(live).select(
        *ACCOUNT_KEYS, F.lit(True).alias("account_found"), "holder_name", "status", "currency")
    return positions.join(owners, ACCOUNT_KEYS, "left").withColumn("account_found", F.coalesce("account_found", F.lit(False)))


def refresh_positions_report(spark: SparkSession, root: str) -> DataFrame:
    """Replace the report of live positions; readers keep the earlier one until the load is complete."""
    lk = lake(spark, root)
    report = live_positions(lk.table("holding_feed"), lk.table("account_feed"))
    table = VersionedTable(spark, f"{work_dir(spark, 'refresh_positions_report')}/reports/positions")
    table.write(report)
    return table.read(report.schema)


# Who holds which position, as SQL (DuckDB dialect); it leaves out the decoded amounts.
POSITION_OWNERS_SQL = f"""
WITH positions AS ({LATEST_CHANGES_COMPOSITE_SQL}), accounts AS ({LATEST_CHANGES_SQL})
SELECT p.account_id, p.asset_code, p.quantity, p.custodian, a.account_id IS NOT NULL AS account_found, a.holder_name, a.status, a.currency
FROM positions p LEFT JOIN accounts a ON a.account_id = p.account_id AND a._change_type <> 'delete'
WHERE p._change_type <> 'delete'
"""
