"""First deliveries to a new consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.jobs.finvault import FEEDS, lake
from tidewater.plans.delivery import MANIFEST_SCHEMA, deliver_daily_files
from tidewater.sinks.files import FORMATS
from tidewater.sinks.tables import VersionedTable
from tidewater.sources.lake import work_dir


def export_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Deliver both change feeds whole, a file per table and day, and list the files with their rows and versions."""
    lk = lake(spark, root)
    out = work_dir(spark, "delivery")
    manifest = VersionedTable(spark, f"{out}/_manifest")
    valid = F.lower(F.coalesce("output_format", F.lit("parquet"))).isin(*FORMATS)
    for target in lk.table("export_targets").where(valid & F.col("source_table").isin(*FEEDS)).collect():
        table = target["source_table"]
        deliver_daily_files(lk.feed(table), table, out, target["prefix"], target["output_format"], manifest)
    listed = manifest.read()
    return spark.createDataFrame([], MANIFEST_SCHEMA) if listed is None else listed


EXPORT_MANIFEST_SQL = """
WITH changes AS (
  SELECT 'finvault.silver.accounts' AS source_table, _change_type AS c, _commit_version AS v, _commit_timestamp AS t FROM account_feed
  UNION ALL SELECT 'finvault.silver.holdings', _change_type, _commit_version, _commit_timestamp FROM holding_feed),
files AS (
  SELECT source_table, strftime(t AT TIME ZONE 'UTC', '%Y%m%d') AS day, count(*) AS "rows", min(v) AS first_version, max(v) AS last_version
  FROM changes WHERE c <> 'update_preimage' GROUP BY ALL),
named AS (SELECT *, lower(coalesce(output_format, 'parquet')) AS format, split_part(source_table, '.', -1) AS t FROM files JOIN export_targets USING (source_table))
SELECT CASE WHEN coalesce(prefix, '') = '' THEN '' ELSE prefix || '/' END || t || '/' || t || '_' || day || '.' || format AS path,
       source_table, format, "rows", first_version, last_version
FROM named WHERE format IN ('json', 'csv', 'parquet')
"""
