"""Jobs that encode columns for flat and database sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidewater.functions import encoding
from tidewater.functions.names import standardize_name_expr, standardize_name
from tidewater.functions.sqltypes import sql_server_type
from tidewater.jobs.finvault import lake, middle_range
from tidewater.operators.changes import COMMIT_VERSION

# Byte layouts of the holdings feed: cost is a signed unscaled integer at
# scale 4, the fee an unsigned one at scale 2 in base64 text. Balances are
# encoded at their own scale of 2.
COST_SCALE = 4
FEE_SCALE = 2
BALANCE_SCALE = 2


def nested_to_json(spark: SparkSession, root: str) -> DataFrame:
    """The accounts extract with lists, maps and structs as JSON text."""
    return encoding.nested_to_json(lake(spark, root).table("account_current"))


def binary_to_base64(spark: SparkSession, root: str) -> DataFrame:
    """The database copy of accounts with the signature as one-line base64."""
    return encoding.binary_to_base64(lake(spark, root).table("account_base"))


def binary_to_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Holdings costs decoded from signed big-endian bytes into exact decimals."""
    feed = lake(spark, root).table("holding_feed")
    return feed.select(
        "account_id", "asset_code", COMMIT_VERSION, "_change_type",
        encoding.decimal_from_bytes(F.col("cost_raw"), COST_SCALE, signed=True).alias("cost"),
    )


def fee_from_base64(spark: SparkSession, root: str) -> DataFrame:
    """Holdings fees decoded from base64 unsigned big-endian integers."""
    feed = lake(spark, root).table("holding_feed")
    return feed.select(
        "account_id", "asset_code", COMMIT_VERSION, "_change_type",
        encoding.decimal_from_base64(F.col("fee_b64"), FEE_SCALE, signed=False).alias("fee"),
    )


def decimal_to_binary(spark: SparkSession, root: str) -> DataFrame:
    """Account balances as base64 of signed big-endian unscaled integers."""
    base = lake(spark, root).table("account_base")
    dt = base.schema["balance"].dataType
    return base.select(
        "account_id", "balance",
        encoding.decimal_to_bytes_base64(F.col("balance"), BALANCE_SCALE, source_scale=dt.scale,
                                         source_precision=dt.precision).alias("balance_b64"),
    )


def prepare_staging(spark: SparkSession, root: str) -> DataFrame:
    """Middle-range account changes as text columns for a staging table."""
    feed = lake(spark, root).table("account_feed")
    lo, hi = middle_range(feed)
    batch = feed.where(F.col(COMMIT_VERSION).between(lo, hi))
    return encoding.prepare_staging(batch)


def before_write(spark: SparkSession, root: str) -> DataFrame:
    """The rows a full refresh writes when a hook drops closed accounts after serialization."""
    from tidewater.plans.refresh import prepare_refresh

    def drop_closed(df: DataFrame) -> DataFrame:
        status = F.lower(F.trim(F.col("status")))
        return df.where(status.isNull() | (status != F.lit("closed")))

    source = lake(spark, root).table("account_current")
    return prepare_refresh(source, serialize_nested=True, serialize_binary=False, before_write=drop_closed)


def standardize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Normalized merge-key names of every work-list row; rows whose names collide fail."""
    tasks = lake(spark, root).table("sync_tasks")
    names = F.transform(F.col("merge_keys"), standardize_name_expr)
    ok = F.size(F.array_distinct(names)) == F.size(names)
    return tasks.where(ok).select(
        "source_table", "target_table", F.posexplode(names).alias("pos", "name")
    ).select("source_table", "target_table", (F.col("pos") + 1).cast("int").alias("position"), "name")


def target_column_types(spark: SparkSession, root: str) -> DataFrame:
    """The database column type chosen for each column of the accounts extract."""
    schema = lake(spark, root).table("account_current").schema
    rows = [(i + 1, standardize_name(f.name), sql_server_type(f.dataType)) for i, f in enumerate(schema.fields)]
    out = StructType([StructField("position", IntegerType()), StructField("name", StringType()),
                      StructField("sql_type", StringType())])
    return spark.createDataFrame(rows, out)


BINARY_TO_BASE64_SQL = """
SELECT * REPLACE (to_base64(signature) AS signature) FROM account_base
"""

STANDARDIZE_COLUMNS_SQL = """
WITH t AS (
  SELECT source_table, target_table, list_transform(merge_keys, lambda x: lower(trim(x))) AS names FROM sync_tasks),
ok AS (SELECT * FROM t WHERE len(list_distinct(names)) = len(names)),
e AS (SELECT source_table, target_table, names, unnest(range(1, len(names) + 1)) AS pos FROM ok)
SELECT source_table, target_table, CAST(pos AS INTEGER) AS position, names[pos] AS name FROM e
"""
