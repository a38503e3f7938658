"""Database column types for tables created from a Spark schema (SQL Server dialect)."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

# Spark type name -> SQL Server column type. Bytes map to SMALLINT because the
# server's TINYINT is unsigned; text without a bound is VARCHAR(MAX); nested
# values arrive as JSON text in NVARCHAR(MAX).
SQL_SERVER_TYPES = {
    BooleanType: "BIT",
    ByteType: "SMALLINT",
    ShortType: "SMALLINT",
    IntegerType: "INT",
    LongType: "BIGINT",
    FloatType: "REAL",
    DoubleType: "FLOAT",
    StringType: "VARCHAR(MAX)",
    BinaryType: "VARBINARY(MAX)",
    DateType: "DATE",
    TimestampType: "DATETIMEOFFSET",
    TimestampNTZType: "DATETIME2",
    ArrayType: "NVARCHAR(MAX)",
    MapType: "NVARCHAR(MAX)",
    StructType: "NVARCHAR(MAX)",
}


def sql_server_type(dt: DataType) -> str:
    """The SQL Server column type for a Spark type; anything unknown is VARCHAR(MAX)."""
    if isinstance(dt, DecimalType):
        return f"DECIMAL({dt.precision},{dt.scale})"
    if isinstance(dt, VarcharType):
        return f"VARCHAR({dt.length})"
    if isinstance(dt, CharType):
        return f"CHAR({dt.length})"
    for spark_type, sql in SQL_SERVER_TYPES.items():
        if isinstance(dt, spark_type):
            return sql
    return "VARCHAR(MAX)"
