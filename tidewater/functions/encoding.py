"""Column encodings for flat sinks: JSON text, base64 and decimal byte layouts.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors. The only Python piece is the decimal
encoder for values wider than 18 digits, an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import base64
import decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    MapType,
    StructType,
)

from tidewater.functions.timeutil import utc_text

# JSON text as flat sinks receive it: UTC times with milliseconds and a Z,
# null fields left out.
JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "ignoreNullFields": "true"}


def is_nested(dt) -> bool:
    return isinstance(dt, (ArrayType, MapType, StructType))


def to_json_text(c: Column, *, ignore_null_fields: bool = True) -> Column:
    """JSON text of an array, map or struct; null stays null."""
    options = dict(JSON_OPTIONS, ignoreNullFields=str(ignore_null_fields).lower())
    return F.to_json(c, options)


def nested_to_json(df: DataFrame, *, ignore_null_fields: bool = True) -> DataFrame:
    """Replace every top-level array, map and struct column with its JSON text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(to_json_text(c, ignore_null_fields=ignore_null_fields).alias(f.name) if is_nested(f.dataType) else c)
    return df.select(*cols)


def base64_text(c: Column) -> Column:
    """Standard padded base64 on one line (Spark's own wraps lines after 76 characters)."""
    return F.regexp_replace(F.base64(c), "[\\r\\n]", "")


def binary_to_base64(df: DataFrame) -> DataFrame:
    """Replace every top-level binary column with one-line base64 text; null stays null."""
    return df.select(
        *[
            base64_text(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, BinaryType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def _shift_point(digits: Column, negative: Column, scale: int, precision: int) -> Column:
    """Exact decimal from a plain digit string, a sign and a scale."""
    if scale > 0:
        # lpad also truncates, so pad only digit strings that are too short.
        padded = F.when(F.length(digits) < scale + 1, F.lpad(digits, scale + 1, "0")).otherwise(digits)
        n = F.length(padded)
        text = F.concat(F.substring(padded, F.lit(1), n - scale), F.lit("."), F.substring(padded, n - scale + 1, scale))
    else:
        text = digits
    signed = F.when(negative, F.concat(F.lit("-"), text)).otherwise(text)
    return signed.cast(DecimalType(precision, scale))


def decimal_from_bytes(b: Column, scale: int, *, signed: bool = True, precision: int = 38) -> Column:
    """Big-endian unscaled integer bytes (two's complement when `signed`) divided by 10^scale.

    Bytes are folded into a decimal(38,0) magnitude: a negative value is read
    through its inverted bytes so the sum never exceeds 38 digits. The decimal
    point is placed by text, which is exact. Null stays null; empty bytes give 0.
    """
    h = F.hex(b)
    n_bytes = F.length(h) / 2
    first = F.conv(F.substring(h, 1, 2), 16, 10).cast("int")
    negative = (first >= 128) if signed else F.lit(False)
    idx = F.sequence(F.lit(0), (n_bytes - 1).cast("int"))
    zero = F.lit(0).cast(DecimalType(38, 0))

    def fold(invert: bool) -> Column:
        def step(acc, i):
            byte = F.conv(F.substring(h, i * 2 + 1, 2), 16, 10).cast("int")
            if invert:
                byte = F.lit(255) - byte
            return (acc * F.lit(256) + byte).cast(DecimalType(38, 0))

        return F.aggregate(idx, zero, step)

    # Up to 7 bytes the value fits a 64-bit integer: one `conv` instead of a fold over the bytes.
    short = F.conv(h, 16, 10).cast("decimal(20,0)")
    short_mag = F.when(negative, F.pow(F.lit(2), n_bytes * 8).cast("decimal(20,0)") - short).otherwise(short)
    long_mag = F.when(negative, (fold(True) + F.lit(1)).cast(DecimalType(38, 0))).otherwise(fold(False))
    magnitude = (
        F.when(F.length(h) == 0, zero.cast("string"))
        .when(n_bytes <= 7, short_mag.cast("decimal(20,0)").cast("string"))
        .otherwise(long_mag.cast("string"))
    )
    out = _shift_point(magnitude, negative, scale, precision)
    return F.when(b.isNull(), F.lit(None).cast(DecimalType(precision, scale))).otherwise(out)


def decimal_from_base64(text: Column, scale: int, *, signed: bool = False, precision: int = 38) -> Column:
    """As :func:`decimal_from_bytes`, reading base64 text first."""
    return decimal_from_bytes(F.unbase64(text), scale, signed=signed, precision=precision)


def _bit_length_of_hex(h: Column) -> Column:
    """Bit length of a non-negative number from its hex digits (no leading zeros)."""
    lead = F.conv(F.substring(h, 1, 1), 16, 10).cast("int")
    lead_bits = F.when(lead >= 8, 4).when(lead >= 4, 3).when(lead >= 2, 2).when(lead >= 1, 1).otherwise(0)
    return (F.length(h) - 1) * 4 + lead_bits


def decimal_to_bytes_base64(value: Column, scale: int, *, source_scale: int | None = None,
                            source_precision: int = 18) -> Column:
    """Base64 of `value * 10^scale` (truncated toward zero) as big-endian two's complement.

    Uses `floor(b / 8) + 1` bytes where b is the bit length of the magnitude,
    so 0 is one zero byte, 128 is 0080 and -128 is FF80. Values of up to 18
    digits stay in 64-bit JVM arithmetic; wider ones go through Python's exact
    integers in an Arrow UDF.
    """
    digits = source_precision - (source_scale or 0) + scale
    if digits > 18:
        return _wide_decimal_to_base64(scale)(value)
    n = (value * F.lit(10**scale)).cast("long") if scale else value.cast("long")
    mag_hex = F.hex(F.abs(n))
    bits = F.when(n == 0, F.lit(0)).otherwise(_bit_length_of_hex(mag_hex))
    n_bytes = F.floor(bits / 8) + 1
    twos = F.when(n >= 0, F.lpad(F.hex(n), 16, "0")).otherwise(F.hex(n))
    encoded = F.base64(F.unhex(F.substring(twos, (F.lit(17) - n_bytes * 2).cast("int"), (n_bytes * 2).cast("int"))))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(encoded)


def _wide_decimal_to_base64(scale: int):
    @F.pandas_udf("string")
    def encode(values: pd.Series) -> pd.Series:
        def one(v):
            if v is None or (isinstance(v, float) and v != v):
                return None
            q = decimal.Decimal(v).scaleb(scale)
            n = int(q.to_integral_value(rounding=decimal.ROUND_DOWN))
            size = abs(n).bit_length() // 8 + 1
            return base64.b64encode(n.to_bytes(size, "big", signed=True)).decode("ascii")

        return values.map(one)

    return encode


def staging_text(c: Column, dt) -> Column:
    """Text form of a primitive value for a staging table; times in UTC."""
    from pyspark.sql.types import TimestampType

    if isinstance(dt, TimestampType):
        return utc_text(c)
    return c.cast("string")


def prepare_staging(df: DataFrame, *, serialize_nested: bool = True, serialize_binary: bool = False) -> DataFrame:
    """Turn every column into text for a staging table, in one projection.

    Primitive columns, feed columns included, become text with null kept.
    Nested columns become JSON text (on by default) and binary becomes base64
    (off by default); when off they pass through unchanged.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if is_nested(f.dataType):
            cols.append(to_json_text(c).alias(f.name) if serialize_nested else c)
        elif isinstance(f.dataType, BinaryType):
            cols.append(base64_text(c).alias(f.name) if serialize_binary else c)
        else:
            cols.append(staging_text(c, f.dataType).alias(f.name))
    return df.select(*cols)
