"""Column encodings: decimal byte layouts, base64, JSON text and staging text."""

from __future__ import annotations

import base64
import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tidewater.functions import encoding

# Value, scale, big-endian two's-complement hex and its base64.
VECTORS = [
    ("0", 0, "00", "AA=="),
    ("-1", 0, "FF", "/w=="),
    ("127", 0, "7F", "fw=="),
    ("128", 0, "0080", "AIA="),
    ("-128", 0, "FF80", "/4A="),
    ("-129", 0, "FF7F", "/38="),
    ("123.45", 2, "3039", "MDk="),
    ("-123.45", 2, "CFC7", "z8c="),
]


def exact(raw: bytes, scale: int, signed: bool) -> decimal.Decimal:
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        return decimal.Decimal(int.from_bytes(raw, "big", signed=signed)).scaleb(-scale)


@pytest.mark.parametrize("value,scale,hexed,b64", VECTORS)
def test_decimal_vectors_both_ways(spark, value, scale, hexed, b64):
    df = spark.createDataFrame([(decimal.Decimal(value), bytes.fromhex(hexed))], f"d decimal(18,{scale}), b binary")
    row = df.select(
        encoding.decimal_to_bytes_base64(F.col("d"), scale, source_scale=scale).alias("enc"),
        encoding.decimal_from_bytes(F.col("b"), scale).alias("dec"),
    ).first()
    assert row["enc"] == b64
    assert row["dec"] == decimal.Decimal(value)


def test_unsigned_null_and_38_digits(spark):
    big = (10**38 - 1).to_bytes(17, "big", signed=True)  # the largest 38-digit unscaled value
    neg = (-(10**37) - 12345).to_bytes(17, "big", signed=True)
    rows = [(0, bytes.fromhex("FF")), (1, None), (2, big), (3, neg), (4, b"")]
    df = spark.createDataFrame(rows, "i int, b binary")
    signed = {r["i"]: r["s"] for r in df.select("i", encoding.decimal_from_bytes(F.col("b"), 4).alias("s")).collect()}
    assert signed[0] == decimal.Decimal("-0.0001") and signed[1] is None
    assert signed[2] == exact(big, 4, True) and signed[3] == exact(neg, 4, True) and signed[4] == 0
    # Read as unsigned, the negative row would need 41 digits, so it is left out here.
    fits = df.where("i <> 3").select("i", encoding.decimal_from_bytes(F.col("b"), 0, signed=False).alias("u"))
    unsigned = {r["i"]: r["u"] for r in fits.collect()}
    assert unsigned == {0: 255, 1: None, 2: 10**38 - 1, 4: 0}


def test_fee_text_decodes_unsigned(spark):
    df = spark.createDataFrame([("/w==",), (None,)], "t string")
    got = [r[0] for r in df.select(encoding.decimal_from_base64(F.col("t"), 2, signed=False)).collect()]
    assert got == [decimal.Decimal("2.55"), None]


def test_encode_then_decode_round_trips(spark):
    values = [decimal.Decimal(v) for v in ("0.00", "-1.00", "1.28", "-1.28", "9999999999999999.99",
                                           "-9999999999999999.99", "0.01", "-0.01")]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "d decimal(18,2)")
    enc = df.select("d", encoding.decimal_to_bytes_base64(F.col("d"), 2, source_scale=2).alias("e"))
    back = enc.select("d", encoding.decimal_from_base64(F.col("e"), 2, signed=True).alias("back"))
    for row in back.collect():
        assert row["back"] == row["d"]


def test_wide_decimals_use_exact_integers(spark):
    v = decimal.Decimal("-1234567890123456789012345678.0123456789")
    df = spark.createDataFrame([(v,), (None,)], "d decimal(38,10)")
    got = df.select(encoding.decimal_to_bytes_base64(F.col("d"), 10, source_scale=10, source_precision=38)).collect()
    n = int(v.scaleb(10))
    assert got[0][0] == base64.b64encode(n.to_bytes(abs(n).bit_length() // 8 + 1, "big", signed=True)).decode()
    assert got[1][0] is None


@pytest.mark.parametrize("size", [57, 58, 200])
def test_base64_is_one_line(spark, size):
    raw = bytes(range(256))[:size] if size <= 256 else b"x" * size
    df = spark.createDataFrame([(raw, 1), (None, 2)], "sig binary, other int")
    out = encoding.binary_to_base64(df).collect()
    assert out[0]["sig"] == base64.b64encode(raw).decode() and "\n" not in out[0]["sig"]
    assert out[1]["sig"] is None


def test_nested_to_json_text(spark):
    schema = ("id int, tags array<string>, addr struct<street:string,city:string>, attrs map<string,string>, "
              "t timestamp")
    t = dt.datetime(2026, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)
    rows = [(1, ["a", "é"], ("1 Main", None), {"z": "1", "a": "2"}, t), (2, [], None, None, None)]
    out = encoding.nested_to_json(spark.createDataFrame(rows, schema)).orderBy("id").collect()
    assert out[0]["tags"] == '["a","é"]'
    assert out[0]["addr"] == '{"street":"1 Main"}'
    assert out[0]["attrs"] in ('{"z":"1","a":"2"}', '{"a":"2","z":"1"}')
    assert out[1]["tags"] == "[]" and out[1]["addr"] is None and out[1]["attrs"] is None


def test_prepare_staging_text_forms(spark):
    t = dt.datetime(2026, 1, 2, 3, 4, 5, 120000, tzinfo=dt.timezone.utc)
    rows = [(7, decimal.Decimal("-12.50"), dt.date(2026, 1, 2), t, b"\x01", ["x"], True)]
    schema = "i bigint, d decimal(18,2), day date, t timestamp, b binary, tags array<string>, ok boolean"
    out = encoding.prepare_staging(spark.createDataFrame(rows, schema)).first()
    assert (out["i"], out["d"], out["day"], out["t"]) == ("7", "-12.50", "2026-01-02", "2026-01-02 03:04:05.12")
    assert out["b"] == bytearray(b"\x01") and out["tags"] == '["x"]' and out["ok"] == "true"
