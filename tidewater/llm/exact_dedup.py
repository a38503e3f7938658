"""Exact duplicates: frequent texts are settled by broadcast, all others by a shuffle.

A text that a large share of all documents repeats would fill one task of a
plain group-by. A Misra-Gries summary of each partition's digests finds every
such text in one pass. Their exact figures are counted, and the few winners
are broadcast and joined without a shuffle. No remaining digest holds more
than `heavy_share` of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import id_key, keep_rows, lower_ascii, stored, text_key


def _summaries(counters: int):
    """Misra-Gries over record batches: at most `counters` digests with lower bounds of their counts."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        for batch in batches:
            for entry in pc.value_counts(batch.column(0)).to_pylist():
                held[entry["values"]] = held.get(entry["values"], 0) + entry["counts"]
            if len(held) > counters:
                cut = sorted(held.values(), reverse=True)[counters]
                held = {k: n - cut for k, n in held.items() if n > cut}
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["digest", "n"])

    return summarize


def frequent_digests(rows: DataFrame, heavy_share: float) -> DataFrame:
    """Digests that may hold over `heavy_share` of the rows: all that do, 2 / heavy_share in all at most."""
    error = heavy_share / 2
    total = rows.count()
    found = rows.select("digest").mapInArrow(_summaries(int(1 / error) + 1), "digest binary, n long")
    return found.groupBy("digest").agg(F.sum("n").alias("n")).filter(F.col("n") >= F.lit((heavy_share - error) * total)).select("digest")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", heavy_share: float = 0.001) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The largest id stays; a missing id loses to any other, and of rows that
    repeat an id exactly one stays. An empty table gives an empty result, other
    columns of `docs` are ignored.

    Returns doc_id, keep_id, group_size, kept, digest (SHA-256 of the normalised
    text) and the row's key and hash for `keep_rows`.
    """
    rows = stored(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            id_key(id_col).alias("key"),
            text_key(text_col).alias("hash"),
            F.unhex(F.sha2(lower_ascii(F.col(text_col)).cast("binary"), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    best = F.max(F.struct("doc_id", "row")).alias("best")
    suspects = stored(frequent_digests(rows, heavy_share), "frequent")
    heavy = stored(rows.join(F.broadcast(suspects), "digest").groupBy("digest").agg(F.count("*").alias("group_size"), best), "winners")
    settled = rows.join(F.broadcast(heavy), "digest")
    same = Window.partitionBy("digest")
    rest = rows.join(F.broadcast(heavy.select("digest")), "digest", "left_anti").withColumns({"group_size": F.count("*").over(same), "best": F.max(F.struct("doc_id", "row")).over(same)})
    return settled.unionByName(rest).select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "digest", "key", "hash")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each group of equal texts, all columns unchanged."""
    return keep_rows(docs, mark_copies(docs, id_col, text_col).filter("kept"), id_col, text_col)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its digest in hex."""
    marked = mark_copies(spark.read.parquet(f"{root}/documents.parquet"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


#: What `exact_duplicates` returns, for tables whose ids are unique.
EXACT_DUPLICATES_SQL = """
WITH t AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""
