"""Structured Streaming over change feeds: latest state, merged targets, counts and exports.

Streams read a feed folder with `readStream` and keep their progress in a
checkpoint location, so a stopped query resumes where it stopped. Feeds may
arrive in any batch split and order; every stateful job below is written so
its final result does not depend on that:

* Per-key state is a streaming aggregation: Spark's state store keeps, for
  every key, the best change seen so far by the same total order the batch
  reduction uses (version, then non-delete, then known type, then the
  greater row value). The best of a union is the best of the bests, so merging batch after
  batch equals reducing the whole feed at once, and a late older row can
  never replace a newer one. Each micro-batch hands only the keys it changed
  to the sink, and replaying a batch after a crash changes nothing.
* Counts are a streaming aggregation without a watermark: late rows update
  their day's count instead of being dropped, and Spark's state store keeps
  the counts across restarts.
* The file export uses Spark's file sink, whose commit log makes each batch's
  files visible all at once, exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.functions.timeutil import utc_date
from tidewater.operators.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    FEED_COLUMNS,
    applicable_changes,
    drop_change_metadata,
    drop_preimages,
    non_null_keys,
    pick_order,
)
from tidewater.sinks.tables import BucketedTable, VersionedTable

_PICK = "__pick"


def read_feed_stream(spark: SparkSession, path: str, schema: StructType, *, files_per_batch: int | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """A change feed folder as a stream; new files become new micro-batches."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(path)


def source_schema(schema: StructType) -> StructType:
    """A feed's schema without the three feed columns: the table's own schema."""
    return StructType([f for f in schema.fields if f.name not in FEED_COLUMNS])


def best_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key's best change among `rows` by the reduction order (no type filter)."""
    columns = rows.columns
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in columns]), pick_order(rows)).alias(_PICK))
        .select(f"{_PICK}.*")
    )


def best_changes(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key's best change so far, as a streaming aggregation.

    Spark's state store keeps one aggregate per key across batches and
    restarts; in update mode each micro-batch carries only the keys it changed.
    """
    keys = list(keys)
    rows = non_null_keys(drop_preimages(stream), keys)
    return best_per_key(rows, keys)


def _upsert(current: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    return current.join(changed.select(*keys), list(keys), "left_anti").unionByName(changed.select(*current.columns))


@contextmanager
def _held(changed: DataFrame) -> Iterator[DataFrame]:
    """A micro-batch that several steps read, worked out once."""
    rows = changed.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _run(stream: DataFrame, checkpoint: str, on_batch, *, available_now: bool = True,
         mode: str = "update") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_latest_state(stream: DataFrame, keys: Sequence[str], state_path: str, checkpoint: str,
                        *, available_now: bool = True) -> StreamingQuery:
    """Keep every key's last change while the feed streams in; read it with :func:`latest_state`.

    Each micro-batch rewrites only the buckets of the state table that hold keys it changed.
    """
    spark = stream.sparkSession
    table = BucketedTable(spark, state_path, keys)
    empty_schema = stream.schema

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        if not table.exists():
            table.write(spark.createDataFrame([], empty_schema))
        with _held(changed) as rows:
            table.update(rows, lambda current: _upsert(current, rows, keys))

    return _run(best_changes(stream, keys), checkpoint, on_batch, available_now=available_now)


def latest_state(spark: SparkSession, state_path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The last applicable change of every key from a stream's state table."""
    df = BucketedTable(spark, state_path).read()
    if df is None:
        df = spark.createDataFrame([], schema)
    return applicable_changes(df)


def stream_merge(stream: DataFrame, keys: Sequence[str], base: DataFrame, target_path: str,
                 checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep a target table merged with a streaming feed, starting from `base`.

    The state store remembers each key's best change, deletes included, so a
    late older change never wins. Each micro-batch touches only the keys it
    changed and rewrites only their buckets: a non-delete replaces the row, a delete removes it, and a key
    whose best change has an unknown type falls back to its `base` row, which
    is exactly what merging the whole feed at once gives.
    """
    spark = stream.sparkSession
    keys = list(keys)
    target = BucketedTable(spark, target_path, keys)
    columns = base.columns

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        if not target.exists():
            target.write(base)
        with _held(changed) as rows:
            ct = F.col(CHANGE_TYPE)
            upserts = applicable_changes(rows).where(ct != F.lit("delete")).select(*columns)
            unknown = rows.where(~ct.isin("insert", "delete", "update_postimage", "merge")).select(*keys)
            if not unknown.isEmpty():
                upserts = upserts.unionByName(base.join(unknown, keys, "left_semi"))
            target.update(rows, lambda current: current.join(rows.select(*keys), keys, "left_anti").unionByName(upserts))

    return _run(best_changes(stream, keys), checkpoint, on_batch, available_now=available_now)


def merged_target(spark: SparkSession, target_path: str, base: DataFrame) -> DataFrame:
    """A streamed target's current rows (`base` until the first batch lands)."""
    df = BucketedTable(spark, target_path).read()
    return df if df is not None else base


def stream_change_counts(stream: DataFrame, counts_path: str, checkpoint: str, *,
                         available_now: bool = True) -> StreamingQuery:
    """Count changes per UTC commit day and change type as the feed streams in.

    A streaming aggregation without a watermark: Spark's state store holds
    the counts, so late rows update old days and a restart resumes the counts.
    Each batch writes the complete, small result table.
    """
    counts = stream.groupBy(utc_date(F.col(COMMIT_TIMESTAMP)).alias("day"),
                            F.col(CHANGE_TYPE).alias("change_type")).agg(F.count(F.lit(1)).alias("rows"))
    table = VersionedTable(stream.sparkSession, counts_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch)

    return _run(counts, checkpoint, on_batch, available_now=available_now, mode="complete")


def stream_export(stream: DataFrame, out_path: str, checkpoint: str, *, fmt: str = "parquet",
                  available_now: bool = True) -> StreamingQuery:
    """Export applicable-looking changes, feed columns dropped, to files as they arrive.

    Spark's file sink records each finished batch in its commit log; readers
    of the folder see only committed files, and a restart neither skips nor
    repeats a batch.
    """
    rows = drop_change_metadata(drop_preimages(stream))
    writer = rows.writeStream.format(fmt).option("checkpointLocation", checkpoint).option("path", out_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
