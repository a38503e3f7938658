"""Consecutive row numbers over an ordered DataFrame without a single-task window.

A window without `partitionBy` pulls every row into one task. Here each
partition is counted (one number per partition), the counts become start
offsets, and every row adds its position inside its partition. The ordered
input is checkpointed first so that both passes see the same rows in the same
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_sequence(ordered: DataFrame, name: str = "seq", *, checkpoint: bool = True) -> DataFrame:
    """Prefix `ordered` with `name`, numbering rows from 1 in partition order."""
    marked = ordered.select(
        F.spark_partition_id().alias("__pid"),
        F.monotonically_increasing_id().alias("__mid"),
        *[F.col(f"`{c}`") for c in ordered.columns],
    )
    if checkpoint:
        _ensure_checkpoint_dir(ordered.sparkSession)
        marked = marked.checkpoint(eager=True)
    counts = marked.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(_all_before()) - F.col("__n")).alias("__offset"),
    )
    # One row per partition: small by construction, so it is broadcast.
    numbered = marked.join(F.broadcast(offsets), "__pid").select(
        (F.col("__offset") + (F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)) + 1).alias(name),
        *[F.col(f"`{c}`") for c in ordered.columns],
    )
    return numbered


def _ensure_checkpoint_dir(spark) -> None:
    """Use the cluster's shared `spark.checkpoint.dir` for reliable checkpoints."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before numbering rows")
    sc.setCheckpointDir(folder)


def _all_before():
    from pyspark.sql import Window

    return Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
