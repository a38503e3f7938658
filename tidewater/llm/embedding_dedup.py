"""Near-duplicate vectors by cosine, from products of 8-bit tiles with error bounds.

Vectors of one label are dealt into tiles, and every pair of tiles is a task.
There, whole-number products of quantised vectors bound each cosine from above;
only pairs that may reach the threshold are computed in double precision, so
the result is exact. Equal vectors travel once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import connected_components, groups, id_key, id_value, smallest_reached, stored

#: Vectors in a tile, and rows of a tile that are multiplied at once.
TILE, ROWS = 4096, 1024


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """All pairs (row of a, row of b) with cosine of at least `threshold`."""

    def quantised(x: np.ndarray) -> tuple[np.ndarray, ...]:
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        scale = np.abs(unit).max(axis=1, keepdims=True) / 127
        levels = np.rint(unit / scale).astype(np.int8)
        return unit, levels, scale, np.linalg.norm(unit - levels * scale, axis=1, keepdims=True) + 1e-9

    unit_a, levels_a, scale_a, error_a = quantised(a)
    unit_b, levels_b, scale_b, error_b = quantised(b)
    # Single precision holds these whole-number products exactly up to 1,040 dimensions.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    wide_b, found = levels_b.astype(exact).T, []
    for start in range(0, len(a), ROWS):
        rows = slice(start, start + ROWS)
        cosine = (levels_a[rows].astype(exact) @ wide_b) * scale_a[rows] * scale_b.T
        i, j = np.nonzero(cosine + error_a[rows] + (1 + error_a[rows]) * error_b.T >= threshold)
        for part in np.array_split(np.arange(len(i)), len(i) * a.shape[1] // (1 << 24) + 1):
            own = np.einsum("ij,ij->i", unit_a[start + i[part]], unit_b[j[part]]) >= threshold
            found.append(np.stack([start + i[part][own], j[part][own]], axis=1))
    return np.concatenate(found)


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["label", "dim", "i", "j"]):
            dim, crossed = table["dim"][0].as_py(), table["i"][0].as_py() != table["j"][0].as_py()
            vectors = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
            key, own, copies = (table[c].to_numpy() for c in ("key", "print", "copies"))
            first = np.flatnonzero(table["own"].to_numpy() == table["i"][0].as_py())
            second = np.flatnonzero(table["own"].to_numpy() == table["j"][0].as_py())
            pairs = close_pairs(vectors[first], vectors[second], threshold)
            pairs = np.stack([first[pairs[:, 0]], second[pairs[:, 1]]], axis=1)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            links = np.bincount(pairs[:, 0], copies[pairs[:, 1]], len(key)).astype(np.int64)
            if crossed:
                links += np.bincount(pairs[:, 1], copies[pairs[:, 0]], len(key)).astype(np.int64)
            least = smallest_reached(len(key), pairs)
            at = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[at], own[at], links[at], key[least[at]], own[least[at]])], ["key", "print", "links", "to_key", "to_print"])

    return compare


def similar_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For every row, how many other vectors of its label are close, and the smallest id that links reach.

    Vectors link when their labels are equal and not null, their lengths are
    equal and their cosine is at least `threshold`. A null, empty or zero vector,
    or one with a null or non-finite component, links with nothing. Rows that
    repeat an id are vectors of their own; a row without an id sorts last. An
    empty table gives an empty result, other columns are ignored.

    Returns vec_id, n_links, component_id and kept (true for the component's
    smallest id).
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists(vector, lambda x: x != 0)
    rows = stored(
        vectors.select(
            id_key(id_col).alias("key"),
            F.when(F.coalesce(usable, F.lit(False)), F.col(label_col).cast("string")).alias("label"),
            F.xxhash64(vector, F.lit(0)).alias("print"),
            F.xxhash64(F.lit(1), vector).alias("second"),
            vector.alias("embedding"),
        ),
        "vectors",
    )
    same = ["label", "print", "second"]
    distinct = rows.filter("label is not null").groupBy(*same).agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    distinct = stored(distinct.withColumn("dim", F.size("embedding")), "distinct")
    tiles = distinct.groupBy("label", "dim").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = distinct.join(tiles, ["label", "dim"]).withColumn("own", F.pmod(F.xxhash64("second"), F.col("tiles")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    order = ["label", "dim", "i", "j"]
    dealt = dealt.select("label", "dim", "key", "print", "copies", "embedding", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    dealt = dealt.repartition(*order).sortWithinPartitions(*order)
    close = stored(dealt.mapInArrow(_compare(threshold), "key long, print long, links long, to_key long, to_print long"), "close")

    node = F.struct("key", "print")
    found = connected_components(close.select(node.alias("a"), F.struct(F.col("to_key").alias("key"), F.col("to_print").alias("print")).alias("b")))
    counts = close.groupBy(node.alias("node")).agg(F.sum("links").alias("links"))
    classes = distinct.withColumn("node", node).join(counts, "node", "left").join(found, "node", "left")
    classes = classes.select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node")["key"].alias("component"))
    component = F.coalesce("component", "key")
    joined = rows.select("key", *same).join(classes, same, "left")
    return joined.select(id_value(F.col("key")).alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), id_value(component).alias("component_id"), (component == F.col("key")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of 0.98 or more."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
