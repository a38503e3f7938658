"""A Merkle manifest: one digest that stands for a whole corpus, and a proof for every row.

Rows are leaves in a fixed order. Every two neighbours share a parent, whose
digest covers both, up to a root for each group of rows and one root above
these. A node is labelled with the interval of leaf ranks that it covers, so an
ancestor is a node whose interval contains a leaf, and a sibling is what its
parent's interval has besides its own. Labels are joined within runs of
`2 ** BAND` neighbours; the tops of these runs are the leaves of the next band.
A corpus of n rows takes log(n) / BAND joins, and no task holds more than a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.operators.sequence import with_sequence

#: Levels of the tree that one join settles.
BAND = 6


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined texts, in lowercase hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value as text that no other row of values can spell: its length in bytes, a colon, the value; `-` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf's to the root's."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""))


def _parents(row: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.ceil(F.size(row) / 2).cast("int") - 1)
    return F.transform(pairs, lambda i: digest(F.get(row, 2 * i), F.coalesce(F.get(row, 2 * i + 1), F.lit(""))))


def _attach_paths(units: DataFrame) -> DataFrame:
    """Add path, subroot and root to units of tree, rank and digest; ranks of a tree run from 0 without gaps."""
    sizes = stored(units.groupBy("tree").agg((F.max("rank") + 1).alias("size")), "sizes")
    trees, largest = sizes.agg(F.count("*"), F.max("size")).first()
    if (largest or 1) == 1:
        if trees <= 1:
            return units.withColumns({"path": F.expr("array()").cast("array<struct<level:int,before:string,after:string>>"), "subroot": F.col("digest"), "root": F.col("digest")})
        tops = with_sequence(units.select(F.col("tree").alias("of"), F.col("digest").alias("top")).orderBy("of"))
        tops = stored(tops.select(F.lit("").alias("tree"), (F.col("seq") - 1).alias("rank"), F.col("top").alias("digest"), "of"), "subroots")
        above = _attach_paths(tops).select(F.col("of").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
        return units.join(above, "tree")

    place = F.shiftright("rank", BAND)
    height = F.when(F.col("size") > 1, F.least(F.lit(BAND), F.length(F.bin(F.col("size") - 1)))).otherwise(0)
    row = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda u: u["digest"])
    runs = units.join(sizes, "tree").groupBy("tree", "size", place.alias("run")).agg(row.alias("row"))
    steps = F.when(height > 0, F.sequence(F.lit(1), F.greatest(height, F.lit(1)))).otherwise(F.expr("array()").cast("array<int>"))
    levels = F.aggregate(steps, F.array("row"), lambda made, _: F.concat(made, F.array(_parents(F.element_at(made, -1)))))
    runs = stored(runs.select("tree", "run", levels.alias("levels")), "nodes")

    tops = runs.select("tree", F.col("run").alias("rank"), F.element_at(F.element_at("levels", -1), 1).alias("digest"))
    above = _attach_paths(tops).select("tree", F.col("rank").alias("run"), F.col("path").alias("rest"), "subroot", "root")

    # A node of level n covers [low, high); its children meet at middle.
    half = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("level") - 1)
    low = F.shiftleft("run", BAND) + F.col("at") * 2 * half
    nodes = (
        runs.select("tree", "run", "levels", F.posexplode("levels").alias("level", "row")).filter("level > 0")
        .select("tree", "run", "level", F.element_at("levels", F.col("level")).alias("below"), F.posexplode("row").alias("at", "own"))
        .select(
            "tree", "run", "level", low.alias("low"), (low + half).alias("middle"), (low + 2 * half).alias("high"),
            F.get("below", 2 * F.col("at")).alias("left"), F.coalesce(F.get("below", 2 * F.col("at") + 1), F.lit("")).alias("right"),
        )
    )
    after_middle = F.col("rank") >= F.col("middle")
    step = F.struct("level", F.when(after_middle, F.col("left")).otherwise("").alias("before"), F.when(after_middle, "").otherwise(F.col("right")).alias("after"))
    steps = F.array_sort(F.collect_list(F.when(F.col("level").isNotNull(), step)))
    kept = [c for c in units.columns if c not in ("tree", "rank")]
    inside = ["tree", "run"]
    held = units.withColumn("run", place).alias("u").join(nodes.alias("n"), (F.col("u.tree") == F.col("n.tree")) & (F.col("u.run") == F.col("n.run")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")), "left")
    found = held.groupBy("u.tree", "u.run", "rank").agg(steps.alias("own_path"), *[F.first(c).alias(c) for c in kept])
    return found.join(above, inside).select("tree", "rank", *kept, F.concat("own_path", "rest").alias("path"), "subroot", "root")


def merkle_proofs(rows: DataFrame, leaf: Column, group: Column, order: Column, **keep: Column) -> DataFrame:
    """The leaf, its path of siblings, its group's root and the root of all, for every row.

    `leaf` is a row's digest. Within a group rows ascend by `order`, nulls
    first, then by leaf, so repeated rows and tied orders give the same root on
    every run. Groups ascend by their text, null first. `keep` names further
    values to return. Other columns of `rows` are ignored, whatever their names;
    an empty table gives an empty result; texts of any length are only digested.
    """
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), order.alias("order"), leaf.alias("digest"), *[c.alias(f"kept_{name}") for name, c in keep.items()])
    placed = stored(with_sequence(leaves.orderBy("tree", "order", "digest")), "leaves")
    first = placed.groupBy("tree").agg(F.min("seq").alias("first"))
    units = stored(placed.join(first, "tree").withColumn("rank", F.col("seq") - F.col("first")).drop("seq", "first", "order"), "units")
    return _attach_paths(units).select(*[F.col(f"kept_{name}").alias(name) for name in keep], F.col("digest").alias("leaf"), "path", "subroot", "root")


def corpus_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether it still verifies after some lengths were changed.

    Each row's folded root is worked out from its leaf as it is after the change
    and the siblings as they were, so exactly the changed rows fail.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))

    def leaf(n_chars: Column) -> Column:
        return digest(field(F.col("doc_id")), field(F.col("source")), field(F.col("lang")), field(n_chars), field(F.col("text")))

    seen = leaf(F.col("n_chars") + F.when(changed, 1).otherwise(0))
    proofs = merkle_proofs(docs, leaf(F.col("n_chars")), F.col("lang"), F.col("doc_id"), doc_id=F.col("doc_id"), seen=seen)
    proofs = proofs.withColumns({"proof_sha256": siblings_digest(F.col("path")), "folded_root": folded(F.col("seen"), F.col("path"))})
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
