"""Merges and diffs that shuffle only rows that may have changed.

Keys are hashed into a fixed number of slots. A bitmap of the slots that matter
is small whatever the tables hold, so every task gets a copy and sets rows aside
before the join. The tables are read twice, which pays where few rows changed:
reading costs less than shuffling and sorting the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tidewater.functions.compare import align_schemas, hashable
from tidewater.operators import changes as ch
from tidewater.operators import snapshots

#: Slots for keys. The bitmap has one row for every 64 of them, at most 262,144 rows or some 4 MB.
SLOTS = 1 << 24
#: Slots for digests. Every task passes on one digest a slot, so fewer slots mean less to shuffle, and more rows in each slot that differs.
DIGESTS = 1 << 16


def _slot(df: DataFrame, types: dict[str, DataType], slots: int) -> Column:
    """The slot of a row's key, the same for keys that a join takes for equal."""
    keys = [F.col(f"`{k}`").cast(t) for k, t in types.items()]
    keys = [k + F.lit(0).cast(t) if isinstance(t, (DoubleType, FloatType)) else k for k, t in zip(keys, types.values(), strict=True)]
    return F.pmod(F.xxhash64(*keys), F.lit(slots))


def _bitmap(marked: DataFrame) -> DataFrame:
    """The set of slots in column `slot`, as one 64-bit word a row."""
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    return marked.groupBy(F.expr("slot div 64").alias("__word")).agg(F.bit_or(bit).alias("__bits"))


def _split(df: DataFrame, slot: Column, bitmap: DataFrame, inside: bool) -> DataFrame:
    """Rows whose slot is in the bitmap, or all others."""
    rows = df.withColumn("__slot", slot).withColumn("__word", F.expr("__slot div 64"))
    found = rows.join(F.broadcast(bitmap), "__word", "inner" if inside else "left")
    bit = F.getbit(F.coalesce("__bits", F.lit(0).cast("long")), (F.col("__slot") % 64).cast("int"))
    return found.where(bit == int(inside)).select(*[F.col(f"`{c}`") for c in df.columns])


def apply_few_changes(target: DataFrame, net: DataFrame, keys: str | Sequence[str], slots: int = SLOTS) -> DataFrame:
    """:func:`~tidewater.operators.changes.apply_changes` for changes to a small part of a large target.

    Target rows whose slot no changed key has skip the join. The result is the
    same for any number of changes, but with more changed keys than slots
    nothing is spared. `net` is read twice: store it first if it is dear to make.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    types = {k: target.schema[k].dataType for k in keys}
    bitmap = _bitmap(net.select(_slot(net, types, slots).alias("slot")))
    slot = _slot(target, types, slots)
    merged = ch.apply_changes(_split(target, slot, bitmap, True), net, keys)
    return merged.unionByName(_split(target, slot, bitmap, False))


def differing_slots(old: DataFrame, new: DataFrame, keys: Sequence[str], slots: int = DIGESTS) -> DataFrame:
    """Slots whose rows are not the same in two tables of equal columns.

    A slot's digest is the number of its rows and the sums of both halves of their
    64-bit hashes, so the order of rows does not matter and copies count.
    """
    types = {k: old.schema[k].dataType for k in keys}

    def digests(df: DataFrame, sign: int) -> DataFrame:
        values = [hashable(F.col(f"`{f.name}`").cast(old.schema[f.name].dataType), old.schema[f.name].dataType) for f in df.schema.fields]
        hashed = df.select(_slot(df, types, slots).alias("slot"), F.xxhash64(*values).alias("hash"))
        upper, lower = F.shiftright("hash", 32), F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))
        return hashed.groupBy("slot").agg(F.sum(F.lit(sign)).alias("n"), F.sum(upper * sign).alias("a"), F.sum(lower * sign).alias("b"))

    # Equal slots cancel out.
    both = digests(old, 1).unionByName(digests(new, -1))
    return both.groupBy("slot").agg(*[F.sum(c).alias(c) for c in "nab"]).where("n <> 0 or a <> 0 or b <> 0").select("slot")


def diff_similar_snapshots(old: DataFrame, new: DataFrame, keys: str | Sequence[str], version: int = 1, slots: int = DIGESTS) -> DataFrame:
    """:func:`~tidewater.operators.snapshots.diff_snapshots` for two snapshots that are mostly the same.

    Only rows in slots with different digests are joined, so two equal
    snapshots join no rows at all. Rows without a key have nothing to be compared
    with; the plain form reports them all, this one only those in such slots.
    """
    keys = [k.lower() for k in ([keys] if isinstance(keys, str) else keys)]
    old, new = align_schemas(old, new)
    types = {k: old.schema[k].dataType for k in keys}
    bitmap = _bitmap(differing_slots(old, new, keys, slots))
    return snapshots.diff_snapshots(*[_split(df, _slot(df, types, slots), bitmap, True) for df in (old, new)], keys, version)
