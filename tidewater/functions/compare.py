"""Row comparison: match tests, change detection and schema alignment.

Values compare the way a person reading two versions of a row would expect:
two nulls are equal in the null-safe forms, NaN equals NaN (Spark's own rule),
text compares exactly, and maps compare as sets of entries. Spark cannot test
maps for equality directly, so they are compared through their sorted entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def _has_map(dt: DataType) -> bool:
    if isinstance(dt, MapType):
        return True
    if isinstance(dt, ArrayType):
        return _has_map(dt.elementType)
    if isinstance(dt, StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    return False


def comparable(c: Column, dt: DataType) -> Column:
    """A form of `c` that Spark can test for equality, sort and hash.

    Maps become their entries sorted by key and value; structs and arrays are
    rewritten only where they hold a map. Nulls stay null.
    """
    if not _has_map(dt):
        return c
    if isinstance(dt, MapType):
        entries = F.map_entries(c)
        if _has_map(dt.valueType):
            entries = F.transform(
                entries,
                lambda e: F.struct(e["key"].alias("key"), comparable(e["value"], dt.valueType).alias("value")),
            )
        # sort_array orders with Spark's native comparator (array_sort would run a lambda per pair).
        return F.sort_array(entries)
    if isinstance(dt, ArrayType):
        return F.transform(c, lambda x: comparable(x, dt.elementType))
    fields = [comparable(c[f.name], f.dataType).alias(f.name) for f in dt.fields]
    return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def hashable(c: Column, dt: DataType) -> Column:
    """A form of `c` whose hash tells apart whatever :func:`comparable` tells apart.

    Spark's hashes skip nulls and do not see where a list ends, so every value
    comes with a mark for null and every list with its length.
    """
    if isinstance(dt, MapType):
        entry = StructType().add("key", dt.keyType).add("value", dt.valueType)
        return hashable(comparable(c, dt), ArrayType(entry))
    if isinstance(dt, ArrayType):
        return F.struct(F.size(c).alias("size"), c.isNull().alias("null"), F.transform(c, lambda x: hashable(x, dt.elementType)).alias("items"))
    if isinstance(dt, StructType):
        return F.struct(c.isNull().alias("null"), *[hashable(c[f.name], f.dataType).alias(f"f{i}") for i, f in enumerate(dt.fields)])
    return F.struct(c.isNull().alias("null"), c.alias("value"))


def comparable_columns(df: DataFrame, names: Iterable[str] | None = None) -> list[Column]:
    """Comparable forms of the named columns (all by default), keeping their names."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(names) if names is not None else list(types)
    return [comparable(F.col(n), types[n]).alias(n) for n in names]


def row_hash(df: DataFrame, names: Iterable[str] | None = None) -> Column:
    """A 64-bit hash of the named columns that maps can take part in."""
    return F.xxhash64(*comparable_columns(df, names))


def columns_match(
    columns: Sequence[str],
    *,
    null_safe: bool = False,
    left: str = "tgt",
    right: str = "src",
    types: dict[str, DataType] | None = None,
) -> Column:
    """True when every listed column is equal on the `left` and `right` sides.

    Plain form is three-valued: a null on either side never matches, so the
    result is null unless some column is decided unequal. The null-safe form
    treats two nulls as equal and is never null.
    """
    if not columns:
        raise ValueError("columns_match needs at least one column")
    types = types or {}
    terms = []
    for name in columns:
        lc, rc = F.col(f"{left}.{name}"), F.col(f"{right}.{name}")
        dt = types.get(name)
        if dt is not None:
            lc, rc = comparable(lc, dt), comparable(rc, dt)
        terms.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    out = terms[0]
    for t in terms[1:]:
        out = out & t
    return out


def columns_differ(columns: Sequence[str], *, null_safe: bool = False, left: str = "tgt", right: str = "src",
                   types: dict[str, DataType] | None = None) -> Column:
    """Negation of :func:`columns_match`; in plain form a null against a value stays null."""
    return ~columns_match(columns, null_safe=null_safe, left=left, right=right, types=types)


def values_differ(left: Column, right: Column, dt: DataType) -> Column:
    """Null-safe difference of two values of one type, maps as entry sets."""
    return ~comparable(left, dt).eqNullSafe(comparable(right, dt))


def changed_columns_expr(
    names: Sequence[str],
    left_types: dict[str, DataType],
    *,
    left: str = "l",
    right: str = "r",
    right_present: Column | None = None,
) -> Column:
    """Comma-joined, sorted names of columns whose values differ between two rows.

    Null when nothing differs, or when `right_present` is false (no right row).
    """
    ordered = sorted(names)
    flags = [
        F.when(values_differ(F.col(f"{left}.{n}"), F.col(f"{right}.{n}"), left_types[n]), F.lit(n))
        for n in ordered
    ]
    joined = F.concat_ws(",", *flags) if flags else F.lit("")
    out = F.nullif(joined, F.lit(""))
    if right_present is not None:
        out = F.when(right_present, out)
    return out


def shared_columns(left: DataFrame, right: DataFrame) -> list[tuple[str, str]]:
    """Pairs (left name, right name) of columns present on both sides, case ignored, left order."""
    rmap = {c.lower(): c for c in right.columns}
    return [(c, rmap[c.lower()]) for c in left.columns if c.lower() in rmap]


def align_schemas(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give two frames the same columns in the same order, ready for `unionByName`.

    Names match ignoring case. Left columns come first in left order, then
    right-only columns in right order; every result name is lower case. A
    column missing on one side becomes a null of the other side's type. Shared
    columns are not cast.
    """
    ltypes = {c.lower(): f.dataType for c, f in zip(left.columns, left.schema.fields)}
    rtypes = {c.lower(): f.dataType for c, f in zip(right.columns, right.schema.fields)}
    lnames = {c.lower(): c for c in left.columns}
    rnames = {c.lower(): c for c in right.columns}
    if len(lnames) != len(left.columns) or len(rnames) != len(right.columns):
        raise ValueError("align_schemas: a side has two columns whose names differ only in case")
    order = [c.lower() for c in left.columns] + [c.lower() for c in right.columns if c.lower() not in lnames]

    def project(df_names: dict[str, str], other_types: dict[str, DataType]) -> list[Column]:
        cols = []
        for n in order:
            if n in df_names:
                cols.append(F.col(f"`{df_names[n]}`").alias(n))
            else:
                cols.append(F.lit(None).cast(other_types[n]).alias(n))
        return cols

    return left.select(*project(lnames, rtypes)), right.select(*project(rnames, ltypes))
