"""Snapshot comparison: row pairing, change detection, diffs and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.compare import (
    align_schemas,
    changed_columns_expr,
    columns_differ,
    columns_match,
    comparable,
    shared_columns,
)
from tidewater.operators.changes import (
    APPLICABLE_TYPES,
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    FEED_COLUMNS,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    latest_changes,
)


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def pair_rows(left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join two versions of a table on their key; sides are addressable as `tgt` and `src`."""
    keys = _keys(keys)
    cond = [F.col(f"tgt.{k}") == F.col(f"src.{k}") for k in keys]
    return left.alias("tgt").join(right.alias("src"), cond, how)


def match_flags(left: DataFrame, right: DataFrame, keys: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key pair: the plain and null-safe match and difference flags over `columns`."""
    keys = _keys(keys)
    types = {f.name: f.dataType for f in left.schema.fields}
    pairs = pair_rows(left, right, keys)
    return pairs.select(
        *[F.col(f"tgt.{k}").alias(k) for k in keys],
        columns_match(columns, types=types).alias("matched"),
        columns_match(columns, null_safe=True, types=types).alias("matched_null_safe"),
        columns_differ(columns, types=types).alias("differ_plain"),
        columns_differ(columns, null_safe=True, types=types).alias("differ_null_safe"),
    )


def changed_columns(left: DataFrame, right: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """For every left row: sorted names of shared non-key columns whose value differs on the right.

    Names match ignoring case. Null when nothing differs or the key has no right row.
    """
    keys = _keys(keys)
    pairs = [(lc, rc) for lc, rc in shared_columns(left, right) if lc not in keys]
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    r = right.select(
        *[F.col(f"`{k}`") for k in keys],
        *[F.col(f"`{rc}`").alias(lc) for lc, rc in pairs],
        F.lit(True).alias("__present"),
    )
    joined = left.alias("l").join(r.alias("r"), [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys], "left")
    expr = changed_columns_expr([lc for lc, _ in pairs], ltypes, right_present=F.col("r.__present").isNotNull())
    return joined.select(*[F.col(f"l.{k}").alias(k) for k in keys], expr.alias("changed_columns"))


def diff_snapshots(old: DataFrame, new: DataFrame, keys: str | Sequence[str], version: int = 1) -> DataFrame:
    """The change feed that turns `old` into `new`, compared by key.

    Columns are the union of both (case ignored, old's order first). Keys only
    in `new` give an insert, keys only in `old` a delete, and keys whose values
    differ a pre-image (old values) and a post-image (new values). Values
    compare null-safely, maps as entry sets, NaN equal to NaN. One full outer
    join produces all four kinds in a single pass.
    """
    keys = _keys(keys)
    o, n = align_schemas(old, new)
    keys = [k.lower() for k in keys]
    columns = o.columns
    types = {f.name: f.dataType for f in o.schema.fields}
    value_columns = [c for c in columns if c not in keys]
    o = o.select(*[F.col(f"`{c}`") for c in columns], F.lit(True).alias("__in_old"))
    n = n.select(*[F.col(f"`{c}`") for c in columns], F.lit(True).alias("__in_new"))
    joined = o.alias("o").join(n.alias("n"), [F.col(f"o.{k}") == F.col(f"n.{k}") for k in keys], "full_outer")
    differs = F.lit(False)
    for c in value_columns:
        dt = types[c]
        differs = differs | ~comparable(F.col(f"o.`{c}`"), dt).eqNullSafe(comparable(F.col(f"n.`{c}`"), dt))

    def image(side: str, change: str):
        return F.struct(*[F.col(f"{side}.`{c}`").alias(c) for c in columns], F.lit(change).alias(CHANGE_TYPE))

    in_old, in_new = F.col("o.__in_old").isNotNull(), F.col("n.__in_new").isNotNull()
    # Keys that did not change get no array, and explode emits nothing for them.
    images = (
        F.when(in_new & ~in_old, F.array(image("n", INSERT)))
        .when(in_old & ~in_new, F.array(image("o", DELETE)))
        .when(differs, F.array(image("o", PREIMAGE), image("n", POSTIMAGE)))
    )
    exploded = joined.select(F.explode(images).alias("__img"))
    return exploded.select("__img.*", F.lit(version).cast("long").alias(COMMIT_VERSION))


def merge_extract(target: DataFrame, extract: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """`target` with the rows of an extract whose columns may have changed.

    Columns match by name, case ignored. The extract's values replace the
    target's, nulls included; columns that it lacks keep theirs; columns that
    only it has are added at the end. Rows absent from the extract stay.
    """
    keys = _keys(keys)
    theirs = {c.lower(): c for c in extract.columns}
    ours = {c.lower() for c in target.columns}
    values = F.struct(*[F.col(f"`{c}`") for c in extract.columns], F.lit(True).alias("__present"))
    rows = extract.select(*[F.col(f"`{theirs[k.lower()]}`").alias(k) for k in keys], values.alias("__new"))
    joined = target.join(rows, keys, "full_outer")

    def merged(name: str) -> Column:
        if name in keys or name.lower() not in theirs:
            return F.col(f"`{name}`")
        new = F.col("__new")[theirs[name.lower()]].cast(target.schema[name].dataType)
        return F.when(F.col("__new").isNotNull(), new).otherwise(F.col(f"`{name}`")).alias(name)

    return joined.select(*[merged(c) for c in target.columns], *[F.col("__new")[c].alias(c) for c in extract.columns if c.lower() not in ours])


def revert_changes(feed: DataFrame, keys: str | Sequence[str], first: int, last: int) -> DataFrame:
    """The corrections that undo versions `first` to `last` of a table and keep every later change.

    A row that only these versions removed is inserted again, one that they
    added and nothing changed since is deleted, and of a changed row each column
    goes back unless a later version changed it too. `kept_columns` names the
    columns that stay for that reason although these versions changed them.
    """
    keys = _keys(keys)
    rows = feed.where(F.col(CHANGE_TYPE).isin(*APPLICABLE_TYPES))
    types = {f.name: f.dataType for f in feed.schema.fields if f.name not in FEED_COLUMNS}
    values = [c for c in types if c not in keys]

    def state(name: str, changes: DataFrame) -> DataFrame:
        live = latest_changes(changes, keys).where(F.col(CHANGE_TYPE) != DELETE)
        return live.select(*keys, F.struct(*[F.col(f"`{c}`") for c in values]).alias(name))

    before = state("before", rows.where(F.col(COMMIT_VERSION) < first))
    after = state("after", rows.where(F.col(COMMIT_VERSION) <= last))
    joined = state("now", rows).join(after, keys, "full_outer").join(before, keys, "full_outer")

    def same(a: str, b: str, c: str) -> Column:
        return comparable(F.col(a)[c], types[c]).eqNullSafe(comparable(F.col(b)[c], types[c]))

    had, was, has = (F.col(c).isNotNull() for c in ("before", "after", "now"))
    untouched, undone, kept = F.lit(True), F.lit(False), []
    for c in values:
        untouched = untouched & same("now", "after", c)
        undone = undone | (same("now", "after", c) & ~same("now", "before", c))
        kept.append(F.when(~same("after", "before", c) & ~same("after", "now", c), F.lit(c)))
    change = (
        F.when(had & ~was & ~has, F.lit(INSERT))
        .when(~had & was & has & untouched, F.lit(DELETE))
        .when(had & was & has & undone, F.lit(POSTIMAGE))
    )
    reverted = [
        F.when((F.col("change") == INSERT) | ((F.col("change") == POSTIMAGE) & same("now", "after", c)), F.col("before")[c]).otherwise(F.col("now")[c]).alias(c)
        for c in values
    ]
    names = F.concat_ws(",", F.array_sort(F.array_compact(F.array(*kept))))
    names = F.when((F.col("change") == POSTIMAGE) & (names != ""), names)
    found = joined.withColumn("change", change).where(F.col("change").isNotNull())
    columns = {c: r for c, r in zip(values, reverted, strict=True)}
    return found.select(*[columns.get(c, F.col(f"`{c}`")) for c in types], F.col("change").alias(CHANGE_TYPE), names.alias("kept_columns"))


def reconcile(target: DataFrame, source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """How a target disagrees with a fresh source extract, one row per problem key.

    Issues: `missing_in_target` (key only in source), `extra_in_target` (only in
    target) and `different`, with the sorted names of shared non-key columns
    that differ. Keys equal on every shared column give no row.
    """
    keys = _keys(keys)
    pairs = [(tc, sc) for tc, sc in shared_columns(target, source) if tc not in keys]
    ttypes = {f.name: f.dataType for f in target.schema.fields}
    t = target.select(*[F.col(f"`{k}`") for k in keys], *[F.col(f"`{tc}`") for tc, _ in pairs],
                      F.lit(True).alias("__in"))
    s = source.select(*[F.col(f"`{k}`") for k in keys], *[F.col(f"`{sc}`").alias(tc) for tc, sc in pairs],
                      F.lit(True).alias("__in"))
    joined = t.alias("l").join(s.alias("r"), [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys], "full_outer")
    in_t, in_s = F.col("l.__in").isNotNull(), F.col("r.__in").isNotNull()
    changed = changed_columns_expr([tc for tc, _ in pairs], ttypes)
    issue = (
        F.when(in_s & ~in_t, F.lit("missing_in_target"))
        .when(in_t & ~in_s, F.lit("extra_in_target"))
        .when(changed.isNotNull(), F.lit("different"))
    )
    out = joined.select(
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys],
        issue.alias("issue"),
        F.when(in_t & in_s, changed).alias("changed_columns"),
    )
    return out.where(F.col("issue").isNotNull())
