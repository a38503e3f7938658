"""Change-feed operators: filtering, reduction to net changes, and merging.

A change feed is any DataFrame holding a table's columns plus the three feed
columns `_change_type`, `_commit_version` and `_commit_timestamp`. Nothing here
depends on where the feed came from.

Reduction to the last change per key is done with an aggregate (`max_by`),
not a window: Spark combines partial results on the map side, so a key that
holds a large share of all rows costs one row per map task in the shuffle
instead of one huge sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.compare import comparable_columns

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
FEED_COLUMNS = (CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP)

# Change types a merge can apply, compared exactly (case-sensitive).
INSERT, DELETE, POSTIMAGE, MERGE, PREIMAGE = "insert", "delete", "update_postimage", "merge", "update_preimage"
APPLICABLE_TYPES = (INSERT, DELETE, POSTIMAGE, MERGE)
KNOWN_TYPES = (INSERT, PREIMAGE, POSTIMAGE, DELETE, MERGE)

_PICK = "__pick"
_RANK = "__rank"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def source_columns(df: DataFrame) -> list[str]:
    """The table's own columns: everything except the three feed columns."""
    return [c for c in df.columns if c not in FEED_COLUMNS]


def drop_preimages(feed: DataFrame) -> DataFrame:
    """Remove `update_preimage` rows and rows without a change type."""
    ct = F.col(CHANGE_TYPE)
    return feed.where(ct.isNotNull() & (ct != F.lit(PREIMAGE)))


def drop_change_metadata(df: DataFrame) -> DataFrame:
    """Remove whichever of the three feed columns are present."""
    return df.drop(*[c for c in FEED_COLUMNS if c in df.columns])


def applicable_changes(feed: DataFrame) -> DataFrame:
    """Rows a merge can apply: inserts, deletes, post-images and merges (exact case)."""
    return feed.where(F.col(CHANGE_TYPE).isin(*APPLICABLE_TYPES))


def non_null_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows whose key columns are all set."""
    cond = None
    for k in _keys(keys):
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def last_commit_per_key(feed: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Latest commit time of each non-null key among applicable-looking rows.

    Pre-images, rows without a change type and rows with a null key are ignored.
    """
    keys = _keys(keys)
    rows = non_null_keys(drop_preimages(feed), keys)
    return rows.groupBy(*keys).agg(F.max(COMMIT_TIMESTAMP).alias("max_commit_timestamp"))


def order_changes(feed: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Feed ordered by key (nulls first), then commit time, then version."""
    keys = _keys(keys)
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(COMMIT_TIMESTAMP).asc(), F.col(COMMIT_VERSION).asc()]
    return feed.orderBy(*order)


def pick_order(rows: DataFrame) -> Column:
    """Ordering of candidate rows for one key, best last.

    Highest version first; within a version a non-delete beats a delete and a
    known change type beats an unknown one. Rows still tied are exact repeats
    or conflicting rows of one commit; the greater row value, compared column
    by column in table order (maps by their sorted entries, nulls lowest),
    picks one of them the same way on every run, whatever the file order.
    """
    ct = F.col(CHANGE_TYPE)
    values = [c for c in rows.columns if c not in FEED_COLUMNS]
    return F.struct(
        F.col(COMMIT_VERSION),
        (ct != F.lit(DELETE)).alias("non_delete"),
        ct.isin(*APPLICABLE_TYPES).alias("applicable"),
        F.col(COMMIT_TIMESTAMP),
        F.struct(*comparable_columns(rows, values)).alias("row"),
    )


def latest_changes(
    feed: DataFrame,
    keys: str | Sequence[str],
    *,
    null_safe: bool = False,
    keep_ties: bool = False,
) -> DataFrame:
    """Reduce a feed to the last applicable change of every key.

    Default: one row per key, the row of its highest version, where a non-delete
    beats a delete and exact repeats count once. A key whose last change is not
    an insert, post-image, merge or delete yields nothing. Rows with a null key
    are dropped unless `null_safe`, in which case a null key is a key of its own
    and, when several different rows are still tied there, all of them are kept.

    `keep_ties=True` gives the timestamp-based reduction instead: every row at
    the key's greatest commit time, repeats included, plus the helper column
    `max_commit_timestamp` (see :func:`latest_changes_by_time`).
    """
    keys = _keys(keys)
    if keep_ties:
        return latest_changes_by_time(feed, keys)
    rows = drop_preimages(feed)
    columns = rows.columns
    if not null_safe:
        return _pick_last(non_null_keys(rows, keys), keys, columns)
    any_null = None
    for k in keys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    keyed = _pick_last(rows.where(~any_null), keys, columns)
    return keyed.unionByName(_all_tied(rows.where(any_null), keys, columns))


def _pick_last(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    # Every map task passes on one row per key at most, so a busy key cannot fill a task. The
    # result stays partitioned by key, and a later merge on the key needs no second shuffle.
    best_first = Window.partitionBy(*keys).orderBy(pick_order(rows).desc())
    picked = rows.withColumn(_PICK, F.row_number().over(best_first)).where(F.col(_PICK) == 1)
    return applicable_changes(picked.select(*[F.col(f"`{c}`") for c in columns]))


def _all_tied(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Every distinct row tied at the best (version, non-delete) of its null-safe key group."""
    rank = F.struct(F.col(COMMIT_VERSION), (F.col(CHANGE_TYPE) != F.lit(DELETE)).alias("non_delete"))
    renamed = [f"__key_{i}" for i in range(len(keys))]
    best = rows.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(F.max(rank).alias(_RANK))
    cond = None
    for k, r in zip(keys, renamed):
        term = F.col(k).eqNullSafe(F.col(r))
        cond = term if cond is None else cond & term
    # The rank is part of the join, so a null key that holds many rows is spread over its versions.
    tied = rows.join(best, cond & (rank == F.col(_RANK)), "inner").select(*[F.col(f"`{c}`") for c in columns])
    return applicable_changes(dedupe_rows(tied))


def latest_changes_by_time(feed: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Every row at its key's greatest commit time, as a timestamp-ordered merge reads a feed.

    Rows of different versions sharing that time all count, repeats included,
    and only applicable change types are kept. The key's greatest time is
    returned as `max_commit_timestamp`. The join runs on key and time, so a
    heavy key is spread over its commits rather than landing in one task.
    """
    keys = _keys(keys)
    rows = non_null_keys(drop_preimages(feed), keys)
    renamed = [f"__key_{i}" for i in range(len(keys))]
    last = rows.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.max(COMMIT_TIMESTAMP).alias("max_commit_timestamp")
    )
    cond = [F.col(k) == F.col(r) for k, r in zip(keys, renamed)]
    cond.append(F.col(COMMIT_TIMESTAMP) == F.col("max_commit_timestamp"))
    joined = rows.join(last, cond, "inner")
    out = joined.select(*[F.col(f"`{c}`") for c in rows.columns], "max_commit_timestamp")
    return applicable_changes(out)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows, where nulls equal nulls and maps equal as entry sets.

    Spark cannot group by a map, so the de-duplication key holds the maps'
    sorted entries while the stored maps travel along unchanged.
    """
    comparable = comparable_columns(df)
    helper = [f"__cmp_{i}" for i in range(len(df.columns))]
    keyed = df.select("*", *[c.alias(h) for c, h in zip(comparable, helper)])
    return keyed.dropDuplicates(helper).select(*[F.col(f"`{c}`") for c in df.columns])


def net_change_rows(feed: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Net changes with only the source columns and the change type."""
    net = latest_changes(feed, keys)
    return net.select(*[F.col(f"`{c}`") for c in source_columns(net)], F.col(CHANGE_TYPE))


def apply_changes(target: DataFrame, net: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Merge net changes (one row per key, with `_change_type`) into a target.

    A matched delete removes the row; any other matched change replaces every
    column; an unmatched non-delete is inserted; an unmatched delete does
    nothing; untouched target rows stay. Columns follow the target's schema,
    and a target column the changes do not carry is null in replaced rows.
    Applying the same changes twice gives the same result.

    One full outer join on the key does all of it, so the changes are computed
    once and, coming from an aggregate on the key, are not shuffled again.
    """
    keys = _keys(keys)
    types = {f.name: f.dataType for f in target.schema.fields}
    present = set(net.columns)
    values = [c for c in target.columns if c not in keys]
    t = target.select(*[F.col(f"`{c}`") for c in target.columns], F.lit(True).alias("__in_target"))
    n = net.select(
        *[F.col(f"`{k}`") for k in keys],
        *[(F.col(f"`{c}`") if c in present else F.lit(None).cast(types[c])).alias(f"__new_{c}") for c in values],
        F.col(CHANGE_TYPE).alias("__type"),
    )
    joined = t.join(n, keys, "full_outer")
    changed = F.col("__type").isNotNull()
    out = joined.where(~(changed & (F.col("__type") == F.lit(DELETE))))
    return out.select(
        *[F.col(f"`{c}`") if c in keys else F.when(changed, F.col(f"`__new_{c}`")).otherwise(F.col(f"`{c}`")).alias(c)
          for c in target.columns]
    )


def state_as_of(feed: DataFrame, keys: str | Sequence[str], version: int) -> DataFrame:
    """The table as it stood at `version`, rebuilt from its feed alone."""
    upto = feed.where(F.col(COMMIT_VERSION) <= F.lit(version))
    net = latest_changes(upto, keys)
    return net.where(F.col(CHANGE_TYPE) != F.lit(DELETE)).select(*[F.col(f"`{c}`") for c in source_columns(net)])


# Versions per block when finding each state's end: a key's states are numbered
# within blocks of this many versions, so a key with very many versions is
# spread over many window partitions instead of one.
VERSION_BLOCK = 1024


def key_history_intervals(feed: DataFrame, keys: str | Sequence[str], *, block: int = VERSION_BLOCK) -> DataFrame:
    """Validity intervals: one row per state each key held, with its start and end.

    Per key and version the net row is chosen as in :func:`latest_changes`;
    versions whose net change is not applicable are skipped. Each non-delete
    opens a state that ends at the key's next kept version or stays current.

    The per-version reduction is an aggregate. Finding the next kept version
    is done in two levels so no task holds a whole key: a window over
    (key, version block) links versions inside a block, and a window over the
    much smaller list of (key, block, first version) links each block's last
    version to the next block's first.
    """
    keys = _keys(keys)
    rows = non_null_keys(drop_preimages(feed), keys)
    columns = rows.columns
    per_version = (
        rows.groupBy(*keys, COMMIT_VERSION)
        .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in columns]), pick_order(rows)).alias(_PICK))
        .select(f"{_PICK}.*")
    )
    kept = applicable_changes(per_version).withColumn("__block", F.floor(F.col(COMMIT_VERSION) / F.lit(block)))
    inner = Window.partitionBy(*keys, "__block").orderBy(F.col(COMMIT_VERSION))
    linked = kept.select(
        "*",
        F.lead(COMMIT_VERSION).over(inner).alias("__next_v"),
        F.lead(COMMIT_TIMESTAMP).over(inner).alias("__next_t"),
    )
    firsts = kept.groupBy(*keys, "__block").agg(
        F.min(F.struct(F.col(COMMIT_VERSION).alias("v"), F.col(COMMIT_TIMESTAMP).alias("t"))).alias("__first")
    )
    outer = Window.partitionBy(*keys).orderBy(F.col("__block"))
    following = firsts.select(*keys, "__block", F.lead("__first").over(outer).alias("__following"))
    joined = linked.join(following, [*keys, "__block"], "inner")
    states = joined.where(F.col(CHANGE_TYPE) != F.lit(DELETE))
    end_v = F.coalesce(F.col("__next_v"), F.col("__following.v"))
    end_t = F.when(F.col("__next_v").isNotNull(), F.col("__next_t")).otherwise(F.col("__following.t"))
    return states.select(
        *[F.col(f"`{c}`") for c in source_columns(rows)],
        F.col(COMMIT_VERSION).alias("valid_from_version"),
        F.col(COMMIT_TIMESTAMP).alias("valid_from"),
        end_v.alias("valid_to_version"),
        end_t.alias("valid_to"),
        end_v.isNull().alias("is_current"),
    )
