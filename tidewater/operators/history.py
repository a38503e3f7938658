"""Past states: what a key's row was at any moment, and what all rows added up to each day.

Both follow the rules of `latest_changes`, applied to the feed as it stood at
the moment asked about.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.compare import comparable_columns
from tidewater.operators.changes import (
    APPLICABLE_TYPES,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    applicable_changes,
    drop_preimages,
    non_null_keys,
    pick_order,
)


def _state(values: list[Column]) -> Column:
    """A change as a value that sorts by how late it is, with the row's `values` last."""
    kind = F.col(CHANGE_TYPE)
    return F.struct(
        F.col(COMMIT_VERSION).alias("version"),
        (kind != DELETE).alias("non_delete"),
        kind.isin(*APPLICABLE_TYPES).alias("applicable"),
        F.col(COMMIT_TIMESTAMP).alias("time"),
        F.struct(*values).alias("row"),
    )


def with_state_at(
    rows: DataFrame, at: Column, feed: DataFrame, moment: Column, keys: str | Sequence[str], values: Sequence[str], *, block: int
) -> DataFrame:
    """Add to every row the state its key had in `feed` at the moment `at`.

    `moment` says when a change of the feed happened, as a whole number made from
    its commit version or time; changes up to and including `at` count. Adds
    `state`, a struct of version and row (`values`, maps as sorted entries), null
    where the key is null, unknown at that moment or deleted.

    Rows and changes meet in blocks of `block` moments, so a busy key is spread
    over many tasks; only each block's last state is carried on to later blocks.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    changes = non_null_keys(drop_preimages(feed), keys)
    state = _state(comparable_columns(changes, values))
    changes = changes.groupBy(*keys, COMMIT_VERSION, COMMIT_TIMESTAMP).agg(F.max_by(state, pick_order(changes)).alias("__state"))
    changes = changes.select(*keys, moment.cast("long").alias("__at"), "__state")
    asked = rows.select(*keys, at.cast("long").alias("__at"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("__row"))
    # Rows without a key have no state to find; by moment they spread over all tasks.
    keyless = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    place = F.when(keyless, F.col("__at")).otherwise(F.floor(F.col("__at") / block))
    events = changes.unionByName(asked, allowMissingColumns=True).withColumn("__block", place)

    upto = Window.partitionBy(*keys, "__block").orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = non_null_keys(events, keys).groupBy(*keys, "__block").agg(F.max("__state").alias("__last"))
    carried = blocks.select(*keys, "__block", F.max("__last").over(earlier).alias("__carried"))
    found = events.withColumn("__own", F.max("__state").over(upto)).where("__row is not null").join(carried, [*keys, "__block"], "left")
    last = F.greatest("__own", "__carried")
    known = F.when(last["non_delete"] & last["applicable"], F.struct(last["version"].alias("version"), last["row"].alias("row")))
    return found.select("__row.*", known.alias("state"))


def live_switches(feed: DataFrame, keys: str | Sequence[str], *, block: int) -> DataFrame:
    """When each key came into being or was deleted: the keys, `at` and `live`, one row per switch.

    At any time a key's last change is that of its highest version so far, and a
    delete yields to any other change of that version. Changes of one commit time
    count together. As in :func:`with_state_at`, a busy key is spread over blocks
    of `block` microseconds.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    state = F.struct(F.col(COMMIT_VERSION), (F.col(CHANGE_TYPE) != DELETE).alias("live"))
    changes = applicable_changes(non_null_keys(feed, keys)).groupBy(*keys, F.col(COMMIT_TIMESTAMP).alias("at")).agg(F.max(state).alias("own"))
    changes = changes.withColumn("block", F.floor(F.unix_micros("at") / block))
    inside = Window.partitionBy(*keys, "block").orderBy("at")
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = changes.groupBy(*keys, "block").agg(F.max("own").alias("last"))
    carried = blocks.select(*keys, "block", F.max("last").over(earlier).alias("carried"))
    ordered = changes.select(
        "*",
        F.max("own").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
        F.max("own").over(inside.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    ).join(carried, [*keys, "block"])
    live = F.greatest("upto", "carried")["live"]
    was = F.coalesce(F.greatest("before", "carried")["live"], F.lit(False))
    return ordered.where(live != was).select(*keys, "at", live.alias("live"))


def orphaned_periods(feed: DataFrame, keys: Sequence[str], parents: DataFrame, parent_keys: Sequence[str], *, block: int) -> DataFrame:
    """Periods in which a row existed but the row it refers to did not.

    `parent_keys` are among `keys`. Returns the keys, from_time, to_time (null
    where the period goes on) and cause: `deleted` if the parent had existed
    before, else `not_created`.
    """

    def periods(switches: DataFrame, by: Sequence[str]) -> DataFrame:
        return switches.withColumn("until", F.lead("at").over(Window.partitionBy(*by).orderBy(F.col("at").asc_nulls_first())))

    held = periods(live_switches(feed, keys, block=block), keys).where("live").drop("live")
    known = live_switches(parents, parent_keys, block=block)
    # Every parent is missing at first, also one that never comes.
    missing = held.select(*parent_keys).unionByName(known.select(*parent_keys)).distinct()
    missing = missing.select("*", F.lit(None).cast("timestamp").alias("at"), F.lit(False).alias("live"))
    missing = periods(missing.unionByName(known), parent_keys).where("not live").select(*parent_keys, F.col("at").alias("gone"), F.col("until").alias("back"))
    overlap = held.join(missing, list(parent_keys)).where("(back is null or at < back) and (gone is null or until is null or gone < until)")
    cause = F.when(F.col("gone").isNull(), "not_created").otherwise("deleted")
    return overlap.select(*keys, F.greatest("at", "gone").alias("from_time"), F.least("until", "back").alias("to_time"), cause.alias("cause"))


def daily_totals(feed: DataFrame, keys: str | Sequence[str], group: str, amount: str) -> DataFrame:
    """Live rows and their total `amount` per `group` at the end of every UTC day of the feed.

    A key adds to its group on the day it enters and takes away on the day it
    leaves, so the work grows with the changes, not with keys times days. A null
    group is one of its own, a null amount counts as 0. Returns day, the group,
    live and total; days on which a group has no live row are left out.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    last_day = feed.agg(F.max(F.to_date(COMMIT_TIMESTAMP))).first()[0]
    changes = non_null_keys(drop_preimages(feed), keys)
    state = _state([F.col(group).alias("group"), F.coalesce(F.col(amount), F.lit(0)).alias("amount")])
    days = changes.groupBy(*keys, F.to_date(COMMIT_TIMESTAMP).alias("day")).agg(F.max_by(state, pick_order(changes)).alias("state"))
    in_order = Window.partitionBy(*keys).orderBy("day")
    days = days.withColumn("state", F.max("state").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    days = days.withColumn("before", F.lag("state").over(in_order))

    def part(state: str, sign: int) -> Column:
        s = F.col(state)
        return F.when(s["non_delete"] & s["applicable"], F.struct(s["row"]["group"].alias("group"), F.lit(sign).alias("live"), (s["row"]["amount"] * sign).cast("decimal(38,2)").alias("total")))

    moves = days.select("day", F.explode(F.array_compact(F.array(part("state", 1), part("before", -1)))).alias("m"))
    moves = moves.groupBy("day", "m.group").agg(F.sum("m.live").alias("live"), F.sum("m.total").alias("total"))
    by_day = Window.partitionBy("group").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day))
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = moves.select("day", "group", F.sum("live").over(running).alias("live"), F.sum("total").over(running).cast("decimal(38,2)").alias("total"), until.alias("until"))
    return sums.where("live > 0").select(F.explode(F.sequence("day", "until")).alias("day"), F.col("group").alias(group), "live", "total")
