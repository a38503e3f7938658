"""Feed health: volume, skew, lateness, sketches, history agreement and quarantine.

Counting is done with partial (map-side) aggregation throughout, so a key or
a day holding a large share of the feed never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.compare import comparable_columns, row_hash
from tidewater.functions.timeutil import utc_date, utc_month
from tidewater.operators.changes import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, KNOWN_TYPES
from tidewater.sources.history import DATA_OPERATIONS, distinct_commits

_MICROS_PER_DAY = 86_400_000_000


def change_volume_by_day(feed: DataFrame, key: str) -> DataFrame:
    """Rows and distinct non-null keys per UTC commit day and change type (as stored)."""
    return feed.groupBy(utc_date(F.col(COMMIT_TIMESTAMP)).alias("day"), F.col(CHANGE_TYPE).alias("change_type")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("keys")
    )


def hot_keys(feed: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The `n` keys with most change rows, ranked by count then key.

    Counting is a partial aggregation and the top `n` is taken per partition
    before the final merge, so only `n` rows per task reach the driver.
    """
    counts = feed.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("changes").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "changes")


def late_changes(feed: DataFrame, key: str, event_time: str, *, late_after_us: int = _MICROS_PER_DAY) -> DataFrame:
    """Changes committed more than `late_after_us` after their source event time, or before it."""
    lag = F.unix_micros(F.col(COMMIT_TIMESTAMP)) - F.unix_micros(F.col(event_time))
    rows = feed.where(F.col(event_time).isNotNull()).select(
        key, CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP, event_time, lag.alias("lag_us")
    )
    return rows.where((F.col("lag_us") > F.lit(late_after_us)) | (F.col("lag_us") < F.lit(0)))


def approx_changed_keys(feed: DataFrame, key: str, *, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct keys per UTC month (HyperLogLog++) and the exact row count."""
    rows = feed.where(F.col(key).isNotNull())
    return rows.groupBy(utc_month(F.col(COMMIT_TIMESTAMP)).alias("month")).agg(
        F.approx_count_distinct(key, rsd=relative_error).cast("double").alias("keys_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def commit_lag_quantiles(feed: DataFrame, event_time: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate lag percentiles (seconds from source event to commit) per UTC month.

    `percentile_approx` returns observed values whose rank error is at most
    1 / `accuracy` of the month's count; the count itself is exact.
    """
    lag_s = (F.unix_micros(F.col(COMMIT_TIMESTAMP)) - F.unix_micros(F.col(event_time))) / F.lit(1_000_000.0)
    rows = feed.where(F.col(event_time).isNotNull()).select(
        utc_month(F.col(COMMIT_TIMESTAMP)).alias("month"), lag_s.alias("lag_s")
    )
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag_s", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("month", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(names)])


def reconcile_feed_history(feed: DataFrame, history: DataFrame, table_name: str) -> DataFrame:
    """Versions where a feed and its table's commit history disagree.

    `feed_only`: in the feed, not in the history. `time_mismatch`: in both with
    different times. `empty_data_commit`: a data-writing commit without feed rows.
    """
    commits = distinct_commits(history.where(F.col("table_name") == F.lit(table_name))).select(
        F.col("version"), F.col("timestamp").alias("history_time"), F.col("operation")
    )
    versions = feed.groupBy(F.col(COMMIT_VERSION).alias("version")).agg(F.max(COMMIT_TIMESTAMP).alias("feed_time"))
    j = versions.join(commits, "version", "full_outer")
    issue = (
        F.when(F.col("history_time").isNull() & F.col("operation").isNull(), F.lit("feed_only"))
        .when(F.col("feed_time").isNull() & F.col("operation").isin(*DATA_OPERATIONS), F.lit("empty_data_commit"))
        .when(F.col("feed_time").isNotNull() & F.col("operation").isNotNull()
              & ~F.col("feed_time").eqNullSafe(F.col("history_time")), F.lit("time_mismatch"))
    )
    return j.select("version", issue.alias("issue"), "feed_time", "history_time").where(F.col("issue").isNotNull())


QUARANTINE_REASONS = ("null_key", "null_change_type", "unknown_change_type", "repeated_row", "version_not_in_history")


def validate_feed(feed: DataFrame, keys: str | Sequence[str], known_versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw feed into clean rows and quarantined rows with a reason.

    Reasons, first that applies: `null_key`, `null_change_type`,
    `unknown_change_type`, `repeated_row` (of k identical rows, k - 1 are
    quarantined), `version_not_in_history` (`known_versions` has one column,
    `version`). Copies are counted with a group-by on the whole row, which
    Spark pre-aggregates on the map side, so a row repeated very many times
    never lands in one task; the k - 1 copies are then rebuilt in bounded
    chunks spread over the cluster.
    """
    return split_labelled(label_feed(feed, keys, known_versions))


def split_labelled(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean rows and the quarantined rows that `label_feed` describes."""
    rows = replicate(labelled, "copies")
    return rows.where(F.col("reason").isNull()).drop("reason"), rows.where(F.col("reason").isNotNull())


def label_feed(feed: DataFrame, keys: str | Sequence[str], known_versions: DataFrame) -> DataFrame:
    """Every different row once for each outcome: its `reason` (null when clean) and number of `copies`."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = feed.columns
    cmp_names = [f"__c{i}" for i in range(len(columns))]
    keyed = feed.select(*[F.col(f"`{c}`") for c in columns],
                        *[c.alias(n) for c, n in zip(comparable_columns(feed), cmp_names)])
    grouped = keyed.groupBy(*cmp_names).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.first(F.col(f"`{c}`")).alias(c) for c in columns],
    ).select(*[F.col(f"`{c}`") for c in columns], "__n")
    known = known_versions.select(F.col("version").alias("__known")).distinct()
    grouped = grouped.join(known, grouped[COMMIT_VERSION] == known["__known"], "left")
    null_key = None
    for k in keys:
        term = F.col(k).isNull()
        null_key = term if null_key is None else null_key | term
    ct = F.col(CHANGE_TYPE)
    row_reason = (
        F.when(null_key, F.lit("null_key"))
        .when(ct.isNull(), F.lit("null_change_type"))
        .when(~ct.isin(*KNOWN_TYPES), F.lit("unknown_change_type"))
    )
    missing_version = F.col("__known").isNull()
    labeled = grouped.select(*[F.col(f"`{c}`") for c in columns], "__n", row_reason.alias("__row_reason"),
                             missing_version.alias("__missing"))
    # Whole-row reasons apply to every copy; otherwise k - 1 copies are repeats and
    # the first copy is clean unless its version is unknown.
    plan = labeled.select(
        *[F.col(f"`{c}`") for c in columns],
        F.when(F.col("__row_reason").isNotNull(),
               F.array(F.struct(F.col("__row_reason").alias("reason"), F.col("__n").alias("copies"))))
        .otherwise(F.array(
            F.struct(F.lit("repeated_row").alias("reason"), (F.col("__n") - 1).alias("copies")),
            F.struct(F.when(F.col("__missing"), F.lit("version_not_in_history")).alias("reason"),
                     F.lit(1).cast("long").alias("copies")),
        )).alias("__plan"),
    ).select(*[F.col(f"`{c}`") for c in columns], F.explode("__plan").alias("__p"))
    return plan.select(*[F.col(f"`{c}`") for c in columns], F.col("__p.reason").alias("reason"),
                       F.col("__p.copies").alias("copies")).where(F.col("copies") > 0)


def reason_counts(labelled: DataFrame) -> DataFrame:
    """Rows per quarantine reason, summed from the copies that `label_feed` counts."""
    return labelled.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.sum("copies").alias("rows"))


def replicate(df: DataFrame, count_column: str, chunk: int = 10_000) -> DataFrame:
    """Emit each row `count_column` times, in chunks of at most `chunk` rows per generated task slice.

    A row wanted a million times becomes a hundred chunk rows first, spread by
    a shuffle, and each chunk is expanded where it lands.
    """
    n = F.col(count_column)
    chunks = F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(chunk)).cast("long") - 1)
    sliced = df.select("*", row_hash(df).alias("__h"), F.explode(chunks).alias("__chunk"))
    sized = sliced.select(
        "*", F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * F.lit(chunk)).alias("__size")
    )
    out = sized.repartition("__h", "__chunk").select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__size"))).alias("__i"))
    return out.drop("__h", "__chunk", "__size", "__i", count_column)
