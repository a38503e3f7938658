"""Scheduled export groups: which versions each cron-scheduled run exports over a period.

Tables that share an export schedule form a group and are exported together
at every run time of the schedule. A run exports what became pending since
the group's previous run: the versions committed after it (and after the
table's saved checkpoint) up to the run time. Planning this for a whole year
is a set-based Spark job: the run times are generated and filtered by the
schedule's fields, and every commit is assigned to the first run at or after
its commit time with an equi-join on the day: a calendar holds each day's runs
and the next run after that day, so no task ever sees a whole table's history.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timeutil import utc_date, utc_literal, utc_wall_clock
from tidewater.operators.ranges import checkpoint_per_table

# Quartz-style names for months and days of the week (1 = Sunday).
MONTHS = {"JAN": 1, "FEB": 2, "MAR": 3, "APR": 4, "MAY": 5, "JUN": 6,
          "JUL": 7, "AUG": 8, "SEP": 9, "OCT": 10, "NOV": 11, "DEC": 12}
DAYS = {"SUN": 1, "MON": 2, "TUE": 3, "WED": 4, "THU": 5, "FRI": 6, "SAT": 7}


log = logging.getLogger(__name__)


class ScheduleError(ValueError):
    """A schedule text that cannot be read."""


def _field(text: str, lo: int, hi: int, names: dict[str, int] | None = None) -> set[int] | None:
    """Allowed values of one schedule field; None means any value."""
    text = text.strip().upper()
    if text in ("*", "?"):
        return None
    out: set[int] = set()
    for part in text.split(","):
        step, stepped = 1, "/" in part
        if stepped:
            part, step_text = part.split("/", 1)
            step = int(step_text)
        if part in ("*", ""):
            a, b = lo, hi
        elif "-" in part:
            x, y = part.split("-", 1)
            a, b = _value(x, names), _value(y, names)
        else:
            a = _value(part, names)
            b = hi if stepped else a
        if not (lo <= a <= hi and lo <= b <= hi):
            raise ScheduleError(f"value out of range in {text!r}")
        # A range such as 22-2 wraps around the end of the field.
        span = range(a, b + 1) if a <= b else [*range(a, hi + 1), *range(lo, b + 1)]
        out.update(span[::step])
    return out


def _value(text: str, names: dict[str, int] | None) -> int:
    if names and text in names:
        return names[text]
    return int(text)


def schedule_fields(cron: str) -> dict[str, set[int] | None]:
    """Fields of a Quartz schedule `sec min hour day-of-month month day-of-week [year]`."""
    parts = cron.split()
    if len(parts) not in (6, 7):
        raise ScheduleError(f"expected 6 or 7 fields in {cron!r}")
    return {
        "second": _field(parts[0], 0, 59),
        "minute": _field(parts[1], 0, 59),
        "hour": _field(parts[2], 0, 23),
        "day": _field(parts[3], 1, 31),
        "month": _field(parts[4], 1, 12, MONTHS),
        "weekday": _field(parts[5], 1, 7, DAYS),
        "year": _field(parts[6], 1970, 2199) if len(parts) == 7 else None,
    }


def run_times(spark: SparkSession, schedules: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Every run time in `[start, end)` of each distinct `schedule`, as (schedule, run_time).

    Days of the period are generated by Spark, expanded only by the times of day
    the schedule allows, and kept where the day fields allow them. Unreadable
    schedules give no runs and are logged as errors.
    """
    day0 = int(start.timestamp()) // 86400
    n_days = (int(end.timestamp()) - day0 * 86400 + 86399) // 86400
    days = spark.range(0, n_days).select((F.lit(day0) + F.col("id")).alias("day_no"))
    out = None
    for row in schedules.select("schedule").distinct().collect():
        cron = row["schedule"]
        try:
            fields = schedule_fields(cron)
        except (ScheduleError, ValueError, AttributeError) as error:
            log.error("schedule %r has no runs: %s", cron, error)
            continue
        hours = sorted(fields["hour"] or range(24))
        minutes = sorted(fields["minute"] or range(60))
        seconds = sorted(fields["second"] or range(60))
        times = days
        for name, allowed in (("h", hours), ("m", minutes), ("s", seconds)):
            times = times.select("*", F.explode(F.array(*[F.lit(v) for v in allowed])).alias(name))
        runs = times.select("day_no", (F.col("h") * 3600 + F.col("m") * 60 + F.col("s")).alias("offset")).select(
            F.timestamp_seconds(F.col("day_no") * 86400 + F.col("offset")).alias("run_time"))
        wall = utc_wall_clock(F.col("run_time"))
        cond = (F.col("run_time") >= utc_literal(start)) & (F.col("run_time") < utc_literal(end))
        for name, part in (("day", F.dayofmonth(wall)), ("month", F.month(wall)),
                           ("weekday", F.dayofweek(wall)), ("year", F.year(wall))):
            if fields[name] is not None:
                cond = cond & part.isin(*sorted(fields[name]))
        runs = runs.where(cond).select(F.lit(cron).alias("schedule"), "run_time")
        out = runs if out is None else out.unionByName(runs)
    if out is None:
        return spark.createDataFrame([], "schedule string, run_time timestamp")
    return out


def run_calendar(runs: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """For each schedule and day of the period, the day's runs (`today`) and the first run after it (`next_run`)."""
    every_day = F.sequence(utc_date(utc_literal(start)), utc_date(utc_literal(end)))
    days = runs.select("schedule").distinct().select("schedule", F.explode(every_day).alias("day"))
    by_day = runs.groupBy("schedule", utc_date(F.col("run_time")).alias("day")).agg(F.collect_list("run_time").alias("today"))
    later = Window.partitionBy("schedule").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    none = F.array().cast("array<timestamp>")
    return days.join(by_day, ["schedule", "day"], "left").select(
        "schedule", "day", F.coalesce("today", none).alias("today"),
        F.first(F.array_min("today"), ignorenulls=True).over(later).alias("next_run"))


def plan_group_runs(
    spark: SparkSession,
    targets: DataFrame,
    history: DataFrame,
    checkpoints: DataFrame,
    feed_counts: DataFrame,
    start: _dt.datetime,
    end: _dt.datetime,
    destination: str = "s3",
) -> DataFrame:
    """What every scheduled run exports over `[start, end)`.

    `targets` has `source_table` and `schedule`; `feed_counts` has
    `(source_table, version, rows)` for tables with a feed. One output row per
    (schedule, table, run) that has work: the version range, the number of
    commits and the number of feed rows it exports.
    """
    runs = run_times(spark, targets, start, end)
    calendar = run_calendar(runs, start, end)
    saved = checkpoint_per_table(checkpoints, destination).select(
        F.col("table_name").alias("source_table"), F.col("ckpt.last_processed_version").alias("saved"))
    commits = (
        history.dropDuplicates(["table_name", "version"])
        .select(F.col("table_name").alias("source_table"), "version", F.col("timestamp").alias("commit_time"))
        .join(targets.select("source_table", "schedule"), "source_table")
        .join(saved, "source_table", "left")
        .where(F.col("saved").isNull() | (F.col("version") > F.col("saved")))
        .where((F.col("commit_time") < utc_literal(end)))
    )
    # What was committed before the period is pending at its first run.
    at = F.greatest(F.col("commit_time"), utc_literal(start))
    matched = commits.select("*", at.alias("at"), utc_date(at).alias("day")).join(calendar, ["schedule", "day"])
    run_time = F.coalesce(F.array_min(F.filter("today", lambda r: r >= F.col("at"))), F.col("next_run"))
    first_run = matched.select("schedule", "source_table", "version", run_time.alias("run_time")).where(F.col("run_time").isNotNull())
    with_rows = first_run.join(feed_counts, ["source_table", "version"], "left")
    return with_rows.groupBy("schedule", "source_table", "run_time").agg(
        F.min("version").alias("min_version"), F.max("version").alias("max_version"),
        F.count(F.lit(1)).alias("commits"), F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
    )
