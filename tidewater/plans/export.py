"""Incremental file export: find unexported versions, write them, then advance the checkpoint.

The order of steps is what makes reruns safe. The pending range is planned
from the commit history and the checkpoint; the batch is written as one file
and published only when complete; the checkpoint moves to the end of the
planned range only after that. A failure anywhere before the checkpoint
write leaves the checkpoint and earlier files untouched, and the next run
exports the same range again (delivery is at least once). A run with nothing
pending writes nothing.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timeutil import as_utc, utc_date
from tidewater.operators import ranges
from tidewater.operators.changes import COMMIT_VERSION, drop_change_metadata, drop_preimages, latest_changes
from tidewater.sinks.files import default_file_name, export_format, export_single_file, weekly_report_name
from tidewater.sources.checkpoints import CheckpointStore, version_update
from tidewater.sources.feed import changes_by_version

FILE_DESTINATION = "s3"


@dataclasses.dataclass
class ExportOutcome:
    """What one table's export did."""

    source_table: str
    status: str
    format: str | None = None
    min_version: int | None = None
    max_version: int | None = None
    rows: int = 0
    path: str | None = None
    error: str | None = None
    #: Where whole rows lie in a single CSV file, for reading it by many tasks.
    pieces: list[tuple[int, int]] = dataclasses.field(default_factory=list)


class ExportRunError(RuntimeError):
    """At least one table failed; `outcomes` holds every table's result."""

    def __init__(self, outcomes: list[ExportOutcome]):
        failed = [o.source_table for o in outcomes if o.status == "failed"]
        super().__init__(f"export failed for {', '.join(failed)}")
        self.outcomes = outcomes


def table_short_name(source_table: str) -> str:
    """The last part of `catalog.schema.table`."""
    return source_table.rsplit(".", 1)[-1]


def pending_range(history: DataFrame, checkpoints: DataFrame, source_table: str,
                  destination: str = FILE_DESTINATION) -> tuple[int, int] | None:
    """The pending version range of one table, or None when there is nothing to do."""
    spark = history.sparkSession
    one = spark.createDataFrame([(source_table,)], "source_table string")
    row = ranges.pending_ranges(one, history, checkpoints, destination).first()
    return None if row is None else (row["min_version"], row["max_version"])


def export_batch(feed: DataFrame, min_version: int, max_version: int, *, net: bool = False,
                 keys: list[str] | None = None) -> DataFrame:
    """Rows to export for a range: every applicable-looking change, or each key's net change."""
    rows = changes_by_version(feed, min_version, max_version)
    if net:
        return latest_changes(rows, keys or [])
    return rows


def run_export(
    feed: DataFrame,
    source_table: str,
    min_version: int,
    max_version: int,
    folder: str,
    store: CheckpointStore | None,
    *,
    fmt: str = "json",
    run_time: _dt.datetime | None = None,
    file_name: str | None = None,
    suffix: str | None = None,
    net: bool = False,
    keys: list[str] | None = None,
    keep_metadata: bool = False,
    destination: str = FILE_DESTINATION,
    options: dict[str, str] | None = None,
) -> ExportOutcome:
    """Export one planned range to one file under `folder`, then advance the checkpoint.

    The checkpoint records the end of the planned range, not the top version
    seen in the data, so trailing commits without rows are not exported again.
    With `store=None` the run is a manual re-export that leaves checkpoints alone.
    `options` go to the writer (CSV separator, quote and header, compression).
    """
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    fmt = export_format(fmt)
    name = file_name or default_file_name(table_short_name(source_table), run_time, suffix)
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    batch = export_batch(feed, min_version, max_version, net=net, keys=keys)
    if net and not keep_metadata:
        keep_metadata = True
        batch = batch.drop("_commit_timestamp")
    result = export_single_file(batch, path, fmt, options=options, keep_metadata=keep_metadata)
    if store is not None:
        store.save_versions(version_update(feed.sparkSession, [(source_table, destination, max_version, run_time)]))
    return ExportOutcome(source_table, "exported", fmt, min_version, max_version, result.record_count, result.path,
                         pieces=result.pieces)


def incremental_export(
    feed: DataFrame,
    history: DataFrame,
    store: CheckpointStore,
    source_table: str,
    folder: str,
    **kwargs,
) -> ExportOutcome:
    """Export everything committed since the last export of `source_table`, if anything."""
    planned = pending_range(history, store.read(), source_table, kwargs.get("destination", FILE_DESTINATION))
    if planned is None:
        return ExportOutcome(source_table, "up_to_date")
    return run_export(feed, source_table, planned[0], planned[1], folder, store, **kwargs)


def catch_up(
    feed: DataFrame,
    history: DataFrame,
    store: CheckpointStore,
    source_table: str,
    folder: str,
    step: int,
    **kwargs,
) -> list[ExportOutcome]:
    """Bring a lagging export up to date in runs of at most `step` versions each.

    Every run writes its own file and advances the checkpoint before the next.
    """
    planned = pending_range(history, store.read(), source_table, kwargs.get("destination", FILE_DESTINATION))
    if planned is None:
        return []
    start, end = planned
    outcomes = []
    run_no = 0
    while start <= end:
        run_no += 1
        stop = min(start + step - 1, end)
        outcomes.append(run_export(feed, source_table, start, stop, folder, store,
                                   file_name=f"{table_short_name(source_table)}_v{start}_to_v{stop}", **kwargs))
        start = stop + 1
    return outcomes


def plan_table_exports(targets: DataFrame, history: DataFrame, checkpoints: DataFrame,
                       has_feed: set[str], destination: str = FILE_DESTINATION) -> DataFrame:
    """Status and range of every configured export, decided in one set-based job.

    Status, first rule that holds: `invalid_format`, `no_history`,
    `up_to_date` (saved version at or past the latest), `no_feed`, else
    `exported` (to be exported).
    """
    fmt = F.lower("output_format")
    fmt = F.when(F.col("output_format").isNull(), F.lit("parquet")).when(fmt.isin("json", "csv", "parquet"), fmt)
    h = history.groupBy(F.col("table_name").alias("source_table")).agg(
        F.min("version").alias("h_min"), F.max("version").alias("h_max")
    )
    c = ranges.checkpoint_per_table(checkpoints, destination).withColumnRenamed("table_name", "source_table")
    j = targets.join(h, "source_table", "left").join(c, "source_table", "left")
    saved = F.col("ckpt.last_processed_version")
    feeds = F.col("source_table").isin(*sorted(has_feed)) if has_feed else F.lit(False)
    status = (
        F.when(fmt.isNull(), F.lit("invalid_format"))
        .when(F.col("h_max").isNull(), F.lit("no_history"))
        .when(saved.isNotNull() & (saved >= F.col("h_max")), F.lit("up_to_date"))
        .when(~feeds, F.lit("no_feed"))
        .otherwise(F.lit("exported"))
    )
    in_range = status.isin("no_feed", "exported")
    return j.select(
        "source_table",
        fmt.alias("format"),
        status.alias("status"),
        F.when(in_range, F.when(saved.isNull(), F.col("h_min")).otherwise(saved + 1)).alias("min_version"),
        F.when(in_range, F.col("h_max")).alias("max_version"),
        "prefix", "file_name_style", "suffix", "environment",
        F.col("ckpt.last_run_time").alias("last_run_time"),
    )


def export_all_tables(
    spark: SparkSession,
    targets: DataFrame,
    history: DataFrame,
    store: CheckpointStore,
    feeds: dict[str, DataFrame],
    out_root: str,
    *,
    run_time: _dt.datetime | None = None,
    raise_on_failure: bool = True,
    options: dict[str, dict[str, str]] | None = None,
) -> list[ExportOutcome]:
    """Run the incremental export for every configured table and report each outcome.

    Tables are planned together, then exported one after another; a failing
    table does not stop the others, and the run raises at the end when any failed.
    `options` has writer options by source table.
    """
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    plan = plan_table_exports(targets, history, store.read(), set(feeds)).collect()
    outcomes = []
    for p in plan:
        base = ExportOutcome(p["source_table"], p["status"], p["format"], p["min_version"], p["max_version"])
        if p["status"] != "exported":
            outcomes.append(base)
            continue
        try:
            if p["prefix"] is None:
                raise ValueError(f"{p['source_table']} has no prefix to export under")
            folder = f"{out_root.rstrip('/')}/{p['prefix'].strip('/')}/{table_short_name(p['source_table'])}"
            name = export_name(p, run_time)
            outcomes.append(run_export(feeds[p["source_table"]], p["source_table"], p["min_version"],
                                       p["max_version"], folder, store, fmt=p["format"], run_time=run_time,
                                       file_name=name, options=(options or {}).get(p["source_table"])))
        except Exception as err:
            base.status, base.error = "failed", str(err)
            outcomes.append(base)
    if raise_on_failure and any(o.status == "failed" for o in outcomes):
        raise ExportRunError(outcomes)
    return outcomes


# Fixed label of report-style file names.
REPORT_LABEL = "east"


def export_name(p, run_time: _dt.datetime) -> str:
    """File name of a planned export row, by its naming style; any naming problem falls back to the default.

    Reports of further runs on one day cover the same dates, so their versions
    are added to tell them apart.
    """
    short = table_short_name(p["source_table"])
    try:
        if p["file_name_style"] == "weekly_report" and p["environment"] is not None:
            run, end = p["last_run_time"], run_time.astimezone(_dt.timezone.utc).date()
            start = as_utc(run).date() if run is not None else _dt.date(run_time.year, 1, 1)
            name = weekly_report_name(start, end, REPORT_LABEL, p["environment"])
            return f"{name}_v{p['min_version']}_to_v{p['max_version']}" if start == end else name
    except (AttributeError, TypeError, ValueError):
        pass
    return default_file_name(short, run_time, p["suffix"])


def export_file_names(targets: DataFrame, checkpoints: DataFrame, run_time: _dt.datetime,
                      destination: str = FILE_DESTINATION, label: str = REPORT_LABEL,
                      default_start: _dt.date | None = None) -> DataFrame:
    """The file each configured export would write at `run_time`, as `prefix/<table>/<name>.<ext>`."""
    run_utc = run_time.astimezone(_dt.timezone.utc)
    stamp = run_utc.strftime("%Y%m%dT%H%M%SZ")
    end = run_utc.date().isoformat()
    default_start = default_start or _dt.date(run_utc.year, 1, 1)
    ext = F.lower(F.col("output_format"))
    ext = F.when(F.col("output_format").isNull(), F.lit("parquet")).when(ext.isin("json", "csv", "parquet"), ext)
    short = F.substring_index(F.col("source_table"), ".", -1)
    c = ranges.checkpoint_per_table(checkpoints, destination).select(
        F.col("table_name").alias("source_table"), F.col("ckpt.last_run_time").alias("last_run_time")
    )
    j = targets.join(c, "source_table", "left")
    default_name = F.concat(short, F.lit(f"_{stamp}"),
                            F.when(F.col("suffix").isNotNull(), F.concat(F.lit("_"), F.col("suffix"))).otherwise(F.lit("")))
    start = F.coalesce(utc_date(F.col("last_run_time")), F.lit(default_start))
    report = F.concat(F.lit("weekly_report_"), F.date_format(start, "yyyy-MM-dd"), F.lit(f"_to_{end}_{label}_"),
                      F.col("environment"))
    name = F.when((F.col("file_name_style") == "weekly_report") & F.col("environment").isNotNull(), report) \
        .otherwise(default_name)
    path = F.when(ext.isNotNull(), F.concat_ws("/", F.col("prefix"), short, F.concat(name, F.lit("."), ext)))
    return j.select("source_table", path.alias("path"))


def exported_rows(feed: DataFrame, min_version: int, max_version: int) -> DataFrame:
    """The rows a file export of a range carries: feed columns dropped."""
    return drop_change_metadata(drop_preimages(feed.where(F.col(COMMIT_VERSION).between(min_version, max_version))))
