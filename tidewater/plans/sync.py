"""Database syncs: merge each work-list table's net changes, or reload whole tables.

A work list has one row per (source table, target table) with a commit-time
window and merge keys. Every row is checked first (feed present, keys
known, window ordered), then the valid rows are merged one after another.

Without `rollback_on_error`, each table commits on its own and a failure
does not stop the others. With it, every merge is staged first and nothing
is published unless all succeed. Checkpoints are written only after the data
has committed, so an interruption between the two leaves a target ahead of
its checkpoint, never behind; a rerun re-applies the same net changes, which
is harmless because a merge of net changes is idempotent. The run raises at
the end when any row failed.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timeutil import as_utc, parse_utc_py
from tidewater.operators.changes import net_change_rows
from tidewater.plans.refresh import Hook, prepare_refresh
from tidewater.sources.checkpoints import CheckpointStore, time_update
from tidewater.sources.feed import changes_by_timestamp

DATABASE_DESTINATION = "sqlserver"


@dataclasses.dataclass
class SyncOutcome:
    source_table: str
    target_table: str
    status: str
    changes: int = 0
    error: str | None = None
    max_ts: _dt.datetime | None = None


class SyncRunError(RuntimeError):
    """Some work-list rows failed; `outcomes` holds every row's result."""

    def __init__(self, outcomes: list[SyncOutcome]):
        failed = [f"{o.source_table} -> {o.target_table}" for o in outcomes if o.status == "failed"]
        super().__init__("sync failed for " + ", ".join(failed))
        self.outcomes = outcomes


@dataclasses.dataclass
class SyncTask:
    source_table: str
    target_table: str
    min_ts: _dt.datetime | None
    max_ts: _dt.datetime | None
    keys: list[str]
    problem: str | None = None


def resolve_tasks(tasks: DataFrame, feeds: dict[str, DataFrame]) -> list[SyncTask]:
    """Read the work list (a small configuration table) and check every row.

    Merge keys match feed columns ignoring case. A row fails when its source
    has no feed, its keys are empty or unknown, or its window is reversed or
    unreadable. A date alone means midnight; times without an offset are UTC.
    """
    out = []
    for row in tasks.collect():
        src, tgt = row["source_table"], row["target_table"]
        keys_in = list(row["merge_keys"] or [])
        task = SyncTask(src, tgt, None, None, [])
        try:
            task.min_ts = parse_utc_py(row["min_ts"]) if row["min_ts"] else None
            task.max_ts = parse_utc_py(row["max_ts"]) if row["max_ts"] else None
        except ValueError:
            task.problem = "unreadable window"
        feed = feeds.get(src)
        if task.problem:
            pass
        elif feed is None:
            task.problem = "no change feed"
        elif not keys_in:
            task.problem = "no merge keys"
        else:
            columns = {c.lower(): c for c in feed.columns}
            missing = [k for k in keys_in if k.strip().lower() not in columns]
            if missing:
                task.problem = f"unknown merge keys {missing}"
            task.keys = [columns[k.strip().lower()] for k in keys_in if k.strip().lower() in columns]
        if task.problem is None and (task.min_ts is None or task.max_ts is None):
            task.problem = "missing window bound"
        if task.problem is None and task.max_ts < task.min_ts:
            task.problem = "window ends before it starts"
        out.append(task)
    return out


def window_net_changes(feed: DataFrame, task: SyncTask) -> DataFrame:
    """Each key's net change among the feed rows committed in the task's window."""
    return net_change_rows(changes_by_timestamp(feed, task.min_ts, task.max_ts), task.keys)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"sync_{uuid.uuid4().hex[:12]}")
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


def sync_changes(
    spark: SparkSession,
    tasks: DataFrame,
    feeds: dict[str, DataFrame],
    target,
    checkpoints: CheckpointStore,
    *,
    rollback_on_error: bool = True,
    schemas: dict[str, object] | None = None,
    destination: str = DATABASE_DESTINATION,
) -> list[SyncOutcome]:
    """Merge every work-list row's net changes into its target and checkpoint the commit time.

    `target` is a :class:`~tidewater.sinks.folder_db.FolderDatabase` or a
    :class:`~tidewater.sinks.jdbc.JdbcTarget`. Net-change counts are gathered
    while the changes are staged, not by a separate pass. Raises
    :class:`SyncRunError` after all rows are processed if any failed.
    """
    resolved = resolve_tasks(tasks, feeds)
    outcomes = [SyncOutcome(t.source_table, t.target_table, "failed" if t.problem else "pending",
                            error=t.problem, max_ts=t.max_ts) for t in resolved]
    if not resolved:
        return outcomes
    if rollback_on_error and any(t.problem for t in resolved):
        for o in outcomes:
            if o.status == "pending":
                o.status = "rolled_back"
        raise SyncRunError(outcomes)
    if rollback_on_error:
        target.begin()
    for task, outcome in zip(resolved, outcomes):
        if task.problem:
            continue
        try:
            net, obs = _counted(window_net_changes(feeds[task.source_table], task))
            schema = (schemas or {}).get(task.target_table)
            if schema is not None:
                target.merge(net, task.target_table, task.keys, schema=schema)
            else:
                target.merge(net, task.target_table, task.keys)
            outcome.status, outcome.changes = "merged", int(obs.get.get("n") or 0)
        except Exception as err:
            outcome.status, outcome.error = "failed", str(err)
            if rollback_on_error:
                target.rollback()
                for o in outcomes:
                    if o.status in ("merged", "pending"):
                        o.status, o.changes = "rolled_back", 0
                raise SyncRunError(outcomes) from err
    if rollback_on_error:
        target.commit()
    merged = [o for o in outcomes if o.status == "merged"]
    if merged:
        checkpoints.save_times(time_update(spark, [(o.source_table, destination, o.max_ts) for o in merged]))
    if any(o.status == "failed" for o in outcomes):
        raise SyncRunError(outcomes)
    return outcomes


@dataclasses.dataclass
class RefreshOutcome:
    source_table: str
    target_table: str
    status: str
    rows: int = 0
    error: str | None = None


def full_refresh(
    spark: SparkSession,
    tasks: DataFrame,
    read_source: Callable[[str], DataFrame | None],
    target,
    checkpoints: CheckpointStore,
    *,
    create_table_auto: bool = True,
    serialize_nested: bool = True,
    serialize_binary: bool = False,
    before_write: Hook | None = None,
    destination: str = DATABASE_DESTINATION,
) -> list[RefreshOutcome]:
    """Replace every work-list target with a whole copy of its source.

    Each success is checkpointed at its window end; a failed table does not
    stop the others, and the run raises at the end when any failed.
    """
    outcomes: list[RefreshOutcome] = []
    done = []
    for row in tasks.collect():
        src, tgt = row["source_table"], row["target_table"]
        try:
            source = read_source(src)
            if source is None:
                raise LookupError(f"source table {src} cannot be read")
            rows, obs = _counted(prepare_refresh(source, serialize_nested=serialize_nested,
                                                 serialize_binary=serialize_binary, before_write=before_write))
            target.replace(rows, tgt, create_table_auto=create_table_auto)
            outcomes.append(RefreshOutcome(src, tgt, "refreshed", int(obs.get.get("n") or 0)))
            done.append((src, destination, parse_utc_py(row["max_ts"]) if row["max_ts"] else None))
        except Exception as err:
            outcomes.append(RefreshOutcome(src, tgt, "failed", 0, str(err)))
    if done:
        checkpoints.save_times(time_update(spark, done))
    if any(o.status == "failed" for o in outcomes):
        raise RefreshRunError(outcomes)
    return outcomes


class RefreshRunError(RuntimeError):
    def __init__(self, outcomes: list[RefreshOutcome]):
        super().__init__("refresh failed for " + ", ".join(o.source_table for o in outcomes if o.status == "failed"))
        self.outcomes = outcomes


def recover_sync(
    spark: SparkSession,
    tasks: DataFrame,
    feeds: dict[str, DataFrame],
    target,
    checkpoints: CheckpointStore,
    *,
    schemas: dict[str, object] | None = None,
    destination: str = DATABASE_DESTINATION,
) -> list[dict]:
    """Bring targets and checkpoints back into agreement after an interrupted sync.

    A sync commits data before its checkpoint, so after an interruption a
    target may already hold a window its checkpoint does not record. Every
    valid row whose checkpoint is behind its window end is merged again (the
    same net changes give the same target) and then checkpointed; rows whose
    checkpoint already reaches the window end are left alone.
    """
    saved = {
        (r["table_name"], r["destination_type"]): as_utc(r["latest_updated_timestamp"])
        for r in checkpoints.read().groupBy("table_name", "destination_type")
        .agg(F.max("latest_updated_timestamp").alias("latest_updated_timestamp")).collect()
    }
    report = []
    redo = []
    for task in resolve_tasks(tasks, feeds):
        before = saved.get((task.source_table, destination))
        entry = {"source_table": task.source_table, "target_table": task.target_table,
                 "checkpoint_before": before, "window_end": task.max_ts}
        if task.problem:
            entry.update(action="skipped", reason=task.problem)
        elif before is not None and task.max_ts is not None and before >= task.max_ts:
            entry.update(action="up_to_date")
        else:
            entry.update(action="reapplied")
            redo.append((task, entry))
        report.append(entry)
    done = []
    for task, entry in redo:
        net, obs = _counted(window_net_changes(feeds[task.source_table], task))
        schema = (schemas or {}).get(task.target_table)
        if schema is not None:
            target.merge(net, task.target_table, task.keys, schema=schema)
        else:
            target.merge(net, task.target_table, task.keys)
        entry["changes"] = int(obs.get.get("n") or 0)
        done.append((task.source_table, destination, task.max_ts))
    if done:
        checkpoints.save_times(time_update(spark, done))
    after = {
        (r["table_name"], r["destination_type"]): as_utc(r["latest_updated_timestamp"])
        for r in checkpoints.read().collect()
    }
    for entry in report:
        entry["checkpoint_after"] = after.get((entry["source_table"], destination))
    return report
