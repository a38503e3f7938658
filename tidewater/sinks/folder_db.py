"""A target database made of Parquet folders, one versioned table per `schema.table`.

It offers the same operations as :class:`tidewater.sinks.jdbc.JdbcTarget`:
append, replace and merge, each staged first and published only when the
new contents are complete, plus transactions that publish several tables
together or none of them. Merges run as Spark joins (see
:func:`tidewater.operators.changes.apply_changes`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.changes import CHANGE_TYPE, apply_changes
from tidewater.sinks.tables import VersionedTable


class FolderDatabase:
    """Tables under `root/<schema>/<table>`, replaced version by version."""

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self._pending: dict[str, tuple[VersionedTable, str]] | None = None

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name.replace('.', '/')}")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """A table's published rows; a table never written yet reads from its seed, if one is given."""
        df = self.table(name).read(schema)
        if df is None and name in self.seeds:
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            df = reader.parquet(self.seeds[name])
        return df

    def _latest(self, name: str) -> DataFrame | None:
        """What a further write builds on: rows staged by the open transaction, or else the published ones."""
        staged = (self._pending or {}).get(self.table(name).path)
        return self.spark.read.parquet(staged[1]) if staged else self.read(name)

    def exists(self, name: str) -> bool:
        return self.table(name).exists() or name in self.seeds

    def _save(self, name: str, df: DataFrame) -> None:
        table = self.table(name)
        folder = table.stage(df)
        if self._pending is not None:
            self._pending[table.path] = (table, folder)
        else:
            table.publish(folder)

    def begin(self) -> None:
        """Start a transaction: later writes stay staged until :meth:`commit`."""
        self._pending = {}

    def commit(self) -> None:
        pending, self._pending = self._pending or {}, None
        for table, folder in pending.values():
            table.publish(folder)

    def rollback(self) -> None:
        """Drop the transaction; staged versions are never published and targets stay as they were."""
        self._pending = None

    def replace(self, df: DataFrame, name: str, *, create_table_auto: bool = True) -> None:
        """Replace a table's rows; without `create_table_auto` the existing columns are kept."""
        if not create_table_auto:
            current = self.read(name)
            if current is None:
                raise LookupError(f"table {name} does not exist")
            df = df.select(*[F.col(f"`{c}`").cast(current.schema[c].dataType) for c in current.columns])
        self._save(name, df)

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows; the new version holds the old rows and the new ones."""
        current = self._latest(name)
        self._save(name, df if current is None else current.unionByName(df))

    def merge(self, net: DataFrame, name: str, keys: Sequence[str], *, schema: StructType | None = None) -> None:
        """Apply net changes (one row per key with `_change_type`) to a table through a staging table.

        The changes are first written to `<table>_temp_load`, the new contents
        are computed from the staged copy in one pass, and the staging table is
        dropped afterwards whatever happens. A missing table starts empty with
        `schema`, or the changes' own columns.
        """
        staging_name = staging_table_name(name)
        staging = self.table(staging_name)
        folder = staging.stage(net)
        staging.publish(folder)
        try:
            staged = staging.read()
            current = self._latest(name)
            if current is None:
                if schema is None:
                    schema = StructType([f for f in net.schema.fields if f.name != CHANGE_TYPE])
                current = self.spark.createDataFrame([], schema)
            self._save(name, apply_changes(current, staged, keys))
        finally:
            self.drop(staging_name)

    def drop(self, name: str) -> None:
        """Remove a table this object created in the current run (staging tables)."""
        table = self.table(name)
        if table.fs.exists(table.path):
            table.fs.delete(table.path)


def staging_table_name(name: str) -> str:
    """`<table>_temp_load`, the staging table of a merge."""
    from tidewater.sinks.jdbc import SqlServerDialect

    return SqlServerDialect().staging_name(name)
