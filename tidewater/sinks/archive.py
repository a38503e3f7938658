"""An archive of a change feed in which one key's or one day's changes lie in a few files.

Rows are laid out on a grid: a folder per commit month and, in it, a folder per
bucket of keys. A day's changes lie in one month, a key's changes in one bucket
of each month, so either read skips all other folders. A key with very many
changes fills several files of ordinary size, split by time.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from tidewater.functions.timeutil import utc_date
from tidewater.operators.changes import COMMIT_TIMESTAMP, COMMIT_VERSION
from tidewater.sinks.tables import ConflictError, VersionLog

_MONTH, _BUCKET = "__month", "__bucket"


class FeedArchive:
    """A change feed stored under `path`, clustered by key and commit time and replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets
        self.log = VersionLog(spark, self.path)
        self._made: list[str] = []

    def _bucket(self, values: Sequence[Column]) -> Column:
        return F.pmod(F.xxhash64(*[v.cast("string") for v in values]), F.lit(self.buckets)).cast("int")

    @staticmethod
    def _month(day: Column) -> Column:
        return F.date_format(day, "yyyy-MM")

    def folder(self) -> str | None:
        """Where the current archive's files are, or None before the first one."""
        name = self.log.latest()[1]
        return name and f"{self.path}/{name}"

    def write(self, feed: DataFrame) -> None:
        """Store `feed`, every row and column as it is, in place of the current archive once it is complete."""
        number = self.log.latest()[0]
        folder = f"{self.path}/v-{uuid.uuid4().hex}"
        rows = feed.withColumns({
            _MONTH: self._month(utc_date(F.col(COMMIT_TIMESTAMP))),
            _BUCKET: self._bucket([F.col(f"`{k}`") for k in self.keys]),
        })
        cells = rows.groupBy(_MONTH, _BUCKET).count().agg(F.median("count"), F.sum("count")).first()
        usual = max(1, int(2 * (cells[0] or 1)))
        tasks = max(1, min(10_000, (cells[1] or 0) // usual))
        # Ranges of equal size: a cell with many rows is written by several tasks.
        rows = rows.repartitionByRange(tasks, _MONTH, _BUCKET, COMMIT_TIMESTAMP, COMMIT_VERSION).sortWithinPartitions(_MONTH, _BUCKET, *self.keys, COMMIT_VERSION)
        rows.write.partitionBy(_MONTH, _BUCKET).option("maxRecordsPerFile", usual).parquet(folder)
        self._made.append(folder)
        if not self.log.claim(number + 1, folder.rsplit("/", 1)[-1]):
            raise ConflictError(f"another writer replaced {self.path}")

    def read(self, schema: StructType, *, key: Sequence | None = None, day: _dt.date | None = None) -> DataFrame:
        """The archived rows: all of them, those of one key, or those committed on one UTC day."""
        folder = self.folder()
        if folder is None:
            return self.spark.createDataFrame([], schema)
        stored = StructType(list(schema.fields)).add(_MONTH, StringType()).add(_BUCKET, IntegerType())
        rows = self.spark.read.schema(stored).parquet(folder)
        if key is not None:
            values = [F.lit(v).cast(schema[k].dataType) for k, v in zip(self.keys, key, strict=True)]
            rows = rows.where(F.col(_BUCKET) == self._bucket(values))
            for name, value in zip(self.keys, values, strict=True):
                rows = rows.where(F.col(f"`{name}`").eqNullSafe(value))
        if day is not None:
            rows = rows.where((F.col(_MONTH) == self._month(F.lit(day))) & (utc_date(F.col(COMMIT_TIMESTAMP)) == F.lit(day)))
        return rows.drop(_MONTH, _BUCKET)

    def erase(self, schema: StructType, keys: DataFrame, columns: Sequence[str]) -> list[str]:
        """Set `columns` to null in every row of the given keys, and remove the earlier files that held their values.

        Until the new files are complete the archive stays as it was. Files
        that this object did not write itself are left alone; their folders are
        returned, for a retention job to delete.
        """
        marked = keys.select(*self.keys).distinct().withColumn("__erased", F.lit(True))
        rows = self.read(schema).join(marked, self.keys, "left")
        erased = [F.when(F.col("__erased").isNull(), F.col(f"`{f.name}`")).alias(f.name) if f.name in columns else F.col(f"`{f.name}`") for f in schema.fields]
        self.write(rows.select(*erased))
        current, fs, left = self.folder(), self.log.fs, []
        for name, full, is_dir, _ in fs.list(self.path):
            old = f"{self.path}/{name}"
            if is_dir and name.startswith("v-") and old != current:
                if old in self._made:
                    fs.delete(old)
                else:
                    left.append(full)
        return left
