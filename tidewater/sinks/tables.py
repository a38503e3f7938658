"""Parquet tables that are replaced whole, safely, while readers keep reading and other writers write.

Parquet files cannot be rewritten in place while a job reads them. A
`VersionedTable` writes every new content into a fresh folder and then claims
the next version number for it: a small file `_versions/<number>` that names
the folder and can be created only once. Readers take the highest number, so
they never see a half-written table. Of writers that claim one number at the
same time exactly one gets it; the others build on its version and try again,
so no update is lost. Old versions are kept for readers still using them;
removing them is left to retention jobs.

A `BucketedTable` works the same way on a table dealt into buckets by key. Its
versions name a folder for every bucket, and an update writes only the buckets
whose keys it touches.
"""

from __future__ import annotations

import json
import random
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sinks.fs import FileSystem


class ConflictError(RuntimeError):
    """Other writers kept changing a table while an update to it was tried."""


class VersionLog:
    """The numbered versions of one table, each a short text that is written once."""

    def __init__(self, spark: SparkSession, path: str):
        self.fs = FileSystem(spark)
        self.path = f"{path}/_versions"

    def latest(self) -> tuple[int, str | None]:
        """Number and text of the newest version, 0 and None when there is none."""
        numbers = [(int(name), full) for name, full, _, _ in self.fs.list(self.path) if name.isdigit()]
        if not numbers:
            return 0, None
        number, file = max(numbers)
        return number, self.fs.read_text(file)

    def claim(self, number: int, text: str) -> bool:
        """Make `text` this version, unless another writer has the number already."""
        return self.fs.create_once(f"{self.path}/{number:012d}", text)


class VersionedTable:
    """One table stored as a sequence of complete Parquet versions under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = FileSystem(spark)
        self.log = VersionLog(spark, self.path)

    def _latest(self) -> tuple[int, str | None]:
        number, name = self.log.latest()
        return number, name and f"{self.path}/{name}"

    def _claim(self, number: int, folder: str) -> bool:
        return self.log.claim(number, folder.rsplit("/", 1)[-1])

    def current(self) -> str | None:
        """Folder of the newest version, or None when there is none."""
        return self._latest()[1]

    def exists(self) -> bool:
        return self.current() is not None

    def _read(self, folder: str | None, schema: StructType | None = None) -> DataFrame | None:
        if folder is None:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(folder)

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        return self._read(self.current(), schema)

    def stage(self, df: DataFrame) -> str:
        """Write `df` as a version without publishing it; returns its folder."""
        folder = f"{self.path}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folder)
        return folder

    def publish(self, folder: str) -> None:
        """Make a staged version the current one, whatever is current now."""
        while not self._claim(self._latest()[0] + 1, folder):
            pass

    def write(self, df: DataFrame) -> str:
        """Replace the table's contents with `df`; readers switch only once it is complete."""
        folder = self.stage(df)
        self.publish(folder)
        return folder

    def update(self, change: Callable[[DataFrame | None], DataFrame | None], attempts: int = 100) -> None:
        """Replace the contents with what `change` makes of them, without losing what others write meanwhile.

        `change` gets the current rows, or None for a table without a version,
        and returns the new rows, or None to leave the table as it is. When
        another writer was faster, it is called again with that writer's rows.
        """
        for attempt in range(attempts):
            number, folder = self._latest()
            changed = change(self._read(folder))
            if changed is None:
                return
            staged = self.stage(changed)
            if self._claim(number + 1, staged):
                return
            self.fs.delete(staged)
            time.sleep(random.uniform(0, min(1.0, 0.05 * (attempt + 1))))
        raise ConflictError(f"{self.path} changed during each of {attempts} attempts to update it")


_BUCKET = "__bucket"


class BucketedTable:
    """A table dealt into buckets by its keys, of which an update rewrites only those it touches.

    Choose `buckets` so that one holds some hundred megabytes; a table keeps the
    number it was first written with. It has one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = (), buckets: int = 32):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets
        self.log = VersionLog(spark, self.path)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(f"`{k}`").cast("string") for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _state(self) -> tuple[int, dict | None]:
        number, text = self.log.latest()
        state = None if text is None else json.loads(text)
        if state is not None:
            self.buckets = state["buckets"]
        return number, state

    def _read(self, state: dict, only: set[str] | None = None) -> DataFrame:
        folders = [f"{self.path}/{f}" for b, f in state["folders"].items() if only is None or b in only]
        schema = StructType.fromJson(state["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def exists(self) -> bool:
        return self.log.latest()[0] > 0

    def read(self) -> DataFrame | None:
        state = self._state()[1]
        return None if state is None else self._read(state)

    def _publish(self, number: int, df: DataFrame, kept: dict[str, str]) -> None:
        name = f"v-{uuid.uuid4().hex}"
        df.withColumn(_BUCKET, self._bucket()).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.path}/{name}")
        made = {b.split("=")[1]: f"{name}/{b}" for b, _, is_dir, _ in self.log.fs.list(f"{self.path}/{name}") if is_dir and "=" in b}
        state = {"buckets": self.buckets, "schema": df.schema.jsonValue(), "folders": kept | made}
        if not self.log.claim(number + 1, json.dumps(state)):
            raise ConflictError(f"another writer changed {self.path}")

    def write(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._publish(self._state()[0], df, {})

    def update(self, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the buckets that hold the keys in `touched`; `change` gets their rows and returns the new ones.

        Rows that `change` returns must have keys of these buckets.
        """
        number, state = self._state()
        if state is None:
            raise LookupError(f"{self.path} has no version to update")
        buckets = {str(r[0]) for r in touched.select(self._bucket()).distinct().collect()}
        if buckets:
            kept = {b: f for b, f in state["folders"].items() if b not in buckets}
            self._publish(number, change(self._read(state, buckets)), kept)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read a versioned table or a plain Parquet path; None when neither exists."""
    table = VersionedTable(spark, path)
    df = table.read(schema)
    if df is not None:
        return df
    fs = FileSystem(spark)
    if fs.exists(path):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    return None
