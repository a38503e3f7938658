"""Where tables live: a folder of Parquet tables, addressed by name.

A lake folder holds one `<name>.parquet` per table. Change feeds are found by
the lake table they describe (`catalog.schema.table`), so jobs can be written
against table names and pointed at any folder or object-store prefix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Lake:
    """Reads the tables of one lake folder."""

    def __init__(self, spark: SparkSession, root: str, feeds: dict[str, str] | None = None,
                 snapshots: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.feeds = dict(feeds or {})
        self.snapshots = dict(snapshots or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def feed(self, source_table: str) -> DataFrame | None:
        """The change feed of a lake table, or None when it has none."""
        name = self.feeds.get(source_table)
        return None if name is None else self.table(name)

    def snapshot(self, source_table: str) -> DataFrame | None:
        """The current contents of a lake table, or None when it cannot be read."""
        name = self.snapshots.get(source_table)
        return None if name is None else self.table(name)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's files, under the cluster's shared checkpoint folder.

    The folder comes from `spark.checkpoint.dir`, which a cluster points at
    shared storage; every run gets its own sub-folder so runs never collide.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output and state")
    return f"{base.rstrip('/')}/tidewater/{job}-{uuid.uuid4().hex[:12]}"
