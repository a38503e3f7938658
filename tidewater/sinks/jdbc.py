"""Database targets over JDBC: append, replace and merge through a staging table.

Spark's JDBC writer moves the rows in parallel from the executors. Statements
that must run once (DDL, `MERGE`, `INSERT ... SELECT`, `DROP`) run on one JVM
connection owned by the Spark driver, which also holds the transaction when
several tables are synced together.

Writes are made safe to repeat: rows are first written to a staging table
with `overwrite` (a retry replaces a partial attempt instead of adding to it),
and only then moved into the target by one statement. The SQL text follows
SQL Server; identifiers are always quoted.
"""

from __future__ import annotations

import hashlib
import time
import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.functions.encoding import is_nested
from tidewater.functions.names import standardize_columns, standardize_name, standardized_names
from tidewater.functions.sqltypes import sql_server_type

# Database loads above this many rows are spread over rows // ROWS_PER_WRITER writers.
LARGE_LOAD_ROWS = 1_000_000
ROWS_PER_WRITER = 10_000
ATTEMPTS = 3
MAX_IDENTIFIER = 128
STAGING_SUFFIX = "_temp_load"


def write_partitions(rows: int, *, threshold: int = LARGE_LOAD_ROWS, rows_per_writer: int = ROWS_PER_WRITER,
                     max_writers: int | None = None) -> int | None:
    """Writer count for a load of `rows` rows; None keeps the data's own partitioning."""
    if rows <= threshold:
        return None
    n = rows // rows_per_writer
    return min(n, max_writers) if max_writers else n


def size_for_write(df: DataFrame, rows: int, **kwargs) -> DataFrame:
    """Repartition a large load so each writer (one connection each) gets a bounded share."""
    n = write_partitions(rows, **kwargs)
    return df.repartition(n) if n else df


def retry(fn: Callable[[], object], *, attempts: int = ATTEMPTS, first_wait: float = 1.0, max_wait: float = 10.0):
    """Run `fn` up to `attempts` times with exponential waits; the last error is raised."""
    wait = first_wait
    for attempt in range(1, attempts + 1):
        try:
            return fn()
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(min(wait, max_wait))
            wait *= 2


class SqlServerDialect:
    """SQL Server statement text for targets created from a Spark schema."""

    def quote(self, name: str) -> str:
        return "[" + name.replace("]", "]]") + "]"

    def qualified(self, table: str) -> str:
        return ".".join(self.quote(p) for p in table.split("."))

    def staging_name(self, table: str) -> str:
        """`<table>_temp_load`; a longer name than 128 characters is cut and told apart by its hash."""
        parts = table.split(".")
        last = parts[-1] + STAGING_SUFFIX
        if len(last) > MAX_IDENTIFIER:
            mark = "_" + hashlib.sha256(parts[-1].encode()).hexdigest()[:16] + STAGING_SUFFIX
            last = parts[-1][: MAX_IDENTIFIER - len(mark)] + mark
        return ".".join(parts[:-1] + [last])

    def column_types(self, schema: StructType, serialized: bool = True) -> list[tuple[str, str]]:
        names = standardized_names([f.name for f in schema.fields])
        out = []
        for name, f in zip(names, schema.fields):
            sql = "NVARCHAR(MAX)" if serialized and is_nested(f.dataType) else sql_server_type(f.dataType)
            out.append((name, sql))
        return out

    def create_table(self, table: str, schema: StructType) -> str:
        cols = ", ".join(f"{self.quote(n)} {t}" for n, t in self.column_types(schema))
        return f"CREATE TABLE {self.qualified(table)} ({cols})"

    def drop_table(self, table: str) -> str:
        return f"DROP TABLE IF EXISTS {self.qualified(table)}"

    def truncate_table(self, table: str) -> str:
        return f"TRUNCATE TABLE {self.qualified(table)}"

    def create_schema(self, schema_name: str) -> str:
        q = schema_name.replace("'", "''")
        return f"IF SCHEMA_ID('{q}') IS NULL EXEC('CREATE SCHEMA {self.quote(schema_name)}')"

    def object_id(self, table: str) -> str:
        """A query whose only value is null when the table is missing."""
        return "SELECT OBJECT_ID('{}')".format(self.qualified(table).replace("'", "''"))

    def insert_select(self, target: str, staging: str, columns: Sequence[str]) -> str:
        cols = ", ".join(self.quote(c) for c in columns)
        return f"INSERT INTO {self.qualified(target)} ({cols}) SELECT {cols} FROM {self.qualified(staging)}"

    def merge(self, target: str, staging: str, keys: Sequence[str], columns: Sequence[str],
              change_type: str = "_change_type") -> str:
        """One `MERGE` applying staged net changes: delete, overwrite or insert by key."""
        on = " AND ".join(f"t.{self.quote(k)} = s.{self.quote(k)}" for k in keys)
        values = [c for c in columns if c != change_type]
        sets = ", ".join(f"t.{self.quote(c)} = s.{self.quote(c)}" for c in values if c not in keys)
        ins_cols = ", ".join(self.quote(c) for c in values)
        ins_vals = ", ".join(f"s.{self.quote(c)}" for c in values)
        ct = f"s.{self.quote(change_type)}"
        update = f"WHEN MATCHED THEN UPDATE SET {sets} " if sets else ""  # a table of keys only has nothing to update
        return (
            f"MERGE INTO {self.qualified(target)} AS t USING {self.qualified(staging)} AS s ON {on} "
            f"WHEN MATCHED AND {ct} = 'delete' THEN DELETE "
            f"{update}"
            f"WHEN NOT MATCHED AND {ct} <> 'delete' THEN INSERT ({ins_cols}) VALUES ({ins_vals});"
        )


class JdbcTarget:
    """A database reached over JDBC; tables are named `schema.table`."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 dialect: SqlServerDialect | None = None, batch_size: int = 10_000,
                 serialize_nested: bool = True, serialize_binary: bool = False, max_connections: int = 32):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.dialect = dialect or SqlServerDialect()
        self.batch_size = batch_size
        self.serialize_nested = serialize_nested
        self.serialize_binary = serialize_binary
        self.max_connections = max_connections
        self._conn = None
        self._in_transaction = False
        self._staged: list[str] = []  # staging tables of the open transaction

    # Connection for single statements and transactions (driver side, JVM).
    def connection(self):
        if self._conn is None:
            jvm = self.spark.sparkContext._jvm
            props = jvm.java.util.Properties()
            for k, v in self.properties.items():
                if k not in ("driver",):
                    props.setProperty(k, v)
            if "driver" in self.properties:
                jvm.java.lang.Class.forName(self.properties["driver"])
            self._conn = retry(lambda: jvm.java.sql.DriverManager.getConnection(self.url, props), first_wait=2.0)
        return self._conn

    def execute(self, sql: str) -> None:
        stmt = self.connection().createStatement()
        try:
            stmt.execute(sql)
        finally:
            stmt.close()

    def begin(self) -> None:
        self.connection().setAutoCommit(False)
        self._in_transaction = True

    def commit(self) -> None:
        self.connection().commit()
        self.connection().setAutoCommit(True)
        self._in_transaction = False
        self._drop_staged()

    def rollback(self) -> None:
        self._in_transaction = False
        self.connection().rollback()
        self.connection().setAutoCommit(True)
        self._drop_staged()

    def _drop_staged(self) -> None:
        """Drop a finished transaction's staging tables; one that stays is overwritten by the next load."""
        staged, self._staged = self._staged, []
        for name in staged:
            try:
                self.execute(self.dialect.drop_table(name))
            except Exception as err:
                warnings.warn(f"staging table {name} was not dropped: {err}", stacklevel=3)

    def close(self) -> None:
        conn, self._conn = self._conn, None
        if conn is not None:
            conn.close()

    def run_together(self, statements: Sequence[str]) -> None:
        """Run statements so that all of them take effect, or none.

        On their own they are one transaction, which is repeated whole on a new
        connection after an error. Within an open transaction an error is raised
        at once, since the database may have undone what came before.
        """
        if self._in_transaction:
            for sql in statements:
                self.execute(sql)
            return

        def attempt() -> None:
            self.begin()
            try:
                for sql in statements:
                    self.execute(sql)
                self.commit()
            except Exception:
                self._in_transaction = False
                self.close()  # an unfinished transaction ends with its connection
                raise

        retry(attempt)

    def exists(self, table: str) -> bool:
        """Whether the database has the table; errors are raised, not taken for a missing table."""
        stmt = self.connection().createStatement()
        try:
            rows = stmt.executeQuery(self.dialect.object_id(table))
            return bool(rows.next() and rows.getObject(1) is not None)
        finally:
            stmt.close()

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.dialect.qualified(table), properties=self.properties)

    def _write(self, df: DataFrame, table: str, mode: str, extra: dict[str, str] | None = None) -> None:
        # numPartitions caps parallel connections: Spark coalesces wider writes down to it.
        options = {"batchsize": str(self.batch_size), "numPartitions": str(self.max_connections), **(extra or {})}
        writer = df.write.mode(mode).options(**options)
        writer.jdbc(self.url, self.dialect.qualified(table), properties=self.properties)

    def _staging_name(self, table: str) -> str:
        """A staging table for the next load of `table`.

        An open transaction has read its earlier ones and locks them against
        Spark's own connections, so there every load gets one of its own.
        """
        if not self._in_transaction:
            return self.dialect.staging_name(table)
        name = self.dialect.staging_name(f"{table}_{len(self._staged) + 1}")
        self._staged.append(name)
        return name

    def _load(self, statements: Sequence[str], staging: str) -> None:
        """Run the statements that move staged rows into a table, and drop the staging table once it is free."""
        self.run_together(statements if self._in_transaction else [*statements, self.dialect.drop_table(staging)])

    def stage(self, df: DataFrame, table: str) -> str:
        """Write rows as text to the table's staging table with overwrite, retrying whole attempts.

        Staged values are text (nested values as JSON, binary as bytes unless
        asked otherwise); the database converts them to the target's column
        types inside the final statement.
        """
        from tidewater.functions.encoding import prepare_staging

        staging = self._staging_name(table)
        rows = prepare_staging(df, serialize_nested=self.serialize_nested, serialize_binary=self.serialize_binary)
        retry(lambda: self._write(rows, staging, "overwrite"))
        return staging

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows so that a retried attempt never duplicates them."""
        staging = self.stage(df, table)
        self._load([self.dialect.insert_select(table, staging, df.columns)], staging)

    def replace(self, df: DataFrame, table: str, *, create_table_auto: bool = True) -> None:
        """Replace a table's contents; with `create_table_auto` the table is recreated from `df`'s schema.

        Rows are staged first, so the old contents stay until the new ones are complete.
        """
        from tidewater.functions.encoding import binary_to_base64, nested_to_json

        fields = df.schema.fields
        if self.serialize_nested:
            df = nested_to_json(df)
        if self.serialize_binary:
            df = binary_to_base64(df)
        statements = [self.dialect.truncate_table(table)]
        if create_table_auto:
            # Nested columns that became text keep the wide text type.
            schema = StructType([a if is_nested(a.dataType) else b for a, b in zip(fields, df.schema.fields)])
            df = df.toDF(*standardized_names(df.columns))
            statements = [self.dialect.drop_table(table), self.dialect.create_table(table, schema)]
            if "." in table:
                self.execute(self.dialect.create_schema(table.split(".")[0]))
        staging = self._staging_name(table)
        retry(lambda: self._write(df, staging, "overwrite"))
        self._load([*statements, self.dialect.insert_select(table, staging, df.columns)], staging)

    def merge(self, net: DataFrame, table: str, keys: Sequence[str], *, schema: StructType | None = None) -> None:
        """Stage net changes and apply them in one `MERGE`.

        A missing target is created first from `schema`. Columns go by the trimmed,
        lower-case names that created tables have.
        """
        net, keys = standardize_columns(net), [standardize_name(k) for k in keys]
        if schema is not None:
            exists = f"IF OBJECT_ID('{table.replace(chr(39), chr(39) * 2)}') IS NULL "
            self.execute(exists + self.dialect.create_table(table, schema))
        staging = self.stage(net, table)
        self._load([self.dialect.merge(table, staging, keys, net.columns)], staging)
