"""File exports: JSON arrays, CSV and Parquet, as one named file or a partitioned folder.

Rows are serialized by Spark tasks in parallel. For a single-file export the
parts are written into a staging folder beside the target and then joined
into one file by streaming their bytes in order (memory stays flat), and the
finished file is renamed over any earlier file of the same name, so the old
file stays readable until the new one is complete. Parquet files cannot be
joined, so a single Parquet file is written by one task; large exports
should use :func:`export_partitioned`.

Figures for the export summary (row count, top version) are gathered with
`DataFrame.observe` during the write, not by extra passes over the data.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import gzip
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from tidewater.functions.compare import row_hash
from tidewater.functions.encoding import JSON_OPTIONS, binary_to_base64, is_nested, nested_to_json
from tidewater.operators.changes import COMMIT_VERSION, FEED_COLUMNS
from tidewater.sinks.fs import FileSystem

FORMATS = ("json", "csv", "parquet")
DEFAULT_FORMAT = "parquet"
DEFAULT_COMPRESSION = "snappy"

# CSV as exports write it: header, comma, double quote, backslash escape,
# null as an empty field, empty text as "", UTF-8, no compression, and no
# trimming of leading or trailing spaces.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


# Null marker used only when reading CSV exports back (see read_export).
CSV_READ_NULL = "\u0000"


class ExportFormatError(ValueError):
    """The requested export format is not json, csv or parquet."""


def export_format(fmt: str | None) -> str:
    """Normalized format name: case ignored, None meaning Parquet."""
    if fmt is None:
        return DEFAULT_FORMAT
    f = fmt.lower()
    if f not in FORMATS:
        raise ExportFormatError(f"unsupported export format {fmt!r}; use one of {', '.join(FORMATS)}")
    return f


@dataclasses.dataclass
class ExportResult:
    """What an export wrote."""

    path: str
    format: str
    record_count: int
    max_commit_version: int | None
    files: int = 1
    #: Start and length of the pieces with whole rows that a single CSV file was joined from.
    pieces: list[tuple[int, int]] = dataclasses.field(default_factory=list)


def default_file_name(table: str, run_time: _dt.datetime, suffix: str | None = None) -> str:
    """`<table>_<UTC yyyyMMddTHHmmssZ>[_<suffix>]`."""
    t = run_time.astimezone(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{table}_{t}" + (f"_{suffix}" if suffix else "")


def weekly_report_name(start: _dt.date, end: _dt.date, label: str, environment: str) -> str:
    """`weekly_report_<start>_to_<end>_<label>_<environment>` with yyyy-MM-dd dates."""
    return f"weekly_report_{start.isoformat()}_to_{end.isoformat()}_{label}_{environment}"


def json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row (keys in column order, null fields omitted, UTC times)."""
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_OPTIONS).alias("value"))


def flat_for_csv(df: DataFrame) -> DataFrame:
    """CSV cannot hold nested or binary values: they become JSON and base64 text."""
    df = nested_to_json(df)
    if any(isinstance(f.dataType, BinaryType) for f in df.schema.fields):
        df = binary_to_base64(df)
    return df


def _csv_header(columns: list[str], options: dict[str, str]) -> bytes:
    sep, quote = options.get("sep", ","), options.get("quote", '"')

    def q(name: str) -> str:
        if any(ch in name for ch in (sep, quote, "\n", "\r")) or name != name.strip():
            return quote + name.replace(quote, options.get("escape", "\\") + quote) + quote
        return name

    return (sep.join(q(c) for c in columns) + "\n").encode(options.get("encoding", "UTF-8"))


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"export_{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("record_count")]
    if COMMIT_VERSION in df.columns:
        metrics.append(F.max(COMMIT_VERSION).alias("max_commit_version"))
    else:
        metrics.append(F.lit(None).cast("long").alias("max_commit_version"))
    return df.observe(obs, *metrics), obs


def _publish(fs: FileSystem, src: str, dst: str) -> None:
    """Move a finished file into place, replacing an earlier file of that name in one rename."""
    fs.replace_file(src, dst)


def export_single_file(
    df: DataFrame,
    path: str,
    fmt: str | None = None,
    *,
    options: dict[str, str] | None = None,
    keep_metadata: bool = False,
) -> ExportResult:
    """Deliver `df` as exactly one file at `path` (`.../<name>.<format>`).

    Feed columns are dropped unless `keep_metadata`. An empty batch still
    delivers a readable file: `[]` for JSON, a header line for CSV, and a
    schema-only file for Parquet. CSV with `compression=gzip` gets `.gz` after
    its name, by which readers know it; the result's path has the full name.
    """
    spark = df.sparkSession
    fmt = export_format(fmt)
    fs = FileSystem(spark)
    parent = path.rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex[:12]}"
    observed, obs = _observed(df)
    data = observed if keep_metadata else observed.drop(*[c for c in FEED_COLUMNS if c in observed.columns])
    merged = f"{staging}/merged"
    pieces = []
    try:
        if fmt == "json":
            lines = json_lines(data).select(F.concat(F.lit("  "), F.col("value"), F.lit(",")).alias("value"))
            lines.write.text(f"{staging}/parts")
            _join_parts(fs, f"{staging}/parts", merged, head=b"[\n", tail=b"\n]\n", trim_last=2, empty=b"[]")
        elif fmt == "csv":
            opts = dict(CSV_OPTIONS, **(options or {}))
            codec = opts.get("compression", "none").lower()
            if codec not in ("none", "uncompressed", "gzip"):
                raise ExportFormatError(f"a single CSV file cannot be compressed with {codec!r}; use gzip")
            flat = flat_for_csv(data)
            part_opts = dict(opts, header="false")
            flat.write.options(**part_opts).csv(f"{staging}/parts")
            header = _csv_header(flat.columns, opts) if opts.get("header", "true").lower() == "true" else b""
            if codec == "gzip":  # joined gzip streams read as one
                header = gzip.compress(header)
                path = path if path.endswith(".gz") else f"{path}.gz"
            pieces = _join_parts(fs, f"{staging}/parts", merged, head=header, empty=header)
        else:
            opts = {"compression": DEFAULT_COMPRESSION, **(options or {})}
            data.repartition(1).write.options(**opts).parquet(f"{staging}/parts")
            parts = [p for p in fs.list_files(f"{staging}/parts") if p.endswith(".parquet")]
            if len(parts) != 1:
                raise RuntimeError(f"expected one Parquet part, found {len(parts)}")
            fs.rename(parts[0], merged)
        _publish(fs, merged, path)
    finally:
        if fs.exists(staging):
            fs.delete(staging)
    m = obs.get
    return ExportResult(path, fmt, int(m.get("record_count") or 0), m.get("max_commit_version"), pieces=pieces)


def _join_parts(fs: FileSystem, folder: str, target: str, *, head: bytes = b"", tail: bytes = b"",
                trim_last: int = 0, empty: bytes = b"") -> list[tuple[int, int]]:
    parts = [(int(name.split("-")[1]), full) for name, full, is_dir, size in fs.list(folder)
             if not is_dir and name.startswith("part-") and size > 0]
    if not parts:
        return fs.concat_files([], target, head=empty)
    return fs.concat_files([p for _, p in sorted(parts)], target, head=head, tail=tail, trim_last=trim_last)


def export_partitioned(
    df: DataFrame,
    path: str,
    fmt: str | None = None,
    *,
    partition_by: str | list[str] | None = None,
    file_count: int | None = None,
    options: dict[str, str] | None = None,
    mode: str = "errorifexists",
) -> ExportResult:
    """Export a folder partitioned by columns (a list or comma-separated names).

    With `file_count`, rows are hash-distributed on the partition columns and
    a salt, so each sub-folder gets at most that many files and a heavy
    partition value is still split across `file_count` writers. Empty text gets
    a folder name of its own; :func:`read_partitioned` restores it.
    """
    fmt = export_format(fmt)
    cols = partition_columns(partition_by)
    observed, obs = _observed(df)
    data = observed
    if file_count:
        if cols:
            # A deterministic salt from the row's own values, so a retried task rebuilds the same split.
            salt = F.pmod(row_hash(data), F.lit(file_count))
            data = data.withColumn("__salt", salt)
            data = data.repartition(*[F.col(f"`{c}`") for c in cols], F.col("__salt")).drop("__salt")
        else:
            data = data.repartition(file_count)
    data = data.withColumns({c: partition_text(F.col(f"`{c}`")) for c in cols if isinstance(data.schema[c].dataType, StringType)})
    writer = _partitioned_writer(data, mode, cols)
    if fmt == "csv":
        if any(f.dataType.typeName() in ("array", "map", "struct", "binary") for f in data.schema.fields):
            writer = _partitioned_writer(flat_for_csv(data), mode, cols)
        writer.options(**dict(CSV_OPTIONS, **(options or {}))).csv(path)
    elif fmt == "json":
        writer.options(**dict(JSON_OPTIONS, **(options or {}))).json(path)
    else:
        writer.options(**{"compression": DEFAULT_COMPRESSION, **(options or {})}).parquet(path)
    m = obs.get
    files = len(FileSystem(df.sparkSession).list_files(path))
    return ExportResult(path, fmt, int(m.get("record_count") or 0), m.get("max_commit_version"), files)


#: Folder name of empty text in a partition column, and a prefix of text that could be taken for it or for null.
EMPTY_TEXT = "__EMPTY__"


def partition_text(value: Column) -> Column:
    """Text as a partition column can hold it, where Spark writes empty text like null."""
    taken = (value == "") | value.startswith(EMPTY_TEXT) | value.startswith("__HIVE_DEFAULT_PARTITION__")
    return F.when(taken, F.concat(F.lit(EMPTY_TEXT), value)).otherwise(value)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, partition_by: str | list[str]) -> DataFrame:
    """A partitioned Parquet export with the columns, order and values it was written from."""
    rows = spark.read.schema(schema).option("basePath", path).parquet(path)
    texts = [c for c in partition_columns(partition_by) if isinstance(schema[c].dataType, StringType)]
    plain = {c: F.regexp_replace(f"`{c}`", f"^{EMPTY_TEXT}", "") for c in texts}
    return rows.withColumns(plain).select(*[F.col(f"`{f.name}`") for f in schema.fields])


def _partitioned_writer(df: DataFrame, mode: str, cols: list[str]):
    writer = df.write.mode(mode)
    return writer.partitionBy(*cols) if cols else writer


def partition_columns(partition_by: str | list[str] | None) -> list[str]:
    """Partition columns from a list or a comma-separated option, names trimmed."""
    if not partition_by:
        return []
    items = partition_by.split(",") if isinstance(partition_by, str) else list(partition_by)
    return [c.strip() for c in items if c.strip()]


def read_export(spark: SparkSession, path: str | list[str], fmt: str, schema: StructType | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Read an export back: a single file, several, or a folder, in its format."""
    fmt = export_format(fmt)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        opts = {k: v for k, v in dict(CSV_OPTIONS, **(options or {})).items()
                if k not in ("ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace")}
        # Spark's reader turns both an unquoted empty field and "" into the
        # null text before comparing; naming a null text that never occurs
        # keeps "" as empty text while an unquoted empty field still reads as null.
        opts["nullValue"] = CSV_READ_NULL
        opts["emptyValue"] = ""
        opts.setdefault("multiLine", "true")  # text may hold line breaks
        return reader.options(**opts).csv(path)
    if fmt == "json":
        return reader.options(**dict(JSON_OPTIONS, multiLine="true", **(options or {}))).json(path)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def read_csv_pieces(spark: SparkSession, path: str, pieces: list[tuple[int, int]], archive: str, schema: StructType,
                    options: dict[str, str] | None = None) -> DataFrame:
    """Read a single CSV file back by many tasks, where its text holds line breaks or it is compressed.

    Spark gives such a file to one task. `pieces` comes from the result of the
    export that wrote it; `archive` is a folder above the file whose name ends
    in `.har` (see :meth:`FileSystem.show_pieces`). A file without pieces, or
    with blanks in its path, is read by one task.
    """
    if not pieces or " " in path:
        return read_export(spark, path, "csv", schema, options)
    found = FileSystem(spark).show_pieces(path, pieces, archive)
    return read_export(spark, found, "csv", schema, dict(options or {}, header="false"))


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, options: dict[str, str] | None = None, *,
                   pieces: list[tuple[int, int]] | None = None, archive: str = "") -> DataFrame:
    """Read a CSV export back into the types it was written from.

    Arrays, maps and structs return from their JSON text, bytes from base64.
    `options` are those the file was written with. With `pieces` and `archive`
    many tasks read a single file, as in :func:`read_csv_pieces`.
    """
    coded = {f.name for f in schema.fields if is_nested(f.dataType) or isinstance(f.dataType, BinaryType)}
    flat = StructType([StructField(f.name, StringType() if f.name in coded else f.dataType) for f in schema.fields])
    rows = read_csv_pieces(spark, path, pieces or [], archive, flat, options)

    def restored(name: str, dt: DataType) -> Column:
        c = F.col(f"`{name}`")
        if name not in coded:
            return c
        return (F.unbase64(c) if isinstance(dt, BinaryType) else F.from_json(c, dt, JSON_OPTIONS)).alias(name)

    return rows.select(*[restored(f.name, f.dataType) for f in schema.fields])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file with their numbers from 1, in file order."""
    from tidewater.operators.sequence import with_sequence

    return with_sequence(spark.read.text(path), "line_no").select("line_no", F.col("value").alias("line"))
