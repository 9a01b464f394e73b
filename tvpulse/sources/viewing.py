"""Viewing-log sources: raw JSON day files or an exported table, in either record shape.

A viewing record arrives either nested (``_source`` holds Contract, Mac,
AppName and TotalDuration) or flat (the same fields at the top level). The
shape is chosen per row, so one scan can span files of both shapes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvpulse.functions.dates import day_from_file_name, file_name_bounds
from tvpulse.sources.sinks import write_parquet

RECORD_FIELDS = ("Contract", "Mac", "AppName", "TotalDuration")

_RECORD = T.StructType(
    [
        T.StructField("Contract", T.StringType()),
        T.StructField("Mac", T.StringType()),
        T.StructField("TotalDuration", T.LongType()),
        T.StructField("AppName", T.StringType()),
    ]
)

# Declared schema of one exported line; both record shapes are optional.
VIEWING_JSON_SCHEMA = T.StructType(
    [
        T.StructField("_index", T.StringType()),
        T.StructField("_type", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("_score", T.LongType()),
        T.StructField("_source", _RECORD),
        *[T.StructField(f.name, f.dataType) for f in _RECORD.fields],
    ]
)

# The exported viewing table: one JSON line's fields plus the name of its day file.
VIEWING_TABLE_SCHEMA = T.StructType([*VIEWING_JSON_SCHEMA.fields, T.StructField("file_name", T.StringType())])

INGEST_COLUMNS = ["_id", "contract", "mac", "app_name", "total_duration", "event_date", "status"]

INGEST_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("mac", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("total_duration", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)


def read_daily_range(spark: SparkSession, base: str, start: dt.date, end: dt.date) -> DataFrame:
    """Read the ``YYYYMMDD.json`` files of an inclusive day range in one scan.

    Missing days are skipped: the files are found by a glob per month of the
    range and chosen by name, so an absent day never fails the read. A day may also be a folder of that name
    holding several files. A range without a single day file is an error. Lines
    that are no JSON object add nothing; damaged objects give rows of NULLs.
    """
    if end < start:
        raise ValueError(f"reversed date range: {start} > {end}")
    months = sorted({(start + dt.timedelta(days=i)).strftime("%Y%m") for i in range((end - start).days + 1)})
    globs = [f"{base.rstrip('/')}/{m}[0-9][0-9].json" for m in months]
    lo, hi = file_name_bounds(start, end)
    days = [g for g in _matching(spark, globs) if lo <= g.rsplit("/", 1)[-1] <= hi]
    if not days:
        raise FileNotFoundError(f"no viewing day files under {base} for {start} .. {end}")
    lines = spark.read.option("ignoreMissingFiles", "true").text(days)
    return json_records(lines, F.regexp_extract("_metadata.file_path", r"/([0-9]{8}\.json)(/[^/]*)?$", 1))


def json_records(lines: DataFrame, file_name: F.Column) -> DataFrame:
    """The viewing records of JSON lines (column ``value``), with the day file that each came from."""
    objects = lines.where(F.col("value").rlike(r"^\s*\{"))
    return objects.select(F.from_json("value", VIEWING_JSON_SCHEMA).alias("record"), file_name.alias("file_name")).select("record.*", "file_name")


def _matching(spark: SparkSession, patterns: list[str]) -> list[str]:
    """Paths that match any of the globs, through Hadoop's file system (any scheme)."""
    found = []
    for pattern in patterns:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        statuses = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        found += [s.getPath().toString() for s in statuses or []]
    return found


def flatten_record(df: DataFrame, envelope: str = "_source") -> DataFrame:
    """Take the record fields from the envelope when it is set, else from the top level."""
    has_env = envelope in df.columns
    has_flat = all(f in df.columns for f in RECORD_FIELDS)

    def pick(field: str, dtype: T.DataType) -> F.Column:
        flat = F.col(f"`{field}`") if has_flat else F.lit(None).cast(dtype)
        if not has_env:
            return flat
        return F.when(F.col(envelope).isNotNull(), F.col(f"{envelope}.{field}")).otherwise(flat)

    id_col = F.col("_id") if "_id" in df.columns else F.lit(None).cast("string")
    return df.select(
        id_col.alias("_id"),
        pick("Contract", T.StringType()).cast("string").alias("contract"),
        pick("Mac", T.StringType()).cast("string").alias("mac"),
        pick("AppName", T.StringType()).cast("string").alias("app_name"),
        pick("TotalDuration", T.LongType()).cast("bigint").alias("total_duration"),
        F.col("file_name"),
    )


def ingest_viewing(raw: DataFrame) -> DataFrame:
    """One row per raw row with its day and a status: ok, bad_file_name or empty_record."""
    flat = flatten_record(raw).withColumn("event_date", day_from_file_name(F.col("file_name")))
    empty = (
        F.col("contract").isNull()
        & F.col("mac").isNull()
        & F.col("app_name").isNull()
        & F.col("total_duration").isNull()
    )
    status = F.when(F.col("event_date").isNull(), "bad_file_name").when(empty, "empty_record").otherwise("ok")
    return flat.withColumn("status", status).select(*INGEST_COLUMNS)


def valid_viewing(raw: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The ok rows, optionally restricted to an inclusive day range.

    The range is also applied as bounds on ``file_name``; they reach the Parquet
    reader as pushed filters, and a day-ordered export prunes whole row groups.
    """
    if start is not None and end is not None:
        if end < start:
            raise ValueError(f"reversed date range: {start} > {end}")
        lo, hi = file_name_bounds(start, end)
        raw = raw.where((F.col("file_name") >= lo) & (F.col("file_name") <= hi))
    rows = ingest_viewing(raw).where(F.col("status") == "ok")
    if start is not None and end is not None:
        rows = rows.where(F.col("event_date").between(F.lit(start), F.lit(end)))
    return rows


def write_ingest(ingest: DataFrame, path: str) -> None:
    """Write ingested rows in one pass, replacing the output.

    Rows land under ``status=<status>/event_date=<day>``: ok rows by day, and
    each quarantine status in its own folder (their day is NULL). One write
    means one scan of the raw log.
    """
    write_parquet(ingest, path, partition_by=["status", "event_date"])


def read_ingest(spark: SparkSession, path: str, status: str | None = None) -> DataFrame:
    """Read back ingested rows: all of them, or those of one status (only its folder is read)."""
    df = spark.read.schema(INGEST_SCHEMA).parquet(path)
    if status is not None:
        df = df.where(F.col("status") == status)
    return df.select(*INGEST_COLUMNS)
