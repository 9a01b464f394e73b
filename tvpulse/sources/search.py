"""Search-log sources: entry-dated tables and mixed Parquet / CSV folders."""

from __future__ import annotations

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvpulse.functions.dates import day_from_entry_name, entry_name_bounds, months_between
from tvpulse.sources.lake import checkpointed
from tvpulse.sources.sinks import write_parquet

# Declared schema of the raw search log.
SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("network_type", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("user_plans", T.ArrayType(T.StringType())),
        T.StructField("entry_name", T.StringType()),
    ]
)

INGEST_COLUMNS = ["event_id", "user_id", "keyword", "event_date", "status"]

# A CSV null marker that never occurs in text, so only unquoted empty fields read as NULL.
_NO_NULL_MARKER = "\u0000"

INGEST_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)


def ingest_search(raw: DataFrame) -> DataFrame:
    """One row per raw row with the entry's date and a status: ok or bad_entry_name."""
    day = day_from_entry_name(F.col("entry_name"))
    return raw.select(
        F.col("event_id").cast("string").alias("event_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("keyword").cast("string").alias("keyword"),
        day.alias("event_date"),
    ).withColumn("status", F.when(F.col("event_date").isNull(), "bad_entry_name").otherwise("ok"))


def rows_in_range(raw: DataFrame, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """Valid rows whose entry date lies in [start, end).

    Entries are first selected by the months they name (``YYYYMM`` prefixes)
    and by string bounds; both reach the Parquet reader, which skips row
    groups of other entries. The exact test on the parsed date then decides.
    """
    lo, hi = entry_name_bounds(start, end_exclusive)
    by_month = reduce(operator.or_, [F.col("entry_name").startswith(m) for m in months_between(start, end_exclusive)])
    bounded = raw.where(by_month & (F.col("entry_name") >= lo) & (F.col("entry_name") <= hi))
    return ingest_search(bounded).where(
        (F.col("status") == "ok") & (F.col("event_date") >= F.lit(start)) & (F.col("event_date") < F.lit(end_exclusive))
    )


def read_period_parquet(spark: SparkSession, base: str, prefix: str) -> DataFrame:
    """Read every entry (file or folder) directly under ``base`` whose name starts with ``prefix``.

    The entry's name (the first path component below ``base``) is attached as
    ``entry_name``. No match is an error.
    """
    root = base.rstrip("/")
    df = spark.read.schema(without_entry()).option("recursiveFileLookup", "true").parquet(f"{root}/{prefix}*")
    return df.withColumn("entry_name", entry_name_from_path(spark, root))


def entry_name_from_path(spark: SparkSession, base: str) -> F.Column:
    """The first path component below ``base`` of each row's file: its entry's name.

    Components are counted, not compared, because file paths come back with
    spaces and other characters escaped.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    depth = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).depth()
    below_root = F.regexp_replace(F.col("_metadata.file_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?/+", "")
    return F.split(below_root, "/")[depth]


def without_entry() -> T.StructType:
    """The search schema without ``entry_name``, which raw entry folders carry in their path."""
    return T.StructType([f for f in SEARCH_SCHEMA.fields if f.name != "entry_name"])


def read_mixed_logs(spark: SparkSession, base: str, schema: T.StructType = SEARCH_SCHEMA) -> DataFrame:
    """Read Parquet and headed CSV files found anywhere under ``base`` and stack them by name.

    Each CSV file's own header says where its columns are, so files may order
    them differently, leave some out or hold others. A format with no files
    yields no rows, absent columns come back NULL, and so do CSV values that
    don't parse as the declared type. In CSV an unquoted empty field is NULL and
    a quoted one (``""``) an empty string; quotes are escaped by doubling, and
    array columns hold JSON text. Lines that repeat their file's header are left
    out. Each row keeps the path of the file it came from as ``source_file``.
    """
    pq = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(base)
        .select(*schema.names, F.col("_metadata.file_path").alias("source_file"))
    )
    return pq.unionByName(_read_csv_by_header(spark, base, schema))


def _csv_records(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The records of all CSV files under ``base``, and one row per file with its column ``names``.

    Large files are read by several tasks, which see lines. In most files every line holds an even
    number of quotes, so that no value spans lines and each is a record. Lines of other
    files are stored and joined to records: a record begins where the quotes before it are even.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(base)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.select("value", quotes.alias("quotes"), F.col("_metadata.file_path").alias("source_file"), F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")).alias("place"))
    files = checkpointed(lines.groupBy("source_file").agg(F.min_by("value", "place").alias("header"), F.max(F.col("quotes") % 2 == 1).alias("spans")))
    whole = lines.join(files.where("not spans"), "source_file").select("source_file", "header", F.col("value").alias("record"))
    if not files.where("spans").isEmpty():
        whole = whole.unionByName(_joined_lines(checkpointed(lines.join(files.where("spans"), "source_file"))))
    records = whole.where("record <> header").select("source_file", F.regexp_replace("record", r"\r\z", "").alias("record")).where("trim(record) <> ''")
    fields = F.split("header", r',(?=(?:[^"]*"[^"]*")*[^"]*$)')  # commas outside quotes
    return records, files.select("source_file", F.transform(fields, lambda f: F.trim(F.regexp_replace(f, '["\ufeff\r]', ""))).alias("names"))


def _joined_lines(lines: DataFrame) -> DataFrame:
    """The records of files with values that span lines; sorts within the parts in which the files were read."""
    parts = lines.groupBy("source_file", "place.block").agg(F.sum("quotes").alias("held"))
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_file", "block", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
    part = Window.partitionBy("source_file", "block").orderBy("place")
    rows = lines.withColumn("block", F.col("place.block")).join(parts, ["source_file", "block"])
    begins = (F.col("earlier") + F.sum("quotes").over(part) - F.col("quotes")) % 2 == 0
    rows = checkpointed(rows.withColumn("first", F.last(F.when(begins, F.col("place")), ignorenulls=True).over(part)))
    # The lines at the start of a part can continue the last record of a part before it.
    lasts = rows.groupBy("source_file", "block").agg(F.max("first").alias("last"))
    lasts = lasts.select("source_file", "block", F.last("last", ignorenulls=True).over(before).alias("continued"))
    rows = rows.join(lasts, ["source_file", "block"]).withColumn("first", F.coalesce("first", "continued"))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"])
    return rows.groupBy("source_file", "header", "first").agg(F.array_join(texts, "\n").alias("record")).drop("first")


def _read_csv_by_header(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """Rows of all CSV files under ``base`` with the columns of ``schema``, found by name."""
    records, headers = _csv_records(spark, base)
    widest = headers.agg(F.max(F.size("names"))).first()[0] or 1
    places = [f"c{i}" for i in range(widest)]
    options = {"escape": '"', "nullValue": _NO_NULL_MARKER, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = records.select("source_file", F.from_csv("record", ", ".join(f"{c} string" for c in places), options).alias("r"))
    rows = parsed.select("source_file", F.array(*(f"r.{c}" for c in places)).alias("fields"))

    def column(field: T.StructField) -> F.Column:
        at = F.array_position("names", field.name).cast("int")
        value = F.when(at > 0, F.get("fields", at - 1))
        typed = F.from_json(value, field.dataType) if isinstance(field.dataType, T.ArrayType) else value.try_cast(field.dataType)
        return typed.alias(field.name)

    return rows.join(headers, "source_file").select(*map(column, schema.fields), "source_file")


def write_search_ingest(ingest: DataFrame, path: str) -> None:
    """Write ingested rows in one pass under ``status=<status>/month=<yyyyMM>``, replacing the output.

    Ok rows are partitioned by month; rows with a bad entry name sit in their
    own status folder. One write means one scan of the raw log.
    """
    with_month = ingest.withColumn("month", F.date_format("event_date", "yyyyMM"))
    write_parquet(with_month, path, partition_by=["status", "month"])


def read_search_ingest(spark: SparkSession, path: str, status: str | None = None) -> DataFrame:
    """Read back ingested rows: all of them, or those of one status (only its folder is read)."""
    schema = T.StructType([*INGEST_SCHEMA.fields, T.StructField("month", T.StringType())])
    df = spark.read.schema(schema).parquet(path)
    if status is not None:
        df = df.where(F.col("status") == status)
    return df.select(*INGEST_COLUMNS)
