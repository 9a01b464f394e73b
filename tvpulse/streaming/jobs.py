"""Streaming jobs: ingest, daily and contract profiles, top keywords and keyword counts.

Each job streams the files of one table from a folder, keeps restartable
per-batch outputs under ``workdir`` and returns the current result. Rerunning
a job with the same ``workdir`` resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvpulse.config import DEFAULT_PERIODS, DEFAULT_TAXONOMY, VIEWING_END, VIEWING_START, PeriodPair
from tvpulse.operators import search as sops
from tvpulse.operators import viewing as vops
from tvpulse.sources.search import INGEST_SCHEMA as SEARCH_INGEST_SCHEMA
from tvpulse.sources.search import SEARCH_SCHEMA, entry_name_from_path, ingest_search, without_entry
from tvpulse.sources.viewing import INGEST_SCHEMA as VIEWING_INGEST_SCHEMA
from tvpulse.sources.viewing import VIEWING_TABLE_SCHEMA, ingest_viewing, json_records
from tvpulse.streaming.incremental import compact, file_stream, read_sink, run_incremental

# A sink of partial aggregates is compacted into a snapshot once this many batches follow the newest one.
# Append-only ingest sinks are not compacted: a snapshot would rewrite the whole history each time.
COMPACT_EVERY = 50


_CATS = DEFAULT_TAXONOMY.columns

DAILY_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("contract", T.StringType()),
        T.StructField("event_date", T.DateType()),
        *[T.StructField(c, T.LongType()) for c in _CATS],
        T.StructField("total_devices", T.LongType()),
    ]
)

KEYWORD_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("searches", T.LongType()),
    ]
)

DAILY_SEARCH_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("searches", T.LongType()),
    ]
)


def viewing_stream(
    spark: SparkSession, folder: str, pattern: str | None, max_files: int | None, source: str = "table"
) -> DataFrame:
    """Arriving viewing files: Parquet exports of the table (``source="table"``) or raw JSON day files (``"json"``).

    JSON lines of either record shape are read with the declared schema and
    take ``file_name`` from the file, as the batch reader does.
    """
    if source == "table":
        return file_stream(spark, folder, VIEWING_TABLE_SCHEMA, pattern or "viewing_log*.parquet", max_files)
    if source != "json":
        raise ValueError("source must be 'table' or 'json'")
    reader = spark.readStream.option("pathGlobFilter", pattern or "*.json")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return json_records(reader.text(folder), F.col("_metadata.file_name"))


def search_stream(
    spark: SparkSession, folder: str, pattern: str | None, max_files: int | None, source: str = "table"
) -> DataFrame:
    """Arriving search files: Parquet exports of the table (``source="table"``) or raw entry folders (``"entries"``).

    In entry folders the rows carry no ``entry_name``; it is the folder's name
    below ``folder``, as in the batch reader.
    """
    if source == "table":
        return file_stream(spark, folder, SEARCH_SCHEMA, pattern or "search_log*.parquet", max_files)
    if source != "entries":
        raise ValueError("source must be 'table' or 'entries'")
    reader = (
        spark.readStream.schema(without_entry())
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern or "*.parquet")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder).withColumn("entry_name", entry_name_from_path(spark, folder))


def _ingest_outputs(ingested: DataFrame) -> dict[str, DataFrame]:
    return {
        "ok": ingested.where(F.col("status") == "ok"),
        "quarantine": ingested.where(F.col("status") != "ok"),
    }


def stream_viewing_ingest(
    spark: SparkSession,
    folder: str,
    workdir: str,
    pattern: str | None = None,
    max_files: int | None = None,
    source: str = "table",
) -> DataFrame:
    """Ingest viewing files as they arrive into ok and quarantine sinks; returns both."""
    stream = viewing_stream(spark, folder, pattern, max_files, source)
    sinks = {"ok": f"{workdir}/ok", "quarantine": f"{workdir}/quarantine"}
    run_incremental(stream, lambda b: _ingest_outputs(ingest_viewing(b)), sinks, f"{workdir}/checkpoint")
    return read_sink(spark, sinks["ok"], VIEWING_INGEST_SCHEMA).unionByName(read_sink(spark, sinks["quarantine"], VIEWING_INGEST_SCHEMA))


def stream_search_ingest(
    spark: SparkSession,
    folder: str,
    workdir: str,
    pattern: str | None = None,
    max_files: int | None = None,
    source: str = "table",
) -> DataFrame:
    """Ingest search files as they arrive into ok and quarantine sinks; returns both."""
    stream = search_stream(spark, folder, pattern, max_files, source)
    sinks = {"ok": f"{workdir}/ok", "quarantine": f"{workdir}/quarantine"}
    run_incremental(stream, lambda b: _ingest_outputs(ingest_search(b)), sinks, f"{workdir}/checkpoint")
    return read_sink(spark, sinks["ok"], SEARCH_INGEST_SCHEMA).unionByName(read_sink(spark, sinks["quarantine"], SEARCH_INGEST_SCHEMA))


def _daily_partials(batch: DataFrame) -> dict[str, DataFrame]:
    ok = ingest_viewing(batch).where(F.col("status") == "ok")
    daily = vops.daily_profiles(vops.categorize(ok)).drop("active_days")
    return {"daily": daily}


def merge_daily(partials: DataFrame) -> DataFrame:
    """Re-sum daily partials per contract and day; the output has the partials' schema."""
    return partials.groupBy("contract", "event_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in _CATS], F.sum("total_devices").cast("bigint").alias("total_devices")
    )


def _stream_daily(spark, folder, workdir, pattern, max_files, compact_every=COMPACT_EVERY, source="table") -> DataFrame:
    stream = viewing_stream(spark, folder, pattern, max_files, source)
    sinks = {"daily": f"{workdir}/daily_partials"}
    run_incremental(stream, _daily_partials, sinks, f"{workdir}/checkpoint")
    compact(spark, sinks["daily"], DAILY_PARTIAL_SCHEMA, merge_daily, min_batches=compact_every, by="event_date")
    return read_sink(spark, sinks["daily"], DAILY_PARTIAL_SCHEMA, by="event_date")


def finish_daily(partials: DataFrame) -> DataFrame:
    """Merge per-batch daily partials: sums and record counts add up per contract and day."""
    return merge_daily(partials).withColumn("active_days", F.lit(1).cast("bigint"))


def stream_daily_profiles(
    spark: SparkSession,
    folder: str,
    workdir: str,
    pattern: str | None = None,
    max_files: int | None = None,
    compact_every: int = COMPACT_EVERY,
    source: str = "table",
) -> DataFrame:
    """Per contract and day profiles kept current as viewing files arrive, late days included."""
    return finish_daily(_stream_daily(spark, folder, workdir, pattern, max_files, compact_every, source))


def stream_contract_profiles(
    spark: SparkSession,
    folder: str,
    workdir: str,
    start: dt.date = VIEWING_START,
    end: dt.date = VIEWING_END,
    pattern: str | None = None,
    max_files: int | None = None,
    source: str = "table",
) -> DataFrame:
    """The contract profile fact over [start, end], current with the files seen so far."""
    daily = finish_daily(_stream_daily(spark, folder, workdir, pattern, max_files, source=source))
    in_range = daily.where(F.col("event_date").between(F.lit(start), F.lit(end)))
    return vops.with_favourites(vops.accumulate(in_range))


def _keyword_partials(periods: PeriodPair):
    def process(batch: DataFrame) -> dict[str, DataFrame]:
        ok = ingest_search(batch).where(F.col("status") == "ok")
        return {"counts": sops.keyword_counts(sops.tag_periods(ok, periods))}

    return process


def stream_top_keywords(
    spark: SparkSession,
    folder: str,
    workdir: str,
    periods: PeriodPair = DEFAULT_PERIODS,
    pattern: str | None = None,
    max_files: int | None = None,
    source: str = "table",
) -> DataFrame:
    """Each user's top keyword per period, current with the entries seen so far."""
    stream = search_stream(spark, folder, pattern, max_files, source)
    sinks = {"counts": f"{workdir}/keyword_partials"}
    run_incremental(stream, _keyword_partials(periods), sinks, f"{workdir}/checkpoint")
    compact(spark, sinks["counts"], KEYWORD_PARTIAL_SCHEMA, merge_keyword_counts, min_batches=COMPACT_EVERY)
    return sops.top_keywords(merge_keyword_counts(read_sink(spark, sinks["counts"], KEYWORD_PARTIAL_SCHEMA)))


def merge_keyword_counts(partials: DataFrame) -> DataFrame:
    """Re-sum keyword count partials per period, user and keyword."""
    return partials.groupBy("period", "user_id", "keyword").agg(F.sum("searches").cast("bigint").alias("searches"))


def _daily_search_partials(batch: DataFrame) -> dict[str, DataFrame]:
    rows = batch.where(F.col("datetime").isNotNull() & F.col("keyword").isNotNull())
    part = rows.groupBy(F.to_date("datetime").alias("day"), "keyword", "user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("searches")
    )
    return {"daily": part}


def merge_daily_searches(partials: DataFrame) -> DataFrame:
    """Re-sum daily search partials per day, keyword and user."""
    return partials.groupBy("day", "keyword", "user_id").agg(F.sum("searches").cast("bigint").alias("searches"))


def stream_keyword_daily_searches(
    spark: SparkSession,
    folder: str,
    workdir: str,
    pattern: str | None = None,
    max_files: int | None = None,
    source: str = "table",
) -> DataFrame:
    """Searches and searchers per event day and keyword; late events count on their own day."""
    stream = search_stream(spark, folder, pattern, max_files, source)
    sinks = {"daily": f"{workdir}/daily_search_partials"}
    run_incremental(stream, _daily_search_partials, sinks, f"{workdir}/checkpoint")
    compact(spark, sinks["daily"], DAILY_SEARCH_PARTIAL_SCHEMA, merge_daily_searches, min_batches=COMPACT_EVERY, by="day")
    partials = read_sink(spark, sinks["daily"], DAILY_SEARCH_PARTIAL_SCHEMA, by="day")
    return partials.groupBy("day", "keyword").agg(
        F.sum("searches").cast("bigint").alias("searches"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
    )
