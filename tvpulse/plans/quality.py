"""Data-quality jobs: unmapped app names, search delivery lateness, re-exported viewing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.functions.dates import day_from_entry_name
from tvpulse.operators import quality
from tvpulse.plans.search import raw_search
from tvpulse.plans.viewing import categorized_rows, raw_viewing


def unmapped_app_names(spark: SparkSession, root: str) -> DataFrame:
    """App names falling into Other over all valid days: candidates for the taxonomy."""
    return quality.unmapped_app_names(categorized_rows(spark, root))


def search_entry_lateness(spark: SparkSession, root: str) -> DataFrame:
    """How many days after the event each search row is delivered, per entry date."""
    raw = raw_search(spark, root)
    day = day_from_entry_name(F.col("entry_name"))
    rows = raw.select(
        "datetime",
        day.alias("event_date"),
        (F.length("entry_name") == 6).alias("by_month"),
        F.when(day.isNull(), "bad_entry_name").otherwise("ok").alias("status"),
    )
    return quality.entry_lateness(rows)


def viewing_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Viewing record ids present more than once, within a file or re-exported in later files."""
    return quality.duplicate_records(raw_viewing(spark, root).select("_id", "file_name"))


def keyword_variants(spark: SparkSession, root: str) -> DataFrame:
    """Search keywords that are the same text up to case, accents and spacing, for curating genre lists."""
    return quality.keyword_variants(raw_search(spark, root))
