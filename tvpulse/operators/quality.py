"""Data-quality views over the raw logs, for maintaining the taxonomy and monitoring delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.config import DEFAULT_TAXONOMY, Taxonomy
from tvpulse.functions.text import fold_keyword


def unmapped_app_names(categorized: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """App names the taxonomy sends to Other: records, contracts, duration and the days seen."""
    other = categorized.where(F.col("category") == taxonomy.other_label)
    return other.groupBy("app_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("contract").cast("bigint").alias("contracts"),
        F.sum("total_duration").cast("bigint").alias("duration"),
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
    )


def entry_lateness(ingested_with_time: DataFrame) -> DataFrame:
    """Rows per entry date and lateness in whole days (entry date minus the event's calendar date).

    An entry named by its month only (``by_month``) has no delivery day, so the
    lateness of its rows is NULL; they stand apart under the month's first day.
    """
    late = F.when(~F.col("by_month"), F.datediff(F.col("event_date"), F.to_date("datetime")))
    return (
        ingested_with_time.where(F.col("status") == "ok")
        .groupBy("event_date", "by_month", late.cast("int").alias("lateness_days"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def duplicate_records(rows: DataFrame) -> DataFrame:
    """Record ids seen more than once: rows, distinct files, first and last file name."""
    return (
        rows.where(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("file_name").cast("bigint").alias("files"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .where(F.col("rows") > 1)
    )


def keyword_variants(searches: DataFrame) -> DataFrame:
    """Keywords that fold to the same text (case, accents, spacing): one row per variant with its searches.

    Only folded texts with two or more variants are kept. Variant counts come
    from an aggregation joined back on the folded text; nothing is gathered
    into a list.
    """
    counts = (
        searches.where(F.col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).cast("bigint").alias("searches"))
        .withColumn("folded_keyword", fold_keyword(F.col("keyword")))
    )
    groups = counts.groupBy("folded_keyword").agg(F.count(F.lit(1)).cast("bigint").alias("variants"))
    return (
        counts.join(groups.where(F.col("variants") >= 2), "folded_keyword", "inner")
        .select("folded_keyword", "keyword", "searches", "variants")
    )
