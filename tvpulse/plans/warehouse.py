"""Warehouse jobs: marts, dimensions and the publication of all named tables.

Search-side marts read the stored trend fact; content-side ones read the stored
contract profiles (see :mod:`tvpulse.plans.viewing`). Both are built once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.config import DEFAULT_PERIODS, VIEWING_END, VIEWING_START, PeriodPair
from tvpulse.operators import warehouse as wh
from tvpulse.plans.search import search_behavior_fact, stored_search_fact
from tvpulse.plans.viewing import content_interactions_fact, stored_content_fact
from tvpulse.sources.lake import path_exists, run_dir
from tvpulse.sources.sinks import load_fact_table, write_parquet


def interest_change_summary(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Transition matrix of users' dominant genre before and after, with the trend type."""
    return wh.mart_interest_change_summary(stored_search_fact(spark, root, periods))


def search_stability(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Users whose dominant genre stayed versus changed, with their share."""
    return wh.mart_search_stability(stored_search_fact(spark, root, periods))


def genre_retention(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Per earlier search genre, the share of users whose dominant genre stayed the same."""
    return wh.genre_retention(stored_search_fact(spark, root, periods))


def stability_report(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Dashboard table of search stability, ordered by trend type."""
    return wh.stability_report(search_stability(spark, root, periods))


def top_transitions(spark: SparkSession, root: str, n: int = 10, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """The most common genre changes, as 'before → after' with users."""
    return wh.top_transitions(interest_change_summary(spark, root, periods), n)


def analytics_search_behavior(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Analytics view of the search trend fact, user first."""
    return wh.analytics_search_behavior(stored_search_fact(spark, root, periods))


def dim_user(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """User dimension: the users of the search trend fact."""
    return wh.dim_user(stored_search_fact(spark, root, periods))


def dim_keyword(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Keyword dimension: keywords of either period in the search trend fact."""
    return wh.dim_keyword(stored_search_fact(spark, root, periods))


def dim_category(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Genre dimension: genres of either period in the search trend fact."""
    return wh.dim_category(stored_search_fact(spark, root, periods))


def dim_trend_type(spark: SparkSession, root: str, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Trend type dimension: the trend types that occur."""
    return wh.dim_trend_type(stored_search_fact(spark, root, periods))


def fact_row_counts(
    spark: SparkSession,
    root: str,
    start: dt.date | str = VIEWING_START,
    end: dt.date | str = VIEWING_END,
    periods: PeriodPair = DEFAULT_PERIODS,
) -> DataFrame:
    """Row count of each fact, as a load check."""
    return wh.table_row_counts(
        {
            "fact_content_interactions": stored_content_fact(spark, root, start, end),
            "fact_search_behavior": stored_search_fact(spark, root, periods),
        }
    )


def publish(spark: SparkSession, content_fact: DataFrame, search_fact: DataFrame) -> DataFrame:
    """Register the facts, ten dimensions, two views and three marts as temporary views.

    Returns ``(name, kind, rows)`` for every published name; the row counts run
    as one job over the registered views. Publishing again replaces each name.
    """
    tables: list[tuple[str, str, DataFrame]] = [
        ("fact_content_interactions", "fact", content_fact),
        ("fact_search_behavior", "fact", search_fact),
        ("dim_contract", "dimension", wh.dim_contract(content_fact)),
        ("dim_content_category", "dimension", wh.dim_content_category(spark)),
        ("dim_most_watched", "dimension", wh.dim_most_watched(content_fact)),
        ("dim_device_profile", "dimension", wh.dim_device_profile(content_fact)),
        ("dim_activity_level", "dimension", wh.dim_activity_level(content_fact)),
        ("dim_user", "dimension", wh.dim_user(search_fact)),
        ("dim_keyword", "dimension", wh.dim_keyword(search_fact)),
        ("dim_category", "dimension", wh.dim_category(search_fact)),
        ("dim_trend_type", "dimension", wh.dim_trend_type(search_fact)),
        ("dim_period", "dimension", wh.dim_period(spark)),
        ("analytics_content_behavior", "view", wh.analytics_content_behavior(content_fact)),
        ("analytics_search_behavior", "view", wh.analytics_search_behavior(search_fact)),
        ("mart_contract_engagement", "mart", wh.mart_contract_engagement(content_fact)),
        ("mart_interest_change_summary", "mart", wh.mart_interest_change_summary(search_fact)),
        ("mart_search_stability", "mart", wh.mart_search_stability(search_fact)),
    ]
    for name, _, df in tables:
        df.createOrReplaceTempView(name)
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows"
        )
        for name, kind, _ in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_publish(
    spark: SparkSession,
    root: str,
    start: dt.date | str = VIEWING_START,
    end: dt.date | str = VIEWING_END,
    periods: PeriodPair = DEFAULT_PERIODS,
) -> DataFrame:
    """Write both facts, load them back from Parquet and publish all seventeen names.

    Each publication writes to a folder of its own, so the published views keep
    working when a fact job runs later. Without any genre the search fact is
    published as an empty table.
    """
    base = run_dir(spark, "warehouse")
    content_out, search_out = f"{base}/fact_content_interactions", f"{base}/fact_search_behavior"
    content_interactions_fact(spark, root, start, end, output=content_out)
    search = search_behavior_fact(spark, root, periods, output=search_out)
    if not path_exists(spark, search_out):
        write_parquet(search, search_out)
    content = load_fact_table(spark, "fact_content_interactions", content_out)
    search = load_fact_table(spark, "fact_search_behavior", search_out)
    return publish(spark, content, search)
