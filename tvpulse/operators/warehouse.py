"""Warehouse layer: dimensions, analytics views, marts and dashboard reports.

All functions take the facts as DataFrames and return DataFrames; publishing
them under names is done by :func:`tvpulse.plans.warehouse.warehouse_publish`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvpulse.config import (
    DEFAULT_PERIODS,
    DEFAULT_TAXONOMY,
    ENGAGEMENT_HIGH_DAYS,
    ENGAGEMENT_HIGH_PCT,
    ENGAGEMENT_MEDIUM_DAYS,
    ENGAGEMENT_MEDIUM_PCT,
    PeriodPair,
    Taxonomy,
)
from tvpulse.functions.taxonomy import tier

ENGAGEMENT_LABELS = ("High", "Medium", "Low")
ACTIVITY_LABELS = ("Highly Active", "Moderately Active", "Low Activity")
TRANSITION_ARROW = " → "


# ---- content side -------------------------------------------------------


def analytics_content_behavior(fact: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """The content fact's columns in the analytics view's order."""
    return fact.select("contract", "most_watched", "taste", "active_days", "total_devices", *taxonomy.columns)


def mart_contract_engagement(fact: DataFrame, high: int = ENGAGEMENT_HIGH_DAYS, medium: int = ENGAGEMENT_MEDIUM_DAYS) -> DataFrame:
    """Engagement tier by active days: High >= high, Medium >= medium, else Low."""
    return fact.select(
        "contract",
        tier(F.col("active_days"), high, medium, ENGAGEMENT_LABELS).alias("engagement_level"),
        "most_watched",
        "taste",
    )


def relative_engagement(
    fact: DataFrame,
    observed: DataFrame | int,
    high_pct: int = ENGAGEMENT_HIGH_PCT,
    medium_pct: int = ENGAGEMENT_MEDIUM_PCT,
) -> DataFrame:
    """Engagement tier as a share of observed days.

    ``observed`` is a number or a one-row DataFrame with ``observed_days``; the
    latter stays a scalar subquery, so nothing is collected.
    """
    if isinstance(observed, DataFrame):
        days = observed.select(F.col("observed_days").cast("bigint")).scalar()
    else:
        days = F.lit(int(observed)).cast("bigint")
    scaled = F.col("active_days") * 100
    level = (
        F.when(scaled >= F.col("observed_days") * high_pct, "High")
        .when(scaled >= F.col("observed_days") * medium_pct, "Medium")
        .otherwise("Low")
    )
    return (
        fact.select("contract", "active_days")
        .withColumn("observed_days", days)
        .withColumn("engagement_level", level)
    )


def tier_counts(mart: DataFrame, name: str = "contracts") -> DataFrame:
    """Rows per engagement level, sorted by level; empty tiers are absent."""
    return mart.groupBy("engagement_level").agg(F.count(F.lit(1)).cast("bigint").alias(name)).orderBy("engagement_level")


def engagement_by_favourite(mart: DataFrame) -> DataFrame:
    """Contracts per engagement level and favourite category, for the engagement dashboard."""
    return mart.groupBy("engagement_level", "most_watched").agg(F.count(F.lit(1)).cast("bigint").alias("contracts"))


def dim_contract(fact: DataFrame) -> DataFrame:
    """The contracts of the content fact, which has one row for each."""
    return fact.select("contract")


def dim_content_category(spark: SparkSession, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """The taxonomy's category labels as a one-column table."""
    schema = T.StructType([T.StructField("category", T.StringType(), False)])
    return spark.createDataFrame([(label,) for label in taxonomy.labels], schema)


def dim_most_watched(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL favourites of the content fact, as ``category``."""
    return fact.select(F.col("most_watched").alias("category")).where(F.col("category").isNotNull()).distinct()


def dim_device_profile(fact: DataFrame) -> DataFrame:
    """Distinct device counts of the content fact."""
    return fact.select("total_devices").distinct()


def dim_activity_level(fact: DataFrame, high: int = ENGAGEMENT_HIGH_DAYS, medium: int = ENGAGEMENT_MEDIUM_DAYS) -> DataFrame:
    """Distinct activity labels of the content fact."""
    return fact.select(tier(F.col("active_days"), high, medium, ACTIVITY_LABELS).alias("activity_level")).distinct()


# ---- search side --------------------------------------------------------

SEARCH_FACT_COLUMNS = [
    "user_id",
    "keyword_before",
    "keyword_after",
    "category_before",
    "category_after",
    "trending_type",
    "previous",
]


def analytics_search_behavior(fact: DataFrame) -> DataFrame:
    """The search trend fact's columns, user first."""
    return fact.select(*SEARCH_FACT_COLUMNS)


def mart_interest_change_summary(fact: DataFrame) -> DataFrame:
    """Users per (before genre, after genre, trend type); the diagonal included."""
    return fact.groupBy("category_before", "category_after", "trending_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("users")
    )


def mart_search_stability(fact: DataFrame) -> DataFrame:
    """Users per trend type and their share, rounded half up to 2 places; the fact has one row per user.

    The rounding is done in integers, ``(users * 20000 + total) div (2 * total)``
    hundredths, so no floating or decimal step can shift an exact half. The
    total runs over the aggregated rows, one per trend type.
    """
    per_type = fact.groupBy("trending_type").agg(F.count("user_id").cast("bigint").alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    hundredths = F.floor((F.col("users") * 20000 + total) / (total * 2))
    return per_type.select("trending_type", "users", (hundredths / F.lit(100.0)).cast("double").alias("percentage"))


def genre_retention(fact: DataFrame) -> DataFrame:
    """Per earlier genre: users, users who kept it, and the kept share."""
    kept = F.col("category_after") == F.col("category_before")
    return (
        fact.groupBy("category_before")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("users"),
            F.count(F.when(kept, 1)).cast("bigint").alias("kept"),
        )
        .withColumn("retention", (F.col("kept") / F.col("users")).cast("double"))
    )


def stability_report(stability: DataFrame) -> DataFrame:
    """Stability rows ordered by trend type."""
    return stability.select("trending_type", "users", "percentage").orderBy("trending_type")


def top_transitions(summary: DataFrame, n: int = 10) -> DataFrame:
    """The n most common changed transitions as ``before → after``; ties by text."""
    return (
        summary.where(F.col("trending_type") == "Changed")
        .select(
            F.concat(F.col("category_before"), F.lit(TRANSITION_ARROW), F.col("category_after")).alias("transition"),
            F.col("users").cast("bigint").alias("users"),
        )
        .orderBy(F.desc("users"), F.asc_nulls_last("transition"))
        .limit(n)
    )


def dim_user(fact: DataFrame) -> DataFrame:
    """The users of the search trend fact, which has one row for each."""
    return fact.select("user_id")


def _stacked(fact: DataFrame, a: str, b: str, name: str) -> DataFrame:
    return (
        fact.select(F.explode(F.array(F.col(a), F.col(b))).alias(name))
        .where(F.col(name).isNotNull())
        .distinct()
    )


def dim_keyword(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL keywords of either period."""
    return _stacked(fact, "keyword_before", "keyword_after", "keyword")


def dim_category(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL genres of either period."""
    return _stacked(fact, "category_before", "category_after", "category")


def dim_trend_type(fact: DataFrame) -> DataFrame:
    """Distinct trend types."""
    return fact.select("trending_type").distinct()


def dim_period(spark: SparkSession, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """One row per compared period: its name, year and month of its first day."""
    schema = T.StructType(
        [
            T.StructField("period_name", T.StringType(), False),
            T.StructField("year", T.IntegerType(), False),
            T.StructField("month", T.IntegerType(), False),
        ]
    )
    rows = [(p.name, p.start.year, p.start.month) for p in (periods.before, periods.after)]
    return spark.createDataFrame(rows, schema)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, as one job over a union."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
