"""Viewing operators: categorise records, build daily and contract profiles, merge accumulators.

The contract profile is two aggregations over one scan: per contract and day,
then per contract. Both are sums, counts and maxima, so Spark combines them
map-side before each shuffle; a contract holding a large share of all rows
sends one partial row per map task and day, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.config import DEFAULT_TAXONOMY, ENGAGEMENT_HIGH_PCT, ENGAGEMENT_MEDIUM_PCT, Taxonomy
from tvpulse.functions.taxonomy import category_of, most_watched, taste

PROFILE_METRICS = ("total_devices", "active_days")


def categorize(valid: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Add ``category`` to valid viewing rows from their app name."""
    return valid.withColumn("category", category_of(F.col("app_name"), taxonomy))


def daily_profiles(categorized: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, devices: str = "rows") -> DataFrame:
    """One row per non-null contract and day: category sums, devices and ``active_days`` = 1.

    ``devices="rows"`` counts the day's records (repeats included); ``"distinct"``
    counts distinct non-NULL device ids that day.
    """
    if devices not in ("rows", "distinct"):
        raise ValueError("devices must be 'rows' or 'distinct'")
    sums = [
        F.coalesce(F.sum(F.when(F.col("category") == c.label, F.col("total_duration"))), F.lit(0)).cast("bigint").alias(c.column)
        for c in taxonomy.categories
    ]
    device_count = F.count(F.lit(1)) if devices == "rows" else F.count_distinct(F.col("mac"))
    return (
        categorized.where(F.col("contract").isNotNull())
        .groupBy("contract", "event_date")
        .agg(*sums, device_count.cast("bigint").alias("total_devices"))
        .withColumn("active_days", F.lit(1).cast("bigint"))
    )


def accumulate(daily: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Roll daily profiles up to one accumulator row per contract."""
    return daily.groupBy("contract").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in taxonomy.columns],
        F.max("total_devices").cast("bigint").alias("total_devices"),
        F.sum("active_days").cast("bigint").alias("active_days"),
    )


def merge_accumulators(*accs: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Merge accumulators of disjoint day ranges: sums and active days add, devices take the max.

    Equivalent to a full outer join with NULL as 0, built as a union and one
    aggregation so any number of parts costs one shuffle. Associative and
    commutative.
    """
    if not accs:
        raise ValueError("nothing to merge")
    cols = ["contract", *taxonomy.columns, *PROFILE_METRICS]
    parts = [a.select(*cols) for a in accs]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("contract").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in taxonomy.columns],
        F.coalesce(F.max("total_devices"), F.lit(0)).cast("bigint").alias("total_devices"),
        F.coalesce(F.sum("active_days"), F.lit(0)).cast("bigint").alias("active_days"),
    )


def with_favourites(acc: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Add ``most_watched`` and ``taste`` to an accumulator; the fact's column order."""
    return acc.select(
        "contract",
        *taxonomy.columns,
        "total_devices",
        "active_days",
        most_watched(taxonomy).alias("most_watched"),
        taste(taxonomy).alias("taste"),
    )


def contract_profiles(categorized: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, devices: str = "rows") -> DataFrame:
    """The content fact: one profile per contract from categorised rows."""
    return with_favourites(accumulate(daily_profiles(categorized, taxonomy, devices), taxonomy), taxonomy)


def category_distribution(categorized: DataFrame) -> DataFrame:
    """Records per day and category, Other and NULL contracts included."""
    return categorized.groupBy("event_date", "category").agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def daily_category_activity(categorized: DataFrame) -> DataFrame:
    """Records, distinct contracts and summed duration per day and category."""
    return categorized.groupBy("event_date", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("contract").cast("bigint").alias("contracts"),
        F.sum("total_duration").cast("bigint").alias("duration"),
    )


def observed_days(valid: DataFrame) -> DataFrame:
    """One row, ``observed_days``: distinct days with any valid record."""
    return valid.agg(F.count_distinct("event_date").cast("bigint").alias("observed_days"))


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per ``_id``: of its earliest day, then the smallest values, NULL last. Rows without an id all stay.

    The choice is a minimum, which combines before the shuffle, so a record
    exported very often costs no more than others.
    """
    values = ["contract", "mac", "app_name", "total_duration"]
    order = [part for c in values for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    known = rows.where(F.col("_id").isNotNull()).groupBy("_id").agg(F.min(F.struct("event_date", *order)).alias("first"))
    columns = ["_id", *values, "event_date"]
    chosen = known.select("_id", *(F.col(f"first.{c}").alias(c) for c in columns[1:]))
    return chosen.unionByName(rows.where(F.col("_id").isNull()).select(*columns))


def tier_history(versions: DataFrame, high: int = ENGAGEMENT_HIGH_PCT, medium: int = ENGAGEMENT_MEDIUM_PCT) -> DataFrame:
    """Each contract's active days and tier within each stored range, and its tier in the range before.

    ``versions`` are running totals: ``contract``, ``from_day``, ``as_of`` and ``active_days``.
    The window runs per contract over its stored versions.
    """
    earlier = Window.partitionBy("contract").orderBy(F.unix_date("as_of")).rangeBetween(Window.unboundedPreceding, -1)
    days = F.datediff("as_of", "from_day") + 1
    new = F.col("active_days") - F.coalesce(F.last("active_days").over(earlier), F.lit(0))
    ranges = versions.select("contract", "from_day", "as_of", days.cast("bigint").alias("range_days"), new.alias("active_days"))
    share = F.col("active_days") * 100
    level = F.when(share >= high * F.col("range_days"), "High").when(share >= medium * F.col("range_days"), "Medium").otherwise("Low")
    return ranges.withColumn("engagement_level", level).withColumn("previous_level", F.last("engagement_level").over(earlier))
