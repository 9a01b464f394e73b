"""Viewing jobs over a data root holding ``viewing_log.parquet`` and ``profile_state.parquet``.

Each job takes ``(spark, root)`` plus keyword parameters whose defaults are the
service's monthly settings, and returns a DataFrame. Jobs that publish data
write Parquet to the shared output folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.config import DEFAULT_TAXONOMY, VIEWING_END, VIEWING_START, Taxonomy, as_date, check_range
from tvpulse.operators import viewing as ops
from tvpulse.operators.checks import require_columns
from tvpulse.operators import warehouse as wh
from tvpulse.plans.facts import built_once
from tvpulse.sources.lake import fingerprint, output_dir, read_table, table_path
from tvpulse.sources.sinks import write_parquet
from tvpulse.sources.viewing import (
    VIEWING_TABLE_SCHEMA,
    ingest_viewing,
    read_daily_range,
    read_ingest,
    valid_viewing,
    write_ingest,
)

FACT_COLUMNS = ["contract", *DEFAULT_TAXONOMY.columns, "total_devices", "active_days", "most_watched", "taste"]


def raw_viewing(spark: SparkSession, root: str) -> DataFrame:
    """The raw viewing table read with its declared schema, after checking the stored columns."""
    require_columns(read_table(spark, root, "viewing_log"), "viewing_log")
    return read_table(spark, root, "viewing_log", VIEWING_TABLE_SCHEMA)


def categorized_rows(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """Valid viewing rows with their category, optionally within an inclusive day range."""
    if start is not None and end is not None:
        start, end = check_range(start, end)
    return ops.categorize(valid_viewing(raw_viewing(spark, root), start, end), taxonomy)


def content_fact_frame(
    spark: SparkSession,
    root: str,
    start: dt.date | str = VIEWING_START,
    end: dt.date | str = VIEWING_END,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    devices: str = "rows",
) -> DataFrame:
    """The content fact as a lazy plan: one scan, two aggregations, one projection."""
    return ops.contract_profiles(categorized_rows(spark, root, start, end, taxonomy), taxonomy, devices)


def stored_content_fact(spark: SparkSession, root: str, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END) -> DataFrame:
    """The content fact, built by the first job that needs it and read back by the others."""
    days = check_range(start, end)
    return built_once(spark, root, "facts/content", ["viewing_log"], (days, DEFAULT_TAXONOMY), lambda: content_fact_frame(spark, root, *days))


# ---- registered jobs ----------------------------------------------------


def viewing_log_ingest(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Ingest raw viewing rows in one pass: ok rows by day, each quarantine status apart; returns all."""
    out = output or output_dir(spark, "viewing_log_ingest", root)
    write_ingest(ingest_viewing(raw_viewing(spark, root)), out)
    return read_ingest(spark, out)


def categorized_viewing(spark: SparkSession, root: str) -> DataFrame:
    """Every valid viewing record with its content category (Other for unlisted apps)."""
    return categorized_rows(spark, root).select(
        "_id", "contract", "mac", "app_name", "total_duration", "event_date", "category"
    )


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Records per day and category, Other and NULL contracts included: a check of the taxonomy."""
    return ops.category_distribution(categorized_rows(spark, root))


def daily_category_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily audience per category: records, distinct contracts and summed duration."""
    return ops.daily_category_activity(categorized_rows(spark, root))


def content_interactions_fact(
    spark: SparkSession,
    root: str,
    start: dt.date | str = VIEWING_START,
    end: dt.date | str = VIEWING_END,
    output: str | None = None,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """Build the content fact over an inclusive day range and write it, replacing the old output."""
    start, end = check_range(start, end)
    out = output or output_dir(spark, f"fact_content_interactions/{start}_{end}", root)
    write_parquet(content_fact_frame(spark, root, start, end, taxonomy), out)
    return spark.read.parquet(out)


def content_fact_from_json_days(
    spark: SparkSession,
    base: str,
    output: str,
    start: dt.date | str = VIEWING_START,
    end: dt.date | str = VIEWING_END,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> DataFrame:
    """The content fact straight from ``YYYYMMDD.json`` day files under ``base``; missing days are skipped."""
    s, e = check_range(start, end)
    raw = read_daily_range(spark, base, s, e)
    fact = ops.contract_profiles(ops.categorize(valid_viewing(raw, s, e), taxonomy), taxonomy)
    write_parquet(fact, output)
    return spark.read.parquet(output)


def content_interactions_distinct_devices(
    spark: SparkSession, root: str, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END
) -> DataFrame:
    """The content fact with devices counted as distinct device ids per day."""
    return content_fact_frame(spark, root, start, end, devices="distinct")


def merge_contract_profiles(
    spark: SparkSession,
    root: str,
    start: dt.date | str = VIEWING_START,
    split: dt.date | str = dt.date(2022, 4, 10),
    end: dt.date | str = VIEWING_END,
) -> DataFrame:
    """Merge the accumulators of [start, split] and (split, end] into one fact."""
    s, m = check_range(start, split)
    _, e = check_range(m, end)
    cats_a = categorized_rows(spark, root, s, m)
    cats_b = categorized_rows(spark, root, m + dt.timedelta(days=1), e)
    acc_a = ops.accumulate(ops.daily_profiles(cats_a))
    acc_b = ops.accumulate(ops.daily_profiles(cats_b))
    return ops.with_favourites(ops.merge_accumulators(acc_a, acc_b))


def daily_profile_store(
    spark: SparkSession,
    root: str,
    days: list[dt.date | str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rebuild day partitions of the daily profile store; other stored days are left alone.

    ``days=None`` rebuilds the whole store from the log. With ``days``, only the
    files of those days are read and only their ``event_date`` partitions are
    replaced; a row without active days marks each as rebuilt, so a day whose
    rows are gone from the log loses its old ones. A rerun of an interrupted
    rebuild converges to the same rows.
    """
    out = output or output_dir(spark, "daily_profile_store", root)
    if days is None:
        daily = ops.daily_profiles(categorized_rows(spark, root))
    else:
        wanted = sorted({as_date(d) for d in days})
        if not wanted:
            return read_daily_store(spark, out)
        daily = ops.daily_profiles(categorized_rows(spark, root, wanted[0], wanted[-1]).where(F.col("event_date").isin(wanted)))
        marks = spark.createDataFrame([(d, 0) for d in wanted], "event_date date, active_days long")
        daily = daily.unionByName(marks, allowMissingColumns=True)
    # Range-partition the aggregated rows by (day, contract): each task writes a contiguous slice of days,
    # so a rebuild produces about one file per task instead of one per task and day, and a day spread
    # over several tasks is still split by contract rather than held by one task.
    clustered = daily.repartitionByRange("event_date", "contract")
    write_parquet(clustered, out, partition_by=["event_date"], only_partitions=days is not None)
    return read_daily_store(spark, out)


def read_daily_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily profile store in the fact's column order."""
    cols = ["contract", "event_date", *DEFAULT_TAXONOMY.columns, "total_devices", "active_days"]
    return spark.read.parquet(path).where("active_days > 0").select(*cols)


def profile_state_upsert(
    spark: SparkSession,
    root: str,
    start: dt.date | str = VIEWING_START,
    end: dt.date | str = VIEWING_END,
    store: str | None = None,
) -> DataFrame:
    """Fold the viewing days after the state's ``as_of`` up to ``end`` into the contract state.

    States are versioned folders ``<store>/as_of=YYYY-MM-DD``. The job reads the
    newest version (or the seed ``profile_state`` table when the store is
    empty), folds only days later than its ``as_of``, and writes a new version
    beside it, so the state being read is never overwritten. A rerun finds the
    new version and has nothing left to fold. The default store is keyed by a
    fingerprint of the input files, so changed inputs start from their own seed;
    name a ``store`` to carry one state on from month to month. A ``start`` that
    would leave out days since the state's ``as_of`` is an error.
    """
    from tvpulse.plans.state import fold_state

    if store is None:
        inputs = [table_path(root, "viewing_log"), table_path(root, "profile_state")]
        store = output_dir(spark, f"profile_state/{fingerprint(spark, inputs)}")
    return fold_state(spark, root, start, end, store)


def engagement_report(
    spark: SparkSession, root: str, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END
) -> DataFrame:
    """Contracts per engagement tier."""
    return wh.tier_counts(wh.mart_contract_engagement(stored_content_fact(spark, root, start, end)))


def contract_engagement_mart(
    spark: SparkSession, root: str, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END
) -> DataFrame:
    """Each contract's engagement tier by active days, with its favourite and taste."""
    return wh.mart_contract_engagement(stored_content_fact(spark, root, start, end))


def engagement_by_favourite(
    spark: SparkSession, root: str, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END
) -> DataFrame:
    """How engagement tiers split by favourite category."""
    return wh.engagement_by_favourite(wh.mart_contract_engagement(stored_content_fact(spark, root, start, end)))


def _observed(
    spark: SparkSession, root: str, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END
) -> DataFrame:
    """One row: on how many days of the range anything was watched."""
    days = check_range(start, end)
    return built_once(spark, root, "facts/observed-days", ["viewing_log"], days, lambda: ops.observed_days(valid_viewing(raw_viewing(spark, root), *days)))


def relative_engagement(
    spark: SparkSession,
    root: str,
    observed_days: int | None = None,
    start: dt.date | str = VIEWING_START,
    end: dt.date | str = VIEWING_END,
) -> DataFrame:
    """Engagement tiers as a share of observed days (60% and 30% by default)."""
    fact = stored_content_fact(spark, root, start, end)
    observed = _observed(spark, root, start, end) if observed_days is None else observed_days
    return wh.relative_engagement(fact, observed)


def relative_engagement_report(
    spark: SparkSession, root: str, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END
) -> DataFrame:
    """Contracts per tier under the share-of-observed-days rule."""
    return wh.tier_counts(relative_engagement(spark, root, start=start, end=end))


def analytics_content_behavior(
    spark: SparkSession, root: str, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END
) -> DataFrame:
    """Analytics view of the content fact: favourite, taste, activity, devices and time per category."""
    return wh.analytics_content_behavior(stored_content_fact(spark, root, start, end))


def dim_contract(
    spark: SparkSession, root: str, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END
) -> DataFrame:
    """Contract dimension: the contracts of the content fact."""
    return wh.dim_contract(stored_content_fact(spark, root, start, end))


def dim_content_category(spark: SparkSession, root: str) -> DataFrame:
    """Content category dimension: the five category labels of the taxonomy."""
    return wh.dim_content_category(spark)


def dim_most_watched(
    spark: SparkSession, root: str, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END
) -> DataFrame:
    """Favourite dimension: the favourite categories that occur in the content fact."""
    return wh.dim_most_watched(stored_content_fact(spark, root, start, end))


def dim_device_profile(
    spark: SparkSession, root: str, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END
) -> DataFrame:
    """Device profile dimension: the device counts that occur in the content fact."""
    return wh.dim_device_profile(stored_content_fact(spark, root, start, end))


def dim_activity_level(
    spark: SparkSession, root: str, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END
) -> DataFrame:
    """Activity dimension: the activity labels that occur in the content fact."""
    return wh.dim_activity_level(stored_content_fact(spark, root, start, end))


def deduplicated_viewing_log(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the valid viewing records by day, each once: repeats and later exports of the same id are left out."""
    out = output or output_dir(spark, "deduplicated_viewing_log", root)
    by_day = ops.first_copies(categorized_rows(spark, root)).repartitionByRange("event_date", "_id")  # few files a day
    write_parquet(by_day, out, partition_by=["event_date"])
    return spark.read.parquet(out).select("_id", "contract", "mac", "app_name", "total_duration", "event_date")


def contract_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Each contract's engagement tier per stored day range, to show movement between tiers."""
    return ops.tier_history(read_table(spark, root, "profile_versions"))
