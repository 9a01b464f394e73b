"""Versioned contract accumulator: fold new viewing days into the stored state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.config import DEFAULT_TAXONOMY, check_range
from tvpulse.operators import viewing as ops
from tvpulse.sources.lake import list_dir, read_table
from tvpulse.sources.sinks import write_parquet
from tvpulse.sources.viewing import valid_viewing

STATE_COLUMNS = ["contract", *DEFAULT_TAXONOMY.columns, "total_devices", "active_days", "as_of"]


def latest_version(spark: SparkSession, store: str) -> str | None:
    """The newest complete ``as_of=`` version in the store, or None."""
    versions = [n for n in list_dir(spark, store) if n.startswith("as_of=")]
    complete = [v for v in versions if "_SUCCESS" in list_dir(spark, f"{store}/{v}")]
    return complete[-1] if complete else None


def state_as_of_range(state: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest ``as_of`` of a state: one aggregate row, the only values collected."""
    row = state.agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi")).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def unfolded_days(daily: DataFrame, state: DataFrame) -> DataFrame:
    """Daily profiles of days after their contract's ``as_of`` (all days of contracts not in the state)."""
    seen = state.select("contract", F.col("as_of").alias("_state_as_of"))
    return (
        daily.join(seen, "contract", "left")
        .where(F.col("_state_as_of").isNull() | (F.col("event_date") > F.col("_state_as_of")))
        .drop("_state_as_of")
    )


def fold_days(state: DataFrame, delta_acc: DataFrame, as_of: dt.date) -> DataFrame:
    """Add a delta accumulator to the state; contracts missing on one side keep the other."""
    cols = ["contract", *DEFAULT_TAXONOMY.columns, "total_devices", "active_days"]
    merged = ops.merge_accumulators(state.select(*cols), delta_acc.select(*cols))
    return merged.withColumn("as_of", F.lit(as_of)).select(*STATE_COLUMNS)


def fold_state(spark: SparkSession, root: str, start, end, store: str) -> DataFrame:
    """Read the newest state, fold each contract's days after its ``as_of``, write a new version, return it.

    Days at or before a contract's ``as_of`` are skipped, so folding the same
    days twice changes nothing. Only days after the earliest ``as_of`` are read.
    """
    from tvpulse.plans.viewing import raw_viewing

    start, end = check_range(start, end)
    current = latest_version(spark, store)
    if current is None:
        state = read_table(spark, root, "profile_state").select(*STATE_COLUMNS)
    else:
        state = spark.read.parquet(f"{store}/{current}").select(*STATE_COLUMNS)
    earliest, _ = state_as_of_range(state)
    first = start if earliest is None else max(start, earliest + dt.timedelta(days=1))
    if first > end:
        return state
    if earliest is not None and start > earliest + dt.timedelta(days=1):
        raise ValueError(f"the state ends on {earliest}: starting on {start} would lose the days between")
    cats = ops.categorize(valid_viewing(raw_viewing(spark, root), first, end))
    delta = ops.accumulate(unfolded_days(ops.daily_profiles(cats), state))
    target = f"{store}/as_of={end.isoformat()}"
    write_parquet(fold_days(state, delta, end), target)
    return spark.read.parquet(target).select(*STATE_COLUMNS)
