"""Daily profiles, contract facts and the engagement mart, kept up to date as late day files arrive.

A store holds the daily profiles by day and numbered versions of the tables
built from them. A refresh replaces the arriving days and builds the next
version from the stored profiles, so no earlier raw file is read again. A
version counts once its mart is complete. If a refresh stops before that, the
next one does its work again and counts no file twice.

One refresh at a time may write to a store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.config import VIEWING_END, VIEWING_START, check_range
from tvpulse.operators import viewing as ops
from tvpulse.operators import warehouse as wh
from tvpulse.plans.viewing import read_daily_store
from tvpulse.sources.lake import list_dir
from tvpulse.sources.sinks import write_parquet
from tvpulse.sources.viewing import valid_viewing

MART = ("engagement_level", "most_watched", "taste")


def _latest(spark: SparkSession, store: str) -> int:
    """The number of the newest complete version, 0 if there is none."""
    numbers = sorted((int(n) for n in list_dir(spark, f"{store}/versions")), reverse=True)
    return next((n for n in numbers if "_SUCCESS" in list_dir(spark, f"{store}/versions/{n}/mart")), 0)


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The newest complete ``fact``, ``mart`` or ``changes`` of a store."""
    return spark.read.parquet(f"{store}/versions/{_latest(spark, store)}/{name}")


def mart_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Contracts whose engagement, favourite or taste is new or differs, with the values before and now."""
    previous = [f"previous_{c.removeprefix('engagement_')}" for c in MART]
    old = before.select("contract", *(F.col(c).alias(p) for c, p in zip(MART, previous, strict=True)))
    differs = ~(F.struct(*MART).eqNullSafe(F.struct(*previous)))
    return now.join(old, "contract", "left").where(differs).select("contract", *previous, *MART)


def add_days(spark: SparkSession, store: str, log: DataFrame, start: dt.date | str = VIEWING_START, end: dt.date | str = VIEWING_END) -> DataFrame:
    """Take in the raw rows of whole day files and return the contracts whose mart row changed.

    Each day in ``log`` replaces what the store has of it, so delivering a file again changes
    nothing. The fact and mart cover the days from ``start`` to ``end``. The first call fills an empty store.
    """
    start, end = check_range(start, end)
    valid = valid_viewing(log)
    marks = valid.select("event_date", F.lit(0).cast("long").alias("active_days")).distinct()  # clear days that lost all contracts
    daily = ops.daily_profiles(ops.categorize(valid)).unionByName(marks, allowMissingColumns=True)
    write_parquet(daily.repartitionByRange("event_date", "contract"), f"{store}/daily", partition_by=["event_date"], only_partitions=True)

    last = _latest(spark, store)
    folder = f"{store}/versions/{last + 1}"
    days = read_daily_store(spark, f"{store}/daily").where(F.col("event_date").between(F.lit(start), F.lit(end)))
    write_parquet(ops.with_favourites(ops.accumulate(days)), f"{folder}/fact")
    now = wh.mart_contract_engagement(spark.read.parquet(f"{folder}/fact"))
    before = spark.read.parquet(f"{store}/versions/{last}/mart") if last else now.limit(0)
    write_parquet(mart_changes(before, now), f"{folder}/changes")
    write_parquet(now, f"{folder}/mart")
    return spark.read.parquet(f"{folder}/changes")
