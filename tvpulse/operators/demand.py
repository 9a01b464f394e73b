"""Expected searches of each title in the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.functions.shipping import ship_package
from tvpulse.functions.text import spelled_title_of


def title_days(searches: DataFrame) -> DataFrame:
    """Different search events of each title and day: ``title``, ``day``, ``event_id``."""
    ship_package(searches.sparkSession)
    known = searches.where(F.col("datetime").isNotNull() & F.col("keyword").isNotNull())
    titled = known.select(spelled_title_of("keyword").alias("title"), F.to_date("datetime").alias("day"), "event_id")
    return titled.where("title <> ''").distinct()


def weekly_forecast(days: DataFrame, start: dt.date) -> DataFrame:
    """Searches of each title known before ``start``, and their forecast, for the week from ``start``.

    The forecast lies midway between the average and the median of the four weeks
    before, so one exceptional week counts for less than its size.
    """
    at = F.datediff("day", F.lit(start))

    def searches(week: int):
        return F.count_distinct(F.when((at >= 7 * week) & (at < 7 * week + 7), F.col("event_id")))

    weeks = days.groupBy("title").agg(searches(0).alias("searches"), F.sort_array(F.array(*(searches(-i) for i in range(1, 5)))).alias("past"), F.min(at).alias("first"))
    low, middle, upper, high = (F.col("past")[i] for i in range(4))
    expected = (low + 3 * middle + 3 * upper + high) / 8  # the mean of (all four) / 4 and (middle + upper) / 2
    return weeks.where("first < 0").select("title", "searches", expected.alias("expected_searches"))
