"""Sittings: a user's searches with no long break between them.

Sessions are first formed within each hour, then joined across hours. An hour of a
user forms at most a few sessions, so the second step sees few rows even of an
account that makes a large part of all searches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _starts(start: Column, end: Column, order: Window, minutes: int) -> Column:
    """For spans in order the start of the session that each belongs to: one begins after a break of more than ``minutes``."""
    apart = start - F.lag(end).over(order) > F.expr(f"INTERVAL '{minutes}' MINUTE")
    return F.last(F.when(F.coalesce(apart, F.lit(True)), start), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))


def search_sessions(searches: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per session of each user.

    Returns ``user_id``, ``session_start``, ``session_end``, the different ``searches`` (events) and
    ``keywords``, and the ``first_keyword`` and ``last_keyword``; of several at the same time the
    smallest counts. Rows without a user or time belong to no session.
    """
    time = F.col("datetime")
    rows = searches.where(F.col("user_id").isNotNull() & time.isNotNull()).select("user_id", "event_id", "keyword", "datetime", F.to_date(time).alias("day"), F.hour(time).alias("hour"))
    part = ["user_id", "day", "hour"]
    rows = rows.withColumn("span", _starts(time, time, Window.partitionBy(*part).orderBy("datetime"), minutes))
    spans = rows.groupBy("user_id", "span").agg(F.max("datetime").alias("end"))
    spans = spans.select("user_id", "span", _starts(F.col("span"), F.col("end"), Window.partitionBy("user_id").orderBy("span"), minutes).alias("session_start"))
    age = F.lit("1970-01-01").cast("timestamp_ntz") - time
    typed = F.col("keyword").isNotNull()
    return rows.join(spans, ["user_id", "span"]).groupBy("user_id", "session_start").agg(
        F.max("datetime").alias("session_end"),
        F.count_distinct("event_id").alias("searches"),
        F.count_distinct("keyword").alias("keywords"),
        F.min(F.when(typed, F.struct("datetime", "keyword")))["keyword"].alias("first_keyword"),
        F.min(F.when(typed, F.struct(age.alias("age"), "keyword")))["keyword"].alias("last_keyword"),
    )
