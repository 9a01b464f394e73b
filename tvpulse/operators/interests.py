"""Interests beyond the top keyword: genre shares of users, and titles whose genre is in doubt."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.config import PeriodPair
from tvpulse.functions.shipping import ship_package
from tvpulse.functions.text import title_of


def genre_profiles(rows: DataFrame, genres: DataFrame, periods: PeriodPair) -> DataFrame:
    """The share of each genre in a user's searches before and after.

    ``rows`` are searches with ``event_date``, ``user_id`` and ``keyword``; those whose keyword has no
    genre don't count. Users seen in one period have no shares in the other. The window runs
    over a user's genres, not searches.
    """
    known = rows.where(F.col("user_id").isNotNull()).join(genres.where(F.col("genre").isNotNull()).select("keyword", "genre"), "keyword")

    def within(name: str):
        p = getattr(periods, name)
        return (F.col("event_date") >= F.lit(p.start)) & (F.col("event_date") < F.lit(p.end))

    known = known.where(within("before") | within("after"))
    counts = known.groupBy("user_id", "genre").agg(*(F.count_if(within(n)).alias(f"searches_{n}") for n in ("before", "after")))
    user = Window.partitionBy("user_id")
    return counts.select("*", *(F.try_divide(f"searches_{n}", F.sum(f"searches_{n}").over(user)).alias(f"share_{n}") for n in ("before", "after")))


def conflicting_genres(records: DataFrame, searches: DataFrame) -> DataFrame:
    """Titles whose classifier answers name different genres, with the users who searched them.

    ``records`` has ``keyword`` and ``genre`` of each answer. Returns ``title``, the different ``genres``, the
    number of ``answers``, the most frequent genre's share as ``agreement``, and ``users``.
    """
    ship_package(records.sparkSession)
    answers = records.where("keyword <> '' and genre <> ''").groupBy(title_of("keyword").alias("title"), "genre").agg(F.count("*").alias("n"))
    titles = answers.where("title <> ''").groupBy("title").agg(
        F.sort_array(F.collect_set("genre")).alias("genres"), F.sum("n").alias("answers"), (F.max("n") / F.sum("n")).alias("agreement")
    )
    titles = titles.where(F.size("genres") > 1)
    held = searches.where(F.col("user_id").isNotNull() & F.col("keyword").isNotNull()).select("user_id", "keyword").distinct()
    spellings = held.select("keyword").distinct().withColumn("title", title_of("keyword")).join(titles.select("title"), "title", "left_semi")
    users = held.join(spellings, "keyword").groupBy("title").agg(F.count_distinct("user_id").alias("users"))
    return titles.join(users, "title", "left").fillna(0, ["users"])
