"""Search operators: dominant keyword per user and period, pairing, vocabulary, trend labels.

The dominant keyword is found with aggregations only: counts per (period,
user, keyword), then the minimum of ``(-count, keyword is NULL, keyword)`` per
user. Both steps combine map-side, so a shared account holding a large share of
all searches never lands in one task as raw rows, and no window sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.config import DEFAULT_PERIODS, MAX_KEYWORDS, PeriodPair
from tvpulse.functions.shipping import ship_package
from tvpulse.functions.text import title_of


def tag_periods(rows: DataFrame, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Add ``period`` by entry date; rows outside both periods are dropped."""
    d = F.col("event_date")
    p = periods
    period = F.when((d >= F.lit(p.before.start)) & (d < F.lit(p.before.end)), p.before.name).when(
        (d >= F.lit(p.after.start)) & (d < F.lit(p.after.end)), p.after.name
    )
    return rows.withColumn("period", period).where(F.col("period").isNotNull())


def keyword_counts(tagged: DataFrame) -> DataFrame:
    """Searches per period, non-null user and keyword (a NULL keyword is a value)."""
    return (
        tagged.where(F.col("user_id").isNotNull())
        .groupBy("period", "user_id", "keyword")
        .agg(F.count(F.lit(1)).cast("bigint").alias("searches"))
    )


def _rank_key(searches: Column, keyword: Column) -> Column:
    """Ordering key whose minimum is the top keyword: most searches, then smallest text, NULL last."""
    return F.struct((-searches).alias("neg"), keyword.isNull().alias("null_last"), keyword.alias("keyword"))


def top_keywords(counts: DataFrame) -> DataFrame:
    """One row per period and user: the top keyword and its searches."""
    best = counts.groupBy("period", "user_id").agg(F.min(_rank_key(F.col("searches"), F.col("keyword"))).alias("best"))
    return best.select(
        "period",
        "user_id",
        F.col("best.keyword").alias("keyword"),
        (-F.col("best.neg")).cast("bigint").alias("searches"),
    )


def paired_top_keywords(counts: DataFrame, periods: PeriodPair = DEFAULT_PERIODS) -> DataFrame:
    """Top keyword before and after for users seen in both periods, in one aggregation by user."""
    key = _rank_key(F.col("searches"), F.col("keyword"))
    b, a = periods.before.name, periods.after.name
    best = counts.groupBy("user_id").agg(
        F.min(F.when(F.col("period") == b, key)).alias("b"),
        F.min(F.when(F.col("period") == a, key)).alias("a"),
    )
    return best.where(F.col("b").isNotNull() & F.col("a").isNotNull()).select(
        "user_id", F.col("b.keyword").alias("keyword_before"), F.col("a.keyword").alias("keyword_after")
    )


def keyword_vocabulary(pairs: DataFrame, max_keywords: int = MAX_KEYWORDS) -> DataFrame:
    """The ``max_keywords`` most frequent top keywords among paired users, ranked from 1.

    A user adds one count per period. The cut is a top-k (``TakeOrderedAndProject``:
    a per-partition top-k merged on one task), so the ranking window afterwards
    sees at most ``max_keywords`` rows.
    """
    if max_keywords < 1:
        raise ValueError("max_keywords must be positive")
    freq = (
        pairs.select(F.explode(F.array(F.col("keyword_before"), F.col("keyword_after"))).alias("keyword"))
        .where(F.col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).cast("bigint").alias("freq"))
    )
    top = freq.orderBy(F.desc("freq"), F.asc("keyword")).limit(max_keywords)
    rank = F.row_number().over(Window.orderBy(F.desc("freq"), F.asc("keyword"))).cast("int")
    return top.select("keyword", "freq", rank.alias("rank"))


def attach_genres(pairs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Genres of both keywords by exact match; users lacking either genre are dropped.

    ``mapping`` has unique ``keyword`` values and a ``genre``; NULL genres count
    as no genre. Spark chooses the joins from runtime sizes. Both lookups join the same mapping plan, so Spark
    builds (or shuffles) it once and reuses it for the second lookup.
    """
    m = mapping.where(F.col("genre").isNotNull()).select("keyword", "genre")
    mb, ma = m.alias("mb"), m.alias("ma")
    joined = pairs.join(mb, F.col("keyword_before") == F.col("mb.keyword"), "inner").join(
        ma, F.col("keyword_after") == F.col("ma.keyword"), "inner"
    )
    return joined.select(
        *[F.col(c) for c in pairs.columns],
        F.col("mb.genre").alias("category_before"),
        F.col("ma.genre").alias("category_after"),
    )


def label_trend(labelled: DataFrame) -> DataFrame:
    """``Unchanged`` when both genres are equal, else ``Changed`` with ``before-after``."""
    same = F.col("category_before") == F.col("category_after")
    return labelled.select(
        "user_id",
        "keyword_before",
        "keyword_after",
        "category_before",
        "category_after",
        F.when(same, "Unchanged").otherwise("Changed").alias("trending_type"),
        F.when(same, "Unchanged").otherwise(F.concat_ws("-", "category_before", "category_after")).alias("previous"),
    )


def keyword_daily_searches(raw: DataFrame) -> DataFrame:
    """Searches and distinct searchers per event day (from ``datetime``) and exact keyword."""
    return (
        raw.where(F.col("datetime").isNotNull() & F.col("keyword").isNotNull())
        .groupBy(F.to_date("datetime").alias("day"), "keyword")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("searches"),
            F.count_distinct("user_id").cast("bigint").alias("users"),
        )
    )


def trend_breakouts(daily: DataFrame, days: int = 7, factor: float = 3.0, min_searches: int = 5) -> DataFrame:
    """Days on which a keyword's searches reach ``factor`` times its average over the ``days`` before.

    ``daily`` has ``day``, ``keyword`` and ``searches``. Days without searches
    count as zero in the trailing average; a keyword with no searches in the
    trailing days is new, not a breakout. The first ``days`` days of the log have no
    full trailing average and report nothing. The window runs per keyword over at
    most one row per day, so no group grows with the number of searches.
    """
    day_num = F.datediff(F.col("day"), F.lit("1970-01-01"))
    trailing = Window.partitionBy("keyword").orderBy(day_num).rangeBetween(-days, -1)
    avg = F.coalesce(F.sum("searches").over(trailing), F.lit(0)).cast("double") / days
    first = daily.agg(F.min("day").alias("first_day"))  # one row
    scored = daily.withColumn("trailing_avg", avg).join(first, F.col("day") >= F.date_add("first_day", days))
    return scored.where(
        (F.col("trailing_avg") > 0)
        & (F.col("searches") >= min_searches)
        & (F.col("searches") >= F.col("trailing_avg") * factor)
    ).select("day", "keyword", "searches", "trailing_avg", (F.col("searches") / F.col("trailing_avg")).alias("ratio"))


def weekly_stability(rows: DataFrame, genres: DataFrame) -> DataFrame:
    """Per week, users with a genre in that week and the one before, and how many kept it.

    ``rows`` are searches with ``event_date``, ``user_id`` and ``keyword``; weeks begin on
    Monday. A user's genre is that of the week's top keyword. The window runs per
    user over at most one row a week.
    """
    weekly = keyword_counts(rows.withColumn("period", F.trunc("event_date", "week")))
    known = top_keywords(weekly).join(genres.where(F.col("genre").isNotNull()).select("keyword", "genre"), "keyword")
    before = Window.partitionBy("user_id").orderBy("period")
    paired = known.select(
        F.col("period").alias("week"), "genre", F.lag("period").over(before).alias("last_week"), F.lag("genre").over(before).alias("last_genre")
    ).where(F.col("last_week") == F.date_sub("week", 7))
    counted = paired.groupBy("week").agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("genre") == F.col("last_genre")).alias("unchanged"))
    return counted.withColumn("unchanged_share", F.col("unchanged") / F.col("users"))


def genres_by_title(searched: DataFrame, curated: DataFrame) -> DataFrame:
    """The curated genre of every distinct searched ``keyword``, also when it is spelled otherwise.

    The curated row of exactly that keyword decides. Without one it is the row
    of the same title (see :func:`plain_title`) that was updated last, then the
    one with the smallest keyword. Rows without a genre decide too, but give none.
    """
    ship_package(searched.sparkSession)
    keywords = searched.where(F.col("keyword").isNotNull()).select("keyword").distinct().withColumn("title", title_of("keyword"))
    exact = curated.select("keyword", F.struct("keyword", "genre").alias("exact"))
    latest = F.min(F.struct((-F.unix_micros(F.col("updated_at").cast("timestamp"))).alias("age"), "keyword", "genre"))
    alike = curated.groupBy(title_of("keyword").alias("title")).agg(latest.alias("alike"))
    chosen = F.coalesce("exact", F.struct("alike.keyword", "alike.genre"))
    found = keywords.where("title != ''").join(exact, "keyword", "left").join(alike, "title", "left").select("keyword", chosen.alias("by"))
    return found.where("by.genre != ''").select("keyword", F.col("by.genre").alias("genre"), F.col("by.keyword").alias("curated_keyword"))
