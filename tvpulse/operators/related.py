"""Which titles are searched by the same users, and what to suggest to each user.

Titles are compared by the users they share. Pairs of titles are counted user
by user, and three measures keep users with very many titles, such as shared
accounts, from ruling the work:

* titles with a single user share none and are left out first;
* a user's titles are dealt over blocks, and each pair of blocks is a task of its own;
* the few accounts with the most titles form no pairs at all. Each title notes in
  a bit mask which of them searched it, and the bits that two titles have in
  common complete their count. Titles that only such accounts share are found
  through the best titles of each mask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.functions.shipping import ship_package
from tvpulse.functions.text import spelled_title_of
from tvpulse.sources.lake import checkpointed

#: Accounts that are noted in bit masks; a title then has at most 2**6 - 7 masks of two accounts or more.
NOTED = 6


def user_titles(searches: DataFrame) -> DataFrame:
    """The different titles that each user searched: ``user_id``, ``title``.

    A title is the keyword whatever its case, spacing or Unicode form. Rows
    without a user or keyword and empty titles are dropped.
    """
    ship_package(searches.sparkSession)
    known = searches.where(F.col("user_id").isNotNull() & F.col("keyword").isNotNull())
    return known.select("user_id", spelled_title_of("keyword").alias("title")).where("title <> ''").distinct()


def _pairs(titled: DataFrame, block: int) -> DataFrame:
    """How many users have both titles ``a`` and ``b``, with the titles' users and masks.

    ``titled`` has ``user_id`` and ``t`` (``id``, ``users``, ``mask``). A user with more than ``block``
    titles is split: each pair of blocks meets under a key of its own.
    """
    many = titled.groupBy("user_id").count().where(F.col("count") > block)
    parts = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    dealt = titled.join(many, "user_id", "left").withColumn("part", F.pmod(F.xxhash64("t.id"), parts).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = dealt.select("user_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "t")
    keys = ["user_id", "low", "high"]
    a, b = (dealt.select(*keys, F.col("part").alias(f"{side}_part"), F.col("t").alias(side)) for side in "ab")
    met = a.join(b, keys).where("a.id < b.id and (low = high or a_part <> b_part)")
    return met.groupBy("a", "b").agg(F.count("*").alias("shared"))


def _shared_by_noted(titles: DataFrame, k: int) -> DataFrame:
    """For each mask the titles that can be among the ``k`` best of a title with it, by the noted accounts alone.

    Of the titles that share the same number of these accounts with a title, the
    most similar are those with the fewest users.
    """

    def best(rows: DataFrame, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy("users", "id")
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")  # one can be the title itself

    within = F.filter(F.sequence(F.lit(3).cast("long"), F.lit(2**NOTED - 1).cast("long")), lambda s: (s.bitwiseAND(F.col("mask")) == s) & (F.bit_count(s) > 1))
    masked = titles.where(F.bit_count("mask") > 1)
    leaders = best(best(masked, "mask").select("id", "users", "mask", F.explode(within).alias("some")), "some")
    masks = masked.select("mask").distinct().select(F.col("mask").alias("own"), F.explode(within).alias("some"))
    reached = masks.join(leaders, "some").select("own", "id", "users", F.bit_count(F.col("own").bitwiseAND(F.col("mask"))).cast("long").alias("common")).distinct()
    return best(reached, "own", "common")


def related_titles(titled: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """The ``k`` titles most similar to each title by their users: those with both over those with either.

    ``titled`` has distinct rows ``user_id``, ``title``. Only titles with at least two common users
    are related. Returns ``title``, ``related``, ``rank`` from 1, ``common_users`` and ``similarity``;
    ties go to the smaller text.
    """
    popular = titled.groupBy("title").agg(F.count("*").alias("users")).where("users > 1")
    rows = checkpointed(titled.join(popular, "title").select("user_id", "title", "users"))
    most = rows.groupBy("user_id").count().where(F.col("count") > block).orderBy(F.desc("count"), "user_id").limit(NOTED).collect()
    bit = F.lit(0).cast("long")
    for i, row in enumerate(most):
        bit = F.when(F.col("user_id") == row["user_id"], F.lit(1 << i).cast("long")).otherwise(bit)
    titles = rows.groupBy("title").agg(F.first("users").alias("users"), F.bit_or(bit).alias("mask")).orderBy("title")
    titles = checkpointed(titles.withColumn("id", F.monotonically_increasing_id()))  # ids ascend with the texts

    others = rows.where(bit == 0).drop("users").join(titles, "title").select("user_id", F.struct("id", "users", "mask").alias("t"))
    common = F.col("shared") + F.bit_count(F.col("a.mask").bitwiseAND(F.col("b.mask")))
    pairs = _pairs(others, block).withColumn("common", common).where("common > 1")
    ways = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    counted = pairs.select(ways.alias("p"), "common").select("p.x.id", F.col("p.y.id").alias("other"), "common", (F.col("p.x.users") + F.col("p.y.users")).alias("either"))

    def nearest(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
        similarity = F.col("common") / (F.col("either") - F.col("common"))
        return found.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = nearest(counted)
    if most:
        reached = _shared_by_noted(titles, k).withColumnsRenamed({"id": "other", "users": "other_users"})
        noted = titles.join(reached, F.col("mask") == F.col("own")).where("id <> other").select("id", "other", "common", (F.col("users") + F.col("other_users")).alias("either"))
        both = found.select("id", "other", "common", "either").unionByName(noted)
        found = nearest(both.groupBy("id", "other", "either").agg(F.max("common").alias("common")))
    names = titles.select("id", "title")
    found = found.join(names.select(F.col("id").alias("other"), F.col("title").alias("related")), "other").join(names, "id")
    return found.select("title", "related", F.col("rank").cast("int").alias("rank"), F.col("common").alias("common_users"), "similarity")


def suggested_titles(titled: DataFrame, related: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles to suggest to each user: those related to most of the user's titles, but none of these.

    ``titled`` has distinct rows ``user_id``, ``title``; ``related`` is the result of :func:`related_titles`.
    Returns ``user_id``, ``rank``, ``suggested``, ``votes`` and ``common_users``.
    """
    votes = titled.join(related, "title").groupBy("user_id", F.col("related").alias("suggested")).agg(F.count("*").alias("votes"), F.sum("common_users").alias("common_users"))
    unseen = votes.join(titled.withColumnRenamed("title", "suggested"), ["user_id", "suggested"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("votes"), F.desc("common_users"), "suggested")
    ranked = unseen.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "suggested", "votes", "common_users")
