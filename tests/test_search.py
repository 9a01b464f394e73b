from pyspark.sql import functions as F

from tests.fixtures import MAPPING, search_table
from tvpulse.config import DEFAULT_PERIODS
from tvpulse.operators import search as ops
from tvpulse.operators import warehouse as wh
from tvpulse.sources.search import rows_in_range


def _counts(spark):
    rows = rows_in_range(search_table(spark), DEFAULT_PERIODS.before.start, DEFAULT_PERIODS.after.end)
    return ops.keyword_counts(ops.tag_periods(rows))


def _mapping(spark):
    return spark.createDataFrame(list(MAPPING.items()), "keyword string, genre string")


def test_pairs_tie_break_and_null_keyword(spark):
    pairs = {r["user_id"]: (r["keyword_before"], r["keyword_after"]) for r in ops.paired_top_keywords(_counts(spark)).collect()}
    assert pairs == {"u1": ("a", "a"), "u2": ("a", "c"), "u3": ("b", "d"), "u4": (None, "a"), "u6": ("z", "a")}


def test_top_keywords_match_pairs(spark):
    tops = {(r["period"], r["user_id"]): (r["keyword"], r["searches"]) for r in ops.top_keywords(_counts(spark)).collect()}
    assert tops[("before", "u4")] == (None, 2)
    assert tops[("after", "u2")] == ("c", 2)
    assert ("after", "u5") not in tops


def test_vocabulary_counts_user_periods(spark):
    vocab = [tuple(r) for r in ops.keyword_vocabulary(ops.paired_top_keywords(_counts(spark))).collect()]
    assert vocab == [("a", 5, 1), ("b", 1, 2), ("c", 1, 3), ("d", 1, 4), ("z", 1, 5)]
    capped = [r["keyword"] for r in ops.keyword_vocabulary(ops.paired_top_keywords(_counts(spark)), 2).collect()]
    assert capped == ["a", "b"]


def test_trend_fact_and_marts(spark):
    fact = ops.label_trend(ops.attach_genres(ops.paired_top_keywords(_counts(spark)), _mapping(spark)))
    rows = {r["user_id"]: (r["trending_type"], r["previous"]) for r in fact.collect()}
    assert rows == {"u1": ("Unchanged", "Unchanged"), "u2": ("Changed", "Action-Horror"), "u3": ("Unchanged", "Unchanged")}
    stab = {r["trending_type"]: (r["users"], r["percentage"]) for r in wh.mart_search_stability(fact).collect()}
    assert stab == {"Changed": (1, 33.33), "Unchanged": (2, 66.67)}
    top = [tuple(r) for r in wh.top_transitions(wh.mart_interest_change_summary(fact)).collect()]
    assert top == [("Action → Horror", 1)]


def test_stability_rounds_exact_halves_up(spark):
    # 201 of 20,000 is exactly 1.005 percent and 19,799 exactly 98.995; both round up.
    fact = spark.range(20000).select(
        F.col("id").cast("string").alias("user_id"),
        F.when(F.col("id") < 201, "Changed").otherwise("Unchanged").alias("trending_type"),
    )
    got = {r["trending_type"]: r["percentage"] for r in wh.mart_search_stability(fact).collect()}
    assert got == {"Changed": 1.01, "Unchanged": 99.0}


def test_top_keyword_plan_uses_no_window_or_join(spark, small_root):
    from tvpulse.plans.search import pairs_frame

    plan = pairs_frame(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Join" not in plan
    assert "StringStartsWith(entry_name,202206" in plan
