"""Plan shape: where Python runs, which joins broadcast, and that skewed keys give the same answer."""

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import SEARCH_SCHEMA
from tvpulse.operators import search as ops
from tvpulse.plans import search
from tvpulse.sources.search import rows_in_range

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    df.collect()
    p = df._jdf.queryExecution().executedPlan().toString()
    return p.split("== Initial Plan ==", 1)[0]


def test_trend_fact_broadcasts_the_capped_genre_map(spark, small_root):
    plan = _plan(search.search_fact_frame(spark, small_root))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_hot_user_gets_the_same_top_keyword_under_any_partitioning(spark):
    # Made-up searches: one shared account holds a third of the rows.
    rows = []
    for i in range(3000):
        user = "shared" if i % 3 == 0 else f"u{i % 50}"
        kw = f"k{(i * 7) % 13}" if i % 11 else None
        day = dt.datetime(2022, 6 + i % 2, 1 + i % 28, 10)
        rows.append((f"e{i}", day, user, kw, "web", "wifi", "search", None, day.strftime("%Y%m%d")))
    raw = spark.createDataFrame(rows, SEARCH_SCHEMA)

    def tops(df):
        rng = rows_in_range(df, dt.date(2022, 6, 1), dt.date(2022, 8, 1))
        return {tuple(r) for r in ops.top_keywords(ops.keyword_counts(ops.tag_periods(rng))).collect()}

    base = tops(raw.coalesce(1))
    for parts in (4, 9):
        assert tops(raw.repartition(parts, F.rand(seed=parts))) == base
    shared = {r[0]: (r[2], r[3]) for r in base if r[1] == "shared"}
    assert set(shared) == {"before", "after"}
