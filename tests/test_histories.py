"""Clean logs, tier and interest histories, next classifier requests and other months; all rows are made up."""

import datetime as dt
import json

import pytest

from tests.fixtures import search_table, viewing_table
from tvpulse.config import months_pair
from tvpulse.operators import classify
from tvpulse.operators import search as sops
from tvpulse.operators import viewing as vops
from tvpulse.plans import search, state, viewing, warehouse

DAY = dt.date(2022, 4, 1)


def _days(*offsets):
    return [DAY + dt.timedelta(days=i) for i in offsets]


def test_each_record_counts_once_on_its_first_day(spark):
    first, later = _days(0, 3)
    rows = [("a", "c2", None, "X", 5, first), ("a", "c1", "m", "X", 9, later), ("a", "c2", "m", None, 5, first), (None, "c", "m", "X", 1, later), (None, "c", "m", "X", 1, later)]
    frame = spark.createDataFrame(rows, "_id string, contract string, mac string, app_name string, total_duration long, event_date date")
    got = sorted(map(tuple, vops.first_copies(frame).collect()), key=str)
    assert got == sorted([rows[2], rows[3], rows[4]], key=str)
    assert vops.first_copies(vops.first_copies(frame)).count() == 3


def test_tiers_follow_the_days_added_by_each_version(spark):
    rows = [("c", *_days(0, 9), 6), ("c", *_days(10, 19), 9), ("c", *_days(20, 29), 11), ("d", *_days(10, 19), 0)]
    frame = spark.createDataFrame(rows, "contract string, from_day date, as_of date, active_days long")
    got = {(r["contract"], r["from_day"]): tuple(r)[3:] for r in vops.tier_history(frame).collect()}
    ten, twenty = _days(10, 20)
    assert got == {("c", DAY): (10, 6, "High", None), ("c", ten): (10, 3, "Medium", "High"), ("c", twenty): (10, 2, "Low", "Medium"), ("d", ten): (10, 0, "Low", None)}


def test_weekly_stability_compares_neighbouring_weeks_only(spark):
    monday = dt.date(2022, 6, 6)
    plan = {"u": {0: "a", 1: "b", 2: "c"}, "v": {0: "a", 2: "a"}, "w": {1: "a", 2: None}, None: {0: "a", 1: "a"}}
    rows = [(user, word, monday + dt.timedelta(days=7 * week + 6)) for user, weeks in plan.items() for week, word in weeks.items()]
    genres = spark.createDataFrame([("a", "Action"), ("b", "Action"), ("c", "Horror")], "keyword string, genre string")
    frame = spark.createDataFrame(rows, "user_id string, keyword string, event_date date")
    got = sorted(map(tuple, sops.weekly_stability(frame, genres).collect()))
    assert got == [(monday + dt.timedelta(days=7), 1, 1, 1.0), (monday + dt.timedelta(days=14), 1, 0, 0.0)]


def test_entries_that_name_no_day_belong_to_no_week(spark, scratch, monkeypatch):
    monday = dt.datetime(2022, 6, 6, 12)
    rows = [("20220606", monday, "a"), ("202206", monday + dt.timedelta(days=7), "b"), ("202206", None, "b"), ("x", monday, "a"), ("20220614", monday, "b"), ("20220631", monday, "b")]
    rows = [(str(i), time, "u", word, None, None, None, None, entry) for i, (entry, time, word) in enumerate([*rows, ("20220620\n", monday, "b")])]
    spark.createDataFrame(rows, search.SEARCH_SCHEMA).write.parquet(f"{scratch}/search_log.parquet")
    genres = spark.createDataFrame([("a", "Action"), ("b", "Action")], "keyword string, genre string")
    monkeypatch.setattr(search, "classifier_genres", lambda *_: genres)
    got = list(map(tuple, search.weekly_interest_stability(spark, scratch).collect()))
    assert got == [(dt.date(2022, 6, 13), 1, 1, 1.0)]


def test_other_spellings_take_the_latest_genre_of_their_title(spark):
    old, new = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    curated = [("đồi gió", "Action", old), ("Doi gio", "Horror", new), ("doi  GIO", "K-DRAMA", new), ("none", None, new)]
    curated = spark.createDataFrame(curated, "keyword string, genre string, updated_at timestamp")
    searched = spark.createDataFrame([("đồi gió",), ("ĐỒI gió ",), ("none",), ("NONE",), (" ",), (None,), ("other",)], "keyword string")
    got = sorted(map(tuple, sops.genres_by_title(searched, curated).collect()))
    assert got == [("ĐỒI gió ", "Horror", "Doi gio"), ("đồi gió", "Action", "đồi gió")]


def test_next_requests_hold_only_unanswered_keywords(spark):
    vocab = spark.createDataFrame([("a", 9, 1), ("b", 8, 2), ('"c"', 7, 3), ("d", 6, 4)], "keyword string, freq long, rank int")
    calls = [(3, 1, "r", ["a"], "[]", None, None), (7, 1, "r", ["b"], None, "down", None), (7, 2, "r", ["b"], " \n", None, None)]
    got = classify.unanswered_requests(vocab, spark.createDataFrame(calls, classify.RESPONSE_SCHEMA), 2).orderBy("batch_id").collect()
    assert [(r["batch_id"], r["keywords"]) for r in got] == [(8, ["b", '"c"']), (9, ["d"])]
    assert json.loads(got[0]["prompt"].rsplit("Keywords: ", 1)[1]) == ["b", '"c"']


def test_rebuilding_a_day_that_lost_its_rows_clears_it(spark, scratch):
    out = f"{scratch}/store"
    viewing_table(spark).write.parquet(f"{scratch}/a/viewing_log.parquet")
    viewing_table(spark).where("file_name != '20220402.json'").write.parquet(f"{scratch}/b/viewing_log.parquet")
    before = viewing.daily_profile_store(spark, f"{scratch}/a", output=out).select("event_date").distinct().count()
    after = viewing.daily_profile_store(spark, f"{scratch}/b", days=["2022-04-02"], output=out)
    assert {r[0] for r in after.select("event_date").distinct().collect()} == {DAY, DAY + dt.timedelta(days=3)}
    assert before == 3


def test_a_gap_after_the_state_is_refused(spark, small_root, scratch):
    with pytest.raises(ValueError, match="would lose the days"):
        state.fold_state(spark, small_root, "2022-04-11", "2022-04-20", f"{scratch}/state")


def test_jobs_run_for_other_days_and_months(spark, scratch):
    viewing_table(spark).write.parquet(f"{scratch}/viewing_log.parquet")
    assert {r["contract"] for r in viewing.dim_contract(spark, scratch, "2022-04-02", "2022-04-02").collect()} == {"A", "C"}
    search_table(spark).write.parquet(f"{scratch}/search_log.parquet")
    swapped = months_pair("202207", "202206")
    assert {r["user_id"]: r["keyword_before"] for r in search.paired_top_keywords(spark, scratch, swapped).collect()}["u3"] == "d"


def test_without_genres_an_empty_search_fact_is_published_and_stays_readable(spark, scratch):
    viewing_table(spark).write.parquet(f"{scratch}/viewing_log.parquet")
    search_table(spark).write.parquet(f"{scratch}/search_log.parquet")
    spark.createDataFrame([], classify.RESPONSE_SCHEMA).write.parquet(f"{scratch}/model_responses.parquet")
    rows = {r["name"]: r["rows"] for r in warehouse.warehouse_publish(spark, scratch).collect()}
    viewing.content_interactions_fact(spark, scratch, "2022-04-01", "2022-04-01")
    assert rows["fact_search_behavior"] == 0 and rows["fact_content_interactions"] == spark.table("dim_contract").count() == 4
