import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EXPECTED_DISTINCT_DEVICES, EXPECTED_PROFILES, viewing_table
from tvpulse.operators import viewing as ops
from tvpulse.operators import warehouse as wh
from tvpulse.sources.viewing import ingest_viewing, valid_viewing

START, END = dt.date(2022, 4, 1), dt.date(2022, 4, 4)


def _fact(spark, devices="rows", extra=None):
    raw = viewing_table(spark, extra)
    return ops.contract_profiles(ops.categorize(valid_viewing(raw, START, END)), devices=devices)


def test_contract_profiles_match_hand_worked_result(spark):
    rows = {r["contract"]: tuple(r)[1:] for r in _fact(spark).collect()}
    assert rows == EXPECTED_PROFILES


def test_distinct_device_mode(spark):
    rows = {r["contract"]: r["total_devices"] for r in _fact(spark, devices="distinct").collect()}
    assert rows == EXPECTED_DISTINCT_DEVICES


def test_bad_file_names_and_empty_records_are_quarantined(spark):
    # Made-up broken rows: a misnamed copy, an impossible date and a record with no fields.
    extra = [
        ("20220401 (1).json", "A", "m1", "VOD", 999, True),
        ("20220231.json", "A", "m1", "VOD", 999, False),
        ("02", None, None, None, None, False),
    ]
    ing = ingest_viewing(viewing_table(spark, extra))
    status = {r["_id"]: r["status"] for r in ing.collect()}
    assert list(status.values()).count("bad_file_name") == 2
    assert list(status.values()).count("empty_record") == 1
    assert {r["contract"]: tuple(r)[1:] for r in _fact(spark, extra=extra).collect()} == EXPECTED_PROFILES


def test_reversed_range_is_rejected(spark):
    with pytest.raises(ValueError):
        valid_viewing(viewing_table(spark), END, START)


def test_merge_of_any_split_equals_whole_range(spark):
    raw = viewing_table(spark)
    whole = {tuple(r) for r in _fact(spark).collect()}
    for split in (dt.date(2022, 4, 1), dt.date(2022, 4, 2), dt.date(2022, 4, 3)):
        a = ops.accumulate(ops.daily_profiles(ops.categorize(valid_viewing(raw, START, split))))
        b = ops.accumulate(ops.daily_profiles(ops.categorize(valid_viewing(raw, split + dt.timedelta(days=1), END))))
        assert {tuple(r) for r in ops.with_favourites(ops.merge_accumulators(a, b)).collect()} == whole
        assert {tuple(r) for r in ops.with_favourites(ops.merge_accumulators(b, a)).collect()} == whole


def test_engagement_tiers(spark):
    df = spark.createDataFrame([(f"c{d}", d) for d in (9, 10, 19, 20)] + [("cn", None)], "contract string, active_days bigint")
    df = df.withColumn("most_watched", F.lit("x")).withColumn("taste", F.lit("y"))
    got = {r["contract"]: r["engagement_level"] for r in wh.mart_contract_engagement(df).collect()}
    assert got == {"c9": "Low", "c10": "Medium", "c19": "Medium", "c20": "High", "cn": "Low"}
    rel = {r["contract"]: r["engagement_level"] for r in wh.relative_engagement(
        spark.createDataFrame([(f"c{d}", d) for d in (5, 6, 11, 12)], "contract string, active_days bigint"), 20).collect()}
    assert rel == {"c5": "Low", "c6": "Medium", "c11": "Medium", "c12": "High"}


def test_fact_plan_has_one_scan_and_no_join(spark, small_root):
    from tvpulse.plans.viewing import content_fact_frame

    plan = content_fact_frame(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1
    assert "Join" not in plan
    assert "GreaterThanOrEqual(file_name" in plan


def test_profile_state_upsert_reruns_to_the_same_state(spark, small_root, scratch):
    from tvpulse.plans.viewing import profile_state_upsert

    store = f"{scratch}/state"
    first = sorted(tuple(r) for r in profile_state_upsert(spark, small_root, store=store).collect())
    again = sorted(tuple(r) for r in profile_state_upsert(spark, small_root, store=store).collect())
    assert first == again
    assert {r[-1] for r in first} == {dt.date(2022, 4, 20)}


def test_daily_store_rebuilds_only_given_days(spark, small_root, scratch):
    from tvpulse.plans.viewing import daily_profile_store

    out = f"{scratch}/daily"
    full = sorted(tuple(r) for r in daily_profile_store(spark, small_root, output=out).collect())
    part = sorted(tuple(r) for r in daily_profile_store(spark, small_root, days=["2022-04-05"], output=out).collect())
    assert full == part


def test_state_fold_skips_days_per_contract(spark):
    from tvpulse.plans.state import fold_days, unfolded_days

    raw = viewing_table(spark)
    daily = ops.daily_profiles(ops.categorize(valid_viewing(raw, START, END)))
    # A state that already holds contract A through the 2nd and C through the 4th (made up).
    state = spark.createDataFrame(
        [("A", 1, 1, 1, 1, 1, 9, 5, dt.date(2022, 4, 2)), ("C", 0, 0, 0, 0, 0, 1, 1, dt.date(2022, 4, 4))],
        "contract string, entertainment bigint, movies bigint, children bigint, sports bigint, tv bigint, "
        "total_devices bigint, active_days bigint, as_of date",
    )
    delta = ops.accumulate(unfolded_days(daily, state))
    rows = {r["contract"]: tuple(r)[1:8] for r in fold_days(state, delta, END).collect()}
    assert rows["A"] == (1, 1, 1, 1, 1, 9, 5)
    assert rows["C"] == (0, 0, 0, 0, 0, 1, 1)
    assert rows["B"] == (0, 0, 0, 0, 0, 1, 2)
    again = ops.accumulate(unfolded_days(daily, fold_days(state, delta, END)))
    assert again.count() == 0
