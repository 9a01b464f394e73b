"""Stored facts serve all marts, and late day files bring stored tables up to date; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import viewing_table
from tvpulse.operators import viewing as ops
from tvpulse.operators import warehouse as wh
from tvpulse.plans import facts, late_days, viewing, warehouse
from tvpulse.sources.viewing import valid_viewing

DAYS = ("2022-04-01", "2022-04-04")


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_a_second_mart_reads_no_raw_log(spark, small_root, monkeypatch):
    for first, second, raw in (
        (viewing.contract_engagement_mart, viewing.dim_device_profile, "viewing_log"),
        (warehouse.search_stability, warehouse.dim_keyword, "search_log"),
    ):
        first(spark, small_root)
        monkeypatch.setattr(facts, "write_parquet", lambda *_: pytest.fail("built twice"))
        files = second(spark, small_root).inputFiles()
        assert files and not any(raw in f for f in files)
        monkeypatch.undo()


def test_a_changed_log_or_setting_builds_the_fact_anew(spark, scratch):
    viewing_table(spark).write.parquet(f"{scratch}/viewing_log.parquet")
    assert viewing.dim_contract(spark, scratch, *DAYS).count() == 4
    assert viewing.dim_contract(spark, scratch, DAYS[0], DAYS[0]).count() == 3
    viewing_table(spark, [("01", "new", "m", "VOD", 1, True)]).write.mode("append").parquet(f"{scratch}/viewing_log.parquet")
    assert viewing.dim_contract(spark, scratch, *DAYS).count() == 5


def test_an_unfinished_fact_is_built_again(spark, scratch):
    viewing_table(spark).write.parquet(f"{scratch}/viewing_log.parquet")
    with pytest.raises(ZeroDivisionError):
        facts.built_once(spark, scratch, "made-up", ["viewing_log"], 1, lambda: 1 / 0)
    assert facts.built_once(spark, scratch, "made-up", ["viewing_log"], 1, lambda: spark.range(3)).count() == 3
    assert facts.built_once(spark, scratch, "made-up", ["viewing_log"], 1, lambda: 1 / 0).count() == 3


@pytest.mark.parametrize("late", [["02"], ["02", "04"], ["04", "02"]])
def test_late_days_lead_to_the_tables_of_the_whole_log(spark, scratch, late):
    log, names = viewing_table(spark), [f"202204{d}.json" for d in late]
    late_days.add_days(spark, scratch, log.where(~F.col("file_name").isin(names)), *DAYS)
    before = {r["contract"]: tuple(r)[1:] for r in late_days.stored_table(spark, scratch, "mart").collect()}
    changes = [late_days.add_days(spark, scratch, log.where(F.col("file_name") == n), *DAYS) for n in names]
    whole = ops.contract_profiles(ops.categorize(valid_viewing(log, dt.date(2022, 4, 1), dt.date(2022, 4, 4))))
    assert _rows(late_days.stored_table(spark, scratch, "fact")) == _rows(whole)
    now = {r["contract"]: tuple(r)[1:] for r in wh.mart_contract_engagement(whole).collect()}
    assert {r["contract"]: tuple(r)[1:] for r in late_days.stored_table(spark, scratch, "mart").collect()} == now
    if len(names) == 1:
        assert {r["contract"]: (tuple(r)[1:4], tuple(r)[4:]) for r in changes[0].collect()} == {c: (before.get(c, (None,) * 3), m) for c, m in now.items() if before.get(c) != m}
        assert changes[0].count() > 0
    assert late_days.add_days(spark, scratch, log.where(F.col("file_name").isin(names)), *DAYS).count() == 0


def test_a_refresh_that_stopped_halfway_counts_no_file_twice(spark, scratch, monkeypatch):
    log, late = viewing_table(spark), F.col("file_name") == "20220402.json"
    for store in ("a", "b"):
        late_days.add_days(spark, f"{scratch}/{store}", log.where(~late), *DAYS)
    want = _rows(late_days.add_days(spark, f"{scratch}/a", log.where(late), *DAYS))
    monkeypatch.setattr(late_days, "mart_changes", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        late_days.add_days(spark, f"{scratch}/b", log.where(late), *DAYS)
    monkeypatch.undo()
    assert _rows(late_days.add_days(spark, f"{scratch}/b", log.where(late), *DAYS)) == want and want
    assert _rows(late_days.stored_table(spark, f"{scratch}/b", "fact")) == _rows(late_days.stored_table(spark, f"{scratch}/a", "fact"))
