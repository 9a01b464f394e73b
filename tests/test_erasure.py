"""Erasure requests against stored tables with made-up rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tvpulse.plans import erasure

ROWS = [("a", "x", "2022-04-01"), ("a", "x", "2022-04-01"), ("b", "y", "2022-04-01"), (None, "z", "2022-04-01"), ("b", "y", "2022-04-01"), ("a", "q", "2022-04-02"), ("c", "r", "2022-04-03"), ("A", "s", "2022-04-04")]


def _stored(spark, scratch):
    tables = {"one": f"{scratch}/one", "two": f"{scratch}/two"}
    frame = spark.createDataFrame(ROWS, "contract string, app string, day string").selectExpr("contract", "app", "date(day) as event_date")
    frame.write.partitionBy("event_date").parquet(tables["one"])
    frame.where("contract = 'c'").write.partitionBy("event_date").parquet(tables["two"])
    return tables, spark.createDataFrame([("a",), ("a",), (None,), ("unknown",)], "contract string")


def _rows(spark, path):
    return Counter((r["contract"], r["app"], str(r["event_date"])) for r in spark.read.parquet(path).collect())


def test_requested_contracts_go_and_other_days_keep_their_files(spark, scratch):
    tables, requests = _stored(spark, scratch)
    untouched = {d: sorted(os.listdir(f"{tables['one']}/event_date={d}")) for d in ("2022-04-03", "2022-04-04")}
    report = erasure.erase_contracts(spark, tables, requests, f"{scratch}/journal").collect()
    assert {(r[0], str(r[1]), r[2], r[3]) for r in report} == {("one", "2022-04-01", 2, 3), ("one", "2022-04-02", 1, 0)}
    assert _rows(spark, tables["one"]) == Counter(r for r in ROWS if r[0] != "a") and _rows(spark, tables["two"]) == Counter([ROWS[6]])
    assert untouched == {d: sorted(os.listdir(f"{tables['one']}/event_date={d}")) for d in untouched}
    assert erasure.erase_contracts(spark, tables, requests, f"{scratch}/journal").count() == 0


def test_a_job_that_stopped_while_replacing_days_loses_nothing(spark, scratch, monkeypatch):
    tables, requests = _stored(spark, scratch)

    def stops(session, path, rows, emptied):
        rows.drop("event_date").limit(0).write.mode("overwrite").parquet(f"{path}/event_date=2022-04-01")  # the day is half replaced
        raise KeyboardInterrupt

    monkeypatch.setattr(erasure, "_replace_days", stops)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_contracts(spark, tables, requests, f"{scratch}/journal")
    monkeypatch.undo()
    assert erasure.erase_contracts(spark, tables, requests, f"{scratch}/journal").count() == 2
    assert _rows(spark, tables["one"]) == Counter(r for r in ROWS if r[0] != "a")
