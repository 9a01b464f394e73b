"""Lapse probabilities on contracts that the tests make up."""

from __future__ import annotations

import datetime as dt
import random

from tvpulse.operators.lapse import activity, lapse_risk

END = dt.date(2022, 4, 20)


def _shared(rows, value) -> float:
    """The share of pairs of a lapsed and a staying contract in which the lapsed one has the higher value."""
    gone, here = ([value(r) for r in rows if r["lapsed"] == x] for x in (True, False))
    return sum((a > b) + (a == b) / 2 for a in gone for b in here) / (len(gone) * len(here))


def test_activity_counts_days_and_outcomes(spark):
    day = lambda n: dt.date(2022, 4, n)
    rows = [("a", day(1)), ("a", day(1)), ("a", day(18)), ("b", day(20)), ("b", day(21)), ("c", day(25)), (None, day(2))]
    got = {tuple(r) for r in activity(spark.createDataFrame(rows, "contract string, event_date date"), END).collect()}
    assert got == {("a", 2, 2, True), ("b", 1, 0, False)}


def test_risk_ranks_and_is_calibrated_without_the_own_outcome(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        active = rng.randrange(1, 21)
        rows.append((f"c{i}", active, rng.randrange(0, 21 - active), rng.random() < 0.9 - active / 25))
    schema = "contract string, active_days long, idle_days int, lapsed boolean"
    got = lapse_risk(spark.createDataFrame(rows, schema)).collect()
    assert _shared(got, lambda r: r["lapse_probability"]) > _shared(got, lambda r: -r["active_days"]) - 0.03
    assert abs(sum(r["lapse_probability"] for r in got) / 1200 - sum(r[3] for r in rows) / 1200) < 0.05
    rows[0] = (*rows[0][:3], not rows[0][3])
    again = {r["contract"]: r["lapse_probability"] for r in lapse_risk(spark.createDataFrame(rows, schema)).collect()}
    before = {r["contract"]: r["lapse_probability"] for r in got}
    assert abs(again["c0"] - before["c0"]) < 1e-9 and again != before


def test_risk_of_few_contracts(spark):
    schema = "contract string, active_days long, idle_days int, lapsed boolean"
    assert lapse_risk(spark.createDataFrame([], schema)).collect() == []
    got = lapse_risk(spark.createDataFrame([("a", 3, 1, True)], schema)).collect()
    assert 0 <= got[0]["lapse_probability"] <= 1
