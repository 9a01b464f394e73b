"""Sessions, genre profiles, doubtful titles and demand against plain versions; the added rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tvpulse.config import DEFAULT_PERIODS
from tvpulse.functions.text import plain_title
from tvpulse.operators import demand, interests
from tvpulse.operators.sessions import search_sessions
from tvpulse.plans import search

HALF = dt.timedelta(minutes=30)


def test_sessions_equal_a_plain_scan(spark):
    rng, start, rows = random.Random(3), dt.datetime(2022, 6, 30, 20), []
    for user in ("u", "v", "shared", " u", None):
        time = start
        for i in range(2000 if user == "shared" else 90):
            time += rng.choice([dt.timedelta(0), dt.timedelta(seconds=40), dt.timedelta(minutes=11), HALF, HALF + dt.timedelta(microseconds=1), dt.timedelta(hours=5)])
            rows.append((f"{user}{i - i % 3 // 2}", user, rng.choice(["a", "b", "é", "B", None]), time))
    rows += [("x", "w", None, start), ("y", "w", "k", None), *rows[5:40]]
    by_user, want = defaultdict(list), set()
    for event, user, keyword, time in rows:
        if user is not None and time is not None:
            by_user[user].append((time, event, keyword))
    for user, held in by_user.items():
        held.sort(key=lambda r: r[0])
        cuts = [i for i in range(len(held)) if not i or held[i][0] - held[i - 1][0] > HALF]
        for a, b in zip(cuts, [*cuts[1:], len(held)], strict=True):
            part = held[a:b]
            typed = [(t, k) for t, _, k in part if k is not None]
            first = min(typed, default=(0, None))[1]
            last = min((k for t, k in typed if t == max(typed)[0]), default=None)
            want.add((user, part[0][0], part[-1][0], len({e for _, e, _ in part}), len({k for _, k in typed}), first, last))
    rng.shuffle(rows)
    got = list(map(tuple, search_sessions(spark.createDataFrame(rows, "event_id string, user_id string, keyword string, datetime timestamp_ntz")).collect()))
    assert len(got) == len(want) > 100 and set(got) == want


def test_genre_shares_come_from_all_searches(spark):
    june, july, august = dt.date(2022, 6, 30), dt.date(2022, 7, 1), dt.date(2022, 8, 1)
    rows = [("u", "a", june), ("u", "a", june), ("u", "b", june), ("u", "c", july), ("v", "a", july), ("v", "none", june), ("w", "a", august), (None, "a", june), ("x", None, june)]
    genres = spark.createDataFrame([("a", "Action"), ("b", "Horror"), ("c", "Action"), ("none", None)], "keyword string, genre string")
    got = interests.genre_profiles(spark.createDataFrame(rows, "user_id string, keyword string, event_date date"), genres, DEFAULT_PERIODS)
    assert {tuple(r) for r in got.collect()} == {("u", "Action", 2, 1, 2 / 3, 1.0), ("u", "Horror", 1, 0, 1 / 3, 0.0), ("v", "Action", 0, 1, None, 1.0)}


def test_profiles_of_the_given_log_add_up(spark, small_root):
    got = search.user_genre_profiles(spark, small_root)
    sums = got.groupBy("user_id").agg(F.sum("share_before").alias("b"), F.sum("share_after").alias("a")).collect()
    assert sums and all(x is None or abs(x - 1) < 1e-9 for r in sums for x in (r["a"], r["b"]))


def test_doubtful_titles_equal_a_plain_count(spark, small_root):
    records = search.salvaged_response_records(spark, small_root).collect()
    votes, users = defaultdict(Counter), defaultdict(set)
    for r in records:
        if r["keyword"] and r["genre"] and plain_title(r["keyword"]):
            votes[plain_title(r["keyword"])][r["genre"]] += 1
    for r in spark.read.parquet(f"{small_root}/search_log.parquet").select("user_id", "keyword").distinct().collect():
        if r["user_id"] is not None and r["keyword"] is not None:
            users[plain_title(r["keyword"])].add(r["user_id"])
    want = {(t, tuple(sorted(g)), g.total(), max(g.values()) / g.total(), len(users[t])) for t, g in votes.items() if len(g) > 1}
    got = search.conflicting_title_genres(spark, small_root).collect()
    assert {(r[0], tuple(r[1]), *r[2:]) for r in got} == want and len(got) == len(want) > 0


def test_forecasts_use_no_later_search_and_beat_plain_ones(spark, mid_root):
    start = dt.date(2022, 7, 25)
    days = demand.title_days(search.raw_search(spark, mid_root)).cache()
    rows = {r["title"]: r for r in demand.weekly_forecast(days, start).collect()}
    held = defaultdict(lambda: defaultdict(set))
    for r in days.collect():
        held[r["title"]][(r["day"] - start).days].add(r["event_id"])

    def searches(title, first, last):
        return len(set().union(*(held[title].get(i, ()) for i in range(first, last))))

    assert set(rows) == {t for t, d in held.items() if min(d) < 0}
    assert all(r["searches"] == searches(t, 0, 7) for t, r in rows.items()) and sum(r["searches"] for r in rows.values()) >= 1000
    error = sum((r["expected_searches"] - r["searches"]) ** 2 for r in rows.values())
    plain = [sum((x(t) - r["searches"]) ** 2 for t, r in rows.items()) for x in (lambda t: searches(t, -7, 0), lambda t: searches(t, -28, 0) / 4)]
    assert error <= 1.05 * min(plain)
    earlier = demand.weekly_forecast(days.where(F.col("day") < F.lit(start)), start).collect()
    assert {r["title"]: r["expected_searches"] for r in earlier} == {t: r["expected_searches"] for t, r in rows.items()}
    assert demand.weekly_forecast(days.limit(0), start).count() == 0
