"""Queries without reference SQL, checked against plain-Python versions over the same tables."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests.conftest import data_dir
from tvpulse.plans import search

FOLDERS = ["sf0.01", "odd"]


def _root(folder):
    root = f"{data_dir()}/{folder}"
    if not os.path.exists(f"{root}/search_log.parquet"):
        pytest.skip(f"no {folder} data")
    return root


def _responses(root):
    df = pd.read_parquet(f"{root}/model_responses.parquet")
    return sorted(df.itertuples(index=False), key=lambda r: (r.batch_id, r.attempt))


def _day(entry):
    if entry is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{8}", entry):
            return dt.datetime.strptime(entry, "%Y%m%d").date()
        if re.fullmatch(r"[0-9]{6}", entry):
            return dt.datetime.strptime(entry + "01", "%Y%m%d").date()
    except ValueError:
        return None
    return None


def brute_fact(root, genres):
    log = pd.read_parquet(f"{root}/search_log.parquet", columns=["user_id", "keyword", "entry_name"])
    counts = defaultdict(Counter)
    for user, kw, entry in log.itertuples(index=False):
        d = _day(entry)
        if d is None or user is None:
            continue
        if dt.date(2022, 6, 1) <= d < dt.date(2022, 7, 1):
            counts[("before", user)][kw] += 1
        elif dt.date(2022, 7, 1) <= d < dt.date(2022, 8, 1):
            counts[("after", user)][kw] += 1
    top = {}
    for key, c in counts.items():
        top[key] = min(c.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[0]
    users = {u for (p, u) in top if p == "before"} & {u for (p, u) in top if p == "after"}
    pairs = {u: (top[("before", u)], top[("after", u)]) for u in users}
    freq = Counter(k for b, a in pairs.values() for k in (b, a) if k is not None)
    vocab = {k for k, _ in sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))[:1000]}
    fact = []
    for u, (b, a) in pairs.items():
        gb = genres.get(b) if b in vocab else None
        ga = genres.get(a) if a in vocab else None
        if gb is None or ga is None:
            continue
        same = gb == ga
        fact.append((u, b, a, gb, ga, "Unchanged" if same else "Changed", "Unchanged" if same else f"{gb}-{ga}"))
    return sorted(fact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_variants(spark, folder):
    import unicodedata

    from tvpulse.plans import quality

    root = _root(folder)

    def fold(text):
        text = unicodedata.normalize("NFD", text.lower())
        text = "".join(c for c in text if not unicodedata.category(c).startswith("M")).replace("đ", "d")
        return re.sub(r"[ \t\n\x0b\f\r]+", " ", text).strip(" \t\n\x0b\f\r")

    log = pd.read_parquet(f"{root}/search_log.parquet", columns=["keyword"])["keyword"].dropna()
    searches = Counter(log)
    groups = defaultdict(set)
    for k in searches:
        groups[fold(k)].add(k)
    want = {(f, k, searches[k], len(ks)) for f, ks in groups.items() if len(ks) >= 2 for k in ks}
    got = [tuple(r) for r in quality.keyword_variants(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_trend_breakouts(spark, folder):
    root = _root(folder)
    log = pd.read_parquet(f"{root}/search_log.parquet", columns=["datetime", "keyword"]).dropna()
    per_day = Counter((ts.date(), kw) for ts, kw in zip(log["datetime"], log["keyword"]))
    want = set()
    start = min(day for day, _ in per_day) + dt.timedelta(days=7)
    for (day, kw), n in per_day.items():
        if day < start:
            continue
        trailing = sum(per_day.get((day - dt.timedelta(days=i), kw), 0) for i in range(1, 8)) / 7
        if trailing > 0 and n >= 5 and n >= 3 * trailing:
            want.add((day, kw, n, round(trailing, 9)))
    got = {(r[0], r[1], r[2], round(r[3], 9)) for r in search.keyword_trend_breakouts(spark, root).collect()}
    assert got == want
