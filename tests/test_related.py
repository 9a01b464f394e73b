"""Related titles and suggestions against plain versions on made-up searches and on the given log."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tvpulse.operators.related import related_titles, suggested_titles, user_titles
from tvpulse.plans.search import related_searches, search_suggestions


def _title(keyword):
    return " ".join(unicodedata.normalize("NFC", keyword).lower().split())


def _titles(rows):
    held = defaultdict(set)
    for user, keyword in rows:
        if user is not None and keyword is not None and _title(keyword):
            held[user].add(_title(keyword))
    return held


def _related(held, k=10):
    users, common = Counter(t for titles in held.values() for t in titles), Counter()
    for titles in held.values():
        common.update(combinations(sorted(titles), 2))
    found = defaultdict(list)
    for (a, b), n in common.items():
        if n > 1:
            found[a].append((-n / (users[a] + users[b] - n), b, n))
            found[b].append((-n / (users[a] + users[b] - n), a, n))
    return {(a, b, i, n, -s) for a, near in found.items() for i, (s, b, n) in enumerate(sorted(near)[:k], 1)}


def _suggested(held, related, k=10):
    near, out = defaultdict(list), set()
    for a, b, _, n, _ in related:
        near[a].append((b, n))
    for user, titles in held.items():
        votes = defaultdict(list)
        for b, n in (x for t in titles for x in near[t]):
            if b not in titles:
                votes[b].append(n)
        best = sorted((-len(v), -sum(v), b) for b, v in votes.items())[:k]
        out |= {(user, i, b, -n, -c) for i, (n, c, b) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize(("block", "k"), [(1000, 10), (7, 3), (40, 1)])
def test_equal_to_all_pairs_with_shared_accounts(spark, block, k):
    rng = random.Random(block)
    names = [f"{a} {b}" for a in ("Phim", "cô gái", "Đảo", "ΣΑΣ", "zz") for b in range(30)]
    weights = [1 / (i + 1) for i in range(len(names))]
    rows = [(f"u{rng.randrange(80)}", rng.choices(names, weights)[0]) for _ in range(900)]
    for shared, part in enumerate((1.0, 0.9, 0.8, 0.6, 0.5, 0.5, 0.4, 0.3)):  # accounts that searched most titles
        rows += [(f"shared{shared}", n) for n in names + [f"rare {i}" for i in range(60)] if rng.random() < part]
    rows += [("u1", unicodedata.normalize("NFD", "CÔ  Gái 3 ")), ("u2", "\tphim 1"), ("u3", ""), ("u3", "  "), ("u4", None), (None, "phim 2"), (" u5", "phim 2")]
    rng.shuffle(rows)
    titled = user_titles(spark.createDataFrame(rows + rows[:50], "user_id string, keyword string").repartition(3))
    held = _titles(rows)
    assert set(map(tuple, titled.collect())) == {(u, t) for u, titles in held.items() for t in titles}
    related = related_titles(titled, k, block)
    assert related.columns == ["title", "related", "rank", "common_users", "similarity"]
    got, want = list(map(tuple, related.collect())), _related(held, k)
    assert len(got) == len(want) and set(got) == want
    assert set(map(tuple, suggested_titles(titled, related).collect())) == _suggested(held, want)


def test_a_shared_account_with_thousands_of_titles_forms_no_pairs(spark):
    rows = [(u, f"title {i}") for u in ("box", "hotel") for i in range(6000)] + [("a", "title 5"), ("a", "title 7")]
    got = {r["title"]: r for r in related_titles(spark.createDataFrame(rows, "user_id string, title string")).where("rank = 1").collect()}
    assert len(got) == 6000 and (got["title 5"]["related"], got["title 5"]["common_users"]) == ("title 7", 3)
    assert (got["title 9"]["related"], got["title 9"]["similarity"]) == ("title 0", 1.0)


def test_no_searches(spark):
    titled = user_titles(spark.createDataFrame([(None, "a"), ("b", None)], "user_id string, keyword string"))
    assert related_titles(titled).count() == 0 == suggested_titles(titled, related_titles(titled)).count()


def test_jobs_equal_the_plain_version_on_the_given_log(spark, small_root):
    held = _titles(map(tuple, spark.read.parquet(f"{small_root}/search_log.parquet").select("user_id", "keyword").collect()))
    want = _related(held)
    assert set(map(tuple, related_searches(spark, small_root).collect())) == want and want
    assert set(map(tuple, search_suggestions(spark, small_root).collect())) == _suggested(held, want)
