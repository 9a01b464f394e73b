"""Neighbour search, page judgement and sharding against plain versions on small rows that the tests make up."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tvpulse.llm import neighbours, sharding
from tvpulse.llm.neighbours import nearest
from tvpulse.llm.sharding import shard_documents
from tvpulse.llm.site_trust import judge_pages, spread_trust


def _vectors():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 40))
    rows = [(i, (centres[i % 12] * rng.uniform(0.2, 2) + rng.standard_normal(40)).astype(np.float32).tolist()) for i in range(900)]
    rows += [(900 + i, rows[7][1]) for i in range(30)]  # many ties
    odd = [(1000, None), (1020, [0.0] * 40), (1040, [float("nan")] * 40), (1060, [None] + [1.0] * 39), (1080, [1.0, 2.0]), (1100, [float("inf")] * 40), (None, rows[0][1]), (20, rows[20][1])]
    return rows, odd


@pytest.mark.parametrize("block_rows", [1 << 14, 150])
def test_nearest_equals_all_inner_products(spark, block_rows):
    rows, odd = _vectors()
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").withColumn("vector", F.lit(1)).repartition(3)
    got = defaultdict(list)
    for r in nearest(frame, F.col("vec_id") % 20 == 0, k=20, block_rows=block_rows).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    table = np.array([v for _, v in rows], np.float64)
    assert set(got) == {i for i, _ in rows if i % 20 == 0}
    hits = 0
    for query, found in got.items():
        scores = table @ table[query]
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores.round(9))) if i != query][:20]
        hits += len({i for _, i, _ in found} & set(best))
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert all(abs(scores[i] - s) < 1e-9 for _, i, s in found)
        assert found == sorted(found, key=lambda x: (-x[2], x[1]))
    assert hits >= 0.98 * 20 * len(got)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    got = [(r["rank"], r["vec_id"], r["score"]) for r in nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(1, 2, 2.0), (2, 1, 0.5)]
    assert nearest(frame.where("vec_id > 9"), F.col("vec_id") == 0).count() == 0


def test_estimates_stay_within_their_bounds():
    rng = np.random.default_rng(0)
    held, query = rng.standard_normal((5000, 64)), rng.standard_normal(64)
    near, bound = neighbours.estimate(query, *neighbours.encode(held))
    assert (np.abs(near - held @ query) <= bound).mean() > 0.98
    assert np.corrcoef(near, held @ query)[0, 1] > 0.7


def _page(links):
    return "".join(f'<p><a class="x" href="{u}">t</a>' for u in links)


def test_rules_and_links_judge_pages(spark):
    rows = [
        (1, "http://A.Com/x?q", None),
        (2, "https://example.com/en/1", _page(["//ring.org/a", "/en"])),
        (3, "https://www.example.com/en/", _page(["http://good.org/"])),
        (4, "https://m.example.com/en/#a", ""),
        (5, "https://example.com/de/", ""),
        (6, "http://x.net/es/1", ""),
        (7, "http://x.net/de/1", _page(["HTTP://Y.net/fr/"])),
        (8, "http://good.org/", ""),
        (9, "http://ring.org/", _page(["http://x.net/es/1", "http://x.net/es/2"])),
        (10, "http://com", ""),
        (11, "no url", None),
        (12, None, None),
        (13, "http://telecom/x", None),
        (13, "http://telecom/x", None),
    ]
    got = {r["page_id"]: tuple(r)[1:5] for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("trust", F.lit(1))).collect()}
    assert got[1] == ("a.com", "/x", "com/", "allow")
    assert got[2][2:] == got[4][2:] == ("example.com/en/", "block")
    assert got[3][2:] == ("www.example.com/en/", "allow") and got[5][2:] == ("com/", "allow")
    assert got[6][2:] == ("net/es/", "block") and got[7][2:] == (None, "block")
    assert got[8][2:] == (None, "allow") and got[9][2:] == (None, "block")
    assert got[10] == ("com", "", None, "allow") and got[11] == got[12] == ("", "", None, "allow")
    assert got[13] == ("telecom", "/x", None, "allow")
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_sites_under_a_shared_domain_do_not_affect_each_other(spark):
    bad = _page(["http://x.net/es/1"])
    shared = ["co.uk", "github.io", "gov.br:8080"]
    rows = [(i, f"http://spam.{s}/", bad) for i, s in enumerate(shared)] + [(10 + i, f"http://good.{s}/", "") for i, s in enumerate(shared)]
    rows += [(20, "http://x.net/es/1", None), (21, "http://shop.spam.co.uk/", ""), (22, "http://10.0.0.1/", bad), (23, "http://11.0.0.1/", "")]
    got = {r["page_id"]: r["verdict"] for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i for i, v in got.items() if v == "block"} == {0, 1, 2, 20, 21, 22}


def test_trust_equals_plain_personalised_pagerank(spark):
    rng = random.Random(5)
    links = {(a, b): rng.randint(1, 3) for a in "abcdefgh" for b in "abcdefgh" if a != b and rng.random() < 0.35}
    seeds = {"a": (3, 0), "b": (1, 1), "h": (0, 4)}
    start = {k: {s: n[k] / sum(x[k] for x in seeds.values()) for s, n in seeds.items()} for k in (0, 1)}
    want = [dict(start[0]), dict(start[1])]
    for _ in range(12):
        for k in (0, 1):
            new = {s: 0.15 * v for s, v in start[k].items()}
            for (a, b), n in links.items():
                a, b = (b, a) if k else (a, b)
                out = sum(m for (x, y), m in links.items() if (y if k else x) == a)
                new[b] = new.get(b, 0) + 0.85 * want[k].get(a, 0) * n / out
            want[k] = new
    frame = spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "source string, target string, pages long")
    got = spread_trust(frame, spark.createDataFrame([(s, *n) for s, n in seeds.items()], "host string, trust long, distrust long")).collect()
    assert len(got) == 8
    for r in got:
        assert r["trust"] == pytest.approx(want[0].get(r["host"], 0)) and r["distrust"] == pytest.approx(want[1].get(r["host"], 0))


def test_best_fit_decreasing_uses_the_tightest_shard():
    rng = random.Random(3)
    for _ in range(50):
        sizes = [rng.randint(1, 60) for _ in range(rng.randint(1, 80))]
        free, want = [], {}
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            fitting = [s for s in free if s >= sizes[i]]
            space = min(fitting, default=100)
            if fitting:
                free.remove(space)
            free.append(space - sizes[i])
            want[i] = space
        shards = sharding.best_fit_decreasing(sizes, 100)
        assert max(shards) + 1 == len(free)
        used = defaultdict(int)
        for s, n in zip(shards, sizes, strict=True):
            used[s] += n
        assert sorted(100 - x for x in used.values()) == sorted(free)


@pytest.mark.parametrize("copies", [1, 400])
def test_shards_are_even_and_keep_copies_together(spark, copies):
    rng = random.Random(9)
    rows = [(i, "é" * rng.choice([0, 3, 50, 300])+ str(rng.randrange(700))) for i in range(900)]
    rows += [(2000 + i, "the same long text " * 30) for i in range(copies)] + [(5, None), (6, ""), (None, "x"), (5, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("x")).repartition(4)
    got = shard_documents(frame, shards=8, rows_per_task=50).collect()
    assert len(got) == len(rows)
    home, size, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in got:
        home[(r["text_crc32"], r["size"])].add(r["shard"])
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(len(x) == 1 for x in home.values())
    assert {(zlib.crc32((t or "").encode()), len((t or "").encode()) + 16) for _, t in rows} == set(home)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and len(size) == 8
    even = sorted(size.values())[: 7 if copies > 1 else 8]
    assert even[-1] <= 1.02 * even[0]
    assert shard_documents(frame.where("false"), shards=8).count() == 0
