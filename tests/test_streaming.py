"""Streams stopped and restarted part-way end with exactly the batch result."""

import os

from pyspark.sql import functions as F

from tests.oracle import rows_of
from tvpulse.plans import search, viewing
from tvpulse.streaming import jobs


def _arrive(folder, count=None):
    """Deliver the next files that :func:`_split` held back."""
    for name in sorted(f for f in os.listdir(f"{folder}/held") if f.endswith(".parquet"))[:count]:
        os.replace(f"{folder}/held/{name}", f"{folder}/{name}")


def _split(spark, root, table, folder, parts):
    """Write the table as several files, late days last, held back until :func:`_arrive`."""
    df = spark.read.parquet(f"{root}/{table}.parquet")
    key = "file_name" if table == "viewing_log" else "entry_name"
    names = sorted(r[0] for r in df.select(key).distinct().collect() if r[0] is not None)
    chunk = max(1, len(names) // parts)
    groups = [names[i : i + chunk] for i in range(0, len(names), chunk)]
    groups = groups[1:] + groups[:1]
    for i, g in enumerate(groups):
        part = df.where(F.col(key).isin(g))
        if i == len(groups) - 1:
            part = part.unionByName(df.where(F.col(key).isNull()))
        part.coalesce(1).write.parquet(f"{folder}/tmp{i}")
        src = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")][0]
        os.makedirs(f"{folder}/held", exist_ok=True)
        os.replace(f"{folder}/tmp{i}/{src}", f"{folder}/held/{table}-{i:03d}.parquet")


def test_viewing_streams_survive_restarts(spark, small_root, scratch):
    src = f"{scratch}/in"
    _split(spark, small_root, "viewing_log", src, 5)
    work = f"{scratch}/daily"
    ing_work = f"{scratch}/ingest"
    _arrive(src, 2)
    jobs.stream_daily_profiles(spark, src, work, max_files=1, compact_every=2)
    jobs.stream_viewing_ingest(spark, src, ing_work, max_files=1)
    _arrive(src, 1)
    jobs.stream_daily_profiles(spark, src, work, max_files=1, compact_every=2)
    _arrive(src)
    got = jobs.stream_daily_profiles(spark, src, work, max_files=1, compact_every=2)
    assert any(n.startswith("upto=") for n in os.listdir(f"{work}/daily_partials__snapshots"))
    want = viewing.daily_profile_store(spark, small_root, output=f"{scratch}/store")
    assert rows_of(got) == rows_of(want)
    fact = jobs.stream_contract_profiles(spark, src, f"{scratch}/fact", max_files=2)
    assert rows_of(fact) == rows_of(viewing.content_fact_frame(spark, small_root))
    ingest = jobs.stream_viewing_ingest(spark, src, ing_work, max_files=1)
    assert rows_of(ingest) == rows_of(viewing.viewing_log_ingest(spark, small_root, output=f"{scratch}/ing"))


def test_search_streams_survive_restarts(spark, small_root, scratch):
    src = f"{scratch}/in"
    _split(spark, small_root, "search_log", src, 6)
    work = f"{scratch}/top"
    _arrive(src, 3)
    jobs.stream_top_keywords(spark, src, work, max_files=1)
    _arrive(src)
    got = jobs.stream_top_keywords(spark, src, work, max_files=1)
    assert rows_of(got) == rows_of(search.user_period_top_keywords(spark, small_root))
    daily = jobs.stream_keyword_daily_searches(spark, src, f"{scratch}/kd", max_files=2)
    assert rows_of(daily) == rows_of(search.keyword_daily_searches(spark, small_root))


def test_streams_read_tables_stored_as_folders(spark, small_root, scratch):
    from tvpulse.plans import streams

    for table in ("viewing_log", "search_log"):
        spark.read.parquet(f"{small_root}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for name, batch in (
        ("streaming_viewing_ingest", viewing.viewing_log_ingest),
        ("streaming_search_ingest", search.search_log_ingest),
        ("streaming_daily_profiles", viewing.daily_profile_store),
        ("streaming_contract_profiles", viewing.content_interactions_fact),
        ("streaming_top_keywords", search.user_period_top_keywords),
        ("streaming_keyword_daily_searches", search.keyword_daily_searches),
    ):
        got = rows_of(getattr(streams, name)(spark, scratch))
        assert got and got == rows_of(batch(spark, small_root)), name


def test_a_later_call_takes_in_new_files_only(spark, small_root, scratch):
    from tvpulse.plans import streams
    from tvpulse.sources.lake import output_dir

    table, work = f"{scratch}/search_log.parquet", output_dir(spark, "streaming_top_keywords", scratch)
    log = spark.read.parquet(f"{small_root}/search_log.parquet")
    first = F.col("entry_name") < "20220620"
    log.where(first).write.parquet(table)
    streams.streaming_top_keywords(spark, scratch)
    log.where(~first).write.mode("append").parquet(table)
    got = rows_of(streams.streaming_top_keywords(spark, scratch))
    assert got == rows_of(search.user_period_top_keywords(spark, small_root))
    assert len([x for x in os.listdir(f"{work.removeprefix('file:')}/checkpoint/commits") if x.isdigit()]) == 2


def test_a_snapshot_by_day_holds_only_the_days_that_new_batches_touch(spark, scratch):
    from tvpulse.streaming.incremental import compact, read_sink

    sink, schema = f"{scratch}/sink", jobs.DAILY_SEARCH_PARTIAL_SCHEMA
    want = {}
    for batch, days in enumerate([["2022-06-01", "2022-06-02"], ["2022-06-02"], ["2022-06-01", "2022-06-03"], ["2022-06-03"]]):
        rows = spark.createDataFrame([(d, "a", "u", 1 + batch) for d in days], "day string, keyword string, user_id string, searches long")
        rows.selectExpr("date(day) as day", "keyword", "user_id", "searches").write.parquet(f"{sink}/batch_id={batch}")
        for d in days:
            want[d] = want.get(d, 0) + 1 + batch
        if batch != 2:
            assert compact(spark, sink, schema, jobs.merge_daily_searches, by="day")
        got = jobs.merge_daily_searches(read_sink(spark, sink, schema, by="day")).collect()
        assert {str(r["day"]): r["searches"] for r in got} == want
    held = {n: sorted(x for x in os.listdir(f"{sink}__snapshots/upto={n}") if x.startswith("day")) for n in (0, 1, 3)}
    assert held == {0: ["day=2022-06-01", "day=2022-06-02"], 1: ["day=2022-06-02"], 3: ["day=2022-06-01", "day=2022-06-03"]}
