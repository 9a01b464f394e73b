"""Readers of raw layouts: JSON day files of both shapes and entry folders of Parquet."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests.fixtures import VIEWING_ROWS, EXPECTED_PROFILES, search_table
from tvpulse.operators import viewing as ops
from tvpulse.sources.search import ingest_search, read_mixed_logs, read_period_parquet
from tvpulse.sources.viewing import ingest_viewing, read_daily_range, valid_viewing


def _write_days(folder):
    os.makedirs(folder, exist_ok=True)
    by_day = {}
    for i, (day, contract, mac, app, dur, nested) in enumerate(VIEWING_ROWS):
        rec = {"Contract": contract, "Mac": mac, "AppName": app, "TotalDuration": dur}
        line = {"_index": "history", "_id": f"id{i:03d}", "_score": 0}
        if nested:
            line["_source"] = rec
        else:
            line.update(rec)
        by_day.setdefault(day, []).append(json.dumps(line, ensure_ascii=False))
    # Made-up lines: a broken one, and some that are JSON but no objects.
    by_day.setdefault("02", []).extend(["{not json", '[{"Contract": "Y", "AppName": "VOD", "TotalDuration": 9}]', '"text"', "5", ""])
    for day, lines in by_day.items():
        with open(f"{folder}/202204{day}.json", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    with open(f"{folder}/20220405.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"_source": {"Contract": "Z", "AppName": "VOD", "TotalDuration": 9}}) + "\n")


def test_json_days_of_both_shapes(spark, scratch):
    folder = f"{scratch}/days"
    _write_days(folder)
    raw = read_daily_range(spark, folder, dt.date(2022, 4, 1), dt.date(2022, 4, 4))
    assert {r["file_name"] for r in raw.select("file_name").distinct().collect()} == {
        "20220401.json", "20220402.json", "20220404.json"}
    fact = ops.contract_profiles(ops.categorize(valid_viewing(raw)))
    assert {r["contract"]: tuple(r)[1:] for r in fact.collect()} == EXPECTED_PROFILES
    statuses = [r["status"] for r in ingest_viewing(raw).collect()]
    assert statuses.count("empty_record") == 1


def test_months_without_files_are_skipped(spark, scratch):
    import pytest

    folder = f"{scratch}/days"
    _write_days(folder)
    raw = read_daily_range(spark, folder, dt.date(2022, 3, 25), dt.date(2022, 4, 2))
    assert {r[0] for r in raw.select("file_name").distinct().collect()} == {"20220401.json", "20220402.json"}
    with pytest.raises(FileNotFoundError):
        read_daily_range(spark, folder, dt.date(2022, 1, 1), dt.date(2022, 2, 1))


def test_entry_folders(spark, scratch):
    base = f"{scratch}/entry folders"
    log = search_table(spark).drop("entry_name")
    log.where(F.col("datetime") < F.lit(dt.datetime(2022, 7, 1))).write.parquet(f"{base}/20220615")
    log.where(F.col("datetime") >= F.lit(dt.datetime(2022, 7, 1))).write.parquet(f"{base}/202207")
    june = read_period_parquet(spark, base, "202206")
    assert {r[0] for r in june.select("entry_name").distinct().collect()} == {"20220615"}
    july = ingest_search(read_period_parquet(spark, base, "202207"))
    assert {r[0] for r in july.select("event_date").distinct().collect()} == {dt.date(2022, 7, 1)}
    assert june.count() + july.count() == log.count()


def test_fact_job_from_json_days(spark, scratch):
    from tvpulse.plans.viewing import content_fact_from_json_days

    folder = f"{scratch}/days"
    _write_days(folder)
    fact = content_fact_from_json_days(spark, folder, f"{scratch}/fact", "2022-04-01", "2022-04-04")
    assert {r["contract"]: tuple(r)[1:] for r in fact.collect()} == EXPECTED_PROFILES
    wider = content_fact_from_json_days(spark, folder, f"{scratch}/fact2", "2022-04-01", "2022-04-30")
    assert {r["contract"] for r in wider.collect()} == set(EXPECTED_PROFILES) | {"Z"}


def test_search_fact_from_entry_folders(spark, small_root, scratch):
    from tvpulse.plans.search import model_responses, search_fact_frame, search_fact_from_entries

    base = f"{scratch}/entries"
    log = spark.read.parquet(f"{small_root}/search_log.parquet")
    log.write.partitionBy("entry_name").parquet(f"{scratch}/staged")
    for entry in [r[0] for r in log.select("entry_name").distinct().collect()]:
        spark.read.parquet(f"{scratch}/staged/entry_name={entry}").write.parquet(f"{base}/{entry}")
    got = search_fact_from_entries(spark, base, model_responses(spark, small_root), f"{scratch}/fact")
    want = search_fact_frame(spark, small_root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_contract_profiles_stream_from_json_days(spark, scratch):
    from tvpulse.streaming import jobs

    folder = f"{scratch}/days"
    _write_days(folder)
    got = jobs.stream_contract_profiles(
        spark, folder, f"{scratch}/work", dt.date(2022, 4, 1), dt.date(2022, 4, 4), max_files=1, source="json"
    )
    assert {r["contract"]: tuple(r)[1:] for r in got.collect()} == EXPECTED_PROFILES


def test_search_streams_from_entry_folders(spark, small_root, scratch):
    from tests.oracle import rows_of
    from tvpulse.plans.search import keyword_daily_searches, user_period_top_keywords
    from tvpulse.streaming import jobs

    base = f"{scratch}/entries"
    log = spark.read.parquet(f"{small_root}/search_log.parquet")
    log.write.partitionBy("entry_name").parquet(f"{scratch}/staged")
    for entry in [r[0] for r in log.select("entry_name").distinct().collect()]:
        spark.read.parquet(f"{scratch}/staged/entry_name={entry}").write.parquet(f"{base}/{entry}")
    tops = jobs.stream_top_keywords(spark, base, f"{scratch}/top", max_files=7, source="entries")
    assert rows_of(tops) == rows_of(user_period_top_keywords(spark, small_root))
    daily = jobs.stream_keyword_daily_searches(spark, base, f"{scratch}/daily", source="entries")
    assert rows_of(daily) == rows_of(keyword_daily_searches(spark, small_root))


def test_csv_columns_are_found_by_each_files_header(spark, scratch):
    files = {
        "a/one.csv": 'keyword,user_id,event_id\n"a ""b"", c",u1,e1\n"two\nlines",,e2\n',
        "b/c/two.csv": '"event_id",other,datetime,"user_plans",keyword\ne3,x,2022-06-01 10:00:00,"[""p"",""q""]",""\ne4,x,not a time,,film\n',
    }
    for name, text in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path))
        with open(path, "w", encoding="utf-8") as out:
            out.write(text)
    got = {r["event_id"]: r for r in read_mixed_logs(spark, scratch).collect()}
    assert set(got) == {"e1", "e2", "e3", "e4"}
    assert (got["e1"]["keyword"], got["e1"]["user_id"], got["e1"]["datetime"]) == ('a "b", c', "u1", None)
    assert (got["e2"]["keyword"], got["e2"]["user_id"]) == ("two\nlines", None)
    assert (got["e3"]["keyword"], got["e3"]["user_plans"], got["e3"]["datetime"].hour) == ("", ["p", "q"], 10)
    assert (got["e4"]["keyword"], got["e4"]["datetime"], got["e4"]["user_id"]) == ("film", None, None)


def test_large_csv_files_are_cut_between_records(spark, scratch):
    words = ["plain", 'with ""quotes""', "two\nlines", "\n\n", "a,b", "ends\r\nso", "", 'x""\n""y']
    rows = [(f"e{i}", words[i * 7 % 8] if i % 50 < 8 else "plain") for i in range(4000)]
    os.makedirs(f"{scratch}/logs")
    for name, kept in (("spans.csv", rows), ("simple.csv", [(f"s{i}", "one line") for i in range(4000)])):
        with open(f"{scratch}/logs/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("event_id,keyword\r\n" + "".join(f'{i},"{w}"\r\n' for i, w in kept))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        logs = read_mixed_logs(spark, f"{scratch}/logs")
        got = {r["event_id"]: r["keyword"] for r in logs.collect()}
        assert logs.where("source_file like '%simple.csv'").select(F.spark_partition_id()).distinct().count() > 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i: w.replace('""', '"') for i, w in rows} | {f"s{i}": "one line" for i in range(4000)}
