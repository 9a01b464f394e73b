import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle
from tvpulse.operators import classify as cls

# Test backends are defined here; ship them to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

A = '{"keyword":"a","genre":"Action"}'
B = '{"keyword":"b","genre":"Horror"}'

# Damaged classifier answers, made up for the tests:
# (text, keywords kept by the four-step repair, elements of the balanced-array parser)
CASES = [
    (f"[{A}]", ["a"], ["a"]),
    (f"Info\n [ {A} ] \n footer", ["a"], ["a"]),
    (f"[{A},]", ["a"], []),
    (f'[{A},{{"keyword":"b","ge', ["a"], []),
    (f"[{A}] see [1]", [], ["a"]),
    (f"{A},\n{B}", ["a", "b"], []),
    (A, ["a"], []),
    (f'{{"items":[{A}]}}', ["a"], ["a"]),
    (f"[ oops\n[{A}]", [], ["a"]),
    ("[{'keyword':'a','genre':'Action'}]", [], []),
    ("", [], []),
    ("   \n ", [], []),
    ('[{"keyword":"x]y","genre":"Action"}] ok', ["x]y"], ["x]y"]),
    (f"[{A},3]", ["a"], ["a", None]),
    ('[{"keyword":"x,]","genre":"Action"},]', ["x,]"], []),
    ('[{"keyword":"a","genre":NaN}]', [], []),
]


def _responses(spark, rows):
    now = dt.datetime(2022, 8, 1)
    data = [(b, a, "r", req, resp, err, now) for b, a, req, resp, err in rows]
    return spark.createDataFrame(data, cls.RESPONSE_SCHEMA)


def _resolve(spark, rows, strict=False):
    recs = cls.salvaged_records(_responses(spark, rows))
    return {r["keyword"]: r["genre"] for r in cls.resolve_genres(recs, strict=strict).collect()}


def rec(k, g=None, with_genre=True):
    d = {"keyword": k}
    if with_genre:
        d["genre"] = g
    return d


def test_resolution_rules(spark):
    rows = [
        (0, 1, ["k1", "k2", "k3", "k4"], json.dumps([rec("k1", "Action"), rec("k1", "Horror"), rec("k2", "Action"), rec("k3", with_genre=False), rec("k3", "Horror"), rec("k4", "Action")]), None),
        (1, 1, ["k2", "k4", "k5"], json.dumps([rec("k2", "Horror"), rec("k4", ""), rec("k5", "Comedy")]), None),
    ]
    got = _resolve(spark, rows)
    assert got == {"k1": "Action", "k2": "Horror", "k4": "Action", "k5": "Comedy"}
    strict = _resolve(spark, rows, strict=True)
    assert strict == {"k1": "Action", "k2": "Horror", "k4": "Action"}


def test_strict_drops_unrequested_keywords(spark):
    rows = [(0, 1, ["k1"], json.dumps([rec("k1", "Action"), rec("kx", "Horror")]), None)]
    assert _resolve(spark, rows, strict=True) == {"k1": "Action"}
    assert _resolve(spark, rows) == {"k1": "Action", "kx": "Horror"}


def test_pending_batches_and_failures(spark):
    rows = [
        (0, 1, ["a"], None, "HTTP 503"),
        (0, 2, ["a"], json.dumps([rec("a", "Action")]), None),
        (1, 1, ["b"], None, "timeout"),
        (2, 1, ["c"], "  ", None),
        (3, 1, ["d"], "no json here", None),
    ]
    responses = _responses(spark, rows)
    pending = {r["batch_id"]: (r["attempts"], r["last_error"]) for r in cls.pending_batches(responses).collect()}
    assert pending == {1: (1, "timeout"), 2: (1, None)}
    fails = {(r["batch_id"], r["attempt"]) for r in cls.parse_failures(responses, cls.salvaged_records(responses)).collect()}
    assert fails == {(2, 1), (3, 1)}


def test_batches_render_json_lists(spark):
    vocab = spark.createDataFrame([(k, 10 - i, i + 1) for i, k in enumerate(["a", 'q"t', "phở", "d"])], "keyword string, freq bigint, rank int")
    got = [tuple(r) for r in cls.keyword_batches(vocab, 3).orderBy("batch_id").collect()]
    assert got[0][1] == ["a", 'q"t', "phở"]
    assert got[0][2] == json.dumps(["a", 'q"t', "phở"], ensure_ascii=False)
    assert got[1][2] == '["d"]'


class FlakyBackend:
    """Labels the first keyword of each batch; fails the first call of batch 'k3' (made up for the test)."""

    def __call__(self):
        seen = set()

        def classify(keywords):
            if keywords[0] == "k3" and "k3" not in seen:
                seen.add("k3")
                raise TimeoutError("simulated timeout")
            return json.dumps([{"keyword": keywords[0], "genre": "Action"}])

        return classify


def test_run_batches_retries_and_keeps_errors(spark):
    batches = spark.createDataFrame([(0, ["k1", "k2"]), (1, ["k3", "k4"])], "batch_id int, keywords array<string>")
    calls = cls.run_batches(batches, FlakyBackend(), "test-run", concurrency=1, max_attempts=2)
    rows = sorted((r["batch_id"], r["attempt"], r["error"] is None) for r in calls.collect())
    assert rows == [(0, 1, True), (1, 1, False), (1, 2, True)]
    mapping = {r["keyword"]: r["genre"] for r in cls.resolve_genres(cls.salvaged_records(calls)).collect()}
    assert mapping == {"k1": "Action", "k3": "Action"}


def test_two_keywords_one_label(spark):
    class FirstOnly:
        def __call__(self):
            return lambda kws: json.dumps([{"keyword": kws[0], "genre": "Action"}])

    batches = spark.createDataFrame([(0, ["k1", "k2"])], "batch_id int, keywords array<string>")
    calls = cls.run_batches(batches, FirstOnly(), "t", concurrency=1)
    assert {r["keyword"]: r["genre"] for r in cls.resolve_genres(cls.salvaged_records(calls)).collect()} == {"k1": "Action"}


def test_required_columns_report(spark):
    from tvpulse.operators.checks import require_columns, required_columns_report

    ok = spark.createDataFrame([("a", "k", "202206")], "user_id string, keyword string, entry_name string")
    flat_only = spark.createDataFrame([("x",)], "file_name string")
    report = required_columns_report(spark, {"search_log": ok, "viewing_log": flat_only, "model_responses": ok})
    got = sorted(tuple(r) for r in report.collect())
    assert got == [
        ("model_responses", "attempt"), ("model_responses", "batch_id"), ("model_responses", "requested"), ("model_responses", "response"),
        ("viewing_log", "AppName"), ("viewing_log", "Contract"), ("viewing_log", "Mac"), ("viewing_log", "TotalDuration"),
    ]
    with pytest.raises(ValueError, match="Contract"):
        require_columns(flat_only, "viewing_log")


def test_no_response_text_fails_the_job(spark):
    """The damaged answers are made up for the test."""
    from tvpulse.operators import classify

    texts = ['[{"keyword": "a\\ud83d", "genre": "x"}]', "[" * 100_000, '{"a":' * 100_000, '{"keyword": "k", "genre": "g"} ,\nrest', '["a]b", {"keyword": "k", "genre": "g"}] ]']
    rows = [(i, 1, ["k"], t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "batch_id long, attempt int, requested array<string>, response string")
    kept = {(r["batch_id"], r["keyword"], r["genre"]) for r in classify.salvaged_records(frame).collect()}
    assert kept == {(0, "a\ufffd", "x"), (3, "k", "g")}
    found = {(r["batch_id"], r["keyword"]) for r in classify.extracted_arrays(frame).collect()}
    assert found == {(0, "a\ufffd"), (4, None), (4, "k")}
