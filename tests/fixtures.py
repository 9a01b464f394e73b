"""Small hand-built inputs covering the edge cases of the jobs (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tvpulse.sources.viewing import VIEWING_TABLE_SCHEMA

# (day, contract, mac, app_name, total_duration, nested?)
VIEWING_ROWS = [
    ("01", "A", "m1", "CHANNEL", 100, True),
    ("01", "A", "m1", "KPlus", 50, False),
    ("01", "A", "m2", "VOD", 150, True),
    ("01", "B", "m3", "APP", 40, True),
    ("01", "C", None, "RELAX", None, False),
    ("01", None, "m9", "SPORT", 70, True),
    ("02", "A", "m1", "CHILD", 10, True),
    ("02", "C", "m5", "SPORT", 30, False),
    ("02", "C", "m5", "kplus", 500, True),
    ("04", "B", "m3", None, 5, True),
    ("04", "D", "m6", "RELAX", -5, False),
]

# Expected profiles over 2022-04-01 .. 2022-04-04 (the 3rd has no file).
EXPECTED_PROFILES = {
    "A": (0, 150, 10, 0, 150, 3, 2, "Phim Truyện", "Phim Truyện, Thiếu Nhi, Truyền Hình"),
    "B": (0, 0, 0, 0, 0, 1, 2, "Giải Trí", "No watch"),
    "C": (0, 0, 0, 30, 0, 2, 2, "Thể Thao", "Thể Thao"),
    "D": (-5, 0, 0, 0, 0, 1, 1, "Phim Truyện", "No watch"),
}
EXPECTED_DISTINCT_DEVICES = {"A": 2, "B": 1, "C": 1, "D": 1}


def viewing_table(spark: SparkSession, extra: list[tuple] | None = None) -> DataFrame:
    rows = []
    for i, (day, contract, mac, app, dur, nested) in enumerate(VIEWING_ROWS + (extra or [])):
        name = f"202204{day}.json" if len(day) == 2 else day
        rec = (contract, mac, dur, app)
        if nested:
            rows.append(("history", "x", f"id{i:03d}", 0, rec, None, None, None, None, name))
        else:
            rows.append(("history", "x", f"id{i:03d}", 0, None, contract, mac, dur, app, name))
    return spark.createDataFrame(rows, VIEWING_TABLE_SCHEMA)


SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("network_type", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("user_plans", T.ArrayType(T.StringType())),
        T.StructField("entry_name", T.StringType()),
    ]
)

# user -> (searches before, searches after)
SEARCHES = {
    "u1": (["a", "a", "b"], ["a"]),
    "u2": (["a"], ["c", "c", "a"]),
    "u3": (["b", "c"], ["d"]),
    "u4": ([None, None, "a"], ["a"]),
    "u5": (["a"], []),
    "u6": (["z"], ["a"]),
    None: (["a"], ["a"]),
}
MAPPING = {"a": "Action", "b": "K-DRAMA", "c": "Horror", "d": "K-DRAMA"}


def search_table(spark: SparkSession) -> DataFrame:
    rows = []
    n = 0
    for user, (before, after) in SEARCHES.items():
        for entry, words in (("20220615", before), ("20220710", after)):
            for w in words:
                n += 1
                ts = dt.datetime(int(entry[:4]), int(entry[4:6]), int(entry[6:]), 12, 0)
                rows.append((f"e{n}", ts, user, w, "web", "wifi", "search", None, entry))
    return spark.createDataFrame(rows, SEARCH_SCHEMA)
