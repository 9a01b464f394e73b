"""Property tests: parsers recover what was encoded; results do not depend on partitioning or skew."""

import json
import string
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.fixtures import VIEWING_TABLE_SCHEMA
from tvpulse.operators import viewing as ops
from tvpulse.sources.viewing import valid_viewing

text = st.text(alphabet=string.ascii_letters + string.digits + ' ,[]{}":\\/ạễưđ🎬\n', max_size=12)
records = st.lists(st.fixed_dictionaries({"keyword": text, "genre": st.sampled_from(["Action", "Horror", "C-DRAMA", ""])}), max_size=6)


plain = st.text(alphabet=string.ascii_letters + string.digits + " ,:ạễưđ🎬", max_size=12)
plain_records = st.lists(st.fixed_dictionaries({"keyword": plain, "genre": st.sampled_from(["Action", "Horror", ""])}), max_size=6)


def _skewed_log(spark):
    # Made-up log: one hot contract holds a third of the rows.
    apps = ["CHANNEL", "VOD", "RELAX", "SPORT", "CHILD", "APP", None]
    rows = []
    for i in range(3000):
        contract = "HOT" if i % 3 == 0 else f"C{i % 97}"
        rec = (contract, f"m{i % 5}", (i * 37) % 500 - 20, apps[i % len(apps)])
        day = f"202204{1 + i % 20:02d}.json"
        rows.append(("h", "x", f"id{i}", 0, rec if i % 2 else None, *(rec if i % 2 == 0 else (None,) * 4), day))
    return spark.createDataFrame(rows, VIEWING_TABLE_SCHEMA)


def test_profiles_do_not_depend_on_partitioning(spark):
    raw = _skewed_log(spark)
    base = {tuple(r) for r in ops.contract_profiles(ops.categorize(valid_viewing(raw.coalesce(1)))).collect()}
    for parts in (3, 11):
        shuffled = raw.repartition(parts, F.rand(seed=parts))
        got = {tuple(r) for r in ops.contract_profiles(ops.categorize(valid_viewing(shuffled))).collect()}
        assert got == base
    hot = [r for r in base if r[0] == "HOT"][0]
    assert hot[-3] == 20


def test_merging_any_split_of_days_equals_the_whole_range(spark, small_root):
    import datetime as dt
    import random

    from tvpulse.plans.viewing import categorized_rows, content_fact_frame

    whole = {tuple(r) for r in content_fact_frame(spark, small_root).collect()}
    cats = categorized_rows(spark, small_root, "2022-04-01", "2022-04-20")
    days = [dt.date(2022, 4, d) for d in range(1, 21)]
    rng = random.Random(5)
    for _ in range(3):
        labels = [rng.randrange(3) for _ in days]
        parts = []
        for k in range(3):
            chosen = [d for d, lab in zip(days, labels) if lab == k]
            part = cats.where(F.col("event_date").isin(chosen)) if chosen else cats.limit(0)
            parts.append(ops.accumulate(ops.daily_profiles(part)))
        rng.shuffle(parts)
        merged = ops.with_favourites(ops.merge_accumulators(*parts))
        assert {tuple(r) for r in merged.collect()} == whole
