import hashlib

from pyspark.sql import functions as F

from tvpulse.operators import sampling
from tvpulse.plans import sharing


def test_pseudonym_is_sha256_prefix(spark):
    ids = ["10234567", " 10234567", "", None, "ngườidùng"]
    df = spark.createDataFrame([(i,) for i in ids], "user_id string")
    got = [r["anon_user_id"] for r in sampling.pseudonymize(df).collect()]
    want = [None if i is None else hashlib.sha256(i.encode("utf-8")).hexdigest()[:16] for i in ids]
    assert got == want


def test_sample_keeps_whole_users_and_ignores_partitioning(spark, small_root, scratch):
    out = sharing.anonymized_user_sample(spark, small_root, n=20, seed=3, output=f"{scratch}/s1")
    assert out.columns == ["event_id", "datetime", "anon_user_id", "keyword", "platform", "network_type", "action", "user_plans", "entry_name"]
    chosen = {r[0] for r in out.select("anon_user_id").distinct().collect()}
    assert 0 < len(chosen) <= 20
    full = sharing.pseudonymized_search_log(spark, small_root)
    per_user_full = dict(full.where(F.col("anon_user_id").isin(list(chosen))).groupBy("anon_user_id").count().collect())
    per_user_sample = dict(out.groupBy("anon_user_id").count().collect())
    assert per_user_full == per_user_sample
    shuffled = full.repartition(7)
    again = sampling.sample_whole(shuffled, "anon_user_id", 20, 3)
    assert {r[0] for r in again.select("anon_user_id").distinct().collect()} == chosen


def test_contract_sample_bounds(spark, small_root):
    out = sharing.contract_sample(spark, small_root, n=5, seed=1)
    assert out.select("contract").distinct().count() == 5
    assert out.where(F.col("contract").isNull()).count() == 0
