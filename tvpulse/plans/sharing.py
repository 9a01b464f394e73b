"""Jobs that prepare logs for sharing and development: pseudonyms, samples and input checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.operators import checks, sampling
from tvpulse.plans.search import raw_search
from tvpulse.plans.viewing import raw_viewing
from tvpulse.sources.lake import output_dir, read_table
from tvpulse.sources.sinks import write_parquet
from tvpulse.sources.viewing import ingest_viewing


def pseudonymized_search_log(spark: SparkSession, root: str, salt: str = "") -> DataFrame:
    """The search log with ``user_id`` replaced by ``anon_user_id`` (last column)."""
    return sampling.pseudonymize(raw_search(spark, root), "user_id", salt)


def anonymized_user_sample(
    spark: SparkSession, root: str, n: int = 200, seed: int = 0, salt: str = "", output: str | None = None
) -> DataFrame:
    """Every row of up to n seeded-chosen pseudonymous users, written as Parquet; no raw ids."""
    out = output or output_dir(spark, "anonymized_user_sample", root)
    anon = sampling.pseudonymize(raw_search(spark, root), "user_id", salt, keep_position=True)
    write_parquet(sampling.sample_whole(anon, "anon_user_id", n, seed), out)
    return spark.read.parquet(out)


def contract_sample(spark: SparkSession, root: str, n: int = 200, seed: int = 0) -> DataFrame:
    """Every valid viewing row of up to n seeded-chosen contracts."""
    ok = ingest_viewing(raw_viewing(spark, root)).where(F.col("status") == "ok")
    return sampling.sample_whole(ok, "contract", n, seed).select(*ok.columns)


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing required columns of the three input tables (schemas only, no data scan)."""
    tables = {name: read_table(spark, root, name) for name in ("viewing_log", "search_log", "model_responses")}
    return checks.required_columns_report(spark, tables)
