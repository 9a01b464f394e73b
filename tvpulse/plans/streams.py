"""Streaming jobs over a data root: each streams its table's files and returns the current result.

A job keeps its progress in ``workdir``, by default one folder for each data root, so a later call takes in
only files that are new since then. A file counts once, by its path, also if it is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tvpulse.sources.lake import output_dir
from tvpulse.streaming import jobs


def streaming_viewing_ingest(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Stream the viewing table's files into ok and quarantine sinks; restartable from its checkpoint."""
    return jobs.stream_viewing_ingest(spark, root, workdir or output_dir(spark, "streaming_viewing_ingest", root))


def streaming_search_ingest(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Stream the search table's files into ok and quarantine sinks with entry dates; restartable."""
    return jobs.stream_search_ingest(spark, root, workdir or output_dir(spark, "streaming_search_ingest", root))


def streaming_daily_profiles(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Keep per contract and day profiles current as viewing files arrive, late days included."""
    return jobs.stream_daily_profiles(spark, root, workdir or output_dir(spark, "streaming_daily_profiles", root))


def streaming_contract_profiles(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Keep the contract profile fact current as viewing files arrive."""
    return jobs.stream_contract_profiles(spark, root, workdir or output_dir(spark, "streaming_contract_profiles", root))


def streaming_top_keywords(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Keep each user's top keyword per period current as search entries arrive."""
    return jobs.stream_top_keywords(spark, root, workdir or output_dir(spark, "streaming_top_keywords", root))


def streaming_keyword_daily_searches(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Count searches and searchers per keyword and event day as a stream; late events count on their own day."""
    return jobs.stream_keyword_daily_searches(spark, root, workdir or output_dir(spark, "streaming_keyword_daily_searches", root))
