"""Input validation: required columns per table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MISSING_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("column_name", T.StringType(), False)]
)

# Each table's requirement: a list of alternatives, each alternative a list of names.
REQUIREMENTS: dict[str, list[list[list[str]]]] = {
    "viewing_log": [[["file_name"]], [["_source"], ["Contract", "Mac", "AppName", "TotalDuration"]]],
    "search_log": [[["user_id", "keyword", "entry_name"]]],
    "model_responses": [[["batch_id", "attempt", "requested", "response"]]],
}


def missing_columns(table: str, columns: Iterable[str], requirement: Sequence[Sequence[Sequence[str]]]) -> list[str]:
    """Names missing from ``columns`` (exact case). For a group of alternatives the last one is reported."""
    have = set(columns)
    missing: list[str] = []
    for alternatives in requirement:
        options = [[c for c in alt if c not in have] for alt in alternatives]
        if any(not gaps for gaps in options):
            continue
        missing.extend(options[-1])
    return missing


def required_columns_report(spark: SparkSession, tables: dict[str, DataFrame], requirements=None) -> DataFrame:
    """One ``(table_name, column_name)`` row per missing required column. Reads schemas only."""
    reqs = REQUIREMENTS if requirements is None else requirements
    rows = [
        (name, col)
        for name, df in tables.items()
        if name in reqs
        for col in missing_columns(name, df.columns, reqs[name])
    ]
    return spark.createDataFrame(rows, MISSING_SCHEMA)


def require_columns(df: DataFrame, table: str, requirements=None) -> DataFrame:
    """Return ``df`` unchanged, or fail naming the required columns it lacks."""
    reqs = REQUIREMENTS if requirements is None else requirements
    gaps = missing_columns(table, df.columns, reqs.get(table, []))
    if gaps:
        raise ValueError(f"{table} lacks required columns: {', '.join(gaps)}")
    return df
