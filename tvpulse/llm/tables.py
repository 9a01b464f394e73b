"""Helpers that the training-data operators share: stored intermediate tables and per-column Arrow functions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tvpulse.functions.shipping import ship_package
from tvpulse.sources.lake import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    What follows then depends on files that every executor sees, so a lost
    executor costs only its running tasks, and row ids made before the write
    never change.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ready(df: DataFrame) -> DataFrame:
    """Make this package importable in the Python workers of ``df``'s session; returns ``df``."""
    ship_package(df.sparkSession)
    return df


def utf8(column) -> list[bytes | None]:
    """The values of an Arrow string array as UTF-8 bytes, without decoding them."""
    import pyarrow as pa

    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()
