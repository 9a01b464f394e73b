"""Sinks: replace Parquet outputs and load published facts by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), only_partitions: bool = False) -> None:
    """Write ``df`` as Parquet, replacing the output.

    With ``only_partitions`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite); others stay as they are.
    """
    writer = df.write.mode("overwrite")
    if only_partitions:
        if not partition_by:
            raise ValueError("only_partitions needs partition columns")
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_fact_table(spark: SparkSession, name: str, path: str, save_as_table: bool = False) -> DataFrame:
    """Create or replace a named table from Parquet: a temporary view, or a catalog table when asked."""
    df = spark.read.parquet(path)
    if save_as_table:
        df.write.mode("overwrite").saveAsTable(name)
        return spark.table(name)
    df.createOrReplaceTempView(name)
    return spark.table(name)
