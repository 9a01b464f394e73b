"""Delete customers' records from stored tables on request.

The tables are stored by ``event_date``. For every day that holds a requested
contract, the rows to keep are first written to a journal; only when all are
there do they replace the days. If a job stops while it replaces them, the next
one finishes that from the journal, so no other customer's row is lost.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.sources.lake import list_dir
from tvpulse.sources.sinks import write_parquet


def _complete(spark: SparkSession, path: str) -> bool:
    return "_SUCCESS" in list_dir(spark, path)


def _replace_days(spark: SparkSession, path: str, rows: DataFrame, emptied: list) -> None:
    """Replace the days in ``rows``; those in ``emptied`` keep no row. Files of other days stay as they are."""
    write_parquet(rows, path, partition_by=["event_date"], only_partitions=True)
    for day in emptied:
        write_parquet(rows.drop("event_date").limit(0), f"{path}/event_date={day}")


def _finish(spark: SparkSession, tables: Mapping[str, str], entry: str) -> DataFrame:
    """Replace the days that a journal entry holds, and note what was erased."""
    counts = spark.read.parquet(f"{entry}/counts")
    emptied = counts.where("rows_left = 0").collect()  # one row for each table and day at most
    for name, path in tables.items():
        if _complete(spark, f"{entry}/{name}"):
            schema = spark.read.parquet(path).schema
            rows = spark.read.schema(schema).parquet(f"{entry}/{name}")
            _replace_days(spark, path, rows, [r["event_date"] for r in emptied if r["table_name"] == name])
    write_parquet(counts, f"{entry}/erased")
    return spark.read.parquet(f"{entry}/erased")


def erase_contracts(spark: SparkSession, tables: Mapping[str, str], requests: DataFrame, journal: str) -> DataFrame:
    """Delete the rows of every ``contract`` in ``requests`` from the tables, given as paths by name.

    Returns what was deleted: ``table_name``, ``event_date``, ``rows_erased`` and ``rows_left``. Rows without a contract
    stay. ``journal`` is a folder of its own for these tables, in which one job at a time may work.
    """
    entries = sorted(map(int, list_dir(spark, journal)))
    done = []
    if entries and _complete(spark, f"{journal}/{entries[-1]}/counts") and not _complete(spark, f"{journal}/{entries[-1]}/erased"):
        done.append(_finish(spark, tables, f"{journal}/{entries[-1]}"))
    entry = f"{journal}/{entries[-1] + 1 if entries else 1}"

    asked = requests.select("contract").where("contract is not null").distinct()
    counts = []
    for name, path in tables.items():
        table = spark.read.parquet(path)
        marked = table.select("contract", "event_date").join(asked.withColumn("asked", F.lit(1)), "contract", "left")
        held = marked.groupBy("event_date").agg(F.count("asked").alias("rows_erased"), F.count_if(F.col("asked").isNull()).alias("rows_left")).where("rows_erased > 0")
        days = [r["event_date"] for r in held.select("event_date").collect()]  # one value for each stored day at most
        if days:
            kept = table.where(F.col("event_date").isin(days)).join(asked, "contract", "left_anti").select(table.columns)
            write_parquet(kept, f"{entry}/{name}", partition_by=["event_date"])
        counts.append(held.select(F.lit(name).alias("table_name"), "event_date", "rows_erased", "rows_left"))
    write_parquet(reduce(DataFrame.unionAll, counts), f"{entry}/counts")  # from here on the entry counts
    return reduce(DataFrame.unionAll, [*done, _finish(spark, tables, entry)])
