"""Restartable micro-batch pipelines over arriving files.

A stream reads new files from a folder (``pathGlobFilter`` selects the table's
files) and hands each micro-batch to a function that returns one or more
DataFrames; each is written to ``<sink>/batch_id=<n>`` with overwrite. Spark's
checkpoint records which files each batch id holds before the batch runs, so
a batch replayed after a failure has the same input and rewrites the same
folder: no row is lost or counted twice across stops and restarts.

Stateful results (profiles, top keywords, counts) are kept as per-batch partial
aggregates and finished by an aggregation at read time, so a file that arrives
late simply adds its partials to its own day, with no watermark to drop it.
To keep reads bounded as batches accumulate, :func:`compact` folds the newest
snapshot and the batches after it into a new snapshot ``upto=<batch id>``;
readers take the newest complete snapshot plus later batches. Nothing is
deleted, so a reader never loses data to a running compaction. Compaction is
meant for partial aggregates, whose merged size is bounded by their keys;
append-only outputs keep their batch folders.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tvpulse.sources.lake import list_dir
from tvpulse.sources.sinks import write_parquet

BatchFn = Callable[[DataFrame], dict[str, DataFrame]]


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over the entries of ``folder`` that match ``pattern``: files, or tables stored as folders."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def run_incremental(
    stream: DataFrame,
    process: BatchFn,
    sinks: dict[str, str],
    checkpoint: str,
    available_now: bool = True,
):
    """Start the pipeline; every output named by ``process`` goes to ``sinks[name]/batch_id=<n>``.

    With ``available_now`` the query processes what is there and stops. Returns
    the finished query.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        outputs = process(batch)
        shared = len(outputs) > 1
        if shared:
            # Several outputs read the same micro-batch; keep it once instead of re-reading its files.
            batch.persist()
        try:
            for name, df in outputs.items():
                write_parquet(df, f"{sinks[name]}/batch_id={batch_id}")
        finally:
            if shared:
                batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query


Merge = Callable[[DataFrame], DataFrame]


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batch folders under a sink whose write completed."""
    ids = []
    for name in list_dir(spark, path):
        if name.startswith("batch_id=") and "_SUCCESS" in list_dir(spark, f"{path}/{name}"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    done = [
        int(n.split("=", 1)[1])
        for n in list_dir(spark, f"{path}__snapshots")
        if n.startswith("upto=") and "_SUCCESS" in list_dir(spark, f"{path}__snapshots/{n}")
    ]
    return max(done) if done else None


def _snapshot(spark: SparkSession, path: str, schema: T.StructType, by: str | None, values: list[str] | None = None) -> DataFrame | None:
    """The rows of the newest snapshot, or, for sinks compacted ``by`` a column, of each value's newest one."""
    folder, upto = f"{path}__snapshots", _latest_snapshot(spark, path)
    if upto is None:
        return None
    if by is None:
        return spark.read.schema(schema).parquet(f"{folder}/upto={upto}")
    newest: dict[str, str] = {}
    for name in sorted(list_dir(spark, folder), key=lambda n: int(n.split("=", 1)[1])):
        parts = list_dir(spark, f"{folder}/{name}")
        if "_SUCCESS" in parts:
            newest |= {p: f"{folder}/{name}/{p}" for p in parts if p.startswith(f"{by}=")}
    wanted = [place for part, place in newest.items() if values is None or part.split("=", 1)[1] in values]
    return spark.read.schema(schema).option("basePath", folder).parquet(*wanted) if wanted else None


def _sink_parts(spark: SparkSession, path: str, batches: list[int], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{path}/batch_id={b}" for b in batches])


def read_sink(spark: SparkSession, path: str, schema: T.StructType, by: str | None = None) -> DataFrame:
    """The sink's rows so far: newest snapshot plus later complete batches; empty and typed if none."""
    upto = _latest_snapshot(spark, path)
    newer = [b for b in _batch_ids(spark, path) if upto is None or b > upto]
    parts = [_sink_parts(spark, path, newer, schema)] if newer else []
    held = _snapshot(spark, path, schema, by)
    parts += [held] if held is not None else []
    return reduce(DataFrame.unionByName, [p.select(*schema.names) for p in parts]) if parts else spark.createDataFrame([], schema)


def compact(spark: SparkSession, path: str, schema: T.StructType, merge: Merge, min_batches: int = 1, by: str | None = None) -> bool:
    """Write a new snapshot when at least ``min_batches`` complete batches follow the newest one.

    ``merge`` must map rows of ``schema`` to rows of ``schema`` (for instance,
    re-summing partial counts by key), so snapshots can be merged again. Use it
    for keyed partials: each snapshot holds one row per key, not the history.

    With ``by``, a date column of the key, a snapshot holds only the days that the new batches
    touch. Other days stay where they are, so the work doesn't grow with the history.
    """
    upto = _latest_snapshot(spark, path)
    newer = [b for b in _batch_ids(spark, path) if upto is None or b > upto]
    if len(newer) < max(1, min_batches):
        return False
    rows = _sink_parts(spark, path, newer, schema)
    touched = [str(r[0]) for r in rows.select(by).distinct().collect()] if by else None  # one value a day
    held = _snapshot(spark, path, schema, by, touched)
    if held is not None:
        rows = rows.select(*schema.names).unionByName(held.select(*schema.names))
    write_parquet(merge(rows).select(*schema.names), f"{path}__snapshots/upto={newer[-1]}", partition_by=[by] if by else ())
    return True
