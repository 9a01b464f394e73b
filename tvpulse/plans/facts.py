"""Tables that are built once and then serve all marts and dimensions.

A stored table is found by what it was made from: the files of its input tables,
its settings and this package's code. While these stay the same it is read
back; otherwise it is built anew, beside the old one. Each build has a folder of
its own and counts once it is complete, so jobs that run at the same time never
read or replace each other's files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tvpulse.functions.shipping import package_archive
from tvpulse.sources.lake import fingerprint, list_dir, output_dir, table_path
from tvpulse.sources.sinks import write_parquet


@lru_cache(maxsize=1)
def _code() -> str:
    return hashlib.sha1(package_archive()).hexdigest()


def built_once(spark: SparkSession, root: str, name: str, tables: Sequence[str], settings: object, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of ``build``, which runs only if none was made from the same tables, settings and code."""
    made_from = f"{fingerprint(spark, [table_path(root, t) for t in tables])} {settings!r} {_code()}"
    folder = output_dir(spark, f"{name}/{hashlib.sha1(made_from.encode()).hexdigest()[:16]}", root)
    for made in list_dir(spark, folder):
        if "_SUCCESS" in list_dir(spark, f"{folder}/{made}"):
            return spark.read.parquet(f"{folder}/{made}")
    path = f"{folder}/{uuid.uuid4().hex}"
    write_parquet(build(), path)
    return spark.read.parquet(path)
