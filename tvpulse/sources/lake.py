"""Where tables live and where jobs write.

Input tables are stored as ``<root>/<name>.parquet``. Job outputs and scratch
data go to the shared folder named by the session's ``spark.checkpoint.dir``, so
every executor sees them and a lost executor can be replaced without losing work.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """The Parquet path of a named table under a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read a stored table; with ``schema`` the declared columns and types are enforced.

    Declared columns the files lack come back NULL, so a log holding only one
    record shape still yields both.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session. Only a local session without one gets a private
    temporary folder; on a cluster a missing setting is an error because a
    machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not re.match(r"local(\[|$)", master):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tvpulse jobs")
    path = tempfile.mkdtemp(prefix="tvpulse-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Stable output location of a named job over a data root; rerunning the job replaces it.

    A short digest of ``root`` keeps the outputs of different data folders apart.
    """
    base = f"{shared_dir(spark)}/tvpulse/out/{name}"
    if root is None:
        return base
    return f"{base}/{hashlib.sha1(root.rstrip('/').encode('utf-8')).hexdigest()[:12]}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job (stream checkpoints, scratch)."""
    return f"{shared_dir(spark)}/tvpulse/runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so that later steps don't repeat its work."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it is missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths`` (names, sizes, modification times).

    Listing only; no data is read. Jobs use it to tell stored state built from
    other inputs apart from their own.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            parts.append(f"{p}:missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]
