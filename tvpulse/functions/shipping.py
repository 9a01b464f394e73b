"""Make the package importable in Python workers.

UDFs defined in this package are pickled by reference, so executors must be
able to import ``tvpulse``. The first UDF-backed operator of a session zips the
package in memory, stores the archive in the shared folder (through Hadoop's
file system, so any scheme works) and registers it with ``addPyFile``; Spark
then hands it to every executor, including ones that join later. Deployments
that install the package on the executors can skip this by setting
``spark.tvpulse.shipPackage=false``.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_dir() -> str:
    return os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def package_archive() -> bytes:
    """The package's Python sources and text files as a zip archive, in a stable order."""
    pkg = _package_dir()
    base = os.path.dirname(pkg)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in sorted(os.walk(pkg)):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for name in sorted(files):
                if name.endswith((".py", ".txt")):
                    full = os.path.join(folder, name)
                    info = zipfile.ZipInfo(os.path.relpath(full, base), date_time=(2000, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Register the package with the session's SparkContext once."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    if spark.conf.get("spark.tvpulse.shipPackage", "true").lower() == "false":
        _SHIPPED.add(sc.applicationId)
        return
    from tvpulse.sources.lake import shared_dir

    data = package_archive()
    target = f"{shared_dir(spark)}/tvpulse/code/tvpulse-{hashlib.sha1(data).hexdigest()[:16]}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
