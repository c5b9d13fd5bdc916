"""Session-level helpers: the shared work folder, UTC pinning, shipping code.

Jobs that stage intermediate results or read back what they wrote need a
folder every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; a job never falls back to a machine-local folder
when that setting exists.  Only when it is unset (local runs and tests) a
private temporary folder is created and registered as the checkpoint dir.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pin_utc(spark: SparkSession) -> None:
    """Interpret timestamps in UTC: warehouse wall-clock times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, a query's shuffle files are deleted as soon as it ends.

    Spark otherwise keeps them until the driver collects garbage, so that a job of
    many queries holds the shuffles of all of them on disk at once.  A DataFrame that
    is made in the block and shuffles can be run only once.
    """
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for staging and job outputs.

    Uses the session's checkpoint dir (``spark.checkpoint.dir``); creates a
    private temporary one only when the session names none and runs in one
    process.  On a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="dayport-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one job run."""
    return f"{work_root(spark)}/dayport/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers.

    Pandas and Arrow functions defined in this package are pickled by
    reference, so workers must be able to import it.  The package is zipped
    once per application into the work root and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    # Written into the shared work folder (not a machine-local one), from
    # where Spark distributes it to every executor.
    target = f"{new_run_dir(spark, 'package')}/dayport.zip"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(target)
    out = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(jpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
