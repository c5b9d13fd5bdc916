"""Purging versions of exports that no reader has seen for long."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayport.functions.days import as_date
from dayport.session import new_run_dir, ship_package

_VERSION = ["export_root", "version_id"]


def expired_versions(files: DataFrame, switches: DataFrame, as_of: str | dt.date, retention_days: int) -> DataFrame:
    """Versions with files that have been out of use for longer than the retention period.

    ``files`` lists what each version holds (file_path, export_root, version_id,
    size_bytes, written_at), ``switches`` which version readers of a root saw from when on
    (switch_id, export_root, version_id, switched_at).  The version last switched to is in
    use.  Others are ``replaced``, out of use since the switch after their own last one, or
    ``staging`` if never switched to, out of use since their last file was written.
    """
    order = Window.partitionBy("export_root").orderBy("switched_at", "switch_id")
    following = switches.select(
        *_VERSION, F.struct("switched_at", "switch_id").alias("at"), F.lead("switched_at").over(order).alias("replaced_at")
    )
    last = following.groupBy(*_VERSION).agg(F.max_by("replaced_at", "at").alias("replaced_at"), F.lit(True).alias("seen"))
    held = files.groupBy(*_VERSION).agg(
        F.max("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
    )
    unused = F.when(F.col("seen"), F.col("replaced_at")).otherwise(F.col("written_at"))
    until = F.lit(as_date(as_of) - dt.timedelta(days=retention_days)).cast("timestamp")
    return (
        held.join(last, _VERSION, "left")
        .withColumn("kind", F.when(F.col("seen"), "replaced").otherwise("staging"))
        .withColumn("unused_since", unused)
        .where(F.col("unused_since") < until)  # NULL: in use
        .select(*_VERSION, "kind", "unused_since", "files", "bytes")
    )


def clean_up(
    files: DataFrame,
    switches: DataFrame,
    as_of: str | dt.date,
    retention_days: int,
    remove: Callable[[str], None],
) -> DataFrame:
    """Remove all files of expired versions, and return one row for each version purged.

    This module deletes nothing itself: ``remove`` is the caller's, gets a file's path
    and runs on the executors.  It must accept a file that is already gone, so that a
    run that stopped halfway can be repeated.  The report is written before the first file goes.
    """
    spark = files.sparkSession
    ship_package(spark)
    report = new_run_dir(spark, "retention")
    expired_versions(files, switches, as_of, retention_days).write.parquet(report)
    purged = spark.read.parquet(report)

    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                remove(path)
            yield batch

    # Spread over tasks, as one root may hold most files.
    gone = files.join(purged.select(*_VERSION), _VERSION, "left_semi").select("file_path").hint("rebalance")
    gone.mapInArrow(run, "file_path string").write.format("noop").mode("overwrite").save()
    return purged
