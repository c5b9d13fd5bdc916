"""Compaction: rewrite folders of many small Parquet files into few large ones.

All folders are rewritten in one job.  Each folder's target file count is
``ceil(bytes / target_bytes)`` (from the folder listing); rows are spread
over that many writers per folder by their position, written to a staging
folder partitioned by source folder, and each rewritten folder is swapped in
whole, so the rows of a folder never change and a reader sees the old or
the new version of it.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dayport import fs


def data_files(spark: SparkSession, folder: str) -> list[fs.FileInfo]:
    return [
        f for f in fs.list_dir(spark, folder)
        if not f.is_dir and not f.path.rsplit("/", 1)[1].startswith(("_", "."))
    ]


def compact_folders(spark: SparkSession, folders: list[str], target_bytes: int, schema) -> dict[str, int]:
    """Rewrite each Parquet folder into at most ``ceil(bytes/target)`` files.

    Returns the file count written per folder.  Folders without rows keep
    one empty, readable file.
    """
    if not folders:
        return {}
    qualified = [fs.qualify(spark, f).rstrip("/") for f in folders]
    plan = {}
    for q in qualified:
        total = sum(f.length for f in data_files(spark, q))
        plan[q] = max(1, math.ceil(total / target_bytes))
    n_total = sum(plan.values())
    index = {q: i for i, q in enumerate(qualified)}
    folder_of = F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]*$", 1)
    # File paths are reported percent-encoded; map both spellings of a folder.
    spellings = {}
    for q in qualified:
        spellings[q] = index[q]
        spellings[fs.uri(spark, q).rstrip("/")] = index[q]
    folder_no = F.create_map(*[x for s, i in spellings.items() for x in (F.lit(s), F.lit(i))])[folder_of]
    files_of = F.create_map(*[x for q in qualified for x in (F.lit(index[q]), F.lit(plan[q]))])
    rows = (
        spark.read.schema(schema).parquet(*qualified)
        .withColumn("_folder", folder_no)
        .withColumn("_slot", F.pmod(F.monotonically_increasing_id(), files_of[F.col("_folder")]))
    )
    staged = fs.staging_sibling(qualified[0] + "-compaction")
    try:
        (
            rows.repartition(n_total, "_folder", "_slot")
            .drop("_slot")
            .write.partitionBy("_folder")
            .parquet(staged)
        )
        written = {}
        for q in qualified:
            part = f"{staged}/_folder={index[q]}"
            if not fs.exists(spark, part):
                spark.createDataFrame([], schema).coalesce(1).write.parquet(part)
            # Input bytes overstate the data when a folder held many tiny files
            # (per-file overhead); size again from what was written until the
            # folder meets its bound.  The file count drops on every round.
            for attempt in range(8):
                files = data_files(spark, part)
                wanted = max(1, math.ceil(sum(f.length for f in files) / target_bytes))
                if len(files) <= wanted + 1:
                    break
                again = f"{staged}/_again{attempt}={index[q]}"
                spark.read.schema(schema).parquet(part).repartition(min(wanted, len(files) - 1)).write.parquet(again)
                part = again
            else:
                raise RuntimeError(f"{q} still has {len(data_files(spark, part))} files; its previous version stays")
            written[q] = len(data_files(spark, part))
            fs.publish(spark, part, q)
    finally:
        fs.delete_own_staging(spark, staged)
    return written
