"""Object-store housekeeping over a bucket listing table.

The listing (``landed_objects``: object_key, bucket, size_bytes,
last_modified, etag, storage_class) is an ordinary table, so listing,
usage roll-ups, cleanup candidates and duplicate detection are plain
aggregations: partial (map-side) aggregation keeps hot folders cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayport.functions import keys
from dayport.session import pin_utc, read_table

EXPORT_BUCKET = "lakeside-exports"
CSV_EXPORT_ROOT = "lakeside-exports/data_directory/"
LANDING_ROOT = "lakeside-landing/incoming/"


def list_objects(objects: DataFrame, prefix: str) -> DataFrame:
    """Objects whose key starts with ``prefix`` (literally), with their sizes."""
    return objects.where(keys.has_prefix("object_key", prefix)).select("object_key", "size_bytes")


def list_export_files(spark: SparkSession, tables_dir: str, prefix: str) -> DataFrame:
    """The listing of every stored object under a literal key prefix."""
    return list_objects(read_table(spark, tables_dir, "landed_objects"), prefix)


LIST_EXPORT_FILES_SQL = """
SELECT object_key, size_bytes FROM landed_objects
WHERE starts_with(object_key, 'lakeside-exports/data_directory/2024-04-10/')
"""


def orphaned_objects(objects: DataFrame, bucket: str = EXPORT_BUCKET) -> DataFrame:
    """Leftovers of failed or abandoned writes, with the first matching reason.

    Temporary-folder contents, ``.tmp`` files, and zero-byte files that are
    neither folder markers nor success markers.
    """
    key = F.col("object_key")
    reason = (
        F.when(key.contains("/_temporary/"), "temporary")
        .when(key.endswith(".tmp"), "tmp_file")
        .when(
            (F.col("size_bytes") == 0) & ~key.endswith("/") & ~key.endswith("/_SUCCESS"),
            "empty_file",
        )
    )
    return (
        objects.where(F.col("bucket") == bucket)
        .select("object_key", "size_bytes", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def orphaned_temporary_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphaned_objects(read_table(spark, tables_dir, "landed_objects"))


ORPHANED_TEMPORARY_OBJECTS_SQL = """
SELECT object_key, size_bytes,
  CASE WHEN contains(object_key, '/_temporary/') THEN 'temporary'
       WHEN ends_with(object_key, '.tmp') THEN 'tmp_file'
       ELSE 'empty_file' END AS reason
FROM landed_objects
WHERE bucket = 'lakeside-exports'
  AND (contains(object_key, '/_temporary/') OR ends_with(object_key, '.tmp')
       OR (size_bytes = 0 AND NOT ends_with(object_key, '/') AND NOT ends_with(object_key, '/_SUCCESS')))
"""


def stale_objects(objects: DataFrame, runs: DataFrame, root: str = CSV_EXPORT_ROOT,
                  job_name: str = "csv_export_delivery") -> DataFrame:
    """Objects of a day's export folder older than that day's latest good run."""
    latest = (
        runs.where((F.col("job_name") == job_name) & (F.col("state") == "success"))
        .groupBy(F.col("logical_date").alias("export_day"))
        .agg(F.max("started_at").alias("run_started_at"))
    )
    dated = objects.where(keys.has_prefix("object_key", root)).select(
        "object_key", keys.day_folder("object_key", root).alias("export_day"), "last_modified"
    )
    # One row per covered day: bounded by the calendar, so broadcast.
    return (
        dated.join(F.broadcast(latest), "export_day")
        .where(F.col("last_modified") < F.col("run_started_at"))
        .select("object_key", "export_day", "last_modified", "run_started_at")
    )


def stale_export_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return stale_objects(
        read_table(spark, tables_dir, "landed_objects"), read_table(spark, tables_dir, "job_runs")
    )


STALE_EXPORT_OBJECTS_SQL = """
WITH runs AS (
  SELECT logical_date AS export_day, max(started_at) AS run_started_at FROM job_runs
  WHERE job_name = 'csv_export_delivery' AND state = 'success' GROUP BY logical_date)
SELECT o.object_key, r.export_day, o.last_modified, r.run_started_at
FROM landed_objects o JOIN runs r
  ON starts_with(o.object_key, 'lakeside-exports/data_directory/' || strftime(r.export_day, '%Y-%m-%d') || '/')
WHERE o.last_modified < r.run_started_at
"""


def storage_usage(objects: DataFrame) -> DataFrame:
    """Objects, bytes and zero-byte objects per bucket, top folder and day."""
    return (
        objects.select(
            "bucket",
            keys.bucket_area("object_key").alias("area"),
            keys.first_day_in_key("object_key").alias("day"),
            "size_bytes",
        )
        .groupBy("bucket", "area", "day")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size_bytes").cast("long").alias("bytes"),
            F.count_if(F.col("size_bytes") == 0).cast("long").alias("zero_byte"),
        )
    )


def storage_usage_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage_usage(read_table(spark, tables_dir, "landed_objects"))


STORAGE_USAGE_BY_PREFIX_SQL = r"""
WITH t AS (
  SELECT bucket,
    split_part(substr(object_key, strpos(object_key, '/') + 1), '/', 1) AS area,
    try_strptime(replace(nullif(regexp_extract(object_key, '(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2})', 1), ''), '/', '-'), '%Y-%m-%d')::DATE AS day,
    size_bytes
  FROM landed_objects)
SELECT bucket, area, day, count(*) AS objects, sum(size_bytes)::BIGINT AS bytes,
  count(*) FILTER (WHERE size_bytes = 0) AS zero_byte
FROM t GROUP BY bucket, area, day
"""


def prefix_tree(objects: DataFrame) -> DataFrame:
    """Objects and bytes rolled up to every folder level of every key."""
    return (
        objects.select(F.explode(keys.folders_of("object_key")).alias("folder"), "size_bytes")
        .groupBy("folder")
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").cast("long").alias("bytes"))
        .select(
            "folder",
            (F.size(F.split("folder", "/", -1)) - 1).cast("int").alias("depth"),
            "objects",
            "bytes",
        )
    )


def prefix_tree_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prefix_tree(read_table(spark, tables_dir, "landed_objects"))


PREFIX_TREE_USAGE_SQL = """
WITH RECURSIVE levels(object_key, size_bytes, n, i) AS (
  SELECT object_key, size_bytes,
    length(object_key) - length(replace(object_key, '/', '')) - CASE WHEN ends_with(object_key, '/') THEN 1 ELSE 0 END,
    1
  FROM landed_objects
  UNION ALL SELECT object_key, size_bytes, n, i + 1 FROM levels WHERE i < n),
f AS (
  SELECT array_to_string(string_split(object_key, '/')[1:i], '/') || '/' AS folder, size_bytes
  FROM levels WHERE n >= 1)
SELECT folder, (length(folder) - length(replace(folder, '/', '')))::INTEGER AS depth,
  count(*) AS objects, sum(size_bytes)::BIGINT AS bytes
FROM f GROUP BY folder
"""


def resent_objects(objects: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Objects whose content (equal etag and size) repeats an earlier object.

    The original of each content group is found by aggregation (skew-safe:
    a group holding a third of all objects, such as the zero-byte group, is
    combined map-side), then joined back to name the copies.
    """
    landed = objects.where(keys.has_prefix("object_key", root)).select(
        "object_key", "etag", "size_bytes", "last_modified"
    )
    originals = (
        landed.groupBy("etag", "size_bytes")
        .agg(
            F.count(F.lit(1)).alias("_members"),
            F.min(F.struct("last_modified", "object_key")).alias("_first"),
        )
        .where(F.col("_members") > 1)
        .select("etag", "size_bytes", F.col("_first.object_key").alias("original_key"))
    )
    # One small row per repeated content: Spark broadcasts it when its bytes
    # allow, and else splits a content that a third of all objects share.
    return (
        landed.join(originals, ["etag", "size_bytes"])
        .where(F.col("object_key") != F.col("original_key"))
        .select("object_key", "original_key", "etag")
    )


def resent_object_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_objects(read_table(spark, tables_dir, "landed_objects"))


RESENT_OBJECT_DETECTION_SQL = """
WITH l AS (SELECT * FROM landed_objects WHERE starts_with(object_key, 'lakeside-landing/incoming/')),
r AS (SELECT object_key, etag,
        first_value(object_key) OVER (PARTITION BY etag, size_bytes
          ORDER BY last_modified, object_key) AS original_key
      FROM l)
SELECT object_key, original_key, etag FROM r WHERE object_key <> original_key
"""
