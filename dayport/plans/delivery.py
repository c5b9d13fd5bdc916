"""Delivery analytics over the export listing and the delivery-attempt log.

Which export files reached the file server intact, which destination paths
were overwritten by several files, how much effort each export day took
and how late its last file arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayport.functions import keys
from dayport.session import pin_utc, read_table

CSV_EXPORT_ROOT = "lakeside-exports/data_directory/"
DAY_SEGMENT = "data_directory/"


def export_files(objects: DataFrame, root: str = CSV_EXPORT_ROOT) -> DataFrame:
    """CSV export files: under ``root``, ending in .csv, not in _temporary."""
    key = F.col("object_key")
    return objects.where(
        keys.has_prefix(key, root) & key.endswith(".csv") & ~key.contains("/_temporary/")
    )


def reconcile(objects: DataFrame, attempts: DataFrame) -> DataFrame:
    """One status per export file: delivered, short, failed or never_attempted."""
    files = export_files(objects).select("object_key", "size_bytes")
    # Attempts are first reduced per (file, outcome is ok, bytes sent), map-side,
    # so a file with very many retries reaches the join as a few rows.
    tries = attempts.groupBy(
        "object_key", (F.col("outcome") == F.lit("ok")).alias("_ok"), "bytes_sent"
    ).agg(F.count("attempt_id").alias("_n"), F.max("started_at").alias("_last"))
    joined = files.join(tries, "object_key", "left")
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    intact = ok & (F.col("bytes_sent") == F.col("size_bytes"))
    short = ok & (F.col("bytes_sent") != F.col("size_bytes"))
    per_file = joined.groupBy("object_key", "size_bytes").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.bool_or(intact), F.lit(False)).alias("_intact"),
        F.coalesce(F.bool_or(short), F.lit(False)).alias("_short"),
        F.max("_last").alias("last_attempt_at"),
    )
    status = (
        F.when(F.col("_intact"), "delivered")
        .when(F.col("_short"), "short")
        .when(F.col("attempts") > 0, "failed")
        .otherwise("never_attempted")
    )
    return per_file.select(
        "object_key", "size_bytes", "attempts", status.alias("status"), "last_attempt_at"
    )


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return reconcile(
        read_table(spark, tables_dir, "landed_objects"),
        read_table(spark, tables_dir, "delivery_attempts"),
    )


_EXPORT_FILES_SQL = """
  SELECT object_key, size_bytes, last_modified FROM landed_objects
  WHERE starts_with(object_key, 'lakeside-exports/data_directory/')
    AND ends_with(object_key, '.csv') AND NOT contains(object_key, '/_temporary/')"""

DELIVERY_RECONCILIATION_SQL = f"""
WITH f AS ({_EXPORT_FILES_SQL}),
j AS (
  SELECT f.object_key, f.size_bytes, a.attempt_id, a.started_at,
    coalesce(a.outcome = 'ok' AND a.bytes_sent = f.size_bytes, false) AS intact,
    coalesce(a.outcome = 'ok' AND a.bytes_sent <> f.size_bytes, false) AS short
  FROM f LEFT JOIN delivery_attempts a USING (object_key))
SELECT object_key, size_bytes, count(attempt_id) AS attempts,
  CASE WHEN bool_or(intact) THEN 'delivered' WHEN bool_or(short) THEN 'short'
       WHEN count(attempt_id) > 0 THEN 'failed' ELSE 'never_attempted' END AS status,
  max(started_at) AS last_attempt_at
FROM j GROUP BY object_key, size_bytes
"""


def path_collisions(attempts: DataFrame) -> DataFrame:
    """Remote paths written by two or more export files, and the survivor.

    The survivor is the file of the ok attempt that finished last (NULL
    finish ranks lowest; ties go to the greatest attempt id).
    """
    ok = attempts.where(F.col("outcome") == F.lit("ok"))
    rank = F.struct(
        F.col("finished_at").isNotNull().alias("has_end"),
        F.col("finished_at"),
        F.col("attempt_id"),
    )
    return (
        ok.groupBy("remote_path")
        .agg(
            F.countDistinct("object_key").alias("writers"),
            F.max_by("object_key", rank).alias("survivor"),
        )
        .where(F.col("writers") >= 2)
    )


def remote_path_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_collisions(read_table(spark, tables_dir, "delivery_attempts"))


REMOTE_PATH_COLLISIONS_SQL = """
WITH ok AS (SELECT * FROM delivery_attempts WHERE outcome = 'ok'),
ranked AS (
  SELECT remote_path, object_key,
    row_number() OVER (PARTITION BY remote_path
      ORDER BY finished_at DESC NULLS LAST, attempt_id DESC) AS rn
  FROM ok)
SELECT remote_path, count(DISTINCT object_key) AS writers,
  max(object_key) FILTER (WHERE rn = 1) AS survivor
FROM ranked GROUP BY remote_path HAVING count(DISTINCT object_key) >= 2
"""


def retry_stats(attempts: DataFrame) -> DataFrame:
    """Attempts, files, outcomes, lost attempts and bytes per export day."""
    outcome = F.col("outcome")
    return (
        attempts.withColumn("export_day", keys.day_after_segment("object_key", DAY_SEGMENT))
        .where(F.col("export_day").isNotNull())
        .groupBy("export_day")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.countDistinct("object_key").alias("files"),
            F.count_if(outcome == "ok").cast("long").alias("ok"),
            F.count_if(outcome == "failed").cast("long").alias("failed"),
            F.count_if(outcome == "timeout").cast("long").alias("timeout"),
            F.count_if(outcome.isNull()).cast("long").alias("lost"),
            F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("long").alias("bytes_sent"),
        )
    )


def delivery_retry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retry_stats(read_table(spark, tables_dir, "delivery_attempts"))


DELIVERY_RETRY_STATS_SQL = r"""
WITH a AS (
  SELECT *, try_strptime(nullif(regexp_extract(object_key, 'data_directory/(\d{4}-\d{2}-\d{2})', 1), ''), '%Y-%m-%d')::DATE AS export_day
  FROM delivery_attempts)
SELECT export_day, count(*) AS attempts, count(DISTINCT object_key) AS files,
  count(*) FILTER (WHERE outcome = 'ok') AS ok,
  count(*) FILTER (WHERE outcome = 'failed') AS failed,
  count(*) FILTER (WHERE outcome = 'timeout') AS timeout,
  count(*) FILTER (WHERE outcome IS NULL) AS lost,
  coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent
FROM a WHERE export_day IS NOT NULL GROUP BY export_day
"""


def latency_by_day(objects: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per export day: files, delivered files and seconds until the last arrived."""
    files = export_files(objects).select(
        "object_key",
        "size_bytes",
        "last_modified",
        keys.day_after_segment("object_key", DAY_SEGMENT).alias("export_day"),
    ).where(F.col("export_day").isNotNull())
    good = (
        attempts.where(F.col("outcome") == F.lit("ok"))
        .groupBy("object_key", "bytes_sent")
        .agg(F.min("finished_at").alias("finished_at"))
    )
    delivered_at = (
        files.join(good, "object_key")
        .where(F.col("bytes_sent") == F.col("size_bytes"))
        .groupBy("object_key")
        .agg(F.min("finished_at").alias("delivered_at"))
    )
    per_file = files.join(delivered_at, "object_key", "left")
    per_day = per_file.groupBy("export_day").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("delivered_at").alias("delivered"),
        F.min("last_modified").alias("first_written"),
        F.max("delivered_at").alias("last_delivered"),
    )
    seconds = (F.unix_micros("last_delivered") - F.unix_micros("first_written")) / F.lit(1e6)
    return per_day.withColumn(
        "latency_s",
        F.when(F.col("delivered") == F.col("files"), seconds.cast("double")),
    ).select("export_day", "files", "delivered", "first_written", "last_delivered", "latency_s")


def delivery_latency_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return latency_by_day(
        read_table(spark, tables_dir, "landed_objects"),
        read_table(spark, tables_dir, "delivery_attempts"),
    )


DELIVERY_LATENCY_BY_DAY_SQL = rf"""
WITH f AS (
  SELECT *, try_strptime(nullif(regexp_extract(object_key, 'data_directory/(\d{{4}}-\d{{2}}-\d{{2}})', 1), ''), '%Y-%m-%d')::DATE AS export_day
  FROM ({_EXPORT_FILES_SQL})),
d AS (
  SELECT f.object_key, min(a.finished_at) AS delivered_at
  FROM f JOIN delivery_attempts a USING (object_key)
  WHERE a.outcome = 'ok' AND a.bytes_sent = f.size_bytes GROUP BY f.object_key),
g AS (
  SELECT export_day, count(*) AS files, count(delivered_at) AS delivered,
    min(last_modified) AS first_written, max(delivered_at) AS last_delivered
  FROM f LEFT JOIN d USING (object_key) WHERE export_day IS NOT NULL GROUP BY export_day)
SELECT export_day, files, delivered, first_written, last_delivered,
  CASE WHEN delivered = files THEN (epoch_us(last_delivered) - epoch_us(first_written)) / 1e6 END AS latency_s
FROM g
"""


def manifest_differences(manifest: DataFrame, delivered: DataFrame, folder: str = "data_directory") -> DataFrame:
    """Files of delivered day folders that don't match what the day's export wrote.

    ``manifest`` lists export_day, file_name, size_bytes and md5; ``delivered`` what
    the file server holds (remote_path, size_bytes, md5).  Only folders of days in the manifest are looked at.
    Names compare exactly, digests without regard to case; one that the server didn't tell differs from nothing.
    """
    path = F.regexp_extract("remote_path", rf"(?s)^\Q{folder}\E/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/(.*)$", 1)
    held = delivered.withColumn("export_day", path.try_cast("date")).select(
        "export_day",
        F.expr(f"substring(remote_path, {len(folder) + 13})").alias("file_name"),
        F.col("size_bytes").alias("delivered_bytes"),
        F.lower("md5").alias("delivered_md5"),
    )
    held = held.join(manifest.select("export_day").distinct(), "export_day", "left_semi")
    wanted = manifest.select(
        "export_day", "file_name", F.col("size_bytes").alias("expected_bytes"), F.lower("md5").alias("expected_md5")
    )
    differs = (F.col("expected_bytes") != F.col("delivered_bytes")) | F.coalesce(
        F.col("expected_md5") != F.col("delivered_md5"), F.lit(False)
    )
    finding = (
        F.when(F.col("delivered_bytes").isNull(), "missing").when(F.col("expected_bytes").isNull(), "extra").when(differs, "different")
    )
    both = wanted.join(held, ["export_day", "file_name"], "full").withColumn("finding", finding)
    return both.where("finding IS NOT NULL").select("export_day", "file_name", "finding", "expected_bytes", "delivered_bytes")


def delivery_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, extra and differing files of every delivered day folder."""
    return manifest_differences(read_table(spark, tables_dir, "export_manifests"), read_table(spark, tables_dir, "delivered_files"))


#: What delivery_manifest_check returns.
DELIVERY_MANIFEST_CHECK_SQL = r"""
WITH days AS (SELECT DISTINCT export_day, 'data_directory/' || CAST(export_day AS VARCHAR) || '/' AS folder FROM export_manifests),
d AS (SELECT export_day, substr(remote_path, length(folder) + 1) AS file_name, size_bytes, lower(md5) AS md5
      FROM delivered_files JOIN days ON starts_with(remote_path, folder))
SELECT export_day, file_name,
       CASE WHEN d.size_bytes IS NULL THEN 'missing' WHEN m.size_bytes IS NULL THEN 'extra' ELSE 'different' END AS finding,
       m.size_bytes AS expected_bytes, d.size_bytes AS delivered_bytes
FROM export_manifests m FULL JOIN d USING (export_day, file_name)
WHERE m.size_bytes IS NULL OR d.size_bytes IS NULL OR m.size_bytes <> d.size_bytes OR coalesce(lower(m.md5) <> d.md5, false)
"""
