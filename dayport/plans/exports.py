"""Daily export jobs over the warehouse tables.

Each job reads its source table from a folder of Parquet tables, slices one
calendar day (or a range of days) and writes a replaceable folder per day.
The returned DataFrame reads back what was written, so callers (and tests)
see exactly the published output.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayport import fs
from dayport.functions.days import (
    PARQUET_DAY_TEMPLATE,
    day_range,
    day_slice,
    dated_name,
    previous_day,
)
from dayport.functions.typemap import exact_cast
from dayport.operators.export import write_parquet_folder
from dayport.session import new_run_dir, pin_utc, read_table
from dayport.sources.files import escape_glob
from dayport.sources.tables import quote_ident


def export_parquet_day(
    df: DataFrame,
    ts_col: str,
    day: str | dt.date,
    root: str,
    writers: int | None = None,
    template: str = PARQUET_DAY_TEMPLATE,
) -> str:
    """Write the rows of ``df`` whose ``ts_col`` falls on ``day`` as Parquet.

    The folder ``<root>/exported_data_<day>.parquet`` is replaced as a whole,
    also when the slice is empty; other days' folders are not touched.
    """
    dest = f"{root.rstrip('/')}/{dated_name(template, day)}"
    return write_parquet_folder(day_slice(df, ts_col, day), dest, writers, rebalance=writers is None)


def daily_parquet_export_run(
    df: DataFrame,
    root: str,
    run_date: str | dt.date | None = None,
    ts_col: str = "updated_at",
    writers: int | None = None,
) -> str:
    """Export the day before ``run_date`` (default: today in UTC)."""
    return export_parquet_day(df, ts_col, previous_day(run_date), root, writers)


def daily_parquet_export(
    spark: SparkSession,
    tables_dir: str,
    run_date: str | dt.date | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Export bookings last updated the day before ``run_date`` as Parquet.

    Returns the rows read back from ``exported_data_<day>.parquet``.
    """
    pin_utc(spark)
    root = out_root or new_run_dir(spark, "daily_parquet_export")
    path = daily_parquet_export_run(read_table(spark, tables_dir, "bookings"), root, run_date)
    return spark.read.parquet(path)


DAILY_PARQUET_EXPORT_SQL = """
SELECT * FROM bookings
WHERE updated_at >= TIMESTAMP '2024-04-10 00:00:00' AND updated_at < TIMESTAMP '2024-04-11 00:00:00'
"""

DAILY_ACCOUNTS_PARQUET_EXPORT_SQL = """
SELECT * FROM accounts
WHERE updated_at >= TIMESTAMP '2024-04-10 00:00:00' AND updated_at < TIMESTAMP '2024-04-11 00:00:00'
"""

RANGE_EXPORT_BY_DAY_SQL = """
SELECT CAST(updated_at AS DATE) AS export_day, * FROM bookings
WHERE updated_at >= TIMESTAMP '2024-04-01 00:00:00' AND updated_at < TIMESTAMP '2024-05-01 00:00:00'
"""

BACKFILL_MISSED_DAYS_SQL = """
WITH r AS (SELECT * FROM job_runs WHERE job_name = 'parquet_unload' AND source_table = 'public.bookings'),
cal AS (SELECT unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY))::DATE AS d FROM r),
missed AS (SELECT d FROM cal WHERE d NOT IN (SELECT logical_date FROM r WHERE state = 'success'))
SELECT m.d AS export_day, b.* FROM missed m JOIN bookings b ON CAST(b.updated_at AS DATE) = m.d
"""

FULL_SNAPSHOT_EXPORT_SQL = "SELECT * FROM bookings"


def daily_accounts_parquet_export(
    spark: SparkSession,
    tables_dir: str,
    run_date: str | dt.date | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Export accounts changed the day before ``run_date``, nested columns intact."""
    pin_utc(spark)
    root = out_root or new_run_dir(spark, "daily_accounts_parquet_export")
    path = daily_parquet_export_run(read_table(spark, tables_dir, "accounts"), root, run_date)
    return spark.read.parquet(path)


def read_day_folders(spark: SparkSession, root: str, days: list[dt.date], schema) -> DataFrame:
    """The given days' export folders in one scan, with ``export_day`` (from the folder's name) first."""
    if not days:
        return spark.createDataFrame([], T.StructType([T.StructField("export_day", T.DateType()), *schema.fields]))
    paths = [escape_glob(f"{root.rstrip('/')}/{dated_name(PARQUET_DAY_TEMPLATE, d)}") for d in days]
    return spark.read.schema(schema).parquet(*paths).select(_folder_day().alias("export_day"), "*")


def _folder_day() -> Column:
    """The day in the name of the folder that a row's file lies in."""
    return F.to_date(F.regexp_extract("_metadata.file_path", r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*/[^/]*$", 1))


def read_across_schemas(spark: SparkSession, root: str, days: list[dt.date], schema: T.StructType) -> DataFrame:
    """Like :func:`read_day_folders`, for folders whose columns or types changed over time.

    Columns are matched by name.  One that a folder lacks is NULL there, and one
    that ``schema`` lacks is passed over.  A stored value that doesn't fit today's
    type exactly fails the job.  Folders with the same columns are read in one scan.
    """
    paths = [escape_glob(f"{root.rstrip('/')}/{dated_name(PARQUET_DAY_TEMPLATE, d)}") for d in days]
    with ThreadPoolExecutor(8) as pool:  # a file's footer for each day
        schemas = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    alike: dict[str, list[int]] = {}
    for i, stored in enumerate(schemas):
        alike.setdefault(stored.json(), []).append(i)
    found = read_day_folders(spark, root, [], schema)
    for members in alike.values():
        stored = schemas[members[0]]
        has = {field.name: field.dataType for field in stored}
        columns = [
            (exact_cast(F.col(quote_ident(f.name)), has[f.name], f.dataType, f.name) if f.name in has else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema
        ]
        rows = spark.read.schema(stored).parquet(*[paths[i] for i in members])
        found = found.unionByName(rows.select(_folder_day().alias("export_day"), *columns))
    return found


def export_day_range(
    df: DataFrame,
    ts_col: str,
    days: list[dt.date],
    root: str,
) -> list[str]:
    """Export several days in one job: one replaceable folder per day.

    The source is scanned once: the rows of all requested days are written
    in one pass partitioned by day into a staging folder, then each day's
    sub-folder is published on its own.  Days without rows get an empty,
    readable folder.  The write is rebalanced by day, so file sizes follow
    the adaptive advisory size instead of the source's layout.
    """
    spark = df.sparkSession
    if not days:
        return []
    lo, hi = min(days), max(days)
    wanted = [d.isoformat() for d in days]
    type_name = df.schema[ts_col].dataType.simpleString()
    cond = (F.col(ts_col) >= F.lit(lo).cast(type_name)) & (
        F.col(ts_col) < F.lit(hi + dt.timedelta(days=1)).cast(type_name)
    )
    day_col = F.date_format(F.to_date(F.col(ts_col)), "yyyy-MM-dd")
    staged = fs.staging_sibling(f"{root.rstrip('/')}/range")
    try:
        (
            df.where(cond)
            .withColumn("_day", day_col)
            .where(F.col("_day").isin(wanted))
            # Rebalanced by day: adaptive execution sizes each day's writers
            # and splits a day that holds most of the rows.
            .hint("rebalance", "_day")
            .write.partitionBy("_day")
            .parquet(staged)
        )
        empty = spark.createDataFrame([], df.schema)
        paths = []
        for d in days:
            src = f"{staged}/_day={d.isoformat()}"
            dest = f"{root.rstrip('/')}/{dated_name(PARQUET_DAY_TEMPLATE, d)}"
            if fs.exists(spark, src):
                fs.publish(spark, src, dest)
            else:
                write_parquet_folder(empty.coalesce(1), dest, writers=1)
            paths.append(dest)
    finally:
        fs.delete_own_staging(spark, staged)
    return paths


def range_export_by_day(
    spark: SparkSession,
    tables_dir: str,
    first_day: str | dt.date,
    last_day: str | dt.date,
    out_root: str | None = None,
) -> DataFrame:
    """Export every day from ``first_day`` to ``last_day`` by update day."""
    pin_utc(spark)
    bookings = read_table(spark, tables_dir, "bookings")
    root = out_root or new_run_dir(spark, "range_export_by_day")
    days = day_range(first_day, last_day)
    export_day_range(bookings, "updated_at", days, root)
    return read_day_folders(spark, root, days, bookings.schema)


def missed_days(runs: DataFrame, job_name: str, source_table: str) -> DataFrame:
    """Days between the first and last run of a job with no successful run."""
    mine = runs.where((F.col("job_name") == job_name) & (F.col("source_table") == source_table))
    bounds = mine.agg(F.min("logical_date").alias("lo"), F.max("logical_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    ok = mine.where(F.col("state") == "success").select(F.col("logical_date").alias("day"))
    return days.join(ok, "day", "left_anti")


def backfill_missed_days(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
) -> DataFrame:
    """Export every day the daily Parquet export of bookings missed.

    Missed days come from the run history; the days are exported in one
    pass over bookings, each into its own replaceable folder.
    """
    pin_utc(spark)
    runs = read_table(spark, tables_dir, "job_runs")
    bookings = read_table(spark, tables_dir, "bookings")
    # One row per day of the run history's span: bounded by its length.
    days = sorted(
        r.day for r in missed_days(runs, "parquet_unload", "public.bookings").collect()
    )
    root = out_root or new_run_dir(spark, "backfill_missed_days")
    export_day_range(bookings, "updated_at", days, root)
    return read_day_folders(spark, root, days, bookings.schema)


def full_snapshot_export(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    writers: int | None = None,
) -> DataFrame:
    """Export all of bookings as Parquet into one replaceable snapshot folder."""
    pin_utc(spark)
    root = out_root or new_run_dir(spark, "full_snapshot_export")
    dest = f"{root}/bookings_snapshot.parquet"
    write_parquet_folder(read_table(spark, tables_dir, "bookings"), dest, writers)
    return spark.read.parquet(dest)

