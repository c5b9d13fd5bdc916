"""Each building block of the export and delivery jobs as a job of its own.

The daily jobs compose a handful of blocks: a table scan, a day filter, the
date helpers, the Parquet and CSV sinks with their options, replacement and
delivery.  Running a block alone over the bookings table makes it easy to
check and to time in isolation.  Day-based blocks use the run date given
(the slice is the day before it).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayport.functions.days import (
    PARQUET_DAY_TEMPLATE,
    date_of_timestamp,
    dated_path_col,
    day_slice,
    previous_day,
    previous_day_col,
)
from dayport.operators.deliver import deliver_folder
from dayport.operators.export import at_least, read_csv_folder, write_capped_csv, write_parallel_csv, write_parquet_folder
from dayport.session import new_run_dir, pin_utc, read_table


def project_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All columns in source order, duplicate rows kept."""
    return read_table(spark, tables_dir, "bookings").select("*")


def filter_updated_day(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    pin_utc(spark)
    return day_slice(read_table(spark, tables_dir, "bookings"), "updated_at", previous_day(run_date))


def filter_created_day(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    pin_utc(spark)
    return day_slice(read_table(spark, tables_dir, "bookings"), "created_at", previous_day(run_date))


def date_of_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The creation date of every booking row (NULL stays NULL)."""
    return read_table(spark, tables_dir, "bookings").select(
        "booking_id", date_of_timestamp("created_at").alias("created_day")
    )


def previous_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day before each row's creation date, as a date."""
    return read_table(spark, tables_dir, "bookings").select(
        "booking_id", previous_day_col("created_at").alias("previous_day")
    )


def dated_path_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export folder name of every update day present."""
    prefix, suffix = PARQUET_DAY_TEMPLATE.split("{day}")
    return (
        read_table(spark, tables_dir, "bookings")
        .where(F.col("updated_at").isNotNull())
        .select(dated_path_col(prefix, F.to_date("updated_at"), suffix).alias("path"))
        .distinct()
    )


def export_parquet(spark: SparkSession, tables_dir: str, writers: int | None = None) -> DataFrame:
    """Round trip of bookings through a replaceable Parquet folder, by ``writers`` tasks at least."""
    dest = f"{new_run_dir(spark, 'export_parquet')}/bookings.parquet"
    bookings = read_table(spark, tables_dir, "bookings")
    write_parquet_folder(bookings if writers is None else at_least(bookings, writers), dest)
    return spark.read.parquet(dest)


def export_parallel(spark: SparkSession, tables_dir: str, writers: int = 4) -> DataFrame:
    """The same round trip written by ``writers`` parallel writers, or more if the table is large."""
    return export_parquet(spark, tables_dir, writers)


def _csv_round_trip(spark: SparkSession, df: DataFrame, name: str, **options) -> DataFrame:
    dest = f"{new_run_dir(spark, name)}/out"
    sep = options.get("sep", ",")
    extension = options.get("extension", "csv")
    write_capped_csv(df, dest, **options)
    return read_csv_folder(spark, dest, df.schema, sep=sep, extension=extension)


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of bookings through the CSV dialect."""
    pin_utc(spark)
    return _csv_round_trip(spark, read_table(spark, tables_dir, "bookings"), "export_csv")


def export_csv_header(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    """The day's slice read back through the header of its files."""
    pin_utc(spark)
    return _csv_round_trip(spark, filter_created_day(spark, tables_dir, run_date), "export_csv_header")


def export_csv_delimiter(spark: SparkSession, tables_dir: str, sep: str = ";") -> DataFrame:
    """Round trip of bookings with another field separator."""
    pin_utc(spark)
    return _csv_round_trip(spark, read_table(spark, tables_dir, "bookings"), "export_csv_delimiter", sep=sep)


def export_single_file(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    """The day's slice as one file (the cap is never reached)."""
    pin_utc(spark)
    day = filter_created_day(spark, tables_dir, run_date)
    return _csv_round_trip(spark, day, "export_single_file", writer_bytes=None)


def export_max_file_size(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None,
                         max_file_bytes: int = 65536) -> DataFrame:
    """The day's slice split into files of at most ``max_file_bytes``."""
    pin_utc(spark)
    return _csv_round_trip(
        spark, filter_created_day(spark, tables_dir, run_date), "export_max_file_size", max_file_bytes=max_file_bytes
    )


def export_extension(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None,
                     extension: str = "tsv") -> DataFrame:
    """The day's slice written with another file name extension."""
    pin_utc(spark)
    return _csv_round_trip(
        spark, filter_created_day(spark, tables_dir, run_date), "export_extension", extension=extension
    )


def export_replace(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    """All bookings exported to a folder, then the day's slice to the same one."""
    pin_utc(spark)
    bookings = read_table(spark, tables_dir, "bookings")
    dest = f"{new_run_dir(spark, 'export_replace')}/day"
    write_capped_csv(bookings, dest, max_file_bytes=1024 * 1024)
    write_capped_csv(filter_created_day(spark, tables_dir, run_date), dest)
    return read_csv_folder(spark, dest, bookings.schema)


def deliver_files(spark: SparkSession, tables_dir: str, writers: int = 4) -> DataFrame:
    """Export bookings as ``writers`` CSV files or more, deliver them, read the copies."""
    pin_utc(spark)
    bookings = read_table(spark, tables_dir, "bookings")
    root = new_run_dir(spark, "deliver_files")
    write_parallel_csv(at_least(bookings, writers, per_split=4), f"{root}/export")
    deliver_folder(spark, f"{root}/export", f"{root}/remote")
    return read_csv_folder(spark, f"{root}/remote", bookings.schema)


BOOKINGS_SQL = "SELECT * FROM bookings"

UPDATED_DAY_SQL = """
SELECT * FROM bookings
WHERE updated_at >= TIMESTAMP '2024-04-10 00:00:00' AND updated_at < TIMESTAMP '2024-04-11 00:00:00'
"""

CREATED_DAY_SQL = """
SELECT * FROM bookings
WHERE created_at >= TIMESTAMP '2024-04-10 00:00:00' AND created_at < TIMESTAMP '2024-04-11 00:00:00'
"""

DATE_OF_TIMESTAMP_SQL = "SELECT booking_id, CAST(created_at AS DATE) AS created_day FROM bookings"

PREVIOUS_DAY_SQL = "SELECT booking_id, CAST(created_at AS DATE) - 1 AS previous_day FROM bookings"

DATED_PATH_SQL = """
SELECT DISTINCT 'exported_data_' || strftime(updated_at, '%Y-%m-%d') || '.parquet' AS path
FROM bookings WHERE updated_at IS NOT NULL
"""
