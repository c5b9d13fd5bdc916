"""A mirror of bookings kept current by merging each day's updated slice.

Starting from an empty mirror, each day's slice (rows updated that day) is
merged in order: per booking_id the row with the latest ``updated_at`` (ties:
latest ``loaded_at``) wins; rows with a NULL ``updated_at`` never enter.
Each merge writes only that day's changes (merge-on-read, see
:mod:`dayport.operators.merge`), so its cost follows the day, not the
mirror; re-applying a day replaces its own delta and changes nothing.  A
run over many days scans the source once: all days' slices are written in
one pass and then merged day by day, in order, by renaming each day's
folder into place.  The mirror is folded at the end of the run, and every
``fold_every`` days if by then the new days hold as much as the base.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayport import fs
from dayport.functions.days import day_range, day_slice
from dayport.operators.merge import adopt_delta, fold, fold_due, read_current, write_delta
from dayport.session import new_run_dir, pin_utc, read_table

KEY = "booking_id"
ORDER = ["updated_at", "loaded_at"]


def merge_day(spark: SparkSession, mirror: str, source: DataFrame, day: dt.date,
              own: set[str] | None = None) -> str:
    """Merge one day's updated slice of ``source`` into the mirror.

    A day's slice is written as it is (one scan, no shuffle); the per-key
    reduction happens when the mirror is read or folded.
    """
    return write_delta(
        spark, mirror, day_slice(source, "updated_at", day), KEY, ORDER, f"day={day.isoformat()}", source.schema, own,
        reduce=False,
    )


def read_mirror(spark: SparkSession, mirror: str, schema) -> DataFrame:
    return read_current(spark, mirror, schema, KEY, ORDER)


def merge_days(spark: SparkSession, mirror: str, source: DataFrame, days: list[dt.date],
               fold_every: int = 32, own: set[str] | None = None) -> None:
    """Merge many days in order, scanning the source once.

    All days' slices are written in one pass, partitioned by update day
    (rebalanced, so a heavy day is split over writers); then each day's
    folder is merged in turn as that day's delta -- a rename, not a rewrite.
    Days without rows add no delta.
    """
    if not days:
        return
    lo, hi = min(days), max(days)
    wanted = [d.isoformat() for d in days]
    stage = fs.staging_sibling(f"{mirror.rstrip('/')}/days")
    try:
        (
            source.where(
                (F.col("updated_at") >= F.lit(lo).cast("timestamp_ntz"))
                & (F.col("updated_at") < F.lit(hi + dt.timedelta(days=1)).cast("timestamp_ntz"))
            )
            .withColumn("_day", F.date_format(F.to_date("updated_at"), "yyyy-MM-dd"))
            .where(F.col("_day").isin(wanted))
            .hint("rebalance", "_day")
            .write.partitionBy("_day")
            .parquet(stage)
        )
        for i, day in enumerate(sorted(days), start=1):
            folder = f"{stage}/_day={day.isoformat()}"
            if fs.exists(spark, folder):
                adopt_delta(spark, mirror, folder, f"day={day.isoformat()}", own)
            if i % fold_every == 0 and fold_due(spark, mirror):
                fold(spark, mirror, source.schema, KEY, ORDER, own)
    finally:
        fs.delete_own_staging(spark, stage)


def booking_mirror_upsert(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                          fold_every: int = 32) -> DataFrame:
    """Build the mirror day by day from the first to the last update day."""
    pin_utc(spark)
    bookings = read_table(spark, tables_dir, "bookings")
    bounds = bookings.agg(F.min(F.to_date("updated_at")), F.max(F.to_date("updated_at"))).first()
    mirror = f"{out_root or new_run_dir(spark, 'booking_mirror')}/mirror"
    own: set[str] = set()
    if bounds[0] is not None:
        merge_days(spark, mirror, bookings, day_range(bounds[0], bounds[1]), fold_every, own)
        fold(spark, mirror, bookings.schema, KEY, ORDER, own)
    return read_mirror(spark, mirror, bookings.schema)


BOOKING_MIRROR_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC, loaded_at DESC,
    account_id DESC NULLS LAST, created_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST,
    currency DESC NULLS LAST, channel DESC NULLS LAST, guest_note DESC NULLS LAST) AS rn
  FROM bookings WHERE updated_at IS NOT NULL)
WHERE rn = 1
"""
