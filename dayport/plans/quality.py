"""Data-quality reports on the warehouse source table before it is exported.

Rows no daily slice can select, rows that land on the wrong day, exact
duplicates left by repeated loads, the current version of each key, the
volume a daily export will carry, and rows that landed too late for their
day's export.

Reductions to one row per key use aggregations (``max_by`` over a struct
of the row), not windows: aggregations combine map-side, so a key or value
holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayport.session import pin_utc, read_table


def _micros(col: str):
    # timestamp_ntz is read as UTC wall-clock: cast under the pinned UTC zone.
    return F.unix_micros(F.col(col).cast("timestamp"))


def null_timestamps(bookings: DataFrame) -> DataFrame:
    """Rows whose created_at or updated_at is NULL, and which one is missing."""
    c, u = F.col("created_at").isNull(), F.col("updated_at").isNull()
    missing = F.when(c & u, "both").when(c, "created_at").when(u, "updated_at")
    return bookings.where(c | u).select("booking_id", missing.alias("missing"), "loaded_at")


def never_exported_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_timestamps(read_table(spark, tables_dir, "bookings"))


NEVER_EXPORTED_ROWS_SQL = """
SELECT booking_id,
  CASE WHEN created_at IS NULL AND updated_at IS NULL THEN 'both'
       WHEN created_at IS NULL THEN 'created_at' ELSE 'updated_at' END AS missing,
  loaded_at
FROM bookings WHERE created_at IS NULL OR updated_at IS NULL
"""


def changed_before_created(bookings: DataFrame) -> DataFrame:
    """Rows whose last change is recorded before their creation."""
    return bookings.where(F.col("updated_at") < F.col("created_at")).select(
        "booking_id",
        "created_at",
        "updated_at",
        (_micros("created_at") - _micros("updated_at")).alias("skew_us"),
    )


def timestamp_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return changed_before_created(read_table(spark, tables_dir, "bookings"))


TIMESTAMP_ANOMALIES_SQL = """
SELECT booking_id, created_at, updated_at, epoch_us(created_at) - epoch_us(updated_at) AS skew_us
FROM bookings WHERE updated_at < created_at
"""


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies."""
    cols = [f"`{c}`" for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicates(read_table(spark, tables_dir, "bookings"))


EXACT_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM bookings GROUP BY ALL HAVING count(*) >= 2
"""


def latest_versions(df: DataFrame, key: str, order_cols: list[str], count_versions: str | None = None) -> DataFrame:
    """One row per ``key``: the row greatest by ``order_cols`` (NULLs lowest).

    With ``count_versions`` a column of that name counts the distinct rows
    of each key (exact duplicates once).
    """
    cols = df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    # The whole row breaks remaining ties, so the choice is deterministic.
    rank = F.struct(
        *[x for c in order_cols for x in (F.col(c).isNotNull().alias(f"_{c}_set"), F.col(c))],
        row.alias("_tie"),
    )
    source = df.distinct() if count_versions else df
    aggs = [F.max_by(row, rank).alias("_row")]
    if count_versions:
        aggs.append(F.count(F.lit(1)).alias(count_versions))
    out = source.groupBy(key).agg(*aggs).select("_row.*", *([count_versions] if count_versions else []))
    return out


def latest_booking_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(
        read_table(spark, tables_dir, "bookings"), "booking_id", ["updated_at", "loaded_at"], "versions"
    )


LATEST_BOOKING_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bookings),
r AS (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST, loaded_at DESC,
          account_id DESC NULLS LAST, created_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST,
          currency DESC NULLS LAST, channel DESC NULLS LAST, guest_note DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY booking_id) AS versions FROM d)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""


def accounts_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of accounts: the latest version per account, deletes kept."""
    return latest_versions(read_table(spark, tables_dir, "accounts"), "account_id", ["updated_at"])


def slice_volume(bookings: DataFrame) -> DataFrame:
    """Rows the created-day and updated-day exports select, per calendar day.

    One scan: each row yields a "created" and an "updated" entry (dropped
    when its timestamp is NULL), and one aggregation counts both.
    """
    entries = F.array(
        F.struct(
            F.to_date("created_at").alias("day"),
            F.lit(1).alias("c"),
            F.lit(0).alias("u"),
            F.lit(None).cast("long").alias("bid"),
        ),
        F.struct(
            F.to_date("updated_at").alias("day"),
            F.lit(0).alias("c"),
            F.lit(1).alias("u"),
            F.col("booking_id").alias("bid"),
        ),
    )
    return (
        bookings.select(F.explode(entries).alias("e"))
        .select("e.*")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.sum("c").cast("long").alias("created_rows"),
            F.sum("u").cast("long").alias("updated_rows"),
            F.countDistinct("bid").alias("updated_bookings"),
        )
    )


def slice_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slice_volume(read_table(spark, tables_dir, "bookings"))


SLICE_VOLUME_BY_DAY_SQL = """
WITH c AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM bookings WHERE created_at IS NOT NULL GROUP BY 1),
u AS (SELECT CAST(updated_at AS DATE) AS day, count(*) AS n, count(DISTINCT booking_id) AS b
      FROM bookings WHERE updated_at IS NOT NULL GROUP BY 1)
SELECT coalesce(c.day, u.day) AS day, coalesce(c.n, 0) AS created_rows, coalesce(u.n, 0) AS updated_rows,
  coalesce(u.b, 0) AS updated_bookings
FROM c FULL OUTER JOIN u ON c.day = u.day
"""


def late_rows(bookings: DataFrame, runs: DataFrame, job_name: str = "csv_export_delivery",
              source_table: str = "public.bookings") -> DataFrame:
    """Rows that landed after the first good export of their creation day.

    The run side is one row per covered day (bounded by the calendar) and is
    broadcast, so a day holding most of the rows never meets in one task.
    """
    exports = (
        runs.where(
            (F.col("job_name") == job_name)
            & (F.col("source_table") == source_table)
            & (F.col("state") == "success")
        )
        .groupBy(F.col("logical_date").alias("created_day"))
        .agg(F.min("started_at").alias("export_started_at"))
    )
    return (
        bookings.where(F.col("created_at").isNotNull())
        .withColumn("created_day", F.to_date("created_at"))
        .join(F.broadcast(exports), "created_day")
        .where(F.col("loaded_at") > F.col("export_started_at"))
    )


def late_rows_missed_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows(
        read_table(spark, tables_dir, "bookings"), read_table(spark, tables_dir, "job_runs")
    ).select("booking_id", "created_day", "loaded_at", "export_started_at")


LATE_ROWS_MISSED_BY_EXPORT_SQL = """
WITH e AS (
  SELECT logical_date AS created_day, min(started_at) AS export_started_at FROM job_runs
  WHERE job_name = 'csv_export_delivery' AND source_table = 'public.bookings' AND state = 'success'
  GROUP BY logical_date)
SELECT b.booking_id, e.created_day, b.loaded_at, e.export_started_at
FROM bookings b JOIN e ON CAST(b.created_at AS DATE) = e.created_day
WHERE b.loaded_at > e.export_started_at
"""


def volume_anomalies(bookings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Days whose created-row count departs from its weekday's median.

    The baseline per ISO weekday is the median and the median absolute
    deviation over the whole history (robust z-score).  The series has one
    row per day, so the per-weekday medians are small exact aggregates.
    """
    series = (
        bookings.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("created_rows"))
        .withColumn("weekday", (F.weekday("day") + 1).cast("int"))
    )
    med = series.groupBy("weekday").agg(F.median("created_rows").alias("baseline"))
    dev = (
        series.join(med, "weekday")
        .withColumn("_absdev", F.abs(F.col("created_rows") - F.col("baseline")))
    )
    mad = dev.groupBy("weekday").agg(F.median("_absdev").alias("_mad"))
    score = F.when(
        F.col("_mad") != 0,
        (F.col("created_rows") - F.col("baseline")) / (F.lit(1.4826) * F.col("_mad")),
    )
    return (
        dev.join(mad, "weekday")
        .withColumn("score", score.cast("double"))
        .select(
            "day",
            "weekday",
            "created_rows",
            F.col("baseline").cast("double").alias("baseline"),
            "score",
            F.coalesce(F.abs(F.col("score")) > F.lit(threshold), F.lit(False)).alias("anomaly"),
        )
    )


def export_volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_anomalies(read_table(spark, tables_dir, "bookings"))


EXPORT_VOLUME_ANOMALY_SQL = """
WITH s AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS created_rows FROM bookings
           WHERE created_at IS NOT NULL GROUP BY 1),
w AS (SELECT *, isodow(day)::INTEGER AS weekday FROM s),
m AS (SELECT weekday, median(created_rows) AS baseline FROM w GROUP BY weekday),
d AS (SELECT w.*, m.baseline, abs(w.created_rows - m.baseline) AS absdev FROM w JOIN m USING (weekday)),
mad AS (SELECT weekday, median(absdev) AS mad FROM d GROUP BY weekday)
SELECT day, weekday, created_rows, baseline::DOUBLE AS baseline,
  CASE WHEN mad <> 0 THEN (created_rows - baseline) / (1.4826 * mad) END AS score,
  coalesce(abs(CASE WHEN mad <> 0 THEN (created_rows - baseline) / (1.4826 * mad) END) > 3.5, false) AS anomaly
FROM d JOIN mad USING (weekday)
"""
