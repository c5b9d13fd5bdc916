"""Scheduler run-history reports: freshness, missed days, run durations.

``job_runs`` holds one row per run attempt of a daily or on-demand job
(logical_date is the day the run covers).  These reports tell which days a
backfill must cover and how long runs take.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayport.functions.days import as_date
from dayport.session import pin_utc, read_table

DAILY_JOBS = ("parquet_unload", "csv_export_delivery")


def freshness(runs: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per job and source: latest covered day, lag behind yesterday, failures."""
    ok = F.col("state") == F.lit("success")
    return (
        runs.groupBy("job_name", "source_table")
        .agg(
            F.max(F.when(ok, F.col("logical_date"))).alias("last_success"),
            F.count_if(F.col("state") == F.lit("failed")).cast("long").alias("failures"),
            F.count_if(F.col("state").isNull()).cast("long").alias("lost"),
        )
        .select(
            "job_name",
            "source_table",
            "last_success",
            F.datediff(F.date_sub(F.lit(as_date(as_of)), 1), F.col("last_success"))
            .cast("int")
            .alias("lag_days"),
            "failures",
            "lost",
        )
    )


def run_freshness(spark: SparkSession, tables_dir: str, as_of: str | dt.date) -> DataFrame:
    return freshness(read_table(spark, tables_dir, "job_runs"), as_of)


RUN_FRESHNESS_SQL = """
SELECT job_name, source_table,
  max(logical_date) FILTER (WHERE state = 'success') AS last_success,
  (DATE '2024-06-01' - 1 - max(logical_date) FILTER (WHERE state = 'success'))::INTEGER AS lag_days,
  count(*) FILTER (WHERE state = 'failed') AS failures,
  count(*) FILTER (WHERE state IS NULL) AS lost
FROM job_runs GROUP BY job_name, source_table
"""


def missed_days(runs: DataFrame, jobs: tuple[str, ...] = DAILY_JOBS) -> DataFrame:
    """Days with no successful run between a daily job's first and last day.

    The calendar of each (job, source) is generated from its bounds and
    left-joined to the per-day run counts; both sides are one row per day.
    """
    daily = runs.where(F.col("job_name").isin(list(jobs)))
    keys = ["job_name", "source_table"]
    calendar = (
        daily.groupBy(*keys)
        .agg(F.min("logical_date").alias("lo"), F.max("logical_date").alias("hi"))
        .select(*keys, F.explode(F.sequence("lo", "hi")).alias("logical_date"))
    )
    per_day = daily.groupBy(*keys, "logical_date").agg(
        F.count(F.lit(1)).alias("tries"),
        F.bool_or(F.col("state") == F.lit("success")).alias("_ok"),
    )
    return (
        calendar.join(per_day, [*keys, "logical_date"], "left")
        .where(~F.coalesce(F.col("_ok"), F.lit(False)))
        .select(*keys, "logical_date", F.coalesce("tries", F.lit(0)).cast("long").alias("tries"))
    )


def missed_run_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_days(read_table(spark, tables_dir, "job_runs"))


MISSED_RUN_DAYS_SQL = """
WITH d AS (SELECT * FROM job_runs WHERE job_name IN ('parquet_unload', 'csv_export_delivery')),
cal AS (
  SELECT job_name, source_table, unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY))::DATE AS logical_date
  FROM d GROUP BY job_name, source_table),
per AS (
  SELECT job_name, source_table, logical_date, count(*) AS tries, bool_or(coalesce(state = 'success', false)) AS ok
  FROM d GROUP BY ALL)
SELECT c.job_name, c.source_table, c.logical_date, coalesce(p.tries, 0) AS tries
FROM cal c LEFT JOIN per p USING (job_name, source_table, logical_date)
WHERE NOT coalesce(p.ok, false)
"""


def duration_profile(runs: DataFrame) -> DataFrame:
    """Count, mean, nearest-rank p50/p95 and max duration of good runs per job.

    ``percentile_disc`` returns the smallest duration whose cumulative share
    reaches p -- exactly the nearest-rank definition.
    """
    good = runs.where((F.col("state") == F.lit("success")) & F.col("ended_at").isNotNull())
    seconds = ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)).cast("double")
    return (
        good.select("job_name", seconds.alias("d"))
        .groupBy("job_name")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("d").alias("mean_s"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY d)").alias("p50_s"),
            F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY d)").alias("p95_s"),
            F.max("d").alias("max_s"),
        )
    )


def run_duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return duration_profile(read_table(spark, tables_dir, "job_runs"))


RUN_DURATION_PROFILE_SQL = """
WITH d AS (
  SELECT job_name, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS d
  FROM job_runs WHERE state = 'success' AND ended_at IS NOT NULL),
r AS (SELECT job_name, d, row_number() OVER (PARTITION BY job_name ORDER BY d) AS rn,
        count(*) OVER (PARTITION BY job_name) AS n FROM d)
SELECT job_name, any_value(n) AS runs, avg(d) AS mean_s,
  min(d) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_s,
  min(d) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_s,
  max(d) AS max_s
FROM r GROUP BY job_name
"""

