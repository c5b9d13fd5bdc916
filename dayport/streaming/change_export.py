"""Continuous export of changes into per-day folders, late rows kept apart.

A row with a non-null ``updated_at`` belongs to day D, the date of
``updated_at``; it is late when it landed (``loaded_at``) more than the
allowed lateness after the end of D.  On-time rows go to
``export_day=D/late=false``, late rows to ``export_day=D/late=true``.
Lateness is decided per row from its own timestamps, so a restart cannot
change any routing; the file sink's commit log makes the output
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

DEFAULT_LATENESS_HOURS = 48


def route_changes(changes: DataFrame, lateness_hours: int = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Add export_day and late to every change with a non-null updated_at."""
    day = F.to_date("updated_at")
    # End of D (midnight UTC after D) as an instant, plus the lateness.
    end = F.date_add(day, 1)
    due = F.make_timestamp_ltz(
        F.year(end), F.month(end), F.dayofmonth(end), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    ) + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
    return changes.where(F.col("updated_at").isNotNull()).select(
        day.alias("export_day"), (F.col("loaded_at") > due).alias("late"), *[f"`{c}`" for c in changes.columns]
    )


def start_change_export(
    changes: DataFrame,
    out: str,
    checkpoint: str,
    lateness_hours: int = DEFAULT_LATENESS_HOURS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the export stream: Parquet folders per day and lateness."""
    writer = (
        route_changes(changes, lateness_hours)
        .writeStream.format("parquet")
        .partitionBy("export_day", "late")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_exported(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The exported rows: export_day, late, then the source columns."""
    full = T.StructType(
        [T.StructField("export_day", T.DateType()), T.StructField("late", T.BooleanType())] + list(schema.fields)
    )
    df = spark.read.parquet(out)
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in full.fields])
