"""Calendar-day slicing: run dates, export days, day slices and dated paths.

A day slice is the half-open range ``[D 00:00, D+1 00:00)`` of a timestamp's
UTC wall-clock value -- a calendar day, not "the last 24 hours".  NULL
timestamps never fall on any day.  The filter is written as a range on the
raw column so Parquet row-group statistics and JDBC predicates can use it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_run_date(run_date: str | dt.date | None = None) -> dt.date:
    """The run date as a ``date``; ``None`` means today in UTC.

    Resolve once per run and pass the result to every step, so the export
    filter and the output name can never disagree.
    """
    if run_date is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(run_date, dt.datetime):
        return run_date.date()
    if isinstance(run_date, dt.date):
        return run_date
    return dt.date.fromisoformat(str(run_date))


def previous_day(run_date: str | dt.date | None = None) -> dt.date:
    """The export day: the run date minus one day."""
    return resolve_run_date(run_date) - dt.timedelta(days=1)


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def day_range(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """All days from ``first`` to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def _bound(day: dt.date, type_name: str) -> Column:
    # A date cast to a timestamp type is midnight of that day (for
    # timestamp_ntz independent of any time zone); the literal folds.
    return F.lit(day).cast(type_name)


def day_predicate(ts: str | Column, day: str | dt.date, type_name: str = "timestamp_ntz") -> Column:
    """``ts`` falls in ``[day 00:00, day+1 00:00)``; NULL never matches."""
    d = as_date(day)
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= _bound(d, type_name)) & (col < _bound(d + dt.timedelta(days=1), type_name))


def day_slice(
    df: DataFrame,
    ts_col: str,
    day: str | dt.date,
    partition_col: str | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``ts_col`` falls on ``day``, all columns kept.

    ``partition_col`` names a date partition column of the source, when it
    has one, so the filter also prunes partitions.
    """
    type_name = df.schema[ts_col].dataType.simpleString()
    if type_name not in ("timestamp", "timestamp_ntz"):
        type_name = "timestamp_ntz"
    cond = day_predicate(ts_col, day, type_name)
    if partition_col is not None:
        cond = cond & (F.col(partition_col) == F.lit(as_date(day)))
    return df.where(cond)


def date_of_timestamp(ts: str | Column) -> Column:
    """Drop the time of day (``DATE(ts)``)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def previous_day_col(d: str | Column) -> Column:
    """The day before a date or timestamp column, as a date."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_sub(F.to_date(col), 1)


def dated_name(template: str, day: str | dt.date) -> str:
    """Fill ``{day}`` in a path template with the day as ``yyyy-MM-dd``."""
    return template.format(day=as_date(day).isoformat())


def dated_path_col(prefix: str, day: Column, suffix: str = "") -> Column:
    """The same naming as a column expression (for per-day reports)."""
    return F.concat(F.lit(prefix), F.date_format(day, "yyyy-MM-dd"), F.lit(suffix))


PARQUET_DAY_TEMPLATE = "exported_data_{day}.parquet"
