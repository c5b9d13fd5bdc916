"""Bulk-load sinks: append rows to an existing catalog or JDBC table.

Loads bind columns by position to a table that must already exist: they
never create or alter it.  A catalog append is all-or-nothing -- the rows are
validated and staged first, and the insert's job commit publishes every
file or none.  A JDBC append commits per partition, so a failure can leave
part of the rows; it is always reported as a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TargetMissingError(LookupError):
    """The load target does not exist; nothing was read or written."""


class NoInputError(FileNotFoundError):
    """No object matched the load's prefix; nothing was written."""


class LoadRejectedError(ValueError):
    """Some records are malformed; the target was left unchanged."""

    def __init__(self, bad: int, examples: list):
        self.bad = bad
        self.examples = examples
        shown = "; ".join(f"{e[0]} record {e[1]}: {e[2]}" for e in examples)
        super().__init__(f"{bad} malformed record(s), e.g. {shown}")


def require_table(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        raise TargetMissingError(f"load target {name} does not exist")


def append_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to the existing catalog table ``table`` by position."""
    spark = df.sparkSession
    require_table(spark, table)
    target_cols = spark.table(table).columns
    if len(df.columns) != len(target_cols):
        raise ValueError(f"{len(df.columns)} columns for a {len(target_cols)}-column target {table}")
    df.write.insertInto(table)


def jdbc_table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    """Whether ``table`` exists in the database (a zero-row probe query)."""
    try:
        spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) probe", properties=properties).schema
        return True
    except Exception as e:
        text = str(e).lower()
        if "does not exist" in text or "not found" in text or "no such table" in text or "42x05" in text:
            return False
        raise


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict, partitions: int | None = None) -> None:
    """Append ``df`` to an existing database table, in parallel by partition.

    Fails without creating anything when the table is missing.  Each
    partition commits on its own: a failure may leave part of the rows,
    and is raised to the caller as a failure.
    """
    spark = df.sparkSession
    if not jdbc_table_exists(spark, url, table, properties):
        raise TargetMissingError(f"database table {table} does not exist")
    out = df.repartition(partitions) if partitions else df
    out.write.jdbc(url, table, mode="append", properties=properties)


def record_counts(staged: DataFrame) -> tuple[int, int]:
    """(good, bad) record counts of a staged load, in one aggregation."""
    row = staged.agg(
        F.count_if(F.col("reason").isNull()).alias("good"), F.count_if(F.col("reason").isNotNull()).alias("bad")
    ).first()
    return int(row.good or 0), int(row.bad or 0)


def bad_examples(staged: DataFrame, limit: int = 3) -> list:
    """A few rejected records (object, record number, reason) for messages."""
    bad = staged.where(F.col("reason").isNotNull()).select("object_key", "record_no", "reason")
    return [tuple(r) for r in bad.limit(limit).collect()]
