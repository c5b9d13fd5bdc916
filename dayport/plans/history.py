"""What exports remember: changes between snapshots, restores, and values as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayport.session import read_table


def changes(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two snapshots of a table.

    What counts is the set of distinct rows with the key, all columns included,
    so repeated rows don't matter and NULLs equal each other.  ``change`` is
    insert, delete or update, ``versions`` the number of distinct rows now.
    """
    columns = current.columns
    both = previous.select(*columns, F.lit(True).alias("_was"), F.lit(False).alias("_is")).unionByName(
        current.select(*columns, F.lit(False).alias("_was"), F.lit(True).alias("_is"))
    )
    rows = both.groupBy(*columns).agg(F.bool_or("_was").alias("_was"), F.bool_or("_is").alias("_is"))
    states = rows.groupBy(key).agg(
        F.bool_or("_was").alias("was"),
        F.bool_or("_is").alias("is"),
        F.bool_or(F.col("_was") != F.col("_is")).alias("differs"),
        F.count_if("_is").alias("versions"),
    )
    change = F.when(~F.col("was"), "insert").when(~F.col("is"), "delete").otherwise("update")
    return states.where("differs").select(key, change.alias("change"), "versions")


def successful_runs(runs: DataFrame, job_name: str, source_table: str) -> DataFrame:
    """The days that a job covered, and when its last successful run of each started."""
    mine = runs.where((F.col("job_name") == job_name) & (F.col("source_table") == source_table) & (F.col("state") == "success"))
    return mine.groupBy(F.col("logical_date").alias("day")).agg(F.max("started_at").alias("ran_at"))


def restore_report(source: DataFrame, restored: DataFrame, key: str, changed: str) -> DataFrame:
    """How many of each key's rows a restore brought back, and whether its latest state is among them.

    ``restored`` holds rows of ``source``, repeats kept.  ``status`` is lost if none came
    back, current if one has the key's greatest ``changed`` time, else outdated.
    """
    per_key = [F.count(F.lit(1)).alias("rows"), F.max(changed).alias("latest")]
    whole, back = source.groupBy(key).agg(*per_key).alias("s"), restored.groupBy(key).agg(*per_key).alias("r")
    rows = F.coalesce("r.rows", F.lit(0))
    status = F.when(rows == 0, "lost").when(F.col("r.latest") == F.col("s.latest"), "current").otherwise("outdated")
    return whole.join(back, key, "left").select(
        key, status.alias("status"), rows.alias("restored_rows"), (F.col("s.rows") - rows).alias("lost_rows")
    )


def in_force(versions: DataFrame, key: str, since: str, values: list[str]) -> DataFrame:
    """Each key's values with the time span in which they held: from ``since`` until the next version.

    Of versions with the same time the greatest values count, in order and with NULL lowest.
    Versions without a key or time never hold.
    """
    known = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull())
    # One row for each key and time, so a window holds one key's versions only.
    best = known.groupBy(key, since).agg(F.max(F.struct(*values)).alias("values"))
    until = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    return best.select(key, since, until.alias("until"), *[F.col(f"values.{v}").alias(v) for v in values])


def bookings_with_account_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking with the plan and country that its account had when the booking was made.

    A join by account and time span: an account with very many bookings is spread
    over tasks by adaptive execution, as only its few versions are repeated.
    """
    bookings = read_table(spark, tables_dir, "bookings").alias("b")
    accounts = in_force(read_table(spark, tables_dir, "accounts"), "account_id", "updated_at", ["plan", "country"]).alias("a")
    made = F.col("b.created_at")
    held = (made >= F.col("a.updated_at")) & (F.col("a.until").isNull() | (made < F.col("a.until")))
    return bookings.join(accounts, (F.col("b.account_id") == F.col("a.account_id")) & held, "left").select(
        "b.*",
        F.col("a.updated_at").alias("account_updated_at"),
        F.col("a.plan").alias("account_plan"),
        F.col("a.country").alias("account_country"),
    )


#: What bookings_with_account_then returns.
BOOKINGS_WITH_ACCOUNT_THEN_SQL = """
WITH best AS (
    SELECT account_id, updated_at, plan, country FROM accounts WHERE account_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, updated_at
                               ORDER BY encode(plan) DESC NULLS LAST, encode(country) DESC NULLS LAST) = 1)
SELECT b.*, a.updated_at AS account_updated_at, a.plan AS account_plan, a.country AS account_country
FROM bookings b ASOF LEFT JOIN best a ON b.account_id = a.account_id AND b.created_at >= a.updated_at
"""
