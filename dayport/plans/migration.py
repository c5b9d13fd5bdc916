"""Whole schemas and any configured tables: exported, loaded and compared row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayport.operators.export import write_parquet_folder
from dayport.operators.load import TargetMissingError, append_table
from dayport.plans.exports import export_day_range, read_day_folders
from dayport.plans.publishing import days_of
from dayport.session import new_run_dir, pin_utc, read_table
from dayport.sources.tables import quote_ident, read_catalog_table


def row_balance(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each distinct row of two tables with how often each has it (``n_left``, ``n_right``).

    NULLs equal each other, and arrays and structs compare by value.
    """
    columns = left.columns
    one, none = F.lit(1).alias("_l"), F.lit(0).alias("_l")
    both = left.select("*", one, F.lit(0).alias("_r")).unionByName(right.select(*columns, none, F.lit(1).alias("_r")))
    return both.groupBy(*columns).agg(F.sum("_l").alias("n_left"), F.sum("_r").alias("n_right"))


def _mismatched() -> Column:
    return F.coalesce(F.sum(F.abs(F.col("n_left") - F.col("n_right"))), F.lit(0)).cast("long").alias("mismatched_rows")


def migrate_schema(spark: SparkSession, source: str, target: str, root: str | None = None) -> DataFrame:
    """Move all tables of one schema to another, through a Parquet export of each.

    The target schema must have a table of the same name and column types for each; this is
    checked for all of them before anything is written.  Rows are appended
    from the exported files, by position, and then compared with the source.
    """
    pin_utc(spark)
    root = root or new_run_dir(spark, "schema-migration")
    names = sorted(t.name for t in spark.catalog.listTables(quote_ident(source)) if not t.isTemporary)
    into = {name: f"{quote_ident(target)}.{quote_ident(name)}" for name in names}
    missing = [name for name in names if not spark.catalog.tableExists(into[name])]
    if missing:
        raise TargetMissingError(f"{target} has no table {', '.join(missing)}")
    tables = {name: read_catalog_table(spark, source, name) for name in names}
    for name, table in tables.items():
        types = [[f.dataType for f in df.schema] for df in (table, spark.table(into[name]))]
        if types[0] != types[1]:
            raise TypeError(f"{target}.{name} has other columns than {source}.{name}")
    report = []
    for name, table in tables.items():
        exported = spark.read.schema(table.schema).parquet(write_parquet_folder(table, f"{root}/{name}.parquet"))
        append_table(exported, into[name])
        loaded = spark.table(into[name]).toDF(*table.columns)
        found = row_balance(table, loaded).agg(_mismatched(), F.coalesce(F.sum("n_right"), F.lit(0)).alias("loaded_rows")).first()
        report.append((name, exported.count(), found.loaded_rows, found.mismatched_rows))
    return spark.createDataFrame(report, "table_name string, exported_rows long, loaded_rows long, mismatched_rows long")


def export_days_of_tables(tables: dict[str, tuple[DataFrame, str]], root: str | None = None) -> DataFrame:
    """Export every day of any tables, each by its own time column, and compare what was written with the source.

    ``tables`` maps a name to a table and the column that slices it.  All are checked
    before anything is written; each table and day gets a replaceable folder.
    """
    if not tables:
        raise ValueError("no tables to export")
    for name, (table, ts_col) in tables.items():
        if ts_col not in table.columns:
            raise LookupError(f"{name} has no column {ts_col}")
    spark = next(iter(tables.values()))[0].sparkSession
    pin_utc(spark)
    root = root or new_run_dir(spark, "day-exports")
    report = spark.createDataFrame([], "table_name string, export_day date, exported_rows long, mismatched_rows long")
    for name, (table, ts_col) in tables.items():
        days = days_of(table, ts_col)
        export_day_range(table, ts_col, days, f"{root}/{name}")
        written = read_day_folders(spark, f"{root}/{name}", days, table.schema)
        source = table.where(F.col(ts_col).isNotNull()).select(F.to_date(ts_col).alias("export_day"), "*")
        found = row_balance(source, written).groupBy("export_day").agg(F.sum("n_right").alias("exported_rows"), _mismatched())
        report = report.unionByName(found.select(F.lit(name).alias("table_name"), "export_day", "exported_rows", "mismatched_rows"))
    return report


def configured_day_exports(spark: SparkSession, tables_dir: str, slices: dict[str, str]) -> DataFrame:
    """Every day of the named tables of a folder as an export of its own; ``slices`` names each one's time column."""
    return export_days_of_tables({name: (read_table(spark, tables_dir, name), ts_col) for name, ts_col in slices.items()})
