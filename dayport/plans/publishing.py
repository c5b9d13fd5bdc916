"""Day exports published as versions: reruns, taking a run back, erasing rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayport.functions.days import PARQUET_DAY_TEMPLATE, dated_name, day_slice, previous_day
from dayport.operators.versions import VersionedFolders
from dayport.session import pin_utc
from dayport.sources.tables import read_catalog_table

_PREFIX, _SUFFIX = PARQUET_DAY_TEMPLATE.split("{day}")


def day_folder(ts_col: str) -> Column:
    """The export folder of a row's day."""
    return F.concat(F.lit(_PREFIX), F.date_format(ts_col, "yyyy-MM-dd"), F.lit(_SUFFIX))


def day_of_folder(folder: str | Column) -> Column:
    """The day of an export folder's name."""
    name = F.col(folder) if isinstance(folder, str) else folder
    return F.to_date(F.substring(name, len(_PREFIX) + 1, 10))


def days_of(df: DataFrame, ts_col: str) -> list[dt.date]:
    """All days that a table has rows of (one row each reaches the driver)."""
    days = df.select(F.to_date(ts_col).alias("day")).where("day IS NOT NULL").distinct().collect()
    return sorted(r.day for r in days)


def publish_days(store: VersionedFolders, df: DataFrame, ts_col: str, days: list[dt.date]) -> int:
    """Write each day's rows as a new version of its folder and switch readers to it."""
    folders = [dated_name(PARQUET_DAY_TEMPLATE, day) for day in days]
    version = store.write(df, day_folder(ts_col), folders)
    store.publish(dict.fromkeys(folders, version))
    return version


def publish_table_day(
    spark: SparkSession, schema: str, table: str, ts_col: str, out_root: str, run_date: str | dt.date | None = None
) -> DataFrame:
    """Publish the rows of any catalog table that fall on the day before ``run_date``.

    Readers of the day's folder go from its last version to this one in one step.
    Returns the rows that they now see.
    """
    pin_utc(spark)
    rows, day = read_catalog_table(spark, schema, table), previous_day(run_date)
    store = VersionedFolders(spark, out_root)
    publish_days(store, day_slice(rows, ts_col, day), ts_col, [day])
    name = dated_name(PARQUET_DAY_TEMPLATE, day)
    return store.read(rows.schema, {name: store.published()[name]}).select(*rows.columns)


def deleted_accounts(accounts: DataFrame) -> DataFrame:
    """Ids of accounts whose latest row says deleted; of several latest rows, all must."""
    kept = ~F.coalesce("deleted", F.lit(False))
    latest = accounts.groupBy("account_id").agg(F.max(F.struct("updated_at", kept.alias("kept"))).alias("latest"))
    return latest.where("account_id IS NOT NULL AND NOT latest.kept").select("account_id")


def erase_rows(store: VersionedFolders, erased: DataFrame, schema, key: str) -> list[str]:
    """Remove all rows whose ``key`` is in ``erased`` from every folder, and return the folders rewritten.

    Every stored version is searched first.  Folders that readers see such rows
    in get a new version without them; then all versions that hold some are
    deleted.  Other folders keep their files.  Versions of other runs can't be
    deleted here: if one holds a row to erase, the job fails before it writes.
    """
    erased = erased.select(key).distinct()
    holding = defaultdict(list)
    found = store.read(schema, store.stored()).select("folder", "version", key).join(erased, key, "left_semi")
    for row in found.select("folder", "version").distinct().collect():
        holding[row.folder].append(row.version)
    foreign = [store.path(f, v) for f, versions in holding.items() for v in versions if store.path(f, v) not in store.made]
    if foreign:
        raise PermissionError(f"versions of earlier runs hold rows to erase, purge them first: {sorted(foreign)[:3]}")
    seen = store.published()
    rewritten = sorted(folder for folder, versions in holding.items() if seen.get(folder) in versions)
    if rewritten:
        rows = store.read(schema, {folder: seen[folder] for folder in rewritten})
        kept = rows.join(erased, key, "left_anti").select("folder", *schema.names)
        version = store.write(kept.withColumnRenamed("folder", "_of"), F.col("_of"), rewritten, helper="_of")
        store.publish(dict.fromkeys(rewritten, version))
    store.drop(holding)
    return rewritten


def start_warehouse(store: VersionedFolders, rows: DataFrame) -> None:
    """Publish a table as the warehouse folder that :func:`archive_old` moves rows out of."""
    store.publish({_WAREHOUSE: store.write(rows, F.lit(_WAREHOUSE), [_WAREHOUSE])})


_WAREHOUSE = "warehouse"


def archive_old(store: VersionedFolders, schema: T.StructType, key: str, changed: str, cutoff: str) -> str | None:
    """Move all rows of keys that last changed before ``cutoff`` from the warehouse folder to an archive folder.

    A key is old if each of its rows has a ``changed`` time before the cutoff.  What moves
    forms an archive folder of its own; earlier ones stay as they are.  Both sides are written
    and counted first and then switched to in one step, so a run that stops anywhere has
    changed nothing.  Returns the new folder, or None if nothing is old.
    """
    warehouse = store.read(schema, {_WAREHOUSE: store.published()[_WAREHOUSE]}).select(*schema.names)
    before = F.coalesce(F.col(changed) < F.lit(cutoff).cast(schema[changed].dataType), F.lit(False))
    keys = warehouse.groupBy(F.col(key).alias("_key")).agg(F.bool_and(before).alias("_old"))
    archive = f"archive-{sum(name.startswith('archive-') for name in store.published()) + 1:06d}"
    marked = warehouse.join(keys, F.col(key).eqNullSafe(F.col("_key")))
    folder = F.when(F.col("_old"), archive).otherwise(_WAREHOUSE)
    if keys.where("_old").isEmpty():
        return None
    version = store.write(marked.select(*schema.names, folder.alias("_to")), F.col("_to"), [archive, _WAREHOUSE], helper="_to")
    written = store.read(schema, dict.fromkeys([archive, _WAREHOUSE], version)).count()
    if written != (held := warehouse.count()):
        raise RuntimeError(f"{written} rows were written of {held}; the warehouse stays as it is")
    store.publish(dict.fromkeys([archive, _WAREHOUSE], version))
    return archive


def read_places(store: VersionedFolders, schema: T.StructType) -> DataFrame:
    """All rows with their ``place``, archive or warehouse."""
    place = F.when(F.col("folder") == _WAREHOUSE, _WAREHOUSE).otherwise("archive")
    return store.read(schema).select(place.alias("place"), *schema.names)
