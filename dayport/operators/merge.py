"""Upsert into a current-state table: one row per key, the latest change wins.

The table is kept merge-on-read: a folded ``base`` plus one ``delta`` per
merge.  A merge reduces its changes to one row per key (``max``, combined
map-side) and writes them as a delta named by its label -- the day or the
micro-batch -- so its cost follows the size of the changes, not of the
table, and merging the same label again replaces that delta (idempotent).
Reading reduces base and deltas by key in one partially-aggregated shuffle.
Folding rewrites the base from that reduction and retires the folded deltas;
a reader between the two steps still sees the same current state.  A fold may be
put off while the deltas are smaller than the base (:func:`fold_due`), so that
a growing table isn't rewritten over and over for few changes.

Ordering: per key the greatest row by the ordering columns, NULL lowest,
with the whole row as a final tie-break so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayport import fs

BASE = "base"
DELTAS = "deltas"


def rank_of(order_cols: list[str], columns: list[str]) -> Column:
    """Ordering struct: each order column with NULL lowest, then the row."""
    parts = []
    for c in order_cols:
        parts += [F.col(c).isNotNull().alias(f"_{c}_set"), F.col(c)]
    parts.append(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"))
    return F.struct(*parts)


def latest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order_cols`` (NULLs lowest)."""
    # The rank ends in the row itself, so each row is shuffled once.
    return df.groupBy(key).agg(F.max(rank_of(order_cols, df.columns)).alias("_r")).select("_r._row.*")


def _deltas(spark: SparkSession, table: str) -> list[str]:
    return [f.path for f in fs.list_dir(spark, f"{table.rstrip('/')}/{DELTAS}") if f.is_dir and not _hidden(f.path)]


def _hidden(path: str) -> bool:
    return path.rstrip("/").rsplit("/", 1)[1].startswith((".", "_"))


def write_delta(
    spark: SparkSession,
    table: str,
    changes: DataFrame,
    key: str,
    order_cols: list[str],
    label: str,
    schema: T.StructType | None = None,
    own: set[str] | None = None,
    reduce: bool = True,
) -> str:
    """Merge ``changes`` into ``table`` as the delta ``label``.

    With ``reduce`` the delta holds one row per key (smaller deltas, one
    shuffle); without it the changes are written as they come (no shuffle),
    which is as correct because reads and folds reduce per key anyway.
    ``own`` collects the folders this run published; a delta of this run
    that is replaced again is deleted, earlier runs' versions are moved aside.
    """
    cols = [f.name for f in (schema or changes.schema).fields]
    dest = f"{table.rstrip('/')}/{DELTAS}/{label}"
    staged = fs.staging_sibling(dest)
    rows = changes.select(*[F.col(f"`{c}`") for c in cols])
    if reduce:
        rows = latest_per_key(rows, key, order_cols)
    try:
        rows.write.parquet(staged)
    except Exception:
        fs.delete_own_staging(spark, staged)
        raise
    _publish(spark, staged, dest, own)
    return dest


def adopt_delta(spark: SparkSession, table: str, folder: str, label: str, own: set[str] | None = None) -> str:
    """Merge an already written Parquet folder of changes as the delta ``label``.

    The folder (rows in the table's schema, e.g. one day of a slice written
    for many days in one pass) is moved into place; nothing is rewritten.
    """
    dest = f"{table.rstrip('/')}/{DELTAS}/{label}"
    staged = fs.staging_sibling(dest)
    fs.rename(spark, folder, staged)
    _publish(spark, staged, dest, own)
    return dest


def _publish(spark: SparkSession, staged: str, dest: str, own: set[str] | None) -> None:
    aside = fs.publish(spark, staged, dest)
    if own is not None:
        if aside is not None and dest in own:
            fs.delete_own_replaced(spark, aside)
        own.add(dest)


def read_current(spark: SparkSession, table: str, schema: T.StructType, key: str, order_cols: list[str]) -> DataFrame:
    """The current state: base and all deltas reduced to one row per key."""
    parts = [f"{table.rstrip('/')}/{BASE}"] if fs.exists(spark, f"{table.rstrip('/')}/{BASE}") else []
    parts += _deltas(spark, table)
    if not parts:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*parts).select(*schema.names)
    if parts == [f"{table.rstrip('/')}/{BASE}"]:
        return rows
    return latest_per_key(rows, key, order_cols)


def fold_due(spark: SparkSession, table: str) -> bool:
    """Whether the deltas hold at least as many bytes as the base."""
    root = table.rstrip("/")
    return sum(fs.size_of(spark, d) for d in _deltas(spark, table)) >= fs.size_of(spark, f"{root}/{BASE}")


def fold(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    key: str,
    order_cols: list[str],
    own: set[str] | None = None,
) -> int:
    """Rewrite the base from base plus deltas, then retire the folded deltas.

    Returns the number of deltas folded.  Deltas written by this run (in
    ``own``) are deleted; others are moved aside into hidden folders.
    """
    deltas = _deltas(spark, table)
    if not deltas:
        return 0
    base = f"{table.rstrip('/')}/{BASE}"
    staged = fs.staging_sibling(base)
    try:
        read_current(spark, table, schema, key, order_cols).write.parquet(staged)
    except Exception:
        fs.delete_own_staging(spark, staged)
        raise
    _publish(spark, staged, base, own)
    own_labels = {p.rstrip("/").rsplit("/", 1)[1] for p in (own or set()) if f"/{DELTAS}/" in p}
    for d in deltas:
        aside = fs.replaced_sibling(d)
        fs.rename(spark, d, aside)
        if d.rstrip("/").rsplit("/", 1)[1] in own_labels:
            fs.delete_own_replaced(spark, aside)
    return len(deltas)
