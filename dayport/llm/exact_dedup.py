"""Exact duplicates by sorting the contents.

Normalised texts are dealt out by ranges whose borders Spark samples from the
texts themselves, and each range is sorted on disk if it must be.  Equal texts
then lie next to each other, and comparing each text with its neighbour finds
the groups.

A text that fills more than its share of the rows would end up in one task.
Such texts are counted beforehand, by their SHA-256 (partial counts per task, then
one small row per text), and their rows are spread over several neighbouring ranges.
Their group size and the row that stays come from these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayport.llm.columns import lower_ascii, text_or_empty, unused


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """Add keep_id, group_size, kept and text_sha256 to every row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text equals the empty one.  Of each group the row with the smallest (or
    ``keep="largest"``) id stays; of repeated rows with that id, one.  A null
    id stays only where a group has no other.  An empty table gives an empty
    result.  Columns of ``docs`` with these four names are replaced.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    norm, salt, hot_keep, hot_size, place, start, mix = unused(
        docs, "norm", "salt", "hot_keep", "hot_size", "place", "start", "mix"
    )
    best = F.min if keep == "smallest" else F.max
    keyed = docs.withColumn(norm, lower_ascii(text_or_empty(text_col)))
    keyed = keyed.withColumn("text_sha256", F.sha2(F.col(norm), 256))

    # Texts with more rows than a quarter of a partition's share: at most four
    # for each partition, whatever the table's size, so they can be broadcast.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, docs.count() // (4 * partitions))
    hot = (
        keyed.groupBy("text_sha256")
        .agg(best(id_col).alias(hot_keep), F.count(F.lit(1)).alias(hot_size))
        .where(F.col(hot_size) > max(share, 100))
    )
    spread = F.pmod(F.xxhash64(id_col), F.ceil(F.col(hot_size) / share))
    # Sampled borders pass through the driver, so they hold the first characters
    # only; a hash parts texts that begin alike.
    dealt = (
        keyed.join(F.broadcast(hot), "text_sha256", "left")
        .withColumn(salt, F.coalesce(spread, F.lit(0)))
        .withColumn(start, F.substring(norm, 1, 32))
        .withColumn(mix, F.xxhash64(norm))
        .repartitionByRange(start, mix, salt)
    )
    order = F.col(id_col).asc_nulls_last() if keep == "smallest" else F.col(id_col).desc_nulls_last()
    group = Window.partitionBy(start, mix, salt, norm).orderBy(order)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        dealt.withColumn("keep_id", F.first(id_col).over(whole))
        .withColumn("group_size", F.count(F.lit(1)).over(whole))
        .withColumn(place, F.row_number().over(group))
        .withColumn("keep_id", F.when(F.col(hot_size).isNull(), F.col("keep_id")).otherwise(F.col(hot_keep)))
        .withColumn("group_size", F.coalesce(hot_size, "group_size"))
        .withColumn("kept", (F.col(place) == 1) & F.col(id_col).eqNullSafe(F.col("keep_id")))
        .select(*docs.columns, "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return mark_copies(docs, id_col, text_col, keep).where("kept").select(*docs.columns)
