"""Continuous load of landed objects: each object once, bad records quarantined.

The input stream is the bucket listing (object_key, last_modified, ...).
Each micro-batch selects the new objects under a prefix, fetches their
content (by default from a table of object contents; any function of the
key DataFrame can be supplied, e.g. one reading the objects by path),
parses and types the records exactly like the batch loader, and writes good
records to ``<out>/target/batch=<id>`` and bad ones to
``<out>/quarantine/batch=<id>``.  Each batch's output is staged and then
published only if absent, so a batch replayed after a restart from the
checkpoint neither loads an object twice nor skips one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dayport import fs
from dayport.plans.loads import reject_report
from dayport.sources.landed import landed_records, type_records


def contents_from_table(files: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Content lookup joining the batch's keys to a table of object contents."""

    def lookup(keys: DataFrame) -> DataFrame:
        return files.join(keys.select("object_key").distinct(), "object_key", "left_semi")

    return lookup


def contents_from_store(storage_root: str) -> Callable[[DataFrame], DataFrame]:
    """Content lookup reading only the batch's objects, as whole texts.

    Objects live as files at ``<storage_root>/<object_key>``.  The keys of
    one micro-batch (bounded by the listing source's trigger limits) are
    resolved to file URIs on the driver and read in one parallel scan.
    """
    root = storage_root.rstrip("/")

    def lookup(keys: DataFrame) -> DataFrame:
        from dayport.sources.files import escape_glob

        spark = keys.sparkSession
        wanted = [r.object_key for r in keys.select("object_key").distinct().collect()]
        if not wanted:
            return spark.createDataFrame([], "object_key string, content string")
        paths = [(fs.qualify(spark, f"{root}/{k}"), k) for k in wanted]
        names = spark.createDataFrame(paths, "_uri string, object_key string")
        # Whole files as bytes, decoded as UTF-8: byte-exact, final line end kept.
        texts = (
            spark.read.format("binaryFile")
            .load([escape_glob(p) for p, _ in paths])
            .select(F.col("path").alias("_uri"), F.decode("content", "UTF-8").alias("content"))
        )
        return texts.join(F.broadcast(names), "_uri").select("object_key", "content")

    return lookup


def _write_batch(spark: SparkSession, df: DataFrame, dest: str) -> None:
    staged = fs.staging_sibling(dest)
    df.write.parquet(staged)
    fs.publish_if_absent(spark, staged, dest)


def start_landed_load(
    listing: DataFrame,
    contents: Callable[[DataFrame], DataFrame],
    prefix: str,
    target: T.StructType,
    out: str,
    checkpoint: str,
    sep: str = ",",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the load stream over a streaming listing DataFrame."""
    spark = listing.sparkSession
    selected = listing.where(F.col("object_key").startswith(F.lit(prefix))).select("object_key")
    names = [f.name for f in target.fields]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        files = contents(batch)
        typed = type_records(landed_records(files, sep), target)
        stage = fs.staging_sibling(f"{out}/parsed-{batch_id}")
        typed.write.parquet(stage)
        parsed = spark.read.parquet(stage)
        try:
            good = parsed.where(F.col("reason").isNull()).select(*[F.col(f"`{n}`") for n in names])
            _write_batch(spark, good, f"{out}/target/batch={batch_id}")
            _write_batch(spark, reject_report(parsed), f"{out}/quarantine/batch={batch_id}")
        finally:
            fs.delete_own_staging(spark, stage)

    writer = selected.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_loaded(spark: SparkSession, out: str, target: T.StructType) -> DataFrame:
    """Everything the stream has loaded into the target so far."""
    path = f"{out}/target"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], target)
    return spark.read.schema(target).parquet(path).select(*target.names)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").drop("batch")
