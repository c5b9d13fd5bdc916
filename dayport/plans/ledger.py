"""Repeated loads that append each landed object once.

A run's good records, its bad ones and its ledger entries form a batch.  The batch is
written beside the others and then renamed into place, which commits all three at
once: a run that stops before leaves nothing behind that counts, and a run after it
finds every object either loaded or new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayport import fs
from dayport.plans.loads import target_schema
from dayport.session import new_run_dir, pin_utc, read_table
from dayport.sources.files import escape_glob
from dayport.sources.landed import landed_records, type_records, under_prefix

LEDGER = "object_key string, etag string, target_table string, records long"


class LoadTarget:
    """A load target stored as batches below ``root``, with its ledger and quarantine."""

    def __init__(self, spark: SparkSession, root: str, table: str, schema: T.StructType):
        self.spark, self.root, self.table, self.schema = spark, root.rstrip("/"), table, schema

    def _batches(self) -> list[str]:
        names = [f.path.rstrip("/").rsplit("/", 1)[1] for f in fs.list_dir(self.spark, self.root) if f.is_dir]
        return sorted(name for name in names if name.startswith("batch-"))

    def _read(self, part: str, schema: T.StructType | str) -> DataFrame:
        paths = [escape_glob(f"{self.root}/{batch}/{part}") for batch in self._batches()]
        paths = [path for path in paths if fs.exists(self.spark, path)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def rows(self) -> DataFrame:
        """The target's rows."""
        return self._read("records/good=true", self.schema)

    def quarantine(self) -> DataFrame:
        """Bad records with their object, number, reason and text."""
        return self._read("records/good=false", "object_key string, record_no int, reason string, raw string")

    def ledger(self) -> DataFrame:
        """What was loaded: one row for each object and run."""
        return self._read("ledger", LEDGER)

    def load_new(self, objects: DataFrame, earlier: DataFrame, sep: str = ",", skip_lines: int = 0) -> DataFrame:
        """Append the good records of objects not loaded yet, and return their new ledger entries.

        ``objects`` has object_key, etag and content.  An object counts as loaded if this
        target's ledger or ``earlier`` (object_key, etag, target_table) has its key and
        etag for this table; one replaced under its old key is loaded again.
        """
        loaded = earlier.where(F.col("target_table") == self.table).select("object_key", "etag")
        loaded = loaded.unionByName(self.ledger().select("object_key", "etag"))
        new = objects.join(loaded, ["object_key", "etag"], "left_anti")
        staged = fs.staging_sibling(f"{self.root}/batch")
        try:
            typed = type_records(landed_records(new, sep, skip_lines), self.schema)
            typed.withColumn("good", F.col("reason").isNull()).write.partitionBy("good").parquet(f"{staged}/records")
            parsed = self.spark.read.schema("object_key string, good boolean").parquet(f"{staged}/records")
            counts = parsed.where("good").groupBy("object_key").agg(F.count(F.lit(1)).alias("records"))
            entries = new.select("object_key", "etag").join(counts, "object_key", "left")
            entries.select(
                "object_key", "etag", F.lit(self.table).alias("target_table"), F.coalesce("records", F.lit(0)).alias("records")
            ).write.parquet(f"{staged}/ledger")
            batches = self._batches()
            number = int(batches[-1].removeprefix("batch-")) + 1 if batches else 1
            batch = f"{self.root}/batch-{number:09d}"
            if fs.exists(self.spark, batch):
                raise FileExistsError(f"another run loaded {batch} in the meantime")
            fs.rename(self.spark, staged, batch)
        finally:
            fs.delete_own_staging(self.spark, staged)
        return self.spark.read.schema(LEDGER).parquet(f"{batch}/ledger")


def load_ledger(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = "lakeside-landing/incoming/bookings/",
    table: str = "public.bookings_raw",
    out_root: str | None = None,
) -> DataFrame:
    """Load landed booking files that no earlier load has taken; returns the entries added to the ledger.

    Run again with the same ``out_root``, it loads only what has landed or changed since.
    """
    pin_utc(spark)
    schema = target_schema(read_table(spark, tables_dir, "target_columns"), table)
    target = LoadTarget(spark, out_root or new_run_dir(spark, "load_ledger"), table, schema)
    etags = read_table(spark, tables_dir, "landed_objects").select("object_key", "etag")
    objects = under_prefix(read_table(spark, tables_dir, "landed_files"), prefix).join(etags, "object_key")
    return target.load_new(objects, read_table(spark, tables_dir, "loaded_objects"))
