"""Streaming upsert of changes into a current-state table keyed by id.

Each micro-batch is merged into the table as its own delta (see
:mod:`dayport.operators.merge`): the batch's changes reduced to one row per
key, the latest change winning (NULL ordering values lowest).  A batch
replayed after a restart from the checkpoint writes the same delta again,
which replaces the earlier one, so restarts neither lose nor double a
change.  No streaming state is kept: the table itself is the state, and it
is folded every ``fold_every`` batches so reads stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dayport import fs
from dayport.operators.merge import DELTAS, fold, read_current, write_delta


def start_upsert(
    changes: DataFrame,
    key: str,
    order_cols: list[str],
    table: str,
    checkpoint: str,
    fold_every: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert stream into the table folder ``table``."""
    spark = changes.sparkSession
    schema = changes.schema

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_delta(spark, table, batch, key, order_cols, f"batch={batch_id:012d}", schema)
        deltas = [f for f in fs.list_dir(spark, f"{table.rstrip('/')}/{DELTAS}") if f.is_dir]
        if len([f for f in deltas if not f.path.rsplit("/", 1)[1].startswith(".")]) >= fold_every:
            fold(spark, table, schema, key, order_cols)

    writer = changes.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_upserted(spark: SparkSession, table: str, schema: T.StructType, key: str, order_cols: list[str]) -> DataFrame:
    """The current state of the upserted table."""
    return read_current(spark, table, schema, key, order_cols)
