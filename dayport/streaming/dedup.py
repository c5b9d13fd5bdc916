"""Streaming removal of exact duplicate rows with bounded state.

Exact duplicates of a change share its ``loaded_at``.  With a watermark on
``loaded_at`` and ``loaded_at`` among the deduplication keys (every column
is a key), Spark drops a row's state once the watermark passes it, so the
state holds only the last ``delay`` of rows.  Two NULLs compare equal and
strings compare byte for byte.  The file sink's commit log makes the output
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def dedup_changes(changes: DataFrame, event_col: str = "loaded_at", delay: str = "24 hours") -> DataFrame:
    """Every distinct row once; state for a row ends ``delay`` after it."""
    return changes.withWatermark(event_col, delay).dropDuplicates(changes.columns)


def start_dedup(
    changes: DataFrame,
    out: str,
    checkpoint: str,
    event_col: str = "loaded_at",
    delay: str = "24 hours",
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        dedup_changes(changes, event_col, delay)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
