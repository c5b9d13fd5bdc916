"""Streaming jobs on small made-up arrivals, with a restart in the middle."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from dayport import fs
from dayport.streaming import change_export, dedup, upsert

from conftest import rows_of

SCHEMA = "id long, updated_at timestamp_ntz, loaded_at timestamp, note string"
UTC = dt.timezone.utc


def _arrive(spark, src, rows, schema, n):
    """Write ``rows`` as arrival file ``n`` (later ``n`` means arrived later)."""
    part = f"{src}/.arriving-{n}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
    data = [f for f in fs.list_dir(spark, part) if f.path.endswith(".parquet")][0]
    dest = f"{src}/batch-{n:03d}.parquet"
    fs.rename(spark, data.path, dest)
    fs.set_modified(spark, dest, int(time.time() * 1000) + n * 60_000)


def _run(spark, src, schema, start):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    query = start(stream)
    query.awaitTermination()
    query.stop()


def _ts(*args):
    return dt.datetime(*args)


def _inst(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_change_export_routes_late_rows_and_survives_restart(spark, tmp_path):
    # Made-up changes: on time, just inside and just past the 48 hours.
    first = [
        (1, _ts(2024, 4, 10, 9), _inst(2024, 4, 10, 10), "a"),
        (2, _ts(2024, 4, 10, 23), _inst(2024, 4, 13, 0), "edge"),
        (3, None, _inst(2024, 4, 11), "never"),
    ]
    second = [
        (4, _ts(2024, 4, 10, 1), _inst(2024, 4, 13, 0, 0, 1), "late"),
        (1, _ts(2024, 4, 10, 9), _inst(2024, 4, 10, 10), "a"),
    ]
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    fs.mkdirs(spark, src)
    for n, batch in enumerate((first, second)):
        _arrive(spark, src, batch, SCHEMA, n)
        _run(spark, src, SCHEMA, lambda s: change_export.start_change_export(s, out, ckpt))
    got = rows_of(change_export.read_exported(spark, out, spark.createDataFrame([], SCHEMA).schema).select("id", "late"))
    assert got == [(1, False), (1, False), (2, False), (4, True)]


def test_dedup_keeps_one_copy_across_restart(spark, tmp_path):
    # Made-up rows: an exact duplicate inside a batch, one across batches,
    # and a row differing only in its note.
    a = (1, _ts(2024, 4, 1), _inst(2024, 4, 1, 1), "x")
    b = (1, _ts(2024, 4, 1), _inst(2024, 4, 1, 1), "y")
    c = (2, None, _inst(2024, 4, 1, 2), None)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    fs.mkdirs(spark, src)
    _arrive(spark, src, [a, a, c], SCHEMA, 0)
    _run(spark, src, SCHEMA, lambda s: dedup.start_dedup(s, out, ckpt))
    _arrive(spark, src, [a, b, c], SCHEMA, 1)
    _run(spark, src, SCHEMA, lambda s: dedup.start_dedup(s, out, ckpt))
    assert rows_of(spark.read.parquet(out)) == rows_of(spark.createDataFrame([a, b, c], SCHEMA))


def test_upsert_latest_change_wins_nulls_lowest(spark, tmp_path):
    schema = "id long, updated_at timestamp_ntz, name string"
    first = [(1, _ts(2024, 4, 1), "one-old"), (2, None, "two-null")]
    later = [(1, _ts(2024, 4, 2), "one-new"), (2, _ts(2024, 4, 1), "two-set"), (1, None, "one-null")]
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    fs.mkdirs(spark, src)
    def start(stream):
        return upsert.start_upsert(stream, "id", ["updated_at"], table, ckpt, fold_every=2)

    _arrive(spark, src, first, schema, 0)
    _run(spark, src, schema, start)
    _arrive(spark, src, later, schema, 1)
    _run(spark, src, schema, start)
    struct = spark.createDataFrame([], schema).schema
    got = upsert.read_upserted(spark, table, struct, "id", ["updated_at"])
    assert rows_of(got) == [(1, _ts(2024, 4, 2), "one-new"), (2, _ts(2024, 4, 1), "two-set")]
    # Folded after the second batch: the base alone holds one row per key.
    assert spark.read.parquet(f"{table}/base").where(F.col("id") == 1).count() == 1


def test_contents_from_store_reads_only_listed_objects(spark, tmp_path):
    from dayport.streaming.landed_load import contents_from_store

    # Made-up objects, one with characters that are special in paths.
    store = tmp_path / "store"
    texts = {"b/in/a.csv": "1,x\n", "b/in/sp ace*1.csv": "2,\"y\"\r\n", "b/in/other.csv": "3\n"}
    for key, text in texts.items():
        path = store / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode("utf-8"))
    keys = spark.createDataFrame([("b/in/a.csv",), ("b/in/sp ace*1.csv",)], "object_key string")
    got = dict(tuple(r) for r in contents_from_store(str(store))(keys).collect())
    assert got == {k: texts[k] for k in ("b/in/a.csv", "b/in/sp ace*1.csv")}
