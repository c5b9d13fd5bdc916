"""Jobs whose results are not fixed exactly, checked by their laws."""

from __future__ import annotations

import csv
import io
import math
import os

import pandas as pd
from pyspark.sql import Observation
from pyspark.sql import functions as F

from dayport.plans import  failure_model, quality
from dayport.session import read_table

from conftest import rows_of

RUN_DATE = "2024-04-11"


def _python_records(content: str) -> list[list[str]]:
    text = content[1:] if content.startswith("\ufeff") else content
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def test_accounts_current_picks_latest(spark, tables, duck):
    got = {r.account_id: r.updated_at for r in quality.accounts_current(spark, tables).collect()}
    exact = dict(duck.execute("SELECT account_id, max(updated_at) FROM accounts GROUP BY 1").fetchall())
    assert got == exact


def test_failure_model_not_worse_than_base_rate(spark, tables_small, tables):
    big = os.path.join(os.path.dirname(tables), "sf0.1")
    attempts, objects = read_table(spark, big, "delivery_attempts"), read_table(spark, big, "landed_objects")
    scores, auc = failure_model.train_and_score(attempts, objects)
    pdf = scores.toPandas()
    feats = failure_model.attempt_features(attempts, objects).withColumn("_t", F.unix_seconds("started_at").cast("double"))
    train, _ = failure_model.split_by_time(feats)
    base = train.agg(F.avg("failed")).first()[0]
    brier = ((pdf.failure_probability - pdf.failed.astype(float)) ** 2).mean()
    brier_base = ((base - pdf.failed.astype(float)) ** 2).mean()
    assert pdf.failure_probability.between(0, 1).all()
    assert brier <= brier_base + 0.02
    assert 0.0 <= auc <= 1.0


def test_failure_model_scores_after_an_observed_write(spark, tables_small):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get["n"] == 3
    assert failure_model.delivery_failure_model(spark, tables_small).count() > 0


def test_listing_prefixes_are_literal_at_larger_scale(spark, tables):
    import duckdb

    from dayport.plans import storage

    big = os.path.join(os.path.dirname(tables), "sf0.1")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW landed_objects AS SELECT * FROM read_parquet('{big}/landed_objects.parquet')")
    for prefix in ("lakeside-exports/data_directory/2024-04-10/", "lakeside-exports/data_directory/2024-04-10/*"):
        got = sorted(tuple(r) for r in storage.list_export_files(spark, big, prefix).collect())
        want = sorted(con.execute(
            "SELECT object_key, size_bytes FROM landed_objects WHERE starts_with(object_key, ?)", [prefix]
        ).fetchall())
        assert got == want
    assert storage.list_export_files(spark, big, "no/such/prefix/").count() == 0
