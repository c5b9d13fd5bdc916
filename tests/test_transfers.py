"""Loads that append once or not at all, migrations, and delivery through a caller's client."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayport import fs
from dayport.operators.load import TargetMissingError
from dayport.plans import ledger, migration

from conftest import rows_of

SCHEMA = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("note", T.StringType()), T.StructField("amount", T.DecimalType(12, 2))])
EARLIER = "object_key string, etag string, target_table string"


@pytest.fixture
def database(spark, tmp_path):
    name = f"t{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}.db'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_each_object_is_loaded_once(spark, tmp_path, monkeypatch):
    # Landed files made up for the test.
    landed = [("a", "1", "1,x,2.50\n2,,\n"), ("b", "1", "id,note,amount\n"), ("c", "1", "3,y,1\n"), ("d", "1", "")]
    objects = spark.createDataFrame(landed, "object_key string, etag string, content string")
    earlier = spark.createDataFrame([("c", "1", "t"), ("a", "0", "t"), ("a", "1", "other")], EARLIER)
    target = ledger.LoadTarget(spark, str(tmp_path / "t"), "t", SCHEMA)
    with monkeypatch.context() as stopped:
        stopped.setattr(fs, "rename", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            target.load_new(objects, earlier)
    assert target.rows().count() == target.ledger().count() == 0
    entries = target.load_new(objects, earlier)
    assert rows_of(entries.select("object_key", "records")) == [("a", 2), ("b", 0), ("d", 0)]
    assert target.load_new(objects, earlier).isEmpty()
    assert sorted(r.id for r in target.rows().collect()) == [1, 2]
    assert [r.object_key for r in target.quarantine().collect()] == ["b"]
    # Replaced under its old key, an object loads again.
    again = target.load_new(objects.where("object_key = 'c'").withColumn("etag", F.lit("2")), earlier)
    assert again.first().records == 1 and target.rows().count() == 3 and target.ledger().count() == 4


def test_migration_needs_every_target(spark, tmp_path, database):
    source, target = database, f"{database}_to"
    spark.sql(f"CREATE DATABASE {target} LOCATION '{tmp_path}/{target}.db'")
    nested = spark.createDataFrame([(1, {"b": None}, [1, None]), (1, {"b": None}, [1, None]), (None, None, [])], "a int, s struct<b:string>, l array<int>")
    nested.write.saveAsTable(f"{source}.nested")
    nested.where("false").write.saveAsTable(f"{source}.bare")
    nested.where("false").write.saveAsTable(f"{target}.nested")
    with pytest.raises(TargetMissingError, match="bare"):
        migration.migrate_schema(spark, source, target, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists() and spark.table(f"{target}.nested").count() == 0
    nested.where("false").write.saveAsTable(f"{target}.bare")
    report = migration.migrate_schema(spark, source, target, str(tmp_path / "out"))
    assert rows_of(report) == [("bare", 0, 0, 0), ("nested", 3, 3, 0)]
    assert rows_of(spark.table(f"{target}.nested")) == rows_of(nested)
    spark.sql(f"DROP DATABASE {target} CASCADE")


def test_day_exports_of_any_table(spark, tmp_path):
    day = dt.datetime(2024, 5, 1, 23)
    one = spark.createDataFrame([(1, day), (1, day), (2, day + dt.timedelta(hours=2)), (3, None)], "a int, at timestamp")
    report = migration.export_days_of_tables({"one": (one, "at")}, str(tmp_path))
    assert rows_of(report) == [("one", day.date(), 2, 0), ("one", day.date() + dt.timedelta(days=1), 1, 0)]
    with pytest.raises(LookupError):
        migration.export_days_of_tables({"one": (one, "at"), "two": (one, "none")}, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_any_table_from_the_command_line(spark, tmp_path, database):
    from dayport.__main__ import run

    day = dt.datetime(2024, 5, 1, 23)
    spark.createDataFrame([(1, day), (2, day + dt.timedelta(hours=2))], "id long, at timestamp_ntz").write.saveAsTable(f"{database}.t")
    spark.createDataFrame([], "id long, at timestamp_ntz").write.saveAsTable(f"{database}.copy")

    def params(**values) -> list[str]:
        return [part for name, value in values.items() for part in ("--param", f"{name}={value}")]

    publish = params(schema=database, table="t", ts_col="at", run_date="2024-05-02", out_root=tmp_path / "bucket/out")
    assert run(spark, ["publish_table_day", *publish]) == run(spark, ["publish_table_day", *publish]) == 1
    key = "out/exported_data_2024-05-01.parquet/version=2/"
    load = params(storage_root=tmp_path, bucket="bucket", key=key, table="copy", schema=database, options="parquet")
    assert run(spark, ["load_files", *load]) == 1
    assert [r.id for r in spark.table(f"{database}.copy").collect()] == [1]
