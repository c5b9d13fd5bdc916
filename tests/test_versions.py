"""Versioned export folders: readers see whole versions, at every moment."""

from __future__ import annotations

import datetime as dt
import os
import threading

import pytest
from pyspark.sql import functions as F

from dayport.operators.versions import VersionedFolders
from dayport.plans import mirror, publishing

from conftest import rows_of

SCHEMA = "account_id long, note string, updated_at timestamp_ntz"


def files_below(root: str) -> dict[str, int]:
    return {
        os.path.join(base, f): os.stat(os.path.join(base, f)).st_mtime_ns
        for base, _, files in os.walk(root) for f in files if f.startswith("part-")
    }


@pytest.fixture
def rows(spark):
    days = [dt.datetime(2024, 2, 28 + i % 2, i % 24) for i in range(40)]
    return spark.createDataFrame([(i % 5 or None, f"note {i}", day) for i, day in enumerate(days)], SCHEMA)


def test_a_constant_reader_sees_whole_versions(spark, tmp_path, rows):
    store = VersionedFolders(spark, str(tmp_path))
    days = publishing.days_of(rows, "updated_at")
    publishing.publish_days(store, rows.withColumn("note", F.lit("1")), "updated_at", days)
    seen, stop = [], threading.Event()

    def read() -> None:
        while not stop.is_set():
            found = VersionedFolders(spark, str(tmp_path)).read(rows.schema).groupBy("note", "version").count().collect()
            seen.append([tuple(r) for r in found])

    reader = threading.Thread(target=read)
    reader.start()
    for note in range(2, 6):
        publishing.publish_days(store, rows.withColumn("note", F.lit(str(note))), "updated_at", days)
    stop.set()
    reader.join()
    assert len(seen) > 2 and all(len(found) == 1 and found[0] == (str(found[0][1]), found[0][1], 40) for found in seen)


def test_failed_runs_and_taking_back(spark, tmp_path, rows):
    store = VersionedFolders(spark, str(tmp_path))
    days = publishing.days_of(rows, "updated_at")
    first = publishing.publish_days(store, rows, "updated_at", days)
    before = rows_of(store.read(rows.schema))
    with pytest.raises(Exception, match="broken"):
        broken = rows.withColumn("note", F.when(F.col("account_id") == 3, F.raise_error(F.lit("broken"))).otherwise("x"))
        publishing.publish_days(store, broken, "updated_at", days)
    assert rows_of(store.read(rows.schema)) == before
    # A day without rows has an empty version.
    publishing.publish_days(store, rows.where("day(updated_at) = 28"), "updated_at", days)
    assert store.read(rows.schema).count() == 20
    files = files_below(str(tmp_path))
    store.publish(dict.fromkeys(store.published(), first))
    assert rows_of(store.read(rows.schema)) == before and files_below(str(tmp_path)) == files
    with pytest.raises(FileNotFoundError):
        store.publish({"exported_data_2024-02-28.parquet": 99})


def test_erased_rows_leave_every_file(spark, tmp_path, rows):
    store = VersionedFolders(spark, str(tmp_path))
    days = publishing.days_of(rows, "updated_at")
    only_one_day = rows.where("account_id IS DISTINCT FROM 1 OR day(updated_at) = 28")
    publishing.publish_days(store, rows, "updated_at", days)
    publishing.publish_days(store, only_one_day, "updated_at", days)
    untouched = {f for f in files_below(str(tmp_path)) if "02-29" in f and "version=2" in f}
    erased = spark.createDataFrame([(1,), (77,)], "account_id long")
    assert publishing.erase_rows(store, erased, rows.schema, "account_id") == ["exported_data_2024-02-28.parquet"]
    assert rows_of(store.read(rows.schema).select(*rows.columns)) == rows_of(rows.where("account_id IS DISTINCT FROM 1"))
    after = files_below(str(tmp_path))
    assert untouched <= after.keys()
    assert spark.read.schema(rows.schema).parquet(*after).where("account_id = 1").count() == 0
    assert publishing.erase_rows(store, erased, rows.schema, "account_id") == [] and files_below(str(tmp_path)) == after
    # Another run may not delete these versions.
    with pytest.raises(PermissionError):
        other = VersionedFolders(spark, str(tmp_path))
        publishing.erase_rows(other, spark.createDataFrame([(2,)], "account_id long"), rows.schema, "account_id")


def test_deleted_accounts_with_ties(spark):
    t = dt.datetime(2024, 1, 1)
    accounts = [(1, t, True), (1, None, False), (2, t, True), (2, t, False), (3, None, True), (4, t, None), (None, t, True)]
    table = spark.createDataFrame(accounts, "account_id long, updated_at timestamp_ntz, deleted boolean")
    assert sorted(r.account_id for r in publishing.deleted_accounts(table).collect()) == [1, 3]


def test_archiving_moves_whole_keys_once(spark, tmp_path, rows, monkeypatch):
    store = VersionedFolders(spark, str(tmp_path))
    publishing.start_warehouse(store, rows)
    old = rows.where("account_id = 9999").schema, "note", "updated_at"
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "publish", lambda _: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            publishing.archive_old(store, *old, "2024-02-29")
    assert publishing.read_places(store, rows.schema).where("place = 'archive'").isEmpty()
    assert publishing.archive_old(store, *old, "2024-02-29") == "archive-000001"
    assert publishing.archive_old(store, *old, "2024-02-29") is None
    first = files_below(f"{tmp_path}/archive-000001")
    assert publishing.archive_old(store, *old, "2024-02-29 12:00:00") == "archive-000002"
    assert files_below(f"{tmp_path}/archive-000001") == first
    found = publishing.read_places(store, rows.schema)
    assert rows_of(found.drop("place")) == rows_of(rows)
    assert {(r.place, r.old) for r in found.select("place", (F.col("updated_at") < "2024-02-29 12:00:00").alias("old")).distinct().collect()} == {("archive", True), ("warehouse", False)}


def test_folder_names_are_read_back_without_a_search_in_each_row(spark, tmp_path, rows, capsys):
    store, name = VersionedFolders(spark, str(tmp_path)), "a b+c=%2F"
    store.publish({name: store.write(rows, F.lit(name), [name])})
    found = store.read(rows.schema)
    assert [tuple(r) for r in found.select("folder", "version").distinct().collect()] == [(name, 1)]
    found.explain()
    assert "regexp" not in capsys.readouterr().out


def test_a_large_base_is_not_rewritten_for_few_changes(spark, tmp_path, monkeypatch):
    folds, fold = [], mirror.fold
    monkeypatch.setattr(mirror, "fold", lambda *a: folds.append(a) or fold(*a))
    day = F.date_add(F.lit("2024-03-01").cast("date"), (F.col("id") % 8).cast("int")).cast("timestamp_ntz")
    source = spark.range(16_000).select(
        (F.col("id") % 15_000).alias("booking_id"), day.alias("updated_at"), day.alias("loaded_at"), F.rand(1).alias("amount")
    )
    table = str(tmp_path / "mirror")
    mirror.merge_days(spark, table, source, publishing.days_of(source, "updated_at"), fold_every=1)
    assert 1 <= len(folds) <= 4
    found = mirror.read_mirror(spark, table, source.schema)
    assert found.count() == 15_000
    latest = source.groupBy("booking_id").agg(F.max("updated_at"))
    assert rows_of(found.select("booking_id", "updated_at")) == rows_of(latest)
