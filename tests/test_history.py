"""Changes between snapshots, restores, values in force, retention and manifests, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from dayport.plans import delivery, exports, history, retention

from conftest import duck_rows, rows_of

DAY = dt.datetime(2024, 5, 1)


def test_changes_compare_sets_of_rows(spark):
    was = [(1, "a"), (1, "a"), (2, None), (3, "x"), (4, "o"), (4, "p"), (6, "")]
    now = [(1, "a"), (2, None), (3, "X"), (4, "p"), (5, "new"), (5, "newer"), (5, "new"), (6, None)]
    previous, current = (spark.createDataFrame(rows, "id long, note string") for rows in (was, now))
    expected = [(3, "update", 1), (4, "update", 1), (5, "insert", 2), (6, "update", 1)]
    assert rows_of(history.changes(previous, current, "id")) == expected
    back = {r.id: r.change for r in history.changes(current, previous, "id").collect()}
    assert back == {3: "update", 4: "update", 5: "delete", 6: "update"}
    assert history.changes(current, current, "id").isEmpty()


def test_restore_report(spark):
    source = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 3), (3, None), (4, 5)]
    restored = [(1, 2), (1, 2), (2, 1)]
    tables = (spark.createDataFrame(rows, "id long, changed int") for rows in (source, restored))
    expected = [(1, "current", 2, 1), (2, "outdated", 1, 1), (3, "lost", 0, 1), (4, "lost", 0, 1)]
    assert rows_of(history.restore_report(*tables, "id", "changed")) == expected


def test_accounts_as_they_were(spark, tables, odd_tables, duck):
    found = history.bookings_with_account_then(spark, tables)
    assert rows_of(found) == duck_rows(duck, history.BOOKINGS_WITH_ACCOUNT_THEN_SQL)
    assert history.bookings_with_account_then(spark, odd_tables).count() == spark.read.parquet(f"{odd_tables}/bookings.parquet").count()


def test_manifest_check(spark, tables, duck):
    assert rows_of(delivery.delivery_manifest_check(spark, tables)) == duck_rows(duck, delivery.DELIVERY_MANIFEST_CHECK_SQL)
    day = DAY.date()
    manifest = [(day, "a b*.csv", 5, "aa"), (day, "sub/é.csv", 5, "bb"), (day, "gone.csv", 1, "cc"), (day, "unknown.csv", 2, "dd")]
    server = [("a b*.csv", 5, "AA"), ("sub/é.csv", 5, "b0"), ("Gone.csv", 1, "cc"), ("unknown.csv", 2, None)]
    server = [(f"data_directory/2024-05-01/{name}", size, md5) for name, size, md5 in server] + [("data_directory/2024-05-02/x", 1, None)]
    found = delivery.manifest_differences(
        spark.createDataFrame(manifest, "export_day date, file_name string, size_bytes long, md5 string"),
        spark.createDataFrame(server, "remote_path string, size_bytes long, md5 string"),
    )
    assert {(r.file_name, r.finding) for r in found.collect()} == {("sub/é.csv", "different"), ("gone.csv", "missing"), ("Gone.csv", "extra")}


def test_a_stopped_purge_is_repeated(spark, tmp_path):
    files = [(f"r/{v}/{i}", "r", v, 10, DAY + dt.timedelta(days=v)) for v in range(1, 6) for i in range(3)]
    switches = [(i, "r", v, DAY + dt.timedelta(days=i)) for i, v in enumerate((1, 2, 1, 3))]
    held = spark.createDataFrame(files, "file_path string, export_root string, version_id long, size_bytes long, written_at timestamp")
    seen = spark.createDataFrame(switches, "switch_id long, export_root string, version_id long, switched_at timestamp")
    for path, *_ in files:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("x")
    root = str(tmp_path)

    def remove(path: str, stop: bool = False) -> None:
        import os

        if stop and path.endswith("/2"):
            raise OSError("stopped")
        if os.path.exists(f"{root}/{path}"):
            os.remove(f"{root}/{path}")

    args = held, seen, "2024-05-20", 14
    with pytest.raises(Exception, match="stopped"):
        retention.clean_up(*args, lambda path: remove(path, True))
    purged = {(r.version_id, r.kind, r.files) for r in retention.clean_up(*args, remove).collect()}
    # Version 3 is in use, version 5 was written on the last day that is kept.
    assert purged == {(1, "replaced", 3), (2, "replaced", 3), (4, "staging", 3)}
    left = sorted(str(p.relative_to(tmp_path)) for p in tmp_path.rglob("*") if p.is_file())
    assert left == [path for path, _, version, *_ in files if version in (3, 5)]
    rest = held.where(F.col("file_path").isin(left))
    assert retention.expired_versions(rest, seen, "2024-05-20", 14).isEmpty()


def test_exports_with_other_columns_read_as_one_table(spark, tmp_path):
    rows = spark.createDataFrame([(1, "5", DAY, "old"), (2, None, DAY, "old")], "id long, account string, at timestamp_ntz, gone string")
    later = spark.createDataFrame([(3, 6, DAY + dt.timedelta(days=1), "web")], "id long, account long, at timestamp_ntz, channel string")
    days = [DAY.date(), DAY.date() + dt.timedelta(days=1)]
    exports.export_day_range(rows, "at", days[:1], str(tmp_path))
    exports.export_day_range(later, "at", days[1:], str(tmp_path))
    found = exports.read_across_schemas(spark, str(tmp_path), days, later.schema)
    assert rows_of(found.select("export_day", "id", "account", "channel")) == [(days[0], 1, 5, None), (days[0], 2, None, None), (days[1], 3, 6, "web")]
    exports.export_day_range(rows.withColumn("account", F.lit("n/a")), "at", days[:1], str(tmp_path))
    with pytest.raises(Exception, match="is no bigint"):
        exports.read_across_schemas(spark, str(tmp_path), days, later.schema).collect()
