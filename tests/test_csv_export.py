"""CSV exports: exact round trips, byte caps, headers, replacement, delivery."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

from dayport import fs
from dayport.functions import csvtext
from dayport.operators import export
from dayport.operators.export import (
    RecordTooLargeError,
    at_least,
    read_csv_folder,
    write_capped_csv,
    write_capped_csv_groups,
    write_parallel_csv,
)
from dayport.sources.files import read_csv_typed

from conftest import rows_of

# Made-up strings covering every quoting rule of the dialect.
STRINGS = [
    (1, "plain"), (2, "a,b"), (3, 'say "hi"'), (4, "l1\nl2"), (5, ""), (6, None),
    (7, "  pad  "), (8, "back\\slash"), (9, "é漢"), (10, "\\N"), (11, "c\r\nd"),
    (12, " lead"), (13, "trail "), (14, "x\ry"), (15, "é 😀"),
]


def _files(folder: str) -> list[str]:
    path = folder[len("file:"):] if folder.startswith("file:") else folder
    return sorted(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))


@pytest.fixture()
def out(spark):
    return tempfile.mkdtemp(prefix="csv-out-")


def test_strings_round_trip_exactly(spark, out):
    df = spark.createDataFrame(STRINGS, "id int, s string")
    write_capped_csv(df, f"{out}/day", max_file_bytes=10_000)
    back = read_csv_folder(spark, f"{out}/day", df.schema)
    assert rows_of(back) == rows_of(df)


def test_edge_spaces_are_quoted_and_null_differs_from_empty(spark, out):
    df = spark.createDataFrame([(7, "  pad  "), (5, ""), (6, None)], "id int, s string")
    write_capped_csv(df, f"{out}/day")
    text = open(_files(f"{out}/day")[0], "rb").read().decode()
    assert text.startswith("id,s\n")
    assert '7,"  pad  "\n' in text and '5,""\n' in text and "6,\n" in text


def test_one_column_table_keeps_null_and_empty(spark, out):
    df = spark.createDataFrame([("a",), (None,), ("",)], "s string")
    write_capped_csv(df, f"{out}/one")
    assert rows_of(read_csv_folder(spark, f"{out}/one", df.schema)) == rows_of(df)


def test_types_round_trip(spark, out):
    schema = (
        "id int, small smallint, big bigint, amount decimal(38,18), ratio double, flag boolean, "
        "d date, local_ts timestamp_ntz, instant timestamp, s string"
    )
    extreme = (
        1, -32768, 9223372036854775807, decimal.Decimal("12345678901234567890.123456789012345678"),
        0.1, True, dt.date(2024, 2, 29), dt.datetime(2024, 1, 15, 1, 2, 3, 123456),
        dt.datetime(2024, 1, 16, 2, 30, 0, 1, tzinfo=dt.timezone.utc), " x ",
    )
    second = (
        3, 0, 0, decimal.Decimal(0), 12345678.9, False, dt.date(1970, 1, 1),
        dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), "",
    )
    nulls = (2, None, None, None, None, None, None, None, None, None)
    df = spark.createDataFrame([extreme, second, nulls], schema)
    write_capped_csv(df, f"{out}/types")
    assert rows_of(read_csv_folder(spark, f"{out}/types", df.schema)) == rows_of(df)


def test_byte_cap_header_in_every_file_and_whole_records(spark, out):
    rows = [(i, "x" * (i % 97) + ",\n" * (i % 3)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, s string").repartition(5)
    cap = 8192
    files = write_capped_csv(df, f"{out}/capped", max_file_bytes=cap)
    paths = _files(f"{out}/capped")
    assert len(paths) == len(files) > 1
    for p in paths:
        raw = open(p, "rb").read()
        assert len(raw) <= cap
        assert raw.startswith(b"id,s\n")
    back = read_csv_folder(spark, f"{out}/capped", df.schema)
    assert rows_of(back) == rows_of(df)
    # The cap wastes at most one widest record per file.
    total = sum(os.path.getsize(p) for p in paths)
    assert len(paths) <= total // (cap - 2 * 300) + 2


def test_record_larger_than_cap_fails_before_writing(spark, out):
    df = spark.createDataFrame([(1, "y" * 5000)], "id int, s string")
    with pytest.raises(RecordTooLargeError):
        write_capped_csv(df, f"{out}/big", max_file_bytes=1000)
    assert not os.path.exists(f"{out}/big")


def test_nested_columns_fail_before_writing(spark, out):
    df = spark.createDataFrame([(1, ["a"])], "id int, tags array<string>")
    assert csvtext.unexportable_columns(df.schema) == [("tags", "array<string>")]
    with pytest.raises(csvtext.UnexportableColumnsError):
        write_capped_csv(df, f"{out}/nested")
    assert not os.path.exists(f"{out}/nested")


def test_empty_input_gives_one_header_only_file(spark, out):
    df = spark.createDataFrame([], "id int, s string")
    files = write_capped_csv(df, f"{out}/empty")
    assert len(files) == 1
    assert open(_files(f"{out}/empty")[0], "rb").read() == b"id,s\n"


def test_rerun_replaces_day_and_leaves_no_stale_file(spark, out):
    big = spark.createDataFrame([(i, "z" * 200) for i in range(300)], "id int, s string")
    write_capped_csv(big, f"{out}/d", max_file_bytes=4096)
    assert len(_files(f"{out}/d")) > 3
    small = spark.createDataFrame([(1, "only")], "id int, s string")
    write_capped_csv(small, f"{out}/d", max_file_bytes=4096)
    assert len(_files(f"{out}/d")) == 1
    assert rows_of(read_csv_folder(spark, f"{out}/d", small.schema)) == [(1, "only")]


def test_groups_are_written_in_one_pass(spark, out):
    df = spark.createDataFrame(
        [("2024-01-01", i, "a" * 50) for i in range(100)] + [("2024-01-02", 7, "b")],
        "day string, id int, s string",
    )
    dest = {"2024-01-01": f"{out}/g/2024-01-01", "2024-01-02": f"{out}/g/2024-01-02"}
    written = write_capped_csv_groups(df, "day", dest, max_file_bytes=1024)
    assert len(written["2024-01-01"]) > 1 and len(written["2024-01-02"]) == 1
    back = read_csv_folder(spark, f"{out}/g/2024-01-02", "id int, s string")
    assert rows_of(back) == [(7, "b")]


def test_parallel_export_heads_every_file(spark, out):
    df = spark.createDataFrame(STRINGS * 20, "id int, s string").repartition(4)
    files = write_parallel_csv(df, f"{out}/par")
    assert len(files) == 4
    for p in _files(f"{out}/par"):
        assert open(p, "rb").read().startswith(b"id,s\n")
    assert rows_of(read_csv_folder(spark, f"{out}/par", df.schema)) == rows_of(df)


def test_failed_export_keeps_previous_output(spark, out):
    good = spark.createDataFrame([(1, "keep")], "id int, s string")
    write_capped_csv(good, f"{out}/f")
    bad = spark.createDataFrame([(1, "x")], "id int, s string").withColumn(
        "s", F.when(F.col("id") == 1, F.raise_error(F.lit("boom"))).cast("string")
    )
    with pytest.raises(Exception):
        write_capped_csv(bad, f"{out}/f")
    assert rows_of(read_csv_folder(spark, f"{out}/f", good.schema)) == [(1, "keep")]
    assert fs.exists(spark, f"{out}/f")


def test_compaction_keeps_rows_and_bounds_files(spark, out):
    from dayport.operators.compact import compact_folders, data_files

    df = spark.createDataFrame([(i, "n" * (i % 50)) for i in range(3000)], "id int, s string")
    folders = [f"{out}/day one.parquet", f"{out}/day*two.parquet", f"{out}/empty.parquet"]
    df.where("id % 2 = 0").repartition(40).write.parquet(folders[0])
    df.where("id % 2 = 1").repartition(40).write.parquet(folders[1])
    df.limit(0).coalesce(1).write.parquet(folders[2])
    before = [rows_of(spark.read.parquet(f.replace("*", "\\*"))) for f in folders]
    written = compact_folders(spark, folders, 4096, df.schema)
    for f, rows in zip(folders, before):
        assert rows_of(spark.read.parquet(f.replace("*", "\\*"))) == rows
        total = sum(x.length for x in data_files(spark, f))
        assert len(data_files(spark, f)) <= -(-total // 4096) + 1
    assert len(written) == 3


def test_parquet_day_export_replaces_only_its_day_and_empty_day_stays_readable(spark, out):
    import datetime as dt

    from dayport.plans.exports import export_parquet_day

    # Made-up changes on two days.
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 14, 5)), (2, dt.datetime(2024, 1, 15, 6)), (3, dt.datetime(2024, 1, 15, 7))],
        "id int, updated_at timestamp_ntz",
    )
    export_parquet_day(df, "updated_at", "2024-01-14", out)
    export_parquet_day(df, "updated_at", "2024-01-15", out)
    export_parquet_day(df.where("id = 3"), "updated_at", "2024-01-15", out)
    assert [r.id for r in spark.read.parquet(f"{out}/exported_data_2024-01-15.parquet").collect()] == [3]
    assert [r.id for r in spark.read.parquet(f"{out}/exported_data_2024-01-14.parquet").collect()] == [1]
    export_parquet_day(df, "updated_at", "2024-01-20", out)
    empty = spark.read.parquet(f"{out}/exported_data_2024-01-20.parquet")
    assert empty.count() == 0 and empty.columns == ["id", "updated_at"]


def test_one_wide_record_does_not_multiply_the_files(spark, tmp_path):
    rows = [(i, "x" * 20) for i in range(1000)] + [(1000, "y" * 930)]
    df = spark.createDataFrame(rows, "id int, note string").repartition(5)
    files = write_capped_csv(df, str(tmp_path / "out"), max_file_bytes=1000)
    total = sum(f.bytes for f in files)
    assert max(f.bytes for f in files) <= 1000 and len(files) <= 2 * total // 1000 + 2
    assert all(len(open(f.path.removeprefix("file:")).readlines()) > 1 for f in files), "no file has only a header"
    assert sorted(tuple(r) for r in read_csv_folder(spark, str(tmp_path / "out"), df.schema).collect()) == rows


def test_large_exports_get_more_files_than_the_cap_asks_for(spark, tmp_path):
    rows = [(i, "x" * 90) for i in range(500)] + [(500, "y" * 30_000)]
    df = spark.createDataFrame(rows, "id long, note string")
    files = write_capped_csv(df, str(tmp_path / "out"), writer_bytes=10_000)
    assert len(files) > 5
    assert [f.bytes > 10_000 for f in files].count(True) == 1
    assert rows_of(read_csv_folder(spark, str(tmp_path / "out"), df.schema)) == rows_of(df)
    assert len(write_capped_csv(df, str(tmp_path / "few"), writer_bytes=None)) == 1


def test_line_breaks_in_the_first_record_of_a_file_without_header(spark, tmp_path):
    rows = [(1, "a\r\nb"), (2, "c\rd"), (3, "e\nf"), (4, None)]
    df = spark.createDataFrame(rows, "id long, note string").coalesce(1)
    write_capped_csv(df, str(tmp_path / "out"), header=False)
    assert rows_of(read_csv_folder(spark, str(tmp_path / "out"), df.schema, header=False)) == rows_of(df)
    assert rows_of(read_csv_typed(spark, str(tmp_path / "out"), df.schema, line_sep="\n")) == rows_of(df)


def test_large_tables_get_more_writers(spark):
    assert at_least(spark.range(9).repartition(12), 4).rdd.getNumPartitions() == 12
    assert at_least(spark.range(9).coalesce(1), 4).rdd.getNumPartitions() == 4
    assert at_least(spark.range(9).repartition(3), 4, per_split=4).rdd.getNumPartitions() == 12


def test_small_files_share_a_task(spark, tmp_path, monkeypatch):
    # Records are added up in many blocks, and files are written by far fewer tasks.
    monkeypatch.setattr(export, "_BLOCK_BITS", 4)
    tasks, deal = [], type(spark.range(1)).repartitionById
    monkeypatch.setattr(type(spark.range(1)), "repartitionById", lambda df, n, by: tasks.append(n) or deal(df, n, by))
    df = spark.range(600).selectExpr("id", "repeat('x', cast(id % 50 as int)) AS note").repartition(3)
    files = write_capped_csv(df, str(tmp_path / "out"), max_file_bytes=500)
    assert tasks == [1] and len(files) > 40
    texts = [open(path, newline="").read() for path in _files(str(tmp_path / "out"))]
    assert len(texts) == len(files) and all(t.startswith("id,note\n") and len(t) <= 500 for t in texts)
    assert rows_of(read_csv_folder(spark, str(tmp_path / "out"), df.schema)) == rows_of(df)
