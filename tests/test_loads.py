"""Landed-file parsing, typing, validation and loads."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T
from dayport.operators.load import  TargetMissingError
from dayport.sources.landed import ARROW_BATCH_BYTES, _splitter, landed_records, split_records, type_records

from conftest import rows_of

TARGET = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("note", T.StringType()),
    ]
)


def _brute_force(content: str, sep: str = ","):
    """Reference split with Python's csv module (no NULL/empty distinction)."""
    text = content[1:] if content.startswith("\ufeff") else content
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if r]
    return [[f for f in r] for r in rows]


fields = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\\é😀')), max_size=8)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(fields, min_size=1, max_size=4), min_size=1, max_size=6), st.booleans(), st.booleans())
def test_splitter_matches_csv_module(table, crlf, bom):
    def quote(v: str) -> str:
        return '"' + v.replace('"', '""') + '"'

    end = "\r\n" if crlf else "\n"
    content = ("\ufeff" if bom else "") + "".join(",".join(quote(v) for v in row) + end for row in table)
    got = [[f if f is not None else "" for f in rec[4]] for rec in split_records(content)]
    assert got == _brute_force(content)
    assert all(rec[3] for rec in split_records(content))


def test_null_empty_blank_lines_raw_and_numbering():
    # Made-up records: quoted empty, bare empty, a quoted line break,
    # blank lines and CRLF endings.
    content = '\ufeff1,"",,x\r\n\n2,"a\nb",3,"q""q"\n\r\n3,,,\n'
    recs = list(split_records(content))
    assert [r[0] for r in recs] == [1, 2, 3]
    assert recs[0][1] == '1,"",,x' and recs[0][2] is True
    assert recs[0][4] == ["1", "", None, "x"]
    assert recs[1][4] == ["2", "a\nb", "3", 'q"q']
    assert recs[1][1] == '2,"a\nb",3,"q""q"'
    assert recs[2][4] == ["3", None, None, None]


def test_unterminated_quote_is_malformed():
    recs = list(split_records('1,"open\n2,x\n'))
    assert len(recs) == 1 and recs[0][3] is False


def test_typing_and_reasons(spark):
    # Made-up landed object with good and bad records.
    content = (
        "1,2024-01-02 03:04:05.123456,12.50,hello\n"
        "2,2024-01-02 03:04:05,-3,\n"
        "3,yesterday,1.00,x\n"
        "4,2024-01-02 03:04:05,1.234,x\n"
        "5,2024-01-02 03:04:05,1.00\n"
        "6,2024-01-02 03:04:05,1.00,x,extra\n"
        ",2024-01-02 03:04:05,1.00,x\n"
        "n/a,2024-01-02 03:04:05,1.00,x\n"
        'id,ts,amount,note\n'
    )
    files = spark.createDataFrame([("k/a.csv", content)], "object_key string, content string")
    typed = type_records(landed_records(files), TARGET)
    got = {r.record_no: r for r in typed.collect()}
    assert got[1].reason is None and got[1].amount == decimal.Decimal("12.50")
    assert got[1].ts == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert got[2].reason is None and got[2].note is None
    assert [got[i].reason for i in range(3, 10)] == [
        "bad_value", "bad_value", "field_count", "field_count", "bad_value", "bad_value", "bad_value",
    ]


@pytest.fixture()
def target(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS testload LOCATION '{tmp_path}/db'")
    spark.sql("DROP TABLE IF EXISTS testload.t")
    spark.createDataFrame([], TARGET).write.format("parquet").option("path", f"{tmp_path}/t").saveAsTable("testload.t")
    return "testload.t"


def _specs(spark, prefix="in/", options="csv", table="t"):
    return spark.createDataFrame(
        [(1, "bkt", prefix, "testload", table, options)],
        "spec_id long, s3_bucket string, s3_key string, target_schema string, target_table string, copy_options string",
    )


def _files(spark, rows):
    return spark.createDataFrame(rows, "object_key string, content string")


def test_jdbc_append_to_missing_table_fails_without_creating_it(spark):
    from dayport.operators.load import append_jdbc, jdbc_table_exists

    url = "jdbc:derby:memory:missing_target_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.createDataFrame([(1, "a")], "id long, s string")
    with pytest.raises(TargetMissingError):
        append_jdbc(rows, url, "no_such_table", props)
    assert not jdbc_table_exists(spark, url, "no_such_table", props)
    rows.limit(0).write.jdbc(url, "present", properties=props)
    append_jdbc(rows, url, "present", props, partitions=2)
    assert spark.read.jdbc(url, "present", properties=props).count() == 1


def test_lone_carriage_returns_and_skipped_lines():
    # Made-up text: a blank first line, and a carriage return inside a record.
    records = list(split_records("\r\nhead,er\r\na\rb,c\r\n\n\"x\",y\r", skip_lines=2))
    assert [(n, raw, crlf, ok, fields) for n, raw, crlf, ok, fields in records] == [
        (2, "a\rb,c", True, True, ["a\rb", "c"]),
        (3, '"x",y\r', False, True, ["x", "y\r"]),
    ]


def test_a_load_runs_from_the_command_line(spark, target, tmp_path):
    from dayport.__main__ import run

    # Made-up tables: one spec, its columns, and one landed object.
    _specs(spark).write.parquet(str(tmp_path / "load_specs.parquet"))
    _files(spark, [("bkt/in/a.csv", "1,,,a\n2,,,b\n")]).write.parquet(str(tmp_path / "landed_files.parquet"))
    columns = "table_name string, ordinal int, column_name string, data_type string, nullable boolean"
    spark.createDataFrame([], columns).write.parquet(str(tmp_path / "target_columns.parquet"))
    assert run(spark, ["run_bulk_load", "--tables", str(tmp_path), "--param", "spec_id=1"]) == 1
    assert spark.table(target).count() == 2


def test_workers_hold_few_objects_and_records_at_once(spark):
    import pyarrow as pa

    objects = pa.RecordBatch.from_pydict({"object_key": ["a", "b"], "content": ["1,x\n", f"2,{'y' * 1000}\n" * 5000]})
    parts = list(_splitter(",", 0)([objects]))
    assert sum(p.num_rows for p in parts) == 5001 and max(p.nbytes for p in parts) < 6_000_000
    spark.conf.unset(ARROW_BATCH_BYTES)
    landed_records(spark.createDataFrame([("a", "1")], "object_key string, content string"))
    assert int(spark.conf.get(ARROW_BATCH_BYTES)) <= 4 * 1024 * 1024
