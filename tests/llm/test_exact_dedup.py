"""Exact copies against SQL on the tables and small odd rows."""

from __future__ import annotations

from dayport.llm import queries
from dayport.llm.exact_dedup import drop_copies, mark_copies
from conftest import duck_rows, rows_of

SCHEMA = "doc_id long, text string, norm string, kept string"


def test_matches_sql(spark, duck, tables):
    assert rows_of(queries.exact_copies(spark, tables)) == duck_rows(duck, queries.EXACT_COPIES_SQL)


def test_odd_rows(spark):
    rows = [(5, "Éa B"), (3, "Éa b"), (4, "éa b"), (None, "ÉA B"), (7, None), (8, ""), (3, "Éa b"), (None, "x"), (None, "x")]
    docs = spark.createDataFrame([(*row, "n", "k") for row in rows], SCHEMA)
    got = mark_copies(docs).collect()
    assert {(r.text, r.keep_id, r.group_size) for r in got if r.doc_id in (3, 4, 5)} == {
        ("Éa B", 3, 4), ("Éa b", 3, 4), ("éa b", 4, 1)
    }
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in left.collect()) == [
        (False, 3, "Éa b"), (False, 4, "éa b"), (False, 7, None), (True, 0, "x")
    ]
    assert mark_copies(docs.where("false")).collect() == []


def test_a_text_with_most_rows_is_spread(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 < 2, 'Same', concat('t', id)) AS text")
    got = mark_copies(docs, keep="largest")
    assert got.where("kept").count() == 1001
    assert got.where("text = 'Same'").select("keep_id", "group_size").distinct().collect() == [(2998, 2000)]
