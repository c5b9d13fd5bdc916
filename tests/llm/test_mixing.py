"""Source targets against sharing out step by step, and what the mix takes."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from dayport.llm import mixing, queries
from dayport.session import read_table


def targets(sizes: dict, share: float = 1.5, cap: float = 2.0) -> dict:
    """Share out by weight; what is above a source's limit goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, rest, open_ = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while rest > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in list(open_):
            target[s] += rest * weight[s] / total
        rest = 0.0
        for s in list(open_):
            if target[s] >= cap * sizes[s]:
                rest += target[s] - cap * sizes[s]
                target[s] = cap * sizes[s]
                open_.discard(s)
    return target


def test_sources_come_near_their_targets(spark, tables):
    docs = read_table(spark, tables, "documents").selectExpr("doc_id", "text", "if(source = 'src3', null, source) AS source")
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    of = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    plan = mixing.plan_mix(docs).collect()
    for r in plan:
        sizes[of[r.doc_id]] += r["size"]
        taken[of[r.doc_id]] += r["size"] * r.copies
        target[of[r.doc_id]] = r.target
        assert 0 <= r.copies <= 2 and r.source_size > 0
    want = targets(sizes)
    for source in sizes:
        assert abs(target[source] - want[source]) < 1e-3
        assert abs(taken[source] - want[source]) < 0.01 * want[source] + 1
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(docs.repartition(7)).collect()))


def test_several_levels_keep_the_balance(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 64)
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "concat('s', if(id % 3 = 0, 0, id % 40)) AS source", "repeat('w ', int(1 + id * 7919 % 97)) AS text"
    )
    taken = F.sum(F.col("size") * F.col("copies")).alias("taken")
    plan = mixing.plan_mix(docs).join(docs.select("doc_id", "source"), "doc_id")
    for r in plan.groupBy("source", "target").agg(taken).collect():
        assert abs(r.taken - r.target) <= 0.02 * r.target + 3


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", "a"), (None, "x y", "a"), (None, "x y", "a"), (3, "x", "b"), (4, "w " * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).collect()
    assert sorted(r["size"] for r in plan) == [0, 0, 1, 2, 2, 100_000]
    assert set(mixing.mix(docs).columns) == set(docs.columns)
    assert mixing.plan_mix(docs.where("false")).collect() == []


def test_mixed_rows_repeat_as_planned(spark, tables_small):
    copies = {r.doc_id: r.copies for r in queries.source_mix(spark, tables_small).collect()}
    got = defaultdict(int)
    for r in mixing.mix(read_table(spark, tables_small, "documents")).select("doc_id").collect():
        got[r.doc_id] += 1
    assert got == {i: n for i, n in copies.items() if n}
