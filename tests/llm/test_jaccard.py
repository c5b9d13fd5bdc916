"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from dayport.llm import jaccard

SCHEMA = "doc_id long, text string, group_id string"


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    if len(words) < n:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def plain(rows: list[tuple], n: int, percent: int) -> list[tuple]:
    """(id, set size, component) by comparing all pairs of rows."""
    sets = [shingles(t, n) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None]
        out.append((doc_id, len(sets[i]), min(ids, default=None)))
    return sorted(out, key=str)


def edited(draw: random.Random, words: list[str], text: list[str], edits: int) -> list[str]:
    text = list(text)
    for _ in range(edits):
        at = draw.randrange(len(text) + 1)
        text[at : at + draw.randint(0, 1)] = [draw.choice(words)] * draw.randint(0, 1)
    return text


@pytest.mark.parametrize("percent, blocks", [(85, 4096), (60, 4096), (85, 16)])
def test_all_links_are_kept(spark, monkeypatch, percent, blocks):
    monkeypatch.setattr(jaccard, "_DOCS", blocks)
    draw = random.Random(percent + blocks)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "A", "a"]
    rows, i = [], 0
    for size in (1, 2, 3, 4, 5, 7, 12, 20, 45, 90, 200, 400):
        for _ in range(3):
            text = [draw.choice(words) for _ in range(size)]
            for _ in range(draw.randint(1, 9)):
                rows.append((i := i + 1, " ".join(edited(draw, words, text, draw.randint(0, 1 + size // 20)))))
    rows = [(n, t) for n, (_, t) in zip(draw.sample(range(10_000), len(rows)), rows)]
    rows += [(20_000, None), (20_001, ""), (20_002, " \n"), (None, rows[0][1]), (None, "some other words here and there"), rows[5]]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(4)
    got = jaccard.group_similar(docs, n=4, percent=percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == plain(rows, 4, percent)


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(3)
    for percent in (50, 70, 85, 95):
        bands = jaccard.Bands(percent)
        for size in (1, 2, 3, 5, 8, 13, 30, 80, 300, 2000):
            for _ in range(20):
                a = draw.integers(0, 1 << 63, size, np.uint64)
                keep = draw.random(size) < draw.uniform(percent / 100, 1)
                b = np.concatenate([a[keep], draw.integers(0, 1 << 63, int(draw.integers(0, 1 + size // 10)), np.uint64)])
                both = int(keep.sum())
                if len(b) and 100 * both >= percent * (size + len(b) - both):
                    signature, owner = bands.signatures(np.concatenate([a, b]), np.array([size, len(b)]))
                    assert np.intersect1d(signature[owner == 0], signature[owner == 1]).size, (percent, size)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text), (2, text + " more"), (9, "quite another text about nothing"), (4, None), (5, None)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    assert sorted(r.doc_id for r in jaccard.keep_one_of_each(docs).collect()) == [2, 4, 5, 9]
    assert jaccard.keep_one_of_each(docs.where("false")).collect() == []


def test_signatures_of_several_sets():
    for seed in range(200):
        draw = random.Random(seed)
        rows = sorted((draw.randint(-3, 4), draw.randint(-2, 3)) for _ in range(draw.randint(0, 40)))
        batches, at = [], 0
        while at < len(rows):
            run = rows[at : (at := at + draw.randint(1, 7))]
            batches.append(pa.RecordBatch.from_pylist([{"signature": s, "node": n} for s, n in run]))
        found = [tuple(row.values()) for batch in jaccard._shared(batches) for row in batch.to_pylist()]
        expected = [row for row in set(rows) if len({n for s, n in rows if s == row[0]}) > 1]
        assert sorted(found) == sorted(expected)
