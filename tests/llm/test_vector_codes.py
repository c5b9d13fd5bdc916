"""Codes of vectors against a search of all entries."""

from __future__ import annotations

import numpy as np
import pytest

from dayport.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("spread", [2, 50, 3000])
def test_nearest_entries_and_ties(spread):
    draw = np.random.default_rng(spread)
    entries = draw.integers(-spread, spread, (60, 5))
    entries[30:40] = entries[:10]
    parts = np.concatenate([draw.integers(-2 * spread, 2 * spread, (500, 5)), entries])
    for got, expected in zip(vector_codes.nearest(parts, entries), plain_nearest(parts, entries)):
        assert got.tolist() == expected.tolist()


def test_codebooks_and_codes(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(0, 0.2, (300, 8)).astype(np.float32)
    vectors[100:150] = vectors[:50]
    rows = [(i, v.tolist(), [None, 1, 2][i % 3], "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, "x"), (-2, [None] * 8, 1, "x"), (-3, [float("nan")] * 8, 1, "x"), (-4, [float("-inf")] * 8, None, "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)

    whole = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64)
    books = whole[:20].reshape(20, 4, 2).transpose(1, 0, 2).copy()
    parts = whole.reshape(-1, 4, 2).transpose(1, 0, 2)
    for _ in range(3):
        for book, own in zip(books, parts):
            index, _ = plain_nearest(own, book)
            for entry in set(index.tolist()):
                book[entry] = own[index == entry].sum(axis=0) // (index == entry).sum()
    found = vector_codes.fit_codebooks(table, entries=20, rounds=3)
    assert found.tolist() == books.tolist()

    codes, errors = zip(*(plain_nearest(own, book) for own, book in zip(parts, books)))
    coded = vector_codes.with_group_error(vector_codes.compress(table, found)).collect()
    assert len(coded) == len(rows)
    total = {label: int(sum(sum(errors)[i] for i, *_, in rows if i % 3 == k)) for k, label in enumerate([None, 1, 2])}
    for row in coded:
        assert list(row.code) == [int(c[row.vec_id]) for c in codes]
        assert row.error == sum(e[row.vec_id] for e in errors) and row.group_error == total[row.label]


def test_empty_tables_and_bad_lengths(spark):
    none = spark.createDataFrame([(1, None, None, None)], SCHEMA)
    books = vector_codes.fit_codebooks(none)
    assert books.size == 0 and vector_codes.compress(none, books).collect() == []
    mixed = spark.createDataFrame([(1, [0.0] * 8, None, None), (2, [0.0] * 4, None, None)], SCHEMA)
    with pytest.raises(Exception, match="different lengths"):
        vector_codes.fit_codebooks(mixed)
