"""Fingerprints against true similarities, and edited texts against plain slicing."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from dayport.llm import fingerprints


def shingles(text: str) -> frozenset:
    words = text.encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_likeness_is_unbiased(spark):
    draw = random.Random(4)
    rows = []
    for i in range(300):
        a = [f"w{draw.randrange(10_000)}" for _ in range(draw.choice((8, 40, 400)))]
        cut = draw.randrange(len(a))
        b = a[:cut] + [f"v{draw.randrange(10_000)}" for _ in a[cut:]]
        rows.append((" ".join(a), " \t".join(b)))
    pairs = spark.createDataFrame(rows, "a string, b string")
    one, other = fingerprints.fingerprint("a"), fingerprints.fingerprint("b")
    errors = []
    for r in pairs.select("a", "b", one.alias("x"), other.alias("y")).withColumn("near", fingerprints.likeness("x", "y")).collect():
        a, b = shingles(r.a), shingles(r.b)
        errors.append(r.near - len(a & b) / len(a | b))
    assert abs(sum(errors) / len(errors)) < 0.01 and max(map(abs, errors)) < 0.25


def test_edited_texts(spark):
    rows = [(5, "abcdé"), (1, "x"), (9, None), (7, "one two three four five six"), (20, "日本語 text"), (20, "日本語 text")]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(sorted((i, t or "") for i, t in rows))
    ids = list(texts)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[after][:half]
        assert got[i].n_chars == len(texts[i])
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_odd_tables(spark):
    rows = [(None, "a"), (None, None), (3, "a b"), (3, "c"), (3, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert fingerprints.compare_with_edits(docs).count() == 5
    assert fingerprints.compare_with_edits(docs.where("false")).collect() == []
    prints = docs.select(fingerprints.packed(fingerprints.fingerprint("text")).alias("p"), F.col("text"))
    assert {len(r.p) for r in prints.collect()} == {2 * fingerprints.BINS}
