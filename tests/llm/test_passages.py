"""Removal of repeated passages against a plain search for equal windows."""

from __future__ import annotations

import random

import pyarrow as pa

from dayport.llm import passages
from dayport.llm.passages import drop_repeats

SCHEMA = "doc_id long, text string, found string"


def plain(rows: list[tuple], k: int) -> list[tuple]:
    """Each row's remaining words, by a dictionary of all windows."""
    first: dict[tuple, float] = {}
    texts = [(float("inf") if i is None else i, (t or "").encode().split()) for i, t in rows]
    for i, words in texts:
        for at in range(len(words) - k + 1):
            window = tuple(words[at : at + k])
            first[window] = min(i, first.get(window, i))
    out = []
    for (doc_id, _), (i, words) in zip(rows, texts):
        gone = {
            j
            for at in range(len(words) - k + 1)
            if first[tuple(words[at : at + k])] < i
            for j in range(at, at + k)
        }
        left = [w.decode() for j, w in enumerate(words) if j not in gone]
        out.append((doc_id, len(words), len(gone), " ".join(left)))
    return sorted(out, key=str)


def check(spark, rows: list[tuple], k: int) -> None:
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(3)
    got = drop_repeats(docs, k=k).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got), key=str) == plain(rows, k)


def test_shared_passages(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["é", "ß", "日本"]
    passages = [[draw.choice(words) for _ in range(n)] for n in (13, 14, 30, 60)]
    rows = []
    for i in range(120):
        text = [draw.choice(words) for _ in range(draw.randint(0, 80))]
        for _ in range(draw.randint(0, 2)):
            at = draw.randint(0, len(text))
            text[at:at] = draw.choice(passages)
        rows.append((draw.randint(0, 100), draw.choice([" ", "\n", " \t "]).join(text)))
    rows += rows[:5]
    check(spark, rows, 13)


def test_odd_rows(spark):
    long = " ".join(f"x{i % 50}" for i in range(30_000))
    rows = [(1, None), (2, ""), (None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (3, "z a b c d e f")]
    rows += [(4, "\n\n"), (5, "one"), (6, long), (7, long), (8, "a b c d e f g")]
    check(spark, rows, 4)


def test_empty_table(spark):
    assert drop_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_windows_of_a_frequent_word_pair_are_spread(spark, monkeypatch):
    monkeypatch.setattr(passages, "_BUCKET", 2_000)
    monkeypatch.setattr(passages, "_HEAVY", 100)
    # The pair with the smallest hash is in every window of these texts.
    pairs = [f"x{i} y{i}" for i in range(20_000)]
    hashes = passages.Words([" ".join(pairs).encode()]).runs(2)[::2]
    pair, draw = pairs[int(hashes.argmin())], random.Random(8)
    rows = [(i, f"a{draw.random()} {pair} b{draw.random()}") for i in range(1500)]
    rows += [(2000 + i, text) for i, (_, text) in enumerate(rows[:40])]
    sizes, pack = [], passages._pack

    def noted(*options):
        batch = pa.record_batch([pa.array([i for i, _ in rows]), pa.array([text for _, text in rows])], ["id", "text"])
        for packed in pack(*options)([batch]):
            sizes.extend(packed["strings"].to_pylist())
        return pack(*options)

    monkeypatch.setattr(passages, "_pack", noted)
    check(spark, rows, 4)
    assert sum(sizes) == len(rows) and max(sizes) < 500
