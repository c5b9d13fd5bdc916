"""Secret spans against plain regular expressions; all credentials are made up for the test."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from dayport.llm.secrets import BASE_RULES, MORE_RULES, Rule, Scanner, find_secrets, trigram_query

RULES = BASE_RULES + MORE_RULES


def plain(text: str) -> list[tuple]:
    found = [
        (m.start(), number, m.end())
        for number, rule in enumerate(RULES)
        for m in rule.compiled().finditer(text)
        if len(m[rule.group]) >= rule.least
    ]
    return sorted(found)


def test_index_skips_no_match():
    draw = random.Random(2)
    parts = [
        "password", "PassWD", "secret", "api_key", "APIKEY", "token", ": ", "=", "'", '"', " ", "é", "\n", "a1b2c3", "deadbeef" * 3,
        "AKIA" + "Q7" * 8, "AKIA", "eyJhbGciOiJI", ".", "ghp_" + "x1" * 18, "https://", "user:pass@host", "-----BEGIN PRIVATE KEY-----",
    ]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(3000)]
    array = pa.array(["skipped", *texts]).slice(1)
    assert Scanner(RULES).scan(array) == [plain(t) for t in texts]


def test_mandatory_trigrams():
    assert trigram_query(BASE_RULES[2].pattern) == []
    assert trigram_query("AB?CD+") == []
    assert trigram_query("xyz|uvwx") == [[frozenset({b"uvw", b"vwx"}), frozenset({b"xyz"})]]
    assert Rule("k", "a").compiled().flags & re.ASCII


def test_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "日 token=abcdef1", "x"), (3, "日 token=abcdef1", "x"), (4, "a" * 200_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert got == {1: [], 2: [], 3: [("assign", 2, 15)], 4: [("hex", 0, 200_000)]}
    assert find_secrets(docs.where("false")).collect() == []
