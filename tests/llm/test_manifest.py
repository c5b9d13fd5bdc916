"""The distributed manifest against a tree built in one piece."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dayport.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, leaf string"


def leaf(row: tuple, more: int = 0) -> str:
    doc_id, text, lang, source, n_chars, _ = row
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return manifest.digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def reduce_tree(nodes: list[str], place: int, node: str) -> tuple[str, str, list[str]]:
    """A plain tree's root, its root with another node at a place, and that node's siblings."""
    siblings = []
    while len(nodes) > 1:
        pair = place // 2 * 2
        siblings += [n for i, n in enumerate(nodes[pair : pair + 2], pair) if i != place]
        run = [node if i == place else n for i, n in enumerate(nodes[pair : pair + 2], pair)]
        nodes, place, node = (
            [manifest.digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)],
            place // 2,
            manifest.digest("".join(run)),
        )
    return nodes[0], node, siblings


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_equals_a_tree_in_one_piece(spark, levels):
    draw = random.Random(levels)
    langs = ["en"] * 9 + ["de", "ä", "z", None, ""]
    rows = [
        (i, draw.choice([None, "", "Téxt " * 30, str(i)]), draw.choice(langs), draw.choice(["s", None]), draw.choice([None, i]), "x")
        for i in draw.sample(range(1000), 150)
    ] + [(2000, "alone", "fr", None, 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    changed = {"n_chars": F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    got = {r.doc_id: r for r in manifest.dataset_manifest(docs, COLUMNS, changes=changed, block_levels=levels).collect()}
    assert len(got) == len(rows)

    groups: dict = {}
    for row in sorted(rows):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf(row) for row in groups[lang]] for lang in order}
    subroots = [reduce_tree(leaves[lang], 0, "")[0] for lang in order]
    for place, lang in enumerate(order):
        for i, row in enumerate(groups[lang]):
            new = leaf(row, row[0] % 3 == 0)
            subroot, changed_subroot, one = reduce_tree(leaves[lang], i, new)
            root, changed_root, two = reduce_tree(subroots, place, changed_subroot)
            found = got[row[0]]
            assert (found.leaf, found.subroot, found.root) == (leaves[lang][i], subroot, root)
            assert found.proof_sha256 == manifest.digest("".join(one + two))
            assert found.folded_root == changed_root
            assert (found.copied is None) == (new == found.leaf)
            if found.copied:
                assert found.copied[0] == new and found.copied[-1] == found.folded_root != root


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, None)] * 3, SCHEMA)
    assert manifest.dataset_manifest(docs.where("false"), COLUMNS).collect() == []
    found = manifest.dataset_manifest(docs, COLUMNS).collect()
    one = leaf((1, "a", "en", "s", 1, None))
    pair = manifest.digest(one + one)
    root = manifest.digest(pair + manifest.digest(one))
    assert {(r.leaf, r.root, r.folded_root, r.copied) for r in found} == {(one, root, root, None)} and len(found) == 3
