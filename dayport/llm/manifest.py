"""A Merkle manifest of a dataset, with versions for changed documents.

Every row is a leaf.  Leaves of a group, in order of their ids, are hashed two by
two up to the group's root, and the groups' roots likewise up to the dataset's.
The tree is persistent: a changed leaf makes a version of its own, which copies
the leaf's ancestors and shares every other node with the original.

The tree is built in aligned blocks of 4,096 nodes, each by one task, whose roots
are the nodes of the next tier.  Blocks then learn their path to the top (one
row each), so that versions end where their leaf lies: the top of the tree,
which all versions pass, is no bottleneck.

A path is a list of frames, one for each level: the digests hashed together, with
``+`` in place of the node at hand.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from dayport.session import ship_package, work_root

#: Levels of the tree that one task builds: blocks of 4,096 nodes.
_LEVELS = 12
_NODES = "tree string, place long, total long, digest string"
_PATHS = "tree string, place long, path array<string>, root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str], total: int, height: int) -> list[list[str]]:
    """The levels of a block over its nodes, the block's root last.

    A block that is the whole tree (of ``total`` nodes) ends with one node; any
    other goes up ``height`` levels, also where a node has no sibling.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 if total <= 1 << height else len(levels) <= height:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def path(levels: list[list[str]], place: int) -> list[str]:
    """The frames between a node of a block and the block's root."""
    frames = []
    for nodes in levels[:-1]:
        other = nodes[place ^ 1] if place ^ 1 < len(nodes) else ""
        frames.append(other + "+" if place & 1 else "+" + other)
        place >>= 1
    return frames


def copies(node: str, frames: list[str]) -> list[str]:
    """The ancestors that a changed node needs copied, up to the root."""
    made = []
    for frame in frames:
        node = digest(frame.replace("+", node))
        made.append(node)
    return made


def _levels(nodes: pa.Table, height: int) -> list[list[str]]:
    return climb(nodes["digest"].to_pylist(), nodes["total"][0].as_py(), height)


def _block_root(height: int) -> Callable[[pa.Table], pa.Table]:
    """The nodes of a block to the node that stands for it in the next tier."""

    def root(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        place, total = nodes["place"][0].as_py() >> height, -(-nodes["total"][0].as_py() >> height)
        node = {"place": [place], "total": [total], "digest": _levels(nodes, height)[-1]}
        return pa.table({"tree": nodes["tree"][:1], **node})

    return root


def _node_paths(height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The nodes of a block, and the block's path to the top, to their own paths."""

    def paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        levels, rest = _levels(nodes, height), above["path"][0].as_py()
        found = {
            "path": pa.array([path(levels, i) + rest for i in range(len(nodes))], pa.list_(pa.string())),
            "root": above["root"].take([0] * len(nodes)),
        }
        return pa.table({"tree": nodes["tree"], "place": nodes["place"], **found})

    return paths


def _top_paths(nodes: DataFrame, height: int) -> DataFrame:
    """The path of every node (tree, place, total, digest) to its tree's root, and the root."""
    if nodes.where("total > 1").isEmpty():
        path = F.array().cast("array<string>").alias("path")
        return nodes.select("tree", "place", path, F.col("digest").alias("root"))
    blocked = nodes.withColumn("block", F.shiftright("place", height))
    roots = blocked.groupBy("tree", "block").applyInArrow(_block_root(height), _NODES).checkpoint()
    above = _top_paths(roots, height).withColumnRenamed("place", "block")
    both = blocked.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    return both.applyInArrow(_node_paths(height), _PATHS)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``place`` in its ``tree``, in the given order, and the tree's ``total``.

    Rows are sorted over ranges, so a tree may span many tasks; the places where a
    range starts come from the numbers of rows before it.
    """
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    spread = spread.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("at", 33).alias("task")
    runs = spread.groupBy("tree", task).agg(F.min("at").alias("first"), F.count("at").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("task")) - F.col("rows")
    runs = runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("total"))
    placed = spread.withColumn("task", task).join(runs, ["tree", "task"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def _versions(height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The leaves of a block, and the block's path to the top, to the manifest's rows."""

    def versions(leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        levels, rest = _levels(leaves, height), above["path"][0].as_py()
        # Worked out anew from the leaves; versions without a change share it.
        folded = [*levels[-1], *copies(levels[-1][0], rest)][-1]
        proofs, roots, made = [], [], []
        for i, changed in enumerate(leaves["changed"].to_pylist()):
            frames = path(levels, i) + rest
            proofs.append(digest("".join(frames).replace("+", "")))
            made.append(None if changed is None else [changed, *copies(changed, frames)])
            roots.append(folded if changed is None else made[-1][-1])
        same = [0] * len(leaves)
        return pa.table(
            {
                "id": leaves["id"],
                "leaf": leaves["digest"],
                "subroot": above["subroot"].take(same),
                "root": above["root"].take(same),
                "proof_sha256": proofs,
                "folded_root": roots,
                "copied": pa.array(made, pa.list_(pa.string())),
            }
        )

    return versions


def leaf(values: list[Column]) -> Column:
    """The digest of a row's values: each as its length in bytes and itself, null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def dataset_manifest(
    docs: DataFrame,
    columns: list[str],
    id_col: str = "doc_id",
    group_col: str = "lang",
    changes: Mapping[str, Column] | None = None,
    block_levels: int = _LEVELS,
) -> DataFrame:
    """The manifest of ``docs`` over some of its columns, one row for each of its rows.

    ``changes`` gives columns new values; each row that they alter makes a
    version.  Returned are: the id; leaf, subroot (of the row's group) and root, all
    of the original; proof_sha256, the digest of the siblings on the way to the
    root; folded_root, which the row's version leads to, the same siblings given;
    copied, the nodes that the version copied, its leaf first, or null if the row
    didn't change.

    Groups come in byte order, null first.  Rows with the same id are ordered by
    their digests.  A group of one row has that leaf as its subroot.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    changes = dict(changes or {})
    old, new = [F.col(c) for c in columns], [changes.get(c, F.col(c)) for c in columns]
    differs = F.lit(False)
    for column, value in changes.items():
        differs |= ~F.col(column).eqNullSafe(value)
    # Texts are read once; from here on a row is its digests.
    leaves = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        leaf(old).alias("digest"),
        F.when(differs, leaf(new)).alias("changed"),
    ).checkpoint()
    placed = _placed(leaves, "id", "digest")
    blocked = placed.withColumn("block", F.shiftright("place", block_levels)).checkpoint()
    nodes = blocked.select("tree", "block", "place", "total", "digest").groupBy("tree", "block")
    blocks = nodes.applyInArrow(_block_root(block_levels), _NODES).checkpoint()
    in_group = _top_paths(blocks, block_levels).checkpoint()

    # The groups' roots form a tree of their own.
    subroots = in_group.where("place = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")
    )
    subroots = _placed(subroots, "name")
    tops = _top_paths(subroots.select("tree", "place", "total", "digest"), block_levels)
    tops = tops.join(subroots.select("place", "name"), "place")
    tops = tops.select(F.col("name").alias("tree"), F.col("path").alias("rest"), F.col("root").alias("top"))
    above = in_group.join(tops, "tree").select(
        "tree",
        F.col("place").alias("block"),
        F.concat("path", "rest").alias("path"),
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
    )

    schema = leaves.select("id").schema
    for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root"):
        schema = schema.add(name, "string")
    leaves_and_paths = blocked.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    found = leaves_and_paths.applyInArrow(_versions(block_levels), schema.add("copied", ArrayType(StringType())))
    return found.withColumnRenamed("id", id_col)
