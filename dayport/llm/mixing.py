"""Mix sources to target weights by balanced sampling (the cube method).

A source's target over its size says how often each of its documents is taken:
the whole part always, the rest as an inclusion probability.  The flight moves
these probabilities, three documents at a time, along the direction that
changes neither the expected number of documents nor that of words, until one
of them is 0 or 1.  A block of documents ends with at most two undecided ones;
those of all blocks form the next level's blocks, and the last few of a source
land where its words come nearest to the target.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayport.llm.columns import WORD, text_or_empty, unused
from dayport.session import ship_package, work_root

#: Documents that one flight works on.
BLOCK = 4096
#: Documents of each source that wait for the landing.
LANDING = 10
_EPS = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """The target of each source, from rows of (source, source_size).

    Sources in order of code points, null last, get the weights in turn and
    share ``share`` times all words.  None gets more than ``cap`` times its
    size; what is above is shared out again by weight.
    """
    weight = F.get(F.array(*map(F.lit, map(float, weights))), (F.col("rank") - 1) % len(weights))
    # The windows run over one small row for each source.
    everything = Window.partitionBy(F.lit(0))
    full = everything.orderBy(F.col("limit") / F.col("weight"), "rank")
    ranked = (
        sizes.withColumn("rank", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))))
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(cap)))
    )
    # Sources fill up in order of limit over weight: a source is at its limit
    # if an equal level for it and all later ones would be above that.
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    words = F.sum("source_size").over(everything) * F.lit(float(share))
    rest = words - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(rest / open_weight < F.col("limit") / F.col("weight"), rest / open_weight)
    return (
        ranked.withColumn("level", level)
        .withColumn("first", F.first("level", ignorenulls=True).over(full))
        .withColumn("target", F.coalesce(F.col("first") * F.col("weight"), "limit"))
        .select("source", "source_size", "n_docs", "rank", "target")
    )


def _fly(size: np.ndarray, chance: np.ndarray, draws: np.random.Generator) -> None:
    """Move ``chance`` to 0 or 1 in place, but for at most two entries."""
    random = iter(draws.random(len(size) + 3).tolist())
    x, p = size.tolist(), chance.tolist()
    open_, later = [], iter([i for i, c in enumerate(p) if _EPS < c < 1 - _EPS])
    while True:
        while len(open_) < 3 and (i := next(later, None)) is not None:
            open_.append(i)
        if len(open_) < 3:
            break
        a, b, c = open_
        move = (x[c] - x[b], x[a] - x[c], x[b] - x[a])
        if not any(move):
            move = (1, -1, 0)
        up = min((1 - p[i]) / m if m > 0 else p[i] / -m for i, m in zip(open_, move) if m)
        down = min(p[i] / m if m > 0 else (1 - p[i]) / -m for i, m in zip(open_, move) if m)
        step = up if next(random) * (up + down) < down else -down
        for i, m in zip(open_, move):
            p[i] += step * m
            if p[i] < _EPS or p[i] > 1 - _EPS:
                p[i] = float(round(p[i]))
        open_ = [i for i in open_ if 0 < p[i] < 1]
    chance[:] = p


def _land(size: np.ndarray, chance: np.ndarray, held: np.ndarray) -> None:
    """Decide the undecided and the held-back entries, so that the words come nearest to what is expected."""
    left = np.union1d(np.flatnonzero((chance > _EPS) & (chance < 1 - _EPS)), held)
    take = np.array(list(product((0.0, 1.0), repeat=len(left)))).reshape(1 << len(left), len(left))
    words = np.abs(take @ size[left] - size[left] @ chance[left])
    chance[left] = take[np.lexsort([np.abs(take.sum(axis=1) - chance[left].sum()), words])[0]]


def _flight(seed: int, level: int, last: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """The work on one block: fly, and on the last level land."""

    def fly(key: tuple, block: pa.Table) -> pa.Table:
        block = block.drop_columns("block").sort_by([(c, "ascending") for c in ("id", "size", "text_hash")])
        size, chance = block["size"].to_numpy(), block["chance"].to_numpy().copy()
        draws = np.random.default_rng([seed, level, *(k.as_py() for k in key)])
        open_ = np.flatnonzero((chance > _EPS) & (chance < 1 - _EPS))
        held = draws.permutation(open_)[: LANDING if last else 0]
        flying = np.setdiff1d(open_, held)
        moved = chance[flying]
        _fly(size[flying], moved, draws)
        chance[flying] = moved
        if last:
            _land(size, chance, held)
        taken = chance > 1 - _EPS
        columns = dict(zip(block.column_names, block.columns))
        columns["copies"] = pa.array(block["copies"].to_numpy() + taken)
        columns["chance"] = pa.array(np.where(taken | (chance < _EPS), 0.0, chance))
        return pa.table(columns)

    return fly


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    cap: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document.

    Returns a row for each row of ``docs``: id, text_hash, size (words; null
    text: 0), source_size, target (of its source) and copies.  A null source is
    a source of its own; a source without words has the target 0 and is left
    out.  The same rows and seed give the same mix, however they are stored.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    units = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(text_col).alias("text_hash"),
    ).checkpoint()
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = source_targets(sizes, weights, share, cap)
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    undecided = (
        units.join(targets, units.source.eqNullSafe(targets.source))
        .withColumn("copies", F.floor(rate + _EPS).cast("long"))
        .withColumn("chance", F.greatest(rate - F.col("copies"), F.lit(0.0)))
        .select("id", "text_hash", "size", "source_size", "target", "rank", "n_docs", "copies", "chance")
    )
    schema = undecided.schema
    decided, level = [], 0
    while True:
        last = most <= BLOCK
        blocks = F.lit(1) if last else F.ceil(F.col("n_docs") / BLOCK)
        flown = (
            undecided.withColumn("block", F.pmod(F.xxhash64("id", "text_hash", F.lit(level)), blocks))
            .groupBy("rank", "block")
            .applyInArrow(_flight(seed, level, last), schema)
        )
        if last:
            decided.append(flown)
            break
        # What is decided and what goes on both come from here.
        flown = flown.checkpoint()
        decided.append(flown.where("chance = 0"))
        undecided = flown.where("chance > 0").withColumn("n_docs", 2 * F.ceil(F.col("n_docs") / BLOCK))
        most, level = 2 * math.ceil(most / BLOCK), level + 1
    mixed = decided[0]
    for more in decided[1:]:
        mixed = mixed.unionByName(more)
    return mixed.select(F.col("id").alias(id_col), "text_hash", "size", "source_size", "target", "copies")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with each row as often as plan_mix() takes it; equal rows share one decision."""
    key, hash_, copies, copy = unused(docs, "mix_id", "mix_hash", "mix_copies", "mix_copy")
    plan = plan_mix(docs, id_col, text_col, **options).where("copies > 0")
    plan = plan.select(F.col(id_col).alias(key), F.col("text_hash").alias(hash_), F.col("copies").alias(copies))
    same = F.col(id_col).eqNullSafe(F.col(key)) & (F.xxhash64(text_col) == F.col(hash_))
    return (
        docs.join(plan.dropDuplicates([key, hash_]), same)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
        .select(*docs.columns)
    )
