"""Documents whose sets of word n-grams are alike, found without loss.

Sets are compared within bands of size.  In a band two similar sets differ in at
most H elements.  The elements' universe is dealt out to segments by hash, more
than H of them: some segments then hold the same elements of both sets, and a
hash of a segment's elements is a signature that both have.  A segment may also
count twice: it is indexed with all its one-deletion neighbours, so that one
difference still leaves a common signature.  Each band takes the mix of both
kinds that costs least.

Signatures only name candidates, many of them by chance.  Each set has a sketch:
how many of its elements fall into each of some buckets.  Two sets differ in at
least as many elements as their sketches do, so sets that share a signature stay
together only if their sketches allow a link.  Those are then brought together and
their overlaps counted; a link rests on these counts alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayport.llm.columns import text_or_empty, unused
from dayport.llm.components import connected_components
from dayport.llm.words import Words, chunks, mixed
from dayport.session import new_run_dir, ship_package, shuffles_freed, work_root

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Documents and elements that one task compares at once; larger groups are
#: split into blocks and compared block by block.
_DOCS, _ELEMENTS = 4096, 4_000_000
_DIGEST = ["id", "mark", "n_shingles", "node", "short", "sketch"]
#: A set stands for others of a batch, or of a signature, that differ from it by
#: up to this part of its size.
_CLOSE, _NEAR = 1 / 20, 1 / 4
#: The share of all sets that makes an element common.
_COMMON = 0.005


def shingle_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word n-grams, and how many each text has.

    Texts are lower-cased (A-Z); one with fewer words has its whole sequence as
    its only n-gram.
    """
    words = Words([t.lower() for t in texts])
    hashes, whole = words.runs(n), words.whole(n)
    element, text = hashes[whole], words.text[: len(whole)][whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    first = np.cumsum(words.counts) - words.counts
    for i in short.tolist():
        total = np.zeros(1, np.uint64)
        for h in words.hashes[first[i] : first[i] + words.counts[i]]:
            total = total * _ODD + h
        element = np.append(element, mixed(total + words.counts[i : i + 1].astype(np.uint64)))
        text = np.append(text, i)
    order = np.lexsort([element, text])
    element, text = element[order], text[order]
    new = np.ones(len(element), bool)
    new[1:] = (element[1:] != element[:-1]) | (text[1:] != text[:-1])
    return element[new], np.bincount(text[new], minlength=len(texts))


def _sums(element: np.ndarray, slot: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of both halves of the elements in each slot, exact in a double's 53 bits."""
    low = np.bincount(slot, (element & _LOW).astype(np.float64), slots)
    high = np.bincount(slot, (element >> _HALF).astype(np.float64), slots)
    return low.astype(np.uint64), high.astype(np.uint64)


def _named(low: np.ndarray, high: np.ndarray, salt: np.ndarray | np.uint64) -> np.ndarray:
    return mixed(mixed(low * _ODD + salt) + high)


class Bands:
    """Size bands and their segments for a similarity of ``percent`` or more."""

    def __init__(self, percent: int):
        self.percent = percent
        self.low, self.high, self.top = [1], [1], []
        while self.high[-1] < 1 << 30:
            self.low.append(self.high[-1] + 1)
            self.high.append(self.low[-1] * 3 // 2)
        self.low, self.high = np.array(self.low), np.array(self.high)
        self.top = self.high * 100 // percent  # the largest set that may be like one of the band
        most = (100 - percent) * (self.high + self.top) // (100 + percent)
        self.spare = most * 3 // 20 + 1
        weight = most + self.spare + 1
        mixes = [self._allocate(size, w) for size, w in zip(self.high.tolist(), weight.tolist())]
        self.single, self.double = np.array(mixes).T

    @staticmethod
    def _allocate(size: int, weight: int) -> tuple[int, int]:
        """How many segments count once and how many twice, for least cost.

        A signature costs one row, and what it is expected to share by chance:
        an element is taken to be in one of twenty sets of its band, and the
        rows of a thousand such sets to matter as much as one row each.
        """

        def cost(double: int) -> float:
            single = weight - 2 * double
            held = size / (single + double)
            chance = 1000 * 0.05**held
            return single * (1 + chance) + double * (1 + held + chance + held * chance / 0.05)

        double = min((0, weight // 4, weight // 2), key=cost)
        return weight - 2 * double, double

    def signatures(
        self, element: np.ndarray, count: np.ndarray, common: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """All signatures of some sets, and the set each belongs to.

        A signature of common elements alone (or of none) would name many
        candidates and say little.  Similar sets share more signatures than one
        by as many as a band has to spare, so these are left out, unless a set
        has so many that they may be all it shares with another.
        """
        rare = np.ones(len(element), np.int64)
        if common is not None and len(common):
            rare -= common[np.minimum(np.searchsorted(common, element), len(common) - 1)] == element
        owner = np.repeat(np.arange(len(count)), count)
        first = np.searchsorted(self.top, count)  # the first band that a set of this size belongs to
        last = np.searchsorted(self.high, count)
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for more in range(int((last - first)[count > 0].max(initial=-1)) + 1):
            chosen = np.flatnonzero((count > 0) & (first + more <= last))
            band = (first + more)[chosen]
            segments = (self.single + self.double)[band]
            begin = np.cumsum(segments) - segments
            place = np.full(len(count), -1)
            place[chosen] = np.arange(len(chosen))
            at = place[owner]
            x, one, at = element[at >= 0], rare[at >= 0], at[at >= 0]
            x = mixed(x ^ (band[at].astype(np.uint64) * _ODD))
            within = ((x >> _HALF) * segments[at].astype(np.uint64)) >> _HALF
            x = mixed(x + _ODD)
            slot = begin[at] + within.astype(np.int64)
            slots = int(segments.sum())
            low, high = _sums(x, slot, slots)
            held = np.bincount(slot, one, slots)
            set_ = np.repeat(np.arange(len(chosen)), segments)
            number = np.arange(slots) - begin[set_]
            salt = mixed((band[set_] << 32).astype(np.uint64) + number.astype(np.uint64))
            twice = number >= self.single[band][set_]
            idle = np.bincount(set_, np.where(twice, 2 * (held <= 1), held == 0), len(chosen))
            says = (idle > self.spare[band])[set_]
            keep = says | (held > 0)
            found.append((_named(low, high, salt)[keep], chosen[set_[keep]]))
            less = twice[slot] & (says[slot] | (held[slot] > one))
            rest = slot[less]
            found.append(
                (_named(low[rest] - (x[less] & _LOW), high[rest] - (x[less] >> _HALF), salt[rest]), chosen[set_[rest]])
            )
        return tuple(np.concatenate(part) for part in zip(*found))


@lru_cache(maxsize=4)
def _bands(percent: int) -> Bands:
    return Bands(percent)


def sketches(element: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
    """For each set the number of its elements in each bucket, of which there are half as many to as many."""
    bits = np.log2(np.maximum(count, 16)).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(1 << bits)])
    owner = np.repeat(np.arange(len(count)), count)
    bucket = mixed(element + _ODD) >> (64 - bits).astype(np.uint64)[owner]
    held = np.bincount(begin[owner] + bucket.astype(np.int64), minlength=begin[-1])
    held = np.minimum(held, 255).astype(np.uint8)
    return [held[a:b] for a, b in zip(begin.tolist(), begin[1:].tolist())]


def at_least_apart(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many elements a set differs from others at least, by its sketch and theirs (as rows)."""
    sketch, others = sketch.astype(np.int16), others.astype(np.int16)
    while len(sketch) > others.shape[1]:
        sketch = sketch[::2] + sketch[1::2]
    while others.shape[1] > len(sketch):
        others = others[:, ::2] + others[:, 1::2]
    return np.abs(others - sketch).sum(axis=1, dtype=np.int64)


def _digests(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, mark, text) to (id, mark, size of the set, its 128-bit hash, half of that, its sketch).

    Rows without a hash count elements instead: ``short`` is one that at least
    ``_COMMON`` of a batch's sets hold, ``mark`` how many do.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for start, texts in chunks(batch.column(2)):
                element, count = shingle_sets(texts, n)
                node = _set_hashes(element, count)
                here = batch.slice(start, len(texts))
                short = np.frombuffer(b"".join(node), np.int64)[::2]
                sizes = pa.array(count.astype(np.int64))
                sketch = pa.array([held.tobytes() for held in sketches(element, count)], pa.binary())
                columns = [here.column(0), here.column(1), sizes, pa.array(node, pa.binary()), pa.array(short), sketch]
                yield pa.RecordBatch.from_arrays(columns, _DIGEST)
                seen.append(element)
            if seen:
                element, often = np.unique(np.concatenate(seen), return_counts=True)
                found = often >= max(2, _COMMON * batch.num_rows)
                rows = int(found.sum())
                empty = [pa.nulls(rows, kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
                often, element = pa.array(often[found].astype(np.int64)), pa.array(element[found].view(np.int64))
                columns = [empty[0], often, empty[1], empty[2], element, empty[2]]
                yield pa.RecordBatch.from_arrays(columns, _DIGEST)

    return digest


def _set_hashes(element: np.ndarray, count: np.ndarray) -> list[bytes]:
    owner = np.repeat(np.arange(len(count)), count)
    one, two = (_named(*_sums(mixed(element + salt), owner, len(count)), salt) for salt in (np.uint64(1), np.uint64(2)))
    raw = np.stack([one, two], axis=1).tobytes()
    return [raw[i : i + 16] for i in range(0, len(raw), 16)]


def _signed(
    n: int, percent: int, common: np.ndarray
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to rows (signature, node).

    Within a batch the first set of a signature also stands for the others that are
    close to it: each of them shares a signature of their own with that set, so
    that what many documents have becomes few rows.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, sketch = [], {}
            for _, texts in chunks(batch.column(0)):
                element, count = shingle_sets(texts, n)
                node = np.frombuffer(b"".join(_set_hashes(element, count)), np.int64)[::2]
                signature, owner = _bands(percent).signatures(element, count, common)
                parts.append((signature.view(np.int64), node[owner]))
                sketch |= zip(node.tolist(), zip(count.tolist(), sketches(element, count)))
            if not parts:
                continue
            signature, node = (np.concatenate(p) for p in zip(*parts))
            order = np.argsort(signature, kind="stable")
            signature, node = signature[order], node[order]
            new = np.diff(signature, prepend=~signature[:1]) != 0
            head = node[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            tied = np.flatnonzero(~new & (node != head))
            pairs, pair = np.unique(np.stack([head[tied], node[tied]], axis=1), axis=0, return_inverse=True)
            close = np.zeros(len(pairs), bool)
            for i, (a, b) in enumerate(pairs.tolist()):
                size, held = sketch[a]
                close[i] = at_least_apart(sketch[b][1], held[None])[0] <= size * _CLOSE
            new[tied] = ~close[pair.ravel()]
            a, b = pairs[close, 0], pairs[close, 1]
            own = mixed(mixed(a.view(np.uint64)) + b.view(np.uint64)).view(np.int64)
            columns = [np.concatenate([signature[new], own, own]), np.concatenate([node[new], a, b])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "node"])

    return sign


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature and node, those whose signature several nodes have, once each."""
    last = head = None  # the row before, and the first node of its signature
    alone = True  # whether that node is the only one so far
    for batch in batches:
        if not batch.num_rows:
            continue
        signature, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        before = last or (~int(signature[0]), 0)
        new = np.diff(signature, prepend=before[0]) != 0
        row = np.flatnonzero(new | (np.diff(node, prepend=before[1]) != 0))
        last = int(signature[-1]), int(node[-1])
        if not len(row):
            continue
        signature, node, new = signature[row], node[row], new[row]
        at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        heads = np.where(at < 0, 0 if head is None else head, node[at])
        second = ~new & np.concatenate([[alone], new[:-1]])
        head, alone = heads[-1], bool(new[-1])
        rows = [np.concatenate([signature[second], signature[~new]]), np.concatenate([heads[second], node[~new]])]
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["signature", "short"])


class _Neighbours:
    """The sets of one signature, as far as they came: a few stand for all others near them.

    If two sets are similar, either one's stand-in is within reach of the other.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.nodes: list[int] = []
        self.groups = np.zeros(0, np.int64)
        self.sketches = np.zeros((0, 1), np.uint8)
        self.largest = 0

    def add(self, node: int, size: int, sketch: np.ndarray) -> list[int]:
        """Stand-ins that the set must be brought together with, one for each group of them."""
        self.largest = max(self.largest, size)
        if not self.nodes:
            self.nodes, self.groups, self.sketches = [node], np.zeros(1, np.int64), sketch[None]
            return []
        apart = at_least_apart(sketch, self.sketches)
        # Both sets may stand for close ones, whose partners are at most this far.
        most = self.largest * (1 + _CLOSE) * (100 - self.percent) / self.percent
        within = np.flatnonzero(apart <= most + self.largest * (_NEAR + 2 * _CLOSE))
        groups, first = np.unique(self.groups[within], return_index=True)
        found = [self.nodes[i] for i in within[first].tolist()]
        if len(groups):
            self.groups[np.isin(self.groups, groups)] = groups[0]
        if apart.min() > self.largest * _NEAR:
            while len(sketch) > self.sketches.shape[1]:
                sketch = np.minimum(sketch[::2].astype(np.int16) + sketch[1::2], 255).astype(np.uint8)
            while self.sketches.shape[1] > len(sketch):
                held = self.sketches.astype(np.int16)
                self.sketches = np.minimum(held[:, ::2] + held[:, 1::2], 255).astype(np.uint8)
            self.groups = np.append(self.groups, groups[0] if len(groups) else len(self.nodes))
            self.nodes.append(node)
            self.sketches = np.concatenate([self.sketches, sketch[None]])
        return [other for other in found if other != node]


def _candidates(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (signature, node, size, sketch) sorted by signature to edges between sets that may be similar."""

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, _Neighbours(percent)
        for batch in batches:
            edges = set()
            for signature, node, size, sketch in zip(*(column.to_pylist() for column in batch.columns)):
                if signature != last:
                    last, known = signature, _Neighbours(percent)
                edges |= {(other, node) for other in known.add(node, size, np.frombuffer(sketch, np.uint8))}
            a, b = zip(*edges) if edges else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return tie


def _sets(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(candidate group, node, text) to (candidate group, node, size, elements)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch.column(2)):
                element, count = shingle_sets(texts, n)
                raw, ends = element.tobytes(), 8 * np.cumsum(count)
                found = [raw[b - 8 * c : b] for b, c in zip(ends.tolist(), count.tolist())]
                here = batch.slice(start, len(texts))
                sizes = pa.array(count.astype(np.int64))
                columns = [here.column(0), here.column(1), sizes, pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["group", "node", "size", "elements"])

    return build


def links(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar sets, directly or through others.

    With ``side``, only sets of different sides are compared.  A pair is
    compared when the rarest elements of both, as many as one set may lack, have
    one in common, and when it isn't connected yet.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, ids, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort([ids, often[ids], owner])
    ids = ids[order]
    begin = np.cumsum(size) - size
    prefix = size - -(-size * percent // 100) + 1
    rare = (np.arange(len(ids)) - begin[owner] < prefix[owner]) & (often[ids] > 1)
    by = np.argsort(ids[rare], kind="stable")
    listed, holder = ids[rare][by], owner[rare][by]
    group = np.arange(len(sets))
    mine = np.zeros(len(often), bool)
    found = []
    for a in range(len(sets)):
        own = ids[begin[a] : begin[a] + size[a]]
        asked = own[: prefix[a]]
        asked = asked[often[asked] > 1]
        if not len(asked):
            continue
        spans = zip(np.searchsorted(listed, asked).tolist(), np.searchsorted(listed, asked, "right").tolist())
        others = np.unique(np.concatenate([holder[i:j] for i, j in spans]))
        others = others[(others > a) & (group[others] != group[a])]
        if side is not None:
            others = others[side[others] != side[a]]
        others = others[100 * np.minimum(size[others], size[a]) >= percent * np.maximum(size[others], size[a])]
        if not len(others):
            continue
        mine[own] = True
        for b in others.tolist():
            if group[b] != group[a]:
                both = int(np.count_nonzero(mine[ids[begin[b] : begin[b] + size[b]]]))
                if 100 * both >= percent * (size[a] + size[b] - both):
                    group[group == group[b]] = group[a]
                    found.append((a, b))
        mine[own] = False
    return found


def _compare(percent: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """One block, or two blocks of a large candidate group, to the links that connect it."""

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        nodes = rows["node"].to_pylist()
        sets = [np.frombuffer(e, np.uint64) for e in rows["elements"].to_pylist()]
        one_block = key[1].as_py() == key[2].as_py()
        pairs = links(sets, percent, None if one_block else rows["block"].to_numpy())
        ends = ([nodes[pair[i]] for pair in pairs] for i in (0, 1))
        return pa.table([pa.array(nodes, pa.binary()) for nodes in ends], ["a", "b"])

    return compare


def group_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80
) -> DataFrame:
    """The group of each document under links of ``percent`` Jaccard similarity or more.

    Returns a row for each row of ``docs``: id, text_hash, n_shingles (size of
    its set) and component_id, the smallest id that links lead to, its own
    included.  Null, empty and blank texts have empty sets and no links.  Rows
    that share an id are documents of their own.  A null id is never a
    component's, unless the component has no other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(text_col).alias("mark"),
        text_or_empty(text_col).alias("text"),
    )
    # Small rows that several later steps need.
    digests_dir = new_run_dir(spark, "jaccard")
    schema = "id long, mark long, n_shingles long, node binary, short long, sketch binary"
    texts.mapInArrow(_digests(n), schema).write.parquet(digests_dir)
    rows = spark.read.parquet(digests_dir)
    digests = rows.where("node IS NOT NULL")
    # Of all elements, those that one set in 1 / _COMMON holds: as many as an
    # average set has, times 1 / _COMMON, at most.
    often = rows.where("node IS NULL").groupBy("short").agg(F.sum("mark").alias("sets"))
    common = often.where(F.col("sets") >= _COMMON * digests.count()).select("short").toPandas()
    common = np.sort(common.short.to_numpy(np.int64).view(np.uint64))

    signed_dir = new_run_dir(spark, "jaccard")
    with shuffles_freed(spark):
        (
            texts.select("text")
            .mapInArrow(_signed(n, percent, common), "signature long, node long")
            .repartition("signature")
            .sortWithinPartitions("signature", "node")
            .mapInArrow(_shared, "signature long, short long")
            .write.parquet(signed_dir)
        )
    shared = spark.read.parquet(signed_dir)
    # Similar sets share many signatures: of those with the same sets, one will do.
    names = [F.bit_xor(F.xxhash64("short", F.lit(salt))).alias(f"sets_{salt}") for salt in (1, 2)]
    telling = shared.groupBy("signature").agg(*names).groupBy("sets_1", "sets_2").agg(F.min("signature").alias("signature"))
    shared = shared.join(telling.select("signature"), "signature")
    sketched = digests.where("n_shingles > 0").groupBy("short").agg(
        F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")
    )
    edges = (
        shared.join(sketched, "short")
        .select("signature", "short", "size", "sketch")
        .repartition("signature")
        .sortWithinPartitions("signature")
        .mapInArrow(_candidates(percent), "a long, b long")
    )
    candidates = connected_components(edges)

    # One document of each set that shares a signature with another set.
    chosen = (
        digests.where("n_shingles > 0")
        .groupBy("node", "short")
        .agg(F.min(F.struct("id", "mark")).alias("doc"), F.min("n_shingles").alias("size"))
        .join(candidates.select(F.col("node").alias("short"), F.col("component").alias("group")), "short")
    )
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / _DOCS), F.ceil(F.sum("size") / _ELEMENTS)).alias("blocks")
    chosen = chosen.join(chosen.groupBy("group").agg(blocks), "group").select(
        F.struct("group", "blocks").alias("group"),
        "node",
        F.col("doc.id").alias("doc_id"),
        F.col("doc.mark").alias("doc_mark"),
    )
    same = texts.id.eqNullSafe(F.col("doc_id")) & (texts.mark == F.col("doc_mark"))
    block = F.pmod(F.xxhash64("node"), F.col("group.blocks"))
    linked = (
        texts.join(chosen.hint("merge"), same)
        .select("group", "node", "text")
        .mapInArrow(_sets(n), "group struct<group:long,blocks:long>, node binary, size long, elements binary")
        .withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("group.blocks") - 1)))
        .withColumn("first", F.least("block", "with"))
        .withColumn("second", F.greatest("block", "with"))
        .groupBy("group", "first", "second")
        .applyInArrow(_compare(percent), "a binary, b binary")
    )
    components = connected_components(linked)

    smallest = (
        digests.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("id").alias("least"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    named = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    found = digests.join(smallest.join(named, "component").select("node", "component_id"), "node", "left")
    return found.select(
        F.col("id").alias(id_col),
        F.col("mark").alias("text_hash"),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the document of the smallest id of each group of similar ones."""
    key, mark = unused(docs, "group_id", "group_mark")
    groups = group_similar(docs, id_col, text_col, **options)
    dropped = groups.where(~F.col(id_col).eqNullSafe(F.col("component_id")))
    dropped = dropped.select(F.col(id_col).alias(key), F.col("text_hash").alias(mark))
    same = F.col(id_col).eqNullSafe(F.col(key)) & (F.xxhash64(text_col) == F.col(mark))
    return docs.join(dropped, same, "left_anti")
