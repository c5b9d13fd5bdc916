"""Passages that an earlier document already has.

A window is ``k`` consecutive words of one document.  Windows that share their
minimiser (the two words with the smallest hash in them) follow each
other, so they travel as one string, a super-k-mer, to the minimiser's bucket.
Equal windows have equal minimisers and meet there; sorting places them next to
each other, and comparing their words tells which documents share them.

Some minimisers are so frequent that their windows would fill a bucket many times
over.  Windows are therefore counted first, and those of heavy minimisers travel one
by one, spread over several buckets by a hash of all their words, which equal
windows share.

A passage that a large part of the documents has would fill its bucket with
equal strings.  Each task therefore remembers the smallest document in which it
has met a string: larger ones are settled on the spot and only smaller ones sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayport.llm.columns import text_or_empty, unused
from dayport.llm.words import Words, chunks, mixed
from dayport.session import ship_package

_MINIMISER = 2
#: Bytes of document text for each bucket; its strings take about three times as much.
_BUCKET = 6 << 20
#: Windows of a minimiser from which on they are spread, and slots for each bucket to count them in.
_HEAVY, _SLOTS = 500_000, 16
#: Bytes of text whose strings are packed together, and how hard.
_TOGETHER, _LEVEL = 4 << 20, 6
#: Strings that a task remembers.
_REMEMBERED = 100_000
#: Documents without an id come after all others.
_NO_ID = np.iinfo(np.int64).max
_PACKED = "bucket int, strings int, size long, packed binary"
_SCHEMA = pa.schema([("bucket", pa.int32()), ("strings", pa.int32()), ("size", pa.int64()), ("packed", pa.binary())])
_FOUND = pa.schema([("id", pa.int64()), ("mark", pa.int64()), ("first", pa.int32()), ("windows", pa.int32())])


def super_kmers(words: Words, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and minimiser of each super-k-mer."""
    whole = words.whole(k)
    if not whole.any():
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    hashes = words.runs(_MINIMISER)
    least, at = hashes[: len(whole)].copy(), np.arange(len(whole))
    for i in range(1, k - _MINIMISER + 1):
        other = hashes[i : i + len(whole)]
        smaller = other < least
        least[smaller], at[smaller] = other[smaller], np.flatnonzero(smaller) + i
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (at[1:] != at[:-1]) | (words.text[1 : len(whole)] != words.text[: len(whole) - 1])
    first = np.flatnonzero(new)
    windows = np.add.reduceat(whole.astype(np.int64), first)
    return first, windows, least[first]


def _count(k: int, slots: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents to the windows in the slots that they meet; a minimiser's windows share a slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(batch.column(0), _TOGETHER):
                _, windows, minimiser = super_kmers(Words(texts), k)
                slot = (minimiser % np.uint64(slots)).astype(np.int64)
                order = np.argsort(slot)
                first = np.flatnonzero(np.diff(slot[order], prepend=-1))
                total = np.add.reduceat(windows[order], first) if len(first) else windows
                yield pa.RecordBatch.from_arrays([pa.array(slot[order[first]]), pa.array(total)], ["slot", "windows"])

    return count


def spread(
    words: Words, k: int, found: tuple[np.ndarray, np.ndarray, np.ndarray], slots: int, heavy: dict[int, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Super-k-mers with those of heavy slots cut into single windows, and what their buckets follow from.

    ``heavy`` has the number of buckets for each heavy slot.
    """
    first, windows, minimiser = found
    if not heavy or not len(first):
        return found
    known = np.array(sorted(heavy), np.uint64)
    parts = np.array([heavy[slot] for slot in sorted(heavy)], np.uint64)
    slot = minimiser % np.uint64(slots)
    at = np.minimum(np.searchsorted(known, slot), len(known) - 1)
    cut = known[at] == slot
    times = np.where(cut, windows, 1)
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    first, key = np.repeat(first, times) + within, np.repeat(minimiser, times)
    windows, parts, cut = (np.repeat(x, times) for x in (np.where(cut, 1, windows), parts[at], cut))
    whole = np.zeros(int(cut.sum()), np.uint64)
    for i in range(k):
        whole = mixed(whole + words.hashes[first[cut] + i])
    key[cut] = mixed(key[cut] + whole % parts[cut])
    return first, windows, key


def _pack(k: int, buckets: int, slots: int, heavy: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents to packed strings for each bucket; bucket -1 - b holds windows already settled."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest: dict[bytes, int] = {}
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for start, texts in chunks(batch.column(1), _TOGETHER):
                words = Words(texts)
                first, windows, key = spread(words, k, super_kmers(words, k), slots, heavy)
                if not len(first):
                    continue
                text = words.text[first]
                doc = ids[start + text]
                mark = np.array([crc32(t) for t in texts], np.uint32)[text]
                begin, end = words.starts[first], words.ends[first + windows + k - 2]
                bucket = (key % np.uint64(buckets)).astype(np.int32)
                strings = [words.raw[a:b] for a, b in zip(begin.tolist(), end.tolist())]
                send = np.ones(len(first), bool)
                for i, (string, d) in enumerate(zip(strings, doc.tolist())):
                    known = smallest.setdefault(string, d)
                    if known < d:
                        send[i] = False
                    elif known > d:
                        smallest[string] = d
                if len(smallest) > _REMEMBERED:
                    smallest.clear()
                settled = np.flatnonzero(~send)
                bucket[settled] = -1 - bucket[settled]
                word_of_text = first - (np.cumsum(words.counts) - words.counts)[text]
                order = np.argsort(bucket, kind="stable")
                borders = np.flatnonzero(np.diff(bucket[order], prepend=bucket[order[0]] - 1))
                rows = []
                for part in np.split(order, borders[1:]):
                    done = bucket[part[0]] < 0
                    # Differences of ids are small numbers, which compress well.
                    arrays = (np.diff(doc[part], prepend=0), mark[part], word_of_text[part].astype(np.int32))
                    if done:
                        last = windows[part].astype(np.int32).tobytes()
                    else:
                        last = b"\n".join([strings[i] for i in part.tolist()])
                    body = b"".join([*(a.tobytes() for a in arrays), last])
                    packed = pa.Codec("zstd", compression_level=_LEVEL).compress(body, asbytes=True)
                    rows.append((int(bucket[part[0]]), len(part), len(body), packed))
                columns = [pa.array(c, field.type) for c, field in zip(zip(*rows), _SCHEMA)]
                yield pa.RecordBatch.from_arrays(columns, schema=_SCHEMA)

    return pack


def _repeats(k: int) -> Callable[[pa.Table], pa.Table]:
    """One bucket's strings to the windows that a smaller document has too."""

    def ranges(doc, mark, first, windows) -> pa.Table:
        columns = (doc, mark.astype(np.int64), first.astype(np.int32), windows.astype(np.int32))
        return pa.table([pa.array(c) for c in columns], schema=_FOUND)

    def find(bucket: pa.Table) -> pa.Table:
        parts, strings, settled = [], [], bucket["bucket"][0].as_py() < 0
        for count, size, packed in zip(*(bucket[c].to_pylist() for c in ("strings", "size", "packed"))):
            body = pa.decompress(packed, size, "zstd", asbytes=True)
            begins = (0, 8 * count, 12 * count)
            kinds = (np.int64, np.uint32, np.int32)
            parts.append([np.frombuffer(body, kind, count, at) for kind, at in zip(kinds, begins)])
            last = body[16 * count :]
            strings += np.frombuffer(last, np.int32).tolist() if settled else last.split(b"\n")
        doc = np.concatenate([np.cumsum(p[0]) for p in parts])
        mark, first = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
        if settled:
            return ranges(doc, mark, first, np.array(strings))
        raws, parts = [], []
        for start, part in chunks(pa.array(strings, pa.binary())):
            words = Words(part)
            at = np.flatnonzero(words.whole(k))
            text = words.text[at]
            place = at - (np.cumsum(words.counts) - words.counts)[text]
            number = np.full(len(at), len(raws))
            parts.append((words.runs(k)[at], start + text, place, number, words.starts[at], words.ends[at + k - 1]))
            raws.append(words.raw)
        del strings
        window, source, place, number, starts, ends = (np.concatenate(p) for p in zip(*parts))
        order = np.lexsort([doc[source], window])
        # Equal neighbours form a group, whose first window is of its smallest document.
        new = np.diff(window[order], prepend=~window[order[:1]]) != 0
        head = order[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        later = doc[source[order]] > doc[source[head]]
        order, head = order[later], head[later]
        spans = (x.tolist() for i in (order, head) for x in (number[i], starts[i], ends[i]))
        same = [raws[p][i:j] == raws[q][m:n] for p, i, j, q, m, n in zip(*spans)]
        hit = np.sort(order[np.array(same, bool)])
        if not len(hit):
            return ranges(*(np.zeros(0, np.int64),) * 4)
        source, place = source[hit], place[hit]
        new = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(source, prepend=-1) != 0))
        windows = np.diff(np.append(new, len(hit)))
        return ranges(doc[source[new]], mark[source[new]], first[source[new]] + place[new], windows)

    return find


def _cut(k: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Texts without the words that their repeated windows cover."""

    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.cast(pa.binary()), repeats.to_pylist()):
            words = text.as_py().split()
            total = len(words)
            if found:
                keep = np.ones(total, bool)
                for r in found:
                    keep[r["first"] : r["first"] + r["windows"] + k - 1] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            rows.append({"n_words": total, "n_removed": total - len(words), "kept": b" ".join(words).decode()})
        kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
        return pa.array(rows, kind)

    return cut


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 13) -> DataFrame:
    """Remove every word covered by a window that a document with a smaller id has too.

    Adds ``kept_text`` (the words left, joined by blanks), ``n_words`` and
    ``n_removed`` to each row of ``docs``; columns with these names are
    replaced.  Windows are judged on the input, not on what is left.  Null
    texts have no words, texts under ``k`` words lose none.  Rows with one id
    never take words from each other; a null id comes after all others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("kept_text", "n_words", "n_removed")
    key, mark, found, cut = unused(docs, "key", "mark", "found", "cut")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(1, total // _BUCKET)
    slots, heavy = _SLOTS * buckets, {}
    if buckets > 1:
        counts = docs.select(text_or_empty(text_col)).mapInArrow(_count(k, slots), "slot long, windows long")
        sums = counts.groupBy("slot").agg(F.sum("windows").alias("windows")).where(F.col("windows") > _HEAVY)
        heavy = {row.slot: -(-row.windows // _HEAVY) for row in sums.collect()}
    packed = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")).mapInArrow(
        _pack(k, buckets, slots, heavy), _PACKED
    )
    repeats = (
        packed.groupBy("bucket")
        .applyInArrow(_repeats(k), "id long, mark long, first int, windows int")
        .groupBy(F.col("id").alias(key), F.col("mark").alias(mark))
        .agg(F.collect_list(F.struct("first", "windows")).alias(found))
    )
    same = (F.coalesce(F.col(id_col).cast("long"), F.lit(int(_NO_ID))) == F.col(key)) & (
        F.crc32(text_or_empty(text_col)) == F.col(mark)
    )
    less = F.arrow_udf(_cut(k), "struct<n_words:long,n_removed:long,kept:string>")
    return (
        docs.join(repeats, same, "left")
        .withColumn(cut, less(text_or_empty(text_col), F.col(found)))
        .select(
            *(F.col(c) for c in docs.columns),
            F.col(f"{cut}.kept").alias("kept_text"),
            F.col(f"{cut}.n_words").alias("n_words"),
            F.col(f"{cut}.n_removed").alias("n_removed"),
        )
    )
