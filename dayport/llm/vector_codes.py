"""Product quantisation of vectors with exact integer arithmetic.

A vector's components become integers, and the vector is cut into parts of equal
length.  Each part position has a codebook; a part's code is the index of the
nearest entry.  Codebooks start as the parts of the first vectors and are
refined over all vectors, round by round.

The nearest entry is found by equal-average search.  Entries are sorted by the
sum of their components, and a part looks at them outward from its own sum.
Two parts whose sums differ by ``gap`` are at least ``gap ** 2 / length`` apart
(squared), so the search ends, in each direction, once that exceeds the best
distance found.  What is left out can't be nearer, nor a tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayport.llm.columns import unused
from dayport.session import ship_package, work_root

#: Largest component, as an integer, whose squared distances stay exact over a whole vector.
_LARGEST = 1 << 27
#: Vectors that are searched at once.
_ROWS = 8192


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the nearest of ``entries`` to each of ``parts``, and the squared distance.

    Both are integer arrays with a row for each part or entry.  Of entries
    that are equally near, the one with the lower index counts.
    """
    length = entries.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums = entries[order].sum(axis=1)
    own = parts.sum(axis=1)
    start = np.searchsorted(sums, own)
    index = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max)
    up, down = (np.arange(len(parts)), start, 1), (np.arange(len(parts)), start - 1, -1)
    while len(up[0]) or len(down[0]):
        moved = []
        for rows, at, step in (up, down):
            inside = (at >= 0) & (at < len(sums))
            rows, at = rows[inside], at[inside]
            # Whole numbers on both sides: gap ** 2 / length <= best.
            near = -(-((own[rows] - sums[at]) ** 2) // length) <= best[rows]
            rows, at = rows[near], at[near]
            entry = order[at]
            apart = parts[rows] - entries[entry]
            distance = np.einsum("ij,ij->i", apart, apart)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
            index[rows[better]], best[rows[better]] = entry[better], distance[better]
            moved.append((rows, at + step, step))
        up, down = moved
    return index, best


def _integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors as rows of ``floor(scale * component)``."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(flat * scale)
    if len(whole) and np.abs(whole).max() >= _LARGEST:
        raise ValueError(f"components must stay below {_LARGEST // scale} for exact distances")
    lengths = np.diff(vectors.offsets.to_numpy())
    if len(set(lengths.tolist())) > 1:
        raise ValueError("vectors have different lengths")
    return whole.astype(np.int64).reshape(len(vectors), -1)


def _parts(vectors: pa.Array, scale: int, books: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of vectors, each with its first row, as (part position, vector, component)."""
    positions, _, length = books.shape
    for first in range(0, len(vectors), _ROWS):
        run = _integers(vectors.slice(first, _ROWS), scale)
        if run.shape[1] != positions * length:
            raise ValueError(f"a vector has {run.shape[1]} components, others {positions * length}")
        yield first, run.reshape(len(run), positions, length).transpose(1, 0, 2)


def _totals(books: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors to what each codebook entry's parts add up to, for the rows of a task.

    ``slot`` numbers the entries' components and, after those, their counts.
    """
    positions, entries, length = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((positions, entries, length), np.int64)
        counts = np.zeros((positions, entries), np.int64)
        for batch in batches:
            for _, parts in _parts(batch.column(0), scale, books):
                for position, rows in enumerate(parts):
                    index, _ = nearest(rows, books[position])
                    np.add.at(sums[position], index, rows)
                    counts[position] += np.bincount(index, minlength=entries)
        total = np.concatenate([sums.ravel(), counts.ravel()])
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "total"])

    return add_up


def _codes(books: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(row, vector) to (row, code, error)."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, parts in _parts(batch.column(1), scale, books):
                found = [nearest(rows, book) for rows, book in zip(parts, books)]
                codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                errors = sum(distance for _, distance in found)
                columns = [
                    batch.column(0).slice(first, len(codes)),
                    pa.array([row.tobytes() for row in codes], pa.binary()),
                    pa.array(errors),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "code", "error"])

    return code


def finite(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor holds null or non-finite components."""
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & ~odd)


def fit_codebooks(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> np.ndarray:
    """Codebooks as integers, indexed by part position, entry and component.

    They start as the parts of the ``entries`` vectors of the smallest ids, or of
    all if there are fewer, and are refined in ``rounds`` passes over all vectors:
    an entry becomes the floored mean of the parts nearest to it, or stays if
    there are none.  Without vectors the codebooks are empty.
    """
    ship_package(vectors.sparkSession)
    vectors = finite(vectors, vector_col)
    # As many rows as a codebook has entries.
    first = vectors.select(id_col, vector_col).orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries)
    first = first.select(vector_col).toArrow().column(0).combine_chunks()
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    start = _integers(first, scale)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        totals = vectors.select(vector_col).mapInArrow(_totals(books, scale), "slot long, total long")
        # A row for each component and entry of the codebooks at most.
        rows = totals.groupBy("slot").agg(F.sum("total").alias("total")).toPandas()
        total = np.zeros(books.size + books[:, :, 0].size, np.int64)
        total[rows.slot.to_numpy(np.int64)] = rows.total.to_numpy(np.int64)
        count = total[books.size :].reshape(books.shape[:2] + (1,))
        mean = total[: books.size].reshape(books.shape) // np.maximum(count, 1)
        books = np.where(count > 0, mean, books)
    return books


def books_sha256(books: np.ndarray) -> str:
    """A digest of all codebooks: their components in order, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(
    vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Replace each vector by ``code``, one byte for each part, and ``error``.

    ``error`` is the squared distance between the vector's integers and what its
    code stands for.  Rows without a finite vector are left out; all other
    columns are kept, but for ones named ``code`` and ``error``, which are
    replaced.  Repeated rows get the same code each.
    """
    if books.shape[1] > 256:
        raise ValueError("a code of one byte holds 256 entries at most")
    ship_package(vectors.sparkSession)
    kept = [c for c in vectors.columns if c.lower() not in (vector_col.lower(), "code", "error")]
    rows = finite(vectors, vector_col).select(F.struct(*kept).alias("row"), vector_col)
    schema = rows.select("row").schema.add("code", "binary").add("error", "long")
    return rows.mapInArrow(_codes(books, scale), schema).select("row.*", "code", "error")


def with_group_error(coded: DataFrame, group_col: str = "label") -> DataFrame:
    """Add ``group_error``, the errors of all rows of a group added up; nulls form a group.

    The coded rows are written to the shared work folder first, so that their
    codes are worked out once.
    """
    work_root(coded.sparkSession)
    coded = coded.checkpoint()
    (key,) = unused(coded, "group_key")
    errors = coded.groupBy(F.col(group_col).alias(key)).agg(F.sum("error").alias("group_error"))
    return coded.join(errors, F.col(group_col).eqNullSafe(F.col(key))).drop(key)
