"""Document fingerprints: one-permutation MinHash in packed low-order bits.

A text's word shingles are hashed once.  The hash's top bits name a bin and each
bin keeps its smallest hash.  An empty bin borrows from a bin that a hash of its
own number picks, trying again until it meets a full one (optimal
densification), so that two texts borrow alike.  Of each bin only the lowest
byte is kept; equal bytes by chance are taken out when fingerprints are compared.

Everything is built from column functions: a text is fingerprinted where it is
read, without a shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayport.llm.columns import text_or_empty
from dayport.session import work_root

#: Bins (a power of two) and bits kept of each.
BINS, BITS = 128, 8
#: Rows without an id come before all others.
_NO_ID = -(1 << 63)
_SHIFT = 64 - BINS.bit_length() + 1
#: Bins that an empty one tries one by one before it looks at all.
_TRIES = 6


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _probes() -> list[list[int]]:
    """For each bin, all bins in the order in which it tries them when empty."""
    draw = random.Random(BINS)
    return [draw.sample(range(1, BINS + 1), BINS) for _ in range(BINS)]


def fingerprint(text: str | Column, n: int = 5) -> Column:
    """The fingerprint of a text: one byte for each bin, as an array of tinyint (less 128).

    Words are parted by blanks and tabs to carriage returns; a text of fewer
    than ``n`` words has them all as its one shingle.  Null, empty and blank
    texts share the fingerprint of no words.  Equal texts have equal fingerprints.
    """
    words = F.filter(F.split(text_or_empty(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    empties = F.array(*(F.lit((b - BINS // 2 << _SHIFT) + (1 << _SHIFT) - 1) for b in range(BINS)))
    order = F.from_json(F.lit(str(_probes())), "array<array<int>>")

    def shingles(h: Column) -> Column:
        def shingle(i: Column) -> Column:
            return F.xxhash64(*(F.get(h, i + j) for j in range(n)))

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - n, F.lit(0))), shingle)

    def smallest(s: Column) -> Column:
        # Each bin has its largest number as a sentinel, so there is a first one in all.
        def first(x: Column, i: Column) -> Column:
            return (i == 0) | (F.shiftright(x, _SHIFT) != F.shiftright(F.get(s, i - 1), _SHIFT))

        return F.filter(s, first)

    def dense(bins: Column) -> Column:
        full = (1 << _SHIFT) - 1

        def held(x: Column) -> Column:
            return F.when(x.bitwiseAND(F.lit(full)) != full, x)

        def fill(x: Column, b: Column) -> Column:
            tried = (held(F.element_at(bins, F.get(F.get(order, b), F.lit(t)))) for t in range(_TRIES))
            # Short texts need more; without words all bins stay empty.
            others = F.transform(F.get(order, b), lambda p: F.element_at(bins, p))
            rest = F.get(F.filter(others, lambda y: y.bitwiseAND(F.lit(full)) != full), 0)
            return F.coalesce(held(x), *tried, rest)

        return F.transform(bins, fill)

    def low(bins: Column) -> Column:
        return F.transform(bins, lambda x: (F.coalesce(x, F.lit(0)).bitwiseAND(F.lit((1 << BITS) - 1)) - 128).cast("byte"))

    none = F.array().cast("array<bigint>")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    hashed = _let(hashes, lambda h: F.when(F.size(h) > 0, shingles(h)).otherwise(none))
    sorted_ = _let(hashed, lambda s: F.sort_array(F.concat(s, empties)))
    return low(_let(_let(sorted_, smallest), dense))


def packed(print_: str | Column) -> Column:
    """A fingerprint as a string of hex digits, two for each bin."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x + F.lit(128)), 2, "0")), "")


def likeness(one: str | Column, other: str | Column) -> Column:
    """The Jaccard similarity that two fingerprints suggest, 0 to 1.

    Different hashes agree in their low bits once in 2**BITS times; the share
    of equal bins is corrected for that.
    """
    equal = F.aggregate(F.zip_with(one, other, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    chance = 2.0**-BITS
    return F.least(F.greatest((equal / BINS - chance) / (1 - chance), F.lit(0.0)), F.lit(1.0))


def following(docs: DataFrame) -> DataFrame:
    """For each distinct (id, mark, n_chars): the next one's id and mark, after the last the first.

    Order is by id, then mark.  Ids are dealt out by ranges; a
    range's last row takes the first row of the next range, of which there is
    one small row for each range.
    """
    work_root(docs.sparkSession)
    ranged = (
        docs.select("id", "mark", "n_chars")
        .distinct()
        .repartitionByRange("id", "mark")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    row = F.struct("id", "mark")
    inside = Window.partitionBy("range").orderBy("id", "mark")
    firsts = ranged.groupBy("range").agg(F.min(row).alias("first"))
    order = Window.partitionBy(F.lit(0)).orderBy("range")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    beyond = F.coalesce(F.lead("first").over(order), F.first("first").over(whole))
    firsts = firsts.select("range", beyond.alias("beyond"))
    return (
        ranged.withColumn("next", F.lead(row).over(inside))
        .join(F.broadcast(firsts), "range")
        .withColumn("next", F.coalesce("next", "beyond"))
        .select("id", "mark", "n_chars", F.col("next.id").alias("next_id"), F.col("next.mark").alias("next_mark"))
    )


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    In the edited copy the last half of the characters gives way to the first
    characters of the next document by id, as many or all it has.  Returns id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (the likeness to the next document).  A null text is the empty
    text; fully repeated rows count once in the order and are all returned.
    """
    # Both joins below use the same columns of this, so the texts are shuffled once.
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("mark"),
        text_or_empty(text_col).alias("text"),
    )
    chain = following(texts.select("id", "mark", F.char_length("text").alias("n_chars")))

    # The next document sends as many of its first characters as are needed.
    wanted = chain.select(
        F.col("next_id").alias("of_id"),
        F.col("next_mark").alias("of_mark"),
        F.col("id").alias("to_id"),
        F.col("mark").alias("to_mark"),
        F.floor(F.col("n_chars") / 2).cast("int").alias("half"),
    )
    repeated = Window.partitionBy("id", "mark").orderBy("id")
    sent = (
        texts.join(wanted.hint("merge"), (F.col("id") == F.col("of_id")) & (F.col("mark") == F.col("of_mark")))
        .select("id", "mark", "to_id", "to_mark", F.substring("text", F.lit(1), F.col("half")).alias("piece"))
        .withColumn("copy", F.row_number().over(repeated))
        .where("copy = 1")
        .select(F.col("id").alias("of_id"), F.col("mark").alias("of_mark"), "to_id", "to_mark", "piece")
    )
    n_chars = F.char_length("text")
    kept = F.substring("text", F.lit(1), (n_chars - F.floor(n_chars / 2)).cast("int"))
    prints = (
        texts.join(sent.hint("merge"), (F.col("id") == F.col("to_id")) & (F.col("mark") == F.col("to_mark")))
        .select("id", "mark", n_chars.alias("n_chars"), "of_id", "of_mark", "text", F.concat(kept, "piece").alias("edited"))
        .select(
            "id", "mark", "n_chars", "of_id", "of_mark",
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint("text", n).alias("print"),
            fingerprint("edited", n).alias("edited_print"),
        )
        # Fingerprints are small and serve twice: for the row and for the one before it.
        .checkpoint()
    )
    others = prints.select(F.col("id").alias("to_id"), F.col("mark").alias("to_mark"), F.col("print").alias("next_print"))
    others = others.dropDuplicates(["to_id", "to_mark"])
    return prints.join(others, (prints.of_id == others.to_id) & (prints.of_mark == others.to_mark)).select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_col),
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        packed("print").alias("fingerprint"),
        packed("edited_print").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"),
    )
