"""Object-key expressions: literal prefixes, dates in keys, folder levels.

Keys are compared character by character.  Characters such as ``*``, ``?``
or ``[`` are ordinary characters here, never glob or regex patterns: prefix
tests use ``startswith`` (which Parquet scans can push down), never LIKE or
a path glob.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"\d{4}-\d{2}-\d{2}"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_prefix(col: str | Column, prefix: str) -> Column:
    """``col`` starts with ``prefix``, taken literally."""
    return _c(col).startswith(F.lit(prefix))


def parse_iso_day(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; empty or impossible dates give NULL."""
    return F.when(text != F.lit(""), F.try_to_date(text, "yyyy-MM-dd"))


def day_after_segment(col: str | Column, segment: str) -> Column:
    """The ``yyyy-MM-dd`` date starting the path segment after ``segment``.

    ``segment`` is matched literally and must end with ``/``; for
    ``.../data_directory/2024-04-10/x.csv`` and ``data_directory/`` the
    result is 2024-04-10.  NULL when the key has no such date.
    """
    pattern = f"{_quote_regex(segment)}({_ISO_DAY})"
    return parse_iso_day(F.regexp_extract(_c(col), pattern, 1))


def _quote_regex(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in s)


def day_folder(col: str | Column, root_prefix: str) -> Column:
    """Date of a key directly under ``root_prefix`` as ``<root>yyyy-MM-dd/...``.

    ``root/2024-04-10_old/x`` does not belong to 2024-04-10: the date must
    be followed by ``/``.
    """
    pattern = f"^{_quote_regex(root_prefix)}({_ISO_DAY})/"
    return parse_iso_day(F.regexp_extract(_c(col), pattern, 1))


def first_day_in_key(col: str | Column) -> Column:
    """The leftmost date written ``yyyy-MM-dd`` or ``yyyy/MM/dd`` in a key."""
    found = F.regexp_extract(_c(col), r"(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2})", 1)
    return parse_iso_day(F.translate(found, "/", "-"))


def bucket_area(col: str | Column) -> Column:
    """The first path segment after the bucket name in ``bucket/area/...``."""
    return F.substring_index(after_first_slash(col), "/", 1)


def after_first_slash(col: str | Column) -> Column:
    """Everything after the first ``/`` of a key (the key within its bucket)."""
    c = _c(col)
    return c.substr(F.instr(c, "/") + 1, F.length(c))


def folders_of(col: str | Column) -> Column:
    """All folder prefixes of a key (ending in ``/``), shallowest first.

    For ``b/x/y.csv`` these are ``b/`` and ``b/x/``; a key ending in ``/``
    (a folder marker) does not count as its own folder.
    """
    c = _c(col)
    parts = F.split(c, "/", -1)
    slashes = F.size(parts) - 1
    levels = F.when(c.endswith("/"), slashes - 1).otherwise(slashes)
    return F.when(
        levels >= 1,
        F.transform(
            F.sequence(F.lit(1), levels),
            lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
        ),
    ).otherwise(F.array().cast("array<string>"))
