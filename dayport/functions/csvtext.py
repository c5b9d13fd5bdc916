"""The CSV dialect of exports, expressed as Spark column expressions.

Dialect: UTF-8, a configurable delimiter (comma by default), LF record
separator.  A field is wrapped in double quotes, with inner quotes doubled,
when it holds the delimiter, a quote, CR, LF or a leading/trailing space;
the empty string is written as ``""`` and NULL as an empty unquoted field,
so the two stay distinct.  Timestamps keep microseconds; instants carry
their UTC offset.

Spark's own CSV writer cannot express this dialect (it never quotes edge
spaces, and ``quoteAll`` loses the NULL/empty distinction), so each record
is rendered by built-in expressions -- JVM-side, inside whole-stage codegen
-- and written with the text writer.  Rendering ourselves also gives each
record's exact byte width, which the size-capped export needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_NTZ_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
DATE_PATTERN = "yyyy-MM-dd"
# Read-side token for NULL that cannot occur in data, so a quoted empty
# field reads as the empty string while a bare empty field reads as NULL.
READ_NULL_TOKEN = "\u0000\u0001null\u0001\u0000"
# A one-column record holding NULL would be an empty line, which readers
# skip; one-column exports write NULL as this token instead (so the text
# \N itself cannot be told from NULL there).
SINGLE_COLUMN_NULL = "\\N"


def null_text(schema: T.StructType) -> str:
    """How NULL is written for ``schema``: empty, or a token for one column."""
    return SINGLE_COLUMN_NULL if len(schema.fields) == 1 else ""

UNEXPORTABLE = (T.StructType, T.ArrayType, T.MapType)


class UnexportableColumnsError(ValueError):
    """The source has columns CSV cannot hold; nothing was written."""


def unexportable_columns(schema: T.StructType) -> list[tuple[str, str]]:
    """Top-level (name, simple type) pairs whose type CSV cannot hold."""
    return [
        (f.name, f.dataType.simpleString())
        for f in schema.fields
        if isinstance(f.dataType, UNEXPORTABLE)
    ]


def check_exportable(schema: T.StructType) -> None:
    bad = unexportable_columns(schema)
    if bad:
        cols = ", ".join(f"{n} {t}" for n, t in bad)
        raise UnexportableColumnsError(f"CSV cannot hold nested columns: {cols}")


def _text_of(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(col, TIMESTAMP_NTZ_PATTERN)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(col, TIMESTAMP_PATTERN)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, DATE_PATTERN)
    if isinstance(dtype, T.BinaryType):
        return F.base64(col)
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def field_expr(col: Column, dtype: T.DataType, sep: str = ",", null: str = "") -> Column:
    """One CSV field: quoted when needed, NULL as empty, empty as ``""``."""
    text = _text_of(col, dtype)
    needs_quotes = (
        text.contains(sep)
        | text.contains('"')
        | text.contains("\r")
        | text.contains("\n")
        | text.startswith(" ")
        | text.endswith(" ")
        | (text == F.lit(""))
    )
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit(null)).when(needs_quotes, quoted).otherwise(text)


def record_expr(schema: T.StructType, sep: str = ",") -> Column:
    """The whole record (without line separator) for a row of ``schema``."""
    check_exportable(schema)
    null = null_text(schema)
    fields = [field_expr(F.col(f"`{f.name}`"), f.dataType, sep, null) for f in schema.fields]
    return F.concat_ws(sep, *fields)


def header_line(schema: T.StructType, sep: str = ",") -> str:
    """The header record: column names, quoted by the same rule."""

    def q(name: str) -> str:
        if any(c in name for c in (sep, '"', "\r", "\n")) or name != name.strip(" ") or name == "":
            return '"' + name.replace('"', '""') + '"'
        return name

    return sep.join(q(f.name) for f in schema.fields)


def read_options(sep: str = ",", header: bool = True, schema: T.StructType | None = None) -> dict:
    """Reader options that read this dialect back exactly."""
    return {
        "header": header,
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": SINGLE_COLUMN_NULL if schema is not None and len(schema.fields) == 1 else READ_NULL_TOKEN,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": TIMESTAMP_NTZ_PATTERN,
        "timestampFormat": TIMESTAMP_PATTERN,
        "dateFormat": DATE_PATTERN,
        "encoding": "UTF-8",
    }
