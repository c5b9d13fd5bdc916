"""Records of landed delimited-text objects, typed against a load target.

Input is a DataFrame of whole objects, ``(object_key, content)`` -- the
landed-files table, or ``spark.read.text(path, wholetext=True)`` with the
file path.  Each object is split into records on the executors by a small
quote-aware splitter (one pass of compiled regular expressions per object,
run through Arrow batches); everything after that -- field conversion,
validation, counting, quarantining -- is built-in Spark expressions.

Dialect: a delimiter (comma by default), double-quote quoting with doubled
quotes, quoted fields may hold delimiters and line breaks, LF or CRLF record
ends, a leading byte-order mark ignored, blank lines skipped.  An unquoted
empty field is NULL; a quoted empty field is the empty string.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayport.functions.typemap import convert
from dayport.session import ship_package

RECORD_SCHEMA = (
    "object_key string, record_no int, raw string, crlf boolean, well_formed boolean, fields array<string>"
)
_QUOTED = re.compile(r'"([^"]*(?:""[^"]*)*)"')
BOM = "\ufeff"
# Records and characters per Arrow batch handed back to Spark, so a large object's
# records never sit in memory all at once.
RECORDS_PER_BATCH = 10_000
CHARS_PER_BATCH = 2_000_000


def split_records(content: str, sep: str = ",", skip_lines: int = 0):
    """Yield ``(record_no, raw, crlf, well_formed, fields)`` for one object.

    ``record_no`` counts non-blank records from 1 (a record spanning lines
    counts once); ``raw`` is the record's exact text without its line end;
    ``well_formed`` is false for an unterminated quote or text after a
    closing quote.  A carriage return ends a record only before a line feed.
    The first ``skip_lines`` lines are skipped, blank ones included.
    """
    unquoted = re.compile("[^{0}\r\n]*(?:\r(?!\n)[^{0}\r\n]*)*".format(re.escape(sep)))
    n = len(content)
    pos = 1 if content.startswith(BOM) else 0
    record_no = 0
    for _ in range(skip_lines):
        end = content.find("\n", pos)
        end = n if end < 0 else end
        record_no += content[pos:end] not in ("", "\r")
        pos = min(n, end + 1)
    while pos < n:
        start = pos
        fields: list[str | None] = []
        ok = True
        while True:
            if pos < n and content[pos] == '"':
                m = _QUOTED.match(content, pos)
                if m is None:
                    fields.append(content[pos + 1:])
                    ok = False
                    pos = n
                else:
                    fields.append(m.group(1).replace('""', '"'))
                    pos = m.end()
                    if pos < n and content[pos] not in (sep, "\n") and not content.startswith("\r\n", pos):
                        ok = False
                        pos = unquoted.match(content, pos).end()
            else:
                m = unquoted.match(content, pos)
                value = m.group(0)
                fields.append(value if value != "" else None)
                pos = m.end()
            if pos >= n:
                end, ending = n, ""
                break
            ch = content[pos]
            if ch == sep:
                pos += 1
                continue
            if ch == "\r":
                end, ending = pos, "\r\n"
                pos += 2
            else:
                end, ending = pos, ch
                pos += 1
            break
        raw = content[start:end]
        if raw == "":
            continue
        record_no += 1
        yield record_no, raw, ending == "\r\n", ok, fields


def _splitter(sep: str, skip_lines: int):
    def run(batches):
        import pyarrow as pa

        schema = pa.schema(
            [
                ("object_key", pa.string()),
                ("record_no", pa.int32()),
                ("raw", pa.string()),
                ("crlf", pa.bool_()),
                ("well_formed", pa.bool_()),
                ("fields", pa.list_(pa.string())),
            ]
        )
        for batch in batches:
            for key, content in zip(batch.column("object_key"), batch.column("content")):
                key = key.as_py()
                cols, chars = {name: [] for name in schema.names}, 0
                for rec_no, raw, crlf, ok, fields in split_records(content.as_py() or "", sep, skip_lines):
                    cols["object_key"].append(key)
                    cols["record_no"].append(rec_no)
                    cols["raw"].append(raw)
                    cols["crlf"].append(crlf)
                    cols["well_formed"].append(ok)
                    cols["fields"].append(fields)
                    chars += len(raw)
                    if len(cols["object_key"]) >= RECORDS_PER_BATCH or chars >= CHARS_PER_BATCH:
                        yield pa.RecordBatch.from_pydict(cols, schema=schema)
                        cols, chars = {name: [] for name in schema.names}, 0
                if cols["object_key"]:
                    yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return run


ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Of whole objects per Arrow batch: each worker holds a batch several times over.
OBJECT_BYTES_PER_BATCH = 4 * 1024 * 1024


def landed_records(files: DataFrame, sep: str = ",", skip_lines: int = 0) -> DataFrame:
    """One row per record of every object in ``files`` (object_key, content).

    Whole objects travel to Python in Arrow batches; unless the session
    already bounds them, batches are limited to 4 MiB (or one object), so that
    a worker's memory doesn't grow with the number of objects.
    """
    spark = files.sparkSession
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(OBJECT_BYTES_PER_BATCH))
    return files.select("object_key", "content").mapInArrow(_splitter(sep, skip_lines), RECORD_SCHEMA)


def read_objects(spark, storage_root: str, prefix: str) -> DataFrame:
    """Objects stored as files under ``<storage_root>/<prefix>...`` as (object_key, content).

    ``prefix`` is a literal key prefix (it need not end at a folder);
    glob characters in it are escaped.  Files are read whole as bytes and
    decoded as UTF-8, so content is byte-exact (line ends and a byte-order
    mark kept); the key is the path after the storage root.  A file must be
    below 2 GiB, Spark's limit for one value.
    """
    from dayport import fs
    from dayport.sources.files import escape_glob

    root = fs.qualify(spark, storage_root).rstrip("/")
    pattern = escape_glob(f"{root}/{prefix}") + "*"
    try:
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pattern)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], "object_key string, content string")
        raise
    return found.select(
        F.expr(f"substring(path, {len(root) + 2})").alias("object_key"),
        F.decode("content", "UTF-8").alias("content"),
    ).where(F.col("object_key").startswith(F.lit(prefix)))


def under_prefix(files: DataFrame, prefix: str) -> DataFrame:
    """Objects whose key starts with ``prefix``, taken literally."""
    return files.where(F.col("object_key").startswith(F.lit(prefix)))


def type_records(records: DataFrame, target: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Bind record fields by position to ``target`` and validate them.

    Adds the target's columns (typed; NULL where a field is missing or does
    not convert), ``reason`` (NULL for a good record, else 'field_count' or
    'bad_value') and keeps object_key, record_no, raw and the ``keep`` columns.
    """
    n = len(target.fields)
    count_ok = F.size("fields") == F.lit(n)
    typed, bad = [], []
    for i, f in enumerate(target.fields):
        text = F.try_element_at("fields", F.lit(i + 1))
        value = convert(text, f.dataType)
        typed.append(F.when(count_ok, value).alias(f.name))
        problem = text.isNotNull() & value.isNull()
        if not f.nullable:
            problem = problem | text.isNull()
        bad.append(problem)
    any_bad = ~F.col("well_formed")
    for b in bad:
        any_bad = any_bad | b
    reason = F.when(~count_ok, F.lit("field_count")).when(any_bad, F.lit("bad_value"))
    return records.select("object_key", "record_no", "raw", *(keep or []), *typed, reason.alias("reason"))


def first_record_is_header(records: DataFrame, names: list[str]) -> Column:
    """Per-record flag: a first record whose fields are the column names."""
    expected = F.array(*[F.lit(n.lower()) for n in names])
    lowered = F.transform(F.col("fields"), lambda x: F.lower(x))
    return (F.col("record_no") == 1) & (lowered == expected)
