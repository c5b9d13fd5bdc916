"""File sources: listings, typed CSV reads and reads with caller options.

Paths handed to Spark readers are glob patterns; names coming from data or
settings are escaped so ``*``, ``?``, ``[`` or ``{`` in them stay literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayport import fs
from dayport.functions import csvtext
from dayport.functions.typemap import convert, exact_cast
from dayport.session import ship_package

_GLOB_CHARS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so ``path`` matches only itself."""
    return "".join("\\" + c if c in _GLOB_CHARS else c for c in path)


def _is_data(relative: str) -> bool:
    """False for hidden names and for what a Spark write leaves beside its files."""
    return not any(part.startswith(".") or part in ("_SUCCESS", "_temporary") for part in relative.split("/"))


def _below(batches):
    """Folders to the files below them, each task listing its own."""
    import pyarrow as pa
    import pyarrow.fs as pafs

    from dayport.operators.deliver import resolve_uri

    for batch in batches:
        for folder in batch.column(0).to_pylist():
            files, path = resolve_uri(folder)
            infos = files.get_file_info(pafs.FileSelector(path, recursive=True, allow_not_found=True))
            found = [(folder + i.path[len(path):], i.size) for i in infos if i.type == pafs.FileType.File]
            for start in range(0, len(found), 10_000):
                paths, sizes = zip(*found[start : start + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(sizes, pa.int64())], ["path", "length"])


def list_files(spark: SparkSession, folder: str, extension: str | None = None, prefix: str = "") -> DataFrame:
    """Files below ``folder`` as ``(path, length)``, listed without reading them.

    Every file is listed, also empty ones and names that start with ``_``,
    which Spark's own readers skip; only hidden names and the markers of a
    Spark write are not.  ``prefix`` keeps files whose path below the folder
    starts with it, literally.  A missing folder gives an empty listing, as an
    object-store listing of an absent prefix would.

    The driver lists the folder's direct children only; tasks list its subfolders.
    """
    root = fs.qualify(spark, folder).rstrip("/") + "/"
    children = fs.list_dir(spark, folder)
    found = spark.createDataFrame([(f.path, f.length) for f in children if not f.is_dir], "path string, length long")
    # Only subfolders that the prefix leads into, or that it may be part of.
    folders = [f.path.rstrip("/") for f in children if f.is_dir and _is_data(f.path.rstrip("/")[len(root):])]
    folders = [f for f in folders if (name := f[len(root):] + "/").startswith(prefix) or prefix.startswith(name)]
    if folders:
        ship_package(spark)
        spread = spark.createDataFrame([(f,) for f in folders], "path string").repartition(min(len(folders), 1000))
        found = found.unionByName(spread.mapInArrow(_below, "path string, length long"))
    relative = F.substring("path", len(root) + 1, F.lit(1 << 30))
    left_out = F.exists(F.split(relative, "/"), lambda part: part.startswith(".") | part.isin("_SUCCESS", "_temporary"))
    found = found.where(F.startswith(relative, F.lit(prefix)) & ~left_out)
    return found if extension is None else found.where(F.endswith("path", F.lit(f".{extension}")))


def read_csv_typed(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType,
    sep: str = ",",
    header: bool = False,
    multiline: bool = True,
    line_sep: str | None = None,
) -> DataFrame:
    """Read CSV typed by ``schema`` (bound by position); a bad row fails.

    Without ``line_sep`` each file's first line break tells how its lines end.  That
    may be one within a quoted field if the file has no header, so name it then.

    ``multiline=False`` lets Spark split large files across tasks, when the
    caller knows no quoted field holds a line break.
    """
    opts = csvtext.read_options(sep, header)
    opts["multiLine"] = multiline
    if line_sep is not None:
        opts["lineSep"] = line_sep
    plist = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schema).options(**opts).csv([escape_glob(p) for p in plist])


def required(value: Column, field: T.StructField) -> Column:
    """``value``, failing the job where the column needs one and has none."""
    if field.nullable:
        return value
    return F.coalesce(value, F.raise_error(F.lit(f"{field.name} needs a value")).cast(field.dataType))


def read_parquet_objects(spark: SparkSession, storage_root: str, prefix: str, schema: T.StructType) -> DataFrame:
    """Parquet objects whose key starts with ``prefix``, bound by position to ``schema``.

    ``prefix`` is a key prefix, not necessarily a folder: every file whose
    path starts with ``<storage_root>/<prefix>`` is read.  A value that the
    target's type can't hold exactly fails the read, as does a missing one where the target needs it.
    """
    pattern = escape_glob(f"{storage_root.rstrip('/')}/{prefix}") + "*"
    df = spark.read.option("recursiveFileLookup", "true").parquet(pattern)
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"objects have {len(df.columns)} columns, the target {len(schema.fields)}")
    pairs = zip(df.schema, schema)
    return df.select(
        *[required(exact_cast(df[has.name], has.dataType, f.dataType, f.name), f).alias(f.name) for has, f in pairs]
    )


def read_csv_objects(
    spark: SparkSession, storage_root: str, prefix: str, schema: T.StructType, sep: str = ",", header: bool = False
) -> DataFrame:
    """CSV objects whose key starts with ``prefix``, bound by position to ``schema``.

    Spark's reader takes them as streams, so a file may be of any size.  A record with
    too few or too many fields, a value that isn't one of its column's type, and a missing
    one where the target needs it fail the read.
    """
    texts = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(schema))])
    options = csvtext.read_options(sep, header, schema)
    pattern = escape_glob(f"{storage_root.rstrip('/')}/{prefix}") + "*"
    df = spark.read.schema(texts).options(**options).option("recursiveFileLookup", "true").csv(pattern)

    def typed(text: Column, field: T.StructField) -> Column:
        value = convert(text, field.dataType)
        bad = F.raise_error(F.concat(F.lit(f"{field.name}: "), text, F.lit(f" is no {field.dataType.simpleString()}")))
        return required(F.when(text.isNull() | value.isNotNull(), value).otherwise(bad.cast(field.dataType)), field)

    return df.select(*[typed(df[text], field).alias(field.name) for text, field in zip(df.columns, schema)])


def read_with_options(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType,
    fmt: str = "csv",
    **options,
) -> DataFrame:
    """Read files in a caller-chosen format with caller options.

    CSV defaults to this library's dialect (FAILFAST, multi-line, exact
    NULL/empty handling); the caller's options override it.  Parquet is read
    as stored and projected to ``schema`` by position.
    """
    plist = [paths] if isinstance(paths, str) else list(paths)
    plist = [escape_glob(p) for p in plist]
    fmt = fmt.lower()
    if fmt == "csv":
        opts = csvtext.read_options(options.pop("sep", ","), bool(options.pop("header", False)))
        opts.update(options)
        return spark.read.schema(schema).options(**opts).csv(plist)
    if fmt == "parquet":
        df = spark.read.options(**options).parquet(*plist)
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"files have {len(df.columns)} columns, the target {len(schema.fields)}")
        return df.select(
            *[df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]
        )
    raise ValueError(f"unsupported format {fmt!r}")
