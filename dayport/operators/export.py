"""Sinks: Parquet and CSV exports that replace a destination folder safely.

Every export is written completely into a hidden staging sibling and only
then swapped in (see :func:`dayport.fs.publish`).  A failed write therefore
leaves the earlier output readable, and an empty input still replaces the
folder (with one empty Parquet file, or one header-only CSV file).

The size-capped CSV export splits records over files by their byte offset in
one global order: each record's width is known exactly because the record is
rendered by :mod:`dayport.functions.csvtext`.  Byte offsets are computed
from per-partition totals with a distributed running sum; the driver sees
one summary row per output folder.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayport import fs
from dayport.functions import csvtext
from dayport.session import new_run_dir

FIVE_GB = 5 * 10**9
#: What one task writes: a file is the work of one task, so larger exports get more files.
WRITER_BYTES = 128 * 10**6
#: Small files are written one after another by tasks of about this size.
_TASK_BYTES = 16 * 10**6
#: Records are added up in blocks of 2 to this power, so that no task sorts a whole input partition.
_BLOCK_BITS = 16
# Group name of a single-folder export.
_ONE_GROUP = "all"


class RecordTooLargeError(ValueError):
    """A single record plus the header cannot fit under the byte cap."""


def _writers(df: DataFrame, writers: int | None, rebalance: bool = False) -> DataFrame:
    """Choose how many tasks write a folder.

    ``writers`` fixes the count.  ``rebalance`` (for filtered slices, whose
    rows may be spread thinly over every scan split) adds a REBALANCE so
    adaptive execution sizes the writers' partitions to its advisory size:
    no swarm of tiny files, and a large slice is still written in parallel.
    Otherwise the input is written as its scan splits come, without a shuffle.
    """
    if writers is not None:
        return df.repartition(writers)
    if rebalance:
        return df.hint("rebalance")
    return df


def at_least(df: DataFrame, writers: int, per_split: int = 1) -> DataFrame:
    """``df`` dealt evenly to ``writers`` tasks, or to as many as it is scanned by if these are more.

    With ``per_split`` a large table gets that many tasks for each one that scans it: rows
    written as text take several times the space that they had in a compressed table.
    """
    splits = df.rdd.getNumPartitions()
    return df.repartition(max(writers, splits * per_split if splits > 1 else 1))


def write_parquet_folder(df: DataFrame, dest: str, writers: int | None = None, rebalance: bool = False) -> str:
    """Write ``df`` as Parquet at ``dest``, replacing the folder as a whole."""
    spark = df.sparkSession
    staged = fs.staging_sibling(dest)
    try:
        _writers(df, writers, rebalance).write.mode("errorifexists").parquet(staged)
    except Exception:
        fs.delete_own_staging(spark, staged)
        raise
    fs.publish(spark, staged, dest)
    return dest


@dataclass(frozen=True)
class CsvFile:
    name: str
    path: str
    bytes: int


def _of_group(values: dict[str, int]) -> Column:
    """The value of a row's group."""
    return F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v).cast("long"))])[F.col("_grp")]


def _assign_files(
    staged: DataFrame, cap: int, header_bytes: int, writer_bytes: int | None
) -> tuple[DataFrame, dict[str, int], dict[str, int], str | None]:
    """Give each staged record a file number so no file exceeds ``cap``.

    Files of several records don't exceed ``writer_bytes`` either.  A record that takes more than half of what a file holds gets a file of its
    own.  The others are ordered by their row id (input partition, then
    position) and added up in blocks of consecutive ids; those whose start offsets fall in the same window of ``budget``
    bytes share a file, which bounds each file by ``header + budget +
    max_width - 1``, the limit, and fills it at least by half.  The blocks'
    totals stay distributed (a running sum over them gives each block's
    base offset); only one row per group reaches the driver.

    Returns the records with their file, each group's number of files and bytes, and the folder of the totals.
    """
    spark = staged.sparkSession
    free = min(cap, max(writer_bytes or cap, 2 * header_bytes)) - header_bytes
    block = F.shiftright(F.col("_rid"), _BLOCK_BITS)
    wide = (2 * F.col("_width") > free).cast("long")
    small = F.when(wide == 0, F.col("_width")).otherwise(0)
    before = Window.partitionBy("_grp").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets_dir = new_run_dir(spark, "csv-offsets")
    (
        staged.groupBy("_grp", block.alias("_block"))
        .agg(
            F.sum("_width").alias("bytes"), F.max("_width").alias("maxw"),
            F.sum(small).alias("small"), F.max(small).alias("max_small"), F.sum(wide).alias("wide"),
            F.max_by(small, F.when(wide == 0, F.col("_rid"))).alias("last_small"),
        )
        .withColumn("_base", F.coalesce(F.sum("small").over(before), F.lit(0)).cast("long"))
        .withColumn("_wide", F.coalesce(F.sum("wide").over(before), F.lit(0)).cast("long"))
        .write.parquet(offsets_dir)
    )
    offsets = spark.read.parquet(offsets_dir)
    groups = offsets.groupBy("_grp").agg(
        F.sum("bytes").alias("total"), F.max("maxw").alias("maxw"), F.sum("small").alias("small"),
        F.max("max_small").alias("max_small"), F.sum("wide").alias("wide"),
        F.max_by("last_small", F.when(F.col("small") > 0, F.col("_block"))).alias("last_small"),
    ).collect()
    if not groups:
        fs.delete_own_run_dir(spark, offsets_dir)
        return staged.withColumn("_file", F.lit(0).cast("long")), {}, {}, None
    max_width = max(g.maxw for g in groups)
    if max_width > cap - header_bytes:
        fs.delete_own_run_dir(spark, offsets_dir)
        raise RecordTooLargeError(
            f"a record of {max_width} bytes plus a {header_bytes}-byte header exceeds the {cap}-byte cap"
        )
    files_per_group, budgets, shared = {}, {}, {}
    for g in groups:
        # A group that fits whole goes to one file.
        whole = g.total <= free
        budgets[g._grp] = 0 if whole else free - g.max_small + 1
        # Every window up to the last record's start has a record in it.
        shared[g._grp] = 1 if whole else (g.small - g.last_small) // budgets[g._grp] + 1 if g.small else 0
        files_per_group[g._grp] = shared[g._grp] + (0 if whole else g.wide)

    w = Window.partitionBy("_grp", "_block").orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_base") + F.sum(small).over(w) - F.col("_width")
    own = _of_group(shared) + F.col("_wide") + F.sum(wide).over(w) - 1
    budget = _of_group(budgets)
    file_no = F.when(budget == 0, 0).when(wide == 1, own).otherwise(F.floor(start / budget)).cast("long")
    assigned = (
        staged.withColumn("_block", block)
        .join(offsets.select("_grp", "_block", "_base", "_wide"), ["_grp", "_block"])
        .withColumn("_file", file_no)
        .drop("_block", "_base", "_wide")
    )
    return assigned, files_per_group, {g._grp: g.total for g in groups}, offsets_dir


def write_capped_csv_groups(
    df: DataFrame,
    group_col: str | None,
    dest_of: dict[str, str] | None,
    dest: str | None = None,
    max_file_bytes: int = FIVE_GB,
    sep: str = ",",
    extension: str = "csv",
    header: bool = True,
    empty_groups: list[str] | None = None,
    writer_bytes: int | None = WRITER_BYTES,
) -> dict[str, list[CsvFile]]:
    """Write each group of ``df`` as its own folder of size-capped CSV files.

    With ``group_col=None`` the whole input is one group written to
    ``dest``.  Otherwise ``dest_of`` maps each group value (as text) to its
    folder.  All groups are rendered, sized and written in one pass; each
    folder is then published on its own.  Every file starts with the header
    and holds whole records; groups in ``empty_groups`` without rows (and a
    single-folder export of an empty input) get one header-only file.

    A file is written by one task.  So that this takes no longer for a large
    export, files end at ``writer_bytes`` even if the cap is higher; None gives as
    few files as the cap allows.
    """
    spark = df.sparkSession
    csvtext.check_exportable(df.drop(group_col).schema if group_col else df.schema)
    data_schema = df.drop(group_col).schema if group_col else df.schema
    head = csvtext.header_line(data_schema, sep) if header else None
    header_bytes = len(head.encode("utf-8")) + 1 if header else 0
    grp = F.col(group_col).cast("string") if group_col else F.lit(_ONE_GROUP)
    if group_col is None:
        dest_of = {_ONE_GROUP: dest}
        empty_groups = [_ONE_GROUP]

    # 1. Render records once and stage them, so every later pass sees the
    #    same rows with the same ids (and lineage is cut).
    rows_dir = new_run_dir(spark, "csv-records")
    rendered = df.select(grp.alias("_grp"), csvtext.record_expr(data_schema, sep).alias("_record"))
    (
        rendered.withColumn("_width", F.octet_length("_record").cast("long") + F.lit(1))
        .withColumn("_rid", F.monotonically_increasing_id())
        .write.parquet(rows_dir)
    )
    try:
        return _write_assigned(
            spark, spark.read.parquet(rows_dir), head, header_bytes, max_file_bytes, dest, group_col,
            dest_of, empty_groups, extension, writer_bytes,
        )
    finally:
        fs.delete_own_run_dir(spark, rows_dir)


def _write_assigned(spark, staged, head, header_bytes, max_file_bytes, dest, group_col, dest_of,
                    empty_groups, extension, writer_bytes) -> dict[str, list[CsvFile]]:
    """Steps 2 and 3 of :func:`write_capped_csv_groups` over the staged records."""
    header = head is not None
    # 2. File numbers from per-group byte offsets.
    assigned, files_per_group, bytes_per_group, offsets_dir = _assign_files(staged, max_file_bytes, header_bytes, writer_bytes)
    empty = set(empty_groups or []) - set(files_per_group)
    files_per_group |= dict.fromkeys(empty, 1)
    unknown = set(files_per_group) - set(dest_of)
    if unknown:
        if offsets_dir is not None:
            fs.delete_own_run_dir(spark, offsets_dir)
        raise ValueError(f"no destination for groups {sorted(unknown)}")
    # Files and tasks are numbered through all groups.  A group's files are of about the same size.
    n_files, n_tasks, first_file, first_task, tasks = 0, 0, {}, {}, {}
    for g, n in sorted(files_per_group.items()):
        tasks[g] = max(1, min(n, -(-bytes_per_group.get(g, 0) // _TASK_BYTES)))
        first_file[g], n_files = n_files, n_files + n
        first_task[g], n_tasks = n_tasks, n_tasks + tasks[g]

    # 3. Each file is written by one task; the header row sorts first in it.
    lines = assigned.select("_grp", "_file", F.lit(1).alias("_ord"), F.col("_record").alias("value"))
    if header:
        counts = spark.createDataFrame(sorted(files_per_group.items()), "_grp string, n long")
        files = counts.select("_grp", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("_file"))
        lines = lines.unionByName(files.select("*", F.lit(0).alias("_ord"), F.lit(head).alias("value")))
    task = _of_group(first_task) + F.floor(F.col("_file") * _of_group(tasks) / _of_group(files_per_group))
    out_root = fs.staging_sibling(dest if group_col is None else next(iter(dest_of.values())))
    try:
        (
            lines.select((_of_group(first_file) + F.col("_file")).alias("_id"), "_ord", "value", task.cast("int").alias("_task"))
            .repartitionById(max(1, n_tasks), F.col("_task"))
            .sortWithinPartitions("_id", "_ord")
            .select("_id", "value")
            .write.partitionBy("_id")
            .option("compression", "none")
            .option("maxRecordsPerFile", 0)
            .text(out_root)
        )
        folders = [f.path for f in fs.list_dir(spark, out_root) if f.is_dir]
        parts = {
            int(f.path.rsplit("/", 2)[1].removeprefix("_id=")): f
            for f in fs.list_folders(spark, folders)
            if _is_data(f.path)
        }
        staged_dests = {g: fs.staging_sibling(dest_of[g]) for g in sorted(files_per_group)}
        written, renames = {}, []
        for g, staged_dest in staged_dests.items():
            fs.mkdirs(spark, staged_dest)
            written[g] = []
            for k in range(files_per_group[g]):
                # A file without header that no record starts in doesn't exist.
                if (part := parts.get(first_file[g] + k)) is not None:
                    name = f"part-{k:05d}.{extension}"
                    renames.append((part.path, f"{staged_dest}/{name}"))
                    written[g].append(CsvFile(name, f"{dest_of[g].rstrip('/')}/{name}", part.length))
        fs.rename_files(spark, renames)
        for g, staged_dest in staged_dests.items():
            fs.publish(spark, staged_dest, dest_of[g])
    finally:
        fs.delete_own_staging(spark, out_root)
        if offsets_dir is not None:
            fs.delete_own_run_dir(spark, offsets_dir)
    return written


def write_capped_csv(
    df: DataFrame,
    dest: str,
    max_file_bytes: int = FIVE_GB,
    sep: str = ",",
    extension: str = "csv",
    header: bool = True,
    writer_bytes: int | None = WRITER_BYTES,
) -> list[CsvFile]:
    """Write ``df`` as CSV files of at most ``max_file_bytes`` each.

    Every file starts with the header and holds whole records.  Fails before
    writing anything when the source has nested columns or when one record
    plus the header exceeds the cap.  Replaces ``dest`` as a whole.  Large exports
    get more files than the cap asks for (see :func:`write_capped_csv_groups`).
    """
    out = write_capped_csv_groups(
        df, None, None, dest, max_file_bytes=max_file_bytes, sep=sep, extension=extension, header=header,
        writer_bytes=writer_bytes,
    )
    return out[_ONE_GROUP]


def partition_text(value: str) -> str:
    """How Spark names a string partition value in a folder name."""
    if value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    escaped = []
    for ch in value:
        if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 0x20:
            escaped.append("%{:02X}".format(ord(ch)))
        else:
            escaped.append(ch)
    return "".join(escaped)


def _prepend_header(header: str):
    """Arrow function putting ``header`` before the first row of a partition."""

    def run(batches):
        import pyarrow as pa

        first = True
        for batch in batches:
            if first and batch.num_rows > 0:
                yield pa.RecordBatch.from_pydict({"value": [header]}, schema=batch.schema)
                first = False
            yield batch

    return run


def write_parallel_csv(df: DataFrame, dest: str, sep: str = ",", extension: str = "csv") -> list[CsvFile]:
    """Write ``df`` as CSV with one file per input partition, each headed.

    No shuffle: records are rendered in place and a header row is put in
    front of each non-empty partition by an Arrow function that only
    touches the first batch.  An empty input gives one header-only file.
    """
    spark = df.sparkSession
    csvtext.check_exportable(df.schema)
    head = csvtext.header_line(df.schema, sep)
    lines = df.select(csvtext.record_expr(df.schema, sep).alias("value"))
    with_header = lines.mapInArrow(_prepend_header(head), "value string")
    staged = fs.staging_sibling(dest)
    try:
        with_header.write.option("compression", "none").option("maxRecordsPerFile", 0).text(staged)
        parts = [f for f in fs.list_dir(spark, staged) if not f.is_dir and _is_data(f.path)]
        if not parts:
            spark.createDataFrame([(head,)], "value string").coalesce(1).write.mode("append").text(staged)
            parts = [f for f in fs.list_dir(spark, staged) if not f.is_dir and _is_data(f.path)]
        files = []
        for i, part in enumerate(parts):
            name = f"part-{i:05d}.{extension}"
            fs.rename(spark, part.path, f"{staged}/{name}")
            files.append(CsvFile(name, f"{dest.rstrip('/')}/{name}", part.length))
    except Exception:
        fs.delete_own_staging(spark, staged)
        raise
    fs.publish(spark, staged, dest)
    return files


def _is_data(path: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    return not (name.startswith("_") or name.startswith("."))


def read_csv_folder(spark, path: str | list[str], schema, sep: str = ",", extension: str = "csv",
                    header: bool = True) -> DataFrame:
    """Read export folders back, typed by ``schema``; malformed rows fail."""
    from dayport.sources.files import escape_glob

    paths = [path] if isinstance(path, str) else list(path)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return (
        spark.read.schema(schema)
        .options(**csvtext.read_options(sep, header, schema), lineSep="\n")
        .option("pathGlobFilter", f"*.{extension}")
        .csv([escape_glob(p) for p in paths])
    )
