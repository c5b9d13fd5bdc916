"""Export folders published as versions, which readers change in one step.

A root holds folders, and each folder its versions::

    <root>/<folder>/version=<n>/part-...     written once, never changed
    <root>/_published/<number>.json          {"<folder>": <version>, ...}

What readers see is the last file under ``_published``.  It is small, written
under another name and then renamed, so it appears whole or not at all: readers
see all of one version before that moment and all of another after it, for every
folder that a run publishes.  A failed run leaves files that no one sees.  Taking a
run back publishes the earlier numbers again and writes no rows.

Replaced versions stay until a retention job purges them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayport import fs
from dayport.operators.export import partition_text
from dayport.sources.files import escape_glob

_LOG = "_published"
_RUNS = "_runs"


class PublishConflictError(RuntimeError):
    """Another run published in the meantime; nothing was changed."""


class VersionedFolders:
    """The versioned folders below one root, as one run reads and writes them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = fs.qualify(spark, root).rstrip("/")
        #: Version folders that this run wrote.
        self.made: set[str] = set()

    def _numbers(self, folder: str) -> list[int]:
        names = [f.path.rsplit("/", 1)[1].removesuffix(".json") for f in fs.list_dir(self.spark, f"{self.root}/{folder}")]
        return sorted(int(name) for name in names if name.isdigit())

    def published(self) -> dict[str, int]:
        """The version that readers of each folder see."""
        numbers = self._numbers(_LOG)
        return self._read_log(numbers[-1]) if numbers else {}

    def _read_log(self, number: int) -> dict[str, int]:
        path = f"{self.root}/{_LOG}/{number:012d}.json"
        return json.loads(self.spark.read.text(escape_glob(path), wholetext=True).first()[0])

    def publish(self, versions: dict[str, int]) -> None:
        """Switch readers of these folders to other versions, in one step."""
        numbers = self._numbers(_LOG)
        now = self._read_log(numbers[-1]) if numbers else {}
        for folder, version in versions.items():
            if not fs.exists(self.spark, self.path(folder, version)):
                raise FileNotFoundError(f"{folder} has no version {version}")
        following = f"{self.root}/{_LOG}/{(numbers[-1] if numbers else 0) + 1:012d}.json"
        written = f"{self.root}/{_LOG}/.{uuid.uuid4().hex}"
        fs.write_text(self.spark, written, json.dumps(now | versions, sort_keys=True))
        if fs.exists(self.spark, following):
            raise PublishConflictError(f"{following} was published by another run")
        fs.rename(self.spark, written, following)

    def path(self, folder: str, version: int) -> str:
        return f"{self.root}/{folder}/version={version}"

    def write(self, df: DataFrame, folder: Column, folders: list[str], helper: str | None = None) -> int:
        """Write the rows of some folders as a new version of each, which nobody sees yet.

        ``folder`` names each row's folder ; the column ``helper``, if any, serves it and isn't written.  Rows of folders not listed aren't
        written, and listed folders without rows get an empty version.  All are
        written in one pass over ``df``.  Returns the version's number.
        """
        version = max(self._numbers(_RUNS), default=0) + 1
        fs.mkdirs(self.spark, f"{self.root}/{_RUNS}/{version}")
        staged = fs.staging_sibling(f"{self.root}/run")
        try:
            (
                df.select(*[c for c in df.columns if c != helper], folder.alias("_folder"))
                .where(F.col("_folder").isin(folders))
                .hint("rebalance", "_folder")
                .write.partitionBy("_folder")
                .parquet(staged)
            )
            for name in folders:
                source, path = f"{staged}/_folder={partition_text(name)}", self.path(name, version)
                if fs.exists(self.spark, path):
                    raise PublishConflictError(f"{path} was written by another run")
                self.made.add(path)
                if fs.exists(self.spark, source):
                    fs.rename(self.spark, source, path)
                else:
                    fs.mkdirs(self.spark, path)
        finally:
            fs.delete_own_staging(self.spark, staged)
        return version

    def stored(self) -> dict[str, list[int]]:
        """All versions that each folder holds, published or not."""
        found = {}
        for folder in fs.list_dir(self.spark, self.root):
            name = folder.path.rstrip("/").rsplit("/", 1)[1]
            if folder.is_dir and not name.startswith(("_", ".")):
                names = [v.path.rstrip("/").rsplit("/", 1)[1] for v in fs.list_dir(self.spark, folder.path)]
                found[name] = sorted(int(v.removeprefix("version=")) for v in names if v.startswith("version="))
        return found

    def read(self, schema: T.StructType, versions: dict[str, int | list[int]] | None = None) -> DataFrame:
        """The rows that readers see (or those of given versions), in one scan.

        ``folder`` and ``version`` come first, then the columns of ``schema``.
        """
        chosen = self.published() if versions is None else versions
        paths = [self.path(f, v) for f, vs in sorted(chosen.items()) for v in (vs if isinstance(vs, list) else [vs])]
        named = T.StructType([T.StructField("folder", T.StringType()), T.StructField("version", T.IntegerType())])
        if not paths:
            return self.spark.createDataFrame([], T.StructType(named.fields + schema.fields))
        # <folder>/version=<n>/<file>: taken from the end, as this is worked out for every row.
        end = F.substring_index("_metadata.file_path", "/", -3)
        folder = F.url_decode(F.replace(F.substring_index(end, "/", 1), F.lit("+"), F.lit("%2B")))
        version = F.substring_index(F.substring_index(F.substring_index(end, "/", -2), "/", 1), "=", -1)
        rows = self.spark.read.schema(schema).parquet(*[escape_glob(p) for p in paths])
        return rows.select(folder.alias("folder"), version.cast("int").alias("version"), "*")

    def drop(self, versions: dict[str, list[int]]) -> None:
        """Delete versions that this run wrote and nobody sees."""
        seen = self.published()
        for folder, numbers in versions.items():
            for version in numbers:
                if seen.get(folder) == version:
                    raise ValueError(f"readers of {folder} see version {version}")
                fs.delete_own_version(self.spark, self.path(folder, version), self.made)
