"""Driver-side file-system operations through Hadoop's FileSystem API.

Used only for metadata work a Spark job does around its writes: listing a
finished folder, renaming staged output into place and moving replaced
output aside.  Works for every scheme the cluster's Hadoop configuration
knows (file, hdfs, s3a, abfs, ...).  Data bytes never pass through here.

Replacing a folder never deletes the previous content: it is renamed into a
hidden ``.replaced-<run>`` sibling so a failed or mistaken run can be undone;
a retention job can purge those.  The only deletions are of staging folders
this same run created.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    length: int
    is_dir: bool
    modified_ms: int


def _jpath(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jp = _jpath(spark, path)
    return jp.getFileSystem(spark._jsc.hadoopConfiguration()), jp


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI string of ``path`` (adds scheme and authority)."""
    fs, jp = _fs(spark, path)
    return str(fs.makeQualified(jp).toString())


def uri(spark: SparkSession, path: str) -> str:
    """The qualified, percent-encoded URI of ``path`` (the form of ``_metadata.file_path``)."""
    fs, jp = _fs(spark, path)
    return str(fs.makeQualified(jp).toUri().toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, jp = _fs(spark, path)
    return bool(fs.exists(jp))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jp = _fs(spark, path)
    fs.mkdirs(jp)


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    """Direct children of a folder; empty when the folder does not exist."""
    fs, jp = _fs(spark, path)
    if not fs.exists(jp):
        return []
    out = []
    for st in fs.listStatus(jp):
        out.append(
            FileInfo(
                path=str(st.getPath().toString()),
                length=int(st.getLen()),
                is_dir=bool(st.isDirectory()),
                modified_ms=int(st.getModificationTime()),
            )
        )
    return sorted(out, key=lambda f: f.path)


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files below a folder; 0 if it doesn't exist."""
    fs, jp = _fs(spark, path)
    return int(fs.getContentSummary(jp).getLength()) if fs.exists(jp) else 0


def list_folders(spark: SparkSession, paths: list[str]) -> list[FileInfo]:
    """Direct children of many folders, several listed at a time."""
    with ThreadPoolExecutor(16) as pool:
        return [f for found in pool.map(lambda path: list_dir(spark, path), paths) for f in found]


def list_files_recursive(spark: SparkSession, path: str) -> list[FileInfo]:
    """All files below a folder (driver-side; for one finished output folder)."""
    fs, jp = _fs(spark, path)
    if not fs.exists(jp):
        return []
    it = fs.listFiles(jp, True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append(
            FileInfo(
                path=str(st.getPath().toString()),
                length=int(st.getLen()),
                is_dir=False,
                modified_ms=int(st.getModificationTime()),
            )
        )
    return sorted(out, key=lambda f: f.path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    jdst = _jpath(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def rename_files(spark: SparkSession, pairs: list[tuple[str, str]]) -> None:
    """Rename many files, several at a time, into folders that exist."""

    def move(pair: tuple[str, str]) -> None:
        fs, source = _fs(spark, pair[0])
        if not fs.rename(source, _jpath(spark, pair[1])):
            raise OSError(f"could not rename {pair[0]} to {pair[1]}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(move, pairs))


def delete_own_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder created by the current run (and only that)."""
    fs, jp = _fs(spark, path)
    name = jp.getName()
    if ".staging-" not in name:
        raise ValueError(f"refusing to delete {path}: not a staging folder")
    if fs.exists(jp):
        fs.delete(jp, True)


def delete_own_unfinished(spark: SparkSession, staged: str, finished: set[str]) -> None:
    """Delete files in a staging folder of the current run that are not among the finished ones."""
    fs, jp = _fs(spark, staged)
    if ".staging-" not in jp.getName():
        raise ValueError(f"refusing to delete in {staged}: not a staging folder")
    for f in list_files_recursive(spark, staged):
        if f.path not in finished:
            fs.delete(_jpath(spark, f.path), False)


def delete_own_run_dir(spark: SparkSession, path: str) -> None:
    """Delete an intermediate folder made by :func:`dayport.session.new_run_dir`
    in the current run (staged records, offsets), once nothing reads it."""
    import re

    fs, jp = _fs(spark, path)
    parent = jp.getParent()
    if parent is None or parent.getName() != "dayport" or not re.fullmatch(r"[a-z_\-]+-[0-9a-f]{12}", jp.getName()):
        raise ValueError(f"refusing to delete {path}: not a run folder")
    if fs.exists(jp):
        fs.delete(jp, True)


def staging_sibling(path: str) -> str:
    """A hidden, unique sibling of ``path`` to stage a new version in."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.staging-{uuid.uuid4().hex[:12]}"


def replaced_sibling(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.replaced-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, staged: str, dest: str) -> str | None:
    """Swap a completely written staging folder in at ``dest``.

    The previous ``dest`` (if any) is renamed aside first; its new hidden
    name is returned.  If moving the staged folder in fails, the previous
    content is moved back, so ``dest`` is either old or new, never mixed.
    """
    aside = None
    if exists(spark, dest):
        aside = replaced_sibling(dest)
        rename(spark, dest, aside)
    try:
        rename(spark, staged, dest)
    except Exception:
        if aside is not None:
            rename(spark, aside, dest)
        raise
    return aside


def delete_own_replaced(spark: SparkSession, path: str) -> None:
    """Delete a replaced version that the current run itself had published."""
    fs, jp = _fs(spark, path)
    if ".replaced-" not in jp.getName():
        raise ValueError(f"refusing to delete {path}: not a replaced version")
    if fs.exists(jp):
        fs.delete(jp, True)


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time (orders files for file-stream sources)."""
    fs, jp = _fs(spark, path)
    fs.setTimes(jp, millis, -1)


def publish_if_absent(spark: SparkSession, staged: str, dest: str) -> bool:
    """Move a staged folder to ``dest`` unless ``dest`` already exists.

    Used for per-batch outputs of streams: a replayed batch finds its
    output already published and leaves it as it is.
    """
    if exists(spark, dest):
        delete_own_staging(spark, staged)
        return False
    rename(spark, staged, dest)
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; an existing one is never replaced."""
    fs, jp = _fs(spark, path)
    out = fs.create(jp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def delete_own_version(spark: SparkSession, path: str, made: set[str]) -> None:
    """Delete a version folder that is among those the current run made."""
    if path not in made:
        raise ValueError(f"refusing to delete {path}: another run made it")
    fs, jp = _fs(spark, path)
    if fs.exists(jp):
        fs.delete(jp, True)
