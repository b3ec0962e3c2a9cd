"""File-system checks through Hadoop's FileSystem, so they work on any store
Spark can read (local disk, HDFS, object stores)."""

from __future__ import annotations

import re
import time
from typing import NamedTuple

from pyspark.sql import SparkSession


def arrow_filesystem(uri: str):
    """Arrow's file system and inner path for a path as Spark writes it, for
    code that reads or writes files inside a task. Spark's ``s3a`` scheme is
    Arrow's ``s3``; a path without a scheme is local."""
    import pyarrow.fs as pafs

    local = re.match(r"(?:file:)?(?://)?(/.*)", uri)
    if local:
        return pafs.LocalFileSystem(), re.sub("^/+", "/", local[1])
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def reachable(spark: SparkSession, path: str) -> bool:
    """``exists`` that answers False for a store this cluster cannot open."""
    try:
        return exists(spark, path)
    except Exception:  # no file system for the scheme, or no access
        return False


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one file not starting with '.' or '_'."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return False


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def copy(spark: SparkSession, src: str, dst: str, overwrite: bool = True) -> None:
    """Copy a file or folder; with ``overwrite`` an existing target file is
    written over (nothing else at the target is removed)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sfs, spath = _fs_path(spark, src)
    dfs, dpath = _fs_path(spark, dst)
    jvm.org.apache.hadoop.fs.FileUtil.copy(sfs, spath, dfs, dpath, False, overwrite, conf)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a JSON record or report)."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to a ``dst`` that does not exist yet (atomic on HDFS and
    local disks); False when ``dst`` already exists."""
    fs, spath = _fs_path(spark, src)
    _, dpath = _fs_path(spark, dst)
    if fs.exists(dpath):
        return False
    fs.mkdirs(dpath.getParent())
    return bool(fs.rename(spath, dpath))


def swap_in(spark: SparkSession, ready: str, folder: str) -> None:
    """Put the finished folder ``ready`` in the place of ``folder``. What was there
    stays beside it as ``<folder>.until-<time>``. A stop between the two renames
    leaves the place empty; ``restore`` then brings the former folder back."""
    if exists(spark, folder):
        rename(spark, folder, f"{folder}.until-{time.time_ns():020d}")
    if not rename(spark, ready, folder):
        raise FileExistsError(f"{folder} was replaced by another job at the same time")


def restore(spark: SparkSession, folder: str) -> None:
    """Bring the last former folder back to an empty place (see ``swap_in``)."""
    parent, name = folder.rsplit("/", 1)
    former = [x for x in list_dirs(spark, parent) if x.startswith(f"{name}.until-")]
    if former and not exists(spark, folder):
        rename(spark, f"{parent}/{former[-1]}", folder)


class Entry(NamedTuple):
    """A file or folder: its path, kind, bytes and time of change."""
    path: str
    is_folder: bool
    length: int
    modified: int


_STATUS = re.compile(r"path=(.*?); isDirectory=(\w+); (?:length=(\d+); )?.*?modification_time=(\d+)")


def listing(spark: SparkSession, path: str, depth: int = 1) -> list[Entry]:
    """What lies in the folder ``path``, down to ``depth`` levels, by name; the
    file itself where ``path`` is one, and nothing where it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    if not fs.getFileStatus(hpath).isDirectory():
        depth = 0
    jvm, found = spark.sparkContext._jvm, []
    for level in range(min(depth, 1), depth + 1):
        statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/*" * level))
        for status in statuses:  # as text, to ask for each entry once
            name, kind, length, modified = _STATUS.search(status.toString()).groups()
            found.append(Entry(name, kind == "true", int(length or 0), int(modified)))
    return sorted(found)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    return [x.path.rsplit("/", 1)[1] for x in listing(spark, path) if x.is_folder]
