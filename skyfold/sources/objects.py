"""Stored objects read straight from folders of files.

Spark's own file sources leave out empty files and names that start with ``_``
or ``.``. Here tasks list the folders themselves, one level of folders at a time,
and read the files, so that none is missing.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.session import job_dir, ship_package
from skyfold.sinks.reports import stage

#: Files that one reading task takes, about.
FILES_PER_TASK = 2_000

_LISTED = "root string, bucket string, key string, is_folder boolean, size_bytes long, last_modified timestamp"
_READ = "key string, bucket string, size_bytes long, last_modified timestamp, content binary, error string"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the file system names it (``file:/...``, ``s3a://...``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(hpath).toString().rstrip("/")


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """The store of a qualified folder and the folder's path in it, with every
    sign of its name kept as it is."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")
    scheme, rest = root.split("://", 1)
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    host, _, path = rest.partition("/")
    store, base = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return store, "/".join(part for part in (base.rstrip("/"), path) if part)


def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lies directly in each folder."""
    for batch in batches:
        for root, bucket, folder in zip(*(batch.column(c).to_pylist() for c in ("root", "bucket", "key"))):
            store, base = open_store(root)
            below = f"{base}/{folder}" if folder else base
            found = store.get_file_info(fs.FileSelector(below))
            keys = [f"{folder}/{info.base_name}" if folder else info.base_name for info in found]
            folders = [info.type == fs.FileType.Directory for info in found]
            yield pa.record_batch([pa.array([root] * len(found), pa.string()), pa.array([bucket] * len(found), pa.string()),
                                   pa.array(keys, pa.string()), pa.array(folders, pa.bool_()),
                                   pa.array([info.size for info in found], pa.int64()),
                                   pa.array([info.mtime for info in found], pa.timestamp("us", "UTC"))],
                                  ["root", "bucket", "key", "is_folder", "size_bytes", "last_modified"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One file at a time, so that memory holds no more than the largest."""
    for batch in batches:
        for row in batch.to_pylist():
            store, base = open_store(row["root"])
            content, error, size = None, None, row["size_bytes"]
            try:
                with store.open_input_stream(f"{base}/{row['key']}", compression=None) as file:
                    content = file.read()
                size = len(content)
            except Exception as problem:  # whatever ails one file concerns no other
                error = f"{type(problem).__name__}: {problem}"
            yield pa.record_batch([pa.array([row["key"]]), pa.array([row["bucket"]]), pa.array([size], pa.int64()),
                                   pa.array([row["last_modified"]], pa.timestamp("us", "UTC")), pa.array([content], pa.binary()),
                                   pa.array([error], pa.string())],
                                  ["key", "bucket", "size_bytes", "last_modified", "content", "error"])


def list_objects(spark: SparkSession, *roots: str) -> DataFrame:
    """Every file below the ``roots``: ``root``, ``bucket`` (the root's last
    folder), ``key`` (the path below it), size and modification time."""
    ship_package(spark)
    work, level, levels = job_dir(spark, "object_listing", fresh=True), 0, []
    named = [qualified(spark, root) for root in roots]
    folders = spark.createDataFrame([(root, root.rsplit("/", 1)[-1], "") for root in named], "root string, bucket string, key string")
    while True:
        level += 1
        found = stage(folders.repartition("root", "key").mapInArrow(_list, _LISTED), f"{work}/level-{level}")
        levels.append(found.where("not is_folder").drop("is_folder"))
        folders = found.where("is_folder").select("root", "bucket", "key")
        if folders.isEmpty():
            break
    files = levels[0]
    for more in levels[1:]:
        files = files.unionAll(more)
    return files


def scan_objects(spark: SparkSession, *roots: str, glob: str = "*") -> DataFrame:
    """Files below ``roots`` whose name matches ``glob``, as the ``objects``
    table: ``key``, ``bucket``, ``size_bytes``, ``last_modified`` and
    ``content``, plus ``is_text`` (valid UTF-8), ``text`` (then) and ``error``.

    A file that can't be read has no content, and the reason in ``error``. Keys
    are kept exactly, nothing in them is decoded.
    """
    files = list_objects(spark, *roots)
    if glob != "*":
        files = files.where(F.element_at(F.split("key", "/"), -1).rlike(fnmatch.translate(glob)))
    tasks = files.count() // FILES_PER_TASK + 1
    content = files.repartition(max(tasks, spark.sparkContext.defaultParallelism), "root", "key").mapInArrow(_read, _READ)
    text = F.try_validate_utf8(F.col("content").cast("string"))
    return content.select("key", "bucket", "size_bytes", "last_modified", "content",
                          text.isNotNull().alias("is_text"), text.alias("text"), "error")


def stored_files(spark: SparkSession, *roots: str) -> DataFrame:
    """All files below ``roots`` with their size and, where they are text, text."""
    return scan_objects(spark, *roots).select("bucket", "key", "size_bytes", "is_text", "text")
