"""Any tree of files as a table: names and bytes, whatever the files are called.

Spark's own readers skip names that begin with ``_`` or ``.``, which web paths do have. Here
tasks list folders and open files themselves, on every store pyarrow can open.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``root``, a local path or a URI, and the path on it."""
    parts = urlsplit(root)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), (parts.path if parts.scheme else root).rstrip("/")
    store, path = fs.FileSystem.from_uri(root)
    return store, path.rstrip("/")


def _list_folders(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{base}/{folder}" if folder else base))
                paths = [f"{folder}/{f.base_name}" if folder else f.base_name for f in found]
                folders = [f.type == fs.FileType.Directory for f in found]
                yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(folders, pa.bool_())], names=["path", "is_folder"])

    return run


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` of every file under ``root``, relative to it.

    Each round lists the folders that the last one found, spread over all tasks, so
    neither one large host nor the whole tree is listed in one place.
    """
    out, level = work_dir(spark, "file-tree"), 0
    folders = spark.range(1).select(F.lit("").alias("path"))
    while not folders.isEmpty():
        listed = folders.mapInArrow(_list_folders(root), "path string, is_folder boolean")
        listed.write.parquet(os.path.join(out, f"level-{level}"))
        folders = spark.read.parquet(os.path.join(out, f"level-{level}")).where("is_folder").select("path")
        folders = folders.repartition(spark.sparkContext.defaultParallelism, "path")
        level += 1
    levels = [os.path.join(out, f"level-{n}") for n in range(level)]
    return spark.read.schema("path string, is_folder boolean").parquet(*levels).where("not is_folder").select("path")


def file_text(root: str, path: Column) -> Column:
    """The UTF-8 text of the file at ``path`` under ``root``; null if there is none. Broken characters become U+FFFD."""

    @F.arrow_udf("string")
    def read(paths: pa.Array) -> pa.Array:
        store, base = open_store(root)
        out = []
        for name in paths.to_pylist():
            if name is None:
                out.append(None)
                continue
            try:
                with store.open_input_stream(f"{base}/{name}", compression=None) as file:
                    out.append(file.read().decode("utf-8", "replace"))
            except (FileNotFoundError, NotADirectoryError, IsADirectoryError):
                out.append(None)
        return pa.array(out, pa.string())

    return read.asNondeterministic()(path)
