"""Session-level helpers: the shared folders for checkpoints and job outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Spark's setting for the bytes of rows handed to a Python worker at a time, and how many are
# for page bodies: a worker holds several copies of them.
PYTHON_BATCH, PAGE_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def hand_over_few_pages(spark: SparkSession) -> None:
    """Keep the batches of Python workers small, unless the session sets their size itself."""
    if PYTHON_BATCH not in spark.conf.getAll:
        spark.conf.set(PYTHON_BATCH, str(PAGE_BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised intermediate tables.

    It is ``spark.checkpoint.dir`` of the session. Only a local session without
    the setting gets a fresh folder of its own; a cluster session must name a
    shared folder, because machine-local folders do not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="larder-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's outputs."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can read (local, HDFS, object stores)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_file(spark: SparkSession, path: str) -> None:
    """Delete one file this job wrote itself."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, False)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote itself, with all in it."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files under ``path``, hashed.

    Identifies one state of a table on any file system Spark can read.
    """
    fs, hpath = _fs_path(spark, path)
    entries = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:16]
