"""The page mirror: a host/path file tree of page bodies, and lookups that read it.

Writing lays out each current page body as ``<dir>/<host>/<path>``, adding
``index.html`` when the last path segment has no extension. Reading joins a
frontier to either the Parquet page snapshot or the file tree, turning misses
into error rows rather than failures.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import urls
from larder.functions.columns import computed_once
from larder.operators import pagestore
from larder.operators.joins import lookup_side
from larder.session import work_dir
from larder.sources.file_tree import file_text, open_store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_FOUND = "not found"


def mirror_path(url: Column) -> Column:
    """``host/path`` of a URL, with ``index.html`` for an extension-less last segment."""
    path = urls.url_path(url)
    rel = F.regexp_replace(path, r"^/", "")
    needs_index = urls.path_extension(path).isNull()
    tail = F.when(needs_index & ((rel == "") | rel.endswith("/")), "index.html").when(needs_index, "/index.html")
    return F.concat(urls.url_host(url), F.lit("/"), rel, F.coalesce(tail, F.lit("")))


def safe_path(path: Column) -> Column:
    """True when the relative path stays inside the mirror folder and names a file."""
    return (
        ~path.startswith("/")
        & ~path.rlike(r"(^|/)\.{1,2}(/|$)")
        & ~path.contains("\\")
        & ~path.contains("\u0000")
        & ~path.endswith("/")
        & ~path.startswith("/")
        & (F.substring_index(path, "/", 1) != "")
    )


def manifest(pages: DataFrame) -> DataFrame:
    """One row per mirror path: the latest body for it, with ``safe`` telling whether it may be written."""
    bodies = pages.where(F.col("html").isNotNull()).withColumn("path", mirror_path(F.col("url")))
    current = pagestore.current_rows(bodies, ["path"], ["url", "task_id", "fetched_at", "html"])
    return current.select(
        "path", "url", "task_id", F.octet_length("html").cast("long").alias("bytes"), "html",
        safe_path(F.col("path")).alias("safe"),
    )


def _write_partition(root: str):
    """Write rows of ``path, html`` under ``root``, a local path or the URI of any store pyarrow can open."""

    def write(rows):
        store, base = open_store(root)
        for row in rows:
            target = f"{base}/{row.path}"
            store.create_dir(os.path.dirname(target), recursive=True)
            with store.open_output_stream(target, compression=None) as out:
                out.write(row.html.encode())

    return write


def write_mirror(pages: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Write one file per safe path under ``root`` and return the manifest of written paths.

    A rerun or a retried task overwrites its files with the same bytes. Rows are spread by path, so no task holds one host's pages.
    ``root`` must be on storage every executor shares.
    """
    spark, found = pages.sparkSession, work_dir(pages.sparkSession, "manifest")
    manifest(pages).where("safe").write.parquet(found)
    rows = spark.read.parquet(found)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.select("path", "html").repartition(n, "path").foreachPartition(_write_partition(root))
    return rows.select("path", "url", "task_id", "bytes")


def refused_paths(pages: DataFrame) -> DataFrame:
    """Manifest rows whose path would leave the mirror folder or name no file."""
    return manifest(pages).where(~F.col("safe")).select("path", "url", "task_id", "bytes")


def lookup_snapshot(frontier: DataFrame, pages: DataFrame) -> DataFrame:
    """Frontier rows with the current stored row of their URL (any crawl), or 'not found'."""
    current = pagestore.current_rows(pages, ["url"], ["task_id", "http_status", "html", "fetch_error"]).select(
        "url", F.col("task_id").alias("store_task_id"), F.col("http_status").alias("_status"),
        F.col("html").alias("_html"), F.col("fetch_error").alias("_error"), F.lit(True).alias("_hit"),
    )
    joined = frontier.join(current, "url", "left")
    return joined.select(
        *frontier.columns,
        "store_task_id",
        F.col("_status").alias("http_status"),
        F.col("_html").alias("html"),
        F.when(F.col("_hit").isNull(), F.lit(NOT_FOUND)).otherwise(F.col("_error")).alias("error"),
    )


def snapshot_loader(pages: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A page loader for crawls that answers from stored pages instead of the live sites."""

    def load(frontier: DataFrame) -> DataFrame:
        asked = lookup_side(frontier.select("url").distinct())
        return lookup_snapshot(frontier, pages.join(asked, "url", "left_semi")).withColumnRenamed("error", "fetch_error")

    return load


def read_tree(spark: SparkSession, frontier: DataFrame, root: str) -> DataFrame:
    """Frontier rows with the body of their mirror file, or 'not found' when it is absent."""
    path = mirror_path(F.col("url"))
    read = computed_once(frontier.withColumn("html", file_text(root, F.when(safe_path(path), path))))
    missing = F.col("html").isNull()
    return read.select(
        *frontier.columns,
        F.when(~missing, F.lit(200)).cast("int").alias("http_status"),
        "html",
        F.when(missing, F.lit(NOT_FOUND)).alias("error"),
    )
