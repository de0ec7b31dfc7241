"""Page store operators: current versions, redelivered copies and row checks.

The page store has one row per load attempt, and a redelivered load repeats its
whole row. Reductions here shuffle key and version columns only where they can;
page bodies move only when a job needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import urls
from larder.operators.joins import lookup_side
from larder.session import hand_over_few_pages

PAGE_COLUMNS = ["task_id", "crawl_id", "issue_id", "url", "fetched_at", "http_status", "html", "fetch_error"]


def version_order() -> Column:
    """Order of versions of one URL: latest ``fetched_at``, ties to the larger ``task_id``."""
    return F.struct("fetched_at", "task_id")


def current_rows(pages: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """One row per ``keys`` holding ``cols`` of its current version.

    ``max_by`` over the version order runs as a partial aggregation, so each
    map task forwards at most one candidate per key.
    """
    picked = F.max_by(F.struct(*cols), version_order()).alias("_cur")
    return pages.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_cur.{c}").alias(c) for c in cols if c not in keys])


def drop_redelivered(pages: DataFrame) -> DataFrame:
    """Keep one copy of each load (rows equal in ``task_id`` are copies of one another).

    Only task ids are counted in a shuffle; the few repeated loads are then
    deduplicated on their own, so single loads and their bodies never shuffle.
    """
    repeated = pages.groupBy("task_id").count().where(F.col("count") > 1).select("task_id")
    lookup = lookup_side(repeated)
    singles = pages.join(lookup, "task_id", "left_anti")
    copies = pages.join(lookup, "task_id", "left_semi").dropDuplicates(["task_id"])
    return singles.unionByName(copies)


def with_page_problem(pages: DataFrame) -> DataFrame:
    """Add ``problem``: why a row is inconsistent, or null for a good row."""
    parsed = urls.with_absolute_url(pages, "url", "_parsed")
    scheme_ok = F.col("_parsed").isNotNull() & urls.url_scheme(F.col("_parsed")).isin("http", "https")
    status, html, error = F.col("http_status"), F.col("html"), F.col("fetch_error")
    problem = (
        F.when(~scheme_ok, "url is not an absolute http(s) URL")
        .when(status.isNull() & html.isNotNull(), "failed load with a body")
        .when(status.isNull() & error.isNull(), "failed load without an error")
        .when(status.isNotNull() & error.isNotNull(), "loaded page with an error")
    )
    return parsed.withColumn("problem", problem).drop("_parsed")


def load_outcome() -> Column:
    """'failed' without a status, 'tiny' for a 200 body under 10 characters, else the status."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "failed")
        .when((status == 200) & (F.coalesce(F.char_length("html"), F.lit(0)) < 10), "tiny")
        .otherwise(status.cast("string"))
    )


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Spread page rows over at least one partition per core before the per-page parse.

    A large store arrives in many splits and is left as it is. A store held in
    a few unsplittable files would otherwise be parsed by a few tasks, so its
    rows are hash-partitioned by ``task_id``, which also puts redelivered
    copies of a load together for the deduplication that follows. Python workers get
    few pages at a time, so their memory doesn't grow with the store.
    """
    hand_over_few_pages(pages.sparkSession)
    target = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() >= target:
        return pages
    return pages.repartition(target, "task_id")
