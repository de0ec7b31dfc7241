"""Crawling under page limits that change while the crawl runs.

A URL found beyond the limit in force isn't forgotten but waits. Every round first looks
up the limits again: a crawl goes on as soon as one of them has room, with the URLs that
waited longest. Each round writes what it admitted and what still waits, so a crawl that
was stopped, or that ran into its limit, goes on from there when it is started again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import crawl, frontier
from larder.operators.joins import lookup_side
from larder.session import path_exists

ADMITTED = "crawl_id long, url string, depth int, loaded boolean, task_id long, limit_from timestamp"
WAITING = "crawl_id long, url string, depth int"


def _round(state_dir: str, n: int, part: str) -> str:
    return os.path.join(state_dir, f"round-{n:05d}", part)


def completed_rounds(spark: SparkSession, state_dir: str) -> int:
    """How many rounds were written in full; what waits is written last."""
    n = 0
    while path_exists(spark, os.path.join(_round(state_dir, n, "waiting"), "_SUCCESS")):
        n += 1
    return n


def admitted_urls(spark: SparkSession, state_dir: str) -> DataFrame:
    """Everything admitted so far, with the start of the limit that admitted it."""
    rounds = range(completed_rounds(spark, state_dir))
    return spark.read.schema(ADMITTED).parquet(*[_round(state_dir, n, "admitted") for n in rounds])


def waiting_urls(spark: SparkSession, state_dir: str) -> DataFrame:
    """URLs that were found but not admitted yet."""
    return spark.read.schema(WAITING).parquet(_round(state_dir, completed_rounds(spark, state_dir) - 1, "waiting"))


def limits_with_room(limits: DataFrame, used: DataFrame) -> DataFrame:
    """``crawl_id, page_limit, limit_from, used``: the first limit of each crawl that its admitted URLs haven't reached.

    A crawl leaves a limit for the next one when it has reached it, so all limits before
    this one are used up. Crawls without room are absent.
    """
    tried = limits.join(lookup_side(used), "crawl_id", "left").withColumn("used", F.coalesce("used", F.lit(0)))
    room = tried.where((F.col("page_limit") == 0) | (F.col("page_limit") > F.col("used")))
    first = F.min(F.struct("valid_from", "page_limit")).alias("first")
    return room.groupBy("crawl_id", "used").agg(first).select(
        "crawl_id", F.col("first.page_limit").alias("page_limit"), F.col("first.valid_from").alias("limit_from"), "used"
    )


def crawl_under_limits(spark: SparkSession, crawls: DataFrame, exclusions: DataFrame, graph: DataFrame, anchors: DataFrame,
                       read_limits: Callable[[], DataFrame], state_dir: str) -> DataFrame:
    """Crawl until no crawl has both a waiting URL and a limit with room; returns the admitted URLs.

    ``read_limits`` gives ``crawl_id, valid_from, page_limit`` (0 is unlimited) and is called
    every round, so limits may be added while the crawl runs or before it is started again
    with the same ``state_dir``. Other arguments are those of :func:`crawl.crawl`. URLs are
    admitted in the order of depth and URL; a lower limit takes none back, and none is
    admitted, and so loaded, twice.
    """
    n = completed_rounds(spark, state_dir)
    if not n:
        spark.createDataFrame([], ADMITTED).write.mode("overwrite").parquet(_round(state_dir, 0, "admitted"))
        seeds = crawls.select("crawl_id", "url", F.lit(0).alias("depth"))
        seeds.write.mode("overwrite").parquet(_round(state_dir, 0, "waiting"))
        n = 1
    while _next_round(spark, crawls, exclusions, graph, anchors, read_limits(), state_dir, n):
        n += 1
    return admitted_urls(spark, state_dir)


def _next_round(spark: SparkSession, crawls: DataFrame, exclusions: DataFrame, graph: DataFrame, anchors: DataFrame,
                limits: DataFrame, state_dir: str, n: int) -> bool:
    """Admit each crawl's waiting URLs of the least depth within its limit; false if there is none to admit."""
    waiting, earlier = waiting_urls(spark, state_dir), admitted_urls(spark, state_dir)
    used = earlier.groupBy("crawl_id").agg(F.count("*").alias("used"))
    first = waiting.groupBy("crawl_id").agg(F.min("depth").alias("depth"))
    limits_with_room(limits, used).join(first, "crawl_id").write.mode("overwrite").parquet(_round(state_dir, n, "budgets"))
    budgets = spark.read.parquet(_round(state_dir, n, "budgets"))
    if budgets.isEmpty():
        return False
    due = waiting.join(lookup_side(budgets.select("crawl_id", "depth")), ["crawl_id", "depth"], "left_semi")
    chosen = crawl.admit_fresh(due, budgets.select("crawl_id", "page_limit", "used"))
    rows = crawl.with_load_state(chosen, graph).join(lookup_side(budgets.select("crawl_id", "limit_from")), "crawl_id")
    rows.write.mode("overwrite").parquet(_round(state_dir, n, "admitted"))

    new = spark.read.schema(ADMITTED).parquet(_round(state_dir, n, "admitted"))
    found = crawl.expand(new, anchors, crawls, exclusions).select("crawl_id", "url", "depth")
    known = earlier.select("crawl_id", "url").unionByName(new.select("crawl_id", "url"))
    left = waiting.unionByName(found).groupBy("crawl_id", "url").agg(F.min("depth").cast("int").alias("depth"))
    left.join(known, ["crawl_id", "url"], "left_anti").write.mode("overwrite").parquet(_round(state_dir, n, "waiting"))
    return True


def with_admitted_rank(admitted: DataFrame) -> DataFrame:
    """``admitted`` with ``admitted_rank``, each URL's place in the order of its crawl."""
    return frontier.rank_within(admitted, "crawl_id", ["depth", "url"], out="admitted_rank")
