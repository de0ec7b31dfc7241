"""Streaming loader: admits URLs as they arrive, under page limits that change while it runs.

Each batch hands three small or shrinking things to the next: how many URLs every crawl
has used, which URLs still wait for room, and how far the arrivals have come in time. No
batch reads what earlier ones loaded.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import crawl, frontier
from larder.operators.joins import lookup_side
from larder.session import path_exists
from larder.streaming.pipeline import batch_path, run_until_drained

WAITING = "crawl_id long, url string, depth int"
BUDGETS = "crawl_id long, used long, clock timestamp"


def _part(out: str, name: str, batch_id: int) -> str:
    return batch_path(os.path.join(out, name), batch_id)


def _last_batch(spark: SparkSession, out: str, before: int) -> int | None:
    """The latest complete batch before ``before``; budgets are what a batch writes last."""
    done = (b for b in range(before - 1, -1, -1) if path_exists(spark, os.path.join(_part(out, "budgets", b), "_SUCCESS")))
    return next(done, None)


def limits_at(limits: DataFrame, clock) -> DataFrame:
    """``crawl_id, page_limit``: the limit of each crawl in force at the time ``clock``."""
    begun = limits.where(F.col("valid_from") <= F.lit(clock))
    return begun.groupBy("crawl_id").agg(F.max_by("page_limit", "valid_from").alias("page_limit"))


def fetch_stream(arrivals: DataFrame, crawls: DataFrame, read_limits: Callable[[], DataFrame],
                 load: Callable[[DataFrame], DataFrame], out: str, checkpoint: str) -> None:
    """Load each URL of ``arrivals`` once, as soon as its crawl's limit has room for it.

    ``arrivals`` is a stream of ``crawl_id, url, depth, arrived_at``; a URL that arrives
    again is ignored. ``read_limits`` gives ``crawl_id, valid_from, page_limit`` (0 is
    unlimited) and is called for every batch, which applies the limits in force at the
    latest arrival so far. URLs are admitted in the order of depth and URL. One without
    room waits for a batch in which the limit is higher; a lower limit takes none back.
    ``load`` adds the page to rows of ``crawl_id, url, depth, task_id``; the results go to
    ``out/attempts``, one folder per batch. A batch that is repeated after a failure
    replaces its folders, and the stream goes on from ``checkpoint`` when started again.
    """
    spark = arrivals.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_part(out, "arrived", batch_id))
        arrived = spark.read.schema(batch.schema).parquet(_part(out, "arrived", batch_id))
        waiting, used = arrived.select("crawl_id", "url", "depth"), crawls.select("crawl_id").distinct()
        clock, last = arrived.agg(F.max("arrived_at")).first()[0], _last_batch(spark, out, batch_id)
        if last is None:
            used = used.withColumn("used", F.lit(0).cast("long"))
        else:
            waiting = waiting.unionByName(spark.read.schema(WAITING).parquet(_part(out, "waiting", last)))
            before = spark.read.schema(BUDGETS).parquet(_part(out, "budgets", last))
            clock = max((t for t in (clock, before.agg(F.max("clock")).first()[0]) if t is not None), default=None)
            used = used.join(before.select("crawl_id", "used"), "crawl_id", "left").fillna(0, "used")

        budgets = used.join(limits_at(read_limits(), clock), "crawl_id").select("crawl_id", "page_limit", "used")
        admitted = crawl.admit_fresh(waiting, budgets)
        admitted = admitted.withColumn("task_id", frontier.task_id_for(F.col("crawl_id"), F.col("url")))
        load(admitted).write.mode("overwrite").parquet(_part(out, "attempts", batch_id))

        tried = spark.read.parquet(_part(out, "attempts", batch_id)).select("crawl_id", "url")
        waiting.join(tried, ["crawl_id", "url"], "left_anti").write.mode("overwrite").parquet(_part(out, "waiting", batch_id))
        more = lookup_side(tried.groupBy("crawl_id").agg(F.count("*").alias("more")))
        used.join(more, "crawl_id", "left").select(
            "crawl_id", (F.col("used") + F.coalesce("more", F.lit(0))).alias("used"), F.lit(clock).cast("timestamp").alias("clock")
        ).write.mode("overwrite").parquet(_part(out, "budgets", batch_id))

    fresh = arrivals.dropDuplicates(["crawl_id", "url"])
    run_until_drained(fresh.writeStream.foreachBatch(per_batch), checkpoint)
