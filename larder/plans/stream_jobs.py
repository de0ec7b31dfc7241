"""Streaming jobs: each reads its input as a stream, runs it to the end and reads the result back.

A stream's checkpoint and outputs live in a new folder under the session's
``spark.checkpoint.dir``, or in a lasting folder that is passed. Inputs the streams need beyond the tables (the seed
and link stream, the closing marker) are derived from the tables with Spark
and written as files the stream then reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import frontier, links, metrics
from larder.plans import inputs
from larder.schemas import RECIPE, RECIPE_COLUMNS
from larder.session import make_dirs, work_dir
from larder.sources import mirror
from larder.sources.tables import table_path
from larder.streaming import loader, pipeline


def _table_glob(table_dir: str, name: str) -> str:
    """A glob naming the table's files, which a file stream can watch."""
    path = table_path(table_dir, name)
    return path if os.path.isdir(path) else path[:-1] + "[t]"


def _extracted(spark: SparkSession, table_dir: str, state_dir: str | None) -> str:
    out = os.path.join(state_dir, "extract") if state_dir else work_dir(spark, "stream-extract")
    pages = pipeline.file_stream(spark, _table_glob(table_dir, "fetched_pages"), schemas.FETCHED_PAGES)
    pipeline.extract_stream(
        pages, inputs.seeds(spark, table_dir), inputs.exclusions(spark, table_dir),
        os.path.join(out, "out"), os.path.join(out, "checkpoint"),
    )
    return os.path.join(out, "out")


def stream_extract(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """Recipes from the page store read as a stream; links and rejects are written beside them.

    Pass the ``state_dir`` of an earlier run to read only the page files that came since.
    """
    out = _extracted(spark, table_dir, state_dir)
    return spark.read.schema(RECIPE).parquet(os.path.join(out, "recipes")).select(*RECIPE_COLUMNS)


def stream_new_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each crawl URL of the seed-then-links stream, passed on once over the whole run."""
    out = work_dir(spark, "stream-seen")
    source = os.path.join(out, "input")
    seeds = inputs.seeds(spark, table_dir).select("crawl_id", "url")
    seeds.write.mode("overwrite").parquet(os.path.join(source, "part=0-seeds"))
    found = links.page_links(inputs.pages(spark, table_dir), inputs.seeds(spark, table_dir),
                             inputs.exclusions(spark, table_dir)).select("crawl_id", "url")
    found.write.mode("overwrite").parquet(os.path.join(source, "part=1-links"))
    stream = pipeline.file_stream(spark, os.path.join(source, "*"), schemas.CRAWL_URL)
    sink = os.path.join(out, "seen")
    pipeline.new_links_stream(stream, sink, os.path.join(out, "checkpoint"))
    return spark.read.parquet(sink).select("crawl_id", "url")


def stream_store(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """Recipe records of the streaming parser appended to a file sink exactly once, also over several runs.

    Pass the ``state_dir`` of an earlier run to add to its records.
    """
    extracted = _extracted(spark, table_dir, state_dir)
    out = os.path.join(state_dir, "store") if state_dir else work_dir(spark, "stream-store")
    records = pipeline.file_stream(spark, os.path.join(extracted, "recipes"), RECIPE)
    sink = os.path.join(out, "recipes")
    pipeline.store_stream(records, sink, os.path.join(out, "checkpoint"))
    return spark.read.schema(RECIPE).parquet(sink).select(*RECIPE_COLUMNS)


def stream_latency(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latency report over session timelines kept current by a stream of the event log.

    Events may arrive in any order, however the log is split into files: the
    allowed lateness is the time the whole log spans, so every event reaches its
    session. After the log is consumed, one marker row past the newest event moves
    the watermark beyond every open session, so all sessions are closed and
    appended before the report is read.
    """
    out = work_dir(spark, "stream-latency")
    events = pipeline.file_stream(spark, _table_glob(table_dir, "stage_events"), schemas.STAGE_EVENTS)
    closing_dir = os.path.join(out, "closing")
    make_dirs(spark, closing_dir)
    closing = pipeline.file_stream(spark, closing_dir, schemas.STAGE_EVENTS)
    sink = os.path.join(out, "timelines")
    checkpoint = os.path.join(out, "checkpoint")
    log = inputs.stage_events(spark, table_dir).agg(F.min("ts_ns").alias("oldest"), F.max("ts_ns").alias("newest"))
    span = log.first()
    seconds = ((span["newest"] or 0) - (span["oldest"] or 0)) // 1_000_000_000 + 1
    lateness = f"{seconds} seconds"
    pipeline.latency_stream(events, closing, sink, checkpoint, lateness)
    # Past the last session's end by the gap, the allowed lateness and one more second.
    after = (seconds + 3_600 + 1) * 1_000_000_000
    log.select(
        F.lit(pipeline.CLOSING_EVENT).alias("event"), F.lit(-1).cast("long").alias("task_id"),
        (F.col("newest") + F.lit(after)).alias("ts_ns"),
    ).write.mode("overwrite").parquet(os.path.join(closing_dir, "marker"))
    # One batch carries the marker and moves the watermark; the next emits what it closed.
    pipeline.latency_stream(events, pipeline.file_stream(spark, os.path.join(closing_dir, "*"), schemas.STAGE_EVENTS),
                            sink, checkpoint, lateness)
    timelines = spark.read.parquet(sink)
    return metrics.stage_latency_report(timelines)


# Parts of equal length that the arrivals of `stream_fetch` are split into.
ARRIVAL_PERIODS = 4


def stream_fetch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load attempts of the streaming loader over the page snapshot, with limits changing mid-run.

    A crawl's seed arrives when the crawl is requested, its other URLs when the store first
    has them. Arrivals come in periods; after each, the loader goes on from its checkpoint
    with the limits then in force.
    """
    out = work_dir(spark, "stream-fetch")
    source = os.path.join(out, "input")
    requested = inputs.crawl_requests(spark, table_dir).select("crawl_id", "requested_at")
    seeds = inputs.seeds(spark, table_dir)
    first = seeds.join(requested, "crawl_id").select("crawl_id", "url", F.lit(0).alias("depth"), "requested_at")
    stored = inputs.pages(spark, table_dir).select("crawl_id", "url", F.lit(1).alias("depth"), "fetched_at")
    arrivals = first.union(stored).groupBy("crawl_id", "url").agg(
        F.min("depth").alias("depth"), F.min("requested_at").alias("arrived_at")
    )
    arrivals.write.parquet(os.path.join(out, "arrivals"))
    arrivals = spark.read.schema(schemas.FRONTIER_URL).parquet(os.path.join(out, "arrivals"))
    at = F.unix_micros("arrived_at")
    span = arrivals.agg(F.min(at).alias("begin"), F.max(at).alias("end")).first()
    begin, length = span["begin"] or 0, ((span["end"] or 0) - (span["begin"] or 0)) // ARRIVAL_PERIODS + 1
    limits = frontier.effective_page_limits(inputs.crawl_requests(spark, table_dir), inputs.limit_changes(spark, table_dir))
    for period in range(ARRIVAL_PERIODS):
        due = arrivals.where(F.floor((at - begin) / length) == period)
        due.write.parquet(os.path.join(source, f"period={period}"))
        stream = pipeline.file_stream(spark, os.path.join(source, "*"), schemas.FRONTIER_URL, batch_bytes=None)
        loader.fetch_stream(stream, seeds, lambda: limits, mirror.snapshot_loader(inputs.pages(spark, table_dir)),
                            os.path.join(out, "out"), os.path.join(out, "checkpoint"))
    return spark.read.parquet(os.path.join(out, "out", "attempts")).drop("batch")
