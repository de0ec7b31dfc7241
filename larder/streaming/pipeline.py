"""Streaming stages of the crawl pipeline.

File streams take the place of message queues. Stages that need row windows
or several outputs per batch use ``foreachBatch`` and write each output into a
folder named by the batch id with overwrite, so a replayed batch replaces
what it wrote and the checkpoint makes the whole run exactly once. The seen
set and the event sessions are Spark's checkpointed streaming state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dom import page_dom
from larder.operators import extract, links, metrics, pagestore
from larder.profiles import RECIPE_PROFILE
from larder.schemas import PAGE_LINK, RECIPE_COLUMNS, STAGES
from larder.session import make_dirs

SESSION_GAP = "1 hour"
# Event name of the marker row that moves the watermark past the last sessions.
CLOSING_EVENT = "watermark_close"
# Bytes of the files a batch takes, so that the number of batches follows the data and not its files.
BATCH_BYTES = 512 << 20
SHUFFLE_PARTITIONS, STATE_PARTITIONS_PER_CORE = "spark.sql.shuffle.partitions", 3


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:08d}")


def file_stream(spark: SparkSession, path: str, schema: T.StructType, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """A stream of the Parquet files at ``path`` (a folder or a glob).

    A batch takes files of about ``batch_bytes`` together, or all that are there if it is None.
    """
    reader = spark.readStream.schema(schema)
    return (reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader).parquet(path)


def run_until_drained(writer, checkpoint: str) -> None:
    """Start ``writer`` on everything available now and wait for it to finish.

    A stream keeps the number of its state partitions for good, and each of their tasks
    reports on all of them to the driver. So it follows the cores, not the size of the input.
    """
    spark = SparkSession.active()
    partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    spark.conf.set(SHUFFLE_PARTITIONS, min(partitions, STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def extract_stream(pages: DataFrame, crawls: DataFrame, exclusions: DataFrame, out: str, checkpoint: str) -> None:
    """Streaming parser: each arriving load gives at most one record and its outgoing links.

    Redelivered loads are dropped by task id in checkpointed state. Each page is parsed
    once. Per batch, accepted records and rejects go to ``out/{recipes,rejects}``. A second
    stream passes on to ``out/links`` what no earlier batch found: ``crawl_id, src_url, url``
    is there once, however often a page is loaded again. What was parsed and extracted is
    written first, because several outputs are made of it.
    """
    spark = pages.sparkSession
    fresh = pages.dropDuplicates(["task_id"])
    found = os.path.join(out, "found-links")
    make_dirs(spark, found)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        bodies = pagestore.spread_for_parsing(batch.where(F.col("html").isNotNull()))
        parsed_path = batch_path(os.path.join(out, "parsed"), batch_id)
        columns = [c for c in bodies.columns if c != "html"]
        dom = bodies.select(*columns, page_dom(F.col("html"), RECIPE_PROFILE).alias("dom"))
        dom.write.mode("overwrite").parquet(parsed_path)
        parsed = spark.read.schema(dom.schema).parquet(parsed_path)

        candidates = extract.assemble_recipes(extract.recipe_parts(parsed.select(*columns, "dom.nodes")))
        candidates_path = batch_path(os.path.join(out, "candidates"), batch_id)
        candidates.write.mode("overwrite").parquet(candidates_path)
        recipes, rejects = extract.validate_recipes(spark.read.schema(candidates.schema).parquet(candidates_path))
        recipes.select(*RECIPE_COLUMNS).write.mode("overwrite").parquet(batch_path(os.path.join(out, "recipes"), batch_id))
        rejects.write.mode("overwrite").parquet(batch_path(os.path.join(out, "rejects"), batch_id))
        kept = links.kept_links(links.anchors_of(parsed.withColumnRenamed("url", "src_url"), "dom.hrefs"), crawls, exclusions)
        kept.select("crawl_id", "src_url", "url").distinct().write.mode("overwrite").parquet(batch_path(found, batch_id))

    run_until_drained(fresh.writeStream.foreachBatch(per_batch), os.path.join(checkpoint, "pages"))
    # The batches that were found since.
    arriving = file_stream(spark, os.path.join(found, "*"), PAGE_LINK)
    first = arriving.dropDuplicates(["crawl_id", "src_url", "url"])
    writer = first.writeStream.format("parquet").outputMode("append").option("path", os.path.join(out, "links"))
    run_until_drained(writer, os.path.join(checkpoint, "links"))


def new_links_stream(urls: DataFrame, sink: str, checkpoint: str) -> None:
    """Streaming seen set: pass each (crawl_id, url) on the first time it appears.

    The set is deduplication state with no watermark, so entries never expire;
    it lives in the checkpoint and survives restarts. Use the RocksDB state
    store when the set outgrows executor memory.
    """
    first = urls.select("crawl_id", "url").dropDuplicates(["crawl_id", "url"])
    run_until_drained(first.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)


def store_stream(recipes: DataFrame, sink: str, checkpoint: str) -> None:
    """Streaming store: append arriving records to a file sink, exactly once across restarts."""
    writer = recipes.select(*RECIPE_COLUMNS).writeStream.format("parquet").outputMode("append").option("path", sink)
    run_until_drained(writer, checkpoint)


def event_time(events: DataFrame) -> DataFrame:
    """Add ``ts``: the event time as a timestamp, from epoch nanoseconds by integer division."""
    return events.withColumn("ts", F.timestamp_micros(F.floor(F.col("ts_ns").cast("decimal(20,0)") / 1000).cast("long")))


def session_timelines(events: DataFrame, lateness: str, gap: str = SESSION_GAP) -> DataFrame:
    """Per task, sessions of events no more than ``gap`` apart, each as a seven-stage timeline.

    The watermark bounds the state: a session is emitted once the watermark
    passes its end. ``lateness`` must cover the latest arrival, as events further
    behind the newest one are dropped.
    """
    timed = event_time(events).withWatermark("ts", lateness)
    aggs = [F.min(F.when(F.col("event") == name, F.col("ts_ns"))).alias(col)
            for name, col in zip(STAGES, metrics.STAGE_COLUMNS)]
    return (
        timed.groupBy("task_id", F.session_window("ts", gap).alias("session"))
        .agg(*aggs, F.count(F.when(F.col("event") != CLOSING_EVENT, 1)).alias("events"))
    )


def latency_stream(events: DataFrame, closing: DataFrame, sink: str, checkpoint: str, lateness: str) -> None:
    """Append every closed session timeline to ``sink``.

    ``closing`` is a second stream of marker rows; the watermark follows the
    later of the two streams, so a marker past the last event closes every
    open session. ``lateness`` is how far behind the newest event one may arrive.
    """
    both = events.select("event", "task_id", "ts_ns").unionByName(closing.select("event", "task_id", "ts_ns"))
    timelines = session_timelines(both, lateness).where(F.col("events") > 0)
    run_until_drained(timelines.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)
