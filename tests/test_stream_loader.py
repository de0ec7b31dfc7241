"""The streaming loader applies changed limits from the next batch on, also after a restart."""

import datetime as dt
import os

from larder import schemas
from larder.plans import inputs, stream_jobs
from larder.streaming import loader, pipeline

DAY = dt.datetime(2026, 1, 1)


def _arrive(spark, folder, part, rows):
    """Write made-up arrivals of one day as one file of the stream."""
    values = [(crawl, url, depth, DAY + dt.timedelta(days=part)) for crawl, url, depth in rows]
    spark.createDataFrame(values, schemas.FRONTIER_URL).coalesce(1).write.parquet(os.path.join(folder, f"part={part}"))


def test_limits_change_between_batches(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    crawls = spark.createDataFrame([(1,), (2,), (3,)], "crawl_id long")
    changes = [(1, DAY, 2), (2, DAY, 0), (1, DAY + dt.timedelta(days=1), 4), (1, DAY + dt.timedelta(days=2), 1)]
    limits = spark.createDataFrame(changes, "crawl_id long, valid_from timestamp, page_limit long")
    loads = []

    def load(urls):
        loads.append(sorted((r.crawl_id, r.url) for r in urls.collect()))
        return urls

    def run():
        stream = pipeline.file_stream(spark, os.path.join(source, "*"), schemas.FRONTIER_URL)
        loader.fetch_stream(stream, crawls, lambda: limits, load, out, checkpoint)

    _arrive(spark, source, 0, [(1, "c", 1), (1, "a", 1), (1, "z", 0), (2, "a", 0), (3, "a", 0), (1, "a", 1)])
    run()
    assert loads.pop() == [(1, "a"), (1, "z"), (2, "a")]
    # The limit rose by two: the URL that waited goes first, and one that was loaded isn't loaded again.
    _arrive(spark, source, 1, [(1, "a", 1), (1, "b", 2), (1, "d", 2)])
    run()
    assert loads.pop() == [(1, "b"), (1, "c")]
    # A lower limit admits nothing more and takes nothing back.
    _arrive(spark, source, 2, [(1, "e", 0), (2, "b", 1)])
    run()
    assert loads.pop() == [(2, "b")]
    assert sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "waiting", "batch=00000002")).collect()) == [
        (1, "d", 2), (1, "e", 0), (3, "a", 0)
    ]


def test_stored_pages_are_loaded_within_the_limits(spark, sf001):
    attempts = stream_jobs.stream_fetch(spark, sf001).select("crawl_id", "url").collect()
    assert attempts and len(attempts) == len(set(attempts))
    loaded = {}
    for row in attempts:
        loaded[row.crawl_id] = loaded.get(row.crawl_id, 0) + 1
    highest = {}
    for row in inputs.crawl_requests(spark, sf001).collect() + inputs.limit_changes(spark, sf001).collect():
        highest.setdefault(row.crawl_id, []).append(row.page_limit)
    assert all(0 in highest[crawl] or n <= max(highest[crawl]) for crawl, n in loaded.items())
