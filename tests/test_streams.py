"""Streaming jobs agree with their batch counterparts, including across a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from larder import schemas
from larder.operators import links
from larder.plans import extraction_jobs, inputs, latency_jobs, link_jobs, stream_jobs
from larder.streaming import pipeline
from tests.conftest import rows_of


def test_stream_extract_equals_batch(spark, sf001):
    assert rows_of(stream_jobs.stream_extract(spark, sf001)) == rows_of(extraction_jobs.extract_recipes(spark, sf001))


def test_links_of_reloaded_pages_are_written_once(spark, sf001, tmp_path):
    """Pages in several files, one started after the other, and loaded again under new task ids."""
    pages, crawls, exclusions = (read(spark, sf001) for read in (inputs.pages, inputs.seeds, inputs.exclusions))
    again = pages.withColumn("task_id", -F.col("task_id") - 1)
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for part, rows in enumerate((pages.where("task_id % 2 = 0"), pages.union(again))):
        rows.coalesce(1).write.parquet(os.path.join(source, f"part={part}"))
        stream = pipeline.file_stream(spark, os.path.join(source, "*"), schemas.FETCHED_PAGES)
        pipeline.extract_stream(stream, crawls, exclusions, out, checkpoint)
    want = links.kept_links(links.page_anchors(pages), crawls, exclusions).select("crawl_id", "src_url", "url").distinct()
    assert rows_of(spark.read.parquet(os.path.join(out, "links"))) == rows_of(want)


def test_stream_store_equals_batch(spark, sf001, tmp_path):
    want = rows_of(extraction_jobs.extract_recipes(spark, sf001))
    assert rows_of(stream_jobs.stream_store(spark, sf001, str(tmp_path))) == want
    # Started again without new pages, it adds nothing.
    assert rows_of(stream_jobs.stream_store(spark, sf001, str(tmp_path))) == want


def _batches(checkpoint) -> int:
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "commits")))


def test_small_page_files_share_a_batch(spark, sf001, tmp_path):
    pages, crawls, exclusions = (read(spark, sf001) for read in (inputs.pages, inputs.seeds, inputs.exclusions))
    pages.repartition(5).write.parquet(str(tmp_path / "in"))
    stream = pipeline.file_stream(spark, str(tmp_path / "in"), schemas.FETCHED_PAGES)
    pipeline.extract_stream(stream, crawls, exclusions, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert _batches(tmp_path / "checkpoint" / "pages") == 1
    want = extraction_jobs.extract_recipes(spark, sf001)
    assert rows_of(spark.read.schema(schemas.RECIPE).parquet(str(tmp_path / "out" / "recipes")).select(*want.columns)) == rows_of(want)


def test_small_record_files_share_a_batch(spark, sf001, tmp_path):
    want = extraction_jobs.extract_recipes(spark, sf001)
    want.repartition(20).write.parquet(str(tmp_path / "in"))
    stream = pipeline.file_stream(spark, str(tmp_path / "in"), schemas.RECIPE)
    pipeline.store_stream(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert _batches(tmp_path / "checkpoint") == 1
    assert rows_of(spark.read.schema(schemas.RECIPE).parquet(str(tmp_path / "out")).select(*want.columns)) == rows_of(want)


def test_stream_new_links_emits_each_once(spark, sf001):
    got = stream_jobs.stream_new_links(spark, sf001)
    want = link_jobs.seed_frontier(spark, sf001).select("crawl_id", "url").unionByName(
        link_jobs.page_links(spark, sf001).select("crawl_id", "url")).distinct()
    assert got.count() == got.distinct().count()
    assert rows_of(got) == rows_of(want)


def _session_report(events):
    """Plain-Python sessions: a task's events split where consecutive times are over an hour apart."""
    hour = 3_600 * 1_000_000_000
    by_task = {}
    for event, task, ts in events:
        by_task.setdefault(task, []).append((ts, event))
    complete = []
    for rows in by_task.values():
        rows.sort()
        sessions, current, last = [], [], None
        for ts, event in rows:
            if last is not None and ts - last > hour:
                sessions.append(current)
                current = []
            current.append((ts, event))
            last = ts
        sessions.append(current)
        for sess in sessions:
            first = {}
            for ts, event in sess:
                if event in schemas.STAGES:
                    first[event] = min(ts, first.get(event, ts))
            if len(first) == 7:
                complete.append([first[name] for name in schemas.STAGES])
    gaps = {"link_queue": (1, 0), "page_queue": (3, 2), "recipe_queue": (5, 4), "load": (2, 1),
            "parse": (4, 3), "store": (6, 5), "lifetime": (6, 0)}
    n = len(complete)
    return sorted((m, round(sum(t[a] - t[b] for t in complete) / n / 1e6, 3), n) for m, (a, b) in gaps.items())


def test_stream_latency_matches_plain_sessions(spark, sf001):
    events = [tuple(r) for r in latency_jobs.ordered_event_log(spark, sf001).select("event", "task_id", "ts_ns").collect()]
    got = sorted((r.metric, r.mean_ms, r.tasks) for r in stream_jobs.stream_latency(spark, sf001).collect())
    want = _session_report(events)
    assert [(m, t) for m, _, t in got] == [(m, t) for m, _, t in want]
    for (_, a, _), (_, b, _) in zip(got, want):
        assert abs(a - b) <= 0.0011


def test_seen_set_survives_restart(spark):
    folder = tempfile.mkdtemp(prefix="seen-")
    source, sink, ckpt = (os.path.join(folder, x) for x in ("in", "out", "ckpt"))
    first = spark.createDataFrame([(1, "https://h/a"), (1, "https://h/b"), (1, "https://h/a")], "crawl_id long, url string")
    first.write.parquet(os.path.join(source, "part=0"))
    pipeline.new_links_stream(pipeline.file_stream(spark, os.path.join(source, "*"), schemas.CRAWL_URL), sink, ckpt)
    second = spark.createDataFrame([(1, "https://h/b"), (2, "https://h/b"), (1, "https://h/c")], "crawl_id long, url string")
    second.write.parquet(os.path.join(source, "part=1"))
    pipeline.new_links_stream(pipeline.file_stream(spark, os.path.join(source, "*"), schemas.CRAWL_URL), sink, ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    assert got == [(1, "https://h/a"), (1, "https://h/b"), (1, "https://h/c"), (2, "https://h/b")]


def test_sessions_split_on_gaps(spark):
    hour = 3_600 * 1_000_000_000
    base = 1_773_000_000_000_000_000
    rows = [(name, 5, base + i * 1000) for i, name in enumerate(schemas.STAGES)]
    rows += [(schemas.STAGES[0], 5, base + 2 * hour)]
    events = spark.createDataFrame(rows, "event string, task_id long, ts_ns long")
    sessions = pipeline.session_timelines(events, "2 hours").collect()
    assert len(sessions) == 2
    full = [s for s in sessions if s.t7_ns is not None]
    assert len(full) == 1 and full[0].t1_ns == base and full[0].events == 7


def test_latency_is_the_same_from_one_file_and_from_four(spark, sf001, tmp_path):
    events = spark.read.parquet(os.path.join(sf001, "stage_events.parquet"))
    events.repartition(4).write.parquet(str(tmp_path / "stage_events.parquet"))
    want = rows_of(stream_jobs.stream_latency(spark, sf001))
    assert len(want) == 7
    assert rows_of(stream_jobs.stream_latency(spark, str(tmp_path))) == want


def test_state_partitions_follow_the_cores(spark, tmp_path):
    """However many partitions the session shuffles into."""
    urls = spark.range(50).selectExpr("id as crawl_id", "concat('https://h/', id) as url")
    urls.write.parquet(str(tmp_path / "in"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    most = 3 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(most + 20))
    try:
        stream = pipeline.file_stream(spark, str(tmp_path / "in"), schemas.CRAWL_URL)
        pipeline.new_links_stream(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 20)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = os.listdir(tmp_path / "checkpoint" / "state" / "0")
    assert sum(name.isdigit() for name in state) == most
    assert spark.read.parquet(str(tmp_path / "out")).count() == 50
