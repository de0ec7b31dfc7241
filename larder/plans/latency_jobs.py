"""Latency analytics jobs over the stage event log, each with its reference SQL.

The SQL constants state what a job returns in plain SQL over the input
tables registered as views; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import metrics
from larder.plans import inputs
from larder.schemas import STAGES
from larder.session import work_dir
from larder.sources.tables import read_declared

_STAGE_MINS = ",\n  ".join(
    f"min(ts_ns) FILTER (WHERE event = '{name}') AS t{i}_ns" for i, name in enumerate(STAGES, 1)
)
TASK_TIMELINES_SQL = f"""
SELECT task_id,
  {_STAGE_MINS},
  count(*) AS events
FROM stage_events
GROUP BY task_id
"""

COMPLETED_TASKS_SQL = f"""
SELECT * FROM ({TASK_TIMELINES_SQL}) AS t
WHERE t1_ns IS NOT NULL AND t2_ns IS NOT NULL AND t3_ns IS NOT NULL AND t4_ns IS NOT NULL
  AND t5_ns IS NOT NULL AND t6_ns IS NOT NULL AND t7_ns IS NOT NULL
"""


def _mean_rows(label: str, gaps) -> str:
    parts = [
        f"SELECT '{name}' AS {label}, round(sum(CAST(t{later}_ns AS HUGEINT) - t{earlier}_ns) / count(*) / 1e6, 3) "
        f"AS mean_ms, count(*) AS tasks FROM c"
        for name, later, earlier in gaps
    ]
    return f"WITH c AS ({COMPLETED_TASKS_SQL})\n" + "\nUNION ALL\n".join(parts)


MEAN_PROCESSING_TIME_SQL = _mean_rows("stage", metrics.PROCESSING)
MEAN_QUEUE_WAIT_SQL = _mean_rows("queue", metrics.QUEUES)
STAGE_LATENCY_REPORT_SQL = _mean_rows("metric", metrics.REPORT)
MEAN_TASK_LIFETIME_SQL = f"""
WITH c AS ({COMPLETED_TASKS_SQL})
SELECT round(sum(CAST(t7_ns AS HUGEINT) - t1_ns) / count(*) / 1e6, 3) AS mean_ms, count(*) AS tasks FROM c
"""

ORDERED_EVENT_LOG_SQL = """
SELECT row_number() OVER (ORDER BY ts_ns, task_id, event) AS seq, ts_ns, task_id, event
FROM stage_events
"""

_STAGE_VALUES = ", ".join(f"({i}, '{name}')" for i, name in enumerate(STAGES, 1))
STAGE_FUNNEL_SQL = f"""
SELECT s.stage_no, s.event, count(DISTINCT e.task_id) AS tasks
FROM (VALUES {_STAGE_VALUES}) AS s(stage_no, event)
LEFT JOIN stage_events e ON e.event = s.event
GROUP BY s.stage_no, s.event
"""

_LAST_STAGE = "CASE " + " ".join(
    f"WHEN t{i}_ns IS NOT NULL THEN {i}" for i in range(7, 0, -1)
) + " END"
_LAST_TS = "CASE " + " ".join(f"WHEN t{i}_ns IS NOT NULL THEN t{i}_ns" for i in range(7, 0, -1)) + " END"
_LAST_EVENT = "CASE " + " ".join(
    f"WHEN t{i}_ns IS NOT NULL THEN '{STAGES[i - 1]}'" for i in range(7, 0, -1)
) + " END"
STALLED_TASKS_SQL = f"""
SELECT task_id, {_LAST_STAGE} AS last_stage, {_LAST_EVENT} AS last_event, {_LAST_TS} AS last_ts_ns
FROM ({TASK_TIMELINES_SQL}) AS t
WHERE t7_ns IS NULL
"""

REPEATED_STAGE_EVENTS_SQL = """
SELECT task_id, event, count(*) AS rows, count(DISTINCT ts_ns) AS distinct_ts,
  min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns
FROM stage_events
GROUP BY task_id, event
HAVING count(*) > 1
"""

SLOWEST_TASKS_SQL = f"""
SELECT row_number() OVER (ORDER BY t7_ns - t1_ns DESC, task_id) AS rank, task_id,
  (t2_ns - t1_ns) / 1e6 AS link_queue_ms, (t3_ns - t2_ns) / 1e6 AS load_ms,
  (t4_ns - t3_ns) / 1e6 AS page_queue_ms, (t5_ns - t4_ns) / 1e6 AS parse_ms,
  (t6_ns - t5_ns) / 1e6 AS recipe_queue_ms, (t7_ns - t6_ns) / 1e6 AS store_ms,
  (t7_ns - t1_ns) / 1e6 AS lifetime_ms
FROM ({COMPLETED_TASKS_SQL}) AS c
ORDER BY t7_ns - t1_ns DESC, task_id
LIMIT 100
"""

HOURLY_THROUGHPUT_SQL = f"""
WITH t AS ({TASK_TIMELINES_SQL}),
marks AS (
  SELECT t3_ns // 3600000000000 AS h, 1 AS k FROM t WHERE t3_ns IS NOT NULL
  UNION ALL SELECT t5_ns // 3600000000000, 2 FROM t WHERE t5_ns IS NOT NULL
  UNION ALL SELECT t7_ns // 3600000000000, 3 FROM t WHERE t7_ns IS NOT NULL
)
SELECT to_timestamp(h * 3600) AS hour,
  count(*) FILTER (WHERE k = 1) AS loads,
  count(*) FILTER (WHERE k = 2) AS recipes_parsed,
  count(*) FILTER (WHERE k = 3) AS records_stored
FROM marks GROUP BY h
"""

LINK_QUEUE_BACKLOG_SQL = f"""
WITH t AS (SELECT * FROM ({TASK_TIMELINES_SQL}) AS x WHERE t1_ns IS NOT NULL),
b AS (SELECT min(t1_ns // 3600000000000) AS lo, max(t1_ns // 3600000000000) AS hi FROM t),
hours AS (SELECT r.range AS h FROM b, range(b.lo, b.hi + 1) AS r)
SELECT to_timestamp(h * 3600) AS hour,
  (SELECT count(*) FROM t WHERE t1_ns // 3600000000000 = hours.h) AS enqueued,
  (SELECT count(*) FROM t WHERE t1_ns < (hours.h + 1) * 3600000000000
     AND (t2_ns IS NULL OR t2_ns >= (hours.h + 1) * 3600000000000)) AS waiting
FROM hours
"""

LATENCY_BY_ISSUE_SQL = f"""
WITH c AS ({COMPLETED_TASKS_SQL}),
p AS (SELECT DISTINCT task_id, issue_id FROM fetched_pages)
SELECT p.issue_id, count(*) AS tasks,
  round(sum(CAST(t7_ns AS HUGEINT) - t1_ns) / count(*) / 1e6, 3) AS mean_lifetime_ms,
  round(sum(CAST(t2_ns AS HUGEINT) - t1_ns) / count(*) / 1e6, 3) AS mean_link_queue_ms
FROM c JOIN p USING (task_id)
GROUP BY p.issue_id
"""

RECORD_STAGE_EVENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS event, task_id, t{i}_ns AS ts_ns FROM ({TASK_TIMELINES_SQL}) AS t WHERE t{i}_ns IS NOT NULL"
    for i, name in enumerate(STAGES, 1)
)


def _timelines(spark: SparkSession, table_dir: str) -> DataFrame:
    return metrics.task_timelines(inputs.stage_events(spark, table_dir))


def task_timelines(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per task with the earliest time of each of the seven stages."""
    return _timelines(spark, table_dir)


def completed_tasks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Timelines of tasks that passed every stage."""
    return metrics.completed_tasks(_timelines(spark, table_dir))


def mean_processing_time(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean load, parse and store time of completed tasks."""
    return metrics.mean_processing_time(_timelines(spark, table_dir))


def mean_queue_wait(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean wait in the link, page and recipe queues of completed tasks."""
    return metrics.mean_queue_wait(_timelines(spark, table_dir))


def mean_task_lifetime(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean time from enqueue to the end of the store, over completed tasks."""
    return metrics.mean_task_lifetime(_timelines(spark, table_dir))


def stage_latency_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The dashboard's seven latency figures, written as a report table.

    The log is read with its declared schema enforced on the scan.
    """
    events = read_declared(spark, table_dir, "stage_events")
    report = metrics.stage_latency_report(metrics.task_timelines(events))
    out = os.path.join(work_dir(spark, "latency-report"), "report")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ordered_event_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole event log in (ts_ns, task_id, event) order with positions."""
    return metrics.ordered_event_log(inputs.stage_events(spark, table_dir))


def stage_funnel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct tasks that reached each of the seven stages."""
    return metrics.stage_funnel(inputs.stage_events(spark, table_dir))


def stalled_tasks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tasks that never finished storing, with the last stage they reached."""
    return metrics.stalled_tasks(_timelines(spark, table_dir))


def repeated_stage_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stages stamped more than once for one task."""
    return metrics.repeated_stage_events(inputs.stage_events(spark, table_dir))


def slowest_tasks(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 100 completed tasks with the longest lifetime and their stage gaps."""
    return metrics.slowest_tasks(_timelines(spark, table_dir))


def hourly_throughput(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loads, recipes parsed and records stored per UTC hour."""
    return metrics.hourly_throughput(_timelines(spark, table_dir))


def link_queue_backlog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tasks enqueued in, and still waiting for a load at the end of, each hour."""
    return metrics.link_queue_backlog(_timelines(spark, table_dir))


def latency_by_issue(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean lifetime and link-queue wait of completed tasks per ticket."""
    done = metrics.completed_tasks(_timelines(spark, table_dir))
    issues = inputs.pages(spark, table_dir).select("task_id", "issue_id").dropDuplicates(["task_id"])
    return (
        done.join(issues, "task_id")
        .groupBy("issue_id")
        .agg(
            F.count("*").alias("tasks"),
            metrics.mean_ms(7, 1).alias("mean_lifetime_ms"),
            metrics.mean_ms(2, 1).alias("mean_link_queue_ms"),
        )
    )


def stage_latency_percentiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of each reported gap."""
    return metrics.latency_percentiles(_timelines(spark, table_dir))


def loader_count_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """How long tasks would have waited in the link queue with 1, 2, 4, 8 and 16 loaders."""
    return metrics.loader_forecast(metrics.task_timelines(inputs.stage_events(spark, table_dir)))


def record_stage_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Timelines turned back into event rows, appended to an event log folder."""
    log = os.path.join(work_dir(spark, "event-log"), "stage_events")
    metrics.record_stage_events(_timelines(spark, table_dir)).write.mode("append").parquet(log)
    return spark.read.parquet(log)
