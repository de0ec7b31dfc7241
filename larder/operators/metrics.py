"""Latency analytics over the stage event log.

A task's events are pivoted into one row of seven stage times (earliest
repeat wins). The means, funnels and backlogs are aggregations over those
timelines. The pivot is one shuffle on ``task_id`` with partial aggregation,
so a task with many repeated events costs no more than its distinct stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.frontier import rank_within
from larder.operators.joins import lookup_side
from larder.schemas import STAGES

STAGE_COLUMNS = [f"t{i}_ns" for i in range(1, 8)]
# Gaps reported by the dashboard: (metric, later stage, earlier stage).
QUEUES = [("links", 2, 1), ("pages", 4, 3), ("recipes", 6, 5)]
PROCESSING = [("load", 3, 2), ("parse", 5, 4), ("store", 7, 6)]
REPORT = [
    ("link_queue", 2, 1), ("page_queue", 4, 3), ("recipe_queue", 6, 5),
    ("load", 3, 2), ("parse", 5, 4), ("store", 7, 6), ("lifetime", 7, 1),
]
NS_PER_MS = 1_000_000


def task_timelines(events: DataFrame) -> DataFrame:
    """One row per task: earliest time of each of the seven stages and the event count."""
    aggs = [F.min(F.when(F.col("event") == name, F.col("ts_ns"))).alias(col)
            for name, col in zip(STAGES, STAGE_COLUMNS)]
    return events.groupBy("task_id").agg(*aggs, F.count("*").alias("events"))


def completed_tasks(timelines: DataFrame) -> DataFrame:
    return timelines.dropna(subset=STAGE_COLUMNS)


def gap_ms(later: int, earlier: int):
    """Integer nanosecond difference of two stages, in milliseconds."""
    return (F.col(f"t{later}_ns") - F.col(f"t{earlier}_ns")) / F.lit(NS_PER_MS)


def mean_ms(later: int, earlier: int):
    """Mean gap: the exact integer sum divided once, rounded to three decimals."""
    total = F.sum((F.col(f"t{later}_ns") - F.col(f"t{earlier}_ns")).cast("decimal(38,0)"))
    return F.round(total / F.count("*") / F.lit(NS_PER_MS), 3).cast("double")


def gap_report(completed: DataFrame, gaps, label: str) -> DataFrame:
    """One row per gap with its mean over ``completed`` and the task count, in one pass."""
    aggs = [mean_ms(later, earlier).alias(name) for name, later, earlier in gaps]
    wide = completed.agg(*aggs, F.count("*").alias("tasks"))
    stack = ", ".join(f"'{name}', `{name}`" for name, _, _ in gaps)
    return wide.selectExpr(f"stack({len(gaps)}, {stack}) as ({label}, mean_ms)", "tasks")


def mean_processing_time(timelines: DataFrame) -> DataFrame:
    return gap_report(completed_tasks(timelines), PROCESSING, "stage")


def mean_queue_wait(timelines: DataFrame) -> DataFrame:
    return gap_report(completed_tasks(timelines), QUEUES, "queue")


def mean_task_lifetime(timelines: DataFrame) -> DataFrame:
    return completed_tasks(timelines).agg(mean_ms(7, 1).alias("mean_ms"), F.count("*").alias("tasks"))


def stage_latency_report(timelines: DataFrame) -> DataFrame:
    return gap_report(completed_tasks(timelines), REPORT, "metric")


def ordered_event_log(events: DataFrame) -> DataFrame:
    """The whole log in (ts_ns, task_id, event) order with its 1-based position.

    The global sort is range-partitioned; positions come from per-partition
    counts rather than a single-partition window.
    """
    from larder.operators.frontier import rank_within

    keyed = events.withColumn("_all", F.lit(0))
    ranked = rank_within(keyed, "_all", ["ts_ns", "task_id", "event"], out="seq")
    return ranked.select("seq", "ts_ns", "task_id", "event")


def stage_funnel(events: DataFrame) -> DataFrame:
    """Distinct tasks that reached each stage, in pipeline order."""
    order = F.create_map(*[x for i, name in enumerate(STAGES, 1) for x in (F.lit(name), F.lit(i))])
    counted = events.where(F.col("event").isin(STAGES)).groupBy("event").agg(
        F.countDistinct("task_id").alias("tasks")
    )
    names = events.sparkSession.createDataFrame(
        [(i, name) for i, name in enumerate(STAGES, 1)], "stage_no int, event string"
    )
    return names.join(counted, "event", "left").select(
        "stage_no", "event", F.coalesce("tasks", F.lit(0)).alias("tasks")
    ).orderBy(order[F.col("event")])


def stalled_tasks(timelines: DataFrame) -> DataFrame:
    """Tasks without a store end, with the highest stage they reached."""
    reached = F.array_max(F.array(*[F.when(F.col(c).isNotNull(), F.lit(i)) for i, c in enumerate(STAGE_COLUMNS, 1)]))
    names = F.array(*[F.lit(n) for n in STAGES])
    times = F.array(*[F.col(c) for c in STAGE_COLUMNS])
    return (
        timelines.where(F.col("t7_ns").isNull())
        .withColumn("last_stage", reached)
        .select(
            "task_id", "last_stage",
            F.element_at(names, F.col("last_stage")).alias("last_event"),
            F.element_at(times, F.col("last_stage")).alias("last_ts_ns"),
        )
    )


def repeated_stage_events(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("task_id", "event")
        .agg(
            F.count("*").alias("rows"),
            F.countDistinct("ts_ns").alias("distinct_ts"),
            F.min("ts_ns").alias("first_ts_ns"),
            F.max("ts_ns").alias("last_ts_ns"),
        )
        .where(F.col("rows") > 1)
    )


def slowest_tasks(timelines: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` completed tasks by lifetime; a literal ``k`` keeps this a per-partition top-k."""
    done = completed_tasks(timelines).withColumn("_life", F.col("t7_ns") - F.col("t1_ns"))
    top = done.orderBy(F.col("_life").desc(), F.col("task_id").asc()).limit(k)
    w = Window.orderBy(F.col("_life").desc(), F.col("task_id").asc())
    cols = [gap_ms(later, earlier).alias(f"{name}_ms") for name, later, earlier in
            [("link_queue", 2, 1), ("load", 3, 2), ("page_queue", 4, 3), ("parse", 5, 4),
             ("recipe_queue", 6, 5), ("store", 7, 6), ("lifetime", 7, 1)]]
    return top.select(F.row_number().over(w).alias("rank"), "task_id", *cols)


HOUR_NS = 3_600 * 1_000_000_000


def hour_number(ts_ns_col):
    """Whole UTC hours since the epoch, by exact integer division of epoch nanoseconds."""
    return F.floor(ts_ns_col.cast("decimal(20,0)") / F.lit(HOUR_NS)).cast("long")


def hour_start(hour_col):
    """The start of an hour number as a timestamp."""
    return F.timestamp_seconds(hour_col * 3600)


def hourly_throughput(timelines: DataFrame) -> DataFrame:
    """Loads (t3), recipes parsed (t5) and records stored (t7) per UTC hour."""
    marks = timelines.select(
        F.explode(F.array(
            F.struct(F.lit(1).alias("k"), F.col("t3_ns").alias("ts")),
            F.struct(F.lit(2).alias("k"), F.col("t5_ns").alias("ts")),
            F.struct(F.lit(3).alias("k"), F.col("t7_ns").alias("ts")),
        )).alias("m")
    ).where(F.col("m.ts").isNotNull())
    return marks.groupBy(hour_start(hour_number(F.col("m.ts"))).alias("hour")).agg(
        F.count(F.when(F.col("m.k") == 1, 1)).alias("loads"),
        F.count(F.when(F.col("m.k") == 2, 1)).alias("recipes_parsed"),
        F.count(F.when(F.col("m.k") == 3, 1)).alias("records_stored"),
    )


def link_queue_backlog(timelines: DataFrame) -> DataFrame:
    """Tasks enqueued in each hour and still waiting for a load start at its end.

    A task waits at the end of hour ``h`` when it was enqueued in or before
    ``h`` and its load had not started by then. So it adds +1 at its enqueue
    hour and -1 at the later of its enqueue and load-start hours; a running
    sum over the hour series gives the backlog. Only the small per-hour table
    is ordered, never the tasks.
    """
    queued = timelines.where(F.col("t1_ns").isNotNull())
    h1 = hour_number(F.col("t1_ns"))
    left = F.when(F.col("t2_ns").isNotNull(), F.greatest(h1, hour_number(F.col("t2_ns"))))
    deltas = queued.select(
        F.explode(F.array(
            F.struct(h1.alias("h"), F.lit(1).alias("enq"), F.lit(1).alias("d")),
            F.struct(left.alias("h"), F.lit(0).alias("enq"), F.lit(-1).alias("d")),
        )).alias("x")
    ).where(F.col("x.h").isNotNull())
    per_hour = deltas.groupBy(F.col("x.h").alias("h")).agg(
        F.sum("x.enq").alias("enqueued"), F.sum("x.d").alias("delta")
    )
    hours = queued.agg(F.min(h1).alias("lo"), F.max(h1).alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("h")
    )
    w = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    return (
        hours.join(per_hour, "h", "left")
        .fillna(0, ["enqueued", "delta"])
        .select(
            hour_start(F.col("h")).alias("hour"),
            F.col("enqueued").cast("long").alias("enqueued"),
            F.sum("delta").over(w).cast("long").alias("waiting"),
        )
    )


def record_stage_events(timelines: DataFrame) -> DataFrame:
    """Wide timelines back to the append-only event log, one row per non-null stage."""
    stack = ", ".join(f"'{name}', `{col}`" for name, col in zip(STAGES, STAGE_COLUMNS))
    return timelines.selectExpr("task_id", f"stack(7, {stack}) as (event, ts_ns)").where(
        F.col("ts_ns").isNotNull()
    ).select("event", "task_id", "ts_ns")


def latency_percentiles(timelines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of each reported gap; rank error at most 1/accuracy."""
    done = completed_tasks(timelines)
    aggs = []
    for name, later, earlier in REPORT:
        aggs.append(F.percentile_approx(gap_ms(later, earlier), [0.5, 0.9, 0.99], accuracy).alias(name))
    wide = done.agg(*aggs, F.count("*").alias("tasks"))
    stack = ", ".join(f"'{name}', `{name}`" for name, _, _ in REPORT)
    long = wide.selectExpr(f"stack({len(REPORT)}, {stack}) as (metric, q)", "tasks")
    return long.select(
        "metric",
        F.get(F.col("q"), 0).alias("p50_ms"),
        F.get(F.col("q"), 1).alias("p90_ms"),
        F.get(F.col("q"), 2).alias("p99_ms"),
        "tasks",
    )


def loader_forecast(timelines: DataFrame, loaders: tuple[int, ...] = (1, 2, 4, 8, 16),
                    block: int = 100_000) -> DataFrame:
    """Waits in the link queue if ``n`` loaders had shared the recorded tasks, one row per ``n``.

    Tasks are dealt to the loaders in turn, in the order they were queued; a loader
    starts a task when it is queued or when the loader is free, whichever is later.
    The queue is replayed in blocks of consecutive tasks: a running sum and a running
    maximum give the waits within a block, and one row per block and loader carries
    the time the loader becomes free into the next. So even a single loader's queue
    is spread over many tasks.
    """
    queued = timelines.dropna(subset=["t1_ns", "t2_ns", "t3_ns"]).select(
        F.lit(0).alias("queue"), "task_id", F.col("t1_ns").alias("asked"),
        F.greatest(F.col("t3_ns") - F.col("t2_ns"), F.lit(0)).alias("busy"),
    )
    place = F.col("rank") - 1
    dealt = (
        rank_within(queued, "queue", ["asked", "task_id"])
        .select("asked", "busy", "rank", F.floor(place / block).alias("block"),
                F.explode(F.array(*map(F.lit, loaders))).alias("loaders"))
        .withColumn("loader", place % F.col("loaders"))
    )
    key = ["loaders", "loader", "block"]
    order = Window.partitionBy(*key).orderBy("rank")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # A task starts at ``peak + before``: the work before it, counted from the last idle moment.
    replay = dealt.withColumn("before", F.coalesce(F.sum("busy").over(earlier), F.lit(0)).cast("decimal(30,0)"))
    replay = replay.withColumn("lead", F.col("asked") - F.col("before")).withColumn(
        "peak", F.max("lead").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    blocks = replay.groupBy(*key).agg(F.sum(F.col("busy").cast("decimal(20,0)")).alias("work"), F.max("lead").alias("top"))
    past = Window.partitionBy("loaders", "loader").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    done = blocks.withColumn("done", F.coalesce(F.sum("work").over(past), F.lit(0)).cast("decimal(30,0)"))
    free = done.select(*key, (F.max(F.col("top") - F.col("done")).over(past) + F.col("done")).alias("free_at"))
    start = F.greatest("peak", "free_at") + F.col("before")
    waits = replay.join(lookup_side(free), key).select("loaders", (start - F.col("asked")).cast("decimal(30,0)").alias("wait"))
    to_ms = lambda total: total.cast("double") / NS_PER_MS
    figures = waits.groupBy("loaders").agg(
        F.count("*").alias("tasks"), F.count(F.when(F.col("wait") > 0, 1)).alias("delayed_tasks"),
        (to_ms(F.sum("wait")) / F.count("*")).alias("mean_wait_ms"), to_ms(F.max("wait")).alias("max_wait_ms"),
    )
    busiest = blocks.groupBy("loaders", "loader").agg(F.sum("work").alias("work")).groupBy("loaders").agg(
        to_ms(F.max("work")).alias("busiest_ms")
    )
    every = timelines.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, loaders))).alias("loaders"))
    return every.join(figures, "loaders", "left").join(busiest, "loaders", "left").select(
        "loaders", F.coalesce("tasks", F.lit(0)).alias("tasks"),
        F.coalesce("delayed_tasks", F.lit(0)).alias("delayed_tasks"), "mean_wait_ms", "max_wait_ms", "busiest_ms",
    )
