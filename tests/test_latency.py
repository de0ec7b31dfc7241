"""Latency jobs against their reference SQL, on regular and on odd tables."""

import pytest

from larder.plans import latency_jobs


def test_percentiles_are_close_to_exact_ranks(spark, sf01):
    from larder.operators import metrics

    timelines = metrics.completed_tasks(latency_jobs.task_timelines(spark, sf01))
    report = {r.metric: r for r in latency_jobs.stage_latency_percentiles(spark, sf01).collect()}
    for name, later, earlier in metrics.REPORT:
        gaps = sorted(r[0] for r in timelines.select(metrics.gap_ms(later, earlier)).collect())
        n = len(gaps)
        assert report[name].tasks == n
        for q, value in ((0.5, report[name].p50_ms), (0.9, report[name].p90_ms), (0.99, report[name].p99_ms)):
            ranks = [i for i, g in enumerate(gaps, 1) if g == value]
            assert ranks, f"{name} p{q} is not a gap value"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_empty_log_gives_null_lifetime(spark):
    from larder.operators import metrics

    empty = spark.createDataFrame([], "event string, task_id long, ts_ns long")
    row = metrics.mean_task_lifetime(metrics.task_timelines(empty)).collect()[0]
    assert row.mean_ms is None and row.tasks == 0
