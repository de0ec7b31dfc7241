"""Loader forecast, page importance and the load plan against plain computations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.operators import metrics
from larder.operators.importance import page_importance
from larder.plans import extraction_jobs, latency_jobs
from larder.sources import http, recipe_store
from tests.conftest import rows_of


def _replay(tasks, n):
    """Waits and work per loader of ``(task_id, t1, t2, t3)`` dealt to ``n`` loaders in turn."""
    free, work, waits = defaultdict(int), Counter(), []
    for i, (_, t1, t2, t3) in enumerate(sorted(tasks, key=lambda t: (t[1], t[0]))):
        start, busy = max(t1, free[i % n]), max(t3 - t2, 0)
        free[i % n] = start + busy
        work[i % n] += busy
        waits.append(start - t1)
    return len(waits), sum(w > 0 for w in waits), sum(waits) / len(waits) / 1e6, max(waits) / 1e6, max(work.values()) / 1e6


@pytest.mark.parametrize("block", [3, 64, 100_000])
def test_loader_forecast_matches_plain_replay(spark, sf001, block):
    lines = latency_jobs.task_timelines(spark, sf001)
    # Loads ten times as long as recorded keep the loaders busy across blocks.
    slow = lines.withColumn("t3_ns", lines.t2_ns + (lines.t3_ns - lines.t2_ns) * 10)
    tasks = [(r.task_id, r.t1_ns, r.t2_ns, r.t3_ns) for r in slow.collect() if None not in (r.t1_ns, r.t2_ns, r.t3_ns)]
    got = {r.loaders: tuple(r)[1:] for r in metrics.loader_forecast(slow, (1, 3, 8), block).collect()}
    assert set(got) == {1, 3, 8}
    for n, row in got.items():
        assert row == pytest.approx(_replay(tasks, n))


def test_loader_forecast_without_tasks(spark, sf001):
    none = latency_jobs.task_timelines(spark, sf001).where("false")
    assert [tuple(r) for r in metrics.loader_forecast(none, (2,)).collect()] == [(2, 0, 0, None, None, None)]


def test_importance_matches_exact_solution(spark):
    # Made-up crawls: a ring with a hub and a page without links, and a page that only links to itself.
    links = [(1, "a", "b"), (1, "b", "c"), (1, "c", "a"), (1, "a", "d"), (1, "b", "d"), (1, "d", "e"), (1, "b", "b"), (2, "a", "a")]
    got = {(r.crawl_id, r.url): r.score for r in page_importance(
        spark.createDataFrame(links, "crawl_id long, src_url string, url string")).collect()}
    names = "abcde"
    step = np.zeros((5, 5))
    for src in names:
        out = [u for c, s, u in links if c == 1 and s == src and u != s]
        for u in names:
            step[names.index(u), names.index(src)] = 0.85 * out.count(u) / len(out) + 0.03 if out else 0.2
    exact = np.linalg.matrix_power(step, 500)[:, 0]
    assert got.pop((2, "a")) == pytest.approx(1.0)
    assert [got[1, n] for n in names] == pytest.approx(list(exact), rel=0.002)


def test_load_plan_counts_every_request_once(spark):
    # Made-up URLs: one site asked by two crawls, one with a port, and one that is no URL.
    asked = [(c, f"https://big.example/{i}") for c in (1, 2) for i in range(1000)]
    asked += [(1, "https://Small.example:8080/x"), (1, "nowhere")]
    rows = http.load_plan(spark.createDataFrame(asked, "crawl_id long, url string")).collect()
    big = [r.urls for r in rows if r.host == "big.example"]
    assert len(big) == 4 and sum(big) == 2000 and min(big) > 300 and max(big) < 700
    small = [r for r in rows if r.host == "small.example"]
    assert sorted(r.bucket for r in small) == [0, 1, 2, 3] and sum(r.urls for r in small) == 1
    assert len(rows) == 8 and {r.host_urls for r in small} == {1}


@pytest.mark.parametrize("fmt", recipe_store.FORMATS)
def test_writing_recipes_again_replaces_them(spark, sf001, tmp_path, fmt):
    recipes = extraction_jobs.write_recipes(spark, sf001)
    folder = str(tmp_path / "recipes")
    for _ in range(2):
        recipe_store.write_recipes(recipes, folder, fmt)
    assert rows_of(recipe_store.read_recipes(spark, folder, fmt)) == rows_of(recipes)
