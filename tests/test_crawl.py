"""The crawl against a plain breadth-first search over a small page store built here.

The sites, pages and links below are made up for the test.
"""

import datetime as dt
import os
import tempfile
from collections import deque

import pytest

from larder.plans import crawl_jobs, inputs
from larder.sources import http, mirror

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _page(links):
    body = "".join(f'<a href="{h}">x</a>' for h in links)
    return f"<html><body><div>{body}</div></body></html>"


# url -> (list of hrefs, html is null?)
SITE = {
    "https://a.example/r": (["/r/1", "/r/2/", "https://a.example/r/3?ref=x", "/other", "/r/x.pdf"], False),
    "https://a.example/r/1": (["/r/4", "/r/2", "/r/promo/9", "/r"], False),
    "https://a.example/r/2": (["/r/5", "https://A.EXAMPLE:443/r/6"], False),
    "https://a.example/r/3": ([], True),
    "https://a.example/r/4": (["/r/7"], False),
    "https://a.example/r/5": ([], False),
    "https://a.example/r/6": (["/r/1"], False),
    "https://a.example/r/7": (["/r/8"], False),
    "https://a.example/r/promo/9": ([], False),
    "https://a.example/r/island": (["/r/1"], False),
}


def _store(spark, folder):
    rows = []
    for i, (url, (hrefs, failed)) in enumerate(sorted(SITE.items())):
        html = None if failed else _page(hrefs)
        rows.append((1000 + i, 1, 7, url, T0, None if failed else 200, html, "timeout" if failed else None))
    # An older load of a page whose current version links elsewhere, and a redelivered copy.
    rows.append((1, 1, 7, "https://a.example/r/5", T0 - dt.timedelta(days=1), 200, _page(["/r/old"]), None))
    rows.append(rows[0])
    pages = spark.createDataFrame(
        rows, "task_id long, crawl_id long, issue_id long, url string, fetched_at timestamp, "
              "http_status int, html string, fetch_error string")
    pages.write.mode("overwrite").parquet(os.path.join(folder, "fetched_pages.parquet"))
    spark.createDataFrame(
        [(1, 7, " https://A.example/r/ ", 0, T0), (2, 8, "https://a.example/r", 4, T0)],
        "crawl_id long, issue_id long, root_url string, page_limit long, requested_at timestamp",
    ).write.mode("overwrite").parquet(os.path.join(folder, "crawl_requests.parquet"))
    spark.createDataFrame(
        [(1, "https://a.example/r/promo/ "), (1, "promo"), (2, "https://a.example/r/promo")],
        "crawl_id long, prefix_text string",
    ).write.mode("overwrite").parquet(os.path.join(folder, "crawl_exclusions.parquet"))
    spark.createDataFrame([(2, "https://a.example/r", T0), (2, "https://a.example/r/1", T0)],
                          "crawl_id long, url string, added_at timestamp").write.mode("overwrite").parquet(
        os.path.join(folder, "seen_urls.parquet"))


def _bfs(scope, seed, excluded, limit):
    """Plain breadth-first search by the crawl rules, resolving the hand-written hrefs."""
    def resolve(h):
        if h.startswith("/"):
            return "https://a.example" + h
        return h.replace("A.EXAMPLE:443", "a.example")

    def canonical(u):
        u = u.split("?")[0].rstrip("/")
        return u

    order, seen, queue = [], {seed}, deque([(seed, 0)])
    levels = {}
    while queue:
        url, depth = queue.popleft()
        levels.setdefault(depth, []).append(url)
        hrefs, failed = SITE.get(url, ([], True))
        if failed:
            continue
        for h in hrefs:
            u = resolve(h)
            if u.endswith(".pdf") or not u.startswith(scope) or any(u.startswith(p) for p in excluded):
                continue
            c = canonical(u)
            if c not in seen:
                seen.add(c)
                queue.append((c, depth + 1))
    for depth in sorted(levels):
        order.extend((u, depth) for u in sorted(levels[depth]))
    return order if not limit else order[:limit]


@pytest.fixture(scope="module")
def store(spark):
    folder = tempfile.mkdtemp(prefix="crawl-store-")
    _store(spark, folder)
    return folder


def test_unlimited_crawl_matches_bfs(spark, store):
    got = {(r.url, r.depth) for r in crawl_jobs.crawl_site(spark, store).where("crawl_id = 1").collect()}
    want = set(_bfs("https://a.example/r/", "https://a.example/r", ["https://a.example/r/promo"], 0))
    assert got == want


def test_limited_crawl_is_a_prefix(spark, store):
    rows = crawl_jobs.crawl_site(spark, store).where("crawl_id = 2").collect()
    got = sorted((r.depth, r.url) for r in rows)
    want = [(d, u) for u, d in _bfs("https://a.example/r", "https://a.example/r", ["https://a.example/r/promo"], 4)]
    assert got == sorted(want)
    assert len({r.task_id for r in rows}) == len(rows)


def test_loaded_flag_and_current_version(spark, store):
    rows = {r.url: r for r in crawl_jobs.crawl_site(spark, store).where("crawl_id = 1").collect()}
    assert rows["https://a.example/r/3"].loaded is False
    assert rows["https://a.example/r/5"].loaded is True
    assert "https://a.example/r/old" not in rows


def test_resume_skips_seen_and_charges_them(spark, store):
    got = crawl_jobs.resume_crawl(spark, store).where("crawl_id = 2").collect()
    full = [(u, d) for u, d in _bfs("https://a.example/r", "https://a.example/r", ["https://a.example/r/promo"], 0)]
    rest = [x for x in full if x[0] not in ("https://a.example/r", "https://a.example/r/1")][:2]
    assert sorted((r.url, r.depth) for r in got) == sorted(rest)


def test_resumed_crawl_remembers_what_it_admitted(spark, store, tmp_path):
    assert not crawl_jobs.resume_crawl(spark, store, str(tmp_path)).isEmpty()
    assert crawl_jobs.resume_crawl(spark, store, str(tmp_path)).isEmpty()


def test_unreachable_and_restart(spark, store):
    un = {r.url: r.rows for r in crawl_jobs.unreachable_pages(spark, store).where("crawl_id = 1").collect()}
    assert un == {"https://a.example/r/island": 1, "https://a.example/r/promo/9": 1}
    state = tempfile.mkdtemp(prefix="crawl-state-")
    first = sorted(tuple(r) for r in crawl_jobs.run_crawl(spark, store, state_dir=state).collect())
    again = sorted(tuple(r) for r in crawl_jobs.run_crawl(spark, store, state_dir=state).collect())
    assert first == again


def test_live_crawl_loads_pages_through_a_transport(spark, store):
    bodies = {url: None if failed else _page(hrefs) for url, (hrefs, failed) in SITE.items()}

    def answer(url, timeout):
        if url not in bodies:
            return 404, ""
        if bodies[url] is None:
            raise TimeoutError("no answer")
        return 200, bodies[url]

    rows = crawl_jobs.crawl_live_pages(spark, store, http.http_loader(answer)).where("crawl_id = 1").collect()
    want = _bfs("https://a.example/r/", "https://a.example/r", ["https://a.example/r/promo"], 0)
    assert sorted((r.url, r.depth) for r in rows) == sorted(want)
    by_url = {r.url: r for r in rows}
    failed = by_url["https://a.example/r/3"]
    assert (failed.http_status, failed.html, failed.fetch_error) == (None, None, "TimeoutError: no answer")
    assert by_url["https://a.example/r/8"].http_status == 404


def test_stopped_live_crawl_goes_on_without_loading_again(spark, store, tmp_path):
    stored, asked = mirror.snapshot_loader(inputs.pages(spark, store)), []

    def loader(stop_at):
        def load(frontier):
            depths = {r.depth for r in frontier.collect()}
            if stop_at in depths:
                raise RuntimeError("stopped")
            asked.extend(depths)
            return stored(frontier)

        return load

    with pytest.raises(RuntimeError):
        crawl_jobs.crawl_live_pages(spark, store, loader(2), str(tmp_path))
    assert asked == [0, 1]
    rows = crawl_jobs.crawl_live_pages(spark, store, loader(None), str(tmp_path)).collect()
    assert asked == list(range(len(asked))) and len(asked) > 2
    site = crawl_jobs.crawl_site(spark, store).collect()
    assert sorted((r.crawl_id, r.url, r.depth) for r in rows) == sorted((r.crawl_id, r.url, r.depth) for r in site)


def test_recipe_yield_adds_up_to_summary(spark, sf001):
    by_depth = crawl_jobs.crawl_recipe_yield(spark, sf001).groupBy("crawl_id").sum("admitted", "loaded", "recipes", "rejected")
    got = sorted(tuple(r) for r in by_depth.collect())
    summary = crawl_jobs.crawl_summary(spark, sf001).select("crawl_id", "admitted", "loaded", "recipes", "rejected")
    assert got == sorted(tuple(r) for r in summary.collect())
