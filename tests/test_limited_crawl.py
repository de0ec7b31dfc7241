"""Crawls under changing limits against a plain replay. The site and its limits are made up for the test."""

import datetime as dt
import os

import pytest

from larder.operators import limited_crawl
from larder.plans import crawl_jobs

T0 = dt.datetime(2026, 3, 1, 12)
ROOT = "https://a.example/r"
# Page -> the pages it links to; pages without an entry were never stored.
LINKS = {"": ["/c", "/a", "/b"], "/a": ["/a/1", "/a/2", ""], "/b": ["/b/1", "/a"], "/c": ["/c/1", "/a/2"],
         "/a/1": ["/a/1/x"], "/a/2": [], "/b/1": ["/c", "/b/1/y"], "/b/1/y": ["/a/1/x", "/end"], "/c/1": ["/c/1/z"]}
# Limits of each crawl in the order they come into force, the requested one first.
LIMITS = {1: [3, 5, 4, 7], 2: [2, 0], 3: [0, 1], 4: [1], 5: [6, 2, 3], 6: [2, 2, 100]}


def _store(spark, folder, limits):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))

    pages = [(i, 1, 7, ROOT + path, T0, 200, "".join(f'<a href="{ROOT}{to}">x</a>' for to in links) + " " * 10, None)
             for i, (path, links) in enumerate(LINKS.items())]
    save("fetched_pages", pages, "task_id long, crawl_id long, issue_id long, url string, fetched_at timestamp, "
                                 "http_status int, html string, fetch_error string")
    save("crawl_requests", [(c, 7, ROOT, ls[0], T0) for c, ls in limits.items()],
         "crawl_id long, issue_id long, root_url string, page_limit long, requested_at timestamp")
    save("crawl_exclusions", [(2, ROOT + "/b/1/y")], "crawl_id long, prefix_text string")
    changes = [(c, T0 + dt.timedelta(hours=i), limit) for c, ls in limits.items() for i, limit in enumerate(ls) if i]
    save("limit_changes", changes * 2, "crawl_id long, changed_at timestamp, page_limit long")


def _replay(crawl_id, limits):
    """One page after the other, each time the first waiting one, under one limit after the other."""
    excluded = {"/b/1/y"} if crawl_id == 2 else set()
    waiting, out, known = {(0, "")}, [], {""}
    for i, limit in enumerate(limits):
        while waiting and (limit == 0 or len(out) < limit):
            depth, path = min(waiting)
            waiting.remove((depth, path))
            out.append((crawl_id, ROOT + path, depth, len(out) + 1, T0 + dt.timedelta(hours=i)))
            for to in LINKS.get(path, []):
                if to not in known and to not in excluded:
                    known.add(to)
                    waiting.add((depth + 1, to))
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def folder(spark, tmp_path):
    _store(spark, str(tmp_path), LIMITS)
    return str(tmp_path)


def test_limits_raised_lowered_and_lifted(spark, folder):
    got = _rows(crawl_jobs.crawl_under_changing_limits(spark, folder))
    assert got == sorted(row for c, limits in LIMITS.items() for row in _replay(c, limits))
    assert len({row[:2] for row in got}) == len(got)


def test_a_later_limit_admits_what_waited(spark, folder, tmp_path):
    state = str(tmp_path / "state")
    _store(spark, folder, {1: [3], 2: [2]})
    first = _rows(crawl_jobs.crawl_under_changing_limits(spark, folder, state))
    assert [len([r for r in first if r[0] == c]) for c in (1, 2)] == [3, 2]
    assert limited_crawl.waiting_urls(spark, state).where("crawl_id = 1").count() > 0
    _store(spark, folder, {1: [3, 6], 2: [2]})
    assert _rows(crawl_jobs.crawl_under_changing_limits(spark, folder, state)) == sorted(_replay(1, [3, 6]) + _replay(2, [2]))
