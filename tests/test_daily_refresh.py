"""The lasting recipe store against a plain day-by-day replay of the same loads."""

import datetime as dt

import pytest

from larder.operators import daily_refresh, extract, links
from larder.plans import extraction_jobs, inputs


def _replay(spark, table_dir):
    """Reports of all days, worked out with dictionaries from extracted recipes and links."""
    pages = inputs.pages(spark, table_dir)
    day = lambda rows: rows.withColumn("day", daily_refresh.utc_day("fetched_at"))
    recipes = day(extract.extract_recipes(pages)[0]).orderBy("fetched_at", "id").collect()
    anchors = day(links.page_anchors(pages)).drop("pos", "src_url", "fetched_at").distinct()
    found = links.kept_links(anchors, inputs.seeds(spark, table_dir), inputs.exclusions(spark, table_dir)).select("day", "crawl_id", "url").distinct().collect()
    loads = {r.day: r.n for r in day(pages).groupBy("day").agg({"task_id": "count"}).toDF("day", "n").collect()}
    bodies = {}
    for r in day(pages.where("html is not null")).select("day", "task_id").distinct().collect():
        bodies[r.day] = bodies.get(r.day, 0) + 1
    store, seen, out = {}, set(), []
    for d in sorted(loads):
        before = dict(store)
        for r in recipes:
            if r.day == d:
                store[r.url] = (r.title, r.ingredients, r.steps, r.image_url)
        new = {(r.crawl_id, r.url) for r in found if r.day == d} - seen
        seen |= new
        changed = sum(url in before and before[url] != row for url, row in store.items())
        out.append((d, bodies.get(d, 0), len(store) - len(before), changed, len(store), len(new), len(seen)))
    return out


def _reports(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def few_days(spark, sf001, tmp_path_factory):
    """The small tables with the loads of a few days only."""
    folder = str(tmp_path_factory.mktemp("days"))
    for name in ("crawl_requests", "crawl_exclusions"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    pages = inputs.pages(spark, sf001)
    kept = pages.where("dayofmonth(fetched_at) % 7 = 3")
    kept.unionByName(kept.limit(20)).write.parquet(f"{folder}/fetched_pages.parquet")
    return folder


def test_days_match_a_replay_and_are_done_once(spark, few_days, tmp_path, monkeypatch):
    store, write = str(tmp_path), daily_refresh.run_day
    want = _replay(spark, few_days)
    assert len(want) > 2

    def broken_off(spark, today, pages, store, done, day, before):
        if day == want[2][0]:
            # The recipes of this day are written, its links and report aren't.
            today = {**today, "links": today["links"].selectExpr("crawl_id", "raise_error('stopped') AS url")}
        return write(spark, today, pages, store, done, day, before)

    monkeypatch.setattr(daily_refresh, "run_day", broken_off)
    with pytest.raises(Exception, match="stopped"):
        extraction_jobs.refresh_recipe_store(spark, few_days, store)
    assert daily_refresh.finished_days(spark, store, [r[0] for r in want]) == [r[0] for r in want[:2]]

    ran = []
    monkeypatch.setattr(daily_refresh, "run_day", lambda *a: ran.append(a[5]) or write(*a))
    assert _reports(extraction_jobs.refresh_recipe_store(spark, few_days, store)) == want
    assert ran == [r[0] for r in want[2:]]
    assert _reports(extraction_jobs.refresh_recipe_store(spark, few_days, store)) == want
    assert ran == [r[0] for r in want[2:]]


def test_no_loads(spark, few_days, tmp_path):
    nothing = inputs.pages(spark, few_days).limit(0)
    seeds, exclusions = inputs.seeds(spark, few_days), inputs.exclusions(spark, few_days)
    assert daily_refresh.refresh(spark, nothing, seeds, exclusions, str(tmp_path)).count() == 0


def test_all_open_days_meet_the_store_once(spark, few_days, tmp_path, monkeypatch):
    store, asked = str(tmp_path), []
    pages, seeds, exclusions = inputs.pages(spark, few_days), inputs.seeds(spark, few_days), inputs.exclusions(spark, few_days)
    want = _replay(spark, few_days)
    first = pages.where(daily_refresh.utc_day("fetched_at") <= want[0][0])
    assert _reports(daily_refresh.refresh(spark, first, seeds, exclusions, store)) == want[:1]
    for name in ("current_recipes", "seen_links"):
        read = getattr(daily_refresh, name)
        monkeypatch.setattr(daily_refresh, name, lambda s, at, days, name=name, read=read: asked.append((name, list(days))) or read(s, at, days))
    assert _reports(daily_refresh.refresh(spark, pages, seeds, exclusions, store)) == want
    assert sorted(asked) == [("current_recipes", [want[0][0]]), ("seen_links", [want[0][0]])]


def test_changes_of_a_url_from_day_to_day(spark):
    def rows(*found):
        times = [(dt.datetime(2026, 3, day, hour), i, url, title) for i, (day, hour, url, title) in enumerate(found)]
        df = spark.createDataFrame(times, "fetched_at timestamp, id long, url string, title string")
        nothing = {"issue_id": "0L", "ingredients": "NULL", "steps": "NULL", "image_url": "NULL"}
        df = df.selectExpr("*", *[f"{value} AS {name}" for name, value in nothing.items()])
        return df.select(*[df[f.name].cast(f.dataType) for f in daily_refresh.CURRENT.fields])

    stored = rows((1, 5, "a", "old"), (1, 6, "gone", "x"))
    recipes = rows((2, 1, "a", "new"), (2, 2, "a", "old"), (2, 2, "b", "b"), (2, 3, None, "n"), (4, 1, "a", "newer"), (4, 1, "b", "b"), (4, 9, None, "n"))
    found = daily_refresh.recipe_changes(recipes.withColumn("run_date", daily_refresh.utc_day("fetched_at")), stored)
    got = {(r.run_date.day, r.url): (r.title, r.change) for r in found.collect()}
    # A missing URL counts as a new one every day.
    assert got == {(2, "a"): ("old", None), (2, "b"): ("b", "added"), (2, None): ("n", "added"),
                   (4, "a"): ("newer", "changed"), (4, "b"): ("b", None), (4, None): ("n", "added")}
