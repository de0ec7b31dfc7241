"""A recipe store and a seen set of links that last, brought up to date one day after the other.

The store is a folder with one subfolder per finished day. It holds what that day's loads
changed: the recipes that became current, the links not seen before, and a report. The
report is written last and makes the day count, so both tables always stand at the same
day, and a day that was broken off is simply done again. Pages of all open days are parsed
together and compared with the store once; after that a day only writes its own changes.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dom import page_dom
from larder.operators import extract, links, pagestore
from larder.profiles import RECIPE_PROFILE, SiteProfile
from larder.schemas import CRAWL_URL, RECIPE, RECIPE_COLUMNS
from larder.session import path_exists, work_dir

CURRENT = T.StructType([*RECIPE.fields, T.StructField("fetched_at", T.TimestampType())])
REPORT = ("run_date date, pages bigint, recipes_added bigint, recipes_changed bigint, recipes_stored bigint, "
          "links_added bigint, links_seen bigint")
FIELDS = ["title", "ingredients", "steps", "image_url"]


def utc_day(time: str):
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def _part(store: str, day: dt.date, name: str) -> str:
    return os.path.join(store, f"day-{day.isoformat()}", name)


def finished_days(spark: SparkSession, store: str, days: list[dt.date]) -> list[dt.date]:
    return [d for d in days if path_exists(spark, os.path.join(_part(store, d, "report"), "_SUCCESS"))]


def current_recipes(spark: SparkSession, store: str, days: list[dt.date]) -> DataFrame:
    """The stored recipe of every URL after the finished days ``days``."""
    changes = spark.read.schema(CURRENT).parquet(*[_part(store, d, "recipes") for d in days])
    return pagestore.current_rows(changes.withColumnRenamed("id", "task_id"), ["url"], ["task_id", "fetched_at", "issue_id", *FIELDS]).withColumnRenamed("task_id", "id")


def seen_links(spark: SparkSession, store: str, days: list[dt.date]) -> DataFrame:
    """The links seen up to the finished days ``days``: ``crawl_id, url``."""
    return spark.read.schema(CRAWL_URL).parquet(*[_part(store, d, "links") for d in days])


def recipe_changes(recipes: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The recipe of every URL after each day of ``recipes`` that loaded it, and what that changed.

    ``change`` is 'added', 'changed' or null, against the URL's recipe of the day before it or,
    for its first day, the one in ``stored``, whose loads are all older.
    """
    latest = extract.merge_latest_recipes(None, recipes, per=["run_date"]).select("run_date", *CURRENT.names)
    versions = latest
    if stored is not None:
        versions = latest.unionByName(stored.withColumn("run_date", F.lit(None).cast("date")))
    # Stored recipes have no date and come first. A missing URL is never known from before.
    before = F.lag(F.struct(*FIELDS)).over(Window.partitionBy("url").orderBy("run_date"))
    compared = versions.withColumn("_old", F.when(F.col("url").isNotNull(), before)).where("run_date is not null")
    change = F.when(F.col("_old").isNull(), "added").when(~F.struct(*FIELDS).eqNullSafe(F.col("_old")), "changed")
    return compared.select("run_date", *CURRENT.names, change.alias("change"))


def stage_days(pages: DataFrame, crawls: DataFrame, exclusions: DataFrame, store: str, done: list[dt.date],
               profile: SiteProfile = RECIPE_PROFILE) -> tuple[dict[str, DataFrame], dict[dt.date, int]]:
    """What the loads in ``pages`` change in ``store`` after its finished days ``done``, by ``run_date``.

    Returns the changed recipes and new links, and how many pages each day has. Each load is parsed once.
    """
    spark, out = pages.sparkSession, work_dir(pages.sparkSession, "staged-days")
    bodies = pagestore.spread_for_parsing(pages.where("html is not null"))
    dom = page_dom(F.col("html"), profile, anchors=True).alias("_dom")
    parsed = bodies.select("task_id", "crawl_id", "issue_id", "url", "fetched_at", utc_day("fetched_at").alias("run_date"), dom)
    parsed.select("*", "_dom.nodes", "_dom.hrefs").drop("_dom").dropDuplicates(["task_id"]).write.parquet(os.path.join(out, "parsed"))
    parsed = spark.read.parquet(os.path.join(out, "parsed"))

    recipes, _ = extract.validate_recipes(extract.assemble_recipes(extract.recipe_parts(parsed, profile)))
    recipes = recipes.select(*RECIPE_COLUMNS, "fetched_at", utc_day("fetched_at").alias("run_date"))
    # The link rules only look at the crawl and the href, so each is judged once, for its first day.
    first = F.min("run_date").alias("run_date")
    anchors = parsed.select("run_date", "crawl_id", F.explode("hrefs").alias("href")).groupBy("crawl_id", "href").agg(first)
    new, stored = links.kept_links(anchors, crawls, exclusions).groupBy("crawl_id", "url").agg(first), None
    if done:
        stored = current_recipes(spark, store, done).join(parsed.select("url"), "url", "left_semi")
        new = new.join(seen_links(spark, store, done), ["crawl_id", "url"], "left_anti")
    staged = {"recipes": recipe_changes(recipes, stored), "links": new}
    for name, rows in staged.items():
        rows.write.partitionBy("run_date").parquet(os.path.join(out, name))
    staged = {name: spark.read.schema(rows.schema).parquet(os.path.join(out, name)) for name, rows in staged.items()}
    return staged, {r["run_date"]: r["count"] for r in parsed.groupBy("run_date").count().collect()}


def refresh(spark: SparkSession, pages: DataFrame, crawls: DataFrame, exclusions: DataFrame, store: str) -> DataFrame:
    """Bring ``store`` up to date with the loads in ``pages`` and return the reports of all finished days.

    Days are UTC days of ``fetched_at``. Finished ones are left alone, also when loads of
    them arrive late, and the run goes on with the first day after the last of them.
    """
    days = [r[0] for r in pages.select(utc_day("fetched_at").alias("d")).distinct().orderBy("d").collect()]
    done = finished_days(spark, store, days)
    open_ = [d for d in days if not done or d > done[-1]]
    if open_:
        start = dt.datetime.combine(open_[0], dt.time(), dt.timezone.utc)
        due = pages.where(F.col("fetched_at") >= F.timestamp_seconds(F.lit(int(start.timestamp()))))
        staged, counts = stage_days(due, crawls, exclusions, store, done)
        report = spark.read.schema(REPORT).parquet(_part(store, done[-1], "report")).first() if done else None
        for day in open_:
            today = {name: rows.where(F.col("run_date") == F.lit(day)).drop("run_date") for name, rows in staged.items()}
            report = run_day(spark, today, counts.get(day, 0), store, done, day, report)
    if not done:
        return spark.createDataFrame([], REPORT)
    return spark.read.schema(REPORT).parquet(*[_part(store, d, "report") for d in done])


def run_day(spark: SparkSession, today: dict[str, DataFrame], pages: int, store: str, done: list[dt.date], day: dt.date,
            before: Row | None) -> Row:
    """Add the changes of one day to the store, and the day to its finished days ``done``; ``before`` is their last report.

    The day's own report is written last, and returned.
    """
    count = lambda kind: F.count(F.when(F.col("change") == kind, 1)).alias(kind)
    recipes, new = Observation(), Observation()
    today["recipes"].observe(recipes, count("added"), count("changed")).write.mode("overwrite").parquet(_part(store, day, "recipes"))
    today["links"].observe(new, F.count(F.lit(1)).alias("added")).write.mode("overwrite").parquet(_part(store, day, "links"))
    added, changed, links_added = recipes.get["added"], recipes.get["changed"], new.get["added"]
    stored, seen = (before["recipes_stored"], before["links_seen"]) if before else (0, 0)
    report = Row(run_date=day, pages=pages, recipes_added=added, recipes_changed=changed, recipes_stored=stored + added,
                 links_added=links_added, links_seen=seen + links_added)
    columns = [F.lit(value).alias(name) for name, value in report.asDict().items()]
    spark.range(1).select(*columns).to(T.StructType.fromDDL(REPORT)).coalesce(1).write.mode("overwrite").parquet(_part(store, day, "report"))
    done.append(day)
    return report
