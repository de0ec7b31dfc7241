"""Crawl jobs over the page store: the crawl itself, its resumption and crawl reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import crawl, frontier, limited_crawl, metrics, savings
from larder.plans import inputs
from larder.schemas import RECIPE_COLUMNS
from larder.session import checkpoint_root, file_fingerprint, path_exists, work_dir
from larder.sources import mirror
from larder.sources.tables import table_path


def _graph_paths(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The parsed page tables of a page store, materialised once per store state.

    Every crawl job reads the same tables; they are rebuilt only when the
    store's files change.
    """
    root = os.path.join(checkpoint_root(spark), "page-graph", file_fingerprint(spark, table_path(table_dir, "fetched_pages")))
    paths = {name: os.path.join(root, name) for name in ("parsed", "graph", "anchors")}
    if not path_exists(spark, os.path.join(paths["anchors"], "_SUCCESS")):
        crawl.current_parsed(inputs.pages(spark, table_dir)).write.mode("overwrite").parquet(paths["parsed"])
        parsed = spark.read.parquet(paths["parsed"])
        crawl.page_graph(parsed).write.mode("overwrite").parquet(paths["graph"])
        crawl.page_anchors(parsed).write.mode("overwrite").parquet(paths["anchors"])
    return paths


def page_graph(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(_graph_paths(spark, table_dir)["graph"])


def page_anchors(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(_graph_paths(spark, table_dir)["anchors"])


def run_crawl(spark: SparkSession, table_dir: str, unlimited: bool = False, state_dir: str | None = None,
              on_round=None) -> DataFrame:
    """Crawl every requested site; rounds go to ``state_dir`` (a new folder by default)."""
    state = state_dir or work_dir(spark, "crawl")
    return crawl.crawl(
        spark, inputs.seeds(spark, table_dir), inputs.exclusions(spark, table_dir),
        page_graph(spark, table_dir), page_anchors(spark, table_dir), state,
        unlimited=unlimited, on_round=on_round,
    )


def crawl_site(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every URL each crawl admits, breadth first within scope, exclusions and page limit.

    Pass the ``state_dir`` of a stopped crawl to go on after its last written round.
    """
    return run_crawl(spark, table_dir, state_dir=state_dir)


def crawl_live_pages(spark: SparkSession, table_dir: str, load: crawl.Loader | None = None,
                     state_dir: str | None = None) -> DataFrame:
    """Crawl every requested site by loading each admitted page, and return what was loaded.

    ``load`` gets the pages: ``http.http_loader()`` asks the live sites; by default the
    stored pages answer. Pass the ``state_dir`` of a stopped crawl to go on with it.
    """
    load = load or mirror.snapshot_loader(inputs.pages(spark, table_dir))
    loaded = crawl.crawl_live(
        spark, inputs.seeds(spark, table_dir), inputs.exclusions(spark, table_dir), load,
        state_dir or work_dir(spark, "live-crawl"),
    )
    return loaded.select("crawl_id", "url", "depth", "http_status", "html", "fetch_error")


def crawl_under_changing_limits(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every URL each crawl admits while its page limit changes, its place in the crawl and the limit that let it in.

    Pass the ``state_dir`` of an earlier call to go on with its crawls under limits added since.
    """
    state = state_dir or work_dir(spark, "limited-crawl")
    crawls = crawl.pinned(spark, inputs.seeds(spark, table_dir), os.path.join(state, "crawls"))
    exclusions = crawl.pinned(spark, inputs.exclusions(spark, table_dir), os.path.join(state, "exclusions"))

    def limits() -> DataFrame:
        return frontier.effective_page_limits(inputs.crawl_requests(spark, table_dir), inputs.limit_changes(spark, table_dir))

    admitted = limited_crawl.crawl_under_limits(
        spark, crawls, exclusions, page_graph(spark, table_dir), page_anchors(spark, table_dir), limits, state
    )
    return limited_crawl.with_admitted_rank(admitted).select("crawl_id", "url", "depth", "admitted_rank", "limit_from")


def crawl_depth_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Admitted and loaded pages of each crawl at every depth."""
    return run_crawl(spark, table_dir).groupBy("crawl_id", "depth").agg(
        F.count("*").alias("pages"), F.count(F.when(F.col("loaded"), 1)).alias("loaded_pages")
    )


def frontier_backlog(spark: SparkSession, table_dir: str) -> DataFrame:
    """URLs limited crawls discovered but did not admit, at the depth they were found."""
    seeds = inputs.seeds(spark, table_dir)
    admitted = run_crawl(spark, table_dir)
    limited = seeds.where(F.col("page_limit") > 0)
    found = crawl.expand(
        admitted.join(limited.select("crawl_id"), "crawl_id", "left_semi"),
        page_anchors(spark, table_dir), limited, inputs.exclusions(spark, table_dir),
    )
    return (
        found.groupBy("crawl_id", "url").agg(F.min("depth").cast("int").alias("depth"))
        .join(admitted.select("crawl_id", "url"), ["crawl_id", "url"], "left_anti")
    )


def unreachable_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored URLs of a crawl that its unlimited crawl never reaches, with their row counts."""
    stored = inputs.pages(spark, table_dir).groupBy("crawl_id", "url").agg(F.count("*").alias("rows"))
    reached = run_crawl(spark, table_dir, unlimited=True).select("crawl_id", "url")
    return stored.join(reached, ["crawl_id", "url"], "left_anti")


def resume_crawl(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """URLs newly admitted when stopped crawls continue from an earlier run's seen set.

    URLs of the seen set are not admitted again and their number is charged against the
    page limit. What a run admits is added to the seen set in ``state_dir``: a later run
    with the same folder admits only what is new since, and one that was stopped midway
    is done over.
    """
    state = state_dir or work_dir(spark, "resume")
    seeds = inputs.seeds(spark, table_dir)
    seen, run = inputs.seen_urls(spark, table_dir).select("crawl_id", "url"), 0
    while path_exists(spark, os.path.join(state, f"run-{run:05d}", "_SUCCESS")):
        seen = seen.unionByName(spark.read.parquet(os.path.join(state, f"run-{run:05d}")).select("crawl_id", "url"))
        run += 1
    reached = run_crawl(spark, table_dir, unlimited=True)
    fresh = reached.join(seen, ["crawl_id", "url"], "left_anti")
    used = seen.groupBy("crawl_id").agg(F.count("*").alias("used"))
    budgets = seeds.join(used, "crawl_id", "left").select(
        "crawl_id", "page_limit", F.coalesce("used", F.lit(0)).alias("used")
    )
    added = os.path.join(state, f"run-{run:05d}")
    frontier.admit(fresh, budgets).select(*crawl.ADMITTED_COLUMNS).write.mode("overwrite").parquet(added)
    return spark.read.parquet(added)


def _recipe_writer(spark: SparkSession, table_dir: str, out: str):
    """Per-round hook writing the round's accepted recipes and rejects, replacing earlier output."""
    graph = page_graph(spark, table_dir)
    seeds = inputs.seeds(spark, table_dir)

    def write(depth: int, rows: DataFrame) -> None:
        target = os.path.join(out, f"depth={depth:05d}")
        if path_exists(spark, os.path.join(target, "_SUCCESS")):
            return
        crawl.round_recipes(rows, graph, seeds).write.mode("overwrite").parquet(target)

    return write


def _crawl_with_recipes(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    state = work_dir(spark, "crawl")
    out = os.path.join(state, "records")
    admitted = run_crawl(spark, table_dir, state_dir=state, on_round=_recipe_writer(spark, table_dir, out))
    # Rounds are written to depth=N folders; the folder name is not a column of the records.
    return admitted, spark.read.parquet(out).drop("depth")


def crawl_and_extract_recipes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recipes on the pages each crawl reached, written once per crawl round."""
    _, records = _crawl_with_recipes(spark, table_dir)
    return records.where(F.col("reason").isNull()).select("crawl_id", *RECIPE_COLUMNS)


def crawl_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """One line per crawl: admitted, loaded, recipes, rejected and the deepest depth."""
    admitted, records = _crawl_with_recipes(spark, table_dir)
    pages = admitted.groupBy("crawl_id").agg(
        F.count("*").alias("admitted"), F.count(F.when(F.col("loaded"), 1)).alias("loaded"),
        F.max("depth").alias("max_depth"),
    )
    found = records.groupBy("crawl_id").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("recipes"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    return (
        inputs.crawl_requests(spark, table_dir).select("crawl_id")
        .join(pages, "crawl_id", "left").join(found, "crawl_id", "left")
        .select(
            "crawl_id",
            F.coalesce("admitted", F.lit(0)).alias("admitted"),
            F.coalesce("loaded", F.lit(0)).alias("loaded"),
            F.coalesce("recipes", F.lit(0)).alias("recipes"),
            F.coalesce("rejected", F.lit(0)).alias("rejected"),
            F.col("max_depth").cast("int").alias("max_depth"),
        )
    )


def latency_by_crawl_depth(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean load time and link-queue wait of completed tasks by crawl depth."""
    done = metrics.completed_tasks(metrics.task_timelines(inputs.stage_events(spark, table_dir)))
    where = inputs.pages(spark, table_dir).select("task_id", "crawl_id", "url").dropDuplicates(["task_id"])
    depth = run_crawl(spark, table_dir).select("crawl_id", "url", "depth")
    return (
        done.join(where, "task_id").join(depth, ["crawl_id", "url"])
        .groupBy("depth")
        .agg(F.count("*").alias("tasks"), metrics.mean_ms(3, 2).alias("mean_load_ms"),
             metrics.mean_ms(2, 1).alias("mean_link_queue_ms"))
    )


def crawl_recipe_yield(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per crawl and depth: pages admitted and loaded, recipes accepted and pages rejected.

    Shows how deep a crawl has to go before it stops finding recipes, which is
    what a page limit should be sized by.
    """
    admitted, records = _crawl_with_recipes(spark, table_dir)
    pages = admitted.groupBy("crawl_id", "depth").agg(
        F.count("*").alias("admitted"), F.count(F.when(F.col("loaded"), 1)).alias("loaded")
    )
    found = (
        records.join(admitted.select("crawl_id", "url", "depth"), ["crawl_id", "url"])
        .groupBy("crawl_id", "depth")
        .agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("recipes"),
             F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"))
    )
    return pages.join(found, ["crawl_id", "depth"], "left").select(
        "crawl_id", "depth", "admitted", "loaded",
        F.coalesce("recipes", F.lit(0)).alias("recipes"), F.coalesce("rejected", F.lit(0)).alias("rejected"),
    )


def exclusion_savings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Page loads that excluding each folder of a site would save, and the recipes it would cost."""
    seeds = inputs.seeds(spark, table_dir)
    admitted = run_crawl(spark, table_dir, unlimited=True)
    found = crawl.expand(admitted, page_anchors(spark, table_dir), seeds, inputs.exclusions(spark, table_dir))
    recipes = page_graph(spark, table_dir).where("reason is null")
    return savings.exclusion_savings(admitted, found, seeds, recipes)
