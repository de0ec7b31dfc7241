"""Link-table jobs: anchors, the link rules one by one, page links and link reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators import frontier, importance, links, pagestore, robots
from larder.operators.joins import lookup_side
from larder.plans import inputs
from larder.session import work_dir
from larder.sources import http

LINK_KEY = ["task_id", "pos", "url"]


def seed_frontier(spark: SparkSession, table_dir: str) -> DataFrame:
    """First frontier row of each crawl: canonical seed at depth 0 with its scope prefix."""
    return inputs.seeds(spark, table_dir)


def prepare_exclusions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed exclusion prefixes cleaned into each crawl's prefix set."""
    return inputs.exclusions(spark, table_dir)


def extract_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every anchor href of every distinct stored load, in document order."""
    return links.extract_links(inputs.pages(spark, table_dir))


def _anchors(spark: SparkSession, table_dir: str) -> DataFrame:
    return links.extract_links(inputs.pages(spark, table_dir))


def _resolved(spark: SparkSession, table_dir: str) -> DataFrame:
    return links.resolve_links(_anchors(spark, table_dir), inputs.seeds(spark, table_dir))


def resolve_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hrefs resolved against the crawl root; empty and page-relative ones dropped."""
    return _resolved(spark, table_dir).select(*LINK_KEY)


def _crawlable(spark, table_dir):
    return links.filter_crawlable(_resolved(spark, table_dir))


def filter_crawlable(spark: SparkSession, table_dir: str) -> DataFrame:
    """Resolved links with a web scheme, a named host and a page-like path."""
    return _crawlable(spark, table_dir).select(*LINK_KEY)


def _in_scope(spark, table_dir):
    return links.filter_scope(_crawlable(spark, table_dir))


def filter_scope(spark: SparkSession, table_dir: str) -> DataFrame:
    """Crawlable links that start with their crawl's scope prefix."""
    return _in_scope(spark, table_dir).select(*LINK_KEY)


def _not_excluded(spark, table_dir):
    return links.drop_excluded(_in_scope(spark, table_dir), inputs.exclusions(spark, table_dir))


def drop_excluded(spark: SparkSession, table_dir: str) -> DataFrame:
    """In-scope links that start with none of their crawl's cleaned exclusions."""
    return _not_excluded(spark, table_dir).select(*LINK_KEY)


def _canonical(spark, table_dir):
    return links.canonicalize_links(_not_excluded(spark, table_dir))


def canonicalize_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kept links in the canonical form used by the seen set and the page lookup."""
    return _canonical(spark, table_dir).select(*LINK_KEY)


def distinct_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each load's canonical links as a set, with how often and where first each was written."""
    return links.distinct_links(_canonical(spark, table_dir)).select(
        "task_id", "url", "anchors", F.col("first_pos").cast("int").alias("first_pos")
    )


def page_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deduplicated kept links of every current page: crawl_id, src_url, url."""
    return links.page_links(
        inputs.pages(spark, table_dir), inputs.seeds(spark, table_dir), inputs.exclusions(spark, table_dir)
    )


def link_drop_reasons(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per crawl, how many anchors each link rule removed and how many were kept."""
    outcomes = links.link_outcomes(
        _anchors(spark, table_dir), inputs.seeds(spark, table_dir), inputs.exclusions(spark, table_dir)
    )
    return outcomes.groupBy("crawl_id", "outcome").agg(F.count("*").alias("anchors"))


def exclusion_hits(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many in-scope links each cleaned exclusion prefix removes."""
    scoped = _in_scope(spark, table_dir).select("crawl_id", "url")
    prefixes = inputs.exclusions(spark, table_dir)
    ex = lookup_side(prefixes)
    hits = (
        scoped.join(ex, links.excluded_condition(scoped, ex))
        .groupBy(ex["crawl_id"], ex["prefix"])
        .agg(F.count("*").alias("links"), F.countDistinct(scoped["url"]).alias("distinct_urls"))
    )
    return (
        prefixes.join(hits, ["crawl_id", "prefix"], "left")
        .select("crawl_id", "prefix",
                F.coalesce("links", F.lit(0)).alias("links"),
                F.coalesce("distinct_urls", F.lit(0)).alias("distinct_urls"))
    )


def most_linked_pages(spark: SparkSession, table_dir: str, top: int = 10) -> DataFrame:
    """Top ten URLs of each crawl by distinct linking pages, ties by URL.

    The rank filter on a literal bound lets Spark keep a partial top-k per map
    task before the shuffle, so a crawl with very many URLs does not gather
    them all in one task.
    """
    pl = page_links(spark, table_dir).where(F.col("url") != F.col("src_url"))
    counts = pl.groupBy("crawl_id", "url").agg(F.count("*").alias("in_links"))
    w = Window.partitionBy("crawl_id").orderBy(F.col("in_links").desc(), F.col("url").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("crawl_id", "rank", "url", "in_links")
    )


def dead_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Linked URLs that are missing from the store, failed to load or answered with an error."""
    pages = inputs.pages(spark, table_dir)
    linked = page_links(spark, table_dir).groupBy("crawl_id", "url").agg(
        F.countDistinct("src_url").alias("sources")
    )
    current = pagestore.current_rows(pages, ["url"], ["http_status"]).withColumn("_stored", F.lit(True))
    joined = linked.join(current, "url", "left")
    status = F.col("http_status")
    state = (
        F.when(F.col("_stored").isNull(), "missing")
        .when(status.isNull(), "failed")
        .when(status >= 400, "http_error")
    )
    return (
        joined.withColumn("state", state)
        .where(F.col("state").isNotNull())
        .select("crawl_id", "url", "state", "http_status", "sources")
    )


def link_discovery(spark: SparkSession, table_dir: str) -> DataFrame:
    """Linked URLs that no stored row has, with their linking pages and first sighting."""
    pages = inputs.pages(spark, table_dir)
    detail = links.current_page_links(pages, inputs.seeds(spark, table_dir), inputs.exclusions(spark, table_dir))
    stored = pages.select("url").distinct()
    return (
        detail.join(stored, "url", "left_anti")
        .groupBy("crawl_id", "url")
        .agg(F.countDistinct("src_url").alias("sources"), F.min("src_fetched_at").alias("first_seen"))
    )


def new_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links a crawl has not seen yet; the grown seen set is written beside the result.

    The seen set after the step is the old set plus these rows, written to a
    new folder under the checkpoint root so a rerun never mixes generations.
    """
    seen = inputs.seen_urls(spark, table_dir)
    added = frontier.new_links(page_links(spark, table_dir), seen)
    out = work_dir(spark, "seen-set")
    added.write.mode("overwrite").parquet(os.path.join(out, "added"))
    written = spark.read.parquet(os.path.join(out, "added"))
    frontier.grow_seen(seen, written).write.mode("overwrite").parquet(os.path.join(out, "seen"))
    return written


def assign_task_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stable 64-bit task ids for every stored URL and seed; collisions raise."""
    pages = inputs.pages(spark, table_dir).select("crawl_id", "url")
    urls = pages.unionByName(inputs.seeds(spark, table_dir).select("crawl_id", "url"))
    with_ids = frontier.assign_task_ids(urls)
    frontier.check_task_ids(with_ids)
    return with_ids


def apply_page_limit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Frontier URLs admitted within each crawl's remaining budget, in (depth, url) order."""
    seeds = inputs.seeds(spark, table_dir)
    stored = inputs.pages(spark, table_dir).select("crawl_id", "url").distinct()
    candidates = seeds.select("crawl_id", "url", F.lit(0).alias("depth")).unionByName(
        stored.join(seeds.select("crawl_id", F.col("url").alias("_seed")), "crawl_id")
        .where(F.col("url") != F.col("_seed"))
        .select("crawl_id", "url", F.lit(1).alias("depth"))
    )
    used = inputs.seen_urls(spark, table_dir).groupBy("crawl_id").agg(F.count("*").alias("used"))
    budgets = seeds.join(used, "crawl_id", "left").select(
        "crawl_id", "page_limit", F.coalesce("used", F.lit(0)).alias("used")
    )
    return frontier.admit(candidates, budgets).select("crawl_id", "url", "depth", "admitted_rank")


def distinct_urls_estimate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct stored and linked URLs per crawl, exact for small counts."""
    pages = inputs.pages(spark, table_dir)
    stored = frontier.estimate_distinct(pages, "crawl_id", "url").withColumnRenamed("estimate", "stored_urls")
    # The links are read twice by the estimate (sketch, then exact counts for small crawls).
    written = os.path.join(work_dir(spark, "linked-urls"), "links")
    page_links(spark, table_dir).select("crawl_id", "url").write.mode("overwrite").parquet(written)
    linked = frontier.estimate_distinct(spark.read.parquet(written), "crawl_id", "url").withColumnRenamed(
        "estimate", "linked_urls"
    )
    return stored.join(linked, "crawl_id", "left").select(
        "crawl_id", "stored_urls", F.coalesce("linked_urls", F.lit(0)).alias("linked_urls")
    )


def page_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score of every linking or linked page within its crawl, and whether the store has it."""
    stored = inputs.pages(spark, table_dir).select("url").distinct().withColumn("_stored", F.lit(True))
    scores = importance.page_importance(page_links(spark, table_dir))
    return scores.join(stored, "url", "left").select(
        "crawl_id", "url", "score", F.coalesce("_stored", F.lit(False)).alias("stored")
    )


def host_load_plan(spark: SparkSession, table_dir: str, host_buckets: int = http.HOST_BUCKETS) -> DataFrame:
    """Requests per host and fetch bucket of the URLs that the page limits admit next."""
    return http.load_plan(apply_page_limit(spark, table_dir), host_buckets)


def robots_verdicts(spark: SparkSession, table_dir: str, crawler: str = "recipe-crawler") -> DataFrame:
    """Whether each discovered link may be loaded under its site's ``robots.txt``."""
    found = page_links(spark, table_dir).select("crawl_id", "url").distinct()
    return robots.with_allowed(found, inputs.responses(spark, table_dir), crawler).select("crawl_id", "url", "allowed")
