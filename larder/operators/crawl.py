"""Breadth-first crawling over the page store, one distributed round per depth.

Each URL's current stored row is parsed once into a page graph table (its
anchors and its recipe fields). A round then joins the admitted frontier to
that table on ``url``, applies the link rules with each crawl's own scope and
exclusions, removes URLs the crawl has already admitted, admits the rest
within the crawl's page budget and writes the round. The written rounds are
the crawl's seen set and its restart point: a rerun continues after the last
complete round. Only row counts reach the Spark driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.dom import page_dom
from larder.operators import extract, frontier, links, pagestore
from larder.operators.joins import lookup_side
from larder.profiles import RECIPE_PROFILE, SiteProfile
from larder.session import path_exists, remove_file

ADMITTED_COLUMNS = ["crawl_id", "url", "depth", "loaded", "task_id"]
LOADED_COLUMNS = ["crawl_id", "task_id", "url", "depth", "http_status", "html", "fetch_error"]

# Frontier rows -> the same rows with what loading each URL gave.
Loader = Callable[[DataFrame], DataFrame]


def current_parsed(pages: DataFrame, profile: SiteProfile = RECIPE_PROFILE) -> DataFrame:
    """The current row of every stored URL that has a body, parsed once: ``url, task_id, hrefs, nodes``.

    A URL's current row is its latest load over all crawls (ties to the larger
    task id); when that load has no body the URL is absent. Pages are parsed
    where they lie and only the parsed rows of current loads are kept, so
    bodies are never shuffled.
    """
    current = pagestore.current_rows(pages, ["url"], ["task_id"])
    parsed = pagestore.spread_for_parsing(pages.where(F.col("html").isNotNull())).select(
        "url", "task_id", page_dom(F.col("html"), profile, anchors=True).alias("_dom")
    )
    return (
        parsed.join(current, ["url", "task_id"], "left_semi")
        .dropDuplicates(["url"])
        .select("url", "task_id", F.col("_dom.hrefs").alias("hrefs"), F.col("_dom.nodes").alias("nodes"))
    )


def page_graph(parsed: DataFrame, profile: SiteProfile = RECIPE_PROFILE) -> DataFrame:
    """Recipe fields of each current page: ``url, store_task_id, title, ingredients, steps, image_url, reason``."""
    parts = extract.recipe_parts(parsed.select("url", "task_id", "nodes"), profile)
    fields = parts.select("url", F.col("task_id").alias("store_task_id"), *extract.recipe_fields(parts))
    return fields.withColumn("reason", extract.reject_reason(fields))


def page_anchors(parsed: DataFrame) -> DataFrame:
    """Anchors of each current page with the crawl-independent forms of each href.

    Crawl rounds then only join and compare strings.
    """
    return links.with_href_forms(parsed.select("url", F.posexplode("hrefs").alias("pos", "href")))


def _round_path(state_dir: str, depth: int) -> str:
    return os.path.join(state_dir, "rounds", f"depth={depth:05d}")


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def completed_rounds(spark: SparkSession, state_dir: str) -> list[int]:
    """Depths whose round was fully written, in order, stopping at the first gap."""
    done = []
    depth = 0
    while _complete(spark, _round_path(state_dir, depth)):
        done.append(depth)
        depth += 1
    return done


def _read_rounds(spark: SparkSession, state_dir: str, depths: list[int]) -> DataFrame:
    return spark.read.parquet(*[_round_path(state_dir, d) for d in depths]).select(*ADMITTED_COLUMNS)


def with_load_state(admitted: DataFrame, graph: DataFrame) -> DataFrame:
    """Add ``loaded`` (the URL's current row has a body) and the crawl's task id."""
    stored = graph.select("url", F.lit(True).alias("_stored"))
    return admitted.join(stored, "url", "left").select(
        "crawl_id", "url", F.col("depth").cast("int").alias("depth"),
        F.coalesce("_stored", F.lit(False)).alias("loaded"),
        frontier.task_id_for(F.col("crawl_id"), F.col("url")).alias("task_id"),
    )


def _check_round_ids(new: DataFrame, old: DataFrame | None) -> None:
    """Raise when a task id of this round repeats within it or matches an earlier round's."""
    frontier.check_task_ids(new)
    if old is not None:
        clash = new.select("task_id").join(old.select("task_id"), "task_id", "left_semi").limit(5).collect()
        if clash:
            raise ValueError(f"task id collisions with earlier rounds: {[r.task_id for r in clash]}")


def expand(front: DataFrame, anchors: DataFrame, crawls: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Kept canonical links of the loaded frontier pages: ``crawl_id, src_url, url, depth``.

    ``anchors`` is the anchor table of :func:`page_graph`; ``depth`` is one
    more than the linking page's depth.
    """
    found = (
        front.where("loaded")
        .select("crawl_id", "url", (F.col("depth") + 1).alias("depth"))
        .join(anchors, "url")
        .withColumnRenamed("url", "src_url")
    )
    return links.kept_links(found, crawls, exclusions).select("crawl_id", "src_url", "url", "depth")


def crawl(spark: SparkSession, crawls: DataFrame, exclusions: DataFrame, graph: DataFrame,
          anchors: DataFrame, state_dir: str, unlimited: bool = False,
          on_round: Callable[[int, DataFrame], None] | None = None) -> DataFrame:
    """Crawl every site in ``crawls`` breadth first; returns the admitted URLs.

    ``crawls`` is the seed frontier (crawl_id, url, scope_prefix, page_limit);
    ``exclusions`` the cleaned prefixes; ``graph`` and ``anchors`` from
    :func:`page_graph`.
    Each round is written under ``state_dir`` and the loop stops when a round
    admits nothing. With ``unlimited`` every page limit is treated as 0.
    Task ids are checked for collisions every round. ``on_round(depth, rows)``
    runs after each round is written, and again on restart for rounds already
    complete, so it must replace its own output for that depth.
    """
    crawls = crawls.select(
        "crawl_id", "url", "scope_prefix",
        (F.lit(0).cast("long") if unlimited else F.col("page_limit")).alias("page_limit"),
    )
    # The crawl's own inputs are written once, so every round reads small files
    # instead of re-deriving seeds and cleaned exclusions.
    crawls = pinned(spark, crawls, os.path.join(state_dir, "crawls"))
    exclusions = pinned(spark, exclusions.select("crawl_id", "prefix"), os.path.join(state_dir, "exclusions"))
    depths = completed_rounds(spark, state_dir)
    if not depths:
        seeds = with_load_state(crawls.select("crawl_id", "url", F.lit(0).alias("depth")), graph)
        _write_round(spark, seeds, state_dir, 0, None)
        depths = [0]
    if on_round is not None:
        for d in list(depths):
            on_round(d, spark.read.parquet(_round_path(state_dir, d)))
    limits = crawls.select("crawl_id", "page_limit")
    while True:
        depth = depths[-1]
        front = spark.read.parquet(_round_path(state_dir, depth))
        if front.limit(1).count() == 0:
            break
        seen = _read_rounds(spark, state_dir, depths)
        found = expand(front, anchors, crawls, exclusions).select("crawl_id", "url", "depth").dropDuplicates(
            ["crawl_id", "url"]
        )
        admitted = _admit_next(found, seen, limits, state_dir, depth + 1)
        round_rows = with_load_state(admitted, graph)
        _write_round(spark, round_rows, state_dir, depth + 1, seen)
        depths.append(depth + 1)
        if on_round is not None:
            on_round(depth + 1, spark.read.parquet(_round_path(state_dir, depth + 1)))
    return _read_rounds(spark, state_dir, depths)


def _admit_next(found: DataFrame, seen: DataFrame, limits: DataFrame, state_dir: str, depth: int) -> DataFrame:
    """The URLs of ``found`` that are not in ``seen`` and fit into what the page limits leave.

    Admission reads the new URLs and the budgets several times, so both are written first.
    """
    spark, name = found.sparkSession, f"depth={depth:05d}"
    fresh = found.join(seen.select("crawl_id", "url"), ["crawl_id", "url"], "left_anti")
    used = seen.groupBy("crawl_id").agg(F.count("*").alias("used"))
    budgets = limits.join(used, "crawl_id", "left").select("crawl_id", "page_limit", F.coalesce("used", F.lit(0)).alias("used"))
    return admit_fresh(
        pinned(spark, fresh, os.path.join(state_dir, "fresh", name)),
        pinned(spark, budgets, os.path.join(state_dir, "budgets", name)),
    )


def crawl_live(spark: SparkSession, crawls: DataFrame, exclusions: DataFrame, load: Loader, state_dir: str) -> DataFrame:
    """Crawl breadth first, getting every page from ``load``; returns the ``LOADED_COLUMNS`` of all admitted URLs.

    ``load`` turns frontier rows (crawl_id, task_id, url, depth) into one row each with
    ``http_status, html, fetch_error`` added. Links come only from the bodies it
    returns; a failed load uses up page limit and gives no links. A round's frontier
    is written before it is loaded and its pages after, so a crawl that is started
    again with the same ``state_dir`` goes on with the first round not fully stored.
    """
    crawls = pinned(spark, crawls.select("crawl_id", "url", "scope_prefix", "page_limit"), os.path.join(state_dir, "crawls"))
    exclusions = pinned(spark, exclusions.select("crawl_id", "prefix"), os.path.join(state_dir, "exclusions"))
    depth = len(completed_rounds(spark, state_dir))
    while True:
        rounds = [_round_path(state_dir, d) for d in range(depth)]
        if not rounds:
            admitted = crawls.select("crawl_id", "url", F.lit(0).alias("depth"))
        else:
            last = spark.read.parquet(rounds[-1])
            if last.isEmpty():
                return spark.read.parquet(*rounds).select(*LOADED_COLUMNS)
            anchors = pagestore.spread_for_parsing(last.where("html is not null")).select(
                "crawl_id", (F.col("depth") + 1).alias("depth"), page_dom(F.col("html"), None, anchors=True).alias("_dom")
            ).select("crawl_id", "depth", F.explode("_dom.hrefs").alias("href")).distinct()
            found = links.kept_links(anchors, crawls, exclusions).select("crawl_id", "url", "depth").dropDuplicates(
                ["crawl_id", "url"]
            )
            seen = spark.read.parquet(*rounds).select("crawl_id", "url")
            admitted = _admit_next(found, seen, crawls.select("crawl_id", "page_limit"), state_dir, depth)
        tasks = admitted.select(
            "crawl_id", frontier.task_id_for(F.col("crawl_id"), F.col("url")).alias("task_id"), "url", "depth"
        )
        asked = pinned(spark, tasks, os.path.join(state_dir, "asked", f"depth={depth:05d}"))
        load(asked).select(*LOADED_COLUMNS).write.mode("overwrite").parquet(_round_path(state_dir, depth))
        depth += 1


def _write_round(spark: SparkSession, rows: DataFrame, state_dir: str, depth: int, seen: DataFrame | None) -> None:
    """Write one round, then check its task ids on the written files.

    A round whose ids collide loses its completion marker, so it is neither
    used nor resumed from.
    """
    path = _round_path(state_dir, depth)
    rows.write.mode("overwrite").parquet(path)
    try:
        _check_round_ids(spark.read.parquet(path), seen)
    except ValueError:
        remove_file(spark, os.path.join(path, "_SUCCESS"))
        raise


def pinned(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    if not _complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def admit_fresh(fresh: DataFrame, budgets: DataFrame) -> DataFrame:
    """Admit unseen URLs: all of an unlimited crawl's, a limited crawl's in (depth, url) order.

    Only the rows of limited crawls with budget left are ranked; the ranking
    is exact even when one crawl holds most of the rows.
    """
    b = lookup_side(budgets)
    tagged = fresh.join(b, "crawl_id")
    admitted = tagged.where(F.col("page_limit") == 0).select("crawl_id", "url", "depth")
    limited = tagged.where((F.col("page_limit") > 0) & (F.col("used") < F.col("page_limit")))
    ranked = frontier.admit_first(limited.select("crawl_id", "url", "depth"), budgets)
    if ranked is not None:
        admitted = admitted.unionByName(ranked.select("crawl_id", "url", "depth"))
    return admitted


def round_recipes(admitted: DataFrame, graph: DataFrame, crawls: DataFrame) -> DataFrame:
    """Candidate records of the loaded admitted pages, keyed by the crawl's task id.

    Returns the record columns plus ``crawl_id`` and ``reason`` (null when accepted).
    """
    issues = lookup_side(crawls.select("crawl_id", "issue_id"))
    return (
        admitted.where("loaded")
        .join(graph, "url")
        .join(issues, "crawl_id")
        .select("crawl_id", F.col("task_id").alias("id"), "issue_id", "url", "title", "ingredients",
                "steps", "image_url", "reason")
    )
