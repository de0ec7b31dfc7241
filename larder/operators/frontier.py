"""Crawl requests, exclusions, the seen set, task ids and the page budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import urls
from larder.operators.joins import lookup_side
from larder.session import checkpoint_root


def seed_frontier(crawl_requests: DataFrame) -> DataFrame:
    """First frontier row of each crawl: canonical seed URL at depth 0 and its scope prefix."""
    staged = urls.with_seed_and_scope(crawl_requests, "root_url", "url", "scope_prefix")
    return staged.select(
        "crawl_id", "url", "scope_prefix", F.lit(0).alias("depth"), "issue_id", "page_limit"
    )


def prepare_exclusions(crawl_exclusions: DataFrame) -> DataFrame:
    """Typed exclusion prefixes, trimmed, without trailing slashes, kept when they parse as URLs.

    The kept text is otherwise left as typed, so matching stays plain-text and
    case-sensitive. Repeats collapse.
    """
    prefix = F.regexp_replace(urls.trim_unicode(F.col("prefix_text")), r"/+$", "")
    cleaned = crawl_exclusions.select("crawl_id", prefix.alias("prefix"))
    return (
        urls.with_absolute_url(cleaned, "prefix", "_parsed")
        .where(F.col("_parsed").isNotNull())
        .select("crawl_id", "prefix")
        .dropDuplicates(["crawl_id", "prefix"])
    )


def task_id_for(crawl_id, url):
    """Deterministic 64-bit id of a (crawl, URL) pair: the same on every run and retry."""
    return F.xxhash64(crawl_id, url)


def assign_task_ids(frontier: DataFrame) -> DataFrame:
    """Distinct (crawl_id, url) pairs with their hash task ids."""
    return frontier.select("crawl_id", "url").dropDuplicates(["crawl_id", "url"]).withColumn(
        "task_id", task_id_for(F.col("crawl_id"), F.col("url"))
    )


def task_id_collisions(with_ids: DataFrame) -> DataFrame:
    """Task ids shared by more than one distinct (crawl_id, url) pair, with the pair count."""
    return (
        with_ids.groupBy("task_id")
        .agg(F.count("*").alias("pairs"), F.min("url").alias("some_url"))
        .where(F.col("pairs") > 1)
    )


def check_task_ids(with_ids: DataFrame) -> None:
    """Raise when two distinct pairs got the same id, so a collision is never kept silently."""
    clash = task_id_collisions(with_ids).limit(5).collect()
    if clash:
        raise ValueError(f"task id collisions: {[r.asDict() for r in clash]}")


def new_links(links: DataFrame, seen: DataFrame) -> DataFrame:
    """Distinct (crawl_id, url) of ``links`` not yet in ``seen``, with the smallest linking page."""
    return (
        links.groupBy("crawl_id", "url")
        .agg(F.min("src_url").alias("first_src_url"))
        .join(seen.select("crawl_id", "url"), ["crawl_id", "url"], "left_anti")
    )


def grow_seen(seen: DataFrame, added: DataFrame) -> DataFrame:
    """The seen set after a step: the old members plus the newly added URLs."""
    return seen.select("crawl_id", "url").unionByName(added.select("crawl_id", "url")).dropDuplicates(
        ["crawl_id", "url"]
    )


def effective_page_limits(crawl_requests: DataFrame, limit_changes: DataFrame) -> DataFrame:
    """Page limit in force from each change on; the largest value wins at a shared instant."""
    requested = crawl_requests.select(
        "crawl_id", F.col("requested_at").alias("valid_from"), "page_limit", F.lit(0).alias("src")
    )
    changes = limit_changes.select(
        "crawl_id", F.col("changed_at").alias("valid_from"), "page_limit", F.lit(1).alias("src")
    )
    return (
        requested.unionByName(changes)
        .groupBy("crawl_id", "valid_from")
        .agg(F.max_by("page_limit", F.struct("src", "page_limit")).alias("page_limit"))
    )


def rank_within(df: DataFrame, group: str, order: list[str], out: str = "rank") -> DataFrame:
    """Exact 1-based rank of each row within ``group`` by ``order``, safe for a hot group.

    Rows are range-partitioned on ``(group, *order)``, so one large group is
    spread over many tasks instead of one window partition. Each task numbers
    its rows; a small table of per-task counts per group then gives every task
    its offset within the group.
    """
    keys = [group, *order]
    checkpoint_root(df.sparkSession)
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = df.repartitionByRange(int(n), *keys).sortWithinPartitions(*keys)
    local = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    # Numbering depends on the partition contents, so pin them before using them twice.
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_part", group).agg(
        F.count("*").alias("_n"), F.min("_mono").alias("_first")
    )
    w = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        local.join(lookup_side(offsets.select("_part", group, "_before", "_first")), ["_part", group])
        .withColumn(out, F.col("_before") + F.col("_mono") - F.col("_first") + 1)
        .drop("_part", "_mono", "_before", "_first")
    )


def admit(candidates: DataFrame, budgets: DataFrame, rank_col: str = "admitted_rank") -> DataFrame:
    """Admit candidates within each crawl's remaining budget in (depth, url) order.

    ``candidates`` holds distinct ``crawl_id, url, depth``; ``budgets`` holds
    ``crawl_id, page_limit, used``. The remaining budget is
    ``max(page_limit - used, 0)`` and a limit of 0 admits everything. Every
    row gets its exact 1-based rank within the crawl.
    """
    ranked = rank_within(candidates, "crawl_id", ["depth", "url"], out=rank_col)
    b = lookup_side(budgets.select("crawl_id", "page_limit", "used"))
    remaining = F.greatest(F.col("page_limit") - F.col("used"), F.lit(0))
    return (
        ranked.join(b, "crawl_id")
        .where((F.col("page_limit") == 0) | (F.col(rank_col) <= remaining))
        .drop("page_limit", "used")
    )


def estimate_distinct(df: DataFrame, key: str, col: str, exact_below: int = 1000) -> DataFrame:
    """``key, estimate``: distinct ``col`` values per ``key``, by HyperLogLog++.

    The sketch has a relative standard deviation of 1%. Groups whose estimate
    is below ``exact_below`` are counted exactly, so small counts are exact
    while large groups stay a fixed-size sketch.
    """
    approx = df.groupBy(key).agg(F.approx_count_distinct(col, 0.01).alias("_approx"))
    small = approx.where(F.col("_approx") < exact_below).select(key)
    exact = (
        df.join(lookup_side(small), key, "left_semi")
        .groupBy(key)
        .agg(F.countDistinct(col).alias("_exact"))
    )
    return approx.join(exact, key, "left").select(key, F.coalesce("_exact", "_approx").alias("estimate"))


# Largest per-crawl budget served by a partial top-k; Spark plans a per-task
# limit before the shuffle only up to this size.
TOP_K_LIMIT = 1000


def admit_first(candidates: DataFrame, budgets: DataFrame) -> DataFrame | None:
    """The first ``max(page_limit - used, 0)`` candidates of each limited crawl in (depth, url) order.

    Returns None when no crawl has budget left. When every remaining budget is
    at most ``TOP_K_LIMIT``, a row-number filter on that literal bound lets
    each task keep only its first rows per crawl before the shuffle, so even a
    crawl holding most candidates reaches its window as a bounded set. Larger
    budgets use the exact ranking of :func:`rank_within`.
    """
    remaining = F.greatest(F.col("page_limit") - F.col("used"), F.lit(0))
    k = budgets.where(F.col("page_limit") > 0).agg(F.max(remaining).alias("k")).first()["k"]
    if not k:
        return None
    if k > TOP_K_LIMIT:
        return admit(candidates, budgets.where(F.col("page_limit") > 0))
    w = Window.partitionBy("crawl_id").orderBy("depth", "url")
    top = candidates.withColumn("admitted_rank", F.row_number().over(w)).where(F.col("admitted_rank") <= int(k))
    b = lookup_side(budgets.select("crawl_id", "page_limit", "used"))
    return (
        top.join(b, "crawl_id")
        .where((F.col("page_limit") > 0) & (F.col("admitted_rank") <= remaining))
        .drop("page_limit", "used")
    )
