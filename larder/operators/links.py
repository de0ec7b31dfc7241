"""Link tables: anchors, resolution, crawl rules, scope, exclusions and canonical form.

The rules run in a fixed order because the tests look at the URL before it is
shortened: resolve, keep crawlable links, keep in-scope links, drop excluded
ones, then canonicalise. All of it is narrow per-row work with the small crawl
and exclusion tables joined as lookups; only the final per-page set needs a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import urls
from larder.functions.columns import computed_once
from larder.functions.dom import page_dom
from larder.operators import pagestore
from larder.operators.joins import lookup_side

OUTCOMES = ["unresolved", "not_crawlable", "out_of_scope", "excluded", "kept"]


def current_versions(pages: DataFrame, keys=("crawl_id", "url")) -> DataFrame:
    """One row per ``keys``: the current load (latest ``fetched_at``, ties to larger ``task_id``).

    Only key and version columns are shuffled, with partial aggregation; the
    page bodies stay where they are.
    """
    best = F.max(F.struct("fetched_at", "task_id", F.col("html").isNotNull().alias("has_html")))
    return (
        pages.groupBy(*keys)
        .agg(best.alias("_v"))
        .select(*keys, "_v.fetched_at", "_v.task_id", "_v.has_html")
    )


def page_anchors(pages: DataFrame) -> DataFrame:
    """Every anchor href of every page row with a body, in document order (``pos`` from 1).

    One HTML5 tree per row; redelivered copies give identical rows, which the
    callers collapse on small columns instead of shuffling page bodies.
    """
    parsed = pagestore.spread_for_parsing(pages.where(F.col("html").isNotNull())).select(
        "task_id", "crawl_id", F.col("url").alias("src_url"), "fetched_at",
        page_dom(F.col("html"), None, anchors=True).alias("_dom"),
    )
    return anchors_of(parsed, "_dom.hrefs")


def anchors_of(parsed: DataFrame, hrefs: str) -> DataFrame:
    """One row per href of every parsed page, in document order (``pos`` from 1)."""
    return parsed.select(
        "task_id", "crawl_id", "src_url", "fetched_at",
        F.posexplode(hrefs).alias("pos", "href"),
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def extract_links(pages: DataFrame) -> DataFrame:
    """``task_id, crawl_id, pos, href`` for each anchor with an href; copies count once."""
    return page_anchors(pages).dropDuplicates(["task_id", "pos"]).select("task_id", "crawl_id", "pos", "href")


def with_crawl(anchors: DataFrame, crawls: DataFrame) -> DataFrame:
    """Attach each row's crawl scope prefix (``crawls`` is the seed frontier)."""
    return anchors.join(lookup_side(crawls.select("crawl_id", "scope_prefix")), "crawl_id")


HREF_FORMS = ["_rooted_path", "_absolute"]


def with_href_forms(df: DataFrame) -> DataFrame:
    """Add the crawl-independent forms of ``href``: its path-setter form and its absolute parse.

    Both depend on the href alone, so a crawl can compute them once per anchor
    and resolve against any crawl root with a concatenation. An href that starts
    with ``/`` only needs the first form and any other only the second.
    """
    rooted = F.col("href").startswith("/")
    df = df.withColumns({"_rooted": F.when(rooted, F.col("href")), "_other": F.when(~rooted, F.col("href"))})
    df = urls.with_absolute_url(urls.with_rooted_path(df, "_rooted", "_rooted_path"), "_other", "_absolute")
    return df.drop("_rooted", "_other")


def with_resolved(df: DataFrame) -> DataFrame:
    """Add ``url``: ``href`` resolved against the crawl root, or null when it is dropped.

    An href starting with ``/`` replaces the root's path; any other non-empty
    href must parse as an absolute URL on its own.
    """
    if "_absolute" not in df.columns:
        df = computed_once(with_href_forms(df))
    href = F.col("href")
    rooted = F.concat(urls.origin(F.col("scope_prefix")), F.col("_rooted_path"))
    url = F.when(href.startswith("/"), rooted).when(href != "", F.col("_absolute"))
    return computed_once(df.withColumn("url", url).drop(*HREF_FORMS))


def crawlable(url):
    """Web scheme, named host and a page-like last path segment."""
    ext = urls.path_extension(urls.url_path(url))
    return (
        urls.url_scheme(url).isin("http", "https")
        & ~urls.is_ip_host(urls.url_host(url))
        & (ext.isNull() | ext.isin("html", "htm"))
    )


def resolve_links(anchors: DataFrame, crawls: DataFrame) -> DataFrame:
    """Resolve raw hrefs; rows whose href neither starts with ``/`` nor parses are dropped."""
    return with_resolved(with_crawl(anchors, crawls)).where(F.col("url").isNotNull())


def filter_crawlable(links: DataFrame) -> DataFrame:
    return links.where(crawlable(F.col("url")))


def filter_scope(links: DataFrame) -> DataFrame:
    """Keep links whose text starts with their crawl's scope prefix (plain text)."""
    return links.where(F.col("url").startswith(F.col("scope_prefix")))


def excluded_condition(links: DataFrame, exclusions: DataFrame):
    return (links["crawl_id"] == exclusions["crawl_id"]) & links["url"].startswith(exclusions["prefix"])


def drop_excluded(links: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti join on the crawl with a plain-text prefix condition."""
    ex = lookup_side(exclusions.select("crawl_id", "prefix"))
    return links.join(ex, excluded_condition(links, ex), "left_anti")


def canonicalize_links(links: DataFrame) -> DataFrame:
    return urls.with_canonical_link(links, "url", "url")


def kept_links(anchors: DataFrame, crawls: DataFrame, exclusions: DataFrame) -> DataFrame:
    """All link rules in order, on anchor rows; keeps the anchor's other columns."""
    resolved = resolve_links(anchors, crawls)
    # The scope is the cheaper test, and most links of other sites end there.
    return canonicalize_links(drop_excluded(filter_crawlable(filter_scope(resolved)), exclusions))


def distinct_links(links: DataFrame) -> DataFrame:
    """One row per (task_id, url) with how often it was written and its first position."""
    return links.groupBy("task_id", "url").agg(
        F.count("*").alias("anchors"), F.min("pos").alias("first_pos")
    )


def current_page_links(pages: DataFrame, crawls: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Kept links of each current page (per crawl and URL), before the set is taken.

    The current load of each (crawl_id, url) is found on key columns only; the
    kept links of every loaded row are computed in place and matched to it on
    (crawl_id, src_url), which is also the distribution the final set needs.
    Returns ``crawl_id, src_url, src_fetched_at, url``.
    """
    current = current_versions(pages).where("has_html").select(
        "crawl_id", F.col("url").alias("src_url"), F.col("task_id").alias("_current"),
        F.col("fetched_at").alias("src_fetched_at"),
    )
    links = kept_links(page_anchors(pages), crawls, exclusions)
    return (
        links.join(current, ["crawl_id", "src_url"])
        .where(F.col("task_id") == F.col("_current"))
        .select("crawl_id", "src_url", "src_fetched_at", "url")
    )


def page_links(pages: DataFrame, crawls: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Deduplicated in-scope crawlable links of each current page: ``crawl_id, src_url, url``."""
    return (
        current_page_links(pages, crawls, exclusions)
        .select("crawl_id", "src_url", "url")
        .dropDuplicates(["crawl_id", "src_url", "url"])
    )


def link_outcomes(anchors: DataFrame, crawls: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Each anchor with the first rule that removes it, or ``kept``; every page is read once."""
    resolved = with_resolved(with_crawl(anchors, crawls))
    prefixes = exclusions.groupBy("crawl_id").agg(F.collect_set("prefix").alias("_prefixes"))
    url = F.col("url")
    return resolved.join(lookup_side(prefixes), "crawl_id", "left").withColumn(
        "outcome",
        F.when(url.isNull(), "unresolved")
        .when(~crawlable(url), "not_crawlable")
        .when(~url.startswith(F.col("scope_prefix")), "out_of_scope")
        .when(F.exists("_prefixes", lambda prefix: url.startswith(prefix)), "excluded")
        .otherwise("kept"),
    ).drop("_prefixes")
