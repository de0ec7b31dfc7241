"""Judge URLs by a given rule list and by token combinations mined from labelled pages."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import computed_once
from larder.llm.work import written
from larder.operators.joins import lookup_side

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A mined rule must hold for so many pages of low quality, however many are labelled, and be right this often.
LEAST_PAGES = 10
LEAST_CONFIDENCE = 0.6

LOW_QUALITY = "=low"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest of ``rules`` that fits, else null.

    A rule is (host, path, verdict). It fits its host and all subdomains when the
    path starts with the rule's. The list becomes one expression, so keep it short.
    """
    fits = [
        F.when(
            ((host == at) | host.endswith("." + at)) & path.startswith(start),
            F.struct(F.lit(at + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for at, start, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(url: Column) -> Column:
    """Distinct tokens that tell URLs apart: scheme, host and its parts, path words, ending and query keys.

    Tokens say where they stand. Numbers are one token, as single numbers recur too rarely.
    """
    low = F.lower(url)
    host, path = url_host(url), url_path(low)
    query = F.regexp_extract(low, r"(?s)\?([^#]*)", 1)
    found = F.concat(
        F.array(F.concat(F.lit("scheme:"), F.split_part(low, F.lit("://"), F.lit(1))), F.concat(F.lit("host:"), host)),
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("name:"), x)),
        F.transform(F.split(path, r"[/._-]+"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"^\d+$", "0"))),
        F.transform(F.regexp_extract_all(query, F.lit(r"([^&=]+)(=[^&]*)?"), F.lit(1)), lambda x: F.concat(F.lit("key:"), x)),
    )
    return F.when(
        url.contains("://"), F.array_distinct(F.filter(found, lambda x: ~x.endswith(":")))
    ).otherwise(F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, least_pages: int = LEAST_PAGES, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """``tokens, confidence``: token combinations that mark pages of low quality.

    ``labelled`` has ``url`` and ``quality`` (0 or 1). Spark's FP-growth finds the
    frequent token sets; rules that conclude low quality on ``least_pages`` pages or
    more and surely enough stay, unless a part of their tokens already is a rule at
    least as sure.

    Two things keep the token sets few without losing a rule. Tokens on fewer than
    ``least_pages`` pages of low quality are in no rule. And a host implies its
    parts, which add nothing beside it, so rules with hosts and rules with parts of
    hosts are mined apart.
    """
    known = labelled.where("url is not null and quality is not null")
    pages = written(
        known.select(F.monotonically_increasing_id().alias("page"), (F.col("quality") == 0).alias("low"), url_tokens(F.col("url")).alias("tokens")),
        "url-baskets",
    )
    each = pages.select("page", "low", F.explode("tokens").alias("token"))
    telling = written(each.where("low").groupBy("token").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages).select("token"), "url-tokens")
    baskets = each.join(lookup_side(telling), "token").groupBy("page", "low").agg(F.collect_list("token").alias("tokens"))
    baskets = written(baskets, "url-baskets")
    # FP-growth rounds the share up to whole pages; half a page less keeps it from rounding past the bound.
    support = min(1.0, (least_pages - 0.5) / max(baskets.count(), 1))
    found = []
    for implied in ("name:", "host:"):
        items = F.concat(F.filter("tokens", lambda t, x=implied: ~t.startswith(x)), F.when(F.col("low"), F.array(F.lit(LOW_QUALITY))).otherwise(F.array()))
        model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets.select(items.alias("items")))
        found.append(
            model.associationRules.where(F.col("consequent") == F.array(F.lit(LOW_QUALITY))).select(
                F.array_sort("antecedent").alias("tokens"), "confidence"
            )
        )
    rules = written(found[0].unionByName(found[1]).distinct(), "url-rules")
    # A shorter rule is found through its longest token, which is one of the longer rule's.
    short = rules.select(_longest_token().alias("token"), F.col("tokens").alias("part"), F.col("confidence").alias("surer"))
    wider = rules.withColumn("token", F.explode("tokens")).join(short, "token").where(
        (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("surer") >= F.col("confidence"))
    )
    return written(rules.join(wider.select("tokens").distinct(), "tokens", "left_anti"), "url-rules")


def _longest_token() -> Column:
    return F.array_max(F.transform("tokens", lambda t: F.struct(F.length(t).alias("n"), t.alias("token"))))["token"]


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, tokens, confidence``: the surest mined rule for each distinct URL that fits one.

    Rules are indexed by their longest token, mostly the rarest, so a URL only
    meets rules that share it.
    """
    index = rules.select(_longest_token().alias("token"), "tokens", "confidence")
    own = urls.select("url").where("url is not null").distinct().withColumn("_own", url_tokens(F.col("url")))
    met = own.select("url", "_own", F.explode("_own").alias("token")).join(lookup_side(index), "token")
    best = F.max(F.struct("confidence", "tokens"))
    fits = met.where(F.size(F.array_except("tokens", "_own")) == 0).groupBy("url").agg(best.alias("best"))
    return fits.select("url", "best.tokens", "best.confidence")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, mined, confidence`` for every row of ``pages``.

    ``pages`` has ``page_id`` and ``url``, ``labels`` has ``doc_id`` (a page's id) and
    ``quality``. The given rules decide first; ``rule`` names the one that did.
    Elsewhere a page is blocked if a mined rule fits, shown in ``mined``, and allowed
    if none does. URLs that are null or lack ``://`` have no host and are allowed.
    """
    quality = labels.where("quality is not null").groupBy(F.col("doc_id").alias("page_id")).agg(F.min("quality").alias("quality"))
    mined = mine_rules(pages.select("page_id", "url").join(quality, "page_id"))
    matched = written(match_rules(pages, mined), "url-matches").withColumnRenamed("url", "_url")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    # Every rule reads the host and the path, so both are computed before the rules.
    parts = computed_once(pages.select("page_id", "url", host.alias("host"), path.alias("path")))
    listed = computed_once(parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)))
    return listed.join(lookup_side(matched), F.col("url") == F.col("_url"), "left").select(
        "page_id",
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce(F.col("listed.verdict"), F.when(F.col("tokens").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.array_join("tokens", " ").alias("mined"),
        "confidence",
    )
