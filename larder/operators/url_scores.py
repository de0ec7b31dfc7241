"""How likely a URL is to give a recipe, judged by its text and what other crawls found.

A URL's features are the words of its path, the form of its last part and its depth. The
counts of every feature are added up over all crawls once; a crawl's model is those totals
less its own counts. So each crawl, also one of a site never seen before, is scored by the
others alone, at the cost of one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import urls
from larder.operators.joins import lookup_side

# A feature counts for little until about this many URLs of other crawls had it.
CAUTION = 4.0


def url_features(url: Column) -> Column:
    """Distinct features of a URL's path, as short texts."""
    path = F.lower(F.coalesce(F.try_url_decode(urls.url_path(url)), urls.url_path(url)))
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    last = F.coalesce(F.try_element_at(parts, F.lit(-1)), F.lit(""))
    folders = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    words = lambda text, mark: F.transform(F.filter(F.split(text, r"[^\p{L}]+"), lambda w: w != ""), lambda w: F.concat(F.lit(mark), w))
    shape = F.regexp_replace(F.regexp_replace(last, r"\p{L}+", "a"), "[0-9]+", "0")
    return F.array_distinct(
        F.concat(words(last, "in:"), words(F.array_join(folders, "/"), "under:"), F.array(
            F.concat(F.lit("form:"), shape), F.concat(F.lit("depth:"), F.size(parts).cast("string"))
        ))
    )


def score_urls(known: DataFrame) -> DataFrame:
    """``crawl_id, url, is_recipe, score`` for every row of ``known``, which has the first three.

    ``score`` is from 0 to 1 and null if there is no other crawl. Features that no other
    crawl has say nothing. Equal rows are scored alike.
    """
    count = [F.count("*").alias("n"), F.sum(F.col("is_recipe").cast("long")).alias("hits")]
    crawls = known.groupBy("crawl_id").agg(*count)
    all_n, all_hits = (total or 0 for total in crawls.agg(F.sum("n"), F.sum("hits")).first())
    # One row per crawl: the share of recipes among the other crawls' URLs.
    base = crawls.where(F.col("n") < all_n).select(
        "crawl_id", ((all_hits - F.col("hits") + 1) / (all_n - F.col("n") + 2)).alias("rate")
    )
    features = known.select("crawl_id", "url", "is_recipe", F.explode(url_features(F.col("url"))).alias("feature"))
    own = features.groupBy("crawl_id", "feature").agg(*count)
    total = own.groupBy("feature").agg(F.sum("n").alias("all_n"), F.sum("hits").alias("all_hits"))
    hits = F.col("all_hits") - F.col("hits")
    misses = F.col("all_n") - F.col("n") - hits
    odds = (hits + CAUTION * F.col("rate")) / (misses + CAUTION * (1 - F.col("rate")))
    weights = own.join(total, "feature").join(lookup_side(base), "crawl_id").select(
        "crawl_id", "feature", F.log(odds * (1 - F.col("rate")) / F.col("rate")).alias("weight")
    )
    summed = features.select("crawl_id", "url", "feature").distinct().join(weights, ["crawl_id", "feature"]).groupBy("crawl_id", "url").agg(F.sum("weight").alias("weight"))
    scored = known.join(summed, ["crawl_id", "url"], "left").join(lookup_side(base), "crawl_id", "left")
    chance = 1 / (1 + (1 - F.col("rate")) / F.col("rate") * F.exp(-F.coalesce("weight", F.lit(0.0))))
    return scored.select("crawl_id", "url", "is_recipe", F.round(chance, 9).alias("score"))
