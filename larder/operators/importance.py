"""Importance of pages by the links that lead to them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import work_dir

# Chance that a reader follows a link instead of jumping to any page of the crawl.
FOLLOW = 0.85
# Steps done between two written states, and the relative change over them that ends the loop.
STEPS = 4
TOLERANCE = 2e-4


def page_importance(links: DataFrame) -> DataFrame:
    """``crawl_id, url, score``: the share of time a random reader spends on each page of its crawl.

    ``links`` has distinct ``crawl_id, src_url, url``; links of a page to itself do
    not count. Readers on a page without links jump to any page, just as readers who
    stop following links do. Both jumps only scale all scores of a crawl alike, so
    the loop passes weight along links alone and the scores are brought to a sum of 1
    at the end. Pages get numbers first, so the loop shuffles numbers, not URLs.
    """
    spark = links.sparkSession
    out = work_dir(spark, "importance")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(out, name))
        return spark.read.parquet(os.path.join(out, name))

    links = kept(links.select("crawl_id", "src_url", "url"), "links")
    found = links.select("crawl_id", F.explode(F.array("src_url", "url")).alias("url")).distinct()
    pages = kept(found.withColumn("id", F.monotonically_increasing_id()), "pages")
    src = pages.select("crawl_id", F.col("url").alias("src_url"), F.col("id").alias("src"))
    edges = links.where("src_url <> url").join(src, ["crawl_id", "src_url"]).join(pages, ["crawl_id", "url"])
    edges = kept(edges.select("src", F.col("id").alias("dst")), "edges")
    shares = edges.groupBy("src").agg((F.lit(FOLLOW) / F.count("*")).alias("share"))
    edges = kept(edges.join(shares, "src"), "shares")

    def step(state: DataFrame) -> DataFrame:
        inflow = edges.join(state.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("weight") * F.col("share")).alias("inflow")
        )
        return pages.select("id").join(inflow, "id", "left").select(
            "id", (F.lit(1.0) + F.coalesce("inflow", F.lit(0.0))).alias("weight")
        )

    state, turn = kept(pages.select("id", F.lit(1.0).alias("weight")), "state-0"), 0
    while True:
        before, turn = state, turn + 1
        for _ in range(STEPS):
            state = step(state)
        state = kept(state, f"state-{turn}")
        grown = state.join(before.select("id", F.col("weight").alias("old")), "id")
        if (grown.agg(F.max((F.col("weight") - F.col("old")) / F.col("weight"))).first()[0] or 0.0) <= TOLERANCE:
            break
    weighed = pages.join(state, "id")
    totals = weighed.groupBy("crawl_id").agg(F.sum("weight").alias("total"))
    return weighed.join(totals, "crawl_id").select("crawl_id", "url", (F.col("weight") / F.col("total")).alias("score"))
