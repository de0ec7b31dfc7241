"""What excluding a folder would spare a crawl, and which recipes it would cost."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup_side
from larder.session import work_dir

# Stands among a page's folders to say that the page was reached.
REACHED = -1


def folders_of(admitted: DataFrame, seeds: DataFrame) -> DataFrame:
    """``crawl_id, folder``: every beginning of an admitted url before a ``/`` that goes beyond the crawl's seed."""
    parts = F.size(F.split("url", "/")) - 1
    cut = F.explode(F.transform(F.sequence(F.lit(1), parts), lambda i: F.call_function("substring_index", F.col("url"), F.lit("/"), i)))
    roots = lookup_side(seeds.select("crawl_id", F.col("url").alias("seed")))
    return (
        admitted.where(parts > 0).select("crawl_id", cut.alias("folder")).distinct().join(roots, "crawl_id")
        .where(F.col("folder").startswith(F.col("seed")) & (F.col("folder") != F.col("seed")) & ~F.col("folder").endswith("/"))
        .select("crawl_id", "folder")
    )


def matching_prefixes(urls: DataFrame, prefixes: DataFrame, text: str) -> DataFrame:
    """``urls`` joined with all rows of ``prefixes`` whose ``text`` begins their url, within each crawl.

    Each url is cut at the lengths that its crawl's prefixes have, and the pieces are
    joined as equal text, so the work doesn't grow with the number of prefixes.
    """
    lengths = prefixes.groupBy("crawl_id").agg(F.collect_set(F.length(text)).alias("_lengths"))
    cut = urls.join(lookup_side(lengths), "crawl_id").withColumn("_length", F.explode("_lengths")).where(
        F.col("_length") <= F.length("url")
    )
    pieces = cut.withColumn(text, F.substring(F.col("url"), F.lit(1), F.col("_length"))).drop("_lengths", "_length")
    return pieces.join(prefixes, ["crawl_id", text])


def exclusion_savings(admitted: DataFrame, links: DataFrame, seeds: DataFrame, recipes: DataFrame) -> DataFrame:
    """``crawl_id, folder, pages_saved, recipes_lost, pages_left, recipes_left`` for each folder of each crawl.

    ``admitted`` has the ``crawl_id, url`` of an unlimited crawl, ``links`` its kept
    ``crawl_id, src_url, url``, ``recipes`` the ``url`` of all pages that give a recipe.

    A folder spares a page if the page lies in it or if it spares every page that links
    there. All folders are followed at once, from the seeds on: a round counts for each
    page how many linking pages were reached and how many of those each folder spares.
    Pages reached later can only take folders away, and the rounds end when none is.
    """
    spark = admitted.sparkSession
    out = work_dir(spark, "exclusion-savings")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(out, name))
        return spark.read.parquet(os.path.join(out, name))

    pages = kept(admitted.select("crawl_id", "url").withColumn("page", F.monotonically_increasing_id()), "pages")
    folders = kept(folders_of(pages, seeds).withColumn("id", F.monotonically_increasing_id()), "folders")
    inside = kept(matching_prefixes(pages, folders, "folder").select("page", "id"), "inside")
    starts = pages.join(lookup_side(seeds.select("crawl_id", "url")), ["crawl_id", "url"], "left_semi").select("page")
    starts = kept(starts.withColumn("id", F.lit(REACHED).cast("long")), "starts")
    source = pages.select("crawl_id", F.col("url").alias("src_url"), F.col("page").alias("source"))
    edges = links.select("crawl_id", "src_url", "url").distinct().join(source, ["crawl_id", "src_url"]).join(pages, ["crawl_id", "url"])
    edges = kept(edges.join(starts, "page", "left_anti").select("source", "page"), "edges")

    state, before, turn = starts, None, 0
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("page", "id").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, turn = now, turn + 1
        spared = edges.join(state.withColumnRenamed("page", "source"), "source").groupBy("page", "id").agg(F.count("*").alias("n"))
        spared = kept(spared, f"counts-{turn}")
        reached = spared.where(F.col("id") == REACHED).select("page", F.col("n").alias("all"))
        by_all = spared.join(reached, "page").where("n = all").select("page", "id")
        own = inside.join(reached, "page", "left_semi")
        state = kept(by_all.unionByName(own).distinct().unionByName(starts), f"state-{turn}")

    with_recipe = pages.join(recipes.select("url", F.lit(1).alias("recipe")).distinct(), "url", "left")
    with_recipe = kept(with_recipe.select("crawl_id", "page", F.coalesce("recipe", F.lit(0)).alias("recipe")), "recipes")
    totals = with_recipe.groupBy("crawl_id").agg(F.count("*").alias("pages"), F.sum("recipe").alias("recipes"))
    saved = state.where(F.col("id") != REACHED).join(with_recipe, "page").groupBy("crawl_id", "id").agg(
        F.count("*").alias("pages_saved"), F.sum("recipe").alias("recipes_lost")
    )
    return saved.join(folders, ["crawl_id", "id"]).join(totals, "crawl_id").select(
        "crawl_id", "folder", "pages_saved", "recipes_lost",
        (F.col("pages") - F.col("pages_saved")).alias("pages_left"),
        (F.col("recipes") - F.col("recipes_lost")).alias("recipes_left"),
    )
