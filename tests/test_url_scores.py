"""URL scores rank recipes first, and a crawl's own pages leave its scores alone."""

import os

import pytest
from pyspark.sql import functions as F

from larder.operators.url_scores import score_urls
from larder.plans import extraction_jobs, inputs


def ranked_rightly(rows):
    """Share of pairs of a recipe and another page in which the recipe has the higher score; ties count half."""
    order = sorted(rows, key=lambda r: r.score)
    ranks, i = {}, 0
    while i < len(order):
        j = i
        while j < len(order) and order[j].score == order[i].score:
            j += 1
        ranks.update({id(r): (i + j + 1) / 2 for r in order[i:j]})
        i = j
    hits = [ranks[id(r)] for r in order if r.is_recipe]
    misses = len(order) - len(hits)
    return (sum(hits) - len(hits) * (len(hits) + 1) / 2) / (len(hits) * misses)


@pytest.fixture(scope="module")
def known(spark, sf01):
    rows = extraction_jobs.recipe_url_scores(spark, sf01).collect()
    return spark.createDataFrame(rows, "crawl_id long, url string, is_recipe boolean, score double")


def test_recipes_rank_first(spark, sf01, known):
    rows = known.collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert ranked_rightly(rows) >= 0.8
    assert len(rows) == inputs.pages(spark, sf01).select("crawl_id", "url").distinct().count()


def test_own_pages_do_not_count(known):
    crawl = known.first().crawl_id
    scores = lambda df: {r.url: r.score for r in score_urls(df).where(F.col("crawl_id") == crawl).collect()}
    changed = known.withColumn("is_recipe", F.when(F.col("crawl_id") == crawl, ~F.col("is_recipe")).otherwise(F.col("is_recipe")))
    assert scores(known) == scores(changed)


def test_a_single_crawl_has_no_scores(known):
    crawl = known.first().crawl_id
    assert {r.score for r in score_urls(known.where(F.col("crawl_id") == crawl)).collect()} == {None}
    assert score_urls(known.limit(0)).count() == 0


def test_odd_tables(spark, odd):
    pages = inputs.pages(spark, odd).select("crawl_id", "url").distinct()
    assert os.path.isdir(odd) and extraction_jobs.recipe_url_scores(spark, odd).count() == pages.count()
