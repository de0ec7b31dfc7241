"""Parsing pages takes no more memory for a large store than for a small one."""

import gc

import pyarrow as pa
from pyspark.sql import functions as F

from larder.functions import html_tree
from larder.operators import pagestore
from larder.session import PAGE_BATCH_BYTES


def test_workers_get_few_large_pages_at_a_time(spark):
    @F.arrow_udf("long")
    def together(bodies: pa.Array) -> pa.Array:
        return pa.array([len(bodies)] * len(bodies))

    pages = spark.range(0, 4_000, 1, 1).select(F.col("id").alias("task_id"), F.repeat(F.lit("x"), 20_000).alias("html"))
    most = pagestore.spread_for_parsing(pages).coalesce(1).select(together("html").alias("n")).agg(F.max("n")).first()[0]
    assert most * 20_000 <= 1.1 * PAGE_BATCH_BYTES


def test_a_parsed_page_leaves_nothing_to_collect():
    page = "<html><body>" + "<div><p>soup<b>hot</b></p></div>" * 50 + "</body></html>"
    gc.collect()
    gc.disable()
    try:
        html_tree.page_nodes(page, (), True)
        assert gc.collect() < 50
    finally:
        gc.enable()
