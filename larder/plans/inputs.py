"""The cleaned inputs every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import frontier
from larder.sources.tables import read_table


def pages(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "fetched_pages")


def crawl_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "crawl_requests")


def seeds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Seed frontier rows: crawl_id, url, scope_prefix, depth, issue_id, page_limit."""
    return frontier.seed_frontier(crawl_requests(spark, table_dir))


def exclusions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned exclusion prefixes: crawl_id, prefix."""
    return frontier.prepare_exclusions(read_table(spark, table_dir, "crawl_exclusions"))


def stage_events(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "stage_events")


def seen_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "seen_urls")


def limit_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "limit_changes")


def responses(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "raw_responses")
