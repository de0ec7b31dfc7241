"""larder: turn stored web pages of scoped recipe-site crawls into tables with Spark.

The package crawls sites over a page store (breadth first, within a URL scope,
exclusions and a page limit), builds and deduplicates link tables, extracts
nested recipe records from HTML, and reports stage latencies from the
pipeline's event log. Every job is a function from DataFrames to DataFrames;
``larder.plans`` holds the ready-made jobs that read a folder of Parquet tables.
"""

__all__ = ["schemas", "profiles", "session"]
