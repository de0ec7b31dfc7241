"""Ready-made jobs: each function takes ``(spark, table_dir)`` and returns a DataFrame.

``table_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that must leave outputs behind (seen sets, record tables, quarantines,
crawl rounds) write them under the session's ``spark.checkpoint.dir``.
"""
