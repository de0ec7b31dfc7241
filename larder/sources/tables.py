"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet`` cast to its declared schema.

    Casting by name keeps column pruning and filter pushdown on the scan while
    making the rest of the code independent of physical type drift.
    """
    df = spark.read.parquet(table_path(table_dir, name))
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_declared(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema enforced on the scan itself."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(table_dir, name))
