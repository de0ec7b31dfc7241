"""Recipe record sinks: a folder of Parquet or JSON-lines files, written idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schemas import RECIPE, RECIPE_COLUMNS

FORMATS = ("parquet", "json")


def write_recipes(recipes: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Replace ``folder`` with ``recipes`` in ``fmt``; writing the same input twice leaves one copy.

    JSON keeps explicit nulls, so a missing image reads back as null rather
    than as an absent field.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    writer = recipes.select(*RECIPE_COLUMNS).write.mode("overwrite")
    if fmt == "json":
        writer.option("ignoreNullFields", False).json(folder)
    else:
        writer.parquet(folder)


def read_recipes(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Read a recipe folder back with the record schema."""
    reader = spark.read.schema(RECIPE)
    df = reader.json(folder) if fmt == "json" else reader.parquet(folder)
    return df.select(*[F.col(c) for c in RECIPE_COLUMNS])
