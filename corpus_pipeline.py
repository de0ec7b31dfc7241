"""Prepares a training corpus from the ``documents`` table in stages, each written before the next.

Toxic documents go, one document of each group of near copies stays, documents that
copy benchmark items go, sources are repeated or thinned to their target weights, and
the result is ordered and cut into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import contamination, queries, shingle_join, source_mix, toxicity
from larder.llm.work import written
from larder.operators.joins import lookup_side
from larder.sources.tables import table_path

# Documents with this toxicity score or more are rejected.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model trained on the labelled ones does not score as toxic."""
    model = toxicity.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    rejected = toxicity.score_toxicity(docs, model).where(F.col("score") >= TOXIC).select("doc_id").distinct()
    return docs.join(lookup_side(written(rejected, "toxic")), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 80% or more on runs of five words."""
    return shingle_join.keep_one_of_each_group(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of which less than a twentieth is copied from benchmark items."""
    return contamination.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated and thinned so that the sources meet their target weights."""
    return source_mix.mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and slot in 16 shards along a curve over their metadata."""
    return queries.sharded(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("drop contaminated documents", drop_contaminated),
    ("mix sources", mix),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
