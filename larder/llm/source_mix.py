"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.work import numbered, written
from larder.operators.joins import lookup_side

# Weights dealt to the sources in code-point order, starting over after the last.
WEIGHTS = (5, 2, 1)
# No source is taken more often than this, so no document is either.
MOST_REPEATS = 3
# Sets of random draws tried per source; the one that comes nearest to the target is kept.
DRAWS = 32

WORD = r"[^ \t-\r]+"


def text_size(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target``: each source's share of the total size by weight.

    ``sources`` has one row per ``source`` with its ``source_size``. A target stops
    at ``most_repeats`` times its source's size; what is over goes to the other
    sources by weight until none is above. Each pass is one aggregate that raises
    the size per unit of weight, and the passes end when no further source is full.
    """
    ordered = numbered(sources, [F.col("source").isNull(), F.col("source")], "mix-sources")
    dealt = ordered.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most_repeats).alias("most"),
    )
    per_weight, full = 0.0, -1
    while True:
        is_full = F.col("most") <= F.col("weight") * F.lit(per_weight)
        row = dealt.agg(
            F.sum("source_size").alias("total"),
            F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0)).alias("open"),
            F.count(F.when(is_full, 1)).alias("full"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, per_weight = row["full"], (row["total"] - row["fixed"]) / row["open"]
    return dealt.select(
        "source",
        "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.lit(per_weight)).alias("target"),
    )


def _copies(rate: Column, doc_id: Column, draw: int | Column) -> Column:
    """The whole part of ``rate``, plus one copy with the probability of its fraction, seeded by the id."""
    chance = F.xxhash64(doc_id, F.lit(draw)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def document_copies(docs: DataFrame, weights: tuple = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often the mix takes each document.

    ``docs`` needs ``doc_id, text, source``; other columns are ignored, and rows
    with an equal id share their draw. A null source is a source of its own. A
    source's repetition rate is its target over its size. Each source keeps, of
    several seeded sets of draws, the one whose words come nearest to its target,
    so small sources with a few long documents are met too. Reruns agree.
    """
    sizes = written(docs.select("doc_id", "source", text_size(F.col("text")).alias("size")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sources, weights, most_repeats), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = targets.withColumn("rate", F.least(rate, F.lit(float(most_repeats))))
    side = lookup_side(rated).withColumnRenamed("source", "_source")
    joined = sizes.join(side, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    taken = joined.groupBy("source").agg(
        F.first("target").alias("target"),
        *[F.sum(F.col("size") * _copies(F.col("rate"), F.col("doc_id"), k)).alias(f"t{k}") for k in range(DRAWS)],
    )
    misses = F.array(*[F.struct(F.abs(F.col(f"t{k}") - F.col("target")).alias("miss"), F.lit(k).alias("draw")) for k in range(DRAWS)])
    draws = written(taken.select(F.col("source").alias("_source"), F.array_min(misses)["draw"].alias("draw")), "mix-draws")
    return joined.join(lookup_side(draws), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", _copies(F.col("rate"), F.col("doc_id"), F.col("draw")).alias("copies")
    )


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; the columns stay as they are.

    An id may stand under several sources, or be null: each row is taken at its own source's rate.
    """
    copies = written(document_copies(docs, weights, most_repeats).select("doc_id", "source", "copies").distinct(), "mix-copies")
    side = lookup_side(copies.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies")))
    picked = docs.join(side, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")))
    return picked.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))).select(docs.columns)
