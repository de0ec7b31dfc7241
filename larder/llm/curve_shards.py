"""Order documents along a Hilbert curve over their metadata and cut the order into shards."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.work import numbered, written
from larder.operators.joins import lookup_side

# Bits per dimension: every dimension is quantised to 64 steps.
BITS = 6


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer cells, one row per point and one column per dimension.

    Points next to each other on the curve differ by one step in one dimension.
    """
    axes = cells.astype(np.int64).T.copy()
    dims = len(axes)
    # From the highest bit down, undo the turns the curve makes inside each half.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(dims):
            upper = (axes[i] >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            axes[i] ^= swap
    # Gray-decode across the dimensions.
    for i in range(1, dims):
        axes[i] ^= axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flip
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((axes[i] >> bit) & 1)
    return index


@F.pandas_udf(T.LongType())
def _curve(x: pd.Series, y: pd.Series, z: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.column_stack([x, y, z])))


def _steps_of_values(rows: DataFrame, column: str) -> DataFrame:
    """``_value, step``: the distinct values of a text column in order, dealt evenly to the steps."""
    values = numbered(rows.select(column).distinct(), [F.col(column).isNull(), F.col(column)], f"steps-{column}")
    n = F.lit(max(values.count(), 1))
    step = F.floor(F.col("position") * F.least(n, F.lit(1 << BITS)) / n)
    return written(values.select(F.col(column).alias("_value"), step.alias("step")), f"steps-{column}")


def _step_of_number(rows: DataFrame, column: str) -> Column:
    """Step of a number between the column's approximate quantiles."""
    cuts = rows.agg(
        F.percentile_approx(column, [i / (1 << BITS) for i in range(1, 1 << BITS)], 10_000).alias("cuts")
    ).first()["cuts"]
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<long>")
    return F.size(F.filter(bounds, lambda c: c < F.col(column)))


def text_bytes(text: Column) -> Column:
    """UTF-8 length of the text plus one for its end; null counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_by_curve(rows: DataFrame, shards: int = 16) -> DataFrame:
    """``rows`` with ``shard`` (from 0), ``slot`` within the shard (from 0) and ``curve`` index.

    ``rows`` needs ``doc_id, source, lang, size`` and ``text_key``, a hash of the
    text; its other columns are carried along, and the columns added here replace
    columns of the same name. Source, language and size are quantised and ordered
    along one Hilbert curve, so each shard covers a small box of all three and
    readers can skip shards by any of them. Shards hold equally many rows, give
    or take one. Equal texts take the place of the one with the smallest id, and
    so lie next to each other whatever their metadata. Nulls sort last.
    """
    rows = rows.drop("curve", "shard", "slot", "position")
    narrow = rows.select("doc_id", "source", "lang", "size", "text_key")
    groups = narrow.groupBy("text_key").agg(
        F.min(F.struct("doc_id", "source", "lang")).alias("_first"), F.count("*").alias("_n")
    ).where("_n > 1").select(F.col("text_key").alias("_key"), "_first")
    placed = rows.join(lookup_side(written(groups, "equal-texts")), F.col("text_key") == F.col("_key"), "left")
    own = F.col("_first").isNull()
    placed = placed.withColumns(
        {
            "_source": F.when(own, F.col("source")).otherwise(F.col("_first.source")),
            "_lang": F.when(own, F.col("lang")).otherwise(F.col("_first.lang")),
        }
    )
    for column, out in (("source", "_x"), ("lang", "_y")):
        side = lookup_side(_steps_of_values(narrow, column)).withColumnRenamed("step", out)
        placed = placed.join(side, F.col(f"_{column}").eqNullSafe(F.col("_value"))).drop("_value")
    placed = placed.withColumn("curve", _curve("_x", "_y", _step_of_number(narrow, "size")))
    ordered = numbered(
        placed.drop("_key", "_first", "_source", "_lang", "_x", "_y"), ["curve", "size", "text_key", "doc_id"], "curve-order"
    )
    n = F.lit(ordered.count())
    shard = F.floor(F.col("position") * shards / n)
    first = F.ceil(shard * n / shards)
    return ordered.select(
        *rows.columns, "curve", shard.cast("int").alias("shard"), (F.col("position") - first).cast("long").alias("slot")
    )
