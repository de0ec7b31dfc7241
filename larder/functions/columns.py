"""Plan shaping for long column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Pass every column through a one-row generator, so later steps read the computed values.

    Catalyst inlines a column's defining expression into the projections and
    filters that use it. When the use sits inside a lambda (evaluated once per
    array element) or a pushed-down filter, the expression is then evaluated
    many times per row and the plan grows with every step. A generator is a
    boundary that neither inlining nor filter pushdown crosses.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
