"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated size, in bytes, of a lookup side sent to every executor.
BROADCAST_BYTES = 32 << 20

# What a row and a fixed-width field take in a hashed lookup table.
ROW_BYTES = 32
FIELD_BYTES = 8


def estimated_bytes(df: DataFrame) -> int:
    """Size of ``df`` as a lookup table: its row count and the real lengths of its strings and arrays."""
    width = F.lit(ROW_BYTES + FIELD_BYTES * len(df.columns)).cast("long")
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            width = width + F.coalesce(F.octet_length(f"`{field.name}`"), F.lit(0))
        elif isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, (T.StringType, T.BinaryType)):
            lengths = F.transform(f"`{field.name}`", lambda x: F.coalesce(F.octet_length(x), F.lit(0)) + 2 * FIELD_BYTES)
            width = width + F.coalesce(F.aggregate(lengths, F.lit(0), lambda a, b: a + b), F.lit(0))
        elif isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            width = width + F.coalesce(F.octet_length(F.to_json(f"`{field.name}`")), F.lit(0))
        elif isinstance(field.dataType, T.ArrayType):
            width = width + 2 * FIELD_BYTES * F.greatest(F.size(f"`{field.name}`"), F.lit(0))
    return df.agg(F.sum(width)).first()[0] or 0


def lookup_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` when its size is proven small, else leave it to a shuffle join.

    Above the bound the join falls back to a sort-merge join on its equality keys,
    where adaptive execution splits skewed partitions. ``df`` is read once more for
    the check, so pass a table that is cheap to read.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
