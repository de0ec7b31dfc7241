"""Shared steps of the corpus operators: written tables, exact positions and connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import lookup_side
from larder.session import remove_folder, work_dir

# Spark's setting to delete a query's shuffle files when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark's setting for the bytes of rows handed to a Python worker at a time, and how many
# are: a worker and its executor hold several copies of them.
BATCH, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps reread the files instead of recomputing ``df``, also after an
    executor is lost. What was shuffled for them is deleted right away.
    """
    return _written_to(df, work_dir(df.sparkSession, name))


@contextmanager
def written_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as by :func:`written`, but only until the block ends: for large tables that few steps read.

    What is made of it must be written within the block.
    """
    path = work_dir(df.sparkSession, name)
    try:
        yield _written_to(df, path)
    finally:
        remove_folder(df.sparkSession, path)


def _written_to(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = {CLEAN_UP: conf.get(CLEAN_UP, "false"), BATCH: conf.getAll.get(BATCH)}
    conf.set(CLEAN_UP, "true")
    conf.set(BATCH, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list, name: str, out: str = "position") -> DataFrame:
    """``df`` with the exact 0-based position of every row in the order of ``order``.

    Rows are range-partitioned and sorted, so no task sees more than its range.
    They are written with their number within the task; the row counts of the
    tasks, one small row each, then give every task its offset.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    kept = written(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn(
            "_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        ),
        name,
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = kept.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    return (
        kept.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_before") + F.col("_row"))
        .drop("_part", "_row", "_before")
    )


def connected_groups(links: DataFrame, name: str) -> DataFrame:
    """``id, group_id``: for every id of ``links`` (columns ``a``, ``b``) the smallest id it reaches.

    A round first hangs the larger neighbours of every id on the smallest id next
    to it, then does the same with the smaller neighbours, which at least halves
    long chains. The rounds end when every id hangs on the smallest of its group.
    Only minima are gathered per id, and every round is written, so a lost
    executor costs one round at most.
    """
    state, before = written(_smaller_first(links), name), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        up = lookup_side(written(_lowest(state), name))
        large = written(
            _smaller_first(state.join(up, F.col("a") == F.col("id"), "left").select(F.coalesce("m", "a").alias("a"), "b")),
            name,
        )
        lowest = written(_lowest(large), name)
        small = large.join(lookup_side(lowest), F.col("b") == F.col("id")).select("m", F.col("a").alias("b"))
        state = written(
            _smaller_first(small.unionByName(lowest.select("m", F.col("id").alias("b"))).withColumnRenamed("m", "a")), name
        )
    return state.select(F.col("b").alias("id"), F.col("a").alias("group_id")).unionByName(
        state.select(F.col("a").alias("id"), F.col("a").alias("group_id")).distinct()
    )


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("m"))


def _smaller_first(links: DataFrame) -> DataFrame:
    return (
        links.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
