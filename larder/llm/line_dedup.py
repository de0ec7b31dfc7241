"""Drop lines that many documents share, such as menus, notices and licence text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.work import written
from larder.operators.joins import lookup_side

# White space stripped from both ends of a line before it is compared.
BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """64-bit hash of a line without outer white space and with A-Z lower-cased; null for a blank line."""
    key = F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())
    return F.when(key != "", F.xxhash64(key))


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text`` without the lines found in ``min_documents`` documents or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is one empty line. Blank lines are never dropped. Every row counts
    as a document of its own, also when rows repeat.

    Only line hashes are exploded and counted. The hashes to drop come back as a
    set per document, so texts move between executors only when those sets are
    too many to broadcast.
    """
    texts = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    keys = texts.select(
        "doc_id", F.explode(F.array_distinct(F.transform("lines", line_key))).alias("key")
    ).where("key is not null")
    common = written(
        keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("key"),
        "common-lines",
    )
    per_document = written(
        keys.join(lookup_side(common), "key").groupBy("doc_id").agg(F.collect_set("key").alias("drop_keys")),
        "common-line-sets",
    )
    kept = F.when(F.col("drop_keys").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.coalesce(F.array_contains(F.col("drop_keys"), line_key(line)), F.lit(False)))
    )
    return (
        texts.join(lookup_side(per_document), "doc_id", "left")
        .select("doc_id", "lines", kept.alias("kept"))
        .select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.array_join("kept", "\n").alias("kept_text"),
        )
    )
