"""Ready-made corpus jobs: each applies one operator to the whole of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    contamination,
    curve_shards,
    language,
    line_dedup,
    page_templates,
    passage_dedup,
    shingle_join,
    source_mix,
    spot_fingerprints,
    toxicity,
    url_rules,
    vector_codes,
)
from larder.llm.work import written
from larder.sources.tables import table_path


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def common_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document, how many lines it has, how many are found in ten documents or more, and a digest of the rest."""
    kept = line_dedup.drop_common_lines(_table(spark, table_dir, "documents"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document, the words that a mix of all sources to their target weights takes from it."""
    copies = source_mix.document_copies(_table(spark, table_dir, "documents"))
    return copies.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def sharded(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size, text_crc32, shard, slot, curve``: 16 shards along a curve over the metadata."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumns(
        {
            "size": curve_shards.text_bytes(F.col("text")),
            "text_crc32": F.crc32(text.cast("binary")),
            "text_key": F.xxhash64(text),
        }
    )
    return curve_shards.shard_by_curve(rows, shards=16).drop("text_key")


def metadata_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards cut from a curve over source, language and size."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, table_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        curve_shards.text_bytes(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    return curve_shards.shard_by_curve(written(rows, "shard-rows"), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def _fold(folds: int):
    """Fold of a document: the checksum of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document by a model trained on two thirds of them; the rest are held out."""
    docs = _table(spark, table_dir, "documents")
    held_out = _fold(3) == 1
    model = toxicity.train(docs.where(~held_out), _table(spark, table_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document by dictionaries taken from four fifths of them; the rest are held out."""
    docs = _table(spark, table_dir, "documents")
    held_out = _fold(5) == 0
    found = language.identify_language(docs, language.language_samples(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 85% or more on runs of four words."""
    return shingle_join.similar_groups(_table(spark, table_dir, "documents"), width=4, percent=85)


def benchmark_overlap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document, the words copied from benchmark items, those items, and whether that contaminates it."""
    found = contamination.benchmark_matches(_table(spark, table_dir, "documents"), _table(spark, table_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
        "longest_words",
        "longest_start",
    )


# Rules for page URLs: host, path and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether to allow or block every page by its URL, by fixed rules first and mined ones otherwise."""
    return url_rules.judge_urls(_table(spark, table_dir, "pages"), _table(spark, table_dir, "labels"), URL_RULES)


def text_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint of every document, and how near an edited copy and the next document come to it."""
    return spot_fingerprints.compare_with_edits(_table(spark, table_dir, "documents"))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices and whatever its site repeats."""
    found = page_templates.extract_main_text(_table(spark, table_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document, the words in passages of 20 words or more that stand earlier, and a digest of the others."""
    kept = passage_dedup.remove_repeated_passages(_table(spark, table_dir, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def vector_compression(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sixteen-part codes of all vectors, and how far they are from the vectors, singly and by label."""
    coded, books = vector_codes.compress_vectors(_table(spark, table_dir, "embeddings"))
    digest = F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    return vector_codes.with_label_errors(coded).select("vec_id", "code", "error", "label_error", digest)
