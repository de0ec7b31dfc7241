"""Exact Jaccard self-join of documents on word shingles, returned as connected groups.

The join runs in three steps.

1. **Tiles.** Documents are banded by the size of their shingle set. Two sets that
   are similar enough lie in the same or neighbouring bands and differ in at most
   ``d`` shingles, a number fixed by the band. Each set is cut by hash value into
   more than ``d`` parts, so at least one part is equal in both. Sets that share a
   part of a band meet in a bucket, and a large bucket is cut into tiles of bounded
   size.
2. **Bitmaps.** Within a tile, every set has a bitmap in which a bit tells whether
   an odd number of shingles fell on it. Two sets differ in at least as many
   shingles as their bitmaps differ in bits, which bounds their overlap from above.
3. **Exact check.** Pairs that pass are intersected as sorted arrays. A pair that
   earlier links already connect is skipped, so a group of copies costs about one
   check per document and never yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tokens import NOT_BLANK, mix, shingle_hashes, text_groups, word_hashes
from larder.llm.work import connected_groups, written, written_meanwhile
from larder.operators.joins import lookup_side

# Shingles of one side of a tile: 8 MB of sorted arrays.
TILE_SHINGLES = 1_000_000
# Documents of one side of a tile: bounds its table of bit counts.
TILE_DOCUMENTS = 4_000
BITMAP_WORDS = 32


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, bounds in text_groups(texts):
        words, at = word_hashes(data, bounds, NOT_BLANK)
        for i in range(len(bounds) - 1):
            yield np.unique(shingle_hashes(words[at[i] : at[i + 1]], width))


@lru_cache(maxsize=4096)
def _cuts(parts: int) -> np.ndarray:
    """Hash values at which a set is cut into ``parts`` equal ranges."""
    return np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the parts of one set; sets with a Jaccard of ``percent`` or more share at least one.

    A band ``b`` holds sizes from ``r**b`` up to ``r**(b+1)``, where ``r`` is the
    largest size ratio of a similar pair, so partners are at most one band apart and
    each set is cut for its own band and the one below. Empty parts say nothing and
    are left out as long as the others outnumber the possible differences.

    Small sets are treated apart. The smallest are similar to equal ones only, so the set
    as a whole is their key. The next ones may lack a single shingle of their partner, so
    the set without each of its shingles is a key as well.
    """
    n, one_apart = len(hashes), []
    if 100 * (n - 1) < percent * (n + 1):
        values = mix(hashes ^ np.uint64(percent))
        whole = 100 * n < percent * (n + 1)
        one_apart = [mix(values.sum() - np.append(values[: 0 if whole else n], np.uint64(0)) + np.uint64(1))]
        if 100 * n < percent * (n + 2):
            return one_apart[0]
    keep = percent / 100
    band = int(np.floor(np.log(len(hashes)) / -np.log(keep) + 1e-9))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(percent)))])
    out = one_apart
    for b in (band, band - 1):
        differences = int((1 - keep) / keep * (1 / keep) ** (b + 1) + 1e-6) + 1
        parts = differences + differences // 5 + 3
        ends = np.concatenate([[0], np.searchsorted(hashes, _cuts(parts)), [len(hashes)]])
        filled = ends[1:] > ends[:-1]
        keys = mix((sums[ends[1:]] - sums[ends[:-1]]) + mix(np.uint64((b + 8) << 32) + np.arange(parts, dtype=np.uint64)))
        out.append(keys[filled] if filled.sum() > differences else keys)
    return np.concatenate(out)


def _profiles(width: int, percent: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("parts", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies in one task give their parts once
        for batch in batches:
            sizes, ids, parts = [], [], []
            for hashes in _sets(batch.column("text"), width):
                key = int(np.bitwise_xor.reduce(mix(hashes + np.uint64(1)), initial=np.uint64(len(hashes))).view(np.int64))
                sizes.append(len(hashes))
                ids.append(key)
                new = len(hashes) > 0 and key not in seen
                seen.add(key)
                parts.append(part_keys(hashes, percent).view(np.int64) if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
                schema=schema,
            )

    return run


def _hash_arrays(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, data, bounds in text_groups(batch.column("text")):
                words, at = word_hashes(data, bounds, NOT_BLANK)
                sets = [np.unique(shingle_hashes(words[a:b], width)).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set_id").slice(row, len(sets)), pa.array(sets, pa.binary())], names=["set_id", "hashes"]
                )
                row += len(sets)

    return run


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    odd = np.bincount((hashes % np.uint64(64 * BITMAP_WORDS)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def links_in_tile(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile: between its two sides, or within one if there is no second."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sides, sets = ids[order], sides[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.stack([_bitmap(s) for s in sets])
    within = sides.min() == sides.max()
    group = np.arange(len(sets))
    links = []
    for i in range(1, len(sets)):
        low = int(np.searchsorted(sizes, sizes[i] * percent / 100 - 1e-6))
        if low >= i:
            continue
        differ = np.bitwise_count(bitmaps[low:i] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        both = sizes[low:i] + sizes[i]
        # An overlap of x means a union of both - x, and x is at most (both - differ) / 2.
        open_ = 100 * (both - differ) >= percent * (both + differ)
        if not within:
            open_ &= sides[low:i] != sides[i]
        for j in np.flatnonzero(open_)[::-1] + low:
            if group[j] == group[i]:
                continue
            merged = np.concatenate([sets[j], sets[i]])
            merged.sort()
            overlap = int((merged[1:] == merged[:-1]).sum())
            if 100 * overlap >= percent * (len(merged) - overlap):
                links.append((int(ids[j]), int(ids[i])))
                group[group == group[i]] = group[j]
    return links


def _tile_links(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(h, dtype=np.uint64) for h in rows["hashes"]]
        found = links_in_tile(rows["set_id"].to_numpy(), rows["side"].to_numpy(), sets, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents grouped by links of similar shingle sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text's set
    holds its distinct runs of ``width`` words, lower-cased in A-Z and split at white
    space; a shorter text is one run. Two documents link when their sets have a
    Jaccard similarity of ``percent`` or more, and ``component_id`` is the smallest
    ``doc_id`` reachable by links. Texts that are null or have no word link with
    nothing. Rows that repeat an id count as documents that share it.

    Sets are compared by 64-bit hashes. Documents with equal sets are one entry
    throughout, however many there are.
    """
    found = docs.select("doc_id", "text").mapInArrow(
        _profiles(width, percent), "doc_id long, n_shingles long, set_id long, parts array<long>"
    )
    # The parts take as much room as the texts, and only the buckets are made of them.
    with written_meanwhile(found, "shingle-parts") as found:
        profiles = written(found.drop("parts"), "shingle-profiles")
        by_part = Window.partitionBy("part").orderBy("set_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        met = (
            found.select("set_id", "n_shingles", F.explode("parts").alias("part"))
            .withColumn("bucket", F.first("set_id").over(by_part))
            .where("bucket <> set_id")
            .select("bucket", "set_id", "n_shingles")
            .distinct()
        )
        met = written(met, "shingle-buckets")
    owners = met.select("bucket").distinct().join(
        profiles.where("n_shingles > 0").select(F.col("set_id").alias("bucket"), "n_shingles").distinct(), "bucket"
    )
    members = met.unionByName(owners.select("bucket", F.col("bucket").alias("set_id"), "n_shingles"))
    by_size = Window.partitionBy("bucket").orderBy("n_shingles", "set_id").rowsBetween(Window.unboundedPreceding, -1)
    block = F.greatest(
        F.floor(F.coalesce(F.sum("n_shingles").over(by_size), F.lit(0)) / TILE_SHINGLES),
        F.floor(F.count("*").over(by_size) / TILE_DOCUMENTS),
    )
    members = written(members.withColumn("block", block), "shingle-members")
    # Blocks are in order of size, so a block only meets those whose sizes are close enough.
    blocks = written(
        members.groupBy("bucket", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")),
        "shingle-blocks",
    )
    other = blocks.select("bucket", F.col("block").alias("block2"), F.col("least").alias("least2"))
    tiles = blocks.join(other, "bucket").where(
        (F.col("block") <= F.col("block2")) & (F.col("least2") * percent <= F.col("most") * 100)
    )
    sides = tiles.select("bucket", "block", "block2", F.explode(F.array_distinct(F.array("block", "block2"))).alias("side"))
    placed = members.withColumnRenamed("block", "side").join(lookup_side(written(sides, "shingle-tiles")), ["bucket", "side"])

    first = written(profiles.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "shingle-sets")
    needed = first.join(members.select("set_id").distinct(), "set_id").select(F.col("first_id").alias("doc_id"), "set_id")
    texts = docs.select("doc_id", "text").join(lookup_side(written(needed, "shingle-needed")), "doc_id")
    hashes = texts.select("set_id", "text").mapInArrow(_hash_arrays(width), "set_id long, hashes binary")
    links = (
        placed.select("bucket", "block", "block2", "side", "set_id")
        .join(hashes, "set_id")
        .groupBy("bucket", "block", "block2")
        .applyInPandas(_tile_links(percent), "a long, b long")
    )
    links = written(links, "shingle-links")

    # From sets to documents: a set stands for its smallest document.
    named = first.select("set_id", "first_id")
    edges = links.join(named.toDF("a", "x"), "a").join(named.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    groups = connected_groups(edges, "shingle-groups")
    resolved = first.join(lookup_side(written(groups, "shingle-groups")), F.col("first_id") == F.col("id"), "left").where(
        "n > 1 or group_id is not null"
    )
    labels = written(resolved.select("set_id", F.coalesce("group_id", "first_id").alias("label")), "shingle-labels")
    return profiles.select("doc_id", "n_shingles", "set_id").join(lookup_side(labels), "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("label", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the document with the smallest id stays."""
    groups = written(similar_groups(docs, width, percent), "shingle-result")
    gone = written(groups.where("component_id <> doc_id").select("doc_id").distinct(), "shingle-gone")
    return docs.join(lookup_side(gone), "doc_id", "left_anti").select(docs.columns)
