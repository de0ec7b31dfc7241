"""Find passages of benchmark items in documents with suffix arrays, and remove affected documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tokens import WORD_CHARACTER, shingle_hashes, text_groups, word_hashes
from larder.llm.work import written
from larder.operators.joins import ROW_BYTES, estimated_bytes, lookup_side

# Consecutive words of an item that count as a copy of it.
WINDOW = 13
# Text covered by one suffix array; a longer document gets an array of its own.
SHARD_BYTES = 2 << 20
# Benchmark text searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20

# Stands after each document, so that no match runs from one into the next.
END = np.uint64(0)


class Windows(NamedTuple):
    """The distinct windows of benchmark items.

    ``words`` holds the word hashes of all items, each followed by ``END``; a window
    is ``lengths[w]`` words from ``starts[w]``. Its items are
    ``items[owners[bounds[w]:bounds[w + 1]]]``.
    """

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    items: list[str]


def item_windows(ids: list, texts: list[str | None], width: int = WINDOW) -> Windows:
    """All windows of ``width`` words of the items; a shorter item is one window, one without words none."""
    words, starts, lengths, keys, owners, at = [], [], [], [], [], 0
    names = sorted({str(i) for i in ids})
    number = {name: n for n, name in enumerate(names)}
    row = 0
    for _, data, bounds in text_groups(pa.array(texts, pa.string())):
        hashes, ends = word_hashes(data, bounds, WORD_CHARACTER)
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            item = hashes[a:b]
            key = shingle_hashes(item, width)
            keys.append(key)
            starts.append(at + np.arange(len(key)))
            lengths.append(np.full(len(key), min(width, len(item))))
            owners.append(np.full(len(key), number[str(ids[row])]))
            words += [item, np.array([END])]
            at += len(item) + 1
            row += 1
    if not at:
        return Windows(np.array([END]), *[np.empty(0, np.int64)] * 2, np.zeros(1, np.int64), np.empty(0, np.int64), names)
    keys, starts, lengths, owners = map(np.concatenate, (keys, starts, lengths, owners))
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    pairs = np.unique(which * len(names) + owners)
    bounds = np.searchsorted(pairs // len(names), np.arange(len(first) + 1))
    return Windows(np.concatenate(words), starts[first], lengths[first], bounds, pairs % len(names), names)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` in the order of the first ``depth`` or more values from there on.

    Groups of equal beginnings double their length each round and only groups that
    still tie are sorted again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.ones(n, bool)
    new[1:] = words[order][1:] != words[order][:-1]
    group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = group
    length = 1
    while length < depth:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        at = order[tied]
        after = np.where(at + length < n, rank[np.minimum(at + length, n - 1)] + 1, 0)
        key = group[tied] * (n + 1) + after
        within = np.argsort(key, kind="stable")
        key, order[tied] = key[within], at[within]
        new[tied] = np.append(True, key[1:] != key[:-1])
        group[tied] = tied[np.maximum.accumulate(np.where(new[tied], np.arange(len(tied)), 0))]
        rank[order[tied]] = group[tied]
        length *= 2
    return order


def _bound(words: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, ahead: int, value: np.ndarray, after: bool):
    """Binary search, for all values at once, for the first suffix in ``low:high`` whose word is not below (or is above) it."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        word = words[order[np.minimum(middle, len(order) - 1)] + ahead]
        right = open_ & ((word <= value) if after else (word < value))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def find_windows(words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a window in ``words`` as (position, window)."""
    longest = int(windows.lengths.max(initial=0))
    order = suffix_array(words, longest)
    padded = np.append(words, np.full(longest, END))
    live = np.arange(len(windows.starts))
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(words))
    found = []
    for ahead in range(longest + 1):
        done = windows.lengths[live] == ahead
        found.append((live[done], low[done], high[done]))
        live, low, high = live[~done], low[~done], high[~done]
        if not len(live):
            break
        value = windows.words[windows.starts[live] + ahead]
        low = _bound(padded, order, low, high, ahead, value, after=False)
        high = _bound(padded, order, low, high, ahead, value, after=True)
        live, low, high = live[low < high], low[low < high], high[low < high]
    which, low, high = map(np.concatenate, zip(*found, strict=True))
    count = high - low
    slots = np.repeat(low - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
    return order[slots], np.repeat(which, count)


def _longest_matches(words: np.ndarray, at: np.ndarray, which: np.ndarray, windows: Windows) -> np.ndarray:
    """Words from each occurrence on that also follow its window in the benchmark, for occurrences that begin a match."""
    start = windows.starts[which]
    length = windows.lengths[which].copy()
    before = (at > 0) & (start > 0)
    inner = before & (words[np.maximum(at - 1, 0)] == windows.words[np.maximum(start - 1, 0)]) & (words[np.maximum(at - 1, 0)] != END)
    length[inner] = 0
    live = np.flatnonzero(~inner)
    while len(live):
        a, b = at[live] + length[live], start[live] + length[live]
        inside = (a < len(words)) & (b < len(windows.words))
        same = inside & (words[np.minimum(a, len(words) - 1)] == windows.words[np.minimum(b, len(windows.words) - 1)])
        same &= words[np.minimum(a, len(words) - 1)] != END
        live = live[same]
        length[live] += 1
    return length


COLUMNS = {
    "doc_id": "long",
    "n_words": "long",
    "hits": "array<long>",
    "items": "array<string>",
    "longest_words": "long",
    "longest_start": "long",
}


def _search(shared, last: bool):
    """Add the hits of one block of the benchmark to those found before; ``last`` drops the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            earlier = {name: batch.column(name).to_pylist() for name in list(COLUMNS)[2:]}
            out: dict[str, list] = {name: [] for name in list(COLUMNS)[1:]}
            for row, data, bounds in text_groups(batch.column("text"), SHARD_BYTES):
                hashes, ends = word_hashes(data, bounds, WORD_CHARACTER)
                texts = len(bounds) - 1
                # A shard: the words of each document and an end mark.
                firsts = ends + np.arange(texts + 1)
                words = np.full(len(hashes) + texts, END)
                words[np.arange(len(hashes)) + np.repeat(np.arange(texts), np.diff(ends))] = hashes
                at, which = find_windows(words, windows)
                text = np.searchsorted(firsts, at, side="right") - 1
                cover = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + windows.lengths[which], minlength=len(words) + 1)
                hit = np.diff((np.cumsum(cover) > 0).astype(np.int8), prepend=0)
                starts, stops = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
                owner = np.searchsorted(firsts, starts, side="right") - 1
                pairs = np.unique(text * max(len(windows.starts), 1) + which)
                length = _longest_matches(words, at, which, windows)
                best = np.lexsort((at, -length))
                seen, pick = np.unique(text[best], return_index=True)
                best = dict(zip(seen.tolist(), best[pick].tolist(), strict=True))
                runs: dict[int, list[int]] = {}
                for i, a, b in zip(owner.tolist(), starts.tolist(), stops.tolist(), strict=True):
                    runs.setdefault(i, []).extend((a - int(firsts[i]), b - int(firsts[i])))
                items: dict[int, set[int]] = {}
                for i, w in zip(*(x.tolist() for x in np.divmod(pairs, max(len(windows.starts), 1))), strict=True):
                    items.setdefault(i, set()).update(windows.owners[windows.bounds[w] : windows.bounds[w + 1]].tolist())
                for i in range(texts):
                    j = best.get(i)
                    n, start = (int(length[j]), int(at[j] - firsts[i])) if j is not None else (0, -1)
                    if n <= earlier["longest_words"][row + i]:
                        n, start = earlier["longest_words"][row + i], earlier["longest_start"][row + i]
                    out["n_words"].append(int(ends[i + 1] - ends[i]))
                    out["hits"].append(earlier["hits"][row + i] + runs.get(i, []))
                    out["items"].append(earlier["items"][row + i] + [windows.items[k] for k in sorted(items.get(i, ()))])
                    out["longest_words"].append(n)
                    out["longest_start"].append(start)
            kinds = {"items": pa.list_(pa.string()), "hits": pa.list_(pa.int64())}
            columns = [batch.column("doc_id"), *(pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items())]
            names = list(COLUMNS)
            if not last:
                columns, names = [*columns, batch.column("text")], [*names, "text"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """What each document shares with the items of ``benchmark``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Words are runs of letters and digits,
    lower-cased in A-Z. Returns one row per row of ``docs``:

    - ``n_words``, and ``n_hit``: those inside any occurrence of a window of ``width``
      consecutive words of an item. An item of fewer words is one window.
    - ``items``: ids, as sorted text, of the items with a window in the document.
    - ``longest_words`` and ``longest_start``: the longest verbatim match and the
      number of its first word; 0 and -1 without any.

    Each task builds suffix arrays over its documents and searches them for every
    suffix of the benchmark. A large benchmark is searched in blocks of bounded size,
    one after the other in the same pass, without moving any text between executors.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null")
    blocks = max(1, -(-estimated_bytes(items) // (BLOCK_BYTES + ROW_BYTES)))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumns(
        {
            "hits": F.expr("cast(array() as array<bigint>)"),
            "items": F.expr("cast(array() as array<string>)"),
            "longest_words": F.lit(0).cast("long"),
            "longest_start": F.lit(-1).cast("long"),
        }
    )
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        windows = item_windows([r["item_id"] for r in rows], [r["text"] for r in rows], width)
        last = block == blocks - 1
        schema = ", ".join(f"{k} {v}" for k, v in (COLUMNS if last else COLUMNS | {"text": "string"}).items())
        found = found.mapInArrow(_search(spark.sparkContext.broadcast(windows), last), schema)
    # Runs of hit words, which overlap if several blocks found them.
    runs = F.transform(
        F.sequence(F.lit(0), F.size("hits") - 2, F.lit(2)),
        lambda i: F.struct(F.get("hits", i).alias("a"), F.get("hits", i + 1).alias("b")),
    )
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    n_hit = F.aggregate(
        F.array_sort(runs),
        start,
        lambda s, r: F.struct(
            (s["n"] + F.greatest(r["b"] - F.greatest(r["a"], s["end"]), F.lit(0))).alias("n"),
            F.greatest(r["b"], s["end"]).alias("end"),
        ),
    )["n"]
    n_hit = F.when(F.size("hits") > 0, n_hit).otherwise(0)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"),
        "longest_words",
        "longest_start",
    )


def is_contaminated(n_hit="n_hit", n_words="n_words"):
    """Whether a twentieth or more of a document's words are copied from a benchmark."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that are not contaminated by ``benchmark``; rows that share an id go together."""
    found = benchmark_matches(docs, benchmark, width).where(is_contaminated()).select("doc_id").distinct()
    return docs.join(lookup_side(written(found, "contaminated")), "doc_id", "left_anti").select(docs.columns)
