"""Removal of passages that repeat word for word, wherever in the corpus they stand first.

Every window of ``width`` words begins a suffix of its document. In the suffix tree of
all documents, two suffixes share a node ``width`` words deep exactly when their windows
are equal. A node is named by the hash of the words that lead to it. One short run of words
near the start of a suffix, the one with the least hash, decides which group it belongs to:
neighbours mostly have it in common and stay together. Leading bits of that hash split the
tree into groups that fit into memory, more bits for a larger corpus. Each group's nodes
with several leaves are repeats; the earliest leaf keeps its words. Neighbouring repeated
windows make up the longest repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tokens import AS_WRITTEN, NOT_BLANK, mix, shingle_hashes, text_groups, word_hashes
from larder.llm.work import written

# Bytes of text in a group of suffixes: about a million windows, held with their places in some 50 MB.
GROUP_BYTES = 8 << 20
# Bytes of text whose windows are compared before they leave a task.
RUN_BYTES = 2 << 20

# Groups are at least two to the power of this, so that small tables are cut up like large ones.
LEAST_BITS = 8

_PLACES = "doc_id long, starts binary"


def _least_ahead(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` values in a row."""
    done = 1
    while done < n:
        step = min(done, n - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _leaves(ids: np.ndarray, words: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Node, anchor, document and first word of every window, in the order of document and place."""
    names, anchors, docs, starts = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    short = max(2 * width // 5, 1)
    for i in np.argsort(ids, kind="stable"):
        n = int(at[i + 1] - at[i]) - width + 1
        if n > 0:
            text = words[at[i] : at[i + 1]]
            names.append(shingle_hashes(text, width))
            anchors.append(_least_ahead(shingle_hashes(text, short), width - short + 1))
            docs.append(np.full(n, ids[i]))
            starts.append(np.arange(n, dtype=np.int32))
    return tuple(np.concatenate(c) for c in (names, anchors, docs, starts))


def _later_leaves(names: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each leaf shares its node with an earlier one; leaves come in the order of document and place."""
    order = np.argsort(names, kind="stable")
    new = np.ones(len(names), bool)
    new[1:] = names[order][1:] != names[order][:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(names)), 0))]
    later = np.empty(len(names), bool)
    later[order] = (docs[order] != docs[first]) | (starts[order] != starts[first])
    return later


def _by_document(docs: np.ndarray, starts: np.ndarray) -> tuple[list[int], list[bytes]]:
    cuts = np.flatnonzero(docs[1:] != docs[:-1]) + 1
    pieces = np.split(starts, cuts) if len(docs) else []
    return docs[np.concatenate([[0], cuts])].tolist() if len(docs) else [], [p.tobytes() for p in pieces]


def _steps(starts: np.ndarray) -> bytes:
    """Places as differences, which are mostly one and compress well."""
    return np.diff(starts, prepend=np.int32(0)).astype(np.int32).tobytes()


def _emit_leaves(width: int, bits: int):
    """Windows by group; those that repeat an earlier one of the same run of texts are only named as such (group -1)."""
    schema = pa.schema([("group", pa.int32()), ("names", pa.binary()), ("doc_id", pa.binary()), ("starts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, bounds in text_groups(batch.column("text"), RUN_BYTES):
                words, at = word_hashes(data, bounds, NOT_BLANK, letters=AS_WRITTEN)
                names, anchors, docs, starts = _leaves(ids[row : row + len(bounds) - 1], words, at, width)
                later = _later_leaves(names, docs, starts)
                # Least hashes are small ones, so they are mixed before their leading bits are taken.
                group = (mix(anchors) >> np.uint64(64 - bits)).astype(np.int32)
                # Known repeats travel with some group, which passes them on.
                rows = []
                for known in (False, True):
                    which = np.flatnonzero(later == known)
                    which = which[np.argsort(group[which], kind="stable")]
                    cuts = np.flatnonzero(np.diff(group[which])) + 1
                    for part in np.split(which, cuts) if len(which) else []:
                        label = b"" if known else names[part].tobytes()
                        rows.append((int(group[part[0]]), label, docs[part].tobytes(), _steps(starts[part])))
                if rows:
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    return run


def _group_repeats(table: pa.Table) -> pa.Table:
    """The places of a group's windows that repeat an earlier one."""
    docs, starts = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    open_ = [(np.empty(0, np.uint64), docs[0], starts[0])]
    for label, d, s in zip(*(table.column(c).to_pylist() for c in ("names", "doc_id", "starts")), strict=True):
        d, s = np.frombuffer(d, np.int64), np.cumsum(np.frombuffer(s, np.int32), dtype=np.int32)
        if label:
            open_.append((np.frombuffer(label, np.uint64), d, s))
        else:
            docs.append(d)
            starts.append(s)
    names, d, s = (np.concatenate(c) for c in zip(*open_, strict=True))
    order = np.lexsort((s, d))
    names, d, s = names[order], d[order], s[order]
    later = _later_leaves(names, d, s)
    docs, starts = np.concatenate([*docs, d[later]]), np.concatenate([*starts, s[later]])
    order = np.lexsort((starts, docs))
    found = _by_document(docs[order], starts[order])
    return pa.table({"doc_id": pa.array(found[0], pa.int64()), "starts": pa.array(found[1], pa.binary())})


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, starts``: first words (32-bit numbers) of the windows of each document that stand earlier, too."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(int(size // GROUP_BYTES).bit_length(), LEAST_BITS)
    leaves = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _emit_leaves(width, min(bits, 30)), "group int, names binary, doc_id binary, starts binary"
    )
    found = leaves.groupBy("group").applyInArrow(lambda table: _group_repeats(table), _PLACES)
    return written(found, "passage-windows").groupBy("doc_id").agg(F.collect_list("starts").alias("starts"))


def _without_windows(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.large_string()), ("passages", pa.list_(pa.list_(pa.int64())))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = [batch.column(c).to_pylist() for c in ("doc_id", "text", "starts")]
            for doc_id, text, starts in zip(*columns, strict=True):
                words = (text or "").encode().split()
                if not starts:
                    rows.append((doc_id, len(words), 0, b" ".join(words).decode(), []))
                    continue
                edges = np.zeros(len(words) + width + 1, np.int32)
                at = np.unique(np.frombuffer(b"".join(starts), np.int32))
                at = at[at < len(words)]
                np.add.at(edges, at, 1)
                np.add.at(edges, at + width, -1)
                gone = np.cumsum(edges)[: len(words)] > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                kept = b" ".join([words[i] for i in np.flatnonzero(~gone)]).decode()
                passages = [[int(a), int(b - a)] for a, b in turns.reshape(-1, 2)]
                rows.append((doc_id, len(words), int(gone.sum()), kept, passages))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)] if rows else [pa.array([], t) for t in schema.types], schema=schema)

    return run


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text, passages`` for every row of ``docs`` (``doc_id, text``).

    A word goes when it lies in ``width`` consecutive words that also start earlier: in a
    document with a smaller id, or further up in the same one. So the first copy of a
    passage stays whole. All windows are judged on the texts as given. Words are split at
    ASCII white space and compared as written; the kept ones are joined by one space.
    ``passages`` lists what went, as first word and number of words.

    Null texts have no words, and texts of fewer than ``width`` words stay whole. Rows that
    repeat an id count as versions of one document: equal ones don't repeat each other, and
    a window removed from one of them goes from all. Rows without an id stay whole.
    """
    # The places grow with the corpus, so they are never sent to every executor.
    found = repeated_windows(docs, width).hint("merge")
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(found, "doc_id", "left")
    return joined.mapInArrow(
        _without_windows(width), "doc_id long, n_words long, n_removed long, kept_text string, passages array<array<long>>"
    )
