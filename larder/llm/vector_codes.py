"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks come from k-means with balls. The parts that chose an entry form a ball around
it. Another entry can only be nearer to one of them if it lies within twice the part's
distance from its own entry, so the ball's radius names the entry's neighbours. Parts in
the core of the ball skip all comparisons, and those further out compare only the
neighbours of their ring. All arithmetic is on integers, so results don't depend on how
the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.work import written
from larder.operators.joins import lookup_side

# A component is this many steps per unit; larger ones than LARGEST steps count as that.
STEPS = 256
LARGEST = 1 << 20
# Vectors worked on at a time.
BLOCK = 50_000

_CODED = "vec_id long, label string, vector array<double>, codes binary"


def whole_steps(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of integers, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * STEPS), -LARGEST, LARGEST).astype(np.int64).reshape(-1, width)


def nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry by comparing all; the lower index wins a tie."""
    far = (points**2).sum(1)[:, None] - 2 * points @ book.T + (book**2).sum(1)
    code = far.argmin(1)
    return code, far[np.arange(len(points)), code]


def nearest_from(points: np.ndarray, book: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`nearest` gives, found from the entries ``before`` that the points chose last.

    An entry can be as near as a point's own, or nearer, only if the squared distance
    between the two entries is at most four times that of the point to its own.
    """
    own = ((points - book[before]) ** 2).sum(1)
    between = ((book[:, None] - book) ** 2).sum(2)
    np.fill_diagonal(between, -1)
    around = np.argsort(between, axis=1, kind="stable")
    order = np.argsort(before, kind="stable")
    balls = np.split(order, np.flatnonzero(np.diff(before[order])) + 1)
    rings = np.zeros(len(points), np.int64)
    for ball in balls if len(points) else []:
        entry = before[ball[0]]
        limits = between[entry, around[entry, 1:]]
        neighbours = limits[: np.searchsorted(limits, 4 * own[ball].max(), side="right")]
        if len(neighbours):
            rings[ball] = np.searchsorted(neighbours, 4 * own[ball], side="right")
    open_ = np.flatnonzero(rings)
    # Distance and index in one number, so that the least is the nearest with the lowest index.
    best = own * len(book) + before
    if len(open_):
        point = np.repeat(open_, rings[open_])
        first = np.cumsum(rings[open_]) - rings[open_]
        entry = around[before[point], 1 + np.arange(len(point)) - np.repeat(first, rings[open_])]
        found = ((points[point] - book[entry]) ** 2).sum(1) * len(book) + entry
        best[open_] = np.minimum(best[open_], np.minimum.reduceat(found, first))
    return best % len(book), best // len(book)


def _bounds(width: int, parts: int) -> list[tuple[int, int]]:
    cuts = [i * width // parts for i in range(parts + 1)]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def _assign(books: list[np.ndarray], width: int, final: bool):
    """Choose the nearest entries of every vector, starting from its last ones if it has any."""
    bounds = _bounds(width, len(books))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, BLOCK):
                block = batch.slice(row, BLOCK)
                steps = whole_steps(block.column("vector"), width)
                before = block.column("codes")
                if before.null_count:
                    found = [nearest(steps[:, a:b], book) for (a, b), book in zip(bounds, books, strict=True)]
                else:
                    last = np.frombuffer(b"".join(before.to_pylist()), np.uint16).reshape(-1, len(books)).astype(np.int64)
                    found = [nearest_from(steps[:, a:b], book, last[:, i]) for i, ((a, b), book) in enumerate(zip(bounds, books, strict=True))]
                codes = np.stack([code for code, _ in found], axis=1)
                columns = {"vec_id": block.column("vec_id"), "label": block.column("label")}
                if final:
                    columns["code"] = pa.array(["".join(f"{c:02x}" for c in row) for row in codes.tolist()], pa.string())
                    columns["error"] = pa.array(np.sum([far for _, far in found], axis=0), pa.int64())
                else:
                    columns["vector"] = block.column("vector")
                    columns["codes"] = pa.array([row.tobytes() for row in codes.astype(np.uint16)], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _sums(books: list[np.ndarray], width: int):
    """Per part and entry, the number and the sums of the parts that chose it: one row each per task."""
    bounds = _bounds(width, len(books))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(books), len(books[0])), np.int64)
        sums = [np.zeros_like(book) for book in books]
        for batch in batches:
            steps = whole_steps(batch.column("vector"), width)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint16).reshape(-1, len(books))
            for part, (a, b) in enumerate(bounds):
                counts[part] += np.bincount(codes[:, part], minlength=counts.shape[1])
                np.add.at(sums[part], codes[:, part], steps[:, a:b])
        rows = [(p, e, int(counts[p, e]), sums[p][e].tolist()) for p, e in zip(*np.nonzero(counts), strict=True)]
        part, entry, n, total = zip(*rows, strict=True) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": pa.array(n, pa.int64()), "total": pa.array(total, pa.list_(pa.int64()))}
        )

    return run


def _moved(coded: DataFrame, books: list[np.ndarray], width: int) -> list[np.ndarray]:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    sums = coded.mapInArrow(_sums(books, width), "part int, entry int, n long, total array<long>")
    most = max(b - a for a, b in _bounds(width, len(books)))
    total = F.array_compact(F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(most)]))
    out = [book.copy() for book in books]
    # One row per part and entry, whatever the number of vectors.
    for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), total.alias("total")).collect():
        out[row["part"]][row["entry"]] = np.array(row["total"], np.int64) // row["n"]
    return out


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, label, code, error`` of every usable vector, and the codebooks.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Vectors that are null, or hold a null, NaN or infinite component, are left out, and so
    are those with another length than the usable vector with the smallest id. Components
    become ``floor(256 * x)``. Each part's codebook starts with the vectors of the ``entries``
    smallest ids (at most 256; rows that repeat an id count singly, in the order of their components) and moves
    ``rounds`` times; entries that no part chose stay. ``code`` has two hexadecimal digits per
    part, ``error`` is the squared distance between a vector and what its code stands for.
    Without usable vectors there are no rows and no codebooks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id is not null and size(embedding) > 0").where(finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("vector")
    )
    first = usable.orderBy("vec_id", "vector").select("vector").limit(1).collect()
    if not first:
        return usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    width = len(first[0]["vector"])
    usable = usable.where(F.size("vector") == width)
    seeds = pa.array([r["vector"] for r in usable.orderBy("vec_id", "vector").select("vector").limit(entries).collect()])
    steps = whole_steps(seeds, width)
    books = [steps[:, a:b] for a, b in _bounds(width, parts)]
    coded = usable.withColumn("codes", F.lit(None).cast("binary"))
    for _ in range(rounds):
        coded = written(coded.mapInArrow(_assign(books, width, final=False), _CODED), "vector-codes")
        books = _moved(coded, books, width)
    return coded.mapInArrow(_assign(books, width, final=True), "vec_id long, label string, code string, error long"), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the errors of all vectors of the same label; those without one count together.

    A sum too large for 64 bits is null.
    """
    coded = written(coded, "vector-result")
    sums = written(coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error")), "vector-labels")
    return coded.join(lookup_side(sums), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
