"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tokens import WORD_CHARACTER, mix, text_groups, word_hashes
from larder.llm.work import written

# Bounds of the training sample, taken in the order of a hash of the id.
MOST_TOXIC = 4_000
MOST_UNLABELLED = 12_000
# Of the texts with a telling term, at least this share is toxic. One word with lesser terms can't lift a score so high.
TELLING = 0.7

# A term is a whole word or its first bytes, which catches inflected and compound forms.
TERM_BYTES = (None, 8, 7, 6, 5, 4)
# Hashes of terms that stand for a text when near copies are looked for.
SKETCH = 8
COUNTED_TEXTS = 500


class Model(NamedTuple):
    """Hashes of the terms in order, a weight for each, and the score of a text without any."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def _terms(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for n in TERM_BYTES:
        hashes, at = word_hashes(data, bounds, WORD_CHARACTER, n)
        yield mix(hashes + np.uint64(n or 0)), at


def _distinct_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of the terms of each text."""
    for _, data, bounds in text_groups(texts):
        kinds = list(_terms(data, bounds))
        for i in range(len(bounds) - 1):
            yield np.unique(np.concatenate([h[at[i] : at[i + 1]] for h, at in kinds]))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [t[:SKETCH].view(np.int64) for t in _distinct_terms(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))], names=["row", "toxic", "sketch"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold each term, added up for some texts at a time before they are shuffled."""
    for batch in batches:
        for row in range(0, batch.num_rows, COUNTED_TEXTS):
            some = batch.slice(row, COUNTED_TEXTS)
            toxic, texts = some.column("toxic").to_numpy(), list(_distinct_terms(some.column("text")))
            terms, at = np.unique(np.concatenate(texts), return_inverse=True)
            is_toxic = np.repeat(toxic, [len(t) for t in texts])
            n = [np.bincount(at[is_toxic == y], minlength=len(terms)) for y in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), *map(pa.array, n)], names=["term", "in_toxic", "in_other"])


def _chosen_terms(terms: np.ndarray):
    """Which of ``terms`` (sorted) each text holds, by their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(terms, t, assume_unique=True)) for t in _distinct_terms(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))], names=["toxic", "terms"])

    return run


def without_copies(sketches: list[list[int]]) -> list[int]:
    """Places of the texts that aren't near copies of earlier ones, whose chance words would look telling.

    A text is a copy when half of the smallest hashes of its terms are those of one earlier text.
    """
    owner: dict[int, int] = {}
    kept = []
    for place, sketch in enumerate(sketches):
        owners = [owner[h] for h in sketch if h in owner]
        if owners and 2 * max(map(owners.count, owners)) >= len(sketch):
            continue
        owner.update((h, place) for h in sketch)
        kept.append(place)
    return kept


def telling_terms(counts: DataFrame, n_toxic: int, n_other: int) -> DataFrame:
    """The rows of ``counts`` (``term, in_toxic, in_other``) whose terms are in more toxic texts than chance explains.

    The measure is the log-likelihood ratio against one rate for all texts. Among so many
    terms, one reaches the logarithm of their number by chance.
    """
    seen = counts.where("in_toxic > 0")
    expected = (F.col("in_toxic") + F.col("in_other") + 1) * (n_toxic / (n_toxic + n_other))
    evidence = F.col("in_toxic") * F.log(F.col("in_toxic") / expected) - (F.col("in_toxic") - expected)
    return seen.where((F.col("in_toxic") > expected) & (evidence >= float(np.log(seen.count() + 1))))


def fit_terms(toxic: list[np.ndarray], unlabelled: list[np.ndarray], terms: np.ndarray, prior: float, known: float, steps: int = 400) -> Model:
    """Train a logistic model on term presence with the non-negative positive-unlabelled risk.

    The texts are given by the places in ``terms`` of the terms they hold. The risk of
    calling unlabelled text clean is corrected by the share ``prior`` of it that is toxic.
    Where the corrected risk turns negative, the model has begun to fit the toxic texts
    hidden in the unlabelled ones, and the step undoes that.
    Terms that many clean texts share are held to small weights, by the toxic share of all
    texts that hold them; ``known`` is the share of all texts that are confirmed toxic.
    Without toxic examples every text scores the prior.
    """
    if not toxic or not unlabelled:
        odds = min(max(prior, 1e-3), 0.5)
        return Model(np.empty(0, np.uint64), np.empty(0), float(np.log(odds / (1 - odds))))

    def presence(texts: list[np.ndarray]):
        """Sums over the terms of each text, and over the texts of each term."""
        term, text = np.concatenate(texts).astype(np.int64), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        return (lambda w: np.bincount(text, w[term], len(texts))), (lambda g: np.bincount(term, g[text], len(terms)))

    (by_toxic, of_toxic), (by_other, of_other) = presence(toxic), presence(unlabelled)
    in_toxic, in_other = of_toxic(np.ones(len(toxic))) / len(toxic), of_other(np.ones(len(unlabelled))) / len(unlabelled)
    telling = prior * in_toxic >= TELLING * (known * in_toxic + (1 - known) * in_other)
    weights, bias = np.zeros(len(terms)), 0.0
    speed = np.zeros(len(terms) + 1)
    size = np.zeros(len(terms) + 1)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p_toxic, p_other = sigmoid(by_toxic(weights) + bias), sigmoid(by_other(weights) + bias)
        clean_risk = -np.log(1 - p_other + 1e-9).mean() + prior * np.log(1 - p_toxic + 1e-9).mean()
        # Gradients by the logit of: toxic called clean, and unlabelled less toxic called toxic.
        missed = prior * (p_toxic - 1) / len(toxic)
        on_toxic, on_other = -prior * p_toxic / len(toxic), p_other / len(unlabelled)
        if clean_risk < 0:
            missed, on_toxic, on_other = 0 * missed, -on_toxic, -on_other
        g_toxic = missed + on_toxic
        slope = np.append(of_toxic(g_toxic) + of_other(on_other) + 1e-5 * weights, g_toxic.sum() + on_other.sum())
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        move = 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
        # One word with all its beginnings stays below the score that needs a telling term.
        most = max(np.log(TELLING / (1 - TELLING)) - bias, 0) / (len(TERM_BYTES) + 1)
        weights = np.where(telling, weights, np.minimum(weights, most))
    return Model(terms, weights, float(bias))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    Only labels of 1 serve as examples; all other documents of ``docs`` count as
    unlabelled. The labels' share of toxic documents is the class prior. The sample
    is bounded by ``MOST_TOXIC`` and ``MOST_UNLABELLED``. Its texts stay in Spark, where
    their terms are counted and chosen; only the chosen terms that each text holds
    come to the driver.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = docs.select("doc_id").distinct().join(marked, "doc_id", "left")
    ids = written(ids.select("doc_id", F.xxhash64("doc_id").alias("draw"), "toxic"), "toxicity-ids")
    prior, known = ids.agg(F.avg("toxic"), F.avg((F.coalesce("toxic", F.lit(0)) == 1).cast("int"))).first()
    sample = [
        ids.where(which).orderBy("draw", "doc_id").limit(most).select("doc_id", "draw", F.lit(toxic).alias("toxic"))
        for which, most, toxic in (("toxic = 1", MOST_TOXIC, 1), ("toxic is null or toxic <> 1", MOST_UNLABELLED, 0))
    ]
    picked = docs.select("doc_id", "text").join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id")
    texts = written(picked.select(F.xxhash64("draw", "text").alias("row"), "toxic", "text"), "toxicity-sample")

    sketches = texts.mapInArrow(_sketches, "row long, toxic int, sketch array<long>").orderBy("row").collect()
    kept: list[int] = []
    for want in (1, 0):
        rows = [r for r in sketches if r["toxic"] == want]
        kept += [rows[i]["row"] for i in without_copies([r["sketch"] for r in rows])]
    ids = texts.sparkSession.createDataFrame([(row,) for row in kept], "row long")
    texts = written(texts.dropDuplicates(["row", "toxic"]).join(F.broadcast(ids), "row"), "toxicity-sample")
    sizes = dict(texts.groupBy("toxic").count().collect())

    terms = np.empty(0, np.uint64)
    if len(sizes) == 2:
        counts = texts.mapInArrow(_term_counts, "term long, in_toxic long, in_other long").groupBy("term").agg(
            F.sum("in_toxic").alias("in_toxic"), F.sum("in_other").alias("in_other")
        )
        chosen = telling_terms(written(counts.where("in_toxic > 0"), "toxicity-terms"), sizes[1], sizes[0])
        terms = np.sort(np.array([r["term"] for r in chosen.select("term").collect()], np.int64).view(np.uint64))
    held = texts.mapInArrow(_chosen_terms(terms), "toxic int, terms array<long>").collect()
    examples = [[np.array(r["terms"], np.int64) for r in held if r["toxic"] == want] for want in (1, 0)]
    return fit_terms(*examples, terms, prior or 0.0, known or 0.0)


def text_scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Score of each text from 0 to 1: the terms it holds, each counted once."""
    out = np.full(len(texts), model.bias)
    for row, data, bounds in text_groups(texts):
        for hashes, at in _terms(data, bounds):
            if not len(hashes) or not len(model.terms):
                continue
            slot = np.minimum(np.searchsorted(model.terms, hashes), len(model.terms) - 1)
            hit = np.flatnonzero(model.terms[slot] == hashes)
            text = np.searchsorted(at, hit, side="right") - 1
            pairs = np.unique(text * len(model.terms) + slot[hit])
            np.add.at(out, row + pairs // len(model.terms), model.weights[pairs % len(model.terms)])
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; higher is likelier toxic.

    Whole texts are read, null counts as empty, equal texts score the same.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # some hundred terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = text_scores(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
