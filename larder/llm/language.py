"""Language identification by compression with a dictionary per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tokens import LOWER, text_groups

# The dictionary of a language: a piece of so many different texts, in the order of a hash of the text.
SAMPLE_TEXTS = 96
SAMPLE_CHARACTERS = 1_000
# Texts are compressed in pieces, so that the dictionary keeps counting in long ones.
PIECE = 4_096
LEVEL = 5
# A win by a smaller share of the compressed size is narrow: the text is compressed again, harder.
NARROW, NARROW_LEVEL = 0.03, 12
# A win by a smaller share than this even then is too narrow to trust.
LEAST_MARGIN = 0.01

UNKNOWN = "und"

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
# Lower-cased letters stay, other ASCII becomes a blank, and UTF-8 bytes outside ASCII stay as they are.
_PLAIN = np.where(_ASCII_LETTER | (np.arange(256) > 127), LOWER, 32).astype(np.uint8)


def language_samples(docs: DataFrame) -> dict[str, bytes]:
    """Sample text of every language in ``docs`` (``doc_id, text, lang``), bounded per language.

    Each piece is taken from anywhere in its text, and copies of a text count once, so
    neither a notice that many texts begin with nor a text with many copies fills a sample.
    """
    known = docs.where("lang is not null and length(text) > 0").withColumn("_draw", F.xxhash64("text"))
    first = Window.partitionBy("lang").orderBy("_draw")
    drawn = known.select("lang", "_draw").distinct().withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= SAMPLE_TEXTS)
    places = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(F.xxhash64("_draw"), places) + 1).cast("int"), F.lit(SAMPLE_CHARACTERS))
    picked = known.join(F.broadcast(drawn), ["lang", "_draw"]).select("lang", "_n", piece.alias("text"))
    rows = picked.dropDuplicates(["lang", "_n"]).orderBy("lang", "_n").collect()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    return {
        lang: plain_words(np.frombuffer("\n".join(texts).encode(), np.uint8)).tobytes() for lang, texts in samples.items()
    }


def compressors(samples: list[bytes], level: int) -> list[zstandard.ZstdCompressor]:
    """One compressor per language with its sample as raw dictionary content."""
    out = []
    for sample in samples:
        content = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        out.append(
            zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False, write_dict_id=False)
        )
    return out


def closest(text: np.ndarray, tools: list[zstandard.ZstdCompressor]) -> tuple[int, float]:
    """Number of the compressor with the smallest result, and the share it saves over the runner-up."""
    pieces = [text[i : i + PIECE] for i in range(0, len(text), PIECE)]
    sizes = [sum(len(tool.compress(piece)) for piece in pieces) for tool in tools]
    best = int(np.argmin(sizes))
    rest = min(sizes[:best] + sizes[best + 1 :], default=2 * sizes[best])
    return best, (rest - sizes[best]) / rest


def plain_words(data: np.ndarray) -> np.ndarray:
    """UTF-8 text as lower-case words with one blank between them, so that only words are compared."""
    data = _PLAIN[data]
    keep = data != 32
    keep[1:] |= keep[:-1]
    return data[keep]


def has_letter(data: np.ndarray) -> bool:
    """Whether UTF-8 bytes hold a letter of any script."""
    return bool(_ASCII_LETTER[data].any()) or bool((data > 127).any() and any(map(str.isalpha, data.tobytes().decode())))


def identify_language(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs``.

    The whole text is compressed with each language's dictionary; the smallest
    result names the language, ties go to the first in order of name. ``score`` is
    the share of the compressed size saved over the runner-up, and ``accepted`` is
    false where that margin is narrow. A text that is null or has no letter is
    ``und`` with score 0, as is every text when no language was learned.
    """
    names = sorted(samples)
    shared = docs.sparkSession.sparkContext.broadcast([samples[n] for n in names])  # bounded per language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, harder = compressors(shared.value, LEVEL), compressors(shared.value, NARROW_LEVEL)
        for batch in batches:
            found, scores = [], []
            for _, data, bounds in text_groups(batch.column("text")):
                for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                    text = data[start:end]
                    if not tools or not has_letter(text):
                        found.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    text = plain_words(text)
                    best, margin = closest(text, tools)
                    if margin < NARROW:
                        best, margin = closest(text, harder)
                    found.append(names[best])
                    scores.append(margin)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
    return out.withColumn("accepted", _accepted(F.col("score")))


def _accepted(score: Column) -> Column:
    return score >= LEAST_MARGIN
