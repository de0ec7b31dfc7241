"""Words of whole texts as 64-bit hashes, read from Arrow buffers without a Python string per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time; bounds the working memory, not the length of a text.
PIECE = 1 << 18

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
AS_WRITTEN = _BYTES.astype(np.uint8)
# Anything but blank, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
# Digits, letters and every character outside ASCII, whose UTF-8 bytes all are 128 or more.
WORD_CHARACTER = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, _BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_groups(texts: pa.Array, most_bytes: int = PIECE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, UTF-8 bytes, bounds of each text in them); null counts as empty.

    A run has at most ``most_bytes`` of text, or a single text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(bounds, bounds[row] + most_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_hashes(
    data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray, first_bytes: int | None = None, letters: np.ndarray = LOWER
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, and each text's bounds among them.

    ``letters`` maps every byte before it counts; by default it lower-cases A-Z.

    ``is_word`` tells for every byte value whether it belongs to a word. With
    ``first_bytes``, only that many bytes of each word count.
    """
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        if end < len(data):  # cut between words
            gaps = np.flatnonzero(~is_word[letters[data[at:end]]])
            while not len(gaps) and end < len(data):
                step = data[end : end + PIECE]
                gaps = np.flatnonzero(~is_word[letters[step]]) + end - at
                end = min(end + PIECE, len(data))
            end = at + int(gaps[-1]) + 1 if len(gaps) else len(data)
        low = letters[data[at:end]]
        inside = is_word[low]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = bounds[(bounds > at) & (bounds < end)] - at
        first[edges] |= inside[edges]
        last[edges - 1] |= inside[edges - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last)
        if first_bytes:
            e = np.minimum(e, s + first_bytes - 1)
        up, down = _powers(max(PIECE, len(low)))
        total = np.cumsum(_BYTE_VALUES[low] * up[: len(low)])
        before = np.where(s > 0, total[s - 1], np.uint64(0))
        hashes.append(mix((total[e] - before) * down[s]))
        starts.append(s + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words, in order; of all words as one run if there are fewer."""
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    n = len(words) - width + 1
    out = words[:n].copy()
    for i in range(1, width):
        out = out * _BASE + words[i : n + i]
    return mix(out + np.uint64(width))
