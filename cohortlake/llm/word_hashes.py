"""Words of whole Arrow text columns as 64-bit hashes, computed on the text buffers.

A word is a run of bytes that a ``WordTable`` does not name as separators.  Its hash is
a polynomial over a random number per byte, taken from running sums, so the cost does
not depend on how many words a text has or how long they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
ASCII_PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WordTable:
    """Which bytes separate words, and the number each byte counts as; A-Z count as a-z."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        self.in_word = np.ones(256, dtype=bool)
        self.in_word[list(separators)] = False
        self.value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        self.value[ord("A") : ord("Z") + 1] = self.value[ord("a") : ord("z") + 1]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of every text; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("") if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, table: WordTable, edges: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a string column, and the first word of each text plus the total.

    With ``edges`` the hashes have a row for whole words and one for each number in it:
    the first so many bytes of the word, or the last if negative (0 where it is shorter).
    """
    data, offsets = text_buffer(texts)
    inside = np.concatenate([table.in_word[data], [False]])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1]
    begins[text_starts] |= inside[text_starts]
    ends = inside.copy()  # the last byte of each word
    ends[:-1] &= ~inside[1:] | begins[1:]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    lengths = (stops - starts).astype(np.uint64)
    hashes = np.empty((1 + len(edges), len(starts)), np.uint64)
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(stops, starts[done] + BLOCK_BYTES, "right")))
        low, high = int(starts[done]), int(stops[upto - 1])
        size = max(BLOCK_BYTES, high - low) + 1
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table.value[data[low:high]] * _powers(BASE, size)[: high - low], out=sums[1:])
        a, b = starts[done:upto] - low, stops[done:upto] - low
        inverse = _powers(BASE_INVERSE, size)
        hashes[0, done:upto] = mix((sums[b] - sums[a]) * inverse[a] + lengths[done:upto])
        for row, edge in enumerate(edges, 1):
            begin, end = (a, np.minimum(a + edge, b)) if edge > 0 else (np.maximum(b + edge, a), b)
            part = mix((sums[end] - sums[begin]) * inverse[begin] + np.uint64(1000 + edge))
            hashes[row, done:upto] = np.where(b - a > abs(edge), part, np.uint64(0))
        done = upto
    return hashes if edges else hashes[0], np.searchsorted(starts, offsets)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` words in a row (also across texts: take those that end inside)."""
    count = max(0, len(hashes) - length + 1)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(BASE) + hashes[i : i + count]
    return mix(total)


def slices(texts: pa.Array, most_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.Array]:
    """The column in parts of bounded size (a longer text makes a part of its own)."""
    offsets = text_buffer(texts)[1]
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most_bytes, "right")) - 1)
        yield texts.slice(begin, end - begin)
        begin = end
