"""Words of whole texts as 64-bit hashes, computed for many documents at once.

Operators that compare word sequences do not need the words themselves, only
equality. :func:`word_hashes` reads the UTF-8 bytes of an Arrow column and
returns one hash per word, without a Python object per word. Two words get
the same hash exactly when they are equal after lower-casing A-Z, up to the
chance of a 64-bit collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, unless a single text is longer.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _bytes_table(breaks: list[range]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for span in breaks:
        table[list(span)] = False
    return table


#: Words are runs of anything but white space (space, tab to carriage return).
SPACED = _bytes_table([range(0x20, 0x21), range(0x09, 0x0E)])
#: Words are runs of ASCII letters, digits and any character beyond ASCII.
ALPHANUMERIC = _bytes_table([range(0x00, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80)])


class Words(NamedTuple):
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def word(self, i: int) -> bytes:
        """Word ``i`` with A-Z in lower case."""
        return self.data[self.starts[i] : self.ends[i]].tobytes()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.ones(size, np.uint64), np.ones(size, np.uint64)
    base[1:], inverse[1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return np.cumprod(base, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hashes` takes the hash of any span of ``data``."""
    power, _ = _powers(max(CHUNK_BYTES, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans: equal for equal bytes, wherever they stand."""
    _, inverse = _powers(max(CHUNK_BYTES, 1 << (len(sums) - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    out = values ^ (values >> np.uint64(32))
    out = out * np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batch whose texts hold about ``size`` bytes; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths)
    start = 0
    while start < batch.num_rows:
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + size, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins, with the end last. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash every word of every text; ``word_bytes`` tells which bytes belong to words."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][offsets[:-1] < len(data)]  # a text begins here: so may a word, and the one before ends
    begins[edges] = inside[1:-1][edges]
    before = edges[edges > 0] - 1
    ends[before] = inside[1:-1][before]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(stops, a + CHUNK_BYTES, "right")))
        b = stops[j - 1]
        hashes[i:j] = span_hashes(prefix_hashes(data[a:b]), starts[i:j] - a, stops[i:j] - a)
        i = j
    return Words(hashes, starts, stops, np.searchsorted(starts, offsets), data)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` successive words, by its first word; runs may cross texts."""
    n = max(0, len(hashes) - length + 1)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out *= np.uint64(_BASE)
        out += hashes[i : i + n]
    return mix(out)
