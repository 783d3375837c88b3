"""Vectorised work on the UTF-8 bytes of an Arrow text column.

Words are runs of bytes other than space and tab to carriage return. A
word's hash is a polynomial over per-byte random values, taken from running
sums, so hashing costs a few array passes and no Python loop per word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from candlewick._shipping import ship_with_tasks

#: Texts are taken together up to this many bytes; a longer text is taken alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that separate words.
SPACES = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts holding ``limit`` bytes at most, or one text."""
    first, last = 0, len(offsets) - 1
    while first < last:
        upto = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        upto = min(max(upto, first + 1), last)
        yield first, upto
        first = upto


_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_POWERS.get("up", ())) < max(n, 1):
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``fold_case`` A-Z equal a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def prefix_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``sums[j] - sums[i]``, times the inverse power ``i``, is the hash of bytes i to j."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end), equal for equal bytes anywhere."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


@dataclass
class Words:
    """Words of a chunk: byte spans, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def separators(letters: bytes | None = None) -> np.ndarray:
    """Which of the 256 bytes separate words: white space, or all ASCII but ``letters``."""
    table = np.zeros(256, bool)
    if letters is None:
        table[list(SPACES)] = True
    else:
        table[:128] = True
        table[list(letters)] = False
    return table


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> Words:
    """Split texts into words at the bytes marked in ``gaps``; no word crosses texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(start, end, np.searchsorted(start, offsets))


def text_numbers(first: np.ndarray) -> np.ndarray:
    """For items grouped by text, the text that each belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` consecutive words, sorted within each text, and
    where each text's begin. A text of fewer words is one shingle; one without
    words has none. A-Z count as a-z."""
    found = words(data, offsets, separators())
    hashed = span_hashes(prefix_sums(data, byte_values(True)), found.start, found.end)
    counts = found.counts()
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    text = text_numbers(first)
    at = np.arange(first[-1]) - first[text] + found.first[text]
    left = counts[text]
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashed, np.zeros(width, np.uint64)])
    for j in range(width):
        factor = np.uint64(int(mix(np.array([j + 11], np.uint64))[0]) | 1)
        part = padded[at + j] * factor
        total += part if j == 0 else np.where(left > j, part, np.uint64(0))
    total = mix(total)
    for i in np.flatnonzero(sizes > 1):
        total[first[i]:first[i + 1]].sort()
    keep = np.ones(len(total), bool)
    keep[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return total[keep], np.searchsorted(text[keep], np.arange(len(offsets)))


ship_with_tasks(__name__)
ship_with_tasks("candlewick._shipping")
assert sys.byteorder == "little"
