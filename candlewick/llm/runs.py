"""Find stretches of text that repeat with a period, and cut them to one period.

Suffixes of a document that share their first words form a class, and classes join as
the length that they must share (LCP) falls. Each class keeps its positions in order.
Where a join makes positions i and i + d neighbours at an LCP of d or more, the words
from i on repeat with period d; no shorter period exists, or a position would lie
between the two. A run at least ``shortest`` words long has suffixes that share half
of it, so only places whose next ``shortest / 2`` words occur twice take part.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.llm.text import byte_values, chunks, mix, prefix_sums, separators, span_hashes, text_numbers, utf8, words

#: Words that a run has at least.
SHORTEST = 12


def _numbered(keys: list[np.ndarray]) -> np.ndarray:
    """Ranks of rows of columns, the first column counting most; equal rows share one."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), np.int64)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _recurring(word: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Positions whose next ``width`` words occur elsewhere in their text."""
    n = len(word) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    window = mix(text[:n].astype(np.uint64) + np.uint64(1))
    for k in range(width):
        window = mix(window + word[k:k + n])
    order = np.argsort(window, kind="stable")
    same = window[order][1:] == window[order][:-1]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    found = np.sort(order[twice])
    return found[text[found] == text[found + width - 1]]


def suffix_pairs(word: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order and the words that they share, where that is ``width`` or more.

    Ranks of the next ``width`` words give those of twice as many, and so on until no
    two suffixes of a text tie. The ranks of all lengths then measure what neighbours share.
    """
    chosen = _recurring(word, text, width)
    if not len(chosen):
        return chosen, chosen, chosen
    n = len(word)
    _, number = np.unique(word, return_inverse=True)
    number, text = np.append(number, np.full(width, -1)), np.append(text, np.full(width, -1))
    # What follows a chosen place decides ties, so the places ``width`` further on have ranks too.
    held = np.union1d(chosen, chosen[chosen + width < n] + width)
    columns = [text[held], *(np.where(text[held + k] == text[held], number[held + k], -1) for k in range(width))]
    place = np.full(n + 1, -1, np.int64)
    place[held] = np.arange(len(held))
    levels, length, rank = [], width, _numbered(columns)
    while True:
        levels.append((length, rank))
        further = np.minimum(held + length, n)
        at = place[further]
        tied = np.bincount(rank)[rank] > 1
        if not tied.any():
            break
        after = np.where((at >= 0) & (text[further] == text[held]), rank[at], -1)
        rank, length = _numbered([rank, after]), 2 * length
    order = np.argsort(rank)
    order = order[np.isin(held[order], chosen, assume_unique=True)]
    left, right = held[order][:-1], held[order][1:]
    shared = np.zeros(len(left), np.int64)
    for length, rank in reversed(levels):
        i, j = place[np.minimum(left + shared, n)], place[np.minimum(right + shared, n)]
        shared += length * ((i >= 0) & (j >= 0) & (rank[i] == rank[j]) & (text[left] == text[right]))
    keep = shared >= width
    left, right, shared = left[keep], right[keep], shared[keep]
    alike = np.ones(len(left), bool)
    for _ in range(width - 1):
        i, j = left + shared, right + shared
        alike &= (number[i] == number[j]) & (text[i] == text[left]) & (text[j] == text[left])
        shared += alike
    return left, right, shared


def periodic_runs(word: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs as rows (start, length, period), by start and period.

    A run is at least ``shortest`` words and two periods long and reaches as far as its
    period holds. ``text`` numbers the text of each word; no run crosses texts.
    """
    left, right, shared = suffix_pairs(word, text, -(-shortest // 2))
    order = np.argsort(-shared, kind="stable")
    classes: dict[int, list[int]] = {}
    found = []
    for i, j, lcp in zip(left[order].tolist(), right[order].tolist(), shared[order].tolist(), strict=True):
        into, few = classes.setdefault(i, [i]), classes.setdefault(j, [j])
        if len(into) < len(few):
            into, few = few, into
        for position in few:
            insort(into, position)
        for position in few:
            at = bisect_left(into, position)
            for low, high in pairwise(into[max(at - 1, 0):at + 2]):
                # Neighbours within ``few`` met before, at a higher LCP.
                if high - low <= lcp and classes[low] is not classes[high]:
                    found.append((low, high - low + lcp, high - low))
        for position in few:
            classes[position] = into
    runs = np.array(found, np.int64).reshape(-1, 3)
    start, length, period = runs.T
    before = np.maximum(start - 1, 0)
    longer = (start > 0) & (text[before] == text[start]) & (word[before] == word[before + period])
    runs = runs[~longer & (length >= shortest)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words left when every run keeps its first period only, joined by spaces."""
    held = text.split()
    cover = np.zeros(len(held) + 1, np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([held[k] for k in np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()] if len(runs) else held)


RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _find(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for low, high in chunks(offsets):
                bounds = offsets[low:high + 1] - offsets[low]
                part = data[offsets[low]:offsets[high]]
                found = words(part, bounds, separators())
                number = span_hashes(prefix_sums(part, byte_values(False)), found.start, found.end)
                text = text_numbers(found.first)
                runs = periodic_runs(number, text, shortest)
                first = np.searchsorted(runs[:, 0], found.first)
                runs[:, 0] -= found.first[text[runs[:, 0]]]
                whole = part.tobytes()
                kept = [_collapse(whole[bounds[k]:bounds[k + 1]], runs[first[k]:first[k + 1]]) for k in range(high - low)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[low:high], pa.array(found.counts()),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(
                         [pa.array(np.ascontiguousarray(c)) for c in runs.T], fields=list(RUNS.value_type))),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])
    return run


def collapsed(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Periodic runs of words in every text, and the text with one period of each.

    A run has ``shortest`` words and two of its smallest period at least. Reads doc_id
    and text and returns one row per row: doc_id, n_words, runs (start and length in
    words, period; by start and period) and collapsed. A word goes if any run holds it
    after that run's first period. White space becomes single spaces. Null, empty and
    blank texts have no words. Repeated rows give repeated results.
    """
    if shortest < 2:
        raise ValueError("shortest must be 2 or more")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _find(shortest), "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                         "collapsed string")


ship_with_tasks(__name__)
