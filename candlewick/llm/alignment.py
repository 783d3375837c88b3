"""Align the tokens of two tokenizers over the same text, and weigh the links.

A text has two rising arrays of token ends. Mostly both go in step, so the aligner
compares stretches of them at the current shift between indexes, doubling a stretch
while it agrees and halving it where it doesn't. It walks token by token only
through groups where the two cut differently, and goes on with the shift found there.

Links are counted over the corpus, so that a link shows how usual it is. Documents
come in blocks of bounded size: only the distinct pairs of a block meet the counts,
so a pair that every document has costs one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.llm.storage import stored
from candlewick.llm.text import chunks, utf8
from candlewick.llm.vocabularies import byte_level, pieces

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Bytes of text aligned together. A worker needs about a hundred times as much memory for them.
PART_BYTES = 1 << 19


def diagonals(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token of a and of b in every group, a group being what lies between common ends.

    Both arrays rise strictly to the same last end.
    """
    # What follows the last end never agrees.
    ends_a, ends_b = np.append(ends_a, -1), np.append(ends_b, -2)
    a, b = ends_a.tolist(), ends_b.tolist()
    left, right, width = ends_a.tobytes(), ends_b.tobytes(), ends_a.itemsize  # stretches compare as bytes
    i = j = 0
    starts, shifts, runs = [], [], []
    while i < len(a) - 1:
        x, y = a[i], b[j]
        while x != y:  # a group that the tokenizers cut differently: walk to its end
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        start, shift = i, j - i
        i += 1
        if a[i] == b[i + shift]:
            i, step, rising = i + 1, 2, True
            while step:  # a one-to-one stretch at this shift
                at, size = width * i, width * step
                if left[at:at + size] == right[at + width * shift:at + width * shift + size]:
                    i += step
                    step = step * 2 if rising else step // 2
                else:
                    step, rising = step // 2, False
        starts.append(start)
        shifts.append(shift)
        runs.append(i - start)
        j = i + shift
    runs = np.array(runs, np.int64)
    last = np.repeat(np.array(starts, np.int64) - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    return last, last + np.repeat(np.array(shifts, np.int64), runs)


class _Tokens:
    """The bytes of each id of a tokenizer, joined, and labels to write ids with."""

    def __init__(self, tokens: list[bytes], marks: str):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.labels = np.array([f"{i}{mark}" for mark in marks for i in range(len(tokens))], object)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of these tokens one after another."""
        sizes = self.sizes[ids]
        return self.data[np.repeat(self.first[ids] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def _flat(found: list, texts: list[bytes], tokens: _Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts, how many each has, and whether they spell the text."""
    ids, counts = np.concatenate([np.empty(0, np.int64), *found]).astype(np.int64), np.array([len(f) for f in found], np.int64)
    ends = np.concatenate([[0], np.cumsum(tokens.sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
    spelled = tokens.spell(ids).tobytes()
    return ids, counts, np.array([spelled[i:j] == t for i, j, t in zip(ends[:-1], ends[1:], texts, strict=True)], bool)


def _part(texts: list[str], found_a: list, found_b: list, a: _Tokens, b: _Tokens) -> list[pa.Array]:
    """Align all texts of a part in one go: they meet where one ends and the next begins."""
    whole = [(" " + t).encode() if t else b"" for t in texts]
    (ids_a, n_a, good), (ids_b, n_b, same) = _flat(found_a, whole, a), _flat(found_b, whole, b)
    good &= same
    ids_a, ids_b = ids_a[np.repeat(good, n_a)], ids_b[np.repeat(good, n_b)]
    n_a, n_b = n_a * good, n_b * good
    ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    last_a, last_b = diagonals(ends_a, ends_b)
    text_a = np.repeat(np.arange(len(texts)), n_a)
    n_groups = np.bincount(text_a[last_a], minlength=len(texts))

    # Written group by group: ids of a, then of b, each with the mark that follows it.
    label_a, label_b = ids_a.copy(), ids_b.copy()
    label_a[last_a] += len(a.sizes)
    label_b[last_b] += len(b.sizes)
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    words = np.empty(len(ids_a) + len(ids_b), object)
    words[np.arange(len(ids_a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)] = a.labels[label_a]
    words[np.arange(len(ids_b)) + np.repeat(np.cumsum(size_a), size_b)] = b.labels[label_b]
    ends, words = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist(), words.tolist()
    groups = ["".join(words[i:j])[:-1] for i, j in zip(ends[:-1], ends[1:], strict=True)]

    # Every end of either tokenizer closes one link.
    closed = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    closed = closed[np.diff(closed, prepend=-1) > 0]
    at_a, at_b = np.searchsorted(ends_a, closed), np.searchsorted(ends_b, closed)
    n_links = np.bincount(text_a[at_a], minlength=len(texts))
    numbers, times = np.unique((text_a[at_a] * len(a.sizes) + ids_a[at_a]) * len(b.sizes) + ids_b[at_b], return_counts=True)
    owner, pair = np.divmod(numbers, len(a.sizes) * len(b.sizes))
    first = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    pairs = pa.array((pair // len(b.sizes) << 32) + pair % len(b.sizes))
    return [*map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(first, pairs), pa.ListArray.from_arrays(first, pa.array(times, pa.int32()))]


def _align(file_a: bytes, file_b: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (model_a, tokens_a), (model_b, tokens_b) = byte_level(file_a), pieces(file_b)
        a, b = _Tokens(tokens_a, ",|"), _Tokens(tokens_b, ",;")
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            offsets = utf8(batch.column("text"))[1]
            for first, last in chunks(offsets, BLOCK_BYTES):
                for low, high in chunks(offsets[first:last + 1], PART_BYTES):
                    rows = batch.slice(first + low, high - low)
                    texts = [t or "" for t in rows.column("text").to_pylist()]
                    found_a = [model_a.encode_to_numpy(" " + t, disallowed_special=()) if t else [] for t in texts]
                    columns = _part(texts, found_a, model_b.encode(texts, num_threads=1), a, b)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id"), pa.array([block] * len(texts), pa.int64()), *columns],
                        ["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])
                block += 1
    return run


def aligned(docs: DataFrame, file_a: bytes, file_b: bytes) -> DataFrame:
    """Token groups and links of every document, between a byte-level and a piece tokenizer.

    Both see a space and then the text; the piece tokenizer adds it itself. Groups end
    where tokens of both end, and tokens link where they share bytes. Reads doc_id and
    text. Returns doc_id, n_a, n_b, n_groups, n_links, groups (ids as ``a1,a2|b1;a3|b2``),
    pairs (distinct links, id of a times 2**32 plus id of b), times (how often each
    occurs) and block (documents aligned together). Null and empty texts, and those
    that a tokenizer doesn't give back byte for byte, have no tokens. Rows that repeat
    each count.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _align(file_a, file_b), "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, "
                                "groups string, pairs array<long>, times array<int>")


def _weigh(table: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of each document's links."""
    known = counts.column("pair").to_numpy()
    order = np.argsort(known)
    count, best = counts.column("count").to_numpy()[order], counts.column("best").to_numpy()[order]
    pairs, times = (table.column(c).combine_chunks() for c in ("pairs", "times"))
    times, size = times.flatten().to_numpy(), pairs.value_lengths().to_numpy()
    at = np.searchsorted(known[order], pairs.flatten().to_numpy())
    ends = np.concatenate([[0], np.cumsum(size)])
    sums = [np.concatenate([[0], np.cumsum(times * w)])[ends] for w in (best[at], count[at])]
    for name, values in zip(("n_best", "count_sum"), sums, strict=True):
        table = table.append_column(name, pa.array(np.diff(values).astype(np.int64)))
    return table.drop_columns(["block", "pairs", "times"])


def weighed(aligned: DataFrame) -> DataFrame:
    """``aligned`` rows with what the whole corpus says about their links.

    n_best counts the links whose pair is the most frequent one of its b token (ties
    included), and count_sum adds up the frequency of every link's pair. Columns pairs,
    times and block go; all others stay. Reads ``aligned`` twice, so it is stored first.
    """
    held = stored(aligned)
    links = held.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    per_block = links.groupBy("block", F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n"))
    found = stored(per_block)
    counts = found.groupBy("pair").agg(F.sum("n").alias("count"))
    b = F.col("pair").bitwiseAND((1 << 32) - 1).alias("b")
    highest = counts.groupBy(b).agg(F.max("count").alias("highest"))
    judged = counts.join(highest, b == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = found.select("block", "pair").join(judged, "pair")
    fields = [f for f in held.schema if f.name not in ("block", "pairs", "times")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", n_best long, count_sum long"
    return held.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_weigh, schema)


ship_with_tasks(__name__)
