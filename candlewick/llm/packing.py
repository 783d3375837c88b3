"""Pack tokenised documents into sequences of fixed capacity.

Each sequence starts with the longest piece left and is filled with the combination
of lengths that leaves the least slack, found by subset sums over a bitset; what it
uses is then removed. Only the number of pieces of each length matters to that, so
the search works on a table of at most ``capacity`` rows, whatever the corpus holds,
and one combination fills as many sequences as the counts allow. Pieces then take
the places of their length by their rank among equals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.llm.storage import stored
from candlewick.llm.text import chunks, utf8
from candlewick.llm.vocabularies import word_tokenizer

CAPACITY = 4096
#: The id that ends every document.
END = 1


def _cut(tokenizer: bytes, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id")
            for low, high in chunks(utf8(texts)[1]):
                ids, counts = words.encode([t or "" for t in texts[low:high].to_pylist()])
                data = np.insert(ids, np.cumsum(counts), end).astype("<u4").tobytes()
                first = np.concatenate([[0], np.cumsum(counts + 1)])
                number = -(-(counts + 1) // capacity)
                owner = np.repeat(np.arange(high - low), number)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
                start = piece * capacity
                length = np.minimum(counts[owner] + 1 - start, capacity)
                at = first[owner] + start
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(owner + low)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array([data[4 * a:4 * (a + n)] for a, n in zip(at.tolist(), length.tolist(), strict=True)],
                              pa.binary())], ["doc_id", "piece", "start", "length", "ids"])
    return run


def pieces(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Token ids of every document, documents over ``capacity`` ids cut into pieces of it.

    ``tokenizer`` is the content of a tokenizer file whose tokens don't cross white space.
    Reads doc_id and text; returns doc_id, piece (from 0), start, length and ids
    (little-endian unsigned 32-bit). Every document ends with the id ``end``, so one with
    a null or empty text is that id alone. Rows that repeat give pieces that repeat.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _cut(tokenizer, capacity, end), "doc_id long, piece int, start long, length long, ids binary")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``counts`` has what is there, longest first.

    Bit ``n`` of a bitset is set when some of the lengths seen so far add up to ``n``.
    Of equally full combinations, the one of longer pieces is taken.
    """
    sums, within, steps = 1, (1 << room + 1) - 1, []
    for length, count in counts.items():
        left, together = min(count, room // length), 1
        while left and not sums >> room:
            together = min(together, left)
            steps.append((length, together, sums))
            sums |= sums << length * together & within
            left -= together
            together *= 2
        if sums >> room:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, together, before in reversed(steps):
        if not before >> total & 1:
            total -= length * together
            taken[length] = taken.get(length, 0) + together
    return taken


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces: rows (length, first rank, first sequence, offset, pieces per sequence)."""
    left = dict(sorted(counts.items(), reverse=True))
    used, sequence, places = dict.fromkeys(left, 0), 0, []
    while left:
        longest = next(iter(left))
        others = {n: c - (n == longest) for n, c in left.items() if n <= capacity - longest and c > (n == longest)}
        taken = fullest(others, capacity - longest)
        taken[longest] = taken.get(longest, 0) + 1
        times, offset = min(left[n] // c for n, c in taken.items()), 0
        for length, count in taken.items():
            places.append((length, used[length], sequence, offset, count))
            used[length] += count * times
            offset += length * count
            left[length] -= count * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def _place(places: np.ndarray):
    """Sequence and offset of the pieces that have a length and a rank in it."""
    bits = 48
    keys = (places[:, 0] << bits) + places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            _, first, sequence, offset, count = places[np.searchsorted(keys, (length << bits) + rank, side="right") - 1].T
            place = pa.array(sequence + (rank - first) // count), pa.array(offset + (rank - first) % count * length)
            columns = {name: batch.column(name) for name in batch.schema.names if name != "rank"}
            yield pa.RecordBatch.from_pydict(columns | dict(zip(("sequence_id", "offset"), place, strict=True)))
    return run


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence that each goes to and its offset there.

    Reads length (1 to ``capacity``) and keeps all columns; sequence_id and offset replace
    columns of those names. Sequences have no gaps. An empty table gives an empty one.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    held = stored(pieces.select(*kept))
    counts = {r["length"]: r["count"] for r in held.groupBy("length").count().collect()}
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    # Ranks among pieces of one length: within each stored file, after those of the files before.
    rows = held.select(*kept, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.partitionBy("length").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("length", "_file").agg(F.count("*").alias("_n"))
             .select("length", "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_file").orderBy("_row")
    ranked = rows.join(files, ["length", "_file"]).select(
        *kept, (F.col("_before") + F.row_number().over(within) - 1).alias("rank"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema)
    return ranked.mapInArrow(_place(plan(counts, capacity)), f"{fields}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: sequence_id and ids, its pieces' ids in their places."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


ship_with_tasks(__name__)
