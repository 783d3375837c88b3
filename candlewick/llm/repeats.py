"""Remove long byte strings that occurred earlier in the corpus.

Suffixes are ordered only through their first ``length`` bytes, by passes over
most significant digits; groups that stay equal through the last digit are
exactly the repeated windows. Two steps keep this from touching every suffix:

1. Each window of ``length`` bytes names one anchor in it, the inner string of
   ``ANCHOR`` bytes with the smallest hash. Equal windows name equal anchors, so
   only windows whose anchor occurs twice are sorted.
2. The sort is dealt out by anchor, each task taking a bounded share of bytes.

What is repeated within a batch is settled there and sent on once, so a passage
that a third of all texts share doesn't meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.llm.text import byte_values, mix, powers, prefix_sums, text_numbers, utf8

#: Bytes of an anchor; shorter strings recur by chance, longer ones give more anchors.
ANCHOR = 40
#: Bytes of text for each task that looks for repeated anchors, and window bytes sorted at once.
SHARE_BYTES, SORT_BYTES = 32 << 20, 1 << 20
#: Positions in a piece of text take this many bits beside the hash that ranks anchors.
POSITION_BITS = 21
DIGITS = 4

#: An anchor's hash, the row and its document's rank (0 until windows are sorted), the first
#: window that names the anchor and how many do.
ENTRY = np.dtype([("anchor", "u8"), ("row", "i8"), ("doc", "i8"), ("start", "i8"), ("count", "u1")])
PACKED = "part long, known boolean, entries binary, context binary"


def _pieces(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Texts (first, last) and bytes (from, to) to scan together; a long text is cut into
    pieces that overlap so that each window lies in one."""
    limit = (1 << POSITION_BITS) - length - 1
    first, n = 0, len(offsets) - 1
    while first < n:
        upto = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        if upto > first:
            yield first, upto, int(offsets[first]), int(offsets[upto])
            first = upto
        else:
            for start in range(int(offsets[first]), int(offsets[first + 1]), limit - length):
                yield first, first + 1, start, min(start + limit - 1, int(offsets[first + 1]))
            first += 1


def _span_hash(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes at every position."""
    n = len(sums) - width
    return mix((sums[width:] - sums[:n]) * powers(len(sums))[1][:n])


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows for each run of windows that
    name the same anchor. ``bounds`` are the texts' offsets; no window crosses one."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashed = _span_hash(prefix_sums(data, byte_values(False)), ANCHOR)
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = (mix(hashed) & ~low) | np.arange(len(hashed), dtype=np.uint64)
    reach, done = length - ANCHOR + 1, 1
    while done < reach:  # minimum over ``done`` positions, doubled until it spans the window
        step = min(done, reach - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    at = (least & low).astype(np.int64)
    valid = np.zeros(len(at) + length, np.int32)
    starts, stops = bounds[:-1], np.maximum(bounds[1:] - length + 1, bounds[:-1])
    np.add.at(valid, starts, 1)
    np.add.at(valid, stops, -1)
    valid = np.cumsum(valid[:len(at)]) > 0
    change = np.ones(len(at), bool)
    change[1:] = (at[1:] != at[:-1]) | ~valid[:-1]
    edge = bounds[(bounds > 0) & (bounds < len(at))]
    change[edge] = True
    first = np.flatnonzero(change & valid)
    ends = np.searchsorted(first, np.flatnonzero(valid), side="right") - 1
    return hashed[at[first]], first, np.bincount(ends, minlength=len(first))


def packed(data: bytes) -> bytes:
    """``data`` compressed, after its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _pack_entries(entries: np.ndarray) -> bytes:
    """Field by field, which compresses far better than entry by entry."""
    return packed(b"".join(np.ascontiguousarray(entries[name]).tobytes() for name in ENTRY.names))


def _unpack_entries(data: bytes) -> np.ndarray:
    data = unpacked(data)
    entries, at = np.empty(len(data) // ENTRY.itemsize, ENTRY), 0
    for name in ENTRY.names:
        entries[name] = np.frombuffer(data, ENTRY[name], len(entries), at)
        at += ENTRY[name].itemsize * len(entries)
    return entries


def _emit(parts: np.ndarray, known: bool, entries: np.ndarray, context: list[bytes] | None = None):
    order = np.argsort(parts, kind="stable")
    cuts = np.flatnonzero(np.diff(parts[order])) + 1
    groups = np.split(order, cuts) if len(order) else []
    return pa.RecordBatch.from_arrays([
        pa.array([int(parts[g[0]]) for g in groups], pa.int64()), pa.array([known] * len(groups), pa.bool_()),
        pa.array([_pack_entries(entries[g]) for g in groups], pa.binary()),
        pa.array([packed(b"".join([context[k] for k in g])) if context else None for g in groups], pa.binary())],
        ["part", "known", "entries", "context"])


def _once(rows: np.ndarray) -> np.ndarray:
    """Which texts of a batch are the first of their row key; the others are the same document again."""
    first = np.zeros(len(rows), bool)
    first[np.unique(rows, return_index=True)[1]] = True
    return first


def _scan(length: int, parts: int):
    """Anchors of every text, packed by the task that counts them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            row = batch.column("row_key").to_numpy(zero_copy_only=False)
            once, found = _once(row), []
            for i, j, start, end in _pieces(offsets, length):
                bounds = np.clip(offsets[i:j + 1], start, end) - start
                hashed, first, count = anchors(data[start:end], bounds, length)
                text = np.searchsorted(offsets[i:j + 1], first + start, side="right") - 1 + i
                entries = np.empty(len(first), ENTRY)
                entries["anchor"], entries["row"], entries["doc"] = hashed, row[text], 0
                entries["start"], entries["count"] = first + start - offsets[text], count
                found.append(entries[once[text]])
            if not found:
                continue
            entries = np.concatenate(found)
            _, at, often = np.unique(entries["anchor"], return_index=True, return_counts=True)
            yield _emit((entries["anchor"][at] % np.uint64(parts)).astype(np.int64), False, entries[at])
            again = np.isin(entries["anchor"], entries["anchor"][at[often > 1]])
            # Repeated here already: no need to meet the others, so these go to any task.
            yield _emit((entries["row"][again] % parts).astype(np.int64), True, entries[again])
    return run


def _entries(table: pa.Table, known: bool) -> np.ndarray:
    chosen = table.filter(pa.compute.equal(table.column("known"), known)).column("entries").to_pylist()
    return np.concatenate([np.empty(0, ENTRY), *map(_unpack_entries, chosen)])


def _repeated(table: pa.Table) -> pa.Table:
    """The entries whose anchor occurs elsewhere."""
    entries = _entries(table, False)
    _, where, often = np.unique(entries["anchor"], return_inverse=True, return_counts=True)
    entries = np.concatenate([entries[often[where] > 1], _entries(table, True)])
    return pa.table({"row_key": entries["row"], "anchor": entries["anchor"].astype(np.int64),
                     "start": entries["start"], "count": entries["count"].astype(np.int32)})


def _contexts(length: int, parts: int):
    """The bytes of all windows that name a repeated anchor, packed by anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            marks = batch.column("marks")
            text = text_numbers(np.asarray(marks.offsets, np.int64) - marks.offsets[0].as_py())
            inner = marks.flatten()
            entries = np.empty(len(inner), ENTRY)
            for name in ("anchor", "start", "count"):
                entries[name] = inner.field(name).to_numpy(zero_copy_only=False).astype(ENTRY[name])
            row = batch.column("row_key").to_numpy(zero_copy_only=False)
            entries["row"] = row[text]
            entries["doc"] = batch.column("rank_id").to_numpy(zero_copy_only=False)[text]
            order = np.lexsort((entries["start"], entries["row"], entries["doc"]))
            order = order[_once(row)[text[order]]]
            seen: set[bytes] = set()
            first, context, again = [], [], []
            for k in order.tolist():
                at = offsets[text[k]] + entries["start"][k]
                held = data[at:at + int(entries["count"][k]) + length - 1].tobytes()
                if held in seen:
                    again.append(k)
                else:
                    seen.add(held)
                    first.append(k)
                    context.append(held)
            kept = entries[first]
            yield _emit((mix(kept["anchor"]) % np.uint64(parts)).astype(np.int64), False, kept, context)
            yield _emit((entries["row"][again] % parts).astype(np.int64), True, entries[again])
    return run


def repeated_windows(context: np.ndarray, entries: np.ndarray, length: int) -> np.ndarray:
    """Positions in ``context`` where a window begins that also begins earlier.

    ``context`` holds the windows' bytes entry by entry. Each pass splits groups of
    still equal windows by the next digit and drops windows that stand alone.
    """
    sizes = entries["count"].astype(np.int64)
    base = np.concatenate([[0], np.cumsum(sizes + length - 1)])[:-1]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = base[owner] + inside
    sums = prefix_sums(context, byte_values(False))
    cuts = np.linspace(0, length, DIGITS + 1).astype(int)
    group = np.zeros(len(at), np.int64)
    left = np.arange(len(at))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        digit = _span_hash(sums, high - low)[at[left] + low]
        order = np.lexsort((digit, group[left]))
        left, digit = left[order], digit[order]
        new = np.ones(len(left), bool)
        new[1:] = (digit[1:] != digit[:-1]) | (group[left][1:] != group[left][:-1])
        number = np.cumsum(new) - 1
        group[left] = number
        left = left[np.bincount(number, minlength=1)[number] > 1]
    begin = entries["start"][owner[left]] + inside[left]
    order = np.lexsort((begin, entries["row"][owner[left]], entries["doc"][owner[left]], group[left]))
    left, begin = left[order], begin[order]
    first = np.ones(len(left), bool)
    first[1:] = group[left][1:] != group[left][:-1]
    lead = np.flatnonzero(first)[np.cumsum(first) - 1] if len(left) else left
    row = entries["row"][owner[left]]
    return left[(row != row[lead]) | (begin != begin[lead])]


def _sort(length: int):
    def run(table: pa.Table) -> pa.Table:
        known = _entries(table, True)
        rows, starts, ends = [known["row"]], [known["start"]], [known["start"] + known["count"] + length - 1]
        entries = _entries(table, False)
        held = table.filter(pa.compute.invert(table.column("known"))).column("context").to_pylist()
        context = np.frombuffer(b"".join(map(unpacked, held)), np.uint8)
        sizes = entries["count"].astype(np.int64) + length - 1
        base = np.cumsum(sizes) - sizes
        order = np.argsort(entries["anchor"], kind="stable")
        cut = np.flatnonzero(np.diff(entries["anchor"][order])) + 1
        share = np.cumsum(sizes[order]) // SORT_BYTES
        cut = cut[np.diff(np.concatenate([[0], share[cut]])) > 0] if len(cut) else cut
        for chosen in np.split(order, cut) if len(order) else []:
            own = sizes[chosen]
            at = np.repeat(base[chosen] - (np.cumsum(own) - own), own) + np.arange(own.sum())
            windows = repeated_windows(context[at], entries[chosen], length)
            count = entries["count"][chosen].astype(np.int64)
            owner = np.repeat(np.arange(len(chosen)), count)
            windows.sort()
            begin = np.ones(len(windows), bool)
            begin[1:] = (np.diff(windows) > 1) | (owner[windows[1:]] != owner[windows[:-1]])
            first = windows[begin]
            last = windows[np.append(np.flatnonzero(begin)[1:] - 1, len(windows) - 1)] if len(windows) else first
            entry = chosen[owner[first]]
            inside = first - (np.cumsum(count) - count)[owner[first]]
            rows.append(entries["row"][entry])
            starts.append(entries["start"][entry] + inside)
            ends.append(starts[-1] + (last - first) + length)
        return pa.table({"row_key": np.concatenate(rows), "start": np.concatenate(starts), "end": np.concatenate(ends)})
    return run


SPANS = "array<struct<start:bigint,end:bigint>>"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and take them out."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        spans, kept = [], []
        for k, found in enumerate(batch.column("found").to_pylist()):
            text, merged, rest, at = data[offsets[k]:offsets[k + 1]].tobytes(), [], [], 0
            for span in sorted(found or (), key=lambda s: s["start"]):
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(dict(span))
            for span in merged:
                rest.append(text[at:span["start"]])
                at = span["end"]
            spans.append(merged)
            kept.append(b"".join([*rest, text[at:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts earlier.

    Earlier means in a document of smaller doc_id, or further up in the same one;
    no string crosses documents. Reads doc_id and text (as UTF-8; null is empty)
    and returns one row per input row: doc_id, n_bytes, spans (removed runs as
    byte offsets, in order) and kept, the remaining bytes. A null doc_id comes
    first. Rows that share a doc_id are ordered by a hash of their text; rows that
    repeat both count as one document and get equal results.
    """
    if not ANCHOR <= length <= ANCHOR + 255:
        raise ValueError(f"length must be from {ANCHOR} to {ANCHOR + 255}")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"),
                       text.alias("text"))
    rank = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("rank_id")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // SHARE_BYTES))
    found = (rows.select("row_key", rank, "text").mapInArrow(_scan(length, parts), PACKED)
             .groupBy("part").applyInArrow(_repeated, "row_key long, anchor long, start long, count int"))
    marks = found.groupBy("row_key").agg(F.collect_set(F.struct("anchor", "start", "count")).alias("marks"))
    spans = (rows.join(marks, "row_key").select("row_key", rank, "text", "marks")
             .mapInArrow(_contexts(length, parts), PACKED)
             .groupBy("part").applyInArrow(_sort(length), "row_key long, start long, end long")
             .groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("found")))
    return rows.join(spans, "row_key", "left").select("doc_id", "text", "found").mapInArrow(
        _cut, f"doc_id long, n_bytes long, spans {SPANS}, kept binary")


ship_with_tasks(__name__)
