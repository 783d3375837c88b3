"""Quality rules from the text itself and from how often its lines recur on a host.

Lines are normalised (letter case, digits, white space) and hashed. A line held by
many documents of one host is boilerplate and is removed; a document that loses
most of its words that way is depleted and rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.llm.storage import stored
from candlewick.llm.text import (byte_values, chunks, powers, prefix_sums, separators, span_hashes, text_numbers, utf8,
                                 words)

#: A line is boilerplate when at least this many documents of its host hold it, and this share of them.
LINE_DOCS, LINE_SHARE = 10, 0.05
#: A document is depleted when boilerplate makes up more than this share of its words.
DEPLETED = 0.5
#: Base rules: fewest words, and most per cent of words in repeated windows of this many words.
LEAST_WORDS, MOST_REPEATED, REPEAT_WINDOW = 20, 30, 8
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sum(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _grouped_hashes(items: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each run [first, last) of item hashes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(items * powers(len(items) + 1)[0][:len(items)])])
    return span_hashes(sums, first, last)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, and the text that it belongs to."""
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    held = np.searchsorted(breaks, offsets)
    return start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(held) + 1)


def _normalised(data: np.ndarray, found, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each line's words without case, digits all alike, and the number of words."""
    values = byte_values(True)
    values[48:58] = values[48]
    hashed = span_hashes(prefix_sums(data, values), found.start, found.end)
    first, last = np.searchsorted(found.start, start), np.searchsorted(found.start, end)
    return _grouped_hashes(hashed, first, last), last - first


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for i, j in chunks(offsets):
            part, bounds = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            found = words(part, bounds, separators())
            counts = found.counts()
            exact = prefix_sums(part, byte_values(False))
            hashed = span_hashes(exact, found.start, found.end)
            inside = ~separators()[part] & ((part & 0xC0) != 0x80)
            symbol = np.zeros(256, bool)
            symbol[list(SYMBOLS)] = True

            start, end, owner = _lines(part, bounds)
            normal, n = _normalised(part, found, start, end)
            filled = n > 0
            start, end, owner, normal, n = (x[filled] for x in (start, end, owner, normal, n))
            whole = np.unique(np.rec.fromarrays([owner, span_hashes(exact, start, end)]))
            repeated_lines = np.bincount(owner, minlength=j - i) - np.bincount(whole.f0, minlength=j - i)

            text = text_numbers(found.first)
            at = np.flatnonzero(np.arange(len(text)) + REPEAT_WINDOW <= found.first[text + 1])
            window = _grouped_hashes(hashed, at, at + REPEAT_WINDOW)
            _, where, often = np.unique(np.rec.fromarrays([text[at], window]), return_inverse=True, return_counts=True)
            cover = np.zeros(len(text) + 1, np.int64)
            again = at[often[where] > 1]
            np.add.at(cover, again, 1)
            np.add.at(cover, again + REPEAT_WINDOW, -1)

            line, where = np.unique(np.rec.fromarrays([owner, normal]), return_inverse=True)
            size = np.bincount(where, n, len(line)).astype(np.int64)
            ends = np.searchsorted(line.f0, np.arange(j - i + 1)).astype(np.int32)
            lines = pa.StructArray.from_arrays([pa.array(line.f1.astype(np.int64)), pa.array(size)], ["line", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key")[i:j], batch.column("doc_id")[i:j], batch.column("host")[i:j],
                 pa.array(counts), pa.array(_sum(inside, bounds)), pa.array(_sum(symbol[part], bounds)),
                 pa.array(repeated_lines), pa.array(_sum(np.cumsum(cover[:-1]) > 0, found.first)),
                 pa.ListArray.from_arrays(ends, lines)], ["row_key", "doc_id", "host", *COUNTS, "lines"])


def quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure every document and judge it by the base rules and its host's common lines.

    Reads doc_id, text and the column named by ``host``. Returns one row per input
    row: row_key (hash of doc_id, text and host), doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, common (hashes of its lines
    to remove), common_words (words in them) and kept. Null texts have no words and
    fail the base rules; null is a host of its own. Copies of one text on a host
    count as one document, so being copied makes no text boilerplate.
    """
    rows = docs.select(F.xxhash64("doc_id", "text", host).alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(F.lit(1), host).alias("host"), F.col("text").cast("string").alias("text"))
    seen = stored(rows.mapInArrow(_measure, "row_key long, doc_id long, host long, " + ", ".join(
        f"{c} long" for c in COUNTS) + ", lines array<struct<line:bigint,n:bigint>>"))
    texts = seen.where("n_words > 0").groupBy("host", F.xxhash64("lines").alias("text")).agg(
        F.first("lines").alias("lines"))
    hosts = texts.groupBy("host").agg(F.count("*").alias("docs"))
    common = (texts.select("host", F.explode("lines.line").alias("line")).groupBy("host", "line").count()
              .where(F.col("count") >= LINE_DOCS).join(hosts, "host")
              .where(F.col("count") >= LINE_SHARE * F.col("docs")).select("host", "line"))
    lost = (seen.select("row_key", "host", F.explode("lines").alias("l")).select("row_key", "host", "l.*")
            .join(common, ["host", "line"]).groupBy("row_key")
            .agg(F.collect_set(F.struct("line", "n")).alias("held"))
            .select("row_key", F.col("held.line").alias("common"), F.aggregate("held", F.lit(0).cast("long"), lambda a, x: a + x["n"])
                    .alias("common_words")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = seen.drop("lines", "host").join(lost, "row_key", "left").withColumns({
        "base_failed": failed, "common": F.coalesce("common", F.array().cast("array<bigint>")),
        "common_words": F.coalesce("common_words", F.lit(0))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("common_words") <= DEPLETED * F.col("n_words")))


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        start, end, owner = _lines(data, offsets)
        normal, n = _normalised(data, words(data, offsets, separators()), start, end)
        common = [set(x or ()) for x in batch.column("common").to_pylist()]
        out: list[list[bytes]] = [[] for _ in common]
        for a, b, k, line, held in zip(start, end, owner, normal.astype(np.int64).tolist(), n, strict=True):
            if not held or line not in common[k]:
                out[k].append(data[a:b].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([b"\n".join(x).decode() for x in out])],
                                         ["doc_id", "text"])


def cleaned(docs: DataFrame, host: str = "source") -> DataFrame:
    """Kept documents (doc_id, text) without their host's common lines."""
    kept = quality(docs, host).where("kept").select("row_key", "common").dropDuplicates(["row_key"])
    rows = docs.select(F.xxhash64("doc_id", "text", host).alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    return rows.join(kept, "row_key").select("doc_id", "text", "common").mapInArrow(_strip, "doc_id long, text string")


ship_with_tasks(__name__)
