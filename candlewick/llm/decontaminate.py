"""Training texts that contain benchmark items, found through a BM25 index of the items.

Every passage of every text queries the index. As in block-max WAND, upper
bounds decide how far a passage is scored: first the greatest impacts of its
telling words, then the greatest impacts per block of items, then the items
themselves. What scores above a share of an item's own score is compared with
the item's question and with its answer, each on its own: a text that only asks
the question doesn't give the item away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.llm.text import (byte_values, chunks, mix, prefix_sums, separators, span_hashes, text_numbers, utf8,
                                 words)

#: Items are indexed in blocks of at most this many bytes; each block is searched with every text.
INDEX_BYTES = 32 << 20
#: BM25's saturation and length constants.
K1, B = 1.2, 0.75
#: Items per block of the index.
BLOCK = 16
#: Passages times items that are scored at once.
CELLS = 1 << 21
LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

RESULT = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double,first_word:int>>"


def _hashed(data: np.ndarray, offsets: np.ndarray):
    found = words(data, offsets, separators(LETTERS))
    return found, span_hashes(prefix_sums(data, byte_values(True)), found.start, found.end)


def _runs(hashed: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` words in a row."""
    out = np.full(max(0, len(hashed) - width + 1), width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(3) + hashed[k:k + len(out)])
    return out


def _ranges(first: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions of all postings of the terms ``at`` in a table grouped by term."""
    sizes = first[at + 1] - first[at]
    return np.repeat(first[at] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


@dataclass
class Index:
    """Items of a benchmark by word, with the greatest impacts per word and block."""

    ids: list[int]
    texts: list[str]
    share: float

    def __post_init__(self):
        questions = [t.find("?") + 1 or None for t in self.texts]
        data, offsets = utf8(pa.array(self.texts, pa.string()))
        found, hashed = _hashed(data, offsets)
        item = text_numbers(found.first)
        length = found.counts()
        self.terms, term = np.unique(hashed, return_inverse=True)
        pair, often = np.unique(term * len(self.ids) + item, return_counts=True)
        term, item = pair // len(self.ids), pair % len(self.ids)
        held = np.bincount(term, minlength=len(self.terms))
        rarity = np.log(1 + (len(self.ids) - held + 0.5) / (held + 0.5))
        norm = K1 * (1 - B + B * length / max(1.0, length.mean()))
        impact = rarity[term] * often * (K1 + 1) / (often + norm[item])
        own = np.bincount(item, impact, len(self.ids))
        self.least = np.where(length > 0, own * self.share - 1e-9, np.inf)
        # Items with like thresholds share a block, which keeps the block's bound tight.
        place = np.empty(len(self.ids), np.int64)
        place[np.argsort(self.least, kind="stable")] = np.arange(len(self.ids))
        block = place[item] // BLOCK
        self.item, self.impact, self.block = item, impact, block
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        n = int(block.max(initial=0)) + 1
        pair, where = np.unique(term * n + block, return_inverse=True)
        self.block_impact = np.zeros(len(pair))
        np.maximum.at(self.block_impact, where, impact)
        self.block_of = pair % n
        self.block_first = np.searchsorted(pair // n, np.arange(len(self.terms) + 1))
        self.block_least = np.full(n, np.inf)
        np.minimum.at(self.block_least, place // BLOCK, self.least)
        most = np.zeros(len(self.terms))
        np.maximum.at(most, term, impact)
        # Words whose impacts together stay under a third of the least threshold can't decide alone.
        order = np.argsort(most, kind="stable")
        slack = self.least.min(initial=np.inf) / 3
        common = order[np.cumsum(most[order]) <= slack] if np.isfinite(slack) else order
        self.needed = self.least.min(initial=np.inf) - most[common].sum()
        self.most = most
        self.most[common] = 0
        telling = self.terms[most > 0]
        self.known = np.zeros(1 << 20, bool)
        self.known[telling >> np.uint64(44)] = True
        self.half = max(32, int(length.max(initial=1)))
        self.parts = []
        for i, cut in enumerate(questions):
            h = hashed[found.first[i]:found.first[i + 1]]
            middle = len(h) // 2
            if cut:
                middle = int(np.searchsorted(found.start[found.first[i]:found.first[i + 1]] - offsets[i],
                                             len(self.texts[i][:cut].encode())))
            # A part under three words, as many answers are, is looked for as one run.
            self.parts.append([(min(3, len(part)), np.unique(_runs(part, min(3, len(part)))))
                               if len(part) else None for part in (h[:middle], h[middle:])])

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are in the index, and their numbers there."""
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = np.flatnonzero(self.terms[place] == terms)
        return held, place[held]

    def passages(self, hashed: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first and last word of each passage that may reach a threshold. Passages
        overlap by half, so an item always lies whole in one."""
        halves = -(-np.diff(first) // self.half)
        base = np.concatenate([[0], np.cumsum(halves)])
        if not len(self.terms):
            return base[:0], base[:0], base[:0]
        near = np.flatnonzero(self.known[hashed >> np.uint64(44)])
        held, term = self.find(hashed[near])
        at = near[held]
        text = np.searchsorted(first, at, side="right") - 1
        sums = np.bincount(base[text] + (at - first[text]) // self.half, self.most[term], base[-1])
        text = text_numbers(base)
        after = np.where(np.append(text[1:] == text[:-1], False), np.append(sums[1:], 0), 0) if len(sums) else sums
        k = np.flatnonzero(sums + after >= self.needed)
        start = first[text[k]] + (k - base[text[k]]) * self.half
        return text[k], start, np.minimum(start + 2 * self.half, first[text[k] + 1])

    def items(self, hashed: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[tuple[int, int, float]]:
        """Passage, item and score wherever a BM25 score reaches the item's threshold.

        Passages are scored together, as many as a table of passages by items may hold.
        """
        out: list[tuple[int, int, float]] = []
        step = max(1, CELLS // len(self.ids))
        for low in range(0, len(start), step):
            begin, size = start[low:low + step], (end - start)[low:low + step]
            n = len(size)
            passage = np.repeat(np.arange(n), size)
            at = np.arange(len(passage)) + np.repeat(begin - np.cumsum(size) + size, size)
            held, term = self.find(hashed[at])
            pair = np.unique(passage[held] * len(self.terms) + term)
            passage, term = pair // len(self.terms), pair % len(self.terms)
            at, blocks = _ranges(self.block_first, term), len(self.block_least)
            of = np.repeat(passage, np.diff(self.block_first)[term])
            bound = np.bincount(of * blocks + self.block_of[at], self.block_impact[at], n * blocks)
            open_blocks = (bound.reshape(n, blocks) >= self.block_least)
            keep = open_blocks.any(axis=1)[passage]
            passage, term = passage[keep], term[keep]
            at, of = _ranges(self.first, term), np.repeat(passage, np.diff(self.first)[term])
            keep = open_blocks[of, self.block[at]]
            at, of = at[keep], of[keep]
            scores = np.bincount(of * len(self.ids) + self.item[at], self.impact[at], n * len(self.ids))
            which, item = np.nonzero(scores.reshape(n, -1) >= self.least)
            out += zip((which + low).tolist(), item.tolist(), scores[which * len(self.ids) + item].tolist())
        return out

    @staticmethod
    def _share(part: tuple[int, np.ndarray], passage: np.ndarray, runs: dict[int, np.ndarray]) -> float:
        """Share of a question's or answer's runs in a passage, whose own runs are kept by width."""
        width, wanted = part
        if width not in runs:
            runs[width] = _runs(passage, width)
        return float(np.isin(wanted, runs[width]).mean())

    def search(self, column: pa.Array, overlap: float) -> list[list[dict]]:
        """Items that each text contains, the best passage for each."""
        data, offsets = utf8(column)
        out: list[list[dict]] = []
        for i, j in chunks(offsets):
            found, hashed = _hashed(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            best: list[dict[int, dict]] = [{} for _ in range(j - i)]
            texts, starts, ends = self.passages(hashed, found.first)
            last, runs = -1, {}
            for passage, item, score in self.items(hashed, starts, ends):
                if passage != last:
                    last, runs = passage, {}
                text, start, end = int(texts[passage]), int(starts[passage]), int(ends[passage])
                shares = [None if part is None else self._share(part, hashed[start:end], runs)
                          for part in self.parts[item]]
                if min(share for share in shares if share is not None) < overlap:
                    continue
                if score > best[text].get(item, {"score": -1.0})["score"]:
                    best[text][item] = {"item_id": self.ids[item], "score": score, "question_overlap": shares[0],
                                        "answer_overlap": shares[1], "first_word": start - int(found.first[text])}
            out += [list(x.values()) for x in best]
        return out


def indexes(benchmark: DataFrame, share: float = 0.4, index_bytes: int = INDEX_BYTES) -> list[Index]:
    """Index the items (item_id, text) in blocks of bounded size.

    Items without text are left out; items that repeat both columns count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("length(text) > 0").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks, out = -(-size // index_bytes), []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        rows.sort(key=lambda r: (r["item_id"] is not None, r["item_id"], r["text"]))
        if rows:
            out.append(Index([r["item_id"] for r in rows], [r["text"] for r in rows], share))
    return out


def contained_items(text: Column, index: Index, overlap: float = 0.5) -> Column:
    """The items of ``index`` that each text contains, as an array of structs.

    An item counts when a passage reaches the index's share of the item's own
    score and holds ``overlap`` of the three-word runs of its question and as much
    of its answer. The question ends at the first question mark, else halfway; an
    answer of one or two words must be there in full. The overlap of a part that an
    item lacks is null. Null and empty texts contain nothing, and a text that
    repeats an item has it once, by its best passage.
    """
    @F.arrow_udf(RESULT)
    def search(column: pa.Array) -> pa.Array:
        fields = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                            ("answer_overlap", pa.float64()), ("first_word", pa.int32())])
        return pa.array(index.search(column, overlap), pa.list_(fields))
    return search.asNondeterministic()(text)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains: doc_id, item_id,
    score, question_overlap, answer_overlap and the passage's first_word."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    found = [docs.select("doc_id", F.explode(contained_items(F.col("text"), index)).alias("leak"))
             for index in indexes(benchmark)]
    out = found[0] if found else docs.limit(0).select(
        "doc_id", F.explode(F.lit(None).cast(RESULT)).alias("leak"))
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no item of the benchmark; columns are unchanged."""
    for index in indexes(benchmark):
        name = "leaks"
        while name in docs.columns:
            name += "_"
        docs = docs.withColumn(name, contained_items(docs["text"].cast("string"), index)).where(
            F.size(name) == 0).drop(name)
    return docs


ship_with_tasks(__name__)
