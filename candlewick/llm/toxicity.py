"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols: a learned lexicon of word stems gives abuse its weight,
short word lists mark threats, targets, negation and reported speech. One small
transducer per kind follows its own symbols; their composition reads a clause
and says in which context each abusive word or threat stands. The document's
score is a logistic function of the weights gathered per context.

Lexicon and coefficients are learned from labelled rows: the lexicon by
counting, over all sampled texts, how many toxic and clean ones hold a stem.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.llm.storage import stored
from candlewick.llm.text import (byte_values, chunks, mix, powers, prefix_sums, separators, span_hashes,
                                 text_numbers, utf8, words)

#: Labelled texts that a model is fitted on at most (about; drawn by hash of the doc_id).
TRAINING_TEXTS = 20_000
#: Stem lengths in bytes, and the most stems that a lexicon holds.
STEMS, LEXICON = range(3, 13), 5_000

#: Word lists in English, German, French and Spanish.
THREATS = "kill hurt destroy beat shoot burn töten schlagen vernichten tuer frapper détruire matar golpear destruir"
TARGETS = "you your he she they him her them du dich ihr sie er tu toi vous il elle ils tú te usted él ella ellos"
NEGATIONS = "not never no isn't don't nicht nie kein keine pas jamais ne nunca jamás"
REPORTS = ("said says called calls wrote quoted reported sagte nannte schrieb berichtete dit disait appelé écrit dijo "
           "llamó escribió")

WORD_BYTES = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'"
CLAUSE_ENDS = b".!?;:\n"
OTHER, ABUSE, THREAT, TARGET, NEGATION, REPORT = range(6)


@dataclass(frozen=True)
class Transducer:
    """A deterministic machine: ``moves[state][symbol]`` is the next state, 0 the first."""

    moves: tuple[tuple[int, ...], ...]

    def compose(self, other: Transducer) -> Transducer:
        """Both machines reading the same clause; a state pairs one state of each."""
        n = len(other.moves)
        return Transducer(tuple(
            tuple(a * n + b for a, b in zip(x, y, strict=True))
            for x, y in itertools.product(self.moves, other.moves)))


def _latch(symbol: int) -> Transducer:
    """From its symbol on, to the clause's end, in state 1."""
    return Transducer((tuple(int(s == symbol) for s in range(6)), (1,) * 6))


def _next_words(symbol: int, reach: int) -> Transducer:
    """In a state above 0 for the next ``reach`` symbols after its own."""
    rows = [tuple(reach if s == symbol else max(0, state - 1) for s in range(6)) for state in range(reach + 1)]
    return Transducer(tuple(rows))


#: Reported speech holds to the clause's end, a negation for three marked words.
CONTEXT = _latch(REPORT).compose(_next_words(NEGATION, 3)).compose(_latch(TARGET))
N_CONTEXTS = len(CONTEXT.moves)
N_FEATURES = 8


def _lower(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return utf8(pc.utf8_lower(column.cast(pa.large_string())))


def _stems(data: np.ndarray, offsets: np.ndarray):
    """The chunk's words, and for each stem length the words that have it with its hash."""
    found = words(data, offsets, separators(WORD_BYTES))
    sums = prefix_sums(data, byte_values(False))
    length = found.end - found.start
    whole = span_hashes(sums, found.start, found.end)

    def each() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield np.arange(len(length)), whole
        for n in STEMS:
            longer = np.flatnonzero(length > n)
            start = found.start[longer]
            yield longer, mix(span_hashes(sums, start, start + n) ^ np.uint64(n))
    return found, whole, each()


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of a batch hold each stem."""
    for batch in batches:
        data, offsets = _lower(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
        for i, j in chunks(offsets):
            found, _, stems = _stems(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            text = text_numbers(found.first)
            at, hashed = (np.concatenate(x) for x in zip(*stems, strict=True))
            held = np.unique(np.rec.fromarrays([hashed, text[at]]))
            stem, where = np.unique(held.f0, return_inverse=True)
            bad = np.bincount(where, weights=toxic[i:j][held.f1], minlength=len(stem)).astype(np.int64)
            every = np.bincount(where, minlength=len(stem))
            yield pa.RecordBatch.from_arrays(
                [pa.array(stem.astype(np.int64)), pa.array(bad), pa.array(every - bad)], ["stem", "toxic", "clean"])


@dataclass
class Grammar:
    """Sorted stem hashes with their weights, and the logistic coefficients."""

    stems: np.ndarray
    weights: np.ndarray
    coefficients: np.ndarray

    def __post_init__(self):
        self.known = np.zeros(1 << 16, bool)
        self.known[self.stems >> np.uint64(48)] = True
        self.marks = {}
        for symbol, text in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)):
            _, hashed, _ = _stems(*_lower(pa.array([text])))
            self.marks |= dict.fromkeys(hashed.tolist(), symbol)

    def features(self, column: pa.Array) -> np.ndarray:
        """Weights gathered per context for each text: abuse plain, at a target, negated,
        reported; threats at a target and others; the heaviest clause; share of words."""
        data, offsets = _lower(column)
        out = np.zeros((len(offsets) - 1, N_FEATURES))
        ends = np.zeros(256, bool)
        ends[list(CLAUSE_ENDS)] = True
        threats = np.array([h for h, s in self.marks.items() if s == THREAT], np.uint64)
        for i, j in chunks(offsets):
            part = data[offsets[i]:offsets[j]]
            found, whole, stems = _stems(part, offsets[i:j + 1] - offsets[i])
            weight = np.zeros(len(whole))
            for at, hashed in stems:
                near = np.flatnonzero(self.known[hashed >> np.uint64(48)])
                place = np.minimum(np.searchsorted(self.stems, hashed[near]), max(0, len(self.stems) - 1))
                hit = self.stems[place] == hashed[near] if len(self.stems) else np.zeros(0, bool)
                np.maximum.at(weight, at[near[hit]], self.weights[place[hit]])
            threat = np.isin(whole, threats)
            hits = np.flatnonzero((weight > 0) | threat)
            if not len(hits):
                continue
            text = text_numbers(found.first)
            clause = np.cumsum(ends[part])[found.start] + text
            counts = found.counts()
            for members in np.split(hits, np.flatnonzero(np.diff(clause[hits])) + 1):
                first, last = np.searchsorted(clause, clause[members[0]]), members[-1] + 1
                row, heaviest = out[i + text[members[0]]], 0.0
                symbols = [ABUSE if w else self.marks.get(h, OTHER)
                           for h, w in zip(whole[first:last].tolist(), weight[first:last].tolist(), strict=True)]
                aimed = TARGET in symbols
                state = 0
                for symbol, w in zip(symbols, weight[first:last].tolist(), strict=True):
                    if symbol in (ABUSE, THREAT):
                        reported, denied = state >= N_CONTEXTS // 2, state % (N_CONTEXTS // 2) > 1
                        if symbol == THREAT:
                            row[4 if aimed and not denied and not reported else 5] += 1
                        else:
                            row[3 if reported else 2 if denied else 1 if aimed else 0] += w
                            heaviest += w * (1 - 0.5 * (reported or denied))
                    if symbol != OTHER:
                        state = CONTEXT.moves[state][symbol]
                row[6] = max(row[6], heaviest)
            share = np.bincount(text[hits], minlength=j - i) / np.maximum(counts, 1)
            out[i:j, 7] = share
        out[:, :7] = np.log1p(out[:, :7])
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        x = self.features(column)
        return 1 / (1 + np.exp(-np.clip(x @ self.coefficients[1:] + self.coefficients[0], -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Coefficients (intercept first) by Newton's method, drawn towards ``prior``."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = prior.copy()
    pull = np.full(len(beta), strength)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (y - p) - pull * (beta - prior)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(pull), gradient)
        beta = beta + np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return beta


#: Before any label is seen: abuse and threats raise a score, denied or reported ones less.
PRIOR = np.array([-3.0, 1.5, 2.0, 0.5, 0.5, 2.0, 0.5, 1.0, 0.0])


def learn(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> Grammar:
    """Fit a grammar on the labelled documents (doc_id, text) and (doc_id, toxic).

    Rows without a label or doc_id are left out. Of more than ``texts`` labels a
    share drawn by hash of the doc_id is used, so the model stays small while
    scoring covers everything. Without labels the lexicon is empty.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
    share = min(1.0, texts / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = stored(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                    .join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")))
    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    bad, every = totals[0] or 0, totals[1]
    odds = F.log((F.col("toxic") + 0.5) / (bad + 1)) - F.log((F.col("clean") + 0.5) / (every - bad + 1))
    rows = (sample.mapInArrow(_count_stems, "stem long, toxic long, clean long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(F.col("toxic") >= max(3, bad // 200)).withColumn("weight", odds).where("weight > 3")
            .orderBy(F.desc(F.col("weight") * F.col("toxic")), "stem").limit(LEXICON).collect())
    rows.sort(key=lambda r: r["stem"] % (1 << 64))
    grammar = Grammar(np.array([r["stem"] % (1 << 64) for r in rows], np.uint64),
                      np.array([r["weight"] for r in rows], float), PRIOR)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = grammar.features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column("toxic")],
                                             ["x", "toxic"])
    seen = sample.mapInArrow(run, "x array<double>, toxic int").groupBy("x", "toxic").count().toPandas()
    if len(seen):
        seen = seen.loc[seen.index.repeat(seen["count"])]
        order = np.lexsort((*np.array(seen["x"].tolist()).T, seen["toxic"]))
        grammar.coefficients = fit_logistic(np.array(seen["x"].tolist())[order], seen["toxic"].to_numpy()[order], PRIOR)
    return grammar


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Score of each whole text, 0 to 1; null and empty texts get the base rate."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(grammar.score(column))
    return score.asNondeterministic()(text)


ship_with_tasks(__name__)
