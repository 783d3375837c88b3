"""Language of a text from a convolutional network over its bytes.

Bytes get learned vectors; filters over 2 to 5 bytes slide over windows of fixed
length; each filter's greatest response feeds a softmax over the languages. The
network is trained in numpy on a bounded sample of labelled texts. A text is
read whole, window by window, and its windows' probabilities are averaged by
their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.llm.text import utf8

#: Labelled texts per language that a network is trained on at most (about), and
#: characters taken from a random place of each.
TRAINING_TEXTS, TRAINING_CHARS = 1_000, 1_500
#: Bytes per window, bytes that a filter spans at most, vector length, filters per width.
WINDOW, WIDTHS, VECTOR, FILTERS = 256, (2, 3, 4, 5), 8, 8
#: Windows that pass through the network at once.
BATCH = 128
UNDETERMINED = "und"


@dataclass
class Network:
    """Weights, and the languages that the outputs stand for."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], random: np.random.Generator) -> Network:
        n, m = max(WIDTHS) * VECTOR, len(WIDTHS) * FILTERS
        return cls(languages, random.normal(0, 0.5, (256, VECTOR)).astype(np.float32),
                   random.normal(0, 0.2, (n, m)).astype(np.float32) * cls.mask(), np.zeros(m, np.float32),
                   random.normal(0, 0.2, (m, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    @staticmethod
    def mask() -> np.ndarray:
        """Which inputs a filter of each width sees."""
        seen = np.repeat(np.arange(max(WIDTHS)), VECTOR)[:, None] < np.repeat(WIDTHS, FILTERS)[None, :]
        return seen.astype(np.float32)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greatest response of each filter per window, where it was, and what it saw."""
        embedded = self.vectors[windows].reshape(len(windows), -1)
        places = windows.shape[1] - max(WIDTHS) + 1
        seen = np.lib.stride_tricks.sliding_window_view(embedded, max(WIDTHS) * VECTOR, axis=1)[:, ::VECTOR]
        seen = np.ascontiguousarray(seen).reshape(len(windows) * places, -1)
        response = (seen @ self.filters).reshape(len(windows), places, -1)
        return response.max(axis=1) + self.bias, response, seen

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        hidden = np.maximum(self.pooled(windows)[0], 0)
        return _softmax(hidden @ self.output + self.output_bias)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language of each text and its probability."""
        data, offsets = utf8(column)
        sizes = np.diff(offsets)
        step = WINDOW - max(WIDTHS) + 1
        counts = np.maximum(1, -(-np.maximum(sizes - max(WIDTHS) + 1, 0) // step))
        text = np.repeat(np.arange(len(sizes)), counts)
        start = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
        end = np.minimum(start + WINDOW, offsets[text + 1])
        total = np.zeros((len(sizes), len(self.languages)))
        data = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
        for k in range(0, len(text), BATCH):
            part = slice(k, k + BATCH)
            windows = data[start[part, None] + np.arange(WINDOW)]
            windows[np.arange(WINDOW) >= (end - start)[part, None]] = 0
            np.add.at(total, text[part], self.probabilities(windows) * np.maximum(end - start, 1)[part, None])
        total /= total.sum(axis=1, keepdims=True)
        best = total.argmax(axis=1)
        return best, total[np.arange(len(best)), best]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(texts: list[bytes], languages: list[str], steps: int = 600, seed: int = 7) -> Network:
    """Fit a network by Adam on random windows, each language drawn equally often."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    net = Network.start(names, random)
    groups = [[t for t, n in zip(texts, languages, strict=True) if n == name] for name in names]
    weights = ["vectors", "filters", "bias", "output", "output_bias"]
    moments = {w: (np.zeros_like(getattr(net, w)), np.zeros_like(getattr(net, w))) for w in weights}
    mask = net.mask()
    for step in range(1, steps + 1):
        label = random.integers(len(names), size=BATCH)
        windows = np.zeros((BATCH, WINDOW), np.uint8)
        for row, y in zip(windows, label, strict=True):
            text = groups[y][random.integers(len(groups[y]))]
            # Short windows too, so that short texts are known.
            size = int(random.integers(8, WINDOW + 1))
            at = int(random.integers(max(1, len(text) - size + 1)))
            part = np.frombuffer(text[at:at + size], np.uint8)
            row[:len(part)] = part
        pooled, response, seen = net.pooled(windows)
        hidden = np.maximum(pooled, 0)
        error = _softmax(hidden @ net.output + net.output_bias)
        error[np.arange(BATCH), label] -= 1
        error /= BATCH
        back = (error @ net.output.T) * (pooled > 0)
        at = response.argmax(axis=1) + np.arange(BATCH)[:, None] * response.shape[1]
        inputs = seen[at]  # window, filter, input
        spread = (back[:, :, None] * (net.filters * mask).T[None]).reshape(-1, max(WIDTHS), VECTOR)
        place = (at - np.arange(BATCH)[:, None] * response.shape[1]).ravel()[:, None] + np.arange(max(WIDTHS))
        vectors = np.zeros_like(net.vectors)
        np.add.at(vectors, windows[np.repeat(np.arange(BATCH), at.shape[1])[:, None], place], spread)
        slopes = {"vectors": vectors, "filters": np.einsum("bf,bfi->if", back, inputs) * mask, "bias": back.sum(axis=0),
                  "output": hidden.T @ error, "output_bias": error.sum(axis=0)}
        for w in weights:
            first, second = moments[w]
            first += 0.1 * (slopes[w] - first)
            second += 0.001 * (slopes[w] ** 2 - second)
            change = (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            getattr(net, w)[...] -= (0.01 * (1 - step / (steps + 1))) * change
    return net


def learn(docs: DataFrame, texts: int = TRAINING_TEXTS) -> Network | None:
    """Train on the columns text and lang of ``docs``; None without labelled text.

    Rows whose text or lang is null, or whose text has no letter, are left out, and a
    text that repeats in a language counts once. Of each language at most ``texts``
    texts are drawn, by a hash; all of them where there are fewer.
    """
    labelled = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where(
        F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()).withColumn("draw", F.xxhash64("text"))
    # Twice as many as wanted, since distinct texts are counted roughly; the exact number is cut from those.
    shares = F.broadcast(labelled.groupBy("lang").agg(
        (F.lit(2.0 * texts) / F.approx_count_distinct("draw")).alias("share")))
    place = F.pmod(F.xxhash64(F.lit(3), "text"), F.greatest(F.lit(1), F.length("text") - TRAINING_CHARS)) + 1
    drawn = (labelled.join(shares, "lang").where(F.pmod("draw", F.lit(1 << 20)) < F.col("share") * (1 << 20))
             .groupBy("lang", "draw").agg(F.min(F.col("text").substr(place.cast("int"), F.lit(TRAINING_CHARS))).alias("text")))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    rows = drawn.withColumn("nth", nth).where(F.col("nth") <= texts).select("lang", "text").collect()
    rows.sort()
    return train([r["text"].encode() for r in rows], [r["lang"] for r in rows]) if rows else None


def language(text: Column, network: Network | None) -> Column:
    """Struct of the predicted language and its probability, for each whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    without a network.
    """
    names = network.languages if network else []

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        best, score = network.predict(column) if network else ([], [])
        return pa.StructArray.from_arrays([pa.array([names[k] for k in best], pa.string()), pa.array(score, pa.float64())],
                                          ["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not network:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict.asNondeterministic()(text)).otherwise(unknown)


ship_with_tasks(__name__)
