"""Mix sources to target weights with balanced sampling by the cube method.

A source's target over its size says how often its documents are taken: the
whole part applies to all, the fraction is an inclusion probability. The cube
method's flight moves these probabilities along directions that keep both the
expected number of words and the expected number of documents, until each is 0
or 1 but for two at most. Bounded groups of a source's documents fly apart from
each other, and each lands by itself: its open documents are settled and a few
short ones swapped, so that the words taken are those expected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.llm.storage import stored

#: Documents that fly together at most (about).
GROUP = 2_000
#: Most times that a source's words are taken.
MOST = 3

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text) -> F.Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = MOST) -> DataFrame:
    """Share the total size among sources by weight, none above ``most`` times its size.

    ``sizes`` has one row (source, source_size) for each source. In code point
    order, null last, sources weigh 1, 2, 3, 1, 2, 3, ... What a capped source
    can't take is shared among the others by weight: with sources ordered by cap
    over weight, running sums give the common level at which all is shared out.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weighted = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    cap = most * F.col("source_size")
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = weighted.withColumn("level", level)
    # The first source whose cap holds its share at its level fixes the level for it and all after.
    fits = F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))
    return (levels.withColumn("common", F.first(fits, ignorenulls=True).over(
                fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("common") * F.col("weight"),
                                                                         cap.cast("double"))))
            .select("source", "source_size", "target"))


def fly(chance: np.ndarray, size: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round probabilities to 0 or 1 but for two at most, keeping the sums of
    ``chance`` and of ``chance * size``. ``draws`` are uniform numbers."""
    p, s, u = chance.tolist(), size.tolist(), draws.tolist()
    active: list[int] = []
    for k in range(len(p)):
        if not 1e-9 < p[k] < 1 - 1e-9:
            p[k] = float(round(p[k]))
            continue
        active.append(k)
        if len(active) < 3:
            continue
        a, b, c = active
        # The direction that leaves both sums unchanged: sizes times it, and it alone, sum to 0.
        way = (s[b] - s[c], s[c] - s[a], s[a] - s[b])
        if way == (0, 0, 0):
            way = (1, -1, 0)
        up = min((1 - p[i]) / w if w > 0 else -p[i] / w for i, w in zip(active, way, strict=True) if w)
        down = min(p[i] / w if w > 0 else (p[i] - 1) / w for i, w in zip(active, way, strict=True) if w)
        step = up if u[k] * (up + down) < down else -down
        for i, w in zip(active, way, strict=True):
            p[i] += step * w
            if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                p[i] = float(round(p[i]))
        active = [i for i in active if 0 < p[i] < 1]
    return np.array(p)


def land(chance: np.ndarray, size: np.ndarray, due: float) -> np.ndarray:
    """Settle the open documents, then swap ever shorter ones where that brings the
    words taken nearer to ``due``. Sizes are in descending order."""
    taken = np.round(chance)
    excess = float(taken @ size) - due
    for k, s in enumerate(size.tolist()):
        change = s if taken[k] else -s
        if abs(excess - change) < abs(excess):
            taken[k] = 1 - taken[k]
            excess -= change
    return taken


SLIM = "row_key long, doc_id long, size long, source_size long, target double, whole int, chance double"


def _sample(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "row_key"], ascending=[False, True], kind="stable")
    chance, size = rows["chance"].to_numpy(), rows["size"].to_numpy()
    draws = (rows["row_key"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) / 2**53
    if chance[0] > 1e-9:  # one source, so one chance for all
        rows["chance"] = land(fly(chance, size, draws), size, float(chance @ size))
    return rows.drop(columns=["rank", "part"])


def mixed(docs: DataFrame, most: int = MOST) -> DataFrame:
    """How often each document is taken so that every source nears its target.

    Reads doc_id, text and source. Returns one row per input row: row_key (hash
    of doc_id, text and source), doc_id, size in words, source_size, target of
    its source, copies (0 to ``most``) and taken, copies times size. Null texts
    have size 0; null is a source of its own. Choices depend only on the rows,
    so a rerun gives the same mix.
    """
    rows = stored(docs.select(F.xxhash64("doc_id", "text", "source").alias("row_key"),
                              F.col("doc_id").cast("long").alias("doc_id"),
                              F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources.select("source", "source_size"), most)
    key = F.xxhash64(F.lit(1), "source")  # null hashes like any other value
    table = stored(targets.join(sources.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s")))
                   .select(key.alias("rank"), "source_size", "target", "n"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    slim = (rows.withColumn("rank", key).drop("source").join(table, "rank")
            .withColumn("whole", F.floor(rate + 1e-9).cast("int"))
            .withColumn("chance", F.greatest(F.lit(0.0), rate - F.col("whole"))))
    parts = F.pmod(F.xxhash64("row_key"), F.ceil(F.col("n") / GROUP))
    columns = [c.split()[0] for c in SLIM.split(", ")]
    return slim.select("rank", parts.alias("part"), *columns).groupBy("rank", "part").applyInPandas(_sample, SLIM).select(
        "row_key", "doc_id", "size", "source_size", "target",
        (F.col("whole") + F.round("chance").cast("int")).alias("copies"),
    ).withColumn("taken", F.col("copies") * F.col("size"))


def mixture(docs: DataFrame, most: int = MOST) -> DataFrame:
    """The mixed corpus: each document as often as it is taken; columns are unchanged."""
    key, number, copies = (_free(docs, n) for n in ("row_key", "number", "copies"))
    chosen = (mixed(docs, most).groupBy("row_key").agg(F.sort_array(F.collect_list("copies")).alias(copies))
              .withColumnRenamed("row_key", key).where(F.exists(copies, lambda c: c > 0)))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text", "source")).join(chosen, key)
    # Rows that repeat doc_id, text and source share the copies found for them.
    numbered = keyed.withColumn(number, F.row_number().over(Window.partitionBy(key).orderBy(key)))
    times = F.element_at(copies, F.col(number))
    return (numbered.withColumn(number, F.explode(F.array_repeat(F.lit(1), times))).select(docs.columns))


def _free(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


ship_with_tasks(__name__)
