"""Documents whose word n-gram sets overlap: an exact-checked Jaccard join.

1. Each text becomes a set of shingle hashes. Equal sets are one node.
2. Shingles are hashed into groups, more groups than two linked sets of that
   size can differ in. Linked sets therefore agree entirely in some groups;
   a hash of each group's content brings them together as candidates.
3. Candidates that hang together are packed into bounded tasks. There, the
   number of shingles per group is a point in an R-tree. The summed minima of
   two points bound the overlap from above, also for whole boxes of points;
   pairs that pass are compared shingle by shingle.
4. Only edges that join two components are reported, so a group of many
   copies gives as many edges as members, never all pairs.

Sets of up to about 300 shingles are compared in every group, which finds
every link. Larger ones use the first ``MARKS`` groups; a link exactly at the
threshold is then missed with a probability below 1e-5, less above it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.llm.graph import components
from candlewick.llm.storage import stored
from candlewick.llm.text import chunks, mix, shingles, text_numbers, utf8

#: Group hashes that a document is looked up by, per size class.
MARKS = 32
#: Most candidates compared within one task; more are dealt over pairs of tiles.
TILE = 2000
#: Coordinates of a point in the R-tree, and entries of each of its nodes.
DIMENSIONS, FANOUT = 32, 32


@dataclass(frozen=True)
class Similarity:
    """Two sets are linked when den * |both| >= num * |either|; shingles of ``width`` words."""

    width: int = 5
    num: int = 80
    den: int = 100

    def classes(self, largest: int) -> np.ndarray:
        """Lower bounds of size classes, each about 1.4 times the one before."""
        bounds = [1]
        while bounds[-1] <= largest * self.den / self.num:
            bounds.append(max(bounds[-1] + 1, math.ceil(bounds[-1] * 1.4)))
        return np.array(bounds + [math.ceil(bounds[-1] * 1.4)])

    def overlap(self, total: np.ndarray) -> np.ndarray:
        """Least intersection of two linked sets that hold ``total`` elements together."""
        return total * (self.num / (self.num + self.den)) - 1e-6


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[first[1:]] - sums[first[:-1]]


def _marks(sets: np.ndarray, first: np.ndarray, like: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Content hashes of each set's groups: values, and the text that each belongs to."""
    sizes = np.diff(first)
    bounds = like.classes(int(sizes.max(initial=1)))
    own = np.searchsorted(bounds, sizes, side="right") - 1
    values, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]  # for a batch without words
    for step in (0, 1):
        rank = own + step
        low, high = bounds[rank], bounds[rank + 1] - 1
        active = sizes > 0
        if step:  # a larger partner may lie in the next class
            active &= sizes * like.den >= low * like.num
        differ = np.floor(2 * high * (like.den - like.num) / (like.den + like.num) + 1e-6)
        groups = (differ + 2).astype(np.int64)
        seeds = np.where(active, np.maximum(1, MARKS // groups), 0)
        for seed in range(int(seeds.max(initial=0))):
            chosen = seeds > seed
            text = np.repeat(np.flatnonzero(chosen), sizes[chosen])
            items = sets[np.repeat(chosen, sizes)]
            spread = mix(items + np.uint64(seed * 2 + 1))
            group = ((spread >> np.uint64(32)) * groups[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            kept = group < MARKS
            slot = text[kept] * MARKS + group[kept]
            content = np.zeros(len(sizes) * MARKS, np.uint64)
            np.add.at(content, slot, mix(spread[kept] ^ np.uint64(0x51ED27)))
            held = np.bincount(slot, minlength=len(content))
            text = np.arange(len(content)) // MARKS
            # Thinly filled groups say little and are shared by unrelated texts.
            full = np.flatnonzero((held > 0) & (held * 2 * groups[text] >= low[text]))
            text = text[full]
            label = (rank[text] * 64 + seed).astype(np.uint64) * np.uint64(64) + (full % MARKS).astype(np.uint64)
            values.append(mix(content[full] + mix(label + np.uint64(1))))
            owners.append(text)
    return np.concatenate(values), np.concatenate(owners)


def _sketch(like: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in chunks(offsets):
                sets, first = shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], like.width)
                sizes = np.diff(first)
                node = mix(_per_text(mix(sets), first) + sizes.astype(np.uint64)).astype(np.int64)
                values, owners = _marks(sets, first, like)
                order = np.argsort(owners, kind="stable")
                ends = np.searchsorted(owners[order], np.arange(j - i + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key")[i:j], batch.column("doc_id")[i:j], pa.array(sizes),
                     pa.array(node, mask=sizes == 0),
                     pa.ListArray.from_arrays(ends, pa.array(values[order].astype(np.int64)))],
                    ["row_key", "doc_id", "n_shingles", "node", "marks"])
    return run


class RTree:
    """Points of counts under nested boxes of ``FANOUT`` entries, searched by overlap."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*(points[:, :3] // 4).T, np.log(np.maximum(sizes, 1)) // 0.1))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            top, least = self.levels[-1]
            cuts = np.arange(0, len(top), FANOUT)
            self.levels.append((np.maximum.reduceat(top, cuts), np.minimum.reduceat(least, cuts)))

    def search(self, point: np.ndarray, size: int, like: Similarity) -> np.ndarray:
        """Points whose summed minima with ``point`` allow a link."""
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corner, least = self.levels[depth]
            bound = np.minimum(corner[at], point).sum(axis=1)
            at = at[bound >= like.overlap(least[at] + size)]
            if depth:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def joined_pairs(sets: list[np.ndarray], others: list[np.ndarray] | None,
                 like: Similarity) -> list[tuple[int, int]]:
    """Links that join all linked sets into components, at most one per set.

    With ``others``, only links between the two lists count; their positions
    follow those of ``sets``.
    """
    every = sets + (others or [])
    sizes = np.array([len(s) for s in every])
    points = np.array([np.bincount((s >> np.uint64(20)).astype(np.int64) % DIMENSIONS, minlength=DIMENSIONS)
                       for s in every])
    base = len(sets) if others else 0
    tree = RTree(points[base:], sizes[base:])
    label, found = np.arange(len(every)), []
    for i in range(len(sets)):
        near = tree.search(points[i], sizes[i], like) + base
        near = near[near > i]
        while len(near := near[label[near] != label[i]]):
            j, near = int(near[0]), near[1:]
            both = len(np.intersect1d(every[i], every[j], assume_unique=True))
            if like.den * both >= like.num * (sizes[i] + sizes[j] - both):
                label[label == label[j]] = label[i]
                found.append((i, j))
    return found


def _compare(like: Similarity):
    def run(table: pa.Table) -> pa.Table:
        data, offsets = utf8(table.column("text"))
        node, cluster = table.column("node").to_numpy(), table.column("cluster").to_numpy()
        tile = table.column("tile").to_numpy()
        left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
        sets = []
        for i, j in chunks(offsets):
            values, first = shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], like.width)
            sets += [values[first[k]:first[k + 1]] for k in range(j - i)]
        order = np.lexsort((node, cluster))
        order = order[np.concatenate([[True], node[order][1:] != node[order][:-1]])]
        edges = []
        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            if left == right:
                pairs, at = joined_pairs([sets[r] for r in rows], None, like), rows
            else:
                one, two = rows[tile[rows] == left], rows[tile[rows] == right]
                if not len(one) or not len(two):
                    continue
                pairs, at = joined_pairs([sets[r] for r in one], [sets[r] for r in two], like), np.concatenate([one, two])
            edges += [(node[at[i]], node[at[j]]) for i, j in pairs]
        a, b = zip(*edges, strict=True) if edges else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _row_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))


def similar_groups(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their word shingles.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: row_key (hash of doc_id and text), doc_id, n_shingles,
    component_id, the smallest doc_id that the row reaches by links, and
    n_linked, how many distinct texts' sets share the component. A null, empty
    or blank text has no shingles, is linked with nothing and keeps its own
    doc_id; a null doc_id counts only where a group has no other. Since unrelated
    texts can share a doc_id, ``component`` identifies the group itself (null
    without shingles).
    """
    rows = _row_key(docs)
    sketch = stored(rows.mapInArrow(
        _sketch(like), "row_key long, doc_id long, n_shingles long, node long, marks array<long>"))
    nodes = sketch.where("node is not null").groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.min("doc_id").alias("doc_id"), F.first("marks").alias("marks"))
    marked = nodes.select("node", F.explode("marks").alias("mark"))
    low = marked.groupBy("mark").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    near = components(marked.join(low.drop("high"), "mark").select(F.col("node").alias("a"), F.col("low").alias("b")))

    near = near.withColumnRenamed("component", "cluster")
    sizes = near.groupBy("cluster").agg(F.count("*").alias("n"))
    total = near.count()
    packs = max(1, total // (TILE // 4))
    dealt = (near.join(sizes, "cluster")
             .withColumn("tiles", F.ceil(F.col("n") / TILE))
             .withColumn("tile", F.when(F.col("tiles") > 1, F.pmod(F.xxhash64("node"), "tiles")).otherwise(F.lit(0)))
             .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
             .select("node", "cluster", "tile", F.least("tile", "other").alias("left"),
                     F.greatest("tile", "other").alias("right"),
                     F.when(F.col("tiles") > 1, F.col("cluster"))
                     .otherwise(F.pmod(F.xxhash64("cluster"), F.lit(packs))).alias("pack")))
    keyed = dealt.join(sketch.where("node is not null").groupBy("node").agg(F.min("row_key").alias("row_key")), "node")
    pairs = (keyed.join(rows.select("row_key", "text"), "row_key")
             .select("pack", "left", "right", "cluster", "tile", "node", "text")
             .groupBy("pack", "left", "right").applyInArrow(_compare(like), "a long, b long"))
    linked = components(pairs)

    smallest = sketch.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("own"))
    labelled = smallest.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = labelled.groupBy("component").agg(F.min("own").alias("component_id"), F.count("*").alias("n_linked"))
    return (sketch.drop("marks")
            .join(labelled.join(ids, "component").select("node", "component", "component_id", "n_linked"), "node", "left")
            .select("row_key", "doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_linked", F.lit(1)).alias("n_linked"), "component"))


def one_per_group(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Keep one document of each similar group: the one with the smallest doc_id.

    Texts without words are kept, since they are linked with nothing. Rows that
    repeat both doc_id and text count as one document. Columns are unchanged.
    """
    alone = F.when(F.col("component").isNull(), F.col("row_key")).alias("alone")
    # A null doc_id comes last; a doc_id that stands for two texts of one group is settled by the row key.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    keys = similar_groups(docs, like).groupBy("component", alone).agg(F.min(order).alias("first")).select("first.row_key")
    key = F.xxhash64(docs["doc_id"], docs["text"])
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return (docs.withColumn(name, key)
            .join(keys.withColumnRenamed("row_key", name), name, "left_semi")
            .dropDuplicates([name]).select(docs.columns))


ship_with_tasks(__name__)
