"""Shards of equal bytes by histogram sort, with DataFrame operations only.

Rows are ordered by a hash of their text, then of their doc_id, so equal texts
stand together. Splitters of that order are found by counting: the bytes per
bin of a first grid show which bin holds each boundary, only those bins get a
finer grid, and so on until a bin's edge is near enough to the boundary. Then
every row moves once, straight to its shard.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.storage import stored

#: Bits of the order that each round of counting refines; two hashes of 60 bits make the order.
STEP, HASH = 12, 60
#: A boundary may miss its place by this share of a shard.
TOLERANCE = 0.002
#: Bytes that one task sorts within a shard (about).
CELL_BYTES = 128 << 20


def row_bytes(text: Column) -> Column:
    """Size of a row: UTF-8 bytes of its text plus 8."""
    return (F.coalesce(F.octet_length(text.cast("string")), F.lit(0)) + 8).cast("long")


def _order(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(7), *columns), 64 - HASH)


def splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """The (text, id) positions at which shards 1, 2, ... begin.

    ``rows`` has the columns text_at, id_at and size. Each round aggregates bytes
    per bin, at most ``shards * 4096`` sums. A boundary that falls inside one
    text's copies is refined by id, so even one text that fills many shards is
    dealt evenly; smaller groups of copies stay whole where the tolerance allows.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    found: dict[int, int] = {}
    # Bins still to refine: prefix of the joint order -> bytes before it, and the boundaries in it.
    bins = {0: (0, [k for k in range(1, shards)])} if total else {}
    for depth in range(STEP, 2 * HASH + 1, STEP):
        column, left = ("text_at", depth) if depth <= HASH else ("id_at", depth - HASH)
        cell = F.shiftright(column, HASH - left)
        if left == STEP:
            # The first grid of a hash: bins are told apart by the hash before it.
            outer = F.lit(0) if column == "text_at" else F.col("text_at")
        else:
            outer = F.shiftright(column, HASH - left + STEP)
            if column == "id_at":
                outer = F.concat_ws(":", "text_at", outer)
        names = {(p if column == "text_at" or left == STEP else f"{p >> (left - STEP)}:{p & ((1 << left - STEP) - 1)}"): p
                 for p in bins}
        counted = (rows.where(outer.isin(list(names))).groupBy(outer.alias("outer"), cell.alias("cell"))
                   .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
        inner: dict[int, list] = {}
        for r in counted:
            inner.setdefault(names[r["outer"]], []).append((r["cell"] & ((1 << STEP) - 1), r["size"], r["n"]))
        following = {}
        for prefix, (before, wanted) in bins.items():
            cells = sorted(inner[prefix])
            starts = [before]
            for _, size, _ in cells:
                starts.append(starts[-1] + size)
            for k in wanted:
                goal = total * k / shards
                at = min(max(bisect_right(starts, goal) - 1, 0), len(cells) - 1)
                low, high = starts[at], starts[at + 1]
                near = at if goal - low <= high - goal else at + 1
                bin_prefix = (prefix << STEP) | cells[at][0]
                if min(goal - low, high - goal) <= slack or cells[at][2] == 1 or depth == 2 * HASH:
                    found[k] = (bin_prefix + (near > at)) << (2 * HASH - depth)
                else:
                    following.setdefault(bin_prefix, (low, []))[1].append(k)
        bins = following
        if not bins:
            break
    return [(found[k] >> HASH, found[k] & ((1 << HASH) - 1)) for k in sorted(found)]


def sharded(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Put every row into a shard; shards hold nearly equal bytes.

    Adds the columns shard (0 to ``shards`` - 1) and slot (0, 1, ... without gaps
    within the shard); columns of these names are replaced. Rows are sized by
    ``row_bytes``; null texts count 8. Rows equal in text and key are
    interchangeable. With fewer rows than shards some shards stay empty.
    """
    names = ("text_at", "id_at", "size", "cell", "offset", "place")
    free = {n: n if n not in docs.columns else next(f"{n}_{i}" for i in range(99) if f"{n}_{i}" not in docs.columns)
            for n in names}
    placed = docs.drop("shard", "slot").withColumns({
        free["text_at"]: _order(text), free["id_at"]: _order(key), free["size"]: row_bytes(F.col(text))})
    slim = stored(placed.select(*(F.col(free[n]).alias(n) for n in names[:3])))
    cuts = splitters(slim, shards)
    total = slim.agg(F.sum("size")).first()[0] or 0
    cells = max(1, -(-total // (shards * CELL_BYTES)))

    def shard(text_at: str, id_at: str) -> Column:
        reached = F.array(*(F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for a, b in cuts))
        own = F.struct(F.col(text_at).alias("a"), F.col(id_at).alias("b"))
        return F.size(F.filter(reached, lambda cut: cut <= own)) if cuts else F.lit(0)

    def cell(id_at: str) -> Column:
        return F.pmod(F.col(id_at), F.lit(cells)).cast("int")

    counts = (slim.select(shard("text_at", "id_at").alias("shard"), cell("id_at").alias("cell"))
              .groupBy("shard", "cell").count())
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", F.col("cell").alias(free["cell"]),
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias(free["offset"]))
    within = Window.partitionBy("shard", free["cell"]).orderBy(free["text_at"], free["id_at"])
    return (placed.withColumns({"shard": shard(free["text_at"], free["id_at"]), free["cell"]: cell(free["id_at"])})
            .withColumn(free["place"], F.row_number().over(within))
            .join(F.broadcast(offsets) if shards * cells <= 100_000 else offsets, ["shard", free["cell"]])
            .withColumn("slot", F.col(free["offset"]) + F.col(free["place"]) - 1)
            .select(*(c for c in docs.columns if c not in ("shard", "slot")), "shard", "slot"))
