"""Sharding by best-fit-decreasing bin packing of indivisible groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import int_table, numbered, stored, text_or_empty

BUNDLES = 4096


class CapacityTree:
    """Open bins in a treap ordered by remaining capacity, then bin number."""

    def __init__(self):
        self.root = None

    def _split(self, node, key):
        if node is None:
            return None, None
        own, rank, left, right = node
        if own < key:
            low, high = self._split(right, key)
            return (own, rank, left, low), high
        low, high = self._split(left, key)
        return low, (own, rank, high, right)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return low[0], low[1], low[2], self._join(low[3], high)
        return high[0], high[1], self._join(low, high[2]), high[3]

    def add(self, room: int, bin_id: int) -> None:
        key = (room, bin_id)
        low, high = self._split(self.root, key)
        node = (key, hash((room * 2654435761 + bin_id) % 1000003 * 97), None, None)
        self.root = self._join(self._join(low, node), high)

    def take_tightest(self, size: int):
        """Remove and return the bin with the least room that still holds ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        best = high
        while best[2] is not None:
            best = best[2]
        _, rest = self._split(high, (best[0][0], best[0][1] + 1))
        self.root = self._join(low, rest)
        return best[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Bin number of each size, every bin holding at most ``capacity`` (larger sizes sit alone)."""
    tree, bins, out = CapacityTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take_tightest(sizes[i])
        if found is None:
            found, bins = (max(capacity, sizes[i]), bins), bins + 1
        out[i] = found[1]
        tree.add(found[0] - sizes[i], found[1])
    return out


def fill_shards(sizes: list[int], shards: int) -> list[int]:
    """Pack all sizes into ``shards`` bins of the least capacity that suffices.

    A size above the mean load of the shards still free gets one to itself.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    left, alone = sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) >= left:
        left -= sizes[order[alone]]
        alone += 1
    rest, free = order[alone:], shards - alone
    low = max([-(-left // free), *(sizes[i] for i in rest)])
    high, packed = 2 * low, None
    while packed is None or high - low > max(1, low // 20_000):
        middle = high if packed is None else (low + high) // 2
        tried = best_fit_decreasing([sizes[i] for i in rest], middle)
        if max(tried, default=0) < free:
            high, packed = middle, tried
        else:
            low = middle
    out = [0] * len(sizes)
    for shard, i in enumerate(order[:alone]):
        out[i] = free + shard
    for i, shard in zip(rest, packed):
        out[i] = shard
    return out


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put documents into ``shards`` of near-equal bytes, keeping equal texts together.

    A document weighs the UTF-8 bytes of its text plus one (null: one). Groups of
    equal texts above 1/4096 of all bytes, of which there are fewer than 4096, are
    packed one by one; the others enter as 4096 hash bundles, so the packing works
    on a bounded list whatever the input. Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, a gapless number within the shard. Null
    ids are allowed; repeated rows get a slot each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"), F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")),
        "sized-texts").withColumn("bundle", F.pmod(F.xxhash64("digest"), F.lit(BUNDLES)).cast("int"))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    groups = rows.groupBy("digest", "bundle").agg(F.sum("size").alias("weight"))
    heavy = groups.filter(F.col("weight") * BUNDLES > total).select("digest", "bundle", "weight").collect()
    load = [0] * BUNDLES
    for bundle, weight in rows.groupBy("bundle").agg(F.sum("size")).collect():
        load[bundle] = weight
    for group in heavy:
        load[group["bundle"]] -= group["weight"]
    packed = fill_shards([*load, *(g["weight"] for g in heavy)], shards)
    placed = spark.createDataFrame(
        [(g["digest"], s) for g, s in zip(heavy, packed[BUNDLES:])], "digest binary, own_shard int")
    sharded = rows.join(F.broadcast(placed), "digest", "left").select(
        "doc_id", "size", "text_crc32",
        F.coalesce("own_shard", F.element_at(int_table(packed[:BUNDLES]), F.col("bundle") + 1).cast("int"))
        .alias("shard"))
    return numbered(sharded, ["shard"], ["doc_id", "text_crc32", "size"], "slot", count)
