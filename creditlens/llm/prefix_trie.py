"""Statistics of all shared openings of conversations.

A node of the trie is a distinct opening: the first ``depth`` turns of at least one
conversation. Openings are named by the exclusive or of the digests of their turns, each of which
depends on the turn's place, so a conversation can be cut into blocks of turns that are handled apart.

Every task gives the distinct digests of its blocks slots in a table of flat arrays: a hash
picks a place, the place's own digest is compared in full, and what doesn't match goes to the
next level; used places are numbered without gaps. Counts are scattered into the slots and
added up along the array of parent slots, deepest nodes first. The tables of all tasks
are then merged by digest, which leaves one row per task for an opening that very many share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.common import in_order, release_free_memory, stored, text_or_empty
from creditlens.session import ship_library

BLOCK = 1024                  # turns of a conversation that are handled together
TABLE_ROWS = 1 << 19          # turns in one node table
PIECE_BITS = 16               # ids that differ only in so many low bits are joined into one string
DIGEST = ["a", "b"]
NODES = "a long, b long, parent_a long, parent_b long, depth long, bytes long, conv_id long, n_convs long"


def assign_slots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Slots from 0 without gaps; rows get the same slot exactly if both halves of their digest are equal."""
    slot, open_, used, level = np.full(len(a), -1), np.arange(len(a)), 0, 0
    while len(open_):
        size = 2 * len(open_)
        mixed = (a[open_] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ b[open_]
        place = ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        holder = np.full(size, -1)
        holder[place] = open_
        own = holder[place]
        same = (a[own] == a[open_]) & (b[own] == b[open_])
        number = np.cumsum(holder >= 0) - 1 + used
        slot[open_[same]] = number[place[same]]
        used, open_, level = number[-1] + 1, open_[~same], level + 1
    return slot


@dataclass
class NodeTable:
    """Distinct openings of some blocks as flat arrays by slot."""

    row: np.ndarray       # one of the turns that lead to the node
    slot: np.ndarray      # node of every turn
    parent: np.ndarray    # slot of the parent, or -1 if that lies before the block
    levels: list[np.ndarray]
    last: np.ndarray      # slot of the last turn of each block

    def add_up(self, values: np.ndarray, unite=np.add) -> np.ndarray:
        """Unite every node's value with those of all nodes below it."""
        for nodes in reversed(self.levels[1:]):
            unite.at(values, self.parent[nodes], values[nodes])
        return values


def build_nodes(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> NodeTable:
    """Node table of blocks with ``sizes`` turns each, whose digests follow one another in ``a`` and ``b``."""
    slot = assign_slots(a, b)
    starts = np.cumsum(sizes) - sizes
    before = np.append(-1, slot[:-1])
    before[starts] = -1
    count = slot.max(initial=-1) + 1
    row, parent, place = np.zeros(count, np.int64), np.full(count, -1), np.zeros(count, np.int64)
    row[slot] = np.arange(len(slot))
    parent[slot] = before
    place[slot] = np.arange(len(slot)) - np.repeat(starts, sizes)
    order = np.argsort(place, kind="stable")
    return NodeTable(row, slot, parent, np.split(order, np.flatnonzero(np.diff(place[order])) + 1),
                     slot[starts + sizes - 1])


def _flat(column, kind=np.int64) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)


def _tables(batches, table_rows: int):
    """Blocks of turns with their digests and node table, a bounded number of turns at a time."""
    import pyarrow as pa
    for batch in batches:
        table = pa.table(batch)
        ends = np.cumsum(table["size"].to_numpy())
        start = 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(ends, table_rows + (ends[start - 1] if start else 0), "right")))
            part = table.slice(start, stop - start)
            sizes = part["size"].to_numpy()
            firsts = np.cumsum(sizes) - sizes
            digests = []
            for half in DIGEST:
                own = _flat(part[half]).view(np.uint64)
                summed = np.bitwise_xor.accumulate(own)
                before = part[f"before_{half}"].to_numpy().view(np.uint64)
                digests.append(summed ^ np.repeat((summed ^ own)[firsts] ^ before, sizes))
            yield part, sizes, firsts, digests, build_nodes(*digests, sizes)
            start = stop


def count_nodes(batches, block: int, table_rows: int):
    """Nodes of the blocks with the number and least id of the conversations that pass through."""
    import pyarrow as pa
    for part, sizes, firsts, digests, nodes in _tables(batches, table_rows):
        passing = nodes.add_up(np.bincount(nodes.last, minlength=len(nodes.row)))
        least = np.full(len(nodes.row), np.iinfo(np.int64).max)
        np.minimum.at(least, nodes.last, part["conv_id"].to_numpy())
        least = nodes.add_up(least, np.minimum)
        parents = []
        for half, digest in zip(DIGEST, digests):
            before = np.append(np.uint64(0), digest[:-1])
            before[firsts] = part[f"before_{half}"].to_numpy().view(np.uint64)
            parents.append(before)
        depth = np.arange(len(nodes.slot)) - np.repeat(firsts - part["block"].to_numpy() * block, sizes) + 1
        columns = [x[nodes.row].view(np.int64) for x in (*digests, *parents)]
        columns += [depth[nodes.row], _flat(part["bytes"])[nodes.row], least, passing]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in NODES.split(", ")])
    release_free_memory()


def add_up_nodes(batches, block: int, table_rows: int):
    """Leaves and saved bytes at and below each node, as far as the blocks' conversations own them."""
    import pyarrow as pa
    for part, sizes, firsts, digests, nodes in _tables(batches, table_rows):
        sums = []
        own = part["own"].combine_chunks()
        values, first = own.flatten(), np.repeat(firsts, own.value_lengths().fill_null(0).to_numpy())
        at = nodes.slot[first + (values.field("depth").to_numpy() - 1) % block]
        for name in ("leaves", "saved"):
            value = np.zeros(len(nodes.row), np.int64)
            np.add.at(value, at, values.field(name).to_numpy())
            np.add.at(value, nodes.last, part[f"later_{name}"].to_numpy())
            sums.append(nodes.add_up(value))
        yield pa.RecordBatch.from_arrays([pa.array(d[nodes.row].view(np.int64)) for d in digests] + [pa.array(s) for s in sums],
                                         names=[*DIGEST, "n_leaves", "saved_tokens"])
    release_free_memory()


def hash_pieces(batches):
    """SHA-256 of the comma-joined pieces of each node, which come in order."""
    import hashlib

    import pyarrow as pa
    key, digest = None, None
    for batch in batches:
        done = []
        for *node, piece in zip(*[batch.column(c).to_pylist() for c in (*DIGEST, "ids")]):
            if node != key:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = node, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        yield _hashes(pa, done)
    if key:
        yield _hashes(pa, [(*key, digest.hexdigest())])


def _hashes(pa, rows):
    a, b, text = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())],
                                      names=[*DIGEST, "ends_sha256"])


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """Blocks of turns with the digests of single turns and the digest of all turns before the block.

    A turn's digest depends on its place, so the sum of digests names a sequence.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    hashed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                          F.octet_length(text).cast("long").alias("bytes"), role.alias("role"),
                          F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"))
    placed = in_order(hashed.filter("conv_id is not null"), "conv_id", ["turn", "role", "x", "y"], "place")
    turn = placed.select("conv_id", "place", "bytes", F.xxhash64(F.lit(3), "place", "x", "y").alias("a"),
                         F.xxhash64(F.lit(4), "place", "x", "y").alias("b"))
    blocks = (turn.groupBy("conv_id", F.expr(f"place div {size}").alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "a", "b", "bytes"))).alias("turns"),
                   *[F.bit_xor(half).alias(f"all_{half}") for half in DIGEST])
              .select("conv_id", "block", "all_a", "all_b", F.size("turns").cast("long").alias("size"),
                      *[F.col(f"turns.{c}").alias(c) for c in ("a", "b", "bytes")]))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumns({f"before_{half}": F.coalesce(F.bit_xor(f"all_{half}").over(earlier), F.lit(0))
                               for half in DIGEST})


def _end_hashes(blocks: DataFrame, conversations: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids are joined in pieces that span a fixed range of ids; only the pieces pass one after
    another through the hash.
    """
    ends = blocks.groupBy("conv_id").agg(*[F.bit_xor(f"all_{half}").alias(half) for half in DIGEST])
    ends = conversations.join(ends, "conv_id", "left").select(
        "conv_id", *[F.coalesce(half, F.lit(0)).alias(half) for half in DIGEST])
    pieces = (ends.groupBy(*DIGEST, F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))
    return (pieces.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "piece").select(*DIGEST, "ids")
            .mapInArrow(hash_pieces, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK,
                table_rows: int = TABLE_ROWS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first, then by role and a digest of the text; null roles
    and texts are empty, rows without ``conv_id`` are left out, repeated rows are turns of their
    own, and other columns are ignored. ``conversations`` may name more ids, whose conversations
    have no turns. Tasks handle ``block`` turns of a conversation together and about ``table_rows``
    turns at a time. The empty opening is the root; without any conversation the result is empty.

    Returns ``conv_id`` (least member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children at and below the node), ``saved_tokens`` (bytes that need not
    be processed again if each opening is processed once, summed over the nodes at and below)
    and ``ends_sha256`` (hash of the ids of the conversations that end here).
    """
    ship_library(turns.sparkSession)
    blocks = stored(_blocks(turns, block), "turn-blocks")
    ids = blocks.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null"))
    ids = stored(ids.distinct(), "conversations")
    found = (blocks.mapInArrow(lambda batches: count_nodes(batches, block, table_rows), NODES).groupBy(*DIGEST)
             .agg(*[F.any_value(c).alias(c) for c in ("parent_a", "parent_b", "depth", "bytes")],
                  F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")))
    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
            .select(*[F.lit(v).cast("long").alias(c) for c, v in
                      (("a", 0), ("b", 0), ("parent_a", None), ("parent_b", None), ("depth", 0), ("bytes", 0))],
                    "conv_id", "n_convs"))
    found = stored(found.unionByName(root), "openings")
    children = found.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(found.join(children, DIGEST, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    # A node belongs to its least member, which passes through all nodes above it.
    values = nodes.select("conv_id", "depth", F.expr("cast(n_children = 0 as long)").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    owned = (values.filter("depth > 0").groupBy("conv_id", F.expr(f"(depth - 1) div {block}").alias("block"))
             .agg(F.collect_list(F.struct("depth", "leaves", "saved")).alias("own"),
                  F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    sums = (blocks.join(owned, ["conv_id", "block"], "left")
            .withColumns({f"later_{c}": F.coalesce(F.sum(c).over(later), F.lit(0)) for c in ("leaves", "saved")})
            .mapInArrow(lambda batches: add_up_nodes(batches, block, table_rows),
                        "a long, b long, n_leaves long, saved_tokens long")
            .unionByName(values.agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
                         .select(*[F.lit(0).cast("long").alias(half) for half in DIGEST], "n_leaves", "saved_tokens"))
            .groupBy(*DIGEST).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, ["parent_a", "parent_b"], "left").join(sums, DIGEST)
            .join(_end_hashes(blocks, ids), DIGEST, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
