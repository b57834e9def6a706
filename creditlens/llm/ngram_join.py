"""Similarity join of documents on the Jaccard index of their word n-grams.

Each document is the set of its distinct n-grams in hash order, which is the same for all.
Sets that are alike differ in few n-grams; cut by hash range into more parts than that,
they agree on at least one whole part. Sets that share a part meet in one task, where they
form a prefix tree: a set walks down the tree, shares the overlap counted so far with every
set below a node, and leaves a subtree once the lengths that remain cannot reach the threshold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.common import release_free_memory, stored, text_or_empty
from creditlens.llm.components import connected_components
from creditlens.session import ship_library

BLOCK = 1500
#: Most parts of a set, and the differences allowed among them. Differences fall on parts at
#: random; the chance that 256 of them touch all 161 parts is below 1e-15.
PARTS, SPREAD = 161, 256
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _scatter(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[3]
    return x ^ (x >> np.uint64(29))


def ngram_set(text: str, n: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; a text of fewer words is one n-gram.

    Words are runs without ASCII white space, with A-Z in lower case (what ``bytes`` methods do).
    """
    from xxhash import xxh3_64_intdigest
    words = text.encode("utf-8").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = _scatter(total * _MIX[0] + hashed[i:len(hashed) - width + 1 + i])
    return np.unique(total)


def size_classes(percent: int, largest: int) -> list[int]:
    """First sizes of classes such that partners lie in the same or the next class."""
    firsts = [1]
    while firsts[-1] <= largest:
        firsts.append(firsts[-1] * 100 // percent + 1)
    return firsts


def part_signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set, for its own size class and the next one.

    Two sets of at most ``m`` n-grams that reach the threshold differ in at most
    ``d = 2 m (100 - percent) / (100 + percent)`` of them, so they agree on one of any ``d + 1``
    parts. Empty parts say nothing and are left out as long as more than ``d`` others remain.
    Above ``PARTS`` parts that many are enough, taken from the lowest hashes if ``d`` exceeds
    ``SPREAD``.
    """
    firsts = size_classes(percent, len(grams) * 100 // percent + 2)
    own = int(np.searchsorted(firsts, len(grams), "right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_scatter(grams * _MIX[1]), dtype=np.uint64)])
    found = [np.zeros(0, np.uint64)]
    for c in (own, own + 1):
        largest, reach = firsts[c] * 100 // percent, (1 << 64) - 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        if not differ:
            continue    # only equal sets are alike
        parts = min(PARTS, (differ + 1) * 11 // 10 + 1)
        if differ > SPREAD:
            reach = reach * SPREAD // differ
        cuts = np.array([reach * i // parts for i in range(1, parts + 1)], np.uint64)
        ends = np.append(0, np.searchsorted(grams, cuts, "right"))
        label = np.arange(parts, dtype=np.uint64) + np.uint64(c << 32)
        hashed = _scatter(sums[ends[1:]] - sums[ends[:-1]] + _scatter(label * _MIX[2]))
        filled = ends[1:] > ends[:-1]
        found.append(hashed[filled] if parts == PARTS or filled.sum() > differ else hashed)
    return np.concatenate(found)


def _describe(batches, n: int, percent: int):
    """Set size, set hash and part signatures of each text; a set seen before in the task has no signatures."""
    import pyarrow as pa
    from xxhash import xxh3_64_intdigest
    seen: set[int] = set()
    for batch in batches:
        sizes, keys, offsets, parts = [], [], [0], []
        for text in batch["text"]:
            grams = ngram_set(text.as_py(), n)
            key = xxh3_64_intdigest(grams.tobytes())
            if len(grams) and key not in seen:
                seen.add(key)
                parts.append(part_signatures(grams, percent))
                offsets.append(offsets[-1] + len(parts[-1]))
            else:
                offsets.append(offsets[-1])
            sizes.append(len(grams))
            keys.append(key)
        flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.view(np.int64)))],
            names=["doc_id", "n_shingles", "member", "parts"])
        release_free_memory()


def _sets(batches, n: int):
    import pyarrow as pa
    from xxhash import xxh3_64_intdigest
    for batch in batches:
        grams = [ngram_set(text.as_py(), n).tobytes() for text in batch["text"]]
        keys = np.array([xxh3_64_intdigest(g) for g in grams], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(grams, pa.binary())], names=["member", "grams"])
        release_free_memory()


class PrefixTree:
    """Different sets of ordered n-grams; a node holds a run of n-grams that its sets share.

    Nodes are numbered from the top down, so that the subtree of node ``i`` is the range from
    ``i`` to ``stop[i]``. ``depth`` counts the n-grams from the top to the end of a node's run,
    ``ends`` names the set that ends there (or -1), and ``shortest`` and ``longest`` bound the
    sizes of the sets in the subtree.
    """

    def __init__(self, sets: list[np.ndarray]):
        every, flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.grams, bounds = len(every), np.cumsum([0, *map(len, sets)])
        self.sets = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        order = sorted(range(len(sets)), key=lambda i: self.sets[i].astype(">u4").tobytes())
        nodes, path, before = [[-1, 0, order[0], -1, 0]], [0], self.sets[order[0]][:0]
        for turn, i in enumerate(order):     # a node: parent, depth, a set below, set that ends, first turn
            own = self.sets[i]
            span = min(len(before), len(own))
            differ = np.flatnonzero(before[:span] != own[:span])
            shared, below = int(differ[0]) if len(differ) else span, 0
            while nodes[path[-1]][1] > shared:
                below = path.pop()
            if nodes[path[-1]][1] < shared:  # the run above ``below`` splits here
                nodes.append([path[-1], shared, i, -1, nodes[below][4]])
                nodes[below][0] = len(nodes) - 1
                path.append(len(nodes) - 1)
            nodes.append([path[-1], len(own), i, i, turn])
            path.append(len(nodes) - 1)
            before = own
        parent, depth, owner, ends, first = np.array(nodes).T
        down = np.lexsort((depth, first))
        number = np.empty_like(down)
        number[down] = np.arange(len(down))
        self.depth, self.ends = depth[down], ends[down]
        start = np.where(parent < 0, 0, depth[parent])[down]
        runs = [self.sets[o][a:b] for o, a, b in zip(owner[down], start, self.depth)]
        self.stop = np.arange(1, len(down) + 1)
        self.shortest = np.where(self.ends >= 0, self.depth, 1 << 40)
        self.longest = np.where(self.ends >= 0, self.depth, 0)
        for i, up in zip(range(len(down) - 1, 0, -1), number[parent[down[:0:-1]]]):
            self.stop[up] = max(self.stop[up], self.stop[i])
            self.shortest[up] = min(self.shortest[up], self.shortest[i])
            self.longest[up] = max(self.longest[up], self.longest[i])
        self.last = np.array([run[-1] if len(run) else -1 for run in runs])
        #: Nodes by the depth at which their runs start: near the top, halfway down, the rest.
        self.layers = []
        for low, high in ((0, 0.1), (0.1, 0.5), (0.5, 2)):
            own = np.flatnonzero((self.depth > start) & (start >= low * self.longest[0]) & (start < high * self.longest[0]))
            if len(own):
                self.layers.append((own, np.concatenate([runs[i] for i in own]), self.depth[own] - start[own]))

    def alike(self, query: int, percent: int) -> np.ndarray:
        """Sets that reach the threshold with set ``query``, itself included.

        The overlap with a node's run counts for its whole subtree. After each layer, subtrees
        in which even the longest possible overlap of what remains is too short are left out.
        """
        own = self.sets[query]
        inside = np.zeros(self.grams, np.int64)
        inside[own] = 1
        overlap, size = np.zeros(len(self.depth), np.int64), len(self.depth)
        closed = np.zeros(size, bool)
        for nodes, grams, lengths in self.layers:
            shut = closed[nodes]
            if shut.any():
                if shut.all():
                    continue
                grams, nodes, lengths = grams[np.repeat(~shut, lengths)], nodes[~shut], lengths[~shut]
            hits = np.add.reduceat(inside[grams], np.append(0, np.cumsum(lengths)[:-1]))
            overlap += self._spread(nodes, hits)
            left = len(own) - np.searchsorted(own, self.last[nodes], "right")
            best = np.clip(self.depth[nodes] + left, self.shortest[nodes], self.longest[nodes])
            short = ~_reaches(overlap[nodes] + np.minimum(left, best - self.depth[nodes]), len(own), best, percent)
            closed |= self._spread(nodes, short) > 0
        return self.ends[(self.ends >= 0) & ~closed & _reaches(overlap, len(own), self.depth, percent)]

    def _spread(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum of the values of each node and those above it."""
        size = len(self.depth) + 1
        return np.cumsum(np.bincount(nodes, values, size) - np.bincount(self.stop[nodes], values, size))[:-1].astype(int)


def _reaches(overlap, left, right, percent: int):
    return 100 * overlap >= percent * (left + right - overlap)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The least index that each of some different sets is connected with by links among them."""
    tree, group = PrefixTree(sets), np.arange(len(sets))
    for i in range(len(sets)):
        met = np.unique(group[tree.alike(i, percent)])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    return group


def find_links(docs: DataFrame, described: DataFrame, n: int, percent: int, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) between set hashes that connect all sets reaching the threshold.

    The least hash with a given part stands for all sets with that part. Where more than
    ``block`` sets meet, they are dealt to blocks and every two blocks meet in a task of their own.
    """
    shared = Window.partitionBy("part")
    meet = (described.select("member", F.explode("parts").alias("part"))
            .withColumn("hub", F.min("member").over(shared)).filter("hub <> member")
            .select("hub", "member").distinct())
    meet = stored(meet, "set-meetings")
    hubs = meet.groupBy("hub").agg(F.ceil((F.count(F.lit(1)) + 1) / block).cast("int").alias("blocks"))
    members = meet.unionByName(meet.select("hub", F.col("hub").alias("member")).distinct())
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    dealt = (members.join(hubs, "hub").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("hub", "member", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    wanted = (described.join(members.select("member").distinct(), "member", "left_semi")
              .groupBy("member").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    sets = (texts.join(wanted, "doc_id", "left_semi").select("text")
            .mapInArrow(lambda batches: _sets(batches, n), "member long, grams binary")
            .dropDuplicates(["member"]))

    def link(group):
        import pandas as pd
        group = group.sort_values("member")
        names = group["member"].tolist()
        roots = link_sets([np.frombuffer(g, np.uint64) for g in group["grams"]], percent)
        pairs = [(names[i], names[r]) for i, r in enumerate(roots.tolist()) if i != r]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return dealt.join(sets, "member").groupBy("hub", "i", "j").applyInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard index of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per document: ``doc_id``,
    ``n_shingles`` (size of its set) and ``component_id``, the smallest id reachable by links.
    Equal sets are compared once, whatever their number. A text of fewer than ``n`` words is
    one n-gram; empty and null texts have none and stay alone. Repeated rows share a set.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    described = stored(texts.mapInArrow(
        lambda batches: _describe(batches, n, percent),
        "doc_id long, n_shingles long, member long, parts array<long>"), "ngram-sets")
    roots = connected_components(find_links(docs, described, n, percent))
    placed = (described.select("doc_id", "n_shingles", "member")
              .join(roots, F.col("member") == F.col("node"), "left")
              .select("doc_id", "n_shingles", F.coalesce("root", "member").alias("group")))
    filled = placed.filter("n_shingles > 0")
    least = filled.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    alone = placed.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.join(least, "group").select("doc_id", "n_shingles", "component_id").unionByName(alone)
