"""Katz backoff language model over words, counted and evaluated where the texts are.

Word counts live in a table partitioned by word hash. Documents are dealt to chunks; a
chunk sends each distinct word with its count to the word's partition once and gets the
corpus total back. Pairs of neighbouring words take the same way to the partition of their
first word, so neither tokens, nor the vocabulary, nor the pairs are ever gathered in one
place. The pairs of a first word that makes up at least ``SHARE`` of all tokens are spread
over all partitions; there are at most ``1 / SHARE`` such words, and only their sums are
collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import stored, text_or_empty
from creditlens.session import ship_library

SHARE = 1 / 3000
DISCOUNTED = 5
CHUNK_BYTES = 16 << 20
END = np.uint64(0x9E3779B97F4A7C15)   # stands for the end of a text among the word hashes
MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def good_turing(frequencies: np.ndarray) -> np.ndarray:
    """Discount factors of counts 0 to ``DISCOUNTED``; 1 where the estimate is undefined.

    ``frequencies[r]`` is the number of events seen ``r`` times, up to ``DISCOUNTED + 1``.
    """
    factors = np.ones(DISCOUNTED + 1)
    n = np.asarray(frequencies, float)
    if n[1] > 0:
        shared = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            if n[r] > 0 and shared < 1:
                factor = ((r + 1) * n[r + 1] / (r * n[r]) - shared) / (1 - shared)
                factors[r] = factor if 0 < factor <= 1 else 1.0
    return factors


@dataclass
class WordModel:
    """Single-word probabilities by count."""

    tokens: int
    types: int
    factors: np.ndarray
    scale: float            # makes seen words and the unknown word sum to one
    unknown: float

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words seen ``counts`` times; all unseen words are one outcome."""
        counts = np.asarray(counts)
        kept = counts * self.factors[np.minimum(counts, DISCOUNTED)] * (counts <= DISCOUNTED)
        kept = np.where(counts > DISCOUNTED, counts, kept)
        return np.where(counts > 0, self.scale * kept / max(1, self.tokens), self.unknown)


def build_model(tokens: int, types: int, frequencies: np.ndarray) -> WordModel:
    """Discount the word counts; what they lose goes to the unknown word."""
    factors = good_turing(frequencies)
    lost = sum(r * frequencies[r] * (1 - factors[r]) for r in range(1, DISCOUNTED + 1)) / max(1, tokens)
    unknown = max(lost, 1 / (tokens + 1))
    return WordModel(tokens, types, factors, (1 - unknown) / max(1e-300, 1 - lost) if tokens else 0.0, unknown)


def context_weights(counts: np.ndarray, few: np.ndarray, covered: np.ndarray, factors: np.ndarray,
                    unknown: float) -> tuple[np.ndarray, np.ndarray]:
    """Scale of the seen followers and backoff weight of the others, so that every context sums to one.

    ``few[r - 1]`` is the number of followers seen ``r`` times, up to ``DISCOUNTED``;
    ``covered`` is the single-word probability of all seen followers.
    """
    r = np.arange(1, DISCOUNTED + 1)
    left = (r * (1 - factors[1:DISCOUNTED + 1])) @ few / counts
    least = 1 / (counts + 1.0)          # a context whose followers take everything keeps a little for others
    scale = np.where(left < least, (1 - least) / np.maximum(1 - left, 1e-300), 1.0)
    return scale, np.maximum(left, least) / np.maximum(1 - covered, unknown)


def _packed(values: np.ndarray) -> bytes:
    import pyarrow as pa
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind=np.int64) -> np.ndarray:
    import pyarrow as pa
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True), kind)


def _words(texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by ``END``, and the number of tokens of each."""
    from xxhash import xxh3_64_intdigest
    parts, sizes = [], []
    for text in texts:
        words = text.as_py().encode("utf-8").lower().split()
        parts.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        parts.append(np.array([END]))
        sizes.append(len(words) + 1)
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), np.array(sizes, np.int64)


def _owners(distinct: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Partition of each run of the sorted words, and where the runs begin and end."""
    owner = (distinct >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(distinct), np.int64)
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, int)
    return owner[starts], np.append(starts, len(owner))


def _ask(table, bits: int):
    """Distinct words of a chunk with their training counts, by partition."""
    import pyarrow as pa
    words, sizes = _words(table["text"])
    distinct, place = np.unique(words, return_inverse=True)
    trained = np.repeat(table["training"].to_numpy(), sizes)
    counts = np.bincount(place[trained], minlength=len(distinct)).astype(np.uint32)
    owners, ends = _owners(distinct, bits)
    spans = list(zip(ends[:-1], ends[1:]))
    return pa.table({
        "chunk": pa.array([table["chunk"][0].as_py()] * len(owners), pa.int64()), "owner": pa.array(owners, pa.int64()),
        "words": pa.array([distinct[a:b].tobytes() for a, b in spans], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())})


def _answer(table):
    """Corpus totals for every chunk that asked, and one summary row of the partition."""
    import pyarrow as pa
    words = [np.frombuffer(x.as_py(), np.uint64) for x in table["words"]]
    counts = [np.frombuffer(x.as_py(), np.uint32) for x in table["counts"]]
    distinct, place = np.unique(np.concatenate(words), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)
    ends = np.cumsum([0, *map(len, words)])
    replies = [_packed(totals[place[a:b]]) for a, b in zip(ends[:-1], ends[1:])]
    summary = [int(totals.sum()), int((totals > 0).sum()),
               *np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2].tolist()]
    n, owner = len(replies), table["owner"][0].as_py()
    return pa.table({
        "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()),
        "owner": pa.array([owner] * (n + 1), pa.int64()), "totals": pa.array([*replies, None], pa.binary()),
        "summary": pa.array([None] * n + [summary], pa.list_(pa.int64()))})


def _by_owner(replies, column: str, kind=np.int64) -> list[np.ndarray]:
    order = np.argsort(replies["owner"].to_numpy())
    return [_unpacked(replies[column][int(i)].as_py(), kind) for i in order]


@dataclass
class ChunkPairs:
    """Distinct pairs of a chunk whose first word occurs in training, by partition and first word."""

    at: np.ndarray       # tokens that are the first word of such a pair
    pair: np.ndarray     # their pair
    first: np.ndarray    # words of each pair
    second: np.ndarray
    owners: np.ndarray   # partitions, and where their pairs begin and end
    ends: np.ndarray


def _chunk_pairs(distinct, place, sizes, counts, spread_from: float, bits: int) -> ChunkPairs:
    inner = np.ones(len(place), bool)
    inner[np.cumsum(sizes) - 1] = False            # pairs do not cross texts
    at = np.flatnonzero(inner & (counts[place] > 0))
    codes, pair = np.unique(place[at] * len(distinct) + place[at + 1], return_inverse=True)
    first, second = np.divmod(codes, len(distinct))
    dealt = distinct[first]
    spread = counts[first] >= spread_from
    dealt[spread] = dealt[spread] * MIX + distinct[second[spread]]
    owner = (dealt >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(dealt), np.int64)
    order = np.argsort(owner, kind="stable")
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    owner = owner[order]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    return ChunkPairs(at, moved[pair], first[order], second[order], owner[starts], np.append(starts, len(owner)))


def _ask_pairs(docs, replies, spread_from: float, bits: int):
    """Distinct pairs of a chunk with their training counts, by partition.

    Followers come with their single-word totals, from which the partition sums what a context covers.
    """
    import pyarrow as pa
    rows: dict[str, list] = {name: [] for name, _ in _ASKED_PAIRS}
    if docs.num_rows:
        words, sizes = _words(docs["text"])
        distinct, place = np.unique(words, return_inverse=True)
        counts = np.concatenate(_by_owner(replies, "totals"))
        pairs = _chunk_pairs(distinct, place, sizes, counts, spread_from, bits)
        trained = np.repeat(docs["training"].to_numpy(), sizes)[pairs.at]
        own = np.bincount(pairs.pair[trained], minlength=len(pairs.first))
        for owner, a, b in zip(pairs.owners, pairs.ends[:-1], pairs.ends[1:]):
            starts = np.flatnonzero(np.diff(pairs.first[a:b], prepend=-1))
            context, second = pairs.first[a:b][starts], pairs.second[a:b]
            followers = np.stack([distinct[second], counts[second].astype(np.uint64)], axis=1)
            for name, value in zip(rows, (docs["chunk"][0].as_py(), int(owner), _packed(distinct[context]),
                                          _packed(np.diff(starts, append=b - a)), _packed(counts[context] >= spread_from),
                                          _packed(followers), _packed(own[a:b]))):
                rows[name].append(value)
    return pa.table({name: pa.array(rows[name], kind) for name, kind in _ASKED_PAIRS})


_ASKED_PAIRS = [("chunk", "int64"), ("owner", "int64"), ("contexts", "binary"), ("runs", "binary"),
                ("spread", "binary"), ("followers", "binary"), ("counts", "binary")]


def _answer_pairs(table, model: WordModel):
    """Corpus totals of the pairs and sums of their contexts for every chunk that asked, and one summary row.

    The sums of spread contexts are partial and go to the summary.
    """
    import pyarrow as pa
    contexts, runs, spread, followers, counts = [
        [_unpacked(x.as_py(), kind) for x in table[name]] for name, kind in
        (("contexts", np.uint64), ("runs", np.int64), ("spread", bool), ("followers", np.uint64), ("counts", np.int64))]
    ends = np.cumsum([0, *map(len, counts)])
    first = np.repeat(np.concatenate(contexts), np.concatenate(runs))
    second, single = np.concatenate(followers).reshape(-1, 2).T
    _, one, place = np.unique(first * MIX + second, return_index=True, return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(one)).astype(np.int64)
    known, context = np.unique(first[one], return_inverse=True)
    few = np.stack([np.bincount(context[totals == r], minlength=len(known)) for r in range(1, DISCOUNTED + 1)])
    covered = np.bincount(context, np.where(totals > 0, model.single(single[one].astype(np.int64)), 0), len(known))
    replies = []
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        own, spot = totals[place[a:b]], np.searchsorted(known, contexts[i])
        backs_off = np.logical_or.reduceat(own == 0, np.cumsum(runs[i]) - runs[i])   # others need no backoff weight
        replies.append((_packed(own), _packed(few[:, spot] * ~spread[i]),
                        _packed(covered[spot] * (backs_off & ~spread[i]))))
    wide = np.searchsorted(known, np.unique(np.concatenate(contexts)[np.concatenate(spread)]))
    summary = np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2].tolist()
    n, owner = len(replies), table["owner"][0].as_py()
    return pa.table({
        "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()), "owner": pa.array([owner] * (n + 1), pa.int64()),
        **{name: pa.array([*column, None], pa.binary()) for name, column in zip(("totals", "few", "covered"), zip(*replies))},
        "summary": pa.array([None] * n + [summary], pa.list_(pa.int64())),
        "spread_words": pa.array([None] * n + [known[wide].view(np.int64).tolist()], pa.list_(pa.int64())),
        "spread_sums": pa.array([None] * n + [np.vstack([few, covered])[:, wide].T.tolist()],
                                pa.list_(pa.list_(pa.float64())))})


@dataclass
class PairModel:
    """What all chunks share of the pair table."""

    factors: np.ndarray   # by count; the last is for counts that are not discounted
    spread: np.ndarray    # sorted hashes of the spread contexts
    sums: np.ndarray      # their followers by count, and what these cover


def _score(docs, replies, model: WordModel, shared: PairModel, spread_from: float, bits: int):
    import pyarrow as pa
    if not docs.num_rows:
        return pa.table({c: pa.array([], t) for c, t in _SCORED})
    words, sizes = _words(docs["text"])
    distinct, place = np.unique(words, return_inverse=True)
    of_pairs = replies["few"].is_valid()
    counts = np.concatenate(_by_owner(replies.filter(replies["few"].is_null()), "totals"))
    replies = replies.filter(of_pairs)
    score = np.log10(model.single(counts))[place]
    pairs = _chunk_pairs(distinct, place, sizes, counts, spread_from, bits)
    if len(pairs.first):
        totals = np.concatenate(_by_owner(replies, "totals"))
        few = np.concatenate([x.reshape(DISCOUNTED, -1) for x in _by_owner(replies, "few")], axis=1)
        covered = np.concatenate(_by_owner(replies, "covered", np.float64))
        new = np.diff(pairs.first, prepend=-1) != 0
        new[pairs.ends[:-1]] = True
        sums = np.zeros((DISCOUNTED + 1, len(distinct)))
        sums[:, pairs.first[new]] = np.vstack([few, covered])
    else:
        totals, sums = np.zeros(0, np.int64), np.zeros((DISCOUNTED + 1, len(distinct)))
    wide = np.flatnonzero(counts >= spread_from)
    if len(shared.spread):
        spot = np.minimum(np.searchsorted(shared.spread, distinct[wide]), len(shared.spread) - 1)
        wide, spot = wide[shared.spread[spot] == distinct[wide]], spot[shared.spread[spot] == distinct[wide]]
        sums[:, wide] = shared.sums[:, spot]
    scale, backoff = context_weights(np.maximum(counts, 1), sums[:-1], sums[-1], shared.factors, model.unknown)
    before = np.append(-1, place[:-1])
    before[np.cumsum(sizes)[:-1]] = -1             # a text's first word has no context
    backed = before >= 0
    backed[backed] = counts[before[backed]] > 0
    seen = np.zeros(len(place), np.int64)
    seen[pairs.at + 1] = totals[pairs.pair]
    score[backed] += np.log10(backoff)[before[backed]]
    both = seen > 0
    given = seen[both] * shared.factors[np.minimum(seen[both], DISCOUNTED + 1)] / counts[before[both]]
    score[both] = np.log10(given * scale[before[both]])
    text = np.repeat(np.arange(len(sizes)), sizes)
    base = np.log10((counts + 1.0) / (model.tokens + model.types + 1))[place]
    return pa.table([docs["doc_id"], docs["training"], pa.array(sizes),
                     pa.array(np.bincount(text, counts[place] > 0, len(sizes)).astype(np.int64)),
                     pa.array(np.bincount(text, base, len(sizes))), pa.array(np.bincount(text, score, len(sizes)))],
                    names=["doc_id", "training", "n_tokens", "n_known", "base_score", "score"])


_SCORED = [("doc_id", "int64"), ("training", "bool"), ("n_tokens", "int64"), ("n_known", "int64"),
           ("base_score", "float64"), ("score", "float64")]


def _summed(table: DataFrame, size: int) -> list[int]:
    """Sums of the partitions' summary rows."""
    return list(table.filter("summary is not null").agg(
        *[F.coalesce(F.sum(F.col("summary")[i]), F.lit(0)) for i in range(size)]).first())


def score_documents(docs: DataFrame, training: Column, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Train on the rows that satisfy ``training`` and score all whole texts.

    Tokens are words (runs without ASCII white space, A-Z in lower case) and one end of text.
    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one smoothed words) and ``score``, both log10 of the
    text's probability. All neighbouring words seen in training count as pairs. All words unseen in training are one outcome. Null texts are empty and
    have the end token only; a null ``training`` counts as false; repeated rows count each
    time. Without training rows every token is unknown.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    bits = int(size // chunk_bytes).bit_length()
    chunked = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(size // chunk_bytes + 1)))
    asked = chunked.groupBy("chunk").applyInArrow(
        lambda table: _ask(table, bits), "chunk long, owner long, words binary, counts binary")
    table = stored(asked.groupBy("owner").applyInArrow(
        _answer, "chunk long, owner long, totals binary, summary array<long>"), "word-counts")
    sums = _summed(table, DISCOUNTED + 3)
    tokens, types, frequencies = sums[0], sums[1], np.array([0, *sums[2:]])
    model, spread_from = build_model(tokens, types, frequencies), max(1.0, SHARE * tokens)
    words = table.filter("chunk is not null").select("chunk", "owner", "totals")
    pair_bits = bits + 1 if bits else 0
    asked = chunked.groupBy("chunk").cogroup(words.groupBy("chunk")).applyInArrow(
        lambda left, right: _ask_pairs(left, right, spread_from, pair_bits),
        "chunk long, owner long, contexts binary, runs binary, spread binary, followers binary, counts binary")
    pairs = stored(asked.groupBy("owner").applyInArrow(
        lambda table: _answer_pairs(table, model),
        "chunk long, owner long, totals binary, few binary, covered binary, summary array<long>, "
        "spread_words array<long>, spread_sums array<array<double>>"), "pair-counts")
    factors = np.append(good_turing(np.array([0, *_summed(pairs, DISCOUNTED + 1)])), 1.0)
    spread = (pairs.filter("summary is not null")
              .select(F.explode(F.arrays_zip("spread_words", "spread_sums")).alias("x")).select("x.*")
              .groupBy("spread_words").agg(*[F.sum(F.col("spread_sums")[i]) for i in range(DISCOUNTED + 1)]).collect())
    hashes = np.array([r[0] for r in spread], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast(PairModel(
        factors, hashes[order], np.array([r[1:] for r in spread], float).reshape(-1, DISCOUNTED + 1)[order].T))
    replies = words.withColumns({"few": F.lit(None).cast("binary"), "covered": F.lit(None).cast("binary")}).unionByName(
        pairs.filter("chunk is not null").select("chunk", "owner", "totals", "few", "covered"))
    scored = chunked.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(
        lambda left, right: _score(left, right, model, shared.value, spread_from, pair_bits),
        "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
