"""Phrases whose words occur together far more often than by chance.

Phrases grow word by word. A stripe belongs to a prefix and counts the words that follow it.
Every task counts its stripes in memory and hands them on as rows (prefix, next word, count),
so merging stripes is a sum by both and no stripe has to fit into one task, however common
its prefix is. Merged stripes give the extensions of a prefix, and their largest count tells
whether the prefix occurs only within one of them.

A phrase can only be frequent if it is so without its first and without its last word. Tasks
therefore get a bit map of the frequent phrases that are one word shorter. Its size is fixed:
a fuller map lets more rare phrases through to the exact counts, but never stops a frequent one.
"""

from __future__ import annotations

from functools import cache, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.common import release_free_memory, stored, text_or_empty
from creditlens.session import ship_library

MAP_BITS = 26
CHUNK_BYTES = 8 << 20
HELD_PHRASES = 1 << 21        # distinct phrases that a task counts before it hands them on
BREAKS = b".,;:!?\n\x0b\x0c\r"


@cache
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Kind of each byte (0 in a word, 1 blank, 2 end of a piece) and its random number; A-Z count as a-z."""
    kind = np.zeros(256, np.uint8)
    kind[list(b" \t")], kind[list(BREAKS)] = 1, 2
    number = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    number[65:91] = number[97:123]
    return kind, number


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _extended(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    return _mixed(phrase * np.uint64(3) + word)


def _words(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte, length and piece of every word of a text buffer."""
    kinds, numbers = _byte_tables()
    kind = kinds[buffer]
    inside = np.flatnonzero(kind == 0)
    if not len(inside):
        return np.zeros(0, np.uint64), inside, inside, inside
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    length = np.diff(first, append=len(inside))
    place = np.arange(len(inside)) - np.repeat(first, length)
    power = np.cumprod(np.append(np.uint64(1), np.full(length.max() - 1, 0xD1342543DE82EF95, np.uint64)))
    starts = inside[first]
    breaks = np.flatnonzero(kind == 2)
    return (np.add.reduceat(numbers[buffer[inside]] * power[place], first), starts, length,
            np.searchsorted(breaks, starts))


class _Counter:
    """Counts of distinct rows, kept sorted and merged."""

    def __init__(self):
        self.parts, self.size = [], 0

    def add(self, key: np.ndarray, counts: np.ndarray, *rest: np.ndarray) -> None:
        _, one, place = np.unique(key, return_index=True, return_inverse=True)
        self.parts.append([key[one], np.bincount(place, counts, len(one)).astype(np.int64), *[r[one] for r in rest]])
        self.size += len(one)

    def take(self) -> list[np.ndarray]:
        columns = [np.concatenate(c) for c in zip(*self.parts)]
        self.__init__()
        return columns

    def full(self) -> bool:
        """Whether too many distinct rows are left after merging."""
        if self.size > HELD_PHRASES and len(self.parts) > 1:
            self.add(*self.take())
        return self.size > HELD_PHRASES


def _buffers(batches):
    """Language and bytes of texts of one language, about ``CHUNK_BYTES`` at a time; a piece never spans texts."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            lang, text = lang.as_py(), text.as_py().encode("utf-8")
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text) + 1
            if sizes[lang] >= CHUNK_BYTES or len(held) > 64:
                for full in list(held) if len(held) > 64 else [lang]:
                    yield full, b"\n".join(held.pop(full))
                    sizes.pop(full)
    for lang, texts in held.items():
        yield lang, b"\n".join(texts)


def _language_number(lang: str) -> np.uint64:
    from xxhash import xxh3_64_intdigest
    return np.uint64(xxh3_64_intdigest(lang.encode("utf-8")))


def count_words(batches):
    """Distinct words of each language with their ids and counts."""
    import pyarrow as pa
    for lang, raw in _buffers(batches):
        ids, starts, length, _ = _words(np.frombuffer(raw, np.uint8))
        ids, one, counts = np.unique(_mixed(ids ^ _language_number(lang)), return_index=True, return_counts=True)
        lower = raw.lower()
        words = [lower[a:b] for a, b in zip(starts[one].tolist(), (starts[one] + length[one]).tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(ids), pa.string()), pa.array(words, pa.binary()).cast(pa.string()),
             pa.array(ids.view(np.int64)), pa.array(counts)], names=["lang", "phrase", "id", "n"])
    release_free_memory()


def count_extensions(batches, size: int, frequent: np.ndarray):
    """Stripes of all prefixes of ``size - 1`` words, without phrases that have a rare part."""
    import pyarrow as pa
    counter = _Counter()

    def rows():
        _, counts, prefix, following = counter.take()
        for at in range(0, len(counts), 1 << 16):
            own = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix[own].view(np.int64)), pa.array(following[own].view(np.int64)),
                 pa.array(counts[own].astype(np.int32))], names=["prefix", "next", "n"])

    for lang, raw in _buffers(batches):
        words, _, _, piece = _words(np.frombuffer(raw, np.uint8))
        if len(words) < size:
            continue
        phrase = words = _mixed(words ^ _language_number(lang))
        for k in range(2, size):
            phrase = _extended(phrase[:-1], words[k - 1:])
        usual = _marked(frequent, phrase)
        at = np.flatnonzero(usual[:-1] & usual[1:] & (piece[size - 1:] == piece[:1 - size]))
        prefix, following = phrase[at], words[at + size - 1]
        counter.add(_extended(prefix, following), np.ones(len(at), np.int64), prefix, following)
        if counter.full():
            yield from rows()
    if counter.size:
        yield from rows()
    release_free_memory()


def name_extensions(batches):
    """Add the ids of the phrases that prefixes and next words make up."""
    import pyarrow as pa
    for batch in batches:
        prefix, following = [batch.column(c).to_numpy().view(np.uint64) for c in ("prefix", "next")]
        ids = pa.array(_extended(prefix, following).view(np.int64))
        yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "id"])


def _marked(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    spot = (ids >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return (bits[spot >> 3] >> (spot & 7).astype(np.uint8) & 1).astype(bool)


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """Bit map of the leading bits of all phrase ids; Spark unites the bits byte by byte."""
    found = (phrases.select(F.shiftrightunsigned("id", 64 - MAP_BITS).alias("spot"))
             .groupBy(F.expr("cast(spot div 8 as int)").alias("byte"))
             .agg(F.expr("cast(bit_or(shiftleft(1, cast(spot % 8 as int))) as short)").alias("bits")).toArrow())
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    bits[found["byte"].to_numpy()] = found["bits"].to_numpy().astype(np.uint8)
    return bits


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, per_language: int = 2000) -> DataFrame:
    """The ``per_language`` phrases of each language whose words attract each other most.

    Words are runs without space or tab, A-Z in lower case, within pieces that end at
    ``. , ; : ! ?`` and line ends. Candidates are phrases of 2 to ``longest`` words that occur at
    least ``least`` times, overlaps included. Cut in two, a phrase with count ``a`` and part counts
    ``l`` and ``r`` scores ``floor(1000 * a * n / (l * r))``, ``n`` being all words of the language;
    its lowest cut counts, the earliest on ties. Phrases that occur only within one longer candidate
    are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Null languages are
    ``und``, null texts are empty, repeated rows count each time, other columns are ignored, and a
    table without frequent phrases gives an empty result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    words = stored(texts.mapInArrow(count_words, "lang string, phrase string, id long, n long")
                   .groupBy("lang", "phrase", "id").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    levels = [words.filter(F.col("n") >= least)]
    for size in range(2, longest + 1):
        shared = spark.sparkContext.broadcast(_bit_map(levels[-1]))
        stripes = texts.mapInArrow(lambda batches, size=size, shared=shared: count_extensions(batches, size, shared.value),
                                   "prefix long, next long, n int")
        extensions = (stripes.groupBy("prefix", "next").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
                      .mapInArrow(name_extensions, "prefix long, next long, n long, id long"))
        following = levels[0].select(F.col("id").alias("next"), F.col("phrase").alias("word"))
        levels.append(stored(
            extensions.join(levels[-1].select("lang", "phrase", F.col("id").alias("prefix")), "prefix")
            .join(following, "next").select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "id", "n"),
            "phrases"))
        shared.unpersist()
    return _ranked(levels, totals, per_language)


def _ranked(levels: list[DataFrame], totals: DataFrame, per_language: int) -> DataFrame:
    """Score the phrases of all levels but the first and keep the best of each language."""
    candidates = reduce(DataFrame.unionByName, levels[1:])
    known = levels[0].unionByName(candidates)
    cuts = (candidates.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
            .select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
            .selectExpr("lang", "phrase", "a", "cut", "array_join(slice(words, 1, cut), ' ') as left",
                        "array_join(slice(words, cut + 1, size(words) - cut), ' ') as right"))
    # A phrase within a longer candidate of the same count also lies within one that is a single word longer.
    longer = (cuts.select("lang", "a", F.explode(F.array(
        F.when(F.instr("right", " ") == 0, F.col("left")), F.when(F.col("cut") == 1, F.col("right")))).alias("phrase"))
              .filter("phrase is not null").groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    number = "decimal(19,0)"
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("score", F.expr(f"cast(1000 * a as {number}) * cast(total as {number}) "
                                          f"div (cast(l as {number}) * cast(r as {number}))")))
    lowest = (scored.groupBy("lang", "phrase", "a", F.col("total").alias("n"))
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut")).select("*", "cut.score", "cut.l", "cut.r"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.join(longer, ["lang", "phrase"], "left").filter("within is null or within < a")
            .withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= per_language)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
