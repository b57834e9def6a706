"""Packing token sequences with a non-negative least-squares plan.

Documents are cut at window boundaries, which leaves full windows and one remainder
each. Remainders are counted by length; short combinations of lengths that fill a
window get repeat counts by non-negative least squares against that histogram, the
counts are rounded down, and what they leave over is packed greedily. Only the
histogram, of fixed size, reaches the driver.
"""

from __future__ import annotations

import os
import zlib
from unicodedata import is_normalized

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.common import numbered, release_free_memory, stored, text_or_empty
from creditlens.session import ship_library

WINDOW = 4096
STEP = 16
CACHED_WORDS = 300_000
#: Marks that start a token of their own after a word.
MARKS = ".,;:!?*%$#&"

_encoders: dict[str, "WordEncoder"] = {}


class _Symbols(dict):
    """What the tokenizer's model gets to see of each letter."""

    def __init__(self, tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, letter: int) -> str:
        self[letter] = found = "".join(part for part, _ in self.split(chr(letter)))
        return found


class _Learned(dict):
    """Words met so far; a new one is encoded when it is looked up."""

    def __init__(self, learn):
        super().__init__()
        self.learn = learn

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = self.learn(word)
        return found


class WordEncoder:
    """Token ids of whole texts, looked up word by word.

    For a tokenizer that drops white space, the ids of a text are the ids of its words
    in a row, so each distinct word is encoded once per worker process.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.ids = _Learned(self._learn)
        probe = "ab c,\td."
        if self._whole(probe) != b"".join(map(self._whole, probe.split())):
            raise ValueError("the tokenizer must drop white space")
        self.loose_marks = self._whole("ab" + MARKS) == self._whole("ab") + self._whole(MARKS)
        self.symbols = _Symbols(self.tokenizer)
        self.plain_words = all(self._whole(w) == self._model(w) for w in ("the", "Thonre", "qzx", "\u00e9t\u00e9"))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _model(self, word: str) -> bytes:
        """Ids of a word of letters, without the steps that only matter for other texts."""
        symbols = word.lower().translate(self.symbols)
        return np.array([t.id for t in self.tokenizer.model.tokenize(symbols)], "<u4").tobytes()

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(MARKS) if self.loose_marks else text
        if stem != text and stem.isalpha() and is_normalized("NFC", text):
            return self.ids[stem.encode()] + self.ids[text[len(stem):].encode()]
        plain = self.plain_words and text.isalpha() and (
            text.isascii() or text.islower() and is_normalized("NFC", text))
        return self._model(text) if plain else self._whole(text)

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        words = text.encode("utf-8").split()  # splits at ASCII white space only
        return b"".join(map(self.ids.__getitem__, words))


def _cut(batches, tokenizer: str, end_id: int, window: int, keep_ids: bool):
    import pyarrow as pa
    encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
    end = np.array([end_id], "<u4").tobytes()
    try:
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at:at + 4 * window]
                    out.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                piece if keep_ids else None))
            columns = list(zip(*out)) or [[]] * 6
            types = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])
            release_free_memory()
    finally:  # idle workers keep the tokenizer, not the words
        encoder.ids.clear()


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW,
                  keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, append ``end_id`` and cut them into pieces of at most ``window`` ids.

    ``ids`` holds the little-endian 32-bit ids of each piece if ``keep_ids`` is set.
    """
    ship_library(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
            .mapInArrow(lambda batches: _cut(batches, tokenizer, end_id, window, keep_ids),
                        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"))


def combinations(units: int, present: np.ndarray) -> list[tuple[int, ...]]:
    """Combinations of up to three present lengths that fill ``units`` exactly, longest first."""
    there = set(present.tolist())
    found = [(units,)] if units in there else []
    found += [(a, units - a) for a in there if units - a in there and 2 * a >= units]
    found += [(a, b, units - a - b) for a in there for b in there
              if a >= b >= units - a - b > 0 and units - a - b in there]
    return found


def least_squares_counts(patterns: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose lengths come nearest to the histogram.

    Multiplicative updates keep every count positive and lower the squared error each step.
    """
    uses = np.zeros((len(histogram), len(patterns)), np.float32)
    for j, pattern in enumerate(patterns):
        np.add.at(uses[:, j], list(pattern), 1)
    wanted = uses.T @ histogram.astype(np.float32)
    counts = np.full(len(patterns), max(1.0, histogram.sum() / max(1, len(patterns))), np.float32)
    for _ in range(steps):
        counts *= wanted / np.maximum(uses.T @ (uses @ counts), 1e-9)
    return counts


def plan_windows(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with repeat counts that use up ``histogram`` exactly.

    ``histogram[u]`` counts pieces of rounded-up length ``u``; its last index fills a window.
    """
    left, units = histogram.astype(np.int64).copy(), len(histogram) - 1
    plan = []
    patterns = combinations(units, np.flatnonzero(left))
    if patterns:
        counts = least_squares_counts(patterns, left)
        for j in np.argsort(-counts):
            uses = np.bincount(patterns[j], minlength=len(left))
            used = uses > 0
            times = min(int(counts[j]), int((left[used] // uses[used]).min()))
            if times > 0:
                plan.append((patterns[j], times))
                left -= times * uses
    while left.any():  # the longest first, then whatever is longest in the remaining room
        pattern, room, rest = [], units, left.copy()
        while (fits := np.flatnonzero(rest[:room + 1])).size:
            pattern.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            room -= int(fits[-1])
        uses = np.bincount(pattern, minlength=len(left))
        times = int((left[uses > 0] // uses[uses > 0]).min())
        plan.append((tuple(pattern), times))
        left -= times * uses
    return plan


def pack_pieces(pieces: DataFrame, window: int = WINDOW, step: int = STEP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Lengths are planned in steps of ``step`` tokens. A piece's number within its
    length class decides which repeat of which pattern it joins.
    """
    spark = pieces.sparkSession
    sized = pieces.withColumn("_unit", F.ceil(F.col("length") / step).cast("int"))
    histogram = np.zeros(window // step + 1, np.int64)
    for unit, n in sized.groupBy("_unit").count().collect():
        histogram[unit] = n
    spans, taken, sequences = [], np.zeros_like(histogram), 0
    for pattern, times in plan_windows(histogram):
        for place, unit in enumerate(pattern):
            spans.append((unit, int(taken[unit]), int(taken[unit]) + times, sequences, place))
            taken[unit] += times
        sequences += times
    places = spark.createDataFrame(
        spans, "_of int, _from long, _to long, _first long, _place int")
    ranked = numbered(sized, ["_unit"], ["doc_id", "start", "ids_crc32"], "_rank", int(histogram.sum()))
    put = ranked.join(F.broadcast(places), (F.col("_unit") == F.col("_of"))
                      & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    put = put.withColumn("sequence_id", F.col("_first") + F.col("_rank") - F.col("_from"))
    earlier = (Window.partitionBy("sequence_id").orderBy("_place")
               .rowsBetween(Window.unboundedPreceding, -1))
    return put.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(
        *pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2,
                   window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; null texts are empty and give the end token
    alone. ``tokenizer`` is a file of the tokenizers library whose vocabulary drops white
    space; by default ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``. Repeated rows are packed once each.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(cut_documents(docs, path, end_id, window).drop("ids"), "token-pieces")
    return pack_pieces(pieces, window)
