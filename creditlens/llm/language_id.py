"""Language identification with string kernels.

Two texts are alike if they contain the same character n-grams of one to three letters
(the blended-spectrum presence kernel, normalised by the numbers of distinct n-grams).
Landmark texts turn the kernel into features by Nyström's method, on which one ridge
regression per language is fitted. Texts are scored in batches by matrix products.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from unicodedata import category

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.common import middle, release_free_memory, text_or_empty
from creditlens.session import ship_library

HASH_BITS = 20
BLOCK = 256       # texts whose kernel is computed at once
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray      # hashed n-grams that occur in a landmark
    landmarks: np.ndarray  # n-gram x landmark, 1 if present
    sizes: np.ndarray      # distinct n-grams of each landmark
    weights: np.ndarray    # landmark x language

    @cached_property
    def presence(self) -> np.ndarray:
        """Landmarks as floating point numbers, converted once in each worker."""
        return self.landmarks.astype(np.float32)


@cache
def _letter_table() -> np.ndarray:
    """Lower-case code point of every letter and combining mark, 0 for all other characters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for c in map(chr, range(len(table))):
        if category(c)[0] in "LM":
            lower = c.lower()
            table[ord(c)] = ord(lower if len(lower) == 1 else c)
    return table


def _codes(text: str) -> np.ndarray:
    """Hashes of all n-grams of one to three characters; whatever is no letter counts as one character."""
    one = _letter_table()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    two = (one[:-1] + np.uint32(1)) * np.uint32(0x9E3779B1) ^ one[1:]
    three = (two[:-1] + np.uint32(2)) * np.uint32(0x85EBCA77) ^ one[2:]
    return (np.concatenate([one, two, three]) * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - HASH_BITS)


def _present(texts: list[str]) -> list[np.ndarray]:
    """Distinct hashed n-grams of each text."""
    seen = np.zeros(1 << HASH_BITS, bool)
    out = []
    for text in texts:
        seen[_codes(text)] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        out.append(found)
    return out


def _kernel(present: list[np.ndarray], grams, landmarks, sizes) -> np.ndarray:
    column = np.full(1 << HASH_BITS, -1, np.int32)
    column[grams] = np.arange(len(grams))
    rows = np.zeros((len(present), len(grams)), np.float32)
    for i, codes in enumerate(present):
        own = column[codes]
        rows[i, own[own >= 0]] = 1
    own_sizes = np.array([max(1, len(codes)) for codes in present], np.float32)
    return (rows @ landmarks) / np.sqrt(own_sizes[:, None] * sizes[None, :])


def fit_languages(labelled: DataFrame, rows_per_language: int = 300, landmarks_per_language: int = 16,
                  most_chars: int = 20_000, ridge: float = 1e-2) -> LanguageModel:
    """Fit on a bounded sample of rows with ``text`` and ``lang``.

    At most ``rows_per_language`` different texts are taken for each language, in hash order of the
    text; of longer texts, the middle ``most_chars`` characters are used.
    """
    usable = labelled.select("text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").agg(F.approx_count_distinct("text", 0.02).alias("texts")).collect()
    if not counts:
        return LanguageModel([], *[np.zeros(0)] * 4)
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    wanted: Column = F.lit(False)
    for row in counts:
        wanted |= (F.col("lang") == row["lang"]) & (drawn < 3 * rows_per_language / row["texts"])
    first = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = (usable.filter(wanted).dropDuplicates(["lang", "text"])
              .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= rows_per_language)
              .select("lang", "place", middle("text", most_chars).alias("text")).orderBy("place", "lang").collect())
    texts, langs = [r["text"] for r in sample], [r["lang"] for r in sample]
    languages = sorted(set(langs))
    present = _present(texts)
    chosen = [i for i, r in enumerate(sample) if r["place"] <= landmarks_per_language]
    grams = np.unique(np.concatenate([present[i] for i in chosen]))
    marks = np.zeros((len(grams), len(chosen)), np.uint8)
    for j, i in enumerate(chosen):
        marks[np.searchsorted(grams, present[i]), j] = 1
    sizes = marks.sum(axis=0).astype(np.float32)
    dense = marks.astype(np.float32)
    kernel = np.concatenate([_kernel(present[at:at + BLOCK], grams, dense, sizes)
                             for at in range(0, len(present), BLOCK)]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[chosen])
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    features = kernel @ root
    targets = np.where(np.array(langs)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    balance = (1.0 / np.array([langs.count(x) for x in langs]))[:, None]
    solved = np.linalg.solve(features.T @ (features * balance) + ridge * np.eye(features.shape[1]) / len(langs),
                             features.T @ (targets * balance))
    return LanguageModel(languages, grams, marks, sizes, (root @ solved).astype(np.float32))


def _predict(texts: list[str], model: LanguageModel) -> tuple[list[str], list[float]]:
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    lettered = [i for i, t in enumerate(texts) if model.languages and any(map(str.isalpha, t))]
    for at in range(0, len(lettered), BLOCK):
        own = lettered[at:at + BLOCK]
        kernel = _kernel(_present([texts[i] for i in own]), model.grams, model.presence, model.sizes)
        outputs = kernel @ model.weights
        best = outputs.argmax(axis=1)
        for i, b, value in zip(own, best, outputs.max(axis=1)):
            names[i], scores[i] = model.languages[b], float(min(1.0, max(0.0, (value + 1) / 2)))
    return names, scores


def language_column(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A function that maps a text column to ``lang_pred`` and ``score``.

    It is marked as nondeterministic, so that Spark never runs it twice for columns and
    filters that use its result.
    """
    import pandas as pd
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(text):  # a series of texts
        names, scores = _predict(text.tolist(), shared.value)
        release_free_memory()
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predicted.asNondeterministic()


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to
    1). Texts that are null or have no letters get ``und`` and score 0, and so does every text
    if the model saw no language. Each row is predicted on its own, so repeated rows agree.
    """
    predicted = language_column(docs.sparkSession, model)
    return (docs.select("doc_id", text_or_empty().alias("text"))
            .select("doc_id", predicted("text").alias("found")).select("doc_id", "found.*"))
