"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.common import middle, stored, text_or_empty
from creditlens.session import ship_library

HASH_BITS = 20
ORDERS = (4, 5)


@dataclass
class ToxicityModel:
    weights: np.ndarray   # by hashed n-gram; log-count ratio times fitted weight
    bias: float


def _grams(text: str) -> np.ndarray:
    """Hashed character n-grams of the lower-case text, in order, with repeats."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found, code = [], letters
    for n in range(2, max(ORDERS) + 1):
        if len(code) < 2:
            break
        code = code[:-1] * np.uint64(0xD1342543DE82EF95) + letters[n - 1:]
        if n in ORDERS:
            mixed = (code ^ code >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
            found.append((mixed >> np.uint64(64 - HASH_BITS)).astype(np.int32))
    return np.concatenate(found) if found else np.zeros(0, np.int32)


def fit_weights(texts: list[str], toxic: list[int], least_docs: int = 4, features: int = 1 << 15,
                penalty: float = 1e-3, steps: int = 300) -> ToxicityModel:
    """Logistic regression on n-gram presence times log-count ratio.

    The ratio compares how large a share of toxic and of clean texts contain the n-gram.
    The ``features`` n-grams with the largest ratios enter the regression, both classes
    weighing the same.
    """
    weights, label = np.zeros(1 << HASH_BITS, np.float32), np.array(toxic, float)
    if not 0 < label.sum() < len(label):
        return ToxicityModel(weights, -4.0 if not label.any() else 4.0)
    present = [np.unique(_grams(t)) for t in texts]
    counts = np.zeros((2, 1 << HASH_BITS))
    for own, y in zip(present, toxic):
        counts[y, own] += 1
    share = (counts + 1) / (np.array([[len(label) - label.sum()], [label.sum()]]) + 2)
    ratio = np.log(share[1] / share[0])
    strength = np.where(counts.sum(axis=0) >= min(least_docs, label.sum()), np.abs(ratio), 0)
    chosen = np.argsort(-strength, kind="stable")[:features]
    chosen = chosen[strength[chosen] > 0]
    column = np.full(1 << HASH_BITS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    columns = [c[c >= 0] for c in (column[own] for own in present)]
    rows, flat = np.repeat(np.arange(len(texts)), [len(c) for c in columns]), np.concatenate(columns)
    scale = ratio[chosen][flat]
    balance = np.where(label == 1, 0.5 / label.sum(), 0.5 / (len(label) - label.sum()))
    norm = np.sqrt(max(1e-9, np.bincount(rows, scale ** 2, len(texts)).mean()))
    w = ahead = np.zeros(len(chosen) + 1)
    for step in range(steps):  # accelerated gradient descent
        margin = np.bincount(rows, ahead[flat] * scale, len(texts)) / norm + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label) * balance
        slope = np.append(np.bincount(flat, error[rows] * scale, len(chosen)) / norm + penalty * ahead[:-1],
                          error.sum())
        moved = ahead - 2.0 * slope
        ahead, w = moved + step / (step + 3) * (moved - w), moved
    weights[chosen] = ratio[chosen] * w[:-1] / norm
    return ToxicityModel(weights, float(w[-1]))


def _drawn(labelled: DataFrame, rows_per_class: int) -> DataFrame:
    """Up to ``rows_per_class`` rows of each class with different ``text_hash``, in its order."""
    counts = dict(labelled.groupBy("toxic").agg(F.approx_count_distinct("text_hash", 0.02)).collect())
    drawn = F.pmod("text_hash", F.lit(1 << 30)) / float(1 << 30)
    wanted = F.lit(False)
    for label, count in counts.items():
        wanted |= (F.col("toxic") == label) & (drawn < 1.5 * rows_per_class / count)
    first = Window.partitionBy("toxic").orderBy("text_hash")
    return (labelled.filter(wanted).dropDuplicates(["toxic", "text_hash"]).withColumn("place", F.row_number().over(first))
            .filter(F.col("place") <= rows_per_class))


def _labels(table: DataFrame, *columns) -> DataFrame:
    return table.select(F.col("toxic").cast("int").alias("toxic"), *columns).filter(F.col("toxic").isin(0, 1))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> DataFrame:
    """Texts with their labels for fitting, up to ``rows_per_class`` different ones of each class.

    Only ids and hashes of texts are joined with all labels; the texts of the chosen documents
    are fetched afterwards.
    """
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).filter(F.col("text").isNotNull())
    chosen = stored(_drawn(hashed.join(_labels(labels, "doc_id"), "doc_id"), rows_per_class)
                    .select("doc_id", "text_hash", "toxic"), "labelled-documents")
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .join(F.broadcast(chosen), ["doc_id", "text_hash"]).select("text", "toxic"))


def fit_toxicity(labelled: DataFrame, rows_per_class: int = 3000, most_chars: int = 20_000) -> ToxicityModel:
    """Fit on a bounded sample of rows with ``text`` and ``toxic`` (0 or 1; null rows are left out).

    Takes up to ``rows_per_class`` different texts of each class, in hash order of the text; of
    longer texts, the middle ``most_chars`` characters are used.
    """
    usable = _labels(labelled, "text", F.xxhash64("text").alias("text_hash")).filter(F.col("text").isNotNull())
    sample = (_drawn(usable, rows_per_class).select("toxic", "place", middle("text", most_chars).alias("text"))
              .orderBy("toxic", "place").collect())
    return fit_weights([r["text"] for r in sample], [r["toxic"] for r in sample])


def score_texts(texts: list[str], model: ToxicityModel) -> list[float]:
    scores = []
    for text in texts:
        grams = _grams(text)
        grams = np.unique(grams[model.weights[grams] != 0])
        margin = float(model.weights[grams].sum()) + model.bias
        scores.append(1 / (1 + float(np.exp(-min(30.0, max(-30.0, margin))))))
    return scores


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text from 0 (clean) to 1 (toxic).

    ``docs`` needs ``doc_id`` and ``text``; null texts are empty texts and get the model's score
    for no evidence. Returns ``doc_id`` and ``score``; repeated rows get equal scores.
    """
    import pandas as pd
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text):  # a series of texts
        return pd.Series(score_texts(text.tolist(), shared.value), dtype="float64")

    return docs.select("doc_id", text_or_empty().alias("text")).select("doc_id", score("text").alias("score"))
