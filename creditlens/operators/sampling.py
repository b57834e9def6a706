"""Reproducible stratified splits, folds and rebalancing.

Rows are ordered within their class by a seeded 64-bit hash of their key
(ties by the key), which depends neither on partitioning nor on file order.
Exact ranks within a class are computed without a window over the whole
class: rows are counted per (class, hash bucket), the bucket counts - a
table bounded by the number of buckets - give each bucket's offset, and
rows are ranked only inside their bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.neighbours import nearest_neighbours


def seeded_hash(seed: int | Column, key: str | Column) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key) if isinstance(key, str) else key)


def class_ranks(df: DataFrame, label: str, key: str, seed: int | Column, bucket_bits: int = 12,
                rank_name: str = "_rank") -> DataFrame:
    """Add the 1-based rank of each row within its class in seeded-hash order."""
    h = seeded_hash(seed, key)
    shift = 64 - bucket_bits
    tagged = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), shift).cast("int"))
    counts = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    ranked = tagged.join(F.broadcast(offsets), [label, "_b"])
    inner = Window.partitionBy(label, "_b").orderBy("_h", key)
    return ranked.withColumn(rank_name, F.col("_off") + F.row_number().over(inner)) \
        .drop("_h", "_b", "_off")


def class_sizes(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))


def stratified_split(df: DataFrame, label: str, key: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` = 'test' for the first ``round(test_fraction * c)`` rows of each class of size ``c``."""
    ranked = class_ranks(df, label, key, seed)
    sized = ranked.join(F.broadcast(class_sizes(df, label)), label)
    k = F.floor(F.col("_class_n") * test_fraction + 0.5)
    return sized.withColumn("split", F.when(F.col("_rank") <= k, "test").otherwise("train")) \
        .drop("_rank", "_class_n")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42,
                     even: bool = False) -> DataFrame:
    """Add ``fold`` in ``0..k-1``: consecutive ranks of a class cycle through the folds.

    With ``even``, each class starts at the fold where the one before it ended, so the folds'
    total sizes differ by at most one.
    """
    ranked = class_ranks(df, label, key, seed)
    if even:
        rows = {r[label]: r["_class_n"] for r in class_sizes(df, label).collect()}
        shift, begun = F.lit(0), 0
        for value in sorted(rows, key=lambda v: (v is None, v)):
            shift = F.when(F.col(label).eqNullSafe(F.lit(value)), begun % k).otherwise(shift)
            begun += rows[value]
        ranked = ranked.withColumn("_rank", F.col("_rank") + shift)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def undersample(df: DataFrame, label: str, key: str, ratio: float = 0.5, minority=1,
                seed: int = 42, minority_rows: int | None = None) -> DataFrame:
    """Keep every minority row and ``min(M, floor(m / ratio))`` majority rows in seeded-hash order.

    ``minority_rows`` replaces the counted ``m``, for instance when synthetic rows will be
    added. Only majority rows are ranked.
    """
    rare = F.col(label).eqNullSafe(F.lit(minority))
    m = df.filter(rare).count() if minority_rows is None else minority_rows
    keep = int(np.floor(m / ratio + 1e-9))
    ranked = class_ranks(df.filter(~rare), label, key, seed)
    return df.filter(rare).unionByName(ranked.filter(F.col("_rank") <= keep).drop("_rank"))


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """``n / (classes * n_class)`` per class present."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    w = Window.partitionBy()
    return sizes.select(label, "n_rows", (F.sum("n_rows").over(w) /
                                          (F.count(F.lit(1)).over(w) * F.col("n_rows"))).alias("weight"))


def with_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach the balanced class weight of each row (the class table is broadcast: one row per class)."""
    return df.join(F.broadcast(balanced_weights(df, label).select(label, F.col("weight").alias(weight_col))), label)


def smote(minority: DataFrame, id_col: str, vec_col: str, n_new: int, k: int = 5, seed: int = 42,
          numbered: bool = False) -> DataFrame:
    """``n_new`` synthetic rows ``base + gap * (neighbour - base)`` between minority rows.

    Synthetic row ``s`` takes the minority row of hash rank ``s mod m`` as its
    base (so bases are used evenly), one of the base's ``k`` exact nearest
    neighbours chosen by a seeded hash, and a seeded uniform gap in [0, 1).
    With ``numbered``, ``number`` holds ``s``: the first rows of a larger draw are those of a smaller one.
    """
    number = ["number"] if numbered else []
    if n_new <= 0:
        return minority.sparkSession.createDataFrame(
            [], "base_id long, neighbour_id long, gap double, features array<double>" + ", number long" * numbered)
    m = minority.count()
    ranked = class_ranks(minority.select(F.col(id_col).cast("long").alias("_id"), F.col(vec_col).alias("_v"),
                                         F.lit(1).alias("_c")), "_c", "_id", seed, rank_name="_pos").drop("_c")
    bases = ranked.filter(F.col("_pos") <= n_new).select(F.col("_id").alias(id_col))
    knn = nearest_neighbours(minority, id_col, vec_col, k, bases)
    n_nb = knn.groupBy("base").agg(F.count(F.lit(1)).alias("_nk"))
    spark = minority.sparkSession
    synth = spark.range(n_new).select(F.col("id").alias("_s"), ((F.col("id") % m) + 1).alias("_pos"))
    synth = synth.join(ranked, "_pos").join(n_nb, F.col("_id") == F.col("base")).select(
        "_s", "_id", "_v", (F.pmod(F.xxhash64(F.lit(seed + 1), F.col("_s")), F.col("_nk")) + 1).alias("_pick"))
    picked = synth.join(knn, (F.col("_id") == F.col("base")) & (F.col("_pick") == F.col("neighbour_rank")))
    nb_vec = minority.select(F.col(id_col).cast("long").alias("neighbour"), F.col(vec_col).alias("_nv"))
    gap = (F.pmod(F.xxhash64(F.lit(seed + 2), F.col("_s")), F.lit(1 << 53)) / float(1 << 53))
    out = picked.join(nb_vec, "neighbour").select(
        F.col("_id").alias("base_id"), F.col("neighbour").alias("neighbour_id"), gap.alias("gap"), "_v", "_nv",
        F.col("_s").alias("number"))
    return out.select("base_id", "neighbour_id", "gap",
                      F.zip_with("_v", "_nv", lambda a, b: a + F.col("gap") * (b - a)).alias("features"), *number)
