"""Exact interpolated quantiles with bounded memory per task.

``percentile`` keeps every distinct value of a group in one task, which does
not survive a whole-column median over billions of rows or one heavy
applicant. Here a first aggregation builds a mergeable sketch
(``percentile_approx``, rank error at most ``n / accuracy``) and brackets
each target rank between two sketch values; a second aggregation, in one pass,
counts the values below each bracket and keeps only the distinct values inside it
(about ``4 n / accuracy`` of them, or the whole group when it has at most
``accuracy`` values); the order statistics are then read off a
running count over those few values. The result equals the linear
interpolation between order statistics at position ``p (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(long: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    accuracy: int = 10000, few_groups: bool = False) -> DataFrame:
    """``(keys..., p, quantile)`` for every group of ``keys`` over the non-null ``value``.

    Set ``few_groups`` where the number of groups has a fixed bound, such as the columns of a
    table: their brackets are then broadcast, and no raw value is shuffled.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    eps = 2.0 / accuracy
    x = F.col(value).cast("double")
    data = long.select(*keys, x.alias("_x")).filter(F.col("_x").isNotNull())
    grid = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-eps, eps)})
    pos = {g: i for i, g in enumerate(grid)}
    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_min"), F.max("_x").alias("_max"),
        F.percentile_approx("_x", grid, accuracy).alias("_sk"))
    small = F.col("_n") <= accuracy
    lo = [F.col("_min") if p - eps <= 0 else F.when(small, F.col("_min")).otherwise(F.col("_sk")[pos[max(0.0, p - eps)]])
          for p in probs]
    hi = [F.col("_max") if p + eps >= 1 else F.when(small, F.col("_max")).otherwise(F.col("_sk")[pos[min(1.0, p + eps)]])
          for p in probs]
    brackets = stats.select(*keys, "_n", F.array(*lo).alias("_lo"), F.array(*hi).alias("_hi"))

    # One row per value and target up to the end of its bracket; values below the bracket are only counted, as NULL.
    tagged = data.join(F.broadcast(brackets) if few_groups else brackets, keys)
    wanted = tagged.select(*keys, "_n", F.explode(F.array(*[
        F.when(F.col("_x") <= F.col("_hi")[i], F.struct(
            F.lit(i).alias("_i"), F.when(F.col("_x") >= F.col("_lo")[i], F.col("_x")).alias("_v")))
        for i in range(len(probs))])).alias("_r")).filter(F.col("_r").isNotNull())
    counts = wanted.groupBy(*keys, "_n", F.col("_r._i").alias("_i"), F.col("_r._v").alias("_v")) \
        .agg(F.count(F.lit(1)).alias("_c"))

    prob_of = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1)
    w = Window.partitionBy(*keys, "_i").orderBy(F.col("_v").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_c").over(w))
    position = prob_of * (F.col("_n") - 1)
    k0, k1 = F.floor(position), F.ceil(position)
    picked = ranked.groupBy(*keys, "_i").agg(
        F.first(prob_of).alias("p"), F.first(position).alias("_pos"),
        F.min(F.when(F.col("_cum") > k0, F.col("_v"))).alias("_v0"),
        F.min(F.when(F.col("_cum") > k1, F.col("_v"))).alias("_v1"))
    frac = F.col("_pos") - F.floor("_pos")
    return picked.select(*keys, "p", (F.col("_v0") + frac * (F.col("_v1") - F.col("_v0"))).alias("quantile"))


def numbered_column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                              accuracy: int = 10000) -> DataFrame:
    """``(column_no, p, quantile)`` of several columns of one table, numbered from 0 in the given order.

    Spark broadcasts brackets keyed by a number in the space they need; keyed by a name, they take a whole memory page.
    """
    parts = ", ".join(f"{i}, CAST(`{c}` AS DOUBLE)" for i, c in enumerate(columns))
    long = df.selectExpr(f"stack({len(columns)}, {parts}) as (column_no, v)")
    return exact_quantiles(long, ["column_no"], "v", probs, accuracy, few_groups=True)


def exact_quantile_columns(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                           accuracy: int = 10000) -> dict[str, list]:
    """Quantiles of several columns of one table as ``{column: [q(p) ...]}`` (small fitted state)."""
    out: dict[str, list] = {c: [None] * len(probs) for c in columns}
    index = {float(p): i for i, p in enumerate(probs)}
    for r in numbered_column_quantiles(df, columns, probs, accuracy).collect():
        out[columns[r["column_no"]]][index[float(r["p"])]] = r["quantile"]
    return out
