"""Classification metrics as aggregations: confusion counts, F-scores, AUCs, error tags.

Every metric is computed from one aggregation over the scored rows; nothing
row-level reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.profile import unpivot_as_text
from creditlens.operators.quantiles import exact_quantiles


def predicted_class(probability: str | Column, threshold: float = 0.5) -> Column:
    p = F.col(probability) if isinstance(probability, str) else probability
    return (p > threshold).cast("int")


def _ratio(num: Column, den: Column) -> Column:
    """``num / den``, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, label: str, prediction: str, by: list[str] | None = None) -> DataFrame:
    """``n_rows, tp, fp, fn, tn`` per group."""
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
            F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
            F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
            F.count_if((y == 0) & (p == 0)).cast("long").alias("tn")]
    return df.groupBy(*(by or [])).agg(*aggs)


def score_columns() -> list[Column]:
    """F2, cost score, recall and label AUC from confusion counts (a zero denominator gives 0)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    recall = _ratio(tp, tp + fn)
    return [
        _ratio(tp, tp + 0.2 * fp + 0.8 * fn).alias("f2"),
        _ratio(tp, tp + 0.1 * fp + fn).alias("cost_score"),
        recall.alias("recall"),
        ((recall + _ratio(tn, tn + fp)) / 2).alias("label_auc"),
    ]


def classification_report(df: DataFrame, label: str, prediction: str, by: list[str]) -> DataFrame:
    counts = confusion_counts(df, label, prediction, by)
    return counts.select(*by, "n_rows", "tp", "fp", "fn", "tn", *score_columns())


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """All four (actual, predicted) cells with counts and the share of the actual class, 2 decimals half-even."""
    spark = df.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = df.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")) \
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    full = cells.join(counts, ["actual", "predicted"], "left").fillna(0, ["n_rows"])
    w = Window.partitionBy("actual")
    total = F.sum("n_rows").over(w)
    return full.select("actual", "predicted", "n_rows",
                       F.when(total > 0, F.bround(F.col("n_rows") / total, 2)).alias("share_of_actual"))


def ranking_auc(df: DataFrame, label: str, score: str, by: list[str] | None = None,
                buckets: int = 1 << 16) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting one half.

    Scores (probabilities in [0, 1]) are grouped per distinct value. The
    number of negatives strictly below each score is an offset per score
    bucket - a running sum over at most ``buckets`` rows per group - plus a
    running sum inside the bucket, so no window spans all distinct scores.
    """
    by = by or []
    y = F.col(label)
    b = F.least(F.greatest(F.floor(F.col(score) * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    g = df.groupBy(*by, b.alias("_b"), F.col(score).alias("_s")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    per_bucket = g.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bn"))
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*by, "_b", F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_off"))
    wi = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    g = g.join(offsets, [*by, "_b"]).withColumn(
        "_below", F.col("_off") + F.coalesce(F.sum("_neg").over(wi), F.lit(0)))
    agg = g.groupBy(*by).agg(
        F.sum(F.col("_pos") + F.col("_neg")).cast("long").alias("n_rows"),
        F.sum("_pos").cast("long").alias("n_positive"),
        F.sum("_neg").alias("_n_neg"),
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_wins"))
    auc = F.when((F.col("n_positive") > 0) & (F.col("_n_neg") > 0),
                 F.col("_wins") / (F.col("n_positive") * F.col("_n_neg")))
    return agg.select(*by, "n_rows", "n_positive", auc.alias("auc"))


def threshold_sweep(df: DataFrame, label: str, probability: str) -> DataFrame:
    """Confusion counts, F2, cost score and accepted share for class 1 above 0, 1, ..., 100 percent.

    ``is_best`` marks the highest cost score; ties go to the threshold nearest 50, then to the
    lower one. Rows are counted by the number of thresholds that they exceed, so the windows
    see 102 rows whatever the table size.
    """
    cuts = F.array(*[F.lit(t / 100) for t in range(101)])
    level = F.size(F.filter(cuts, lambda cut: F.col(probability) > cut)).cast("long")
    counts = df.groupBy(level.alias("_level")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    every = df.sparkSession.range(102).select(F.col("id").alias("_level")).join(counts, "_level", "left")
    above = Window.orderBy("_level").rowsBetween(1, Window.unboundedFollowing)
    up_to = Window.orderBy("_level").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = every.select(F.col("_level").cast("int").alias("threshold_pct"), *[
        F.coalesce(F.sum(c).over(w), F.lit(0)).alias(name)
        for name, c, w in (("tp", "_pos", above), ("fp", "_neg", above), ("tn", "_neg", up_to), ("fn", "_pos", up_to))
    ]).filter("threshold_pct <= 100")
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    scored = swept.select("*", F.try_divide(tp, tp + 0.2 * fp + 0.8 * fn).alias("f2"),
                          F.try_divide(tp, tp + 0.1 * fp + fn).alias("cost_score"),
                          F.try_divide(tn + fn, tp + fp + tn + fn).alias("accepted_share"))
    order = Window.orderBy(F.col("cost_score").desc_nulls_last(), F.abs(F.col("threshold_pct") - 50), "threshold_pct")
    return scored.withColumn("is_best", (F.row_number().over(order) == 1) & F.col("cost_score").isNotNull())


def error_tags(df: DataFrame, label: str, probability: str, threshold: float = 0.5) -> DataFrame:
    """Tag each row TP, FP, TN or FN and summarise its probabilities per tag."""
    y = F.col(label)
    c = predicted_class(probability, threshold)
    tag = (F.when((y == 1) & (c == 1), "TP").when((y == 0) & (c == 1), "FP")
           .when((y == 0) & (c == 0), "TN").otherwise("FN"))
    tagged = df.select(tag.alias("tag"), F.col(probability).alias("_p"))
    p = F.col("_p")
    stats = tagged.groupBy("tag").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.avg(p).alias("mean"), F.stddev_samp(p).alias("std"),
        F.min(p).alias("min"), F.max(p).alias("max"))
    q = exact_quantiles(tagged, ["tag"], "_p", [0.25, 0.5, 0.75], few_groups=True).groupBy("tag").agg(
        *[F.max(F.when(F.col("p") == v, F.col("quantile"))).alias(n) for v, n in ((0.25, "p25"), (0.5, "p50"),
                                                                               (0.75, "p75"))])
    return stats.join(q, "tag", "left").select("tag", "n_rows", "mean", "std", "min", "p25", "p50", "p75", "max")


class WeightedFScore(Evaluator):
    """``tp / (tp + a fp + b fn)`` of thresholded probabilities, usable with MLlib tuning.

    ``a = 0.2, b = 0.8`` is the F2 score; ``a = 0.1, b = 1`` is the cost
    score where a missed default costs ten false alarms.
    """

    def __init__(self, label: str = "label", probability: str = "p1", fp_weight: float = 0.2,
                 fn_weight: float = 0.8, threshold: float = 0.5):
        super().__init__()
        self.label, self.probability = label, probability
        self.fp_weight, self.fn_weight, self.threshold = fp_weight, fn_weight, threshold

    def _evaluate(self, dataset: DataFrame) -> float:
        c = predicted_class(self.probability, self.threshold)
        y = F.col(self.label)
        r = dataset.agg(F.count_if((y == 1) & (c == 1)).alias("tp"), F.count_if((y == 0) & (c == 1)).alias("fp"),
                        F.count_if((y == 1) & (c == 0)).alias("fn")).first()
        den = r["tp"] + self.fp_weight * r["fp"] + self.fn_weight * r["fn"]
        return 0.0 if den == 0 else r["tp"] / den

    def isLargerBetter(self) -> bool:
        return True


def group_decisions(scored: DataFrame, attributes: Sequence[str], label: str, pred: str) -> DataFrame:
    """How often each value of each attribute is refused (``pred`` 1), rightly and wrongly.

    ``acceptance_ratio`` compares the group's accepted share with that of all other rows. Missing
    values are a group of their own; a share of no rows is null.
    """
    refused, bad = F.col(pred) == 1, F.col(label) == 1
    groups = unpivot_as_text(scored, attributes, keep=[label, pred]).groupBy(
        F.col("column_name").alias("attribute"), F.col("value").alias("group_value")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(refused).alias("refused"), F.count_if(bad).alias("bad"),
        F.count_if(refused & ~bad).alias("refused_good"), F.count_if(~refused & bad).alias("accepted_bad"))
    everyone = Window.partitionBy("attribute")
    n, accepted = F.col("n_rows"), F.col("n_rows") - F.col("refused")
    others = F.try_divide(F.sum(accepted).over(everyone) - accepted, F.sum(n).over(everyone) - n)
    return groups.select(
        "attribute", "group_value", "n_rows", (F.col("bad") / n).alias("default_rate"),
        (F.col("refused") / n).alias("refused_share"),
        F.try_divide("refused_good", n - F.col("bad")).alias("false_refusal_rate"),
        F.try_divide("accepted_bad", "bad").alias("missed_default_rate"),
        F.try_divide(accepted / n, others).alias("acceptance_ratio"))
