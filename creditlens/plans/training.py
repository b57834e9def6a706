"""Training chains on the production feature table.

The chain is: stratified holdout, median imputation and standardisation
fitted on training rows, synthetic minority rows (SMOTE) up to a ratio, then
majority undersampling, then a classifier. Rebalancing only ever
touches training rows. The fitted imputer and scaler become an
``SQLTransformer`` stage, so the saved ``PipelineModel`` scores raw feature
rows directly.
"""

from __future__ import annotations

import threading
import time
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param.shared import HasWeightCol
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import boosting, encode, metrics, sampling
from creditlens.plans import curated
from creditlens.plans.feature_jobs import feature_table
from creditlens.session import folder_state
from creditlens.sources.model_store import new_model_path, save_model
from creditlens.sources.run_log import log_run

ID, LABEL = curated.ID, curated.LABEL
PREFIX = "z_"

# Settings of the production boosted-tree model.
PRODUCTION_GBT = dict(trees=400, depth=3, rate=0.05, row_share=0.3, feature_share=0.2, min_gain=0.1, seed=42)
POSITIVE_WEIGHT = 2.0


def with_split(features: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    return sampling.stratified_split(features, LABEL, ID, test_fraction, seed)


def vectorise(df: DataFrame, pre: encode.ImputeScale, keep: list[str]) -> DataFrame:
    """Preprocessed features as one vector column ``features``."""
    z = pre.transform(df, keep=keep)
    return z.select(*keep, array_to_vector(F.array(*[F.col(c) for c in pre.features])).alias("features"))


@dataclass
class RankedRows:
    """Training rows with the place at which rebalancing draws them, so that every pair of ratios is a filter."""

    rows: DataFrame
    rare: int
    common: int

    def draw(self, over_ratio: float | None, under_ratio: float | None) -> DataFrame:
        """``(ID, LABEL, features)`` with synthetic rows up to ``over_ratio``, then the majority cut to ``under_ratio``."""
        n_new = synthetic_rows(self.rare, self.common, over_ratio)
        most = int(np.floor((self.rare + n_new) / under_ratio + 1e-9)) if under_ratio else None
        drawn = F.when(F.col("_made"), F.col("_place") < n_new).when(F.col(LABEL).eqNullSafe(F.lit(1)) | F.lit(most is None), True)
        return self.rows.filter(drawn.otherwise(F.col("_place") <= F.lit(most))).select(ID, LABEL, "features")


def synthetic_rows(rare: int, common: int, over_ratio: float | None) -> int:
    return max(0, int(over_ratio * common) - rare) if over_ratio and rare > 1 else 0


def rank_rows(train_vec: DataFrame, over_ratio: float | None, undersampled: bool, seed: int = 42) -> RankedRows:
    """Rows for every oversampling ratio up to ``over_ratio``; the majority is ranked if it is ``undersampled``."""
    rows = train_vec.select(ID, LABEL, "features")
    counts = {r[LABEL]: r["n"] for r in rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    rare, common = counts.get(1, 0), counts.get(0, 0)
    plain, made = F.lit(0).cast("long"), F.lit(False).alias("_made")
    out = rows.select("*", plain.alias("_place"), made)
    if undersampled:
        is_rare = F.col(LABEL).eqNullSafe(F.lit(1))
        ranked = sampling.class_ranks(rows.filter(~is_rare), LABEL, ID, seed, rank_name="_place")
        out = out.filter(is_rare).unionByName(ranked.withColumn("_made", F.lit(False)))
    n_new = synthetic_rows(rare, common, over_ratio)
    if n_new > 0:
        minority = rows.filter(F.col(LABEL) == 1).select(ID, vector_to_array("features").alias("_v"))
        synth = sampling.smote(minority, ID, "_v", n_new, 5, seed, numbered=True)
        out = out.unionByName(synth.select(
            F.lit(None).cast("long").alias(ID), F.lit(1).alias(LABEL), array_to_vector("features").alias("features"),
            F.col("number").alias("_place"), F.lit(True).alias("_made")))
    return RankedRows(out, rare, common)


def rebalance(train_vec: DataFrame, over_ratio: float | None, under_ratio: float | None,
              seed: int = 42) -> DataFrame:
    """SMOTE the minority up to ``over_ratio`` of the majority, then undersample the majority.

    Returns ``(ID, LABEL, features)`` rows; synthetic rows get NULL ids.
    """
    if not over_ratio and not under_ratio:
        return train_vec.select(ID, LABEL, "features")
    return rank_rows(train_vec, over_ratio, bool(under_ratio), seed).draw(over_ratio, under_ratio)


def training_rows(vectors: DataFrame, over_ratio: float | None, under_ratio: float | None, weights: str,
                  seed: int = 42) -> DataFrame:
    """Rebalanced rows with ``features``, ``label`` and, unless ``weights`` is ``none``, ``weight``."""
    return weighted(rebalance(vectors, over_ratio, under_ratio, seed), weights)


def weighted(data: DataFrame, weights: str) -> DataFrame:
    if weights == "balanced":
        data = sampling.with_weights(data, LABEL, "weight")
    elif weights == "positive":
        data = data.withColumn("weight", F.when(F.col(LABEL) == 1, F.lit(POSITIVE_WEIGHT)).otherwise(F.lit(1.0)))
    return data.withColumn("label", F.col(LABEL).cast("double"))


def sized_partitions(data: DataFrame, n_features: int, target_bytes: int = 64 << 20) -> DataFrame:
    """Repartition training rows so that each partition holds about ``target_bytes`` of features.

    Iterative learners run several jobs per iteration over the cached rows;
    partitions sized to the data keep tasks busy on large inputs and avoid
    scheduling many near-empty tasks on small ones.
    """
    return even_partitions(data, data.count(), n_features, target_bytes)


def spread_partitions(data: DataFrame, n_features: int, least_bytes: int = 4 << 20) -> DataFrame:
    """Like ``sized_partitions``, but small rows are dealt to all cores, down to ``least_bytes`` each.

    For learners whose passes take much longer than starting a task. Each task of a forest sends sums for
    every node, so there are no more partitions than cores before these are full.
    """
    rows = data.count()
    size = rows * (n_features + 4) * 8
    cores = data.sparkSession.sparkContext.defaultParallelism
    return even_partitions(data, rows, n_features, min(64 << 20, max(least_bytes, size // cores + 1)))


def even_partitions(data: DataFrame, rows: int, n_features: int, target_bytes: int = 16 << 20) -> DataFrame:
    """``data``, which has about ``rows`` rows, in as many partitions as its size calls for.

    Ranked rows come in as many partitions as Spark shuffles into. If they are kept like that, every
    later pass starts a task for each, which on small tables takes longer than the work itself.
    """
    return data.repartition(max(1, int(rows * (n_features + 4) * 8 // target_bytes) + 1))


def probability_of_default(df: DataFrame, col: str = "probability") -> DataFrame:
    return df.withColumn("p1", vector_to_array(col)[1])


@dataclass
class FittedChain:
    name: str
    pre: encode.ImputeScale
    classifier: object
    model: PipelineModel
    split: DataFrame
    params: dict
    fit_seconds: float
    path: str | None = None
    run_id: str | None = None
    extra: dict = field(default_factory=dict)

    def score(self, rows: DataFrame) -> DataFrame:
        """``ID``, ``LABEL`` (if present), ``p1`` and ``prediction`` of raw feature rows."""
        keep = [c for c in (ID, LABEL, "split") if c in rows.columns]
        scored = probability_of_default(self.model.transform(rows))
        return scored.select(*keep, "p1", metrics.predicted_class("p1").alias("pred"))

    def report(self) -> DataFrame:
        """Train (before rebalancing) and holdout confusion counts and scores."""
        scored = self.score(self.split)
        return metrics.classification_report(scored, LABEL, "pred", ["split"]) \
            .select("split", "n_rows", "tp", "fp", "fn", "tn", "f2", "cost_score", "recall", "label_auc")


def fit_chain(features: DataFrame, name: str, estimator_factory, params: dict,
              over_ratio: float | None = None, under_ratio: float | None = None,
              weights: str = "none", seed: int = 42, feature_names: list[str] | None = None,
              split: DataFrame | None = None) -> FittedChain:
    """Fit preprocessing on training rows, rebalance them, fit the estimator and assemble the pipeline."""
    names = feature_names or curated.FEATURES
    split = split if split is not None else even_partitions(with_split(features, seed), features.count(), len(names))
    split = split.persist()
    train = split.filter(F.col("split") == "train")
    pre = encode.fit_impute_scale(train, names)
    vec = vectorise(train, pre, [ID, LABEL])
    drawn = training_rows(vec, over_ratio, under_ratio, weights, seed).persist()  # rebalanced once, then counted
    est = estimator_factory()
    dealt = sized_partitions if isinstance(est, boosting.BoostedTrees) else spread_partitions
    data = dealt(drawn, len(pre.features)).persist()
    if weights != "none" and isinstance(est, HasWeightCol):
        est = est.setWeightCol("weight")
    t0 = time.time()
    fitted = est.fit(data)
    fit_seconds = time.time() - t0
    data.unpersist()
    drawn.unpersist()
    return FittedChain(name, pre, fitted, pipeline(pre, fitted), split, params, fit_seconds)


def pipeline(pre: encode.ImputeScale, classifier) -> PipelineModel:
    """A model of raw feature rows."""
    assembler = VectorAssembler(inputCols=[PREFIX + c for c in pre.features], outputCol="features")
    return PipelineModel(stages=[pre.sql_stage(PREFIX), assembler, classifier])


def production_estimator(**overrides):
    settings = boosting.Settings(**{**PRODUCTION_GBT, **overrides})
    return lambda: boosting.BoostedTrees(settings)


def logistic_estimator(n_rows: int, c: float = 1.5, max_iter: int = 300):
    """L2 logistic regression with the inverse strength ``C`` of a summed-loss objective.

    MLlib averages the weighted loss, so ``regParam = 1 / (C * sum of weights)``;
    balanced weights sum to the row count.
    """
    return lambda: LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                                      regParam=1.0 / (c * n_rows), elasticNetParam=0.0, standardization=False)


def forest_estimator(trees: int = 100, depth: int = 10, split_size: int = 20, seed: int = 42):
    """Random forest; a node splits only with at least ``split_size`` rows, so children need half of it."""
    return lambda: RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth,
                                          minInstancesPerNode=max(1, split_size // 2), seed=seed)


def parallel_fits(fit, items: list, workers: int = 4) -> list:
    """Run independent fits from a small pool of driver threads.

    Each fit is a sequence of Spark jobs; running several at once keeps the
    cluster busy while one fit waits on its driver-side steps.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fit, items))


_chains: dict[tuple, FittedChain] = {}
_lock = threading.Lock()


def _memo(spark: SparkSession, folder: str, name: str, build) -> FittedChain:
    key = (spark.sparkContext.applicationId, folder_state(spark, folder), name)
    with _lock:
        hit = _chains.get(key)
    if hit is None:
        hit = build()
        with _lock:
            _chains[key] = hit
    return hit


def production_chain(spark: SparkSession, folder: str) -> FittedChain:
    """The production model: boosted trees on SMOTE (0.1) then undersampled (0.5) training rows.

    Fitted once per session and folder; the pipeline is saved with its input
    signature and the run is logged.
    """
    def build():
        ft = feature_table(spark, folder)
        chain = fit_chain(ft, "production_gbt", production_estimator(), dict(PRODUCTION_GBT),
                          over_ratio=0.1, under_ratio=0.5, weights="positive")
        known = encode.profile_intervals(encode.quantile_edges(chain.pre.transform(ft), chain.pre.features))
        chain.path = save_model(spark, chain.model, new_model_path(spark, "production_gbt"),
                                ft.select(*curated.FEATURES).schema, known)
        chain.run_id = log_run(spark, "production_gbt", {**PRODUCTION_GBT, "over_sampling": 0.1,
                                                         "under_sampling": 0.5, "positive_weight": POSITIVE_WEIGHT},
                               chain.report())
        return chain
    return _memo(spark, folder, "production", build)


def logistic_chain(spark: SparkSession, folder: str) -> FittedChain:
    def build():
        ft = feature_table(spark, folder)
        split = even_partitions(with_split(ft), ft.count(), len(curated.FEATURES)).persist()
        n_train = split.filter(F.col("split") == "train").count()
        params = {"penalty": "l2", "C": 1.5, "max_iter": 300, "class_weight": "balanced"}
        chain = fit_chain(ft, "logistic_regression", logistic_estimator(n_train), params,
                          weights="balanced", split=split)
        chain.run_id = log_run(spark, "logistic_regression", params, chain.report())
        return chain
    return _memo(spark, folder, "logistic", build)


def forest_chain(spark: SparkSession, folder: str) -> FittedChain:
    def build():
        ft = feature_table(spark, folder)
        params = {"n_estimators": 100, "max_depth": 10, "min_samples_split": 20, "class_weight": "balanced"}
        chain = fit_chain(ft, "random_forest", forest_estimator(), params, weights="balanced")
        chain.run_id = log_run(spark, "random_forest", params, chain.report())
        return chain
    return _memo(spark, folder, "forest", build)
