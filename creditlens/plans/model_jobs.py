"""Sampling, training, evaluation and explanation jobs: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import age_band
from creditlens.operators import boosting, encode, metrics, profile, sampling, treeshap
from creditlens.plans import curated, training
from creditlens.plans.feature_jobs import feature_table
from creditlens.plans.tables import load
from creditlens.session import new_output_dir
from creditlens.sources.model_store import check_signature, load_model, load_profile, save_model
from creditlens.sources.run_log import log_run, read_log

ID, LABEL = curated.ID, curated.LABEL


# ---- sampling -------------------------------------------------------------

def stratified_holdout(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """80/20 split of the labelled applicants keeping each class's share, from a seed."""
    app = load(spark, folder, "application_train").select(ID, LABEL)
    return sampling.stratified_split(app, LABEL, ID, 0.2, seed).select(ID, LABEL, "split")


def stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five cross-validation folds per class, sizes differing by at most one."""
    app = load(spark, folder, "application_train").select(ID, LABEL)
    return sampling.stratified_folds(app, LABEL, ID, k, seed).select(ID, LABEL, "fold")


def undersample_majority(spark: SparkSession, folder: str, ratio: float = 0.5, seed: int = 42) -> DataFrame:
    """Every defaulter and an exact seeded sample of non-defaulters at the ratio."""
    app = load(spark, folder, "application_train").select(ID, LABEL)
    return sampling.undersample(app, LABEL, ID, ratio, 1, seed).select(ID, LABEL)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights: each class carries the same total weight."""
    app = load(spark, folder, "application_train").select(LABEL)
    return sampling.balanced_weights(app, LABEL).select(LABEL, "n_rows", "weight")


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Always predict the commonest class (ties: 0) and report accuracy, precision and recall."""
    app = load(spark, folder, "application_train").select(LABEL)
    counts = app.agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                     F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) == 0).alias("neg"))
    majority = F.when(F.col("pos") > F.col("neg"), F.lit(1)).otherwise(F.lit(0))
    hits = F.when(majority == 1, F.col("pos")).otherwise(F.col("neg"))
    tp = F.when(majority == 1, F.col("pos")).otherwise(F.lit(0))
    fp = F.when(majority == 1, F.col("neg")).otherwise(F.lit(0))
    return counts.select(
        majority.cast("int").alias("majority_class"), "n_rows",
        F.when(F.col("n_rows") > 0, hits / F.col("n_rows")).otherwise(F.lit(0.0)).alias("accuracy"),
        F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0)).alias("precision"),
        F.when(F.col("pos") > 0, tp / F.col("pos")).otherwise(F.lit(0.0)).alias("recall"))


def smote_oversample(spark: SparkSession, folder: str, ratio: float = 0.1, seed: int = 42) -> DataFrame:
    """Synthetic defaulter rows on imputed and standardised training features."""
    ft = feature_table(spark, folder).filter(F.col(LABEL).isNotNull())
    pre = encode.fit_impute_scale(ft, curated.FEATURES)
    rows = pre.transform(ft, keep=[ID, LABEL]).select(
        ID, LABEL, F.array(*[F.col(c) for c in pre.features]).alias("_v"))
    counts = {r[LABEL]: r["n"] for r in rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_new = max(0, int(np.floor(ratio * counts.get(0, 0) + 1e-9)) - counts.get(1, 0))
    return sampling.smote(rows.filter(F.col(LABEL) == 1), ID, "_v", n_new, 5, seed)


# ---- production model -------------------------------------------------------

def train_production_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and log the production boosted-tree chain; report train and holdout metrics."""
    return training.production_chain(spark, folder).report()


def _holdout_scores(chain: training.FittedChain) -> DataFrame:
    """Scores of the holdout, written once: reports use a probability many times, and each use would walk all trees."""
    spark = chain.split.sparkSession
    if "holdout" not in chain.extra:
        path = new_output_dir(spark, "holdout-scores")
        chain.score(chain.split.filter(F.col("split") == "test")).write.parquet(path)
        chain.extra["holdout"] = path
    return spark.read.parquet(chain.extra["holdout"])


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout confusion counts of the production model, normalised by the actual class."""
    return metrics.confusion_matrix(_holdout_scores(training.production_chain(spark, folder)), LABEL, "pred")


def decision_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout counts, scores and accepted share at every refusal threshold, with the cheapest marked."""
    return metrics.threshold_sweep(_holdout_scores(training.production_chain(spark, folder)), LABEL, "p1")


#: What applicants must not be treated differently for without a reason.
AUDITED = ["CODE_GENDER", "NAME_FAMILY_STATUS", "CNT_CHILDREN", "ORGANIZATION_TYPE", "NAME_TYPE_SUITE",
           "NAME_HOUSING_TYPE", "AGE_RANGE"]


def decision_fairness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Refusals and wrong refusals of the production model on the holdout, for each group of applicants."""
    people = load(spark, folder, "application_train").withColumns({
        "AGE_RANGE": age_band("DAYS_BIRTH"), "CNT_CHILDREN": F.col("CNT_CHILDREN").cast("long")})
    scored = _holdout_scores(training.production_chain(spark, folder)).join(people.select(ID, *AUDITED), ID, "left")
    return metrics.group_decisions(scored, AUDITED, LABEL, "pred")


def error_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout predictions tagged TP/FP/TN/FN with a summary of their probabilities."""
    return metrics.error_tags(_holdout_scores(training.production_chain(spark, folder)), LABEL, "p1")


def _names(chain: training.FittedChain) -> list[str]:
    return list(chain.pre.features)


def split_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split counts and mean gain per feature over all trees of the production model."""
    chain = training.production_chain(spark, folder)
    trees, _ = treeshap.trees_from_saved(spark, os.path.join(chain.path, "model"))
    table = treeshap.split_counts(trees, _names(chain))
    df = spark.createDataFrame(table.astype({"splits": "int64", "mean_gain": "float64"}),
                               "feature string, splits long, mean_gain double")
    w = Window.orderBy(F.col("splits").desc(), F.col("mean_gain").desc(), "feature")
    return df.select("feature", "splits", "mean_gain", F.row_number().over(w).cast("int").alias("rank"))


def _test_features(spark, folder) -> DataFrame:
    return feature_table(spark, folder, "application_test")


def shap_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Tree Shapley contributions in log-odds of the production model for every test applicant."""
    chain = training.production_chain(spark, folder)
    trees, weights = treeshap.trees_from_saved(spark, os.path.join(chain.path, "model"))
    rows = chain.model.transform(_test_features(spark, folder))
    return treeshap.contributions(rows, ID, "features", trees, weights, _names(chain), scale=2.0)


def score_and_explain(spark: SparkSession, batch: DataFrame, model_path: str) -> DataFrame:
    """Decision, confidence, three strengths, three weaknesses and the out-of-range flag per applicant.

    The batch is checked against the saved model's signature, scored with
    the saved pipeline (its preprocessing is applied, never refitted),
    explained with tree Shapley values, and placed in the quartile profile
    stored with the model. Nothing is fitted here, so a session that only
    has the model's folder can score.
    """
    model, sig = load_model(spark, model_path)
    check_signature(batch, sig)
    scored = training.probability_of_default(model.transform(batch))
    decisions = scored.select(ID, F.col("p1").alias("probability"),
                              metrics.predicted_class("p1").alias("prediction"), "features")
    trees, weights = treeshap.trees_from_saved(spark, os.path.join(model_path, "model"))
    names = [c[len(training.PREFIX):] for c in model.stages[1].getInputCols()]
    contrib = treeshap.contributions(decisions, ID, "features", trees, weights, names, scale=2.0) \
        .filter(F.col("feature") != "BIAS")
    top10 = contrib.withColumn("_r", F.row_number().over(
        Window.partitionBy(ID).orderBy(F.abs("contribution").desc(), "feature"))).filter(F.col("_r") <= 10)
    reasons = top10.groupBy(ID).agg(F.array_sort(F.collect_list(F.struct(
        F.col("_r"), F.col("feature"), F.col("contribution")))).alias("_top"))
    strengths = F.slice(F.transform(F.filter("_top", lambda s: s["contribution"] < 0), lambda s: s["feature"]), 1, 3)
    weaknesses = F.slice(F.transform(F.filter("_top", lambda s: s["contribution"] >= 0), lambda s: s["feature"]), 1, 3)
    reasons = reasons.select(ID, strengths.alias("strengths"), weaknesses.alias("weaknesses"))
    scaled = model.stages[0].transform(batch).select(ID, *[F.col(training.PREFIX + c).alias(c) for c in names])
    flags = encode.assign_bucket(encode.to_long(scaled, ID, names), load_profile(spark, model_path), ID).groupBy(ID).agg(
        F.max(F.col("exceeded").cast("int")).alias("exceeds_known_data"))
    return decisions.join(reasons, ID, "left").join(flags, ID, "left").select(
        ID, "probability", F.col("prediction").cast("int"),
        F.when(F.col("prediction") == 1, F.col("probability")).otherwise(1 - F.col("probability")).alias("confidence"),
        F.coalesce("strengths", F.array().cast("array<string>")).alias("strengths"),
        F.coalesce("weaknesses", F.array().cast("array<string>")).alias("weaknesses"),
        F.coalesce("exceeds_known_data", F.lit(0)).cast("int").alias("exceeds_known_data"))


def portfolio_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score and explain every test application; the decisions table is written and read back."""
    out = score_and_explain(spark, _test_features(spark, folder), training.production_chain(spark, folder).path)
    path = new_output_dir(spark, "decisions")
    out.write.parquet(path)
    return spark.read.parquet(path)


# ---- candidate models ---------------------------------------------------------

def logistic_regression_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and holdout metrics of the balanced L2 logistic regression candidate."""
    return training.logistic_chain(spark, folder).report()


def random_forest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and holdout metrics of the balanced random forest candidate."""
    return training.forest_chain(spark, folder).report()


def coefficient_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Signed logistic coefficients on standardised features, ranked by magnitude."""
    chain = training.logistic_chain(spark, folder)
    coefs = chain.classifier.coefficients.toArray().tolist()
    df = spark.createDataFrame(list(zip(_names(chain), [float(c) for c in coefs])), "feature string, coefficient double")
    w = Window.orderBy(F.abs("coefficient").desc(), "feature")
    return df.select("feature", "coefficient", F.row_number().over(w).cast("int").alias("rank"))


def impurity_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest impurity importance of each feature, summing to one, ranked."""
    chain = training.forest_chain(spark, folder)
    imp = chain.classifier.featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(_names(chain), [float(v) for v in imp])), "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def permutation_importance(spark: SparkSession, folder: str, repeats: int = 10, seed: int = 42) -> DataFrame:
    """Holdout accuracy lost when one feature is permuted among holdout rows, over ``repeats`` shuffles.

    Each repeat's permutation maps a row's position in one seeded-hash order to the row
    at the same position in another (ranks are computed per hash bucket). Every (feature, repeat)
    copy is scored in one pass; a copy that got the value it had before keeps its score.
    """
    chain = training.forest_chain(spark, folder)
    names = _names(chain)
    hold = chain.split.filter(F.col("split") == "test")
    z = chain.pre.transform(hold, keep=[ID, LABEL]).select(ID, LABEL, F.array(*[F.col(c) for c in names]).alias("_x"))

    def hits(rows: DataFrame, vector: str | Column) -> DataFrame:
        scored = training.probability_of_default(chain.classifier.transform(
            rows.withColumn("features", array_to_vector(vector))))
        return scored.withColumn("_hit", (metrics.predicted_class("p1") == F.col(LABEL)).cast("long"))

    z = hits(z, "_x").select(ID, LABEL, "_x", F.col("_hit").alias("_was")).persist()
    copies = shuffled_copies(z, names, repeats, seed)
    lost = hits(copies, "_copy").select("feature", "repeat", (F.col("_was") - F.col("_hit")).alias("_lost"))
    none = spark.range(repeats).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("feature"),
                                       F.col("id").cast("int").alias("repeat"), F.lit(0).cast("long").alias("_lost"))
    drops = lost.unionByName(none).groupBy("feature", "repeat").agg((F.sum("_lost") / F.lit(z.count())).alias("drop"))
    return drops.groupBy("feature").agg(F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop"))


def shuffled_copies(rows: DataFrame, names: list[str], repeats: int, seed: int) -> DataFrame:
    """A copy of each row for every feature and repeat with that feature's value taken from another row.

    ``_x`` holds the values and ``_copy`` those of the copy. Copies equal to their row are left out.
    """
    keys = rows.select(ID, F.lit(1).alias("_c"))
    place = sampling.class_ranks(keys, "_c", ID, seed, rank_name="_pos").select(ID, "_pos")
    every = keys.select(ID, F.explode(F.array(*[F.lit(r) for r in range(repeats)])).alias("repeat"))
    other = sampling.class_ranks(every, "repeat", ID, F.col("repeat") + F.lit(seed + 1), rank_name="_pos")
    mapping = place.join(other.select(F.col(ID).alias("_src"), "_pos", "repeat"), "_pos").drop("_pos")
    joined = rows.join(mapping, ID).join(rows.select(F.col(ID).alias("_src"), F.col("_x").alias("_sx")), "_src")
    at = F.col("_f.at")
    copies = joined.withColumn("_f", F.explode(F.array(*[
        F.struct(F.lit(i).alias("at"), F.lit(n).alias("feature")) for i, n in enumerate(names)])))
    return copies.filter(F.get("_x", at) != F.get("_sx", at)).select(
        ID, LABEL, "_was", "repeat", F.col("_f.feature").alias("feature"),
        F.concat(F.slice("_x", 1, at), F.slice("_sx", at + 1, 1), F.slice("_x", at + 2, len(names))).alias("_copy"))


def compare_importance(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """Forest and logistic ranks side by side with each feature's label correlation."""
    forest = impurity_importance(spark, folder).select("feature", F.col("rank").alias("forest_rank"))
    logit = coefficient_importance(spark, folder).select("feature", F.col("rank").alias("logistic_rank"))
    ft = feature_table(spark, folder)
    corr = profile.label_correlation(ft, curated.FEATURES, LABEL).select(
        F.col("column_name").alias("feature"), F.col("r").alias("target_corr"))
    j = forest.join(logit, "feature", "full").join(corr, "feature", "left")
    f_in = F.coalesce(F.col("forest_rank") <= top, F.lit(False))
    l_in = F.coalesce(F.col("logistic_rank") <= top, F.lit(False))
    grp = (F.when(f_in & l_in, "both").when(f_in, "forest_only").when(l_in, "logistic_only").otherwise("neither"))
    return j.select("feature", "forest_rank", "logistic_rank", "target_corr", grp.alias("grp"))


def model_comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parameters and train/holdout metrics of the three candidate runs, from the run log."""
    runs = [training.production_chain(spark, folder), training.logistic_chain(spark, folder),
            training.forest_chain(spark, folder)]
    log = read_log(spark, [c.run_id for c in runs])
    params = log.filter(F.col("kind") == "param").groupBy("run_id", "run_name").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("params"))
    mets = log.filter(F.col("kind") == "metric").groupBy("run_id", "split").pivot(
        "key", ["f2", "cost_score", "recall", "label_auc"]).agg(F.first("value"))
    return mets.join(params, "run_id").select(
        "run_name", "split", *[F.col(m).cast("double").alias(m) for m in ["f2", "cost_score", "recall", "label_auc"]],
        "params")


def refit_selected_features(spark: SparkSession, folder: str, sizes: tuple[int, ...] = (10, 20, 30, 48)
                            ) -> DataFrame:
    """Refit the production chain on the top-N features by its importance and compare holdout scores."""
    chain = training.production_chain(spark, folder)
    names = _names(chain)
    imp = chain.classifier.featureImportances.toArray()
    ranked = [names[i] for i in sorted(range(len(names)), key=lambda i: (-imp[i], names[i]))]

    def refit(n: int) -> tuple:
        return (n, ranked[:n], *_refit_scores(chain, ranked[:n]))

    rows = training.parallel_fits(refit, list(sizes))
    out = spark.createDataFrame(rows, "n_features int, features array<string>, test_f2 double, "
                                      "test_cost_score double, test_recall double")
    path = new_output_dir(spark, "selected-features")
    out.write.parquet(path)
    return spark.read.parquet(path)


def _refit_scores(chain: training.FittedChain, names: list[str]) -> tuple[float, float, float]:
    """F2, cost score and recall on the holdout after refitting the production chain on some features."""
    refitted = training.fit_chain(chain.split.drop("split"), f"production_{len(names)}", training.production_estimator(),
                                  dict(training.PRODUCTION_GBT), over_ratio=0.1, under_ratio=0.5, weights="positive",
                                  feature_names=names, split=chain.split)
    found = refitted.report().filter("split = 'test'").first()
    return found["f2"], found["cost_score"], found["recall"]


FEATURE_GROUPS = {
    "application": curated.APPLICATION_FEATURES, "bureau": curated.BUREAU_FEATURES, "previous": curated.PREVIOUS_FEATURES,
    "pos": curated.POS_FEATURES, "installments": curated.INSTALMENT_FEATURES, "card": curated.CARD_FEATURES}


def feature_group_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """What each source table adds: holdout scores of the production chain without one group of features at a time.

    Every run fits imputation, scaling, rebalancing and trees anew on the same training rows.
    """
    chain = training.production_chain(spark, folder)

    def run(left_out: str) -> tuple:
        names = [c for c in curated.FEATURES if c not in FEATURE_GROUPS.get(left_out, [])]
        return (left_out, len(names), *_refit_scores(chain, names))

    rows = training.parallel_fits(run, ["none", *FEATURE_GROUPS])
    return spark.createDataFrame([(*r, rows[0][2] - r[2]) for r in rows],
                                 "left_out string, n_features int, test_f2 double, test_cost_score double, "
                                 "test_recall double, f2_lost double")


# ---- folds, out-of-fold scores and early stopping --------------------------

def _fold_models(spark: SparkSession, folder: str) -> dict:
    """Five boosted-tree chains, each fitted without one stratified fold (fitted once per session)."""
    def build():
        ft = feature_table(spark, folder).filter(F.col(LABEL).isNotNull())
        folded = training.even_partitions(sampling.stratified_folds(ft, LABEL, ID, 5, 42, even=True), ft.count(),
                                          len(curated.FEATURES)).persist()
        def fit_fold(k: int) -> training.FittedChain:
            split = folded.withColumn("split", F.when(F.col("fold") == k, "test").otherwise("train")).drop("fold")
            return training.fit_chain(ft, f"fold{k}", training.production_estimator(),
                                      dict(training.PRODUCTION_GBT),
                                      split=split)

        chains = training.parallel_fits(fit_fold, list(range(5)), workers=5)
        return training.FittedChain("oof", chains[0].pre, None, chains[0].model, folded, dict(training.PRODUCTION_GBT), 0.0,
                                    extra={"chains": chains, "folded": folded})
    return training._memo(spark, folder, "oof", build).extra


def out_of_fold_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold probabilities of training applicants and fold-averaged probabilities of test applicants."""
    fm = _fold_models(spark, folder)
    chains, folded = fm["chains"], fm["folded"]
    parts = []
    for k, c in enumerate(chains):
        held = folded.filter(F.col("fold") == k)
        parts.append(c.score(held).select(ID, F.lit("train").alias("split"), F.lit(k).alias("fold"),
                                          F.col("p1").alias("probability")))
    test = _test_features(spark, folder)
    tests = None
    for k, c in enumerate(chains):
        s = c.score(test).select(ID, F.col("p1").alias("p"))
        tests = s if tests is None else tests.unionByName(s)
    avg = tests.groupBy(ID).agg(F.avg("p").alias("probability")).select(
        ID, F.lit("test").alias("split"), F.lit(None).cast("int").alias("fold"), "probability")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    result = out.unionByName(avg)
    path = new_output_dir(spark, "oof-scores")
    result.write.parquet(path)
    written = spark.read.parquet(path)
    written.filter(F.col("split") == "test").select(ID, "probability").write.parquet(
        new_output_dir(spark, "test-probabilities"))
    log_run(spark, "out_of_fold", dict(training.PRODUCTION_GBT), _fold_auc(spark, folder, written).select(
        F.coalesce(F.col("fold").cast("string"), F.lit("all")).alias("split"), "n_rows", "n_positive", "auc"))
    return written


def ranking_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of out-of-fold probabilities per fold and over all training rows."""
    return _fold_auc(spark, folder, out_of_fold_scoring(spark, folder))


def _fold_auc(spark: SparkSession, folder: str, scores: DataFrame) -> DataFrame:
    labelled = scores.filter(F.col("split") == "train").join(feature_table(spark, folder).select(ID, LABEL), ID)
    per_fold = metrics.ranking_auc(labelled, LABEL, "probability", ["fold"])
    overall = metrics.ranking_auc(labelled, LABEL, "probability").select(
        F.lit(None).cast("int").alias("fold"), "n_rows", "n_positive", "auc")
    return per_fold.select(F.col("fold").cast("int"), "n_rows", "n_positive", "auc").unionByName(overall)


def fold_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split-gain importance of each fold model, averaged over the folds."""
    fm = _fold_models(spark, folder)
    rows = []
    for k, c in enumerate(fm["chains"]):
        names = _names(c)
        imp = c.classifier.featureImportances.toArray()
        rows += [(k, names[i], float(imp[i])) for i in range(len(names))]
    df = spark.createDataFrame(rows, "fold int, feature string, importance double")
    agg = df.groupBy("feature").agg(F.avg("importance").alias("mean_importance"),
                                    F.min("importance").alias("min_importance"),
                                    F.max("importance").alias("max_importance"),
                                    F.count_if(F.col("importance") > 0).cast("int").alias("folds_used"))
    w = Window.orderBy(F.col("mean_importance").desc(), "feature")
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def early_stopping_boost(spark: SparkSession, folder: str, rate: float = 0.02, max_rounds: int = 2000,
                         patience: int = 200) -> DataFrame:
    """Boosting with validation-AUC early stopping and the learning curve of every round run.

    The validation rows travel with the training rows, so each round's AUCs come from the pass that starts the next
    round, and the saved model is the fit's own trees up to the best round.
    """
    ft = feature_table(spark, folder).filter(F.col(LABEL).isNotNull())
    split = training.even_partitions(training.with_split(ft, seed=7), ft.count(), len(curated.FEATURES)).persist()
    pre = encode.fit_impute_scale(split.filter("split = 'train'"), curated.FEATURES)
    rows = training.vectorise(split, pre, [LABEL, "split"]).select(
        "features", F.col(LABEL).alias("label"), (F.col("split") == "test").alias("held"))
    settings = boosting.Settings(trees=max_rounds, rate=rate)
    blocks = boosting.gather(boosting.bin_rows(training.sized_partitions(rows, len(pre.features))), settings)
    forest, curve = boosting.boost_until(blocks, settings, lambda held: stopping_round(held, patience)[1] is not None)
    best, _ = stopping_round([valid for _, valid in curve], patience)
    save_model(spark, training.pipeline(pre, boosting.as_model(forest.part(0, max(1, best)), blocks, settings)),
               new_output_dir(spark, "early-stopped-model"), ft.select(*curated.FEATURES).schema)
    blocks.release()
    split.unpersist()
    return spark.createDataFrame([(r, tr, va, r == best) for r, (tr, va) in enumerate(curve, start=1)],
                                 "round int, train_auc double, valid_auc double, is_best boolean")


def stopping_round(scores: list[float | None], patience: int) -> tuple[int, int | None]:
    """The best round and the round at which boosting stops (None if it goes on); rounds count from 1.

    Boosting stops once ``patience`` rounds have passed without a new best score, so a later
    peak doesn't count.
    """
    best, top = 0, None
    for r, score in enumerate(scores, start=1):
        if score is not None and (top is None or score > top):
            best, top = r, score
        elif r - best >= patience:
            return best, r
    return best, None
