"""The production model chain and the reports built on it, checked by their laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from creditlens.operators import metrics
from creditlens.plans import curated, model_jobs, training
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def chain(spark, folder):
    return training.production_chain(spark, folder)


def test_report_laws(spark, folder, chain):
    rep = {r["split"]: r for r in model_jobs.train_production_model(spark, folder).collect()}
    total = chain.split.count()
    assert rep["train"]["n_rows"] + rep["test"]["n_rows"] == total
    for r in rep.values():
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_rows"]
        den = r["tp"] + 0.2 * r["fp"] + 0.8 * r["fn"]
        assert r["f2"] == pytest.approx(r["tp"] / den if den else 0.0)
    assert rep["test"]["recall"] > 0


def test_rebalancing_never_touches_holdout(chain):
    test_ids = {r[0] for r in chain.split.filter("split = 'test'").select("SK_ID_CURR").collect()}
    train_ids = {r[0] for r in chain.split.filter("split = 'train'").select("SK_ID_CURR").collect()}
    assert not (test_ids & train_ids)


def test_confusion_and_error_tags(spark, folder, chain):
    cm = model_jobs.confusion_matrix(spark, folder).collect()
    n_test = chain.split.filter("split = 'test'").count()
    assert len(cm) == 4 and sum(r["n_rows"] for r in cm) == n_test
    tags = {r["tag"]: r for r in model_jobs.error_analysis(spark, folder).collect()}
    assert sum(r["n_rows"] for r in tags.values()) == n_test
    for t in ("TP", "FP"):
        if t in tags:
            assert tags[t]["min"] > 0.5
    for t in ("TN", "FN"):
        if t in tags:
            assert tags[t]["max"] <= 0.5


def test_split_importance_counts_internal_nodes(spark, folder, chain):
    imp = model_jobs.split_importance(spark, folder).collect()
    total = sum(r["splits"] for r in imp)
    internal = sum(t.numNodes - (t.numNodes + 1) // 2 for t in chain.classifier.trees)
    assert total == internal <= 400 * 7
    assert [r["rank"] for r in imp] == list(range(1, len(imp) + 1))


def test_contributions_add_up_to_the_margin(spark, folder, chain):
    contrib = model_jobs.shap_contributions(spark, folder)
    sums = {r["SK_ID_CURR"]: r["m"] for r in contrib.groupBy("SK_ID_CURR").agg(F.sum("contribution").alias("m")).collect()}
    test = model_jobs._test_features(spark, folder)
    probs = {r["SK_ID_CURR"]: r["p1"] for r in chain.score(test).collect()}
    assert sums.keys() == probs.keys()
    for k, m in sums.items():
        assert 1 / (1 + math.exp(-m)) == pytest.approx(probs[k], abs=1e-6)
    bias = {r["contribution"] for r in contrib.filter("feature = 'BIAS'").collect()}
    assert len(bias) == 1


def test_portfolio_decisions(spark, folder):
    out = model_jobs.portfolio_scoring(spark, folder).collect()
    assert out
    for r in out:
        assert r["prediction"] == (1 if r["probability"] > 0.5 else 0)
        assert r["confidence"] == pytest.approx(r["probability"] if r["prediction"] else 1 - r["probability"])
        assert len(r["strengths"]) <= 3 and len(r["weaknesses"]) <= 3
        assert r["exceeds_known_data"] in (0, 1)


def test_scoring_rejects_a_batch_missing_inputs(spark, folder, chain):
    from creditlens.sources.ingest import SchemaMismatch
    batch = model_jobs._test_features(spark, folder).drop("HOUR_APPR_PROCESS_START", "POS_COUNT")
    with pytest.raises(SchemaMismatch) as err:
        model_jobs.score_and_explain(spark, batch, chain.path)
    assert sorted(err.value.missing) == ["HOUR_APPR_PROCESS_START", "POS_COUNT"]


def test_candidate_models_and_importances(spark, folder):
    for job in (model_jobs.logistic_regression_model, model_jobs.random_forest_model):
        rep = job(spark, folder).collect()
        assert {r["split"] for r in rep} == {"train", "test"}
    coef = model_jobs.coefficient_importance(spark, folder).collect()
    assert [r["rank"] for r in sorted(coef, key=lambda r: r["rank"])] == list(range(1, len(curated.FEATURES) + 1))
    imp = model_jobs.impurity_importance(spark, folder).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    perm = model_jobs.permutation_importance(spark, folder).collect()
    assert len(perm) == len(curated.FEATURES)
    assert all(-1 <= r["mean_drop"] <= 1 for r in perm)
    report = model_jobs.model_comparison_report(spark, folder).collect()
    assert len(report) == 6 and all(r["params"] for r in report)


def test_ablation_leaves_out_one_group_at_a_time(spark, folder):
    found = {r["left_out"]: r for r in model_jobs.feature_group_ablation(spark, folder).collect()}
    assert found.keys() == {"none", *model_jobs.FEATURE_GROUPS}
    assert found["none"]["n_features"] == len(curated.FEATURES) and found["none"]["f2_lost"] == 0
    for name, group in model_jobs.FEATURE_GROUPS.items():
        assert found[name]["n_features"] == len(curated.FEATURES) - len(group)
        assert found[name]["f2_lost"] == pytest.approx(found["none"]["test_f2"] - found[name]["test_f2"])


def test_early_stopping_keeps_its_laws(spark, folder):
    curve = model_jobs.early_stopping_boost(spark, folder, max_rounds=120, patience=20).orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, len(curve) + 1)) and len(curve) <= 120
    best = [r for r in curve if r["is_best"]]
    assert len(best) == 1 and best[0]["valid_auc"] == max(r["valid_auc"] for r in curve)
    assert len(curve) == min(120, best[0]["round"] + 20)


def test_group_decisions_by_hand(spark):
    rows = spark.createDataFrame([("a", 0, 1), ("a", 0, 0), ("a", 1, 0), (None, 1, 1), (None, 0, 0)],
                                 "group string, y int, pred int")
    got = {r.group_value: r.asDict() for r in metrics.group_decisions(rows, ["group"], "y", "pred").collect()}
    assert got["a"] == {"attribute": "group", "group_value": "a", "n_rows": 3, "default_rate": 1 / 3,
                        "refused_share": 1 / 3, "false_refusal_rate": 0.5, "missed_default_rate": 1.0,
                        "acceptance_ratio": pytest.approx(4 / 3)}
    assert (got[None]["n_rows"], got[None]["missed_default_rate"], got[None]["acceptance_ratio"]) == (2, 0.0, 0.75)


def test_fairness_audit_covers_the_holdout(spark, folder, chain):
    groups = model_jobs.decision_fairness_audit(spark, folder).toPandas()
    holdout = chain.score(chain.split.filter("split = 'test'")).toPandas()
    groups["refused"] = groups["n_rows"] * groups["refused_share"]
    totals = groups.groupby("attribute")[["n_rows", "refused"]].sum()
    assert set(totals.index) == set(model_jobs.AUDITED)
    assert (totals["n_rows"] == len(holdout)).all()
    assert totals["refused"].tolist() == pytest.approx([holdout["pred"].sum()] * len(totals))


def test_forest_rows_are_dealt_to_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert training.spread_partitions(spark.range(100), 48).rdd.getNumPartitions() == 1
    assert training.spread_partitions(spark.range(100_000), 48).rdd.getNumPartitions() == cores


def test_shuffled_copies_change_one_value(spark):
    rows = spark.range(60).selectExpr("id AS SK_ID_CURR", "0 AS TARGET", "1L AS _was",
                                      "array(CAST(id AS DOUBLE), 7.0D, CAST(id % 2 AS DOUBLE)) AS _x")
    copies = model_jobs.shuffled_copies(rows, ["own", "same", "half"], 2, 42).collect()
    assert {r["feature"] for r in copies} == {"own", "half"}       # the same value everywhere changes no row
    for r in copies:
        own = [r["SK_ID_CURR"], 7, r["SK_ID_CURR"] % 2]
        assert [a != b for a, b in zip(own, r["_copy"])] == [r["feature"] == n for n in ("own", "same", "half")]
    for repeat in (0, 1):
        moved = [r for r in copies if r["feature"] == "own" and r["repeat"] == repeat]
        assert {r["_copy"][0] for r in moved} == {r["SK_ID_CURR"] for r in moved}


def test_reports_read_the_scores_of_the_holdout(spark, folder, chain):
    """Reports use a probability many times; computed in place, each use walks all trees."""
    for report in (model_jobs.error_analysis, model_jobs.decision_threshold_sweep):
        assert "UDF(" not in report(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
