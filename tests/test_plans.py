"""Physical plans: no row-at-a-time Python in the recipes, group limits before shuffles, partition-independent results."""

from __future__ import annotations

import os

from creditlens.plans import curated, feature_jobs, history_jobs, profile_jobs
from creditlens.plans.tables import load, load_histories
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_production_recipe_stays_in_the_jvm(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(feature_jobs.build_curated_features(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_history_scans_are_pruned(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(feature_jobs.curated_installments(spark, folder))
    assert "NUM_INSTALMENT_VERSION" not in plan.split("ReadSchema")[1].split(">")[0]


def test_latest_rows_are_limited_before_the_shuffle(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = history_jobs.instalment_dpd_trend(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark):
    folder = os.path.join(data_root(), "sf0.01")
    tables = load_histories(spark, folder)
    app = load(spark, folder, "application_train")
    a = curated.curated_features(app, tables)
    b = curated.curated_features(app.repartition(7, "SK_ID_CURR"),
                                 {k: v.repartition(5) for k, v in tables.items()})
    key = ["SK_ID_CURR"]
    rows_a = sorted(map(tuple, a.orderBy(*key).collect()))
    rows_b = sorted(map(tuple, b.orderBy(*key).collect()))
    assert len(rows_a) == len(rows_b)
    for ra, rb in zip(rows_a, rows_b):
        for x, y in zip(ra, rb):
            assert (x is None and y is None) or x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x))


def test_feature_drift_is_non_negative(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = profile_jobs.feature_drift_psi(spark, folder).collect()
    assert rows and all(r["psi"] >= 0 for r in rows)
    assert all(0 <= r["max_share_shift"] <= 1 for r in rows)

