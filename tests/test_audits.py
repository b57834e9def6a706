"""Table audits, decision thresholds, the stopping rule and the plan of whole-column quantiles."""

from __future__ import annotations

import os

import pytest

from creditlens.operators import audit, metrics, sampling
from creditlens.operators.quantiles import exact_quantiles, numbered_column_quantiles
from creditlens.plans import audit_jobs, audit_sql
from creditlens.plans.model_jobs import stopping_round
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_audit_matches_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(audit_jobs.history_key_audit(spark, path), duck(path, audit_sql.HISTORY_KEY_AUDIT_SQL),
                     ["child_table", "parent_table"])


def test_missing_value_drift_covers_both_levels(spark, small_dir):
    rows = audit_jobs.missing_value_drift(spark, small_dir).collect()
    assert len({(r["level"], r["column_name"]) for r in rows}) == len(rows)
    assert sum(r["level"] == "feature" for r in rows) == 48
    expected = duck(small_dir, "SELECT avg((OWN_CAR_AGE IS NULL)::INT) AS a FROM application_test")["a"][0]
    own = next(r for r in rows if r["level"] == "raw" and r["column_name"] == "OWN_CAR_AGE")
    assert own["batch_null_rate"] == pytest.approx(expected)


def test_null_rate_shift(spark):
    train = spark.createDataFrame([(1, None), (2, 3.0), (None, 4.0), (4, 5.0)], "a int, b double")
    batch = spark.createDataFrame([(1, None), (2, None)], "a int, b double")
    found = {r["column_name"]: tuple(r)[1:] for r in audit.null_rate_shift(train, batch, ["a", "b"], 0.3).collect()}
    assert found == {"a": (0.25, 0.0, -0.25, False), "b": (0.25, 1.0, 0.75, True)}
    empty = audit.null_rate_shift(train, batch.limit(0), ["a"]).first()
    assert tuple(empty) == ("a", 0.25, None, None, None)


def test_threshold_sweep_counts_every_threshold(spark):
    scores = [(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.0), (0, 0.07), (1, 1.0), (0, 0.29)]
    rows = metrics.threshold_sweep(spark.createDataFrame(scores, "y int, p double"), "y", "p").collect()
    assert [r["threshold_pct"] for r in sorted(rows)] == list(range(101))
    for r in rows:
        cut = r["threshold_pct"] / 100
        tp, fp = (sum(y == label and p > cut for y, p in scores) for label in (1, 0))
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, 3 - tp, 4 - fp)
        assert r["accepted_share"] == pytest.approx((7 - tp - fp) / 7)
        assert r["cost_score"] == pytest.approx(tp / (tp + 0.1 * fp + 3 - tp))
    assert [r["threshold_pct"] for r in rows if r["is_best"]] == [49]


def test_boosting_stops_before_a_later_peak():
    assert stopping_round([0.5, 0.7, 0.6, 0.7, 0.6, 0.9], 3) == (2, 5)
    assert stopping_round([0.5, 0.7, 0.6], 3) == (2, None)
    assert stopping_round([], 3) == (0, None)


def test_undersampling_keeps_the_minority(spark):
    rows = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)], "k long, y int")
    kept = {r["y"]: r["count"] for r in sampling.undersample(rows, "y", "k", 0.5).groupBy("y").count().collect()}
    assert kept == {1: 20, 0: 40}


def test_whole_column_quantiles_shuffle_no_values(spark):
    long = spark.range(1000).selectExpr("CAST(id % 2 AS STRING) AS column_name", "CAST(id AS DOUBLE) AS v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_quantiles(long, ["column_name"], "v", [0.5], few_groups=True)
        assert "BroadcastHashJoin [column_name" in found._jdf.queryExecution().executedPlan().toString()
        assert {r["column_name"]: r["quantile"] for r in found.collect()} == {"0": 499, "1": 500}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_column_quantiles_take_one_join_by_number(spark):
    """Tables broadcast by one number take little room; by a name or by two wide numbers, a memory page each."""
    rows = spark.range(1001).selectExpr("CAST(id AS DOUBLE) AS a", "CAST(-id AS DOUBLE) AS b", "CAST(NULL AS DOUBLE) AS c")
    found = numbered_column_quantiles(rows, ["a", "b", "c"], [0.0, 0.25, 1.0], accuracy=100)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
    assert {(r["column_no"], r["p"]): r["quantile"] for r in found.collect()} == {
        (0, 0.0): 0, (0, 0.25): 250, (0, 1.0): 1000, (1, 0.0): -1000, (1, 0.25): -750, (1, 1.0): 0}


def test_class_ranks_are_broadcast_by_one_number(spark):
    rows = spark.range(1000).selectExpr("id AS k", "CAST(id % 2 AS INT) AS y")
    ranked = sampling.class_ranks(rows, "y", "k", 42)
    assert "shiftleft" in ranked._jdf.queryExecution().executedPlan().toString()
    for label in (0, 1):
        assert sorted(r["_rank"] for r in ranked.filter(f"y = {label}").collect()) == list(range(1, 501))
