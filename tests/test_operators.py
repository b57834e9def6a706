"""Operators on small hand-built tables, against hand-computed values or brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import array_kurtosis, present_values
from creditlens.operators import encode, metrics, sampling


def test_median_and_population_std(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "id long, x double")
    model = encode.fit_impute_scale(df, ["x"])
    assert model.fills["x"] == pytest.approx(2.5)
    filled = np.array([1, 2, 3, 10, 2.5])
    assert model.stds["x"] == pytest.approx(filled.std())
    out = model.transform(df, keep=["id"]).orderBy("id").collect()
    assert out[4]["x"] == pytest.approx((2.5 - filled.mean()) / filled.std())


def test_missing_values_take_the_mean_on_request(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 2.0, None), (3, 9.0, None), (4, None, None)],
                               "id long, x double, n double")
    model = encode.fit_impute_scale(df, ["x", "n"], fill="mean")
    filled = np.array([1, 2, 9, 4])
    assert (model.fills, model.skipped) == ({"x": 4.0}, ["n"])
    found = [r["x"] for r in model.transform(df, keep=["id"]).orderBy("id").collect()]
    assert found == pytest.approx(list((filled - filled.mean()) / filled.std()))
    staged = model.sql_stage().transform(df).orderBy("id").collect()
    assert [r["z_x"] for r in staged] == pytest.approx(found)
    with pytest.raises(ValueError):
        encode.fit_impute_scale(df, ["x"], fill="mode")


def test_constant_column_scales_to_zero_and_all_null_is_skipped(spark):
    df = spark.createDataFrame([(1, 4.0, None), (2, 4.0, None)], "id long, c double, n double")
    model = encode.fit_impute_scale(df, ["c", "n"])
    assert model.skipped == ["n"]
    assert [r["c"] for r in model.transform(df).collect()] == [0.0, 0.0]


def test_row_kurtosis(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 10.0), (5.0, 5.0, 5.0, 5.0), (1.0, 2.0, None, None)],
                               "a double, b double, c double, d double")
    k = [r[0] for r in df.select(array_kurtosis(present_values(["a", "b", "c", "d"]))).collect()]
    assert k[0] == pytest.approx(3.228, abs=1e-3)
    assert k[1] == 0.0
    assert k[2] is None


def test_quantile_edges_and_bucket_placement(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    edges = encode.quantile_edges(df, ["x"]).first()["edges"]
    assert edges == pytest.approx([1, 1.75, 2.5, 4.75, 10])
    flat = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (0.0,), (1.0,)], "x double")
    assert encode.profile_intervals(encode.quantile_edges(flat, ["x"])).count() == 0
    e = [-1.198, -0.686, -0.304, 0.377, 11.306]
    profile = spark.createDataFrame([("f", i + 1, e[i], e[i + 1]) for i in range(4)],
                                    "feature string, bucket int, left_value double, right_value double")
    values = spark.createDataFrame([(i, "f", v) for i, v in enumerate([-2.0, -1.198, -0.686, 0.0, 12.0, None])],
                                   "id long, feature string, value double")
    got = {r["id"]: (r["bucket"], r["exceeded"]) for r in encode.assign_bucket(values, profile, "id").collect()}
    assert got == {0: (1, True), 1: (1, False), 2: (1, False), 3: (3, False), 4: (4, True), 5: (None, False)}
    absent = {r["feature"]: (r["bucket"], r["exceeded"]) for r in
              encode.assign_bucket(values.filter("id = 0"), profile, "id", ["g"]).collect()}
    assert absent["g"] == (None, True)


def test_stratified_split_counts_and_reproducibility(spark):
    rows = [(i, 1 if i % 10 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id long, y int")
    a = sampling.stratified_split(df, "y", "id", 0.2, 42)
    b = sampling.stratified_split(df.repartition(7), "y", "id", 0.2, 42)
    counts = {(r["y"], r["split"]): r["count"] for r in a.groupBy("y", "split").count().collect()}
    assert counts[(1, "test")] == 20 and counts[(0, "test")] == 180
    assert sorted(r["id"] for r in a.filter("split = 'test'").collect()) == \
        sorted(r["id"] for r in b.filter("split = 'test'").collect())
    other = sampling.stratified_split(df, "y", "id", 0.2, 7).filter("split = 'test'").select("id").collect()
    assert set(r["id"] for r in other) != set(r["id"] for r in a.filter("split = 'test'").collect())


def test_folds_are_balanced_and_disjoint(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 503)]
    df = spark.createDataFrame(rows, "id long, y int")
    folds = sampling.stratified_folds(df, "y", "id", 5, 3)
    assert folds.count() == 502 and folds.select("id").distinct().count() == 502
    for y in (0, 1):
        sizes = [r["count"] for r in folds.filter(F.col("y") == y).groupBy("fold").count().collect()]
        assert max(sizes) - min(sizes) <= 1


def test_undersample_keeps_exact_majority(spark):
    rows = [(i, 1 if i <= 100 else 0) for i in range(1, 1101)]
    df = spark.createDataFrame(rows, "id long, y int")
    kept = sampling.undersample(df, "y", "id", 0.5, 1, 42)
    counts = {r["y"]: r["count"] for r in kept.groupBy("y").count().collect()}
    assert counts == {1: 100, 0: 200}


def test_smote_rows_lie_between_neighbours(spark):
    rng = np.random.default_rng(0)
    pts = [(i, [float(v) for v in rng.normal(size=3)]) for i in range(1, 81)]
    df = spark.createDataFrame(pts, "id long, v array<double>")
    synth = sampling.smote(df, "id", "v", 20, 5, 42).collect()
    assert len(synth) == 20
    lookup = dict(pts)
    for r in synth:
        base, nb = np.array(lookup[r["base_id"]]), np.array(lookup[r["neighbour_id"]])
        assert r["base_id"] != r["neighbour_id"]
        assert 0 <= r["gap"] < 1
        assert np.allclose(r["features"], base + r["gap"] * (nb - base))
        dists = sorted(np.linalg.norm(np.array(v) - base) for k, v in lookup.items() if k != r["base_id"])
        assert np.linalg.norm(nb - base) <= dists[4] + 1e-9


def test_ranking_auc_matches_pair_count(spark):
    rng = np.random.default_rng(1)
    scores = np.round(rng.random(300), 2)
    labels = (rng.random(300) < 0.3).astype(int)
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(labels, scores)], "y int, s double")
    got = metrics.ranking_auc(df, "y", "s").first()["auc"]
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


def test_confusion_matrix_has_all_cells(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1)], "y int, p int")
    got = {(r["actual"], r["predicted"]): (r["n_rows"], r["share_of_actual"])
           for r in metrics.confusion_matrix(df, "y", "p").collect()}
    assert got == {(0, 0): (2, 0.67), (0, 1): (1, 0.33), (1, 0): (0, 0.0), (1, 1): (1, 1.0)}
