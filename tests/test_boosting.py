"""Histogram boosting, early stopping and resumed searches over made-up rows."""

from __future__ import annotations

import math
import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector

from creditlens.operators import boosting


def table(spark, x, y, weight=None, held=None, parts=1):
    weight = np.ones(len(y)) if weight is None else weight
    held = np.zeros(len(y), bool) if held is None else held
    rows = [(own.tolist(), float(b), float(w), bool(h)) for own, b, w, h in zip(x, y, weight, held)]
    df = spark.createDataFrame(rows, "x array<double>, label double, weight double, held boolean")
    return df.select(array_to_vector("x").alias("features"), "label", "weight", "held").repartition(parts)


@pytest.fixture(scope="module")
def made():
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(400, 4)), 1)
    y = (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=400) > 0.8).astype(int)
    return x, y, rng.integers(1, 4, 400).astype(float)


def direct_margins(x, y, weight, s: boosting.Settings, trees: int) -> np.ndarray:
    """Margins of exact greedy boosting that tries every value as a threshold."""
    margin = np.zeros(len(y))

    def grow(rows, depth):
        def score(own):
            return g[own].sum() ** 2 / (h[own].sum() + s.leaf_penalty)

        best = (0.0, None)
        for f in range(x.shape[1]) if depth < s.depth else ():
            for cut in np.unique(x[rows, f]):
                left, right = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                if min(h[left].sum(), h[right].sum()) >= s.min_weight:
                    gain = (score(left) + score(right) - score(rows)) / 2 - s.min_gain
                    if gain > best[0] + 1e-12:
                        best = (gain, (left, right))
        if best[1]:
            for side in best[1]:
                grow(side, depth + 1)
        else:
            step[rows] = -s.rate * g[rows].sum() / (h[rows].sum() + s.leaf_penalty)

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h, step = (p - y) * weight, p * (1 - p) * weight, np.zeros(len(y))
        grow(np.arange(len(y)), 0)
        margin = margin + step
    return margin


@pytest.mark.parametrize("settings", [boosting.Settings(trees=4, rate=0.3), boosting.Settings(
    trees=4, depth=2, min_gain=1.5, min_weight=20)])
def test_trees_match_exact_greedy_boosting(spark, made, settings):
    x, y, weight = made
    model = boosting.BoostedTrees(settings).fit(table(spark, x, y, weight))
    scored = model.transform(table(spark, x, y, weight)).select("features", "probability").collect()
    wanted = {tuple(a): 1 / (1 + math.exp(-m)) for a, m in zip(x.tolist(), direct_margins(x, y, weight, settings, 4))}
    assert len(scored) == 400
    for row in scored:
        assert row["probability"][1] == pytest.approx(wanted[tuple(row["features"].toArray().tolist())], abs=1e-9)


def test_passes_over_partitions_grow_the_same_trees(spark, made):
    x, y, weight = made
    settings = boosting.Settings(trees=3)
    one, three = boosting.bin_rows(table(spark, x, y, weight)), boosting.bin_rows(table(spark, x, y, weight, parts=3))
    a, b = boosting.grow(one, settings), boosting.grow(three, settings)
    assert (a.feature == b.feature).all() and (a.bin == b.bin).all() and np.allclose(a.value, b.value)
    continued = next(f for f, _ in boosting.boost(one, settings, start=a.part(0, 2)) if len(f) == 3)
    assert np.allclose(continued.value, a.value)


@pytest.mark.parametrize("merged", [16, 1])
def test_only_splits_and_aucs_reach_the_driver(spark, made, monkeypatch, merged):
    x, y, weight = made
    monkeypatch.setattr(boosting, "MERGED_PARTITIONS", merged)      # 1: tasks share the features
    settings, held = boosting.Settings(trees=3), np.arange(400) % 4 == 0
    one, three = [boosting.bin_rows(table(spark, x, y, weight, held, parts)) for parts in (1, 3)]
    wanted, curve = boosting.boost_until(one, settings, lambda scores: False)
    sizes, collect = [], RDD.collect

    def measured(rdd):
        found = collect(rdd)
        sizes.append(len(pickle.dumps(found)))
        return found

    monkeypatch.setattr(RDD, "collect", measured)
    forest, found = boosting.boost_until(three, settings, lambda scores: False)
    assert (forest.feature == wanted.feature).all() and (forest.bin == wanted.bin).all()
    assert np.allclose(forest.value, wanted.value) and np.allclose(found, curve)
    assert len(sizes) >= 9 and max(sizes) < 5000


def test_small_partitions_need_no_job_for_each_level(spark, made, monkeypatch):
    x, y, weight = made
    settings, passes, collect = boosting.Settings(trees=6), [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: passes.append(1) or collect(rdd))
    model = boosting.BoostedTrees(settings).fit(table(spark, x, y, weight, parts=3))
    assert model.getNumTrees == 6 and len(passes) < 6
    large = boosting.bin_rows(table(spark, x, y, weight, parts=3))
    monkeypatch.setattr(boosting, "GATHERED_CELLS", 100)
    assert boosting.gather(large, settings) is large


def test_a_heavy_minimum_leaves_a_single_leaf(spark, made):
    x, y, _ = made
    model = boosting.BoostedTrees(boosting.Settings(trees=1, min_weight=1e6)).fit(table(spark, x, y))
    assert model.trees[0].numNodes == 1
    with pytest.raises(ValueError):
        boosting.bin_rows(table(spark, x, y).limit(0))


def test_learning_curve_and_stop(spark, made):
    x, y, _ = made
    held = np.arange(400) % 4 == 0
    blocks = boosting.bin_rows(table(spark, x, y, held=held))
    settings = boosting.Settings(trees=60)
    forest, curve = boosting.boost_until(blocks, settings, lambda scores: len(scores) >= 7)
    assert len(forest) == len(curve) == 7
    model = boosting.as_model(forest, blocks, settings)
    for own, found in zip((~held, held), curve[-1]):
        rows = model.transform(table(spark, x[own], y[own])).select("label", "probability").collect()
        good = np.array([r["probability"][1] for r in rows if r["label"] == 1])[:, None]
        bad = np.array([r["probability"][1] for r in rows if r["label"] == 0])[None, :]
        assert found == pytest.approx(((good > bad) + (np.abs(good - bad) < 1e-12) / 2).mean(), abs=2e-3)
    assert boosting.boost_until(blocks, boosting.Settings(trees=3), lambda scores: False)[0].value.shape[0] == 3
