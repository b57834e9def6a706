"""Neighbours found through balls against all distances, over made-up points."""

from __future__ import annotations

import numpy as np

from creditlens.operators.neighbours import nearest_neighbours, reachable


def test_neighbours_match_all_distances(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(size=(60, 3)) + centre for centre in ([0, 0, 0], [9, 0, 0], [0, 30, 0])] + [np.ones((9, 3))])
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "k long, v array<double>").repartition(3)
    bases = spark.createDataFrame([(i,) for i in range(0, len(x), 2)], "k long")
    dist = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    np.fill_diagonal(dist, np.inf)
    for rows, chosen in ((12, bases), (12, None), (2000, bases)):
        found: dict[int, list] = {}
        for r in nearest_neighbours(df, "k", "v", 4, chosen, rows).orderBy("base", "neighbour_rank").collect():
            found.setdefault(r["base"], []).append((r["neighbour"], r["dist"]))
        assert sorted(found) == list(range(0, len(x), 1 if chosen is None else 2))
        for base, near in found.items():
            assert len({n for n, _ in near}) == 4 and base not in {n for n, _ in near}
            assert np.allclose([d for _, d in near], np.sort(dist[base])[:4], atol=1e-6)


def test_few_points_get_all_others(spark):
    df = spark.createDataFrame([(i, [float(i)]) for i in range(3)], "k long, v array<double>")
    assert nearest_neighbours(df, "k", "v", 5).count() == 6
    assert nearest_neighbours(df, "k", "v", 5, ball_rows=1).count() == 6
    assert nearest_neighbours(df.limit(0), "k", "v", 5).count() == 0


def test_far_balls_are_not_searched():
    near = reachable(np.array([[0.0, 0.0]]), np.array([0]), np.array([1.0]), np.array([[0, 0], [3, 0], [9, 0]], float),
                     np.array([1.0, 2.5, 2.5]))
    assert near.tolist() == [[False, True, False]]
