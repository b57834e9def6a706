"""Hand-made rows for fold sizes, payment statistics, histogram edges and study rollups."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditlens.operators import clean, profile, sampling


def test_even_folds_differ_by_one_row_at_most(spark):
    rows = spark.createDataFrame([(i, int(i < 13)) for i in range(61)], "k long, y int")
    folded = sampling.stratified_folds(rows, "y", "k", 5, even=True)
    sizes = [r["count"] for r in folded.groupBy("fold").count().collect()]
    per_class = [r["count"] for r in folded.groupBy("fold", "y").count().filter("y = 1").collect()]
    assert sorted(sizes) == [12, 12, 12, 12, 13] and max(per_class) - min(per_class) <= 1


def test_an_empty_table_has_no_sparse_columns(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert clean.drop_sparse_columns(empty)[1] == []


def test_histogram_bins_hold_their_values(spark):
    values = [i / 10 for i in range(31)]
    table = spark.createDataFrame([(v,) for v in values], "x double")
    for r in profile.histogram(table, ["x"], 30).collect():
        inside = [v for v in values if r.left_edge <= v < r.right_edge or r.bin == 29 and v == 3.0]
        assert r.n_rows == len(inside)
