"""Column profiling and univariate screening.

Wide statistics are computed in one aggregation over the wide table (each
aggregate is combined on the map side), and only the resulting single row is
reshaped into one row per column with ``stack``. Pairwise statistics over
many columns use per-partition moment matrices computed with NumPy inside
``mapInPandas`` and summed with a final ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators.clean import missing_percentages, numeric_columns, quote, string_columns
from creditlens.operators.quantiles import exact_quantiles
from creditlens.session import ship_library


def _lit_name(c: str) -> str:
    return "'" + c.replace("'", "''") + "'"


def stack_wide(wide: DataFrame, columns: Sequence[str], fields: Sequence[str],
               key: str = "column_name") -> DataFrame:
    """Reshape a one-row frame holding ``f"{field}{i}"`` per column into one row per column."""
    parts = ", ".join(_lit_name(c) + ", " + ", ".join(f"`{f}{i}`" for f in fields)
                      for i, c in enumerate(columns))
    names = ", ".join([key] + list(fields))
    return wide.selectExpr(f"stack({len(columns)}, {parts}) as ({names})")


def missing_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and percentage of every column that has a null, over several tables."""
    out = None
    for name, df in tables.items():
        rep = missing_percentages(df).filter(F.col("missing_count") > 0) \
            .select(F.lit(name).alias("table_name"), "column_name", "missing_count", "missing_pct")
        out = rep if out is None else out.unionByName(rep)
    return out.orderBy(F.col("missing_pct").desc(), "table_name", "column_name")


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of numeric columns."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(quote(c)).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    moments = stack_wide(df.agg(*aggs), cols, ["n", "mean", "std", "min", "max"])
    parts = ", ".join(f"{_lit_name(c)}, CAST({quote(c)} AS DOUBLE)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {parts}) as (column_name, v)")
    q = exact_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75], few_groups=True).groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
          for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    return moments.join(q, "column_name", "left").select(
        "column_name", F.col("n").cast("long").alias("count"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max")


def unpivot_as_text(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long ``(keep..., column_name, value)`` rows with every value as text."""
    parts = ", ".join(f"{_lit_name(c)}, CAST({quote(c)} AS STRING)" for c in columns)
    return df.selectExpr(*[quote(k) for k in keep],
                         f"stack({len(columns)}, {parts}) as (column_name, value)")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and share of every non-null value of the given columns."""
    long = unpivot_as_text(df, columns).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("_total"))
    return counts.join(totals, "column_name") \
        .select("column_name", "value", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share"))


def unpivot_typed(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> list[DataFrame]:
    """Long ``(keep..., column_name, value)`` frames, one per value type (integral, floating, text).

    Values keep a native type (bigint, double or string), so grouping and
    hashing them needs no text formatting; each frame can be aggregated on
    its own and the small results unioned.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    groups = {
        "bigint": [c for c in columns if isinstance(types[c], (T.ByteType, T.ShortType, T.IntegerType, T.LongType))],
        "double": [c for c in columns if isinstance(types[c], (T.FloatType, T.DoubleType, T.DecimalType))],
        "string": [c for c in columns if isinstance(types[c], (T.StringType, T.BooleanType))],
    }
    out = []
    for cast, cols in groups.items():
        if cols:
            parts = ", ".join(f"{_lit_name(c)}, CAST({quote(c)} AS {cast.upper()})" for c in cols)
            out.append(df.selectExpr(*[quote(k) for k in keep], f"stack({len(cols)}, {parts}) as (column_name, value)"))
    return out


def _distinct_per_column(longs: list[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    out = None
    for long in longs:
        d = long.filter(F.col("value").isNotNull()).groupBy(*keys, "column_name", "value").agg(F.lit(1).alias("_one")) \
            .groupBy(*keys, "column_name").agg(F.count(F.lit(1)).cast("long").alias("distinct_count"))
        out = d if out is None else out.unionByName(d)
    return out


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """Type, row count, null count and exact distinct count of every column of a table.

    Distinct values are found by grouping the unpivoted ``(column, value)``
    pairs per value type, which the map side pre-aggregates, instead of one
    distinct aggregate per column.
    """
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    nulls = missing_percentages(df).select("column_name", "row_count",
                                           F.col("missing_count").alias("null_count"))
    distinct = _distinct_per_column(unpivot_typed(df, cols))
    type_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return nulls.join(distinct, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name",
        F.element_at(type_map, F.col("column_name")).alias("data_type"),
        "row_count", "null_count", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"))


def approx_distinct_profile(tables: dict[str, DataFrame], rsd: float = 0.015,
                            exact_below: int = 200) -> DataFrame:
    """HyperLogLog distinct counts of every column of several tables, exact for small counts.

    Every table is unpivoted to typed ``(column, value)`` rows and one
    HyperLogLog sketch is kept per column (``rsd`` 0.015: 8,192 registers,
    a standard error near 1.2%, so the 5% bound is about four standard
    errors; 0.01 doubles the sketch). Columns estimated at most
    ``exact_below`` are then counted exactly by grouping their
    ``(column, value)`` pairs, which is bounded by that estimate.
    """
    spark = next(iter(tables.values())).sparkSession
    longs = [long.withColumn("table_name", F.lit(name)) for name, df in tables.items()
             for long in unpivot_typed(df, df.columns)]
    est = None
    for long in longs:
        e = long.filter(F.col("value").isNotNull()).groupBy("table_name", "column_name").agg(
            F.approx_count_distinct("value", rsd).cast("long").alias("approx"))
        est = e if est is None else est.unionByName(e)
    small = [(r["table_name"], r["column_name"]) for r in est.filter(F.col("approx") <= exact_below).collect()]
    names = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns],
                                  "table_name string, column_name string")
    out = names.join(est, ["table_name", "column_name"], "left")
    if small:
        keys = F.broadcast(spark.createDataFrame(small, "table_name string, column_name string"))
        exact = _distinct_per_column([long.join(keys, ["table_name", "column_name"], "left_semi") for long in longs],
                                     ["table_name"]).withColumnRenamed("distinct_count", "exact")
        out = out.join(exact, ["table_name", "column_name"], "left")
    else:
        out = out.withColumn("exact", F.lit(None).cast("long"))
    return out.select("table_name", "column_name",
                      F.coalesce("exact", "approx", F.lit(0)).cast("long").alias("approx_distinct"))


def histogram(df: DataFrame, columns: Sequence[str] | None = None, bins: int = 25) -> DataFrame:
    """Equal-width histograms; bin ``b`` covers ``[lo + b w, lo + (b+1) w)`` and the last includes the max."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    rng = df.agg(*[x for i, c in enumerate(cols) for x in
                   (F.min(F.col(quote(c)).cast("double")).alias(f"lo{i}"),
                    F.max(F.col(quote(c)).cast("double")).alias(f"hi{i}"))]).first()
    edges = {}
    for i, c in enumerate(cols):
        lo, hi = rng[f"lo{i}"], rng[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges[c] = (lo, hi)
    if not edges:
        return df.sparkSession.createDataFrame(
            [], "column_name string, bin int, left_edge double, right_edge double, n_rows long")
    spark = df.sparkSession
    grid = spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in edges.items()],
                                 "column_name string, lo double, hi double")
    grid = grid.select("column_name", "lo", "hi",
                       F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / bins
    grid = grid.select("column_name", "bin", (F.col("lo") + F.col("bin") * w).alias("left_edge"),
                       (F.col("lo") + (F.col("bin") + 1) * w).alias("right_edge"))
    lo_map = F.create_map(*[x for c, (lo, _) in edges.items() for x in (F.lit(c), F.lit(lo))])
    hi_map = F.create_map(*[x for c, (_, hi) in edges.items() for x in (F.lit(c), F.lit(hi))])
    long = df.selectExpr(f"stack({len(edges)}, " + ", ".join(
        f"{_lit_name(c)}, CAST({quote(c)} AS DOUBLE)" for c in edges) + ") as (column_name, x)") \
        .filter(F.col("x").isNotNull())
    lo, hi = F.element_at(lo_map, F.col("column_name")), F.element_at(hi_map, F.col("column_name"))
    width = (hi - lo) / bins
    near = F.floor((F.col("x") - lo) / width)     # rounding can put a value on an edge one bin off
    exact = near - (F.col("x") < lo + near * width).cast("int") + (F.col("x") >= lo + (near + 1) * width).cast("int")
    b = F.least(exact.cast("int"), F.lit(bins - 1))
    counts = long.groupBy("column_name", b.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    return grid.join(counts, ["column_name", "bin"], "left") \
        .select("column_name", F.col("bin").cast("int"), "left_edge", "right_edge",
                F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def kernel_density(df: DataFrame, features: dict[str, "F.Column"], label: str = "TARGET",
                   points: int = 100) -> DataFrame:
    """Gaussian kernel density per feature and class on an even grid, Scott bandwidth.

    Bandwidths and grid ranges are fitted first (small state); every value
    then contributes to each grid point and the contributions are summed
    per ``(feature, class, point)`` with map-side combining.
    """
    names = list(features)
    long = df.select(F.col(label).alias("cls"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), features[n].cast("double").alias("x")) for n in names
    ])).alias("r")).select("r.feature", "cls", "r.x").filter(F.col("x").isNotNull())
    ranges = long.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = long.groupBy("feature", "cls").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sd"))
    fitted = stats.join(ranges, "feature").filter((F.col("n") >= 2) & (F.col("sd") > 0)) \
        .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    spark = df.sparkSession
    rows = fitted.collect()
    if not rows:
        return spark.createDataFrame([], f"feature string, {label} int, grid_index int, x double, density double")
    params = spark.createDataFrame([(r["feature"], r["cls"], r["lo"], r["hi"], r["h"], r["n"]) for r in rows],
                                   "feature string, cls int, lo double, hi double, h double, n long")
    grid = params.select("feature", "cls", "lo", "hi", "h", "n",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    grid = grid.withColumn("gx", F.col("lo") + F.col("grid_index") * (F.col("hi") - F.col("lo")) / (points - 1))
    grid_small = F.broadcast(grid.select("feature", "cls", "grid_index", "gx", "h", "n"))
    contrib = long.join(grid_small, ["feature", "cls"]).select(
        "feature", "cls", "grid_index", "gx", "h", "n",
        F.exp(-0.5 * F.pow((F.col("gx") - F.col("x")) / F.col("h"), 2)).alias("k"))
    dens = contrib.groupBy("feature", "cls", "grid_index").agg(
        F.first("gx").alias("x"), F.sum("k").alias("ks"), F.first("h").alias("h"), F.first("n").alias("n"))
    return dens.select("feature", F.col("cls").cast("int").alias(label), F.col("grid_index").cast("int"), "x",
                       (F.col("ks") / (F.col("n") * F.col("h") * F.lit(float(np.sqrt(2 * np.pi))))).alias("density"))


def target_rate(df: DataFrame, group: "F.Column", label: str = "TARGET") -> DataFrame:
    """Applicant count and mean label per group value."""
    return df.groupBy(group.alias("g")).agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                                            F.avg(F.col(label).cast("double")).alias("default_rate"))


def anova_f(df: DataFrame, columns: Sequence[str], label: str = "TARGET") -> DataFrame:
    """One-way ANOVA F of each column against the label, over the rows where the column is present.

    Per class, count, mean and population variance come from one grouped
    aggregation (Spark's moment aggregates merge stably); then
    ``SSW = sum n_c var_c`` and ``SSB = sum n_c (mean_c - mean)^2``.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(quote(c)).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    per_class = df.groupBy(F.col(label).alias("cls")).agg(*aggs)
    long = per_class.selectExpr("cls", f"stack({len(columns)}, " + ", ".join(
        f"{_lit_name(c)}, n{i}, m{i}, v{i}" for i, c in enumerate(columns)) + ") as (column_name, n, m, v)") \
        .filter(F.col("n") > 0)
    tot = long.groupBy("column_name").agg(
        F.sum("n").alias("n_total"), F.count(F.lit(1)).alias("g"),
        (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("grand"))
    j = long.join(tot, "column_name")
    ss = j.groupBy("column_name").agg(
        F.first("n_total").alias("n_total"), F.first("g").alias("g"),
        F.sum(F.col("n") * F.pow(F.col("m") - F.col("grand"), 2)).alias("ssb"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    nt = F.col("n_total")
    f = (F.col("ssb") / (F.col("g") - 1)) / (F.col("ssw") / (nt - F.col("g")))
    return names.join(ss, "column_name", "left").select(
        "column_name", F.coalesce(nt, F.lit(0)).cast("long").alias("n_rows"),
        F.when((F.col("g") >= 2) & (nt > F.col("g")) & (F.col("ssw") > 0), f).alias("f_score"))


_MOMENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("i", T.IntegerType()), ("j", T.IntegerType()), ("n", T.DoubleType()), ("sx", T.DoubleType()),
    ("sy", T.DoubleType()), ("sxx", T.DoubleType()), ("syy", T.DoubleType()), ("sxy", T.DoubleType()),
    ("minx", T.DoubleType()), ("maxx", T.DoubleType()), ("miny", T.DoubleType()), ("maxy", T.DoubleType())]])


def _moment_partials(p: int, pairs: list[tuple[int, int]]):
    ii = np.array([a for a, _ in pairs], dtype=np.int64)
    jj = np.array([b for _, b in pairs], dtype=np.int64)

    def run(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            m = ~np.isnan(x)
            xz = np.where(m, x, 0.0)
            mf = m.astype(np.float64)
            n = mf.T @ mf
            sx = xz.T @ mf
            sxx = (xz * xz).T @ mf
            sxy = xz.T @ xz
            part = [n[ii, jj], sx[ii, jj], sx[jj, ii], sxx[ii, jj], sxx[jj, ii], sxy[ii, jj]]
            mins_x, maxs_x, mins_y, maxs_y = [], [], [], []
            for a, b in pairs:
                both = m[:, a] & m[:, b]
                if both.any():
                    xa, xb = x[both, a], x[both, b]
                    mins_x.append(xa.min()); maxs_x.append(xa.max())
                    mins_y.append(xb.min()); maxs_y.append(xb.max())
                else:
                    mins_x.append(np.inf); maxs_x.append(-np.inf)
                    mins_y.append(np.inf); maxs_y.append(-np.inf)
            part += [np.array(mins_x), np.array(maxs_x), np.array(mins_y), np.array(maxs_y)]
            if acc is None:
                acc = part
            else:
                acc = [acc[k] + part[k] if k < 6 else
                       (np.minimum(acc[k], part[k]) if k in (6, 8) else np.maximum(acc[k], part[k]))
                       for k in range(10)]
        if acc is not None:
            yield pd.DataFrame({"i": ii.astype(np.int32), "j": jj.astype(np.int32), "n": acc[0],
                                "sx": acc[1], "sy": acc[2], "sxx": acc[3], "syy": acc[4], "sxy": acc[5],
                                "minx": acc[6], "maxx": acc[7], "miny": acc[8], "maxy": acc[9]})
    return run


def pairwise_correlation(df: DataFrame, columns: Sequence[str],
                         pairs: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Pearson r of column pairs over pairwise-complete rows.

    Columns are first centred on their overall means (one aggregation) for
    numerical stability. Each partition then emits the masked sums of every
    pair; the partial sums are added with one ``groupBy(i, j)``. ``r`` is
    NULL for fewer than two complete rows or when either side is constant
    on them. Output: ``col_a, col_b, n_pairs, r`` with ``col_a`` earlier in
    ``columns``.
    """
    cols = list(columns)
    p = len(cols)
    pairs = list(pairs) if pairs is not None else [(a, b) for a in range(p) for b in range(a + 1, p)]
    means = df.agg(*[F.avg(F.col(quote(c)).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    centred = df.select(*[(F.col(quote(c)).cast("double") - F.lit(means[f"m{i}"] or 0.0)).alias(f"c{i}")
                          for i, c in enumerate(cols)])
    ship_library(df.sparkSession)
    partial = centred.mapInPandas(_moment_partials(p, pairs), _MOMENT_SCHEMA)
    tot = partial.groupBy("i", "j").agg(
        *[F.sum(k).alias(k) for k in ["n", "sx", "sy", "sxx", "syy", "sxy"]],
        F.min("minx").alias("minx"), F.max("maxx").alias("maxx"),
        F.min("miny").alias("miny"), F.max("maxy").alias("maxy"))
    n = F.col("n")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    r = F.when((n >= 2) & (F.col("minx") < F.col("maxx")) & (F.col("miny") < F.col("maxy")) & (vx > 0) & (vy > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(vx * vy))))
    spark = df.sparkSession
    names = spark.createDataFrame([(a, b, cols[a], cols[b]) for a, b in pairs],
                                  "i int, j int, col_a string, col_b string")
    return names.join(tot, ["i", "j"], "left").select(
        "col_a", "col_b", F.coalesce(n, F.lit(0.0)).cast("long").alias("n_pairs"), r.alias("r"))


def label_correlation(df: DataFrame, columns: Sequence[str], label: str = "TARGET") -> DataFrame:
    """Pearson r of every column with the label, signed and absolute, strongest first."""
    cols = list(columns) + [label]
    k = len(columns)
    pairs = [(i, k) for i in range(k)]
    r = pairwise_correlation(df, cols, pairs)
    return r.select(F.col("col_a").alias("column_name"), "r", F.abs("r").alias("abs_r")) \
        .orderBy(F.col("abs_r").desc_nulls_last(), "column_name")


def missing_share(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unrounded null percentage of each column."""
    wide = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(F.col(quote(c)).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    long = wide.selectExpr("rows", f"stack({len(columns)}, " + ", ".join(
        f"{_lit_name(c)}, n{i}" for i, c in enumerate(columns)) + ") as (feature, nulls)")
    return long.select("feature", (F.col("nulls") * 100.0 / F.col("rows")).alias("missing_pct"))


def screen_features(df: DataFrame, features: Sequence[str], label: str = "TARGET",
                    threshold: float = 0.7) -> DataFrame:
    """Missing share, ANOVA F and a keep flag that removes one feature of each correlated pair.

    Pairs with ``|r| > threshold`` are visited in decreasing ``|r|`` (ties in
    column order); when both members are still kept, the one with the lower
    F (NULL lowest; ties: the later column) is dropped. The pair list and
    scores are small fitted state, so the greedy pass runs on the driver.
    """
    feats = list(features)
    pos = {c: i for i, c in enumerate(feats)}
    miss = missing_share(df, feats)
    f = anova_f(df, feats, label).select(F.col("column_name").alias("feature"), "f_score")
    scores = {r["feature"]: r["f_score"] for r in f.collect()}
    pairs = pairwise_correlation(df, feats).filter(F.abs("r") > threshold).collect()
    pairs = sorted(pairs, key=lambda r: (-abs(r["r"]), pos[r["col_a"]], pos[r["col_b"]]))
    kept = set(feats)
    for r in pairs:
        a, b = r["col_a"], r["col_b"]
        if a in kept and b in kept:
            fa, fb = scores.get(a), scores.get(b)
            fa_v = -np.inf if fa is None else fa
            fb_v = -np.inf if fb is None else fb
            if fa_v < fb_v:
                kept.discard(a)
            else:
                kept.discard(b)
    keep = df.sparkSession.createDataFrame([(c, c in kept) for c in feats], "feature string, keep boolean")
    return miss.join(f, "feature").join(keep, "feature").select("feature", "missing_pct", "f_score", "keep")


def string_and_label_columns(df: DataFrame, label: str = "TARGET") -> list[str]:
    return string_columns(df) + ([label] if label in df.columns else [])
