"""Encoders and fitted transforms.

Each data-dependent step is split into a fit, an aggregation whose small
result (a vocabulary, medians, moments, quantile edges) is the only thing
brought to the driver, and a transform, a projection that Spark pipelines
with the rest of the plan. Fitted numeric transforms can be exported as an
``SQLTransformer`` so that they are saved and reloaded inside a
``PipelineModel``.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.clean import quote, string_columns
from creditlens.operators.profile import _lit_name, unpivot_as_text
from creditlens.operators.quantiles import exact_quantile_columns, numbered_column_quantiles


def rare_category_map(df: DataFrame, columns: Sequence[str], threshold: float = 0.03) -> DataFrame:
    """Frequent values per column: share of the column's non-null rows of at least ``threshold``.

    At most ``1/threshold`` values per column can qualify, so the result is
    small enough to broadcast whatever the table size.
    """
    long = unpivot_as_text(df, columns).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    return counts.join(totals, "column_name") \
        .filter(F.col("n") / F.col("total") >= threshold).select("column_name", "value")


def category_shares(df: DataFrame, key: str, columns: Sequence[str], threshold: float = 0.03,
                    nan_label: str = "nan") -> DataFrame:
    """Share of each key's rows in each (rare-pooled) category of each column.

    Values rarer than ``threshold`` become ``<column>_divers`` and NULL
    becomes ``nan_label``. The frequent-value table is bounded by
    ``len(columns) / threshold`` rows and is broadcast.
    """
    frequent = F.broadcast(rare_category_map(df, columns, threshold).withColumn("_freq", F.lit(True)))
    long = unpivot_as_text(df, columns, keep=[key])
    tagged = long.join(frequent, ["column_name", "value"], "left")
    category = (F.when(F.col("value").isNull(), F.lit(nan_label))
                .when(F.col("_freq"), F.col("value"))
                .otherwise(F.concat(F.col("column_name"), F.lit("_divers"))))
    counts = tagged.groupBy(key, "column_name", category.alias("category")) \
        .agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(key, "column_name")
    return counts.select(key, "column_name", "category",
                         (F.col("n") / F.sum("n").over(w)).alias("share"))


def one_hot_vocabulary(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each string column (the fitted one-hot state)."""
    cols = list(columns) if columns is not None else string_columns(df)
    if not cols:
        return {}
    rows = unpivot_as_text(df, cols).filter(F.col("value").isNotNull()).distinct().collect()
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        vocab[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in vocab.items()}


def one_hot(df: DataFrame, vocab: dict[str, list[str]], nan_column: bool = False) -> DataFrame:
    """Replace each encoded string column by 0/1 columns ``<col>_<value>`` (one select)."""
    out = []
    for c in df.columns:
        if c in vocab:
            for v in vocab[c]:
                out.append(F.col(quote(c)).eqNullSafe(F.lit(v)).cast("int").alias(f"{c}_{v}"))
            if nan_column:
                out.append(F.col(quote(c)).isNull().cast("int").alias(f"{c}_nan"))
        else:
            out.append(F.col(quote(c)))
    return df.select(*out)


def encoded_column_names(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Names of the columns one-hot encoding would produce, as a DataFrame computed by Spark."""
    cols = list(columns) if columns is not None else string_columns(df)
    spark = df.sparkSession
    kept = spark.createDataFrame([(c,) for c in df.columns if c not in cols], "column_name string")
    if not cols:
        return kept
    values = unpivot_as_text(df, cols).filter(F.col("value").isNotNull()).distinct() \
        .select(F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("column_name"))
    return kept.unionByName(values).distinct()


def factorize_codes(df: DataFrame, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Codes by first appearance: values ordered by the smallest ``order`` key they occur at.

    Each distinct value's first position comes from one aggregation; codes
    are then ranked within each column over the distinct values only. NULL
    is coded -1 when the column has any.
    """
    long = unpivot_as_text(df.withColumn("_ord", F.struct(*[F.col(o) for o in order])), columns, keep=["_ord"])
    first = long.groupBy("column_name", "value").agg(F.min("_ord").alias("_first"))
    w = Window.partitionBy("column_name").orderBy("_first")
    present = first.filter(F.col("value").isNotNull()) \
        .select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))
    nulls = first.filter(F.col("value").isNull()).select("column_name", "value", F.lit(-1).alias("code"))
    return present.unionByName(nulls)


def binary_codes(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """0/1 codes in ascending code-point order for string columns with at most two values (NULL counted)."""
    cols = list(columns) if columns is not None else string_columns(df)
    long = unpivot_as_text(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count_distinct("value").alias("n_values"), F.max(F.col("value").isNull().cast("int")).alias("has_null"))
    qualifying = stats.filter(F.col("n_values") + F.col("has_null") <= 2).select("column_name")
    values = long.filter(F.col("value").isNotNull()).join(qualifying, "column_name", "left_semi").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return values.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def _double(v: float) -> str:
    """An exact SQL double literal."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


@dataclass
class ImputeScale:
    """Fitted imputation (``fills`` replace missing values) followed by standardisation (population std)."""

    features: list[str]
    fills: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]
    skipped: list[str] = field(default_factory=list)

    def columns(self, prefix: str = "") -> list:
        out = []
        for c in self.features:
            filled = F.coalesce(F.col(quote(c)).cast("double"), F.lit(self.fills[c]))
            std = self.stds[c]
            value = F.lit(0.0) if not std else (filled - F.lit(self.means[c])) / F.lit(std)
            out.append(value.alias(prefix + c))
        return out

    def transform(self, df: DataFrame, keep: Sequence[str] = (), prefix: str = "") -> DataFrame:
        return df.select(*[F.col(quote(k)) for k in keep], *self.columns(prefix))

    def sql_stage(self, prefix: str = "z_") -> SQLTransformer:
        """The same transform as a savable ``SQLTransformer`` stage adding ``prefix + feature`` columns."""
        exprs = []
        for c in self.features:
            filled = f"COALESCE(CAST({quote(c)} AS DOUBLE), {_double(self.fills[c])})"
            std = self.stds[c]
            value = ("CAST(0.0 AS DOUBLE)" if not std
                     else f"(({filled}) - {_double(self.means[c])}) / {_double(std)}")
            exprs.append(f"{value} AS {quote(prefix + c)}")
        return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def fit_impute_scale(df: DataFrame, features: Sequence[str], approx: bool = False,
                     fill: str = "median") -> ImputeScale:
    """What replaces missing values of each feature, then mean and population std of the filled column.

    ``fill`` is ``median`` (exact; the mean of the two middle values when even) or ``mean``.
    Medians come from the bounded two-pass quantile operator; all-NULL features are skipped.
    ``approx=True`` takes medians from a single sketch pass instead.
    """
    feats = list(features)
    if fill not in ("median", "mean"):
        raise ValueError(f"fill must be 'median' or 'mean', not {fill!r}")
    if fill == "mean":
        row = df.agg(*[F.avg(F.col(quote(c)).cast("double")).alias(f"m{i}") for i, c in enumerate(feats)]).first()
        fills = {c: row[f"m{i}"] for i, c in enumerate(feats)}
    elif approx:
        row = df.agg(*[F.percentile_approx(F.col(quote(c)).cast("double"), 0.5, 100000).alias(f"m{i}")
                       for i, c in enumerate(feats)]).first()
        fills = {c: row[f"m{i}"] for i, c in enumerate(feats)}
    else:
        fills = {c: q[0] for c, q in exact_quantile_columns(df, feats, [0.5]).items()}
    kept = [c for c in feats if fills[c] is not None]
    skipped = [c for c in feats if fills[c] is None]
    if not kept:
        return ImputeScale([], {}, {}, {}, skipped)
    filled = [F.coalesce(F.col(quote(c)).cast("double"), F.lit(fills[c])) for c in kept]
    row2 = df.agg(*[x for i, f in enumerate(filled) for x in
                    (F.avg(f).alias(f"a{i}"), F.stddev_pop(f).alias(f"s{i}"))]).first()
    return ImputeScale(kept, {c: fills[c] for c in kept},
                       {c: row2[f"a{i}"] for i, c in enumerate(kept)},
                       {c: row2[f"s{i}"] for i, c in enumerate(kept)}, skipped)


@dataclass
class MinMax:
    features: list[str]
    mins: dict[str, float]
    maxs: dict[str, float]

    def columns(self) -> list:
        out = []
        for c in self.features:
            x = F.col(quote(c)).cast("double")
            lo, hi = self.mins[c], self.maxs[c]
            if lo is None:
                out.append(F.lit(None).cast("double").alias(c))
            elif hi == lo:
                out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((x - F.lit(lo)) / F.lit(hi - lo)).alias(c))
        return out


def fit_minmax(df: DataFrame, features: Sequence[str]) -> MinMax:
    feats = list(features)
    row = df.agg(*[x for i, c in enumerate(feats) for x in
                   (F.min(F.col(quote(c)).cast("double")).alias(f"lo{i}"),
                    F.max(F.col(quote(c)).cast("double")).alias(f"hi{i}"))]).first()
    return MinMax(feats, {c: row[f"lo{i}"] for i, c in enumerate(feats)},
                  {c: row[f"hi{i}"] for i, c in enumerate(feats)})


def to_long(df: DataFrame, key: str, columns: Sequence[str], value: str = "value",
            name: str = "feature") -> DataFrame:
    """Wide to long ``(key, name, value)`` rows."""
    parts = ", ".join(f"{_lit_name(c)}, CAST({quote(c)} AS DOUBLE)" for c in columns)
    return df.selectExpr(quote(key), f"stack({len(columns)}, {parts}) as ({name}, {value})")


def present_features(wide: DataFrame, key: str) -> DataFrame:
    """One ``(key, feature, value)`` row per key and column that has a value."""
    return to_long(wide, key, [c for c in wide.columns if c != key]).filter("value is not null")


def monomials(names: Sequence[str], degree: int = 3) -> list[tuple[str, tuple[int, ...]]]:
    """All monomials of total degree 0..degree: ``(term name, factor indices)``.

    Factors are named in input order, with ``^k`` after a factor of power k > 1;
    the degree-0 term is ``'1'``.
    """
    out = [("1", ())]
    for d in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(range(len(names)), d):
            parts = []
            for idx in sorted(set(combo)):
                k = combo.count(idx)
                parts.append(names[idx] + (f"^{k}" if k > 1 else ""))
            out.append((" ".join(parts), combo))
    return out


def polynomial_terms(df: DataFrame, key: str, inputs: Sequence[str], degree: int = 3) -> DataFrame:
    """Long ``(key, term, value)`` rows of every monomial of the median-imputed inputs."""
    med = exact_quantile_columns(df, list(inputs), [0.5])
    filled = [F.coalesce(F.col(quote(c)).cast("double"), F.lit(med[c][0])) for c in inputs]
    terms = []
    for name, combo in monomials(inputs, degree):
        value = F.lit(1.0)
        for idx in combo:
            value = value * filled[idx]
        terms.append(F.struct(F.lit(name).alias("term"), value.alias("value")))
    return df.select(F.col(quote(key)), F.explode(F.array(*terms)).alias("t")).select(key, "t.term", "t.value")


def quantile_edges(df: DataFrame, features: Sequence[str], probs: Sequence[float] = (0, 0.25, 0.5, 0.75, 1)
                   ) -> DataFrame:
    """Exact interpolated quantiles of each column as a ``(feature, edges)`` table."""
    q = numbered_column_quantiles(df, features, probs)
    names = df.sparkSession.createDataFrame(list(enumerate(features)), "column_no int, feature string")
    edges = q.groupBy("column_no").agg(F.array_sort(F.collect_list(F.struct("p", "quantile"))).alias("_e"))
    return names.join(edges, "column_no", "left").select(
        "feature", F.transform("_e", lambda e: e["quantile"]).alias("edges"))


def profile_intervals(edges: DataFrame) -> DataFrame:
    """One ``(feature, bucket, left_value, right_value)`` row per bucket; features with equal edges yield none."""
    distinct_edges = F.size(F.array_distinct("edges")) == F.size("edges")
    usable = edges.filter(F.col("edges").isNotNull() & distinct_edges)
    return usable.select("feature", F.posexplode(F.arrays_zip(
        F.slice("edges", 1, F.size("edges") - 1).alias("l"), F.slice("edges", 2, F.size("edges")).alias("r")))
    ).select("feature", (F.col("pos") + 1).cast("int").alias("bucket"),
             F.col("col.l").alias("left_value"), F.col("col.r").alias("right_value"))


def assign_bucket(values: DataFrame, profile: DataFrame, key: str,
                  absent_features: Sequence[str] = ()) -> DataFrame:
    """Place each ``(key, feature, value)`` in the stored intervals of its feature.

    Bucket ``b`` holds ``e(b-1) < x <= e(b)``, and ``x = e0`` is bucket 1;
    below the range gives ``(1, exceeded)``, above gives ``(n, exceeded)``,
    a NULL value gives a NULL bucket that is not exceeded, and a profiled
    feature named in ``absent_features`` (missing from the batch) gives
    ``(NULL, exceeded)`` for every key. The profile
    has one row per feature and bucket, so it is broadcast.
    """
    edges = profile.groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "left_value", "right_value"))).alias("b"))
    edges = edges.select("feature", F.concat(F.array(F.col("b")[0]["left_value"]),
                                             F.transform("b", lambda s: s["right_value"])).alias("e"))
    present = values.join(F.broadcast(edges), "feature", "inner")
    x, e = F.col("value"), F.col("e")
    n = F.size(e) - 1
    inner = F.size(F.filter(F.slice(e, 2, F.size(e) - 2), lambda v: v < x))
    bucket = (F.when(x.isNull(), F.lit(None)).when(x <= e[0], F.lit(1))
              .when(x > F.element_at(e, -1), n).otherwise(inner + 1)).cast("int")
    exceeded = F.when(x.isNull(), F.lit(False)).otherwise((x < e[0]) | (x > F.element_at(e, -1)))
    placed = present.select(key, "feature", bucket.alias("bucket"), exceeded.alias("exceeded"))
    if absent_features:
        missing = values.select(key).distinct().select(
            key, F.explode(F.array(*[F.lit(f) for f in absent_features])).alias("feature"))
        placed = placed.unionByName(missing.select(key, "feature", F.lit(None).cast("int").alias("bucket"),
                                                   F.lit(True).alias("exceeded")))
    return placed
