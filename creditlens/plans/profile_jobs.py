"""Profiling, screening and encoding jobs over a folder of raw tables.

Each function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.arithmetic import right_closed_bin
from creditlens.operators import clean, encode, profile
from creditlens.plans import curated
from creditlens.plans.feature_jobs import feature_table
from creditlens.plans.tables import load, stored_table
from creditlens.session import new_output_dir
from creditlens.sources.schemas import TABLES

ID, LABEL = curated.ID, curated.LABEL


def _train(spark, folder):
    return load(spark, folder, "application_train")


def drop_sparse_rows(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Applications kept because their null share is below the threshold, with their null count."""
    app = _train(spark, folder)
    return clean.drop_sparse_rows(app, threshold, keep_count="null_count") \
        .select(ID, F.col("null_count").cast("int"))


def drop_sparse_columns(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Missing percentage of every application column and whether it is dropped."""
    return clean.sparse_column_report(_train(spark, folder), threshold)


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts and percentages of every column with a null, across the eight raw tables."""
    return profile.missing_report({n: load(spark, folder, n) for n in TABLES})


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric application column."""
    return profile.describe(_train(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each value of every text column and of the label (class balance)."""
    app = _train(spark, folder)
    return profile.value_counts(app, profile.string_and_label_columns(app))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, null count and exact distinct count of every column of the eight raw tables."""
    out = None
    for n in TABLES:
        p = profile.column_profile(load(spark, folder, n), n)
        out = p if out is None else out.unionByName(p)
    return out


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog distinct counts of every raw column, exact for small counts."""
    return profile.approx_distinct_profile({n: load(spark, folder, n) for n in TABLES})


def approx_quantile_profile(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every numeric instalment column in one pass.

    ``percentile_approx`` with ``accuracy`` 10,000 keeps the rank error below
    0.0001 n; the extreme probabilities use the exact min and max.
    """
    inst = load(spark, folder, "installments_payments")
    cols = clean.numeric_columns(inst, exclude=["SK_ID_PREV", ID])
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    long = profile.stack_wide(inst.agg(*aggs), cols, ["lo", "hi", "q"])
    probs = F.array(
        F.struct(F.lit(0.0).alias("p"), F.col("lo").alias("value")),
        F.struct(F.lit(0.25).alias("p"), F.col("q")[0].alias("value")),
        F.struct(F.lit(0.5).alias("p"), F.col("q")[1].alias("value")),
        F.struct(F.lit(0.75).alias("p"), F.col("q")[2].alias("value")),
        F.struct(F.lit(1.0).alias("p"), F.col("hi").alias("value")))
    return long.filter(F.col("lo").isNotNull()).select("column_name", F.explode(probs).alias("r")) \
        .select("column_name", "r.p", "r.value")


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width 25-bin histograms of every numeric application column."""
    return profile.histogram(_train(spark, folder), bins=25)


def density_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of age and external scores per class on a 100-point grid."""
    app = _train(spark, folder)
    feats = {"AGE_YEARS": -F.col("DAYS_BIRTH") / 365.0, "EXT_SOURCE_1": F.col("EXT_SOURCE_1"),
             "EXT_SOURCE_2": F.col("EXT_SOURCE_2"), "EXT_SOURCE_3": F.col("EXT_SOURCE_3")}
    return profile.kernel_density(app, feats, LABEL, points=100)


def target_rate_by_age_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per five-year age band (20, 70] and for the not-employed sentinel."""
    app = _train(spark, folder)
    edges = [20.0 + 5 * i for i in range(11)]
    b = right_closed_bin(-F.col("DAYS_BIRTH") / 365.0, edges)
    ages = profile.target_rate(app, b).filter(F.col("g").isNotNull()).select(
        F.lit("age").alias("grp"), (F.lit(20.0) + F.col("g") * 5.0).alias("bin_left"),
        (F.lit(25.0) + F.col("g") * 5.0).alias("bin_right"), "n_rows", "default_rate")
    anomaly = F.col("DAYS_EMPLOYED").eqNullSafe(F.lit(365243.0)).cast("double")
    emp = profile.target_rate(app, anomaly).select(
        F.lit("employed_anomaly").alias("grp"), F.col("g").alias("bin_left"), F.col("g").alias("bin_right"),
        "n_rows", "default_rate")
    return ages.unionByName(emp)


def compare_completeness(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Null share per row, usable-row share and sparse-column count of training against scoring rows."""
    train, test = _train(spark, folder), load(spark, folder, "application_test")
    shared = [c for c in train.columns if c in set(test.columns) and c != LABEL]
    tagged = train.select(F.lit("train").alias("split"), *shared) \
        .unionByName(test.select(F.lit("test").alias("split"), *shared))
    share = clean.null_count(shared) / F.lit(float(len(shared)))
    nulls = [F.count_if(F.col(clean.quote(c)).isNull()).alias(f"n{i}") for i, c in enumerate(shared)]
    agg = tagged.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.avg(share).alias("mean_null_share"),
        F.avg((share < threshold).cast("double")).alias("usable_share"), *nulls)
    sparse = F.lit(0)
    for i in range(len(shared)):
        sparse = sparse + (F.col(f"n{i}") / F.col("n_rows") > threshold).cast("int")
    return agg.select("split", "n_rows", "mean_null_share", "usable_share", sparse.cast("int").alias("sparse_columns"))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlations between the 48 features and the label."""
    ft = feature_table(spark, folder)
    return profile.pairwise_correlation(ft, curated.FEATURES + [LABEL])


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every numeric application column with the label, strongest first."""
    app = _train(spark, folder)
    cols = clean.numeric_columns(app, exclude=[ID, LABEL])
    return profile.label_correlation(app, cols, LABEL)


def correlated_pairs(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Feature pairs whose absolute correlation exceeds the threshold, earlier column first."""
    ft = feature_table(spark, folder)
    return profile.pairwise_correlation(ft, curated.FEATURES).filter(F.abs("r") > threshold) \
        .select(F.col("col_a").alias("feature_1"), F.col("col_b").alias("feature_2"), F.col("r").alias("correlation"))


def anova_f_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA F of every numeric application column against the label."""
    app = _train(spark, folder)
    return profile.anova_f(app, clean.numeric_columns(app, exclude=[ID, LABEL]), LABEL)


def feature_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share, ANOVA F and a keep flag that drops one feature of each correlated pair."""
    return profile.screen_features(feature_table(spark, folder), curated.FEATURES, LABEL, 0.7)


def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    """The narrowest Spark type that strictly contains each numeric application column."""
    return clean.narrow_type_plan(_train(spark, folder))


def align_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the separately one-hot encoded train and test tables, and which are kept."""
    tr = encode.encoded_column_names(_train(spark, folder)).withColumn("_tr", F.lit(True))
    te = encode.encoded_column_names(load(spark, folder, "application_test")).withColumn("_te", F.lit(True))
    j = tr.join(te, "column_name", "full")
    side = F.when(F.col("_tr") & F.col("_te"), "both").when(F.col("_tr"), "train_only").otherwise("test_only")
    return j.select("column_name", side.alias("side"),
                    ((side == "both") | (F.col("column_name") == LABEL)).alias("kept"))


def combine_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack by column name; the scoring rows get a NULL label."""
    return train.unionByName(test, allowMissingColumns=True)


def combined_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Training and scoring applications stacked by name, with the labelled flag."""
    both = combine_applications(_train(spark, folder), load(spark, folder, "application_test"))
    return both.select(ID, F.col(LABEL).cast("int"), F.col(LABEL).isNotNull().alias("is_labelled"))


def factorize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Codes by first appearance over training rows then test rows, each in ascending id."""
    train = _train(spark, folder).withColumn("_part", F.lit(0))
    test = load(spark, folder, "application_test").withColumn("_part", F.lit(1))
    both = combine_applications(train, test)
    cols = clean.string_columns(both)
    return encode.factorize_codes(both, cols, ["_part", ID])


def binary_flag_encode(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 codes of the two-valued text columns, fitted on training rows."""
    return encode.binary_codes(_train(spark, folder))


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each applicant's earlier applications per (rare-pooled) category of each text column."""
    prev = load(spark, folder, "previous_application")
    return encode.category_shares(prev, ID, clean.string_columns(prev), 0.03)


def polynomial_features(spark: SparkSession, folder: str) -> DataFrame:
    """Degree-3 monomials of the median-imputed external scores and age in days."""
    return encode.polynomial_terms(_train(spark, folder), ID,
                                   ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH"], 3)


def _fitted_preprocessing(spark, folder) -> encode.ImputeScale:
    return encode.fit_impute_scale(feature_table(spark, folder), curated.FEATURES)


def impute_and_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Median imputation and standardisation fitted on training features, applied to test applicants."""
    model = _fitted_preprocessing(spark, folder)
    test = feature_table(spark, folder, "application_test")
    return encode.to_long(model.transform(test, keep=[ID]), ID, model.features)


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scaling fitted on training features, applied unclipped to scoring applicants."""
    model = encode.fit_minmax(feature_table(spark, folder), curated.FEATURES)
    test = feature_table(spark, folder, "application_test")
    return encode.to_long(test.select(ID, *model.columns()), ID, model.features)


def build_quantile_profile(features: DataFrame, names: list[str]) -> DataFrame:
    """Quartile intervals of the imputed and standardised features (fitted on the same rows)."""
    model = encode.fit_impute_scale(features, names)
    scaled = model.transform(features)
    return encode.profile_intervals(encode.quantile_edges(scaled, model.features))


def quantile_profile(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """The stored profile, written once per session partitioned by feature name."""
    names = names or curated.FEATURES
    return stored_table(spark, (folder, "quantile_profile", tuple(names)),
                        lambda: build_quantile_profile(feature_table(spark, folder), names),
                        "quantile-profile")


def quantile_profile_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the quartile profile of all 48 features and store one profile per feature."""
    prof = quantile_profile(spark, folder)
    skipped = profile_skipped_features(spark, folder)
    if skipped:
        logging.getLogger(__name__).warning("No profile, because quartiles are equal: %s", ", ".join(skipped))
    path = new_output_dir(spark, "profiles")
    prof.write.partitionBy("feature").parquet(path)
    return spark.read.parquet(path).select("feature", "bucket", "left_value", "right_value")


def profile_skipped_features(spark: SparkSession, folder: str) -> list[str]:
    """Features left out of the profile because two of their edges are equal (or all are NULL)."""
    have = {r["feature"] for r in quantile_profile(spark, folder).select("feature").distinct().collect()}
    return [f for f in curated.FEATURES if f not in have]


def applicant_quartile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket and out-of-range flag of every preprocessed test feature in the stored quartiles."""
    prof = quantile_profile(spark, folder)
    model = _fitted_preprocessing(spark, folder)
    test = feature_table(spark, folder, "application_test")
    values = encode.to_long(model.transform(test, keep=[ID]), ID, model.features)
    placed = encode.assign_bucket(values, prof, ID)
    flagged = placed.groupBy(ID).agg(F.max(F.col("exceeded").cast("int")).alias("exceeds_known_data"))
    return placed.join(flagged, ID).select(ID, "feature", "bucket", "exceeded",
                                           F.col("exceeds_known_data").cast("int"))


def json_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """A flat JSON object of the 48 features per applicant (NULL written as JSON null)."""
    ft = feature_table(spark, folder)
    payload = F.to_json(F.struct(*[F.col(c) for c in curated.FEATURES]), {"ignoreNullFields": "false"})
    return ft.select(ID, payload.alias("payload"))


def parse_payloads(payloads: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse JSON feature records back into typed columns."""
    return payloads.select(ID, F.from_json("payload", schema).alias("r")).select(ID, "r.*")


def sample_applicants(spark: SparkSession, folder: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct applications, chosen by a seeded hash of the id.

    The hash order does not depend on partitioning or file order, and the
    top-n selection runs as a per-partition top-n followed by a merge.
    """
    test = load(spark, folder, "application_test").select(ID).dropDuplicates([ID])
    return test.orderBy(F.xxhash64(F.lit(seed), F.col(ID)), F.col(ID)).limit(n)



def feature_drift_psi(spark: SparkSession, folder: str, floor: float = 1e-4) -> DataFrame:
    """Population stability of each profiled feature between training and scoring applicants.

    Both populations are preprocessed with the training imputer and scaler
    and placed in the training quartile buckets; per feature,
    ``PSI = sum_b (s_b - t_b) * ln(s_b / t_b)`` over the four buckets, with
    ``t_b`` and ``s_b`` the training and scoring shares (floored at
    ``floor``). Values outside the training range count in the edge buckets.
    """
    prof = quantile_profile(spark, folder)
    model = _fitted_preprocessing(spark, folder)
    parts = []
    for name, table in (("train", "application_train"), ("score", "application_test")):
        values = encode.to_long(model.transform(feature_table(spark, folder, table), keep=[ID]), ID, model.features)
        placed = encode.assign_bucket(values, prof, ID).filter(F.col("bucket").isNotNull())
        parts.append(placed.groupBy("feature", "bucket").agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("population", F.lit(name)))
    counts = parts[0].unionByName(parts[1])
    buckets = prof.select("feature", "bucket").distinct()
    shares = None
    for name in ("train", "score"):
        c = counts.filter(F.col("population") == name)
        tot = c.groupBy("feature").agg(F.sum("n").alias("_t"))
        s = buckets.join(c, ["feature", "bucket"], "left").join(tot, "feature", "left").select(
            "feature", "bucket", F.greatest(F.coalesce(F.col("n") / F.col("_t"), F.lit(0.0)), F.lit(floor)).alias(name))
        shares = s if shares is None else shares.join(s, ["feature", "bucket"])
    term = (F.col("score") - F.col("train")) * F.log(F.col("score") / F.col("train"))
    return shares.groupBy("feature").agg(F.sum(term).alias("psi"), F.max(F.abs(F.col("score") - F.col("train")))
                                         .alias("max_share_shift"))
