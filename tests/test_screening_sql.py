"""Table profiles, encoders, screening and preprocessing jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from creditlens.plans import feature_jobs, profile_jobs, screening_sql
from tests.conftest import assert_same_rows, data_root, duck

JOBS = {
    "missing_report": (profile_jobs.missing_report, screening_sql.MISSING_REPORT_SQL, ["table_name", "column_name"]),
    "drop_sparse_columns": (profile_jobs.drop_sparse_columns, screening_sql.DROP_SPARSE_COLUMNS_SQL, ["column_name"]),
    "column_profile": (profile_jobs.column_profile, screening_sql.COLUMN_PROFILE_SQL, ["table_name", "column_name"]),
    "compare_completeness": (profile_jobs.compare_completeness, screening_sql.COMPARE_COMPLETENESS_SQL, ["split"]),
    "anova_f_scores": (profile_jobs.anova_f_scores, screening_sql.ANOVA_F_SCORES_SQL, ["column_name"]),
    "category_shares": (profile_jobs.category_shares, screening_sql.CATEGORY_SHARES_SQL,
                        ["SK_ID_CURR", "column_name", "category"]),
    "factorize_categories": (profile_jobs.factorize_categories, screening_sql.FACTORIZE_CATEGORIES_SQL,
                             ["column_name", "code"]),
    "binary_flag_encode": (profile_jobs.binary_flag_encode, screening_sql.BINARY_FLAG_ENCODE_SQL,
                           ["column_name", "value"]),
    "peer_income_stats": (None, screening_sql.PEER_INCOME_STATS_SQL, ["SK_ID_CURR"]),
    "polynomial_features": (profile_jobs.polynomial_features, screening_sql.POLYNOMIAL_FEATURES_SQL,
                            ["SK_ID_CURR", "term"]),
    "histogram": (profile_jobs.histogram, screening_sql.HISTOGRAM_SQL, ["column_name", "bin"]),
    "document_flag_stats": (None, screening_sql.DOCUMENT_FLAG_STATS_SQL, ["SK_ID_CURR"]),
    "narrow_types": (profile_jobs.narrow_types, screening_sql.NARROW_TYPES_SQL, ["column_name"]),
    "align_train_test": (profile_jobs.align_train_test, screening_sql.ALIGN_TRAIN_TEST_SQL, ["column_name"]),
    "correlation_matrix": (profile_jobs.correlation_matrix, screening_sql.CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    "correlated_pairs": (profile_jobs.correlated_pairs, screening_sql.CORRELATED_PAIRS_SQL, ["feature_1", "feature_2"]),
    "impute_and_scale": (profile_jobs.impute_and_scale, screening_sql.IMPUTE_AND_SCALE_SQL, ["SK_ID_CURR", "feature"]),
    "minmax_scale": (profile_jobs.minmax_scale, screening_sql.MINMAX_SCALE_SQL, ["SK_ID_CURR", "feature"]),
    "quantile_profile_build": (profile_jobs.quantile_profile_build, screening_sql.QUANTILE_PROFILE_BUILD_SQL,
                               ["feature", "bucket"]),
    "applicant_quartile_profile": (profile_jobs.applicant_quartile_profile,
                                   screening_sql.APPLICANT_QUARTILE_PROFILE_SQL, ["SK_ID_CURR", "feature"]),
    "feature_store_upsert": (feature_jobs.feature_store_upsert, screening_sql.FEATURE_STORE_UPSERT_SQL, ["SK_ID_CURR"]),
    "applicant_lookup": (feature_jobs.applicant_lookup, screening_sql.APPLICANT_LOOKUP_SQL, ["SK_ID_CURR"]),
}


def _job(name):
    if name in ("peer_income_stats", "document_flag_stats"):
        from creditlens.plans import history_jobs
        return getattr(history_jobs, name)
    return JOBS[name][0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    _, sql, key = JOBS[name]
    assert_same_rows(_job(name)(spark, path), duck(path, sql), key, tol=1e-6)
