"""Profiling, history and sampling jobs against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import os

import pytest

from creditlens.plans import history_jobs, model_jobs, profile_jobs, profile_sql
from tests.conftest import assert_same_rows, data_root, duck

JOBS = {
    "drop_sparse_rows": (profile_jobs.drop_sparse_rows, ["SK_ID_CURR"]),
    "previous_status_counts": (history_jobs.previous_status_counts, ["SK_ID_CURR"]),
    "recent_instalment_rollup": (history_jobs.recent_instalment_rollup, ["SK_ID_CURR"]),
    "latest_bureau_values": (history_jobs.latest_bureau_values, ["SK_ID_CURR"]),
    "last_three_loans_pos": (history_jobs.last_three_loans_pos, ["SK_ID_CURR"]),
    "class_weights": (model_jobs.class_weights, ["TARGET"]),
    "majority_baseline": (model_jobs.majority_baseline, ["majority_class"]),
    "combined_applications": (profile_jobs.combined_applications, ["SK_ID_CURR"]),
    "income_by_organization": (history_jobs.income_by_organization, ["SK_ID_CURR"]),
    "payment_shape_stats": (history_jobs.payment_shape_stats, ["SK_ID_CURR"]),
    "bureau_status_two_level": (history_jobs.bureau_status_two_level, ["SK_ID_CURR", "status"]),
    "target_rate_by_age_bin": (profile_jobs.target_rate_by_age_bin, ["grp", "bin_left"]),
    "last_loan_instalment_stats": (history_jobs.last_loan_instalment_stats, ["SK_ID_CURR"]),
    "instalment_dpd_trend": (history_jobs.instalment_dpd_trend, ["SK_ID_CURR"]),
    "recent_loan_rollup": (history_jobs.recent_loan_rollup, ["SK_ID_CURR"]),
    "describe_columns": (profile_jobs.describe_columns, ["column_name"]),
    "value_counts": (profile_jobs.value_counts, ["column_name", "value"]),
    "target_correlation": (profile_jobs.target_correlation, ["column_name"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    job, key = JOBS[name]
    assert_same_rows(job(spark, path), duck(path, profile_sql.ORACLES[name]), key, tol=1e-6)
