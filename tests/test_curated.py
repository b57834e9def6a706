"""The production recipe against its reference SQL and hand-computed edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlens.plans import curated, curated_sql
from creditlens.plans import feature_jobs as jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    ("curated_application", curated_sql.CURATED_APPLICATION_SQL),
    ("curated_bureau", curated_sql.CURATED_BUREAU_SQL),
    ("curated_previous", curated_sql.CURATED_PREVIOUS_SQL),
    ("curated_pos", curated_sql.CURATED_POS_SQL),
    ("curated_installments", curated_sql.CURATED_INSTALLMENTS_SQL),
    ("curated_card", curated_sql.CURATED_CARD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_rollup_matches_sql(spark, mid_dir, name, sql):
    got = getattr(jobs, name)(spark, mid_dir)
    assert_same_rows(got, duck(mid_dir, sql), "SK_ID_CURR")


def test_feature_table_matches_sql_and_signature(spark, mid_dir):
    got = jobs.curated_features(spark, mid_dir)
    assert got.columns == ["SK_ID_CURR", "TARGET"] + curated.FEATURES
    assert len(curated.FEATURES) == 48
    assert_same_rows(got, duck(mid_dir, curated_sql.CURATED_FEATURES_SQL), "SK_ID_CURR")


def _bureau_rows(spark, rows):
    from creditlens.sources.schemas import BUREAU
    full = []
    for i, (credit, debt) in enumerate(rows):
        full.append((1, 10 + i, "Active", "currency 1", -100.0, 0.0, 10.0, None, 0.0, 0.0,
                     credit, debt, 0.0, 0.0, "Consumer credit", -5.0, 0.0))
    return spark.createDataFrame(full, BUREAU)


def test_infinite_term_makes_mean_missing(spark):
    out = curated.curated_bureau(_bureau_rows(spark, [(1.0, 0.0), (4.0, 2.0)])).collect()
    assert out[0]["BURO_DEBT_PERCENTAGE_MEAN"] is None


def test_zero_over_zero_term_is_skipped(spark):
    out = curated.curated_bureau(_bureau_rows(spark, [(0.0, 0.0), (4.0, 2.0)])).collect()
    assert out[0]["BURO_DEBT_PERCENTAGE_MEAN"] == pytest.approx(2.0)


def test_applicant_without_history_gets_nulls(spark, small_dir):
    from creditlens.plans.tables import load, load_histories
    app = load(spark, small_dir, "application_train").limit(3) \
        .withColumn("SK_ID_CURR", F.col("SK_ID_CURR") * 0 - F.monotonically_increasing_id() - 1)
    out = curated.curated_features(app, load_histories(spark, small_dir)).collect()
    for row in out:
        assert all(row[c] is None for c in curated.FEATURES[12:])
