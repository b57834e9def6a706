"""Jobs on earlier loans against SQL written from their definitions."""

from __future__ import annotations

import os

import pytest

from creditlens.plans import loan_jobs, loan_sql
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, key", [
    (loan_jobs.loan_vintage_curves, loan_sql.LOAN_VINTAGE_CURVES_SQL, ["vintage_years_ago", "month_on_book"]),
    (loan_jobs.earlier_loan_training_set, loan_sql.EARLIER_LOAN_TRAINING_SET_SQL, ["SK_ID_PREV"])])
def test_loan_jobs(spark, job, sql, key, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), duck(path, sql), key)


def test_later_events_change_no_feature(spark, small_dir):
    from pyspark.sql import functions as F

    from creditlens.plans.tables import load
    prev, paid, bureau = (load(spark, small_dir, t) for t in
                          ("previous_application", "installments_payments", "bureau"))
    day = prev.filter("NAME_CONTRACT_STATUS = 'Approved'").agg(F.percentile_approx("DAYS_DECISION", 0.5)).first()[0]
    features = [c for c in loan_jobs.earlier_loans(prev, paid, bureau).columns if c != "label"]
    decided = F.col("DAYS_DECISION") <= day

    def examples(*tables):
        rows = loan_jobs.earlier_loans(*tables).filter(decided).select(*features).toPandas()
        return rows.sort_values("SK_ID_PREV").reset_index(drop=True)

    # Later payments are moved to the last day instead of removed, because a loan needs an instalment to be listed.
    moved = paid.withColumn("DAYS_ENTRY_PAYMENT", F.when(F.col("DAYS_ENTRY_PAYMENT") >= day, 0.0)
                            .otherwise(F.col("DAYS_ENTRY_PAYMENT")))
    known = examples(prev.filter(decided), moved, bureau.filter(F.col("DAYS_CREDIT") < day))
    assert len(known) > 0
    assert examples(prev, paid, bureau).equals(known)
