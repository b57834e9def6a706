"""Audits of the raw tables and of new scoring batches: each job takes ``(spark, folder)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import audit
from creditlens.plans import curated
from creditlens.plans.feature_jobs import feature_table
from creditlens.plans.tables import load, load_histories
from creditlens.session import new_output_dir

APPLICANT, LOAN, CREDIT = "SK_ID_CURR", "SK_ID_PREV", "SK_ID_BUREAU"

#: Child table, parent table and the key between them.
RELATIONS = [
    ("bureau", "application", APPLICANT),
    ("previous_application", "application", APPLICANT),
    ("pos_cash_balance", "application", APPLICANT),
    ("installments_payments", "application", APPLICANT),
    ("credit_card_balance", "application", APPLICANT),
    ("bureau_balance", "bureau", CREDIT),
    ("pos_cash_balance", "previous_application", LOAN),
    ("installments_payments", "previous_application", LOAN),
    ("credit_card_balance", "previous_application", LOAN),
]


def history_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan rows, repeated deliveries and parents without history, for every relation of the raw tables.

    Orphan rows are also written to a quarantine table per relation.
    """
    tables = load_histories(spark, folder)
    tables["application"] = load(spark, folder, "application_train").select(APPLICANT).unionByName(
        load(spark, folder, "application_test").select(APPLICANT))
    found = []
    for child, parent, key in RELATIONS:
        audit.orphans(tables[child], tables[parent], key).write.parquet(
            new_output_dir(spark, f"quarantine-{child}-{parent}"))
        found.append(audit.key_audit(tables[child], tables[parent], key).select(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "*"))
    repeats = [audit.repeated_rows(tables[child]).select(F.lit(child).alias("child_table"), "repeated_rows")
               for child in sorted({child for child, _, _ in RELATIONS})]
    return reduce(DataFrame.unionByName, found).join(reduce(DataFrame.unionByName, repeats), "child_table").select(
        "child_table", "parent_table", "child_rows", "repeated_rows", "orphan_rows", "orphan_keys", "childless_keys")


def missing_value_drift(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """Null-rate shift of raw columns and model features between training data and the scoring batch."""
    train, batch = load(spark, folder, "application_train"), load(spark, folder, "application_test")
    shared = [c for c in train.columns if c in batch.columns and c != APPLICANT]
    raw = audit.null_rate_shift(train, batch, shared, threshold)
    features = audit.null_rate_shift(feature_table(spark, folder), feature_table(spark, folder, "application_test"),
                                     curated.FEATURES, threshold)
    return raw.select(F.lit("raw").alias("level"), "*").unionByName(features.select(F.lit("feature").alias("level"), "*"))
