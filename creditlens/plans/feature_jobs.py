"""Feature jobs over a folder of raw tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.plans import curated
from creditlens.plans.tables import load, load_histories, stored_table
from creditlens.session import new_output_dir
from creditlens.sources.ingest import raw_ingest


def ingest_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the eight raw tables, write typed copies and report their row counts."""
    return raw_ingest(spark, folder, new_output_dir(spark, "typed"))


def curated_application(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve production applicant features of the training applications (sparse rows dropped)."""
    return curated.curated_application(load(spark, folder, "application_train"))


def curated_bureau(spark: SparkSession, folder: str) -> DataFrame:
    """Eight production bureau features per applicant."""
    return curated.curated_bureau(load(spark, folder, "bureau"))


def curated_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve production features from earlier applications and their payments."""
    return curated.curated_previous(load(spark, folder, "previous_application"),
                                    load(spark, folder, "installments_payments"))


def curated_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Three production point-of-sale and cash loan features per applicant."""
    return curated.curated_pos(load(spark, folder, "pos_cash_balance"))


def curated_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Seven production instalment features per applicant."""
    return curated.curated_installments(load(spark, folder, "installments_payments"))


def curated_card(spark: SparkSession, folder: str) -> DataFrame:
    """Six production card features per applicant."""
    return curated.curated_card(load(spark, folder, "credit_card_balance"))


def build_curated_features(spark: SparkSession, folder: str, table: str = "application_train"
                           ) -> DataFrame:
    """The 48-feature rows of one application table, not yet written."""
    return curated.curated_features(load(spark, folder, table), load_histories(spark, folder))


def feature_table(spark: SparkSession, folder: str, table: str = "application_train") -> DataFrame:
    """The production feature table, written once to the shared folder and read back."""
    return stored_table(spark, (folder, "curated_features", table),
                        lambda: build_curated_features(spark, folder, table),
                        f"features-{table}")


def curated_features(spark: SparkSession, folder: str) -> DataFrame:
    """Production feature job: write the feature table of the training applications."""
    return feature_table(spark, folder, "application_train")


def upsert_features(stored: DataFrame, batch: DataFrame, key: str = curated.ID) -> DataFrame:
    """Merge a batch into a stored table by key: batch rows replace stored rows with the same key.

    A left-anti join keeps the stored rows the batch does not touch and the
    batch (one row per key) is appended; applying the same batch twice gives
    the same table.
    """
    batch = batch.dropDuplicates([key])
    untouched = stored.join(batch.select(key), key, "left_anti")
    return untouched.unionByName(batch.select(*stored.columns))


def feature_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the featured scoring batch into the stored training feature table, twice."""
    stored = feature_table(spark, folder, "application_train")
    batch = feature_table(spark, folder, "application_test")
    once = upsert_features(stored, batch)
    path = new_output_dir(spark, "feature-store")
    once.write.parquet(path)
    twice = upsert_features(spark.read.parquet(path), batch)
    return twice.select(*stored.columns)


def applicant_lookup(spark: SparkSession, folder: str, ids: list[int] | None = None) -> DataFrame:
    """Stored feature rows of the requested applicant ids (repeats and unknown ids allowed).

    Without an explicit request, the request holds every stored id twice,
    the scoring applicants' ids and their negations (both unknown to the
    table), so the lookup runs over the whole table.
    """
    table = feature_table(spark, folder)
    if ids is not None:
        request = spark.createDataFrame([(int(i),) for i in ids], f"{curated.ID} long")
    else:
        test_ids = load(spark, folder, "application_test").select(curated.ID)
        train_ids = table.select(curated.ID)
        request = test_ids.unionByName(train_ids).unionByName(train_ids) \
            .unionByName(test_ids.select((F.col(curated.ID) * -1 - 1).alias(curated.ID)))
    return table.join(request.distinct(), curated.ID, "left_semi")
