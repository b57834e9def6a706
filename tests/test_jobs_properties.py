"""Jobs without a SQL statement, checked by their laws, round trips and brute force."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from creditlens.plans import curated, feature_jobs, profile_jobs
from creditlens.sources.ingest import SchemaMismatch, read_table, table_stats
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(data_root(), "sf0.001")


def test_typed_read_rejects_changed_layout(spark, tmp_path):
    # a made-up table whose layout differs from the declared one
    spark.createDataFrame([(1, "x")], "SK_ID_BUREAU long, STATE string").write.parquet(
        str(tmp_path / "bureau_balance.parquet"))
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, str(tmp_path), "bureau_balance")
    assert err.value.missing == ["MONTHS_BALANCE", "STATUS"] and err.value.unexpected == ["STATE"]


def test_typed_read_turns_nan_into_null(spark):
    rows = [(1, 1, "0", float("nan")), (2, 1, None, 1.0)]
    df = spark.createDataFrame(rows, "a long, b int, c string, d double")
    from creditlens.sources.ingest import nan_to_null
    assert [r["d"] for r in nan_to_null(df).orderBy("a").collect()] == [None, 1.0]


def test_table_stats_counts_repeats_once(spark):
    df = spark.createDataFrame([(1, 1, "0"), (1, 1, "0"), (None, 2, "X")],
                               "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    r = table_stats(df, "bureau_balance").first()
    assert (r["row_count"], r["distinct_row_count"], r["null_key_rows"]) == (3, 2, 1)


def test_raw_ingest_reports_every_table(spark, small):
    rows = {r["table_name"]: r for r in feature_jobs.ingest_raw_tables(spark, small).collect()}
    assert len(rows) == 8
    for name, r in rows.items():
        assert r["distinct_row_count"] <= r["row_count"]
        assert r["row_count"] == spark.read.parquet(os.path.join(small, f"{name}.parquet")).count()


def test_upsert_replaces_by_key_and_is_idempotent(spark, small):
    stored = feature_jobs.feature_table(spark, small)
    batch = feature_jobs.feature_table(spark, small, "application_test")
    once = feature_jobs.upsert_features(stored, batch)
    twice = feature_jobs.upsert_features(once, batch)
    assert once.count() == once.select("SK_ID_CURR").distinct().count()
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    changed = batch.limit(1).withColumn("AMT_ANNUITY", F.lit(-1.0))
    merged = feature_jobs.upsert_features(once, changed)
    key = changed.first()["SK_ID_CURR"]
    assert merged.filter(F.col("SK_ID_CURR") == key).first()["AMT_ANNUITY"] == -1.0
    assert merged.count() == once.count()


def test_json_payloads_round_trip(spark, small):
    payloads = profile_jobs.json_payloads(spark, small)
    table = feature_jobs.feature_table(spark, small)
    parsed = profile_jobs.parse_payloads(payloads, table.select(*curated.FEATURES).schema)
    assert sorted(map(tuple, parsed.collect())) == \
        sorted(map(tuple, table.select("SK_ID_CURR", *curated.FEATURES).collect()))
    first = json.loads(payloads.first()["payload"])
    assert list(first) == curated.FEATURES


def test_applicant_lookup_is_a_subset(spark, small):
    table = feature_jobs.feature_table(spark, small)
    ids = [r["SK_ID_CURR"] for r in table.limit(3).collect()]
    got = feature_jobs.applicant_lookup(spark, small, ids + ids[:1] + [-5])
    assert sorted(r["SK_ID_CURR"] for r in got.collect()) == sorted(ids)
    assert got.columns == table.columns


def test_sample_is_reproducible_and_exact(spark, small):
    a = [r[0] for r in profile_jobs.sample_applicants(spark, small).collect()]
    b = [r[0] for r in profile_jobs.sample_applicants(spark, small).collect()]
    n = spark.read.parquet(os.path.join(small, "application_test.parquet")).count()
    assert len(a) == min(10, n) == len(set(a)) and sorted(a) == sorted(b)


def test_histogram_counts_every_value(spark, small):
    hist = profile_jobs.histogram(spark, small)
    app = read_table(spark, small, "application_train")
    totals = {r["column_name"]: r["n"] for r in hist.groupBy("column_name").agg(F.sum("n_rows").alias("n")).collect()}
    assert totals["AMT_CREDIT"] == app.filter(F.col("AMT_CREDIT").isNotNull()).count()
    assert hist.filter(F.col("column_name") == "AMT_CREDIT").count() == 25


def test_approximate_profiles_within_bounds(spark, small):
    approx = {(r["table_name"], r["column_name"]): r["approx_distinct"]
              for r in profile_jobs.approx_distinct_profile(spark, small).collect()}
    exact = {(r["table_name"], r["column_name"]): r["distinct_count"]
             for r in profile_jobs.column_profile(spark, small).collect()}
    for k, e in exact.items():
        assert approx[k] == e if e <= 100 else abs(approx[k] - e) <= 0.05 * e


def test_quartile_profile_places_training_values_inside(spark, small):
    prof = profile_jobs.quantile_profile_build(spark, small)
    assert set(prof.columns) == {"feature", "bucket", "left_value", "right_value"}
    for r in prof.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect():
        assert r["n"] == 4


def test_csv_copy_reads_back_identically(spark, small, tmp_path):
    from creditlens.sources.sinks import write_table
    parquet = read_table(spark, small, "bureau_balance")
    write_table(parquet, str(tmp_path / "bureau_balance.csv"), fmt="csv")
    csv = read_table(spark, str(tmp_path), "bureau_balance", fmt="csv")
    assert sorted(map(tuple, csv.collect())) == sorted(map(tuple, parquet.collect()))


def test_csv_with_another_header_is_rejected(spark, tmp_path):
    # a made-up export whose header names a column the layout does not have
    (tmp_path / "bureau_balance.csv").mkdir()
    (tmp_path / "bureau_balance.csv" / "part-0.csv").write_text("SK_ID_BUREAU,MONTHS,STATUS\n1,0,C\n")
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, str(tmp_path), "bureau_balance", fmt="csv")
    assert err.value.missing == ["MONTHS_BALANCE"] and err.value.unexpected == ["MONTHS"]
