"""Structured Streaming jobs over history and application files arriving in a folder.

Each job reads Parquet files as they land, keeps its per-key state in
Spark's checkpointed state store, and writes changed keys through the
idempotent batch sink, so it can be stopped and restarted from its
checkpoint at any point without losing or double-counting a row. Jobs run
with ``availableNow`` triggers: everything present is processed, split into
micro-batches of ``files_per_batch`` files, and the query stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import finite_or_null
from creditlens.plans import curated
from creditlens.sources.ingest import nan_to_null
from creditlens.sources.schemas import APPLICATION_TEST, CREDIT_CARD_BALANCE, INSTALLMENTS_PAYMENTS
from creditlens.streaming.sinks import batch_writer, read_latest

ID = curated.ID
INF = float("inf")


def _source(spark: SparkSession, source_dir: str, schema, files_per_batch: int) -> DataFrame:
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return nan_to_null(stream)


def _run(query_df: DataFrame, checkpoint_dir: str, output_dir: str, mode: str) -> None:
    q = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir)
         .foreachBatch(batch_writer(output_dir)).trigger(availableNow=True).start())
    q.awaitTermination()


def instalment_state(stream: DataFrame) -> DataFrame:
    """Running sums per applicant from which the seven instalment features follow."""
    t = curated.instalment_terms(stream)
    perc = F.col("PAYMENT_PERC")
    finite_perc = finite_or_null(perc)
    return t.groupBy(ID).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("DPD").alias("dpd_s"), F.count("DPD").alias("dpd_n"),
        F.sum("DBD").alias("dbd_s"), F.count("DBD").alias("dbd_n"),
        F.sum(finite_perc).alias("perc_s"), F.count(finite_perc).alias("perc_n"),
        F.max((F.abs(perc) == F.lit(INF)).cast("int")).alias("perc_inf"),
        F.sum("PAYMENT_DIFF").alias("diff_s"), F.count("PAYMENT_DIFF").alias("diff_n"),
        F.sum("AMT_PAYMENT").alias("pay_s"), F.count("AMT_PAYMENT").alias("pay_n"),
        F.sum("DAYS_ENTRY_PAYMENT").alias("day_s"), F.count("DAYS_ENTRY_PAYMENT").alias("day_n"))


def instalment_features_from_state(state: DataFrame) -> DataFrame:
    def mean(s, n):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))
    return state.select(
        ID, mean("dpd_s", "dpd_n").alias("INSTAL_DPD_MEAN"), mean("dbd_s", "dbd_n").alias("INSTAL_DBD_MEAN"),
        F.when(F.col("perc_inf") == 1, F.lit(None).cast("double")).otherwise(mean("perc_s", "perc_n"))
        .alias("INSTAL_PAYMENT_PERC_MEAN"),
        mean("diff_s", "diff_n").alias("INSTAL_PAYMENT_DIFF_MEAN"), mean("pay_s", "pay_n").alias("INSTAL_AMT_PAYMENT_MEAN"),
        mean("day_s", "day_n").alias("INSTAL_DAYS_ENTRY_PAYMENT_MEAN"), F.col("n").cast("long").alias("INSTAL_COUNT"))


def run_instalment_features(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                            files_per_batch: int = 1) -> None:
    """Process every payment file present; updated applicants are written per micro-batch."""
    state = instalment_state(_source(spark, source_dir, INSTALLMENTS_PAYMENTS, files_per_batch))
    _run(instalment_features_from_state(state), checkpoint_dir, output_dir, "update")


def instalment_features_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_latest(spark, output_dir, [ID]).select(ID, *curated.INSTALMENT_FEATURES)


CARD_COLUMNS = ["SK_ID_CURR", "MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "SK_DPD"]


def run_card_latest(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                    files_per_batch: int = 1) -> None:
    """Keep each card's latest month; an older month arriving late never replaces a newer one."""
    stream = _source(spark, source_dir, CREDIT_CARD_BALANCE, files_per_batch)
    latest = stream.groupBy("SK_ID_PREV").agg(F.max(F.struct(
        F.col("MONTHS_BALANCE"), F.col("SK_ID_CURR"), F.col("AMT_BALANCE"), F.col("AMT_CREDIT_LIMIT_ACTUAL"),
        F.col("SK_DPD"))).alias("r"))
    _run(latest.select("SK_ID_PREV", *[F.col(f"r.{c}").alias(c) for c in CARD_COLUMNS]),
         checkpoint_dir, output_dir, "update")


def card_latest_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_latest(spark, output_dir, ["SK_ID_PREV"]).select("SK_ID_PREV", *CARD_COLUMNS)


def run_application_scoring(spark: SparkSession, source_dir: str, histories: dict[str, DataFrame], model,
                            checkpoint_dir: str, output_dir: str, files_per_batch: int = 1) -> None:
    """Feature and score applications as they arrive; a repeated application yields one decision.

    Applications are deduplicated on their key in checkpointed state,
    featured exactly as the batch recipe does (the history rollups are
    static tables joined to the stream) and scored with the saved pipeline.
    """
    apps = _source(spark, source_dir, APPLICATION_TEST, files_per_batch).dropDuplicates([ID])
    features = curated.curated_application(apps)
    for rollup in curated.history_rollups(histories):
        features = features.join(rollup.persist(), ID, "left")
    features = features.select(ID, curated.LABEL, *curated.FEATURES)
    scored = model.transform(features)
    from pyspark.ml.functions import vector_to_array
    p = vector_to_array("probability")[1]
    out = scored.select(ID, p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))
    _run(out, checkpoint_dir, output_dir, "append")


def decisions_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_latest(spark, output_dir, [ID]).select(ID, "probability", "prediction")

