"""History features over a folder of raw tables: each job takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import (age_band, array_kurtosis, array_mean, array_median,
                                             array_var_pop, finite_or_null, flag, ieee_div,
                                             present_values, row_sum, safe_div)
from creditlens.operators import history
from creditlens.plans.profile_jobs import combine_applications
from creditlens.plans.tables import load

ID = "SK_ID_CURR"

# Monthly bureau statuses: 0 on time, 1-5 increasingly late, C closed, X unknown.
BUREAU_STATUSES = ["0", "1", "2", "3", "4", "5", "C", "X"]


def _applications(spark, folder) -> DataFrame:
    return combine_applications(load(spark, folder, "application_train"),
                                load(spark, folder, "application_test"))


def peer_income_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Income, credit, annuity and external-score statistics of each applicant's peer group."""
    return peer_income(_applications(spark, folder))


def peer_income(apps: DataFrame) -> DataFrame:
    """Statistics of the applications with the same organisation, education, occupation, age band and gender."""
    ext = present_values(["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"])
    rows = apps.select(
        ID, "ORGANIZATION_TYPE", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "CODE_GENDER",
        age_band("DAYS_BIRTH").alias("AGE_RANGE"),
        array_mean(ext).alias("EXT_SOURCES_MEAN"), "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY",
        safe_div("AMT_CREDIT", "AMT_ANNUITY").alias("CREDIT_TO_ANNUITY"))
    keys = ["ORGANIZATION_TYPE", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "AGE_RANGE", "CODE_GENDER"]
    stats = {
        "GROUP_EXT_SOURCES_STD": F.stddev_samp("EXT_SOURCES_MEAN"),
        "GROUP_INCOME_MEAN": F.avg("AMT_INCOME_TOTAL"),
        "GROUP_INCOME_STD": F.stddev_samp("AMT_INCOME_TOTAL"),
        "GROUP_CREDIT_TO_ANNUITY_MEAN": F.avg("CREDIT_TO_ANNUITY"),
        "GROUP_CREDIT_TO_ANNUITY_STD": F.stddev_samp("CREDIT_TO_ANNUITY"),
        "GROUP_CREDIT_MEAN": F.avg("AMT_CREDIT"),
        "GROUP_ANNUITY_MEAN": F.avg("AMT_ANNUITY"),
        "GROUP_ANNUITY_STD": F.stddev_samp("AMT_ANNUITY"),
    }
    out = history.peer_statistics(rows, keys, stats, {"GROUP_EXT_SOURCES_MEDIAN": "EXT_SOURCES_MEAN"})
    return out.select(ID, "GROUP_EXT_SOURCES_MEDIAN", *stats)


def income_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Median income of the applicant's organisation type."""
    apps = _applications(spark, folder).select(ID, "ORGANIZATION_TYPE", "AMT_INCOME_TOTAL")
    return history.peer_statistics(apps, ["ORGANIZATION_TYPE"], {},
                                   {"NEW_INC_BY_ORG": "AMT_INCOME_TOTAL"}).select(ID, "NEW_INC_BY_ORG")


def document_flag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row-wise document count and kurtosis, and statistics of the three external scores."""
    return load(spark, folder, "application_train").select(ID, *application_row_stats())


def application_row_stats() -> list[Column]:
    """Statistics across an application's document flags and external scores."""
    docs = [f"FLAG_DOCUMENT_{i}" for i in range(2, 22)]
    ext = present_values(["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"])
    return [
        row_sum(docs).cast("long").alias("DOCUMENT_COUNT"),
        array_kurtosis(present_values(docs)).alias("NEW_DOC_KURT"),
        F.array_min(ext).alias("EXT_SOURCES_MIN"), F.array_max(ext).alias("EXT_SOURCES_MAX"),
        array_mean(ext).alias("EXT_SOURCES_MEAN"), array_median(ext).alias("EXT_SOURCES_NANMEDIAN"),
        array_var_pop(ext).alias("EXT_SOURCES_VAR")]


def status_shares_per_credit(balance: DataFrame) -> DataFrame:
    """Share of each bureau credit's monthly rows in each status (NULL status only in the denominator)."""
    return balance.groupBy("SK_ID_BUREAU").agg(
        *[(F.count_if(F.col("STATUS") == s) / F.count(F.lit(1))).alias(f"s_{s}") for s in BUREAU_STATUSES])


def bureau_status_two_level(spark: SparkSession, folder: str) -> DataFrame:
    """Per-credit status shares averaged per applicant (a mean of shares, not a pooled share)."""
    per_credit = status_shares_per_credit(load(spark, folder, "bureau_balance"))
    owners = load(spark, folder, "bureau").select("SK_ID_BUREAU", ID).distinct()
    per_app = per_credit.join(owners, "SK_ID_BUREAU").groupBy(ID).agg(
        *[F.avg(f"s_{s}").alias(f"s_{s}") for s in BUREAU_STATUSES])
    long = per_app.select(ID, F.explode(F.array(*[
        F.struct(F.lit(s).alias("status"), F.col(f"s_{s}").alias("mean_share")) for s in BUREAU_STATUSES
    ])).alias("r"))
    return long.select(ID, "r.status", "r.mean_share")


def previous_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approved and refused earlier applications per applicant, zero-filled, with the refusal ratio."""
    prev = load(spark, folder, "previous_application")
    st = F.col("NAME_CONTRACT_STATUS")
    agg = prev.groupBy(ID).agg(F.count_if(st == "Approved").cast("long").alias("PREV_APPROVED_CNT"),
                               F.count_if(st == "Refused").cast("long").alias("PREV_REFUSED_CNT"))
    total = F.col("PREV_APPROVED_CNT") + F.col("PREV_REFUSED_CNT")
    return agg.filter(total > 0).select(ID, "PREV_APPROVED_CNT", "PREV_REFUSED_CNT",
                                        (F.col("PREV_REFUSED_CNT") / total).alias("PREV_REFUSED_RATIO"))


def recent_instalment_rollup(spark: SparkSession, folder: str, days: int = 365) -> DataFrame:
    """Count, lateness, amount and shortfall of the payments of the last ``days`` days."""
    inst = load(spark, folder, "installments_payments")
    recent = inst.filter(F.col("DAYS_ENTRY_PAYMENT") >= -days)
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return recent.groupBy(ID).agg(
        F.count(F.lit(1)).cast("long").alias("INS_1Y_COUNT"),
        F.avg(late).alias("INS_1Y_LATENESS_MEAN"), F.max(late).alias("INS_1Y_LATENESS_MAX"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("INS_1Y_AMT_PAYMENT_SUM"),
        F.avg(F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("INS_1Y_SHORTFALL_MEAN"))


def recent_loan_rollup(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Whole-history rollup of the cards reported in the last ``months`` months.

    Cards are reduced to one partial row each (count, sums, maximum, finite
    ratio sums and an infinity flag), the recent ones are kept, and the
    partial rows are combined per applicant, so no window runs over an
    applicant's whole history.
    """
    card = load(spark, folder, "credit_card_balance")
    use = ieee_div("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL")
    finite_use = finite_or_null(use)
    per_card = card.groupBy("SK_ID_PREV", ID).agg(
        F.max("MONTHS_BALANCE").alias("_last"), F.count(F.lit(1)).alias("_rows"),
        F.sum("AMT_BALANCE").alias("_bal_sum"), F.count("AMT_BALANCE").alias("_bal_n"),
        F.max("AMT_BALANCE").alias("_bal_max"),
        F.sum(finite_use).alias("_use_sum"), F.count(finite_use).alias("_use_n"),
        F.max((F.abs(use) == F.lit(float("inf"))).cast("int")).alias("_use_inf"))
    last_by_card = per_card.groupBy("SK_ID_PREV").agg(F.max("_last").alias("_card_last"))
    recent = per_card.join(last_by_card.filter(F.col("_card_last") >= -months), "SK_ID_PREV", "left_semi")
    agg = recent.groupBy(ID).agg(
        F.sum("_rows").cast("long").alias("CC_12M_ROWS"),
        (F.sum("_bal_sum") / F.sum("_bal_n")).alias("CC_12M_AMT_BALANCE_MEAN"),
        F.max("_bal_max").alias("CC_12M_AMT_BALANCE_MAX"),
        F.when(F.max("_use_inf") == 1, F.lit(None).cast("double"))
        .otherwise(F.sum("_use_sum") / F.sum("_use_n")).alias("CC_12M_LIMIT_USE_MEAN"))
    return agg


def payment_shape_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Median, interquartile range, skewness and excess kurtosis of each applicant's payments.

    Moments come from one aggregation; the quartiles from the bounded
    two-pass quantile operator, so an applicant holding a large share of all
    payments is never gathered into one task. All are null for an applicant without amounts.
    """
    from creditlens.operators.quantiles import exact_quantiles
    inst = load(spark, folder, "installments_payments").select(ID, "AMT_PAYMENT")
    x = F.col("AMT_PAYMENT")
    moments = inst.groupBy(ID).agg(F.skewness(x).alias("_skew"), F.kurtosis(x).alias("_kurt"),
                                   F.var_pop(x).alias("_m2"))
    paid = inst.filter(F.col("AMT_PAYMENT").isNotNull())
    q = exact_quantiles(paid, [ID], "AMT_PAYMENT", [0.25, 0.5, 0.75]).groupBy(ID).agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "_q1"), (0.5, "_q2"),
                                                                               (0.75, "_q3"))])
    return moments.join(q, ID, "left").select(ID, F.col("_q2").alias("PAY_MEDIAN"), (F.col("_q3") - F.col("_q1")).alias("PAY_IQR"),
                                      F.when(F.col("_m2") > 0, F.col("_skew")).alias("PAY_SKEW"),
                                      F.when(F.col("_m2") > 0, F.col("_kurt")).alias("PAY_KURT"))


def latest_bureau_values(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum overdue amount of the earliest and latest bureau credit with a value."""
    bureau = load(spark, folder, "bureau")
    return history.first_last_present(bureau, ID, "AMT_CREDIT_MAX_OVERDUE", ["DAYS_CREDIT", "SK_ID_BUREAU"],
                                      "BUREAU_FIRST_LOAN_MAX_OVERDUE", "BUREAU_LAST_LOAN_MAX_OVERDUE") \
        .select(ID, "BUREAU_FIRST_LOAN_MAX_OVERDUE", "BUREAU_LAST_LOAN_MAX_OVERDUE")


def last_three_loans_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Mean late months over each applicant's three most recent point-of-sale or cash loans."""
    return late_months_of_latest_loans(load(spark, folder, "pos_cash_balance"))


def late_months_of_latest_loans(pos: DataFrame) -> DataFrame:
    """Mean late months over the three loans of each applicant with the latest month."""
    loans = pos.groupBy(ID, "SK_ID_PREV").agg(F.count_if(F.col("SK_DPD") > 0).alias("late_months"),
                                              F.max("MONTHS_BALANCE").alias("last_month"))
    top = history.latest_rows(loans, ID, [F.col("last_month").desc(), F.col("SK_ID_PREV").desc()], 3)
    return top.groupBy(ID).agg(F.avg(F.col("late_months").cast("double")).alias("POS_LAST3_LATE_MONTHS_MEAN"),
                               F.count(F.lit(1)).cast("int").alias("POS_LAST3_LOANS"))


def _lateness(inst: DataFrame) -> DataFrame:
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return inst.withColumn("DPD", F.when(late <= 0, F.lit(0.0)).otherwise(late)) \
        .withColumn("PAID_OVER_AMOUNT", F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT"))


def instalment_dpd_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trend of days past due and overpayment over the latest 12, 24, 60 and 120 instalment rows."""
    return instalment_trends(load(spark, folder, "installments_payments"))


def instalment_trends(payments: DataFrame) -> DataFrame:
    """Slopes of lateness and overpayment over each applicant's latest instalment rows."""
    inst = _lateness(payments)
    order = [F.col(c).desc_nulls_last() for c in
             ["DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER",
              "AMT_PAYMENT", "AMT_INSTALMENT"]]
    return history.last_k_trends(inst.select(ID, "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "SK_ID_PREV",
                                             "NUM_INSTALMENT_NUMBER", "AMT_PAYMENT", "AMT_INSTALMENT",
                                             "DPD", "PAID_OVER_AMOUNT"),
                                 ID, order, ["DPD", "PAID_OVER_AMOUNT"], [12, 24, 60, 120])


def last_loan_instalment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lateness and overpayment on each applicant's most recently due loan."""
    return last_loan_stats(load(spark, folder, "installments_payments"))


def last_loan_stats(payments: DataFrame) -> DataFrame:
    """Thirteen statistics over all instalment rows of each applicant's most recently due loan.

    The last loan comes from one aggregation (``max_by``) and the statistics
    from a per-loan aggregation, both combined on the map side; the per-loan
    rows of the last loans are then kept with a semi-join of two small tables.
    """
    inst = _lateness(payments)
    inst = inst.withColumn("LATE_PAYMENT", flag(F.col("DPD") > 0)) \
        .withColumn("PAID_OVER", flag(F.col("PAID_OVER_AMOUNT") > 0))
    last = inst.groupBy(ID).agg(F.max_by("SK_ID_PREV", F.struct("DAYS_INSTALMENT", "SK_ID_PREV")).alias("SK_ID_PREV"))
    d, lp, po, pf = F.col("DPD"), F.col("LATE_PAYMENT"), F.col("PAID_OVER_AMOUNT"), F.col("PAID_OVER")
    per_loan = inst.groupBy(ID, "SK_ID_PREV").agg(
        F.coalesce(F.sum(d), F.lit(0.0)).alias("LAST_LOAN_DPD_sum"), F.avg(d).alias("LAST_LOAN_DPD_mean"),
        F.max(d).alias("LAST_LOAN_DPD_max"), F.stddev_samp(d).alias("LAST_LOAN_DPD_std"),
        F.count(lp).cast("long").alias("LAST_LOAN_LATE_PAYMENT_count"),
        F.avg(lp.cast("double")).alias("LAST_LOAN_LATE_PAYMENT_mean"),
        F.coalesce(F.sum(po), F.lit(0.0)).alias("LAST_LOAN_PAID_OVER_AMOUNT_sum"),
        F.avg(po).alias("LAST_LOAN_PAID_OVER_AMOUNT_mean"), F.max(po).alias("LAST_LOAN_PAID_OVER_AMOUNT_max"),
        F.min(po).alias("LAST_LOAN_PAID_OVER_AMOUNT_min"), F.stddev_samp(po).alias("LAST_LOAN_PAID_OVER_AMOUNT_std"),
        F.count(pf).cast("long").alias("LAST_LOAN_PAID_OVER_count"),
        F.avg(pf.cast("double")).alias("LAST_LOAN_PAID_OVER_mean"))
    return per_loan.join(last, [ID, "SK_ID_PREV"], "left_semi").drop("SK_ID_PREV")
