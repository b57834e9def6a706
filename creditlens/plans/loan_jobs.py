"""Jobs on the lender's own earlier loans: how they aged, and what they teach about new applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import flag
from creditlens.plans.tables import load, stored_table

ID, LOAN = "SK_ID_CURR", "SK_ID_PREV"
SERIOUS_DAYS = 120


def loan_vintage_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loans ever late and ever seriously late, by year of decision and month on book."""
    return vintage_curves(load(spark, folder, "previous_application"), load(spark, folder, "pos_cash_balance"))


def vintage_curves(applications: DataFrame, months: DataFrame) -> DataFrame:
    """Curves of the loans in ``applications`` that have balance ``months``.

    A loan counts in every month up to its last one, also where a month was not reported;
    months that no loan of a vintage reported are left out. Each loan becomes one row with
    its first late months, so the work per loan is bounded by its length.
    """
    month, late = F.col("MONTHS_BALANCE"), F.col("SK_DPD")
    loans = months.groupBy(LOAN).agg(
        F.min(month).alias("first"), F.max(month).alias("last"), F.collect_set(month).alias("reported"),
        F.min(F.when(late > 0, month)).alias("late"), F.min(F.when(late >= SERIOUS_DAYS, month)).alias("serious"))
    loans = loans.join(applications.select(
        LOAN, F.floor(-F.col("DAYS_DECISION") / 365).cast("int").alias("vintage_years_ago")), LOAN)
    aged = loans.select("*", F.explode(F.sequence("first", "last")).alias("month"))
    curves = aged.groupBy("vintage_years_ago", (F.col("month") - F.col("first")).cast("int").alias("month_on_book")).agg(
        F.count(F.lit(1)).alias("loans_observed"),
        F.avg(flag(F.col("late") <= F.col("month"))).alias("ever_late_share"),
        F.avg(flag(F.col("serious") <= F.col("month"))).alias("ever_late_120_share"),
        F.max(F.array_contains("reported", F.col("month"))).alias("seen"))
    return curves.filter("seen").drop("seen")


def earlier_loan_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return labelled examples from approved earlier loans, one row per loan with instalments."""
    return stored_table(spark, (folder, "earlier-loans"), lambda: earlier_loans(
        load(spark, folder, "previous_application"), load(spark, folder, "installments_payments"),
        load(spark, folder, "bureau")), "earlier-loans")


def earlier_loans(applications: DataFrame, payments: DataFrame, bureau: DataFrame) -> DataFrame:
    """Approved loans, whether they went seriously late, and what was known strictly before their decision day.

    The events of an applicant are summed per day before they are accumulated, so the
    ordered rows of one applicant are bounded by the days of history. Payments on the loan
    itself are no prior knowledge; they are taken off again.
    """
    loans = applications.filter(F.col("NAME_CONTRACT_STATUS") == "Approved").select(
        LOAN, ID, F.col("DAYS_DECISION").cast("double").alias("DAYS_DECISION"))
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    days_late = F.greatest(late, F.lit(0.0))
    before = (F.col("DAYS_ENTRY_PAYMENT") < F.col("_decided")) & (F.col(ID) == F.col("_owner"))
    own = payments.join(loans.select(LOAN, F.col(ID).alias("_owner"), F.col("DAYS_DECISION").alias("_decided")), LOAN) \
        .groupBy(LOAN).agg(F.max(flag(late >= SERIOUS_DAYS)).alias("label"), F.count_if(before).alias("own_payments"),
                           F.coalesce(F.sum(F.when(before, days_late)), F.lit(0.0)).alias("own_days_late"))

    measures = ["applications", "refusals", "credits", "credit_sum", "payments", "days_late"]

    def events(table: DataFrame, day: str, **values) -> DataFrame:
        return table.select(ID, F.col(day).cast("double").alias("day"),
                            *[F.coalesce(values.get(m, F.lit(0)), F.lit(0)).cast("double").alias(m) for m in measures])

    one = F.lit(1)
    daily = events(applications, "DAYS_DECISION", applications=one,
                   refusals=flag(F.col("NAME_CONTRACT_STATUS") == "Refused")) \
        .unionByName(events(bureau, "DAYS_CREDIT", credits=one, credit_sum=F.col("AMT_CREDIT_SUM"))) \
        .unionByName(events(payments, "DAYS_ENTRY_PAYMENT", payments=one, days_late=days_late)) \
        .filter("day is not null").groupBy(ID, "day").agg(*[F.sum(m).alias(m) for m in measures])
    earlier = Window.partitionBy(ID).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = daily.select(ID, F.col("day").alias("DAYS_DECISION"),
                         *[F.coalesce(F.sum(m).over(earlier), F.lit(0.0)).alias(m) for m in measures])
    n = F.col("payments") - F.col("own_payments")
    return loans.join(own, LOAN).join(known, [ID, "DAYS_DECISION"]).select(
        LOAN, ID, "DAYS_DECISION", F.col("label").cast("int").alias("label"),
        F.col("applications").cast("long").alias("prior_applications"),
        F.col("refusals").cast("long").alias("prior_refusals"), F.col("credits").cast("long").alias("prior_credits"),
        F.col("credit_sum").alias("prior_credit_sum"), n.cast("long").alias("prior_payments"),
        F.when(n > 0, (F.col("days_late") - F.col("own_days_late")) / n).alias("prior_dpd_mean"))
