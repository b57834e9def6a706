"""The production feature recipe: 48 features per applicant.

Five history tables are each aggregated on their own key (partial
aggregation on the map side, so a heavy applicant costs one partial row per
map task rather than a hot reducer), and the rollups are left-joined to the
cleaned applications on ``SK_ID_CURR``. Division follows IEEE rules and every
non-finite value is turned into NULL after aggregation, so a single ``x/0``
term makes a mean missing while ``0/0`` terms are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import (NO_DATE, age_band, finite_or_null, flag,
                                             ieee_div, null_sentinel, ordinal, positive_part)
from creditlens.operators.clean import drop_sparse_rows

# Education levels in increasing order; the ordinal code is the position in this list.
EDUCATION_ORDER = ["Lower secondary", "Secondary / secondary special", "Incomplete higher",
                   "Higher education", "Academic degree"]

APPLICATION_FEATURES = [
    "AMT_ANNUITY", "DAYS_EMPLOYED", "DAYS_ID_PUBLISH", "REGION_RATING_CLIENT_W_CITY",
    "HOUR_APPR_PROCESS_START", "AGE_RANGE", "CREDIT_TO_ANNUITY_RATIO", "CREDIT_TO_GOODS_RATIO",
    "ANNUITY_TO_INCOME_RATIO", "INCOME_TO_EMPLOYED_RATIO", "INCOME_TO_BIRTH_RATIO",
    "NAME_EDUCATION_TYPE_CATed",
]
BUREAU_FEATURES = [
    "BURO_DAYS_CREDIT_MEAN", "BURO_CREDIT_ENDDATE_MAX", "BURO_AMT_CREDIT_MAX_OVERDUE_MEAN",
    "BURO_AMT_CREDIT_SUM_LIMIT_MEAN", "BURO_DEBT_PERCENTAGE_MEAN", "BURO_HAS_CREDIT_SUM",
    "BURO_HAS_CLOSED_SUM", "BURO_HAS_DELAYED_BADDEBT_MEAN",
]
PREVIOUS_FEATURES = [
    "PREV_CREDIT_TO_ANNUITY_RATIO_MEAN", "PREV_SIMPLE_INTERESTS_MEAN",
    "PREV_DOWN_PAYMENT_TO_CREDIT_MEAN", "PREV_DAYS_LAST_DUE_DIFF_MEAN",
    "PREV_YIELD_GROUP_HIGH_SUM", "PREV_HAS_REFUSED_SUM", "PREV_HAD_LATE_PAYMENTS_MEAN",
    "ACTIVE_REMAINING_DEBT_SUM", "ACTIVE_AMT_INSTALMENT_SUM", "REFUSED_APP_CREDIT_PERC_MEAN",
    "APPROVED_AMT_DOWN_PAYMENT_SUM", "REFUSED_DAYS_DECISION_MEAN",
]
POS_FEATURES = ["POS_SK_DPD_MEAN", "POS_SK_DPD_DEF_MEAN", "POS_COUNT"]
INSTALMENT_FEATURES = [
    "INSTAL_DPD_MEAN", "INSTAL_DBD_MEAN", "INSTAL_PAYMENT_PERC_MEAN", "INSTAL_PAYMENT_DIFF_MEAN",
    "INSTAL_AMT_PAYMENT_MEAN", "INSTAL_DAYS_ENTRY_PAYMENT_MEAN", "INSTAL_COUNT",
]
CARD_FEATURES = [
    "CC_MONTHS_BALANCE_MEAN", "CC_AMT_BALANCE_MEAN", "CC_CNT_DRAWINGS_CURRENT_MEAN",
    "CC_LIMIT_USE_MEAN", "CC_LATE_PAYMENT_MEAN", "CC_DRAWING_LIMIT_RATIO_MEAN",
]

# The model's input signature: the 48 production features in order.
FEATURES = (APPLICATION_FEATURES + BUREAU_FEATURES + PREVIOUS_FEATURES + POS_FEATURES
            + INSTALMENT_FEATURES + CARD_FEATURES)

ID, LABEL = "SK_ID_CURR", "TARGET"


def finite_mean(c) -> F.Column:
    """Mean that skips NULL terms; any infinite term makes it NULL."""
    return finite_or_null(F.avg(c))


def curated_application(app: DataFrame, nan_threshold: float = 0.4) -> DataFrame:
    """Clean the applications and derive the twelve applicant features.

    Rows whose share of NULL columns (over all columns minus one) reaches
    ``nan_threshold`` are dropped; ``DAYS_EMPLOYED = 365243`` (not employed)
    becomes NULL; ratios with a zero divisor become NULL. ``TARGET`` is kept
    when the table has it.
    """
    kept = drop_sparse_rows(app, threshold=nan_threshold)
    employed = null_sentinel("DAYS_EMPLOYED", NO_DATE)
    label = [F.col(LABEL).cast("int").alias(LABEL)] if LABEL in app.columns else \
        [F.lit(None).cast("int").alias(LABEL)]
    return kept.select(
        F.col(ID), *label,
        F.col("AMT_ANNUITY"),
        employed.alias("DAYS_EMPLOYED"),
        F.col("DAYS_ID_PUBLISH"),
        F.col("REGION_RATING_CLIENT_W_CITY").cast("int").alias("REGION_RATING_CLIENT_W_CITY"),
        F.col("HOUR_APPR_PROCESS_START").cast("int").alias("HOUR_APPR_PROCESS_START"),
        age_band("DAYS_BIRTH").alias("AGE_RANGE"),
        finite_or_null(ieee_div("AMT_CREDIT", "AMT_ANNUITY")).alias("CREDIT_TO_ANNUITY_RATIO"),
        finite_or_null(ieee_div("AMT_CREDIT", "AMT_GOODS_PRICE")).alias("CREDIT_TO_GOODS_RATIO"),
        finite_or_null(ieee_div("AMT_ANNUITY", "AMT_INCOME_TOTAL")).alias("ANNUITY_TO_INCOME_RATIO"),
        finite_or_null(ieee_div(F.col("AMT_INCOME_TOTAL"), employed)).alias("INCOME_TO_EMPLOYED_RATIO"),
        finite_or_null(ieee_div("AMT_INCOME_TOTAL", "DAYS_BIRTH")).alias("INCOME_TO_BIRTH_RATIO"),
        ordinal("NAME_EDUCATION_TYPE", EDUCATION_ORDER).alias("NAME_EDUCATION_TYPE_CATed"),
    )


def curated_bureau(bureau: DataFrame, nan_threshold: float = 0.4) -> DataFrame:
    """Eight bureau features per applicant, from one aggregation."""
    b = drop_sparse_rows(bureau, threshold=nan_threshold)
    active = F.col("CREDIT_ACTIVE")
    return b.groupBy(ID).agg(
        F.avg("DAYS_CREDIT").alias("BURO_DAYS_CREDIT_MEAN"),
        F.max(F.when(active == "Active", F.col("DAYS_CREDIT_ENDDATE")).otherwise(F.lit(0.0)))
        .alias("BURO_CREDIT_ENDDATE_MAX"),
        F.avg("AMT_CREDIT_MAX_OVERDUE").alias("BURO_AMT_CREDIT_MAX_OVERDUE_MEAN"),
        F.avg("AMT_CREDIT_SUM_LIMIT").alias("BURO_AMT_CREDIT_SUM_LIMIT_MEAN"),
        finite_mean(ieee_div("AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT")).alias("BURO_DEBT_PERCENTAGE_MEAN"),
        F.sum(flag(active == "Active")).cast("long").alias("BURO_HAS_CREDIT_SUM"),
        F.sum(flag(active == "Closed")).cast("long").alias("BURO_HAS_CLOSED_SUM"),
        F.avg(flag(active.isin("Sold", "Bad debt")).cast("double")).alias("BURO_HAS_DELAYED_BADDEBT_MEAN"),
    ).select(ID, *[finite_or_null(c).alias(c) if not c.endswith("_SUM") else F.col(c)
                   for c in BUREAU_FEATURES])


def curated_previous(prev: DataFrame, inst: DataFrame, nan_threshold: float = 0.3) -> DataFrame:
    """Twelve features from earlier applications and the payments made on them.

    Payments are first reduced to one row per loan (paid, due, any late
    payment), joined to the loans on ``SK_ID_PREV`` and then aggregated per
    applicant together with the segment sums (active, refused, approved) in
    a single conditional ``groupBy``.
    """
    p = drop_sparse_rows(prev, threshold=nan_threshold)
    i = drop_sparse_rows(inst, threshold=nan_threshold)
    status = F.col("NAME_CONTRACT_STATUS")
    p = p.filter(~status.isin("Canceled", "Unused offer") | status.isNull())

    per_loan = i.groupBy("SK_ID_PREV").agg(
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("_paid"),
        F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0)).alias("_due"),
        F.max(flag((F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")) > 0)).alias("_late"),
        F.lit(1).alias("_has_payments"),
    )
    loans = p.join(per_loan, "SK_ID_PREV", "left")
    approved = status == "Approved"
    refused = status == "Refused"
    is_active = approved & F.col("DAYS_LAST_DUE").eqNullSafe(F.lit(NO_DATE))
    with_pay = is_active & F.col("_has_payments").isNotNull()
    diff = null_sentinel("DAYS_LAST_DUE_1ST_VERSION") - null_sentinel("DAYS_LAST_DUE")
    interest = ieee_div(ieee_div(F.col("AMT_ANNUITY") * F.col("CNT_PAYMENT"), "AMT_CREDIT") - 1,
                        "CNT_PAYMENT")

    agg = loans.groupBy(ID).agg(
        finite_mean(ieee_div("AMT_CREDIT", "AMT_ANNUITY")).alias("PREV_CREDIT_TO_ANNUITY_RATIO_MEAN"),
        finite_mean(interest).alias("PREV_SIMPLE_INTERESTS_MEAN"),
        finite_mean(ieee_div("AMT_DOWN_PAYMENT", "AMT_CREDIT")).alias("PREV_DOWN_PAYMENT_TO_CREDIT_MEAN"),
        F.avg(diff).alias("PREV_DAYS_LAST_DUE_DIFF_MEAN"),
        F.sum(flag(F.col("NAME_YIELD_GROUP") == "high")).cast("long").alias("PREV_YIELD_GROUP_HIGH_SUM"),
        F.sum(flag(refused)).cast("long").alias("PREV_HAS_REFUSED_SUM"),
        F.avg(F.coalesce(F.col("_late"), F.lit(0)).cast("double")).alias("PREV_HAD_LATE_PAYMENTS_MEAN"),
        F.coalesce(F.sum(F.when(with_pay, F.col("AMT_CREDIT") - F.col("_paid"))), F.lit(0.0))
        .alias("ACTIVE_REMAINING_DEBT_SUM"),
        F.coalesce(F.sum(F.when(with_pay, F.col("_due"))), F.lit(0.0)).alias("ACTIVE_AMT_INSTALMENT_SUM"),
        F.avg(F.when(refused, ieee_div("AMT_APPLICATION", "AMT_CREDIT"))).alias("_refused_perc"),
        F.count_if(refused).alias("_n_refused"),
        F.sum(F.when(approved, F.col("AMT_DOWN_PAYMENT"))).alias("_approved_dp"),
        F.count_if(approved).alias("_n_approved"),
    )
    return agg.select(
        ID,
        *[finite_or_null(c).alias(c) if not c.endswith("_SUM") or c.startswith("ACTIVE_") else F.col(c)
          for c in PREVIOUS_FEATURES[:9]],
        F.when(F.col("_n_refused") == 0, F.lit(0.0)).otherwise(finite_or_null("_refused_perc"))
        .alias("REFUSED_APP_CREDIT_PERC_MEAN"),
        F.when(F.col("_n_approved") > 0, F.coalesce(finite_or_null("_approved_dp"), F.lit(0.0)))
        .alias("APPROVED_AMT_DOWN_PAYMENT_SUM"),
        F.when(F.col("_n_refused") == 0, F.lit(0.0)).otherwise(F.lit(None).cast("double"))
        .alias("REFUSED_DAYS_DECISION_MEAN"),
    )


def curated_pos(pos: DataFrame) -> DataFrame:
    """Mean days past due, mean defaulted days past due and monthly row count per applicant."""
    return pos.groupBy(ID).agg(
        F.avg(F.col("SK_DPD").cast("double")).alias("POS_SK_DPD_MEAN"),
        F.avg(F.col("SK_DPD_DEF").cast("double")).alias("POS_SK_DPD_DEF_MEAN"),
        F.count(F.lit(1)).cast("long").alias("POS_COUNT"),
    )


def instalment_terms(inst: DataFrame) -> DataFrame:
    """Per-payment terms of the instalment features (days late and early, paid share, shortfall)."""
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return inst.select(
        F.col(ID),
        positive_part(late).alias("DPD"),
        positive_part(-late).alias("DBD"),
        ieee_div("AMT_PAYMENT", "AMT_INSTALMENT").alias("PAYMENT_PERC"),
        (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("PAYMENT_DIFF"),
        F.col("AMT_PAYMENT"), F.col("DAYS_ENTRY_PAYMENT"),
    )


def curated_installments(inst: DataFrame) -> DataFrame:
    """Seven instalment features per applicant, from one aggregation."""
    t = instalment_terms(inst)
    return t.groupBy(ID).agg(
        F.avg("DPD").alias("INSTAL_DPD_MEAN"),
        F.avg("DBD").alias("INSTAL_DBD_MEAN"),
        finite_mean("PAYMENT_PERC").alias("INSTAL_PAYMENT_PERC_MEAN"),
        F.avg("PAYMENT_DIFF").alias("INSTAL_PAYMENT_DIFF_MEAN"),
        F.avg("AMT_PAYMENT").alias("INSTAL_AMT_PAYMENT_MEAN"),
        F.avg("DAYS_ENTRY_PAYMENT").alias("INSTAL_DAYS_ENTRY_PAYMENT_MEAN"),
        F.count(F.lit(1)).cast("long").alias("INSTAL_COUNT"),
    )


def curated_card(card: DataFrame) -> DataFrame:
    """Six card features per applicant, from one aggregation."""
    limit = F.col("AMT_CREDIT_LIMIT_ACTUAL")
    return card.groupBy(ID).agg(
        F.avg(F.col("MONTHS_BALANCE").cast("double")).alias("CC_MONTHS_BALANCE_MEAN"),
        F.avg("AMT_BALANCE").alias("CC_AMT_BALANCE_MEAN"),
        F.avg(F.col("CNT_DRAWINGS_CURRENT").cast("double")).alias("CC_CNT_DRAWINGS_CURRENT_MEAN"),
        finite_mean(ieee_div("AMT_BALANCE", limit)).alias("CC_LIMIT_USE_MEAN"),
        F.avg(flag(F.col("SK_DPD") > 0).cast("double")).alias("CC_LATE_PAYMENT_MEAN"),
        finite_mean(ieee_div("AMT_DRAWINGS_ATM_CURRENT", limit)).alias("CC_DRAWING_LIMIT_RATIO_MEAN"),
    )


def history_rollups(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """The five per-applicant history rollups of the production recipe."""
    return [
        curated_bureau(tables["bureau"]),
        curated_previous(tables["previous_application"], tables["installments_payments"]),
        curated_pos(tables["pos_cash_balance"]),
        curated_installments(tables["installments_payments"]),
        curated_card(tables["credit_card_balance"]),
    ]


def curated_features(app: DataFrame, tables: dict[str, DataFrame],
                     nan_threshold: float = 0.4) -> DataFrame:
    """Id, label and the 48 production features, in signature order.

    The cleaned applications are left-joined to each rollup on
    ``SK_ID_CURR``; an applicant without history gets NULL in all of that
    rollup's columns, counts included. History rows of applicants outside
    ``app`` are aggregated but drop out at the join; Catalyst cannot push the
    application keys into the rollups, so each rollup is one full
    partial-then-final aggregation of its table.
    """
    out = curated_application(app, nan_threshold)
    for rollup in history_rollups(tables):
        out = out.join(rollup, ID, "left")
    return out.select(ID, LABEL, *FEATURES)
