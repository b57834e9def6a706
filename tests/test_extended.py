"""Histories of the extended and simple recipes against direct SQL, one feature for each kind of rule."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from creditlens.functions.arithmetic import array_kurtosis

#: Division by zero is infinite with the sign of the dividend, and 0/0 is missing.
RATIO = """CREATE OR REPLACE MACRO ratio(a, b) AS CASE WHEN b <> 0 THEN a / b WHEN b = 0 AND a > 0 THEN 'inf'::DOUBLE
                                          WHEN b = 0 AND a < 0 THEN '-inf'::DOUBLE END;"""

BUREAU_SQL = RATIO + """
WITH months AS (SELECT SK_ID_BUREAU, count(*) AS size, avg((STATUS = 'C')::INT) AS c,
                       avg((STATUS IN ('1', '2', '3', '4', '5'))::INT) AS late
                FROM bureau_balance GROUP BY 1),
credits AS (SELECT *, AMT_CREDIT_SUM - AMT_CREDIT_SUM_DEBT AS gap FROM bureau LEFT JOIN months USING (SK_ID_BUREAU)),
peers AS (SELECT size, avg(gap) AS peer_gap FROM credits WHERE size IS NOT NULL GROUP BY 1),
c AS (SELECT * FROM credits LEFT JOIN peers USING (size))
SELECT SK_ID_CURR,
       avg(peer_gap) AS BUREAU_LL_DEBT_CREDIT_DIFF_MEAN, avg(c) AS BUREAU_STATUS_C_MEAN,
       avg(late) FILTER (CREDIT_ACTIVE = 'Closed') AS BUREAU_CLOSED_STATUS_12345_MEAN,
       avg((CREDIT_TYPE IS NOT DISTINCT FROM 'Credit card')::INT) AS "BUREAU_CREDIT_TYPE_Credit card_MEAN",
       avg(DAYS_CREDIT_ENDDATE - DAYS_ENDDATE_FACT) FILTER (CREDIT_TYPE = 'Credit card') AS BUREAU_CREDIT_ENDDATE_DIF_MEAN,
       avg(ratio(AMT_CREDIT_SUM, AMT_CREDIT_SUM_DEBT)) AS BUREAU_DEBT_PERCENTAGE_MEAN,
       nullif(count(*) FILTER (DAYS_CREDIT >= -360), 0) AS BUREAU_LAST12M_SK_ID_BUREAU_COUNT,
       ratio(coalesce(sum(AMT_CREDIT_SUM_DEBT), 0), coalesce(sum(AMT_CREDIT_SUM), 0)) AS BUREAU_DEBT_OVER_CREDIT
FROM c GROUP BY 1"""

PREVIOUS_SQL = RATIO + """
WITH paid AS (SELECT SK_ID_PREV, coalesce(sum(AMT_PAYMENT), 0) AS paid, coalesce(sum(AMT_INSTALMENT), 0) AS due,
                     bool_or(DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS late FROM installments_payments GROUP BY 1),
p AS (SELECT *, NAME_CONTRACT_STATUS = 'Approved' AND DAYS_LAST_DUE = 365243 AS active
      FROM previous_application LEFT JOIN paid USING (SK_ID_PREV))
SELECT SK_ID_CURR,
       max(nullif(DAYS_TERMINATION, 365243)) AS PREV_DAYS_TERMINATION_MAX,
       avg(ratio(ratio(AMT_ANNUITY * CNT_PAYMENT, AMT_CREDIT) - 1, CNT_PAYMENT)) AS PREV_SIMPLE_INTERESTS_MEAN,
       sum(due - paid) FILTER (late) AS PREV_LATE_INSTALMENT_PAYMENT_DIFF_SUM,
       avg(AMT_CREDIT - paid) FILTER (NAME_CONTRACT_STATUS = 'Approved') AS APPROVED_REMAINING_DEBT_MEAN,
       max(AMT_CREDIT) FILTER (DAYS_DECISION >= -720) AS PREV_LAST24M_AMT_CREDIT_MAX,
       max(AMT_CREDIT) FILTER (NAME_CONTRACT_TYPE = 'Cash loans') AS PREV_Cash_AMT_CREDIT_MAX,
       ratio(coalesce(sum(paid) FILTER (active), 0), sum(AMT_CREDIT) FILTER (active)) AS TOTAL_REPAYMENT_RATIO
FROM p GROUP BY 1"""

POS_SQL = RATIO + """
WITH loans AS (
  SELECT SK_ID_CURR, SK_ID_PREV, avg((NAME_CONTRACT_STATUS = 'Completed')::INT) AS done,
         first(CNT_INSTALMENT ORDER BY MONTHS_BALANCE, CNT_INSTALMENT DESC) FILTER (CNT_INSTALMENT IS NOT NULL) AS planned,
         last(CNT_INSTALMENT ORDER BY MONTHS_BALANCE, CNT_INSTALMENT) FILTER (CNT_INSTALMENT IS NOT NULL) AS final,
         last(CNT_INSTALMENT_FUTURE ORDER BY MONTHS_BALANCE, CNT_INSTALMENT_FUTURE)
           FILTER (CNT_INSTALMENT_FUTURE IS NOT NULL) AS remaining
  FROM pos_cash_balance GROUP BY 1, 2),
per_loan AS (
  SELECT SK_ID_CURR, sum(done) AS POS_LOAN_COMPLETED_MEAN,
         sum(coalesce(done > 0 AND planned > final, false)::INT) AS POS_COMPLETED_BEFORE_MEAN,
         coalesce(sum(remaining), 0) AS POS_REMAINING_INSTALMENTS,
         coalesce(sum(ratio(remaining, final)), 0) AS POS_REMAINING_INSTALMENTS_RATIO FROM loans GROUP BY 1),
rows AS (SELECT SK_ID_CURR, avg((SK_DPD > 0)::INT) AS POS_LATE_PAYMENT_MEAN,
                avg((NAME_CONTRACT_STATUS = 'Signed')::INT) AS POS_NAME_CONTRACT_STATUS_Signed_MEAN
         FROM pos_cash_balance GROUP BY 1)
SELECT * FROM per_loan JOIN rows USING (SK_ID_CURR)"""

INSTALMENTS_SQL = RATIO + """
WITH i AS (
  SELECT *, coalesce(sum(AMT_PAYMENT) OVER (PARTITION BY SK_ID_PREV, NUM_INSTALMENT_NUMBER), 0) AS paid,
         max(DAYS_INSTALMENT) OVER (PARTITION BY SK_ID_PREV) AS last_due, DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS late
  FROM installments_payments)
SELECT SK_ID_CURR, max(AMT_INSTALMENT - paid) AS INS_PAYMENT_DIFFERENCE_MAX,
       avg(ratio(AMT_INSTALMENT, paid)) AS INS_PAYMENT_RATIO_MEAN,
       avg(CASE WHEN late IS NOT NULL THEN greatest(-late, 0) END) AS INS_DBD_MEAN,
       avg(coalesce(late >= 7, false)::INT) FILTER (last_due >= -1080) AS INS_36M_DPD_7_MEAN,
       avg(CASE WHEN late > 0 THEN ratio(AMT_PAYMENT, AMT_INSTALMENT) ELSE 0 END) FILTER (last_due >= -1800)
         AS INS_60M_LATE_PAYMENT_RATIO_MEAN,
       sum(coalesce(late > 0 AND ratio(AMT_PAYMENT, AMT_INSTALMENT) > 0.05, false)::INT)
         AS INS_SIGNIFICANT_LATE_PAYMENT_SUM
FROM i GROUP BY 1"""

SIMPLE_SQL = RATIO + """
WITH months AS (SELECT SK_ID_BUREAU, count(*) AS size, avg((STATUS = 'X')::INT) AS x FROM bureau_balance GROUP BY 1),
b AS (SELECT SK_ID_CURR, count(*) AS BURO_COUNT, avg(x) AS BURO_STATUS_X_MEAN_MEAN,
             max(size) FILTER (CREDIT_ACTIVE = 'Active') AS ACTIVE_MONTHS_BALANCE_SIZE_MAX
      FROM bureau LEFT JOIN months USING (SK_ID_BUREAU) GROUP BY 1),
p AS (SELECT SK_ID_CURR, avg((NAME_TYPE_SUITE IS NULL)::INT) AS PREV_NAME_TYPE_SUITE_nan_MEAN,
             avg(ratio(AMT_APPLICATION, AMT_CREDIT)) FILTER (NAME_CONTRACT_STATUS = 'Refused')
               AS REFUSED_APP_CREDIT_PERC_MEAN
      FROM previous_application GROUP BY 1),
i AS (SELECT SK_ID_CURR, avg(coalesce(greatest(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0), 0)) AS INSTAL_DPD_MEAN
      FROM installments_payments GROUP BY 1),
c AS (SELECT SK_ID_CURR, var_samp((NAME_CONTRACT_STATUS = 'Completed')::INT) AS CC_NAME_CONTRACT_STATUS_Completed_VAR
      FROM credit_card_balance GROUP BY 1)
SELECT * FROM b FULL JOIN p USING (SK_ID_CURR) FULL JOIN i USING (SK_ID_CURR) FULL JOIN c USING (SK_ID_CURR)"""


def present(wide):
    """One row per applicant and feature that has a finite value."""
    long = wide.melt("SK_ID_CURR", var_name="feature", value_name="value").astype({"value": "float64"})
    return long[long["value"].abs() < float("inf")].reset_index(drop=True)


def test_moments_take_the_mean_once(spark):
    """Inside a function over an array, an expression is computed for each element."""
    row = spark.sql("SELECT array(1D, 2D, 3D, 10D) AS x").select(array_kurtosis(F.col("x")).alias("k"))
    assert row.first()["k"] == pytest.approx(3.228)
    assert row._jdf.queryExecution().analyzed().toString().count("aggregate(") == 4
