"""Reference SQL for profiling, history and sampling jobs, written independently of the Spark code.

Each statement runs on DuckDB over views named after the raw tables and
states what the job of the same name returns; the tests compare them.
"""

from __future__ import annotations

from creditlens.sources.schemas import APPLICATION_TRAIN
from pyspark.sql import types as T

_APP_COLS = [f.name for f in APPLICATION_TRAIN.fields]
_APP_NUMERIC = [f.name for f in APPLICATION_TRAIN.fields
                if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))]
_APP_TEXT = [f.name for f in APPLICATION_TRAIN.fields if isinstance(f.dataType, T.StringType)]


def _q(c: str) -> str:
    return '"' + c + '"'


DROP_SPARSE_ROWS_SQL = f"""
SELECT SK_ID_CURR, null_count FROM (
  SELECT SK_ID_CURR, ({' + '.join(f'({_q(c)} IS NULL)::INT' for c in _APP_COLS)}) AS null_count
  FROM application_train)
WHERE null_count / {len(_APP_COLS) - 1}.0 < 0.3
"""

PREVIOUS_STATUS_COUNTS_SQL = """
SELECT SK_ID_CURR, PREV_APPROVED_CNT, PREV_REFUSED_CNT,
       PREV_REFUSED_CNT / (PREV_APPROVED_CNT + PREV_REFUSED_CNT) AS PREV_REFUSED_RATIO
FROM (SELECT SK_ID_CURR,
             count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS PREV_APPROVED_CNT,
             count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS PREV_REFUSED_CNT
      FROM previous_application GROUP BY SK_ID_CURR)
WHERE PREV_APPROVED_CNT + PREV_REFUSED_CNT > 0
"""

RECENT_INSTALMENT_ROLLUP_SQL = """
SELECT SK_ID_CURR, count(*) AS INS_1Y_COUNT,
       avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS INS_1Y_LATENESS_MEAN,
       max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS INS_1Y_LATENESS_MAX,
       coalesce(sum(AMT_PAYMENT), 0) AS INS_1Y_AMT_PAYMENT_SUM,
       avg(AMT_INSTALMENT - AMT_PAYMENT) AS INS_1Y_SHORTFALL_MEAN
FROM installments_payments WHERE DAYS_ENTRY_PAYMENT >= -365 GROUP BY SK_ID_CURR
"""

LATEST_BUREAU_VALUES_SQL = """
WITH ranked AS (
  SELECT SK_ID_CURR, AMT_CREDIT_MAX_OVERDUE,
         row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT, SK_ID_BUREAU) AS up,
         row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT DESC, SK_ID_BUREAU DESC) AS down
  FROM bureau WHERE AMT_CREDIT_MAX_OVERDUE IS NOT NULL)
SELECT k.SK_ID_CURR,
       max(r.AMT_CREDIT_MAX_OVERDUE) FILTER (WHERE r.up = 1) AS BUREAU_FIRST_LOAN_MAX_OVERDUE,
       max(r.AMT_CREDIT_MAX_OVERDUE) FILTER (WHERE r.down = 1) AS BUREAU_LAST_LOAN_MAX_OVERDUE
FROM (SELECT DISTINCT SK_ID_CURR FROM bureau) k LEFT JOIN ranked r USING (SK_ID_CURR)
GROUP BY k.SK_ID_CURR
"""

LAST_THREE_LOANS_POS_SQL = """
WITH loans AS (
  SELECT SK_ID_CURR, SK_ID_PREV, count(*) FILTER (WHERE SK_DPD > 0) AS late_months,
         max(MONTHS_BALANCE) AS last_month
  FROM pos_cash_balance GROUP BY SK_ID_CURR, SK_ID_PREV),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY last_month DESC, SK_ID_PREV DESC) AS r
  FROM loans)
SELECT SK_ID_CURR, avg(late_months) AS POS_LAST3_LATE_MONTHS_MEAN, count(*)::INT AS POS_LAST3_LOANS
FROM ranked WHERE r <= 3 GROUP BY SK_ID_CURR
"""

CLASS_WEIGHTS_SQL = """
SELECT TARGET, n_rows, (SELECT count(*) FROM application_train) /
       ((SELECT count(DISTINCT TARGET) FROM application_train) * n_rows) AS weight
FROM (SELECT TARGET, count(*) AS n_rows FROM application_train GROUP BY TARGET)
"""

MAJORITY_BASELINE_SQL = """
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE TARGET = 1) AS pos,
                  count(*) FILTER (WHERE TARGET = 0) AS neg FROM application_train)
SELECT CASE WHEN pos > neg THEN 1 ELSE 0 END AS majority_class, n AS n_rows,
       CASE WHEN n = 0 THEN 0 ELSE (CASE WHEN pos > neg THEN pos ELSE neg END) / n END AS accuracy,
       CASE WHEN pos > neg AND n > 0 THEN pos / n ELSE 0 END AS precision,
       CASE WHEN pos > neg THEN 1.0 ELSE 0.0 END AS recall
FROM c
"""

COMBINED_APPLICATIONS_SQL = """
SELECT SK_ID_CURR, TARGET, true AS is_labelled FROM application_train
UNION ALL
SELECT SK_ID_CURR, NULL AS TARGET, false AS is_labelled FROM application_test
"""

INCOME_BY_ORGANIZATION_SQL = """
WITH a AS (SELECT SK_ID_CURR, ORGANIZATION_TYPE, AMT_INCOME_TOTAL FROM application_train
           UNION ALL SELECT SK_ID_CURR, ORGANIZATION_TYPE, AMT_INCOME_TOTAL FROM application_test),
m AS (SELECT ORGANIZATION_TYPE, quantile_cont(AMT_INCOME_TOTAL, 0.5) AS med FROM a
      WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ORGANIZATION_TYPE)
SELECT a.SK_ID_CURR, m.med AS NEW_INC_BY_ORG FROM a LEFT JOIN m USING (ORGANIZATION_TYPE)
"""

PAYMENT_SHAPE_STATS_SQL = """
WITH x AS (SELECT SK_ID_CURR, AMT_PAYMENT AS v, avg(AMT_PAYMENT) OVER (PARTITION BY SK_ID_CURR) AS mu
           FROM installments_payments),
m AS (SELECT SK_ID_CURR, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
             avg((v - mu) ^ 2) AS m2, avg((v - mu) ^ 3) AS m3, avg((v - mu) ^ 4) AS m4
      FROM x GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, med AS PAY_MEDIAN, iqr AS PAY_IQR,
       CASE WHEN m2 > 0 THEN m3 / m2 ^ 1.5 END AS PAY_SKEW,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS PAY_KURT
FROM m
"""

BUREAU_STATUS_TWO_LEVEL_SQL = """
WITH per_credit AS (
  SELECT SK_ID_BUREAU, s.st AS status,
         count(*) FILTER (WHERE bureau_balance.STATUS = s.st) / count(*) AS share
  FROM bureau_balance, (VALUES ('0'), ('1'), ('2'), ('3'), ('4'), ('5'), ('C'), ('X')) s(st)
  GROUP BY SK_ID_BUREAU, s.st),
owners AS (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau)
SELECT o.SK_ID_CURR, p.status, avg(p.share) AS mean_share
FROM per_credit p JOIN owners o USING (SK_ID_BUREAU)
GROUP BY o.SK_ID_CURR, p.status
"""

TARGET_RATE_BY_AGE_BIN_SQL = """
SELECT 'age' AS grp, 20.0 + 5 * b AS bin_left, 25.0 + 5 * b AS bin_right, count(*) AS n_rows,
       avg(TARGET) AS default_rate
FROM (SELECT TARGET, CASE WHEN -DAYS_BIRTH / 365 > 20 AND -DAYS_BIRTH / 365 <= 70
                          THEN ceil((-DAYS_BIRTH / 365 - 20) / 5) - 1 END AS b FROM application_train)
WHERE b IS NOT NULL GROUP BY b
UNION ALL
SELECT 'employed_anomaly', f, f, count(*), avg(TARGET)
FROM (SELECT TARGET, CASE WHEN DAYS_EMPLOYED = 365243 THEN 1.0 ELSE 0.0 END AS f FROM application_train)
GROUP BY f
"""

LAST_LOAN_INSTALMENT_STATS_SQL = """
WITH t AS (
  SELECT SK_ID_CURR, SK_ID_PREV, DAYS_INSTALMENT,
         CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT <= 0 THEN 0.0
              ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS dpd,
         AMT_PAYMENT - AMT_INSTALMENT AS over
  FROM installments_payments),
t2 AS (SELECT *, CASE WHEN dpd > 0 THEN 1 ELSE 0 END AS late,
              CASE WHEN over > 0 THEN 1 ELSE 0 END AS over_flag FROM t),
last AS (SELECT SK_ID_CURR, SK_ID_PREV FROM (
           SELECT SK_ID_CURR, SK_ID_PREV, row_number() OVER (PARTITION BY SK_ID_CURR
                  ORDER BY DAYS_INSTALMENT DESC, SK_ID_PREV DESC) AS r FROM t) WHERE r = 1)
SELECT SK_ID_CURR, coalesce(sum(dpd), 0) AS LAST_LOAN_DPD_sum, avg(dpd) AS LAST_LOAN_DPD_mean,
       max(dpd) AS LAST_LOAN_DPD_max, stddev_samp(dpd) AS LAST_LOAN_DPD_std,
       count(late) AS LAST_LOAN_LATE_PAYMENT_count, avg(late) AS LAST_LOAN_LATE_PAYMENT_mean,
       coalesce(sum(over), 0) AS LAST_LOAN_PAID_OVER_AMOUNT_sum, avg(over) AS LAST_LOAN_PAID_OVER_AMOUNT_mean,
       max(over) AS LAST_LOAN_PAID_OVER_AMOUNT_max, min(over) AS LAST_LOAN_PAID_OVER_AMOUNT_min,
       stddev_samp(over) AS LAST_LOAN_PAID_OVER_AMOUNT_std,
       count(over_flag) AS LAST_LOAN_PAID_OVER_count, avg(over_flag) AS LAST_LOAN_PAID_OVER_mean
FROM t2 JOIN last USING (SK_ID_CURR, SK_ID_PREV) GROUP BY SK_ID_CURR
"""


def _trend(k: int, col: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE r <= {k} AND {col} IS NULL) > 0 THEN NULL "
            f"WHEN count(*) FILTER (WHERE r <= {k}) = 1 THEN 0.0 "
            f"ELSE regr_slope(CASE WHEN r <= {k} THEN {col} END, CASE WHEN r <= {k} THEN r - 1.0 END) END "
            f'AS "{k}_TREND_{col}"')


INSTALMENT_DPD_TREND_SQL = f"""
WITH t AS (
  SELECT SK_ID_CURR,
         CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT <= 0 THEN 0.0
              ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS DPD,
         AMT_PAYMENT - AMT_INSTALMENT AS PAID_OVER_AMOUNT,
         row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_INSTALMENT DESC NULLS LAST,
             DAYS_ENTRY_PAYMENT DESC NULLS LAST, SK_ID_PREV DESC NULLS LAST, NUM_INSTALMENT_NUMBER DESC NULLS LAST,
             AMT_PAYMENT DESC NULLS LAST, AMT_INSTALMENT DESC NULLS LAST) AS r
  FROM installments_payments)
SELECT SK_ID_CURR, {", ".join(_trend(k, c) for k in (12, 24, 60, 120) for c in ("DPD", "PAID_OVER_AMOUNT"))}
FROM t WHERE r <= 120 GROUP BY SK_ID_CURR
"""

RECENT_LOAN_ROLLUP_SQL = """
WITH recent AS (SELECT SK_ID_PREV FROM credit_card_balance GROUP BY SK_ID_PREV HAVING max(MONTHS_BALANCE) >= -12),
rows AS (SELECT c.*, AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL AS use FROM credit_card_balance c
         JOIN recent USING (SK_ID_PREV))
SELECT SK_ID_CURR, count(*) AS CC_12M_ROWS, avg(AMT_BALANCE) AS CC_12M_AMT_BALANCE_MEAN,
       max(AMT_BALANCE) AS CC_12M_AMT_BALANCE_MAX,
       CASE WHEN bool_or(isinf(use)) THEN NULL
            ELSE avg(CASE WHEN isnan(use) THEN NULL ELSE use END) END AS CC_12M_LIMIT_USE_MEAN
FROM rows GROUP BY SK_ID_CURR
"""

DESCRIBE_COLUMNS_SQL = f"""
WITH wide AS (SELECT {", ".join(f'CAST({_q(c)} AS DOUBLE) AS {_q(c)}' for c in _APP_NUMERIC)} FROM application_train),
long AS (SELECT column_name, v FROM wide
         UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(_q(c) for c in _APP_NUMERIC)})))
SELECT column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name
"""

VALUE_COUNTS_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT {", ".join(f'CAST({_q(c)} AS VARCHAR) AS {_q(c)}' for c in _APP_TEXT + ['TARGET'])}
           FROM application_train)
  ON {", ".join(_q(c) for c in _APP_TEXT + ['TARGET'])} INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS n_rows FROM long GROUP BY column_name, value)
SELECT column_name, value, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share FROM c
"""

_CORR_COLS = [c for c in _APP_NUMERIC if c not in ("SK_ID_CURR", "TARGET")]

TARGET_CORRELATION_SQL = f"""
WITH wide AS (SELECT TARGET, {", ".join(f'CAST({_q(c)} AS DOUBLE) AS {_q(c)}' for c in _CORR_COLS)}
              FROM application_train),
long AS (SELECT TARGET, column_name, v FROM wide
         UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(_q(c) for c in _CORR_COLS)})))
SELECT column_name, r, abs(r) AS abs_r FROM (
  SELECT column_name,
         CASE WHEN count(v) FILTER (WHERE TARGET IS NOT NULL) >= 2
                   AND var_pop(v) FILTER (WHERE TARGET IS NOT NULL) > 0
                   AND var_pop(TARGET) FILTER (WHERE v IS NOT NULL) > 0
              THEN corr(v, TARGET) END AS r
  FROM long GROUP BY column_name)
"""

# The keys are the job names.
ORACLES = {
    "drop_sparse_rows": DROP_SPARSE_ROWS_SQL,
    "previous_status_counts": PREVIOUS_STATUS_COUNTS_SQL,
    "recent_instalment_rollup": RECENT_INSTALMENT_ROLLUP_SQL,
    "latest_bureau_values": LATEST_BUREAU_VALUES_SQL,
    "last_three_loans_pos": LAST_THREE_LOANS_POS_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "majority_baseline": MAJORITY_BASELINE_SQL,
    "combined_applications": COMBINED_APPLICATIONS_SQL,
    "income_by_organization": INCOME_BY_ORGANIZATION_SQL,
    "payment_shape_stats": PAYMENT_SHAPE_STATS_SQL,
    "bureau_status_two_level": BUREAU_STATUS_TWO_LEVEL_SQL,
    "target_rate_by_age_bin": TARGET_RATE_BY_AGE_BIN_SQL,
    "last_loan_instalment_stats": LAST_LOAN_INSTALMENT_STATS_SQL,
    "instalment_dpd_trend": INSTALMENT_DPD_TREND_SQL,
    "recent_loan_rollup": RECENT_LOAN_ROLLUP_SQL,
    "describe_columns": DESCRIBE_COLUMNS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "target_correlation": TARGET_CORRELATION_SQL,
}
