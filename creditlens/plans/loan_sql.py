"""Reference SQL of the jobs on earlier loans, written from their definitions."""

LOAN_VINTAGE_CURVES_SQL = """
WITH loans AS (SELECT SK_ID_PREV, any_value(floor(-DAYS_DECISION / 365)::INT) AS vintage_years_ago,
                      min(MONTHS_BALANCE) AS first, max(MONTHS_BALANCE) - min(MONTHS_BALANCE) AS age
               FROM pos_cash_balance JOIN previous_application USING (SK_ID_PREV) GROUP BY 1),
rows AS (SELECT l.*, MONTHS_BALANCE - first AS m, SK_DPD FROM pos_cash_balance JOIN loans l USING (SK_ID_PREV)),
months AS (SELECT DISTINCT vintage_years_ago, m AS month_on_book FROM rows),
late AS (SELECT SK_ID_PREV, min(m) FILTER (SK_DPD > 0) AS late, min(m) FILTER (SK_DPD >= 120) AS serious
         FROM rows GROUP BY 1)
SELECT vintage_years_ago, month_on_book, count(*) AS loans_observed,
       avg((coalesce(late <= month_on_book, false))::INT) AS ever_late_share,
       avg((coalesce(serious <= month_on_book, false))::INT) AS ever_late_120_share
FROM months JOIN loans USING (vintage_years_ago) JOIN late USING (SK_ID_PREV)
WHERE age >= month_on_book GROUP BY 1, 2"""

EARLIER_LOAN_TRAINING_SET_SQL = """
WITH loans AS (
  SELECT p.SK_ID_PREV, p.SK_ID_CURR, p.DAYS_DECISION::DOUBLE AS d,
         max(coalesce(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT >= 120, false)::INT) AS label
  FROM previous_application p JOIN installments_payments i USING (SK_ID_PREV)
  WHERE NAME_CONTRACT_STATUS = 'Approved' GROUP BY 1, 2, 3),
asked AS (
  SELECT l.SK_ID_PREV, count(*) AS n, count(*) FILTER (NAME_CONTRACT_STATUS = 'Refused') AS refused
  FROM loans l JOIN previous_application p ON p.SK_ID_CURR = l.SK_ID_CURR AND p.DAYS_DECISION < d GROUP BY 1),
credits AS (
  SELECT l.SK_ID_PREV, count(*) AS n, coalesce(sum(AMT_CREDIT_SUM), 0) AS total
  FROM loans l JOIN bureau b ON b.SK_ID_CURR = l.SK_ID_CURR AND DAYS_CREDIT < d GROUP BY 1),
paid AS (
  SELECT l.SK_ID_PREV, count(*) AS n, avg(greatest(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0)) AS dpd
  FROM loans l JOIN installments_payments i
    ON i.SK_ID_CURR = l.SK_ID_CURR AND i.SK_ID_PREV <> l.SK_ID_PREV AND DAYS_ENTRY_PAYMENT < d GROUP BY 1)
SELECT SK_ID_PREV, SK_ID_CURR, d AS DAYS_DECISION, label, coalesce(asked.n, 0) AS prior_applications,
       coalesce(refused, 0) AS prior_refusals, coalesce(credits.n, 0) AS prior_credits,
       coalesce(total, 0)::DOUBLE AS prior_credit_sum, coalesce(paid.n, 0) AS prior_payments, dpd AS prior_dpd_mean
FROM loans LEFT JOIN asked USING (SK_ID_PREV) LEFT JOIN credits USING (SK_ID_PREV) LEFT JOIN paid USING (SK_ID_PREV)"""
