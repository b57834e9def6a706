"""Reference SQL of the production recipe, written independently of the Spark code.

The statements run on DuckDB over views named after the raw tables and state
what each rollup returns; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from creditlens.sources.schemas import (APPLICATION_TEST, APPLICATION_TRAIN, BUREAU, INSTALLMENTS_PAYMENTS,
                                        PREVIOUS_APPLICATION)


def _null_share(schema) -> str:
    names = [f.name for f in schema.fields]
    nulls = " + ".join(f'("{n}" IS NULL)::INT' for n in names)
    return f"(({nulls}) / {len(names) - 1}.0)"


def _mean(term: str) -> str:
    """Mean skipping NULL and 0/0 terms; NULL when any term is infinite."""
    return (f"CASE WHEN bool_or(isinf({term})) THEN NULL "
            f"ELSE avg(CASE WHEN isnan({term}) THEN NULL ELSE {term} END) END")


def _finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def curated_application_sql(table: str = "application_train") -> str:
    """The twelve applicant features of one application table."""
    schema = APPLICATION_TRAIN if table == "application_train" else APPLICATION_TEST
    target = "TARGET" if table == "application_train" else "CAST(NULL AS INTEGER) AS TARGET"
    return f"""
SELECT SK_ID_CURR, {target}, AMT_ANNUITY,
       NULLIF(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED,
       DAYS_ID_PUBLISH, REGION_RATING_CLIENT_W_CITY, HOUR_APPR_PROCESS_START,
       CASE WHEN -DAYS_BIRTH / 365 < 27 THEN 1 WHEN -DAYS_BIRTH / 365 < 40 THEN 2
            WHEN -DAYS_BIRTH / 365 < 50 THEN 3 WHEN -DAYS_BIRTH / 365 < 65 THEN 4
            WHEN -DAYS_BIRTH / 365 < 99 THEN 5 ELSE 0 END AS AGE_RANGE,
       {_finite("AMT_CREDIT / AMT_ANNUITY")} AS CREDIT_TO_ANNUITY_RATIO,
       {_finite("AMT_CREDIT / AMT_GOODS_PRICE")} AS CREDIT_TO_GOODS_RATIO,
       {_finite("AMT_ANNUITY / AMT_INCOME_TOTAL")} AS ANNUITY_TO_INCOME_RATIO,
       {_finite("AMT_INCOME_TOTAL / NULLIF(DAYS_EMPLOYED, 365243)")} AS INCOME_TO_EMPLOYED_RATIO,
       {_finite("AMT_INCOME_TOTAL / DAYS_BIRTH")} AS INCOME_TO_BIRTH_RATIO,
       CASE NAME_EDUCATION_TYPE WHEN 'Lower secondary' THEN 0
            WHEN 'Secondary / secondary special' THEN 1 WHEN 'Incomplete higher' THEN 2
            WHEN 'Higher education' THEN 3 WHEN 'Academic degree' THEN 4 END
            AS NAME_EDUCATION_TYPE_CATed
FROM {table}
WHERE {_null_share(schema)} < 0.4
"""


CURATED_APPLICATION_SQL = curated_application_sql()

CURATED_BUREAU_SQL = f"""
SELECT SK_ID_CURR,
       avg(DAYS_CREDIT) AS BURO_DAYS_CREDIT_MEAN,
       max(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT_ENDDATE ELSE 0 END)
           AS BURO_CREDIT_ENDDATE_MAX,
       avg(AMT_CREDIT_MAX_OVERDUE) AS BURO_AMT_CREDIT_MAX_OVERDUE_MEAN,
       avg(AMT_CREDIT_SUM_LIMIT) AS BURO_AMT_CREDIT_SUM_LIMIT_MEAN,
       {_mean("(AMT_CREDIT_SUM / AMT_CREDIT_SUM_DEBT)")} AS BURO_DEBT_PERCENTAGE_MEAN,
       count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS BURO_HAS_CREDIT_SUM,
       count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS BURO_HAS_CLOSED_SUM,
       avg(CASE WHEN CREDIT_ACTIVE IN ('Sold', 'Bad debt') THEN 1.0 ELSE 0.0 END)
           AS BURO_HAS_DELAYED_BADDEBT_MEAN
FROM bureau
WHERE {_null_share(BUREAU)} < 0.4
GROUP BY SK_ID_CURR
"""

CURATED_PREVIOUS_SQL = f"""
WITH p AS (
    SELECT * FROM previous_application
    WHERE {_null_share(PREVIOUS_APPLICATION)} < 0.3
      AND (NAME_CONTRACT_STATUS IS NULL
           OR NAME_CONTRACT_STATUS NOT IN ('Canceled', 'Unused offer'))
), i AS (
    SELECT * FROM installments_payments WHERE {_null_share(INSTALLMENTS_PAYMENTS)} < 0.3
), loan_pay AS (
    SELECT SK_ID_PREV, coalesce(sum(AMT_PAYMENT), 0) AS paid,
           coalesce(sum(AMT_INSTALMENT), 0) AS due,
           max(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN 1 ELSE 0 END) AS late
    FROM i GROUP BY SK_ID_PREV
), j AS (
    SELECT p.*, lp.paid, lp.due, coalesce(lp.late, 0) AS late, lp.SK_ID_PREV IS NOT NULL AS has_pay,
           (p.NAME_CONTRACT_STATUS = 'Approved' AND p.DAYS_LAST_DUE = 365243) AS active
    FROM p LEFT JOIN loan_pay lp USING (SK_ID_PREV)
)
SELECT SK_ID_CURR,
       {_mean("(AMT_CREDIT / AMT_ANNUITY)")} AS PREV_CREDIT_TO_ANNUITY_RATIO_MEAN,
       {_mean("((AMT_ANNUITY * CNT_PAYMENT / AMT_CREDIT - 1) / CNT_PAYMENT)")} AS PREV_SIMPLE_INTERESTS_MEAN,
       {_mean("(AMT_DOWN_PAYMENT / AMT_CREDIT)")} AS PREV_DOWN_PAYMENT_TO_CREDIT_MEAN,
       avg(NULLIF(DAYS_LAST_DUE_1ST_VERSION, 365243) - NULLIF(DAYS_LAST_DUE, 365243))
           AS PREV_DAYS_LAST_DUE_DIFF_MEAN,
       count(*) FILTER (WHERE NAME_YIELD_GROUP = 'high') AS PREV_YIELD_GROUP_HIGH_SUM,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS PREV_HAS_REFUSED_SUM,
       avg(late) AS PREV_HAD_LATE_PAYMENTS_MEAN,
       coalesce(sum(CASE WHEN active AND has_pay THEN AMT_CREDIT - paid END), 0)
           AS ACTIVE_REMAINING_DEBT_SUM,
       coalesce(sum(CASE WHEN active AND has_pay THEN due END), 0) AS ACTIVE_AMT_INSTALMENT_SUM,
       CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') = 0 THEN 0
            ELSE {_mean("(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_APPLICATION / AMT_CREDIT END)")}
       END AS REFUSED_APP_CREDIT_PERC_MEAN,
       CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0
            THEN coalesce(sum(AMT_DOWN_PAYMENT) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved'), 0)
       END AS APPROVED_AMT_DOWN_PAYMENT_SUM,
       CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') = 0 THEN 0.0 END
           AS REFUSED_DAYS_DECISION_MEAN
FROM j GROUP BY SK_ID_CURR
"""

CURATED_POS_SQL = """
SELECT SK_ID_CURR, avg(SK_DPD) AS POS_SK_DPD_MEAN, avg(SK_DPD_DEF) AS POS_SK_DPD_DEF_MEAN,
       count(*) AS POS_COUNT
FROM pos_cash_balance GROUP BY SK_ID_CURR
"""

CURATED_INSTALLMENTS_SQL = f"""
SELECT SK_ID_CURR,
       avg(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0
                THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0 END) AS INSTAL_DPD_MEAN,
       avg(CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0
                THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0 END) AS INSTAL_DBD_MEAN,
       {_mean("(AMT_PAYMENT / AMT_INSTALMENT)")} AS INSTAL_PAYMENT_PERC_MEAN,
       avg(AMT_INSTALMENT - AMT_PAYMENT) AS INSTAL_PAYMENT_DIFF_MEAN,
       avg(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MEAN,
       avg(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MEAN,
       count(*) AS INSTAL_COUNT
FROM installments_payments GROUP BY SK_ID_CURR
"""

CURATED_CARD_SQL = f"""
SELECT SK_ID_CURR,
       avg(MONTHS_BALANCE) AS CC_MONTHS_BALANCE_MEAN,
       avg(AMT_BALANCE) AS CC_AMT_BALANCE_MEAN,
       avg(CNT_DRAWINGS_CURRENT) AS CC_CNT_DRAWINGS_CURRENT_MEAN,
       {_mean("(AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL)")} AS CC_LIMIT_USE_MEAN,
       avg(CASE WHEN SK_DPD > 0 THEN 1.0 ELSE 0.0 END) AS CC_LATE_PAYMENT_MEAN,
       {_mean("(AMT_DRAWINGS_ATM_CURRENT / AMT_CREDIT_LIMIT_ACTUAL)")} AS CC_DRAWING_LIMIT_RATIO_MEAN
FROM credit_card_balance GROUP BY SK_ID_CURR
"""


def curated_features_sql(table: str = "application_train") -> str:
    """Id, label and the 48 features of one application table, joined to the five rollups."""
    return f"""
WITH a AS ({curated_application_sql(table)}), b AS ({CURATED_BUREAU_SQL}), p AS ({CURATED_PREVIOUS_SQL}),
     s AS ({CURATED_POS_SQL}), i AS ({CURATED_INSTALLMENTS_SQL}), c AS ({CURATED_CARD_SQL})
SELECT * FROM a
LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN s USING (SK_ID_CURR)
LEFT JOIN i USING (SK_ID_CURR) LEFT JOIN c USING (SK_ID_CURR)
"""


CURATED_FEATURES_SQL = curated_features_sql()
