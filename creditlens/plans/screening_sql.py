"""Reference SQL for table profiles, encoders, screening and preprocessing jobs.

Written independently of the Spark code and run on DuckDB over views named
after the raw tables; the tests compare each job with the statement of the
same name.
"""

from __future__ import annotations

import itertools

from pyspark.sql import types as T

from creditlens.plans.curated_sql import curated_features_sql
from creditlens.sources.schemas import APPLICATION_TEST, APPLICATION_TRAIN, PREVIOUS_APPLICATION, TABLES

# The 48 production features in signature order.
FEATURE_NAMES = [
    "AMT_ANNUITY", "DAYS_EMPLOYED", "DAYS_ID_PUBLISH", "REGION_RATING_CLIENT_W_CITY", "HOUR_APPR_PROCESS_START",
    "AGE_RANGE", "CREDIT_TO_ANNUITY_RATIO", "CREDIT_TO_GOODS_RATIO", "ANNUITY_TO_INCOME_RATIO",
    "INCOME_TO_EMPLOYED_RATIO", "INCOME_TO_BIRTH_RATIO", "NAME_EDUCATION_TYPE_CATed",
    "BURO_DAYS_CREDIT_MEAN", "BURO_CREDIT_ENDDATE_MAX", "BURO_AMT_CREDIT_MAX_OVERDUE_MEAN",
    "BURO_AMT_CREDIT_SUM_LIMIT_MEAN", "BURO_DEBT_PERCENTAGE_MEAN", "BURO_HAS_CREDIT_SUM", "BURO_HAS_CLOSED_SUM",
    "BURO_HAS_DELAYED_BADDEBT_MEAN", "PREV_CREDIT_TO_ANNUITY_RATIO_MEAN", "PREV_SIMPLE_INTERESTS_MEAN",
    "PREV_DOWN_PAYMENT_TO_CREDIT_MEAN", "PREV_DAYS_LAST_DUE_DIFF_MEAN", "PREV_YIELD_GROUP_HIGH_SUM",
    "PREV_HAS_REFUSED_SUM", "PREV_HAD_LATE_PAYMENTS_MEAN", "ACTIVE_REMAINING_DEBT_SUM", "ACTIVE_AMT_INSTALMENT_SUM",
    "REFUSED_APP_CREDIT_PERC_MEAN", "APPROVED_AMT_DOWN_PAYMENT_SUM", "REFUSED_DAYS_DECISION_MEAN",
    "POS_SK_DPD_MEAN", "POS_SK_DPD_DEF_MEAN", "POS_COUNT", "INSTAL_DPD_MEAN", "INSTAL_DBD_MEAN",
    "INSTAL_PAYMENT_PERC_MEAN", "INSTAL_PAYMENT_DIFF_MEAN", "INSTAL_AMT_PAYMENT_MEAN",
    "INSTAL_DAYS_ENTRY_PAYMENT_MEAN", "INSTAL_COUNT", "CC_MONTHS_BALANCE_MEAN", "CC_AMT_BALANCE_MEAN",
    "CC_CNT_DRAWINGS_CURRENT_MEAN", "CC_LIMIT_USE_MEAN", "CC_LATE_PAYMENT_MEAN", "CC_DRAWING_LIMIT_RATIO_MEAN",
]

_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType)


def _q(c: str) -> str:
    return '"' + c + '"'


def _s(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _names(schema, kind=None):
    return [f.name for f in schema.fields if kind is None or isinstance(f.dataType, kind)]


MISSING_REPORT_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL) AS missing_count, "
    f"round_even(100.0 * count(*) FILTER (WHERE {_q(c)} IS NULL) / count(*), 1) AS missing_pct FROM {t}"
    for t, schema in TABLES.items() for c in _names(schema)) + "\n) WHERE missing_count > 0"

DROP_SPARSE_COLUMNS_SQL = "SELECT column_name, missing_pct, missing_pct > 30.0 AS dropped FROM (\n" + \
    "\nUNION ALL\n".join(
        f"SELECT {_s(c)} AS column_name, round_even(100.0 * count(*) FILTER (WHERE {_q(c)} IS NULL) / count(*), 1) "
        f"AS missing_pct FROM application_train" for c in _names(APPLICATION_TRAIN)) + "\n)"

_SPARK_TYPE = {T.LongType: "bigint", T.IntegerType: "int", T.DoubleType: "double", T.StringType: "string"}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {_s(t)} AS table_name, {_s(f.name)} AS column_name, {_s(_SPARK_TYPE[type(f.dataType)])} AS data_type, "
    f"count(*) AS row_count, count(*) FILTER (WHERE {_q(f.name)} IS NULL) AS null_count, "
    f"count(DISTINCT {_q(f.name)}) AS distinct_count FROM {t}"
    for t, schema in TABLES.items() for f in schema.fields)

_SHARED = [c for c in _names(APPLICATION_TRAIN) if c in set(_names(APPLICATION_TEST)) and c != "TARGET"]


def _completeness(table: str, split: str) -> str:
    share = "(" + " + ".join(f"({_q(c)} IS NULL)::INT" for c in _SHARED) + f") / {len(_SHARED)}.0"
    sparse = " + ".join(f"(avg(({_q(c)} IS NULL)::INT) > 0.3)::INT" for c in _SHARED)
    return (f"SELECT {_s(split)} AS split, count(*) AS n_rows, avg({share}) AS mean_null_share, "
            f"avg(({share} < 0.3)::INT) AS usable_share, ({sparse})::INT AS sparse_columns FROM {table}")


COMPARE_COMPLETENESS_SQL = _completeness("application_train", "train") + "\nUNION ALL\n" + \
    _completeness("application_test", "test")

_ANOVA_COLS = [c for c in _names(APPLICATION_TRAIN, _NUMERIC) if c not in ("SK_ID_CURR", "TARGET")]

ANOVA_F_SCORES_SQL = f"""
WITH wide AS (SELECT TARGET, {", ".join(f"CAST({_q(c)} AS DOUBLE) AS {_q(c)}" for c in _ANOVA_COLS)}
              FROM application_train),
long AS (SELECT TARGET, column_name, v FROM wide
         UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(_q(c) for c in _ANOVA_COLS)}))),
cls AS (SELECT column_name, TARGET, count(v) AS n, avg(v) AS m FROM long WHERE v IS NOT NULL
        GROUP BY column_name, TARGET),
tot AS (SELECT column_name, sum(n) AS n_all, count(*) AS g, sum(n * m) / sum(n) AS grand FROM cls GROUP BY column_name),
ssw AS (SELECT l.column_name, sum((l.v - c.m) * (l.v - c.m)) AS ssw FROM long l
        JOIN cls c ON l.column_name = c.column_name AND l.TARGET = c.TARGET WHERE l.v IS NOT NULL
        GROUP BY l.column_name),
ssb AS (SELECT c.column_name, sum(c.n * (c.m - t.grand) * (c.m - t.grand)) AS ssb FROM cls c JOIN tot t USING (column_name)
        GROUP BY c.column_name),
names AS (SELECT DISTINCT column_name FROM long)
SELECT names.column_name, coalesce(t.n_all, 0) AS n_rows,
       CASE WHEN t.g >= 2 AND t.n_all > t.g AND w.ssw > 0
            THEN (b.ssb / (t.g - 1)) / (w.ssw / (t.n_all - t.g)) END AS f_score
FROM names LEFT JOIN tot t USING (column_name) LEFT JOIN ssw w USING (column_name) LEFT JOIN ssb b USING (column_name)
"""

_PREV_TEXT = _names(PREVIOUS_APPLICATION, T.StringType)

CATEGORY_SHARES_SQL = f"""
WITH long AS (SELECT SK_ID_CURR, column_name, value FROM previous_application
              UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_q(c) for c in _PREV_TEXT)}))),
freq AS (SELECT column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
         FROM long WHERE value IS NOT NULL GROUP BY column_name, value),
tagged AS (SELECT l.SK_ID_CURR, l.column_name,
                  CASE WHEN l.value IS NULL THEN 'nan' WHEN f.share >= 0.03 THEN l.value
                       ELSE l.column_name || '_divers' END AS category
           FROM long l LEFT JOIN freq f ON l.column_name = f.column_name AND l.value = f.value)
SELECT SK_ID_CURR, column_name, category,
       count(*) / sum(count(*)) OVER (PARTITION BY SK_ID_CURR, column_name) AS share
FROM tagged GROUP BY SK_ID_CURR, column_name, category
"""

_APP_TEXT = _names(APPLICATION_TRAIN, T.StringType)

FACTORIZE_CATEGORIES_SQL = f"""
WITH rows AS (SELECT 0 AS part, * EXCLUDE (TARGET) FROM application_train UNION ALL
              SELECT 1 AS part, * FROM application_test),
long AS (SELECT part, SK_ID_CURR, column_name, value FROM rows
         UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_q(c) for c in _APP_TEXT)}))),
firsts AS (SELECT column_name, value, min(part * 1e15 + SK_ID_CURR) AS pos FROM long GROUP BY column_name, value)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY pos) - 1)::INT AS code
FROM firsts WHERE value IS NOT NULL
UNION ALL
SELECT column_name, value, -1 AS code FROM firsts WHERE value IS NULL
"""

BINARY_FLAG_ENCODE_SQL = f"""
WITH long AS (SELECT column_name, value FROM application_train
              UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_q(c) for c in _APP_TEXT)}))),
ok AS (SELECT column_name FROM long GROUP BY column_name
       HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) <= 2),
vals AS (SELECT DISTINCT column_name, value FROM long WHERE value IS NOT NULL AND column_name IN (SELECT * FROM ok))
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1)::INT AS code
FROM vals
"""

PEER_INCOME_STATS_SQL = """
WITH apps AS (
  SELECT SK_ID_CURR, ORGANIZATION_TYPE, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, CODE_GENDER,
         CASE WHEN -DAYS_BIRTH / 365 < 27 THEN 1 WHEN -DAYS_BIRTH / 365 < 40 THEN 2
              WHEN -DAYS_BIRTH / 365 < 50 THEN 3 WHEN -DAYS_BIRTH / 365 < 65 THEN 4
              WHEN -DAYS_BIRTH / 365 < 99 THEN 5 ELSE 0 END AS AGE_RANGE,
         list_avg(list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL)) AS EXT_MEAN,
         AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY,
         CASE WHEN AMT_ANNUITY <> 0 THEN AMT_CREDIT / AMT_ANNUITY END AS C2A
  FROM (SELECT * EXCLUDE (TARGET) FROM application_train UNION ALL SELECT * FROM application_test)),
g AS (
  SELECT ORGANIZATION_TYPE, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, AGE_RANGE, CODE_GENDER,
         quantile_cont(EXT_MEAN, 0.5) AS GROUP_EXT_SOURCES_MEDIAN, stddev_samp(EXT_MEAN) AS GROUP_EXT_SOURCES_STD,
         avg(AMT_INCOME_TOTAL) AS GROUP_INCOME_MEAN, stddev_samp(AMT_INCOME_TOTAL) AS GROUP_INCOME_STD,
         avg(C2A) AS GROUP_CREDIT_TO_ANNUITY_MEAN, stddev_samp(C2A) AS GROUP_CREDIT_TO_ANNUITY_STD,
         avg(AMT_CREDIT) AS GROUP_CREDIT_MEAN, avg(AMT_ANNUITY) AS GROUP_ANNUITY_MEAN,
         stddev_samp(AMT_ANNUITY) AS GROUP_ANNUITY_STD
  FROM apps WHERE ORGANIZATION_TYPE IS NOT NULL AND NAME_EDUCATION_TYPE IS NOT NULL AND OCCUPATION_TYPE IS NOT NULL
             AND CODE_GENDER IS NOT NULL
  GROUP BY ALL)
SELECT a.SK_ID_CURR, g.* EXCLUDE (ORGANIZATION_TYPE, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, AGE_RANGE, CODE_GENDER)
FROM apps a LEFT JOIN g USING (ORGANIZATION_TYPE, NAME_EDUCATION_TYPE, OCCUPATION_TYPE, AGE_RANGE, CODE_GENDER)
"""

_POLY_INPUTS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH"]


def _poly_terms() -> list[tuple[str, str]]:
    terms = [("1", "1.0")]
    for degree in (1, 2, 3):
        for combo in itertools.combinations_with_replacement(range(4), degree):
            powers = {i: combo.count(i) for i in sorted(set(combo))}
            name = " ".join(_POLY_INPUTS[i] + (f"^{p}" if p > 1 else "") for i, p in powers.items())
            expr = " * ".join(f"f{i}" for i in combo)
            terms.append((name, expr))
    return terms


POLYNOMIAL_FEATURES_SQL = f"""
WITH med AS (SELECT {", ".join(f"median({c}) AS m{i}" for i, c in enumerate(_POLY_INPUTS))} FROM application_train),
f AS (SELECT SK_ID_CURR, {", ".join(f"coalesce({c}, m{i}) AS f{i}" for i, c in enumerate(_POLY_INPUTS))}
      FROM application_train, med)
""" + "\nUNION ALL\n".join(f"SELECT SK_ID_CURR, {_s(n)} AS term, {e} AS value FROM f" for n, e in _poly_terms())

_HIST_COLS = _names(APPLICATION_TRAIN, _NUMERIC)

HISTOGRAM_SQL = f"""
WITH wide AS (SELECT {", ".join(f"CAST({_q(c)} AS DOUBLE) AS {_q(c)}" for c in _HIST_COLS)} FROM application_train),
long AS (SELECT column_name, x FROM wide UNPIVOT (x FOR column_name IN ({", ".join(_q(c) for c in _HIST_COLS)}))),
rng AS (SELECT column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM long GROUP BY column_name),
bins AS (SELECT column_name, b::INT AS bin, lo + b * (hi - lo) / 25 AS left_edge, lo + (b + 1) * (hi - lo) / 25 AS right_edge
         FROM rng, range(25) t(b)),
counts AS (SELECT l.column_name, least(floor((l.x - r.lo) / ((r.hi - r.lo) / 25)), 24)::INT AS bin, count(*) AS n
           FROM long l JOIN rng r USING (column_name) GROUP BY ALL)
SELECT b.column_name, b.bin, b.left_edge, b.right_edge, coalesce(c.n, 0) AS n_rows
FROM bins b LEFT JOIN counts c USING (column_name, bin)
"""

_DOCS = [f"FLAG_DOCUMENT_{i}" for i in range(2, 22)]

DOCUMENT_FLAG_STATS_SQL = f"""
WITH l AS (SELECT SK_ID_CURR,
                  list_filter([{", ".join(f"CAST({d} AS DOUBLE)" for d in _DOCS)}], lambda x: x IS NOT NULL) AS docs,
                  list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL) AS ext
           FROM application_train)
SELECT SK_ID_CURR, coalesce(list_sum(docs), 0)::BIGINT AS DOCUMENT_COUNT,
       CASE WHEN len(docs) < 4 THEN NULL WHEN list_min(docs) = list_max(docs) THEN 0.0
            ELSE list_aggregate(docs, 'kurtosis') END AS NEW_DOC_KURT,
       list_min(ext) AS EXT_SOURCES_MIN, list_max(ext) AS EXT_SOURCES_MAX, list_avg(ext) AS EXT_SOURCES_MEAN,
       list_aggregate(ext, 'median') AS EXT_SOURCES_NANMEDIAN, list_aggregate(ext, 'var_pop') AS EXT_SOURCES_VAR
FROM l
"""

NARROW_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT {_s(f.name)} AS column_name, {_s(_SPARK_TYPE[type(f.dataType)])} AS source_type, "
    + (f"CASE WHEN min({_q(f.name)}) IS NULL THEN 'double' "
       f"WHEN min({_q(f.name)}) > -3.4028235e38 AND max({_q(f.name)}) < 3.4028235e38 THEN 'float' ELSE 'double' END"
       if isinstance(f.dataType, T.DoubleType) else
       f"CASE WHEN min({_q(f.name)}) IS NULL THEN {_s(_SPARK_TYPE[type(f.dataType)])} "
       f"WHEN min({_q(f.name)}) > -128 AND max({_q(f.name)}) < 127 THEN 'tinyint' "
       f"WHEN min({_q(f.name)}) > -32768 AND max({_q(f.name)}) < 32767 THEN 'smallint' "
       f"WHEN min({_q(f.name)}) > -2147483648 AND max({_q(f.name)}) < 2147483647 THEN 'int' ELSE 'bigint' END")
    + " AS narrow_type FROM application_train"
    for f in APPLICATION_TRAIN.fields if isinstance(f.dataType, _NUMERIC))


def _encoded(table: str, schema) -> str:
    text = _names(schema, T.StringType)
    plain = " UNION ALL ".join(f"SELECT {_s(c)} AS column_name" for c in _names(schema) if c not in text)
    values = (f"SELECT DISTINCT column_name || '_' || value AS column_name FROM {table} "
              f"UNPIVOT (value FOR column_name IN ({', '.join(_q(c) for c in text)}))")
    return f"SELECT DISTINCT column_name FROM ({plain} UNION ALL {values})"


ALIGN_TRAIN_TEST_SQL = f"""
WITH tr AS ({_encoded("application_train", APPLICATION_TRAIN)}),
te AS ({_encoded("application_test", APPLICATION_TEST)})
SELECT coalesce(tr.column_name, te.column_name) AS column_name,
       CASE WHEN tr.column_name IS NOT NULL AND te.column_name IS NOT NULL THEN 'both'
            WHEN tr.column_name IS NOT NULL THEN 'train_only' ELSE 'test_only' END AS side,
       (tr.column_name IS NOT NULL AND te.column_name IS NOT NULL) OR coalesce(tr.column_name, te.column_name) = 'TARGET'
           AS kept
FROM tr FULL OUTER JOIN te ON tr.column_name = te.column_name
"""


def _pair_corr(a: str, b: str) -> str:
    both = f"{_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL"
    return (f"SELECT {_s(a)} AS col_a, {_s(b)} AS col_b, count(*) FILTER (WHERE {both}) AS n_pairs, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({_q(a)}) FILTER (WHERE {both}) > 0 "
            f"AND var_pop({_q(b)}) FILTER (WHERE {both}) > 0 THEN corr({_q(a)}, {_q(b)}) END AS r FROM ft")


_CORR_COLUMNS = FEATURE_NAMES + ["TARGET"]

CORRELATION_MATRIX_SQL = f"WITH ft AS ({curated_features_sql()})\n" + "\nUNION ALL\n".join(
    _pair_corr(a, b) for i, a in enumerate(_CORR_COLUMNS) for b in _CORR_COLUMNS[i + 1:])

CORRELATED_PAIRS_SQL = f"WITH ft AS ({curated_features_sql()}), pairs AS (\n" + "\nUNION ALL\n".join(
    _pair_corr(a, b) for i, a in enumerate(FEATURE_NAMES) for b in FEATURE_NAMES[i + 1:]) + \
    ")\nSELECT col_a AS feature_1, col_b AS feature_2, r AS correlation FROM pairs WHERE abs(r) > 0.7"


def _fit_cte() -> str:
    """Training medians, then mean and population std of the median-filled features."""
    med = ", ".join(f"median({_q(c)}) AS {_q('m_' + c)}" for c in FEATURE_NAMES)
    mom = ", ".join(f"avg(coalesce({_q(c)}, {_q('m_' + c)})) AS {_q('a_' + c)}, "
                    f"stddev_pop(coalesce({_q(c)}, {_q('m_' + c)})) AS {_q('s_' + c)}" for c in FEATURE_NAMES)
    return (f"tr AS ({curated_features_sql()}), te AS ({curated_features_sql('application_test')}), "
            f"med AS (SELECT {med} FROM tr), mom AS (SELECT med.*, {mom} FROM tr, med GROUP BY ALL)")


def _scaled(source: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT SK_ID_CURR, {_s(c)} AS feature, CASE WHEN {_q('s_' + c)} = 0 THEN 0.0 ELSE "
        f"(coalesce({_q(c)}, {_q('m_' + c)}) - {_q('a_' + c)}) / {_q('s_' + c)} END AS value "
        f"FROM {source}, mom WHERE {_q('m_' + c)} IS NOT NULL" for c in FEATURE_NAMES)


IMPUTE_AND_SCALE_SQL = f"WITH {_fit_cte()}\n" + _scaled("te")

MINMAX_SCALE_SQL = f"WITH tr AS ({curated_features_sql()}), te AS ({curated_features_sql('application_test')}), " \
    "mm AS (SELECT " + ", ".join(f"min({_q(c)}) AS {_q('lo_' + c)}, max({_q(c)}) AS {_q('hi_' + c)}"
                                 for c in FEATURE_NAMES) + " FROM tr)\n" + "\nUNION ALL\n".join(
    f"SELECT SK_ID_CURR, {_s(c)} AS feature, CASE WHEN {_q(c)} IS NULL OR {_q('lo_' + c)} IS NULL THEN NULL "
    f"WHEN {_q('hi_' + c)} = {_q('lo_' + c)} THEN 0.0 "
    f"ELSE ({_q(c)} - {_q('lo_' + c)}) / ({_q('hi_' + c)} - {_q('lo_' + c)}) END AS value FROM te, mm"
    for c in FEATURE_NAMES)

QUANTILE_PROFILE_BUILD_SQL = f"""
WITH {_fit_cte()}, v AS ({_scaled("tr")}),
e AS (SELECT feature, quantile_cont(value, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM v GROUP BY feature),
ok AS (SELECT * FROM e WHERE len(list_distinct(q)) = 5)
SELECT feature, b AS bucket, q[b] AS left_value, q[b + 1] AS right_value FROM ok, range(1, 5) t(b)
"""

APPLICANT_QUARTILE_PROFILE_SQL = f"""
WITH {_fit_cte()}, v AS ({_scaled("tr")}), t AS ({_scaled("te")}),
e AS (SELECT feature, quantile_cont(value, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM v GROUP BY feature),
ok AS (SELECT * FROM e WHERE len(list_distinct(q)) = 5),
placed AS (
  SELECT t.SK_ID_CURR, t.feature,
         CASE WHEN t.value IS NULL THEN NULL WHEN t.value <= q[1] THEN 1 WHEN t.value > q[5] THEN 4
              ELSE len(list_filter([q[2], q[3], q[4]], lambda e: e < t.value)) + 1 END::INT AS bucket,
         CASE WHEN t.value IS NULL THEN false ELSE t.value < q[1] OR t.value > q[5] END AS exceeded
  FROM t JOIN ok USING (feature))
SELECT *, max(exceeded::INT) OVER (PARTITION BY SK_ID_CURR) AS exceeds_known_data FROM placed
"""

FEATURE_STORE_UPSERT_SQL = f"""
WITH tr AS ({curated_features_sql()}), te AS ({curated_features_sql('application_test')})
SELECT * FROM tr WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM te)
UNION ALL SELECT * FROM te
"""

APPLICANT_LOOKUP_SQL = curated_features_sql()
