"""Declared layouts of the eight raw credit tables.

Every job reads its inputs under these schemas instead of inferring types,
so that a file with a changed layout is rejected before any work is done.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()

# The fourteen housing statistics; each appears with the suffixes _AVG, _MODE and _MEDI.
HOUSING_STATS = [
    "APARTMENTS", "BASEMENTAREA", "YEARS_BEGINEXPLUATATION", "YEARS_BUILD",
    "COMMONAREA", "ELEVATORS", "ENTRANCES", "FLOORSMAX", "FLOORSMIN", "LANDAREA",
    "LIVINGAPARTMENTS", "LIVINGAREA", "NONLIVINGAPARTMENTS", "NONLIVINGAREA",
]


def _application_fields(with_target: bool) -> list[tuple[str, T.DataType]]:
    head = [("SK_ID_CURR", L)] + ([("TARGET", I)] if with_target else [])
    body = [
        ("NAME_CONTRACT_TYPE", S), ("CODE_GENDER", S), ("FLAG_OWN_CAR", S),
        ("FLAG_OWN_REALTY", S), ("CNT_CHILDREN", D), ("AMT_INCOME_TOTAL", D),
        ("AMT_CREDIT", D), ("AMT_ANNUITY", D), ("AMT_GOODS_PRICE", D),
        ("NAME_TYPE_SUITE", S), ("NAME_INCOME_TYPE", S), ("NAME_EDUCATION_TYPE", S),
        ("NAME_FAMILY_STATUS", S), ("NAME_HOUSING_TYPE", S),
        ("REGION_POPULATION_RELATIVE", D), ("DAYS_BIRTH", D), ("DAYS_EMPLOYED", D),
        ("DAYS_REGISTRATION", D), ("DAYS_ID_PUBLISH", D), ("OWN_CAR_AGE", D),
        ("FLAG_MOBIL", I), ("FLAG_EMP_PHONE", I), ("FLAG_WORK_PHONE", I),
        ("FLAG_CONT_MOBILE", I), ("FLAG_PHONE", I), ("FLAG_EMAIL", I),
        ("OCCUPATION_TYPE", S), ("CNT_FAM_MEMBERS", D), ("REGION_RATING_CLIENT", I),
        ("REGION_RATING_CLIENT_W_CITY", I), ("WEEKDAY_APPR_PROCESS_START", S),
        ("HOUR_APPR_PROCESS_START", I), ("REG_REGION_NOT_LIVE_REGION", I),
        ("REG_REGION_NOT_WORK_REGION", I), ("LIVE_REGION_NOT_WORK_REGION", I),
        ("REG_CITY_NOT_LIVE_CITY", I), ("REG_CITY_NOT_WORK_CITY", I),
        ("LIVE_CITY_NOT_WORK_CITY", I), ("ORGANIZATION_TYPE", S),
        ("EXT_SOURCE_1", D), ("EXT_SOURCE_2", D), ("EXT_SOURCE_3", D),
    ]
    housing = [(f"{s}_{suffix}", D) for suffix in ("AVG", "MODE", "MEDI") for s in HOUSING_STATS]
    tail = [
        ("FONDKAPREMONT_MODE", S), ("HOUSETYPE_MODE", S), ("TOTALAREA_MODE", D),
        ("WALLSMATERIAL_MODE", S), ("EMERGENCYSTATE_MODE", S),
        ("OBS_30_CNT_SOCIAL_CIRCLE", D), ("DEF_30_CNT_SOCIAL_CIRCLE", D),
        ("OBS_60_CNT_SOCIAL_CIRCLE", D), ("DEF_60_CNT_SOCIAL_CIRCLE", D),
        ("DAYS_LAST_PHONE_CHANGE", D),
    ]
    documents = [(f"FLAG_DOCUMENT_{i}", I) for i in range(2, 22)]
    bureau_requests = [(f"AMT_REQ_CREDIT_BUREAU_{p}", D)
                       for p in ("HOUR", "DAY", "WEEK", "MON", "QRT", "YEAR")]
    return head + body + housing + tail + documents + bureau_requests


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


APPLICATION_TRAIN = _struct(_application_fields(True))
APPLICATION_TEST = _struct(_application_fields(False))

BUREAU = _struct([
    ("SK_ID_CURR", L), ("SK_ID_BUREAU", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
    ("DAYS_CREDIT", D), ("CREDIT_DAY_OVERDUE", D), ("DAYS_CREDIT_ENDDATE", D),
    ("DAYS_ENDDATE_FACT", D), ("AMT_CREDIT_MAX_OVERDUE", D), ("CNT_CREDIT_PROLONG", D),
    ("AMT_CREDIT_SUM", D), ("AMT_CREDIT_SUM_DEBT", D), ("AMT_CREDIT_SUM_LIMIT", D),
    ("AMT_CREDIT_SUM_OVERDUE", D), ("CREDIT_TYPE", S), ("DAYS_CREDIT_UPDATE", D),
    ("AMT_ANNUITY", D),
])

BUREAU_BALANCE = _struct([("SK_ID_BUREAU", L), ("MONTHS_BALANCE", I), ("STATUS", S)])

PREVIOUS_APPLICATION = _struct([
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NAME_CONTRACT_TYPE", S), ("AMT_ANNUITY", D),
    ("AMT_APPLICATION", D), ("AMT_CREDIT", D), ("AMT_DOWN_PAYMENT", D),
    ("AMT_GOODS_PRICE", D), ("WEEKDAY_APPR_PROCESS_START", S),
    ("HOUR_APPR_PROCESS_START", I), ("FLAG_LAST_APPL_PER_CONTRACT", S),
    ("NFLAG_LAST_APPL_IN_DAY", I), ("RATE_DOWN_PAYMENT", D), ("RATE_INTEREST_PRIMARY", D),
    ("RATE_INTEREST_PRIVILEGED", D), ("NAME_CASH_LOAN_PURPOSE", S),
    ("NAME_CONTRACT_STATUS", S), ("DAYS_DECISION", D), ("NAME_PAYMENT_TYPE", S),
    ("CODE_REJECT_REASON", S), ("NAME_TYPE_SUITE", S), ("NAME_CLIENT_TYPE", S),
    ("NAME_GOODS_CATEGORY", S), ("NAME_PORTFOLIO", S), ("NAME_PRODUCT_TYPE", S),
    ("CHANNEL_TYPE", S), ("SELLERPLACE_AREA", D), ("NAME_SELLER_INDUSTRY", S),
    ("CNT_PAYMENT", D), ("NAME_YIELD_GROUP", S), ("PRODUCT_COMBINATION", S),
    ("DAYS_FIRST_DRAWING", D), ("DAYS_FIRST_DUE", D), ("DAYS_LAST_DUE_1ST_VERSION", D),
    ("DAYS_LAST_DUE", D), ("DAYS_TERMINATION", D), ("NFLAG_INSURED_ON_APPROVAL", D),
])

POS_CASH_BALANCE = _struct([
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", I), ("CNT_INSTALMENT", D),
    ("CNT_INSTALMENT_FUTURE", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", I),
    ("SK_DPD_DEF", I),
])

INSTALLMENTS_PAYMENTS = _struct([
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", D),
    ("NUM_INSTALMENT_NUMBER", I), ("DAYS_INSTALMENT", D), ("DAYS_ENTRY_PAYMENT", D),
    ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D),
])

CREDIT_CARD_BALANCE = _struct([
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", I), ("AMT_BALANCE", D),
    ("AMT_CREDIT_LIMIT_ACTUAL", I), ("AMT_DRAWINGS_ATM_CURRENT", D),
    ("AMT_DRAWINGS_CURRENT", D), ("AMT_DRAWINGS_OTHER_CURRENT", D),
    ("AMT_DRAWINGS_POS_CURRENT", D), ("AMT_INST_MIN_REGULARITY", D),
    ("AMT_PAYMENT_CURRENT", D), ("AMT_PAYMENT_TOTAL_CURRENT", D),
    ("AMT_RECEIVABLE_PRINCIPAL", D), ("AMT_RECIVABLE", D), ("AMT_TOTAL_RECEIVABLE", D),
    ("CNT_DRAWINGS_ATM_CURRENT", D), ("CNT_DRAWINGS_CURRENT", I),
    ("CNT_DRAWINGS_OTHER_CURRENT", D), ("CNT_DRAWINGS_POS_CURRENT", D),
    ("CNT_INSTALMENT_MATURE_CUM", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", I),
    ("SK_DPD_DEF", I),
])

TABLES: dict[str, T.StructType] = {
    "application_train": APPLICATION_TRAIN,
    "application_test": APPLICATION_TEST,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "previous_application": PREVIOUS_APPLICATION,
    "pos_cash_balance": POS_CASH_BALANCE,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "credit_card_balance": CREDIT_CARD_BALANCE,
}

# The key column(s) that identify the owner of each row.
KEY_COLUMNS: dict[str, list[str]] = {
    "application_train": ["SK_ID_CURR"],
    "application_test": ["SK_ID_CURR"],
    "bureau": ["SK_ID_CURR", "SK_ID_BUREAU"],
    "bureau_balance": ["SK_ID_BUREAU"],
    "previous_application": ["SK_ID_PREV", "SK_ID_CURR"],
    "pos_cash_balance": ["SK_ID_PREV", "SK_ID_CURR"],
    "installments_payments": ["SK_ID_PREV", "SK_ID_CURR"],
    "credit_card_balance": ["SK_ID_PREV", "SK_ID_CURR"],
}
