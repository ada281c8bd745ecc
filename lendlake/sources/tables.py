"""Raw lending tables: declared schemas and column-pruned reads.

Every raw table is read with a declared schema, never with inference, so that a
malformed file fails loudly instead of silently changing a column type.  Reads
return plain DataFrames; callers select the columns they need right after the
read so that Catalyst prunes the Parquet scan to those columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DOCUMENT_FLAGS = ", ".join(f"FLAG_DOCUMENT_{i} INT" for i in range(2, 22))

_APPLICATION_HEAD = "SK_ID_CURR BIGINT"
_APPLICATION_BODY = (
    "NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING, FLAG_OWN_CAR STRING, FLAG_OWN_REALTY STRING, "
    "CNT_CHILDREN INT, AMT_INCOME_TOTAL DOUBLE, AMT_CREDIT DOUBLE, AMT_ANNUITY DOUBLE, AMT_GOODS_PRICE DOUBLE, "
    "NAME_TYPE_SUITE STRING, NAME_INCOME_TYPE STRING, NAME_EDUCATION_TYPE STRING, NAME_FAMILY_STATUS STRING, "
    "NAME_HOUSING_TYPE STRING, REGION_POPULATION_RELATIVE DOUBLE, DAYS_BIRTH INT, DAYS_EMPLOYED INT, "
    "DAYS_REGISTRATION DOUBLE, DAYS_ID_PUBLISH INT, OWN_CAR_AGE DOUBLE, FLAG_MOBIL INT, FLAG_EMP_PHONE INT, "
    "FLAG_WORK_PHONE INT, FLAG_PHONE INT, FLAG_EMAIL INT, OCCUPATION_TYPE STRING, CNT_FAM_MEMBERS DOUBLE, "
    "REGION_RATING_CLIENT INT, WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START INT, "
    "ORGANIZATION_TYPE STRING, EXT_SOURCE_1 DOUBLE, EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE, "
    "APARTMENTS_AVG DOUBLE, TOTALAREA_MODE DOUBLE, DAYS_LAST_PHONE_CHANGE DOUBLE, "
    f"{_DOCUMENT_FLAGS}, AMT_REQ_CREDIT_BUREAU_YEAR DOUBLE"
)

# The building that an applicant lives in: each measure as average, mode and median.
_BUILDING = ("APARTMENTS", "BASEMENTAREA", "YEARS_BEGINEXPLUATATION", "YEARS_BUILD", "COMMONAREA", "ELEVATORS", "ENTRANCES", "FLOORSMAX",
             "FLOORSMIN", "LANDAREA", "LIVINGAPARTMENTS", "LIVINGAREA", "NONLIVINGAPARTMENTS", "NONLIVINGAREA")
_DETAILS = ", ".join([
    "SK_ID_CURR BIGINT, FLAG_CONT_MOBILE INT, REGION_RATING_CLIENT_W_CITY INT, REG_REGION_NOT_LIVE_REGION INT, "
    "REG_REGION_NOT_WORK_REGION INT, LIVE_REGION_NOT_WORK_REGION INT, REG_CITY_NOT_LIVE_CITY INT, REG_CITY_NOT_WORK_CITY INT, "
    "LIVE_CITY_NOT_WORK_CITY INT",
    *(f"{measure}_{kind} DOUBLE" for kind in ("AVG", "MODE", "MEDI") for measure in _BUILDING if (measure, kind) != ("APARTMENTS", "AVG")),
    "FONDKAPREMONT_MODE STRING, HOUSETYPE_MODE STRING, WALLSMATERIAL_MODE STRING, EMERGENCYSTATE_MODE STRING",
    *(f"{kind}_{days}_CNT_SOCIAL_CIRCLE DOUBLE" for days in (30, 60) for kind in ("OBS", "DEF")),
    *(f"AMT_REQ_CREDIT_BUREAU_{period} DOUBLE" for period in ("HOUR", "DAY", "WEEK", "MON", "QRT")),
])

# Declared schema of every raw table, in stored column order.
RAW_SCHEMAS: dict[str, str] = {
    "application_train": f"{_APPLICATION_HEAD}, TARGET INT, {_APPLICATION_BODY}",
    "application_test": f"{_APPLICATION_HEAD}, {_APPLICATION_BODY}",
    "application_details": _DETAILS,
    "bureau": (
        "SK_ID_CURR BIGINT, SK_ID_BUREAU BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING, DAYS_CREDIT INT, "
        "CREDIT_DAY_OVERDUE INT, DAYS_CREDIT_ENDDATE DOUBLE, CNT_CREDIT_PROLONG INT, AMT_CREDIT_SUM DOUBLE, "
        "AMT_CREDIT_SUM_DEBT DOUBLE, AMT_CREDIT_SUM_LIMIT DOUBLE, AMT_CREDIT_SUM_OVERDUE DOUBLE, "
        "CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE INT, AMT_ANNUITY DOUBLE"
    ),
    "bureau_balance": "SK_ID_BUREAU BIGINT, MONTHS_BALANCE INT, STATUS STRING",
    "previous_application": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, AMT_APPLICATION DOUBLE, "
        "AMT_CREDIT DOUBLE, AMT_ANNUITY DOUBLE, AMT_DOWN_PAYMENT DOUBLE, NAME_CONTRACT_STATUS STRING, "
        "DAYS_DECISION INT, NAME_CASH_LOAN_PURPOSE STRING, CNT_PAYMENT DOUBLE, NAME_CLIENT_TYPE STRING"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, CNT_INSTALMENT DOUBLE, "
        "CNT_INSTALMENT_FUTURE DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD INT, SK_DPD_DEF INT"
    ),
    "credit_card_balance": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, AMT_BALANCE DOUBLE, "
        "AMT_CREDIT_LIMIT_ACTUAL DOUBLE, AMT_DRAWINGS_CURRENT DOUBLE, AMT_PAYMENT_CURRENT DOUBLE, "
        "AMT_INST_MIN_REGULARITY DOUBLE, CNT_DRAWINGS_CURRENT DOUBLE, CNT_INSTALMENT_MATURE_CUM DOUBLE, "
        "NAME_CONTRACT_STATUS STRING, SK_DPD INT, SK_DPD_DEF INT"
    ),
    "installments_payments": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION DOUBLE, NUM_INSTALMENT_NUMBER INT, "
        "DAYS_INSTALMENT DOUBLE, DAYS_ENTRY_PAYMENT DOUBLE, AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE, "
        "LOAD_TS TIMESTAMP_NTZ"
    ),
    "chat_messages": "SESSION_ID STRING, TURN INT, MESSAGE STRING, SENT_AT TIMESTAMP_NTZ",
}

# The eight raw lending tables, in the order reports list them.
LENDING_TABLES: tuple[str, ...] = (
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)

APPLICANT_KEY = "SK_ID_CURR"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table with the columns that its files hold, in their order."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one raw table with its declared schema and any further column that its files hold, or just `columns`."""
    declared = T.StructType.fromDDL(RAW_SCHEMAS[name])
    if columns and set(columns) <= set(declared.names):
        return spark.read.schema(declared).parquet(table_path(data_dir, name)).select(*columns)
    known = {n.lower() for n in declared.names}
    further = [f for f in read_stored(spark, data_dir, name).schema.fields if f.name.lower() not in known]
    df = spark.read.schema(T.StructType([*declared.fields, *further])).parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value (infinities included) is kept."""
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column) -> Column:
    """NaN and plus or minus infinity become NULL."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null_sql(name: str) -> str:
    """SQL text of `nan_to_null` for one column, kept under its name."""
    return f"CASE WHEN isnan({quote(name)}) THEN NULL ELSE {quote(name)} END AS {quote(name)}"


def finite_or_null_sql(name: str) -> str:
    """SQL text of `finite_or_null` for one column, kept under its name."""
    c = quote(name)
    return f"CASE WHEN isnan({c}) OR abs({c}) = double('Infinity') THEN NULL ELSE {c} END AS {c}"


def without_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column (one projection built as SQL text: one call for any width)."""
    doubles = set(double_columns(df))
    return df.selectExpr(*[nan_to_null_sql(c) if c in doubles else quote(c) for c in df.columns])


def read_clean(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Raw table with NaN read as NULL, the form every aggregate in this package expects (one projection)."""
    df = read_raw(spark, data_dir, name, columns)
    doubles = set(double_columns(df))
    return df.selectExpr(*[nan_to_null_sql(c) if c in doubles else quote(c) for c in (columns or df.columns)])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
