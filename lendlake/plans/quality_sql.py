"""Reference SQL (DuckDB dialect, raw tables as views under their names) for profiles and quality checks."""

from lendlake.sources.tables import RAW_SCHEMAS

SENTINEL_PROFILE_SQL = """
WITH a AS (SELECT NAME_INCOME_TYPE, DAYS_EMPLOYED FROM application_train
           UNION ALL SELECT NAME_INCOME_TYPE, DAYS_EMPLOYED FROM application_test)
SELECT NAME_INCOME_TYPE AS name_income_type, count(*) AS applicants,
       count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS sentinel_count, max(DAYS_EMPLOYED) AS max_days_employed
FROM a GROUP BY 1
ORDER BY name_income_type
"""

DOMAIN_CHECKS_SQL = """
SELECT 'target_binary' AS rule, count(*) AS checked_rows,
       count(*) FILTER (WHERE TARGET IS NULL OR TARGET NOT IN (0, 1)) AS violations FROM application_train
UNION ALL
SELECT 'income_positive', count(*), count(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL
       OR lower(CAST(AMT_INCOME_TOTAL AS VARCHAR)) = 'nan' OR AMT_INCOME_TOTAL <= 0) FROM application_train
UNION ALL
SELECT 'prev_status_known', count(*), count(*) FILTER (WHERE NAME_CONTRACT_STATUS NOT IN ('Approved', 'Canceled', 'Refused', 'Unused offer')) FROM previous_application
UNION ALL
SELECT 'down_payment_non_negative', count(*), count(*) FILTER (WHERE AMT_DOWN_PAYMENT < 0
       AND lower(CAST(AMT_DOWN_PAYMENT AS VARCHAR)) <> 'nan') FROM previous_application
UNION ALL
SELECT 'bureau_active_known', count(*), count(*) FILTER (WHERE CREDIT_ACTIVE NOT IN ('Active', 'Closed', 'Sold', 'Bad debt')) FROM bureau
UNION ALL
SELECT 'debt_non_negative', count(*), count(*) FILTER (WHERE AMT_CREDIT_SUM_DEBT < 0
       AND lower(CAST(AMT_CREDIT_SUM_DEBT AS VARCHAR)) <> 'nan') FROM bureau
UNION ALL
SELECT 'balance_status_known', count(*), count(*) FILTER (WHERE STATUS NOT IN ('0', '1', '2', '3', '4', '5', 'C', 'X')) FROM bureau_balance
"""


def _key_rows(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS rows, count({key}) AS non_null_keys, "
            f"count(DISTINCT {key}) AS distinct_keys, count({key}) - count(DISTINCT {key}) AS duplicate_keys "
            f"FROM {table}")


KEY_PROFILE_SQL = "\nUNION ALL\n".join(_key_rows(t, k) for t, k in (
    ("application_train", "SK_ID_CURR"), ("application_test", "SK_ID_CURR"),
    ("bureau", "SK_ID_CURR"), ("bureau", "SK_ID_BUREAU"), ("bureau_balance", "SK_ID_BUREAU"),
    ("previous_application", "SK_ID_CURR"), ("previous_application", "SK_ID_PREV"),
    ("pos_cash_balance", "SK_ID_CURR"), ("pos_cash_balance", "SK_ID_PREV"),
    ("credit_card_balance", "SK_ID_CURR"), ("credit_card_balance", "SK_ID_PREV"),
    ("installments_payments", "SK_ID_CURR"), ("installments_payments", "SK_ID_PREV"),
))


def _dup_rows(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) "
            f"AS duplicate_rows")


DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(_dup_rows(t) for t in (
    "application_train", "application_test", "bureau", "bureau_balance", "previous_application",
    "pos_cash_balance", "credit_card_balance", "installments_payments",
))

def category_profile_sql(string_columns: list[str]) -> str:
    """Top five values per string column (NULL as a value, ties by value, NULL last) with cardinality."""
    parts = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM application_train" for c in string_columns)
    return f"""
WITH v AS ({parts}),
c AS (SELECT column_name, value, count(*) AS count FROM v GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS rank,
             count(value) OVER (PARTITION BY column_name) AS cardinality FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count, cardinality FROM r WHERE rank <= 5
"""


# The string columns of the labelled application table, in stored order (from its declared schema).
APPLICATION_STRING_COLUMNS = [
    field.split()[0] for field in RAW_SCHEMAS["application_train"].split(", ") if field.split()[1] == "STRING"
]

CATEGORY_PROFILE_SQL = category_profile_sql(APPLICATION_STRING_COLUMNS)


def _fields(table: str) -> list[tuple[str, str]]:
    """(column, SQL type) of a raw table in stored order, from its declared schema."""
    return [(f.split()[0], f.split()[1]) for f in RAW_SCHEMAS[table].split(", ")]


def _is_nan(c: str) -> str:
    return f"lower(CAST({c} AS VARCHAR)) = 'nan'"


def _num(c: str, sql_type: str) -> str:
    """A numeric column as DOUBLE with NaN read as NULL."""
    if sql_type == "DOUBLE":
        return f"(CASE WHEN {_is_nan(c)} THEN NULL ELSE {c} END)"
    return f"CAST({c} AS DOUBLE)"


def _rnd(expr: str, digits: int) -> str:
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {digits}) AS DOUBLE)"


NUMERIC_TYPES = ("INT", "BIGINT", "DOUBLE")

NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max "
    f"FROM (SELECT {_num(c, t)} AS v FROM application_train)"
    for c, t in _fields("application_train") if t in NUMERIC_TYPES
) + "\nORDER BY column_name"

MISSING_PROFILE_SQL = f"""
WITH m AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR {_is_nan(c)}" if t == "DOUBLE" else "") + ") AS missing_count, count(*) AS n FROM application_train"
    for c, t in _fields("application_train"))}),
p AS (SELECT column_name, missing_count, {_rnd('100.0 * missing_count / n', 2)} AS missing_pct FROM m)
SELECT column_name, missing_count, missing_pct,
       CAST(count(*) FILTER (WHERE missing_pct > 50) OVER () AS INTEGER) AS over_50,
       CAST(count(*) FILTER (WHERE missing_pct > 80) OVER () AS INTEGER) AS over_80,
       CAST(count(*) FILTER (WHERE missing_pct > 95) OVER () AS INTEGER) AS over_95
FROM p ORDER BY missing_pct DESC, column_name
"""

NON_FINITE_PROFILE_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {_is_nan(c)}) AS nan_count, "
    f"count(*) FILTER (WHERE lower(CAST({c} AS VARCHAR)) IN ('inf', '-inf')) AS inf_count FROM {table}"
    for table in ("application_train", "application_test", "bureau", "previous_application", "pos_cash_balance",
                  "credit_card_balance", "installments_payments")
    for c, t in _fields(table) if t == "DOUBLE"
) + ") WHERE nan_count + inf_count > 0 ORDER BY table_name, column_name"

CONSTANT_COLUMNS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(CASE WHEN count({c}) = 0 THEN 0 "
    f"WHEN count({c}) = count(*) AND min({c}) = max({c}) THEN 1 END AS INTEGER) AS distinct_values "
    f"FROM application_train"
    for c, _ in _fields("application_train")
) + ") WHERE distinct_values IS NOT NULL ORDER BY column_name"

_REFERENCES = (
    ("bureau", "SK_ID_CURR", ("application_train", "application_test")),
    ("bureau_balance", "SK_ID_BUREAU", ("bureau",)),
    ("previous_application", "SK_ID_CURR", ("application_train", "application_test")),
    ("pos_cash_balance", "SK_ID_CURR", ("application_train", "application_test")),
    ("pos_cash_balance", "SK_ID_PREV", ("previous_application",)),
    ("credit_card_balance", "SK_ID_CURR", ("application_train", "application_test")),
    ("credit_card_balance", "SK_ID_PREV", ("previous_application",)),
    ("installments_payments", "SK_ID_CURR", ("application_train", "application_test")),
    ("installments_payments", "SK_ID_PREV", ("previous_application",)),
)

REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{key}' AS key_column, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE {key} IS NOT NULL AND {key} NOT IN ("
    + " UNION ".join(f"SELECT {key} FROM {p} WHERE {key} IS NOT NULL" for p in parents) + ")) AS orphan_rows, "
    f"count(DISTINCT {key}) FILTER (WHERE {key} IS NOT NULL AND {key} NOT IN ("
    + " UNION ".join(f"SELECT {key} FROM {p} WHERE {key} IS NOT NULL" for p in parents) + ")) AS orphan_keys "
    f"FROM {child}"
    for child, key, parents in _REFERENCES
)

_TRAIN_COLS = [c for c, _ in _fields("application_train")]
_TEST_COLS = [c for c, _ in _fields("application_test")]

TRAIN_TEST_DELTA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {str(c.lower() in {x.lower() for x in _TRAIN_COLS}).upper()} AS in_train, "
    f"{str(c.lower() in {x.lower() for x in _TEST_COLS}).upper()} AS in_test, "
    f"(SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows"
    for c in _TRAIN_COLS + [x for x in _TEST_COLS if x.lower() not in {y.lower() for y in _TRAIN_COLS}]
)

_INVENTORY_TABLES = ("application_train", "application_test", "bureau", "bureau_balance", "previous_application",
                     "pos_cash_balance", "credit_card_balance", "installments_payments")

DATASET_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {len(_fields(t))} AS column_count, "
    f"{str('SK_ID_CURR' in [c for c, _ in _fields(t)]).upper()} AS has_applicant_key, "
    f"[{', '.join(repr(c) for c, _ in _fields(t)[:8])}] AS first_columns FROM {t}"
    for t in _INVENTORY_TABLES
)
