"""The applicant analytics mart and its narrow split tables.

The mart holds one row per labelled applicant: 19 pass-through application
columns (lower-cased), age and employment in years, three affordability
ratios, and six compact history measures.  Applicants without a history get 0
for its measures; history rows of applicants that are not in the application
table are ignored by the left join.

Each compact history measure is one aggregate per history table keyed by the
applicant, and the three aggregates are left-joined onto the applicants on the
same key: with AQE the small aggregates are broadcast, otherwise all sides are
hash-partitioned once on the key and joined without further exchanges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import EMPLOYMENT_SENTINEL, days_to_years, money_total, safe_ratio
from lendlake.plans.history import bureau_balance_by_applicant, card_utilisation, is_late
from lendlake.sources import storage
from lendlake.sources.tables import read_clean

# Application columns passed through to the mart, in mart order (lower-cased on the way).
PASS_THROUGH = (
    "SK_ID_CURR", "TARGET", "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
    "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
)
PASS_THROUGH_TAIL = ("OCCUPATION_TYPE", "ORGANIZATION_TYPE", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")

APPLICANT_COLUMNS = (
    [c.lower() for c in PASS_THROUGH]
    + ["age_years", "employment_years"]
    + [c.lower() for c in PASS_THROUGH_TAIL]
    + ["credit_income_ratio", "annuity_income_ratio", "credit_goods_ratio"]
)

# The narrow tables the mart splits into, with their columns beyond the key.
SPLIT_TABLES: dict[str, tuple[str, ...]] = {
    "applicants": tuple(c for c in APPLICANT_COLUMNS if c != "sk_id_curr"),
    "bureau_summary": ("bureau_credit_count", "bureau_total_debt"),
    "previous_application_summary": ("prev_app_count", "prev_refusal_rate"),
    "installment_summary": ("total_payment_amount", "late_payment_ratio"),
}

MART_COLUMNS = (
    APPLICANT_COLUMNS
    + list(SPLIT_TABLES["bureau_summary"])
    + list(SPLIT_TABLES["previous_application_summary"])
    + list(SPLIT_TABLES["installment_summary"])
)


def applicant_profile(app: DataFrame) -> DataFrame:
    """Application rows to the 25 applicant columns of the mart."""
    low = app.withColumnsRenamed({c: c.lower() for c in app.columns})
    return low.select(
        *[c.lower() for c in PASS_THROUGH],
        F.round(days_to_years("days_birth"), 1).alias("age_years"),
        F.round(days_to_years(F.nullif(F.col("days_employed"), F.lit(EMPLOYMENT_SENTINEL))), 1).alias(
            "employment_years"
        ),
        *[c.lower() for c in PASS_THROUGH_TAIL],
        F.round(safe_ratio("amt_credit", "amt_income_total"), 2).alias("credit_income_ratio"),
        F.round(safe_ratio("amt_annuity", "amt_income_total"), 2).alias("annuity_income_ratio"),
        F.round(safe_ratio("amt_credit", "amt_goods_price"), 2).alias("credit_goods_ratio"),
    )


def bureau_measures(bureau: DataFrame) -> DataFrame:
    """bureau_credit_count (rows) and bureau_total_debt (rounded sum of known debt) per applicant."""
    return bureau.groupBy(F.col("SK_ID_CURR").alias("sk_id_curr")).agg(
        F.count(F.lit(1)).cast("int").alias("bureau_credit_count"),
        money_total("AMT_CREDIT_SUM_DEBT").alias("bureau_total_debt"),
    )


def prior_measures(prev: DataFrame) -> DataFrame:
    """prev_app_count (rows) and prev_refusal_rate (share with status exactly 'Refused', 4 decimals)."""
    return prev.groupBy(F.col("SK_ID_CURR").alias("sk_id_curr")).agg(
        F.count(F.lit(1)).cast("int").alias("prev_app_count"),
        F.round(F.count(F.when(F.col("NAME_CONTRACT_STATUS") == "Refused", 1)) / F.count(F.lit(1)), 4).alias(
            "prev_refusal_rate"
        ),
    )


def instalment_measures(inst: DataFrame) -> DataFrame:
    """total_payment_amount and late_payment_ratio (unpaid rows count, are not late) per applicant."""
    return inst.groupBy(F.col("SK_ID_CURR").alias("sk_id_curr")).agg(
        money_total("AMT_PAYMENT").alias("total_payment_amount"),
        F.round(F.sum(is_late()) / F.count(F.lit(1)), 4).alias("late_payment_ratio"),
    )


_ZERO_DEFAULTS = {
    "bureau_credit_count": 0,
    "bureau_total_debt": 0.0,
    "prev_app_count": 0,
    "prev_refusal_rate": 0.0,
    "total_payment_amount": 0.0,
    "late_payment_ratio": 0.0,
}


def _read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "app": read_clean(spark, data_dir, "application_train", list(PASS_THROUGH) + list(PASS_THROUGH_TAIL)
                          + ["DAYS_BIRTH", "DAYS_EMPLOYED"]),
        "bureau": read_clean(spark, data_dir, "bureau", ["SK_ID_CURR", "AMT_CREDIT_SUM_DEBT"]),
        "prev": read_clean(spark, data_dir, "previous_application", ["SK_ID_CURR", "NAME_CONTRACT_STATUS"]),
        "inst": read_clean(spark, data_dir, "installments_payments",
                           ["SK_ID_CURR", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_PAYMENT"]),
    }


def assemble_mart(app: DataFrame, bureau: DataFrame, prev: DataFrame, inst: DataFrame,
                  parts: tuple[str, ...] = ("bureau", "prev", "inst")) -> DataFrame:
    """Applicant profile left-joined with the chosen compact history measures (0 when absent)."""
    out = applicant_profile(app)
    measures = {"bureau": (bureau, bureau_measures), "prev": (prev, prior_measures),
                "inst": (inst, instalment_measures)}
    added: list[str] = []
    for part in parts:
        frame, fn = measures[part]
        m = fn(frame)
        out = out.join(m, "sk_id_curr", "left")
        added += [c for c in m.columns if c != "sk_id_curr"]
    return out.fillna({c: _ZERO_DEFAULTS[c] for c in added})


def analytics_frame(spark: SparkSession, data_dir: str,
                    parts: tuple[str, ...] = ("bureau", "prev", "inst")) -> DataFrame:
    """The mart as a lazy DataFrame; `parts` limits which history tables are read and joined."""
    src = _read_inputs(spark, data_dir)
    return assemble_mart(src["app"], src["bureau"], src["prev"], src["inst"], parts)


def check_one_row_per_applicant(df: DataFrame, key: str = "sk_id_curr") -> None:
    """Fail before writing when the key is NULL or repeated (one aggregate, no collect of rows)."""
    stats = df.agg(
        F.count(F.lit(1)).alias("n"), F.count(key).alias("nn"), F.count_distinct(key).alias("nd")
    ).first()
    if not (stats["n"] == stats["nn"] == stats["nd"]):
        raise ValueError(f"{key} is not one row per applicant: {stats.asDict()}")


def build_mart(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build the mart, check its key, store it as the new snapshot of `out_dir`, return the stored rows."""
    storage.shared_dir(spark)
    mart = analytics_frame(spark, data_dir).select(*MART_COLUMNS)
    mart = mart.checkpoint(eager=True)
    check_one_row_per_applicant(mart)
    return storage.replace_table(mart, out_dir)


def analytics_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the applicant analytics table in the session's shared folder."""
    return build_mart(spark, data_dir, storage.warehouse(spark, "applicant_analytics"))


def split_mart(mart: DataFrame) -> dict[str, DataFrame]:
    """The four narrow tables, each keyed by sk_id_curr, one row per applicant."""
    return {name: mart.select("sk_id_curr", *cols) for name, cols in SPLIT_TABLES.items()}


def reassemble(parts: dict[str, DataFrame]) -> DataFrame:
    out = parts["applicants"]
    for name in ("bureau_summary", "previous_application_summary", "installment_summary"):
        out = out.join(parts[name], "sk_id_curr", "left")
    return out.select(*MART_COLUMNS)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two frames with the same columns (NULL equals NULL)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def split_and_check(mart: DataFrame, out_root: str) -> DataFrame:
    """Store the four narrow tables, then report rows, columns and whether they rejoin to the mart."""
    spark = mart.sparkSession
    stored = {name: storage.replace_table(df, f"{out_root}/{name}") for name, df in split_mart(mart).items()}
    applicants = stored["applicants"].select("sk_id_curr")
    for name, df in stored.items():
        if not df.select("sk_id_curr").join(applicants, "sk_id_curr", "left_anti").isEmpty():
            raise ValueError(f"{name} holds applicants that are missing from applicants")
    ok = same_rows(reassemble(stored), mart.select(*MART_COLUMNS))
    counts = {name: df.count() for name, df in stored.items()}
    rows = [(name, counts[name], len(df.columns), ok) for name, df in stored.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int, reassembles boolean")


def mart_split_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = analytics_mart_build(spark, data_dir)
    return split_and_check(mart, storage.warehouse(spark, "mart"))


def applicant_lookup_frame(mart: DataFrame, ids: DataFrame) -> DataFrame:
    """Analytics values for a list of applicant ids (column sk_id_curr); unknown ids get found = false."""
    wanted = ids.select(F.col("sk_id_curr").cast("bigint").alias("sk_id_curr")).distinct()
    values = mart.select("sk_id_curr", "amt_income_total", "prev_refusal_rate", "late_payment_ratio").withColumn(
        "found", F.lit(True)
    )
    return wanted.join(values, "sk_id_curr", "left").select(
        "sk_id_curr",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "amt_income_total",
        "prev_refusal_rate",
        "late_payment_ratio",
    )


def delinquency_measures(rows: DataFrame, prefix: str, *more: Column) -> DataFrame:
    """Contracts and share of months past due per applicant."""
    return rows.groupBy(F.col("SK_ID_CURR").alias("sk_id_curr")).agg(
        F.count_distinct("SK_ID_PREV").alias(f"{prefix}_contract_count"),
        F.round(F.count(F.when(F.col("SK_DPD") > 0, 1)) / F.count(F.lit(1)), 4).alias(f"{prefix}_dpd_ratio"), *more)


def delinquency_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment behaviour on cash loans, cards and bureau lines per labelled applicant; 0 without history."""
    bureau = bureau_balance_by_applicant(spark, data_dir).select("sk_id_curr", F.col("total_overdue_months").alias("bureau_total_overdue_months"))
    pos = delinquency_measures(read_clean(spark, data_dir, "pos_cash_balance", ["SK_ID_CURR", "SK_ID_PREV", "SK_DPD"]), "pos")
    card = read_clean(spark, data_dir, "credit_card_balance",
                      ["SK_ID_CURR", "SK_ID_PREV", "SK_DPD", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_PAYMENT_CURRENT"])
    card = delinquency_measures(card, "cc", F.round(F.avg(card_utilisation()), 4).alias("cc_avg_utilization"),
                                money_total("AMT_PAYMENT_CURRENT").alias("cc_total_payment"))
    out = read_clean(spark, data_dir, "application_train", ["SK_ID_CURR"]).withColumnRenamed("SK_ID_CURR", "sk_id_curr")
    for measures in (bureau, pos, card):
        out = out.join(measures, "sk_id_curr", "left")
    return out.fillna(0).select(
        "sk_id_curr", F.col("bureau_total_overdue_months").cast("bigint").alias("bureau_total_overdue_months"), "pos_contract_count", "pos_dpd_ratio",
        "cc_contract_count", "cc_avg_utilization", "cc_total_payment", "cc_dpd_ratio")


def delinquency_mart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the applicants' payment behaviour, replacing the earlier table."""
    return storage.replace_table(delinquency_frame(spark, data_dir), storage.warehouse(spark, "mart", "delinquency"))
