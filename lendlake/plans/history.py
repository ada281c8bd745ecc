"""Per-applicant summaries of the six history tables.

Each summary reads one raw table (pruned to the columns it needs, NaN read as
NULL), evaluates all of its measures in one aggregate keyed by the applicant
(or bureau line), and derives ratios from the aggregated columns.  Every input
row counts, repeated deliveries included, and rows of applicants unknown to
the application tables are kept: filtering to known applicants is the job of
whoever joins the summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import positive_ratio, safe_ratio
from lendlake.operators import aggregate as A
from lendlake.sources.tables import nan_to_null, read_clean, read_raw

# Monthly bureau status codes as stored: delay buckets, severe delay buckets, on-time / closed.
OVERDUE_STATUSES = ("1", "2", "3", "4", "5")
SEVERE_STATUSES = ("3", "4", "5")
NORMAL_STATUSES = ("0", "C")


def summarise_bureau(bureau: DataFrame) -> DataFrame:
    """Credit-bureau lines to one row per applicant: counts by status and amount statistics."""
    status = F.col("CREDIT_ACTIVE")
    out = A.summarise(
        bureau,
        "SK_ID_CURR",
        [
            A.count("credit_count", "SK_ID_BUREAU"),
            A.count_if("active_count", status == "Active"),
            A.count_if("closed_count", status == "Closed"),
            A.count_if("sold_count", status == "Sold"),
            A.mean("avg_days_credit", "DAYS_CREDIT"),
            A.minimum("min_days_credit", "DAYS_CREDIT"),
            A.total("total_credit", "AMT_CREDIT_SUM"),
            A.mean("avg_credit", "AMT_CREDIT_SUM"),
            A.maximum("max_credit", "AMT_CREDIT_SUM"),
            A.total("total_debt", "AMT_CREDIT_SUM_DEBT"),
            A.mean("avg_debt", "AMT_CREDIT_SUM_DEBT"),
            A.total("total_limit", "AMT_CREDIT_SUM_LIMIT"),
            A.mean("avg_limit", "AMT_CREDIT_SUM_LIMIT"),
            A.total("total_overdue", "AMT_CREDIT_SUM_OVERDUE"),
            A.maximum("max_overdue", "AMT_CREDIT_SUM_OVERDUE"),
            A.count_if("overdue_count", F.col("AMT_CREDIT_SUM_OVERDUE") > 0),
            A.maximum("days_overdue_max", "CREDIT_DAY_OVERDUE"),
            A.total("total_prolong", F.col("CNT_CREDIT_PROLONG").cast("bigint")),
            A.maximum("max_prolong", "CNT_CREDIT_PROLONG"),
        ],
    )
    return out.withColumnRenamed("SK_ID_CURR", "sk_id_curr")


def bureau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [
        "SK_ID_CURR", "SK_ID_BUREAU", "CREDIT_ACTIVE", "DAYS_CREDIT", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT",
        "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE", "CREDIT_DAY_OVERDUE", "CNT_CREDIT_PROLONG",
    ]
    return summarise_bureau(read_clean(spark, data_dir, "bureau", cols))


def summarise_balance_by_line(balance: DataFrame, bureau_lines: DataFrame) -> DataFrame:
    """Monthly statuses to one row per bureau line that exists in `bureau_lines` (column SK_ID_BUREAU).

    The months are aggregated first, so the semi-join that drops lines unknown to the
    bureau table runs on one row per line instead of one row per month.
    """
    status = F.col("STATUS")
    per_line = A.summarise(
        balance,
        "SK_ID_BUREAU",
        [
            A.count("month_count", "MONTHS_BALANCE"),
            A.count_if("overdue_months", status.isin(*OVERDUE_STATUSES)),
            A.count_if("severe_months", status.isin(*SEVERE_STATUSES)),
            A.count_if("normal_months", status.isin(*NORMAL_STATUSES)),
            A.minimum("oldest_month", "MONTHS_BALANCE"),
            A.maximum("latest_month", "MONTHS_BALANCE"),
        ],
    )
    known = per_line.join(bureau_lines.select("SK_ID_BUREAU"), "SK_ID_BUREAU", "left_semi")
    return known.select(
        F.col("SK_ID_BUREAU").alias("sk_id_bureau"),
        "month_count",
        "overdue_months",
        "severe_months",
        "normal_months",
        "oldest_month",
        "latest_month",
        safe_ratio("overdue_months", "month_count").alias("overdue_ratio"),
        safe_ratio("severe_months", "month_count").alias("severe_ratio"),
    )


def bureau_balance_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    balance = read_clean(spark, data_dir, "bureau_balance")
    lines = read_clean(spark, data_dir, "bureau", ["SK_ID_BUREAU"])
    return summarise_balance_by_line(balance, lines)


def summarise_balance_by_applicant(by_line: DataFrame, bureau_link: DataFrame) -> DataFrame:
    """Roll line summaries up to applicants through the bureau link (inner: lines without months add nothing).

    The bureau table may hold copies of a line; the link is made distinct so that each line counts once.
    """
    link = bureau_link.select(
        F.col("SK_ID_BUREAU").alias("sk_id_bureau"), F.col("SK_ID_CURR").alias("sk_id_curr")
    ).distinct()
    joined = by_line.join(link, "sk_id_bureau", "inner")
    # as decimals, ratios have the same mean in whatever order they are added
    exact = lambda name: F.col(name).cast("decimal(28,18)")
    summary = A.summarise(
        joined,
        "sk_id_curr",
        [
            A.total("total_months", "month_count"),
            A.total("total_overdue_months", "overdue_months"),
            A.total("total_severe_months", "severe_months"),
            A.mean("avg_overdue_ratio", exact("overdue_ratio")),
            A.maximum("max_overdue_ratio", "overdue_ratio"),
            A.mean("avg_severe_ratio", exact("severe_ratio")),
        ],
    )
    return summary.withColumns({name: F.col(name).cast("double") for name in ("avg_overdue_ratio", "avg_severe_ratio")})


def bureau_balance_by_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    bureau = read_clean(spark, data_dir, "bureau", ["SK_ID_BUREAU", "SK_ID_CURR"])
    balance = read_clean(spark, data_dir, "bureau_balance")
    return summarise_balance_by_applicant(summarise_balance_by_line(balance, bureau), bureau)


def summarise_previous(prev: DataFrame) -> DataFrame:
    """Prior applications to one row per applicant: outcome counts, amount means, approval/refusal rates."""
    status = F.col("NAME_CONTRACT_STATUS")
    agg = A.summarise(
        prev,
        "SK_ID_CURR",
        [
            A.count("app_count", "SK_ID_PREV"),
            A.count_if("approved_count", status == "Approved"),
            A.count_if("refused_count", status == "Refused"),
            A.count_if("cancelled_count", status == "Canceled"),
            A.mean("avg_application", "AMT_APPLICATION"),
            A.mean("avg_credit", "AMT_CREDIT"),
            A.total("total_credit", "AMT_CREDIT"),
            A.maximum("max_credit", "AMT_CREDIT"),
            A.mean("avg_annuity", "AMT_ANNUITY"),
            A.mean("avg_down_payment", "AMT_DOWN_PAYMENT"),
            A.mean("avg_credit_application_ratio", safe_ratio("AMT_CREDIT", "AMT_APPLICATION")),
            A.count_if("down_payment_count", F.col("AMT_DOWN_PAYMENT") > 0),
        ],
    )
    return agg.select(
        F.col("SK_ID_CURR").alias("sk_id_curr"),
        *[c for c in agg.columns if c != "SK_ID_CURR"],
        safe_ratio("approved_count", "app_count").alias("approval_rate"),
        safe_ratio("refused_count", "app_count").alias("refusal_rate"),
    )


def previous_application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [
        "SK_ID_CURR", "SK_ID_PREV", "NAME_CONTRACT_STATUS", "AMT_APPLICATION", "AMT_CREDIT", "AMT_ANNUITY",
        "AMT_DOWN_PAYMENT",
    ]
    return summarise_previous(read_clean(spark, data_dir, "previous_application", cols))


def summarise_pos(pos: DataFrame) -> DataFrame:
    """Monthly cash-loan snapshots to one row per applicant: contracts, days past due, status ratios."""
    status = F.col("NAME_CONTRACT_STATUS")
    agg = A.summarise(
        pos,
        "SK_ID_CURR",
        [
            A.n_distinct("contract_count", "SK_ID_PREV"),
            A.count("month_count", "MONTHS_BALANCE"),
            A.mean("avg_dpd", "SK_DPD"),
            A.maximum("max_dpd", "SK_DPD"),
            A.count_if("dpd_months", F.col("SK_DPD") > 0),
            A.mean("avg_dpd_def", "SK_DPD_DEF"),
            A.maximum("max_dpd_def", "SK_DPD_DEF"),
            A.count_if("dpd_def_months", F.col("SK_DPD_DEF") > 0),
            A.count_if("active_count", status == "Active"),
            A.count_if("completed_count", status == "Completed"),
            A.mean("avg_installments", "CNT_INSTALMENT"),
            A.mean("avg_future_installments", "CNT_INSTALMENT_FUTURE"),
            A.minimum("min_future_installments", "CNT_INSTALMENT_FUTURE"),
        ],
    )
    return agg.select(
        F.col("SK_ID_CURR").alias("sk_id_curr"),
        *[c for c in agg.columns if c != "SK_ID_CURR"],
        safe_ratio("dpd_months", "month_count").alias("dpd_ratio"),
        safe_ratio("dpd_def_months", "month_count").alias("dpd_def_ratio"),
        safe_ratio("active_count", "month_count").alias("active_ratio"),
    )


def pos_cash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarise_pos(read_clean(spark, data_dir, "pos_cash_balance"))


def card_utilisation():
    """Statement utilisation: balance over limit when the limit is positive, else NULL."""
    return positive_ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL")


def summarise_card(card: DataFrame) -> DataFrame:
    """Monthly card statements to one row per applicant: balance, utilisation, drawings, payments, DPD."""
    agg = A.summarise(
        card,
        "SK_ID_CURR",
        [
            A.n_distinct("contract_count", "SK_ID_PREV"),
            A.rows("month_count"),
            A.mean("avg_balance", "AMT_BALANCE"),
            A.maximum("max_balance", "AMT_BALANCE"),
            A.mean("avg_limit", "AMT_CREDIT_LIMIT_ACTUAL"),
            A.maximum("max_limit", "AMT_CREDIT_LIMIT_ACTUAL"),
            A.mean("avg_utilisation", card_utilisation()),
            A.maximum("max_utilisation", card_utilisation()),
            A.total("total_drawings", "AMT_DRAWINGS_CURRENT"),
            A.mean("avg_drawings", "AMT_DRAWINGS_CURRENT"),
            A.total("total_drawing_count", "CNT_DRAWINGS_CURRENT"),
            A.total("total_payment", "AMT_PAYMENT_CURRENT"),
            A.mean("avg_payment", "AMT_PAYMENT_CURRENT"),
            A.count("payment_months", "AMT_PAYMENT_CURRENT"),
            A.mean("avg_min_payment", "AMT_INST_MIN_REGULARITY"),
            A.maximum("max_mature", "CNT_INSTALMENT_MATURE_CUM"),
            A.mean("avg_dpd", "SK_DPD"),
            A.maximum("max_dpd", "SK_DPD"),
            A.count_if("dpd_months", F.col("SK_DPD") > 0),
            A.mean("avg_dpd_def", "SK_DPD_DEF"),
            A.maximum("max_dpd_def", "SK_DPD_DEF"),
            A.count_if("dpd_def_months", F.col("SK_DPD_DEF") > 0),
        ],
    )
    return agg.select(
        F.col("SK_ID_CURR").alias("sk_id_curr"),
        *[c for c in agg.columns if c != "SK_ID_CURR"],
        safe_ratio("dpd_months", "month_count").alias("dpd_ratio"),
        safe_ratio("dpd_def_months", "month_count").alias("dpd_def_ratio"),
        safe_ratio("payment_months", "month_count").alias("payment_month_ratio"),
        safe_ratio("total_payment", "avg_min_payment").alias("payment_to_min_ratio"),
    )


def credit_card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarise_card(read_clean(spark, data_dir, "credit_card_balance"))


def payment_delay():
    """Days between due date and payment; NULL when unpaid."""
    return nan_to_null(F.col("DAYS_ENTRY_PAYMENT")) - nan_to_null(F.col("DAYS_INSTALMENT"))


def is_late():
    """1 when paid after the due day, else 0; an unpaid instalment is not late."""
    return F.coalesce((payment_delay() > 0).cast("int"), F.lit(0))


def summarise_instalments(inst: DataFrame) -> DataFrame:
    """Instalment payments to one row per applicant: delay, lateness, underpayment and amounts."""
    underpaid = (F.col("AMT_PAYMENT") < F.col("AMT_INSTALMENT")).cast("int")
    agg = A.summarise(
        inst,
        "SK_ID_CURR",
        [
            A.count("instalment_count", "SK_ID_PREV"),
            A.mean("avg_delay", payment_delay()),
            A.maximum("max_delay", payment_delay()),
            A.count_if("late_count", payment_delay() > 0),
            A.count_if("underpaid_count", underpaid == 1),
            A.mean("avg_payment_ratio", positive_ratio("AMT_PAYMENT", "AMT_INSTALMENT")),
            A.total("total_instalment", "AMT_INSTALMENT"),
            A.total("total_payment", "AMT_PAYMENT"),
            A.mean("avg_instalment", "AMT_INSTALMENT"),
            A.mean("avg_payment", "AMT_PAYMENT"),
            A.mean("late_ratio", is_late()),
            A.mean("underpaid_ratio", underpaid),
        ],
    )
    return agg.select(
        F.col("SK_ID_CURR").alias("sk_id_curr"),
        *[c for c in agg.columns if c != "SK_ID_CURR"],
        positive_ratio("total_payment", "total_instalment").alias("overall_payment_ratio"),
    )


def instalment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [
        "SK_ID_CURR", "SK_ID_PREV", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT",
    ]
    return summarise_instalments(read_clean(spark, data_dir, "installments_payments", cols))


#: Monthly statuses of a bureau line; where a month has several, the last in this order holds.
LINE_STATUSES = ("X", "C", "0", "1", "2", "3", "4", "5")


def bureau_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a bureau line in one monthly status has each status in the month after.

    Rows with another status, or without a line or a month, don't count.
    """
    order = F.array(*[F.lit(s) for s in LINE_STATUSES])
    rows = read_raw(spark, data_dir, "bureau_balance", ["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"])
    months = (rows.filter(F.col("STATUS").isin(*LINE_STATUSES)).dropna()
              .groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.max(F.array_position(order, F.col("STATUS"))).alias("at")))
    line = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    moves = months.select("at", F.lead("at").over(line).alias("to"),
                          (F.lead("MONTHS_BALANCE").over(line) - F.col("MONTHS_BALANCE")).alias("gap")).filter("gap = 1")
    counts = moves.groupBy("at", "to").agg(F.count(F.lit(1)).alias("transitions"))
    status = lambda c: F.element_at(order, F.col(c).cast("int"))
    return counts.select(status("at").alias("from_status"), status("to").alias("to_status"), "transitions",
                         (F.col("transitions") / F.sum("transitions").over(Window.partitionBy("at"))).alias("roll_rate"))
