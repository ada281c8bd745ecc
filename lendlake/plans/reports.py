"""Named portfolio reports: default rates by segment, headline figures, history profiles.

Every report is a function of (spark, data_dir) that builds a lazy plan over the
raw tables and returns a small DataFrame.  Segment reports group a per-applicant
frame (the analytics mart, or a history aggregate joined to the label) by a
CASE-derived segment key, so the only shuffles are the per-applicant history
aggregates and one tiny final aggregate.  Reports at the grain of history rows
first count rows per (applicant, segment) and join those counts to the label,
so an applicant with a very large history is reduced before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import cut, first_match, pct, positive_ratio, safe_ratio
from lendlake.plans.history import is_late
from lendlake.plans.mart import analytics_frame
from lendlake.sources.tables import read_clean


def _labels(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return read_clean(spark, data_dir, "application_train", ["SK_ID_CURR", "TARGET", *extra])


def rate_pct(label: str = "target") -> Column:
    """round(100 x mean label, 2)."""
    return pct(F.avg(label), 2)


def segment_report(df: DataFrame, by: str | list[str], measures: list[Column],
                   where: Column | None = None, min_n: int | None = None) -> DataFrame:
    """Group a per-applicant frame by segment keys with the given measures (always with applicant_count)."""
    keys = [by] if isinstance(by, str) else by
    src = df.filter(where) if where is not None else df
    out = src.groupBy(*keys).agg(F.count(F.lit(1)).alias("applicant_count"), *measures)
    return out.filter(F.col("applicant_count") >= min_n) if min_n else out


def with_share(report: DataFrame, count_col: str, name: str, digits: int = 2) -> DataFrame:
    """Add round(100 x count / total count, digits); the total is a window over the grouped (small) result."""
    from pyspark.sql.window import Window

    total = F.sum(count_col).over(Window.partitionBy())
    return report.withColumn(name, F.round(F.lit(100.0) * F.col(count_col) / total, digits))


# ---------------------------------------------------------------- headline figures


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants, defaults, default rate, average income and average credit."""
    app = _labels(spark, data_dir, "AMT_INCOME_TOTAL", "AMT_CREDIT")
    return app.agg(
        F.count(F.lit(1)).alias("total_applicants"),
        F.count(F.when(F.col("TARGET") == 1, 1)).alias("total_defaults"),
        rate_pct("TARGET").alias("default_rate_pct"),
        F.round(F.avg("AMT_INCOME_TOTAL"), 2).alias("avg_annual_income"),
        F.round(F.avg("AMT_CREDIT"), 2).alias("avg_credit_amount"),
    )


def _spread(spark: SparkSession, data_dir: str, column: str, names: tuple[str, str, str]) -> DataFrame:
    app = read_clean(spark, data_dir, "application_train", [column])
    avg_name, min_name, max_name = names
    return app.agg(
        F.round(F.avg(column), 2).alias(avg_name),
        F.round(F.min(column), 2).alias(min_name),
        F.round(F.max(column), 2).alias(max_name),
        F.count(F.lit(1)).alias("total_applicants"),
    )


def income_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spread(spark, data_dir, "AMT_INCOME_TOTAL", ("avg_annual_income", "min_income", "max_income"))


def credit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spread(spark, data_dir, "AMT_CREDIT", ("avg_credit_amount", "min_credit", "max_credit"))


def outcome_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of non-defaulting and defaulting applicants."""
    app = _labels(spark, data_dir)
    grouped = app.groupBy("TARGET").agg(F.count(F.lit(1)).alias("applicant_count"))
    labelled = grouped.filter(F.col("TARGET").isin(0, 1)).select(
        F.when(F.col("TARGET") == 1, "Default").otherwise("Non-default").alias("label"),
        "applicant_count",
        "TARGET",
    )
    return with_share(labelled, "applicant_count", "share_pct").orderBy("TARGET").drop("TARGET")


def income_threshold_report(spark: SparkSession, data_dir: str, threshold: float = 200000.0) -> DataFrame:
    """Count, default rate and average credit of applicants with income strictly above `threshold`."""
    app = _labels(spark, data_dir, "AMT_INCOME_TOTAL", "AMT_CREDIT")
    return app.filter(F.col("AMT_INCOME_TOTAL") > threshold).agg(
        F.count(F.lit(1)).alias("applicant_count"),
        rate_pct("TARGET").alias("default_rate_pct"),
        F.round(F.avg("AMT_CREDIT"), 2).alias("avg_credit"),
    )


# ---------------------------------------------------------------- application segments


def default_rate_by_education(spark: SparkSession, data_dir: str, min_income: float | None = 200000.0) -> DataFrame:
    """Default rate, average credit and income per education level (optionally above an income)."""
    app = _labels(spark, data_dir, "NAME_EDUCATION_TYPE", "AMT_CREDIT", "AMT_INCOME_TOTAL")
    where = F.col("AMT_INCOME_TOTAL") > min_income if min_income is not None else None
    rep = segment_report(
        app.withColumnRenamed("NAME_EDUCATION_TYPE", "name_education_type"),
        "name_education_type",
        [
            rate_pct("TARGET").alias("default_rate_pct"),
            F.round(F.avg("AMT_CREDIT"), 2).alias("avg_credit_amount"),
            F.round(F.avg("AMT_INCOME_TOTAL"), 2).alias("avg_income"),
        ],
        where=where,
    )
    return rep.orderBy(F.desc("default_rate_pct"), "name_education_type")


def income_tier(income: Column | str) -> Column:
    """Income tiers tested in order; incomes strictly between 200000 and 200001 fall through to the top tier."""
    x = F.col(income) if isinstance(income, str) else income
    return first_match(
        [
            (x < 100000, "1. Low Income (< 100k)"),
            (x.between(100000, 200000), "2. Middle Income (100k - 200k)"),
            (x.between(200001, 350000), "3. Upper Middle (200k - 350k)"),
        ],
        "4. High Income (> 350k)",
    )


def default_rate_by_income_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    app = _labels(spark, data_dir, "AMT_INCOME_TOTAL", "AMT_CREDIT")
    tiered = app.select(
        income_tier("AMT_INCOME_TOTAL").alias("income_tier"),
        "TARGET",
        F.round(safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"), 2).alias("r"),
    )
    rep = segment_report(
        tiered, "income_tier",
        [rate_pct("TARGET").alias("default_rate_pct"), F.round(F.avg("r"), 2).alias("avg_credit_to_income")],
    )
    return rep.orderBy("income_tier")


def leverage_bracket(r: Column | str) -> Column:
    x = F.col(r) if isinstance(r, str) else r
    return first_match(
        [(x < 2.0, "Low Leverage (<2x)"), (x.between(2.0, 4.0), "Moderate Leverage (2x-4x)")],
        "High Leverage (>4x)",
    )


def default_rate_by_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    app = _labels(spark, data_dir, "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY")
    r = F.round(safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"), 2)
    with_r = app.withColumn("r", r).filter(F.col("r").isNotNull())
    rep = segment_report(
        with_r.withColumn("leverage_bracket", leverage_bracket("r")),
        "leverage_bracket",
        [rate_pct("TARGET").alias("default_rate_pct"), F.round(F.avg("AMT_ANNUITY"), 2).alias("avg_monthly_annuity")],
    )
    return rep.orderBy("leverage_bracket")


def top_sectors_by_default_rate(spark: SparkSession, data_dir: str, min_n: int = 15, top: int = 10) -> DataFrame:
    """Employer sectors with the highest default rate among sectors with at least `min_n` applicants."""
    from pyspark.sql.window import Window

    app = _labels(spark, data_dir, "ORGANIZATION_TYPE", "AMT_INCOME_TOTAL")
    known = F.col("ORGANIZATION_TYPE").isNotNull() & (F.col("ORGANIZATION_TYPE") != "XNA")
    rep = segment_report(
        app.withColumnRenamed("ORGANIZATION_TYPE", "organization_type"),
        "organization_type",
        [rate_pct("TARGET").alias("default_rate_pct"), F.round(F.avg("AMT_INCOME_TOTAL"), 2).alias("avg_income")],
        where=known,
        min_n=min_n,
    )
    order = [F.desc("default_rate_pct"), F.asc("organization_type")]
    ranked = rep.orderBy(*order).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "organization_type", "applicant_count", "default_rate_pct", "avg_income",
    )


# ---------------------------------------------------------------- mart-based history profiles


def refusal_history_group(n: Column | str, rate: Column | str) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    rate = F.col(rate) if isinstance(rate, str) else rate
    return first_match(
        [
            (n == 0, "No Prior Applications"),
            (rate > 0.5, "High Prior Refusals (>50%)"),
            (rate > 0, "Some Prior Refusals (1-50%)"),
        ],
        "Clean Prior Approval History",
    )


def default_rate_by_refusal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = analytics_frame(spark, data_dir, parts=("prev",))
    rep = segment_report(
        mart.withColumn("refusal_history_group", refusal_history_group("prev_app_count", "prev_refusal_rate")),
        "refusal_history_group",
        [rate_pct().alias("default_rate_pct"), F.round(F.avg("amt_credit"), 2).alias("avg_credit")],
    )
    return rep.orderBy(F.desc("default_rate_pct"), "refusal_history_group")


def delinquency_tier(ratio: Column | str) -> Column:
    x = F.col(ratio) if isinstance(ratio, str) else ratio
    return first_match(
        [(x == 0, "0% Late Payments"), (x <= 0.15, "1% - 15% Late Payments")], "Over 15% Late Payments"
    )


def default_rate_by_delinquency_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = analytics_frame(spark, data_dir, parts=("bureau", "inst"))
    rep = segment_report(
        mart.withColumn("delinquency_tier", delinquency_tier("late_payment_ratio")),
        "delinquency_tier",
        [rate_pct().alias("default_rate_pct"), F.round(F.avg("bureau_total_debt"), 2).alias("avg_bureau_debt")],
    )
    return rep.orderBy("delinquency_tier")


def combined_profile(refusal: Column | str, late: Column | str) -> Column:
    r = F.col(refusal) if isinstance(refusal, str) else refusal
    l_ = F.col(late) if isinstance(late, str) else late
    return first_match(
        [
            ((r > 0.3) & (l_ > 0.1), "High Refusal & High Late Payments"),
            ((r > 0) | (l_ > 0), "Moderate Risk History"),
        ],
        "Clean Prior History",
    )


def combined_refusal_late_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = analytics_frame(spark, data_dir, parts=("prev", "inst"))
    rep = segment_report(
        mart.withColumn("combined_risk_profile", combined_profile("prev_refusal_rate", "late_payment_ratio")),
        "combined_risk_profile",
        [rate_pct().alias("default_rate_pct"), F.round(F.avg("amt_income_total"), 2).alias("avg_income")],
    )
    return rep.orderBy(F.desc("default_rate_pct"), "combined_risk_profile")


def history_profile(n_bureau: Column | str, n_prev: Column | str) -> Column:
    b = F.col(n_bureau) if isinstance(n_bureau, str) else n_bureau
    p = F.col(n_prev) if isinstance(n_prev, str) else n_prev
    return first_match(
        [
            ((b > 0) & (p > 0), "Both Bureau & Prior App History"),
            (b > 0, "Bureau History Only"),
            (p > 0, "Prior App History Only"),
        ],
        "No Prior Credit History",
    )


def bureau_prior_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = analytics_frame(spark, data_dir, parts=("bureau", "prev"))
    rep = segment_report(
        mart.withColumn("credit_history_profile", history_profile("bureau_credit_count", "prev_app_count")),
        "credit_history_profile",
        [rate_pct().alias("default_rate_pct"), F.round(F.avg("amt_credit"), 2).alias("avg_credit")],
    )
    return rep.orderBy(F.desc("default_rate_pct"), "credit_history_profile")


def bureau_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = analytics_frame(spark, data_dir, parts=("bureau",))
    has = F.col("bureau_credit_count") > 0
    return mart.agg(
        F.count(F.when(has, 1)).alias("with_bureau_history"),
        F.count(F.when(~has, 1)).alias("no_bureau_history"),
        F.count(F.lit(1)).alias("total_applicants"),
    ).withColumn(
        "pct_with_bureau", F.round(F.lit(100.0) * F.col("with_bureau_history") / F.col("total_applicants"), 2)
    )


def debt_exposure(debt: Column | str, credit: Column | str) -> Column:
    d = F.col(debt) if isinstance(debt, str) else debt
    c = F.col(credit) if isinstance(credit, str) else credit
    return first_match(
        [(d > c, "Bureau Debt > Loan Amount"), (d > 0, "Bureau Debt <= Loan Amount")], "Zero Bureau Debt"
    )


def debt_exposure_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = analytics_frame(spark, data_dir, parts=("bureau",))
    rep = segment_report(
        mart.withColumn("debt_exposure_tier", debt_exposure("bureau_total_debt", "amt_credit")),
        "debt_exposure_tier",
        [
            rate_pct().alias("default_rate_pct"),
            F.round(F.avg("bureau_total_debt"), 2).alias("avg_bureau_debt"),
            F.round(F.avg("amt_credit"), 2).alias("avg_loan_amount"),
        ],
    )
    return rep.orderBy(F.desc("default_rate_pct"), "debt_exposure_tier")


def payment_behaviour_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average total paid and late-payment percentage of defaulters versus the others (defaulters first)."""
    mart = analytics_frame(spark, data_dir, parts=("inst",))
    group = F.when(F.col("target") == 1, "Defaulters (Target = 1)").otherwise("Non-Defaulters (Target = 0)")
    rep = segment_report(
        mart.withColumn("applicant_group", group),
        "applicant_group",
        [
            F.round(F.avg("total_payment_amount"), 2).alias("avg_total_paid"),
            pct(F.avg("late_payment_ratio")).alias("avg_late_payment_pct"),
            F.max(F.coalesce(F.col("target") == 1, F.lit(False)).cast("int")).alias("_is_default"),
        ],
    )
    return rep.orderBy(F.desc("_is_default")).drop("_is_default")


def income_and_refusal_filter(spark: SparkSession, data_dir: str, income: float = 200000.0,
                              refusal: float = 0.3) -> DataFrame:
    mart = analytics_frame(spark, data_dir, parts=("prev",))
    keep = (F.col("amt_income_total") > income) & (F.col("prev_refusal_rate") > refusal)
    return mart.filter(keep).agg(
        F.count(F.lit(1)).alias("applicant_count"),
        rate_pct().alias("default_rate_pct"),
        F.round(F.avg("amt_credit"), 2).alias("avg_credit"),
    )


def contract_type_bureau_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = analytics_frame(spark, data_dir, parts=("bureau",))
    return (
        mart.groupBy("name_contract_type")
        .agg(F.count(F.lit(1)).alias("count"), F.round(F.avg("bureau_total_debt"), 2).alias("avg_debt"))
        .orderBy("name_contract_type")
    )


def three_table_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = analytics_frame(spark, data_dir, parts=("bureau", "prev"))
    return mart.agg(
        F.count(F.lit(1)).alias("total_count"),
        rate_pct().alias("default_rate_pct"),
        F.round(F.avg("bureau_total_debt"), 2).alias("avg_bureau_debt"),
        F.round(F.avg("prev_refusal_rate"), 4).alias("avg_refusal_rate"),
    )


def refusal_status_and_late_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = analytics_frame(spark, data_dir, parts=("prev", "inst"))
    refusal = mart.groupBy(
        F.when(F.col("prev_refusal_rate") > 0, "Has Refusals").otherwise("No Refusals").alias("group")
    ).agg(F.count(F.lit(1)).alias("cnt"), rate_pct().alias("value"))
    late = mart.groupBy(F.col("target").cast("string").alias("group")).agg(
        F.count(F.lit(1)).alias("cnt"), pct(F.avg("late_payment_ratio")).alias("value")
    )
    return (
        refusal.select(F.lit("refusal_status").alias("measure"), "group", "cnt", "value")
        .unionByName(late.select(F.lit("late_by_target").alias("measure"), "group", "cnt", "value"))
    )


# ---------------------------------------------------------------- history-grain and binned default rates


def _per_applicant_with_label(spark: SparkSession, data_dir: str, summary: DataFrame) -> DataFrame:
    """Per-applicant history measures of applicants that are also in the labelled table."""
    labels = _labels(spark, data_dir).withColumnRenamed("SK_ID_CURR", "sk_id_curr")
    return summary.join(labels, "sk_id_curr", "inner")


def _binned_rate(df: DataFrame, bin_col: Column, name: str, labels_in_order: list[str]) -> DataFrame:
    binned = df.withColumn(name, bin_col).filter(F.col(name).isNotNull())
    order = first_match([(F.col(name) == lab, str(i)) for i, lab in enumerate(labels_in_order)])
    rep = binned.groupBy(name).agg(
        F.count(F.lit(1)).alias("applicant_count"), F.avg("TARGET").alias("default_rate")
    )
    return rep.orderBy(order.cast("int")).select(name, "applicant_count", "default_rate")


# Right-closed bins of a ratio of months or payments with days past due / late.
DPD_EDGES = (-0.001, 0.0, 0.05, 0.20, 1.0)
DPD_LABELS = ["No DPD", "Low DPD", "Moderate DPD", "High DPD"]
LATE_LABELS = ["No late payments", "Low", "Moderate", "High"]
# Right-closed bins of average card utilisation.
UTILISATION_EDGES = (float("-inf"), 0.0, 0.30, 0.60, 0.90, float("inf"))
UTILISATION_LABELS = ["No utilization", "Low", "Moderate", "High", "Very High"]
# Right-closed bins of the overall paid-to-due ratio.
PAYMENT_EDGES = (float("-inf"), 0.8, 0.95, 1.0, float("inf"))
PAYMENT_LABELS = ["Low payment", "Near full payment", "Full payment", "Overpayment"]


def _dpd_ratio_per_applicant(frame: DataFrame) -> DataFrame:
    return frame.groupBy(F.col("SK_ID_CURR").alias("sk_id_curr")).agg(
        (F.count(F.when(F.col("SK_DPD") > 0, 1)) / F.count(F.lit(1))).alias("dpd_ratio")
    )


def default_rate_by_pos_dpd_group(spark: SparkSession, data_dir: str) -> DataFrame:
    pos = read_clean(spark, data_dir, "pos_cash_balance", ["SK_ID_CURR", "SK_DPD"])
    df = _per_applicant_with_label(spark, data_dir, _dpd_ratio_per_applicant(pos))
    return _binned_rate(df, cut("dpd_ratio", DPD_EDGES, DPD_LABELS), "dpd_group", DPD_LABELS)


def default_rate_by_card_dpd_group(spark: SparkSession, data_dir: str) -> DataFrame:
    card = read_clean(spark, data_dir, "credit_card_balance", ["SK_ID_CURR", "SK_DPD"])
    df = _per_applicant_with_label(spark, data_dir, _dpd_ratio_per_applicant(card))
    return _binned_rate(df, cut("dpd_ratio", DPD_EDGES, DPD_LABELS), "dpd_group", DPD_LABELS)


def default_rate_by_card_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    card = read_clean(spark, data_dir, "credit_card_balance",
                      ["SK_ID_CURR", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"])
    per = card.groupBy(F.col("SK_ID_CURR").alias("sk_id_curr")).agg(
        F.avg(positive_ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL")).alias("avg_utilisation")
    )
    df = _per_applicant_with_label(spark, data_dir, per)
    return _binned_rate(df, cut("avg_utilisation", UTILISATION_EDGES, UTILISATION_LABELS), "utilization_group",
                        UTILISATION_LABELS)


def default_rate_by_payment_ratio_group(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = read_clean(spark, data_dir, "installments_payments", ["SK_ID_CURR", "AMT_PAYMENT", "AMT_INSTALMENT"])
    per = inst.groupBy(F.col("SK_ID_CURR").alias("sk_id_curr")).agg(
        positive_ratio(F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)), F.sum("AMT_INSTALMENT")).alias("ratio")
    )
    df = _per_applicant_with_label(spark, data_dir, per)
    return _binned_rate(df, cut("ratio", PAYMENT_EDGES, PAYMENT_LABELS), "payment_group", PAYMENT_LABELS)


def default_rate_by_late_group(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = read_clean(spark, data_dir, "installments_payments", ["SK_ID_CURR", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"])
    per = inst.groupBy(F.col("SK_ID_CURR").alias("sk_id_curr")).agg(F.avg(is_late()).alias("late_ratio"))
    df = _per_applicant_with_label(spark, data_dir, per)
    return _binned_rate(df, cut("late_ratio", DPD_EDGES, LATE_LABELS), "late_group", LATE_LABELS)


def default_rate_by_any_late_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = read_clean(spark, data_dir, "installments_payments", ["SK_ID_CURR", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"])
    per = inst.groupBy(F.col("SK_ID_CURR").alias("sk_id_curr")).agg(
        F.max(is_late()).alias("has_late_payment")
    )
    df = _per_applicant_with_label(spark, data_dir, per)
    return (
        df.groupBy("has_late_payment")
        .agg(F.count(F.lit(1)).alias("applicant_count"), F.avg("TARGET").alias("default_rate"))
        .orderBy("has_late_payment")
    )


def default_rate_by_any_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source (cash loans, cards): default rate of applicants with versus without any DPD month."""
    def one(table: str, source: str) -> DataFrame:
        frame = read_clean(spark, data_dir, table, ["SK_ID_CURR", "SK_DPD"])
        per = frame.groupBy(F.col("SK_ID_CURR").alias("sk_id_curr")).agg(
            F.max(F.coalesce((F.col("SK_DPD") > 0).cast("int"), F.lit(0))).alias("has_any_dpd")
        )
        df = _per_applicant_with_label(spark, data_dir, per)
        return df.groupBy("has_any_dpd").agg(
            F.count(F.lit(1)).alias("applicant_count"), F.avg("TARGET").alias("default_rate")
        ).select(F.lit(source).alias("source"), "has_any_dpd", "applicant_count", "default_rate")

    return one("pos_cash_balance", "pos").unionByName(one("credit_card_balance", "card")).orderBy(
        F.desc("source"), "has_any_dpd"
    )


def _row_counts_with_label(detail: DataFrame, labels: DataFrame, keys: list[Column], how: str) -> DataFrame:
    """Count detail rows per (applicant, keys) first, then attach the applicant's label to the counts."""
    counts = detail.groupBy(F.col("SK_ID_CURR").alias("sk_id_curr"), *keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(labels.withColumnRenamed("SK_ID_CURR", "sk_id_curr"), "sk_id_curr", how)


def default_rate_by_prior_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of prior applications by contract status as stored, at prior-application grain."""
    prev = read_clean(spark, data_dir, "previous_application", ["SK_ID_CURR", "NAME_CONTRACT_STATUS"])
    df = _row_counts_with_label(prev, _labels(spark, data_dir),
                                [F.col("NAME_CONTRACT_STATUS").alias("name_contract_status")], "inner")
    rep = df.groupBy("name_contract_status").agg(
        F.sum("n").alias("row_count"),
        F.round(F.lit(100.0) * F.sum(F.col("n") * F.col("TARGET")) / F.sum("n"), 2).alias("default_rate_pct"),
    )
    return rep.orderBy(F.desc("default_rate_pct"), "name_contract_status")


def default_rate_by_bureau_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of bureau lines by credit status; lines of unknown applicants count but carry no label."""
    bureau = read_clean(spark, data_dir, "bureau", ["SK_ID_CURR", "CREDIT_ACTIVE"])
    df = _row_counts_with_label(bureau, _labels(spark, data_dir),
                                [F.col("CREDIT_ACTIVE").alias("credit_active")], "left")
    labelled = F.when(F.col("TARGET").isNotNull(), F.col("n"))
    rep = df.groupBy("credit_active").agg(
        F.sum("n").alias("line_count"),
        F.coalesce(F.sum(labelled), F.lit(0)).cast("bigint").alias("labelled_count"),
        (F.sum(F.col("n") * F.col("TARGET")) / F.sum(labelled)).alias("default_rate"),
    )
    return rep.orderBy(F.desc_nulls_last("default_rate"), "credit_active")


def default_rate_by_bureau_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of bureau lines with versus without overdue days, and with versus without overdue amount."""
    bureau = read_clean(spark, data_dir, "bureau", ["SK_ID_CURR", "CREDIT_DAY_OVERDUE", "AMT_CREDIT_SUM_OVERDUE"])
    keys = [
        F.coalesce((F.col("CREDIT_DAY_OVERDUE") > 0).cast("int"), F.lit(0)).alias("days"),
        F.coalesce((F.col("AMT_CREDIT_SUM_OVERDUE") > 0).cast("int"), F.lit(0)).alias("amount"),
    ]
    df = _row_counts_with_label(bureau, _labels(spark, data_dir), keys, "inner")
    long = df.select(
        "n", "TARGET",
        F.explode(F.array(
            F.struct(F.lit("has_overdue_days").alias("flag"), F.col("days").alias("value")),
            F.struct(F.lit("has_overdue_amount").alias("flag"), F.col("amount").alias("value")),
        )).alias("kv"),
    ).select("n", "TARGET", "kv.flag", "kv.value")
    rep = long.groupBy("flag", "value").agg(
        F.sum("n").alias("line_count"),
        (F.sum(F.col("n") * F.col("TARGET")) / F.sum("n")).alias("default_rate"),
    )
    return rep.orderBy(F.desc("flag"), "value")


# ---------------------------------------------------------------- report extremes


def extremes(report: DataFrame, name: Column | str, segment: str, rate: str = "default_rate_pct",
             count: str = "applicant_count") -> DataFrame:
    """Highest and lowest segment by rate (ties: more applicants, then name) of a report, or of each that `name` tells apart."""
    seg = F.struct(F.col(segment).cast("string").alias("segment"), F.col(count).alias("applicant_count"),
                   F.col(rate).alias("default_rate_pct"))
    picked = report.groupBy((F.lit(name) if isinstance(name, str) else name).alias("report")).agg(
        F.max_by(seg, F.struct(F.col(rate), F.col(count), F.col(segment))).alias("highest"),
        F.min_by(seg, F.struct(F.col(rate), -F.col(count), F.col(segment))).alias("lowest"),
    )
    rows = picked.select(F.explode(F.array(
        F.struct(F.lit("highest").alias("extreme"), F.col("highest").alias("s")),
        F.struct(F.lit("lowest").alias("extreme"), F.col("lowest").alias("s")),
    )).alias("e"), "report").select("report", "e.extreme", "e.s.segment", "e.s.applicant_count",
                          "e.s.default_rate_pct")
    # one plain sentence per row, e.g. "Highest default rate: Higher education (10.08% of 129 applicants)."
    sentence = F.format_string(
        "%s default rate: %s (%s%% of %s applicants).",
        F.initcap("extreme"), F.col("segment"), F.format_number("default_rate_pct", 2),
        F.format_number(F.col("applicant_count"), 0),
    )
    return rows.withColumn("sentence", sentence)


def segment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest default-rate segment of each segment report, from one pass over the applicants."""
    segments = {
        "education": F.col("name_education_type"),
        "income_tier": income_tier("amt_income_total"),
        "leverage": leverage_bracket("credit_income_ratio"),
        "refusal_history": refusal_history_group("prev_app_count", "prev_refusal_rate"),
        "delinquency": delinquency_tier("late_payment_ratio"),
        "credit_history": history_profile("bureau_credit_count", "prev_app_count"),
    }
    # without a known ratio of loan to income there is no leverage bracket
    row = lambda name: F.struct(F.lit(name).alias("report"), segments[name].alias("segment"))
    rows = F.array_compact(F.array(*[
        F.when(F.col("credit_income_ratio").isNotNull(), row(name)) if name == "leverage" else row(name) for name in segments]))
    per_segment = analytics_frame(spark, data_dir).select("target", F.inline(rows)).groupBy("report", "segment").agg(
        F.count(F.lit(1)).alias("applicant_count"), rate_pct().alias("default_rate_pct"))
    return extremes(per_segment, F.col("report"), "segment")
