"""Answers to the analysts' questions: the figures of the report asked for, and a short reply.

Each distinct question (topic, income limit, band or list length) is answered once and joined to the messages that ask
it.  One pass over the applicants counts the segments of all reports asked for.  Questions about incomes above a limit
come from running totals by income, so any number of different limits costs one sort of those counts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions import text as T
from lendlake.functions.risk import risk_band, risk_score
from lendlake.operators.sequence import totals_above
from lendlake.plans import questions, reports, scoring
from lendlake.plans.briefing import count_text, currency_text, percent_text
from lendlake.plans.mart import analytics_frame
from lendlake.sources import storage
from lendlake.sources.tables import read_raw

DEFAULT_LIMIT = 200000.0
#: All incomes are above it, unknown ones too.
NO_LIMIT = float("-inf")
LIST = "top_risk_applicants"


class Report(NamedTuple):
    """What a topic is answered with: averages of applicant columns, per segment if there is one."""

    title: str
    averages: dict[str, str]
    history: tuple[str, ...] = ()
    segment: Column | None = None
    where: Column | None = None
    spread: bool = False
    at_least: int = 1
    first: int | None = None


def _rate(**others: str) -> dict[str, str]:
    return {"default_rate_pct": "target", **others}


def topic_reports() -> dict[str, Report]:
    """The report of each topic.  Figures whose name ends in `_pct` are averages times 100."""
    col = F.col
    bands = {"avg_risk_score": "risk_score", "avg_default_prob_pct": "default_probability"}
    return {
        "portfolio_summary": Report("Portfolio", _rate(avg_annual_income="amt_income_total", avg_credit_amount="amt_credit")),
        "income_threshold_report": Report("Applicants by income", _rate(avg_credit="amt_credit")),
        "income_statistics": Report("Annual income", {"avg_income": "amt_income_total"}, spread=True),
        "credit_statistics": Report("Loan amount", {"avg_credit": "amt_credit"}, spread=True),
        "default_rate_by_education": Report(
            "Default rate by education", _rate(avg_credit_amount="amt_credit", avg_income="amt_income_total"), segment=col("name_education_type")),
        "default_rate_by_income_tier": Report(
            "Default rate by income tier", _rate(avg_credit_to_income="credit_income_ratio"), segment=reports.income_tier("amt_income_total")),
        "default_rate_by_leverage": Report(
            "Default rate by loan size relative to income", _rate(avg_monthly_annuity="amt_annuity"),
            segment=reports.leverage_bracket("credit_income_ratio"), where=col("credit_income_ratio").isNotNull()),
        "top_sectors_by_default_rate": Report(
            "Sectors with the highest default rate", _rate(avg_income="amt_income_total"), segment=col("organization_type"),
            where=col("organization_type") != "XNA", at_least=15, first=10),
        "default_rate_by_refusal_history": Report(
            "Default rate by earlier refusals", _rate(avg_credit="amt_credit"), ("prev",),
            reports.refusal_history_group("prev_app_count", "prev_refusal_rate")),
        "default_rate_by_delinquency_tier": Report(
            "Default rate by late payments", _rate(avg_bureau_debt="bureau_total_debt"), ("bureau", "inst"),
            reports.delinquency_tier("late_payment_ratio")),
        "combined_refusal_late_profile": Report(
            "Default rate by refusals and late payments", _rate(avg_income="amt_income_total"), ("prev", "inst"),
            reports.combined_profile("prev_refusal_rate", "late_payment_ratio")),
        "bureau_prior_history_profile": Report(
            "Default rate by credit history", _rate(avg_credit="amt_credit"), ("bureau", "prev"),
            reports.history_profile("bureau_credit_count", "prev_app_count")),
        "bureau_history_coverage": Report(
            "Applicants with and without bureau history", _rate(), ("bureau",),
            F.when(col("bureau_credit_count") > 0, "With bureau history").otherwise("No bureau history")),
        "debt_exposure_tiers": Report(
            "Default rate by bureau debt", _rate(avg_bureau_debt="bureau_total_debt", avg_loan_amount="amt_credit"), ("bureau",),
            reports.debt_exposure("bureau_total_debt", "amt_credit")),
        "payment_behaviour_by_outcome": Report(
            "Payments by outcome", {"avg_late_payment_pct": "late_payment_ratio", "avg_total_paid": "total_payment_amount"}, ("inst",),
            F.when(col("target") == 1, "Defaulters").otherwise("Non-defaulters")),
        "band_distribution": Report("Risk bands", bands, segment=col("risk_band")),
        "band_count_share": Report("Applicants in the band", bands, segment=col("risk_band")),
        "average_predicted_risk": Report("Predicted risk", bands),
        "high_risk_with_refusals": Report(
            "High-risk applicants with earlier refusals", {"avg_refusal_rate_pct": "prev_refusal_rate", "avg_risk_score": "risk_score"}, ("prev",),
            where=(col("risk_band") == "High") & (col("prev_refusal_rate") > 0)),
    }


#: Replies to messages that no report answers.
NO_REPORT = {
    "blank": "The message is empty. Please ask about the loan portfolio.",
    "too_long": f"The message is too long. Please ask in at most {questions.MAX_MESSAGE_LENGTH:,} characters.",
    "individual_decision_redirect": "Decisions on single applicants are not made here. Please look up the applicant's risk profile.",
    "unsupported_domain": "The lending data does not cover this. Please ask about applicants, loans, defaults or payments.",
    T.UNMATCHED_INTENT: "No report fits this question. Please ask about applicants, loans, defaults, payments or risk bands.",
}
SLOTS = ("v1", "v2", "v3")
COUNTS = {"applicants": "sum", **{f"{part}_{v}": "sum" for v in SLOTS for part in ("sum", "n")}, "low": "min", "high": "max"}


def segment_counts(applicants: DataFrame, topics: list[str], limited: list[str]) -> DataFrame:
    """Counts and sums per topic and segment from one pass; of topics with an income limit per income, too."""
    parts = []
    for topic in topics:
        report = topic_reports()[topic]
        values = [F.col(c).cast("double") for c in report.averages.values()] + [F.lit(None).cast("double")] * 3
        income = F.coalesce(F.col("amt_income_total").cast("double"), F.lit(NO_LIMIT)) if topic in limited else F.lit(0.0)
        segment = F.lit("") if report.segment is None else F.coalesce(report.segment, F.lit("Unknown"))
        row = F.struct(F.lit(topic).alias("topic"), segment.alias("segment"), income.alias("income"), *[v.alias(s) for s, v in zip(SLOTS, values)])
        parts.append(row if report.where is None else F.when(report.where, row))
    rows = applicants.select(F.explode(F.array_compact(F.array(*parts))).alias("r")).select("r.*")
    return rows.groupBy("topic", "segment", "income").agg(
        F.count(F.lit(1)).alias("applicants"), *[f(v).alias(f"{name}_{v}") for v in SLOTS for name, f in (("sum", F.sum), ("n", F.count))],
        F.min("v1").alias("low"), F.max("v1").alias("high"))


def counts_above_limits(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """The counts of each segment over incomes strictly above each limit asked for."""
    asked = counts.select("topic", "segment").distinct().join(limits, "topic").withColumnRenamed("above", "income")
    both = counts.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    totals = totals_above(both, ["topic", "segment"], ["income", "asked"], COUNTS)
    return totals.filter("asked and applicants > 0").drop("asked").withColumnRenamed("income", "above")


def _of_topic(field) -> Column:
    return F.create_map(*[x for topic, r in topic_reports().items() for x in (F.lit(topic), field(r))])[F.col("topic")]


def _names(report: Report) -> Column:
    first = next(iter(report.averages))
    names = [first, first.replace("avg_", "min_"), first.replace("avg_", "max_")] if report.spread else report.averages
    return F.array(*map(F.lit, names))


def report_figures(counts: DataFrame) -> DataFrame:
    """One row per topic and income limit: its segments, those with the largest first figure first."""
    names = _of_topic(_names)
    averages = [F.col(f"sum_{v}") / F.nullif(F.col(f"n_{v}"), F.lit(0)) for v in SLOTS]
    values = F.when(_of_topic(lambda r: F.lit(r.spread)), F.array(averages[0], "low", "high")).otherwise(F.array(*averages))
    named = F.transform(names, lambda name, k: F.struct(
        name.alias("name"), F.round(F.get(values, k) * F.when(F.endswith(name, F.lit("_pct")), 100.0).otherwise(1.0), 2).alias("value")))
    segments = counts.filter(F.col("applicants") >= _of_topic(lambda r: F.lit(r.at_least))).withColumn("values", named).groupBy("topic", "above").agg(
        F.sum("applicants").alias("total"),
        F.array_sort(F.collect_list(F.struct((-F.col("values")[0]["value"]).alias("order"), "segment", "applicants", "values"))).alias("rows"))
    first = F.slice("rows", 1, F.coalesce(_of_topic(lambda r: F.lit(r.first).cast("int")), F.size("rows")))
    return segments.select("topic", "above", F.transform(first, lambda r: F.struct(
        r["segment"].alias("segment"), r["applicants"].alias("applicants"),
        F.round(F.lit(100.0) * r["applicants"] / F.col("total"), 2).alias("share_pct"), F.map_from_entries(r["values"]).alias("values"))).alias("figures"))


def riskiest(scores: DataFrame) -> DataFrame:
    """The longest list of applicants that can be asked for, as the figures of one answer."""
    top = scores.filter("default_probability is not null").orderBy(F.desc("default_probability"), "sk_id_curr").limit(T.MAX_TOP_N)
    figures = {"default_probability_pct": F.round(F.col("default_probability") * 100, 2), "risk_score": F.col("risk_score"),
               "income": F.col("amt_income_total"), "credit": F.col("amt_credit")}
    values = F.array(*[F.struct(F.lit(name).alias("name"), value.cast("double").alias("value")) for name, value in figures.items()])
    row = F.struct((-F.col("default_probability")).alias("order"), "sk_id_curr", values.alias("values"))
    return top.agg(F.array_sort(F.collect_list(row)).alias("rows")).select(
        F.lit(LIST).alias("topic"), F.lit(NO_LIMIT).alias("above"), F.transform("rows", lambda r: F.struct(
            F.concat(F.lit("Applicant "), r["sk_id_curr"]).alias("segment"), F.lit(1).cast("bigint").alias("applicants"),
            F.lit(None).cast("double").alias("share_pct"), F.map_from_entries(r["values"]).alias("values"))).alias("figures"))


def figure_text(name: Column, value: Column) -> Column:
    """`avg_credit_amount` and 1234.5 as 'average credit amount $1,234.50'."""
    words = F.replace(F.regexp_replace(F.regexp_replace(name, "_pct$", ""), "^avg_", "average_"), F.lit("_"), F.lit(" "))
    plain = F.endswith(name, F.lit("risk_score")) | F.endswith(name, F.lit("to_income"))
    shown = F.when(F.endswith(name, F.lit("_pct")), percent_text(value)).when(plain, F.format_number(value, 2)).otherwise(currency_text(value))
    return F.concat(words, F.lit(" "), shown)


def reply_text() -> Column:
    """A sentence or two: up to three segments in full, of more the first and the last."""
    titles = {topic: r.title for topic, r in topic_reports().items()} | {LIST: "Riskiest applicants, whatever their income"}
    title = F.create_map(*[F.lit(x) for pair in titles.items() for x in pair])[F.col("topic")]
    limit = F.when(F.col("above") > NO_LIMIT, F.concat(F.lit(", income above "), currency_text("above"))).otherwise("")

    def line(r: Column) -> Column:
        count = F.when(r["share_pct"].isNotNull(), F.concat(count_text(r["applicants"]), F.lit(" applicants")))
        figures = F.transform(F.map_entries(r["values"]), lambda e: figure_text(e["key"], e["value"]))
        return F.concat(F.when(r["segment"] != "", F.concat(r["segment"], F.lit(": "))).otherwise(""), F.concat_ws(", ", count, figures))

    told = F.when(F.size("figures") <= 3, F.col("figures")).otherwise(F.array(F.element_at("figures", 1), F.element_at("figures", -1)))
    lines = F.transform(told, line)
    text = F.when(F.size("figures") <= 3, F.array_join(lines, "; ")).otherwise(F.concat(F.lit("from "), lines[0], F.lit(" to "), lines[1]))
    return F.concat(title, limit, F.lit(": "),
                    F.when(F.size("figures") > 0, text).otherwise("no applicant fits"), F.lit("."))


def asked_questions(log: DataFrame) -> DataFrame:
    """Every message with what it asks: topic, income limit, and the band or length of list chosen.

    A follow-up asks for the topic of its session.  Messages without a session stand alone.
    """
    columns = ["session_id", "turn", "sent_at", "message", "income_threshold"]
    in_session = questions.question_context_frame(log).select(*columns, F.col("context_intent").alias("topic"))
    alone = questions.question_params_frame(log.filter(F.col("SESSION_ID").isNull())).select(*columns, F.col("intent").alias("topic"))
    text = T.normalise(F.col("message"))
    status = questions.message_status(F.length(T.trim_unicode(F.col("message"))))
    length = F.least(F.coalesce(T.requested_n(text), F.lit(T.DEFAULT_TOP_N)), F.lit(T.MAX_TOP_N))
    limit = F.when(F.col("topic") == "income_threshold_report", F.coalesce("income_threshold", F.lit(DEFAULT_LIMIT))).when(
        F.col("topic").isin(*topic_reports()), F.col("income_threshold"))
    return in_session.unionByName(alone).withColumn("topic", F.when(status != "ok", status).otherwise(F.col("topic"))).select(
        *columns[:-1], "topic", F.coalesce(limit, F.lit(NO_LIMIT)).alias("above"),
        F.when(F.col("topic") == "band_count_share", T.asked_band(text)).when(F.col("topic") == LIST, length.cast("string")).otherwise("").alias("choice"))


def _applicants(spark: SparkSession, data_dir: str, history: set[str]) -> DataFrame:
    p = F.col("default_probability")
    return analytics_frame(spark, data_dir, tuple(sorted(history))).withColumn("default_probability", scoring.scorecard_probability()).withColumns(
        {"risk_score": risk_score(p, 4), "risk_band": risk_band(p, null_band="Medium")})


def answer_messages(spark: SparkSession, log: DataFrame, data_dir: str) -> DataFrame:
    """Every message of a log with the figures of the report it asks for and a short reply.

    `figures` has one entry per segment (one without a name where the report has no segments) and is empty where no
    report answers.  Lists of applicants and reports on all incomes have no `income_threshold`.
    """
    storage.shared_dir(spark)
    messages = asked_questions(log).checkpoint(eager=True)
    known = topic_reports()
    topics = {r["topic"]: r["limited"] for r in messages.groupBy("topic").agg(F.bool_or(F.col("above") > NO_LIMIT).alias("limited")).collect()}
    reported, limited = [t for t in known if t in topics], [t for t in known if topics.get(t)]
    answers = riskiest(_applicants(spark, data_dir, set()))
    if reported:
        applicants = _applicants(spark, data_dir, {part for t in reported for part in known[t].history})
        counts = segment_counts(applicants, reported, limited).checkpoint(eager=True)
        totals = counts.groupBy("topic", "segment").agg(*[getattr(F, how)(c).alias(c) for c, how in COUNTS.items()]).withColumn("above", F.lit(NO_LIMIT))
        if limited:
            limits = messages.filter(F.col("above") > NO_LIMIT).select("topic", "above").distinct()
            totals = totals.unionByName(counts_above_limits(counts, limits))
        answers = answers.unionByName(report_figures(totals))
    chosen = F.when(F.col("topic") == LIST, F.slice("figures", 1, F.col("choice").try_cast("int"))).when(
        F.col("topic") == "band_count_share", F.filter("figures", lambda r: r["segment"] == F.col("choice"))).otherwise(F.col("figures"))
    asked = messages.select("topic", "above", "choice").distinct().join(answers, ["topic", "above"], "left")
    asked = asked.withColumn("figures", F.coalesce(chosen, F.array().cast(answers.schema["figures"].dataType)))
    no_report = F.create_map(*[F.lit(x) for pair in NO_REPORT.items() for x in pair])[F.col("topic")]
    replies = asked.withColumn("reply", F.coalesce(no_report, reply_text()))
    return messages.join(replies, ["topic", "above", "choice"]).select(
        "session_id", "turn", "sent_at", "message", "topic", F.when(F.col("above") > NO_LIMIT, F.col("above")).alias("income_threshold"),
        "figures", "reply")


def question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every message of the stored log."""
    return answer_messages(spark, read_raw(spark, data_dir, "chat_messages"), data_dir)
