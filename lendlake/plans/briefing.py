"""A short management briefing on the portfolio: plain sentences with formatted figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.plans.reports import credit_statistics, income_statistics, portfolio_summary
from lendlake.plans.scoring import band_distribution

UNKNOWN = "not available"


def count_text(c: Column | str) -> Column:
    """1234 as 1,234."""
    return F.coalesce(F.format_number(c, 0), F.lit(UNKNOWN))


def percent_text(c: Column | str) -> Column:
    """12.345 as 12.35%."""
    return F.coalesce(F.concat(F.format_number(F.round(c, 2), 2), F.lit("%")), F.lit(UNKNOWN))


def currency_text(c: Column | str) -> Column:
    """-1234.5 as -$1,234.50."""
    amount = F.round(c, 2)
    return F.coalesce(F.concat(F.when(amount < 0, "-").otherwise(""), F.lit("$"), F.format_number(F.abs(amount), 2)), F.lit(UNKNOWN))


def told(template: str, figures: Column) -> Column:
    """The template with its `{}` replaced by the figures in turn."""
    first, *others = template.split("{}")
    return F.concat(F.lit(first), *(part for k, text in enumerate(others) for part in (figures[k], F.lit(text))))


def _topic(report: DataFrame, topic: str, template: str, *figures: Column) -> DataFrame:
    return report.select(F.lit(topic).alias("topic"), told(template, F.array(*figures)).alias("sentence"), F.array(*figures).alias("figures"))


def _spread(report: DataFrame, topic: str, name: str) -> DataFrame:
    return _topic(report, topic, f"The average {name} is {{}}, within a range from {{}} to {{}}.", *map(currency_text, report.columns[:3]))


def band_sentence(bands: DataFrame) -> DataFrame:
    """One row about all risk bands, riskiest first."""
    rows = F.transform(F.array_sort(F.collect_list(F.struct(
        (-F.col("avg_risk_score")).alias("order"), "risk_band", count_text("applicant_count").alias("count"), percent_text("pct_of_portfolio").alias("share")))),
        lambda b: F.struct(F.concat(F.coalesce(b["risk_band"], F.lit("Unrated")), F.lit(" risk: "), b["count"], F.lit(" applicants, "), b["share"], F.lit(" of the portfolio")).alias("text"),
                           F.array(b["count"], b["share"]).alias("figures")))
    return bands.agg(rows.alias("rows")).select(
        F.lit("risk_bands").alias("topic"), F.concat(F.array_join("rows.text", "; "), F.lit(".")).alias("sentence"), F.flatten("rows.figures").alias("figures"))


def portfolio_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentence each about the portfolio, its risk bands, incomes and loans, with the figures in it."""
    summary = portfolio_summary(spark, data_dir)
    total, defaults, rate, income, credit = summary.columns
    parts = [
        _topic(summary, "portfolio", "The portfolio has {} applicants, of whom {} defaulted, a default rate of {}; the average income is {} and the average loan {}.",
               count_text(total), count_text(defaults), percent_text(rate), currency_text(income), currency_text(credit)),
        band_sentence(band_distribution(spark, data_dir)),
        _spread(income_statistics(spark, data_dir), "income", "annual income"),
        _spread(credit_statistics(spark, data_dir), "credit", "loan amount"),
    ]
    return reduce(DataFrame.unionByName, parts)
