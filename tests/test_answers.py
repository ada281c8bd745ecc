"""Answers hold the figures of the reports themselves, also above an income limit."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from lendlake.plans import answers, reports, scoring
from lendlake.sources.tables import read_clean


@pytest.fixture(scope="module")
def asked(spark):
    # made-up questions
    messages = [("a", 1, "refusal and late payment profile"), ("a", 2, "and for those with income above 200k?"), ("b", 1, "default rate by education level"),
                ("b", 2, "what about those with income above 90,000"), ("b", 3, "default rate for income over 150k"), (None, 1, "portfolio default rate"),
                ("c", 1, "top 3 riskiest applicants"), ("c", 2, "how many applicants are in the low band"), ("c", 3, "average income"), ("c", 4, " "),
                ("d", 1, "default rate for income over 900 million"), ("d", 2, "tell me a joke"), ("d", 3, "x" * 3000), ("d", 4, "average income"),
                ("e", 1, "which sectors have the highest default rate"), ("f", 1, "default rate by leverage"), ("f", 1, "default rate by leverage")]
    return spark.createDataFrame([(s, t, m, datetime(2026, 1, 1, 9, t)) for s, t, m in messages],
                                 "SESSION_ID string, TURN int, MESSAGE string, SENT_AT timestamp_ntz")


@pytest.fixture(scope="module")
def answered(spark, asked, sf001):
    rows = answers.answer_messages(spark, asked, sf001).collect()
    assert len(rows) == asked.count() and all(r.reply for r in rows)
    return {(r.session_id, r.turn): r for r in rows}


def figures(row):
    return {(f.segment, f.applicants, frozenset(f["values"].values())) for f in row.figures}


def test_figures_are_those_of_the_reports(spark, sf001, answered):
    same = lambda key, report: figures(answered[key]) == {(r[0], r[1], frozenset(r[2:])) for r in report.collect()}
    assert same(("b", 1), reports.default_rate_by_education(spark, sf001, None))
    assert same(("b", 2), reports.default_rate_by_education(spark, sf001, 90000.0))
    assert same(("a", 1), reports.combined_refusal_late_profile(spark, sf001))
    assert same(("f", 1), reports.default_rate_by_leverage(spark, sf001))
    assert same(("e", 1), reports.top_sectors_by_default_rate(spark, sf001).drop("rank"))
    assert same(("b", 3), reports.income_threshold_report(spark, sf001, 150000.0).select(F.lit(""), "*"))
    assert same(("c", 3), reports.income_statistics(spark, sf001).select(F.lit(""), "total_applicants", "avg_annual_income", "min_income", "max_income"))
    assert same(("default", 1), reports.portfolio_summary(spark, sf001).drop("total_defaults").select(F.lit(""), "*"))
    low = scoring.band_count_share(spark, sf001, "Low").first()
    assert [(f.segment, f.applicants, f.share_pct) for f in answered["c", 2].figures] == [tuple(low)]
    top = scoring.top_risk_applicants(spark, sf001, 3).collect()
    assert [f.segment for f in answered["c", 1].figures] == [f"Applicant {r.sk_id_curr}" for r in top]


def test_a_follow_up_narrows_the_report_of_its_session(spark, sf001, answered):
    row = answered["a", 2]
    above = read_clean(spark, sf001, "application_train", ["AMT_INCOME_TOTAL"]).filter("AMT_INCOME_TOTAL > 200000").count()
    assert row.topic == "combined_refusal_late_profile" and row.income_threshold == 200000
    assert sum(f.applicants for f in row.figures) == above and "income above $200,000.00" in row.reply


def test_messages_without_a_report_get_a_reply_alone(answered):
    assert [answered[key].topic for key in (("c", 4), ("d", 2), ("d", 3))] == ["blank", "other", "too_long"]
    assert all(not answered[key].figures for key in (("c", 4), ("d", 1), ("d", 2), ("d", 3)))
    assert answered["d", 1].reply.endswith("no applicant fits.")
