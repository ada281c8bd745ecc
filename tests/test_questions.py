"""Analyst-message rules on hand-written messages (all made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lendlake.functions import text as T
from lendlake.plans import questions

T0 = datetime(2026, 1, 1, 9, 0, 0)


def log(spark, rows):
    data = [(s, t, m, T0 + timedelta(seconds=i)) for i, (s, t, m) in enumerate(rows)]
    return spark.createDataFrame(data, "SESSION_ID string, TURN int, MESSAGE string, SENT_AT timestamp_ntz")


def test_normalise_handles_width_accents_and_spaces(spark):
    df = spark.createDataFrame([("  Ａverage Income?  ",), ("Loan sizé\tstatistics",)], "m string")
    got = [r[0] for r in df.select(T.normalise(F.col("m"))).collect()]
    assert got == ["average income?", "loan size statistics"]


def test_intents_first_match_wins(spark):
    # made-up analyst questions
    msgs = {
        "Should we approve applicant 1234?": "individual_decision_redirect",
        "can you reject client 99": "individual_decision_redirect",
        "what is the inflation rate": "unsupported_domain",
        "show the top 7 riskiest applicants": "top_risk_applicants",
        "how many applicants are high risk": "band_count_share",
        "risk band distribution": "band_distribution",
        "average income": "income_statistics",
        "default rate by education level": "default_rate_by_education",
        "which sectors have the highest default rate": "top_sectors_by_default_rate",
        "default rate for income over 350k": "income_threshold_report",
        "portfolio default rate": "portfolio_summary",
        "tell me a joke": "other",
    }
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    got = dict(df.select("m", T.intent(T.normalise(F.col("m")))).collect())
    assert got == msgs


def test_requested_count_and_income_threshold(spark):
    # made-up analyst questions
    rows = [("list top seven applicants",), ("show the 132 highest risk applicants",),
            ("and for those with income above 200,000?",), ("default rate for income over 1.5 million",),
            ("earning more than 250k",), ("average income",)]
    df = spark.createDataFrame(rows, "m string").select(
        "m", T.requested_n(T.normalise(F.col("m"))).alias("n"), T.income_threshold(T.normalise(F.col("m"))).alias("x"))
    got = {r.m: (r.n, r.x) for r in df.collect()}
    assert got["list top seven applicants"] == (7, None)
    assert got["show the 132 highest risk applicants"] == (132, None)
    assert got["and for those with income above 200,000?"] == (None, 200000.0)
    assert got["default rate for income over 1.5 million"] == (None, 1500000.0)
    assert got["earning more than 250k"] == (None, 250000.0)
    assert got["average income"] == (None, None)


def test_top_n_is_capped_and_defaults(spark):
    df = log(spark, [("s", 1, "show the 132 highest risk applicants"), ("s", 2, "riskiest applicants")])
    got = [r.top_n for r in questions.question_params_frame(df).orderBy("turn").collect()]
    assert got == [100, 5]


def test_message_checks_mark_all_but_one_repeat(spark):
    # made-up messages, one sent three times, one blank with a non-breaking space, one too long
    df = log(spark, [("s", 1, "hello"), ("s", 1, "hello"), ("s", 1, "hello"), (None, 1, "  "),
                     ("s", 2, "x" * 2001)])
    rows = questions.message_checks_frame(df).collect()
    assert len(rows) == 5
    hello = [r for r in rows if r.turn == 1 and r.session_id == "s"]
    assert sorted(r.repeated for r in hello) == [False, True, True]
    blank = [r for r in rows if r.session_id == "default"][0]
    assert (blank.trimmed_length, blank.status) == (0, "blank")
    assert [r.status for r in rows if r.turn == 2] == ["too_long"]


def test_history_keeps_five_and_shows_three(spark):
    df = log(spark, [("s", i, f"m{i}") for i in range(1, 8)] + [(None, 1, "no session")])
    rows = {r.turn: r for r in questions.conversation_history_frame(df).collect()}
    assert set(rows) == set(range(1, 8))
    assert rows[1].kept == [] and rows[1].shown == []
    assert rows[3].kept == ["m1", "m2"] and rows[3].shown == ["m1", "m2"]
    assert rows[7].kept == ["m2", "m3", "m4", "m5", "m6"] and rows[7].shown == ["m4", "m5", "m6"]


def test_follow_up_inherits_previous_topic(spark):
    # made-up conversation
    df = log(spark, [("s", 1, "default rate by education level"), ("s", 2, "what about for income above 200k?"),
                     ("t", 1, "what about the rest?")])
    rows = {(r.session_id, r.turn): r for r in questions.question_context_frame(df).collect()}
    assert rows[("s", 2)].context_intent == "default_rate_by_education" and rows[("s", 2)].inherited
    assert rows[("s", 2)].income_threshold == 200000.0
    assert rows[("t", 1)].context_intent == "other" and not rows[("t", 1)].inherited


def test_repeated_and_chained_follow_ups_keep_the_topic(spark):
    # made-up conversation: turn 2 is delivered twice, turn 4 changes the subject
    df = log(spark, [("s", 1, "default rate by education level"), ("s", 2, "what about the rest?"), ("s", 2, "what about the rest?"),
                     ("s", 3, "and for those with income above 200k?"), ("s", 4, "tell me a joke"), ("s", 5, "and what about that group")])
    rows = {(r.turn, r.context_intent, r.inherited) for r in questions.question_context_frame(df).collect()}
    assert rows == {(1, "default_rate_by_education", False), (2, "default_rate_by_education", True),
                    (3, "default_rate_by_education", True), (4, "other", False), (5, "other", False)}


def test_very_long_number_does_not_end_the_job(spark):
    df = log(spark, [("s", 1, "top 99999999999 riskiest applicants"), ("s", 2, "top 99999999999999999999999 riskiest applicants")])
    got = {r.turn: (r.requested_n, r.top_n) for r in questions.question_params_frame(df).collect()}
    assert got == {1: (99999999999, 100), 2: (None, 5)}


def test_every_topic_can_be_reached(spark):
    # made-up analyst questions
    asked = {
        "high risk applicants with prior refusals": "high_risk_with_refusals",
        "refusal and late payment profile": "combined_refusal_late_profile",
        "bureau and previous application history": "bureau_prior_history_profile",
        "how many have bureau history": "bureau_history_coverage",
        "debt exposure compared with loan amount": "debt_exposure_tiers",
        "payment behaviour of defaulters": "payment_behaviour_by_outcome",
        "delinquency tiers": "default_rate_by_delinquency_tier",
        "do prior refusals matter": "default_rate_by_refusal_history",
        "default rate by leverage": "default_rate_by_leverage",
        "which income bracket defaults most": "default_rate_by_income_tier",
        "average risk score": "average_predicted_risk",
        "loan size statistics": "credit_statistics",
        "education": "default_rate_by_education",
        "top organization types by default rate": "top_sectors_by_default_rate",
        "applicants with income above 90000": "income_threshold_report",
        "income statistics": "income_statistics",
        "what share of applicants is in the medium band": "band_count_share",
        "top 5 riskiest applicants": "top_risk_applicants",
        "risk band distribution": "band_distribution",
        "how many applicants are in the portfolio": "portfolio_summary",
        "should we approve applicant 7?": "individual_decision_redirect",
        "what's the weather tomorrow": "unsupported_domain",
    }
    df = spark.createDataFrame([(m,) for m in asked], "m string")
    assert dict(df.select("m", T.intent(T.normalise(F.col("m")))).collect()) == asked
    assert set(asked.values()) == {topic for topic, _ in T.TOPICS}
