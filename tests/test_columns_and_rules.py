"""Row-level expressions on edge rows: ratios, bins, tiers, risk rules, money totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendlake.functions import columns as C
from lendlake.functions import risk as R
from lendlake.plans import reports


def test_safe_and_positive_ratios(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0), (1.0, -2.0)], "a double, b double")
    got = df.select(C.safe_ratio("a", "b").alias("s"), C.positive_ratio("a", "b").alias("p")).collect()
    assert [(r.s, r.p) for r in got] == [(None, None), (None, None), (1.5, 1.5), (-0.5, None)]


def test_cut_is_right_closed_and_drops_outside(spark):
    vals = [0.0, 0.05, 0.0500001, 0.2, 1.0, 1.01, -0.001, None]
    df = spark.createDataFrame([(v,) for v in vals], "r double")
    got = [r[0] for r in df.select(C.cut("r", reports.DPD_EDGES, reports.DPD_LABELS)).collect()]
    assert got == ["No DPD", "Low DPD", "Moderate DPD", "Moderate DPD", "High DPD", None, None, None]


def test_income_tiers_keep_the_gap_above_200000(spark):
    vals = [99999.0, 100000.0, 200000.0, 200000.5, 200001.0, 350000.0, 350000.5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0][:1] for r in df.select(reports.income_tier("x")).collect()]
    assert got == ["1", "2", "2", "4", "3", "3", "4"]


def test_bands_decisions_and_labels_at_edges(spark):
    ps = [0.0, 0.2999, 0.30, 0.5999, 0.60, 0.66, 1.0, None]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = df.select(R.risk_band("p", null_band="Medium").alias("b"), R.predicted_default("p").alias("y")).collect()
    assert [r.b for r in got] == ["Low", "Low", "Medium", "Medium", "High", "High", "High", "Medium"]
    assert [r.y for r in got] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert [r[0] for r in spark.createDataFrame([("Low",), ("Odd",)], "b string").select(R.decision("b")).collect()] \
        == ["Approve / Low Risk", "Manual Review"]


def test_risk_profile_clamps_out_of_range(spark):
    df = spark.createDataFrame([(-0.2,), (1.4,), (0.123456789,)], "raw double")
    rows = df.select(*R.risk_profile("raw")).collect()
    assert [r.default_probability for r in rows] == [0.0, 1.0, 0.123457]
    assert [r.risk_score for r in rows] == [0.0, 100.0, 12.35]
    assert [r.decision for r in rows] == ["Approve / Low Risk", "High Risk / Reject Recommendation",
                                         "Approve / Low Risk"]


def test_money_total_is_exact_and_zero_when_empty(spark):
    # amounts whose exact total ends in .005: a float sum may land on either side
    rows = [("a", 0.1), ("a", 0.2), ("a", 1447171.685), ("b", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: r.t for r in df.groupBy("k").agg(C.money_total("x").alias("t")).collect()}
    assert got == {"a": pytest.approx(1447171.99, abs=1e-9), "b": 0.0}


def test_flags_treat_null_as_zero_but_nullable_compare_keeps_null(spark):
    df = spark.createDataFrame([(None, 1.0), (2.0, 1.0)], "a double, b double")
    got = df.select(C.flag_gt("a", 1).alias("g"), C.flag_lt_nullable("b", "a").alias("l")).collect()
    assert [(r.g, r.l) for r in got] == [(0, None), (1, 1)]


def test_years_and_sentinel(spark):
    df = spark.createDataFrame([(-3652, 365243)], "b int, e int")
    row = df.select(C.days_to_years("b").alias("y"), C.null_if_sentinel("e").alias("e")).first()
    assert row.y == pytest.approx(3652 / 365.25) and row.e is None
    assert df.select(F.round(C.days_to_years("b"), 1)).first()[0] == 10.0


def test_extremes_pick_highest_and_lowest_with_ties(spark):
    rep = spark.createDataFrame([("a", 10, 5.0), ("b", 30, 5.0), ("c", 5, 1.0), ("d", 50, 1.0)],
                                "seg string, applicant_count bigint, default_rate_pct double")
    got = {r.extreme: (r.segment, r.applicant_count) for r in reports.extremes(rep, "r", "seg").collect()}
    assert got == {"highest": ("b", 30), "lowest": ("d", 50)}


def test_segment_extremes_agree_with_their_reports(spark, sf001):
    ext = {(r.report, r.extreme): r for r in reports.segment_extremes(spark, sf001).collect()}
    tiers = reports.default_rate_by_income_tier(spark, sf001).toPandas()
    top = tiers.sort_values(["default_rate_pct", "applicant_count"], ascending=False).iloc[0]
    assert ext[("income_tier", "highest")].segment == top.income_tier
    assert ext[("income_tier", "highest")].default_rate_pct == top.default_rate_pct


def test_extremes_sentence(spark):
    rep = spark.createDataFrame([("a", 1234, 5.5), ("b", 3, 1.0)],
                                "seg string, applicant_count bigint, default_rate_pct double")
    got = {r.extreme: r.sentence for r in reports.extremes(rep, "r", "seg").collect()}
    assert got["highest"] == "Highest default rate: a (5.50% of 1,234 applicants)."
    assert got["lowest"] == "Lowest default rate: b (1.00% of 3 applicants)."


def test_unknown_stays_unknown_and_infinite_amounts_count(spark):
    from lendlake.functions.columns import clamp, money_total

    df = spark.createDataFrame([(None,), (1.5,), (-2.0,), (0.25,)], "x double")
    assert [r[0] for r in df.select(clamp("x")).collect()] == [None, 1.0, 0.0, 0.25]
    amounts = spark.createDataFrame([(1.005,), (None,), (float("inf"),)], "x double")
    assert amounts.agg(money_total("x")).first()[0] == float("inf")
    assert amounts.limit(2).agg(money_total("x")).first()[0] == 1.01


def test_stored_columns_that_are_not_declared_are_kept(spark, sf001):
    import tempfile

    from lendlake.plans import quality
    from lendlake.sources.tables import read_clean, read_raw

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    train, test = (spark.read.parquet(f"{sf001}/application_{t}.parquet").limit(20) for t in ("train", "test"))
    train.selectExpr("*", "1.5D AS NEW_SCORE").write.parquet(f"{folder}/application_train.parquet")
    test.drop("CNT_CHILDREN").selectExpr("*", "1 AS ONLY_HERE").write.parquet(f"{folder}/application_test.parquet")
    assert read_raw(spark, folder, "application_train").columns == [*train.columns, "NEW_SCORE"]
    assert "NEW_SCORE" in read_clean(spark, folder, "application_train").columns
    check = {(r.expected_name, r.actual_name): r.status for r in quality.feature_table_schema_check(spark, folder).collect()}
    assert check[(None, "ONLY_HERE")] == "extra" and "missing" in {s for (e, _), s in check.items() if e in ("CNT_CHILDREN", "NEW_SCORE")}
    delta = {r.column_name: (r.in_train, r.in_test) for r in quality.train_test_delta(spark, folder).collect()}
    assert delta["NEW_SCORE"] == (True, False) and delta["ONLY_HERE"] == (False, True)
