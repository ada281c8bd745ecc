"""Calibration against pooled outcomes, and the audit of a small score table."""

from __future__ import annotations

import pytest

from lendlake.plans import monitoring


def test_calibration_pools_neighbours_and_interpolates(spark):
    labelled = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.3, 0), (0.5, 1), (None, 1), (0.4, None)],
                                     "default_probability double, target int")
    scores = spark.createDataFrame([(1, 0.0), (2, 0.1), (3, 0.15), (4, 0.2), (5, 0.3), (6, 0.4), (7, 0.9), (8, None)],
                                   "sk_id_curr bigint, default_probability double")
    got = {r.sk_id_curr: r.calibrated_probability for r in monitoring.calibrate(scores, labelled).collect()}
    assert got.pop(8) is None
    assert got == pytest.approx({1: 0, 2: 0, 3: 1 / 6, 4: 1 / 3, 5: 1 / 3, 6: 2 / 3, 7: 1})
    assert monitoring.calibrate(scores, labelled.limit(0)).filter("calibrated_probability IS NOT NULL").isEmpty()


def test_calibrated_mean_is_the_default_rate(spark, sf001):
    out = monitoring.probability_calibration(spark, sf001).filter("split = 'train' AND default_probability IS NOT NULL")
    labels = monitoring.train_scores(spark, sf001, "TARGET").filter("default_probability IS NOT NULL")
    assert out.agg({"calibrated_probability": "avg"}).first()[0] == pytest.approx(labels.agg({"target": "avg"}).first()[0])


def test_audit_counts_rows_that_break_each_rule(spark):
    scores = spark.createDataFrame([(1, 0.5, "Medium"), (1, 0.5, "Medium"), (2, 1.5, "High"), (3, None, None), (3, 0.1, "low")],
                                   "sk_id_curr bigint, default_probability double, risk_band string")
    known = spark.createDataFrame([(1,), (1,), (2,)], "sk_id_curr bigint")
    rows = {r.rule: r for r in monitoring.audit_score_table(scores, known).collect()}
    assert {k: r.violations for k, r in rows.items()} == {
        "key_unique": 2, "applicant_known": 2, "probability_present": 1, "probability_in_range": 1, "band_known": 2}
    assert {r.checked_rows for r in rows.values()} == {5}
    assert all(r.passed for r in monitoring.audit_score_table(scores.limit(0), known).collect())
