"""Attributions (additivity, masking, ranking), feature table shape, synthetic portfolio determinism."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from lendlake.plans import explain


def test_linear_attributions_add_up_to_log_odds(spark, sf001):
    attr = explain.linear_attributions(spark, sf001)
    per = attr.groupBy("sk_id_curr").agg(
        (F.first("base_value") + F.sum("contribution")).alias("total"),
        F.sum(F.lit(explain.SCORECARD_WEIGHTS["EXT_SOURCE_2"]) * F.when(F.col("feature") == "EXT_SOURCE_2",
                                                                         F.col("value"))).alias("w2"),
        F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("x"),
    ).collect()
    w, b = explain.SCORECARD_WEIGHTS, explain.SCORECARD_INTERCEPT
    for r in per:
        logit = b + sum(w[f] * r.x[f] for f in w)
        assert math.isclose(r.total, logit, rel_tol=1e-9, abs_tol=1e-9)
