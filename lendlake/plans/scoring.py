"""Scorecard scoring, risk bands and the band reports built on them.

The scorecard is a closed-form stand-in for a trained model: the default
probability is one minus the mean of the available external scores.  It is a
row-local expression, so scoring the whole portfolio is a single scan with no
shuffle; every band report is one small aggregate on top of it.
"""

from __future__ import annotations

import math
import sys
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lendlake.functions.columns import pct
from lendlake.functions.risk import (
    THRESHOLD,
    band_order,
    decision,
    predicted_default,
    risk_band,
    risk_profile,
    risk_score,
)
from lendlake.plans.mart import analytics_frame
from lendlake.sources import storage
from lendlake.sources.tables import read_clean

# Functions of this module run inside Python workers (Arrow batches); ship them by value so executors
# need only pyspark, numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXTERNAL_SCORES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")
SCORE_COLUMNS = ("sk_id_curr", "default_probability", "risk_score", "risk_band")


def scorecard_probability() -> Column:
    """round(1 - mean of the non-null external scores, 6); NULL when all three are NULL."""
    present = [F.col(c).isNotNull().cast("int") for c in EXTERNAL_SCORES]
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in EXTERNAL_SCORES), F.lit(0.0))
    n = sum(present[1:], present[0])
    return F.round(F.lit(1.0) - total / F.nullif(n, F.lit(0)), 6)


def score_frame(app: DataFrame, split: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scorecard rows for an application frame (SK_ID_CURR and EXT_SOURCE_1..3); `keep` columns ride along."""
    p = scorecard_probability()
    band = risk_band(p, null_band="Medium")
    cols = [F.col("SK_ID_CURR").alias("sk_id_curr")]
    if split is not None:
        cols.append(F.lit(split).alias("split"))
    return app.select(
        *cols,
        p.alias("default_probability"),
        risk_score(p, 4).alias("risk_score"),
        band.alias("risk_band"),
        decision(band).alias("decision"),
        predicted_default(p).alias("predicted_default"),
        *[F.col(c).alias(c.lower()) for c in keep],
    )


def train_scores(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Scorecard rows of the labelled applicants, with `extra` application columns (lower-cased) alongside."""
    app = read_clean(spark, data_dir, "application_train", ["SK_ID_CURR", *EXTERNAL_SCORES, *extra])
    return score_frame(app, keep=extra)


def scorecard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every applicant (labelled and unlabelled) with the scorecard."""
    cols = ["SK_ID_CURR", *EXTERNAL_SCORES]
    train = score_frame(read_clean(spark, data_dir, "application_train", cols), "train")
    test = score_frame(read_clean(spark, data_dir, "application_test", cols), "test")
    return train.unionByName(test)


def risk_profile_frame(df: DataFrame, key: str, raw: str, threshold: float = THRESHOLD) -> DataFrame:
    """Raw model probabilities to clamped probability, score, band, threshold, label and decision."""
    return df.filter(F.col(raw).isNotNull()).select(F.col(key).alias("sk_id_curr"), *risk_profile(raw, threshold))


def top_risk_applicants(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n applicants with the highest default probability (n capped at 100), ties by id."""
    n = min(int(n), 100)
    scored = train_scores(spark, data_dir, "AMT_INCOME_TOTAL", "AMT_CREDIT", "NAME_EDUCATION_TYPE")
    order = [F.desc("default_probability"), F.asc("sk_id_curr")]
    top = scored.filter(F.col("default_probability").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "sk_id_curr", "risk_score", "default_probability", "risk_band",
        "amt_income_total", "amt_credit", "name_education_type",
    )


def band_count_share(spark: SparkSession, data_dir: str, band: str = "High") -> DataFrame:
    """Count and portfolio share of the labelled applicants in one band."""
    scored = train_scores(spark, data_dir)
    out = scored.agg(
        F.count(F.when(F.col("risk_band") == band, 1)).alias("applicant_count"),
        F.count(F.lit(1)).alias("n"),
    )
    return out.select(
        F.lit(band).alias("risk_band"),
        "applicant_count",
        F.round(F.lit(100.0) * F.col("applicant_count") / F.col("n"), 2).alias("pct_of_portfolio"),
    )


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = train_scores(spark, data_dir)
    grouped = scored.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("applicant_count"),
        F.round(F.avg("risk_score"), 2).alias("avg_risk_score"),
        pct(F.avg("default_probability")).alias("avg_default_prob_pct"),
    )
    total = scored.agg(F.count(F.lit(1))).scalar()
    return grouped.select(
        "risk_band", "applicant_count",
        F.round(F.lit(100.0) * F.col("applicant_count") / total, 2).alias("pct_of_portfolio"),
        "avg_risk_score", "avg_default_prob_pct",
    ).orderBy(F.desc("avg_risk_score"), "risk_band")


def _scores_with_mart(spark: SparkSession, data_dir: str, parts: tuple[str, ...]) -> DataFrame:
    mart = analytics_frame(spark, data_dir, parts=parts)
    return mart.join(train_scores(spark, data_dir), "sk_id_curr")


def high_risk_with_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _scores_with_mart(spark, data_dir, ("prev",))
    keep = (F.col("risk_band") == "High") & (F.col("prev_refusal_rate") > 0)
    return df.filter(keep).agg(
        F.count(F.lit(1)).alias("high_risk_with_refusals"),
        pct(F.avg("prev_refusal_rate")).alias("avg_refusal_rate_pct"),
        F.round(F.avg("risk_score"), 2).alias("avg_risk_score"),
    )


def average_predicted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = train_scores(spark, data_dir)
    return scored.agg(
        F.round(F.avg("risk_score"), 2).alias("avg_risk_score"),
        pct(F.avg("default_probability")).alias("avg_default_prob_pct"),
        F.count("default_probability").alias("total_scored"),
    )


def high_risk_late_payment_average(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _scores_with_mart(spark, data_dir, ("inst",))
    return df.filter(F.col("risk_band") == "High").agg(
        F.count(F.lit(1)).alias("applicant_count"),
        pct(F.avg("late_payment_ratio")).alias("avg_late_payment_pct"),
    )


def band_validation_frame(scored: DataFrame, label: str = "target") -> DataFrame:
    """Per band: applicants, defaults, observed rate, mean score and probability, in band order."""
    rep = scored.filter(F.col("default_probability").isNotNull()).groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count(F.when(F.col(label) == 1, 1)).alias("defaults"),
        F.avg("risk_score").alias("mean_risk_score"),
        F.avg("default_probability").alias("mean_default_probability"),
    )
    return rep.select(
        "risk_band",
        band_order("risk_band").alias("band_order"),
        "applicants",
        "defaults",
        (F.col("defaults") / F.col("applicants")).alias("default_rate"),
        "mean_risk_score",
        "mean_default_probability",
    ).orderBy("band_order")


def _labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_scores(spark, data_dir, "TARGET")


def band_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_validation_frame(_labelled_scores(spark, data_dir))


def monotonicity(validation: DataFrame) -> DataFrame:
    """Whether default rates rise strictly from band to band (over at most three rows)."""
    w = Window.orderBy("band_order")
    steps = validation.select(
        (F.col("default_rate") > F.lag("default_rate").over(w)).alias("up"),
    )
    return steps.agg(
        F.count(F.lit(1)).cast("int").alias("bands_present"),
        F.coalesce(F.bool_and(F.coalesce(F.col("up"), F.lit(True))), F.lit(True)).alias("monotonic"),
    )


def band_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return monotonicity(band_validation(spark, data_dir))


def decision_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scorecard_scores(spark, data_dir)
    grouped = scored.groupBy("decision").agg(F.count(F.lit(1)).alias("applicant_count"))
    total = scored.agg(F.count(F.lit(1))).scalar()
    return grouped.select(
        "decision", "applicant_count",
        F.round(F.lit(100.0) * F.col("applicant_count") / total, 2).alias("share_pct"),
    ).orderBy(F.desc("applicant_count"), "decision")


def score_one(ext1: float | None, ext2: float | None, ext3: float | None) -> float | None:
    """Serving-time scorecard for one applicant, written as plain Python."""
    vals = [v for v in (ext1, ext2, ext3) if v is not None and not math.isnan(v)]
    if not vals:
        return None
    s = 0.0
    for v in vals:
        s += v
    # half away from zero on the shortest decimal form, the rounding SQL ROUND uses
    p = Decimal(repr(1.0 - s / len(vals))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return float(p)


@F.pandas_udf(T.DoubleType())
def _score_each(e1: pd.Series, e2: pd.Series, e3: pd.Series) -> pd.Series:
    out = [score_one(a, b, c) for a, b, c in zip(e1.astype(object).where(e1.notna(), None),
                                                 e2.astype(object).where(e2.notna(), None),
                                                 e3.astype(object).where(e3.notna(), None))]
    return pd.Series(out, dtype="float64")


def score_agreement_frame(app: DataFrame) -> DataFrame:
    """Compare the batch scorecard with the one-applicant-at-a-time serving function."""
    both = app.select(
        scorecard_probability().alias("batch"),
        _score_each(*[F.col(c) for c in EXTERNAL_SCORES]).alias("single"),
    )
    differ = ~F.col("batch").eqNullSafe(F.col("single"))
    return both.agg(
        F.count(F.lit(1)).alias("compared"),
        F.count(F.when(differ, 1)).alias("mismatches"),
        F.coalesce(F.max(F.abs(F.col("batch") - F.col("single"))), F.lit(0.0)).alias("max_abs_diff"),
    )


def score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["SK_ID_CURR", *EXTERNAL_SCORES]
    app = read_clean(spark, data_dir, "application_train", cols).unionByName(
        read_clean(spark, data_dir, "application_test", cols)
    )
    return score_agreement_frame(app)


def rescore(df: DataFrame) -> DataFrame:
    """Recompute risk_score and risk_band of score rows from their default_probability."""
    p = F.col("default_probability")
    return df.select("sk_id_curr", p, risk_score(p, 4).alias("risk_score"),
                     risk_band(p, null_band="Medium").alias("risk_band"))


def upsert(base: DataFrame, updates: DataFrame, key: str = "sk_id_curr") -> DataFrame:
    """Keyed merge: keys in `updates` take the update row, all other keys keep the base row.

    Of several update rows with one key the largest counts, compared column by column, so row order doesn't matter.
    Applying the same updates twice gives the same table.
    """
    once = updates.groupBy(key).agg(F.max(F.struct(*[c for c in base.columns if c != key])).alias("newest")).select(key, "newest.*")
    kept = base.join(once.select(key), key, "left_anti")
    return kept.unionByName(once.select(*base.columns))


def merge_into_table(spark: SparkSession, table_dir: str, updates: DataFrame, key: str = "sk_id_curr") -> DataFrame:
    """Merge `updates` into the stored table's current snapshot and store the result as the next snapshot."""
    current = storage.read_current(spark, table_dir)
    return storage.replace_table(upsert(current, updates, key), table_dir)
