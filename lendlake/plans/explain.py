"""Explanations of the fixed linear scorecard for every labelled applicant.

The scorecard works on the log-odds of default from two external scores, the
credit-to-income ratio and two one-hot attributes.  Its attributions are exact,
so additivity holds row by row: base value + sum of contributions = log-odds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import safe_ratio
from lendlake.operators import attribution as X
from lendlake.sources.tables import read_clean

# Fixed scorecard: log-odds = 1.5 - 3.0 EXT_SOURCE_2 - 2.5 EXT_SOURCE_3 + 0.08 CREDIT_INCOME_RATIO
#                             + 0.3 CODE_GENDER_M - 0.1 FLAG_OWN_CAR_Y
SCORECARD_INTERCEPT = 1.5
SCORECARD_WEIGHTS = {
    "EXT_SOURCE_2": -3.0,
    "EXT_SOURCE_3": -2.5,
    "CREDIT_INCOME_RATIO": 0.08,
    "CODE_GENDER_M": 0.3,
    "FLAG_OWN_CAR_Y": -0.1,
}


def scorecard() -> X.LinearScorecard:
    return X.LinearScorecard(
        intercept=SCORECARD_INTERCEPT,
        weights=SCORECARD_WEIGHTS,
        features={
            "EXT_SOURCE_2": F.col("EXT_SOURCE_2"),
            "EXT_SOURCE_3": F.col("EXT_SOURCE_3"),
            "CREDIT_INCOME_RATIO": safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
            "CODE_GENDER_M": F.coalesce((F.col("CODE_GENDER") == "M").cast("int"), F.lit(0)).cast("double"),
            "FLAG_OWN_CAR_Y": F.coalesce((F.col("FLAG_OWN_CAR") == "Y").cast("int"), F.lit(0)).cast("double"),
        },
    )


def _applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["SK_ID_CURR", "EXT_SOURCE_2", "EXT_SOURCE_3", "AMT_CREDIT", "AMT_INCOME_TOTAL", "CODE_GENDER",
            "FLAG_OWN_CAR"]
    return read_clean(spark, data_dir, "application_train", cols)


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.linear_attributions(_applicants(spark, data_dir), "SK_ID_CURR", scorecard())


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.top_contributors(X.mask_protected(linear_attributions(spark, data_dir)), 3)


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.global_importance(linear_attributions(spark, data_dir))


def explanation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    applicants = _applicants(spark, data_dir).select(F.col("SK_ID_CURR").alias("sk_id_curr"))
    attr = linear_attributions(spark, data_dir)
    return X.explanation_rows(applicants, X.top_contributors(X.mask_protected(attr), 3))


def readable_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    attr = linear_attributions(spark, data_dir)
    return X.readable_reasons(X.top_contributors(X.mask_protected(attr), 3), attr)
