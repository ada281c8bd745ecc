"""Watching a scored portfolio: equal treatment, drift, calibration and the state of a stored score table.

Every job reduces the applicants to counts first.  Probabilities have six decimals, so there are at most
1,000,001 different ones, whatever the number of applicants; only those counts are ever put in order.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.risk import BAND_ORDER
from lendlake.operators.attribution import PROTECTED_ATTRIBUTES
from lendlake.plans.scoring import scorecard_scores, train_scores

#: Stands for an empty bucket's share in the stability index, which has no value at 0.
LEAST_SHARE = 0.0001
DECILES = 10


def _share(part: Column, whole: Column) -> Column:
    return part / F.nullif(whole, F.lit(0))


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourable, true positive and false positive rates of each protected group, against the attribute's other groups.

    Applicants whose attribute is NULL belong to no group of it.
    """
    names = [a.lower() for a in PROTECTED_ATTRIBUTES]
    alike = train_scores(spark, data_dir, "TARGET", *PROTECTED_ATTRIBUTES).groupBy(*names, "target", "predicted_default").count()
    groups = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a.lower()).alias("group_value")) for a in PROTECTED_ATTRIBUTES])
    members = alike.select(F.inline(groups), "target", "predicted_default", "count").filter("group_value IS NOT NULL")
    number = lambda which: F.coalesce(F.sum(F.when(which, F.col("count"))), F.lit(0))
    refused, defaulted, repaid = F.col("predicted_default") == 1, F.col("target") == 1, F.col("target") == 0
    rates = members.groupBy("attribute", "group_value").agg(
        F.sum("count").alias("applicants"),
        (number(~refused) / F.sum("count")).alias("favourable_rate"),
        _share(number(refused & defaulted), number(defaulted)).alias("true_positive_rate"),
        _share(number(refused & repaid), number(repaid)).alias("false_positive_rate"))
    attribute = Window.partitionBy("attribute")
    best = F.max("favourable_rate").over(attribute)
    spread = lambda rate: F.max(rate).over(attribute) - F.min(rate).over(attribute)
    return rates.select(
        "attribute", "group_value", "applicants", "favourable_rate", (F.col("favourable_rate") - best).alias("parity_difference"),
        _share(F.col("favourable_rate"), best).alias("disparate_impact_ratio"), "true_positive_rate", "false_positive_rate",
        F.greatest(spread("true_positive_rate"), spread("false_positive_rate")).alias("equalised_odds_gap"))


def decile_edges(counts: DataFrame) -> list[float]:
    """The nine values that cut rows (value, n) into tenths: edge k is the lowest with k tenths of all at or below it."""
    upto = counts.select("value", F.sum("n").over(Window.orderBy("value")).alias("upto"), F.sum("n").over(Window.partitionBy()).alias("total"))
    edges = upto.agg(*[F.min(F.when(DECILES * F.col("upto") >= k * F.col("total"), F.col("value"))) for k in range(1, DECILES)]).first()
    return [e for e in edges if e is not None]


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index between labelled and unlabelled applicants, by risk band and by labelled score decile."""
    alike = scorecard_scores(spark, data_dir).groupBy("default_probability", "risk_band").agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train"), F.count(F.when(F.col("split") == "test", 1)).alias("test"))
    p = F.col("default_probability")
    edges = decile_edges(alike.filter(p.isNotNull() & (F.col("train") > 0)).select(p.alias("value"), F.col("train").alias("n")))
    decile = sum(((p > e).cast("int") for e in edges), F.lit(1)).cast("string")
    buckets = F.array(F.struct(F.lit("band").alias("grouping"), F.col("risk_band").alias("bucket")),
                      F.struct(F.lit("decile").alias("grouping"), F.when(p.isNull(), "none").otherwise(decile).alias("bucket")))
    counts = alike.select(F.inline(buckets), "train", "test").groupBy("grouping", "bucket").agg(
        F.sum("train").alias("train"), F.sum("test").alias("test"))
    every = [("band", b) for b in BAND_ORDER] + [("decile", str(k)) for k in range(1, DECILES + 1)] + [("decile", "none")]
    grouping = Window.partitionBy("grouping")
    number = lambda split: F.coalesce(F.col(split), F.lit(0))
    share = lambda split: F.coalesce(_share(number(split), F.sum(number(split)).over(grouping)), F.lit(0.0))
    shares = spark.createDataFrame(every, "grouping string, bucket string").join(counts, ["grouping", "bucket"], "left").select(
        "grouping", "bucket", number("train").alias("train_count"), number("test").alias("test_count"),
        share("train").alias("train_share"), share("test").alias("test_share"))
    t, r = (F.when(F.col(c) == 0, LEAST_SHARE).otherwise(F.col(c)) for c in ("test_share", "train_share"))
    return shares.withColumn("contribution", (t - r) * F.ln(t / r)).withColumn(
        "stability_index", F.sum("contribution").over(grouping))


def calibrate(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """`scores` with `calibrated_probability`: the rising curve that fits the labelled outcomes best.

    `labelled` has default_probability and target.  A NULL probability, or a curve without labelled rows, gives NULL.
    """
    p = F.col("default_probability")
    rates = labelled.filter(p.isNotNull() & F.col("target").isNotNull()).groupBy(p.alias("_p")).agg(
        F.avg("target").alias("_rate"), F.count(F.lit(1)).cast("double").alias("_n"))
    if rates.isEmpty():
        return scores.withColumn("calibrated_probability", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="_p", labelCol="_rate", weightCol="_n", predictionCol="_curve").fit(rates)
    read = curve.transform(scores.withColumn("_p", F.coalesce(p, F.lit(0.0))))
    return read.select(*scores.columns, F.when(p.isNotNull(), F.col("_curve")).alias("calibrated_probability"))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated default probability of every applicant, in the order of the scorecard's."""
    scores = scorecard_scores(spark, data_dir).select("sk_id_curr", "split", "default_probability")
    return calibrate(scores, train_scores(spark, data_dir, "TARGET"))


def audit_score_table(scores: DataFrame, applicants: DataFrame) -> DataFrame:
    """Rows of a score table that break each rule; `applicants` holds the known sk_id_curr.

    The table is counted by applicant first, so one that is stored very often stays one row.
    """
    p, n = F.col("default_probability"), F.col("n")
    by_key = scores.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(p.isNull(), 1)).alias("absent"), F.count(F.when((p < 0) | (p > 1), 1)).alias("outside"),
        F.count(F.when(~F.coalesce(F.col("risk_band").isin(*BAND_ORDER), F.lit(False)), 1)).alias("odd_band"))
    known = applicants.select("sk_id_curr", F.lit(True).alias("known")).distinct()
    rules = {"key_unique": n - 1, "applicant_known": F.when(F.col("known").isNull(), n), "probability_present": F.col("absent"),
             "probability_in_range": F.col("outside"), "band_known": F.col("odd_band")}
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    found = by_key.join(known, "sk_id_curr", "left").agg(total(n).alias("checked_rows"), F.array(*[
        F.struct(F.lit(rule).alias("rule"), total(broken).alias("violations")) for rule, broken in rules.items()]).alias("rules"))
    return found.select("checked_rows", F.inline("rules")).select(
        "rule", "checked_rows", "violations", (F.col("violations") == 0).alias("passed"))
