"""Evaluation of the scorecard against the default label, and split / weighting helpers.

All metrics are exact and come from `lendlake.operators.metrics`: a per-score
histogram, distributed prefix sums, and conditional counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendlake.functions.risk import THRESHOLD
from lendlake.operators import metrics as M
from lendlake.plans.scoring import train_scores
from lendlake.sources.tables import read_clean

# Threshold grid of the sweep: 0.10 to 0.70 by 0.05, and 0.50 to 0.75 by 0.01, as hundredths.
SWEEP_GRID = M.hundredths((10, 70, 5), (50, 75, 1))


def scored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard probability and label of the labelled applicants with a probability."""
    s = train_scores(spark, data_dir, "TARGET")
    return s.filter(F.col("default_probability").isNotNull()).select(
        "sk_id_curr", "default_probability", "target"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(scored_labels(spark, data_dir), "default_probability", "target")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.average_precision(scored_labels(spark, data_dir), "default_probability", "target")


def threshold_metrics(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    return M.threshold_metrics(scored_labels(spark, data_dir), "default_probability", "target", threshold)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    return M.confusion(scored_labels(spark, data_dir), "default_probability", "target", threshold)


def class_report(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    return M.class_report(scored_labels(spark, data_dir), "default_probability", "target", threshold)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.threshold_sweep(scored_labels(spark, data_dir), "default_probability", "target", SWEEP_GRID)


def curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.curve_points(scored_labels(spark, data_dir), "default_probability", "target").orderBy(
        F.desc("threshold")
    )


def prior_scores(df: DataFrame, label: str) -> DataFrame:
    """Every row scored with the mean label of `df` (the no-skill baseline)."""
    prior = df.agg(F.avg(label)).scalar()
    return df.withColumn("prior_score", prior)


def prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    app = read_clean(spark, data_dir, "application_train", ["SK_ID_CURR", "TARGET"])
    scored = prior_scores(app, "TARGET")
    auc = M.roc_auc(scored, "prior_score", "TARGET").select("roc_auc")
    ap = M.average_precision(scored, "prior_score", "TARGET")
    prior = app.agg(F.avg("TARGET").alias("prior"))
    # three one-row results side by side
    return prior.select(
        "prior", auc.select("roc_auc").scalar().alias("roc_auc"),
        ap.select("average_precision").scalar().alias("average_precision"),
    )


# Hash buckets used to cut the split; the per-class train share deviates from the target by at most one bucket.
SPLIT_BUCKETS = 10000


def stratified_split(df: DataFrame, key: str, label: str, train_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Add `split` ('train' / 'validation'): a reproducible, label-stratified split by hashed key.

    Every row gets a bucket from a seeded hash of its key.  Per label, buckets are taken in
    order into 'train' until the label's train share reaches `train_fraction`.  Only a
    per-(label, bucket) count table (at most labels x buckets rows) is ordered; the rows
    themselves never leave their partitions except for one broadcast lookup of that table.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(SPLIT_BUCKETS))
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    share = counts.select(
        label, "_bucket",
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) / F.sum("_n").over(Window.partitionBy(label))).alias("_before"),
    )
    cut = share.select(
        label, "_bucket", F.when(F.col("_before") < train_fraction, "train").otherwise("validation").alias("split")
    )
    # the cut table has at most (labels x SPLIT_BUCKETS) rows: a fixed bound, safe to broadcast
    return tagged.join(F.broadcast(cut), [label, "_bucket"]).drop("_bucket")


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80/20 split of the labelled applicants (sk_id_curr, target, split)."""
    app = read_clean(spark, data_dir, "application_train", ["SK_ID_CURR", "TARGET"]).select(
        F.col("SK_ID_CURR").alias("sk_id_curr"), F.col("TARGET").alias("target")
    )
    return stratified_split(app, "sk_id_curr", "target")


def stratified_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: applicants, defaults and the default share, for the 80/20 labelled split."""
    split = labelled_split(spark, data_dir)
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count(F.when(F.col("target") == 1, 1)).alias("defaults"),
        F.avg("target").alias("default_share"),
    ).orderBy(F.desc("split"))


def class_weights_frame(df: DataFrame, label: str) -> DataFrame:
    """Per class: count, balanced weight n / (2 x count), and the negative-to-positive ratio."""
    per = df.groupBy(F.col(label).alias("target")).agg(F.count(F.lit(1)).alias("count"))
    # totals over the grouped result (one row per class), not over the rows
    everything = Window.partitionBy()
    n = F.sum("count").over(everything)
    n0 = F.sum(F.when(F.col("target") == 0, F.col("count"))).over(everything)
    n1 = F.sum(F.when(F.col("target") == 1, F.col("count"))).over(everything)
    return per.select(
        "target", "count",
        (n / (F.lit(2.0) * F.col("count"))).alias("balanced_weight"),
        (n0 / F.nullif(n1, F.lit(0)).cast("double")).alias("neg_pos_ratio"),
    ).orderBy("target")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    app = read_clean(spark, data_dir, "application_train", ["TARGET"])
    return class_weights_frame(app, "TARGET")
