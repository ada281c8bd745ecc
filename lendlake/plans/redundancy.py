"""Pairs of model features that carry nearly the same information.

Every task adds up products of its rows' features as matrices, and hands on one row for each pair of features, so what is
shuffled depends on the number of features and tasks, not on the applicants.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.profile import numeric_columns
from lendlake.plans.feature_store import current_features, feature_names

# The summing function runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_CORRELATION = 0.95
#: A variance below this share of the feature's own over all rows is that of a single value.
NO_VARIANCE = 1e-12
SUMS = ("n", "x", "y", "xx", "yy", "xy")


def correlated_pairs(features: DataFrame, names: list[str], least: float = LEAST_CORRELATION) -> DataFrame:
    """(feature_a, feature_b, applicants, correlation) of pairs whose Pearson coefficient is `least` or more, or -`least` or less.

    A pair is judged on the rows with both values, rounded to six decimals.  It has no coefficient where one of the two is
    constant.  The feature that stands first in `names` comes first.
    """
    rounded = features.select(*[F.round(F.col(c).cast("double"), 6).alias(c) for c in names])
    spread = rounded.agg(*[f(c).alias(f"{k}{i}") for i, c in enumerate(names) for k, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    mean, scale = (np.array([spread[f"{k}{i}"] or 0.0 for i in range(len(names))]) for k in "ms")
    scale[scale == 0] = 1.0
    a, b = np.triu_indices(len(names), 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, len(names), len(names)))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            known = (~np.isnan(x)).astype(float)
            x = np.where(known > 0, (x - mean) / scale, 0.0)
            total += np.stack([known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x])
        n, x, xx, xy = total
        sums = (n[a, b], x[a, b], x[b, a], xx[a, b], xx[b, a], xy[a, b])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), *map(pa.array, sums)], ["a", "b", *SUMS])

    pairs = rounded.mapInArrow(add_up, "a int, b int, " + ", ".join(f"{s} double" for s in SUMS)).groupBy("a", "b").agg(*[F.sum(s).alias(s) for s in SUMS])
    n = F.col("n")
    variance = lambda one: F.try_divide(F.col(one * 2), n) - F.pow(F.try_divide(F.col(one), n), F.lit(2))
    common = F.try_divide("xy", n) - F.try_divide("x", n) * F.try_divide("y", n)
    real = (variance("x") > NO_VARIANCE) & (variance("y") > NO_VARIANCE)
    name = lambda at: F.element_at(F.array(*map(F.lit, names)), F.col(at) + 1)
    rated = pairs.filter(real).select(name("a").alias("feature_a"), name("b").alias("feature_b"), n.cast("bigint").alias("applicants"),
                                      (common / F.sqrt(variance("x") * variance("y"))).alias("correlation"))
    return rated.filter(F.abs("correlation") >= least)


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearly equal numeric features of the stored table, over all applicants."""
    features = current_features(spark, data_dir)
    numbers = set(numeric_columns(features))
    return correlated_pairs(features, [c for c in feature_names(features) if c in numbers])
