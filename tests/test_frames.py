"""Frame helpers on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.columns import safe_ratio
from lendlake.operators import frames as FR


def test_conform_and_align(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "ID long, Name string, Extra double")
    assert FR.conform(df, ["name", "id", "missing"]).columns == ["name", "id"]
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("score", T.DoubleType())])
    row = FR.align_columns(df, target).first()
    assert row.asDict() == {"id": 1, "score": None}


def test_drop_constant_and_types(spark):
    df = spark.createDataFrame([(1, None, "x", 1.0), (1, None, "y", 2.0)], "c int, n string, s string, v double")
    assert FR.drop_constant(df).columns == ["s", "v"]
    assert FR.columns_of_type(df, "numeric") == ["c", "v"] and FR.columns_of_type(df, "string") == ["n", "s"]


def test_derive_if_absent_only_when_inputs_exist(spark):
    df = spark.createDataFrame([(10.0, 5.0)], "AMT_CREDIT double, AMT_INCOME_TOTAL double")
    spec = {
        "CREDIT_INCOME_RATIO": (("AMT_CREDIT", "AMT_INCOME_TOTAL"), safe_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL")),
        "ANNUITY_INCOME_RATIO": (("AMT_ANNUITY", "AMT_INCOME_TOTAL"), safe_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL")),
    }
    out = FR.derive_if_absent(df, spec)
    assert out.columns == ["AMT_CREDIT", "AMT_INCOME_TOTAL", "CREDIT_INCOME_RATIO"]
    assert out.first().CREDIT_INCOME_RATIO == 2.0
    again = FR.derive_if_absent(out.withColumn("CREDIT_INCOME_RATIO", F.lit(9.0)), spec)
    assert again.first().CREDIT_INCOME_RATIO == 9.0


def test_frequency_lookup_and_unknowns(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None)], "k long, v string")
    freq = FR.frequency(df, "v", top=2, normalize=True).collect()
    assert [(r.v, r["count"], r.share) for r in freq] == [("b", 2, 0.5), ("a", 1, 0.25)]
    assert [r.k for r in FR.lookup(df, "k", 3).collect()] == [3]
    keys = spark.createDataFrame([(2,), (4,), (9,)], "k long")
    assert sorted(r.k for r in FR.lookup_many(df, keys, "k").collect()) == [2, 4]
    ref = spark.createDataFrame([("a",)], "v string")
    assert sorted((r.v or "") for r in FR.unknown_values(df, "v", ref).collect()) == ["", "b"]


def test_best_row_head_and_rank(spark):
    df = spark.createDataFrame([(0.5, 0.3), (0.5, 0.2), (0.4, 0.9)], "f1 double, threshold double")
    best = FR.best_row(df, "f1", -F.col("threshold")).first()
    assert (best.f1, best.threshold) == (0.5, 0.2)
    assert [r.threshold for r in FR.head_by(df, "threshold", 2).collect()] == [0.9, 0.3]
    ranked = FR.rank_rows(df, F.desc("f1"), F.asc("threshold")).orderBy("rank").collect()
    assert [(r.rank, r.threshold) for r in ranked] == [(1, 0.2), (2, 0.3), (3, 0.9)]
