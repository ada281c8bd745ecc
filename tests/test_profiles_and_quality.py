"""Profiles and quality checks against pandas / numpy brute force on the test tables and odd rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from lendlake.plans import evaluation, quality
from lendlake.sources.tables import LENDING_TABLES, RAW_SCHEMAS, read_raw


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_numeric_profile_is_exact(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = quality.numeric_profile(spark, data_dir).toPandas().set_index("column_name")
    pdf = pd.read_parquet(f"{data_dir}/application_train.parquet")
    for c in got.index:
        x = pdf[c].astype("float64").to_numpy()
        x = x[~np.isnan(x)]
        row = got.loc[c]
        assert row["count"] == len(x)
        want = np.quantile(x, [0.25, 0.5, 0.75])
        assert np.allclose(row[["p25", "p50", "p75"]].to_numpy(float), want, rtol=1e-12), c
        assert row["min"] == x.min() and row["max"] == x.max()
        if len(x) > 1:
            assert math.isclose(row["std"], np.std(x, ddof=1), rel_tol=1e-9)


def test_approx_profile_within_its_bounds(spark, sf001):
    got = quality.approx_numeric_profile(spark, sf001).toPandas().set_index("column_name")
    pdf = pd.read_parquet(f"{sf001}/installments_payments.parquet")
    for c in got.index:
        x = pdf[c].astype("float64").to_numpy()
        x = np.sort(x[~np.isnan(x)])
        n = len(x)
        assert got.loc[c, "count"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            ranks = np.nonzero(x == got.loc[c, col])[0]
            assert len(ranks) and min(abs(ranks - q * n)) <= 0.01 * n, (c, col)
        exact = len(np.unique(x))
        assert abs(got.loc[c, "approx_distinct"] - exact) <= 0.05 * exact


def test_missing_profile_counts_nan_as_missing(spark, odd):
    got = quality.missing_profile(spark, odd).toPandas().set_index("column_name")
    pdf = pd.read_parquet(f"{odd}/application_train.parquet")
    for c in pdf.columns:
        assert got.loc[c, "missing_count"] == pdf[c].isna().sum()
    over_50 = (got["missing_pct"] > 50).sum()
    assert (got["over_50"] == over_50).all()


def test_duplicate_rows_match_pandas(spark, odd):
    got = {r.table_name: r for r in quality.duplicate_rows(spark, odd).collect()}
    for t in LENDING_TABLES:
        pdf = pd.read_parquet(f"{odd}/{t}.parquet")
        assert got[t].rows == len(pdf)
        assert got[t].distinct_rows == len(pdf.drop_duplicates())


def test_key_profile_and_reference_check_counts(spark, odd):
    keys = {(r.table_name, r.key_column): r for r in quality.key_profile(spark, odd).collect()}
    bureau = pd.read_parquet(f"{odd}/bureau.parquet")
    row = keys[("bureau", "SK_ID_BUREAU")]
    assert row.distinct_keys == bureau.SK_ID_BUREAU.nunique()
    assert row.duplicate_keys == bureau.SK_ID_BUREAU.notna().sum() - bureau.SK_ID_BUREAU.nunique()
    refs = {(r.table_name, r.key_column): r for r in quality.reference_check_frames(spark, odd).collect()}
    apps = set(pd.read_parquet(f"{odd}/application_train.parquet").SK_ID_CURR) | set(
        pd.read_parquet(f"{odd}/application_test.parquet").SK_ID_CURR)
    orphan = bureau[bureau.SK_ID_CURR.notna() & ~bureau.SK_ID_CURR.isin(apps)]
    got = refs[("bureau", "SK_ID_CURR")]
    assert (got.child_rows, got.orphan_rows, got.orphan_keys) == (len(bureau), len(orphan), orphan.SK_ID_CURR.nunique())


def test_schema_check_flags_missing_moved_extra_and_duplicates(spark):
    actual = spark.createDataFrame([(1, "x", 2.0), (1, "y", 3.0)], "ID long, b string, extra double")
    rows = {r.position: (r.expected_name, r.actual_name, r.status)
            for r in quality.schema_check(actual, ["id", "a", "b"], "ID").collect()}
    assert rows[1] == ("id", "ID", "ok")
    assert rows[2] == ("a", "b", "missing")
    assert rows[3][2] == "moved"
    assert rows[4] == (None, "extra", "extra")
    assert rows[0] == ("duplicate", "duplicate", "keys")


def test_stratified_split_is_reproducible_and_stratified(spark, sf001):
    app = read_raw(spark, sf001, "application_train", ["SK_ID_CURR", "TARGET"])
    a = evaluation.stratified_split(app, "SK_ID_CURR", "TARGET").toPandas()
    b = evaluation.stratified_split(app.repartition(7), "SK_ID_CURR", "TARGET").toPandas()
    merged = a.merge(b, on=["SK_ID_CURR", "TARGET"])
    assert len(merged) == len(app.toPandas()) and (merged.split_x == merged.split_y).all()
    for _, grp in a.groupby("TARGET"):
        share = (grp.split == "train").mean()
        assert abs(share - 0.8) <= 2.0 / len(grp) + 0.02


def test_table_health_reports_missing_empty_and_broken(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], RAW_SCHEMAS["application_train"]).write.parquet(f"{folder}/application_train.parquet")
    # a deliberately corrupted file, made up for the test
    (tmp_path / "bureau.parquet").write_text("not parquet")
    rows = {r.table_name: r for r in quality.table_health(spark, folder).collect()}
    assert (rows["application_train"].exists, rows["application_train"].readable,
            rows["application_train"].non_empty) == (True, True, False)
    assert (rows["bureau"].exists, rows["bureau"].readable) == (True, False)
    assert not rows["installments_payments"].exists
