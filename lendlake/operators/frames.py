"""DataFrame-to-DataFrame helpers used around the jobs: column alignment, lookups, frequency tables.

They are thin on purpose: each is the one or two DataFrame calls a Spark user would write, named for
what it does so that jobs read like the questions they answer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lendlake.operators.profile import constant_columns, numeric_columns, string_columns


def conform(df: DataFrame, allowed: Sequence[str]) -> DataFrame:
    """Lower-case column names and keep, in `allowed` order, the allowed columns that are present."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    present = set(lowered.columns)
    return lowered.select(*[c for c in allowed if c in present])


def align_columns(df: DataFrame, ordered: T.StructType) -> DataFrame:
    """Reindex to an ordered, typed column list: absent columns become typed NULLs, extra columns are dropped."""
    have = {c.lower(): c for c in df.columns}
    return df.select(*[
        F.col(have[f.name.lower()]).cast(f.dataType).alias(f.name) if f.name.lower() in have
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in ordered.fields
    ])


def columns_of_type(df: DataFrame, kind: str) -> list[str]:
    """'numeric' or 'string' column names of a frame, in stored order."""
    return numeric_columns(df) if kind == "numeric" else string_columns(df)


def drop_constant(df: DataFrame) -> DataFrame:
    """Drop columns that carry at most one distinct value (NULL counted as a value), found in one aggregate."""
    constant = [r.column_name for r in constant_columns(df).collect()]
    return df.drop(*constant)


def derive_if_absent(df: DataFrame, derived: dict[str, tuple[Sequence[str], Column]]) -> DataFrame:
    """Add each derived column whose inputs are all present and which is not already there (serving-time path)."""
    cols = set(df.columns)
    todo = {name: expr for name, (inputs, expr) in derived.items()
            if name not in cols and all(i in cols for i in inputs)}
    return df.withColumns(todo) if todo else df


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Rows of one key (Parquet statistics let the scan skip files that cannot hold it)."""
    return df.filter(F.col(key) == F.lit(value))


def lookup_many(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key appears in `keys` (a semi-join; the key list never passes through the driver)."""
    return df.join(keys.select(key), key, "left_semi")


def keys_in_order(df: DataFrame, key: str) -> DataFrame:
    """All keys, ascending (a distributed sort)."""
    return df.select(key).orderBy(key)


def table_count(df: DataFrame) -> DataFrame:
    """One row with the row count."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def frequency(df: DataFrame, col: str, top: int | None = None, normalize: bool = False) -> DataFrame:
    """Value counts of a column, NULL included, most frequent first (ties by value), with share when asked."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    if normalize:
        counts = counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))
    ordered = counts.orderBy(F.desc("count"), F.asc_nulls_last(col))
    return ordered.limit(top) if top else ordered


def head_by(df: DataFrame, col: str, n: int, ascending: bool = False) -> DataFrame:
    """The n rows with the largest (or smallest) value of `col`: a top-k, not a full sort."""
    return df.orderBy(F.col(col).asc() if ascending else F.col(col).desc()).limit(n)


def rank_rows(report: DataFrame, *order: Column) -> DataFrame:
    """Number the rows of a small, already aggregated report 1..n in the given order."""
    return report.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def best_row(df: DataFrame, metric: str, tie: Column | None = None) -> DataFrame:
    """The row with the largest metric (ties: largest `tie` expression), as a one-row frame."""
    order = F.struct(F.col(metric), tie if tie is not None else F.lit(0))
    return df.agg(F.max_by(F.struct(*df.columns), order).alias("best")).select("best.*")


def unknown_values(df: DataFrame, col: str, reference: DataFrame, ref_col: str | None = None) -> DataFrame:
    """Distinct values of `col` that do not occur in the reference column (anti-join)."""
    ref = reference.select(F.col(ref_col or col).alias(col)).distinct()
    return df.select(col).distinct().join(ref, col, "left_anti")


def apply_both(train: DataFrame, test: DataFrame, fn: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Apply the same transformation to labelled and unlabelled frames (same columns apart from the label)."""
    return fn(train), fn(test)


def concat(*frames: DataFrame) -> DataFrame:
    """Stack frames with the same columns (by name)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
