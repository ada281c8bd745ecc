"""Declarative per-key summaries.

A summary is a list of `Measure`s evaluated in one `groupBy(key).agg(...)`, so a
history table is scanned and shuffled exactly once no matter how many measures
it feeds.  All measures are algebraic (count, sum, min, max, mean) and are
combined map-side before the shuffle, so a key that owns a large share of the
rows is reduced to one partial row per task before it reaches the reducer.  A
distinct count adds one extra exchange keyed by (key, distinct column), which
also spreads a hot key over its distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


@dataclass(frozen=True)
class Measure:
    """One output column of a summary.

    kind is one of:
      count       non-null values of expr
      rows        all rows of the group
      count_if    rows where the boolean expr is true
      mean, min, max   over non-null values; NULL when there is none
      total       sum of non-null values; 0 when there is none
      n_distinct  exact number of distinct non-null values
    """

    name: str
    kind: str
    expr: Column | str | None = None

    def column(self) -> Column:
        e = _c(self.expr) if self.expr is not None else None
        if self.kind == "count":
            out = F.count(e)
        elif self.kind == "rows":
            out = F.count(F.lit(1))
        elif self.kind == "count_if":
            out = F.count(F.when(e, F.lit(1)))
        elif self.kind == "mean":
            out = F.avg(e)
        elif self.kind == "min":
            out = F.min(e)
        elif self.kind == "max":
            out = F.max(e)
        elif self.kind == "total":
            out = F.coalesce(F.sum(e), F.lit(0))
        elif self.kind == "n_distinct":
            out = F.count_distinct(e)
        else:
            raise ValueError(f"unknown measure kind {self.kind!r}")
        return out.alias(self.name)


def count(name: str, expr: Column | str) -> Measure:
    return Measure(name, "count", expr)


def rows(name: str) -> Measure:
    return Measure(name, "rows")


def count_if(name: str, cond: Column) -> Measure:
    return Measure(name, "count_if", cond)


def mean(name: str, expr: Column | str) -> Measure:
    return Measure(name, "mean", expr)


def minimum(name: str, expr: Column | str) -> Measure:
    return Measure(name, "min", expr)


def maximum(name: str, expr: Column | str) -> Measure:
    return Measure(name, "max", expr)


def total(name: str, expr: Column | str) -> Measure:
    return Measure(name, "total", expr)


def n_distinct(name: str, expr: Column | str) -> Measure:
    return Measure(name, "n_distinct", expr)


def summarise(df: DataFrame, keys: str | Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """One row per key with every measure, computed in a single aggregate."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(*[m.column() for m in measures])
