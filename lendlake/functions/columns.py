"""Row-level Column expressions: ratios, indicators, unit conversions, tiers.

All are plain Catalyst expressions (no Python on executors), so they stay inside
whole-stage code generation wherever they are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day count the application offsets are divided by to get years.
DAYS_PER_YEAR = 365.25
# DAYS_EMPLOYED value that stands for "unknown" in the application tables.
EMPLOYMENT_SENTINEL = 365243


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is 0 or NULL (no error under ANSI mode)."""
    return col(num) / F.nullif(col(den), F.lit(0))


def positive_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den only when den > 0, else NULL."""
    return F.when(col(den) > 0, col(num) / col(den))


def flag_eq(c: Column | str, value) -> Column:
    """1 when c equals value exactly, else 0 (NULL gives 0)."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False)).cast("int")


def flag_in(c: Column | str, values: Sequence) -> Column:
    return F.coalesce(col(c).isin(list(values)), F.lit(False)).cast("int")


def flag_gt(c: Column | str, bound) -> Column:
    """1 when c > bound, else 0 (NULL gives 0)."""
    return F.coalesce(col(c) > F.lit(bound), F.lit(False)).cast("int")


def flag_lt_nullable(a: Column | str, b: Column | str) -> Column:
    """1 when a < b, 0 when not, NULL when either side is NULL."""
    return (col(a) < col(b)).cast("int")


def flag_present(c: Column | str) -> Column:
    return col(c).isNotNull().cast("int")


def null_if_sentinel(c: Column | str, sentinel=EMPLOYMENT_SENTINEL) -> Column:
    return F.nullif(col(c), F.lit(sentinel))


def days_to_years(c: Column | str) -> Column:
    """Negative day offset to years."""
    return -col(c) / F.lit(DAYS_PER_YEAR)


def sum_null_as_zero(cols: Sequence[str]) -> Column:
    """Row-wise sum over columns, NULL counted as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in cols])


# Money is summed as DECIMAL: the total is then exact and independent of summation order, so rounding
# it (half away from zero) gives the same cents on every run and every cluster layout.
MONEY = "decimal(38,6)"


def money_total(c: Column | str, digits: int = 2) -> Column:
    """round(sum of non-null amounts, digits) computed exactly; 0 when there is no amount, infinite when one is."""
    amount = col(c).cast("double")
    infinite = F.abs(amount) == F.lit(float("inf"))
    exact = F.coalesce(F.sum(F.when(~infinite, col(c)).cast(MONEY)), F.lit(0).cast(MONEY))
    return F.coalesce(F.sum(F.when(infinite, amount)), F.round(exact, digits).cast("double"))


def clamp(c: Column | str, lo: float = 0.0, hi: float = 1.0) -> Column:
    """The value moved into [lo, hi]; NULL stays NULL."""
    return F.when(col(c).isNotNull(), F.greatest(F.least(col(c), F.lit(hi)), F.lit(lo)))


def pct(c: Column | str, digits: int = 2) -> Column:
    """round(100 x c, digits), used for rates shown as percentages."""
    return F.round(F.lit(100.0) * col(c), digits)


def cut(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins (lo, hi] with labels; values outside every bin give NULL.

    `edges` has one more entry than `labels`; use float('inf') / float('-inf') for open ends.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("cut needs len(edges) == len(labels) + 1")
    x = col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def first_match(cases: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """CASE WHEN chain: the label of the first true condition, else `default`."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr
