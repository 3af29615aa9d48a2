"""Aggregate expressions shared by the marts and profiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_where(condition: Column | str) -> Column:
    """Return the percentage of a group's rows that match a condition, or null for empty input."""
    return F.try_divide(F.count_if(condition) * 100.0, F.count("*"))


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant.

    Spark's ``corr`` raises an error on a constant column in ANSI mode. Constant columns are
    detected by comparing min and max, because their floating-point variance may not be exactly 0.
    """
    both_not_null = F.isnotnull(x) & F.isnotnull(y)
    xs, ys = (F.when(both_not_null, F.col(col_name)) for col_name in (x, y))
    has_variance = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    coefficient = F.try_divide(
        F.covar_pop(xs, ys), F.sqrt(F.var_pop(xs) * F.var_pop(ys))
    )
    return F.when(has_variance, coefficient)


def format_distinct_months(month: str) -> Column:
    """Format a group's distinct month numbers as a string, such as '1, 2, 11'.

    Months are aggregated into a bitmask, because ``collect_set`` would disable whole-stage
    codegen for the entire aggregation.
    """
    bitmask = f"bit_or(shiftleft(1, int({month})))"
    month_exprs = ", ".join(
        f"IF(getbit({bitmask}, {m}) = 1, '{m}', NULL)" for m in range(1, 13)
    )
    return F.expr(f"concat_ws(', ', {month_exprs})")
