"""Aggregates and arithmetic with explicit missing-value rules.

Spark's ``avg``/``sum`` skip NULL; the index needs a missing input to make the
whole result missing ("strict" aggregates).  Ratios by zero give NULL rather
than raising (ANSI) or giving infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from areapulse.functions.text import ColumnOrName, _col


def strict_mean(c: ColumnOrName, where: Column | None = None) -> Column:
    """Mean of ``c`` over the rows matching ``where``; NULL if any of them is NULL or none match."""
    c = _col(c)
    if where is None:
        return F.when(F.count(F.lit(1)) == F.count(c), F.avg(c))
    rows = F.count(F.when(where, F.lit(1)))
    return F.when(rows == F.count(F.when(where, c)), F.avg(F.when(where, c)))


def strict_sum(c: ColumnOrName) -> Column:
    """Sum of ``c`` as bigint for integral input; NULL if any value is NULL."""
    c = _col(c)
    return F.when(F.count(F.lit(1)) == F.count(c), F.sum(c))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as double, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """(numerator / denominator) * 100, NULL when the denominator is 0."""
    return ratio(numerator, denominator) * F.lit(100.0)


def to_number(c: ColumnOrName) -> Column:
    """Text to double after trimming blanks; NULL when it is not a number (sentinels, '-')."""
    return F.trim(_col(c)).try_cast("double")


def nan_to_null(c: ColumnOrName) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)
