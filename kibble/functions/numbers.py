"""Numeric expressions: exact decimal means rebuilt from partial sums, and percent change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAN_TYPE = "decimal(14,6)"
REVENUE_TYPE = "decimal(20,2)"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_mean(total: str | Column, count: str | Column, dtype: str = MEAN_TYPE) -> Column:
    """Mean of money values from their sum and non-NULL count, rounded half up like avg().

    Reports pre-aggregate the fact by foreign key and combine the partial sums after the
    dimension join; averaging averages would weight groups wrongly, so the mean is always
    rebuilt from a sum and a count. NULL when the count is 0.
    """
    return F.try_divide(_c(total), _c(count).cast("decimal(20,0)")).cast(dtype)


def sum_or_null(c: str | Column, dtype: str = REVENUE_TYPE) -> Column:
    """Sum of partial sums, kept in the declared output type (NULL when all parts are NULL)."""
    return F.sum(_c(c)).cast(dtype)


def percent_change(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous * 100 as a double; NULL for a NULL or zero previous value."""
    cur = _c(current).cast("double")
    prev = _c(previous).cast("double")
    return F.when(prev != 0, (cur - prev) / prev * F.lit(100.0))
