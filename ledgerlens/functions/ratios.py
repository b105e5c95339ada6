"""Collection ratios.

A rate is always a ratio of sums (never an average of per-row rates), and the
sums are exact decimals converted to double only for the division.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schemas import TOTAL


def zero_if_null(c) -> Column:
    """An amount where a missing value counts as zero."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


def money_sum(c) -> Column:
    """Exact sum of a money column, null read as 0, typed decimal(38,2)."""
    return F.coalesce(F.sum(zero_if_null(c)), F.lit(0)).cast(TOTAL)


def ratio_or_zero(numerator, denominator, scale=1.0) -> Column:
    """``numerator / denominator * scale`` when the denominator is positive, else 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    value = num.cast("double") / den.cast("double")
    if scale != 1.0:
        value = value * F.lit(scale)
    return F.when(den > 0, value).otherwise(F.lit(0.0))


def collection_rate(paid, accrued) -> Column:
    """Paid as a percentage of accrued; 0 when nothing was accrued; not capped at 100."""
    return ratio_or_zero(paid, accrued, 100.0)


def share_of(part, total) -> Column:
    """``part / total * 100`` as a double, null when the total is 0."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return F.when(t != 0, p.cast("double") / t.cast("double") * F.lit(100.0))
