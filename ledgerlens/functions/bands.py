"""Classification of rates and ranks into display bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens import constants as K


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _threshold_chain(value, limits, inclusive, default):
    expr = None
    for limit, label in limits:
        cond = value >= F.lit(limit) if inclusive else value > F.lit(limit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def strict_band(rate, limits=K.STRICT_BANDS, default=K.STRICT_BAND_DEFAULT) -> Column:
    """'high' above 86, 'mid' above 84, else 'low' (strict comparisons)."""
    return _threshold_chain(_col(rate), limits, False, default)


def status_band(rate, limits=K.STATUS_BANDS, default=K.STATUS_DEFAULT) -> Column:
    """District status: excellent from 86, good from 84, else average (inclusive)."""
    return _threshold_chain(_col(rate), limits, True, default)


def map_band(rate, limits=K.MAP_BAND_LIMITS) -> Column:
    """Map colour band 1..len(limits)+1 from inclusive lower limits."""
    bands = [(limit, i + 1) for i, limit in enumerate(limits)]
    return _threshold_chain(_col(rate), bands, True, len(limits) + 1).cast("int")


def medal(rank, medals=K.MEDALS) -> Column:
    """Medal name for the first ranks, null after them."""
    r = _col(rank)
    expr = None
    for i, name in enumerate(medals, start=1):
        expr = F.when(r == i, F.lit(name)) if expr is None else expr.when(r == i, F.lit(name))
    return expr


def tier(rank, size=3) -> Column:
    """Tier 1 for ranks 1..size, 2 for the next size ranks, 3 for the rest."""
    r = _col(rank)
    return F.when(r <= size, 1).when(r <= 2 * size, 2).otherwise(3).cast("int")


def debt_class(status, classes=K.DEBT_STATUS_CLASSES,
               default=K.DEBT_STATUS_DEFAULT_CLASS) -> Column:
    """Display class of a debt status; unknown or null statuses are warnings."""
    s = _col(status)
    expr = None
    for text, cls in classes:
        expr = F.when(s == F.lit(text), F.lit(cls)) if expr is None else expr.when(s == F.lit(text), F.lit(cls))
    return expr.otherwise(F.lit(default))
