"""Display labels of taxes, districts, sectors and months."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens import constants as K


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def tax_label(code, name) -> Column:
    """``"code - name"``; a null name gives the code alone."""
    return F.concat_ws(" - ", _col(code).cast("string"), _col(name))


def shorten(text, max_len, keep) -> Column:
    """The text, or its first ``keep`` characters plus '...' when longer than ``max_len``."""
    t = _col(text)
    return F.when(F.length(t) > max_len, F.concat(F.substring(t, 1, keep), F.lit("..."))).otherwise(t)


def district_label(name, suffix=K.DISTRICT_SUFFIX, max_len=K.DISTRICT_LABEL_MAX,
                   keep=K.DISTRICT_LABEL_KEEP) -> Column:
    """District name without its first ' tumani', shortened to the chart width."""
    escaped = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in suffix)
    stripped = F.regexp_replace(_col(name), "(?s)^(.*?)" + escaped, "$1")
    return shorten(stripped, max_len, keep)


def sector_label(name, max_len=K.SECTOR_LABEL_MAX, keep=K.SECTOR_LABEL_KEEP) -> Column:
    """Sector name shortened to the chart width."""
    return shorten(_col(name), max_len, keep)


def month_label(month, names=K.MONTH_NAMES) -> Column:
    """Month name of a month number 1..12, null otherwise."""
    m = _col(month).cast("int")
    return F.when((m >= 1) & (m <= len(names)),
                  F.element_at(F.array(*[F.lit(n) for n in names]), m))
