"""Taxpayer identifiers: raw ids stored as numbers, and pseudonyms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens import constants as K

# Doubles below this magnitude convert to a 64-bit integer without overflow.
_LONG_SAFE = 9.0e18


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def raw_id_from_number(value) -> Column:
    """Digits of the whole-number part of a numerically stored id.

    Workbooks hold ids as floating-point numbers (``90015640784045.0``); the
    raw id is the integer part in plain decimal digits, with no exponent or
    ``.0``.  Null, NaN and infinite values give null.
    """
    x = _col(value).cast("double")
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return (
        F.when(finite & (F.abs(x) < F.lit(_LONG_SAFE)), x.cast("long").cast("string"))
        .when(finite, x.try_cast("decimal(38,0)").cast("string"))
    )


def pseudonym(seq, prefix=K.PSEUDONYM_PREFIX, width=K.PSEUDONYM_WIDTH) -> Column:
    """``prefix`` plus the sequence number zero-padded to at least ``width`` digits.

    ``format_string`` widens past the width (1000000 gives ``YTT_1000000``),
    where ``lpad`` would truncate and collide.  A null number stays null.
    """
    s = _col(seq)
    return F.when(s.isNotNull(), F.format_string(f"{prefix}%0{width}d", s.cast("long")))


def is_pseudonym(value, prefix=K.PSEUDONYM_PREFIX, width=K.PSEUDONYM_WIDTH) -> Column:
    """True when the value is ``prefix`` followed by ``width`` or more ASCII digits only."""
    # \Q..\E quotes the prefix; \z (not $) rejects a trailing line break.
    pattern = "^\\Q" + prefix + "\\E[0-9]{" + str(width) + ",}\\z"
    return F.coalesce(_col(value).rlike(pattern), F.lit(False))
