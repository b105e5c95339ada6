"""Dashboard slices and taxpayer search predicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _given(value):
    return value is not None and str(value) != ""


FACT_COLUMNS = {"district": "DISTRICT_NAME", "month": "MONTH", "sector": "SECTOR_NAME", "regime": "REGIME_NAME"}


def slice_condition(district=None, month=None, sector=None, regime=None, columns=FACT_COLUMNS):
    """The slice as one boolean column (true for every row when no filter is given).

    An absent or empty filter is no constraint; the month filter is read as
    an integer, so ``"3"`` matches 3.  A null column makes the condition
    null, which a filter treats as no match.  Plain equalities keep the
    filters pushable to the scan.
    """
    conds = []
    if _given(district):
        conds.append(F.col(columns["district"]) == F.lit(str(district)))
    if _given(month):
        conds.append(F.col(columns["month"]) == F.lit(int(str(month).strip())))
    if _given(sector):
        conds.append(F.col(columns["sector"]) == F.lit(str(sector)))
    if _given(regime):
        conds.append(F.col(columns["regime"]) == F.lit(str(regime)))
    if not conds:
        return F.lit(True)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def is_filtered(district=None, month=None, sector=None, regime=None) -> bool:
    """Whether any filter is given, so that the slice may lack rows of the table."""
    return any(_given(v) for v in (district, month, sector, regime))


def slice_facts(facts: DataFrame, district=None, month=None, sector=None, regime=None) -> DataFrame:
    """Rows matching each given filter exactly; an absent or empty filter is no constraint.

    Unused filters add no predicate, and the used ones are pushed to the scan.
    """
    if not is_filtered(district, month, sector, regime):
        return facts
    return facts.where(slice_condition(district, month, sector, regime))


def match_taxpayers(facts: DataFrame, id_term="", name_term="ova", min_id_len=3,
                    min_name_len=2, id_col="JSHSHIR_ANON", name_col="FISH") -> DataFrame:
    """Rows whose pseudonym and name contain the trimmed terms, ignoring case.

    Matching is literal containment (``_`` and ``%`` are ordinary
    characters).  A term shorter than its minimum length constrains nothing;
    two empty terms match no row.
    """
    id_term = (id_term or "").strip()
    name_term = (name_term or "").strip()
    if not id_term and not name_term:
        return facts.where(F.lit(False))
    out = facts
    if len(id_term) >= min_id_len:
        out = out.where(F.lower(F.col(id_col)).contains(F.lower(F.lit(id_term))))
    if len(name_term) >= min_name_len:
        out = out.where(F.coalesce(F.lower(F.col(name_col)).contains(F.lower(F.lit(name_term))),
                                   F.lit(False)))
    return out
