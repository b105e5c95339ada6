"""Column expressions shared by the operators and reports (all JVM-side)."""

from ledgerlens.functions.bands import (
    debt_class, map_band, medal, strict_band, status_band, tier,
)
from ledgerlens.functions.ids import pseudonym, raw_id_from_number, is_pseudonym
from ledgerlens.functions.labels import district_label, month_label, sector_label, tax_label
from ledgerlens.functions.ratios import collection_rate, ratio_or_zero, share_of, zero_if_null

__all__ = [
    "collection_rate", "ratio_or_zero", "share_of", "zero_if_null",
    "strict_band", "status_band", "map_band", "medal", "tier", "debt_class",
    "pseudonym", "raw_id_from_number", "is_pseudonym",
    "tax_label", "district_label", "sector_label", "month_label",
]
