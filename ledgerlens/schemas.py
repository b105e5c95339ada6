"""Declared schemas of the input extracts and published tables.

Money is ``decimal(18,2)`` so that sums are exact and do not depend on how the
data is partitioned.
"""

from pyspark.sql.types import (
    DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def _fields(*spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


LEDGER_ROWS = _fields(
    ("JSHSHIR", StringType()), ("NS10_CODE", IntegerType()), ("NS11_CODE", IntegerType()),
    ("NA2_CODE", IntegerType()), ("MONTH", IntegerType()), ("NAC", MONEY), ("UPL", MONEY),
    ("F_I_SH", StringType()), ("ADDRESS", StringType()),
)

BALANCE_ROWS = _fields(
    ("JSHSHIR", StringType()), ("NS10_CODE", IntegerType()), ("NS11_CODE", IntegerType()),
    ("NA2_CODE", IntegerType()), ("QARZ_SALDO", MONEY), ("PENYA", MONEY), ("ORTIQCHA", MONEY),
    ("F_I_SH", StringType()),
)


def wide_ledger_schema(year=2026, months=range(1, 13)):
    """Schema of a wide monthly workbook line (one accrued/paid pair per month)."""
    spec = [
        ("source_file", StringType()), ("source_row", LongType()), ("JSHSHIR", DoubleType()),
        ("Boshqarma", IntegerType()), ("Inspeksiya", IntegerType()), ("Soliq_kodi", IntegerType()),
    ]
    for m in months:
        spec += [(f"Hisoblandi_{m:02d}_{year}", MONEY), (f"Tolandi_{m:02d}_{year}", MONEY)]
    spec += [("Familiya", StringType()), ("Ism", StringType()), ("Sharif", StringType()),
             ("Manzil", StringType())]
    return _fields(*spec)


NAC_UPL_WIDE = wide_ledger_schema()

POCHTA_BALANCES = _fields(
    ("source_file", StringType()), ("source_row", LongType()), ("JSHSHIR", DoubleType()),
    ("Boshqarma_kodi", IntegerType()), ("Inspeksiya_kodi", IntegerType()),
    ("Soliq_kodi", IntegerType()), ("Qarzdorlik", MONEY), ("Penya", MONEY),
    ("Familiya", StringType()), ("Ism", StringType()), ("Manzil", StringType()),
)

DASH_FACTS = _fields(
    ("line_no", LongType()), ("JSHSHIR_ANON", StringType()), ("FISH", StringType()),
    ("DISTRICT_CODE", IntegerType()), ("DISTRICT_NAME", StringType()), ("YEAR", IntegerType()),
    ("MONTH", IntegerType()), ("SECTOR_NAME", StringType()), ("REGIME_NAME", StringType()),
    ("TAX_CODE", IntegerType()), ("TAX_NAME", StringType()), ("NAC", MONEY), ("UPL", MONEY),
    ("POPULATION", LongType()), ("DENSITY", LongType()), ("GDP_SHARE", DoubleType()),
    ("YTT_AGE", StringType()), ("DEBT_STATUS", StringType()),
)

PAYMENTS = _fields(
    ("payment_id", LongType()), ("paid_at", TimestampType()), ("received_at", TimestampType()),
    ("taxpayer_id", StringType()), ("district_code", IntegerType()), ("tax_code", IntegerType()),
    ("amount", MONEY),
)

DISTRICTS = _fields(
    ("code", LongType()), ("name", StringType()), ("pop", LongType()), ("area", DoubleType()),
    ("density", LongType()), ("gdp_share", DoubleType()), ("lat", DoubleType()),
    ("lng", DoubleType()),
)
SECTORS = _fields(("id", LongType()), ("name", StringType()), ("share", DoubleType()),
                  ("avg_revenue", DoubleType()))
TAX_CODES = _fields(("code", LongType()), ("name", StringType()), ("share", DoubleType()),
                    ("rate", StringType()))
REGIMES = _fields(("id", LongType()), ("name", StringType()), ("limit", StringType()),
                  ("share", DoubleType()))

# Column descriptions of the published long tables (their data dictionary).
PUBLISHED_LEDGER_COLUMNS = (
    ("JSHSHIR", "Taxpayer pseudonym (YTT_ plus a sequence number)"),
    ("NS10_CODE", "Region code"),
    ("NS11_CODE", "District code"),
    ("NA2_CODE", "Tax code"),
    ("MONTH", "Month 1-12"),
    ("NAC", "Accrued tax, so'm"),
    ("UPL", "Paid tax, so'm"),
    ("YEAR", "Reporting year"),
    ("DISTRICT_NAME", "District name"),
)
PUBLISHED_BALANCE_COLUMNS = (
    ("JSHSHIR", "Taxpayer pseudonym, the same as in the ledger"),
    ("NS10_CODE", "Region code"),
    ("NS11_CODE", "District code"),
    ("NA2_CODE", "Tax code"),
    ("QARZ_SALDO", "Tax debt, so'm"),
    ("PENYA", "Late-payment penalty, so'm"),
    ("ORTIQCHA", "Overpaid tax, so'm"),
)
