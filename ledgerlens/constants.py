"""Code lists, labels and thresholds of the tax-collection domain.

These values define what the reports mean (which tax codes form a scope, which
texts name a tenure class, where a collection-rate band starts), so they are
kept together here and passed as defaults to the operators, which all accept
other values as parameters.
"""

# Region code of the city; rows of other regions are dropped from workbooks.
CITY_REGION = 26

# Reporting year stamped on long-ledger rows and used in workbook month columns.
LEDGER_YEAR = 2026

# Sole-proprietor tax codes (the narrow scope).
SOLE_PROPRIETOR_CODES = (100, 46, 51, 130)

# Tax codes of all individuals (the full scope); contains the narrow scope.
INDIVIDUAL_CODES = (1, 32, 38, 46, 47, 51, 99, 100, 130, 134, 172, 181, 182, 186, 199)

TAX_SCOPES = {"sole": SOLE_PROPRIETOR_CODES, "full": INDIVIDUAL_CODES}

# Personal-data column spellings of the long extracts (name and address).
LONG_EXTRACT_PII_COLUMNS = (
    "F_I_SH", "F.I.Sh", "F_I_Sh", "F.I.Sh.", "FI_SH", "ADDRESS", "MANZIL", "ADDRES", "MANZILI",
)

# Personal-data column spellings of the workbooks (surname, given name, patronymic, address).
WORKBOOK_PII_COLUMNS = ("Familiya", "Familya", "Ism", "Sharif", "Manzil")

ALL_PII_COLUMNS = LONG_EXTRACT_PII_COLUMNS + WORKBOOK_PII_COLUMNS

# Pseudonyms are the prefix plus a sequence number zero-padded to at least this width.
PSEUDONYM_PREFIX = "YTT_"
PSEUDONYM_WIDTH = 6

# Workbook inspection numbers 1-12 stand for district codes 2601-2612.
INSPECTION_OFFSET = 2600
CITY_DISTRICT_CODES = tuple(range(2601, 2613))

# Month names used as chart labels, January to December.
MONTH_NAMES = (
    "Yanvar", "Fevral", "Mart", "Aprel", "May", "Iyun",
    "Iyul", "Avgust", "Sentabr", "Oktabr", "Noyabr", "Dekabr",
)

# Tenure classes of a taxpayer, in display order: new (< 1 year), mid (1-5), experienced (5+).
TENURE_CLASSES = ("Yangi (< 1 yil)", "O'rta (1-5 yil)", "Tajribali (5+ yil)")

# Debt statuses with a known display class; every other status is a warning.
DEBT_STATUS_CLASSES = (("Yo'q", "success"), ("Kichik (<10%)", "info"))
DEBT_STATUS_DEFAULT_CLASS = "warning"

# Debt-to-accrual classes used when deriving a debt status from balances:
# none, small (< 10 %), medium (10-30 %), high (> 30 %).
DEBT_STATUS_LABELS = ("Yo'q", "Kichik (<10%)", "O'rta (10-30%)", "Yuqori (>30%)")

# Collection-rate bands.  Strict: rate > 86 high, > 84 mid, else low.
STRICT_BANDS = ((86.0, "high"), (84.0, "mid"))
STRICT_BAND_DEFAULT = "low"

# District status: rate >= 86 excellent, >= 84 good, else average.
STATUS_BANDS = ((86.0, "A'lo"), (84.0, "Yaxshi"))
STATUS_DEFAULT = "O'rtacha"

# Map colour bands 1..6 by rate lower limits (inclusive); below the last is band 6.
MAP_BAND_LIMITS = (86.0, 85.0, 84.5, 84.0, 83.5)

# Medals for ranks 1, 2, 3.
MEDALS = ("gold", "silver", "bronze")

# Labels: the district suffix removed once, and label length limits.
DISTRICT_SUFFIX = " tumani"
DISTRICT_LABEL_MAX, DISTRICT_LABEL_KEEP = 30, 28
SECTOR_LABEL_MAX, SECTOR_LABEL_KEEP = 18, 16

# Privacy audit: groups with fewer rows than this are reported.
DEFAULT_K = 5

# Header of the per-district export: district, taxpayers, plan (mln), actual (mln), efficiency %.
DISTRICT_EXPORT_HEADER = ("Hudud", "YTT soni", "Reja (mln)", "Real (mln)", "Samaradorlik %")

# Local time of the city (UTC+5) for daily payment windows.
LOCAL_UTC_OFFSET_HOURS = 5

# Longest delay between a payment and its arrival in the feed that still counts.
PAYMENT_LATENESS = "72 hours"
