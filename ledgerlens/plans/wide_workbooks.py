"""Wide monthly workbooks to pseudonymised monthly rows.

Workbook lines carry a numeric id, region, inspection number, tax code and
one accrued/paid column pair per month.  City lines (region 26) are kept;
ids are numbered by first appearance, ledger workbooks before balance
workbooks, each in (source_file, source_row) order; every line becomes one
row per month with a positive accrual.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.ids import raw_id_from_number
from ledgerlens.functions.ratios import money_sum, share_of
from ledgerlens.operators.identity import extend_id_map, id_map_first_seen, pseudonymize
from ledgerlens.operators.lookup import lookup_district
from ledgerlens.operators.prepare import drop_pii, fill_amounts, filter_region, pii_columns, unpivot_months
from ledgerlens.operators.quality import count_small_groups, null_counts, pseudonym_audit
from ledgerlens.schemas import TOTAL

LEDGER_OUTPUT = ("JSHSHIR", "NS10_CODE", "NS11_CODE", "NA2_CODE", "MONTH", "NAC", "UPL", "YEAR",
                 "DISTRICT_NAME")
BALANCE_OUTPUT = ("JSHSHIR", "NS10_CODE", "NS11_CODE", "NA2_CODE", "DISTRICT_NAME", "QARZDORLIK", "PENYA")


def normalize_raw_ids(wide: DataFrame) -> DataFrame:
    """``(source_file, source_row, raw_id)``: numeric ids as exact digit strings."""
    return wide.select("source_file", "source_row", raw_id_from_number("JSHSHIR").alias("raw_id"))


def line_positions(lines: DataFrame, region_col: str, part: int, region=K.CITY_REGION) -> DataFrame:
    """``(raw_id, part, source_file, source_row)`` of the city lines of one workbook set."""
    return filter_region(lines, region_col, region).select(
        raw_id_from_number("JSHSHIR").alias("raw_id"), F.lit(part).alias("part"),
        "source_file", "source_row")


def ledger_positions(wide: DataFrame, region=K.CITY_REGION) -> DataFrame:
    return line_positions(wide, "Boshqarma", 0, region)


def balance_positions(pochta: DataFrame, region=K.CITY_REGION) -> DataFrame:
    return line_positions(pochta, "Boshqarma_kodi", 1, region)


def first_seen_map(wide: DataFrame, pochta: DataFrame | None = None, region=K.CITY_REGION, key=None) -> DataFrame:
    """Map numbered by first appearance: ledger lines first, then balance lines."""
    positions = ledger_positions(wide, region)
    if pochta is not None:
        positions = positions.unionByName(balance_positions(pochta, region))
    return id_map_first_seen(positions, key=key)


def new_ledger_entries(saved_map: DataFrame, wide: DataFrame, region=K.CITY_REGION, key=None) -> DataFrame:
    """Map entries for ledger-workbook ids not yet in ``saved_map``, numbered after it."""
    return extend_id_map(saved_map, ledger_positions(wide, region), key=key)


def new_balance_entries(saved_map: DataFrame, pochta: DataFrame, region=K.CITY_REGION, key=None) -> DataFrame:
    """Map entries for balance-workbook ids not yet in ``saved_map``, numbered after it."""
    return extend_id_map(saved_map, balance_positions(pochta, region), key=key)


def _district_names(df: DataFrame, districts: DataFrame) -> DataFrame:
    return lookup_district(df, districts, "NS11_CODE", "DISTRICT_NAME", only_codes=K.CITY_DISTRICT_CODES)


def ingest_wide_ledger(wide: DataFrame, id_map: DataFrame, districts: DataFrame, year=K.LEDGER_YEAR,
                       region=K.CITY_REGION, positive_only=True) -> DataFrame:
    """One pseudonymised row per city line and month with a positive accrual.

    The id join runs on the wide lines, before the twelve-way reshape.
    Raises ``ValueError`` if a month's accrued column lacks its paid column
    or no month column exists.
    """
    kept = filter_region(wide, "Boshqarma", region)
    pseudo = drop_pii(pseudonymize(kept, id_map, raw_col=raw_id_from_number("JSHSHIR")))
    conformed = (pseudo
                 .withColumn("NS10_CODE", F.lit(region).cast("int"))
                 .withColumn("NS11_CODE", (F.col("Inspeksiya") + K.INSPECTION_OFFSET).cast("int"))
                 .withColumn("NA2_CODE", F.col("Soliq_kodi").cast("int")))
    monthly = unpivot_months(conformed, ["JSHSHIR", "NS10_CODE", "NS11_CODE", "NA2_CODE"], year,
                             positive_only, "MONTH", "NAC", "UPL")
    monthly = monthly.withColumn("YEAR", F.lit(year).cast("int"))
    return _district_names(monthly, districts).select(*LEDGER_OUTPUT)


def ingest_balances(pochta: DataFrame, id_map: DataFrame, districts: DataFrame,
                    region=K.CITY_REGION) -> DataFrame:
    """Pseudonymised city balance lines; missing debt and penalty read as 0, zero balances kept."""
    kept = filter_region(pochta, "Boshqarma_kodi", region)
    pseudo = drop_pii(pseudonymize(kept, id_map, raw_col=raw_id_from_number("JSHSHIR")))
    conformed = pseudo.select(
        "JSHSHIR", F.lit(region).cast("int").alias("NS10_CODE"),
        (F.col("Inspeksiya_kodi") + K.INSPECTION_OFFSET).cast("int").alias("NS11_CODE"),
        F.col("Soliq_kodi").cast("int").alias("NA2_CODE"),
        F.col("Qarzdorlik").alias("QARZDORLIK"), F.col("Penya").alias("PENYA"))
    return _district_names(fill_amounts(conformed, ["QARZDORLIK", "PENYA"]), districts).select(*BALANCE_OUTPUT)


def quality_findings(dataset: str, table: DataFrame, k=K.DEFAULT_K) -> DataFrame:
    """Audit rows ``(dataset, check, subject, value)`` of one output table.

    ``bad_pseudonym``, ``distinct_ids`` and ``small_groups`` always have a
    row; ``pii_column`` and ``null_count`` only for findings.
    """
    spark = table.sparkSession
    leftover = pii_columns(table, K.WORKBOOK_PII_COLUMNS)
    pii = spark.createDataFrame([(c,) for c in leftover], "subject string").select(
        F.lit("pii_column").alias("check"), "subject", F.lit(1).cast("long").alias("value"))
    audit = pseudonym_audit(table)
    ids = audit.select(F.inline(F.array(
        F.struct(F.lit("bad_pseudonym").alias("check"), F.lit(None).cast("string").alias("subject"),
                 F.col("invalid").cast("long").alias("value")),
        F.struct(F.lit("distinct_ids").alias("check"), F.lit(None).cast("string").alias("subject"),
                 F.col("distinct_ids").cast("long").alias("value")))))
    small = count_small_groups(table, ["DISTRICT_NAME", "NA2_CODE"], k).select(
        F.lit("small_groups").alias("check"), F.lit(None).cast("string").alias("subject"),
        F.col("value").cast("long"))
    nulls = null_counts(table).select(F.lit("null_count").alias("check"),
                                      F.col("column").alias("subject"), F.col("nulls").alias("value"))
    return reduce(DataFrame.unionByName, [pii, ids, small, nulls]).select(
        F.lit(dataset).alias("dataset"), "check", "subject", "value")


def stack_published(ledger: DataFrame, balances: DataFrame) -> DataFrame:
    """The rows of both published tables, named by ``dataset``; columns that a table lacks are null."""
    return (ledger.withColumn("dataset", F.lit("ledger"))
            .unionByName(balances.withColumn("dataset", F.lit("balances")), allowMissingColumns=True)
            .select("dataset", "JSHSHIR", "NS10_CODE", "NS11_CODE", "NA2_CODE", "DISTRICT_NAME", "YEAR", "MONTH", "NAC",
                    "UPL", "QARZDORLIK", "PENYA"))


def run_summary(ledger_out: DataFrame, balances_out: DataFrame) -> DataFrame:
    """Counts, totals and collection percentage of one run (one row)."""
    led = ledger_out.agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count_distinct("JSHSHIR").alias("taxpayers"),
        F.count_distinct("DISTRICT_NAME").alias("districts"),
        F.count_distinct("NA2_CODE").alias("tax_codes"),
        F.count_distinct("MONTH").alias("months"),
        money_sum("NAC").alias("total_accrued"),
        F.coalesce(F.sum("UPL"), F.lit(0)).cast(TOTAL).alias("total_paid"))
    bal = balances_out.agg(F.count(F.lit(1)).alias("balance_rows"))
    return led.crossJoin(bal).select(
        "ledger_rows", "balance_rows", "taxpayers", "districts", "tax_codes", "months",
        "total_accrued", "total_paid",
        share_of(F.col("total_paid"), F.col("total_accrued")).alias("collection_pct"))


def balance_summary(balances_out: DataFrame) -> DataFrame:
    """Per district of the published balances: lines, taxpayers, debtors, debt and penalty.

    A debtor is a taxpayer with a positive debt on at least one line.
    """
    debtor = F.when(F.col("QARZDORLIK") > 0, F.col("JSHSHIR"))
    return balances_out.groupBy(F.col("DISTRICT_NAME").alias("district_name")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("JSHSHIR").alias("taxpayers"),
        F.count_distinct(debtor).alias("debtors"),
        money_sum("QARZDORLIK").alias("debt"),
        money_sum("PENYA").alias("penalty"))
