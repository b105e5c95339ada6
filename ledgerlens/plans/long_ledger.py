"""Pseudonymising the long ledger and balance extracts, and auditing the result.

Raw ids of both extracts share one map, numbered in ascending code-point
order of the id strings.  The ledger is published once per tax scope, with
the personal columns removed, the year stamped and the district named.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerlens import constants as K
from ledgerlens.functions.ratios import collection_rate, money_sum
from ledgerlens.operators.identity import pseudonymize
from ledgerlens.operators.lookup import lookup_district, unmapped_codes
from ledgerlens.operators.prepare import drop_pii, explode_scopes
from ledgerlens.operators.quality import code_domain_diff, count_small_groups, null_counts
from ledgerlens.schemas import MONEY, PUBLISHED_BALANCE_COLUMNS, PUBLISHED_LEDGER_COLUMNS

BALANCE_COLUMNS = ("JSHSHIR", "NS10_CODE", "NS11_CODE", "NA2_CODE", "QARZ_SALDO", "PENYA", "ORTIQCHA")
PUBLISHED_COLUMNS = tuple(c for c, _ in PUBLISHED_LEDGER_COLUMNS)

# Types of the published tables, for reading them back from CSV.
PUBLISHED_LEDGER_SCHEMA = StructType([
    StructField("JSHSHIR", StringType()), StructField("NS10_CODE", IntegerType()),
    StructField("NS11_CODE", IntegerType()), StructField("NA2_CODE", IntegerType()),
    StructField("MONTH", IntegerType()), StructField("NAC", MONEY), StructField("UPL", MONEY),
    StructField("YEAR", IntegerType()), StructField("DISTRICT_NAME", StringType()),
])
PUBLISHED_BALANCES_SCHEMA = StructType([
    StructField("JSHSHIR", StringType()), StructField("NS10_CODE", IntegerType()),
    StructField("NS11_CODE", IntegerType()), StructField("NA2_CODE", IntegerType()),
    StructField("QARZ_SALDO", MONEY), StructField("PENYA", MONEY), StructField("ORTIQCHA", MONEY),
])


def _all_scope_codes(scopes):
    return sorted({c for codes in scopes.values() for c in codes})


def publish_ledger(ledger: DataFrame, id_map: DataFrame, districts: DataFrame,
                   year=K.LEDGER_YEAR, scopes=None, keep=()) -> DataFrame:
    """Rows of every scope: ``scope`` plus the published ledger columns.

    Rows outside every scope are dropped before the id join, the join runs
    once per row, and the scopes are expanded after the district lookup, so
    a row in two scopes is joined once and emitted twice.  ``keep`` names extra input
    columns (such as a row position) to carry through.
    """
    scopes = scopes or K.TAX_SCOPES
    in_any = ledger.where(F.col("NA2_CODE").isin(_all_scope_codes(scopes)))
    named = lookup_district(drop_pii(pseudonymize(in_any, id_map)), districts)
    scoped = explode_scopes(named, scopes=scopes).withColumn("YEAR", F.lit(year).cast("int"))
    return scoped.select("scope", *PUBLISHED_COLUMNS, *keep)


def publish_balances(balances: DataFrame, id_map: DataFrame) -> DataFrame:
    """Balances with the raw id replaced and the personal name removed; every row kept."""
    return drop_pii(pseudonymize(balances, id_map)).select(*BALANCE_COLUMNS)


def quality_findings(published: DataFrame, districts: DataFrame, expected=K.SOLE_PROPRIETOR_CODES,
                     k=K.DEFAULT_K) -> DataFrame:
    """Audit rows ``(check, subject, value)`` of one published scope.

    ``small_groups`` always has its row; other checks add rows only for
    findings: ``null_count`` per column with nulls, ``extra_code`` and
    ``missing_code`` against the expected tax codes, ``unmapped_district``
    for codes the district dimension does not name.
    """
    small = count_small_groups(published, ["JSHSHIR", "NA2_CODE", "NS11_CODE"], k).select(
        F.lit("small_groups").alias("check"), F.lit(None).cast("string").alias("subject"),
        F.col("value").cast("long"))
    nulls = null_counts(published).select(F.lit("null_count").alias("check"),
                                          F.col("column").alias("subject"), F.col("nulls").alias("value"))
    codes = code_domain_diff(published, expected).select(
        F.when(F.col("kind") == "unexpected", "extra_code").otherwise("missing_code").alias("check"),
        F.col("code").cast("string").alias("subject"), F.lit(1).cast("long").alias("value"))
    unmapped = unmapped_codes(published, districts).select(
        F.lit("unmapped_district").alias("check"), F.col("NS11_CODE").cast("string").alias("subject"),
        F.lit(1).cast("long").alias("value"))
    return reduce(DataFrame.unionByName, [small, nulls, codes, unmapped])


def quality_document(findings: DataFrame) -> DataFrame:
    """The findings folded into one JSON-ready row (counts, maps and lists)."""
    return findings.agg(
        F.max(F.when(F.col("check") == "small_groups", F.col("value"))).alias("small_groups"),
        F.map_from_entries(F.filter(F.collect_list(F.when(F.col("check") == "null_count",
                                                          F.struct("subject", "value"))),
                                    lambda x: x.isNotNull())).alias("null_count"),
        F.array_sort(F.collect_list(F.when(F.col("check") == "extra_code", F.col("subject")))).alias("extra_code"),
        F.array_sort(F.collect_list(F.when(F.col("check") == "missing_code", F.col("subject")))).alias("missing_code"),
        F.array_sort(F.collect_list(F.when(F.col("check") == "unmapped_district", F.col("subject"))))
        .alias("unmapped_district"),
    )


def data_dictionary(spark) -> DataFrame:
    """Table, column name and description of every published column."""
    rows = [(table, *c) for table, columns in (("ledger", PUBLISHED_LEDGER_COLUMNS), ("balances", PUBLISHED_BALANCE_COLUMNS))
            for c in columns]
    return spark.createDataFrame(rows, "table string, column string, description string")


def scope_comparison(ledger: DataFrame, scopes=None) -> DataFrame:
    """Rows, distinct taxpayers, amounts and rate of each tax scope, in one pass."""
    scopes = scopes or K.TAX_SCOPES
    scoped = explode_scopes(ledger.select("JSHSHIR", "NA2_CODE", "NAC", "UPL"), scopes=scopes)
    g = scoped.groupBy("scope").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("JSHSHIR").alias("taxpayers"),
        money_sum("NAC").alias("accrued"), money_sum("UPL").alias("paid"))
    names = ledger.sparkSession.createDataFrame([(n,) for n in scopes], "scope string")
    out = names.join(F.broadcast(g), "scope", "left").select(
        "scope", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in
                   (("rows", "long"), ("taxpayers", "long"), ("accrued", "decimal(38,2)"),
                    ("paid", "decimal(38,2)"))])
    return out.withColumn("rate", collection_rate("paid", "accrued"))
