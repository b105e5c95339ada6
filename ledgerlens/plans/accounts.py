"""Totals per taxpayer and per group that bring several tables together.

Each table is summed by itself before tables meet, so the rows of one never
multiply the sums of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ids import pseudonym
from ledgerlens.functions.ratios import money_sum
from ledgerlens.operators.ordering import number_rows
from ledgerlens.schemas import TOTAL
from ledgerlens.streaming.payments import local_date_of

_LEDGER = {"accrued": "NAC", "paid": "UPL"}
_BALANCES = {"debt": "QARZ_SALDO", "penalty": "PENYA", "overpaid": "ORTIQCHA"}


def _side(table, id_col, counted, sums):
    return table.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("raw_id")).agg(
        F.count(F.lit(1)).alias(counted), *[money_sum(c).alias(name) for name, c in sums.items()])


def taxpayer_accounts(ledger: DataFrame, balances: DataFrame) -> DataFrame:
    """One row per taxpayer of either table, under the pseudonym that sorted numbering gives."""
    both = _side(ledger, "JSHSHIR", "charges", _LEDGER).join(_side(balances, "JSHSHIR", "balances", _BALANCES), "raw_id", "full")
    numbered = number_rows(both, ["raw_id"])
    amount = lambda name: F.coalesce(name, F.lit(0)).cast(TOTAL).alias(name)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return numbered.select(pseudonym("seq").alias("JSHSHIR"), count("charges"), *map(amount, _LEDGER),
                           count("balances"), *map(amount, _BALANCES))


def monthly_groups(ledger: DataFrame, districts: DataFrame, tax_codes: DataFrame) -> DataFrame:
    """Taxpayers and amounts per district, tax and month; rows without one of the three are left out."""
    keys = ["NS11_CODE", "NA2_CODE", "MONTH"]
    groups = ledger.dropna(subset=keys).groupBy(*keys).agg(
        F.count_distinct("JSHSHIR").alias("taxpayers"), money_sum("NAC").alias("accrued"), money_sum("UPL").alias("paid"))
    return (groups.join(districts.select(F.col("code").cast("int").alias("NS11_CODE"), F.col("name").alias("DISTRICT_NAME")), "NS11_CODE", "left")
            .join(tax_codes.select(F.col("code").cast("int").alias("NA2_CODE"), F.col("name").alias("TAX_NAME")), "NA2_CODE", "left")
            .select("NS11_CODE", "DISTRICT_NAME", "NA2_CODE", "TAX_NAME", "MONTH", "taxpayers", "accrued", "paid"))


def reconcile_payments(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid per taxpayer and month by the published table and by the payment feed, and the difference."""
    keys = ["taxpayer_id", "year", "month"]
    published = (facts.where(F.col("JSHSHIR_ANON").isNotNull() & F.col("MONTH").between(1, 12))
                 .groupBy(F.col("JSHSHIR_ANON").alias("taxpayer_id"), F.col("YEAR").alias("year"), F.col("MONTH").alias("month"))
                 .agg(money_sum("UPL").alias("published")))
    day = local_date_of("paid_at")
    received = (payments.select("payment_id", "taxpayer_id", "paid_at", "amount").dropDuplicates(["payment_id"])
                .where(F.col("taxpayer_id").isNotNull())
                .groupBy("taxpayer_id", F.year(day).alias("year"), F.month(day).alias("month"))
                .agg(money_sum("amount").alias("received")))
    amount = lambda name: F.coalesce(name, F.lit(0)).cast(TOTAL)
    return published.join(received, keys, "full").select(
        *keys, amount("published").alias("published"), amount("received").alias("received"),
        (amount("received") - amount("published")).cast(TOTAL).alias("difference"),
        F.when(F.col("received").isNull(), "published").when(F.col("published").isNull(), "feed").otherwise("both").alias("found"))
