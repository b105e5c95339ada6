"""Building the dashboard's wide fact table from the published ledger.

The published ledger carries pseudonym, district, tax, month and amounts.
The wide table adds district statistics (population, density, economic
share) and the tax name from the dimensions, a debt status derived from the
published balances, and each taxpayer's sector, regime and tenure class from
the register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.operators.ordering import number_rows
from ledgerlens.schemas import DASH_FACTS

#: Columns of the wide table that depend on which rows it holds.
PART_COLUMNS = ("line_no", "DEBT_STATUS")


def debt_status(published: DataFrame, balances: DataFrame, labels=K.DEBT_STATUS_LABELS, parts=None) -> DataFrame:
    """``(JSHSHIR, DEBT_STATUS)``: a taxpayer's total debt as a share of their accrual.

    No debt gives the first label, below 10 % the second, 10-30 % the third
    and above 30 % the fourth.  Both sides are aggregated per taxpayer before
    the join, so a hot id is combined map-side.

    ``parts`` maps names to conditions on the published rows.  Each adds a
    column ``DEBT_STATUS_<name>`` with the status by the accrual of these rows
    alone, null for taxpayers without any.
    """
    accruals = {"DEBT_STATUS": F.lit(True), **{f"DEBT_STATUS_{p}": c for p, c in (parts or {}).items()}}
    debt = (balances.where(F.col("JSHSHIR").isNotNull()).groupBy("JSHSHIR")
            .agg(F.sum(F.coalesce("QARZ_SALDO", F.lit(0))).alias("_debt")))
    accrued = (published.where(F.col("JSHSHIR").isNotNull()).groupBy("JSHSHIR")
               .agg(*[F.sum(F.when(rows, F.coalesce("NAC", F.lit(0)))).alias(name) for name, rows in accruals.items()]))
    joined = accrued.join(debt, "JSHSHIR", "left")
    d = F.coalesce(F.col("_debt"), F.lit(0)).cast("double")

    def status(accrual):
        a = F.col(accrual).cast("double")
        return (F.when(a.isNull(), F.lit(None))
                .when(d <= 0, F.lit(labels[0]))
                .when(a <= 0, F.lit(labels[3]))
                .when(d / a < 0.10, F.lit(labels[1]))
                .when(d / a <= 0.30, F.lit(labels[2]))
                .otherwise(F.lit(labels[3])))

    return joined.select("JSHSHIR", *[status(name).alias(name) for name in accruals])


def latest_assignments(register: DataFrame, sectors: DataFrame, regimes: DataFrame) -> DataFrame:
    """``(JSHSHIR, SECTOR_NAME, REGIME_NAME, YTT_AGE)``: each taxpayer's latest register entry, with names."""
    latest = (register.where(F.col("JSHSHIR").isNotNull()).groupBy("JSHSHIR")
              .agg(F.max_by(F.struct("SECTOR_ID", "REGIME_ID", "YTT_AGE"), "entry_no").alias("e")).select("JSHSHIR", "e.*"))
    return (latest.join(sectors.select(F.col("id").alias("SECTOR_ID"), F.col("name").alias("SECTOR_NAME")), "SECTOR_ID", "left")
            .join(regimes.select(F.col("id").alias("REGIME_ID"), F.col("name").alias("REGIME_NAME")), "REGIME_ID", "left")
            .select("JSHSHIR", "SECTOR_NAME", "REGIME_NAME", "YTT_AGE"))


def enrich_facts(published: DataFrame, districts: DataFrame, tax_codes: DataFrame, balances: DataFrame,
                 assignments: DataFrame, order_cols=("_file", "_row"), parts=None) -> DataFrame:
    """The wide dashboard table (``dash_facts`` layout) from one published ledger scope.

    ``published`` has the published ledger columns and the order columns
    ``order_cols``, which fix ``line_no``.  ``assignments`` has one row per
    pseudonym (see :func:`latest_assignments`); taxpayers without one have no
    sector, regime and tenure.

    ``parts`` maps names to conditions on the published rows.  Line numbers and
    debt status depend on which rows a table holds, so each part has its own in
    further columns; :func:`facts_of_part` gives its table.
    """
    parts = parts or {}
    # Numbering stores the joined rows, so the debt status does not join the id map again.
    numbered = number_rows(published, list(order_cols), "line_no", parts={f"line_no_{p}": c for p, c in parts.items()})
    stats = districts.select(F.col("code").cast("int").alias("NS11_CODE"), F.col("pop").alias("POPULATION"),
                             F.col("density").alias("DENSITY"), F.col("gdp_share").alias("GDP_SHARE"))
    taxes = tax_codes.select(F.col("code").cast("int").alias("NA2_CODE"), F.col("name").alias("TAX_NAME"))
    profile = debt_status(numbered, balances, parts=parts).join(assignments, "JSHSHIR", "left")
    # The profile comes first: its join shuffles the facts, which are narrower without names and statistics.
    out = numbered.join(profile, "JSHSHIR", "left").join(stats, "NS11_CODE", "left").join(taxes, "NA2_CODE", "left")
    return out.select(
        F.col("line_no").cast("long"), F.col("JSHSHIR").alias("JSHSHIR_ANON"),
        F.lit(None).cast("string").alias("FISH"), F.col("NS11_CODE").alias("DISTRICT_CODE"),
        "DISTRICT_NAME", "YEAR", "MONTH", "SECTOR_NAME", "REGIME_NAME",
        F.col("NA2_CODE").alias("TAX_CODE"), "TAX_NAME", "NAC", "UPL", "POPULATION", "DENSITY",
        "GDP_SHARE", "YTT_AGE", "DEBT_STATUS", *[f"{c}_{p}" for p in parts for c in PART_COLUMNS])


def facts_of_part(facts: DataFrame, part: str) -> DataFrame:
    """The wide table of one of the ``parts`` that :func:`enrich_facts` was given."""
    return facts.where(F.col(f"line_no_{part}").isNotNull()).select(
        *[F.col(f"{f.name}_{part}" if f.name in PART_COLUMNS else f.name).alias(f.name) for f in DASH_FACTS])
