"""Headline figures of every filter choice of the dashboard, worked out in advance.

A static dashboard looks up one row per choice instead of scanning the fact
table, and the table that it reads names no taxpayer.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ratios import money_sum
from ledgerlens.operators.distinct_people import count_people
from ledgerlens.operators.slicing import FACT_COLUMNS, slice_condition
from ledgerlens.plans.dashboard import headline_figures
from ledgerlens.schemas import TOTAL

FILTERS = tuple(FACT_COLUMNS)
_FIGURES = {"accrued": TOTAL, "paid": TOTAL, "taxpayers": "long", "sectors": "long"}


def dashboard_cube(facts: DataFrame) -> DataFrame:
    """One row per filter choice that selects a row: the four filters (null: open) and the figures of ``kpis``.

    Null and empty text, and months outside 1 to 12, are no choices; rows that hold them count where that filter
    is open.  Distinct counts are exact for every choice.
    """
    filters = [F.col(column).alias(name) for name, column in FACT_COLUMNS.items()]
    is_open = [F.grouping(name).alias(f"open_{name}") for name in FILTERS]
    zero = {name: F.lit(0).cast(kind).alias(name) for name, kind in _FIGURES.items()}
    # Amounts and sectors come from one row per combination of filter values, whatever the size of the table.
    cells = (facts.groupBy(*filters).agg(money_sum("NAC").alias("accrued"), money_sum("UPL").alias("paid"))
             .withColumn("own_sector", F.col("sector")))
    amounts = cells.cube(*FILTERS).agg(
        *is_open, F.sum("accrued").cast(TOTAL).alias("accrued"), F.sum("paid").cast(TOTAL).alias("paid"),
        zero["taxpayers"], F.count_distinct("own_sector").alias("sectors"))
    # A cube would hold and shuffle each taxpayer once for every choice; here a task holds one taxpayer's choices at a time.
    choices = {",".join(names): names for n in range(len(FILTERS) + 1) for names in combinations(FILTERS, n)}
    is_set = lambda name: F.array_contains(F.split("grouping", ","), name)
    people = count_people(facts.select(*filters, "JSHSHIR_ANON"), "JSHSHIR_ANON", FILTERS, choices).select(
        *FILTERS, *[(~is_set(name)).cast("byte").alias(f"open_{name}") for name in FILTERS],
        zero["accrued"], zero["paid"], "taxpayers", zero["sectors"])
    opened = [f"open_{name}" for name in FILTERS]
    totals = amounts.unionByName(people).groupBy(*FILTERS, *opened).agg(
        *[F.sum(name).cast(kind).alias(name) for name, kind in _FIGURES.items()])
    for name in FILTERS:
        choice = F.col(name).between(1, 12) if name == "month" else F.col(name) != ""
        totals = totals.where((F.col(f"open_{name}") == 1) | choice)
    return headline_figures(totals, *FILTERS)


def choice_figures(cube: DataFrame, **filters) -> DataFrame:
    """The one row of ``kpis`` for a slice, from the cube alone; zeros for a slice without rows."""
    condition = slice_condition(**filters, columns={name: name for name in FILTERS})
    for name in FILTERS:
        if filters.get(name) in (None, ""):
            condition = condition & F.col(name).isNull()
    totals = cube.where(condition).agg(*[F.coalesce(F.max(name), F.lit(0)).cast(kind).alias(name)
                                         for name, kind in _FIGURES.items()])
    return headline_figures(totals)
