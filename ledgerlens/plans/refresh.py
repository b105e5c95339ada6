"""All filtered dashboard reports of one slice from one shared aggregate.

The slice is scanned once: a single grouping-sets aggregate computes the
sums, distinct taxpayers, first line and first-row statistics for every
grouping the reports use (district, sector, regime, month, district code,
tax, district and month, and the whole slice).  The result has one row per
report group, so it is small and stored; each report is then a projection,
a ranking or a zero-fill over it.  Tenure needs each taxpayer's first row,
so it is computed from the slice separately, and the district-by-month
grid takes its district list from the whole table, which is scanned for it
only when a filter is set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens import constants as K
from ledgerlens.functions import (
    collection_rate, map_band, medal, ratio_or_zero, share_of, status_band, strict_band, tax_label,
)
from ledgerlens.operators.distinct_people import count_people
from ledgerlens.operators.lookup import fill_domain, month_domain
from ledgerlens.operators.ordering import first_by, rank_rows
from ledgerlens.operators.slicing import is_filtered, slice_facts
from ledgerlens.plans.dashboard import tenure_position
from ledgerlens.schemas import TOTAL
from ledgerlens.session import checkpoint

KEYS = ("DISTRICT_NAME", "SECTOR_NAME", "REGIME_NAME", "MONTH", "DISTRICT_CODE", "TAX_LABEL")

GROUPINGS = {
    "district": ("DISTRICT_NAME",),
    "sector": ("SECTOR_NAME",),
    "regime": ("REGIME_NAME",),
    "month": ("MONTH",),
    "district_code": ("DISTRICT_CODE",),
    "tax": ("TAX_LABEL",),
    "district_month": ("DISTRICT_NAME", "MONTH"),
    "total": (),
}


def _grouping_id(cols):
    """Spark's grouping id: one bit per key, most significant first, set when not grouped."""
    gid = 0
    for key in KEYS:
        gid = (gid << 1) | (0 if key in cols else 1)
    return gid


def shared_aggregates(facts: DataFrame, order="line_no", **slicing) -> DataFrame:
    """One row per report group of the slice, tagged with its ``grouping``.

    A group's statistics come from its first row by ``order``.
    """
    sliced = slice_facts(facts, **slicing).withColumn("TAX_LABEL", tax_label("TAX_CODE", "TAX_NAME"))
    sets = [[F.col(c) for c in cols] for cols in GROUPINGS.values()]
    agg = sliced.groupingSets(sets, *KEYS).agg(
        F.coalesce(F.sum(F.coalesce("NAC", F.lit(0))), F.lit(0)).cast(TOTAL).alias("accrued"),
        F.coalesce(F.sum(F.coalesce("UPL", F.lit(0))), F.lit(0)).cast(TOTAL).alias("paid"),
        first_by(order, "POPULATION", "GDP_SHARE"),
        F.grouping_id().alias("_gid"),
    )
    names = F.create_map(*[x for name, cols in GROUPINGS.items() for x in (F.lit(_grouping_id(cols)), F.lit(name))])
    agg = agg.withColumn("grouping", names[F.col("_gid")])
    people = count_people(sliced, "JSHSHIR_ANON", KEYS, GROUPINGS)
    same = [agg[c].eqNullSafe(people[c]) for c in ("grouping", *KEYS)]
    return agg.join(people, same, "left").select(
                      agg["grouping"], *[agg[c] for c in KEYS], "accrued", "paid", F.coalesce("taxpayers", F.lit(0)).alias("taxpayers"),
                      F.col("first._order").alias("first_line"),
                      F.col("first.POPULATION").alias("population"),
                      F.col("first.GDP_SHARE").alias("gdp_share"))


def _of(shared, grouping):
    return shared.where(F.col("grouping") == grouping)


def kpis(shared: DataFrame) -> DataFrame:
    """Headline figures; an empty slice has no groups and gives a row of zeros."""
    total = F.col("grouping") == "total"
    t = shared.agg(*[F.coalesce(F.sum(F.when(total, F.col(c))), F.lit(0)).cast(kind).alias(c)
                     for c, kind in (("accrued", TOTAL), ("paid", TOTAL), ("taxpayers", "long"))],
                   F.count(F.when((F.col("grouping") == "sector") & F.col("SECTOR_NAME").isNotNull(), 1)).alias("sectors"))
    gap = (F.col("accrued") - F.col("paid")).cast(TOTAL)
    return t.select("accrued", "paid", collection_rate("paid", "accrued").alias("rate"), "taxpayers", "sectors",
                    gap.alias("gap"), ratio_or_zero(gap, "accrued", 100.0).alias("gap_pct"),
                    ratio_or_zero("paid", "taxpayers").alias("paid_per_taxpayer"))


def monthly_dynamics(shared: DataFrame) -> DataFrame:
    m = _of(shared, "month").where(F.col("MONTH").between(1, 12)).select(
        F.col("MONTH").alias("month"), "accrued", "paid", "taxpayers")
    out = month_domain(shared.sparkSession).join(F.broadcast(m), "month", "left").select(
        "month", F.coalesce("accrued", F.lit(0)).cast(TOTAL).alias("accrued"),
        F.coalesce("paid", F.lit(0)).cast(TOTAL).alias("paid"),
        F.coalesce("taxpayers", F.lit(0)).cast("long").alias("taxpayers"))
    return out.select("month", "accrued", "paid", collection_rate("paid", "accrued").alias("rate"),
                      "taxpayers").orderBy("month")


def district_ranking(shared: DataFrame) -> DataFrame:
    g = _of(shared, "district").withColumn("rate", collection_rate("paid", "accrued"))
    ranked = rank_rows(g, [F.desc("rate"), F.asc("first_line")])
    return ranked.select("rank", medal("rank").alias("medal"), F.col("DISTRICT_NAME").alias("district_name"),
                         "population", "taxpayers", "accrued", "paid", "rate", "gdp_share",
                         status_band("rate").alias("status")).orderBy("rank")


def district_efficiency(shared: DataFrame) -> DataFrame:
    g = _of(shared, "district").withColumn("rate", collection_rate("paid", "accrued"))
    return (rank_rows(g, [F.desc("rate"), F.asc("first_line")])
            .select(F.col("DISTRICT_NAME").alias("district_name"), "rank", "rate",
                    strict_band("rate").alias("band")).orderBy("rank"))


def sector_scorecard(shared: DataFrame) -> DataFrame:
    g = _of(shared, "sector").withColumn("rate", collection_rate("paid", "accrued"))
    ranked = rank_rows(g, [F.desc("paid"), F.asc("first_line")])
    return ranked.select(
        "rank", medal("rank").alias("medal"), F.col("SECTOR_NAME").alias("sector_name"), "taxpayers",
        "accrued", "paid", "rate", strict_band("rate").alias("band"),
        ratio_or_zero("paid", "taxpayers").alias("paid_per_taxpayer"),
        share_of(F.col("paid"), F.sum("paid").over(Window.partitionBy())).alias("share")).orderBy("rank")


def regime_mix(shared: DataFrame) -> DataFrame:
    g = _of(shared, "regime").select(F.col("REGIME_NAME").alias("regime_name"), "taxpayers")
    return g.withColumn("share", share_of(F.col("taxpayers"), F.sum("taxpayers").over(Window.partitionBy())))


def district_map(shared: DataFrame, codes=K.CITY_DISTRICT_CODES) -> DataFrame:
    g = _of(shared, "district_code").where(F.col("DISTRICT_CODE").isin(list(codes)))
    rate = collection_rate("paid", "accrued")
    return g.select(F.col("DISTRICT_CODE").alias("district_code"), "accrued", "paid", "taxpayers",
                    rate.alias("rate"), map_band(rate).alias("band")).orderBy("district_code")


def top_taxes(shared: DataFrame, k=7) -> DataFrame:
    g = _of(shared, "tax").select(F.col("TAX_LABEL").alias("label"), "paid", "first_line")
    order = [F.desc("paid"), F.asc("first_line")]
    top = rank_rows(g.orderBy(*order).limit(k), order)
    return (top.withColumn("share", share_of(F.col("paid"), F.sum("paid").over(Window.partitionBy())))
            .select("rank", "label", "paid", "share").orderBy("rank"))


def district_plan_actual(shared: DataFrame) -> DataFrame:
    g = _of(shared, "district")
    return (rank_rows(g, [F.desc("paid"), F.asc("first_line")])
            .select(F.col("DISTRICT_NAME").alias("district_name"), "accrued", "paid", "rank").orderBy("rank"))


def monthly_trend(shared: DataFrame) -> DataFrame:
    return monthly_dynamics(shared).select("month", "accrued", "paid")


def seasonality(shared: DataFrame) -> DataFrame:
    months = monthly_dynamics(shared).select("month", "paid")
    mean = F.sum("paid").over(Window.partitionBy()).cast("double") / F.lit(12.0)
    return (months.withColumn("_mean", mean)
            .select("month", "paid", F.when(F.col("_mean") > 0, F.col("paid").cast("double") / F.col("_mean")
                                             * F.lit(100.0)).otherwise(F.lit(100.0)).alias("index"))
            .orderBy("month"))


def district_month_grid(shared: DataFrame, district_names: DataFrame) -> DataFrame:
    """Paid per district and month; ``district_names`` lists the districts of the whole table."""
    paid = _of(shared, "district_month").where(F.col("MONTH").between(1, 12)).select(
        F.col("DISTRICT_NAME").alias("district_name"), F.col("MONTH").alias("month"), "paid")
    grid = district_names.select("district_name", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return (grid.join(paid, ["district_name", "month"], "left")
            .select("district_name", F.col("month").cast("int"),
                    F.coalesce("paid", F.lit(0)).cast(TOTAL).alias("paid")))


def district_month_stack(shared: DataFrame, district_names: DataFrame, n=5) -> DataFrame:
    """Monthly paid columns for the first ``n`` district names of the whole table."""
    first = district_names.orderBy("district_name").limit(n)
    grid = district_month_grid(shared, F.broadcast(first))
    return (grid.groupBy("district_name").pivot("month", list(range(1, 13))).agg(F.first("paid"))
            .select("district_name", *[F.col(str(m)).alias(f"paid_{m:02d}") for m in range(1, 13)])
            .orderBy("district_name"))


def tenure_mix(first_rows: DataFrame, classes=K.TENURE_CLASSES) -> DataFrame:
    """Tenure classes from each slice taxpayer's first row (see :func:`tenure_first_rows`)."""
    counts = first_rows.groupBy("position").agg(F.count(F.lit(1)).alias("taxpayers"))
    domain = first_rows.sparkSession.createDataFrame(
        [(i + 1, c) for i, c in enumerate(classes)], "position int, tenure string")
    return (fill_domain(domain, counts, "position", {"taxpayers": (0, "long")},
                        values=range(1, len(classes) + 1))
            .select("position", "tenure", "taxpayers").orderBy("position"))


def all_reports(shared: DataFrame) -> dict:
    """Every report that derives from the shared aggregate alone, by report name."""
    return {
        "kpis": kpis(shared), "monthly_dynamics": monthly_dynamics(shared),
        "monthly_trend": monthly_trend(shared), "seasonality": seasonality(shared),
        "district_ranking": district_ranking(shared), "district_efficiency": district_efficiency(shared),
        "sector_scorecard": sector_scorecard(shared), "regime_mix": regime_mix(shared),
        "district_map": district_map(shared), "top_taxes": top_taxes(shared),
        "district_plan_actual": district_plan_actual(shared),
    }


def tenure_first_rows(facts: DataFrame, classes=K.TENURE_CLASSES, **slicing) -> DataFrame:
    """Each slice taxpayer's first tenure class position (input of the tenure report)."""
    return (slice_facts(facts, **slicing).where(F.col("JSHSHIR_ANON").isNotNull())
            .withColumn("_tenure", tenure_position("YTT_AGE", classes))
            .groupBy("JSHSHIR_ANON").agg(F.min_by("_tenure", "line_no").alias("position")))


def refresh(facts: DataFrame, ordered_lines=True, **slicing) -> dict:
    """Every filtered report of one slice, sharing one stored aggregate.

    Ties in a ranking go to the group that appears first.  Where line numbers
    carry no order (``ordered_lines`` is false), they go to the smaller name,
    and a group's statistics are those of its smallest district code.
    """
    if ordered_lines:
        shared = checkpoint(shared_aggregates(facts, **slicing), "shared-aggregates")
    else:
        shared = checkpoint(shared_aggregates(facts, order="DISTRICT_CODE", **slicing), "shared-aggregates")
        last = "\U0010ffff"
        shared = shared.withColumn("first_line", F.coalesce("DISTRICT_NAME", "SECTOR_NAME", "TAX_LABEL", F.lit(last)))
    # Without a filter the slice is the whole table, so its districts need no further scan.
    whole = facts if is_filtered(**slicing) else _of(shared, "district")
    names = (whole.where(F.col("DISTRICT_NAME").isNotNull())
             .select(F.col("DISTRICT_NAME").alias("district_name")).distinct())
    reports = all_reports(shared)
    reports["district_month_grid"] = district_month_grid(shared, names)
    reports["district_month_stack"] = district_month_stack(shared, names)
    reports["tenure_mix"] = tenure_mix(tenure_first_rows(facts, **slicing))
    return reports


#: The column that names each row of a report; the headline figures are a single row.
ITEMS = {
    "kpis": None, "monthly_dynamics": "month", "monthly_trend": "month", "seasonality": "month",
    "district_ranking": "district_name", "district_efficiency": "district_name", "sector_scorecard": "sector_name",
    "regime_mix": "regime_name", "district_map": "district_code", "top_taxes": "label",
    "district_plan_actual": "district_name", "district_month_grid": "district_name",
    "district_month_stack": "district_name", "tenure_mix": "tenure",
}


def _measures(name: str, report: DataFrame) -> DataFrame:
    """A report as rows of (report, item, measure, number, text)."""
    item = ITEMS[name]
    if name == "district_month_grid":
        return report.select(F.lit(name).alias("report"), F.col(item).alias("item"),
                             F.format_string("paid_%02d", "month").alias("measure"),
                             F.col("paid").cast("double").alias("number"), F.lit(None).cast("string").alias("text"))
    fields = [F.struct(F.lit(f.name).alias("measure"),
                       (F.lit(None) if f.dataType == StringType() else F.col(f.name)).cast("double").alias("number"),
                       (F.col(f.name) if f.dataType == StringType() else F.lit(None)).cast("string").alias("text"))
              for f in report.schema if f.name != item]
    return report.select(F.lit(name).alias("report"), (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
                         F.inline(F.array(*fields)))


def report_measures(facts: DataFrame, **options) -> DataFrame:
    """Every filtered report of one slice in one table: (report, item, measure, number, text).

    ``item`` is the district, sector, month or other group that a figure
    belongs to, null for the headline figures and for rows without a name.
    """
    return reduce(DataFrame.unionByName, [_measures(name, r) for name, r in sorted(refresh(facts, **options).items())])
