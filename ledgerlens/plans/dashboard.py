"""Dashboard reports over the published fact table.

Each report takes the fact table (``line_no``, ``JSHSHIR_ANON``, ``FISH``,
``DISTRICT_CODE``, ``DISTRICT_NAME``, ``YEAR``, ``MONTH``, ``SECTOR_NAME``,
``REGIME_NAME``, ``TAX_CODE``, ``TAX_NAME``, ``NAC``, ``UPL``, ``POPULATION``,
``DENSITY``, ``GDP_SHARE``, ``YTT_AGE``, ``DEBT_STATUS``) and, where it is
filtered, the slice parameters ``district``, ``month``, ``sector`` and
``regime``.  ``line_no`` is the row order of the published table: "first"
means the smallest ``line_no`` and ties in a ranking go to the group seen
first.  Amounts are exact decimal sums with nulls read as 0; rates are
ratios of sums.

Aggregations are partial (map-side) hash or sort aggregates; windows only
run over aggregated report groups, whose number is bounded by the
dimensions (districts, sectors, regimes, taxes, months).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions import (
    collection_rate, debt_class, district_label, map_band, medal, month_label, ratio_or_zero,
    sector_label, share_of, status_band, strict_band, tax_label, tier,
)
from ledgerlens.functions.ratios import money_sum
from ledgerlens.operators.lookup import fill_domain, month_domain, months_array
from ledgerlens.operators.ordering import first_by, first_page, rank_rows, top_groups
from ledgerlens.operators.slicing import match_taxpayers, slice_facts
from ledgerlens.schemas import TOTAL

SLICE_KEYS = ("district", "month", "sector", "regime")


def _slice(facts, slicing):
    unknown = set(slicing) - set(SLICE_KEYS)
    if unknown:
        raise TypeError(f"unknown slice parameters: {sorted(unknown)}")
    return slice_facts(facts, **slicing)


def _in_calendar(col="MONTH"):
    return F.col(col).between(1, 12)


def _everywhere():
    return Window.partitionBy()


# --- headline figures ---------------------------------------------------------------

def headline_figures(totals: DataFrame, *keys) -> DataFrame:
    """The figures of ``kpis`` from accrued, paid, taxpayers and sectors, after the columns ``keys``."""
    gap = (F.col("accrued") - F.col("paid")).cast(TOTAL)
    return totals.select(
        *keys,
        "accrued", "paid",
        collection_rate("paid", "accrued").alias("rate"),
        "taxpayers", "sectors",
        gap.alias("gap"),
        ratio_or_zero(gap, "accrued", 100.0).alias("gap_pct"),
        ratio_or_zero("paid", "taxpayers").alias("paid_per_taxpayer"),
    )


def kpis(facts: DataFrame, **slicing) -> DataFrame:
    """One row of headline figures; an empty slice gives zeros."""
    totals = _slice(facts, slicing).agg(
        money_sum("NAC").alias("accrued"),
        money_sum("UPL").alias("paid"),
        F.count_distinct("JSHSHIR_ANON").alias("taxpayers"),
        F.count_distinct("SECTOR_NAME").alias("sectors"),
    )
    return headline_figures(totals)


# --- monthly series -----------------------------------------------------------------

def _by_month(sliced: DataFrame, distinct_taxpayers=False) -> DataFrame:
    aggs = [money_sum("NAC").alias("accrued"), money_sum("UPL").alias("paid")]
    if distinct_taxpayers:
        aggs.append(F.count_distinct("JSHSHIR_ANON").alias("taxpayers"))
    return sliced.where(_in_calendar()).groupBy(F.col("MONTH").alias("month")).agg(*aggs)


def _twelve_months(sliced: DataFrame, distinct_taxpayers=False) -> DataFrame:
    """Twelve rows, month 1..12, zero-filled; at most 12 groups, so the join is broadcast."""
    grouped = _by_month(sliced, distinct_taxpayers)
    fill = {"accrued": (0, TOTAL), "paid": (0, TOTAL)}
    if distinct_taxpayers:
        fill["taxpayers"] = (0, "long")
    return fill_domain(month_domain(sliced.sparkSession), grouped, "month", fill, values=range(1, 13))


def monthly_trend(facts: DataFrame, **slicing) -> DataFrame:
    """Accrued and paid for each calendar month of the slice, any year."""
    return _twelve_months(_slice(facts, slicing)).orderBy("month")


def monthly_dynamics(facts: DataFrame, **slicing) -> DataFrame:
    """Monthly accrued, paid, collection rate and distinct taxpayers."""
    months = _twelve_months(_slice(facts, slicing), distinct_taxpayers=True)
    return months.select("month", "accrued", "paid",
                         collection_rate("paid", "accrued").alias("rate"),
                         "taxpayers").orderBy("month")


def seasonality(facts: DataFrame, **slicing) -> DataFrame:
    """Monthly paid as a percentage of the twelve-month mean (100 everywhere if the mean is not positive)."""
    months = _twelve_months(_slice(facts, slicing)).select("month", "paid")
    mean = F.sum("paid").over(_everywhere()).cast("double") / F.lit(12.0)
    return (months.withColumn("_mean", mean)
            .select("month", "paid",
                    F.when(F.col("_mean") > 0,
                           F.col("paid").cast("double") / F.col("_mean") * F.lit(100.0))
                    .otherwise(F.lit(100.0)).alias("index"))
            .orderBy("month"))


# --- group reports ------------------------------------------------------------------

def _group_totals(sliced: DataFrame, key: str, alias: str, *extra) -> DataFrame:
    return sliced.groupBy(F.col(key).alias(alias)).agg(
        money_sum("NAC").alias("accrued"),
        money_sum("UPL").alias("paid"),
        F.min("line_no").alias("first_line"),
        *extra,
    )


def top_taxes(facts: DataFrame, k=7, **slicing) -> DataFrame:
    """The ``k`` taxes with the most paid; shares are of the kept taxes' total."""
    grouped = _slice(facts, slicing).groupBy(tax_label("TAX_CODE", "TAX_NAME").alias("label")).agg(
        money_sum("UPL").alias("paid"), F.min("line_no").alias("first_line"))
    return (top_groups(grouped, "paid", k)
            .withColumn("share", share_of(F.col("paid"), F.sum("paid").over(_everywhere())))
            .select("rank", "label", "paid", "share").orderBy("rank"))


def district_efficiency(facts: DataFrame, **slicing) -> DataFrame:
    """Collection rate per district, ranked, with the strict band."""
    g = _group_totals(_slice(facts, slicing), "DISTRICT_NAME", "district_name")
    g = g.withColumn("rate", collection_rate("paid", "accrued"))
    return (rank_rows(g, [F.desc("rate"), F.asc("first_line")])
            .select("district_name", "rank", "rate", strict_band("rate").alias("band"))
            .orderBy("rank"))


def regime_mix(facts: DataFrame, **slicing) -> DataFrame:
    """Distinct taxpayers per regime and each regime's share of the summed counts."""
    g = _slice(facts, slicing).groupBy(F.col("REGIME_NAME").alias("regime_name")).agg(
        F.count_distinct("JSHSHIR_ANON").alias("taxpayers"))
    return g.withColumn("share", share_of(F.col("taxpayers"), F.sum("taxpayers").over(_everywhere())))


def tenure_position(col="YTT_AGE", classes=K.TENURE_CLASSES) -> F.Column:
    """Position 1..n of a tenure class, 0 for any other text or null.

    Taking a taxpayer's first position (an integer) instead of the text keeps
    the per-taxpayer aggregate a hash aggregate.
    """
    expr = None
    for i, c in enumerate(classes, start=1):
        expr = F.when(F.col(col) == F.lit(c), F.lit(i)) if expr is None else expr.when(F.col(col) == F.lit(c), F.lit(i))
    return expr.otherwise(F.lit(0))


def tenure_mix(facts: DataFrame, classes=K.TENURE_CLASSES, **slicing) -> DataFrame:
    """Taxpayers per tenure class, each counted under the class of their first slice row."""
    firsts = (_slice(facts, slicing).where(F.col("JSHSHIR_ANON").isNotNull())
              .withColumn("_tenure", tenure_position("YTT_AGE", classes))
              .groupBy("JSHSHIR_ANON").agg(F.min_by("_tenure", "line_no").alias("position")))
    counts = firsts.groupBy("position").agg(F.count(F.lit(1)).alias("taxpayers"))
    domain = facts.sparkSession.createDataFrame(
        [(i + 1, c) for i, c in enumerate(classes)], "position int, tenure string")
    return (fill_domain(domain, counts, "position", {"taxpayers": (0, "long")},
                        values=range(1, len(classes) + 1))
            .select("position", "tenure", "taxpayers").orderBy("position"))


def district_map(facts: DataFrame, codes=K.CITY_DISTRICT_CODES, **slicing) -> DataFrame:
    """Per known district code with rows: amounts, taxpayers, rate and map band."""
    g = (_slice(facts, slicing).where(F.col("DISTRICT_CODE").isin(list(codes)))
         .groupBy(F.col("DISTRICT_CODE").alias("district_code"))
         .agg(money_sum("NAC").alias("accrued"), money_sum("UPL").alias("paid"),
              F.count_distinct("JSHSHIR_ANON").alias("taxpayers")))
    rate = collection_rate("paid", "accrued")
    return g.select("district_code", "accrued", "paid", "taxpayers", rate.alias("rate"),
                    map_band(rate).alias("band")).orderBy("district_code")


def district_population(facts: DataFrame) -> DataFrame:
    """Per district of the whole table: first-row population (thousands) and density, taxpayers."""
    g = facts.groupBy(F.col("DISTRICT_NAME").alias("district_name")).agg(
        first_by("line_no", "POPULATION", "DENSITY"),
        F.count_distinct("JSHSHIR_ANON").alias("taxpayers"))
    return g.select("district_name",
                    (F.col("first.POPULATION").cast("double") / F.lit(1000.0)).alias("population_k"),
                    F.col("first.DENSITY").alias("density"), "taxpayers")


def district_gdp(facts: DataFrame) -> DataFrame:
    """Economic share per district (first non-zero, non-null value), ranked and tiered."""
    valid = F.col("GDP_SHARE").isNotNull() & (F.col("GDP_SHARE") != 0)
    # min_by skips rows whose ordering is null, so only valid shares compete.
    g = facts.groupBy(F.col("DISTRICT_NAME").alias("district_name")).agg(
        F.min_by(F.when(valid, F.col("GDP_SHARE")), F.when(valid, F.col("line_no"))).alias("gdp_share"),
        F.min("line_no").alias("first_line"))
    g = g.where(F.col("gdp_share").isNotNull())
    ranked = rank_rows(g, [F.desc("gdp_share"), F.asc("first_line")])
    return ranked.select("district_name", "gdp_share", "rank", tier("rank").alias("tier")).orderBy("rank")


def district_ranking(facts: DataFrame, **slicing) -> DataFrame:
    """Flagship district table: rank by rate, medal, population, taxpayers, amounts, share, status."""
    g = _group_totals(_slice(facts, slicing), "DISTRICT_NAME", "district_name",
                      F.count_distinct("JSHSHIR_ANON").alias("taxpayers"),
                      first_by("line_no", "POPULATION", "GDP_SHARE"))
    g = g.withColumn("rate", collection_rate("paid", "accrued"))
    ranked = rank_rows(g, [F.desc("rate"), F.asc("first_line")])
    return ranked.select(
        "rank", medal("rank").alias("medal"), "district_name",
        F.col("first.POPULATION").alias("population"), "taxpayers", "accrued", "paid", "rate",
        F.col("first.GDP_SHARE").alias("gdp_share"), status_band("rate").alias("status"),
    ).orderBy("rank")


def district_plan_actual(facts: DataFrame, **slicing) -> DataFrame:
    """Accrued against paid per district, ordered by paid descending."""
    g = _group_totals(_slice(facts, slicing), "DISTRICT_NAME", "district_name")
    return top_groups(g, "paid").select("district_name", "accrued", "paid", "rank").orderBy("rank")


def sector_scorecard(facts: DataFrame, **slicing) -> DataFrame:
    """Per sector: rank by paid, medal, taxpayers, amounts, rate, band, paid per taxpayer, share."""
    g = _group_totals(_slice(facts, slicing), "SECTOR_NAME", "sector_name",
                      F.count_distinct("JSHSHIR_ANON").alias("taxpayers"))
    g = g.withColumn("rate", collection_rate("paid", "accrued"))
    ranked = rank_rows(g, [F.desc("paid"), F.asc("first_line")])
    return ranked.select(
        "rank", medal("rank").alias("medal"), "sector_name", "taxpayers", "accrued", "paid", "rate",
        strict_band("rate").alias("band"),
        ratio_or_zero("paid", "taxpayers").alias("paid_per_taxpayer"),
        share_of(F.col("paid"), F.sum("paid").over(_everywhere())).alias("share"),
    ).orderBy("rank")


def district_month_grid(facts: DataFrame, **slicing) -> DataFrame:
    """Paid per district and month, zero-filled; districts from the whole table.

    The district list reads one column of the whole table; the amounts come
    from the slice, whose filters reach the scan.
    """
    names = (facts.where(F.col("DISTRICT_NAME").isNotNull())
             .select(F.col("DISTRICT_NAME").alias("district_name")).distinct())
    grid = names.select("district_name", months_array("month"))
    paid = (_slice(facts, slicing).where(F.col("DISTRICT_NAME").isNotNull() & _in_calendar())
            .groupBy(F.col("DISTRICT_NAME").alias("district_name"), F.col("MONTH").alias("month"))
            .agg(money_sum("UPL").alias("paid")))
    return (grid.join(paid, ["district_name", "month"], "left")
            .select("district_name", F.col("month").cast("int"),
                    F.coalesce("paid", F.lit(0)).cast(TOTAL).alias("paid")))


def district_month_stack(facts: DataFrame, n=5, **slicing) -> DataFrame:
    """Monthly paid, one column per month, for the first ``n`` district names alphabetically.

    The ``n`` names are found once (a top-n over distinct names) and then
    filter the slice at the scan.
    """
    spark = facts.sparkSession
    names = [r[0] for r in (facts.where(F.col("DISTRICT_NAME").isNotNull())
                            .select("DISTRICT_NAME").distinct().orderBy("DISTRICT_NAME").limit(n).collect())]
    first = spark.createDataFrame([(v,) for v in names], "_name string")
    rows = _slice(facts, slicing).where(_in_calendar() & F.col("DISTRICT_NAME").isin(names))
    pivoted = (rows.groupBy(F.col("DISTRICT_NAME").alias("_name"))
               .pivot("MONTH", list(range(1, 13)))
               .agg(money_sum("UPL")))
    out = first.join(pivoted, "_name", "left")
    return out.select(F.col("_name").alias("district_name"), *[
        F.coalesce(F.col(str(m)), F.lit(0)).cast(TOTAL).alias(f"paid_{m:02d}") for m in range(1, 13)
    ]).orderBy("district_name")


# --- whole-table lists and search ---------------------------------------------------

def filter_options(facts: DataFrame) -> DataFrame:
    """Sorted distinct districts, sectors and regimes offered as filters."""
    pairs = F.array(
        F.struct(F.lit("district").alias("dimension"), F.col("DISTRICT_NAME").alias("value")),
        F.struct(F.lit("sector").alias("dimension"), F.col("SECTOR_NAME").alias("value")),
        F.struct(F.lit("regime").alias("dimension"), F.col("REGIME_NAME").alias("value")),
    )
    values = facts.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    pos = F.row_number().over(Window.partitionBy("dimension").orderBy("value")).cast("int")
    return values.withColumn("position", pos).orderBy("dimension", "position")


def report_labels(facts: DataFrame) -> DataFrame:
    """Display labels of taxes, districts, sectors and months (one scan of the facts)."""
    sources = F.array(
        F.struct(F.lit("tax").alias("kind"), tax_label("TAX_CODE", "TAX_NAME").alias("source")),
        F.struct(F.lit("district").alias("kind"), F.col("DISTRICT_NAME").alias("source")),
        F.struct(F.lit("sector").alias("kind"), F.col("SECTOR_NAME").alias("source")),
    )
    distinct = facts.select(F.inline(sources)).where(F.col("source").isNotNull()).distinct()
    label = (F.when(F.col("kind") == "district", district_label("source"))
             .when(F.col("kind") == "sector", sector_label("source"))
             .otherwise(F.col("source")))
    months = (month_domain(facts.sparkSession)
              .select(F.lit("month").alias("kind"), F.col("month").cast("string").alias("source"),
                      month_label("month").alias("label")))
    return distinct.select("kind", "source", label.alias("label")).unionByName(months)


def taxpayer_first_profile(facts: DataFrame) -> DataFrame:
    """One row per taxpayer with the profile of their earliest row."""
    cols = ("FISH", "DISTRICT_NAME", "SECTOR_NAME", "REGIME_NAME", "YTT_AGE", "DEBT_STATUS")
    g = facts.groupBy("JSHSHIR_ANON").agg(first_by("line_no", *cols), F.count(F.lit(1)).alias("rows"))
    return g.select("JSHSHIR_ANON", F.col("first._order").alias("first_line"), "rows",
                    *[F.col(f"first.{c}").alias(c) for c in cols])


def taxpayer_search(facts: DataFrame, id_term="", name_term="ova", limit=100) -> DataFrame:
    """Matching taxpayers in first-seen order, first ``limit``, with the total before the cap.

    Per taxpayer only the first line and the paid total are aggregated (a
    hash aggregate).  The page, at most ``limit`` rows, is computed once;
    the profile text is then read for those first lines only, with a line
    filter that reaches the scan.
    """
    cols = ("FISH", "DISTRICT_NAME", "SECTOR_NAME", "REGIME_NAME", "TAX_CODE", "DEBT_STATUS")
    matched = match_taxpayers(facts, id_term, name_term)
    groups = matched.groupBy("JSHSHIR_ANON").agg(F.min("line_no").alias("first_line"),
                                                 money_sum("UPL").alias("paid"))
    page_df = first_page(groups, "first_line", limit)
    rows = page_df.collect()
    page = facts.sparkSession.createDataFrame(rows, page_df.schema)
    lines = [r.first_line for r in rows]
    profiles = matched.where(F.col("line_no").isin(lines)).select(
        F.col("line_no").alias("first_line"), *cols)
    return page.join(F.broadcast(profiles), "first_line").select(
        "position", "JSHSHIR_ANON", *cols, debt_class("DEBT_STATUS").alias("debt_class"), "paid",
        "total").orderBy("position")


def _to_one_decimal(numerator, denominator):
    """SQL for a ratio of whole numbers, rounded once, half away from zero.

    It stays in whole numbers: a division of decimals would round before the rounding asked for.
    """
    top, below = f"cast({numerator} AS decimal(36,0))", f"cast({denominator} AS decimal(30,0))"
    return f"CASE WHEN {below} > 0 THEN sign({top}) * ((abs({top}) * 20 + {below}) div ({below} * 2)) / 10 ELSE 0 END"


def kpi_cards(facts: DataFrame, **slicing) -> DataFrame:
    """The headline figures as shown on cards; each is rounded once, half away from zero."""
    billions = lambda c: F.round(F.col(c).cast("decimal(26,2)") * F.lit(Decimal("0.000000001")), 2).cast(TOTAL)
    one_decimal = lambda top, below: F.expr(_to_one_decimal(top, below)).cast("decimal(38,1)")
    return kpis(facts, **slicing).select(
        billions("accrued").alias("accrued_bln"), billions("paid").alias("paid_bln"),
        one_decimal("paid * 10000", "accrued * 100").alias("rate"), "taxpayers",
        one_decimal("paid * 100", "taxpayers * 100000000").alias("paid_per_taxpayer_mln"),
        billions("gap").alias("gap_bln"), one_decimal("gap * 10000", "accrued * 100").alias("gap_pct"), "sectors",
        F.round("accrued", 0).cast("decimal(38,0)").alias("accrued_som"),
        F.round("paid", 0).cast("decimal(38,0)").alias("paid_som"))


def district_export(facts: DataFrame) -> DataFrame:
    """Per district in first-seen order: taxpayers, millions accrued and paid, rate, to one decimal.

    Rounding is half away from zero on the exact decimal values.
    """
    g = facts.groupBy(F.col("DISTRICT_NAME").alias("district_name")).agg(
        F.count_distinct("JSHSHIR_ANON").alias("taxpayers"),
        F.sum(F.coalesce("NAC", F.lit(0))).alias("acc"),
        F.sum(F.coalesce("UPL", F.lit(0))).alias("pay"),
        F.min("line_no").alias("first_line"))
    g = g.fillna(0, subset=["acc", "pay"])
    ranked = rank_rows(g, ["first_line"], "position")
    return ranked.select(
        "position", "district_name", "taxpayers",
        F.round(F.col("acc") / F.lit(1000000), 1).cast("decimal(20,1)").alias("accrued_mln"),
        F.round(F.col("pay") / F.lit(1000000), 1).cast("decimal(20,1)").alias("paid_mln"),
        F.expr(_to_one_decimal("pay * 10000", "acc * 100")).cast("decimal(10,1)").alias("rate"),
    ).orderBy("position")


# --- approximate distinct counts for very large tables ------------------------------

def approx_district_taxpayers(facts: DataFrame, rsd=0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct taxpayers per district, and exact row counts."""
    return facts.groupBy(F.col("DISTRICT_NAME").alias("district_name")).agg(
        F.approx_count_distinct("JSHSHIR_ANON", rsd).alias("taxpayers"),
        F.count(F.lit(1)).alias("rows"))


def approx_monthly_taxpayers(facts: DataFrame, rsd=0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct taxpayers per calendar month, twelve rows."""
    g = (facts.where(_in_calendar()).groupBy(F.col("MONTH").alias("month"))
         .agg(F.approx_count_distinct("JSHSHIR_ANON", rsd).alias("taxpayers")))
    return (month_domain(facts.sparkSession).join(F.broadcast(g), "month", "left")
            .select("month", F.coalesce("taxpayers", F.lit(0)).cast("long").alias("taxpayers"))
            .orderBy("month"))


def dataset_totals(facts: DataFrame) -> DataFrame:
    """One row describing the published table: rows, taxpayers, districts and the years covered."""
    return facts.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("JSHSHIR_ANON").alias("total_taxpayers"),
        F.count_distinct("DISTRICT_CODE").alias("district_codes"),
        F.min("YEAR").alias("first_year"),
        F.max("YEAR").alias("last_year"),
    )
