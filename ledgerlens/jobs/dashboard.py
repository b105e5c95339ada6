"""Dashboard reports over ``dash_facts``."""

from ledgerlens.operators import slicing
from ledgerlens.plans import dashboard as reports
from ledgerlens.plans import cube, refresh
from ledgerlens.session import run_folder
from ledgerlens.sources.files import read_table, write_table
from ledgerlens.sources.tables import load


def _facts(spark, data_dir):
    return load(spark, data_dir, "dash_facts")


def filter_options(spark, data_dir):
    """Sorted distinct districts, sectors and regimes offered as filters, with positions."""
    return reports.filter_options(_facts(spark, data_dir))


def kpis(spark, data_dir):
    """Headline figures of the whole table: amounts, collection rate, taxpayers, sectors, gap."""
    return reports.kpis(_facts(spark, data_dir))


def monthly_trend(spark, data_dir):
    """Accrued and paid per calendar month, twelve rows."""
    return reports.monthly_trend(_facts(spark, data_dir))


def top_taxes(spark, data_dir):
    """The seven taxes with the most paid and their share of those seven."""
    return reports.top_taxes(_facts(spark, data_dir))


def district_efficiency(spark, data_dir):
    """Collection rate per district name, ranked, with the strict band."""
    return reports.district_efficiency(_facts(spark, data_dir))


def regime_mix(spark, data_dir):
    """Distinct taxpayers per regime and share of the summed counts."""
    return reports.regime_mix(_facts(spark, data_dir))


def tenure_mix(spark, data_dir):
    """Taxpayers per tenure class of their first row, three rows."""
    return reports.tenure_mix(_facts(spark, data_dir))


def district_map(spark, data_dir):
    """Per known district code: amounts, taxpayers, rate and map band."""
    return reports.district_map(_facts(spark, data_dir))


def district_population(spark, data_dir):
    """Per district name: first-row population (thousands), density, taxpayers."""
    return reports.district_population(_facts(spark, data_dir))


def district_gdp(spark, data_dir):
    """First valid economic share per district, ranked and tiered."""
    return reports.district_gdp(_facts(spark, data_dir))


def district_ranking(spark, data_dir):
    """Flagship district table: rank, medal, population, taxpayers, amounts, rate, share, status."""
    return reports.district_ranking(_facts(spark, data_dir))


def district_plan_actual(spark, data_dir):
    """Accrued against paid per district, by paid descending."""
    return reports.district_plan_actual(_facts(spark, data_dir))


def sector_scorecard(spark, data_dir):
    """Per sector: rank, medal, taxpayers, amounts, rate, band, paid per taxpayer, share."""
    return reports.sector_scorecard(_facts(spark, data_dir))


def monthly_dynamics(spark, data_dir):
    """Monthly amounts, collection rate and distinct taxpayers, twelve rows."""
    return reports.monthly_dynamics(_facts(spark, data_dir))


def district_month_grid(spark, data_dir):
    """Paid for every district and month, zero-filled."""
    return reports.district_month_grid(_facts(spark, data_dir))


def district_month_stack(spark, data_dir):
    """Monthly paid columns for the first five district names."""
    return reports.district_month_stack(_facts(spark, data_dir))


def seasonality(spark, data_dir):
    """Monthly paid as a percentage of the twelve-month mean."""
    return reports.seasonality(_facts(spark, data_dir))


def taxpayer_search(spark, data_dir):
    """Default search (name contains 'ova'): first hundred taxpayers with profile, paid and total."""
    return reports.taxpayer_search(_facts(spark, data_dir))


def district_export(spark, data_dir):
    """Per-district export figures in first-seen order, rounded to one decimal."""
    return reports.district_export(_facts(spark, data_dir))


def taxpayer_first_profile(spark, data_dir):
    """Each taxpayer's profile from their earliest row, with row count."""
    return reports.taxpayer_first_profile(_facts(spark, data_dir))


def report_labels(spark, data_dir):
    """Display labels of taxes, districts, sectors and months."""
    return reports.report_labels(_facts(spark, data_dir))


def slice_facts(spark, data_dir):
    """The unfiltered slice: every fact row."""
    return slicing.slice_facts(_facts(spark, data_dir))


def match_taxpayers(spark, data_dir):
    """Rows matching the default search terms, as (line_no, pseudonym, name)."""
    return slicing.match_taxpayers(_facts(spark, data_dir)).select("line_no", "JSHSHIR_ANON", "FISH")


def approx_district_taxpayers(spark, data_dir):
    """Estimated distinct taxpayers and exact rows per district name."""
    return reports.approx_district_taxpayers(_facts(spark, data_dir))


def approx_monthly_taxpayers(spark, data_dir):
    """Estimated distinct taxpayers per calendar month, twelve rows."""
    return reports.approx_monthly_taxpayers(_facts(spark, data_dir))


def refresh_reports(spark, data_dir, **slicing):
    """Every filtered report of one slice in one table of (report, item, measure, number, text)."""
    return refresh.report_measures(_facts(spark, data_dir), **slicing)


def kpi_cards(spark, data_dir, **slicing):
    """Headline figures of a slice scaled for display: billions, millions, percent and whole so'm."""
    return reports.kpi_cards(_facts(spark, data_dir), **slicing)


def district_month_stack_filtered(spark, data_dir, district="Chinorobod tumani", regime="Aylanma asosida", **slicing):
    """Monthly paid of one slice for the first five districts of the whole table."""
    return reports.district_month_stack(_facts(spark, data_dir), district=district, regime=regime, **slicing)


def dataset_totals(spark, data_dir):
    """Rows, taxpayers, district codes and years of the table."""
    return reports.dataset_totals(_facts(spark, data_dir))


def publish_slice_reports(spark, facts_path, out_dir, fmt="parquet", **slicing):
    """Compute every filtered report of one slice and write each as a table under ``out_dir``.

    All reports share one stored aggregate of the slice; returns the names written.
    """
    reports_by_name = refresh.refresh(spark.read.parquet(facts_path), **slicing)
    for name, report in sorted(reports_by_name.items()):
        write_table(report, f"{out_dir.rstrip('/')}/{name}", fmt, measure=False)
    return sorted(reports_by_name)


def dashboard_cube(spark, data_dir, out_dir=None):
    """Headline figures of every filter choice, written as a table that answers any slice by itself."""
    path = (out_dir or run_folder(spark, "dashboard-cube")) + "/published/cube"
    write_table(cube.dashboard_cube(_facts(spark, data_dir)), path, measure=False)
    return read_table(spark, path)
