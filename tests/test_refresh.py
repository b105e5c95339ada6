"""Reports derived from the shared aggregate equal the stand-alone reports."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import feed
from ledgerlens.plans import dashboard, reference_sql, refresh
from tests.oracle import assert_same_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


@pytest.mark.parametrize("slicing", [{}, {"month": "3"}, {"district": "Oqsuv tumani", "regime": "Umumiy tartib"},
                                     {"district": "no such district"}])
def test_shared_aggregate_reports(spark, mid_dir, slicing):
    facts = spark.read.parquet(mid_dir + "/dash_facts.parquet")
    derived = refresh.refresh(facts, **slicing)
    assert set(derived) == set(refresh.ITEMS)
    for name, df in derived.items():
        direct = getattr(dashboard, name)(facts, **slicing)
        assert _rows(df) == _rows(direct), name


def test_report_table_holds_every_figure(spark, mid_dir):
    facts = spark.read.parquet(mid_dir + "/dash_facts.parquet")
    table = {(r.report, r.item, r.measure): r.number if r.text is None else r.text
             for r in refresh.report_measures(facts, month="3").collect()}
    for r in dashboard.district_ranking(facts, month="3").collect():
        assert table["district_ranking", r.district_name, "paid"] == float(r.paid)
        assert table["district_ranking", r.district_name, "status"] == r.status
    assert table["kpis", None, "taxpayers"] == dashboard.kpis(facts, month="3").first().taxpayers


def test_payments_reconcile_with_published_table(spark, mid_dir):
    assert_same_rows(feed.reconcile_payments(spark, mid_dir), mid_dir, reference_sql("reconcile_payments"))


def test_districts_of_an_unfiltered_slice_need_no_scan_of_the_facts(spark, mid_dir):
    facts = spark.read.parquet(mid_dir + "/dash_facts.parquet")
    reads_facts = lambda report: any("dash_facts" in file for file in report.inputFiles())
    for name in ("district_month_grid", "district_month_stack"):
        assert not reads_facts(refresh.refresh(facts, district="", month=None)[name])
        assert reads_facts(refresh.refresh(facts, month=3)[name])


def test_districts_without_name_or_known_month_are_listed_as_before(spark, mid_dir):
    facts = spark.read.parquet(mid_dir + "/dash_facts.parquet").limit(20)
    odd = facts.withColumn("DISTRICT_NAME", F.expr("CASE line_no % 4 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE DISTRICT_NAME END"))
    odd = odd.withColumn("MONTH", F.expr("IF(line_no % 3 = 0, NULL, 13)"))
    for table in (odd.unionByName(odd), odd.limit(0)):
        for name in ("district_month_grid", "district_month_stack"):
            assert _rows(refresh.refresh(table)[name]) == _rows(getattr(dashboard, name)(table)), name
