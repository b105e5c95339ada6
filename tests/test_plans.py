"""Physical plans: JVM-side execution, pushdown and pruning, and partition-independent results."""

import contextlib
import io

import pytest

from ledgerlens.jobs import dashboard as dashboard_jobs
from ledgerlens.operators import identity, lookup, prepare
from ledgerlens.plans import dashboard, long_ledger
from ledgerlens.plans import wide_workbooks as wide_plan

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow",
                "PythonUDF")


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REPORTS = ["kpis", "monthly_trend", "monthly_dynamics", "seasonality", "top_taxes", "district_efficiency",
           "regime_mix", "tenure_mix", "district_map", "district_population", "district_gdp",
           "district_ranking", "district_plan_actual", "sector_scorecard", "district_month_grid",
           "district_month_stack", "filter_options", "report_labels", "taxpayer_first_profile",
           "taxpayer_search", "district_export", "approx_district_taxpayers", "approx_monthly_taxpayers",
           "refresh_reports"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(dashboard_jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_pipelines_stay_in_the_jvm(spark, small_dir):
    ledger = spark.read.parquet(small_dir + "/ledger_rows.parquet")
    balances = spark.read.parquet(small_dir + "/balance_rows.parquet")
    districts = spark.read.parquet(small_dir + "/districts.parquet")
    wide = spark.read.parquet(small_dir + "/nac_upl_wide.parquet")
    pochta = spark.read.parquet(small_dir + "/pochta_balances.parquet")
    id_map = identity.id_map_sorted(ledger, balances)
    first_seen = wide_plan.first_seen_map(wide, pochta)
    for df in [long_ledger.publish_ledger(ledger, id_map, districts), long_ledger.scope_comparison(ledger),
               long_ledger.quality_findings(prepare.filter_tax_scope(ledger), districts),
               wide_plan.ingest_wide_ledger(wide, first_seen, districts),
               wide_plan.ingest_balances(pochta, first_seen, districts)]:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    wide = spark.read.parquet(small_dir + "/nac_upl_wide.parquet")
    districts = spark.read.parquet(small_dir + "/districts.parquet")
    plan = _plan(wide_plan.ingest_wide_ledger(wide, wide_plan.first_seen_map(wide), districts))
    assert "EqualTo(Boshqarma,26)" in plan
    scan_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert not any("Familiya" in s or "Manzil" in s for s in scan_schemas), scan_schemas
    facts_plan = _plan(dashboard.district_ranking(spark.read.parquet(small_dir + "/dash_facts.parquet"),
                                                  month="3"))
    assert "EqualTo(MONTH,3)" in facts_plan
    read = [line for line in facts_plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "FISH" not in read and "YTT_AGE" not in read and "TAX_NAME" not in read


def test_district_names_are_broadcast_only_while_small(spark):
    facts = spark.range(1000).withColumnRenamed("id", "NS11_CODE")
    previous = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")
    try:
        for size, broadcast in ((10, True), (5000, False)):
            districts = spark.range(size).selectExpr("id AS code", "cast(id AS string) AS name")
            assert ("BroadcastHashJoin" in _plan(lookup.lookup_district(facts, districts))) == broadcast
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


@pytest.mark.parametrize("name", ["district_ranking", "kpis", "taxpayer_first_profile", "top_taxes",
                                  "taxpayer_search", "district_gdp"])
def test_results_do_not_depend_on_partitioning(spark, mid_dir, name):
    facts = spark.read.parquet(mid_dir + "/dash_facts.parquet")
    one = getattr(dashboard, name)(facts.repartition(1))
    many = getattr(dashboard, name)(facts.repartition(13, "JSHSHIR_ANON"))
    assert _rows(one) == _rows(many)


def test_hot_id_partition_is_split_in_the_id_map_join(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "32",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up ids; one placeholder holds a third of the rows.
        ledger = spark.range(200000).selectExpr(
            "CASE WHEN id % 3 = 0 THEN '99999999999' ELSE cast(30000000000 + id % 70000 AS string) END AS JSHSHIR",
            "sha2(cast(id AS string), 256) AS ADDRESS")
        joined = identity.pseudonymize(ledger, identity.id_map_sorted(ledger))
        assert joined.count() == 200000
        rows = joined.collect()
        assert len(rows) == 200000
        plan = _plan(joined)
        assert "isFinalPlan=true" in plan and "SortMergeJoin(skew=true)" in plan, plan
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_month_slice_prunes_month_partitions(spark, small_dir, scratch_dir):
    import os
    from ledgerlens.sources.files import read_table, write_table
    path = os.path.join(scratch_dir, "facts_by_month")
    write_table(spark.read.parquet(small_dir + "/dash_facts.parquet"), path, partition_by=["MONTH"],
                measure=False)
    facts = read_table(spark, path)
    plan = _plan(dashboard.district_ranking(facts, month="3"))
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "MONTH" in filters[0] and "= 3" in filters[0], filters
