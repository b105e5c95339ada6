"""Properties: id maps are one-to-one and gap-free; no raw id or personal column is published."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.jobs import long_ledger as long_jobs
from ledgerlens.operators import identity
from ledgerlens.plans import dashboard
from ledgerlens.schemas import DASH_FACTS

ID_TEXT = st.text(alphabet=st.sampled_from(list("019aZ _é'ʻ")), min_size=0, max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ledger_ids=st.lists(st.one_of(st.none(), ID_TEXT), max_size=25),
       balance_ids=st.lists(st.one_of(st.none(), ID_TEXT), max_size=10))
def test_sorted_map_is_one_to_one_and_gap_free(spark, ledger_ids, balance_ids):
    ledger = spark.createDataFrame([(i,) for i in ledger_ids], "JSHSHIR string")
    balances = spark.createDataFrame([(i,) for i in balance_ids], "JSHSHIR string")
    rows = identity.id_map_sorted(ledger, balances).collect()
    expected = sorted({i for i in ledger_ids + balance_ids if i is not None}, key=lambda s: s.encode("utf-8"))
    by_seq = sorted(rows, key=lambda r: r.seq)
    assert [r.raw_id for r in by_seq] == expected
    assert [r.seq for r in by_seq] == list(range(1, len(expected) + 1))
    assert len({r.taxpayer_id for r in rows}) == len(rows)


def test_no_raw_id_or_personal_column_is_published(spark, mid_dir):
    published = long_jobs.anonymize_long_ledger(spark, mid_dir)
    raw = spark.read.parquet(mid_dir + "/ledger_rows.parquet").select(F.col("JSHSHIR").alias("v"))
    assert not {"F_I_SH", "ADDRESS"} & set(published.columns)
    assert published.join(raw, published.JSHSHIR == raw.v, "left_semi").count() == 0
    assert published.where(~F.col("JSHSHIR").rlike("^YTT_[0-9]{6,}$")).count() == 0


def test_enriched_facts_feed_the_reports(spark, mid_dir):
    facts = long_jobs.enrich_facts(spark, mid_dir)
    assert facts.schema.fieldNames() == DASH_FACTS.fieldNames()
    n = facts.count()
    assert sorted(r.line_no for r in facts.select("line_no").collect()) == list(range(1, n + 1))
    ranking = dashboard.district_ranking(facts).collect()
    assert ranking and ranking[0].rank == 1
    statuses = {r.DEBT_STATUS for r in facts.select("DEBT_STATUS").distinct().collect()}
    assert statuses <= {"Yo'q", "Kichik (<10%)", "O'rta (10-30%)", "Yuqori (>30%)", None}


SLICES = [{}, {"month": "2"}, {"regime": "Umumiy tartib"}, {"district": "Oqsuv tumani", "month": 7}]


def test_shares_sum_to_100_and_seasonality_averages_100(spark, mid_dir):
    facts = spark.read.parquet(mid_dir + "/dash_facts.parquet")
    for slicing in SLICES:
        for name in ("regime_mix", "sector_scorecard", "top_taxes"):
            shares = [r.share for r in getattr(dashboard, name)(facts, **slicing).collect()]
            if shares:
                assert abs(sum(shares) - 100.0) < 1e-9, (name, slicing)
        season = [r["index"] for r in dashboard.seasonality(facts, **slicing).collect()]
        assert len(season) == 12 and abs(sum(season) / 12 - 100.0) < 1e-9, slicing


def test_slices_partition_the_totals(spark, mid_dir):
    facts = spark.read.parquet(mid_dir + "/dash_facts.parquet")
    whole = dashboard.kpis(facts).first()
    by_month = [dashboard.kpis(facts, month=m).first() for m in range(1, 13)]
    outside = facts.where(~F.col("MONTH").between(1, 12) | F.col("MONTH").isNull())
    rest = dashboard.kpis(outside).first()
    assert sum(k.accrued for k in by_month) + rest.accrued == whole.accrued
    assert sum(k.paid for k in by_month) + rest.paid == whole.paid


SLICE_ONLY_REPORTS = ["kpis", "monthly_dynamics", "monthly_trend", "seasonality", "district_ranking",
                      "district_efficiency", "district_plan_actual", "sector_scorecard", "top_taxes",
                      "regime_mix", "tenure_mix", "district_map"]


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_slice_parameters_equal_prefiltering(spark, mid_dir):
    facts = spark.read.parquet(mid_dir + "/dash_facts.parquet")
    district = facts.where("DISTRICT_NAME LIKE '% '").select("DISTRICT_NAME").first()[0]
    cases = [({"month": "3"}, F.col("MONTH") == 3),
             ({"district": district, "regime": "Umumiy tartib"},
              (F.col("DISTRICT_NAME") == district) & (F.col("REGIME_NAME") == "Umumiy tartib")),
             ({"sector": "", "month": None}, F.lit(True))]
    for slicing, condition in cases:
        prefiltered = facts.where(condition)
        for name in SLICE_ONLY_REPORTS:
            fn = getattr(dashboard, name)
            assert _sorted_rows(fn(facts, **slicing)) == _sorted_rows(fn(prefiltered)), (name, slicing)
