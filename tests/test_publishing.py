"""Pseudonyms that last from run to run, and the published dashboard of both scopes."""

from decimal import Decimal

from ledgerlens.jobs import long_ledger
from ledgerlens.operators import ordering
from ledgerlens.sources.tables import load


def test_pseudonyms_stay_the_same_from_run_to_run(spark, scratch_dir):
    columns = ("JSHSHIR string, NS10_CODE int, NS11_CODE int, NA2_CODE int, MONTH int, NAC decimal(18,2), "
               "UPL decimal(18,2), F_I_SH string, ADDRESS string")
    # Made-up ids; the second extract brings one that sorts before all saved ones.
    rows = lambda ids: spark.createDataFrame([(i, 26, 2601, 100, 1, Decimal(1), Decimal(1), "n", "a") for i in ids], columns)
    districts = spark.createDataFrame([(2601, "D")], "code long, name string")
    first, second = rows(["20", "30", None, "30"]), rows(["20", "10", "40", "30"])
    publish = lambda ledger, run: long_ledger.publish_continuing(
        spark, ledger, None, districts, f"{scratch_dir}/map", f"{scratch_dir}/published", run)
    publish(first, 1)
    for _ in range(2):  # a repeated run changes nothing
        got = {r.raw_id: (r.seq, r.taxpayer_id, r.first_run) for r in publish(second, 2).collect()}
        assert got == {"20": (1, "YTT_000001", 1), "30": (2, "YTT_000002", 1),
                       "10": (3, "YTT_000003", 2), "40": (4, "YTT_000004", 2)}
    published = spark.read.parquet(f"{scratch_dir}/published/run-2")
    assert not {"F_I_SH", "ADDRESS"} & set(published.columns)


def test_dashboard_of_both_scopes(spark, small_dir, scratch_dir):
    out = long_ledger.publish_dashboard(spark, small_dir, scratch_dir, month=3)
    figures = {(r.scope, r.report, r.item, r.measure): r.number for r in out.collect()}
    assert len(figures) == out.count()
    for scope in ("sole", "full"):
        rows = long_ledger.filter_tax_scope(spark, small_dir, scope).where("MONTH = 3")
        paid, payers = rows.selectExpr("coalesce(sum(UPL), 0)", "count(DISTINCT JSHSHIR)").first()
        assert figures[scope, "kpis", None, "paid"] == float(paid)
        assert figures[scope, "kpis", None, "taxpayers"] == payers
        assert spark.read.option("header", True).csv(f"{scratch_dir}/published/facts_{scope}").count() > 0
    raw_ids = {r.JSHSHIR for r in load(spark, small_dir, "ledger_rows").select("JSHSHIR").distinct().collect()}
    assert not any(str(i) in raw_ids for i in (f for key in figures for f in key))


def test_dashboard_stores_the_joined_ledger_once(spark, small_dir, scratch_dir, monkeypatch):
    stored = []
    for module in (long_ledger, ordering):
        keep = module.checkpoint
        monkeypatch.setattr(module, "checkpoint", lambda df, name, keep=keep: stored.append((name, df.columns)) or keep(df, name))
    long_ledger.publish_dashboard(spark, small_dir, scratch_dir)
    # One numbering is that of the ids.
    assert sorted(name for name, _ in stored) == ["facts", "numbering", "numbering"]
    for scope in ("sole", "full"):
        read = spark.read.option("header", True).csv(f"{scratch_dir}/published/facts_{scope}")
        rows_of = lambda df: sorted(map(str, df.selectExpr("string(line_no)", "JSHSHIR_ANON", "DEBT_STATUS").collect()))
        assert rows_of(read) == rows_of(long_ledger.enrich_facts(spark, small_dir, scope))


def test_long_ledger_outputs(spark, small_dir, scratch_dir, caplog):
    long_ledger.anonymize_long_ledger(spark, small_dir, scratch_dir)
    read = lambda name: spark.read.parquet(f"{scratch_dir}/published/{name}")
    assert set(read("ledger_sole").columns) == set(read("ledger_full").columns)
    assert 0 < read("ledger_sole").count() < read("ledger_full").count()
    described = {(r.table, r.column) for r in spark.read.json(f"{scratch_dir}/published/data_dictionary").collect()}
    assert {("balances", c) for c in read("balances").columns} | {("ledger", c) for c in read("ledger_sole").columns} == described
    report = spark.read.json(f"{scratch_dir}/published/quality_report").first()
    assert report.small_groups > 0 and "findings" in caplog.text
