"""Hand-worked cases: wide-ledger numbering and reshaping, report figures, boundaries."""

import math
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.ids import pseudonym
from ledgerlens.operators import identity, quality
from ledgerlens.operators.ordering import number_rows
from ledgerlens.operators.slicing import match_taxpayers
from ledgerlens.plans import dashboard as reports
from ledgerlens.plans import wide_workbooks as wide_plan
from ledgerlens.schemas import DASH_FACTS, DISTRICTS, POCHTA_BALANCES, wide_ledger_schema
from ledgerlens.sources.exports import export_report
from ledgerlens.sources.files import read_text_lines

WIDE2 = wide_ledger_schema(months=range(1, 3))


def _districts(spark):
    return spark.createDataFrame(
        [(2600 + i, f"D{i}", None, None, None, None, None, None) for i in range(1, 13)], DISTRICTS)


def _wide(spark):
    # Made-up workbook lines (ids, names) for the test.
    def line(n, jid, region, insp, a1, p1, a2, p2):
        return ("w.xlsx", n, jid, region, insp, 100, a1, p1, a2, p2, "S", "N", None, None)
    rows = [
        line(2, 300.0, 26, 1, D(100), D(90), D(0), D(40)),
        line(3, 100.0, 27, 1, D(50), D(50), D(50), D(50)),
        line(4, 400.0, 26, 2, None, D(10), D(-5), D(0)),
        line(5, 200.0, 26, 13, D(200), None, D(80), D(80)),
        line(6, None, 26, 2, D(10), D(10), None, None),
    ]
    return spark.createDataFrame(rows, WIDE2)


def test_wide_ledger_first_seen_numbering_and_reshape(spark):
    wide = _wide(spark)
    id_map = wide_plan.first_seen_map(wide)
    assert {r.raw_id: r.seq for r in id_map.collect()} == {"300": 1, "400": 2, "200": 3}
    out = wide_plan.ingest_wide_ledger(wide, id_map, _districts(spark), year=2026)
    got = sorted(((r.JSHSHIR, r.MONTH, r.NAC, r.UPL, r.NS11_CODE, r.DISTRICT_NAME) for r in out.collect()),
                 key=str)
    assert got == sorted([
        ("YTT_000001", 1, D("100.00"), D("90.00"), 2601, "D1"),
        ("YTT_000003", 1, D("200.00"), D("0.00"), 2613, None),
        (None, 1, D("10.00"), D("10.00"), 2602, "D2"),
        ("YTT_000003", 2, D("80.00"), D("80.00"), 2613, None),
    ], key=str)
    summary = wide_plan.run_summary(out, out).first()
    assert summary.total_accrued == D("390.00") and summary.total_paid == D("180.00")
    assert summary.taxpayers == 2

    # Made-up balance lines for the test.
    pochta = spark.createDataFrame([
        ("p.xlsx", 2, 500.0, 26, 1, 100, None, None, "S", "N", None),
        ("p.xlsx", 3, 300.0, 26, 1, 100, D(5), None, "S", "N", None),
        ("p.xlsx", 4, 900.0, 27, 1, 100, D(5), D(1), "S", "N", None),
    ], POCHTA_BALANCES)
    extension = wide_plan.new_balance_entries(id_map, pochta)
    assert {r.raw_id: r.seq for r in extension.collect()} == {"500": 4}
    full = id_map.unionByName(extension)
    assert wide_plan.new_balance_entries(full, pochta).count() == 0
    balances = {r.JSHSHIR: (r.QARZDORLIK, r.PENYA) for r in
                wide_plan.ingest_balances(pochta, full, _districts(spark)).collect()}
    assert balances == {"YTT_000004": (D("0.00"), D("0.00")), "YTT_000001": (D("5.00"), D("0.00"))}

    ids = wide.select(F.col("JSHSHIR").cast("long").cast("string").alias("JSHSHIR"))
    sorted_map = identity.id_map_sorted(ids.where(F.col("JSHSHIR").isNotNull()))
    assert [r.raw_id for r in sorted_map.orderBy("seq").collect()] == ["100", "200", "300", "400"]


def test_missing_paid_month_is_an_error(spark):
    wide = _wide(spark).drop("Tolandi_02_2026")
    with pytest.raises(ValueError, match="Hisoblandi_02_2026"):
        wide_plan.ingest_wide_ledger(wide, wide_plan.first_seen_map(wide), _districts(spark))
    with pytest.raises(ValueError, match="no accrued month"):
        wide_plan.ingest_wide_ledger(wide.drop("Hisoblandi_01_2026", "Hisoblandi_02_2026", "Tolandi_01_2026"),
                                     wide_plan.first_seen_map(wide), _districts(spark))


def _facts(spark):
    # Made-up taxpayers and names for the test.
    rows = [
        (1, "T1", "Ali", 2601, "Y", 2026, 1, "S1", "R1", 100, "A", D(100), D(86), 1000, 10, 5.0, "new", "Yo'q"),
        (2, "T2", "Vali", 2602, "X", 2026, 1, "S1", "R1", 46, "B", D(200), D(172), 2000, 20, 6.0, "mid", "Yo'q"),
        (3, "T1", "Ali", 2603, "Z", 2026, 2, "S2", "R2", 100, "A", D(100), D(84), 3000, 30, 7.0, "mid", "Yo'q"),
        (4, "T3", "Soli", 2604, "W", 2026, 13, "S2", "R2", 51, None, D(0), None, 4000, 40, 8.0, "mid", "x"),
    ]
    return spark.createDataFrame(rows, DASH_FACTS)


def test_report_figures(spark):
    f = _facts(spark)
    k = reports.kpis(f).first()
    assert (k.accrued, k.paid, k.taxpayers, k.gap) == (D("400.00"), D("342.00"), 3, D("58.00"))
    assert math.isclose(k.rate, 85.5) and math.isclose(k.gap_pct, 14.5) and math.isclose(k.paid_per_taxpayer, 114)
    ranking = reports.district_ranking(f).collect()
    assert [r.district_name for r in ranking] == ["Y", "X", "Z", "W"]
    assert [r.status for r in ranking] == ["A'lo", "A'lo", "Yaxshi", "O'rtacha"]
    assert [r.medal for r in ranking] == ["gold", "silver", "bronze", None]
    assert [r.band for r in reports.district_efficiency(f).collect()] == ["mid", "mid", "low", "low"]
    assert {(r.regime_name, r.taxpayers, r.share) for r in reports.regime_mix(f).collect()} == {
        ("R1", 2, 50.0), ("R2", 2, 50.0)}
    tenure_f = f.withColumn("YTT_AGE", F.when(F.col("YTT_AGE") == "new", "Yangi (< 1 yil)")
                            .otherwise("O'rta (1-5 yil)"))
    assert [r.taxpayers for r in reports.tenure_mix(tenure_f).collect()] == [1, 2, 0]
    trend = reports.monthly_trend(f).collect()
    assert len(trend) == 12 and trend[0].paid == D("258.00") and trend[2].paid == D("0.00")
    season = reports.seasonality(f).collect()
    assert math.isclose(season[0]["index"], 258 / 28.5 * 100)
    assert math.isclose(season[1]["index"], 84 / 28.5 * 100)
    assert all(r["index"] == 0 for r in season[2:])


def test_empty_slice(spark):
    f = _facts(spark)
    k = reports.kpis(f, district="nowhere").first()
    assert (k.accrued, k.paid, k.rate, k.taxpayers, k.gap_pct) == (D("0.00"), D("0.00"), 0.0, 0, 0.0)
    assert [r.accrued for r in reports.monthly_trend(f, district="nowhere").collect()] == [D("0.00")] * 12
    assert [r["index"] for r in reports.seasonality(f, district="nowhere").collect()] == [100.0] * 12
    assert reports.district_ranking(f, district="nowhere").count() == 0


def test_small_groups_boundary(spark):
    rows = [("a", 1, 1)] * 4 + [("b", 1, 1)] * 5 + [(None, 1, 1)] * 2
    df = spark.createDataFrame(rows, "JSHSHIR string, NA2_CODE int, NS11_CODE int")
    flagged = quality.small_groups(df, ["JSHSHIR", "NA2_CODE", "NS11_CODE"], 5).collect()
    assert [(r.JSHSHIR, r.rows) for r in flagged] == [("a", 4)]


def test_pseudonym_widens_past_six_digits(spark):
    got = spark.range(1).select(pseudonym(F.lit(1000000)).alias("a"), pseudonym(F.lit(100000)).alias("b"),
                                pseudonym(F.lit(None).cast("long")).alias("c")).first()
    assert (got.a, got.b, got.c) == ("YTT_1000000", "YTT_100000", None)


def test_search_terms(spark):
    # Made-up names for the test.
    rows = [(i, f"YTT_{i:06d}", name, 2601, "D", 2026, 1, None, None, 100, None, D(1), D(1), None, None, None,
             None, None) for i, name in enumerate(["Karimova", "KARIMOVA", "A_b%c", None] * 40, start=1)]
    f = spark.createDataFrame(rows, DASH_FACTS)
    assert match_taxpayers(f, id_term="yt", name_term="").count() == 160
    assert match_taxpayers(f, id_term="  ", name_term="").count() == 0
    assert match_taxpayers(f, id_term="", name_term="_b%").count() == 40
    assert match_taxpayers(f, id_term="", name_term="rimov").count() == 80
    result = reports.taxpayer_search(f, id_term="yt", name_term="").collect()
    assert len(result) == 100 and result[0].total == 160 and result[0].position == 1


def test_eight_equal_taxes_keep_first_seven(spark):
    rows = [(i, f"YTT_{i:06d}", "n", 2601, "D", 2026, 1, None, None, code, f"t{code}", D(1), D(10), None, None,
             None, None, None) for i, code in enumerate([9, 8, 7, 6, 5, 4, 3, 2], start=1)]
    top = reports.top_taxes(spark.createDataFrame(rows, DASH_FACTS)).collect()
    assert [r.label for r in top] == [f"{c} - t{c}" for c in [9, 8, 7, 6, 5, 4, 3]]
    assert all(math.isclose(r.share, 100 / 7) for r in top)


def test_export_quotes_and_trims(spark, scratch_dir):
    report = spark.createDataFrame([(1, 'a"b'), (2, "  padded  ")], "n int, v string")
    path = os.path.join(scratch_dir, "export")
    export_report(report, path, ["n"])
    lines = [r.text for r in read_text_lines(spark, path).orderBy("line_no").collect()]
    assert lines == ['\ufeff"n","v"', '"1","a""b"', '"2","padded"']


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_numbering_does_not_depend_on_partitioning(spark, buckets):
    words = ["b", "a", "ab", "B", "é", "aa", "", "z" * 40, "10", "9"]
    df = spark.createDataFrame([(w,) for w in words], "raw_id string").repartition(5)
    got = [r.raw_id for r in number_rows(df, ["raw_id"], buckets=buckets).orderBy("seq").collect()]
    seqs = sorted(r.seq for r in number_rows(df, ["raw_id"], buckets=buckets).collect())
    assert got == sorted(words, key=lambda s: s.encode("utf-8"))
    assert seqs == list(range(1, len(words) + 1))


def test_pseudonym_check_is_strict(spark):
    from ledgerlens.functions.ids import is_pseudonym
    values = ["YTT_000001", "YTT_1234567", "YTT_00001", "YTT_000001\n", "ytt_000001", "YTT_00000a", None,
              "XYTT_000001", "YTT_٠٠٠٠٠١"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.ok for r in df.select(is_pseudonym(F.col("v")).alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_numeric_ids_become_exact_digit_strings(spark):
    from ledgerlens.functions.ids import raw_id_from_number
    values = [90015640784045.0, 1.5, -2.7, -0.5, float("nan"), float("inf"), None, 1e20, 12345678901234.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.id for r in df.select(raw_id_from_number("x").alias("id")).collect()]
    assert got == ["90015640784045", "1", "-2", "0", None, None, None, "100000000000000000000", "12345678901234"]


def test_enrich_uses_the_latest_assignment(spark):
    from ledgerlens.plans.enrich import enrich_facts, latest_assignments
    # Made-up published rows, balances and register entries for the test.
    published = spark.createDataFrame([
        ("YTT_000001", 26, 2601, 100, 1, D(100), D(90), 2026, "D1", "a", 1),
        ("YTT_000001", 26, 2601, 46, 2, D(100), D(90), 2026, "D1", "a", 2),
        ("YTT_000002", 26, 2602, 51, 1, D(50), D(0), 2026, "D2", "b", 1),
        (None, 26, 2699, 130, 3, D(10), D(10), 2026, None, "b", 2),
    ], "JSHSHIR string, NS10_CODE int, NS11_CODE int, NA2_CODE int, MONTH int, NAC decimal(18,2), "
       "UPL decimal(18,2), YEAR int, DISTRICT_NAME string, _file string, _row long")
    balances = spark.createDataFrame([("YTT_000001", D(15)), ("YTT_000002", D(0))],
                                     "JSHSHIR string, QARZ_SALDO decimal(18,2)")
    districts = spark.createDataFrame([(2601, "D1", 1000, 1.0, 10, 5.5, None, None)], DISTRICTS)
    taxes = spark.createDataFrame([(100, "T100", 1.0, None), (46, "T46", 1.0, None)],
                                  "code long, name string, share double, rate string")
    register = spark.createDataFrame([(1, "YTT_000001", 3, 1, "Tajribali (5+ yil)"), (3, "YTT_000001", 2, 1, "Yangi (< 1 yil)"),
                                      (2, "YTT_000001", None, None, None), (4, None, 2, 1, "Yangi (< 1 yil)")],
                                     "entry_no long, JSHSHIR string, SECTOR_ID long, REGIME_ID long, YTT_AGE string")
    sectors = spark.createDataFrame([(2, "Savdo", 1.0, 1.0)], "id long, name string, share double, avg_revenue double")
    regimes = spark.createDataFrame([(1, "Umumiy", None, 1.0)], "id long, name string, limit string, share double")
    rows = {r.line_no: r for r in enrich_facts(published, districts, taxes, balances,
                                               latest_assignments(register, sectors, regimes)).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    first = rows[1]
    assert (first.SECTOR_NAME, first.REGIME_NAME, first.YTT_AGE) == ("Savdo", "Umumiy", "Yangi (< 1 yil)")
    assert (first.POPULATION, first.GDP_SHARE, first.TAX_NAME) == (1000, 5.5, "T100")
    assert first.DEBT_STATUS == "Kichik (<10%)"
    assert rows[3].DEBT_STATUS == "Yo'q" and rows[3].SECTOR_NAME is None and rows[3].POPULATION is None
    assert rows[4].JSHSHIR_ANON is None and rows[4].DEBT_STATUS is None


def _stored_text(folder):
    """Everything that the Parquet tables under a folder hold, as one string."""
    import pyarrow.dataset as ds
    tables = {os.path.dirname(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}
    return "\n".join(str(ds.dataset(t, format="parquet").to_table().to_pydict()) for t in sorted(tables))


def test_a_key_keeps_raw_ids_out_of_the_work_area(spark, small_dir, monkeypatch, scratch_dir):
    from ledgerlens.jobs import long_ledger, wide_workbooks
    from ledgerlens.operators import ordering
    from ledgerlens.sources.id_maps import read_id_map
    from ledgerlens import session
    monkeypatch.setattr(session, "work_area", lambda spark: scratch_dir)
    key = "made-up-key-0001"  # for this test only
    wide_workbooks.wide_workbook_etl(spark, small_dir, map_key=key).collect()
    long_ledger.anonymize_long_ledger(spark, small_dir, map_key=key).count()
    stored = _stored_text(scratch_dir)
    ids = [r[0] for r in wide_workbooks.normalize_raw_ids(spark, small_dir).where("raw_id is not null").select("raw_id").limit(50).collect()]
    ids += [r[0] for r in long_ledger.id_universe(spark, small_dir).limit(50).collect()]
    assert len(stored) > 1000 and not any(i in stored for i in ids) and key not in stored
    [folder] = [d for d, _, _ in os.walk(scratch_dir) if d.endswith("private/id_map") and "wide" in d]
    opened = read_id_map(spark, folder, key)
    assert key not in opened._jdf.queryExecution().toString()
    assert {r.raw_id for r in opened.collect()} & set(ids)


def test_first_appearance_far_down_a_sheet(spark):
    from ledgerlens.operators.identity import id_map_first_seen
    rows = [("b", 0, "f", 20_000_000), ("a", 0, "f", 30_000_000), ("a", 1, "e", 1), ("c", 0, "g", 2)]
    found = id_map_first_seen(spark.createDataFrame(rows, "raw_id string, part int, source_file string, source_row long"))
    assert [r.raw_id for r in found.orderBy("seq").collect()] == ["b", "a", "c"]


def test_export_rate_is_rounded_once(spark):
    from ledgerlens.plans.dashboard import district_export
    from ledgerlens.schemas import DASH_FACTS
    def fact(line, district, nac, upl):
        values = {"line_no": line, "DISTRICT_NAME": district, "JSHSHIR_ANON": f"YTT_{line:06d}", "NAC": D(nac), "UPL": D(upl)}
        return tuple(values.get(f.name) for f in DASH_FACTS.fields)
    facts = spark.createDataFrame([fact(1, "A", "1000000.00", "854499.99"), fact(2, "B", "100000000.00", "85449999.96"),
                                   fact(3, "C", "100.00", "85.45"), fact(4, "D", "0.00", "5.00")], DASH_FACTS)
    assert [float(r.rate) for r in district_export(facts).collect()] == [85.4, 85.4, 85.5, 0.0]
