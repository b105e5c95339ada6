"""Sources and sinks: CSV round trip, id-map storage, dimension document, PII columns, estimates."""

import json
import math
import os

from pyspark.sql import functions as F

from ledgerlens.operators.prepare import drop_pii
from ledgerlens.plans import dashboard as reports
from ledgerlens.schemas import DASH_FACTS
from ledgerlens.sources.dimensions import read_dimensions
from ledgerlens.sources.files import read_csv, write_table
from ledgerlens.sources.id_maps import read_id_map, write_id_map


def test_csv_round_trip_is_lossless(spark, mid_dir, scratch_dir):
    facts = spark.read.parquet(mid_dir + "/dash_facts.parquet")
    # Made-up awkward cells for the test: quotes, commas, a line break, edge spaces, an empty string.
    extra = spark.createDataFrame([(10**9, "YTT_999999", ' Ko"p, "qator"\nikki ', 2601, "", 2026, 1, None,
                                    None, 100, None, None, None, None, None, 1.5e-7, None, None)], DASH_FACTS)
    table = facts.unionByName(extra)
    path = os.path.join(scratch_dir, "facts_csv")
    written = write_table(table, path, "csv").first()
    assert written.rows == table.count() and written.bytes > 0
    back = read_csv(spark, path, DASH_FACTS)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_id_map_encrypted_round_trip(spark, scratch_dir):
    # Made-up raw ids for the test.
    m = spark.createDataFrame([("90015640784045", 1, "YTT_000001"), ("123", 2, "YTT_000002")],
                              "raw_id string, seq long, taxpayer_id string")
    key = "0123456789abcdef0123456789abcdef"  # made-up key for the test
    path = os.path.join(scratch_dir, "map")
    write_id_map(m, path, key)
    stored = {r.raw_id for r in spark.read.parquet(path).collect()}
    assert not stored & {"90015640784045", "123"}
    back = read_id_map(spark, path, key)
    assert sorted(back.collect()) == sorted(m.collect())


def test_dimension_document(spark, scratch_dir):
    # A made-up dimension document for the test.
    doc = {"districts": [{"code": 2601, "name": "A tumani", "pop": 1}, {"code": 5026, "name": "B"}],
           "sectors": [{"id": 1, "name": "S"}], "regimes": [{"id": 3, "name": "R", "limit": None}],
           "total_records": 8124, "year": 2026}
    path = os.path.join(scratch_dir, "dimensions.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh, indent=2)
    got = sorted(tuple(r) for r in read_dimensions(spark, path).collect())
    assert got == [("districts", 2601, "A tumani"), ("districts", 5026, "B"), ("regimes", 3, "R"),
                   ("sectors", 1, "S")]
    assert read_dimensions(spark, os.path.join(scratch_dir, "absent.json")).count() == 0


def test_drop_pii_ignores_case_and_dots(spark):
    df = spark.createDataFrame([(1, "a", "b", "c", "d", "e")],
                               "`id` int, `f.i.sh.` string, `Manzili` string, `FAMILYA` string, `ism` string, "
                               "`keep.me` string")
    assert drop_pii(df).columns == ["id", "keep.me"]


def test_approximate_counts_stay_within_bound(spark, mid_dir):
    facts = spark.read.parquet(mid_dir + "/dash_facts.parquet")
    exact = {r.district_name: r.taxpayers for r in facts.groupBy(F.col("DISTRICT_NAME").alias("district_name"))
             .agg(F.count_distinct("JSHSHIR_ANON").alias("taxpayers")).collect()}
    for r in reports.approx_district_taxpayers(facts).collect():
        n = exact[r.district_name]
        assert abs(r.taxpayers - n) <= (2 if n < 40 else math.ceil(0.05 * n))
    months = reports.approx_monthly_taxpayers(facts).collect()
    assert [r.month for r in months] == list(range(1, 13))
    exact_months = {r.m: r.n for r in facts.where(F.col("MONTH").between(1, 12)).groupBy(
        F.col("MONTH").alias("m")).agg(F.count_distinct("JSHSHIR_ANON").alias("n")).collect()}
    for r in months:
        n = exact_months.get(r.month, 0)
        assert abs(r.taxpayers - n) <= (2 if n < 40 else math.ceil(0.05 * n)), (r.month, n, r.taxpayers)


def test_long_ledger_published_as_csv(spark, mid_dir, scratch_dir):
    from ledgerlens.jobs import long_ledger
    as_csv = long_ledger.anonymize_long_ledger(spark, mid_dir, out_dir=os.path.join(scratch_dir, "csv"), fmt="csv")
    as_parquet = long_ledger.anonymize_long_ledger(spark, mid_dir, out_dir=os.path.join(scratch_dir, "pq"))
    assert as_csv.columns == as_parquet.columns
    assert as_csv.exceptAll(as_parquet).count() == 0 and as_parquet.exceptAll(as_csv).count() == 0
    balances = long_ledger.anonymize_long_balances(spark, mid_dir, out_dir=os.path.join(scratch_dir, "b"), fmt="csv")
    assert balances.count() == spark.read.parquet(mid_dir + "/balance_rows.parquet").count()


def test_pipelines_encrypt_the_saved_map_when_given_a_key(spark, small_dir, scratch_dir):
    from ledgerlens.jobs import long_ledger, wide_workbooks
    key = "fedcba9876543210fedcba9876543210"  # made-up key for the test
    out = os.path.join(scratch_dir, "long")
    plain = long_ledger.anonymize_long_ledger(spark, small_dir, out_dir=os.path.join(scratch_dir, "plain"))
    sealed = long_ledger.anonymize_long_ledger(spark, small_dir, out_dir=out, map_key=key)
    assert sealed.exceptAll(plain).count() == 0 and plain.exceptAll(sealed).count() == 0
    raw_ids = {r.JSHSHIR for t in ("ledger_rows", "balance_rows")
               for r in spark.read.parquet(f"{small_dir}/{t}.parquet").collect()}
    stored = {r.raw_id for r in spark.read.parquet(out + "/private/id_map").collect()}
    assert not stored & raw_ids
    assert {r.raw_id for r in read_id_map(spark, out + "/private/id_map", key).collect()} == raw_ids - {None}
    wide_out = os.path.join(scratch_dir, "wide")
    wide_workbooks.wide_workbook_etl(spark, small_dir, out_dir=wide_out, map_key=key).collect()
    assert read_id_map(spark, wide_out + "/private/id_map", key).where("raw_id IS NULL").count() == 0


def test_district_export_file_format(spark, scratch_dir):
    import glob
    from decimal import Decimal
    from ledgerlens.sources.exports import district_export_csv
    # Made-up report rows for the test, including a quote in a name and a null name.
    report = spark.createDataFrame(
        [(1, 'Bog\'"iston', 12, Decimal("2889.9"), Decimal("2469.6"), Decimal("85.5")),
         (2, None, 3, Decimal("0.0"), Decimal("0.0"), Decimal("0.0"))],
        "position int, district_name string, taxpayers long, accrued_mln decimal(20,1), "
        "paid_mln decimal(20,1), rate decimal(10,1)")
    path = os.path.join(scratch_dir, "export")
    district_export_csv(report, path)
    raw = open(glob.glob(path + "/part-*")[0], "rb").read()
    assert raw.startswith(b"\xef\xbb\xbf")
    assert raw.decode("utf-8").lstrip("\ufeff").splitlines() == [
        "Hudud,YTT soni,Reja (mln),Real (mln),Samaradorlik %",
        '"Bog\'""iston",12,2889.9,2469.6,85.5',
        '"",3,0.0,0.0,0.0',
    ]


def test_wide_job_continues_a_saved_map(spark, small_dir, scratch_dir):
    from ledgerlens.jobs import wide_workbooks
    first, second = os.path.join(scratch_dir, "first"), os.path.join(scratch_dir, "second")
    wide_workbooks.wide_workbook_etl(spark, small_dir, out_dir=first).collect()
    wide_workbooks.wide_workbook_etl(spark, small_dir, out_dir=second,
                                     saved_map=first + "/private/id_map").collect()
    for table in ("ledger", "balances"):
        a = spark.read.parquet(f"{first}/published/{table}")
        b = spark.read.parquet(f"{second}/published/{table}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    m1 = spark.read.parquet(first + "/private/id_map")
    m2 = spark.read.parquet(second + "/private/id_map")
    assert m1.exceptAll(m2).count() == 0 and m2.exceptAll(m1).count() == 0
    # A map holding only some ids: known ids keep their numbers, the rest follow after them.
    partial = os.path.join(scratch_dir, "partial")
    m1.where("seq <= 10").write.parquet(partial)
    third = os.path.join(scratch_dir, "third")
    wide_workbooks.wide_workbook_etl(spark, small_dir, out_dir=third, saved_map=partial).collect()
    m3 = spark.read.parquet(third + "/private/id_map")
    assert m3.where("seq <= 10").exceptAll(m1.where("seq <= 10")).count() == 0
    assert sorted(r.seq for r in m3.collect()) == list(range(1, m1.count() + 1))
