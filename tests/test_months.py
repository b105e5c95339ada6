"""Restating a published ledger month by month."""

from decimal import Decimal as D

from ledgerlens.jobs.long_ledger import update_published_ledger
from ledgerlens.sources.months import read_months, write_months

LEDGER = ("JSHSHIR string, NS10_CODE int, NS11_CODE int, NA2_CODE int, MONTH int, NAC decimal(18,2), UPL decimal(18,2), "
          "F_I_SH string, ADDRESS string")


def test_the_latest_run_of_each_month_counts(spark, scratch_dir):
    def run(number, rows, months):
        write_months(spark.createDataFrame(rows, "v string, MONTH int"), spark.createDataFrame([(m,) for m in months], "MONTH int"),
                     scratch_dir, number)

    def now():
        return sorted((tuple(r) for r in read_months(spark, scratch_dir).collect()), key=str)

    run(1, [("a", 1), ("b", 2), ("b", 2), ("c", 3), ("d", None)], [1, 2, 3, None])
    assert now() == [("a", 1), ("b", 2), ("b", 2), ("c", 3), ("d", None)]
    for _ in range(2):  # a repeated run changes nothing
        run(2, [("B", 2), ("D", None), ("e", 4)], [2, 3, 4, None])
        assert now() == [("B", 2), ("D", None), ("a", 1), ("e", 4)]
    plan = read_months(spark, scratch_dir)._jdf.queryExecution().toString()
    assert "PartitionFilters: [((" in plan or "PartitionFilters: [" in plan and "run" in plan.split("PartitionFilters: [")[1][:200]


def test_restated_months_keep_pseudonyms(spark, scratch_dir):
    # Made-up taxpayers for the test.
    def extract(*rows):
        return spark.createDataFrame([(i, 26, 2601, code, month, D(nac), upl and D(upl), "Aliyeva", "Manzil") for i, code, month, nac, upl in rows], LEDGER)

    districts = spark.createDataFrame([(2601, "D1")], "code long, name string")
    first = extract(("b", 100, 1, 5, 5), ("d", 32, 2, 7, None), ("d", 100, 2, 7, None))
    second = extract(("d", 32, 2, 7, 6), ("a", 100, 3, 1, 1), ("a", 100, 3, 1, 1), (None, 46, None, 2, 2))
    update_published_ledger(spark, first, None, districts, f"{scratch_dir}/private", f"{scratch_dir}/published", 1)
    for _ in range(2):
        rows = update_published_ledger(spark, second, None, districts, f"{scratch_dir}/private", f"{scratch_dir}/published", 2).collect()
        got = sorted(((r.scope, r.JSHSHIR, r.NA2_CODE, r.MONTH, r.UPL, r.DISTRICT_NAME) for r in rows), key=str)
        both = [("YTT_000001", 100, 1, D(5), "D1"), ("YTT_000003", 100, 3, D(1), "D1"), ("YTT_000003", 100, 3, D(1), "D1"),
                (None, 46, None, D(2), "D1")]
        want = [(scope, *r) for scope in ("full", "sole") for r in both] + [("full", "YTT_000002", 32, 2, D(6), "D1")]
        assert got == sorted(want, key=str)
