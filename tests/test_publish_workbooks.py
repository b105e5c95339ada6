"""Publishing named workbooks as two CSV tables that appear together."""

import os
from decimal import Decimal as D

import pytest

from ledgerlens import cli, schemas
from ledgerlens.jobs import wide_workbooks
from ledgerlens.sources.staging import published_together
from tests.xlsx_writer import write_xlsx


def columns(schema):
    return [f.name for f in schema.fields if f.name not in ("source_file", "source_row")]


@pytest.fixture()
def inbox(scratch_dir):
    # Made-up taxpayers for the test: id, region, inspection, tax code, amounts, names.
    folder = os.path.join(scratch_dir, "inbox")
    os.makedirs(folder)
    rest = [None] * 20 + ["Aliyeva", "Ra'no", None, "Manzil 1"]
    write_xlsx(f"{folder}/a [1].xlsx", columns(schemas.NAC_UPL_WIDE), [
        (2, [90015640784045.0, 26, 4, 100, "10.50", "9", "7", None] + rest),
        (3, [90015640784045.0, 26, 4, 100, "10.50", "9", "7", None] + rest),
        (4, [30012345678901.0, 27, 4, 100, "1", "1", None, None] + rest)])
    write_xlsx(f"{folder}/other.xlsx", columns(schemas.NAC_UPL_WIDE), [(2, [1.0, 26, 4, 100, "1", "1", None, None] + rest)])
    write_xlsx(f"{folder}/b.xlsx", columns(schemas.POCHTA_BALANCES), [
        (2, [30012345678901.0, 26, 13, 46, None, "0.05", "Aliyeva", "Ra'no", "Manzil 1"]),
        (3, [None, 26, 4, 46, "12.30", None, "Aliyeva", "Ra'no", "Manzil 1"])])
    return folder


def districts(spark):
    return spark.createDataFrame([(2604, "Chilonzor, 4")], "code long, name string")


def test_named_workbooks_become_two_tables(spark, scratch_dir, inbox):
    rows = wide_workbooks.publish_wide_workbooks(spark, inbox, ["a [1].xlsx"], ["b.xlsx"], districts(spark), scratch_dir)
    first, second = (("ledger", "YTT_000001", 26, 2604, 100, "Chilonzor, 4", 2026, month, nac, upl, None, None)
                     for month, nac, upl in ((1, D("10.50"), D("9.00")), (2, D("7.00"), None)))
    got = sorted((tuple(r) for r in rows.collect()), key=str)
    ledger = [r for r in got if r[0] == "ledger"]
    assert len(ledger) == 4 and set(r[:9] for r in ledger) == {first[:9], second[:9]}
    assert {r for r in got if r[0] == "balances"} == {
        ("balances", "YTT_000002", 26, 2613, 46, None, None, None, None, None, D("0.00"), D("0.05")),
        ("balances", None, 26, 2604, 46, "Chilonzor, 4", None, None, None, None, D("12.30"), D("0.00"))}
    text = "".join(open(os.path.join(d, f), encoding="utf-8").read()
                   for d, _, names in os.walk(f"{scratch_dir}/published") for f in names if f.endswith(".csv"))
    assert text.startswith("JSHSHIR,NS10_CODE") and "90015640784045" not in text and "Aliyeva" not in text and "Manzil" not in text
    assert sorted(os.listdir(scratch_dir)) == ["inbox", "private", "published"]
    with pytest.raises(FileExistsError):
        wide_workbooks.publish_wide_workbooks(spark, inbox, ["a [1].xlsx"], ["b.xlsx"], districts(spark), scratch_dir)


@pytest.mark.parametrize("ledger, balances", [(["a [1].xlsx", "gone.xlsx"], ["b.xlsx"]), (["a [1].xlsx"], ["gone.xlsx"])])
def test_a_missing_workbook_stops_the_run_before_any_output(spark, scratch_dir, inbox, ledger, balances):
    with pytest.raises(FileNotFoundError, match="gone.xlsx"):
        wide_workbooks.publish_wide_workbooks(spark, inbox, ledger, balances, districts(spark), scratch_dir)
    assert os.listdir(scratch_dir) == ["inbox"]


def test_a_failed_run_publishes_nothing(spark, scratch_dir):
    with pytest.raises(ValueError):
        with published_together(spark, f"{scratch_dir}/published") as folder:
            spark.range(3).write.parquet(f"{folder}/ledger")
            raise ValueError("made up for the test")
    assert not os.path.exists(f"{scratch_dir}/published")


def test_command_reports_success_and_failure(spark, scratch_dir, inbox, monkeypatch):
    monkeypatch.setattr(type(spark), "stop", lambda self: None)  # the session is shared with other tests
    districts(spark).write.parquet(f"{scratch_dir}/districts.parquet")
    arguments = ["publish-workbooks", "--data", inbox, "--out", f"{scratch_dir}/out", "--districts", f"{scratch_dir}/districts.parquet",
                 "--ledger", "a [1].xlsx", "--balances"]
    assert cli.main([*arguments, "gone.xlsx"]) == 1 and not os.path.exists(f"{scratch_dir}/out")
    assert cli.main([*arguments, "b.xlsx"]) == 0 and sorted(os.listdir(f"{scratch_dir}/out/published")) == ["balances", "ledger"]
