"""The command line reports success or failure through its exit status."""

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    return subprocess.run([sys.executable, "-m", "ledgerlens.cli", *args, "--master", "local[2]",
                           "--conf", "spark.ui.enabled=false"],
                          cwd=REPO, capture_output=True, text=True, timeout=600)


def test_wide_workbooks_command(small_dir, scratch_dir):
    ok = _run("wide-workbooks", "--data", small_dir, "--out", os.path.join(scratch_dir, "wide"))
    assert ok.returncode == 0, ok.stderr[-2000:]
    assert os.path.isdir(os.path.join(scratch_dir, "wide", "published", "ledger"))
    assert os.path.isdir(os.path.join(scratch_dir, "wide", "private", "id_map"))
    missing = _run("wide-workbooks", "--data", os.path.join(scratch_dir, "nowhere"),
                   "--out", os.path.join(scratch_dir, "wide2"))
    assert missing.returncode == 1
    assert "missing input table" in missing.stderr


def test_reports_command(small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "reports")
    done = _run("reports", "--data", small_dir + "/dash_facts.parquet", "--out", out, "--month", "3")
    assert done.returncode == 0, done.stderr[-2000:]
    assert {"kpis", "district_ranking", "tenure_mix", "district_month_grid"} <= set(os.listdir(out))


def test_land_workbooks_command(spark, scratch_dir):
    from ledgerlens.schemas import NAC_UPL_WIDE
    from tests.xlsx_writer import write_xlsx
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    header = [f.name for f in NAC_UPL_WIDE.fields if f.name not in ("source_file", "source_row")]
    # A made-up workbook line for the test: id, region, inspection, tax code, January amounts, names.
    line = [90015640784045.0, 26, 4, 100, "10.50", "9"] + [None] * 22 + ["Aliyeva", "Ra'no", None, None]
    write_xlsx(os.path.join(inbox, "a.xlsx"), header, [(2, line)])
    out = os.path.join(scratch_dir, "landed")
    done = _run("land-workbooks", "--data", inbox, "--out", out)
    assert done.returncode == 0, done.stderr[-2000:]
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].JSHSHIR == 90015640784045.0 and rows[0].source_file == "a.xlsx"
    assert str(rows[0].Hisoblandi_01_2026) == "10.50" and rows[0].Hisoblandi_02_2026 is None
