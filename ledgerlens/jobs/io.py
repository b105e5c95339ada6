"""Publishing and export jobs over ``dash_facts``."""

from __future__ import annotations

from ledgerlens.plans import dashboard
from ledgerlens.session import run_folder
from ledgerlens.sources.exports import district_export_csv, export_report as export_csv
from ledgerlens.sources.files import read_text_lines, write_table
from ledgerlens.sources.tables import load


def write_ledger_csv(spark, data_dir, out_dir=None):
    """Publish dash_facts as headed CSV; one row of rows and bytes written."""
    path = (out_dir or run_folder(spark, "ledger-csv")) + "/dash_facts"
    return write_table(load(spark, data_dir, "dash_facts"), path, "csv")


def export_report(spark, data_dir, out_dir=None):
    """Export the filter options as spreadsheet-safe CSV and return the file's lines."""
    path = (out_dir or run_folder(spark, "export")) + "/filter_options"
    export_csv(dashboard.filter_options(load(spark, data_dir, "dash_facts")), path, ["dimension", "position"])
    return read_text_lines(spark, path)


def district_export(spark, data_dir, out_dir=None):
    """The per-district export, also written as a UTF-8 CSV with a byte-order mark."""
    report = dashboard.district_export(load(spark, data_dir, "dash_facts"))
    path = (out_dir or run_folder(spark, "district-export")) + "/districts"
    district_export_csv(report, path)
    return report
