"""Loading the dimension document into tables that the other jobs read."""

from __future__ import annotations

from ledgerlens.session import run_folder
from ledgerlens.sources.dimensions import read_dimension_tables, stack_dimensions
from ledgerlens.sources.files import write_table
from ledgerlens.sources.tables import load, table_path


def load_dimension_tables(spark, document, out_dir=None):
    """Write districts, sectors, tax_codes and regimes as four typed tables; returns all of their rows in one.

    The tables get the names under which the jobs look for their inputs, so ``out_dir`` may be a data folder.
    """
    out = out_dir or run_folder(spark, "dimensions")
    tables = read_dimension_tables(spark, document)
    for name, table in tables.items():
        # A document is one file of at most some thousand elements.
        write_table(table.coalesce(1), table_path(out, name), measure=False)
    return stack_dimensions({name: load(spark, out, name) for name in tables})
