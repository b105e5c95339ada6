"""Jobs over monthly workbooks, as files or landed: ``nac_upl_wide``, ``pochta_balances`` and ``districts``.

The pseudonym map is kept under ``private/`` of the run folder, apart from
the ``published/`` tables.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens import schemas
from ledgerlens.operators import prepare, quality
from ledgerlens.plans import wide_workbooks as wide_plan
from ledgerlens.session import run_folder
from ledgerlens.sources.files import read_table, write_table
from ledgerlens.sources.id_maps import read_id_map, write_id_map
from ledgerlens.sources.staging import published_together, require_unpublished
from ledgerlens.sources.tables import load, table_path
from ledgerlens.sources.workbooks import read_workbooks

log = logging.getLogger(__name__)

INPUTS = ("nac_upl_wide", "pochta_balances", "districts")


def _wide(spark, data_dir):
    return load(spark, data_dir, "nac_upl_wide")


def _pochta(spark, data_dir):
    return load(spark, data_dir, "pochta_balances")


def _ledger_map(spark, data_dir, out, key=None):
    """Number the ledger workbook ids, store the map apart, and read it back."""
    path = f"{out}/private/id_map"
    write_id_map(wide_plan.first_seen_map(_wide(spark, data_dir), key=key), path, key)
    return read_id_map(spark, path, key), path


def _extended_map(spark, data_dir, out, key=None):
    """Ledger map extended in place with the balance workbook ids."""
    saved, path = _ledger_map(spark, data_dir, out, key)
    write_id_map(wide_plan.new_balance_entries(saved, _pochta(spark, data_dir), key=key), path, key, mode="append")
    return read_id_map(spark, path, key), path


def _ledger_output(spark, data_dir, out):
    id_map, _ = _ledger_map(spark, data_dir, out)
    path = f"{out}/published/ledger"
    write_table(wide_plan.ingest_wide_ledger(_wide(spark, data_dir), id_map, load(spark, data_dir, "districts")),
                path, measure=False)
    return read_table(spark, path)


def filter_region(spark, data_dir, region=K.CITY_REGION):
    """Balance workbook lines of the city region."""
    return prepare.filter_region(_pochta(spark, data_dir), "Boshqarma_kodi", region)


def normalize_raw_ids(spark, data_dir):
    """Each workbook line's id as exact whole-number digits."""
    return wide_plan.normalize_raw_ids(_wide(spark, data_dir))


def unpivot_months(spark, data_dir):
    """One row per workbook line and month with a positive accrual."""
    return prepare.unpivot_months(_wide(spark, data_dir), ["source_file", "source_row"])


def id_map_first_seen(spark, data_dir):
    """Pseudonyms by first appearance, ledger lines before balance lines; stored apart."""
    out = run_folder(spark, "first-seen-map")
    path = f"{out}/private/id_map"
    write_id_map(wide_plan.first_seen_map(_wide(spark, data_dir), _pochta(spark, data_dir)), path)
    return read_id_map(spark, path)


def extend_id_map(spark, data_dir):
    """The ledger map extended in place with new balance ids; a repeat merge changes nothing."""
    out = run_folder(spark, "extend-map")
    extended, path = _extended_map(spark, data_dir, out)
    # Merging the same extract again adds nothing.
    write_id_map(wide_plan.new_balance_entries(extended, _pochta(spark, data_dir)), path, mode="append")
    return read_id_map(spark, path)


def write_id_map_job(spark, data_dir, key=None):
    """Store the first-seen map in its own location and read it back."""
    out = run_folder(spark, "id-map")
    path = f"{out}/private/id_map"
    write_id_map(wide_plan.first_seen_map(_wide(spark, data_dir), _pochta(spark, data_dir), key=key), path, key)
    return read_id_map(spark, path, key).select("raw_id", "taxpayer_id")


def ingest_wide_ledger(spark, data_dir):
    """Pseudonymised monthly rows of the city workbook lines; written and read back."""
    return _ledger_output(spark, data_dir, run_folder(spark, "wide-ledger"))


def ingest_balances(spark, data_dir):
    """Pseudonymised city balance lines continuing the ledger numbering; written and read back."""
    out = run_folder(spark, "wide-balances")
    id_map, _ = _extended_map(spark, data_dir, out)
    path = f"{out}/published/balances"
    write_table(wide_plan.ingest_balances(_pochta(spark, data_dir), id_map, load(spark, data_dir, "districts")),
                path, measure=False)
    return read_table(spark, path)


def pseudonym_audit(spark, data_dir):
    """Rows, malformed pseudonyms and distinct ids of the monthly ledger."""
    ledger = _ledger_output(spark, data_dir, run_folder(spark, "pseudonym-audit"))
    return quality.pseudonym_audit(ledger)


def small_groups_district_tax(spark, data_dir, k=K.DEFAULT_K):
    """(district, tax) groups of the monthly ledger with fewer than k rows."""
    ledger = _ledger_output(spark, data_dir, run_folder(spark, "district-tax-groups"))
    return quality.small_groups(ledger, ["DISTRICT_NAME", "NA2_CODE"], k, distinct_col="JSHSHIR")


def null_profile(spark, data_dir):
    """Null counts of the workbook table's columns that have nulls."""
    return quality.null_counts(_wide(spark, data_dir))


def _check_inputs(spark, data_dir):
    for name in INPUTS:
        try:
            spark.read.parquet(table_path(data_dir, name)).schema
        except AnalysisException as err:
            raise FileNotFoundError(f"missing input table {table_path(data_dir, name)}") from err


def _publish(spark, wide, pochta, districts, map_path, folder, fmt="parquet", map_key=None, saved_map=None):
    """Save the id map, write both tables into ``folder`` and audit them; returns (ledger, balances, findings).

    With ``saved_map`` (the folder of an earlier run's map) ids keep their
    pseudonyms and new ids are numbered after it, ledger lines first.
    """
    # The map is saved apart, and read from there while the tables are built.
    if saved_map:
        previous = read_id_map(spark, saved_map, map_key).select("raw_id", "seq", "taxpayer_id")
        first = previous.unionByName(wide_plan.new_ledger_entries(previous, wide, key=map_key))
    else:
        first = wide_plan.first_seen_map(wide, key=map_key)
    write_id_map(first, map_path, map_key)
    ledger_map = read_id_map(spark, map_path, map_key)
    ledger = wide_plan.ingest_wide_ledger(wide, ledger_map, districts)
    write_table(ledger, f"{folder}/ledger", fmt, measure=False)
    write_id_map(wide_plan.new_balance_entries(ledger_map, pochta, key=map_key), map_path, map_key, mode="append")
    balances = wide_plan.ingest_balances(pochta, read_id_map(spark, map_path, map_key), districts)
    write_table(balances, f"{folder}/balances", fmt, measure=False)
    ledger = read_table(spark, f"{folder}/ledger", fmt, ledger.schema)
    balances = read_table(spark, f"{folder}/balances", fmt, balances.schema)
    findings = (wide_plan.quality_findings("ledger", ledger)
                .unionByName(wide_plan.quality_findings("balances", balances)))
    try:
        for row in findings.where(
                (F.col("check").isin("pii_column", "null_count"))
                | ((F.col("check") != "distinct_ids") & (F.col("value") > 0))).collect():
            log.warning("wide workbook audit: %s %s %s = %s", row.dataset, row.check, row.subject, row.value)
    except Exception as err:  # an audit never fails the run
        log.warning("wide workbook audit could not run: %s", err)
    return ledger, balances, findings


def _run(spark, data_dir, out, map_key=None, saved_map=None):
    """The whole job over landed workbook lines; returns (ledger, balances, findings, summary)."""
    _check_inputs(spark, data_dir)
    ledger, balances, findings = _publish(
        spark, _wide(spark, data_dir), _pochta(spark, data_dir), load(spark, data_dir, "districts"),
        f"{out}/private/id_map", f"{out}/published", map_key=map_key, saved_map=saved_map)
    return ledger, balances, findings, wide_plan.run_summary(ledger, balances)


def publish_wide_workbooks(spark, inbox, ledger_files, balance_files, districts, out_dir, map_key=None, saved_map=None):
    """Turn the named workbooks of folder ``inbox`` into two headed CSV tables; returns their rows in one table.

    Nothing is written if a named workbook is missing or ``out_dir`` already holds a publication.  The tables,
    ``published/ledger`` and ``published/balances``, appear together once both are written; the id map is kept in
    ``private/``.  The run's counts, totals and collection percentage go to the log.

    Workbooks are parsed once to number the ids and once to publish, so that no raw id is stored outside the map.
    """
    published = f"{out_dir}/published"
    require_unpublished(spark, published)
    wide = read_workbooks(spark, inbox, schemas.NAC_UPL_WIDE, files=ledger_files)
    pochta = read_workbooks(spark, inbox, schemas.POCHTA_BALANCES, files=balance_files)
    with published_together(spark, published) as folder:
        ledger, balances, _ = _publish(spark, wide, pochta, districts, f"{out_dir}/private/id_map", folder, "csv",
                                       map_key, saved_map)
        log.info("run summary: %s", wide_plan.run_summary(ledger, balances).first().asDict())
    return wide_plan.stack_published(read_table(spark, f"{published}/ledger", "csv", ledger.schema),
                                     read_table(spark, f"{published}/balances", "csv", balances.schema))


def wide_ledger_quality_report(spark, data_dir):
    """Audit findings of both wide-workbook outputs."""
    _, _, findings, _ = _run(spark, data_dir, run_folder(spark, "wide-audit"))
    return findings


def wide_workbook_etl(spark, data_dir, out_dir=None, map_key=None, saved_map=None):
    """Run the whole job and return its one-row summary.

    With ``map_key`` the saved id map holds AES-GCM encrypted raw ids; with
    ``saved_map`` an earlier run's map is continued, so pseudonyms stay stable.
    """
    out = out_dir or run_folder(spark, "wide-workbooks")
    _, _, _, summary = _run(spark, data_dir, out, map_key, saved_map)
    return summary


def balance_summary(spark, data_dir):
    """Per-district summary of the published balance workbook lines."""
    balances = ingest_balances(spark, data_dir)
    return wide_plan.balance_summary(balances)
