"""Jobs over the long extracts: ``ledger_rows``, ``balance_rows`` and ``districts``.

Published tables and the private pseudonym map are written under a fresh
run folder of the work area: ``published/`` for tables meant to be shared,
``private/`` for the map, which never sits inside a published folder.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.operators import identity, lookup, prepare, quality
from ledgerlens.plans import accounts, charges, directory, enrich, long_ledger, protection, refresh
from ledgerlens.session import checkpoint, run_folder
from ledgerlens.sources.files import read_table, write_table
from ledgerlens.sources.id_maps import read_id_map, write_id_map
from ledgerlens.sources.months import read_months, write_months
from ledgerlens.sources.tables import load, with_position

log = logging.getLogger(__name__)


def _extracts(spark, data_dir):
    return load(spark, data_dir, "ledger_rows"), load(spark, data_dir, "balance_rows")


def _saved_sorted_map(spark, data_dir, out, map_key=None):
    """Build the shared sorted map, store it apart from published data, and read it back.

    With ``map_key`` the stored raw ids are AES-GCM encrypted.
    """
    ledger, balances = _extracts(spark, data_dir)
    path = f"{out}/private/id_map"
    write_id_map(identity.id_map_sorted(ledger, balances, key=map_key), path, map_key)
    return read_id_map(spark, path, map_key)


def _published_sole(spark, data_dir, out):
    ledger, _ = _extracts(spark, data_dir)
    id_map = _saved_sorted_map(spark, data_dir, out)
    published = long_ledger.publish_ledger(ledger, id_map, load(spark, data_dir, "districts"),
                                           scopes={"sole": K.SOLE_PROPRIETOR_CODES})
    path = f"{out}/published/ledger_sole"
    write_table(published.drop("scope"), path, measure=False)
    return read_table(spark, path)


def anonymize_long_ledger(spark, data_dir, out_dir=None, fmt="parquet", map_key=None):
    """Publish both tax scopes, the balances, the audit report and the data dictionary."""
    out = out_dir or run_folder(spark, "long-ledger")
    ledger, balances = _extracts(spark, data_dir)
    districts = load(spark, data_dir, "districts")
    id_map = _saved_sorted_map(spark, data_dir, out, map_key)

    written = lambda scope: read_table(spark, f"{out}/published/ledger_{scope}", fmt, long_ledger.PUBLISHED_LEDGER_SCHEMA)
    full = long_ledger.publish_ledger(ledger, id_map, districts, scopes={"full": K.INDIVIDUAL_CODES}).drop("scope")
    write_table(full, f"{out}/published/ledger_full", fmt, measure=False)
    # The narrow scope is a part of the wide one, so the id map is joined once.
    write_table(prepare.filter_tax_scope(written("full"), "sole"), f"{out}/published/ledger_sole", fmt, measure=False)
    write_table(long_ledger.publish_balances(balances, id_map), f"{out}/published/balances", fmt, measure=False)
    _audit_and_save(spark, written("sole"), districts, out)
    (long_ledger.data_dictionary(spark).coalesce(1).write.mode("overwrite")
     .json(f"{out}/published/data_dictionary"))
    return reduce(DataFrame.unionByName, [written(scope).select(F.lit(scope).alias("scope"), *long_ledger.PUBLISHED_COLUMNS)
                                          for scope in K.TAX_SCOPES])


def _audit_and_save(spark, sole, districts, out):
    """Audit the published sole-proprietor ledger and save one JSON report beside it.

    The findings are a few rows (one per check, column or code), so they are
    collected once for both the warning and the report.  An audit warns; it
    never fails the run.
    """
    try:
        findings = long_ledger.quality_findings(sole, districts)
        rows = findings.collect()
        kept = spark.createDataFrame(rows, findings.schema)
        (long_ledger.quality_document(kept).coalesce(1).write.mode("overwrite")
         .json(f"{out}/published/quality_report"))
        flagged = sum(1 for r in rows if r["check"] != "small_groups" or (r["value"] or 0) > 0)
        if flagged:
            log.warning("long ledger audit: %d findings, see %s/published/quality_report", flagged, out)
        return kept
    except Exception as err:  # the audit reports problems; it does not stop publishing
        log.warning("long ledger audit could not run: %s", err)
        return None


def anonymize_long_balances(spark, data_dir, out_dir=None, fmt="parquet"):
    """Balances with the shared sorted pseudonyms and no name; written and read back."""
    out = out_dir or run_folder(spark, "long-balances")
    _, balances = _extracts(spark, data_dir)
    id_map = _saved_sorted_map(spark, data_dir, out)
    path = f"{out}/published/balances"
    write_table(long_ledger.publish_balances(balances, id_map), path, fmt, measure=False)
    return read_table(spark, path, fmt, long_ledger.PUBLISHED_BALANCES_SCHEMA)


def long_ledger_quality_report(spark, data_dir):
    """Audit findings of the published sole-proprietor ledger, also saved as a JSON report."""
    out = run_folder(spark, "long-ledger-audit")
    sole = _published_sole(spark, data_dir, out)
    findings = _audit_and_save(spark, sole, load(spark, data_dir, "districts"), out)
    if findings is None:
        return long_ledger.quality_findings(sole, load(spark, data_dir, "districts"))
    return findings


def small_groups(spark, data_dir, k=K.DEFAULT_K):
    """(taxpayer, tax, district) groups of the published sole-proprietor ledger with fewer than k rows."""
    out = run_folder(spark, "long-ledger-small-groups")
    sole = _published_sole(spark, data_dir, out)
    return quality.small_groups(sole, ["JSHSHIR", "NA2_CODE", "NS11_CODE"], k).select(
        "JSHSHIR", "NA2_CODE", "NS11_CODE", "rows")


def id_universe(spark, data_dir):
    """Distinct non-null raw ids of both long extracts."""
    ledger, balances = _extracts(spark, data_dir)
    return identity.id_universe(ledger, balances)


def id_map_sorted(spark, data_dir):
    """The sorted, gap-free pseudonym map, stored apart from published data and read back."""
    return _saved_sorted_map(spark, data_dir, run_folder(spark, "sorted-id-map"))


def pseudonymize_ledger(spark, data_dir):
    """The long ledger with raw ids replaced by sorted pseudonyms, every row kept."""
    ledger, _ = _extracts(spark, data_dir)
    id_map = _saved_sorted_map(spark, data_dir, run_folder(spark, "pseudonymize"))
    return identity.pseudonymize(ledger, id_map)


def drop_pii(spark, data_dir):
    """The long ledger without name and address columns."""
    ledger, _ = _extracts(spark, data_dir)
    return prepare.drop_pii(ledger)


def filter_tax_scope(spark, data_dir, scope="sole"):
    """Long-ledger rows of one tax scope (sole proprietors by default)."""
    ledger, _ = _extracts(spark, data_dir)
    return prepare.filter_tax_scope(ledger, scope)


def lookup_district(spark, data_dir):
    """The long ledger with each row's district name."""
    ledger, _ = _extracts(spark, data_dir)
    return lookup.lookup_district(ledger, load(spark, data_dir, "districts"))


def unmapped_districts(spark, data_dir):
    """District codes of the long ledger that the dimension does not name, with row counts."""
    ledger, _ = _extracts(spark, data_dir)
    return lookup.unmapped_codes(ledger, load(spark, data_dir, "districts")).select(
        F.col("NS11_CODE").cast("int"), F.col("rows").cast("long"))


def scope_comparison(spark, data_dir):
    """Rows, taxpayers, amounts and rate of both tax scopes."""
    ledger, _ = _extracts(spark, data_dir)
    return long_ledger.scope_comparison(ledger)


def code_domain_diff(spark, data_dir):
    """Tax codes outside the sole-proprietor set, and sole-proprietor codes never seen."""
    ledger, _ = _extracts(spark, data_dir)
    return quality.code_domain_diff(ledger)


def _scope_facts(spark, data_dir, id_map, scope, parts=None):
    ledger, balances = _extracts(spark, data_dir)
    districts = load(spark, data_dir, "districts")
    published = long_ledger.publish_ledger(with_position(ledger), id_map, districts,
                                           scopes={scope: K.TAX_SCOPES[scope]}, keep=("_file", "_row")).drop("scope")
    assignments = enrich.latest_assignments(load(spark, data_dir, "taxpayer_register"),
                                            load(spark, data_dir, "sectors"), load(spark, data_dir, "regimes"))
    return enrich.enrich_facts(published, districts, load(spark, data_dir, "tax_codes"),
                               long_ledger.publish_balances(balances, id_map), identity.pseudonymize(assignments, id_map), parts=parts)


def enrich_facts(spark, data_dir, scope="sole"):
    """Dashboard-layout table of one tax scope of the ledger, enriched from the dimensions and the register."""
    return _scope_facts(spark, data_dir, _saved_sorted_map(spark, data_dir, run_folder(spark, "enrich-facts")), scope)


def publish_dashboard(spark, data_dir, out_dir=None, **slicing):
    """From raw extracts to the dashboard: each scope's wide table as CSV, and all its reports.

    Returns (scope, report, item, measure, number, text).
    """
    out = out_dir or run_folder(spark, "dashboard")
    id_map = _saved_sorted_map(spark, data_dir, out)
    path = f"{out}/published/reports"
    # The narrow scope is a part of the wide one, so the ledger is joined and stored once.
    full = checkpoint(_scope_facts(spark, data_dir, id_map, "full",
                                   parts={"sole": F.col("NA2_CODE").isin(list(K.SOLE_PROPRIETOR_CODES))}), "facts")
    sole = enrich.facts_of_part(full, "sole")
    for i, (scope, facts) in enumerate({"sole": sole, "full": full.select(sole.columns)}.items()):
        write_table(facts, f"{out}/published/facts_{scope}", "csv", measure=False)
        measures = refresh.report_measures(facts, ordered_lines=False, **slicing)
        (measures.select(F.lit(scope).alias("scope"), "*").write.mode("append" if i else "overwrite").parquet(path))
    return spark.read.parquet(path)


def taxpayer_accounts(spark, data_dir):
    """One account per taxpayer of both long extracts: charges, payments and balances."""
    return accounts.taxpayer_accounts(*_extracts(spark, data_dir))


def safe_monthly_totals(spark, data_dir, k=K.DEFAULT_K, out_dir=None):
    """Monthly totals per district and tax without groups of fewer than ``k`` taxpayers; written as a table."""
    ledger, _ = _extracts(spark, data_dir)
    groups = checkpoint(accounts.monthly_groups(prepare.filter_tax_scope(ledger, "full"), load(spark, data_dir, "districts"),
                                                load(spark, data_dir, "tax_codes")), "monthly-groups")
    path = (out_dir or run_folder(spark, "monthly-totals")) + "/published/monthly_totals"
    write_table(groups.where(F.col("taxpayers") >= k), path, measure=False)
    log.warning("monthly totals: %d groups withheld", groups.where(F.col("taxpayers") < k).count())
    return read_table(spark, path)


def protected_totals(spark, data_dir, k=K.DEFAULT_K, out_dir=None):
    """Monthly amounts by district and tax with their totals, none of which gives a small group away; written as a table."""
    ledger, _ = _extracts(spark, data_dir)
    path = (out_dir or run_folder(spark, "protected-totals")) + "/published/protected_totals"
    write_table(protection.protected_totals(prepare.filter_tax_scope(ledger, "full"), k), path, measure=False)
    totals = read_table(spark, path)
    log.warning("protected totals: %d items withheld", totals.where(~F.col("published")).count())
    return totals


def taxpayer_directory(spark, data_dir, map_key=None):
    """District, sector, regime, tenure, debt status and amount paid of each taxpayer of the long extracts."""
    assignments = enrich.latest_assignments(*(load(spark, data_dir, t) for t in ("taxpayer_register", "sectors", "regimes")))
    return directory.taxpayer_directory(*_extracts(spark, data_dir), assignments, load(spark, data_dir, "districts"), key=map_key)


def open_charges(spark, data_dir, out_dir=None, map_key=None):
    """Months whose charges each taxpayer still owes, when payments settle the oldest first."""
    id_map = _saved_sorted_map(spark, data_dir, out_dir or run_folder(spark, "open-charges"), map_key)
    return identity.pseudonymize(charges.open_charges(_extracts(spark, data_dir)[0]), id_map)


def _continue_id_map(spark, universe, map_path, run):
    """Number the ids that the saved map lacks after its largest number, in code-point order, and save them.

    Saved entries never change.  Each run has a folder, so that a repeated run replaces only its own entries.
    """
    saved = None
    if run > 1:
        saved = spark.read.parquet(*[f"{map_path}/run-{r}" for r in range(1, run)])
        universe = universe.join(saved.select("raw_id"), "raw_id", "left_anti")
    fresh = identity.number_sorted(universe, None if saved is None else saved.agg(F.max("seq").alias("max_seq")))
    fresh.withColumn("first_run", F.lit(run)).write.mode("overwrite").parquet(f"{map_path}/run-{run}")
    return spark.read.parquet(*[f"{map_path}/run-{r}" for r in range(1, run + 1)])


def publish_continuing(spark, ledger, balances, districts, map_path, out_dir, run):
    """Publish one run's ledger under pseudonyms that stay the same from run to run; returns the id map."""
    universe = identity.id_universe(ledger, *([balances] if balances is not None else []))
    id_map = _continue_id_map(spark, universe, map_path, run)
    write_table(long_ledger.publish_ledger(ledger, id_map, districts), f"{out_dir}/run-{run}", measure=False)
    return id_map


def update_published_ledger(spark, ledger, balances, districts, map_path, out_dir, run):
    """Bring the two published scopes up to date with extract number ``run``; returns the rows of both.

    The months that the extract holds replace those of earlier runs as a whole; other months and all known
    pseudonyms stay.  Repeating a run changes nothing.
    """
    universe = identity.id_universe(ledger, *([balances] if balances is not None else []))
    id_map = _continue_id_map(spark, universe, map_path, run)
    scopes = []
    for scope, codes in K.TAX_SCOPES.items():
        published = long_ledger.publish_ledger(ledger, id_map, districts, scopes={scope: codes}).drop("scope")
        write_months(published, ledger, f"{out_dir}/ledger_{scope}", run)
        scopes.append(read_months(spark, f"{out_dir}/ledger_{scope}").select(F.lit(scope).alias("scope"), *published.columns))
    return reduce(DataFrame.unionByName, scopes)
