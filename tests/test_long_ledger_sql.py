"""Long-extract jobs against their DuckDB reference SQL."""

import pytest

from ledgerlens.jobs import long_ledger
from ledgerlens.plans import reference_sql
from tests.oracle import assert_same_rows

JOBS = [
    "id_universe", "id_map_sorted", "pseudonymize_ledger", "drop_pii", "filter_tax_scope",
    "lookup_district", "unmapped_districts", "scope_comparison", "code_domain_diff",
    "small_groups", "long_ledger_quality_report", "anonymize_long_balances", "anonymize_long_ledger",
    "taxpayer_accounts", "safe_monthly_totals", "taxpayer_directory", "open_charges",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, mid_dir, name):
    assert_same_rows(getattr(long_ledger, name)(spark, mid_dir), mid_dir, reference_sql(name))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_dirty_rows(spark, odd_dir, name):
    assert_same_rows(getattr(long_ledger, name)(spark, odd_dir), odd_dir, reference_sql(name))
