"""The enriched fact table against a row-by-row pandas computation on the sf0.001 tables."""

from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.jobs import long_ledger
from ledgerlens.plans import enrich

SOLE = {100, 46, 51, 130}


def _status(debt, accrued):
    if debt <= 0:
        return "Yo'q"
    if accrued <= 0:
        return "Yuqori (>30%)"
    ratio = float(debt) / float(accrued)
    if ratio < 0.10:
        return "Kichik (<10%)"
    if ratio <= 0.30:
        return "O'rta (10-30%)"
    return "Yuqori (>30%)"


def _value(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def test_enriched_facts_match_brute_force(spark, small_dir):
    ledger = pd.read_parquet(small_dir + "/ledger_rows.parquet")
    balances = pd.read_parquet(small_dir + "/balance_rows.parquet")
    districts = pd.read_parquet(small_dir + "/districts.parquet").set_index("code")
    taxes = pd.read_parquet(small_dir + "/tax_codes.parquet").set_index("code")

    ids = sorted({i for i in list(ledger.JSHSHIR) + list(balances.JSHSHIR) if i is not None},
                 key=lambda s: s.encode("utf-8"))
    pseudonym = {raw: f"YTT_{n:06d}" for n, raw in enumerate(ids, start=1)}
    sole = ledger[ledger.NA2_CODE.isin(SOLE)].reset_index(drop=True)
    sole_ids = [pseudonym.get(i) if i is not None else None for i in sole.JSHSHIR]
    accrued, debt = {}, {}
    for pid, nac in zip(sole_ids, sole.NAC):
        if pid is not None:
            accrued[pid] = accrued.get(pid, Decimal(0)) + (nac if nac is not None else Decimal(0))
    for raw, qarz in zip(balances.JSHSHIR, balances.QARZ_SALDO):
        if raw is not None:
            pid = pseudonym[raw]
            debt[pid] = debt.get(pid, Decimal(0)) + (qarz if qarz is not None else Decimal(0))

    register = pd.read_parquet(small_dir + "/taxpayer_register.parquet").sort_values("entry_no").groupby("JSHSHIR").tail(1)
    names = [pd.read_parquet(f"{small_dir}/{t}.parquet").set_index("id").name.to_dict() for t in ("sectors", "regimes")]
    profile = {pseudonym.get(r.JSHSHIR): (names[0].get(_value(r.SECTOR_ID)), names[1].get(_value(r.REGIME_ID)), _value(r.YTT_AGE))
               for r in register.itertuples()}

    expected = {}
    for n, (pid, row) in enumerate(zip(sole_ids, sole.itertuples(index=False)), start=1):
        code = _value(row.NS11_CODE)
        dist = districts.loc[code] if code is not None and code in districts.index else None
        tax = _value(row.NA2_CODE)
        expected[n] = (
            pid, int(code) if code is not None else None,
            None if dist is None else dist["name"],
            _value(row.MONTH), _value(row.NAC), _value(row.UPL),
            None if dist is None else _value(dist["pop"]),
            None if dist is None else _value(dist["density"]),
            None if dist is None else _value(dist["gdp_share"]),
            taxes.loc[tax]["name"] if tax in taxes.index else None,
            None if pid is None else _status(debt.get(pid, Decimal(0)), accrued.get(pid, Decimal(0))),
            *(profile.get(pid, (None,) * 3) if pid is not None else (None,) * 3),
        )

    got = {}
    for r in long_ledger.enrich_facts(spark, small_dir).collect():
        got[r.line_no] = (r.JSHSHIR_ANON, r.DISTRICT_CODE, r.DISTRICT_NAME, r.MONTH, r.NAC, r.UPL,
                          r.POPULATION, r.DENSITY, r.GDP_SHARE, r.TAX_NAME, r.DEBT_STATUS,
                          r.SECTOR_NAME, r.REGIME_NAME, r.YTT_AGE)
        assert r.YEAR == 2026 and r.FISH is None
    assert got.keys() == expected.keys()
    for n in expected:
        assert got[n] == expected[n], (n, got[n], expected[n])


def test_debt_status_of_parts_equals_that_of_their_rows_and_needs_no_further_scan(spark):
    rows = [("a", 1, 100), ("a", 2, 1000), ("a", 2, 1000), ("b", 2, 50), ("c", 1, None), ("d", None, 10), (None, 1, 5)]
    published = spark.createDataFrame([(i, t, None if n is None else Decimal(n)) for i, t, n in rows],
                                      "JSHSHIR string, tax int, NAC decimal(18,2)")
    balances = spark.createDataFrame([("a", Decimal(20)), ("a", Decimal(20)), ("c", Decimal(1)), ("d", None), (None, Decimal(9))],
                                     "JSHSHIR string, QARZ_SALDO decimal(18,2)")
    parts = {"one": F.col("tax") == 1, "two": F.col("tax") == 2}
    both = enrich.debt_status(published, balances, parts=parts)
    statuses = {r.JSHSHIR: r for r in both.collect()}
    assert set(statuses) == {"a", "b", "c", "d"}
    for column, table in {"DEBT_STATUS": published, **{f"DEBT_STATUS_{p}": published.where(c) for p, c in parts.items()}}.items():
        own = {r.JSHSHIR: r.DEBT_STATUS for r in enrich.debt_status(table, balances).collect()}
        assert {i: r[column] for i, r in statuses.items()} == {i: own.get(i) for i in statuses}, column
    scans = lambda df: df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    assert scans(both) == scans(enrich.debt_status(published, balances)) == 2
