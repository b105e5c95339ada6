"""Projections, filters and reshaping of the raw extracts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K


def drop_pii(df: DataFrame, names=K.ALL_PII_COLUMNS) -> DataFrame:
    """Drop every column whose name matches a personal-data spelling, ignoring case."""
    deny = {n.lower() for n in names}
    keep = [f"`{c}`" for c in df.columns if c.lower() not in deny]
    return df.select(*keep)


def pii_columns(df: DataFrame, names=K.ALL_PII_COLUMNS):
    """Names of the columns of ``df`` that are personal data (case-insensitive)."""
    deny = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() in deny]


def filter_region(df: DataFrame, region_col: str, region=K.CITY_REGION) -> DataFrame:
    """Keep rows of one region (pushed down to the scan)."""
    return df.where(F.col(region_col) == F.lit(region))


def filter_tax_scope(df: DataFrame, scope="sole", code_col="NA2_CODE", scopes=None) -> DataFrame:
    """Keep rows whose tax code is in the named scope; a null code is dropped."""
    codes = (scopes or K.TAX_SCOPES)[scope]
    return df.where(F.col(code_col).isin(list(codes)))


def scope_memberships(code_col="NA2_CODE", scopes=None) -> F.Column:
    """Array of the scope names a row's tax code belongs to (possibly empty)."""
    scopes = scopes or K.TAX_SCOPES
    return F.array_compact(F.array(*[
        F.when(F.col(code_col).isin(list(codes)), F.lit(name)) for name, codes in scopes.items()
    ]))


def explode_scopes(df: DataFrame, code_col="NA2_CODE", scope_col="scope", scopes=None) -> DataFrame:
    """One row per input row and scope it falls in, in a single pass over the input."""
    return (df.select(F.explode(scope_memberships(code_col, scopes)).alias(scope_col), "*"))


def month_columns(columns, year=K.LEDGER_YEAR, accrued_prefix="Hisoblandi",
                  paid_prefixes=("Tolandi", "To'landi")):
    """Find the (month, accrued column, paid column) triples of a wide workbook.

    Raises ``ValueError`` when an accrued month has no paid column, or when
    the table has no accrued month column at all.
    """
    accrued = {}
    paid = {}
    acc_re = re.compile(rf"^{re.escape(accrued_prefix)}_(\d{{2}})_{year}$")
    paid_res = [re.compile(rf"^{re.escape(p)}_(\d{{2}})_{year}$") for p in paid_prefixes]
    for c in columns:
        m = acc_re.match(c)
        if m:
            accrued[int(m.group(1))] = c
            continue
        for r in paid_res:
            m = r.match(c)
            if m:
                paid[int(m.group(1))] = c
                break
    if not accrued:
        raise ValueError(f"no accrued month columns ({accrued_prefix}_MM_{year}) in the workbook")
    missing = sorted(m for m in accrued if m not in paid)
    if missing:
        raise ValueError(
            "accrued month columns without their paid column: "
            + ", ".join(accrued[m] for m in missing))
    return [(m, accrued[m], paid[m]) for m in sorted(accrued) if 1 <= m <= 12]


def unpivot_months(df: DataFrame, keep_cols, year=K.LEDGER_YEAR, positive_only=True,
                   month_col="month", accrued_col="accrued", paid_col="paid") -> DataFrame:
    """One row per wide line and month; missing amounts read as 0.

    By default only months with a positive accrual are kept, so a payment in
    a month with zero, negative or missing accrual is dropped.  The reshape is
    a generator over an array of structs: no join and no shuffle.
    """
    triples = month_columns(df.columns, year)
    months = F.array(*[
        F.struct(F.lit(m).cast("int").alias(month_col),
                 F.coalesce(F.col(f"`{a}`"), F.lit(0)).cast("decimal(18,2)").alias(accrued_col),
                 F.coalesce(F.col(f"`{p}`"), F.lit(0)).cast("decimal(18,2)").alias(paid_col))
        for m, a, p in triples
    ])
    out = df.select(*[F.col(f"`{c}`") for c in keep_cols], F.inline(months))
    if positive_only:
        out = out.where(F.col(accrued_col) > 0)
    return out


def fill_amounts(df: DataFrame, columns) -> DataFrame:
    """Missing amounts become 0 (NaN too, for floating-point columns)."""
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    out = df
    for c in columns:
        col = F.col(f"`{c}`")
        if types[c] in ("double", "float"):
            col = F.nanvl(col, F.lit(None))
        out = out.withColumn(c, F.coalesce(col, F.lit(0)).cast(df.schema[c].dataType))
    return out
