"""Audits of published tables: small groups, nulls, code domains, pseudonyms.

Audits report findings as rows; they never fail a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, DoubleType

from ledgerlens import constants as K
from ledgerlens.functions.ids import is_pseudonym


def small_groups(df: DataFrame, keys, k=K.DEFAULT_K, distinct_col=None) -> DataFrame:
    """Groups of ``keys`` (all non-null) with fewer than ``k`` rows.

    Counts rows, repeats included.  With ``distinct_col`` the number of
    distinct non-null values of that column per group is added as
    ``taxpayers``, since a group can be small in rows but not in people.
    """
    keys = list(keys)
    cond = None
    for key in keys:
        cond = F.col(key).isNotNull() if cond is None else cond & F.col(key).isNotNull()
    aggs = [F.count(F.lit(1)).alias("rows")]
    if distinct_col:
        aggs.append(F.count_distinct(distinct_col).alias("taxpayers"))
    return df.where(cond).groupBy(*keys).agg(*aggs).where(F.col("rows") < k)


def count_small_groups(df: DataFrame, keys, k=K.DEFAULT_K) -> DataFrame:
    """One row: the number of groups flagged by :func:`small_groups`."""
    return small_groups(df, keys, k).agg(F.count(F.lit(1)).alias("value"))


def null_counts(df: DataFrame, columns=None) -> DataFrame:
    """``(column, nulls)`` for each column with at least one null, in one pass.

    NaN in a floating-point column counts as null; empty strings do not.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for c in columns:
        col = F.col(f"`{c}`")
        missing = col.isNull()
        if isinstance(types[c], (FloatType, DoubleType)):
            missing = missing | F.isnan(col)
        exprs.append(F.count_if(missing).alias(c))
    wide = df.agg(*exprs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("long").alias("nulls"))
                      for c in columns])
    return wide.select(F.inline(pairs)).where(F.col("nulls") > 0)


def code_domain_diff(df: DataFrame, expected=K.SOLE_PROPRIETOR_CODES, code_col="NA2_CODE") -> DataFrame:
    """Codes present but not expected (with row counts) and expected but absent (rows 0)."""
    spark = df.sparkSession
    counts = (df.where(F.col(code_col).isNotNull()).groupBy(F.col(code_col).alias("code"))
              .agg(F.count(F.lit(1)).alias("rows")))
    wanted = spark.createDataFrame([(int(c),) for c in expected], "code int")
    unexpected = (counts.where(~F.col("code").isin(list(expected)))
                  .select(F.lit("unexpected").alias("kind"), F.col("code").cast("int"), "rows"))
    missing = (wanted.join(counts, "code", "left_anti")
               .select(F.lit("missing").alias("kind"), F.col("code").cast("int"),
                       F.lit(0).cast("long").alias("rows")))
    return unexpected.unionByName(missing)


def pseudonym_audit(df: DataFrame, id_col="JSHSHIR", prefix=K.PSEUDONYM_PREFIX,
                    width=K.PSEUDONYM_WIDTH) -> DataFrame:
    """One row: rows, rows with a null or malformed pseudonym, distinct pseudonyms."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~is_pseudonym(F.col(id_col), prefix, width)).alias("invalid"),
        F.count_distinct(F.col(id_col)).alias("distinct_ids"),
    )
