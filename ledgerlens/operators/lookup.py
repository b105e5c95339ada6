"""Dimension lookups and fixed domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def lookup_district(df: DataFrame, districts: DataFrame, code_col="NS11_CODE",
                    name_col="DISTRICT_NAME", only_codes=None) -> DataFrame:
    """Add the district name for each row's code; unknown or null codes give null.

    ``districts`` has unique codes, so no row is dropped or multiplied.
    ``only_codes`` restricts which codes may be named.
    """
    dim = districts.select(F.col("code").cast("long").alias("_dcode"), F.col("name").alias(name_col))
    if only_codes is not None:
        dim = dim.where(F.col("_dcode").isin(list(only_codes)))
    joined = df.join(dim, F.col(code_col).cast("long") == F.col("_dcode"), "left")
    return joined.drop("_dcode")


def unmapped_codes(df: DataFrame, districts: DataFrame, code_col="NS11_CODE") -> DataFrame:
    """Distinct non-null codes of ``df`` absent from the dimension, with their row counts."""
    counts = df.where(F.col(code_col).isNotNull()).groupBy(code_col).agg(F.count(F.lit(1)).alias("rows"))
    dim = districts.select(F.col("code").cast("long").alias("_dcode"))
    return counts.join(dim, F.col(code_col).cast("long") == F.col("_dcode"),
                       "left_anti")


def month_domain(spark: SparkSession, col="month") -> DataFrame:
    """The twelve calendar months as a one-column table."""
    return spark.range(1, 13).select(F.col("id").cast("int").alias(col))


def months_array(col="month"):
    """Generator of the twelve months, for expanding rows without a join."""
    return F.explode(F.sequence(F.lit(1), F.lit(12))).alias(col)


def fill_domain(domain: DataFrame, grouped: DataFrame, key: str, fill: dict, values=None) -> DataFrame:
    """One row per value of a fixed ``domain`` (12 months, 3 classes), zero-filled.

    ``grouped`` is an aggregate keyed by ``key``.  With the domain's
    ``values`` given, groups outside them are dropped first, which bounds
    the aggregate by the domain size, so it is broadcast.  ``fill`` maps
    each measure column to its (value, type) when a domain value has no group.
    """
    if values is not None:
        grouped = F.broadcast(grouped.where(F.col(key).isin(list(values))))
    joined = domain.join(grouped, key, "left")
    return joined.select(*domain.columns, *[F.coalesce(c, F.lit(v)).cast(t).alias(c) for c, (v, t) in fill.items()])
