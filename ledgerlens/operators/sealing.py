"""Encrypting a column of ids wherever it is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_key(df: DataFrame, key: str) -> DataFrame:
    """Add the key as a column: as a literal it would show in query plans, and so in logs."""
    return df.crossJoin(F.broadcast(df.sparkSession.createDataFrame([(key,)], "_key string")))


def seal(df: DataFrame, column: str, key: str | None) -> DataFrame:
    """Encrypt ``column`` (AES-GCM, base64) in place; without a key nothing changes."""
    if not key:
        return df
    sealed = F.base64(F.aes_encrypt(F.col(column), F.col("_key"), F.lit("GCM")))
    return _with_key(df, key).withColumn(column, sealed).drop("_key")


def unseal(df: DataFrame, column: str, key: str | None) -> DataFrame:
    """Undo :func:`seal`."""
    if not key:
        return df
    opened = F.aes_decrypt(F.unbase64(column), F.col("_key"), F.lit("GCM")).cast("string")
    return _with_key(df, key).withColumn(column, opened).drop("_key")
