"""Storing a pseudonym map apart from published data.

The map links raw personal ids to pseudonyms, so it is written to its own
location.  Given a key, raw ids are stored encrypted (AES-GCM, base64) and
decrypted on read; without a key they are stored as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.sealing import seal, unseal


def write_id_map(id_map: DataFrame, path: str, key: str | None = None, mode="overwrite") -> None:
    """Write the map ``(raw_id, seq, taxpayer_id)``; ``mode="append"`` adds new entries."""
    seal(id_map, "raw_id", key).write.mode(mode).parquet(path)


def read_id_map(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Read a map written by :func:`write_id_map`."""
    return unseal(spark.read.parquet(path), "raw_id", key)
