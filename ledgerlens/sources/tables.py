"""Reading the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def with_position(df: DataFrame, file_col="_file", row_col="_row") -> DataFrame:
    """Add each row's source file and its index inside the file (Parquet row order)."""
    return df.select("*", F.col("_metadata.file_path").alias(file_col),
                     F.col("_metadata.row_index").alias(row_col))
