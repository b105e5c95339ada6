"""Published tables that are restated month by month.

Each run writes the months that its extract holds beside those of earlier
runs, and then a list of these months.  A month's rows are those of the
latest run that lists it.  No file ever changes, so readers see a month either as
it was or as it is now, and a run that is repeated replaces only its own files.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_months(table: DataFrame, months: DataFrame, path: str, run: int) -> None:
    """Add a run (1, 2, ...) to the table at ``path``; ``months`` are the MONTH values that it states anew, null included.

    A stated month without a row in ``table`` is empty from now on.
    """
    table.write.mode("overwrite").partitionBy("MONTH").parquet(f"{path}/rows/run={run}")
    # Readers follow this list, so it comes last.
    months.select("MONTH").distinct().coalesce(1).write.mode("overwrite").parquet(f"{path}/months/run={run}")


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of every month; only the files that hold them are read."""
    stated = spark.read.parquet(f"{path}/months").groupBy("MONTH").agg(F.max("run").alias("run"))
    # One row for each calendar month.
    current = [(F.col("run") == r.run) & F.col("MONTH").eqNullSafe(F.lit(r.MONTH).cast("int")) for r in stated.collect()]
    rows = spark.read.parquet(f"{path}/rows")
    return rows.where(reduce(or_, current, F.lit(False))).drop("run")
