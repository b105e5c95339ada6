"""Spreadsheet-friendly exports of reports (UTF-8 with a byte-order mark)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.sources.files import quoted_csv_line, write_text_file

BOM = "\ufeff"


def export_report(report: DataFrame, path: str, order_cols) -> None:
    """Write ``report`` as CSV: every field trimmed, quotes doubled, wrapped in quotes.

    The header line starts with the byte-order mark.  Rows are written in
    ``order_cols`` order into a single file (reports are small).
    """
    cols = report.columns
    order_cols = list(order_cols)
    header = report.sparkSession.range(1).select(
        F.lit(0).alias("_part"),
        *[F.lit(None).cast(report.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(order_cols)],
        F.concat(F.lit(BOM), quoted_csv_line(*[F.lit(c) for c in cols])).alias("text"))
    body = report.select(
        F.lit(1).alias("_part"),
        *[F.col(f"`{c}`").alias(f"_o{i}") for i, c in enumerate(order_cols)],
        quoted_csv_line(*[F.col(f"`{c}`") for c in cols]).alias("text"))
    write_text_file(header.unionByName(body), path, ["_part"] + [f"_o{i}" for i in range(len(order_cols))])


def district_export_csv(report: DataFrame, path: str, header=K.DISTRICT_EXPORT_HEADER) -> None:
    """Write the per-district export: BOM, fixed header, only the district name quoted."""
    spark = report.sparkSession
    head = spark.range(1).select(F.lit(0).cast("long").alias("_order"),
                                 F.lit(BOM + ",".join(header)).alias("text"))
    name = F.concat(F.lit('"'), F.replace(F.coalesce("district_name", F.lit("")), F.lit('"'), F.lit('""')),
                    F.lit('"'))
    body = report.select(
        F.col("position").cast("long").alias("_order"),
        F.concat_ws(",", name, F.col("taxpayers").cast("string"), F.col("accrued_mln").cast("string"),
                    F.col("paid_mln").cast("string"), F.col("rate").cast("string")).alias("text"))
    write_text_file(reduce(DataFrame.unionByName, [head, body]), path, ["_order"])
