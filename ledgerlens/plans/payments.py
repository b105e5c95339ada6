"""Batch reports over the landed payment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.streaming.payments import local_date_of


def district_daily_payments(landed: DataFrame, offset_hours=K.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Amount and number of payments per local day and district code.

    Redelivered copies are removed by payment id first (they are identical),
    so the report is the same on the raw feed and on the landed table.
    """
    unique = landed.dropDuplicates(["payment_id"])
    return unique.groupBy(local_date_of("paid_at", offset_hours).alias("day"), "district_code").agg(
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("taxpayer_id").alias("taxpayers"))
