"""Which months' charges are still open when payments settle the oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ratios import money_sum
from ledgerlens.schemas import TOTAL


def open_charges(ledger: DataFrame) -> DataFrame:
    """``(JSHSHIR, NA2_CODE, MONTH, charged, open)`` for every month of an account that is not fully paid.

    An account is a taxpayer's tax.  Whatever it has paid in any month, and what months were corrected below zero,
    settles its charges from the earliest month on.  Rows without an id or outside months 1 to 12 are left out.
    """
    # At most twelve rows of an account reach the windows, however many lines it has.
    months = (ledger.where(F.col("JSHSHIR").isNotNull() & F.col("MONTH").between(1, 12)).groupBy("JSHSHIR", "NA2_CODE", "MONTH")
              .agg(money_sum("NAC").alias("net"), money_sum("UPL").alias("paid")))
    account, none = Window.partitionBy("JSHSHIR", "NA2_CODE"), F.lit(0).cast(TOTAL)
    charged = F.greatest("net", none)
    credit = F.greatest(F.sum(F.col("paid") + charged - F.col("net")).over(account), none)
    due = F.sum("charged").over(account.orderBy("MONTH"))
    left = F.least(F.col("charged"), F.col("due") - F.col("credit")).cast(TOTAL)
    return (months.withColumns({"charged": charged, "credit": credit}).withColumn("due", due)
            .select("JSHSHIR", "NA2_CODE", "MONTH", F.col("charged").cast(TOTAL).alias("charged"), left.alias("open"))
            .where(F.col("open") > 0))
