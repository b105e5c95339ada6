"""Live progress against the plan: what each district's month has collected so far.

Every micro-batch lands its new payments and stores what they add to each
district and month.  The panel adds these few rows up, so reading it never scans
the payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerlens import constants as K
from ledgerlens.functions.ratios import money_sum, ratio_or_zero
from ledgerlens.schemas import TOTAL
from ledgerlens.streaming import batches
from ledgerlens.streaming.payments import LANDED, land_batch, query_name

_KEYS = ("district_code", "year", "month")
_COLLECTED = StructType([StructField(key, IntegerType()) for key in _KEYS] + [StructField("collected", TOTAL)])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEYS).agg(money_sum("collected").alias("collected"))


def start_plan_progress(stream: DataFrame, out: str, checkpoint: str, trigger=None, offset_hours=K.LOCAL_UTC_OFFSET_HOURS):
    """Start the panel's query; payments count once, in the local month they were paid, however late they arrive."""
    land = land_batch(f"{out}/payments", offset_hours)

    def write(batch: DataFrame, batch_id: int) -> None:
        land(batch, batch_id)
        spark, landed, collected = batch.sparkSession, f"{out}/payments", f"{out}/collected"
        # Usually the batch just landed; after a stop also one that had landed but was not added up.
        for number in range(batches.batch_count(spark, collected), batches.batch_count(spark, landed)):
            added = batches.read(spark, landed, LANDED, [(1, number)]).select(
                "district_code", F.year("paid_day").alias("year"), F.month("paid_day").alias("month"),
                F.col("amount").alias("collected"))
            batches.append(_summed(added), collected, _COLLECTED, merge=_summed)

    return [(stream.writeStream.queryName(query_name("plan_progress", out))
             .option("checkpointLocation", f"{checkpoint}/plan_progress")
             .foreachBatch(write).trigger(**(trigger or {"processingTime": "3 seconds"})).start())]


def plan_progress(spark: SparkSession, out: str, facts: DataFrame) -> DataFrame:
    """``(district_code, year, month, plan, collected, rate)`` for every month of the plan or the feed.

    The plan is what ``facts`` accrues; the rate is 0 without a plan and not capped at 100.
    """
    plan = (facts.where(F.col("MONTH").between(1, 12))
            .groupBy(F.col("DISTRICT_CODE").alias("district_code"), F.col("YEAR").alias("year"), F.col("MONTH").alias("month"))
            .agg(money_sum("NAC").alias("plan")))
    collected = _summed(batches.read(spark, f"{out}/collected", _COLLECTED))
    both = plan.join(collected, list(_KEYS), "full").select(
        *_KEYS, *[F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c) for c in ("plan", "collected")])
    return both.withColumn("rate", ratio_or_zero("collected", "plan", 100.0))
