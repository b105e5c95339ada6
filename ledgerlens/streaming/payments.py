"""Live panels from the payment feed.

Days are local calendar days: day windows on ``paid_at`` start at local
midnight (UTC+5 by default).  Late payments count in their own day.  Only the
daily totals have a lateness limit (default 72 hours after ``paid_at``), since
they keep state for every payment: a day's state is dropped once the watermark
passes the day's end.  Their deduplication keys include ``paid_at``, which
redelivered copies share, so that this state expires too.

Each aggregate runs in update mode, which emits the full current value of
every day a micro-batch changed.  These rows are appended as one batch that never
changes afterwards, and a panel shows the newest row of each day.  So a reader
sees whole micro-batches and never misses a day, and a replayed micro-batch only
repeats its values.  Progress lives in the checkpoint location, so a stopped job
resumes without losing or double-counting payments.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerlens import constants as K
from ledgerlens.schemas import PAYMENTS
from ledgerlens.streaming import batches

# The landed table: each payment and the local day it was paid.
LANDED = StructType([*PAYMENTS.fields, StructField("paid_day", DateType())])


def payment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The payment feed as a stream of the Parquet files landing in ``source`` (a folder or a path pattern)."""
    reader = spark.readStream.schema(PAYMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def day_window(ts="paid_at", offset_hours=K.LOCAL_UTC_OFFSET_HOURS):
    """One-day tumbling window starting at local midnight of a fixed UTC offset."""
    start = (24 - offset_hours) % 24
    return F.window(ts, "1 day", "1 day", f"{start} hours")


def local_day(window_col="w", offset_hours=K.LOCAL_UTC_OFFSET_HOURS):
    """The local calendar date of a day window (independent of the session time zone)."""
    seconds = F.unix_seconds(F.col(window_col).start) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def local_date_of(ts="paid_at", offset_hours=K.LOCAL_UTC_OFFSET_HOURS):
    """The local calendar date of a timestamp (batch use)."""
    seconds = F.unix_seconds(F.col(ts)) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def _watermarked(stream: DataFrame, lateness: str) -> DataFrame:
    return stream.withWatermark("paid_at", lateness)


def _newest_of_each_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(F.max_by(F.struct(*rows.columns), "first").alias("row")).select("row.*")


def _append_days(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batches.append(batch, path, batch.schema, merge=_newest_of_each_day)
    return write


def query_name(name: str, folder: str) -> str:
    """A readable query name, unique per output folder (active names must differ)."""
    return f"{name}-{zlib.crc32(folder.encode('utf-8')):08x}"


def _start(df: DataFrame, name: str, out: str, checkpoint: str, trigger: dict):
    return (df.writeStream.outputMode("update").queryName(query_name(name, out))
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .foreachBatch(_append_days(f"{out}/{name}"))
            .trigger(**trigger).start())


def current(spark: SparkSession, path: str, schema: str, days=None) -> DataFrame:
    """The current panel rows (of ``days`` only, when given), one per day."""
    columns = StructType.fromDDL(schema)
    panel = batches.read(spark, path, columns)
    if days is not None:
        panel = panel.where(F.col("day").isin(list(days)))
    return _newest_of_each_day(panel).select(*columns.fieldNames())


# --- live daily totals --------------------------------------------------------------

def start_daily_totals(stream: DataFrame, out: str, checkpoint: str, lateness=K.PAYMENT_LATENESS,
                       trigger=None, offset_hours=K.LOCAL_UTC_OFFSET_HOURS):
    """Start the two queries of the daily panel; returns their handles.

    Amount and payment count: copies removed by payment id, then summed per
    day.  Paying taxpayers: one state entry per (day, taxpayer), counted per
    day; the state is spread over the state-store partitions instead of
    holding a day's ids in one row.
    """
    trigger = trigger or {"processingTime": "3 seconds"}
    w = day_window("paid_at", offset_hours)
    amounts = (_watermarked(stream, lateness).dropDuplicates(["payment_id", "paid_at"])
               .groupBy(w.alias("w"))
               .agg(F.sum("amount").cast("decimal(38,2)").alias("amount"),
                    F.count(F.lit(1)).alias("payments"))
               .select(local_day("w", offset_hours).alias("day"), "amount", "payments"))
    payers = (_watermarked(stream, lateness).where(F.col("taxpayer_id").isNotNull())
              .select(w.alias("w"), "paid_at", "taxpayer_id")
              .dropDuplicates(["w", "taxpayer_id"])
              .groupBy("w").agg(F.count(F.lit(1)).alias("taxpayers"))
              .select(local_day("w", offset_hours).alias("day"), "taxpayers"))
    return [_start(amounts, "daily_amounts", out, checkpoint, trigger),
            _start(payers, "daily_payers", out, checkpoint, trigger)]


def daily_totals(spark: SparkSession, out: str, days=None) -> DataFrame:
    """Current panel: ``(day, amount, payments, taxpayers)``."""
    amounts = current(spark, f"{out}/daily_amounts", "day date, amount decimal(38,2), payments bigint", days)
    payers = current(spark, f"{out}/daily_payers", "day date, taxpayers bigint", days)
    return (amounts.join(payers, "day", "left")
            .select("day", "amount", F.col("payments").cast("long"),
                    F.coalesce("taxpayers", F.lit(0)).cast("long").alias("taxpayers")))


# --- last payment of each day -------------------------------------------------------

def start_last_payment(stream: DataFrame, out: str, checkpoint: str, trigger=None,
                       offset_hours=K.LOCAL_UTC_OFFSET_HOURS):
    """Latest payment of each day (ties on ``paid_at`` go to the larger id).

    State is one row per day, so payments count however late they arrive.
    """
    trigger = trigger or {"processingTime": "3 seconds"}
    last = (stream.groupBy(day_window("paid_at", offset_hours).alias("w"))
            .agg(F.max_by(F.struct("payment_id", "paid_at", "amount"),
                          F.struct("paid_at", "payment_id")).alias("p"))
            .select(local_day("w", offset_hours).alias("day"), "p.payment_id", "p.paid_at", "p.amount"))
    return [_start(last, "last_payment", out, checkpoint, trigger)]


def last_payment(spark: SparkSession, out: str, days=None) -> DataFrame:
    cur = current(spark, f"{out}/last_payment",
                 "day date, payment_id bigint, paid_at timestamp, amount decimal(18,2)", days)
    return cur.select("day", "payment_id", "paid_at", "amount",
                      (F.col("amount").cast("double") / F.lit(1000.0)).alias("amount_thousands"))


# --- approximate paying taxpayers ---------------------------------------------------

def start_approx_payers(stream: DataFrame, out: str, checkpoint: str, trigger=None,
                        offset_hours=K.LOCAL_UTC_OFFSET_HOURS, rsd=0.01):
    """HyperLogLog++ sketch per day: bounded state, repeats and copies never raise it.

    Payments count however late they arrive.
    """
    trigger = trigger or {"processingTime": "3 seconds"}
    approx = (stream.groupBy(day_window("paid_at", offset_hours).alias("w"))
              .agg(F.approx_count_distinct("taxpayer_id", rsd).alias("taxpayers"))
              .select(local_day("w", offset_hours).alias("day"), "taxpayers"))
    return [_start(approx, "approx_payers", out, checkpoint, trigger)]


def approx_payers(spark: SparkSession, out: str, days=None) -> DataFrame:
    return current(spark, f"{out}/approx_payers", "day date, taxpayers bigint", days)


# --- landing ------------------------------------------------------------------------

def land_batch(table: str, offset_hours: int):
    """Append a micro-batch's new payments; a replay finds them landed and adds none."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("paid_day", local_date_of("paid_at", offset_hours)).persist()
        try:
            days = [r.paid_day for r in batch.select("paid_day").distinct().collect()]
            # A copy has the payment's own paid_at, so only those days' partitions can hold it.
            same_days = F.col("paid_day").isin([day for day in days if day is not None])
            if None in days:
                same_days = same_days | F.col("paid_day").isNull()
            # The few ids of the batch go to the landed payments, not the other way round.
            known = (batches.read(spark, table, LANDED).where(same_days).select("payment_id")
                     .join(batch.select("payment_id"), "payment_id", "left_semi"))
            fresh = batch.dropDuplicates(["payment_id"]).join(known, "payment_id", "left_anti")
            batches.append(fresh, table, LANDED, partition_by=["paid_day"])
        finally:
            batch.unpersist()
    return write


def start_landing(stream: DataFrame, table: str, checkpoint: str, trigger=None,
                  offset_hours=K.LOCAL_UTC_OFFSET_HOURS):
    """Land each payment once in the Parquet table at ``table``, however late it arrives.

    Copies are found in the table itself, by payment id among the payments of
    the same days, so no state has to expire and a batch that is replayed after
    a stop, or a whole feed that is read again, lands nothing twice.
    """
    trigger = trigger or {"processingTime": "3 seconds"}
    return [(stream.writeStream.queryName(query_name("land_payments", table))
             .option("checkpointLocation", f"{checkpoint}/land_payments")
             .foreachBatch(land_batch(table, offset_hours)).trigger(**trigger).start())]


def landed(spark: SparkSession, table: str) -> DataFrame:
    """Every landed payment, once."""
    return batches.read(spark, table, LANDED).select(*PAYMENTS.fieldNames())


def run_until_caught_up(queries) -> None:
    """Wait for queries started with an ``availableNow`` trigger; raise their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def batch_daily_totals(payments: DataFrame, offset_hours=K.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """The daily panel computed in one batch over a complete payment table."""
    unique = payments.dropDuplicates(["payment_id"])
    return unique.groupBy(local_date_of("paid_at", offset_hours).alias("day")).agg(
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("taxpayer_id").alias("taxpayers"))
