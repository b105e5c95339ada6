"""Tables that grow by one small batch at a time and stay quick to find and to read.

Each batch is a folder that appears in one step and never changes.  Every 16 of
them are also written together as one larger folder, 16 of those again, and so
on, so that a million batches are read from a few dozen folders with files of
ordinary size.  A reader takes the largest folders first: it sees whole batches
only, none twice, and keeps what it found however many batches follow.

One writer appends to a table at a time.  Folders that a larger one has replaced
are not removed, as someone may still be reading them; a retention job may drop
them once they are older than the longest query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerlens.sources.staging import is_published, published_together

# How many batches a folder can hold.  At one batch every 3 seconds the largest spans about two days.
SIZES = (1, 16, 256, 4_096, 65_536)


def _folder(table: str, size: int, first: int) -> str:
    return f"{table}/batches={size}/first={first}"


def folders(spark: SparkSession, table: str) -> list[tuple[int, int]]:
    """The fewest folders that hold every batch once: (number of batches, first batch), in order."""
    found, end = [], 0
    for size in reversed(SIZES):
        while is_published(spark, _folder(table, size, end)):
            found.append((size, end))
            end += size
    return found


def batch_count(spark: SparkSession, table: str) -> int:
    return sum(size for size, _ in folders(spark, table))


def read(spark: SparkSession, table: str, schema: StructType, chosen: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """The rows of every batch (or of ``chosen`` folders), with ``first``: a later batch has a larger or equal one."""
    chosen = folders(spark, table) if chosen is None else chosen
    schema = StructType(list(schema.fields)).add("first", LongType())
    if not chosen:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", table)
            .parquet(*[_folder(table, *folder) for folder in chosen]).select(*schema.fieldNames()))


def append(rows: DataFrame, table: str, schema: StructType, partition_by: Sequence[str] = (),
           merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Add ``rows`` as the next batch.

    ``merge`` may shorten the rows of several batches where they are written
    together; it also gets their ``first``.  Merging that a stop cut short is done
    by the next call.
    """
    spark = rows.sparkSession

    def publish(rows: DataFrame, size: int, first: int) -> None:
        with published_together(spark, _folder(table, size, first)) as aside:
            # Files of ordinary size: small partitions are joined, and a day with most of the rows is split.
            (rows.select(*schema.fieldNames()).hint("rebalance", *[F.col(c) for c in partition_by])
             .write.partitionBy(*partition_by).parquet(aside))

    end = batch_count(spark, table)
    for smaller, size in zip(SIZES, SIZES[1:]):
        if end == 0 or end % size:
            break
        if not is_published(spark, _folder(table, size, end - size)):
            parts = [(smaller, first) for first in range(end - size, end, smaller)]
            publish(merge(read(spark, table, schema, parts)), size, end - size)
    publish(rows, 1, end)
