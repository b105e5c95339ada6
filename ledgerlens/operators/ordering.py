"""Order-dependent operators without a single-partition global sort.

Spark has no implicit row order, so every "first" or "position" here is
defined by an explicit order key (a line number or a source position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sealing import seal, unseal
from ledgerlens.session import checkpoint

# monotonically_increasing_id() keeps the record number within a partition in
# its lower 33 bits and the partition index above them.
_RECORD_BITS = 33


def number_rows(df: DataFrame, order_cols, seq_col="seq", buckets=None, sealed=None, key=None, parts=None) -> DataFrame:
    """Add ``seq`` = 1..n, gap-free, in the order of ``order_cols`` (a unique key).

    A global ``row_number()`` would send every row to one task.  Instead the
    rows are range-partitioned on the key (``buckets`` ranges, by default
    ``spark.sql.shuffle.partitions`` before adaptive merging) and sorted
    inside each bucket; the position inside a bucket comes from
    ``monotonically_increasing_id``, and the bucket offsets from a per-bucket
    count (one row per bucket, broadcast).  The bucketed rows are written to
    the work area first, because range boundaries are re-sampled on every
    evaluation.  The numbering does not depend on the boundaries, so it is
    the same under any partitioning.  With a ``key`` the written rows hold
    column ``sealed`` encrypted.

    ``parts`` maps further columns to conditions.  Each numbers the rows that
    meet its condition among themselves, without moving them again, and is
    null elsewhere.
    """
    order_cols, parts = list(order_cols), parts or {}
    in_bucket = lambda position: position.bitwiseAND((1 << _RECORD_BITS) - 1)
    # Without a bucket count, adaptive execution may merge adjacent range
    # buckets into fewer tasks; merged buckets stay in key order.
    ranged = df.repartitionByRange(int(buckets), *order_cols) if buckets else df.repartitionByRange(*order_cols)
    positioned = (
        ranged
        .sortWithinPartitions(*order_cols)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_bucket", F.shiftright("_pos", _RECORD_BITS))
        .withColumn("_local", in_bucket(F.col("_pos")))
        .drop("_pos")
    )
    for part, condition in parts.items():
        # The part's rows come first in their bucket, so their positions have no gaps.
        outside = ~F.coalesce(condition, F.lit(False))
        positioned = (positioned.sortWithinPartitions(outside, *order_cols)
                      .withColumn(part, in_bucket(F.monotonically_increasing_id()))
                      .withColumn(part, F.when(~outside, F.col(part))))
    positioned = unseal(checkpoint(seal(positioned, sealed, key), "numbering"), sealed, key)
    locals_of = {seq_col: "_local", **{part: part for part in parts}}
    sizes = positioned.groupBy("_bucket").agg(*[F.count(local).alias(f"_size_{c}") for c, local in locals_of.items()])
    # One row per bucket: the running total is a tiny window.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", *[
        F.coalesce(F.sum(f"_size_{c}").over(before), F.lit(0)).alias(f"_offset_{c}") for c in locals_of])
    numbered = positioned.join(F.broadcast(offsets), "_bucket")
    for c, local in locals_of.items():
        numbered = numbered.withColumn(c, (F.col(f"_offset_{c}") + F.col(local) + 1).cast("long"))
    return numbered.drop("_bucket", "_local", *[f"_offset_{c}" for c in locals_of])


def first_by(order_col: str, *value_cols: str, alias="first") -> F.Column:
    """Aggregate: the values of the row with the smallest ``order_col``, nulls kept.

    ``order_col`` must be unique (a line number), so every value comes from
    the same row.  Each value is its own ``min_by``: numeric values keep
    fixed-width buffers and allow hash aggregation, and all are partial
    aggregates, combined map-side even for a hot group.  The result is a
    struct of ``_order`` and the values.
    """
    order = F.col(order_col)
    return F.struct(F.min(order).alias("_order"),
                    *[F.min_by(F.col(c), order).alias(c) for c in value_cols]).alias(alias)


def rank_rows(df: DataFrame, order, rank_col="rank") -> DataFrame:
    """Number already-aggregated rows 1..n by ``order`` (ties must be broken in it).

    Used only on report groups (districts, sectors, months, taxes), whose
    count is bounded by the dimension sizes, never on facts or ids.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_groups(grouped: DataFrame, measure: str, k=None, tie="first_line", rank_col="rank") -> DataFrame:
    """Groups by ``measure`` descending, ties to the group seen first, optionally cut at ``k``.

    With ``k`` the cut is a top-k (``TakeOrderedAndProject``): each task keeps
    its own k best rows, so only k rows per task reach the final sort.
    """
    order = [F.desc(measure), F.asc(tie)]
    kept = grouped.orderBy(*order).limit(k) if k is not None else grouped
    return rank_rows(kept, order, rank_col)


def first_page(groups: DataFrame, order_col: str, n: int, position_col="position") -> DataFrame:
    """The first ``n`` groups by ``order_col`` with their position, plus ``total`` groups before the cut.

    The page is a top-n (each task keeps its n first groups); the total is
    planned separately, and column pruning reduces it to counting the
    group keys.
    """
    total = groups.agg(F.count(F.lit(1)).alias("total"))
    top = rank_rows(groups.orderBy(order_col).limit(n), [order_col], position_col)
    return top.crossJoin(F.broadcast(total))
