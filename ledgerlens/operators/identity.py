"""Pseudonym maps: numbering raw taxpayer ids and replacing them in tables.

A map is a distributed table ``(raw_id, seq, taxpayer_id)``; it grows with the
number of taxpayers, so it is never collected and never given a broadcast
hint (Spark broadcasts it only while its measured size is under the
broadcast threshold).  With a ``key``, tables that numbering writes on the way
hold the raw ids encrypted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.ids import pseudonym
from ledgerlens.operators.ordering import number_rows


def id_universe(*tables: DataFrame, id_col="JSHSHIR") -> DataFrame:
    """Distinct non-null raw ids across tables, compared as exact strings."""
    ids = [t.select(F.col(id_col).cast("string").alias("raw_id")) for t in tables]
    return reduce(DataFrame.unionByName, ids).where(F.col("raw_id").isNotNull()).distinct()


def _finish_map(numbered: DataFrame, prefix, width) -> DataFrame:
    return numbered.select("raw_id", "seq", pseudonym("seq", prefix, width).alias("taxpayer_id"))


def id_map_sorted(*tables: DataFrame, id_col="JSHSHIR", prefix=K.PSEUDONYM_PREFIX,
                  width=K.PSEUDONYM_WIDTH, key=None) -> DataFrame:
    """Number all distinct raw ids in ascending code-point order, from 1, gap-free."""
    return _finish_map(number_rows(id_universe(*tables, id_col=id_col), ["raw_id"], sealed="raw_id", key=key), prefix, width)


def number_sorted(universe: DataFrame, start_after=None, prefix=K.PSEUDONYM_PREFIX, width=K.PSEUDONYM_WIDTH) -> DataFrame:
    """Number distinct ids in code-point order, after the ``max_seq`` of a one-row frame if given."""
    numbered = number_rows(universe, ["raw_id"])
    if start_after is not None:
        numbered = (numbered.crossJoin(F.broadcast(start_after))
                    .withColumn("seq", F.col("seq") + F.coalesce(F.col("max_seq"), F.lit(0))).drop("max_seq"))
    return _finish_map(numbered, prefix, width)


_POSITION = ("part", "source_file", "source_row")


def first_appearances(sequenced: DataFrame) -> DataFrame:
    """One row per raw id with the position of its first appearance.

    ``sequenced`` has ``raw_id`` and the order columns ``part`` (which table
    comes first), ``source_file`` and ``source_row``.  The first appearance is
    their least combination, a partial aggregate: it is combined map-side even
    for an id that fills a third of the input.
    """
    return (sequenced.where(F.col("raw_id").isNotNull())
            .groupBy("raw_id").agg(F.min(F.struct(*_POSITION)).alias("position"))
            .select("raw_id", "position.*"))


def number_first_seen(firsts: DataFrame, start_after=None, prefix=K.PSEUDONYM_PREFIX,
                      width=K.PSEUDONYM_WIDTH, key=None) -> DataFrame:
    """Number ids by first appearance; ``start_after`` is a one-row frame of ``max_seq``."""
    numbered = number_rows(firsts, _POSITION, sealed="raw_id", key=key)
    if start_after is not None:
        numbered = (numbered.crossJoin(F.broadcast(start_after))
                    .withColumn("seq", F.col("seq") + F.coalesce(F.col("max_seq"), F.lit(0)))
                    .drop("max_seq"))
    return _finish_map(numbered, prefix, width)


def id_map_first_seen(sequenced: DataFrame, prefix=K.PSEUDONYM_PREFIX,
                      width=K.PSEUDONYM_WIDTH, key=None) -> DataFrame:
    """Number distinct ids by first appearance in (part, source_file, source_row) order."""
    return number_first_seen(first_appearances(sequenced), prefix=prefix, width=width, key=key)


def extend_id_map(saved: DataFrame, sequenced: DataFrame, prefix=K.PSEUDONYM_PREFIX,
                  width=K.PSEUDONYM_WIDTH, key=None) -> DataFrame:
    """Entries for ids of ``sequenced`` missing from ``saved``, numbered after its maximum.

    Returns only the new entries: existing ones never change, and running it
    again with the same extract yields nothing.
    """
    fresh = first_appearances(sequenced).join(saved.select("raw_id"), "raw_id", "left_anti")
    top = saved.agg(F.max("seq").alias("max_seq"))
    return number_first_seen(fresh, start_after=top, prefix=prefix, width=width, key=key)


def pseudonymize(df: DataFrame, id_map: DataFrame, id_col="JSHSHIR", raw_col=None) -> DataFrame:
    """Replace the raw id by its pseudonym in place, keeping every row.

    ``raw_col`` is the expression giving the raw id string (default: the id
    column itself).  The map grows with the data, so this is a shuffled left
    join; adaptive execution splits the partition of a hot id (one
    placeholder id may hold a large share of all rows).
    """
    raw = raw_col if raw_col is not None else F.col(id_col).cast("string")
    keyed = df.withColumn("_raw_id", raw)
    mapping = id_map.select(F.col("raw_id").alias("_raw_id"), F.col("taxpayer_id").alias("_pseudonym"))
    joined = keyed.join(mapping, "_raw_id", "left")
    cols = [F.col("_pseudonym").alias(id_col) if c == id_col else F.col(f"`{c}`") for c in df.columns]
    return joined.select(*cols)
