"""Counting people per group for several groupings at once.

``count_distinct`` over grouping sets copies every row once for each grouping and shuffles the copies with all
other aggregates.  Here each person's groups are collected first, so the copies never leave their task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_people(df: DataFrame, person: str, keys, groupings: dict, alias="taxpayers") -> DataFrame:
    """``(grouping, *keys, taxpayers)``: how many different ``person`` values each group of each grouping has.

    ``groupings`` maps a name to the keys that it groups by; the others are null.  Groups without anyone are
    left out.  A person's groups are bounded by the codes in ``keys``, also for an id that many rows share.
    """
    seen = df.where(F.col(person).isNotNull()).groupBy(person).agg(F.collect_set(F.struct(*keys)).alias("seen"))
    types = {k: df.schema[k].dataType for k in keys}

    def groups_of(name, cols):
        return F.array_distinct(F.transform("seen", lambda s: F.struct(
            F.lit(name).alias("grouping"), *[(s[k] if k in cols else F.lit(None).cast(types[k])).alias(k) for k in keys])))

    groups = F.flatten(F.array(*[groups_of(name, cols) for name, cols in groupings.items()]))
    return seen.select(F.inline(groups)).groupBy("grouping", *keys).agg(F.count(F.lit(1)).alias(alias))
