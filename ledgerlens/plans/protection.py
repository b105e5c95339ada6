"""Publishing a table with its totals so that no small group can be worked out.

Withholding a small cell is not enough: its row's total less the other cells
gives it away.  The cells of a month and their totals are the edges between
its districts and its taxes, with one more node on each side for the totals.
At every node the amounts add up to the total, so a withheld amount follows from the published
ones exactly if its edge lies on no cycle of withheld edges.  Items are
therefore published one by one, the most useful first, as long as every small
one keeps such a cycle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import constants as K
from ledgerlens.functions.ratios import money_sum
from ledgerlens.operators.distinct_people import count_people
from ledgerlens.schemas import TOTAL


def edges_without_cycle(edges) -> set:
    """The edges (a, b) of a graph that lie on no cycle; no two join the same nodes."""
    links = {}
    for a, b in edges:
        links.setdefault(a, []).append(b)
        links.setdefault(b, []).append(a)
    edges, order, found = set(edges), {}, set()
    for root in links:
        if root in order:
            continue
        order[root] = lowest = len(order)
        reach = {root: lowest}
        path = [(root, None, iter(links[root]))]
        while path:
            node, came_from, rest = path[-1]
            onward = next(rest, None)
            if onward is None:
                path.pop()
                if came_from is not None:
                    reach[came_from] = min(reach[came_from], reach[node])
                    if reach[node] > order[came_from]:
                        found.add((node, came_from) if (node, came_from) in edges else (came_from, node))
            elif onward not in order:
                order[onward] = reach[onward] = len(order)
                path.append((onward, node, iter(links[onward])))
            elif onward != came_from:
                reach[node] = min(reach[node], order[onward])
    return found


def publishable(items) -> set:
    """Which of ``items`` to publish: (row, column, small), in the order in which they are wanted.

    A row or column of None is a total; cells that are not among the items are known to be empty.  The result
    can't be added to without exposing a small item.
    """
    edges = {(row, column): (("row", row), ("column", column)) for row, column, _ in items}
    small = {edges[row, column] for row, column, is_small in items if is_small}
    withheld, published = set(edges.values()), set()
    for row, column, is_small in items:
        edge = edges[row, column]
        if not is_small and not small & edges_without_cycle(withheld - {edge}):
            withheld.remove(edge)
            published.add((row, column))
    return published


def protected_totals(ledger: DataFrame, k=K.DEFAULT_K) -> DataFrame:
    """Monthly amounts per district and tax with all totals: (MONTH, NS11_CODE, NA2_CODE, published, accrued, paid).

    A null district or tax is a total.  Items with fewer than ``k`` taxpayers are withheld, and so are as many
    others as it takes to hide them: their amounts are null.  Rows without month or district take no part.
    """
    keys = ["MONTH", "NS11_CODE", "NA2_CODE"]
    groupings = {"cell": keys, "district": keys[:2], "tax": keys[::2], "month": keys[:1]}
    rows = ledger.dropna(subset=keys)
    people = count_people(rows, "JSHSHIR", keys, groupings).drop("grouping")
    sums = rows.groupingSets([[F.col(c) for c in cols] for cols in groupings.values()], *keys).agg(
        money_sum("NAC").cast(TOTAL).alias("accrued"), money_sum("UPL").cast(TOTAL).alias("paid"))
    # Both have one row for each item, whatever the size of the ledger; in the keys only totals are null.
    same = [sums[c].eqNullSafe(people[c]) for c in keys]
    items = sums.join(people, same, "left").select(
        *[sums[c] for c in keys], F.coalesce("taxpayers", F.lit(0)).alias("taxpayers"), "accrued", "paid")

    def decide(table: pa.Table) -> pa.Table:
        rows = table.select(["NS11_CODE", "NA2_CODE", "taxpayers"]).to_pylist()
        # Totals are wanted most, then large groups.
        wanted = sorted((-sum(code is None for code in (r["NS11_CODE"], r["NA2_CODE"])), -r["taxpayers"],
                         r["NS11_CODE"] or 0, r["NA2_CODE"] or 0, i) for i, r in enumerate(rows))
        public = publishable([(rows[i]["NS11_CODE"], rows[i]["NA2_CODE"], rows[i]["taxpayers"] < k) for *_, i in wanted])
        return table.append_column("published", pa.array([(r["NS11_CODE"], r["NA2_CODE"]) in public for r in rows]))

    # A month has at most one item for each pair of codes, whatever the size of the ledger.
    decided = items.groupBy("MONTH").applyInArrow(
        decide, "MONTH int, NS11_CODE int, NA2_CODE int, taxpayers long, accrued decimal(38,2), paid decimal(38,2), published boolean")
    return decided.select(*keys, "published", *[F.when(F.col("published"), F.col(c)).alias(c) for c in ("accrued", "paid")])
