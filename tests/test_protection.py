"""Protected totals: withheld amounts can't be solved for, and nothing is withheld needlessly."""

import random
from decimal import Decimal

import numpy as np

from ledgerlens.plans.protection import edges_without_cycle, protected_totals, publishable


def rows_of(items):
    """Each item as the cells that it adds up."""
    cells = [(r, c) for r, c in items if r is not None and c is not None]
    return {(r, c): np.array([float((r in (None, x)) and (c in (None, y))) for x, y in cells]) for r, c in items}


def follows(target, published):
    """Whether an item is a sum and difference of published ones: adding it does not raise their rank."""
    known = np.array([*published, np.zeros_like(target)])
    return np.linalg.matrix_rank(np.vstack([known, target])) == np.linalg.matrix_rank(known)


def check(small, published):
    amounts = rows_of(small)
    public = [amounts[i] for i in published]
    hidden = [i for i, is_small in small.items() if is_small]
    assert not published & set(hidden)
    assert not any(follows(amounts[i], public) for i in hidden)
    for item in small.keys() - published - set(hidden):
        assert any(follows(amounts[i], [*public, amounts[item]]) for i in hidden), item


def test_nothing_small_follows_and_nothing_is_withheld_needlessly():
    rng = random.Random(4)
    for _ in range(120):
        cells = {(r, c) for r in range(rng.randint(1, 5)) for c in range(rng.randint(1, 5)) if rng.random() < 0.7} or {(0, 0)}
        items = [*cells, *{(r, None) for r, _ in cells}, *{(None, c) for _, c in cells}, (None, None)]
        rng.shuffle(items)
        small = {i: rng.random() < 0.25 for i in items}
        check(small, publishable([(*i, small[i]) for i in items]))


def test_edges_without_cycle():
    assert edges_without_cycle([(1, 2), (2, 3), (3, 1), (3, 4), (5, 6)]) == {(3, 4), (5, 6)}
    assert edges_without_cycle([]) == set()


def test_ledger_with_small_groups(spark):
    # Made-up taxpayers of three districts and taxes; some groups have fewer than five.
    rng = random.Random(9)
    sizes = {(2601, 46): 9, (2601, 51): 2, (2601, 100): 12, (2602, 46): 30, (2602, 51): 7, (2602, 100): 6, (2603, 46): 5}
    rows = [(f"{d}{t}{i}", 1 + m, d, t, Decimal(rng.randint(1, 99)), None) for m in range(2) for (d, t), n in sizes.items()
            for i in range(n) for _ in range(2)]
    rows += [(None, 1, 2603, 51, Decimal(5), None), ("x", None, 2601, 46, Decimal(5), None), ("x", 1, None, 46, Decimal(5), None)]
    ledger = spark.createDataFrame(rows, "JSHSHIR string, MONTH int, NS11_CODE int, NA2_CODE int, NAC decimal(18,2), UPL decimal(18,2)")
    found = protected_totals(ledger).collect()
    for month in (1, 2):
        own = {(r.NS11_CODE, r.NA2_CODE): r for r in found if r.MONTH == month}
        kept = [r for r in rows if r[1] == month and r[2] is not None]
        people = {i: len({r[0] for r in kept if i[0] in (None, r[2]) and i[1] in (None, r[3])} - {None}) for i in own}
        assert len(own) == len({(r[2], r[3]) for r in kept} | {(r[2], None) for r in kept} | {(None, r[3]) for r in kept}) + 1
        check({i: n < 5 for i, n in people.items()}, {i for i, r in own.items() if r.published})
        for (d, t), r in own.items():
            total = sum(x[4] for x in kept if d in (None, x[2]) and t in (None, x[3]))
            assert (r.accrued, r.paid) == ((total, 0) if r.published else (None, None))
    assert protected_totals(ledger.limit(0)).count() == 0
