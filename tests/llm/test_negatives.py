"""Hard negatives against a comparison of every anchor with all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import negatives

COLUMNS = "vec_id long, label int, embedding array<float>, anchor_id string, score int"


def expected(rows):
    usable = {}
    for vec_id, label, vector, *_ in sorted((r for r in rows if None not in r[:3]), key=lambda r: r[:2]):
        if all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(vec_id, (label, [math.floor(256 * x) for x in vector]))
    found = []
    for anchor, (own, a) in usable.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, label) for i, (label, b) in usable.items() if i != anchor)
        for p, positive, _ in [r for r in scored if r[2] == own][:5]:
            near = [(i, -n) for n, i, label in scored if label != own and 80 * -p <= 100 * -n <= 100 * -p]
            found += [(anchor, positive, k, i, -p, n) for k, (i, n) in enumerate(near[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [negatives.BLOCK_ANCHORS, 7])
def test_negatives_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
    rng = random.Random(block)
    # Few different numbers, so that many scores are equal.
    rows = [(i, rng.choice([1, 2, 2, 3]), [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(4)]) for i in range(300)]
    rows += [(i, 2, [1.0, 1.0, 1.0, 1.0]) for i in range(300, 340)] + [(i, 3, [1.0, 1.0, 1.0, 1.0]) for i in range(340, 350)]
    rows += [(400, None, [1.0] * 4), (405, 1, None), (410, 1, [1.0, None, 0.0, 0.0]), (415, 1, [float("nan")] * 4),
             (420, 2, [float("inf"), 0.0, 0.0, 0.0]), (None, 1, [1.0] * 4), (425, 9, [1.0] * 4), (430, 1, []),
             (435, 2, [1.0, 1.0]), (440, 1, [-1.0] * 4)] + rows[:20] * 3
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS)
    found = negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_large_components_and_empty_table(spark):
    rows = [(i, i % 2, [1e6 + i, 5e5]) for i in range(12)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS)
    assert sorted(map(tuple, negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect())) == expected(rows)
    assert negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
