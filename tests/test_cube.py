"""Any slice is answered from the stored cube as from the facts."""

import itertools
import random

from pyspark.sql import functions as F

from ledgerlens.jobs.dashboard import dashboard_cube
from ledgerlens.plans import cube as cube_plans
from ledgerlens.plans.cube import choice_figures
from ledgerlens.plans.dashboard import kpis


def test_cube_answers_slices_as_the_facts_do(spark, odd_dir, scratch_dir):
    facts = spark.read.parquet(f"{odd_dir}/dash_facts.parquet")
    cube = dashboard_cube(spark, odd_dir, scratch_dir)
    assert "JSHSHIR_ANON" not in cube.columns
    values = {"district": [None, "", "nowhere"], "month": [None, "3", 13], "sector": [None], "regime": [None]}
    for name, column in (("district", "DISTRICT_NAME"), ("sector", "SECTOR_NAME"), ("regime", "REGIME_NAME")):
        values[name] += [r[0] for r in facts.select(column).where(f"{column} <> ''").distinct().orderBy(column).limit(2).collect()]
    choices = [dict(zip(values, c)) for c in itertools.product(*values.values())]
    for slicing in [{}, *random.Random(2).sample(choices, 12)]:
        expected = kpis(facts, **slicing).first()
        if slicing.get("month") == 13:  # not a calendar month, so no choice of the dashboard
            expected = kpis(facts.limit(0)).first()
        assert choice_figures(cube, **slicing).first() == expected, slicing


def test_cube_counts_each_taxpayer_once_for_a_choice_without_copying_them_first(spark):
    # Made-up rows: a shared id in many groups, repeated rows, and rows without an id, names or a calendar month.
    rows = [("hot", f"D{d}", m, f"S{d % 2}", None if m == 1 else "R") for d in range(3) for m in range(1, 15)]
    rows += [("a", "D1", 1, "S1", "R"), ("a", "D1", 1, "S1", "R"), ("a", "D2", None, "", "R"), (None, "D9", 3, "S9", "R"), (None, None, None, None, None)]
    facts = spark.createDataFrame(rows, "JSHSHIR_ANON string, DISTRICT_NAME string, MONTH int, SECTOR_NAME string, REGIME_NAME string")
    facts = facts.withColumns({c: F.lit(1).cast("decimal(18,2)") for c in ("NAC", "UPL")})
    cube = cube_plans.dashboard_cube(facts)
    expected = {}
    for taxpayer, *values in rows:
        valid = [v not in (None, "") and (i != 1 or v <= 12) for i, v in enumerate(values)]
        for chosen in itertools.product((False, True), repeat=4):
            if all(ok for ok, is_set in zip(valid, chosen) if is_set):
                choice = tuple(v if is_set else None for v, is_set in zip(values, chosen))
                expected.setdefault(choice, set()).update({taxpayer} - {None})
    got = [(tuple(r)[:4], r.taxpayers) for r in cube.collect()]
    assert len(got) == len(expected) and dict(got) == {choice: len(taxpayers) for choice, taxpayers in expected.items()}
    copied = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert copied and not any("JSHSHIR_ANON" in line for line in copied)


def test_cube_of_no_facts_is_empty(spark, odd_dir):
    assert cube_plans.dashboard_cube(spark.read.parquet(f"{odd_dir}/dash_facts.parquet").limit(0)).count() == 0
