"""The live plan panel after stops, restarts, copies and late payments."""

import os
from datetime import datetime, timezone
from decimal import Decimal as D

from ledgerlens.jobs import feed
from ledgerlens.plans import reference_sql
from ledgerlens.schemas import PAYMENTS
from ledgerlens.streaming.payments import payment_stream, run_until_caught_up
from ledgerlens.streaming.plan_progress import plan_progress, start_plan_progress
from tests.oracle import assert_same_rows


def test_progress_survives_restarts_copies_and_late_payments(spark, scratch_dir):
    def deliver(name, *rows):
        table = [(i, datetime(*paid, tzinfo=timezone.utc), datetime(*paid, tzinfo=timezone.utc), None, district, 46, D(amount))
                 for i, paid, district, amount in rows]
        (spark.createDataFrame(table, PAYMENTS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed"))
        run_until_caught_up(start_plan_progress(payment_stream(spark, f"{scratch_dir}/feed"), f"{scratch_dir}/panel",
                                                f"{scratch_dir}/checkpoints", trigger={"availableNow": True}))

    # Made-up plan and payments for the test.
    facts = spark.createDataFrame([(2601, 2026, 1, D(100)), (2601, 2026, 1, D(100)), (2602, 2026, 2, None), (2601, 2026, 13, D(9)),
                                   (2601, 2026, None, D(9))], "DISTRICT_CODE int, YEAR int, MONTH int, NAC decimal(18,2)")

    def panel():
        return {tuple(r)[:3]: tuple(r)[3:] for r in plan_progress(spark, f"{scratch_dir}/panel", facts).collect()}

    os.makedirs(f"{scratch_dir}/panel")
    assert panel() == {(2601, 2026, 1): (200, 0, 0.0), (2602, 2026, 2): (0, 0, 0.0)}
    deliver("first", (1, (2026, 1, 5), 2601, 50), (1, (2026, 1, 5), 2601, 50), (2, (2026, 1, 31, 20), 2602, 7))
    # 20:00 UTC on the last of January is February in local time.
    assert panel() == {(2601, 2026, 1): (200, 50, 25.0), (2602, 2026, 2): (0, 7, 0.0)}
    deliver("late", (1, (2026, 1, 5), 2601, 50), (3, (2026, 1, 2), 2601, 200), (4, (2026, 3, 1), 2603, 1))
    expected = {(2601, 2026, 1): (200, 250, 125.0), (2602, 2026, 2): (0, 7, 0.0), (2603, 2026, 3): (0, 1, 0.0)}
    assert panel() == expected
    deliver("copies only", (4, (2026, 3, 1), 2603, 1))
    assert panel() == expected


def test_progress_matches_sql(spark, odd_dir):
    assert_same_rows(feed.live_plan_progress(spark, odd_dir), odd_dir, reference_sql("live_plan_progress"))
