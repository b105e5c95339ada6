"""Payment-feed streams: final panels equal batch answers, restarts, late data, copies."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import feed
from ledgerlens.plans import reference_sql
from ledgerlens.schemas import PAYMENTS
from ledgerlens.streaming import payments as live
from tests.oracle import assert_same_rows

ONCE = {"availableNow": True}


@pytest.mark.parametrize("name", ["live_daily_totals", "live_last_payment", "land_payments",
                                  "district_daily_payments"])
def test_feed_job_matches_sql(spark, mid_dir, name):
    assert_same_rows(getattr(feed, name)(spark, mid_dir), mid_dir, reference_sql(name))


@pytest.mark.parametrize("name", ["live_daily_totals", "live_last_payment", "land_payments",
                                  "district_daily_payments"])
def test_feed_job_matches_sql_on_dirty_rows(spark, odd_dir, name):
    assert_same_rows(getattr(feed, name)(spark, odd_dir), odd_dir, reference_sql(name))


def test_approx_payers_within_bound(spark, mid_dir):
    approx = {r.day: r.taxpayers for r in feed.approx_live_daily_taxpayers(spark, mid_dir).collect()}
    exact = {r.day: r.taxpayers for r in
             live.batch_daily_totals(spark.read.parquet(mid_dir + "/payments.parquet")).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(2 if n < 40 else 0, math.ceil(0.05 * n)), (day, n, approx[day])


def _split_feed(spark, data_dir, folder, parts):
    """Write the feed as ``parts`` files in arrival order, one folder per part."""
    pay = spark.read.parquet(data_dir + "/payments.parquet")
    ranked = pay.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "payment_id")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return pay, paths


def test_restart_resumes_without_double_counting(spark, mid_dir, scratch_dir):
    pay, parts = _split_feed(spark, mid_dir, os.path.join(scratch_dir, "staged"), 4)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(scratch_dir, "panel"), os.path.join(scratch_dir, "ck")
    table = os.path.join(scratch_dir, "landed")
    for i, path in enumerate(parts):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(inbox, f"{i:03d}-{f}"))
        # A fresh stream each time: the job stops and resumes from its checkpoint.
        stream = live.payment_stream(spark, inbox, max_files_per_trigger=1)
        live.run_until_caught_up(live.start_daily_totals(stream, out, ck, trigger=ONCE)
                                 + live.start_last_payment(stream, out, ck, trigger=ONCE)
                                 + live.start_approx_payers(stream, out, ck, trigger=ONCE))
        live.run_until_caught_up(live.start_landing(stream, table, ck, trigger=ONCE))
    got = live.daily_totals(spark, out)
    want = live.batch_daily_totals(pay)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    last = {r.day: r.payment_id for r in live.last_payment(spark, out).collect()}
    day = F.date_from_unix_date(F.floor((F.unix_seconds("paid_at") + 18000) / 86400).cast("int"))
    latest = (pay.withColumn("day", day).groupBy("day")
              .agg(F.max_by("payment_id", F.struct("paid_at", "payment_id")).alias("pid")).collect())
    assert last == {r.day: r.pid for r in latest}
    exact = {r.day: r.taxpayers for r in want.collect()}
    for r in live.approx_payers(spark, out).collect():
        n = exact[r.day]
        assert abs(r.taxpayers - n) <= max(2 if n < 40 else 0, math.ceil(0.05 * n))
    landed = live.landed(spark, table)
    assert landed.count() == pay.select("payment_id").distinct().count()
    assert landed.groupBy("payment_id").count().where("count > 1").count() == 0


def _events(spark, rows):
    # Made-up payments for the test: (day, hour, taxpayer) in UTC, local offset 0.
    recs = []
    for i, (day, hour, who) in enumerate(rows):
        ts = dt.datetime(2026, 1, day, hour, 0, 0)
        recs.append((1000 + len(recs) + i * 0, ts, ts, who, 2601, 100, Decimal("1.00")))
    return spark.createDataFrame(recs, PAYMENTS)


def test_late_payments_follow_the_watermark(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    out, ck = os.path.join(scratch_dir, "panel"), os.path.join(scratch_dir, "ck")
    batches = [
        [(1, 10, "T1"), (1, 11, "T1"), (1, 12, "T2")],
        [(1, 20, "T1"), (1, 9, "T3"), (2, 5, "T1")],
        [(1, 23, "T9"), (2, 6, "T2")],
    ]
    expected = [{dt.date(2026, 1, 1): 2}, {dt.date(2026, 1, 1): 3, dt.date(2026, 1, 2): 1},
                {dt.date(2026, 1, 1): 3, dt.date(2026, 1, 2): 2}]
    next_id = 0
    for n, rows in enumerate(batches):
        df = _events(spark, rows).withColumn("payment_id", F.col("payment_id") + next_id)
        next_id += 100
        df.coalesce(1).write.parquet(os.path.join(inbox, f"b{n}"))
        stream = spark.readStream.schema(PAYMENTS).option("recursiveFileLookup", "true").parquet(inbox)
        live.run_until_caught_up(live.start_daily_totals(stream, out, ck, lateness="1 hour",
                                                         trigger=ONCE, offset_hours=0))
        got = {r.day: r.taxpayers for r in live.daily_totals(spark, out).collect()}
        assert got == expected[n]


def test_live_panels_on_a_processing_time_trigger(spark, mid_dir, scratch_dir):
    inbox = os.path.join(scratch_dir, "feed")
    pay = spark.read.parquet(mid_dir + "/payments.parquet")
    pay.coalesce(2).write.parquet(inbox)
    out = os.path.join(scratch_dir, "live")
    queries = feed.start_live_panels(spark, inbox, out, os.path.join(out, "checkpoints"), every="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    got = live.daily_totals(spark, f"{out}/panel")
    want = live.batch_daily_totals(pay)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert live.last_payment(spark, f"{out}/panel").count() == want.count()
    assert live.landed(spark, f"{out}/payments").count() == pay.select("payment_id").distinct().count()


def test_late_and_redelivered_payments_land_once(spark, scratch_dir):
    # Made-up payments; the second file brings one that is ten days late and a copy of an earlier one.
    inbox, table, ck = (os.path.join(scratch_dir, name) for name in ("inbox", "landed", "ck"))
    first = _events(spark, [(12, 10, "T1"), (12, 11, "T2")])
    late = _events(spark, [(2, 9, "T3")]).withColumn("payment_id", F.col("payment_id") + 100)
    for n, rows in enumerate((first, late.unionByName(first.limit(1)), first)):
        rows.coalesce(1).write.parquet(os.path.join(inbox, f"b{n}"))
        stream = spark.readStream.schema(PAYMENTS).option("recursiveFileLookup", "true").parquet(inbox)
        live.run_until_caught_up(live.start_landing(stream, table, ck, trigger=ONCE))
        live.run_until_caught_up(live.start_last_payment(stream, f"{scratch_dir}/panel", ck, trigger=ONCE, offset_hours=0))
    assert sorted(r.payment_id for r in live.landed(spark, table).collect()) == [1000, 1001, 1100]
    days = {r.day: r.payment_id for r in live.last_payment(spark, f"{scratch_dir}/panel").collect()}
    assert days == {dt.date(2026, 1, 2): 1100, dt.date(2026, 1, 12): 1001}


def test_feed_table_may_be_a_folder(spark, small_dir, scratch_dir):
    pay = spark.read.parquet(small_dir + "/payments.parquet")
    pay.repartition(3).write.parquet(scratch_dir + "/payments.parquet")
    assert feed.land_payments(spark, scratch_dir).count() == pay.select("payment_id").distinct().count() > 0


def test_state_of_closed_days_is_dropped(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    out, ck = os.path.join(scratch_dir, "panel"), os.path.join(scratch_dir, "ck")
    state_rows = []
    for day in range(1, 7):
        # Made-up payments: three taxpayers paying at noon of each day.
        _events(spark, [(day, 12, f"T{i}") for i in range(3)]).withColumn(
            "payment_id", F.col("payment_id") + day * 100).coalesce(1).write.parquet(os.path.join(inbox, f"d{day}"))
        stream = spark.readStream.schema(PAYMENTS).option("recursiveFileLookup", "true").parquet(inbox)
        queries = live.start_daily_totals(stream, out, ck, lateness="1 hour", trigger=ONCE, offset_hours=0)
        live.run_until_caught_up(queries)
        state_rows.append(sum(op["numRowsTotal"] for q in queries
                              for op in q.recentProgress[-1]["stateOperators"]))
    got = {r.day: (r.payments, r.taxpayers) for r in live.daily_totals(spark, out).collect()}
    assert got == {dt.date(2026, 1, d): (3, 3) for d in range(1, 7)}
    # Six days were seen, but only the open day's rows stay in state.
    assert state_rows[0] > 0 and all(n == state_rows[0] for n in state_rows), state_rows


def test_local_days_do_not_depend_on_the_session_time_zone(spark, mid_dir):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(feed.live_daily_totals(spark, mid_dir), mid_dir, reference_sql("live_daily_totals"))
        assert_same_rows(feed.district_daily_payments(spark, mid_dir), mid_dir,
                         reference_sql("district_daily_payments"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
