"""Payment-feed jobs: the ``payments`` table of a data folder read as a stream.

Each job runs its streaming queries until the available files are
processed (``availableNow``) and returns the resulting panel.  In
production the same ``start_*`` functions run with a processing-time
trigger (default every 3 seconds).
"""

from __future__ import annotations

from ledgerlens.plans import accounts
from ledgerlens.session import run_folder
from ledgerlens.sources.tables import load
from ledgerlens.streaming import payments as live
from ledgerlens.streaming.plan_progress import plan_progress, start_plan_progress

_ONCE = {"availableNow": True}


def _feed(spark, data_dir):
    # A pattern matches the table both as one file and as a folder of part files.
    return live.payment_stream(spark, f"{data_dir}/{{payments}}.parquet")


def live_daily_totals(spark, data_dir):
    out = run_folder(spark, "live-daily")
    live.run_until_caught_up(live.start_daily_totals(_feed(spark, data_dir), f"{out}/panel",
                                                     f"{out}/checkpoints", trigger=_ONCE))
    return live.daily_totals(spark, f"{out}/panel")


def live_last_payment(spark, data_dir):
    out = run_folder(spark, "live-last")
    live.run_until_caught_up(live.start_last_payment(_feed(spark, data_dir), f"{out}/panel",
                                                     f"{out}/checkpoints", trigger=_ONCE))
    return live.last_payment(spark, f"{out}/panel")


def approx_live_daily_taxpayers(spark, data_dir):
    out = run_folder(spark, "live-approx")
    live.run_until_caught_up(live.start_approx_payers(_feed(spark, data_dir), f"{out}/panel",
                                                      f"{out}/checkpoints", trigger=_ONCE))
    return live.approx_payers(spark, f"{out}/panel")


def land_payments(spark, data_dir):
    out = run_folder(spark, "landing")
    live.run_until_caught_up(live.start_landing(_feed(spark, data_dir), f"{out}/payments",
                                                f"{out}/checkpoints", trigger=_ONCE))
    return live.landed(spark, f"{out}/payments")


def live_plan_progress(spark, data_dir):
    """How much of each district's monthly plan the feed has collected."""
    out = run_folder(spark, "plan-progress")
    live.run_until_caught_up(start_plan_progress(_feed(spark, data_dir), f"{out}/panel", f"{out}/checkpoints", trigger=_ONCE))
    return plan_progress(spark, f"{out}/panel", load(spark, data_dir, "dash_facts"))


def district_daily_payments(spark, data_dir):
    """Daily collections per district from the landed feed."""
    from ledgerlens.plans.payments import district_daily_payments as report
    return report(land_payments(spark, data_dir))


def start_live_panels(spark, source, out, checkpoints, every="3 seconds"):
    """Start every live panel and the landing job over a folder receiving payment files.

    Returns the running queries; panels refresh every ``every``.  Read the
    panels with ``streaming.payments.daily_totals``, ``last_payment`` and
    ``approx_payers`` on ``out``; landed payments are under ``out/payments``.
    """
    trigger = {"processingTime": every}
    stream = live.payment_stream(spark, source)
    return (live.start_daily_totals(stream, f"{out}/panel", checkpoints, trigger=trigger)
            + live.start_last_payment(stream, f"{out}/panel", checkpoints, trigger=trigger)
            + live.start_approx_payers(stream, f"{out}/panel", checkpoints, trigger=trigger)
            + live.start_landing(stream, f"{out}/payments", checkpoints, trigger=trigger))


def reconcile_payments(spark, data_dir):
    """Paid per taxpayer and month in the payment feed against the published table."""
    return accounts.reconcile_payments(load(spark, data_dir, "dash_facts"), load(spark, data_dir, "payments"))
