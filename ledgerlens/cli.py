"""Command line for the pipelines; the exit status reports success (0) or failure (1).

    python -m ledgerlens.cli wide-workbooks --data DIR --out DIR
    python -m ledgerlens.cli long-ledger --data DIR --out DIR [--format csv|parquet]
    python -m ledgerlens.cli land-workbooks --data INBOX --out TABLE [--kind ledger|balances]
    python -m ledgerlens.cli publish-workbooks --data INBOX --out DIR --districts TABLE --ledger NAME --balances NAME
    python -m ledgerlens.cli load-dimensions --data DOCUMENT --out DIR
    python -m ledgerlens.cli live --data PAYMENT_FOLDER --out DIR
    python -m ledgerlens.cli reports --data FACTS_TABLE --out DIR [--district D] [--month M] [--sector S] [--regime R]
"""

from __future__ import annotations

import argparse
import logging
import os
import signal
import sys
import threading

log = logging.getLogger("ledgerlens")


def _stop_on_signal():
    """An event set by Ctrl-C or SIGTERM, so running streams are stopped rather than cancelled."""
    stop = threading.Event()

    def request(signum, frame):
        stop.set()

    signal.signal(signal.SIGINT, request)
    signal.signal(signal.SIGTERM, request)
    return stop


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    parser.add_argument("job", choices=["wide-workbooks", "long-ledger", "land-workbooks", "publish-workbooks",
                                        "load-dimensions", "live", "reports"])
    parser.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; default: from the environment")
    parser.add_argument("--kind", default="ledger", choices=["ledger", "balances"],
                        help="land-workbooks: which workbook layout the folder holds")
    parser.add_argument("--ledger", action="append", default=[], metavar="NAME",
                        help="publish-workbooks: a ledger workbook that must be present (repeatable)")
    parser.add_argument("--balances", action="append", default=[], metavar="NAME",
                        help="publish-workbooks: a balance workbook that must be present (repeatable)")
    parser.add_argument("--districts", metavar="TABLE", help="publish-workbooks: the table of district names")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="extra Spark setting (repeatable)")
    for key in ("district", "month", "sector", "regime"):
        parser.add_argument(f"--{key}", default=None, help=f"reports: slice filter on {key}")
    parser.add_argument("--saved-map", default=None, metavar="PATH",
                        help="wide-workbooks, publish-workbooks: continue the id map of an earlier run (stable pseudonyms)")
    parser.add_argument("--map-key-env", default=None, metavar="NAME",
                        help="environment variable holding the key that encrypts raw ids in the saved map")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(message)s")

    from pyspark.sql import SparkSession

    from ledgerlens import schemas
    from ledgerlens.jobs import dashboard, dimensions, feed, long_ledger, wide_workbooks
    from ledgerlens.sources.files import write_table
    from ledgerlens.sources.workbooks import read_workbooks

    map_key = None
    if args.map_key_env:
        map_key = os.environ.get(args.map_key_env)
        if not map_key:
            log.error("environment variable %s holds no key", args.map_key_env)
            return 1
    builder = SparkSession.builder.appName(f"ledgerlens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for setting in args.conf:
        key, _, value = setting.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        if args.job == "wide-workbooks":
            summary = wide_workbooks.wide_workbook_etl(spark, args.data, out_dir=args.out, map_key=map_key,
                                                       saved_map=args.saved_map).first()
            log.info("run summary: %s", summary.asDict())
        elif args.job == "long-ledger":
            published = long_ledger.anonymize_long_ledger(spark, args.data, out_dir=args.out, fmt=args.format,
                                                          map_key=map_key)
            log.info("published rows per scope: %s",
                     {r["scope"]: r["count"] for r in published.groupBy("scope").count().collect()})
        elif args.job == "land-workbooks":
            schema = schemas.NAC_UPL_WIDE if args.kind == "ledger" else schemas.POCHTA_BALANCES
            written = write_table(read_workbooks(spark, args.data, schema), args.out, args.format).first()
            log.info("landed %d workbook lines (%d bytes) at %s", written.rows, written.bytes, args.out)
        elif args.job == "publish-workbooks":
            if not args.districts:
                raise ValueError("--districts names no table")
            wide_workbooks.publish_wide_workbooks(spark, args.data, args.ledger, args.balances,
                                                  spark.read.parquet(args.districts), args.out, map_key, args.saved_map)
            log.info("published ledger and balances in %s/published", args.out)
        elif args.job == "load-dimensions":
            loaded = dimensions.load_dimension_tables(spark, args.data, args.out)
            log.info("loaded rows per dimension: %s",
                     {r["dimension"]: r["count"] for r in loaded.groupBy("dimension").count().collect()})
        elif args.job == "reports":
            slicing = {k: getattr(args, k) for k in ("district", "month", "sector", "regime")}
            names = dashboard.publish_slice_reports(spark, args.data, args.out, args.format, **slicing)
            log.info("wrote %d reports to %s: %s", len(names), args.out, ", ".join(names))
        else:
            queries = feed.start_live_panels(spark, args.data, args.out, f"{args.out}/checkpoints")
            log.info("live panels running: %s", [q.name for q in queries])
            stop = _stop_on_signal()
            try:
                while not stop.is_set() and not spark.streams.awaitAnyTermination(5):
                    pass
            finally:
                if stop.is_set():
                    log.info("stopping; progress is kept in %s/checkpoints", args.out)
                for q in queries:
                    q.stop()
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
        return 0
    except Exception as err:
        log.error("%s failed: %s", args.job, err)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
