"""Daily refresh from the command line, for an outside scheduler.

    python -m marketframe --source /data/landing [--storage /data/warehouse]
                          [--run-id 4413] [--run-ts "2025-11-13 07:00:00"]

or ``spark-submit marketframe/__main__.py ...`` with the package on the
Python path of the cluster.

Prints the appended audit row as JSON and exits 1 when the attempt failed,
so the scheduler sees the failure; the previous tables stay current.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from marketframe import jobs
from marketframe.plans import refresh
from marketframe.session import build_session, storage_root
from marketframe.sources.tables import load_source


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="marketframe", description=__doc__.split("\n")[0])
    parser.add_argument("--source", required=True, help="folder holding the landed tables")
    parser.add_argument("--storage", help="warehouse folder (default: session storage root)")
    parser.add_argument("--run-id", type=int, help="default: one after the audit history")
    parser.add_argument("--run-ts", help="run time, 'YYYY-MM-DD HH:MM:SS' (default: now)")
    parser.add_argument("--days", type=int, default=365, help="lookback in calendar days")
    args = parser.parse_args(argv)

    spark = build_session("marketframe-refresh")
    root = args.storage or f"{storage_root(spark)}/warehouse"
    run_id = args.run_id or jobs.next_run_id(load_source(spark, args.source, "load_audit"))
    run_ts = (dt.datetime.fromisoformat(args.run_ts) if args.run_ts
              else dt.datetime.now().replace(microsecond=0))
    pipeline = jobs.Pipeline(spark, args.source)
    result = refresh.run_daily_refresh(spark, lambda: pipeline.feed, pipeline.instruments, root,
                                       run_id, run_ts, days=args.days)
    row = result.audit.first().asDict()
    print(json.dumps(row, default=str))
    return 0 if result.status == "SUCCESS" else 1


if __name__ == "__main__":
    sys.exit(main())
