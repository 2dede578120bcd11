"""Command line: publish the dashboard products or run one job.

    python -m zonecast refresh --tables /data/tables --out /data/out [--arrivals-only] [--t "2026-07-13 18:25:00"]
    python -m zonecast run zone_hour_profile --tables /data/tables [--out /data/result] [--format parquet|json]
    python -m zonecast list

``--tables`` is a folder of ``<table>.parquet`` datasets or a catalog namespace.
Spark settings come from the usual ``spark-submit``/``SPARK_CONF`` mechanisms;
``--master`` is only needed outside ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from zonecast import queries
from zonecast.plans import arrivals as A
from zonecast.plans import refresh as R
from zonecast.session import build_session
from zonecast.sources import read_arrival_log, read_boundaries, read_hourly_facts, read_zone_dimension


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == queries.__name__)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="zonecast", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="build and publish the profile, boundary and arrival products")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--t", default=A.DEFAULT_T, help="as-of time of the arrival board (wall clock)")
    r.add_argument("--arrivals-only", action="store_true", help="rewrite only the arrival board")
    j = sub.add_parser("run", help="run one job")
    j.add_argument("job", choices=job_names())
    j.add_argument("--tables", required=True)
    j.add_argument("--out", default=None, help="write the result here instead of printing it")
    j.add_argument("--format", default="parquet", choices=["parquet", "json"])
    j.add_argument("--target", default=None, help="folder where an ingest or streaming job keeps its tables between runs")
    j.add_argument("--overwrite", action="store_true", help="replace an existing result folder")
    j.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = p.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(args.master)
    if args.command == "refresh":
        log = read_arrival_log(spark, args.tables, layout=True)
        if args.arrivals_only:
            report = R.arrivals_only_refresh(spark, log, args.out, t=args.t)
        else:
            report = R.full_refresh(spark, read_hourly_facts(spark, args.tables), read_zone_dimension(spark, args.tables),
                                    read_boundaries(spark, args.tables), log, args.out, t=args.t)
        for row in report.collect():
            print(f"{row['product']:9s} items={row['items']} detail={row['detail']} bytes={row['bytes']}")
        return 0
    lasting = {"target": args.target} if args.target else {}
    df = getattr(queries, args.job)(spark, args.tables, **lasting)
    if args.out:
        options = {"ignoreNullFields": "false"} if args.format == "json" else {}
        df.write.mode("overwrite" if args.overwrite else "errorifexists").format(args.format).options(**options).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
