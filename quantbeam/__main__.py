"""Command line: run the refresh chain or one job.

  python -m quantbeam refresh LANDING_DIR LAKE_DIR [--stage all|backfill|silver|gold] [--resource all|price|...]
  python -m quantbeam job NAME LANDING_DIR [--out PATH]
  python -m quantbeam list
"""

from __future__ import annotations

import argparse
import inspect

from quantbeam.plans import jobs, refresh
from quantbeam.session import build_session
from quantbeam.sources.tables import Landing


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="quantbeam")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="backfill, silver refresh and gold publish")
    r.add_argument("landing")
    r.add_argument("lake")
    r.add_argument("--stage", default="all", choices=["all", "backfill", "silver", "gold"])
    r.add_argument("--resource", default="all")
    j = sub.add_parser("job", help="run one job and show or write its result")
    j.add_argument("name", choices=job_names())
    j.add_argument("landing")
    j.add_argument("--out", help="write the result as Parquet here instead of showing it")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session()
    if args.command == "refresh":
        landing, lake = Landing(spark, args.landing), refresh.Lake(args.lake.rstrip("/"))
        if args.stage in ("all", "backfill"):
            refresh.landing_backfill(landing, lake).show()
        if args.stage in ("all", "silver"):
            refresh.silver_refresh(landing, lake, args.resource).show()
        if args.stage in ("all", "gold"):
            refresh.gold_publish(landing, lake).show(20, False)
        return
    df = getattr(jobs, args.name)(spark, args.landing)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, False)


if __name__ == "__main__":
    main()
