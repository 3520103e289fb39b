"""Command line: run a report, the end-to-end mart build or the staging job.

    python -m martlet list
    python -m martlet report monthly_kpi_cards --root /data/marketplace [--out /tmp/kpis --format csv]
    python -m martlet build --root /data/marketplace --out /warehouse/marketplace
    python -m martlet stage --root /data/marketplace --out /staging [--mode append] [--buckets 64]
"""

from __future__ import annotations

import argparse
import inspect

from martlet.plans import jobs, reports
from martlet.session import build_session

HELPERS = {"fact_orders_of", "fact_items_of", "default_category", "load_all_raw", "load_tables"}


def report_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if name.startswith("_") or name in HELPERS or fn.__module__ != reports.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martlet", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--root", required=True, help="folder of raw tables")
    rep.add_argument("--out", help="write the result here instead of printing it")
    rep.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    rep.add_argument("--rows", type=int, default=50, help="rows to print")
    bld = sub.add_parser("build", help="audit, build, gate and write the marts")
    bld.add_argument("--root", required=True)
    bld.add_argument("--out", required=True)
    stg = sub.add_parser("stage", help="stage the raw tables")
    stg.add_argument("--root", required=True)
    stg.add_argument("--out", required=True)
    stg.add_argument("--mode", default="replace", choices=["replace", "append", "fail"])
    stg.add_argument("--buckets", type=int, default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return
    spark = build_session(args.master)
    if args.command == "report":
        df = getattr(reports, args.name)(spark, args.root)
        if args.out:
            df.write.mode("overwrite").format(args.format).option("header", True).save(args.out)
        else:
            df.show(args.rows, truncate=False)
    elif args.command == "build":
        jobs.load_audit_build_marts(spark, args.root, args.out).show(truncate=False)
    elif args.command == "stage":
        jobs.stage_raw_tables(spark, args.root, args.out, args.mode, args.buckets).show(
            truncate=False)


if __name__ == "__main__":
    main()
