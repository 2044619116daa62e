"""Run one report over a data folder and save it as a table.

    python -m bandwise <report> <data_dir> [--table NAME] [--format parquet]
    python -m bandwise <report> <data_dir> --explain
    python -m bandwise --list

``<report>`` is the name of any ``*_job`` function in ``bandwise.plans``
without the suffix, e.g. ``goal_segment_report``.  On a cluster, ship the
package with ``--py-files`` and submit this file with ``spark-submit``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import bandwise.plans
from bandwise.session import build_session
from bandwise.sources.sinks import table_overwrite


def available_reports() -> dict:
    reports = {}
    for info in pkgutil.iter_modules(bandwise.plans.__path__):
        module = importlib.import_module(f"bandwise.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                reports[name.removesuffix("_job")] = fn
    return reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m bandwise", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--table", help="catalog table to replace with the result (default: the report name)")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument("--explain", action="store_true",
                        help="print the report's formatted physical plan instead of saving it")
    args = parser.parse_args(argv)
    reports = available_reports()
    if args.list or not args.report:
        print("\n".join(sorted(reports)))
        return
    if args.report not in reports or not args.data_dir:
        parser.error(f"unknown report {args.report!r} or missing data folder; see --list")
    spark = build_session(master=args.master, app_name=f"bandwise-{args.report}")
    report = reports[args.report](spark, args.data_dir)
    if args.explain:
        report.explain(mode="formatted")
        return
    table_overwrite(report, args.table or args.report, args.format)


if __name__ == "__main__":
    main()
