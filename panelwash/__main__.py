"""Command line: list the jobs, or run one over a table folder.

    python -m panelwash list
    python -m panelwash run NAME SOURCE_DIR OUTPUT_DIR

``run`` reads the tables of SOURCE_DIR, runs job NAME and writes its result as
Parquet to OUTPUT_DIR, which must not exist yet. The session comes from
``SparkSession.builder.getOrCreate()``, so ``spark-submit`` options apply.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Callable

JOB_MODULES = (
    "panelwash.plans.panel",
    "panelwash.plans.panel_quality",
    "panelwash.plans.panel_trends",
    "panelwash.plans.panel_studies",
    "panelwash.plans.forecast",
    "panelwash.plans.refresh",
    "panelwash.plans.revisions",
    "panelwash.plans.views",
    "panelwash.plans.sales",
    "panelwash.plans.sales_reports",
    "panelwash.plans.price_index",
    "panelwash.plans.price_model",
    "panelwash.plans.assessments",
    "panelwash.plans.sale_matching",
    "panelwash.plans.entities",
    "panelwash.plans.ingest",
    "panelwash.streaming.panel_stream",
    "panelwash.streaming.ingest_stream",
)


def jobs() -> dict[str, Callable]:
    """Every ``run_<name>(spark, source_dir)`` runner, by name."""
    found = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return dict(sorted(found.items()))


def summary(name: str, runner: Callable) -> str:
    """First docstring line of the runner, or of the transform it runs."""
    module = importlib.import_module(runner.__module__)
    for candidate in (runner, getattr(module, name, None)):
        doc = (getattr(candidate, "__doc__", None) or "").strip()
        if doc:
            return doc.splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelwash")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("name")
    run.add_argument("source_dir")
    run.add_argument("output_dir")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, runner in available.items():
            text = summary(name, runner)
            print(f"{name}: {text}" if text else name)
        return 0
    if args.name not in available:
        print(f"unknown job {args.name!r}; see 'python -m panelwash list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"panelwash-{args.name}").getOrCreate()
    result = available[args.name](spark, args.source_dir)
    result.write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
