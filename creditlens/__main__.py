"""Command line: run one report job over a data folder and write its result.

    spark-submit --py-files creditlens.zip creditlens/__main__.py usage.overall_metrics \\
        --data s3://bucket/usage --out s3://bucket/reports/overall_metrics --format parquet

The job is named ``<module>.<function>`` after :mod:`creditlens.plans` (for example
``activity.sort_activity`` or ``maintenance.upsert_daily_reports``); ``--param key=value`` passes
keyword arguments such as ``n=20`` or ``as_of=2026-03-01``.

Incremental runs over a landing folder (schedule them as often as files arrive):

    python -m creditlens ingest --landing L --target T --checkpoint C [--landing-format csv]
    python -m creditlens aggregate:user_totals --landing L --state S --checkpoint C
"""

from __future__ import annotations

import argparse
import importlib
import json

from creditlens.session import build_session
from creditlens.sources.export import export_report


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="creditlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function> under creditlens.plans, ingest or aggregate:<kind>")
    parser.add_argument("--data", help="data folder holding the report tables")
    parser.add_argument("--out", help="folder the result replaces")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, ...)")
    parser.add_argument("--param", action="append", default=[], help="key=value job argument")
    parser.add_argument("--landing", help="landing folder of delivered files (incremental runs)")
    parser.add_argument("--landing-format", default="lines", help="lines (Parquet line tables) or csv")
    parser.add_argument("--target", help="report table the ingest appends to")
    parser.add_argument("--state", help="state folder of a running aggregate")
    parser.add_argument("--checkpoint", help="stream checkpoint folder")
    args = parser.parse_args(argv)
    if args.job == "ingest" or args.job.startswith("aggregate:"):
        _incremental(parser, args)
        return
    if not args.data or not args.out:
        parser.error("--data and --out are required for report jobs")
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"creditlens.plans.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"creditlens {args.job}")
    export_report(job(spark, args.data, **{k: _value(v) for k, v in params.items()}), args.out, args.format)


def _incremental(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    from creditlens.streaming import aggregates, ingest

    if not args.landing or not args.checkpoint:
        parser.error("--landing and --checkpoint are required for incremental runs")
    spark = build_session(f"creditlens {args.job}")
    if args.job == "ingest":
        if not args.target:
            parser.error("--target is required for ingest")
        ingest.incremental_ingest(spark, args.landing, args.target, args.checkpoint, fmt=args.landing_format)
    else:
        if not args.state:
            parser.error("--state is required for aggregates")
        aggregates.run_aggregate(spark, args.job.split(":", 1)[1], args.landing, args.state, args.checkpoint,
                                 fmt=args.landing_format)


if __name__ == "__main__":
    main()
