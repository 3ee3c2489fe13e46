"""Command line: run a job or any named query, e.g. under ``spark-submit``.

    python -m carelens query fraud_reports.fraud_by_category --tables DIR --out DIR
    python -m carelens readmission-analysis --export CSV --out DIR
    python -m carelens fraud-cost-report --tables DIR --out DIR
    python -m carelens release-gate --tables DIR --out DIR

``query`` writes the result to a new Parquet folder. The last two exit with status 1 when any requirement fails, so a scheduler can gate on it.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from carelens.plans import jobs, requirement_reports
from carelens.session import build_session
from carelens.sources import sinks


def _query(name: str):
    module, _, func = name.rpartition(".")
    if not module:
        raise SystemExit("name a query as <module>.<function>, e.g. fraud_reports.fraud_by_category")
    return getattr(importlib.import_module(f"carelens.plans.{module}"), func)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carelens")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one named query and write it as Parquet")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    r = sub.add_parser("readmission-analysis", help="the readmission analysis job")
    r.add_argument("--export", required=True, help="admissions CSV export")
    r.add_argument("--out", required=True)
    f = sub.add_parser("fraud-cost-report", help="the fraud and cost report job")
    f.add_argument("--tables", required=True)
    f.add_argument("--out", required=True)
    g = sub.add_parser("release-gate", help="the production acceptance checks")
    g.add_argument("--tables", required=True)
    g.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"carelens-{args.command}")
    if args.command == "query":
        sinks.write_parquet(_query(args.name)(spark, args.tables), args.out)
        return 0
    if args.command == "readmission-analysis":
        jobs.readmission_analysis_job(spark, args.export, args.out)
        return 0
    if args.command == "release-gate":
        return 1 if requirement_reports.run_release_gate(spark, args.tables, args.out).where("not passed").head(1) else 0
    summary = jobs.run_fraud_cost_report(spark, args.tables, args.out).first()
    print(f"fraud and cost report: {'PASS' if summary.all_passed else 'FAIL'}")
    return 0 if summary.all_passed else 1


if __name__ == "__main__":
    sys.exit(main())
