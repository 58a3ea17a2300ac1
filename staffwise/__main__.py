"""Command-line runner for scheduled jobs: `spark-submit -m staffwise <command> ...` or
`python -m staffwise <command> ...`.

Commands:
  report NAME --root R [--output O]      one report or check; prints it, or writes Parquet to O
  refresh --root R [--output O]          every KPI report, each published to its own folder
  quality --root R [--output O]          every data-quality check and the findings summary
  validate --source S --target T         validated load: write T only when no constraint fails
  reconcile --root R [--target T]        make placement status agree with end dates
  cascade-delete --root R [--target T]   delete matching jobs/candidates and everything under them
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from staffwise.model import DEFAULT_AS_OF
from staffwise.operators import constraints, estimates, quality, recruiting, sales, scorecards, upkeep
from staffwise.plans import refresh


def _reports() -> dict:
    """Every read-only report and check by name."""
    return {
        **refresh.KPI_REPORTS,
        **quality.CHECKS,
        "client_scorecard": scorecards.client_scorecard,
        "skill_scorecard": scorecards.skill_scorecard,
        "job_activity_summary": scorecards.job_activity_summary,
        "weekly_activity_trend": scorecards.weekly_activity_trend,
        "kpi_snapshot": scorecards.kpi_snapshot,
        "client_funnel_counts": sales.client_funnel_counts,
        "interview_pass_rate_by_type": recruiting.interview_pass_rate_by_type,
        "not_null_violations": constraints.not_null_violations,
        "primary_key_violations": constraints.primary_key_violations,
        "unique_violations": constraints.unique_violations,
        "check_violations": constraints.check_violations,
        "foreign_key_violations": constraints.foreign_key_violations,
        "approx_distinct_applicants_by_client": estimates.approx_distinct_applicants_by_client,
        "approx_median_fill_days_by_client": estimates.approx_median_fill_days_by_client,
        "table_row_counts": upkeep.table_row_counts,
    }


def _instant(text: str) -> datetime:
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staffwise", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=sorted(_reports()))
    rep.add_argument("--root", required=True)
    rep.add_argument("--output")
    for name in ("refresh", "quality"):
        p = sub.add_parser(name)
        p.add_argument("--root", required=True)
        p.add_argument("--output")
        p.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())
    val = sub.add_parser("validate")
    val.add_argument("--source", required=True)
    val.add_argument("--target", required=True)
    rec = sub.add_parser("reconcile")
    rec.add_argument("--root", required=True)
    rec.add_argument("--target")
    cas = sub.add_parser("cascade-delete")
    cas.add_argument("--root", required=True)
    cas.add_argument("--target")
    cas.add_argument("--jobs-where", default=upkeep.DEFAULT_DOOMED_JOBS)
    cas.add_argument("--candidates-where")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"staffwise-{args.command}").getOrCreate()
    if args.command == "report":
        df = _reports()[args.name](spark, args.root)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(50, truncate=False)
    elif args.command == "refresh":
        refresh.refresh_kpi_reports(spark, args.root, _instant(args.as_of), args.output).show(100, truncate=False)
    elif args.command == "quality":
        refresh.quality_check_summary(spark, args.root, _instant(args.as_of), args.output).show(100, truncate=False)
    elif args.command == "validate":
        upkeep.validated_load(spark, args.source, args.target).show(100, truncate=False)
    elif args.command == "reconcile":
        print(upkeep.reconcile_placement_status(spark, args.root, args.target).count(), "placements written")
    elif args.command == "cascade-delete":
        upkeep.cascade_delete(spark, args.root, args.target, args.candidates_where, args.jobs_where).show(truncate=False)


if __name__ == "__main__":
    main()
