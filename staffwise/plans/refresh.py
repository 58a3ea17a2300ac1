"""Scheduled jobs that run whole families of reports and checks.

The tables are first written without repeated deliveries, and placements joined to their applications,
once per run; all reports then read these copies. Each result gets a folder of its own, and all of them
are published together (`staffwise.sources.storage`), so readers find the previous run's results until
every new one is complete.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.model import DEFAULT_AS_OF
from staffwise.operators import delivery, pipeline, quality, recruiting, sales
from staffwise.sources import storage
from staffwise.sources.tables import Tables, prepared

# The report families and the reports in each, run with their default parameters.
FUNNEL_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "job_count_by_status": pipeline.job_count_by_status,
    "open_job_aging": pipeline.open_job_aging,
    "funnel_counts": pipeline.funnel_counts,
    "funnel_conversion": pipeline.funnel_conversion,
    "time_to_fill": pipeline.time_to_fill,
    "avg_time_to_fill": pipeline.avg_time_to_fill,
    "offer_acceptance_rate": pipeline.offer_acceptance_rate,
    "placement_status_counts": pipeline.placement_status_counts,
    "avg_placement_margin": pipeline.avg_placement_margin,
    "weekly_placement_trend": pipeline.weekly_placement_trend,
}
RECRUITING_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "candidates_by_source": recruiting.candidates_by_source,
    "source_conversion": recruiting.source_conversion,
    "source_skill_performance": recruiting.source_skill_performance,
    "interview_results": recruiting.interview_results,
    "interview_no_show_rate": recruiting.interview_no_show_rate,
    "interview_pass_rate": recruiting.interview_pass_rate,
    "offer_acceptance_by_skill": recruiting.offer_acceptance_by_skill,
    "rejection_reasons": recruiting.rejection_reasons,
    "time_to_first_interview": recruiting.time_to_first_interview,
    "time_to_offer": recruiting.time_to_offer,
    "drop_off_points": recruiting.drop_off_points,
    "candidates_in_funnel": recruiting.candidates_in_funnel,
}
SALES_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "jobs_opened_by_client": sales.jobs_opened_by_client,
    "open_jobs_by_client": sales.open_jobs_by_client,
    "fill_count_by_client": sales.fill_count_by_client,
    "fill_rate_by_client": sales.fill_rate_by_client,
    "active_billing_by_client": sales.active_billing_by_client,
    "avg_rates_by_client": sales.avg_rates_by_client,
    "margin_pct_by_client": sales.margin_pct_by_client,
    "stuck_jobs_by_client": sales.stuck_jobs_by_client,
    "time_to_fill_by_client": sales.time_to_fill_by_client,
    "job_type_mix_by_client": sales.job_type_mix_by_client,
    "bill_rate_by_job_title": sales.bill_rate_by_job_title,
}
DELIVERY_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "placements_by_status": pipeline.placements_by_status,
    "active_placements": delivery.active_placements,
    "active_placements_by_client": delivery.active_placements_by_client,
    "weekly_starts": delivery.weekly_starts,
    "weekly_ends": delivery.weekly_ends,
    "early_termination_rate": delivery.early_termination_rate,
    "early_termination_by_client": delivery.early_termination_by_client,
    "avg_days_active": delivery.avg_days_active,
    "margin_metrics": delivery.margin_metrics,
    "margin_by_client": delivery.margin_by_client,
    "active_margin_run_rate": delivery.active_margin_run_rate,
    "placements_by_job_type": delivery.placements_by_job_type,
}
KPI_REPORTS: dict[str, Callable[..., DataFrame]] = {
    **FUNNEL_REPORTS,
    **RECRUITING_REPORTS,
    **SALES_REPORTS,
    **DELIVERY_REPORTS,
}
# Reports that read the clock take the run's reference instant.
USES_AS_OF = {"open_job_aging", "stuck_jobs_by_client", "dq_stale_pending_interviews"}

# Checks whose findings are a returned count rather than a number of rows.
COUNT_CHECKS = {"dq_orphan_app_candidates": "orphan_app_candidates", "dq_orphan_app_jobs": "orphan_app_jobs"}


def _run(fn: Callable[..., DataFrame], name: str, t: Tables, as_of: datetime) -> DataFrame:
    return fn(t, as_of=as_of) if name in USES_AS_OF else fn(t)


def _write_all(reports: dict[str, Callable[..., DataFrame]], t: Tables, as_of: datetime, folder: str, parallel: int = 8) -> dict[str, int]:
    """Write each report to its folder and return its number of rows; `parallel` Spark jobs run at
    once, so small reports share the cluster instead of queueing behind each other."""

    def one(item: tuple[str, Callable[..., DataFrame]]) -> tuple[str, int]:
        name, fn = item
        return name, storage.write_counted(_run(fn, name, t, as_of), f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return dict(pool.map(one, reports.items()))


def refresh_kpi_reports(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Compute every funnel, recruiting, sales and delivery report over the tables under `root` and
    publish them under `output`; returns (report_name, row_count) per report.

    `storage.published(spark, output)` says where each report is. `output` defaults to a new folder
    under the cluster's shared checkpoint folder.
    """
    out = output or storage.run_folder(spark, "kpi_reports")
    with storage.work_folder(spark, "kpi_tables") as work, storage.publishing(spark, out, KPI_REPORTS) as folder:
        counts = _write_all(KPI_REPORTS, prepared(Tables.read(spark, root), work), as_of, folder)
    return spark.createDataFrame(sorted(counts.items()), "report_name string, row_count bigint")


def quality_check_summary(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Run every data-quality check, publish each one's findings and the summary under `output`, and
    return the summary: (check_name, findings) per check.

    findings is the number of rows a check returns; for the two orphan counts it is the count, and
    for unknown category values the total of their row counts.
    """
    out = output or storage.run_folder(spark, "quality_checks")
    names = [*quality.CHECKS, "summary"]
    with storage.work_folder(spark, "quality_tables") as work, storage.publishing(spark, out, names) as folder:
        counts = _write_all(quality.CHECKS, prepared(Tables.read(spark, root), work), as_of, folder)
        for name, column in {**COUNT_CHECKS, "dq_unknown_status_values": "row_count"}.items():
            counts[name] = spark.read.parquet(f"{folder}/{name}").agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]
        summary = spark.createDataFrame(sorted(counts.items()), "check_name string, findings bigint")
        summary.coalesce(1).write.parquet(f"{folder}/summary")
    return summary


def _sql_of(fn: Callable[..., DataFrame], name: str) -> str:
    import importlib

    return getattr(importlib.import_module(fn.__module__), f"{name.upper()}_SQL")


REFRESH_KPI_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({_sql_of(fn, name)})" for name, fn in KPI_REPORTS.items()
)


def _findings_sql(name: str, fn: Callable[..., DataFrame]) -> str:
    body = _sql_of(fn, name)
    if name in COUNT_CHECKS:
        return f"SELECT '{name}' AS check_name, CAST({COUNT_CHECKS[name]} AS BIGINT) AS findings FROM ({body})"
    if name == "dq_unknown_status_values":
        return f"SELECT '{name}' AS check_name, CAST(coalesce(sum(row_count), 0) AS BIGINT) AS findings FROM ({body})"
    return f"SELECT '{name}' AS check_name, count(*) AS findings FROM ({body})"


QUALITY_CHECK_SUMMARY_SQL = "\nUNION ALL\n".join(_findings_sql(name, fn) for name, fn in quality.CHECKS.items())
