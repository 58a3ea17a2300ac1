"""Plans stay on the JVM: no Python evaluation and no cartesian products in any report or check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staffwise.operators import anomalies, constraints, cubes, estimates, forecast, history, journeys, quality, sales, scorecards, sync
from staffwise.plans.refresh import KPI_REPORTS
from staffwise.sources.tables import Tables

REPORTS = {
    **KPI_REPORTS,
    **quality.CHECKS,
    "client_scorecard": scorecards.client_scorecard,
    "skill_scorecard": scorecards.skill_scorecard,
    "job_activity_summary": scorecards.job_activity_summary,
    "weekly_activity_trend": scorecards.weekly_activity_trend,
    "kpi_snapshot": scorecards.kpi_snapshot,
    "client_funnel_counts": sales.client_funnel_counts,
    "not_null_violations": constraints.not_null_violations,
    "primary_key_violations": constraints.primary_key_violations,
    "unique_violations": constraints.unique_violations,
    "check_violations": constraints.check_violations,
    "foreign_key_violations": constraints.foreign_key_violations,
    "pipeline_forecast": forecast.pipeline_forecast,
    "stage_as_of": history.stage_as_of,
    "journey_paths": history.journey_paths,
    "overlapping_placements": anomalies.overlapping_placements,
    "rate_outliers": anomalies.rate_outliers,
    "placement_cube": cubes.placement_cube,
    "approx_distinct_applicants_by_client": estimates.approx_distinct_applicants_by_client,
    "approx_median_fill_days_by_client": estimates.approx_median_fill_days_by_client,
}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_has_no_python_or_cartesian_steps(spark, root, name):
    df = REPORTS[name](spark, f"{root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for step in FORBIDDEN:
        assert step not in plan, f"{name}: {step}"


def test_deduplication_and_join_share_one_shuffle_per_side(spark, root):
    from staffwise.plans.facts import placements_with_job

    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        df = placements_with_job(Tables.read(spark, f"{root}/sf0.001"), "start_date")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_narrow_rows_stay_in_all_shuffle_partitions(spark):
    from staffwise.plans.facts import unique_rows

    rows = unique_rows(spark.range(1000).withColumnRenamed("id", "application_id"), "application_id")
    used = rows.select(F.spark_partition_id().alias("partition")).distinct().count()
    assert used == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_application_facts_join_each_outcome_once(spark, root, tmp_path):
    facts = journeys.facts_per_application(Tables.read(spark, f"{root}/sf0.001"), str(tmp_path))
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"{column}#") > 0 for column in ("scheduled_at", "offered_at", "start_date")] == [True] * 3
    scans = [line for line in plan.splitlines() if "Relation [" in line]
    assert sum("interview_id#" in line for line in scans) == sum("placement_id#" in line for line in scans) == 1


def test_missing_references_are_looked_up_in_all_shuffle_partitions(spark, root):
    found = constraints.foreign_key_violations(Tables.read(spark, f"{root}/sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") >= 5, plan


@pytest.mark.parametrize("check, shuffles", [(constraints.primary_key_violations, 6), (constraints.unique_violations, 2)])
def test_repeated_keys_are_counted_in_all_shuffle_partitions(spark, root, check, shuffles):
    plan = check(Tables.read(spark, f"{root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == plan.count("Exchange hashpartitioning") == shuffles, plan


def test_application_facts_carry_job_texts_through_one_shuffle(spark, root, tmp_path):
    facts = journeys.facts_per_application(Tables.read(spark, f"{root}/sf0.001"), str(tmp_path))
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [application_id#") >= 2, plan


def test_sync_sorts_whole_rows_once_a_side(spark, root):
    stored = Tables.read(spark, f"{root}/sf0.001").applications
    plan = sync.compared(stored, stored.where("application_id > 10"), "applications")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [application_id#") == 2, plan
