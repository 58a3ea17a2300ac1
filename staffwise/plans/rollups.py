"""Per-job and per-client totals of attributed placements, shared by the sales and delivery reports.

Each report reads a few of these columns; Catalyst prunes the aggregates a report does not use, so
sharing the plan costs nothing. All sums are exact decimals, so means taken from them later are
exact too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.measures import count_where, days_between, margin, margin_pct
from staffwise.plans.facts import jobs_of, placements_with_job
from staffwise.sources.tables import Tables



def is_active():
    """Status exactly 'active'."""
    return F.col("status") == "active"


def has_ended():
    """An end date is set, whatever the status."""
    return F.col("end_date").isNotNull()


# Columns summed from per-job to per-client totals.
TOTALS = [
    "placements",
    "active_placements",
    "active_bill_sum",
    "active_bill_n",
    "active_margin_sum",
    "active_margin_n",
    "bill_sum",
    "bill_n",
    "pay_sum",
    "pay_n",
    "margin_sum",
    "margin_n",
    "pct_sum",
    "pct_n",
    "ended",
    "early_terms",
    "start_days",
]


def placement_totals_per_job(t: Tables, early_days: int = 30) -> DataFrame:
    """job_id -> totals over its distinct placements (attribution to a job still to be checked).

    Grouping by job_id first is where the hot job is absorbed: partial aggregation collapses its
    placements before any shuffle on job_id.
    """
    p = placements_with_job(t, "status", "start_date", "end_date", "bill_rate", "pay_rate")
    m = margin()
    active_bill = F.when(is_active(), F.col("bill_rate"))
    active_margin = F.when(is_active(), m)
    return p.groupBy("job_id").agg(
        F.count("*").alias("placements"),
        count_where(is_active()).alias("active_placements"),
        F.sum(active_bill).alias("active_bill_sum"),
        F.count(active_bill).alias("active_bill_n"),
        F.sum(active_margin).alias("active_margin_sum"),
        F.count(active_margin).alias("active_margin_n"),
        F.sum("bill_rate").alias("bill_sum"),
        F.count("bill_rate").alias("bill_n"),
        F.sum("pay_rate").alias("pay_sum"),
        F.count("pay_rate").alias("pay_n"),
        F.sum(m).alias("margin_sum"),
        F.count(m).alias("margin_n"),
        F.sum(margin_pct()).alias("pct_sum"),
        F.count(margin_pct()).alias("pct_n"),
        count_where(has_ended()).alias("ended"),
        count_where(has_ended() & (days_between("end_date", "start_date") <= early_days)).alias("early_terms"),
        F.sum(F.unix_date("start_date").cast("long")).alias("start_days"),
    )


def placement_totals_per_client(t: Tables, early_days: int = 30) -> DataFrame:
    """client_name -> totals over its attributed placements; clients with none are absent."""
    per_job = placement_totals_per_job(t, early_days).join(jobs_of(t, "client_name"), "job_id")
    return per_job.groupBy("client_name").agg(*[F.sum(c).alias(c) for c in TOTALS])


def jobs_with_totals_per_client(t: Tables, early_days: int = 30) -> DataFrame:
    """Every stored client with its job counts and placement totals (0 / NULL when none)."""
    per_job = placement_totals_per_job(t, early_days)
    jobs = jobs_of(t, "client_name", "status").join(per_job, "job_id", "left")
    counts = [F.count("*").alias("jobs_opened"), count_where(F.col("status") == "open").alias("open_jobs")]
    zero_if_none = {"placements", "active_placements", "ended", "early_terms"}
    sums = [
        (F.coalesce(F.sum(c), F.lit(0)) if c in zero_if_none else F.sum(c)).alias(c) for c in TOTALS
    ]
    return jobs.groupBy("client_name").agg(*counts, *sums)
