"""Weeks as numbers, and when each application took its steps.

Reports that look back at many Mondays don't repeat every application for each of them. An application is
in one state over a run of Mondays, so it is noted where the run begins and where it ends, and the notes are
counted per Monday.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.functions.measures import DAY_MICROS, col, instant
from staffwise.plans.facts import applications_by_id
from staffwise.sources.tables import Tables

WEEK_MICROS = 7 * DAY_MICROS
# 1970-01-05 00:00 UTC, the first Monday of the count.
MONDAY_MICROS = 4 * DAY_MICROS


def week_number(ts: Column | str) -> Column:
    """Number of the ISO week that an instant lies in, counted from January 1970."""
    since = F.unix_micros(col(ts)) - MONDAY_MICROS
    return ((since - F.pmod(since, F.lit(WEEK_MICROS))) / WEEK_MICROS).cast("long")


def next_monday(ts: Column | str) -> Column:
    """Week number of the first Monday 00:00 UTC that an instant lies before."""
    return week_number(ts) + 1


def is_monday(ts: Column | str) -> Column:
    """Exactly Monday 00:00 UTC."""
    return F.pmod(F.unix_micros(col(ts)) - MONDAY_MICROS, F.lit(WEEK_MICROS)) == 0


def monday(number: Column | str) -> Column:
    """Monday 00:00 UTC of a week number."""
    return F.timestamp_micros(col(number) * WEEK_MICROS + MONDAY_MICROS)


def week_of(as_of: datetime) -> Column:
    return week_number(instant(as_of))


def day_start(day: str) -> Column:
    """Midnight UTC of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * DAY_MICROS)


def with_first_dates(t: Tables, *cols: str) -> DataFrame:
    """One row per application with `cols` and its first `interviewed_at`, `offered_at` and `started_at`."""
    rows = applications_by_id(t, *cols)
    firsts = [
        t.interviews.groupBy("application_id").agg(F.min("scheduled_at").alias("interviewed_at")),
        t.offers.groupBy("application_id").agg(F.min("offered_at").alias("offered_at")),
        t.placements.groupBy("application_id").agg(F.min(day_start("start_date")).alias("started_at")),
    ]
    for first in firsts:
        rows = rows.join(first, "application_id", "left")
    return rows
