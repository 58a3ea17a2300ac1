"""The staffing data model: six tables of a hiring funnel and the rules declared on them.

candidate -> application -> interview / offer / placement, with each application pointing at one
client opening (job). Interviews, offers and placements are siblings under an application, not a
chain: joining two of them multiplies rows, and a placement needs no offer.

Everything here is data. Reports and checks read it instead of repeating literals.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATE = DecimalType(10, 2)
YEARS = DecimalType(4, 1)

# Reference instant used by reports that would otherwise read the clock.
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    "candidates": _schema(
        ("candidate_id", LongType()),
        ("created_at", TimestampType()),
        ("source", StringType()),
        ("primary_skill", StringType()),
        ("location_city", StringType()),
        ("location_state", StringType()),
        ("years_experience", YEARS),
    ),
    "jobs": _schema(
        ("job_id", LongType()),
        ("created_at", TimestampType()),
        ("client_name", StringType()),
        ("job_title", StringType()),
        ("job_type", StringType()),
        ("location_city", StringType()),
        ("location_state", StringType()),
        ("target_start_date", DateType()),
        ("status", StringType()),
        ("bill_rate", RATE),
    ),
    "applications": _schema(
        ("application_id", LongType()),
        ("candidate_id", LongType()),
        ("job_id", LongType()),
        ("applied_at", TimestampType()),
        ("stage", StringType()),
        ("rejected_at", TimestampType()),
        ("rejection_reason", StringType()),
    ),
    "interviews": _schema(
        ("interview_id", LongType()),
        ("application_id", LongType()),
        ("scheduled_at", TimestampType()),
        ("interview_type", StringType()),
        ("result", StringType()),
    ),
    "offers": _schema(
        ("offer_id", LongType()),
        ("application_id", LongType()),
        ("offered_at", TimestampType()),
        ("offer_rate", RATE),
        ("result", StringType()),
    ),
    "placements": _schema(
        ("placement_id", LongType()),
        ("application_id", LongType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
        ("pay_rate", RATE),
        ("bill_rate", RATE),
        ("status", StringType()),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Each table's own id is its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Columns the schema requires to be filled.
REQUIRED: dict[str, tuple[str, ...]] = {
    "candidates": ("candidate_id", "created_at", "source", "primary_skill", "years_experience"),
    "jobs": ("job_id", "created_at", "client_name", "job_title", "job_type", "status"),
    "applications": ("application_id", "candidate_id", "job_id", "applied_at", "stage"),
    "interviews": ("interview_id", "application_id", "scheduled_at", "interview_type", "result"),
    "offers": ("offer_id", "application_id", "offered_at", "result"),
    "placements": ("placement_id", "application_id", "start_date", "pay_rate", "bill_rate", "status"),
}


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    column: str
    parent: str
    parent_column: str
    # One parent can hold a large share of the child rows (a job, a candidate); an application
    # holds at most a few interviews, offers or placements.
    hot_parents: bool = False


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("applications_candidate_id_fkey", "applications", "candidate_id", "candidates", "candidate_id", True),
    ForeignKey("applications_job_id_fkey", "applications", "job_id", "jobs", "job_id", True),
    ForeignKey("interviews_application_id_fkey", "interviews", "application_id", "applications", "application_id"),
    ForeignKey("offers_application_id_fkey", "offers", "application_id", "applications", "application_id"),
    ForeignKey("placements_application_id_fkey", "placements", "application_id", "applications", "application_id"),
)

# One application per candidate and job.
UNIQUE_PAIR_CONSTRAINT = "uq_app_candidate_job"

# Values written when an insert omits the column (the clock default is the caller's as_of).
DEFAULTS: dict[str, dict[str, object]] = {
    "candidates": {"created_at": "as_of", "years_experience": 0},
    "jobs": {"created_at": "as_of", "status": "open"},
    "applications": {"applied_at": "as_of", "stage": "applied"},
    "interviews": {"result": "pending"},
    "offers": {"offered_at": "as_of", "result": "pending"},
    "placements": {"status": "active"},
}

# Known category values. Text is matched exactly: 'OPEN' or 'open ' is not 'open'.
JOB_STATUSES = ("open", "on_hold", "filled", "canceled")
STAGES = ("applied", "screened", "submitted", "interviewing", "offered", "placed", "rejected", "withdrawn")
OPEN_STAGES = ("applied", "screened", "submitted", "interviewing", "offered")
INTERVIEW_RESULTS = ("pass", "fail", "no_show", "pending")
OFFER_RESULTS = ("accepted", "declined", "rescinded", "pending")
PLACEMENT_STATUSES = ("active", "ended", "terminated")

# (table, column, known values) for the unknown-value report.
CATEGORY_COLUMNS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("jobs", "status", JOB_STATUSES),
    ("applications", "stage", STAGES),
    ("interviews", "result", INTERVIEW_RESULTS),
    ("offers", "result", OFFER_RESULTS),
    ("placements", "status", PLACEMENT_STATUSES),
)
