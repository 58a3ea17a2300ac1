"""Small hand-made tables for unit tests. All rows are invented for the tests."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import SparkSession

from staffwise.model import SCHEMAS, TABLE_NAMES
from staffwise.sources.tables import Tables


def ts(text: str) -> datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def d(text: str) -> date:
    return date.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark: SparkSession, name: str, rows: list[dict]):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A bundle with the given rows per table; tables not named are empty."""
    return Tables(**{name: table(spark, name, rows.get(name, [])) for name in TABLE_NAMES})


def job(job_id, client="Acme", status="open", created="2024-01-01 09:00", job_type="contract", title="Engineer", bill=80, target=None):
    return dict(
        job_id=job_id, created_at=ts(created), client_name=client, job_title=title, job_type=job_type,
        status=status, bill_rate=money(bill), target_start_date=d(target) if target else None,
    )


def application(application_id, job_id=1, candidate_id=1, stage="applied", applied="2024-01-02 10:00", rejected=None, reason=None):
    return dict(
        application_id=application_id, candidate_id=candidate_id, job_id=job_id, applied_at=ts(applied),
        stage=stage, rejected_at=ts(rejected) if rejected else None, rejection_reason=reason,
    )


def placement(placement_id, application_id, start="2024-02-01", end=None, pay=50, bill=80, status="active"):
    return dict(
        placement_id=placement_id, application_id=application_id, start_date=d(start),
        end_date=d(end) if end else None, pay_rate=money(pay), bill_rate=money(bill), status=status,
    )


def candidate(candidate_id, source="referral", skill="data", years=3, created="2023-06-01 00:00"):
    return dict(
        candidate_id=candidate_id, created_at=ts(created), source=source, primary_skill=skill,
        years_experience=None if years is None else Decimal(str(years)),
    )


def interview(interview_id, application_id, result="pass", at="2024-01-05 10:00", kind="phone"):
    return dict(interview_id=interview_id, application_id=application_id, scheduled_at=ts(at), interview_type=kind, result=result)


def offer(offer_id, application_id, result="accepted", at="2024-01-10 10:00", rate=50):
    return dict(offer_id=offer_id, application_id=application_id, offered_at=ts(at), offer_rate=money(rate), result=result)
