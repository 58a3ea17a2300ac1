"""Randomized tables, invented for the test: reports agree with their DuckDB statements on small
tables full of NULLs, repeated rows, dangling keys, odd spellings and zero or negative rates."""

from __future__ import annotations

import tempfile

from builders import application, job, placement, tables
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
from staffwise.operators import delivery, pipeline, sales

REPORTS = [
    (sales.fill_rate_by_client, sales.FILL_RATE_BY_CLIENT_SQL),
    (sales.avg_rates_by_client, sales.AVG_RATES_BY_CLIENT_SQL),
    (sales.time_to_fill_by_client, sales.TIME_TO_FILL_BY_CLIENT_SQL),
    (delivery.margin_by_client, delivery.MARGIN_BY_CLIENT_SQL),
    (delivery.early_termination_by_client, delivery.EARLY_TERMINATION_BY_CLIENT_SQL),
    (delivery.avg_days_active, delivery.AVG_DAYS_ACTIVE_SQL),
    (pipeline.funnel_conversion, pipeline.FUNNEL_CONVERSION_SQL),
    (pipeline.avg_time_to_fill, pipeline.AVG_TIME_TO_FILL_SQL),
]

clients = st.sampled_from(["Acme", "Acme ", "ACME", "Büro Nord", "Zeta"])
stages = st.sampled_from(["applied", "screened", "submitted", "interviewing", "offered", "placed", "Placed", None])
statuses = st.sampled_from(["active", "ended", "terminated", "Active"])
days = st.sampled_from(["2024-01-01", "2024-01-15", "2024-02-29", "2024-03-31", "2024-12-30"])
rates = st.sampled_from([0, 0.01, 10, 49.99, 50, 80, 123.45, -5])


@st.composite
def bundles(draw):
    n_jobs = draw(st.integers(1, 6))
    jobs = [job(i, client=draw(clients), created=f"{draw(days)} {draw(st.sampled_from(['00:00', '23:59']))}") for i in range(1, n_jobs + 1)]
    apps = []
    for a in range(1, draw(st.integers(0, 14)) + 1):
        row = application(a, job_id=draw(st.sampled_from([*range(1, n_jobs + 1), 99, None])), stage=draw(stages))
        apps += [row] * draw(st.integers(1, 2))
    places = []
    for p in range(1, draw(st.integers(0, 12)) + 1):
        row = placement(
            p,
            draw(st.integers(1, 16)),
            start=draw(days),
            end=draw(st.one_of(st.none(), days)),
            pay=draw(rates),
            bill=draw(rates),
            status=draw(statuses),
        )
        places += [row] * draw(st.integers(1, 2))
    return jobs, apps, places


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(data=bundles())
def test_reports_agree_with_statements_on_random_tables(spark, data):
    jobs, apps, places = data
    folder = tempfile.mkdtemp(prefix="random-tables-")
    t = tables(spark, jobs=jobs, applications=apps, placements=places)
    for name, df in t.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    con = duck(folder)
    for fn, sql in REPORTS:
        assert_same_rows(rows_of_spark(fn(spark, folder)), rows_of_duck(con, sql))
