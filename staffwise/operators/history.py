"""What happened to applications and when: the funnel on past days, the ways through it, and who waits.

The stored tables only hold each application's current stage. Its past is read from the dates of its
interviews, offers and placements.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.functions.measures import days_between, instant, utc_date
from staffwise.model import DEFAULT_AS_OF, OPEN_STAGES
from staffwise.operators.upkeep import assign_ids
from staffwise.plans.facts import applications_by_id, join_split_hot, unique_rows
from staffwise.plans.weeks import day_start, monday, next_monday, week_of, with_first_dates
from staffwise.sources import storage
from staffwise.sources.tables import Tables, reads_tables

# Later ones win, whatever the order of their dates.
STAGE_DATES = {"applied": "applied_at", "interviewing": "interviewed_at", "offered": "offered_at", "rejected": "rejected_at", "placed": "started_at"}


@reads_tables
def stage_as_of(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Applications per client and stage on every Monday up to `as_of`, as their dates tell.

    An application enters the count of a stage on one Monday and leaves it on another. These changes are
    summed per job, then per client, and added up from week to week.
    """
    last = week_of(as_of)
    never = last + 1
    reached = [F.coalesce(next_monday(column), never) for column in STAGE_DATES.values()]
    stages = [
        F.struct(F.lit(stage).alias("stage"), F.greatest(reached[0], reached[i]).alias("enters"), F.least(*reached[i + 1 :], never, never).alias("leaves"))
        for i, stage in enumerate(STAGE_DATES)
    ]
    stays = with_first_dates(t, "job_id", "applied_at", "rejected_at").select("job_id", F.inline(F.array(*stages))).where("enters < leaves")
    changes = stays.select("job_id", "stage", F.inline(F.expr("array(struct(enters as week, 1L as n), struct(leaves as week, -1L as n))")))
    per_job = changes.where(F.col("week") <= last).groupBy("job_id", "stage", "week").agg(F.sum("n").alias("n"))
    per_client = per_job.join(t.jobs.select("job_id", "client_name"), "job_id", "left").groupBy("client_name", "stage", "week").agg(F.sum("n").alias("n"))
    by_week = Window.partitionBy("client_name", "stage").orderBy("week")
    counted = per_client.select("client_name", "stage", "week", F.sum("n").over(by_week).alias("applications"), F.lead("week", 1).over(by_week).alias("next"))
    weeks = F.explode(F.sequence("week", F.coalesce(F.col("next") - 1, last)))
    each = counted.where("applications > 0").select("client_name", "stage", "applications", weeks.alias("week"))
    return each.select(monday("week").alias("week"), "client_name", "stage", "applications")


STAGE_AS_OF_SQL = """
WITH a AS (SELECT DISTINCT application_id, job_id, applied_at, rejected_at FROM applications),
m AS (SELECT unnest(generate_series(TIMESTAMPTZ '2015-01-05 00:00:00+00', TIMESTAMPTZ '2024-12-30 00:00:00+00', INTERVAL 7 DAY)) AS week),
i AS (SELECT application_id, min(scheduled_at) AS interviewed FROM interviews GROUP BY 1),
o AS (SELECT application_id, min(offered_at) AS offered FROM offers GROUP BY 1),
p AS (SELECT application_id, CAST(min(start_date) AS TIMESTAMP) AT TIME ZONE 'UTC' AS started FROM placements GROUP BY 1)
SELECT week AT TIME ZONE 'UTC' AS week, client_name,
       CASE WHEN started < week THEN 'placed' WHEN rejected_at < week THEN 'rejected' WHEN offered < week THEN 'offered'
            WHEN interviewed < week THEN 'interviewing' ELSE 'applied' END AS stage, count(*) AS applications
FROM a JOIN m ON applied_at < week LEFT JOIN i USING (application_id) LEFT JOIN o USING (application_id)
LEFT JOIN p USING (application_id) LEFT JOIN jobs USING (job_id) GROUP BY ALL
"""


def events(t: Tables, labelled: bool = False) -> DataFrame:
    """Everything dated that happened to applications: application_id and `event` (at, place, ident), where
    `place` orders events of one instant. `labelled` adds what happened, with its result."""

    def rows(df: DataFrame, name: str, at, place: int, ident: str = "application_id") -> DataFrame:
        event = [at.alias("at"), F.lit(place).alias("place"), F.col(ident).alias("ident")]
        if labelled:
            label = F.concat_ws(" ", F.lit(name), "result") if "result" in df.columns else F.lit(name)
            event.append(label.alias("label"))
        return df.select("application_id", F.struct(*event).alias("event"))

    # Copies of an event differ in nothing, so only a list of events has to drop them.
    interviews, placements = t.interviews, t.placements
    if labelled:
        interviews = unique_rows(interviews, "application_id", "interview_id", "scheduled_at", "result", ident="interview_id", done=t.deduplicated)
        placements = unique_rows(placements, "application_id", "placement_id", "start_date", ident="placement_id", done=t.deduplicated)
    found = rows(applications_by_id(t, "applied_at"), "applied", F.col("applied_at"), 0)
    found = found.unionByName(rows(interviews, "interview", F.col("scheduled_at"), 1, "interview_id"))
    found = found.unionByName(rows(t.offers, "offer", F.col("offered_at"), 2, "offer_id"))
    found = found.unionByName(rows(applications_by_id(t, "rejected_at"), "rejected", F.col("rejected_at"), 3))
    found = found.unionByName(rows(placements, "placement", day_start("start_date"), 4, "placement_id"))
    return found.where("event.at is not null")


@reads_tables
def journey_paths(t: Tables) -> DataFrame:
    """Every way that applications took through the funnel: path, applications, avg_days.

    A path has all events of an application in order of time, with the results of interviews and offers.
    `avg_days` is the mean number of days from its first event to its last.
    """
    known = F.count_if(F.col("event.place") == 0) > 0
    per_application = events(t, labelled=True).groupBy("application_id").agg(F.sort_array(F.collect_list("event")).alias("events"), known.alias("known"))
    days = days_between(utc_date(F.element_at("events", -1)["at"]), utc_date(F.element_at("events", 1)["at"]))
    paths = per_application.where("known").select(F.array_join("events.label", " > ").alias("path"), days.alias("days"))
    return paths.groupBy("path").agg(F.count("*").alias("applications"), F.avg("days").alias("avg_days"))


JOURNEY_PATHS_SQL = """
WITH a AS (SELECT DISTINCT application_id, applied_at, rejected_at FROM applications),
e AS (SELECT application_id, applied_at AS moment, 0 AS place, 0 AS id, 'applied' AS label FROM a
      UNION ALL SELECT application_id, rejected_at, 3, 0, 'rejected' FROM a WHERE rejected_at IS NOT NULL
      UNION ALL SELECT DISTINCT application_id, scheduled_at, 1, interview_id, concat_ws(' ', 'interview', result) FROM interviews
      UNION ALL SELECT application_id, offered_at, 2, offer_id, concat_ws(' ', 'offer', result) FROM offers
      UNION ALL SELECT DISTINCT application_id, CAST(start_date AS TIMESTAMP) AT TIME ZONE 'UTC', 4, placement_id, 'placement' FROM placements),
p AS (SELECT string_agg(label, ' > ' ORDER BY moment, place, id) AS path,
             CAST(max(moment) AT TIME ZONE 'UTC' AS DATE) - CAST(min(moment) AT TIME ZONE 'UTC' AS DATE) AS days
      FROM e WHERE application_id IN (SELECT application_id FROM a) GROUP BY application_id)
SELECT path, count(*) AS applications, avg(days) AS avg_days FROM p GROUP BY 1
"""


def quiet_applications(t: Tables, as_of: datetime, days: int) -> DataFrame:
    """Applications at an open stage whose latest event lies over `days` days before `as_of`, with their jobs."""
    as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    last = events(t).groupBy("application_id").agg(F.max("event.at").alias("last_event_at"))
    waiting = applications_by_id(t, "candidate_id", "job_id", "stage").where(F.col("stage").isin(*OPEN_STAGES))
    return waiting.join(last.where(F.col("last_event_at") < instant(as_of - timedelta(days=days))), "application_id")


def recruiter_followups(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days: int = 14, output: str | None = None
) -> DataFrame:
    """The applications that nothing happened to for `days` days, longest first, numbered from 1.

    Anything ahead, such as an interview, keeps an application off the list. The list is published under
    `output` (a new folder in shared storage by default) and returned.
    """
    t, out = Tables.read(spark, root), output or storage.run_folder(spark, "recruiter_followups")
    jobs = t.jobs.select("job_id", "client_name", "job_title")
    with storage.work_folder(spark, "quiet") as work, storage.publishing(spark, out, ["recruiter_followups"]) as folder:
        quiet_applications(t, as_of, days).write.parquet(f"{work}/quiet")
        placed = assign_ids(spark.read.parquet(f"{work}/quiet"), "position", ["last_event_at", "application_id"], 1, work)
        listed = join_split_hot(placed, jobs, "job_id", "left")
        columns = ["position", "application_id", "candidate_id", "job_id", "client_name", "job_title", "stage", "last_event_at"]
        listed.select(columns).write.parquet(f"{folder}/recruiter_followups")
    return spark.read.parquet(storage.published(spark, out)["recruiter_followups"])


RECRUITER_FOLLOWUPS_SQL = """
WITH e AS (SELECT application_id, applied_at AS moment FROM applications UNION ALL SELECT application_id, rejected_at FROM applications
           UNION ALL SELECT application_id, scheduled_at FROM interviews UNION ALL SELECT application_id, offered_at FROM offers
           UNION ALL SELECT application_id, CAST(start_date AS TIMESTAMP) AT TIME ZONE 'UTC' FROM placements),
a AS (SELECT DISTINCT application_id, candidate_id, job_id, stage FROM applications
      WHERE stage IN ('applied', 'screened', 'submitted', 'interviewing', 'offered')),
q AS (SELECT a.*, (SELECT max(moment) FROM e WHERE e.application_id = a.application_id) AS last_event_at FROM a)
SELECT row_number() OVER (ORDER BY last_event_at, application_id) AS position, application_id, candidate_id, q.job_id,
       client_name, job_title, stage, last_event_at
FROM q LEFT JOIN jobs ON jobs.job_id = q.job_id WHERE last_event_at < TIMESTAMPTZ '2024-12-18 00:00:00+00'
"""
