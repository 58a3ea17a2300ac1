"""The schema's declared constraints, checked over whole tables.

Parquet enforces none of them, so each becomes a report of offending rows:
`table_name, constraint_name, row_key` (row_key is the row's own id). `validated_load` runs them
all before it writes anything.

Each table is scanned once per check family: the rules a row breaks are collected into an array
and exploded, instead of one scan per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.model import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED, TABLE_NAMES, UNIQUE_PAIR_CONSTRAINT
from staffwise.plans.facts import dealt, join_split_hot
from staffwise.sources.tables import Tables, reads_tables


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _broken_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """(table_name, constraint_name, row_key) for every rule a row breaks, once per distinct triple."""
    names = F.array(*[F.when(broken, F.lit(name)) for name, broken in rules])
    return (
        df.select(F.col(PRIMARY_KEYS[table]).alias("row_key"), F.explode(F.filter(names, lambda x: x.isNotNull())).alias("constraint_name"))
        .select(F.lit(table).alias("table_name"), "constraint_name", "row_key")
        .distinct()
    )


# A rule fails only when its comparison is true; a comparison with a NULL passes.
CHECK_RULES: dict[str, list[tuple[str, str]]] = {
    "candidates": [("candidates_years_experience_check", "years_experience < 0")],
    "jobs": [("jobs_bill_rate_check", "bill_rate < 0")],
    "applications": [("chk_rejected_fields_consistent", "rejected_at IS NULL AND rejection_reason IS NOT NULL")],
    "offers": [("offers_offer_rate_check", "offer_rate < 0")],
    "placements": [
        ("placements_pay_rate_check", "pay_rate < 0"),
        ("placements_bill_rate_check", "bill_rate < 0"),
        ("chk_end_after_start", "end_date < start_date"),
        ("chk_bill_ge_pay", "bill_rate < pay_rate"),
    ],
}


def _not_null(t: Tables) -> DataFrame:
    parts = [
        _broken_rules(t.get(table), table, [(f"{table}_{c}_not_null", F.col(c).isNull()) for c in REQUIRED[table]])
        for table in TABLE_NAMES
    ]
    return _union(parts)


@reads_tables
def not_null_violations(t: Tables) -> DataFrame:
    """Rows with a NULL in a required column; constraint '<table>_<column>_not_null'."""
    return _not_null(t).orderBy("table_name", "constraint_name", F.asc_nulls_first("row_key"))


NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{table}' AS table_name, '{table}_{c}_not_null' AS constraint_name, {PRIMARY_KEYS[table]} AS row_key "
    f"FROM {table} WHERE {c} IS NULL"
    for table in TABLE_NAMES
    for c in REQUIRED[table]
)


def _primary_key(t: Tables) -> DataFrame:
    parts = []
    for table in TABLE_NAMES:
        # Nearly every id is a group of its own, so merged partitions would hold millions of groups in one task.
        ids = dealt(t.get(table).select(F.col(PRIMARY_KEYS[table]).alias("row_key")).where(F.col("row_key").isNotNull()), "row_key")
        parts.append(
            ids.groupBy("row_key")
            .agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(f"{table}_pkey").alias("constraint_name"), "row_key", "occurrences")
        )
    return _union(parts)


@reads_tables
def primary_key_violations(t: Tables) -> DataFrame:
    """Ids stored in two or more rows (copies or not), with how many rows hold each."""
    return _primary_key(t).orderBy("table_name", "row_key")


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{table}_pkey' AS constraint_name, {PRIMARY_KEYS[table]} AS row_key, count(*) AS occurrences "
    f"FROM {table} WHERE {PRIMARY_KEYS[table]} IS NOT NULL GROUP BY {PRIMARY_KEYS[table]} HAVING count(*) > 1"
    for table in TABLE_NAMES
)


def _unique_pairs(t: Tables) -> DataFrame:
    pairs = t.applications.where(F.col("candidate_id").isNotNull() & F.col("job_id").isNotNull())
    # Copies meet by application, so that a pair held by very many applications is only counted in one task.
    applications = dealt(pairs.select("candidate_id", "job_id", "application_id"), "application_id").distinct()
    return (
        dealt(applications.select("candidate_id", "job_id"), "candidate_id", "job_id")
        .groupBy("candidate_id", "job_id")
        .agg(F.count("*").alias("applications"))
        .where(F.col("applications") > 1)
    )


@reads_tables
def unique_violations(t: Tables) -> DataFrame:
    """Candidate-job pairs (both non-null) held by two or more distinct applications.

    Copies of one application count once, so a pair seen only on copies is not reported.
    """
    return _unique_pairs(t).orderBy("candidate_id", "job_id")


UNIQUE_VIOLATIONS_SQL = """
SELECT candidate_id, job_id, count(DISTINCT application_id) AS applications FROM applications
WHERE candidate_id IS NOT NULL AND job_id IS NOT NULL GROUP BY candidate_id, job_id
HAVING count(DISTINCT application_id) > 1
"""


def _value_rules(t: Tables) -> DataFrame:
    parts = [
        _broken_rules(t.get(table), table, [(name, F.coalesce(F.expr(cond), F.lit(False))) for name, cond in rules])
        for table, rules in CHECK_RULES.items()
    ]
    return _union(parts)


@reads_tables
def check_violations(t: Tables) -> DataFrame:
    """Rows breaking the eight value rules on experience, rates, rejection fields and placement dates."""
    return _value_rules(t).orderBy("table_name", "constraint_name", "row_key")


CHECK_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{table}' AS table_name, '{name}' AS constraint_name, {PRIMARY_KEYS[table]} AS row_key "
    f"FROM {table} WHERE coalesce({cond}, false)"
    for table, rules in CHECK_RULES.items()
    for name, cond in rules
)


def _foreign_keys(t: Tables) -> DataFrame:
    parts = []
    for fk in FOREIGN_KEYS:
        child = t.get(fk.child).where(F.col(fk.column).isNotNull()).select(
            F.col(PRIMARY_KEYS[fk.child]).alias("row_key"), F.col(fk.column).alias("missing_key")
        )
        # Ids are so narrow that merged partitions would hold millions of them in one task.
        parent = t.get(fk.parent).select(F.col(fk.parent_column).alias("missing_key")).where(F.col("missing_key").isNotNull())
        parent = dealt(parent, "missing_key")
        if fk.hot_parents:
            # Dangling values first, from the distinct references, in which a hot parent (one job
            # holding a tenth of all applications) is a single row. Only rows with a dangling value are
            # then fetched; a missing parent can be hot itself, so the fetch splits hot keys off.
            dangling = dealt(child.select("missing_key").distinct().join(parent, "missing_key", "left_anti"), "missing_key")
            offending = join_split_hot(child, dangling, "missing_key", "left_semi")
        else:
            # References spread evenly (a few children per application): one anti-join.
            offending = child.join(parent, "missing_key", "left_anti")
        parts.append(
            offending
            .select(F.lit(fk.child).alias("table_name"), F.lit(fk.name).alias("constraint_name"), "row_key", "missing_key")
            .distinct()
        )
    return _union(parts)


@reads_tables
def foreign_key_violations(t: Tables) -> DataFrame:
    """Child rows whose non-null reference matches no stored parent id, on all five links.

    Where one parent can hold a large share of the children, dangling reference values are found
    from distinct values on both sides and then matched back to the child rows that hold them;
    evenly spread references take a single anti-join.
    """
    return _foreign_keys(t).orderBy("table_name", "constraint_name", F.asc_nulls_first("row_key"))


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{fk.child}' AS table_name, '{fk.name}' AS constraint_name, c.{PRIMARY_KEYS[fk.child]} AS row_key, "
    f"c.{fk.column} AS missing_key FROM {fk.child} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
    for fk in FOREIGN_KEYS
)


def _row_rules(t: Tables) -> DataFrame:
    """Not-null and value rules together: both look at one row at a time, so one scan per table."""
    parts = []
    for table in TABLE_NAMES:
        rules = [(f"{table}_{c}_not_null", F.col(c).isNull()) for c in REQUIRED[table]]
        rules += [(name, F.coalesce(F.expr(cond), F.lit(False))) for name, cond in CHECK_RULES.get(table, [])]
        parts.append(_broken_rules(t.get(table), table, rules))
    return _union(parts)


def violation_counts(t: Tables) -> DataFrame:
    """(table_name, constraint_name, violations) for every constraint with at least one violation.

    violations is the number of rows the matching check returns; the candidate-job pair rule is
    reported as table 'applications', constraint 'uq_app_candidate_job'.
    """
    unique = _unique_pairs(t).select(
        F.lit("applications").alias("table_name"), F.lit(UNIQUE_PAIR_CONSTRAINT).alias("constraint_name")
    )
    keyed = [
        _row_rules(t).select("table_name", "constraint_name"),
        _primary_key(t).select("table_name", "constraint_name"),
        unique,
        _foreign_keys(t).select("table_name", "constraint_name"),
    ]
    return (
        _union(keyed)
        .groupBy("table_name", "constraint_name")
        .agg(F.count("*").alias("violations"))
        .orderBy("table_name", "constraint_name")
    )
