"""Client names that differ by a typing error or an accent."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staffwise.sources.tables import Tables, reads_tables

# Only so many characters are varied, which bounds the variants of a long name and loses no pair.
VARIED_CHARACTERS = 32


@F.udf(StringType(), useArrow=False)
def composed(name: str | None) -> str | None:
    """Accents as part of their letters (Unicode form NFC), which Spark has no function for."""
    return None if name is None else unicodedata.normalize("NFC", name)


def with_deletions(name: Column, most: int) -> Column:
    """Every string that leaving out up to `most` characters near the name's start can give."""
    found = F.array(F.left(name, F.lit(VARIED_CHARACTERS)))
    for _ in range(most):

        def shorter(text: Column) -> Column:
            places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
            return F.transform(places, lambda at: F.concat(F.left(text, at - 1), F.substr(text, at + 1)))

        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, shorter))))
    return found


@reads_tables
def similar_client_names(t: Tables, max_edits: int = 2) -> DataFrame:
    """Pairs of client names that up to `max_edits` insertions, deletions and replacements of characters
    turn into each other, with the number of jobs under each.

    Names that only differ in case, spaces or the way accents are stored are one name. Two names so close
    have a string in common that deleting up to `max_edits` characters of each gives. They meet under that
    string, so names are compared with those alike and not with all others.
    """
    stored = t.jobs.where(F.col("client_name").isNotNull()).groupBy("client_name").agg(F.countDistinct("job_id").alias("jobs"))
    name = F.trim(F.regexp_replace(F.lower(composed("client_name")), r"[ \t\r\n]+", " "))
    names = stored.select(name.alias("name"), "jobs").groupBy("name").agg(F.sum("jobs").alias("jobs"))
    posted = names.select("name", "jobs", F.explode(F.transform(with_deletions(F.col("name"), max_edits), lambda text: F.xxhash64(text))).alias("key"))
    one, two = (posted.select("key", *[F.col(c).alias(f"{c}_{i}") for c in ("name", "jobs")]) for i in (1, 2))
    met = one.join(two, "key").where((F.col("name_1") < F.col("name_2")) & (F.abs(F.length("name_1") - F.length("name_2")) <= max_edits))
    close = met.withColumn("edits", F.levenshtein("name_1", "name_2", max_edits)).where("edits >= 0")
    return close.select("name_1", "name_2", "edits", "jobs_1", "jobs_2").distinct()
