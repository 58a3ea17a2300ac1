"""Mixing sources to target weights by Poisson replication.

Every document gets a whole number of copies drawn from a Poisson distribution whose mean is its
source's target repetition rate. The draw inverts the distribution at a uniform number hashed from
the document's id and the seed, so each row decides alone, runs repeat exactly, and the mixture has
the target weights on average whatever the sources' sizes. The copies are then shuffled globally.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.frames import read_documents

MAX_BROADCAST_SOURCES = 10_000
DRAW_MEAN = 500.0


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def poisson_thresholds(mean: Column) -> Column:
    """Cumulative chances of 0, 1, 2, ... events, far enough for every 53-bit draw."""
    steps = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int"))
    first = F.exp(-mean)
    start = F.struct(first.alias("chance"), F.array(first).alias("reached"))

    def further(state: Column, k: Column) -> Column:
        chance = state["chance"] * mean / k
        return F.struct(
            chance.alias("chance"),
            F.concat(state["reached"], F.array(F.element_at(state["reached"], -1) + chance)).alias("reached"),
        )

    return F.aggregate(steps, start, further, lambda state: state["reached"])


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None, power: float, size: float) -> DataFrame:
    """Per source, `rate`: how often one of its documents should appear in the mixture.

    The mixture has `size` times as many documents as `docs`. Its shares follow `weights`, or,
    without them, the sources' row counts raised to `power`, which lifts small sources.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weighed = counts.withColumn("weight", F.pow(F.col("rows"), F.lit(power)))
    else:
        pairs = [F.lit(x) for source, weight in weights.items() for x in (source, float(weight))]
        known = F.create_map(*pairs) if pairs else F.lit(None).cast("map<string,double>")
        weighed = counts.withColumn("weight", F.coalesce(known[F.coalesce("source", F.lit(""))], F.lit(0.0)))
    total = weighed.agg(F.sum("rows").alias("all_rows"), F.sum("weight").alias("all_weight")).first()
    scale = size * (total.all_rows or 0) / (total.all_weight or 1.0)
    return weighed.select(F.col("source").alias("of_source"), (F.col("weight") * F.lit(scale) / F.col("rows")).alias("rate"))


def mixed(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    power: float = 0.7,
    size: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """A globally shuffled mixture of `docs`, with the columns of `docs`; a drawn row appears whole.

    `weights` gives each source's share by name (sources it doesn't name get none, and "" stands for
    rows without a source); without it, shares follow row counts raised to `power`. Repeated rows
    with one id draw the same number of copies. An empty table gives an empty mixture.
    """
    rates = source_rates(docs, weights, power, size)
    # A sum of Poisson draws is one with the summed mean, which keeps exp(-mean) from vanishing.
    draws = F.greatest(F.ceil(F.col("rate") / DRAW_MEAN), F.lit(1)).cast("int")
    rates = rates.select("of_source", draws.alias("draws"), poisson_thresholds(F.col("rate") / draws).alias("reached"))
    few = rates.limit(MAX_BROADCAST_SOURCES + 1).collect()
    if len(few) <= MAX_BROADCAST_SOURCES:
        rates = F.broadcast(docs.sparkSession.createDataFrame(few, rates.schema))

    names = docs.columns
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("in_source"))
    drawn = rows.join(rates, F.col("in_source").eqNullSafe(F.col("of_source")))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda n, i: n + F.size(F.filter("reached", lambda r: r <= uniform(seed, F.col("row.doc_id"), i))),
    )
    return (
        drawn.select("row", copies.alias("copies"))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), F.col("row.doc_id"), F.col("copy")))
        .repartition("place")
        .sortWithinPartitions("place")
        .select(*(F.col("row")[c].alias(c) for c in names))
    )


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents, mixed so that small sources count for more than their size."""
    return mixed(read_documents(spark, root))
