"""Mixing sources to target weights along a curriculum.

Each source gets a share of the training words by its weight, never more than a
set number of passes over its own words. Inside the source, documents follow
each other in a fixed random order; running word counts say which documents the
last, partial pass takes. A weight schedule says how a source's demand grows
during training. Integrating the schedule gives cumulative demand, and its
inverse gives the moment in training at which a document is needed. Documents
are then range-sorted by that moment.

Everything is DataFrame functions. Running counts are taken inside buckets of a
source and shifted by bucket totals, so no task gets a whole source.

Defined results: a null source is a source of its own, last in order; texts
without words have size 0, are never taken and have no position; repeated rows
count separately.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.rows import unpack_row, with_row

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024


@dataclass(frozen=True)
class Curriculum:
    """Shares of sources and their schedules; both repeat over the ordered sources.

    ``schedules`` has each source's demand at the start and at the end of
    training, relative to its mean; demand changes linearly, so the two add to 2.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    schedules: tuple[tuple[float, float], ...] = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
    total_share: float = 1.5
    most_passes: float = 2.0
    seed: int = 17


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Per source: its words, target, and schedule.

    Targets are ``level * weight``, capped at ``most_passes`` times the source's
    words. The level at which they add up to the wanted total is found by
    trying, for each source in order of cap per weight, that it and all later
    ones stay below their caps. The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = lambda values: F.element_at(
        F.array(*[F.lit(float(v)) for v in values]), F.pmod(F.row_number().over(order) - 1, F.lit(len(values))) + 1
    )
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", cycle(curriculum.weights))
        .withColumn("demand_start", cycle([s for s, _ in curriculum.schedules]))
        .withColumn("demand_end", cycle([e for _, e in curriculum.schedules]))
        .withColumn("cap", F.col("source_size") * curriculum.most_passes)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    everything = Window.partitionBy(F.lit(0))
    by_cap = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * curriculum.total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sources.withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target", "demand_start", "demand_end")
    )


def training_moment(share: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a source's cumulative demand reaches ``share`` of its total.

    Demand ``start + (end - start) t`` integrates to ``start t + (end - start) t^2 / 2``;
    this is the inverse, in the form that also holds for a constant demand.
    """
    return 2 * share / (start + F.sqrt(F.greatest(F.lit(0.0), start * start + 2 * (end - start) * share)))


def mix_sources(sized: DataFrame, curriculum: Curriculum = Curriculum()) -> DataFrame:
    """Decide how much of each document the mix takes, and when.

    ``sized`` has ``doc_id``, ``source`` and ``size``, and any other columns,
    which are kept. Added: ``source_size``, ``target`` (of the source), ``taken``
    (words taken, repeats counted; the document at which the target is reached
    is taken in part) and ``positions`` (from 0 to 1, one for each time that the
    document is taken, in order).
    """
    shuffled = F.xxhash64("doc_id", F.lit(curriculum.seed))
    placed = with_row(
        sized, "doc_id", "source", "size", shuffled.alias("order"), F.pmod(shuffled, F.lit(BUCKETS)).alias("bucket")
    )
    within = (
        Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        placed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
        .withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .select(F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"), "offset")
    )
    targets = source_targets(sized, curriculum).withColumnRenamed("source", "of_source")
    plan = buckets.join(targets, buckets["of_source"].eqNullSafe(targets["of_source"])).select(
        buckets["of_source"], "of_bucket", "offset", "source_size", "target", "demand_start", "demand_end"
    )
    running = placed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = running.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    begin = F.col("before") + F.col("offset")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest - begin, F.col("size")))
    times = F.when(taken > 0, F.ceil(taken / F.col("size"))).otherwise(0).cast("int")

    def moment(number: Column) -> Column:
        share = F.least(F.lit(1.0), (begin + number * F.col("source_size")) / F.col("target"))
        return training_moment(share, F.col("demand_start"), F.col("demand_end"))

    positions = F.when(times > 0, F.transform(F.sequence(F.lit(0), F.greatest(times, F.lit(1)) - 1), moment))
    decided = joined.select(
        "row", "source_size", "target", taken.cast("long").alias("taken"),
        F.coalesce(positions, F.array().cast("array<double>")).alias("positions"),
    )
    return unpack_row(decided, sized.columns, "source_size", "target", "taken", "positions")


def in_training_order(mixed: DataFrame, tie: str = "doc_id") -> DataFrame:
    """Range-sort by ``position`` and ``tie``, so that part files read in order follow the curriculum."""
    order = (F.col("position").asc_nulls_last(), F.col(tie))
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)
