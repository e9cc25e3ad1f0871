"""Incidents: a user's flagged transactions with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.breaches import breach_members
from cardsentry.operators.bursts import burst_rows
from cardsentry.operators.cascade import travel_rows
from cardsentry.operators.ordering import latest_value, previous_row
from cardsentry.schema import DEFAULT_SETTINGS, RuleSettings

GAP_SECONDS = 1800
LABEL_FLAGS = ("travel", "burst", "breach")


def flagged_transactions(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each transaction that a rule flags, once, with a flag for each rule."""
    rules = (travel_rows(clean, settings), burst_rows(clean, settings), breach_members(clean, settings))
    columns = ("txn_id", "card_id", "user_id", "t", "value")
    union = None
    for rule, rows in zip(LABEL_FLAGS, rules):
        marked = rows.select(*columns, *[F.lit(int(name == rule)).alias(name) for name in LABEL_FLAGS])
        union = marked if union is None else union.unionByName(marked)
    return union.groupBy(*columns).agg(*[F.max(name).alias(name) for name in LABEL_FLAGS])


def group_incidents(flagged: DataFrame, gap_seconds: int = GAP_SECONDS, segment_seconds: int = 86_400) -> DataFrame:
    """One row per incident: when it began and ended, and what it holds.

    A transaction more than ``gap_seconds`` after the user's previous one begins
    an incident, and every other one belongs to the last that began. Both are
    found in time segments with a halo, so an incident may cross segments and a
    hot user is spread over tasks.
    """
    order = ("t", "txn_id")
    timed = previous_row(flagged, "user_id", order, ("t",), segment_seconds)
    begins = F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > gap_seconds)
    started = latest_value(timed.withColumn("_begin", F.when(begins, F.col("t"))), ["user_id"], order, "_begin", segment_seconds, "_start")
    incidents = started.groupBy("user_id", "_start").agg(
        F.max("t").alias("_end"),
        F.count("*").alias("n_txns"),
        F.countDistinct("card_id").alias("n_cards"),
        *[F.sum(name).alias(f"n_{name}") for name in LABEL_FLAGS],
        F.sum(F.greatest("value", F.lit(0.0))).alias("spent"),
    )
    return incidents.select(
        "user_id",
        F.timestamp_seconds("_start").alias("started_at"),
        F.timestamp_seconds("_end").alias("ended_at"),
        "n_txns", "n_cards", *[f"n_{name}" for name in LABEL_FLAGS], "spent",
    )


def alert_incidents(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The incidents of all transactions that the three rules flag."""
    return group_incidents(flagged_transactions(clean, settings), gap_seconds)
