"""Validation of landed transactions: the clean rows and their quarantine.

A landed row is valid when card_id, user_id, value, limit and timestamp are
present, value and limit are finite, each coordinate is NULL or finite, and
the timestamp is a strict wire time naming a real instant. Copies of one
txn_id (at-least-once landing) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.timefmt import epoch_seconds, parse_wire_time, settle
from cardsentry.schema import TXN_COLUMNS

REQUIRED = ("card_id", "user_id", "value", "limit", "timestamp")


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def rejection_reason(df: DataFrame) -> Column:
    """The first failed check of a landed row, or NULL for a valid one.

    ``df`` carries ``event_time``, the parsed wire time.
    """
    null_field = F.lit(False)
    for name in REQUIRED:
        null_field = null_field | F.col(name).isNull()
    non_finite = ~_finite(F.col("value")) | ~_finite(F.col("limit"))
    for name in ("latitude", "longitude"):
        non_finite = non_finite | (F.col(name).isNotNull() & ~_finite(F.col(name)))
    return (
        F.when(null_field, F.lit("null_field"))
        .when(non_finite, F.lit("non_finite"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )


def judged(raw: DataFrame) -> DataFrame:
    """Landed rows with ``event_time`` and ``reason``, each computed once per row."""
    rows = raw.select(*TXN_COLUMNS).withColumn("event_time", parse_wire_time(F.col("timestamp")))
    return settle(rows.withColumn("reason", rejection_reason(rows)))


def distinct_landings(raw: DataFrame) -> DataFrame:
    """One row per txn_id.

    Copies are identical in every column, so a plain ``distinct`` collapses
    them: a hash aggregation whose keys are the columns themselves, combined
    map-side before the shuffle.
    """
    return raw.distinct()


def clean_transactions(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid landed transactions, one per txn_id, with ``event_time`` and its seconds ``t``.

    ``t`` (whole epoch seconds of the event time) is the clock every rule uses.
    With ``dedupe=False`` the caller promises to collapse copies itself, for
    instance after a repartition its next step needs anyway.
    """
    valid = judged(raw).where(F.col("reason").isNull()).drop("reason")
    if dedupe:
        valid = distinct_landings(valid)
    return valid.withColumn("t", epoch_seconds(F.col("event_time")))


def quarantine_transactions(raw: DataFrame) -> DataFrame:
    """Landed transactions that fail validation, one per txn_id, with the reason."""
    flagged = judged(raw).where(F.col("reason").isNotNull()).drop("event_time")
    return distinct_landings(flagged)


def has_position(df: DataFrame) -> Column:
    """Both coordinates are present."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
