"""Bursts: more than three transactions of one user in one clock minute.

Rows are shuffled once by (user, minute): that collapses identical landed
copies and brings each user-minute together for its count. A hot user is
spread over its minutes; one user-minute is bounded by what one user can do
in a minute, not by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.alerts import tag_alerts
from cardsentry.schema import DEFAULT_SETTINGS, LABEL_BURST, RuleSettings


def _minute_start(seconds: Column, width: int) -> Column:
    return (F.floor(seconds / F.lit(width)) * width).cast("long")


def _by_minute(rows: DataFrame, width: int, time_col: str) -> DataFrame:
    """Rows keyed by (user, minute), shuffled by that key with identical copies collapsed."""
    keyed = rows.withColumn("_w", _minute_start(F.col(time_col), width))
    return keyed.repartition("user_id", "_w").distinct()


def user_minute_counts(
    clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, time_col: str = "t", id_col: str = "txn_id"
) -> DataFrame:
    """Rows per user and fixed, epoch-aligned minute of ``time_col`` (epoch seconds).

    Identical copies of a row count once: they share a rank, and the rank of a
    minute's last row is the count. One sort does it, however many rows there are.
    """
    width = settings.burst_window_seconds
    keyed = clean.select("user_id", id_col, time_col, _minute_start(F.col(time_col), width).alias("_w"))
    minute = Window.partitionBy("user_id", "_w").orderBy(id_col, time_col)
    ranked = keyed.withColumn("n", F.dense_rank().over(minute).cast("long")).withColumn("_next", F.lead(F.lit(True)).over(minute))
    counts = ranked.where(F.col("_next").isNull())
    return counts.select(
        "user_id",
        F.timestamp_seconds("_w").alias("window_start"),
        F.timestamp_seconds(F.col("_w") + width).alias("window_end"),
        "n",
    )


def burst_minutes(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, time_col: str = "t") -> DataFrame:
    """User-minutes holding more than the burst threshold of rows, with their count."""
    counts = user_minute_counts(clean, settings, time_col)
    return counts.where(F.col("n") >= F.lit(settings.burst_min_count))


def burst_rows(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, time_col: str = "t") -> DataFrame:
    """The rows of ``clean`` that fall in a bursting user-minute, columns unchanged, copies once.

    One shuffle by (user, minute) both collapses identical copies and brings
    each user-minute together for its count; a user-minute is bounded by the
    user's rate in one minute, never by the size of the data.
    """
    width = settings.burst_window_seconds
    keyed = _by_minute(clean, width, time_col)
    n = F.count(F.lit(1)).over(Window.partitionBy("user_id", "_w"))
    return keyed.withColumn("_n", n).where(F.col("_n") >= settings.burst_min_count).drop("_w", "_n")


def first_burst_days(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, arrival: str = "day", id_col: str = "txn_id") -> DataFrame:
    """``id_col``, card_id, user_id and ``arrival``: from when on a row lies in a burst, seen by what had arrived.

    That is the arrival of the row or of the one that completed the burst, whichever is later.
    """
    keyed = _by_minute(clean.select(id_col, "card_id", "user_id", "t", arrival), settings.burst_window_seconds, "t")
    minute = Window.partitionBy("user_id", "_w")
    ranked = keyed.withColumn("_n", F.row_number().over(minute.orderBy(arrival, id_col)))
    completed = F.max(F.when(F.col("_n") == settings.burst_min_count, F.col(arrival))).over(minute)
    found = ranked.withColumn("_completed", completed).where(F.col("_completed").isNotNull())
    return found.select(id_col, "card_id", "user_id", F.greatest(arrival, "_completed").alias(arrival))


def transaction_bursts(
    clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, time_col: str = "t", id_col: str = "txn_id"
) -> DataFrame:
    """Every transaction of a bursting user-minute, as a burst alert."""
    return tag_alerts(burst_rows(clean, settings, time_col), LABEL_BURST, (id_col,))


def arrival_seconds(df: DataFrame, ts_col: str = "ingest_ts") -> Column:
    """Whole epoch seconds of an arrival timestamp (floor)."""
    return F.floor(F.unix_micros(ts_col) / F.lit(1_000_000)).cast("long")
