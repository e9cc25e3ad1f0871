"""Which transactions come too late for the live rules, told from a landed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.breaches import breach_members
from cardsentry.operators.bursts import burst_rows
from cardsentry.operators.ordering import greatest_so_far
from cardsentry.schema import DEFAULT_SETTINGS, LABEL_BREACH, LABEL_BURST, RuleSettings

ARRIVALS_AT_ONCE = 100_000


def late_rows(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``txn_id`` with ``late_burst`` and ``late_breach``, by the order of ``txn_id``, in which rows arrived.

    The burst rule drops what is older than the tolerated disorder allows, counted
    from the greatest time of all earlier rows; the breach rule what lies a whole
    lookback behind the greatest time of its card.
    """
    rows = clean.select("txn_id", "card_id", "t")
    of_all = greatest_so_far(rows, [], "txn_id", "t", ARRIVALS_AT_ONCE, "newest")
    of_card = greatest_so_far(of_all, ["card_id"], "txn_id", "t", ARRIVALS_AT_ONCE, "newest_of_card")
    return of_card.select(
        "txn_id",
        (F.col("t") < F.col("newest") - settings.lookback_seconds).alias("late_burst"),
        (F.col("t") <= F.col("newest_of_card") - settings.lookback_seconds).alias("late_breach"),
    )


def compare_with_live(clean: DataFrame, live: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Burst and breach alerts of the batch rules, with ``late`` and ``live``.

    ``live`` holds ``anomaly`` and ``txn_id`` of what the live rules flagged,
    repeated or not; ``clean`` has each transaction once.
    """
    columns = ("txn_id", "card_id", "user_id", "timestamp")
    bursts = burst_rows(clean, settings).select(F.lit(LABEL_BURST).alias("anomaly"), *columns)
    breaches = breach_members(clean, settings).select(F.lit(LABEL_BREACH).alias("anomaly"), *columns)
    seen = live.select("anomaly", "txn_id", F.lit(True).alias("live")).distinct()
    found = bursts.unionByName(breaches).join(late_rows(clean, settings), "txn_id").join(seen, ["anomaly", "txn_id"], "left")
    late = F.when(F.col("anomaly") == LABEL_BURST, F.col("late_burst")).otherwise(F.col("late_breach"))
    return found.select("anomaly", *columns, late.alias("late"), F.coalesce("live", F.lit(False)).alias("live"))
