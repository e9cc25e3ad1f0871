"""What each rule would flag at other thresholds, from one pass per rule.

Every transaction has a level under a rule: its speed, the size of its
user-minute, or the members of the strongest trigger that holds it. It is flagged
at all thresholds that its level passes, so more thresholds cost no more scans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.breaches import strongest_triggers
from cardsentry.operators.bursts import user_minute_counts
from cardsentry.operators.travel import leg_speed, with_previous_position
from cardsentry.schema import DEFAULT_SETTINGS, LABEL_BREACH, LABEL_BURST, LABEL_TRAVEL, RuleSettings

SPEEDS_KMH = (300, 600, 900, 1200, 2400)
MINUTE_COUNTS = (2, 3, 4, 5, 7)
BREACH_MEMBERS = (2, 3, 4, 5, 7)


def _flagged(levels: DataFrame, label: str, thresholds: Sequence[int], passes: Callable[[int], Column]) -> DataFrame:
    """One row per threshold, from rows of ``user_id`` and ``n`` transactions; users are counted by their own row."""
    names = [f"_{i}" for i in range(len(thresholds))]
    per_user = levels.groupBy("user_id").agg(*[F.sum(F.when(passes(th), F.col("n"))).alias(c) for th, c in zip(thresholds, names)])
    rows = [
        F.struct(
            F.lit(label).alias("anomaly"),
            F.lit(th).cast("long").alias("threshold"),
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("n_flagged"),
            F.count(c).alias("n_users"),
        )
        for th, c in zip(thresholds, names)
    ]
    return per_user.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def rule_threshold_sweep(
    clean: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    speeds: Sequence[int] = SPEEDS_KMH,
    minute_counts: Sequence[int] = MINUTE_COUNTS,
    breach_members: Sequence[int] = BREACH_MEMBERS,
) -> DataFrame:
    """Flagged transactions and their users, per rule and threshold.

    Speeds and minute counts must be passed; a breach needs at least the
    threshold's members.
    """
    one = F.lit(1).alias("n")
    legs = leg_speed(with_previous_position(clean, settings)).select("user_id", "speed_kmh", one)
    minutes = user_minute_counts(clean, settings).select("user_id", "n")
    members = strongest_triggers(clean, replace(settings, breach_min_count=min(breach_members))).select("user_id", "n_members", one)
    return (
        _flagged(legs, LABEL_TRAVEL, speeds, lambda th: F.col("speed_kmh") > th)
        .unionByName(_flagged(minutes, LABEL_BURST, minute_counts, lambda th: F.col("n") > th))
        .unionByName(_flagged(members, LABEL_BREACH, breach_members, lambda th: F.col("n_members") >= th))
    )
