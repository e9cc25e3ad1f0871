"""The three rules combined: in series, as the detection job wires them, or independently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.alerts import tag_alerts
from cardsentry.operators.breaches import breach_members, limit_breaches
from cardsentry.operators.bursts import burst_rows, transaction_bursts
from cardsentry.operators.travel import impossible_travel, leg_speed, with_previous_position
from cardsentry.schema import DEFAULT_SETTINGS, LABEL_BREACH, LABEL_BURST, RuleSettings


def identity(df: DataFrame) -> DataFrame:
    return df


def travel_rows(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, id_col: str = "txn_id") -> DataFrame:
    """Rows of ``clean`` flagged by impossible travel, with all their columns."""
    legs = leg_speed(with_previous_position(clean, settings, "event", id_col))
    fast = legs.where(F.col("speed_kmh") > F.lit(settings.max_speed_kmh))
    return fast.select(*clean.columns)


def travel_then_burst_rows(
    clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, id_col: str = "txn_id"
) -> DataFrame:
    """Stage 2 of the serial detector: travel rows whose user-minute holds over 3 travel rows."""
    return burst_rows(travel_rows(clean, settings, id_col), settings)


def travel_then_burst(
    clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, id_col: str = "txn_id"
) -> DataFrame:
    """Stage-2 rows as burst alerts (the label of the stage that passed them last)."""
    return tag_alerts(travel_then_burst_rows(clean, settings, id_col), LABEL_BURST, (id_col,))


def anomaly_cascade(
    clean: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    emit: str = "each_trigger",
    id_col: str = "txn_id",
    keep: Callable[[DataFrame], DataFrame] = identity,
) -> DataFrame:
    """Travel, then bursts among travel alerts, then limit breaches among those.

    Each stage sees only the rows the previous one passed, and every row keeps
    its own time, value and limit. ``emit="each_trigger"`` gives one row per
    (trigger, member) as the live job does; ``emit="once"`` one row per member.
    Every output row reads 'Limit breach detected'. ``keep`` is applied to rows
    that are read more than once, for instance
    :func:`cardsentry.session.cut_lineage`.
    """
    stage2 = travel_then_burst_rows(clean, settings, id_col)
    if emit == "each_trigger":
        return limit_breaches(keep(stage2), settings, id_col)
    if emit == "once":
        return tag_alerts(breach_members(stage2, settings, id_col), LABEL_BREACH, (id_col,))
    raise ValueError(f"unknown emit mode {emit!r}")


def independent_anomalies(
    clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, id_col: str = "txn_id"
) -> DataFrame:
    """Each rule on every valid row, each flag with its own rule's label.

    Breaches are emitted once per member, so the result has one row per
    (anomaly, transaction).
    """
    travel = impossible_travel(clean, settings, "event", id_col)
    bursts = transaction_bursts(clean, settings, "t", id_col)
    breaches = tag_alerts(breach_members(clean, settings, id_col), LABEL_BREACH, (id_col,))
    return travel.unionByName(bursts).unionByName(breaches)


def alert_counts_per_card(alerts: DataFrame, id_col: str = "txn_id") -> DataFrame:
    """Flagged transactions and distinct users per (card, rule).

    ``alerts`` holds one row per (anomaly, transaction), as
    :func:`independent_anomalies` returns, so counting rows counts transactions
    and only the user count needs a distinct aggregate.
    """
    return alerts.groupBy("card_id", "anomaly").agg(
        F.count(F.col(id_col)).alias("n_flagged"), F.countDistinct("user_id").alias("n_users")
    )
