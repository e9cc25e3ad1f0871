"""Impossible travel: consecutive positions of a user too far apart for the time between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.geo import haversine_km
from cardsentry.operators.alerts import tag_alerts
from cardsentry.operators.ordering import previous_row
from cardsentry.operators.validate import has_position
from cardsentry.schema import DEFAULT_SETTINGS, LABEL_TRAVEL, RuleSettings

PREV_CARRY = ("txn_id", "latitude", "longitude", "event_time", "t")


def _positioned(clean: DataFrame) -> DataFrame:
    return clean.where(has_position(clean))


def with_previous_position(
    clean: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    order: str = "event",
    id_col: str = "txn_id",
) -> DataFrame:
    """Positioned rows with the same user's previous positioned row attached as ``prev_*``.

    ``order="event"`` orders a user's rows by (event time, id); ``order="arrival"``
    by (arrival time, id), the order a live job sees them in. ``clean`` needs
    ``t`` and, for arrival order, ``ingest_ts``.
    """
    rows = _positioned(clean)
    carry = tuple(id_col if c == "txn_id" else c for c in PREV_CARRY)
    if order == "event":
        return previous_row(rows, "user_id", ("t", id_col), carry, settings.travel_segment_seconds)
    if order == "arrival":
        rows = rows.withColumn("_arrival_us", F.unix_micros("ingest_ts"))
        width = settings.travel_segment_seconds * 1_000_000
        out = previous_row(rows, "user_id", ("_arrival_us", id_col), carry, width)
        return out.drop("_arrival_us")
    raise ValueError(f"unknown order {order!r}")


def previous_location(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each positioned transaction with its user's previous position and time (event order)."""
    return with_previous_position(clean, settings).select(
        "txn_id", "user_id", "card_id", "latitude", "longitude", "event_time",
        "prev_txn_id", "prev_latitude", "prev_longitude", "prev_event_time",
    )


def leg_speed(with_prev: DataFrame) -> DataFrame:
    """Add ``km``, ``hours`` and ``speed_kmh`` to rows that have a previous position.

    ``hours`` is the signed gap of whole event seconds; ``speed_kmh`` is NULL for a
    zero gap rather than infinite.
    """
    km = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    hours = (F.col("t") - F.col("prev_t")).cast("double") / F.lit(3600.0)
    return (
        with_prev.where(F.col("prev_t").isNotNull())
        .withColumn("km", km)
        .withColumn("hours", hours)
        .withColumn("speed_kmh", F.try_divide(F.col("km"), F.col("hours")))
    )


def travel_distance(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Great-circle km of every consecutive leg of every user."""
    return leg_speed(with_previous_position(clean, settings)).select("txn_id", "prev_txn_id", "user_id", "km")


def travel_speed(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Elapsed hours and km/h of every consecutive leg of every user."""
    return leg_speed(with_previous_position(clean, settings)).select(
        "txn_id", "prev_txn_id", "user_id", "km", "hours", "speed_kmh"
    )


def flag_fast_legs(legs: DataFrame, settings: RuleSettings, id_col: str = "txn_id") -> DataFrame:
    """Legs over the speed threshold, as alerts labelled for impossible travel."""
    fast = legs.where(F.col("speed_kmh") > F.lit(settings.max_speed_kmh))
    return tag_alerts(fast, LABEL_TRAVEL, (id_col,))


def impossible_travel(
    clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, order: str = "event", id_col: str = "txn_id"
) -> DataFrame:
    """Transactions reached from the user's previous position at over the speed threshold."""
    legs = leg_speed(with_previous_position(clean, settings, order, id_col))
    return flag_fast_legs(legs, settings, id_col)


def seeded_impossible_travel(
    clean: DataFrame, stored: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impossible travel continuing from stored last positions.

    ``stored`` holds one row per user (user_id, latitude, longitude, event_time)
    from an earlier run. It acts as the previous row of the user's first
    positioned transaction, whatever its time; a later stored time gives a
    negative gap and no alert. Only first rows (one per user) meet the store,
    so the join never sees the bulk of the data.
    """
    with_prev = with_previous_position(clean, settings)
    seeded_prev = stored.select(
        "user_id",
        F.col("latitude").alias("_s_lat"),
        F.col("longitude").alias("_s_lon"),
        F.col("event_time").alias("_s_time"),
    )
    firsts = (
        with_prev.where(F.col("prev_t").isNull())
        .join(seeded_prev, "user_id", "left")
        .withColumn("prev_latitude", F.col("_s_lat"))
        .withColumn("prev_longitude", F.col("_s_lon"))
        .withColumn("prev_event_time", F.col("_s_time"))
        .withColumn("prev_t", F.floor(F.unix_micros("_s_time") / F.lit(1_000_000)).cast("long"))
        .drop("_s_lat", "_s_lon", "_s_time")
    )
    rest = with_prev.where(F.col("prev_t").isNotNull())
    legs = leg_speed(rest.unionByName(firsts))
    return flag_fast_legs(legs, settings)
