"""The last-location store: each user's latest position, loading it and merging a run into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.timefmt import parse_wire_time
from cardsentry.operators.validate import has_position

# A decimal number as a program prints a float, exponent form allowed.
_DECIMAL = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"


def last_known_location(clean: DataFrame, id_col: str = "txn_id", order_col: str = "t") -> DataFrame:
    """Per user, the last positioned row in (``order_col``, id) order.

    A ``max_by`` aggregation: map-side partial results keep a hot user to one
    small row per task before the shuffle.
    """
    rows = clean.where(has_position(clean))
    last = rows.groupBy("user_id").agg(
        F.max_by(
            F.struct(id_col, "latitude", "longitude", "event_time", "timestamp"),
            F.struct(order_col, id_col),
        ).alias("_last")
    )
    return last.select(
        "user_id",
        F.col(f"_last.{id_col}").alias(id_col),
        "_last.latitude",
        "_last.longitude",
        "_last.event_time",
        "_last.timestamp",
    )


def load_location_store(store: DataFrame) -> DataFrame:
    """Parse store entries ``"lat,lon,YYYY-MM-DD HH:MM:SS"`` keyed by decimal user ids.

    Keys of other tenants, malformed values and non-finite numbers are skipped.
    """
    parts = F.split(F.col("stored"), ",", -1)
    lat_text, lon_text, ts_text = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    lat, lon = lat_text.cast("double"), lon_text.cast("double")
    user_id = F.col("user_key").try_cast("bigint")
    event_time = parse_wire_time(ts_text)

    def finite(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))

    ok = (
        F.col("user_key").rlike(r"\A(0|[1-9][0-9]*)\z")
        & user_id.isNotNull()
        & (F.size(parts) == 3)
        & lat_text.rlike(rf"\A{_DECIMAL}\z")
        & lon_text.rlike(rf"\A{_DECIMAL}\z")
        & finite(lat)
        & finite(lon)
        & event_time.isNotNull()
    )
    return store.where(ok).select(
        user_id.alias("user_id"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        ts_text.alias("timestamp"),
        event_time.alias("event_time"),
    )


def last_location_upsert(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge a run's last positions into the parsed store, one row per user.

    Users of the run take its position whatever the stored time (the store
    overwrites); other users keep theirs. Both sides hold one row per user,
    so the full outer join on user_id has no hot key.
    """
    batch = latest.select(
        "user_id", F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"), F.col("timestamp").alias("b_ts")
    )
    merged = stored.select("user_id", "latitude", "longitude", "timestamp").join(batch, "user_id", "full_outer")
    from_batch = F.col("b_ts").isNotNull()
    return merged.select(
        "user_id",
        F.when(from_batch, F.col("b_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(from_batch, F.col("b_lon")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(from_batch, F.col("b_ts")).otherwise(F.col("timestamp")).alias("timestamp"),
        F.when(from_batch, F.lit("batch")).otherwise(F.lit("store")).alias("source"),
    )


def store_entries(merged: DataFrame) -> DataFrame:
    """Store rows ``(user_key, stored)`` for a merged store, in the store's text form."""
    return merged.select(
        F.col("user_id").cast("string").alias("user_key"),
        F.concat_ws(",", F.col("latitude").cast("string"), F.col("longitude").cast("string"), F.col("timestamp")).alias(
            "stored"
        ),
    )
