"""Lookups against the card and holder tables, distance from home, position masking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.geo import haversine_km, jitter_position
from cardsentry.operators.validate import has_position


def enrich_transactions(txns: DataFrame, cards: DataFrame, homes: DataFrame, id_col: str = "txn_id") -> DataFrame:
    """Add the card's owner and account limit and the owner's home position.

    Both lookups are left joins on unique keys, so no row is dropped or
    repeated; a missing card or holder gives NULLs. Cards meet their owners'
    homes first, so the transactions are joined once. Adaptive execution
    broadcasts a side only when its measured size allows it. Works on a stream
    as a stream-static join.
    """
    accounts = cards.select(
        "card_id", F.col("user_id").alias("account_user_id"), F.col("limit").alias("account_limit")
    )
    home = homes.select(F.col("user_id").alias("account_user_id"), "home_latitude", "home_longitude")
    return (
        txns.select(id_col, "card_id", "user_id", "limit")
        .join(accounts.join(home, "account_user_id", "left"), "card_id", "left")
        .select(
            id_col, "card_id", "user_id", "limit", "account_user_id", "account_limit",
            "home_latitude", "home_longitude",
        )
    )


def home_distance(clean: DataFrame, homes: DataFrame) -> DataFrame:
    """Great-circle km from each positioned transaction to its holder's home (NULL if unknown)."""
    rows = clean.where(has_position(clean)).select("txn_id", "user_id", "latitude", "longitude")
    joined = rows.join(homes.select("user_id", "home_latitude", "home_longitude"), "user_id", "left")
    km = haversine_km(F.col("home_latitude"), F.col("home_longitude"), F.col("latitude"), F.col("longitude"))
    return joined.select("txn_id", "user_id", "home_latitude", "home_longitude", km.alias("km_from_home"))


def jitter_locations(clean: DataFrame, radius_m: float = 100.0, seed: int = 0) -> DataFrame:
    """Each positioned transaction moved to a uniform random point within ``radius_m``.

    The draws are a hash of (seed, txn_id), so the output is the same on every
    run and partitioning.
    """
    rows = clean.where(has_position(clean))
    lat, lon = jitter_position(F.col("latitude"), F.col("longitude"), F.col("txn_id"), radius_m, seed)
    return rows.select("txn_id", lat.alias("latitude"), lon.alias("longitude"))
