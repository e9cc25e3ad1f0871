"""Column names, wire layouts, alert labels and rule settings."""

from __future__ import annotations

from dataclasses import dataclass

# Alert labels, one per rule, exactly as they travel on the alert topic.
LABEL_TRAVEL = "High speed detected"
LABEL_BURST = "High frequency of transactions"
LABEL_BREACH = "Limit breach detected"

# Field order of a transaction message on the wire.
TXN_WIRE_FIELDS = ("card_id", "user_id", "latitude", "longitude", "value", "limit", "timestamp")

# Field order of an alert message on the wire: the label comes before the time.
ALERT_WIRE_FIELDS = ("card_id", "user_id", "latitude", "longitude", "value", "limit", "anomaly", "timestamp")

# Columns of a landed transaction row.
TXN_COLUMNS = (
    "txn_id", "ingest_ts", "card_id", "user_id", "latitude", "longitude", "value", "limit", "timestamp",
)


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds of the three rules and the partitioning knobs of their jobs.

    The thresholds default to the detection job's constants. The segment
    settings cut every user's and card's history into time segments of one
    width, so that a hot key is spread over many tasks instead of one; they
    never change a result.
    """

    max_speed_kmh: float = 900.0
    burst_min_count: int = 4          # a minute alerts when it holds more than 3 rows
    burst_window_seconds: int = 60
    breach_min_count: int = 3         # a trigger alerts with 3 or more members
    lookback_seconds: int = 60        # members lie in (t - 60, t]
    travel_segment_seconds: int = 600
    breach_segment_seconds: int = 300


DEFAULT_SETTINGS = RuleSettings()
