"""How late transactions change alerts: what each day's arrivals raise and withdraw.

No rule is run again for each day. Bursts and breaches only grow, so each alert has
one day on which it is complete. A travel alert depends on the row before it among
those that had arrived. That predecessor changes only when a row arrives between
the two, so two searches find all versions: the nearest earlier row that arrived no
later than this one, and the nearest later row that did.

Nearly always these are the direct neighbours. For the others, days are halved again
and again: a row is listed once for each span of days around its arrival, and "up to
day D" is a union of few such spans, in each of which the last row counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.breaches import first_breach_days
from cardsentry.operators.bursts import first_burst_days
from cardsentry.operators.cascade import identity
from cardsentry.operators.ordering import latest_value, previous_row
from cardsentry.operators.travel import leg_speed
from cardsentry.operators.validate import has_position
from cardsentry.schema import DEFAULT_SETTINGS, LABEL_BREACH, LABEL_BURST, LABEL_TRAVEL, RuleSettings

DAY_SECONDS = 86_400
ROW = ("txn_id", "card_id", "t", "latitude", "longitude", "day")


def arrival_day(ts: str = "ingest_ts") -> Column:
    """Days from 1970-01-01 UTC to the day of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(DAY_SECONDS * 1_000_000)).cast("int")


def _last_arrived(asking: DataFrame, rows: DataFrame, order: tuple[str, str], days: tuple[int, int], width: int) -> DataFrame:
    """For each ``txn_id`` of ``asking`` (as ``asks``), ``found``: the last row before it in ``order`` whose day is not after its own.

    Both hold ``user_id``, ``order`` and the columns ``ROW``. ``days`` is the range of all days.
    """
    levels = F.lit([*range((days[1] - days[0] + 1).bit_length())])
    day = F.col("day") - days[0]
    span = lambda number, odd: lambda level: F.when(
        F.call_function("shiftright", number, level) % 2 == int(odd),
        F.struct(level.alias("level"), (F.call_function("shiftright", number, level) - int(odd)).alias("span")),
    )
    spans = lambda number, odd: F.inline(F.array_compact(F.transform(levels, span(number, odd))))
    content = F.struct(*ROW).alias("content")
    # A row that asks stands just before its own place.
    asked = asking.select("user_id", *order, F.lit(0).alias("own"), F.col("txn_id").alias("asks"), F.lit(None).cast(rows.select(content).schema[0].dataType).alias("content"), spans(day + 1, True))
    concerned = rows.join(asking.select("user_id").distinct(), "user_id", "left_semi")
    listed = concerned.select("user_id", *order, F.lit(1).alias("own"), F.lit(None).cast("long").alias("asks"), content, spans(day, False))
    seen = latest_value(asked.unionByName(listed), ["user_id", "level", "span"], (*order, "own"), "content", width, "found")
    found = seen.where((F.col("own") == 0) & F.col("found").isNotNull())
    nearest = F.struct(*[F.col(f"found.{c}") for c in ("t", "txn_id")])
    direction = F.max_by if order[0] == "t" else F.min_by
    return found.groupBy("asks").agg(direction("found", nearest).alias("found"))


def travel_versions(clean: DataFrame, settings: RuleSettings, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows with a predecessor as ``prev_*`` and ``since``, the day from which it is the one known."""
    width = settings.travel_segment_seconds
    rows = clean.where(has_position(clean)).select("user_id", *ROW)
    backwards = ("_t", "_id")
    linked = keep(previous_row(rows, "user_id", ("t", "txn_id"), ROW, width, next_prefix="next_"))
    linked = linked.withColumn("_t", -F.col("t")).withColumn("_id", -F.col("txn_id"))
    event_day = F.floor(F.col("t") / DAY_SECONDS)
    low, high, ahead = linked.agg(F.min("day"), F.max("day"), F.max(event_day - F.col("day"))).first()
    if low is None:
        low, high, ahead = 0, 0, 0

    neighbour = lambda prefix: F.struct(*[F.col(prefix + c).alias(c) for c in ROW]).alias("other")
    this = F.struct(*ROW).alias("this")
    search = lambda asking, order: (
        asking.select("user_id", this).join(
            _last_arrived(asking, linked, order, (low, high), width), F.col("this.txn_id") == F.col("asks")
        ).select("user_id", "this", F.col("found").alias("other"))
    )
    # Its predecessor when a row arrives.
    known = linked.where("prev_day <= day").select("user_id", this, neighbour("prev_"))
    first = known.unionByName(search(linked.where("prev_day > day"), ("t", "txn_id")))
    first = first.select("user_id", F.col("this").alias("row"), F.col("other").alias("prev"), F.col("this.day").alias("since"))
    # The row that gets a newly arrived one as its predecessor. Only rows later than all that follow can lack it next to them.
    known = linked.where("next_day < day").select("user_id", this, neighbour("next_"))
    late = linked.where((F.col("next_day") > F.col("day")) & (F.col("day") > event_day - max(ahead, 0)))
    moved = known.unionByName(search(late, backwards)).where("other.day < this.day")
    moved = moved.select("user_id", F.col("other").alias("row"), F.col("this").alias("prev"), F.col("this.day").alias("since"))
    return first.unionByName(moved).select("user_id", "row.*", *[F.col(f"prev.{c}").alias(f"prev_{c}") for c in ROW], "since")


def travel_changes(clean: DataFrame, settings: RuleSettings, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Days on which a row's travel alert is raised or withdrawn."""
    legs = leg_speed(travel_versions(clean, settings, keep))
    fast = F.coalesce(F.col("speed_kmh") > settings.max_speed_kmh, F.lit(False))
    # Without an alert, a row's first version changes nothing.
    versions = legs.withColumn("fast", fast).where("fast OR since > day")
    before = F.lag("fast", 1, False).over(Window.partitionBy("txn_id").orderBy("since"))
    changed = versions.withColumn("before", before).where("fast != before")
    return changed.select("txn_id", "card_id", "user_id", F.col("since").alias("day"), F.when(F.col("fast"), "raised").otherwise("withdrawn").alias("change"))


def daily_alert_changes(
    clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, keep: Callable[[DataFrame], DataFrame] = identity
) -> DataFrame:
    """Alerts of the three rules that a day's arrivals raise or withdraw, by UTC day of ``ingest_ts``.

    ``keep`` is applied to rows that are read more than once, for instance
    :func:`cardsentry.session.cut_lineage`.
    """
    rows = clean.withColumn("day", arrival_day())
    raised = F.lit("raised").alias("change")
    changes = (
        (LABEL_TRAVEL, travel_changes(rows, settings, keep)),
        (LABEL_BURST, first_burst_days(rows, settings).select("*", raised)),
        (LABEL_BREACH, first_breach_days(rows, settings).select("*", raised)),
    )
    union = None
    for label, found in changes:
        named = found.select(
            F.date_from_unix_date("day").alias("run_day"), F.lit(label).alias("anomaly"), "txn_id", "card_id", "user_id", "change"
        )
        union = named if union is None else union.unionByName(named)
    return union
