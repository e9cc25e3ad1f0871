"""Repeated limit breaches: three or more of a card's recent payments over a limit.

For each arriving row ``r`` of a card, its *members* are the card's rows ``m``
with ``r.t - 60 < m.t <= r.t``, ``(m.t, m.id) <= (r.t, r.id)`` and
``m.value > r.limit`` (the arriving row's limit). ``r`` triggers an alert when
it has three or more members.

Counting members never pairs rows. Each card's history is cut into time
segments (``breach_segment_seconds``), and a segment also receives the rows
around it that its own rows need: 59 seconds before it to count members, and
59 seconds after it to find the triggers of its last rows. Within a
(card, segment, limit) window partition the members of ``r`` are a difference
of two running sums: rows up to ``r`` in (t, id) order, minus rows at or before
``r.t - 60``. All of it happens behind one shuffle by (card, segment), and a
hot card is spread over many segments.

A card whose limit changes inside a segment has its segment rows replicated
once per distinct limit, which is what lets the threshold be a constant
within a partition.

Only the pair outputs (every member of every trigger, or every row of a
card's trailing minute) are joins, and those joins are equi-joins on
(card, minute bucket) whose size is the output's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.alerts import tag_alerts
from cardsentry.schema import DEFAULT_SETTINGS, LABEL_BREACH, RuleSettings

SEG = "_seg"
OFFSET = "_offset"
LIM = "_lim"
AS_OF = "_as_of"


def _segment(t: Column, width: int) -> Column:
    return F.floor(t / F.lit(width)).cast("long")


def _counted(rows: DataFrame, settings: RuleSettings, id_col: str, ahead: bool, arrival: str | None = None, triggers_only: bool = False) -> DataFrame:
    """Rows of every (card, segment, limit) with ``n_over``: trailing rows over ``_lim``.

    Each segment holds its own rows, those of the lookback before it and, with
    ``ahead``, those of the lookback after it. ``_offset`` is a row's distance in
    seconds from the segment's start, so a segment's own rows have
    ``0 <= _offset < breach_segment_seconds``. Limits are those of rows that can
    be triggers there, which earlier rows cannot. With ``arrival``, the counts
    are repeated for each different value of that column in a segment, over the
    rows that had arrived by then (``_as_of``). With ``triggers_only``, segments
    that cannot have a trigger are left out, before anything else is done with
    their rows: those with too few rows over the least limit.
    """
    width, back = settings.breach_segment_seconds, settings.lookback_seconds
    if width < back:
        raise ValueError("breach_segment_seconds must be at least lookback_seconds")
    own = _segment(F.col("t"), width)
    inside = F.col("t") - own * width
    segments = [own, F.when(inside > width - back, own + 1)]
    if ahead:
        segments.append(F.when(inside < back - 1, own - 1))
    placed = rows.withColumn(SEG, F.explode(F.array_compact(F.array(*segments))))
    placed = placed.repartition("card_id", SEG)
    keys = ["card_id", SEG]
    if triggers_only:
        segment = Window.partitionBy(*keys)
        # Copies of a row still count here, which leaves out no segment too many.
        least = F.min(F.when(F.col("t") >= F.col(SEG) * width, F.col("limit"))).over(segment)
        counted = placed.withColumn("_least", least).withColumn("_n", F.count_if(F.col("value") > F.col("_least")).over(segment))
        placed = counted.where(F.col("_n") >= settings.breach_min_count).drop("_least", "_n")
    placed = placed.distinct().withColumn(OFFSET, F.col("t") - F.col(SEG) * width)
    if arrival:
        arrivals = F.collect_set(arrival).over(Window.partitionBy(*keys))
        placed = placed.withColumn("_arrivals", arrivals).withColumn(AS_OF, F.explode("_arrivals")).drop("_arrivals")
        placed = placed.where(F.col(arrival) <= F.col(AS_OF))
        keys.append(AS_OF)
    limits = F.collect_set(F.when(F.col(OFFSET) >= 0, F.col("limit"))).over(Window.partitionBy(*keys))
    replicated = placed.withColumn("_lims", limits).withColumn(LIM, F.explode("_lims")).drop("_lims")

    over = (F.col("value") > F.col(LIM)).cast("long")
    part = Window.partitionBy(*keys, LIM)
    upto_row = part.orderBy("t", id_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    too_old = part.orderBy("t").rangeBetween(Window.unboundedPreceding, -back)
    return replicated.withColumn("n_over", F.sum(over).over(upto_row) - F.coalesce(F.sum(over).over(too_old), F.lit(0)))


def trailing_breach_counts(
    clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, id_col: str = "txn_id"
) -> DataFrame:
    """Every row with ``n_over``: its card's trailing-window rows over this row's limit.

    Output columns: ``id_col``, card_id, t, event_time, limit, n_over.
    """
    rows = clean.select(id_col, "card_id", "t", "event_time", "value", "limit")
    return (
        _counted(rows, settings, id_col, ahead=False)
        .where((F.col(OFFSET) >= 0) & (F.col("limit") == F.col(LIM)))
        .select(id_col, "card_id", "t", "event_time", "limit", "n_over")
    )


def breach_triggers(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, id_col: str = "txn_id") -> DataFrame:
    """Rows with at least ``breach_min_count`` members."""
    counts = trailing_breach_counts(clean, settings, id_col)
    return counts.where(F.col("n_over") >= F.lit(settings.breach_min_count))


def _trailing_pairs(anchors: DataFrame, members: DataFrame, back: int, id_col: str) -> DataFrame:
    """Equi-join anchors to the same card's members of their trailing window.

    Buckets are ``back`` seconds wide, so an anchor's window spans its own
    bucket and the one before: each anchor is sent to both and each member to
    its own, and the range test removes the rest. Both sides are shuffled by
    (card, bucket), which also collapses identical copies of a row.
    """
    a = anchors.withColumn("_b", F.explode(F.array(_segment(F.col("a_t"), back), _segment(F.col("a_t"), back) - 1)))
    a = a.repartition("card_id", "_b").distinct()
    m = members.withColumn("_b", _segment(F.col("m_t"), back)).repartition("card_id", "_b").distinct()
    in_window = (
        (F.col("m_t") > F.col("a_t") - back)
        & ((F.col("m_t") < F.col("a_t")) | ((F.col("m_t") == F.col("a_t")) & (F.col("m_id") <= F.col("a_id"))))
    )
    return a.join(m, ["card_id", "_b"]).where(in_window).drop("_b")


def recent_card_history(
    clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, id_col: str = "txn_id"
) -> DataFrame:
    """Every (anchor, member) pair of a card within the anchor's trailing window, itself included."""
    anchors = clean.select(
        "card_id", F.col(id_col).alias("a_id"), F.col("t").alias("a_t"), F.col("limit").alias("anchor_limit")
    )
    members = clean.select(
        "card_id",
        F.col(id_col).alias("m_id"),
        F.col("t").alias("m_t"),
        F.col("value").alias("member_value"),
        F.col("event_time").alias("member_event_time"),
    )
    pairs = _trailing_pairs(anchors, members, settings.lookback_seconds, id_col)
    return pairs.select(
        F.col("a_id").alias(id_col),
        F.col("m_id").alias(f"member_{id_col}"),
        "anchor_limit",
        "member_value",
        "member_event_time",
    )


def limit_breaches(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, id_col: str = "txn_id") -> DataFrame:
    """One alert per (trigger, member): every member of every trigger, repeated under each."""
    triggers = breach_triggers(clean, settings, id_col).select(
        "card_id", F.col(id_col).alias("a_id"), F.col("t").alias("a_t"), F.col("limit").alias("a_limit")
    )
    members = clean.select(
        "card_id", F.col(id_col).alias("m_id"), F.col("t").alias("m_t"), *[
            F.col(c) for c in clean.columns if c not in ("card_id",)
        ]
    )
    pairs = _trailing_pairs(triggers, members, settings.lookback_seconds, id_col).where(
        F.col("value") > F.col("a_limit")
    )
    return tag_alerts(pairs.withColumn("trigger_id", F.col("a_id")), LABEL_BREACH, ("trigger_id", id_col))


def breach_members(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, id_col: str = "txn_id") -> DataFrame:
    """Rows of ``clean`` that are a member of at least one trigger, each once, columns unchanged.

    A row ``m`` is a member of some trigger exactly when the first trigger at or
    after it, among triggers whose limit is below ``m.value``, is less than the
    lookback ahead. Per (card, segment, limit) that first trigger is a running
    ``last(..., ignorenulls)`` in reverse time order, so no pair of rows is ever
    formed.
    """
    flagged = _members(_counted(clean, settings, id_col, ahead=True, triggers_only=True), settings, id_col, [SEG])
    # A row flagged under two limits of its segment appears once per limit, in one partition.
    return flagged.select(*clean.columns, SEG).distinct().drop(SEG)


def _is_trigger(settings: RuleSettings) -> Column:
    return (F.col(OFFSET) >= 0) & (F.col("limit") == F.col(LIM)) & (F.col("n_over") >= F.lit(settings.breach_min_count))


def _may_be_member(settings: RuleSettings) -> Column:
    return F.col(OFFSET).between(0, settings.breach_segment_seconds - 1) & (F.col("value") > F.col(LIM))


def _members(counted: DataFrame, settings: RuleSettings, id_col: str, keys: list[str]) -> DataFrame:
    """The segments' own rows that are members of a trigger, once for each limit."""
    reverse = (
        Window.partitionBy("card_id", *keys, LIM)
        .orderBy(F.col("t").desc(), F.col(id_col).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_trigger = F.last(F.when(_is_trigger(settings), F.col("t")), ignorenulls=True).over(reverse)
    return counted.withColumn("_next_t", next_trigger).where(
        _may_be_member(settings) & (F.col("_next_t") - F.col("t") < settings.lookback_seconds)
    )


def first_breach_days(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, arrival: str = "day", id_col: str = "txn_id") -> DataFrame:
    """``id_col``, card_id, user_id and ``arrival``: from when on a row is a member of a trigger, seen by what had arrived.

    A row stays a member, since later arrivals only add members and triggers.
    """
    rows = clean.select(id_col, "card_id", "user_id", "t", "value", "limit", arrival)
    flagged = _members(_counted(rows, settings, id_col, ahead=True, arrival=arrival, triggers_only=True), settings, id_col, [SEG, AS_OF])
    return flagged.groupBy("card_id", SEG, id_col, "user_id").agg(F.min(AS_OF).alias(arrival)).drop(SEG)


def strongest_triggers(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, id_col: str = "txn_id") -> DataFrame:
    """Members of triggers with ``n_members``, the members of the strongest trigger that holds the row.

    Triggers of the row's own second count from the row on. Those of later seconds
    come from a sliding maximum over one value for each second, so a busy card
    costs no more than its seconds.
    """
    rows = clean.select(id_col, "card_id", "user_id", "t", "value", "limit")
    counted = _counted(rows, settings, id_col, ahead=True, triggers_only=True)
    size = F.when(_is_trigger(settings), F.col("n_over"))
    same_second = (
        Window.partitionBy("card_id", SEG, LIM, "t").orderBy(F.col(id_col).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    member = F.struct(F.col(id_col), "user_id", F.max(size).over(same_second).alias("own"))
    seconds = counted.select("card_id", SEG, LIM, "t", size.alias("size"), F.when(_may_be_member(settings), member).alias("member"))
    seconds = seconds.groupBy("card_id", SEG, LIM, "t").agg(F.max("size").alias("size"), F.collect_list("member").alias("members"))
    ahead = Window.partitionBy("card_id", SEG, LIM).orderBy("t").rangeBetween(1, settings.lookback_seconds - 1)
    found = seconds.withColumn("later", F.max("size").over(ahead)).select("card_id", SEG, "later", F.inline("members"))
    strongest = found.groupBy("card_id", SEG, id_col, "user_id").agg(F.max(F.greatest("own", "later")).alias("n_members"))
    return strongest.where(F.col("n_members").isNotNull()).drop(SEG)


def limit_breaches_once(
    clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS, id_col: str = "txn_id"
) -> DataFrame:
    """Every row that is a member of some trigger, once, as a limit-breach alert."""
    return tag_alerts(breach_members(clean, settings, id_col), LABEL_BREACH, (id_col,))
