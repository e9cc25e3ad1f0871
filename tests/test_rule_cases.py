"""Hand-worked boundary cases of the three rules and their cascade."""

import pytest

from cardsentry.operators import breaches, bursts, cascade, travel
from cardsentry.schema import RuleSettings
from tests.landed import clean

SMALL_SEGMENTS = RuleSettings(travel_segment_seconds=60, breach_segment_seconds=60)


def ids(df, col="txn_id"):
    return sorted(r[0] for r in df.select(col).collect())


def pairs(df):
    return sorted((r.trigger_id, r.txn_id) for r in df.collect())


TRAVEL_CASES = {
    "first sighting": ([dict(at=0)], "event", []),
    "889.56 km/h": ([dict(at=0), dict(lon=8.0, at=3600)], "event", []),
    "900.68 km/h": ([dict(at=0), dict(lon=8.1, at=3600)], "event", [2]),
    "history is per user": ([dict(at=0), dict(lon=1.0, at=60, card=2)], "event", [2]),
    "flagged row moves on": ([dict(at=0), dict(lon=1.0, at=60), dict(lon=1.0, at=120)], "event", [2]),
    "zero gap": ([dict(at=0), dict(lon=1.0, at=0)], "event", []),
    "antimeridian": ([dict(lon=179.5, at=0), dict(lon=-179.5, at=3600)], "event", []),
    "event order": ([dict(at=60), dict(lon=1.0, at=0)], "event", [1]),
    "arrival order": ([dict(at=60), dict(lon=1.0, at=0)], "arrival", []),
    "antipodes": ([dict(lat=2.5, at=0), dict(lat=-2.5, lon=180.0, at=86400)], "event", []),
}


@pytest.mark.parametrize("settings", [RuleSettings(), SMALL_SEGMENTS], ids=["default", "small-segments"])
@pytest.mark.parametrize("case", sorted(TRAVEL_CASES))
def test_travel(spark, case, settings):
    rows, order, want = TRAVEL_CASES[case]
    got = travel.impossible_travel(clean(spark, rows), settings, order=order)
    assert ids(got) == want
    assert {r.anomaly for r in got.collect()} <= {"High speed detected"}


def test_travel_legs_are_symmetric_and_bounded(spark):
    rows = [dict(lat=0.0, lon=0.0, at=0), dict(lat=10.0, lon=20.0, at=7200), dict(lat=0.0, lon=0.0, at=14400)]
    legs = travel.travel_speed(clean(spark, rows)).orderBy("txn_id").collect()
    assert legs[0].km == pytest.approx(legs[1].km)
    assert legs[0].hours == 2.0 and legs[0].speed_kmh == pytest.approx(legs[0].km / 2)


BURST_CASES = {
    "three is not enough": ([0, 10, 20], [], None),
    "whole window": ([0, 10, 20, 59], [1, 2, 3, 4], None),
    "window end is exclusive": ([57, 58, 59, 60], [], None),
    "count is per user": ([0, 10, 20, 30], [1, 2, 3, 4], "alternate"),
}


@pytest.mark.parametrize("case", sorted(BURST_CASES))
def test_bursts(spark, case):
    times, want, cards = BURST_CASES[case]
    rows = [dict(at=t, card=(1 + i % 2) if cards else 1) for i, t in enumerate(times)]
    assert ids(bursts.transaction_bursts(clean(spark, rows))) == want


LIMIT_CASES = {
    "two is not enough": ([(150, 0), (150, 10)], None, []),
    "just inside the look-back": ([(150, 0), (150, 10), (150, 59)], None, [(3, 1), (3, 2), (3, 3)]),
    "lower bound is strict": ([(150, 0), (150, 10), (150, 60)], None, []),
    "equal is not over": ([(150, 0), (150, 10), (100, 20)], None, []),
    "each trigger emits again": (
        [(150, 0), (150, 10), (150, 20), (150, 30)], None,
        [(3, 1), (3, 2), (3, 3), (4, 1), (4, 2), (4, 3), (4, 4)],
    ),
    "under-limit row triggers": ([(150, 0), (150, 10), (150, 20), (5, 30)], None, [(3, 1), (3, 2), (3, 3), (4, 1), (4, 2), (4, 3)]),
    "arriving row's limit": ([(80, 0), (80, 10), (80, 20)], [100, 100, 50], [(3, 1), (3, 2), (3, 3)]),
    "ties are kept": ([(150, 5), (150, 5), (150, 5)], None, [(3, 1), (3, 2), (3, 3)]),
}


@pytest.mark.parametrize("settings", [RuleSettings(), SMALL_SEGMENTS], ids=["default", "small-segments"])
@pytest.mark.parametrize("case", sorted(LIMIT_CASES))
def test_limit_breaches(spark, case, settings):
    spec, limits, want = LIMIT_CASES[case]
    rows = [dict(value=v, at=t, limit=(limits[i] if limits else 100)) for i, (v, t) in enumerate(spec)]
    df = clean(spark, rows)
    assert pairs(breaches.limit_breaches(df, settings)) == want
    assert ids(breaches.limit_breaches_once(df, settings)) == sorted({m for _, m in want})
    counts = {r.txn_id: r.n_over for r in breaches.trailing_breach_counts(df, settings).collect()}
    triggers = {t for t, _ in want}
    assert {k for k, n in counts.items() if n >= 3} == triggers


def test_breach_halo_crosses_segments(spark):
    # Three breaches straddling a segment boundary (segment of 60 s starting at 60).
    rows = [dict(value=150, at=50), dict(value=150, at=59), dict(value=150, at=61)]
    df = clean(spark, rows)
    assert pairs(breaches.limit_breaches(df, SMALL_SEGMENTS)) == [(3, 1), (3, 2), (3, 3)]
    assert ids(breaches.limit_breaches_once(df, SMALL_SEGMENTS)) == [1, 2, 3]


def test_cascade(spark):
    rows = [dict(value=150, at=t, lon=float(i % 2)) for i, t in enumerate([0, 10, 20, 30, 40])]
    df = clean(spark, rows)
    got = cascade.anomaly_cascade(df, emit="each_trigger")
    assert pairs(got) == [(4, 2), (4, 3), (4, 4), (5, 2), (5, 3), (5, 4), (5, 5)]
    assert {r.anomaly for r in got.collect()} == {"Limit breach detected"}
    assert ids(cascade.anomaly_cascade(df, emit="once")) == [2, 3, 4, 5]
    assert ids(cascade.travel_then_burst(df)) == [2, 3, 4, 5]


def test_independent_rules_keep_their_labels(spark):
    rows = [dict(value=150, at=t, lon=float(i % 2)) for i, t in enumerate([0, 10, 20, 30, 40])]
    got = cascade.independent_anomalies(clean(spark, rows)).collect()
    by_label = {}
    for r in got:
        by_label.setdefault(r.anomaly, set()).add(r.txn_id)
    assert by_label == {
        "High speed detected": {2, 3, 4, 5},
        "High frequency of transactions": {1, 2, 3, 4, 5},
        "Limit breach detected": {1, 2, 3, 4, 5},
    }


WIDER_SEGMENTS = RuleSettings(travel_segment_seconds=120, breach_segment_seconds=120)


@pytest.mark.parametrize("case", sorted(LIMIT_CASES))
def test_limit_breaches_with_wider_segments(spark, case):
    spec, limits, want = LIMIT_CASES[case]
    rows = [dict(value=v, at=t, limit=(limits[i] if limits else 100)) for i, (v, t) in enumerate(spec)]
    df = clean(spark, rows)
    assert pairs(breaches.limit_breaches(df, WIDER_SEGMENTS)) == want
    assert ids(breaches.limit_breaches_once(df, WIDER_SEGMENTS)) == sorted({m for _, m in want})


@pytest.mark.parametrize("case", sorted(TRAVEL_CASES))
def test_travel_with_wider_segments(spark, case):
    rows, order, want = TRAVEL_CASES[case]
    assert ids(travel.impossible_travel(clean(spark, rows), WIDER_SEGMENTS, order=order)) == want


def test_quiet_cards_are_left_out_before_triggers_are_sought(spark):
    # Card 1 has three payments over a limit, card 2 has one; every row has a copy.
    rows = [(card * 10 + i, card, 1, 1000 + i, 50.0, 10.0) for card, n in ((1, 3), (2, 1)) for i in range(n)] * 2
    placed = spark.createDataFrame(rows, "txn_id BIGINT, card_id BIGINT, user_id BIGINT, t BIGINT, value DOUBLE, `limit` DOUBLE")
    counted = breaches._counted(placed, RuleSettings(), "txn_id", ahead=True, triggers_only=True)
    assert sorted((r.txn_id, r.n_over) for r in counted.collect()) == [(10, 1), (11, 2), (12, 3)]
    assert [(r.user_id, r.n) for r in bursts.user_minute_counts(placed).collect()] == [(1, 4)]
