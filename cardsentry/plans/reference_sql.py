"""Reference SQL of the batch jobs, for DuckDB over the landed tables.

Each constant states in plain SQL what one job of :mod:`cardsentry.plans.batch`
returns, with the tables registered as views under their own names. The
statements are written for clarity, not speed: trailing windows are
self-joins and histories are window functions over whole keys, so they are
an independent check of the Spark formulation on small data.
"""

# Valid, deduplicated landed transactions with their event time and epoch seconds.
VALID_TRANSACTIONS = """
d AS (SELECT DISTINCT * FROM card_txns),
parsed AS (
  SELECT d.*,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS et
  FROM d
),
judged AS (
  SELECT *,
    CASE
      WHEN card_id IS NULL OR user_id IS NULL OR value IS NULL OR "limit" IS NULL OR "timestamp" IS NULL THEN 'null_field'
      WHEN NOT isfinite(value) OR NOT isfinite("limit")
        OR (latitude IS NOT NULL AND NOT isfinite(latitude))
        OR (longitude IS NOT NULL AND NOT isfinite(longitude)) THEN 'non_finite'
      WHEN et IS NULL THEN 'bad_time'
    END AS reason
  FROM parsed
),
clean AS (
  SELECT txn_id, ingest_ts, card_id, user_id, latitude, longitude, value, "limit", "timestamp",
         et AS event_time, CAST(epoch(et) AS BIGINT) AS t
  FROM judged WHERE reason IS NULL
)
"""

CLEAN_TRANSACTIONS = f"""
WITH {VALID_TRANSACTIONS}
SELECT txn_id, ingest_ts, card_id, user_id, latitude, longitude, value, "limit", "timestamp", event_time FROM clean
"""

QUARANTINE_TRANSACTIONS = f"""
WITH {VALID_TRANSACTIONS}
SELECT txn_id, ingest_ts, card_id, user_id, latitude, longitude, value, "limit", "timestamp", reason
FROM judged WHERE reason IS NOT NULL
"""

EVENT_TIME = f"""
WITH {VALID_TRANSACTIONS}
SELECT txn_id, "timestamp", event_time, t, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS rendered FROM clean
"""

OVER_LIMIT = f"""
WITH {VALID_TRANSACTIONS}
SELECT txn_id, card_id, user_id, value, "limit", "timestamp" FROM clean WHERE value > "limit"
"""

TAG_ALERTS = f"""
WITH {VALID_TRANSACTIONS}
SELECT txn_id, card_id, user_id, latitude, longitude, value, "limit", 'High speed detected' AS anomaly, "timestamp"
FROM clean
"""

# Consecutive positioned rows of a user, in event order, with haversine km and speed.
LEGS = f"""
{VALID_TRANSACTIONS},
prev AS (
  SELECT txn_id, user_id, card_id, latitude, longitude, value, "limit", "timestamp", event_time, t,
    lag(txn_id) OVER w AS prev_txn_id, lag(latitude) OVER w AS prev_latitude,
    lag(longitude) OVER w AS prev_longitude, lag(event_time) OVER w AS prev_event_time, lag(t) OVER w AS prev_t
  FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY t, txn_id)
),
hav AS (
  SELECT *, power(sin(radians(latitude - prev_latitude) / 2), 2)
          + cos(radians(prev_latitude)) * cos(radians(latitude)) * power(sin(radians(longitude - prev_longitude) / 2), 2) AS a0
  FROM prev WHERE prev_txn_id IS NOT NULL
),
legs AS (
  SELECT *, 2 * 6371 * atan2(sqrt(CASE WHEN a0 > 1 THEN 1 ELSE a0 END), sqrt(1 - CASE WHEN a0 > 1 THEN 1 ELSE a0 END)) AS km,
         (t - prev_t) / 3600.0 AS hours
  FROM hav
),
speeds AS (SELECT *, km / nullif(hours, 0) AS speed_kmh FROM legs)
"""

PREVIOUS_LOCATION = f"""
WITH {LEGS}
SELECT txn_id, user_id, card_id, latitude, longitude, event_time, prev_txn_id, prev_latitude, prev_longitude, prev_event_time
FROM prev
"""

TRAVEL_DISTANCE = f"""
WITH {LEGS}
SELECT txn_id, prev_txn_id, user_id, km FROM speeds
"""

TRAVEL_SPEED = f"""
WITH {LEGS}
SELECT txn_id, prev_txn_id, user_id, km, hours, speed_kmh FROM speeds
"""

IMPOSSIBLE_TRAVEL = f"""
WITH {LEGS}
SELECT txn_id, card_id, user_id, latitude, longitude, value, "limit", 'High speed detected' AS anomaly, "timestamp"
FROM speeds WHERE speed_kmh > 900
"""

# The same rule with each user's rows in arrival order.
IMPOSSIBLE_TRAVEL_ARRIVAL_ORDER = IMPOSSIBLE_TRAVEL.replace("ORDER BY t, txn_id", "ORDER BY ingest_ts, txn_id")

# Parsed entries of the last-location store.
STORE = """
store AS (
  SELECT CAST(user_key AS BIGINT) AS user_id,
         CAST(split_part(stored, ',', 1) AS DOUBLE) AS latitude,
         CAST(split_part(stored, ',', 2) AS DOUBLE) AS longitude,
         split_part(stored, ',', 3) AS "timestamp",
         try_strptime(split_part(stored, ',', 3), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM location_store
  WHERE regexp_full_match(user_key, '0|[1-9][0-9]*') AND TRY_CAST(user_key AS BIGINT) IS NOT NULL
    AND len(string_split(stored, ',')) = 3
    AND regexp_full_match(split_part(stored, ',', 1), '[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?')
    AND regexp_full_match(split_part(stored, ',', 2), '[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?')
    AND isfinite(TRY_CAST(split_part(stored, ',', 1) AS DOUBLE))
    AND isfinite(TRY_CAST(split_part(stored, ',', 2) AS DOUBLE))
    AND regexp_full_match(split_part(stored, ',', 3), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(split_part(stored, ',', 3), '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
"""

LOAD_LOCATION_STORE = f"""
WITH {STORE}
SELECT user_id, latitude, longitude, "timestamp", event_time FROM store
"""

SEEDED_IMPOSSIBLE_TRAVEL = f"""
WITH {VALID_TRANSACTIONS}, {STORE},
pos AS (SELECT * FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
seq AS (
  SELECT user_id, txn_id, card_id, latitude, longitude, value, "limit", "timestamp", t, 1 AS src
  FROM pos
  UNION ALL
  SELECT user_id, NULL, NULL, latitude, longitude, NULL, NULL, "timestamp", CAST(epoch(event_time) AS BIGINT), 0 AS src
  FROM store
),
prev AS (
  SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(t) OVER w AS pt
  FROM seq WINDOW w AS (PARTITION BY user_id ORDER BY src, t, txn_id)
),
hav AS (
  SELECT *, power(sin(radians(latitude - plat) / 2), 2)
          + cos(radians(plat)) * cos(radians(latitude)) * power(sin(radians(longitude - plon) / 2), 2) AS a0
  FROM prev WHERE src = 1 AND pt IS NOT NULL
),
speeds AS (
  SELECT *, 2 * 6371 * atan2(sqrt(least(a0, 1)), sqrt(1 - least(a0, 1))) / nullif((t - pt) / 3600.0, 0) AS speed_kmh
  FROM hav
)
SELECT txn_id, card_id, user_id, latitude, longitude, value, "limit", 'High speed detected' AS anomaly, "timestamp"
FROM speeds WHERE speed_kmh > 900
"""

USER_MINUTE_COUNTS = f"""
WITH {VALID_TRANSACTIONS}
SELECT user_id, to_timestamp(w * 60) AS window_start, to_timestamp(w * 60 + 60) AS window_end, count(*) AS n
FROM (SELECT user_id, floor(t / 60) AS w FROM clean) GROUP BY user_id, w
"""

BURST_MINUTES = f"""
SELECT * FROM ({USER_MINUTE_COUNTS}) WHERE n > 3
"""

TRANSACTION_BURSTS = f"""
WITH {VALID_TRANSACTIONS},
m AS (SELECT *, count(*) OVER (PARTITION BY user_id, floor(t / 60)) AS n FROM clean)
SELECT txn_id, card_id, user_id, latitude, longitude, value, "limit", 'High frequency of transactions' AS anomaly, "timestamp"
FROM m WHERE n > 3
"""

BURSTS_BY_ARRIVAL_TIME = f"""
WITH {VALID_TRANSACTIONS},
m AS (SELECT *, count(*) OVER (PARTITION BY user_id, floor(epoch(ingest_ts) / 60)) AS n FROM clean)
SELECT txn_id, card_id, user_id, latitude, longitude, value, "limit", 'High frequency of transactions' AS anomaly, "timestamp"
FROM m WHERE n > 3
"""

# Every (anchor, member) pair of a card within the anchor's trailing 60 seconds.
PAIRS = f"""
{VALID_TRANSACTIONS},
pairs AS (
  SELECT r.txn_id AS r_id, r.card_id, r.t AS r_t, r.event_time AS r_event_time, r."limit" AS r_limit,
         m.txn_id AS m_id, m.user_id AS m_user_id, m.latitude AS m_lat, m.longitude AS m_lon,
         m.value AS m_value, m."limit" AS m_limit, m."timestamp" AS m_ts, m.event_time AS m_event_time
  FROM clean r JOIN clean m
    ON m.card_id = r.card_id AND m.t > r.t - 60 AND (m.t < r.t OR (m.t = r.t AND m.txn_id <= r.txn_id))
),
counts AS (
  SELECT c.txn_id, c.card_id, c.event_time, c."limit",
         (SELECT count(*) FROM pairs p WHERE p.r_id = c.txn_id AND p.m_value > p.r_limit) AS n_over
  FROM clean c
)
"""

RECENT_CARD_HISTORY = f"""
WITH {PAIRS}
SELECT r_id AS txn_id, m_id AS member_txn_id, r_limit AS anchor_limit, m_value AS member_value, m_event_time AS member_event_time
FROM pairs
"""

TRAILING_BREACH_COUNTS = f"""
WITH {PAIRS}
SELECT txn_id, card_id, event_time, "limit", n_over FROM counts
"""

BREACH_TRIGGERS = f"""
WITH {PAIRS}
SELECT txn_id, card_id, event_time, "limit", n_over FROM counts WHERE n_over >= 3
"""

LIMIT_BREACHES = f"""
WITH {PAIRS}
SELECT p.r_id AS trigger_id, p.m_id AS txn_id, p.card_id, p.m_user_id AS user_id, p.m_lat AS latitude, p.m_lon AS longitude,
       p.m_value AS value, p.m_limit AS "limit", 'Limit breach detected' AS anomaly, p.m_ts AS "timestamp"
FROM pairs p JOIN counts c ON c.txn_id = p.r_id
WHERE c.n_over >= 3 AND p.m_value > p.r_limit
"""

LIMIT_BREACHES_ONCE = f"""
SELECT DISTINCT txn_id, card_id, user_id, latitude, longitude, value, "limit", anomaly, "timestamp"
FROM ({LIMIT_BREACHES})
"""

INDEPENDENT_ANOMALIES = f"""
SELECT * FROM ({IMPOSSIBLE_TRAVEL})
UNION ALL SELECT * FROM ({TRANSACTION_BURSTS})
UNION ALL SELECT * FROM ({LIMIT_BREACHES_ONCE})
"""

ALERT_COUNTS_PER_CARD = f"""
SELECT card_id, anomaly, count(DISTINCT txn_id) AS n_flagged, count(DISTINCT user_id) AS n_users
FROM ({INDEPENDENT_ANOMALIES}) GROUP BY card_id, anomaly
"""

# The serial detector: travel rows, then bursts among them, then breaches among those.
CASCADE = f"""
{LEGS},
stage1 AS (SELECT * EXCLUDE (speed_kmh) FROM speeds WHERE speed_kmh > 900),
stage2 AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY user_id, floor(t / 60)) AS n_min FROM stage1) WHERE n_min > 3
),
cpairs AS (
  SELECT r.txn_id AS r_id, r."limit" AS r_limit, m.*
  FROM stage2 r JOIN stage2 m
    ON m.card_id = r.card_id AND m.t > r.t - 60 AND (m.t < r.t OR (m.t = r.t AND m.txn_id <= r.txn_id))
  WHERE m.value > r."limit"
),
ctrig AS (SELECT r_id FROM cpairs GROUP BY r_id HAVING count(*) >= 3),
cascade AS (
  SELECT p.r_id AS trigger_id, p.txn_id, p.card_id, p.user_id, p.latitude, p.longitude, p.value, p."limit",
         'Limit breach detected' AS anomaly, p."timestamp"
  FROM cpairs p JOIN ctrig USING (r_id)
)
"""

TRAVEL_THEN_BURST = f"""
WITH {CASCADE}
SELECT txn_id, card_id, user_id, latitude, longitude, value, "limit", 'High frequency of transactions' AS anomaly, "timestamp"
FROM stage2
"""

ANOMALY_CASCADE = f"""
WITH {CASCADE}
SELECT * FROM cascade
"""

ANOMALY_CASCADE_ONCE = f"""
WITH {CASCADE}
SELECT DISTINCT txn_id, card_id, user_id, latitude, longitude, value, "limit", anomaly, "timestamp" FROM cascade
"""

ENRICH_TRANSACTIONS = f"""
WITH {VALID_TRANSACTIONS}
SELECT c.txn_id, c.card_id, c.user_id, c."limit", a.user_id AS account_user_id, a."limit" AS account_limit,
       h.home_latitude, h.home_longitude
FROM clean c LEFT JOIN card_accounts a ON a.card_id = c.card_id LEFT JOIN user_homes h ON h.user_id = a.user_id
"""

HOME_DISTANCE = f"""
WITH {VALID_TRANSACTIONS},
j AS (
  SELECT c.txn_id, c.user_id, h.home_latitude, h.home_longitude, c.latitude, c.longitude,
         power(sin(radians(c.latitude - h.home_latitude) / 2), 2)
         + cos(radians(h.home_latitude)) * cos(radians(c.latitude)) * power(sin(radians(c.longitude - h.home_longitude) / 2), 2) AS a0
  FROM clean c LEFT JOIN user_homes h ON h.user_id = c.user_id
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
)
SELECT txn_id, user_id, home_latitude, home_longitude,
       2 * 6371 * atan2(sqrt(CASE WHEN a0 > 1 THEN 1 ELSE a0 END), sqrt(1 - CASE WHEN a0 > 1 THEN 1 ELSE a0 END)) AS km_from_home
FROM j
"""

LAST_KNOWN_LOCATION = f"""
WITH {VALID_TRANSACTIONS}
SELECT user_id, arg_max(txn_id, (t, txn_id)) AS txn_id, arg_max(latitude, (t, txn_id)) AS latitude,
       arg_max(longitude, (t, txn_id)) AS longitude, arg_max(event_time, (t, txn_id)) AS event_time,
       arg_max("timestamp", (t, txn_id)) AS "timestamp"
FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY user_id
"""

LAST_LOCATION_UPSERT = f"""
WITH {STORE}, last AS ({LAST_KNOWN_LOCATION})
SELECT coalesce(l.user_id, s.user_id) AS user_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.latitude ELSE s.latitude END AS latitude,
       CASE WHEN l.user_id IS NOT NULL THEN l.longitude ELSE s.longitude END AS longitude,
       CASE WHEN l.user_id IS NOT NULL THEN l."timestamp" ELSE s."timestamp" END AS "timestamp",
       CASE WHEN l.user_id IS NOT NULL THEN 'batch' ELSE 'store' END AS source
FROM last l FULL OUTER JOIN store s ON s.user_id = l.user_id
"""

ALERT_FEED_SUMMARY = """
WITH objs AS (
  SELECT msg_id, record_ts, payload FROM alert_feed
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT CASE WHEN json_type(payload, '$.anomaly') = 'VARCHAR' THEN payload ->> '$.anomaly' END AS anomaly,
       to_timestamp(floor(epoch(record_ts) / 3600) * 3600) AS hour,
       count(*) AS n_messages, count(DISTINCT payload) AS n_distinct
FROM objs GROUP BY 1, 2
"""

# The largest number of members of a trigger that holds a row, by pairing every trigger with its members.
STRONGEST = f"""
{LEGS},
pairs AS (
  SELECT r.txn_id AS trigger_id, m.txn_id, m.user_id, count(*) OVER (PARTITION BY r.txn_id) AS n
  FROM clean r JOIN clean m ON m.card_id = r.card_id AND m.t > r.t - 60 AND (m.t, m.txn_id) <= (r.t, r.txn_id) AND m.value > r."limit"
),
strongest AS (SELECT txn_id, user_id, max(n) AS n FROM pairs GROUP BY ALL)
"""

RULE_THRESHOLD_SWEEP = f"""
WITH {STRONGEST},
minutes AS (SELECT txn_id, user_id, count(*) OVER (PARTITION BY user_id, t // 60) AS n FROM clean),
levels AS (
  SELECT 'High speed detected' AS anomaly, txn_id, user_id, speed_kmh AS level FROM speeds
  UNION ALL SELECT 'High frequency of transactions', txn_id, user_id, n FROM minutes
  UNION ALL SELECT 'Limit breach detected', txn_id, user_id, n + 0.5 FROM strongest
),
thresholds AS (
  SELECT 'High speed detected' AS anomaly, unnest([300, 600, 900, 1200, 2400]) AS threshold
  UNION ALL SELECT 'High frequency of transactions', unnest([2, 3, 4, 5, 7])
  UNION ALL SELECT 'Limit breach detected', unnest([2, 3, 4, 5, 7])
)
SELECT anomaly, threshold, count(DISTINCT txn_id) AS n_flagged, count(DISTINCT user_id) AS n_users
FROM thresholds LEFT JOIN levels USING (anomaly) WHERE level > threshold GROUP BY ALL
UNION ALL
SELECT anomaly, threshold, 0, 0 FROM thresholds th
WHERE NOT EXISTS (SELECT 1 FROM levels l WHERE l.anomaly = th.anomaly AND l.level > th.threshold)
"""

ALERT_INCIDENTS = f"""
WITH flags AS ({INDEPENDENT_ANOMALIES}),
flagged AS (
  SELECT txn_id, user_id, card_id, value, strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS et,
    bool_or(anomaly = 'High speed detected') AS travel, bool_or(anomaly = 'High frequency of transactions') AS burst,
    bool_or(anomaly = 'Limit breach detected') AS breach
  FROM flags GROUP BY ALL
),
steps AS (
  SELECT *, coalesce(epoch(et) - epoch(lag(et) OVER (PARTITION BY user_id ORDER BY et, txn_id)) > 1800, true) AS begins FROM flagged
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY et, txn_id) AS incident FROM steps)
SELECT user_id, min(et) AS started_at, max(et) AS ended_at, count(*) AS n_txns, count(DISTINCT card_id) AS n_cards,
  count_if(travel) AS n_travel, count_if(burst) AS n_burst, count_if(breach) AS n_breach, sum(greatest(value, 0)) AS spent
FROM numbered GROUP BY user_id, incident
"""

# Every rule run again for each day, over the rows that had arrived by its end.
DAILY_ALERT_CHANGES = f"""
WITH {VALID_TRANSACTIONS},
days AS (SELECT unnest(range(min(ingest_ts)::DATE, max(ingest_ts)::DATE + 1, INTERVAL 1 DAY))::DATE AS d FROM clean),
seen AS (SELECT d, clean.* FROM days JOIN clean ON ingest_ts < d + 1),
prev AS (
  SELECT *, lag(latitude) OVER w AS la, lag(longitude) OVER w AS lo, lag(t) OVER w AS pt
  FROM seen WHERE latitude IS NOT NULL AND longitude IS NOT NULL WINDOW w AS (PARTITION BY d, user_id ORDER BY t, txn_id)
),
hav AS (
  SELECT *, least(power(sin(radians(latitude - la) / 2), 2)
    + cos(radians(la)) * cos(radians(latitude)) * power(sin(radians(longitude - lo) / 2), 2), 1) AS a FROM prev WHERE pt IS NOT NULL
),
minutes AS (SELECT *, count(*) OVER (PARTITION BY d, user_id, t // 60) AS n FROM seen),
pairs AS (
  SELECT m.d, m.txn_id, m.card_id, m.user_id, count(*) OVER (PARTITION BY r.d, r.txn_id) AS n
  FROM seen r JOIN seen m
    ON m.d = r.d AND m.card_id = r.card_id AND m.t > r.t - 60 AND (m.t, m.txn_id) <= (r.t, r.txn_id) AND m.value > r."limit"
),
alerts AS (
  SELECT d, 'High speed detected' AS anomaly, txn_id, card_id, user_id FROM hav
  WHERE t > pt AND 2 * 6371 * atan2(sqrt(a), sqrt(1 - a)) / ((t - pt) / 3600.0) > 900
  UNION ALL SELECT d, 'High frequency of transactions', txn_id, card_id, user_id FROM minutes WHERE n > 3
  UNION ALL SELECT DISTINCT d, 'Limit breach detected', txn_id, card_id, user_id FROM pairs WHERE n >= 3
)
SELECT d AS run_day, anomaly, txn_id, card_id, user_id, 'raised' AS change FROM alerts a
WHERE NOT EXISTS (SELECT 1 FROM alerts b WHERE b.d = a.d - 1 AND b.anomaly = a.anomaly AND b.txn_id = a.txn_id)
UNION ALL
SELECT d + 1, anomaly, txn_id, card_id, user_id, 'withdrawn' FROM alerts a
WHERE d < (SELECT max(d) FROM days)
  AND NOT EXISTS (SELECT 1 FROM alerts b WHERE b.d = a.d + 1 AND b.anomaly = a.anomaly AND b.txn_id = a.txn_id)
"""

REFERENCE_SQL = {
    "rule_threshold_sweep": RULE_THRESHOLD_SWEEP,
    "alert_incidents": ALERT_INCIDENTS,
    "daily_alert_changes": DAILY_ALERT_CHANGES,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "quarantine_transactions": QUARANTINE_TRANSACTIONS,
    "event_time": EVENT_TIME,
    "over_limit": OVER_LIMIT,
    "tag_alerts": TAG_ALERTS,
    "previous_location": PREVIOUS_LOCATION,
    "travel_distance": TRAVEL_DISTANCE,
    "travel_speed": TRAVEL_SPEED,
    "impossible_travel": IMPOSSIBLE_TRAVEL,
    "impossible_travel_arrival_order": IMPOSSIBLE_TRAVEL_ARRIVAL_ORDER,
    "seeded_impossible_travel": SEEDED_IMPOSSIBLE_TRAVEL,
    "load_location_store": LOAD_LOCATION_STORE,
    "user_minute_counts": USER_MINUTE_COUNTS,
    "burst_minutes": BURST_MINUTES,
    "transaction_bursts": TRANSACTION_BURSTS,
    "bursts_by_arrival_time": BURSTS_BY_ARRIVAL_TIME,
    "recent_card_history": RECENT_CARD_HISTORY,
    "trailing_breach_counts": TRAILING_BREACH_COUNTS,
    "breach_triggers": BREACH_TRIGGERS,
    "limit_breaches": LIMIT_BREACHES,
    "limit_breaches_once": LIMIT_BREACHES_ONCE,
    "independent_anomalies": INDEPENDENT_ANOMALIES,
    "alert_counts_per_card": ALERT_COUNTS_PER_CARD,
    "travel_then_burst": TRAVEL_THEN_BURST,
    "anomaly_cascade": ANOMALY_CASCADE,
    "anomaly_cascade_once": ANOMALY_CASCADE_ONCE,
    "enrich_transactions": ENRICH_TRANSACTIONS,
    "home_distance": HOME_DISTANCE,
    "last_known_location": LAST_KNOWN_LOCATION,
    "last_location_upsert": LAST_LOCATION_UPSERT,
    "alert_feed_summary": ALERT_FEED_SUMMARY,
}
