"""SQL statements (DuckDB dialect) for the viewport-event jobs."""

from spraymap.plans.point_sql import LOCATED, ROW_ORDER, jitter_sql, present

FIRST_DELIVERIES_SQL = """
SELECT * FROM viewport_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, ts,
  north NULLS FIRST, south NULLS FIRST, east NULLS FIRST, west NULLS FIRST) = 1
"""

BURSTS_SQL = f"""
WITH d AS ({FIRST_DELIVERIES_SQL}),
o AS (SELECT *, lag(ts) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS prev_ts FROM d),
f AS (SELECT *, CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 500000
                     THEN 1 ELSE 0 END AS brk FROM o),
g AS (SELECT *, sum(brk) OVER (PARTITION BY session_id ORDER BY ts, event_id
                               ROWS UNBOUNDED PRECEDING) AS burst FROM f),
h AS (SELECT *, min(ts) OVER (PARTITION BY session_id, burst) AS burst_start,
             count(*) OVER (PARTITION BY session_id, burst) AS events,
             row_number() OVER (PARTITION BY session_id, burst ORDER BY ts DESC, event_id DESC) AS r
      FROM g)
SELECT session_id, event_id, ts, north, south, east, west, burst_start, events FROM h WHERE r = 1
"""

DEBOUNCE_VIEWPORTS_SQL = BURSTS_SQL

SESSION_BURST_STATS_SQL = f"""
WITH b AS ({BURSTS_SQL}),
raw AS (SELECT session_id, count(*) AS deliveries, count(DISTINCT event_id) AS events,
               min(ts) AS first_ts, max(ts) AS last_ts FROM viewport_events GROUP BY session_id),
per AS (SELECT session_id, count(*) AS bursts, max(events) AS max_burst_events FROM b GROUP BY session_id)
SELECT raw.session_id, deliveries, raw.events, coalesce(bursts, 0) AS bursts, first_ts, last_ts,
       max_burst_events
FROM raw LEFT JOIN per ON raw.session_id = per.session_id
"""

LATE_VIEWPORT_EVENTS_SQL = f"""
WITH a AS (SELECT received_at, max(ts) AS mx FROM viewport_events GROUP BY received_at),
p AS (SELECT received_at, max(mx) OVER (ORDER BY received_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM a),
d AS ({FIRST_DELIVERIES_SQL})
SELECT d.event_id, d.session_id, d.ts, d.received_at,
       (epoch_us(p.prev) - epoch_us(d.ts)) // 1000 AS lateness_ms
FROM d JOIN p ON d.received_at = p.received_at
WHERE epoch_us(p.prev) - epoch_us(d.ts) > 600000000
"""

VALID_BOX = (
    f"{present('north')} AND {present('south')} AND {present('east')} AND {present('west')} "
    "AND south < north AND west < east"
)

POINTS_IN_VIEWPORTS_SQL = f"""
SELECT r.request_id, g.id, g.latitude, g.longitude
FROM map_requests r JOIN graffiti_points g
  ON g.latitude < r.north AND g.latitude > r.south AND g.longitude < r.east AND g.longitude > r.west
WHERE {VALID_BOX.replace('north', 'r.north').replace('south', 'r.south').replace('east', 'r.east').replace('west', 'r.west')}
  AND {LOCATED.replace('latitude', 'g.latitude').replace('longitude', 'g.longitude')}
"""

VIEWED_POSITION_COUNTS_SQL = f"""
WITH b AS ({BURSTS_SQL}),
vb AS (SELECT * FROM b WHERE {VALID_BOX}),
pos AS (SELECT latitude, longitude, count(*) AS points FROM graffiti_points WHERE {LOCATED}
        GROUP BY ALL),
v AS (SELECT p.latitude, p.longitude, count(*) AS views FROM pos p JOIN vb
        ON p.latitude < vb.north AND p.latitude > vb.south
       AND p.longitude < vb.east AND p.longitude > vb.west GROUP BY ALL)
SELECT pos.latitude, pos.longitude, coalesce(v.views, 0) AS views, pos.points
FROM pos LEFT JOIN v ON pos.latitude = v.latitude AND pos.longitude = v.longitude
"""

DEBOUNCED_VIEWPORT_COUNTS_SQL = f"""
WITH {jitter_sql("tag_name <> ''", ROW_ORDER)},
b AS ({BURSTS_SQL}),
vb AS (SELECT * FROM b WHERE {VALID_BOX}),
c AS (SELECT vb.session_id, vb.event_id, count(*) AS visible FROM vb JOIN moved m
        ON m.latitude < vb.north AND m.latitude > vb.south
       AND m.longitude < vb.east AND m.longitude > vb.west GROUP BY ALL)
SELECT b.session_id, b.event_id, b.ts, coalesce(c.visible, 0) AS visible
FROM b LEFT JOIN c ON b.session_id = c.session_id AND b.event_id = c.event_id
"""
