"""SQL statements (DuckDB dialect) for the map-request and click jobs."""

from spraymap.plans.point_sql import LOCATED, ROW_ORDER, _escape, _offset, _print4, _round4
from spraymap.plans.viewport_sql import VALID_BOX

REQUEST_MARKERS_SQL = f"""
sel AS (SELECT r.request_id, r.north, r.south, r.east, r.west, g.*
        FROM map_requests r JOIN graffiti_points g ON list_contains(r.tags, g.tag_name)
        WHERE {LOCATED.replace('latitude', 'g.latitude').replace('longitude', 'g.longitude')}),
num AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {ROW_ORDER}) AS row_id FROM sel),
grp AS (SELECT *,
          row_number() OVER (PARTITION BY request_id, latitude, longitude ORDER BY row_id) AS k,
          count(*) OVER (PARTITION BY request_id, latitude, longitude) AS group_size
        FROM num),
keyed AS (SELECT *,
          CAST(CAST(floor(latitude * 1e7 + 0.5e0) AS BIGINT) AS VARCHAR) || ':' ||
          CAST(CAST(floor(longitude * 1e7 + 0.5e0) AS BIGINT) AS VARCHAR) || ':' ||
          CAST(k AS VARCHAR) AS base
        FROM grp),
hashed AS (SELECT *, md5(base || ':lat') AS h_lat, md5(base || ':lon') AS h_lon FROM keyed),
moved AS (SELECT request_id, north, south, east, west, id, tag_name, image_url, row_id,
          CASE WHEN group_size > 1 THEN latitude + {_offset('h_lat')} ELSE latitude END AS latitude,
          CASE WHEN group_size > 1 THEN longitude + {_offset('h_lon')} ELSE longitude END AS longitude
        FROM hashed),
vis AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY row_id) AS position FROM moved
        WHERE {VALID_BOX} AND latitude < north AND latitude > south
          AND longitude < east AND longitude > west),
cards AS (SELECT request_id, position, row_id, id, {_round4('latitude')} AS latitude,
          {_round4('longitude')} AS longitude, tag_name, image_url FROM vis)
"""

REQUEST_VISIBLE_CARDS_SQL = f"""
WITH {REQUEST_MARKERS_SQL}
SELECT request_id, position, row_id, id, latitude, longitude,
       '<div class="card"><img src="' || {_escape('image_url')} || '"><h3>' || {_escape('tag_name')} ||
       '</h3><p>Lon: ' || {_print4('longitude')} || ' | Lat: ' || {_print4('latitude')} || '</p></div>'
       AS html_card
FROM cards
"""

REQUEST_VISIBLE_COUNTS_SQL = f"""
WITH {REQUEST_MARKERS_SQL},
s AS (SELECT request_id, count(*) AS selected FROM sel GROUP BY request_id),
v AS (SELECT request_id, count(*) AS visible FROM cards GROUP BY request_id)
SELECT r.request_id, coalesce(s.selected, 0) AS selected, coalesce(v.visible, 0) AS visible
FROM map_requests r LEFT JOIN s ON r.request_id = s.request_id
LEFT JOIN v ON r.request_id = v.request_id
"""

RESOLVE_MARKER_CLICKS_SQL = f"""
WITH {REQUEST_MARKERS_SQL}
SELECT c.click_id, c.request_id, c.row_id, n.id AS point_id, v.position
FROM marker_clicks c
LEFT JOIN num n ON c.request_id = n.request_id AND c.row_id = n.row_id
LEFT JOIN cards v ON c.request_id = v.request_id AND c.row_id = v.row_id
"""

CLICKED_POINT_COUNTS_SQL = f"""
WITH r AS ({RESOLVE_MARKER_CLICKS_SQL})
SELECT point_id, count(*) AS clicks, count(DISTINCT click_id) AS distinct_clicks,
       count(DISTINCT request_id) AS requests, count(position) AS visible_clicks
FROM r WHERE point_id IS NOT NULL GROUP BY point_id
"""
