"""SQL statements (DuckDB dialect) stating what the point jobs return.

Each constant is a plain, single-node statement of a job's result over the
input tables registered as views under their names. The tests run them in
DuckDB on small tables and compare with the Spark jobs. They are written for
clarity, not speed: global windows and self-joins are fine at test scale.
"""

def present(x: str) -> str:
    """Not NULL and not NaN. DuckDB's isnan misses some stored NaN bit patterns,
    so the printed value is tested instead."""
    return f"({x} IS NOT NULL AND lower(CAST({x} AS VARCHAR)) NOT LIKE '%nan%')"


def is_nan(x: str) -> str:
    return f"(lower(CAST({x} AS VARCHAR)) LIKE '%nan%')"


LOCATED = f"{present('latitude')} AND {present('longitude')}"

ROW_ORDER = (
    "id NULLS FIRST, source_path NULLS FIRST, image_url NULLS FIRST, "
    "tag_name NULLS FIRST, latitude, longitude"
)


def _escape(expr: str) -> str:
    out = expr
    for char, entity in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]:
        out = f"replace({out}, '{char.replace(chr(39), chr(39) * 2)}', '{entity}')"
    return f"coalesce({out}, 'NA')"


def _round4(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE)"


def _print4(expr: str) -> str:
    return f"rtrim(rtrim(printf('%.4f', {expr}), '0'), '.')"


def _offset(hash_col: str) -> str:
    u1 = f"((CAST(concat('0x', substr({hash_col}, 1, 8)) AS BIGINT) + 0.5e0) / 4294967296e0)"
    u2 = f"((CAST(concat('0x', substr({hash_col}, 9, 8)) AS BIGINT) + 0.5e0) / 4294967296e0)"
    return f"floor(8000e0 * sqrt(-2e0 * ln({u1})) * cos(2e0 * pi() * {u2}) + 0.5e0) / 1e9"


def jitter_sql(selection_where: str, k_order: str) -> str:
    """Selected located rows, numbered, grouped by position and moved."""
    return f"""
    sel AS (SELECT * FROM graffiti_points WHERE {selection_where} AND {LOCATED}),
    num AS (SELECT *, row_number() OVER (ORDER BY {ROW_ORDER}) AS row_id FROM sel),
    grp AS (SELECT *,
              row_number() OVER (PARTITION BY latitude, longitude ORDER BY {k_order}) AS k,
              count(*) OVER (PARTITION BY latitude, longitude) AS group_size
            FROM num),
    keyed AS (SELECT *,
              CAST(CAST(floor(latitude * 1e7 + 0.5e0) AS BIGINT) AS VARCHAR) || ':' ||
              CAST(CAST(floor(longitude * 1e7 + 0.5e0) AS BIGINT) AS VARCHAR) || ':' ||
              CAST(k AS VARCHAR) AS base
            FROM grp),
    hashed AS (SELECT *, md5(base || ':lat') AS h_lat, md5(base || ':lon') AS h_lon FROM keyed),
    moved AS (SELECT id, tag_name, image_url, source_path, row_id, k, group_size,
              CASE WHEN group_size > 1 THEN latitude + {_offset('h_lat')} ELSE latitude END AS latitude,
              CASE WHEN group_size > 1 THEN longitude + {_offset('h_lon')} ELSE longitude END AS longitude
            FROM hashed)
    """


PALETTE_SQL = (
    "['#1F77B4', '#FF7F0E', '#2CA02C', '#D62728', '#9467BD', "
    "'#8C564B', '#E377C2', '#7F7F7F', '#BCBD22', '#17BECF']"
)

SORTED_TAGS_SQL = """
SELECT tag_name, row_number() OVER (ORDER BY tag_name) AS tag_index
FROM (SELECT DISTINCT tag_name FROM graffiti_points WHERE tag_name <> '')
"""

TAG_PALETTE_SQL = f"""
SELECT tag_name, tag_index, ({PALETTE_SQL})[((tag_index - 1) % 10) + 1] AS color
FROM ({SORTED_TAGS_SQL})
"""

TAG_PALETTE_BY_NAME_SQL = f"""
WITH p AS (SELECT DISTINCT palette_name, position, color FROM color_palettes),
slots AS (SELECT palette_name, color,
            row_number() OVER (PARTITION BY palette_name ORDER BY position) AS slot,
            count(*) OVER (PARTITION BY palette_name) AS size
          FROM p),
t AS ({SORTED_TAGS_SQL})
SELECT s.palette_name, t.tag_name, t.tag_index, s.color
FROM t JOIN slots s ON ((t.tag_index - 1) % s.size) + 1 = s.slot
"""

POINTS_WITH_TAG_COLOR_SQL = f"""
SELECT g.*, coalesce(d.color, '#808080') AS color
FROM graffiti_points g LEFT JOIN ({TAG_PALETTE_SQL}) d ON g.tag_name = d.tag_name
"""

FILTER_BOUNDS_SQL = f"""
SELECT * FROM graffiti_points
WHERE {LOCATED} AND latitude < 49.50e0 AND latitude > 49.48e0
  AND longitude < 8.48e0 AND longitude > 8.45e0
"""

FILTER_TAGS_SQL = "SELECT * FROM graffiti_points WHERE tag_name <> ''"

COLOCATED_COUNTS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY latitude, longitude) AS colocated
FROM graffiti_points WHERE {LOCATED}
"""

COLOCATED_GROUPS_SQL = f"""
SELECT latitude, longitude, count(*) AS rows,
       list_sort(list(id)) AS ids,
       coalesce(list_sort(list(DISTINCT tag_name) FILTER (WHERE tag_name <> '')), []) AS tags,
       count(*) FILTER (WHERE tag_name IS NULL OR tag_name = '') AS untagged
FROM graffiti_points WHERE {LOCATED}
GROUP BY latitude, longitude HAVING count(*) >= 2
"""

TAG_SUMMARY_SQL = f"""
SELECT tag_name, count(*) AS points,
       count(*) FILTER (WHERE {LOCATED}) AS located,
       count(DISTINCT CASE WHEN {LOCATED} THEN struct_pack(a := latitude, b := longitude) END) AS positions,
       min(latitude) FILTER (WHERE {LOCATED}) AS min_latitude,
       max(latitude) FILTER (WHERE {LOCATED}) AS max_latitude,
       min(longitude) FILTER (WHERE {LOCATED}) AS min_longitude,
       max(longitude) FILTER (WHERE {LOCATED}) AS max_longitude,
       avg(latitude) FILTER (WHERE {LOCATED}) AS mean_latitude,
       avg(longitude) FILTER (WHERE {LOCATED}) AS mean_longitude
FROM graffiti_points WHERE tag_name <> '' GROUP BY tag_name
"""

TAG_FILENAME_AUDIT_SQL = """
SELECT id, tag_name, regexp_extract(image_url, '^([^. ]*)', 1) AS derived_tag, image_url
FROM graffiti_points
WHERE tag_name IS DISTINCT FROM regexp_extract(image_url, '^([^. ]*)', 1)
"""

TAG_PAIRS_AT_POSITIONS_SQL = f"""
WITH p AS (SELECT latitude, longitude, tag_name, count(*) AS n FROM graffiti_points
           WHERE {LOCATED} AND tag_name <> '' GROUP BY ALL)
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS positions,
       sum(a.n) AS rows_a, sum(b.n) AS rows_b
FROM p a JOIN p b ON a.latitude = b.latitude AND a.longitude = b.longitude
 AND a.tag_name < b.tag_name
GROUP BY ALL
"""

VALIDATE_POINTS_TABLE_SQL = f"""
WITH g AS (SELECT id, count(*) AS n,
             count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS n_null,
             count(*) FILTER (WHERE {is_nan('latitude')} OR {is_nan('longitude')}) AS n_nan
           FROM graffiti_points GROUP BY id)
SELECT id, 'null_coordinate' AS reason, n_null AS rows FROM g WHERE n_null > 0
UNION ALL SELECT id, 'nan_coordinate', n_nan FROM g WHERE n_nan > 0
UNION ALL SELECT id, 'duplicate_id', n FROM g WHERE n >= 2
"""

READ_POINTS_TABLE_SQL = (
    "SELECT id, latitude, longitude, tag_name, image_url, source_path FROM graffiti_points"
)

NUMBER_SELECTED_POINTS_SQL = f"""
SELECT row_number() OVER (ORDER BY {ROW_ORDER}) AS row_id, id, tag_name, source_path
FROM graffiti_points WHERE tag_name <> '' AND {LOCATED}
"""

JITTER_COLOCATED_SQL = f"""
WITH {jitter_sql("tag_name <> ''", ROW_ORDER)}
SELECT id, tag_name, image_url, source_path, latitude, longitude, k, group_size FROM moved
"""

MARKER_TABLE_SQL = f"""
WITH {jitter_sql("tag_name <> ''", "row_id")},
colors AS ({TAG_PALETTE_SQL})
SELECT m.row_id, m.id, m.latitude, m.longitude, m.tag_name,
       coalesce(c.color, '#808080') AS color,
       '<b>Tag:</b> ' || {_escape('m.tag_name')} || ' <br> <img src='' ' ||
       {_escape('m.image_url')} || ' '' width=''200''>' AS popup
FROM moved m LEFT JOIN colors c ON m.tag_name = c.tag_name
"""


def visible_cards_sql(north: str, south: str, east: str, west: str) -> str:
    lat, lon = _round4("latitude"), _round4("longitude")
    return f"""
WITH {jitter_sql("tag_name <> ''", "row_id")},
vis AS (SELECT *, row_number() OVER (ORDER BY row_id) AS position FROM moved
        WHERE latitude < {north} AND latitude > {south} AND longitude < {east} AND longitude > {west}),
r AS (SELECT position, row_id, id, {lat} AS latitude, {lon} AS longitude, tag_name, image_url FROM vis)
SELECT position, row_id, id, latitude, longitude,
       '<div class="card"><img src="' || {_escape('image_url')} || '"><h3>' || {_escape('tag_name')} ||
       '</h3><p>Lon: ' || {_print4('longitude')} || ' | Lat: ' || {_print4('latitude')} || '</p></div>'
       AS html_card
FROM r
"""


VISIBLE_CARDS_SQL = visible_cards_sql("49.50e0", "49.48e0", "8.48e0", "8.45e0")

REQUEST_TAG_POPULARITY_SQL = """
WITH e AS (SELECT DISTINCT request_id, session_id, unnest(tags) AS tag FROM map_requests),
c AS (SELECT tag, count(*) AS requests, count(DISTINCT session_id) AS sessions
      FROM e WHERE tag IS NOT NULL GROUP BY tag),
s AS (SELECT DISTINCT tag_name FROM graffiti_points WHERE tag_name <> '')
SELECT c.tag, c.requests, c.sessions, s.tag_name IS NOT NULL AS known
FROM c LEFT JOIN s ON c.tag = s.tag_name
"""


def _tile_xy(z: int) -> str:
    return (
        f"CAST(floor((longitude + 180e0) / 360e0 * pow(2e0, {z})) AS BIGINT) AS x, "
        f"CAST(floor((1e0 - ln(tan(radians(latitude)) + 1e0 / cos(radians(latitude))) / pi()) "
        f"/ 2e0 * pow(2e0, {z})) AS BIGINT) AS y"
    )


def _tiled(z: int, where: str = "TRUE") -> str:
    return (
        f"SELECT *, {_tile_xy(z)} FROM graffiti_points WHERE {LOCATED} AND {where} "
        "AND latitude BETWEEN -85.0511287798e0 AND 85.0511287798e0 "
        "AND longitude >= -180e0 AND longitude < 180e0"
    )


TILE_POINT_COUNTS_SQL = f"""
SELECT CAST(14 AS INTEGER) AS z, x, y, count(*) AS points,
       count(DISTINCT struct_pack(a := latitude, b := longitude)) AS positions,
       count(DISTINCT tag_name) FILTER (WHERE tag_name <> '') AS tags
FROM ({_tiled(14)}) GROUP BY x, y
"""

MARKER_GRID_CLUSTERS_SQL = f"""
WITH t AS ({_tiled(12, "tag_name <> ''")}),
per AS (SELECT x, y, tag_name, count(*) AS n FROM t GROUP BY ALL),
top AS (SELECT x, y, tag_name AS top_tag, n AS top_tag_markers,
          row_number() OVER (PARTITION BY x, y ORDER BY n DESC, tag_name) AS r FROM per),
agg AS (SELECT x, y, count(*) AS markers, avg(latitude) AS center_latitude,
          avg(longitude) AS center_longitude FROM t GROUP BY x, y)
SELECT agg.x, agg.y, markers, center_latitude, center_longitude, top_tag, top_tag_markers
FROM agg JOIN top ON agg.x = top.x AND agg.y = top.y AND top.r = 1
"""

THIN_MARKERS_PER_TILE_SQL = f"""
WITH t AS ({_tiled(14, "tag_name <> ''")}),
r AS (SELECT x, y, row_number() OVER (PARTITION BY x, y ORDER BY {ROW_ORDER}) AS rank,
        id, latitude, longitude, tag_name FROM t)
SELECT * FROM r WHERE rank <= 50
"""

APPROX_TOP_TAGS_SQL = f"""
WITH r AS (SELECT tag_name FROM graffiti_points WHERE {LOCATED} AND tag_name <> ''),
c AS (SELECT tag_name, count(*) AS n FROM r GROUP BY tag_name),
t AS (SELECT count(*) AS total FROM r)
SELECT tag_name, CAST(n AS DOUBLE) AS approx_points, n / total AS share
FROM c, t WHERE n >= 0.01e0 * total
"""

TAG_LEGEND_SQL = f"""
WITH p AS ({TAG_PALETTE_SQL}),
c AS (SELECT tag_name, count(*) AS photos, count(*) FILTER (WHERE {LOCATED}) AS located
      FROM graffiti_points WHERE tag_name <> '' GROUP BY tag_name)
SELECT p.tag_index, p.tag_name, p.color, c.photos, c.located
FROM p JOIN c ON p.tag_name = c.tag_name
"""
