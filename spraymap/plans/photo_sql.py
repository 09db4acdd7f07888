"""SQL statements (DuckDB dialect) for the photo and metadata-export jobs.

Jobs that need the Exif decoder have no SQL statement; they are tested with
synthetic JPEG files instead.
"""

from spraymap.plans.point_sql import is_nan, present

LISTED = (
    "length > 0 AND regexp_extract(path, '([^/]*)$', 1) LIKE '%.jpg%' "
    "AND NOT regexp_matches(path, '(^|/)[_.]')"
)

SCAN_PHOTO_FOLDER_SQL = f"""
SELECT path, modification_time, length FROM photo_files WHERE {LISTED}
"""

DUPLICATE_PHOTO_FILES_SQL = f"""
WITH l AS (SELECT path, content FROM photo_files WHERE {LISTED}),
g AS (SELECT content, min(path) AS first_path, count(*) AS copies FROM l GROUP BY content
      HAVING count(*) >= 2)
SELECT l.path, g.first_path, g.copies FROM l JOIN g ON l.content = g.content
"""

INGEST_EXIF_EXPORT_SQL = f"""
WITH k AS (SELECT * FROM exif_records
           WHERE {present('gps_latitude')} AND {present('gps_longitude')})
SELECT row_number() OVER (ORDER BY source_file, gps_latitude, gps_longitude,
                          date_time_original NULLS FIRST) AS id,
       gps_latitude AS latitude, gps_longitude AS longitude,
       regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^([^. ]*)', 1) AS tag_name,
       regexp_extract(source_file, '([^/]*)$', 1) AS image_url,
       source_file AS source_path
FROM k
"""

EXIF_RECORD_ISSUES_SQL = f"""
WITH d AS (SELECT source_file, gps_latitude, gps_longitude, date_time_original, count(*) AS n
           FROM exif_records GROUP BY ALL),
f AS (SELECT *,
        gps_latitude IS NULL OR {is_nan('gps_latitude')} AS miss_lat,
        gps_longitude IS NULL OR {is_nan('gps_longitude')} AS miss_lon,
        coalesce(gps_latitude = 0 AND gps_longitude = 0, false) AS zero,
        NOT coalesce(regexp_matches(date_time_original,
              '^[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
            AND try_strptime(date_time_original, '%Y:%m:%d %H:%M:%S') IS NOT NULL, false) AS bad_time
      FROM d),
i AS (
  SELECT source_file, 'missing_latitude' AS issue, n FROM f WHERE miss_lat
  UNION ALL SELECT source_file, 'missing_longitude', n FROM f WHERE miss_lon
  UNION ALL SELECT source_file, 'zero_position', n FROM f WHERE zero
  UNION ALL SELECT source_file, 'bad_capture_time', n FROM f WHERE bad_time
  UNION ALL SELECT source_file, 'repeated_row', n FROM f WHERE n > 1)
SELECT source_file, issue, sum(n)::BIGINT AS rows FROM i GROUP BY ALL
"""

TAG_CAPTURE_PERIODS_SQL = """
WITH r AS (SELECT regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^([^. ]*)', 1) AS tag_name,
             try_strptime(date_time_original, '%Y:%m:%d %H:%M:%S') AS captured
           FROM exif_records
           WHERE regexp_matches(date_time_original,
                   '^[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'))
SELECT tag_name, count(*) AS photos, min(captured) AS first_capture, max(captured) AS last_capture,
       count(DISTINCT CAST(captured AS DATE)) AS capture_days
FROM r WHERE tag_name <> '' AND captured IS NOT NULL GROUP BY tag_name
"""

RESOLVE_IMAGE_LINKS_SQL = f"""
WITH l AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM photo_files WHERE {LISTED}),
n AS (SELECT name, count(*) AS named, min(path) AS only_path FROM l GROUP BY name)
SELECT p.id, p.image_url,
       CASE WHEN l.path IS NOT NULL THEN 'by_path' WHEN n.named = 1 THEN 'by_name'
            WHEN n.named > 1 THEN 'ambiguous' ELSE 'missing' END AS status,
       CASE WHEN l.path IS NOT NULL THEN l.path WHEN n.named = 1 THEN n.only_path END AS path,
       coalesce(n.named, 0) AS named
FROM graffiti_points p LEFT JOIN l ON p.source_path = l.path LEFT JOIN n ON p.image_url = n.name
"""

REPAIR_POINTS_TABLE_SQL = """
WITH t AS (
    SELECT *, [{'r': 'none', 'y': latitude, 'x': longitude}, {'r': 'swapped', 'y': longitude, 'x': latitude},
               {'r': 'longitude_sign', 'y': latitude, 'x': -longitude}, {'r': 'latitude_sign', 'y': -latitude, 'x': longitude}] AS tried
    FROM (SELECT DISTINCT * FROM graffiti_points)),
k AS (SELECT *, list_filter(tried, lambda p: coalesce(abs(p.y - 49.488661) <= 0.5 AND abs(p.x - 8.466772) <= 0.5, false))[1] AS p FROM t),
n AS (SELECT *, row_number() OVER (ORDER BY id NULLS FIRST, source_path NULLS FIRST, image_url NULLS FIRST, tag_name NULLS FIRST,
                                   latitude NULLS FIRST, longitude NULLS FIRST) AS n
      FROM k WHERE p IS NOT NULL),
f AS (SELECT *, n = min(n) OVER (PARTITION BY id) AS is_first FROM n)
SELECT CASE WHEN is_first THEN id
            ELSE (SELECT max(id) FROM graffiti_points) + count_if(NOT is_first) OVER (ORDER BY n) END AS id,
       p.y AS latitude, p.x AS longitude, tag_name, image_url, source_path, id AS stored_id, p.r AS repair
FROM f
"""
