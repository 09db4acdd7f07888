"""SQL statements (DuckDB dialect) for the proximity jobs that a plain statement can express."""

from spraymap.plans.point_sql import LOCATED


def _haversine(a: str, b: str) -> str:
    return (
        f"2 * 6371008.8e0 * asin(sqrt(least(1e0, greatest(0e0, "
        f"pow(sin((radians({b}.latitude) - radians({a}.latitude)) / 2), 2) + "
        f"cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * "
        f"pow(sin((radians({b}.longitude) - radians({a}.longitude)) / 2), 2)))))"
    )


SUGGEST_MISSING_TAGS_SQL = f"""
WITH loc AS (SELECT * FROM graffiti_points WHERE {LOCATED}),
cand AS (SELECT * FROM loc WHERE tag_name IS NULL OR tag_name = ''),
lab AS (SELECT * FROM loc WHERE tag_name <> ''),
pos AS (SELECT DISTINCT latitude, longitude FROM cand),
pairs AS (SELECT p.latitude, p.longitude, l.id, l.source_path, l.tag_name, {_haversine('p', 'l')} AS dist
          FROM pos p JOIN lab l ON abs(p.latitude - l.latitude) < 0.01e0
           AND abs(p.longitude - l.longitude) < 0.02e0),
near AS (SELECT *, row_number() OVER (PARTITION BY latitude, longitude
            ORDER BY dist, id NULLS FIRST, source_path NULLS FIRST) AS rk
         FROM pairs WHERE dist <= 50e0),
top AS (SELECT * FROM near WHERE rk <= 5),
votes AS (SELECT latitude, longitude, tag_name, count(*) AS votes, min(rk) AS first_rk
          FROM top GROUP BY ALL),
best AS (SELECT latitude, longitude, tag_name, votes,
            sum(votes) OVER (PARTITION BY latitude, longitude) AS neighbours,
            row_number() OVER (PARTITION BY latitude, longitude ORDER BY votes DESC, first_rk) AS r
         FROM votes)
SELECT c.id, c.latitude, c.longitude, b.tag_name AS suggested_tag,
       coalesce(b.votes, 0) AS votes, coalesce(b.neighbours, 0) AS neighbours
FROM cand c LEFT JOIN best b ON c.latitude = b.latitude AND c.longitude = b.longitude AND b.r = 1
"""
