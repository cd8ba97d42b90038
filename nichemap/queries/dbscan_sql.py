"""DuckDB SQL for :mod:`nichemap.queries.dbscan`."""

from nichemap.queries.neighbours_sql import DISTANCE_CTES

DENSITY_LABELS = f"""
WITH RECURSIVE {DISTANCE_CTES},
near AS (FROM distances WHERE distance <= 1.2),
counted AS (SELECT business_id, count(*) AS n_neighbours FROM near GROUP BY business_id),
cores AS (FROM counted WHERE n_neighbours >= 5),
reached(business_id, origin) AS (
    SELECT business_id, business_id FROM cores
    UNION
    SELECT neighbour_id, origin
    FROM reached JOIN cores USING (business_id) JOIN near USING (business_id)
),
numbered AS (
    SELECT business_id, (dense_rank() OVER (ORDER BY min(origin)) - 1)::INT AS number
    FROM reached GROUP BY business_id
)
SELECT business_id, coalesce(number, -1) AS cluster,
       CASE WHEN n_neighbours >= 5 THEN 'core' WHEN number IS NULL THEN 'noise' ELSE 'border' END
           AS role,
       n_neighbours
FROM counted LEFT JOIN numbered USING (business_id)"""
