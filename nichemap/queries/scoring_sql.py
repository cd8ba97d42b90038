"""DuckDB SQL for :mod:`nichemap.queries.scoring`."""

from nichemap.queries.neighbours_sql import POINTS_CTE

SEEDED_SAMPLE = """
SELECT business_id,
       row_number() OVER (ORDER BY md5('42' || business_id), business_id)::INT AS position
FROM business_vectors QUALIFY position <= 5000"""

_LABELLED_CTES = f"""{POINTS_CTE},
labelled AS (
    SELECT business_id, vector, coalesce(string_split(categories, ', ')[1], 'Unknown') AS label
    FROM points LEFT JOIN businesses USING (business_id)
)"""

_CENTROID_CTES = f"""{_LABELLED_CTES},
centroids AS (
    SELECT label, [{", ".join(f"avg(vector[{i}])" for i in range(1, 51))}] AS centroid
    FROM labelled GROUP BY label
),
centred AS (
    SELECT business_id, label, centroid, list_distance(vector, centroid) AS distance
    FROM labelled JOIN centroids USING (label)
)"""

SAMPLED_SILHOUETTES = f"""
WITH {_LABELLED_CTES},
sampled AS (FROM labelled SEMI JOIN ({SEEDED_SAMPLE}) USING (business_id)),
to_labels AS (
    SELECT a.business_id, a.label, b.label AS other,
           avg(list_distance(a.vector, b.vector)) FILTER (a.business_id <> b.business_id) AS mean
    FROM sampled a, sampled b GROUP BY ALL
),
scored AS (
    SELECT business_id, label,
           min(mean) FILTER (other = label) AS own_distance,
           min(mean) FILTER (other <> label) AS other_distance,
           CASE WHEN other_distance IS NOT NULL THEN coalesce(
               (other_distance - own_distance) / nullif(greatest(own_distance, other_distance), 0),
               0
           ) END AS score
    FROM to_labels GROUP BY business_id, label
)
SELECT *, avg(score) OVER () AS silhouette FROM scored"""

GROUP_SEPARATION = f"""
WITH {_CENTROID_CTES},
spreads AS (
    SELECT label, centroid, count(*) AS n_businesses, sum(distance * distance) AS inertia,
           avg(distance) AS scatter
    FROM centred GROUP BY ALL
),
rated AS (
    SELECT a.label, a.n_businesses, a.inertia, a.scatter,
           max(if(a.centroid = b.centroid, 0,
                  (a.scatter + b.scatter) / list_distance(a.centroid, b.centroid))) AS worst_ratio
    FROM spreads a LEFT JOIN spreads b ON a.label <> b.label GROUP BY ALL
)
SELECT *, avg(worst_ratio) OVER () AS davies_bouldin FROM rated"""

CENTROID_OUTLIERS = f"""
WITH {_CENTROID_CTES}
SELECT *, distance >= cutoff AS is_outlier
FROM (SELECT business_id, label, distance, quantile_cont(distance, 0.99) OVER () AS cutoff
      FROM centred)"""
