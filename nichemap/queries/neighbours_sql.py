"""DuckDB SQL for :mod:`nichemap.queries.neighbours`. Brute-force search, suitable only for tests."""

from nichemap.queries.features_sql import TFIDF_CTES

POINTS_CTE = f"""
points AS (
    SELECT business_id, [{", ".join(f"c{i}" for i in range(1, 51))}]::DOUBLE[] AS vector
    FROM business_vectors
)"""

DISTANCE_CTES = f"""{POINTS_CTE},
distances AS (
    SELECT a.business_id, b.business_id AS neighbour_id,
           list_distance(a.vector, b.vector) AS distance
    FROM points a, points b
)"""

NEAREST_NEIGHBOURS = f"""
WITH {DISTANCE_CTES}
SELECT business_id,
       row_number() OVER (PARTITION BY business_id
           ORDER BY neighbour_id <> business_id, distance, neighbour_id)::INT AS rank,
       neighbour_id, distance
FROM distances QUALIFY rank <= 10"""

CLOSE_NEIGHBOURS = f"SELECT * FROM ({NEAREST_NEIGHBOURS}) WHERE distance <= 2.5"

K_DISTANCE_CURVE = f"""
SELECT business_id, row_number() OVER (ORDER BY distance, business_id) - 1 AS position,
       distance AS k_distance
FROM ({NEAREST_NEIGHBOURS}) WHERE rank = 10"""

K_DISTANCE_KNEES = f"""
WITH {DISTANCE_CTES},
kth AS (
    SELECT distance, row_number() OVER (PARTITION BY business_id ORDER BY distance)::INT AS k
    FROM distances QUALIFY k IN (5, 10, 20)
),
curves AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY distance) - 1 AS place,
           ceil((count(*) OVER (PARTITION BY k) - 1) * 0.99::DOUBLE) AS last_place
    FROM kth QUALIFY place <= last_place
),
sags AS (
    SELECT k, distance, min(distance) OVER curve - distance
        + (max(distance) OVER curve - min(distance) OVER curve) * place / last_place AS sag
    FROM curves WINDOW curve AS (PARTITION BY k)
),
knees AS (
    SELECT k, first(distance ORDER BY round(sag, 9) DESC, distance) AS eps FROM sags GROUP BY k
)
SELECT k AS min_samples, eps, count(*) FILTER (distance <= eps) AS n_cores,
       n_cores / count(*) AS core_share
FROM kth JOIN knees USING (k) GROUP BY k, eps"""

RADIUS_PAIRS = f"WITH {DISTANCE_CTES} SELECT * FROM distances WHERE distance <= 1.2"

SIMILAR_BY_TEXT = f"""
WITH {TFIDF_CTES},
cosines AS (
    SELECT a.business_id, b.business_id AS neighbour_id, sum(a.weight * b.weight) AS similarity
    FROM weights a JOIN weights b ON a.idx = b.idx AND a.business_id <> b.business_id
    GROUP BY ALL
)
SELECT business_id,
       row_number() OVER (PARTITION BY business_id
                          ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank,
       neighbour_id, similarity
FROM cosines QUALIFY rank <= 9"""
