"""DuckDB SQL for :mod:`nichemap.queries.audiences`. For tests only, as it scores all pairs."""

from nichemap.queries.preparation_sql import ENRICHED_CTES

# Build the graph from a caller-defined ``known`` CTE of reviews, and score every unvisited
# business for each reviewer.
_SCORED_CTES = """
visits AS MATERIALIZED (SELECT DISTINCT user_id, business_id FROM known),
nodes AS MATERIALIZED (SELECT business_id, count(*) AS n_reviewers FROM visits GROUP BY ALL),
shared AS (
    SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS n_shared
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY ALL HAVING count(*) >= 2
),
links AS (
    SELECT s.*, n_shared / sqrt(a.n_reviewers * b.n_reviewers) AS similarity
    FROM shared s JOIN nodes a USING (business_id) JOIN nodes b ON b.business_id = neighbour_id
),
sums AS (
    SELECT user_id, neighbour_id AS business_id, sum(similarity) AS score
    FROM visits JOIN links USING (business_id) GROUP BY user_id, neighbour_id
),
scored AS (
    SELECT user_id, business_id, coalesce(score, 0) AS score, n_reviewers
    FROM (FROM (SELECT DISTINCT user_id FROM visits), nodes)
    ANTI JOIN visits USING (user_id, business_id) LEFT JOIN sums USING (user_id, business_id)
)"""

SHARED_REVIEWER_EDGES = f"""
WITH {ENRICHED_CTES}, known AS (FROM enriched), {_SCORED_CTES}
FROM links WHERE business_id < neighbour_id"""

RECOMMENDATIONS = f"""
WITH {ENRICHED_CTES}, known AS (FROM enriched), {_SCORED_CTES}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
           ORDER BY round(score, 9) DESC, n_reviewers DESC, business_id)::INT AS rank,
       business_id, score, n_reviewers
FROM scored QUALIFY rank <= 10"""

RECOMMENDATION_QUALITY = f"""
WITH {ENRICHED_CTES},
known AS (FROM enriched WHERE date < (SELECT max(date) - INTERVAL 365 DAY FROM enriched)),
{_SCORED_CTES},
targets AS MATERIALIZED (
    SELECT DISTINCT user_id, business_id, 1 AS hit
    FROM enriched ANTI JOIN visits USING (user_id, business_id) SEMI JOIN nodes USING (business_id)
    WHERE user_id IN (SELECT user_id FROM visits)
),
judged AS (SELECT user_id, count(*) AS n_targets FROM targets GROUP BY ALL),
methods (method, factor) AS (VALUES ('collaborative', 1), ('popularity', 0)),
lists AS MATERIALIZED (
    SELECT method, user_id, business_id, n_targets,
           row_number() OVER (PARTITION BY method, user_id
               ORDER BY round(score * factor, 9) DESC, n_reviewers DESC, business_id) AS rank
    FROM scored JOIN judged USING (user_id), methods QUALIFY rank <= 10
),
gains AS (
    SELECT method, user_id, n_targets, count(hit) AS n_hits,
           coalesce(sum(hit / log2(rank + 1)), 0) AS gain
    FROM lists LEFT JOIN targets USING (user_id, business_id) GROUP BY ALL
),
covered AS (SELECT method, count(DISTINCT business_id) AS n_listed FROM lists GROUP BY ALL)
SELECT method, count(user_id) AS n_judged, avg(sign(n_hits)) AS hit_rate,
       avg(n_hits / n_targets) AS recall,
       avg(gain / list_sum([1 / log2(r + 2) FOR r IN range(least(n_targets, 10))])) AS ndcg,
       max(n_listed) / (SELECT count(*) FROM nodes) AS coverage
FROM methods LEFT JOIN gains USING (method) LEFT JOIN covered USING (method) GROUP BY method"""

# Input rows for rating prediction. The model fit itself cannot be expressed in SQL.
SPLIT_RATINGS = f"""
WITH {ENRICHED_CTES}
SELECT if(date < (SELECT max(date) - INTERVAL 365 DAY FROM enriched), 'training', 'test') AS split,
       user_id, business_id, avg(review_stars) AS stars
FROM enriched GROUP BY 1, 2, 3"""
