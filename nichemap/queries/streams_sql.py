"""DuckDB SQL for the expected final results of :mod:`nichemap.queries.streams`."""

from nichemap.queries.deliveries_sql import PARSED_CTES, REVIEW_FIELDS
from nichemap.queries.features_sql import FEATURE_LIST, NUMERIC_CTES
from nichemap.queries.preparation_sql import ENRICHED_CTES, LOCATION_CTES

INGESTED_LINES = f"""
WITH {PARSED_CTES},{LOCATION_CTES}
SELECT line_id, {REVIEW_FIELDS} FROM parsed SEMI JOIN ingested_businesses USING (business_id)"""

LATEST_REVIEWS = f"WITH {PARSED_CTES} SELECT * FROM newest"

CURRENT_FEATURES = f"""
WITH {ENRICHED_CTES},{NUMERIC_CTES} SELECT business_id, n_reviews, {FEATURE_LIST} FROM featured"""

THRESHOLD_CROSSINGS = """
WITH counted AS (
    FROM reviews WHERE COLUMNS('^(review_id|user_id|business_id|stars|date)$') IS NOT NULL
)
SELECT 'business' AS entity, business_id AS id, count(*) AS n_reviews,
       list(date ORDER BY date)[8] AS reached_at
FROM counted GROUP BY business_id HAVING count(*) >= 8
UNION ALL
SELECT 'user', user_id, count(*), list(date ORDER BY date)[5]
FROM counted GROUP BY user_id HAVING count(*) >= 5"""
