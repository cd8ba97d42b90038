"""DuckDB SQL for :mod:`nichemap.queries.preparation`, and CTEs shared with other SQL modules."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

LOCATION_CTES = rf"""
placed AS (
    SELECT *,
           regexp_replace(lower(state), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS state_clean,
           regexp_replace(lower(city), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS city_clean
    FROM businesses
),
ingested_businesses AS (
    SELECT * FROM placed WHERE state_clean = 'pa' AND contains(city_clean, 'philadelphia')
),
city_businesses AS (SELECT * FROM placed WHERE state_clean <> '' AND city_clean <> '')"""

INGESTED_CTES = f"""{LOCATION_CTES},
ingested_reviews AS (FROM reviews SEMI JOIN ingested_businesses USING (business_id)),
ingested_checkins AS (FROM checkins SEMI JOIN ingested_businesses USING (business_id)),
ingested_tips AS (FROM tips SEMI JOIN ingested_businesses USING (business_id)),
ingested_reviewers AS (FROM reviewers SEMI JOIN ingested_reviews USING (user_id))"""

_CLEANED_CTES = f"""{INGESTED_CTES},
cleaned_businesses AS (FROM ingested_businesses WHERE review_count >= 8),
cleaned_reviews AS (
    FROM reviews SEMI JOIN cleaned_businesses USING (business_id)
    WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND stars IS NOT NULL
),
cleaned_checkins AS (FROM checkins SEMI JOIN cleaned_businesses USING (business_id)),
cleaned_tips AS (FROM tips SEMI JOIN cleaned_businesses USING (business_id)),
cleaned_reviewers AS (FROM ingested_reviewers WHERE review_count >= 5)"""

# Denormalize the given ``reviews`` and ``businesses`` tables, before and after threshold filtering.
WIDE_TABLE_TEMPLATE = """
complete AS (
    FROM (
        SELECT r.review_id, r.user_id, r.business_id, r.stars AS review_stars,
               r.useful AS review_useful, r.funny AS review_funny, r.cool AS review_cool,
               r.text, r.date, b.name AS business_name, b.categories, b.stars AS business_stars,
               b.review_count AS business_review_count, u.review_count AS user_review_count,
               u.average_stars AS user_average_stars,
               string_split(b.categories, ', ') AS categories_list
        FROM {reviews} r JOIN {businesses} b USING (business_id) JOIN reviewers u USING (user_id)
    )
    WHERE COLUMNS(*) IS NOT NULL
),
enriched AS (FROM complete WHERE business_review_count >= 8 AND user_review_count >= 5)"""

ENRICHED_CTES = f"{LOCATION_CTES},{WIDE_TABLE_TEMPLATE.format(reviews='reviews', businesses='ingested_businesses')}"

_ENTITY_KEYS = {
    "businesses": "business_id",
    "reviews": "business_id",
    "reviewers": "user_id",
    "checkins": "business_id",
    "tips": "business_id",
}

_ROWS_PER_ENTITY = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS id, count(*) AS n_rows "
    f"FROM {{stage}}_{table} GROUP BY id"
    for table, key in _ENTITY_KEYS.items()
)

INGESTED_ROWS = f"WITH {INGESTED_CTES} {_ROWS_PER_ENTITY.format(stage='ingested')}"

CLEANED_ROWS = f"WITH {_CLEANED_CTES} {_ROWS_PER_ENTITY.format(stage='cleaned')}"

ENRICHED_REVIEWS = f"WITH {ENRICHED_CTES} SELECT * FROM enriched"

REGION_BUSINESSES = f"WITH {LOCATION_CTES} SELECT * FROM ingested_businesses"

CITY_SIZES = f"""
WITH {LOCATION_CTES},
members AS (
    SELECT 'business' AS kind, business_id, NULL AS user_id FROM businesses
    UNION ALL SELECT 'review', business_id, u.user_id
              FROM reviews r LEFT JOIN reviewers u ON r.user_id = u.user_id
    UNION ALL SELECT 'checkin', business_id, NULL FROM checkins
    UNION ALL SELECT 'tip', business_id, NULL FROM tips
)
SELECT state_clean, city_clean,
       count(*) FILTER (kind = 'business') AS n_businesses,
       count(*) FILTER (kind = 'review') AS n_reviews,
       count(*) FILTER (kind = 'checkin') AS n_checkins,
       count(*) FILTER (kind = 'tip') AS n_tips,
       count(DISTINCT user_id) AS n_reviewers
FROM members JOIN city_businesses USING (business_id)
GROUP BY ALL"""

STAGE_COUNTS = f"""
WITH {_CLEANED_CTES},{WIDE_TABLE_TEMPLATE.format(reviews="reviews", businesses="ingested_businesses")}
SELECT 'enriched' AS stage, 'reviews' AS table_name,
       count(*) AS n_rows, count(DISTINCT business_id) AS n_entities
FROM enriched""" + "".join(
    f" UNION ALL SELECT '{stage}', '{table}', count(*), count(DISTINCT {key}) FROM {prefix}{table}"
    for stage, prefix in (
        ("raw", ""),
        ("ingested", "ingested_"),
        ("cleaned", "cleaned_"),
    )
    for table, key in _ENTITY_KEYS.items()
)

MISSING_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null,
           count(*) FILTER (regexp_full_match({column}::VARCHAR, '{_WHITESPACE_PATTERN}*')) AS n_blank,
           count(DISTINCT {column}) AS n_distinct
    FROM {table}"""
    for table, columns in {
        "businesses": "business_id name city state stars review_count categories",
        "reviews": "review_id user_id business_id stars useful funny cool text date",
        "reviewers": "user_id review_count average_stars",
        "checkins": "business_id",
        "tips": "business_id",
    }.items()
    for column in columns.split()
)

DROP_REASONS = f"""
WITH {LOCATION_CTES},
explained AS (
    SELECT CASE
        WHEN b.business_id IS NULL THEN 'no_business'
        WHEN b.business_id NOT IN (SELECT business_id FROM ingested_businesses)
            THEN 'outside_region'
        WHEN coalesce(b.review_count, 0) < 8 THEN 'inactive_business'
        WHEN r.review_id IS NULL OR r.user_id IS NULL OR r.stars IS NULL THEN 'null_key'
        WHEN u.user_id IS NULL THEN 'no_reviewer'
        WHEN coalesce(u.review_count, 0) < 5 THEN 'inactive_reviewer'
        WHEN useful IS NULL OR funny IS NULL OR cool IS NULL OR text IS NULL OR date IS NULL
            OR b.name IS NULL OR categories IS NULL OR b.stars IS NULL OR average_stars IS NULL
            THEN 'incomplete'
        ELSE 'kept' END AS found
    FROM reviews r
    LEFT JOIN businesses b ON r.business_id = b.business_id
    LEFT JOIN reviewers u ON r.user_id = u.user_id
)
SELECT reason, count(found) AS n_reviews
FROM unnest(['no_business', 'outside_region', 'inactive_business', 'null_key', 'no_reviewer',
             'inactive_reviewer', 'incomplete', 'kept']) reasons(reason)
LEFT JOIN explained ON found = reason
GROUP BY reason"""
