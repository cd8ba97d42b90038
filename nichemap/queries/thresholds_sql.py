"""DuckDB SQL for :mod:`nichemap.queries.thresholds`."""

from nichemap.queries.preparation_sql import ENRICHED_CTES, INGESTED_CTES, LOCATION_CTES

_HALF_IQR = (
    "(quantile_cont(average_stars, 0.75) - quantile_cont(average_stars, 0.25)) / 2"
)

_TARGET_CTES = f"""{INGESTED_CTES},
targets AS (
    SELECT *, (SELECT stddev_samp(stars) FROM ingested_reviews) AS rating_std
    FROM (
        SELECT 'business' AS entity, 8 AS threshold, 0.5::DOUBLE AS target
        UNION ALL SELECT 'user', 5, {_HALF_IQR} FROM ingested_reviewers
    )
)"""

THRESHOLD_CHECKS = f"""
WITH {_TARGET_CTES}
SELECT entity, threshold, rating_std, target,
       rating_std / sqrt(threshold) AS sem,
       sem < target AS passes,
       floor(pow(rating_std / nullif(target, 0), 2))::BIGINT + 1 AS min_n
FROM targets"""

SEM_CURVES = f"""
WITH {_TARGET_CTES}
SELECT entity, n::INT AS n, rating_std / sqrt(n) AS sem, target,
       sem < target AS below_target, n = threshold AS is_chosen
FROM (SELECT *, unnest(range(1, 51)) AS n FROM targets)"""

VARIABILITY_BY_BIN = f"""
WITH {INGESTED_CTES},
observed AS (
    SELECT count(stars) AS n, avg(stars) AS mean FROM ingested_reviews GROUP BY business_id
)
SELECT CASE WHEN n <= 5 THEN '1-5' WHEN n <= 10 THEN '6-10' WHEN n <= 20 THEN '11-20'
            WHEN n <= 50 THEN '21-50' WHEN n <= 100 THEN '51-100' WHEN n <= 1000 THEN '101-1000'
            ELSE '1000+' END AS bin,
       count(*) AS n_businesses, avg(mean) AS mean_rating, stddev_samp(mean) AS std_of_means
FROM observed
WHERE n BETWEEN 1 AND 100000
GROUP BY bin"""

ACTIVITY_HISTOGRAM = f"""
WITH {INGESTED_CTES},
counted AS (SELECT review_count FROM ingested_reviewers WHERE review_count <= 50),
extent AS (
    SELECT min(review_count) AS least, max(review_count) AS most,
           if(least = most, 0.5, 0) AS padding, least - padding AS lo, most + padding AS hi
    FROM counted HAVING count(*) > 0
),
bins AS (SELECT lo, hi, unnest(range(1, 51))::INT AS bin FROM extent)
SELECT bin, (lo + (bin - 1) * (hi - lo) / 50)::DOUBLE AS bin_low,
       (lo + bin * (hi - lo) / 50)::DOUBLE AS bin_high, count(review_count) AS n_reviewers
FROM bins LEFT JOIN counted
  ON (review_count - lo) * 50 >= (bin - 1) * (hi - lo)
 AND ((review_count - lo) * 50 < bin * (hi - lo) OR bin = 50)
GROUP BY ALL"""

RATING_RELIABILITY = """
SELECT b.business_id, b.review_count AS declared_count,
       count(r.stars) AS n_ratings, avg(r.stars) AS mean_stars,
       (SELECT stddev_samp(stars) FROM reviews) / sqrt(nullif(count(r.stars), 0)) AS sem,
       coalesce((SELECT stddev_samp(stars) FROM reviews) / sqrt(nullif(count(r.stars), 0)) < 0.5,
                false) AS reliable
FROM businesses b LEFT JOIN reviews r ON b.business_id = r.business_id
GROUP BY b.business_id, b.review_count"""

CITY_THRESHOLDS = f"""
WITH {LOCATION_CTES},
rated AS (
    SELECT state_clean, city_clean, user_id, r.stars
    FROM city_businesses LEFT JOIN reviews r USING (business_id)
),
ratings AS (
    SELECT state_clean, city_clean, count(stars) AS n_ratings, stddev_samp(stars) AS rating_std
    FROM rated GROUP BY ALL
),
writers AS (
    SELECT state_clean, city_clean, count(average_stars) AS n_reviewers, {_HALF_IQR} AS half_iqr
    FROM (SELECT DISTINCT state_clean, city_clean, user_id FROM rated)
    LEFT JOIN reviewers USING (user_id)
    GROUP BY ALL
)
SELECT *,
       floor(pow(rating_std / (0.5 - 1e-9), 2))::BIGINT + 1 AS min_business_reviews,
       if(half_iqr > 1e-9, floor(pow(rating_std / (half_iqr - 1e-9), 2)), NULL)::BIGINT + 1
           AS min_user_reviews
FROM ratings JOIN writers USING (state_clean, city_clean)"""

THRESHOLD_SENSITIVITY = f"""
WITH {ENRICHED_CTES},
pairs AS (
    SELECT min_business, unnest([1, 5, 8, 10, 20]) AS min_user
    FROM unnest([1, 5, 8, 10, 20]) candidates(min_business)
)
SELECT min_business, min_user, count(review_id) AS n_reviews,
       count(DISTINCT business_id) AS n_businesses, count(DISTINCT user_id) AS n_reviewers
FROM pairs
LEFT JOIN complete ON business_review_count >= min_business AND user_review_count >= min_user
GROUP BY ALL"""

ACTIVITY_CORE = """
WITH RECURSIVE peeled(step, business_id, user_id, settled) AS (
    SELECT 0, business_id, user_id, false FROM reviews
    WHERE COLUMNS('^(review_id|user_id|business_id|stars)$') IS NOT NULL
    UNION ALL
    SELECT step + 1, business_id, user_id, bool_and(stays) OVER () FROM (
        SELECT *, count(*) OVER (PARTITION BY business_id) >= 8
                  AND count(*) OVER (PARTITION BY user_id) >= 5 AS stays
        FROM peeled WHERE NOT settled
    ) QUALIFY stays
)
SELECT 'business' AS entity, business_id AS id, count(*) AS n_reviews
FROM peeled WHERE settled GROUP BY business_id
UNION ALL
SELECT 'user', user_id, count(*) FROM peeled WHERE settled GROUP BY user_id"""
