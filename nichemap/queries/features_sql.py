"""DuckDB SQL for :mod:`nichemap.queries.features`."""

from nichemap.operators.numeric_features import NUMERIC_FEATURES
from nichemap.queries.preparation_sql import (
    ENRICHED_CTES,
    LOCATION_CTES,
    WIDE_TABLE_TEMPLATE,
)

FEATURE_LIST = ", ".join(NUMERIC_FEATURES)

# Numeric features of ``enriched``. Recency is relative to the latest review in each ``partition``.
_NUMERIC_CTES_TEMPLATE = """
featured AS (
    SELECT business_id, state_clean, city_clean, business_name, categories_list,
           count(*) AS n_reviews,
           business_stars,
           ln(1 + business_review_count) AS log_review_count,
           avg(review_stars) AS mean_review_stars,
           coalesce(stddev_samp(review_stars), 0) AS std_review_stars,
           avg(review_useful) AS mean_useful,
           avg(review_funny) AS mean_funny,
           avg(review_cool) AS mean_cool,
           avg(user_average_stars) AS mean_user_avg_stars,
           avg(user_review_count) AS mean_user_rev_count,
           date_sub('day', min(date), max(latest))::DOUBLE AS days_since_first,
           date_sub('day', max(date), max(latest))::DOUBLE AS days_since_last,
           date_sub('day', min(date), max(date))::DOUBLE AS review_span_days,
           count(*) FILTER (date >= latest - INTERVAL 365 DAY) / 365 AS reviews_per_year_recent
    FROM (
        SELECT enriched.*, state_clean, city_clean, max(date) OVER ({partition}) AS latest
        FROM enriched JOIN placed USING (business_id)
    )
    GROUP BY ALL
)"""

NUMERIC_CTES = _NUMERIC_CTES_TEMPLATE.format(partition="")

_Z_SCORE_COLUMNS = ", ".join(
    f"if(stddev_pop({name}) OVER w < 1e-9, 0, "
    f"({name} - avg({name}) OVER w) / stddev_pop({name}) OVER w) AS {name}"
    for name in NUMERIC_FEATURES
)

_LABELS_CTES = """
labels AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank, category,
           count(*) AS n_mentions
    FROM (SELECT unnest(categories_list) AS category FROM featured)
    GROUP BY category QUALIFY rank <= 50
)"""

SCALED_CTES = f"""{ENRICHED_CTES},{NUMERIC_CTES},
scaled AS (
    SELECT business_id, business_name, categories_list[1] AS primary_category, {_Z_SCORE_COLUMNS},
           categories_list
    FROM featured WINDOW w AS ()
)"""

_TERM_COUNTS_CTES = r"""
documents AS (
    SELECT business_id,
           regexp_extract_all(lower(string_agg(text, ' ' ORDER BY date, review_id, text)),
                              '[\p{L}\p{N}_]{2,}') AS tokens
    FROM enriched GROUP BY business_id
),
kept_words AS (
    SELECT business_id, word, lag(word) OVER (PARTITION BY business_id ORDER BY place) AS previous
    FROM (SELECT business_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
          FROM documents)
    ANTI JOIN stop_words USING (word)
),
counts AS (
    SELECT business_id, term, count(*) AS tf
    FROM (SELECT business_id, unnest([word, previous || ' ' || word]) AS term FROM kept_words)
    WHERE term IS NOT NULL GROUP BY ALL
)"""

_VOCABULARY_CTES = """
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS idx, df, total,
           ln((1 + (SELECT count(*) FROM documents)) / (1 + df)) + 1 AS idf
    FROM (
        SELECT term, count(*) AS df, sum(tf)::BIGINT AS total FROM counts GROUP BY term
        HAVING df BETWEEN 5 AND 0.6 * (SELECT count(*) FROM documents)
        ORDER BY total DESC, term LIMIT 5000
    )
)"""

_WEIGHTS_CTES = """
weights AS (
    SELECT business_id, term, idx,
           raw / sqrt(sum(raw * raw) OVER (PARTITION BY business_id)) AS weight
    FROM (SELECT *, (1 + ln(tf)) * idf AS raw FROM counts JOIN vocabulary USING (term))
)"""

TFIDF_CTES = f"{ENRICHED_CTES},{_TERM_COUNTS_CTES},{_VOCABULARY_CTES},{_WEIGHTS_CTES}"

_MANIFEST_CTES = f"""{ENRICHED_CTES},{NUMERIC_CTES},{_LABELS_CTES},{_TERM_COUNTS_CTES},{_VOCABULARY_CTES},
manifest AS (
    SELECT (list_position({list(NUMERIC_FEATURES)}, feature) - 1)::INT AS idx, 'numeric' AS block,
           feature, avg(x) AS mean, if(stddev_pop(x) < 1e-9, 0, stddev_pop(x)) AS std,
           NULL::DOUBLE AS idf
    FROM unnest({list(NUMERIC_FEATURES)}) names(feature)
    LEFT JOIN (FROM featured UNPIVOT (x FOR feature IN ({FEATURE_LIST}))) USING (feature)
    GROUP BY feature
    UNION ALL SELECT rank + 12, 'category', category, NULL, NULL, NULL FROM labels
    UNION ALL SELECT (idx + 13 + (SELECT count(*) FROM labels))::INT, 'text', term, NULL, NULL, idf
              FROM vocabulary
)"""

# Combine ``featured`` and ``weights`` into a long-format feature matrix indexed by ``manifest``.
_ENCODED_QUERY = f"""
SELECT business_id, idx, block, feature, (x - mean) / if(std = 0, 1, std) AS value
FROM (FROM featured UNPIVOT (x FOR feature IN ({FEATURE_LIST}))) JOIN manifest USING (feature)
WHERE block = 'numeric'
UNION ALL
SELECT business_id, idx, block, feature, 1
FROM featured
JOIN (FROM manifest WHERE block = 'category') ON list_contains(categories_list, feature)
UNION ALL
SELECT business_id, manifest.idx, block, feature, weight
FROM weights JOIN manifest ON feature = term AND block = 'text'"""

NUMERIC_TEMPORAL = f"WITH {ENRICHED_CTES},{NUMERIC_CTES} SELECT business_id, {FEATURE_LIST} FROM featured"

TOP_CATEGORIES = (
    f"WITH {ENRICHED_CTES},{NUMERIC_CTES},{_LABELS_CTES} SELECT * FROM labels"
)

BUSINESS_INDEX = f"WITH {SCALED_CTES} SELECT business_id, business_name, primary_category FROM scaled"

FEATURE_TABLE = f"""
WITH {SCALED_CTES},{_LABELS_CTES}
SELECT * EXCLUDE (categories_list, flagged),
       [list_contains(categories_list, label)::INT FOR label IN flagged] AS category_flags
FROM (SELECT *, (SELECT list(category ORDER BY rank) FROM labels) AS flagged FROM scaled)"""

CITY_Z_SCORES = f"""
WITH {LOCATION_CTES},{WIDE_TABLE_TEMPLATE.format(reviews="reviews", businesses="city_businesses")},
{_NUMERIC_CTES_TEMPLATE.format(partition="PARTITION BY state_clean, city_clean")}
SELECT business_id, state_clean, city_clean, {_Z_SCORE_COLUMNS}
FROM featured WINDOW w AS (PARTITION BY state_clean, city_clean)"""

TERM_COUNTS = f"WITH {ENRICHED_CTES},{_TERM_COUNTS_CTES} SELECT * FROM counts"

VOCABULARY = f"WITH {ENRICHED_CTES},{_TERM_COUNTS_CTES},{_VOCABULARY_CTES} SELECT * FROM vocabulary"

TFIDF_WEIGHTS = f"WITH {TFIDF_CTES} SELECT * FROM weights"

MANIFEST = f"WITH {_MANIFEST_CTES} SELECT * FROM manifest"

COMBINED_MATRIX = f"WITH {_MANIFEST_CTES},{_WEIGHTS_CTES} {_ENCODED_QUERY}"

OTHER_REGIONS_MATRIX = f"""
WITH {_MANIFEST_CTES},
outside AS (FROM businesses ANTI JOIN ingested_businesses USING (business_id))
SELECT * FROM (
    WITH {WIDE_TABLE_TEMPLATE.format(reviews="reviews", businesses="outside")},
    {NUMERIC_CTES},{_TERM_COUNTS_CTES},{_WEIGHTS_CTES} {_ENCODED_QUERY}
)"""
