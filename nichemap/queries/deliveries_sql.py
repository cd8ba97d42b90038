"""DuckDB SQL for :mod:`nichemap.queries.deliveries`."""

from nichemap.queries.features_sql import FEATURE_LIST, NUMERIC_CTES, NUMERIC_TEMPORAL
from nichemap.queries.preparation_sql import LOCATION_CTES, WIDE_TABLE_TEMPLATE

_PARSE_STRING = "if(json_type(doc, '{0}') = 'VARCHAR', doc ->> '{0}', NULL)"
_PARSE_BIGINT = """if(json_type(doc, '{0}') IN ('BIGINT', 'UBIGINT'),
               try_cast(doc ->> '{0}' AS BIGINT), NULL)"""
_PARSE_DOUBLE = """if(json_type(doc, '{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> '{0}' AS DOUBLE), NULL)"""
_PARSE_TIMESTAMP = rf"""
    CASE WHEN regexp_full_match({_PARSE_STRING}, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND {_PARSE_STRING} >= '0001' THEN try_cast({_PARSE_STRING} AS TIMESTAMP)
         WHEN {_PARSE_BIGINT} BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms({_PARSE_BIGINT}) END"""

_FIELD_PARSERS = {
    "review_id": _PARSE_STRING,
    "user_id": _PARSE_STRING,
    "business_id": _PARSE_STRING,
    "stars": _PARSE_DOUBLE,
    "useful": _PARSE_BIGINT,
    "funny": _PARSE_BIGINT,
    "cool": _PARSE_BIGINT,
    "text": _PARSE_STRING,
    "date": _PARSE_TIMESTAMP,
}

REVIEW_FIELDS = ", ".join(_FIELD_PARSERS)

_TYPED_COLUMNS = ", ".join(
    f"{parser.format(name)} AS {name}" for name, parser in _FIELD_PARSERS.items()
)
_ALL_TYPES_VALID = " AND ".join(
    f"({name} IS NOT NULL OR coalesce(json_type(doc, '{name}'), 'NULL') = 'NULL')"
    for name in _FIELD_PARSERS
)
_COLUMNS_IF_VALID = ", ".join(
    f"if(is_good, {name}, NULL) AS {name}" for name in _FIELD_PARSERS
)

PARSED_CTES = f"""
objects AS (SELECT *, if(json_valid(raw_line), raw_line, 'null') AS doc FROM review_lines),
typed AS (SELECT *, {_TYPED_COLUMNS} FROM objects),
parsed AS (
    SELECT line_id, file_name, received_at,
           json_type(doc) = 'OBJECT' AND {_ALL_TYPES_VALID} AS is_good, {_COLUMNS_IF_VALID}
    FROM typed
),
newest AS (
    SELECT {REVIEW_FIELDS}, line_id, received_at,
           count(*) OVER (PARTITION BY review_id) AS n_versions
    FROM parsed WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, line_id DESC) = 1
)"""

_MERGED_CTES = f"""{PARSED_CTES},
merged AS (
    SELECT {REVIEW_FIELDS}, line_id FROM newest
    UNION ALL SELECT {REVIEW_FIELDS}, NULL FROM reviews ANTI JOIN newest USING (review_id)
)"""

PARSED_LINES = (
    f"WITH {PARSED_CTES} SELECT line_id, is_good, {REVIEW_FIELDS} FROM parsed"
)

FILE_VALIDATION_RESULTS = f"""
WITH {PARSED_CTES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT is_good) AS n_bad,
       min(line_id) FILTER (NOT is_good) AS first_bad_line_id, n_bad = 0 AS accepted,
       count(*) FILTER (is_good AND (review_id IS NULL OR user_id IS NULL OR business_id IS NULL
                                     OR stars IS NULL)) AS n_missing_keys,
       count(business_id) FILTER (business_id NOT IN (SELECT business_id FROM businesses))
           AS n_unknown_business,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM reviewers)) AS n_unknown_reviewer,
       count(review_id) - count(DISTINCT review_id) AS n_repeats
FROM parsed GROUP BY file_name"""

MERGED_REVIEWS = f"WITH {_MERGED_CTES} SELECT * FROM merged"

REFRESHED_FEATURES = f"""
WITH {_MERGED_CTES},{LOCATION_CTES},
{WIDE_TABLE_TEMPLATE.format(reviews="merged", businesses="ingested_businesses")},{NUMERIC_CTES}
SELECT business_id, {FEATURE_LIST},
       business_id NOT IN (SELECT business_id FROM ({NUMERIC_TEMPORAL})) AS is_new
FROM featured"""
