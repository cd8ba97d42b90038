"""Explicit schemas for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from nichemap.settings import CLUSTERED_COMPONENTS

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_MOMENT = TimestampNTZType()
_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


BUSINESSES = _struct(
    business_id=_TEXT,
    name=_TEXT,
    address=_TEXT,
    city=_TEXT,
    state=_TEXT,
    postal_code=_TEXT,
    stars=_REAL,
    review_count=_WHOLE,
    is_open=_WHOLE,
    attributes=_struct(
        price_level=_WHOLE, takes_bookings=BooleanType(), payments=ArrayType(_TEXT)
    ),
    categories=_TEXT,
    opening_hours=_struct(**dict.fromkeys(_WEEKDAYS, _TEXT)),
)

BUSINESSES_WITH_LOCATION = StructType(
    [*BUSINESSES, *_struct(state_clean=_TEXT, city_clean=_TEXT)]
)

REVIEWS = _struct(
    review_id=_TEXT,
    user_id=_TEXT,
    business_id=_TEXT,
    stars=_REAL,
    useful=_WHOLE,
    funny=_WHOLE,
    cool=_WHOLE,
    text=_TEXT,
    date=_MOMENT,
)

REVIEWERS = _struct(
    user_id=_TEXT,
    name=_TEXT,
    review_count=_WHOLE,
    member_since=_MOMENT,
    fans=_WHOLE,
    average_stars=_REAL,
)

CHECKINS = _struct(business_id=_TEXT, date=_TEXT)

TIPS = _struct(
    business_id=_TEXT, user_id=_TEXT, text=_TEXT, date=_MOMENT, compliment_count=_WHOLE
)

REVIEW_LINES = _struct(
    line_id=_WHOLE, file_name=_TEXT, received_at=_MOMENT, raw_line=_TEXT
)

BUSINESS_VECTORS = _struct(
    business_id=_TEXT, **{f"c{i + 1}": _REAL for i in range(CLUSTERED_COMPONENTS)}
)

STOP_WORDS = _struct(word=_TEXT)

# Vector tables are omitted because batch jobs infer the number of components from the table.
TABLE_SCHEMAS = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "reviewers": REVIEWERS,
    "checkins": CHECKINS,
    "tips": TIPS,
    "review_lines": REVIEW_LINES,
    "stop_words": STOP_WORDS,
}
