"""Expressions for place names and category lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    lower,
    md5,
    regexp_replace,
    split,
    substring,
    substring_index,
    to_json,
)

CATEGORY_SEPARATOR = ", "
UNKNOWN_CATEGORY = "Unknown"


def normalize_text(text: Column | str) -> Column:
    """Lowercase and strip surrounding Unicode whitespace; ``trim`` only strips spaces."""
    return regexp_replace(lower(text), r"(?U)\A\s+|\s+\z", "")


def normalize_literal(text: str) -> str:
    """Normalize a Python string like :func:`normalize_text`.

    Spark would constant-fold that expression on a literal, and ``regexp_replace`` corrupts its
    result when two threads plan a shared DataFrame concurrently.
    """
    return text.lower().strip()


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only Unicode whitespace."""
    return text.rlike(r"(?U)\A\s*\z")


def split_categories(categories: Column | str) -> Column:
    """Split categories into untrimmed labels, preserving order, duplicates and empty strings."""
    return split(categories, CATEGORY_SEPARATOR)


def primary_category(categories: Column | str) -> Column:
    """Return the first label of a category string, or ``Unknown`` if the string is null."""
    return coalesce(
        substring_index(categories, CATEGORY_SEPARATOR, 1), lit(UNKNOWN_CATEGORY)
    )


def safe_folder_name(*parts: Column | str) -> Column:
    """Build a short ASCII folder name from free text: a slug plus a hash suffix for uniqueness."""
    slug = regexp_replace(concat_ws("-", *parts), "[^a-z0-9]+", "-")
    digest = md5(to_json(array(*parts)))
    return concat_ws("-", substring(slug, 1, 60), substring(digest, 1, 16))
