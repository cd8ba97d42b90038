"""Expressions that tokenize review text into unigrams and bigrams."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

# A word is a run of two or more letters, numbers or underscores, in any script.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{N}]"


def words(text: Column | str, stop_words: Collection[str]) -> Column:
    """Tokenize text into lowercase words, preserving order and removing stop words."""
    tokens = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def normalize_separators(text: Column) -> Column:
    """Replace non-alphanumeric, non-ASCII characters with spaces. Expects lowercased text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).otherwise(
        regexp_replace(text, _NON_ASCII_SEPARATOR_PATTERN, " ")
    )


def make_bigram(first: Column, second: Column) -> Column:
    """Join two tokens with a space, returning null if either is null."""
    return concat(first, lit(" "), second)


def unigrams_and_bigrams(
    tokens: Column, previous_token: Column | None = None
) -> Column:
    """Return all tokens, followed by the bigram ending at each token.

    ``previous_token`` precedes the first token. Without it, the first bigram is null.
    """
    previous_token = lit(None) if previous_token is None else previous_token
    bigrams = transform(
        tokens,
        lambda token, i: make_bigram(
            coalesce(get(tokens, i - 1), previous_token), token
        ),
    )
    return concat(tokens, bigrams)
