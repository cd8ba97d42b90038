"""Tests that the tokenizers' word cache preserves token IDs."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nichemap.llm import batches

# Words near the cache table's length limit that differ only in their suffix or by null bytes.
WORDS = [
    stem + suffix
    for stem in ("", "a" * 6, "a" * 13)
    for suffix in ("a", "ab", "a\0", "é", "abc")
]
TEXTS = st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join)


def length_prefixed(word):
    return [len(word), *word]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(TEXTS, min_size=1, max_size=4), max_size=6))
def test_cache_collisions_and_evictions_preserve_token_ids(text_batches):
    word_boundaries = np.tile(np.arange(256) == ord(" "), (256, 1))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batches, "_REMEMBERED_BYTES", 900)
        encoder = batches.CachedWordEncoder(
            word_boundaries,
            lambda words: [np.int32(length_prefixed(word)).tobytes() for word in words],
            slot_bits=2,
        )
        for texts in text_batches:
            words = [re.findall(rb" ?[^ ]+", text.encode()) for text in texts]
            expected = [
                [n for word in text_words for n in length_prefixed(word)] + [-1]
                for text_words in words
            ]
            assert encoder.encode(pa.array(texts), -1).to_pylist() == expected
