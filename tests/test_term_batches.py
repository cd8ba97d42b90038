"""Tests that batched term counts match those computed with native Spark expressions."""

import numpy as np
import pytest

from nichemap.operators.terms import term_counts
from tests.support import get_physical_plan, table, values

# Synthetic tokens and separators in several Unicode scripts.
TEXT_FRAGMENTS = [
    "The",
    "tea",
    "a",
    "É",
    "x_1",
    "ΟΔΟΣ",
    "İz",
    "日本",
    "𝐚",
    "e\u0301t",
    "½²",
    "😀",
    "\xa0",
]
TEXT_FRAGMENTS += [" ", " ", " ", "\n", "'", "\x00", "—"]


@pytest.mark.usefixtures("as_if_large")
def test_term_counts_match_sliced_counts_for_documents_spanning_batches(spark):
    rng = np.random.default_rng(0)
    texts = [
        "".join(
            TEXT_FRAGMENTS[n] for n in rng.integers(len(TEXT_FRAGMENTS), size=i % 9)
        )
        for i in range(400)
    ]
    reviews = [
        {
            "review_id": f"r{i:03d}",
            "business_id": f"b{int(rng.exponential(3))}",
            "text": text,
        }
        for i, text in enumerate([*texts, None, None])
    ]
    reviews_df = table(spark, "reviews", reviews)
    counts_df = term_counts(reviews_df, ["the"])
    assert values(counts_df) == values(
        term_counts(reviews_df, ["the"], reviews_per_task=0)
    )
    assert "Generate" not in get_physical_plan(
        counts_df
    ), "no row is made per occurrence"
