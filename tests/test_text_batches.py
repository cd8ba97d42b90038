"""Tests that batched term counts are exact for long documents."""

from collections import Counter
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from nichemap.operators import terms


def _get_optimized_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_counts_terms_in_long_documents_without_explode(spark: SparkSession) -> None:
    # Synthetic reviews, including duplicates and reviews with no tokens.
    texts = ["Good soup", None, "the", "café—bar the soup", "", "tea", "good GOOD tea"]
    rows = [
        (business_id, i, "r", texts[i % 7])
        for business_id in "ab"
        for i in range(5_000)
    ]
    rows += [*rows[:40], *rows[3:6], ("c", 0, "r", "hot tea")]
    reviews_df = spark.createDataFrame(
        rows, "business_id string, date int, review_id string, text string"
    )
    expected = Counter()
    for business_id in "abc":
        business_rows = sorted(
            (row for row in rows if row[0] == business_id), key=lambda row: row[1]
        )
        document = (
            " ".join(row[3] or "" for row in business_rows).lower().replace("—", " ")
        )
        words = [word for word in document.split() if word != "the"]
        expected.update(
            (business_id, term) for term in [*words, *map(" ".join, pairwise(words))]
        )

    counts_df = terms.term_counts(reviews_df, ["the"], reviews_per_task=10)

    assert sorted(map(tuple, counts_df.collect())) == sorted(
        (*k, n) for k, n in expected.items()
    )
    assert "explode" not in _get_optimized_plan(counts_df)
