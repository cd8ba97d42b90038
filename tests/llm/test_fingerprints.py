"""Tests comparing scaled sketch estimates with the true overlap between texts."""

import pyarrow as pa
import pytest

from nichemap.llm import fingerprints
from nichemap.llm.shingles import byte_shingles, plain_texts
from nichemap.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.llm.sketches import expected_sketch
from tests.support import values


def make_sketched_documents(spark, rows):
    return documents(spark, rows).withColumn("sketch", fingerprints.sketch("text"))


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(400_000, 1)),
        *[(1, random_text(90, 2))] * 2,
    ]
    results = (
        make_sketched_documents(spark, rows)
        .withColumn("hex", fingerprints.as_hex("sketch"))
        .collect()
    )
    assert len(results) == len(rows)
    for row in results:
        assert row.sketch == expected_sketch(row.text or "")
        assert row.hex == "".join(f"{h % 2**64:016x}" for h in row.sketch)
    expected_size = len(random_text(400_000, 1)) / 8
    assert max(len(row.sketch) for row in results) == pytest.approx(
        expected_size, rel=0.03
    )


@pytest.mark.parametrize("n_bytes", [3, 8, 13, 16])
def test_shingle_hashes_are_equal_iff_bytes_are_equal(n_bytes):
    [normalized] = plain_texts(
        pa.array([f" \tÄ\n\nB {random_text(3_000, 1, vocabulary=12)}\r\n"])
    )
    assert normalized == f"Ä b {random_text(3_000, 1, vocabulary=12)}".encode()
    shingles = [
        normalized[start : start + n_bytes]
        for start in range(len(normalized) - n_bytes + 1)
    ]
    hashes = byte_shingles(normalized, n_bytes).tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_short_texts_match_duplicates_but_not_unrelated_texts(spark):
    rows = []
    for seed, n_words in enumerate([*range(1, 31)] * 10):
        original = random_text(n_words, seed)
        unrelated = random_text(n_words, seed + 1_000)
        edited = f"{random_text(n_words - n_words // 3, seed)} {random_text(n_words // 3, seed + 1_000)}"
        longer = f"{unrelated} {original} {unrelated}"
        rows.append(
            (n_words, original, f" {original.upper()}\n", unrelated, edited, longer)
        )
    text_cols = ["own", "copy", "other", "edited", "longer"]
    df = create_local_df(
        spark, rows, "n_words int, " + ", ".join(f"{n} string" for n in text_cols)
    )
    df = df.withColumn(
        "at_once", fingerprints.compare_sketches("own", {n: n for n in text_cols[1:]})
    )
    result_df = df.withColumns(
        {name: fingerprints.sketch(name) for name in text_cols}
    ).select(
        "n_words",
        "at_once",
        fingerprints.as_hex("own").alias("fingerprint"),
        *[
            fingerprints.resemblance("own", name).alias(f"near_{name}")
            for name in text_cols[1:]
        ],
        *[
            fingerprints.containment("own", n).alias(f"contained_in_{n}")
            for n in text_cols[1:]
        ],
    )
    for row in result_df.collect():
        assert row.at_once.asDict().items() <= row.asDict().items()
        assert row.fingerprint
        assert (row.near_copy, row.contained_in_copy, row.near_other) == (1, 1, 0)
        assert row.contained_in_longer in (1, None)
        if row.n_words >= 12:
            assert row.contained_in_longer == 1 and 0 < row.near_edited < 1


def test_corpus_sketch_contains_single_word_documents(spark):
    docs = make_sketched_documents(spark, [(n, random_text(1, n)) for n in range(20)])
    result_df = fingerprints.containment_in_corpus(
        docs, fingerprints.corpus_sketch(docs)
    )
    assert dict(result_df.collect()) == dict.fromkeys(range(20), 1)


def test_estimates_overlap_for_texts_of_very_different_lengths(spark):
    chapter = random_text(2_000, 1)
    other = random_text(2_000, 2)
    book = f"{random_text(100_000, 3)} {chapter.upper()}"
    pairs = [
        (chapter, book),
        (f"{chapter} {other}", book),
        (other, book),
        (None, ""),
        ("", book),
    ]
    df = create_local_df(spark, pairs, "a string, b string")
    result_df = df.select(
        *[fingerprints.sketch(name).alias(name) for name in "ab"]
    ).select(
        "*",
        fingerprints.containment("a", "b").alias("containment"),
        fingerprints.resemblance("a", "b").alias("resemblance"),
        fingerprints.merged("a", "b").alias("merged"),
    )
    contained, half_contained, disjoint, both_empty, one_empty = result_df.collect()
    assert (contained.containment, contained.resemblance) == (
        1,
        pytest.approx(0.02, abs=0.005),
    )
    assert half_contained.containment == pytest.approx(0.5, abs=0.07)
    assert (disjoint.containment, disjoint.merged) == (
        0,
        sorted(disjoint.a + disjoint.b),
    )
    assert (both_empty.containment, both_empty.resemblance, one_empty.resemblance) == (
        None,
        1,
        0,
    )


def test_corpus_sketch_contains_concatenation_of_its_documents(spark):
    corpus = fingerprints.corpus_sketch(
        make_sketched_documents(spark, [(n, random_text(900, n)) for n in range(5)])
    )
    rows = [
        (1, f"{random_text(900, 1)} {random_text(900, 3)}"),
        (2, random_text(900, 9)),
        (3, None),
    ]
    result_df = fingerprints.containment_in_corpus(
        make_sketched_documents(spark, rows), corpus
    )
    assert dict(result_df.collect()) == {1: pytest.approx(1, abs=0.02), 2: 0, 3: None}


def test_empty_input_returns_no_rows(spark):
    assert values(make_sketched_documents(spark, []), "sketch") == []
