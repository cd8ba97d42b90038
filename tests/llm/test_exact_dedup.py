"""Tests for the cuckoo filter, the digest index and exact deduplication."""

import random
from collections import Counter

import numpy as np

from nichemap.llm import queries, queries_sql
from nichemap.llm.cuckoo import CuckooFilter
from nichemap.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import documents, load_sample_texts
from tests.llm.definitions import digest
from tests.support import assert_same_rows, run_sql, values


def test_filter_has_no_false_negatives_after_resize_and_delete():
    rng = random.Random(1)
    keys, cuckoo_filter = [rng.getrandbits(60) for _ in range(20_000)], CuckooFilter()
    for n, key in enumerate(keys, 1):
        if not cuckoo_filter.insert(key):
            cuckoo_filter = cuckoo_filter.resized(keys[:n])
    assert len(bytes(cuckoo_filter)) == 2 * 32_768
    for key in keys[::2]:
        cuckoo_filter.delete(key)
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    assert all(key in cuckoo_filter for key in keys[1::2])
    assert sum(key in cuckoo_filter for key in keys[::2]) < 10


def test_filter_supports_bulk_insert_and_delete_at_high_load_factor():
    keys = np.random.default_rng(1).integers(1 << 60, size=(4, 14_000))
    cuckoo_filter = CuckooFilter()
    assert cuckoo_filter.insert([]) and not cuckoo_filter.insert(keys[0])
    cuckoo_filter = cuckoo_filter.resized(keys[:2].ravel())
    assert len(bytes(cuckoo_filter)) == 2 * 32_768
    cuckoo_filter.delete(keys[0])
    assert cuckoo_filter.insert(keys[2])
    assert cuckoo_filter.holds(keys[1:3].ravel()).all()
    assert cuckoo_filter.holds(keys[[0, 3]].ravel()).sum() < 15
    cuckoo_filter.delete(keys[1:3].ravel())
    assert not any(bytes(cuckoo_filter))


def test_keys_with_same_fingerprint_use_separate_slots():
    keys = np.random.default_rng(2).integers(1 << 40, size=400) * 0xFFFF
    cuckoo_filter = CuckooFilter().resized(keys)
    cuckoo_filter.delete(keys[::2])
    assert np.count_nonzero(np.frombuffer(bytes(cuckoo_filter), np.uint16)) == 200
    assert cuckoo_filter.holds(keys[1::2]).all()


def test_sample_documents_match_sql_and_brute_force(spark, data_dir):
    result_df = queries.exact_duplicates(spark, data_dir)
    texts = load_sample_texts(data_dir)
    assert_same_rows(result_df, run_sql(queries_sql.EXACT_DUPLICATES, data_dir))
    groups = {
        n: [other for other in texts if texts[other] == texts[n]] for n in sorted(texts)
    }
    expected = [
        (n, max(g), len(g), n == max(g), digest(texts[n])) for n, g in groups.items()
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_nulls_duplicate_ids_and_long_texts(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (4, "A"),
        (None, "a"),
        (None, "b"),
        (5, "c"),
        (5, "c"),
    ]
    docs = documents(
        spark, [*rows, (6, long_text), (7, long_text), (8, long_text + "y")]
    )
    assert Counter(
        values(find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept")
    ) == Counter(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 2, True),
            (4, 4, 1, True),
            (None, 3, 2, False),
        ]
        + [(None, None, 1, True), (5, 5, 2, True), (5, 5, 2, True)]
        + [(6, 7, 2, False), (7, 7, 2, True), (8, 8, 1, True)]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(values(deduplicated_df, "doc_id")) == Counter(
        [None, 2, 3, 4, 5, 7, 8]
    )


def test_key_collisions_and_overflows_do_not_affect_groups(spark):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 5_000}") for n in range(9_000)]
    result_df = DigestIndex.empty(spark, 1, key_hex_digits=3).match(
        documents(spark, rows)
    )
    group_sizes = Counter(text for _, text in rows)
    max_ids = {text: n for n, text in rows}
    expected = [(n, max_ids[text], group_sizes[text]) for n, text in rows]
    assert values(result_df, "doc_id", "keep_id", "group_size") == expected


def test_index_round_trips_after_inserts_and_deletes(spark, tmp_path):
    def make_batch(ids, id_offset=0):
        return documents(spark, [(n + id_offset, f"text {n}") for n in ids])

    index = DigestIndex.empty(spark, 2, key_hex_digits=4).insert(make_batch(range(500)))
    index = index.insert(make_batch(range(400, 4_000))).delete(
        make_batch(range(0, 5_000, 2))
    )
    index.save(str(tmp_path))
    loaded = DigestIndex.load(spark, str(tmp_path))
    filters = [memoryview(row.slots).cast("H") for row in loaded.filters.collect()]
    assert all(slots.nbytes > len(bytes(CuckooFilter())) for slots in filters)
    n_fingerprints = sum(slot > 0 for slots in filters for slot in slots)
    assert n_fingerprints == loaded.content.select("key").distinct().count()

    actual = values(
        loaded.match(make_batch(range(5_000), 10_000)), "doc_id", "group_size"
    )
    indexed_counts = [
        (n < 4_000) + (400 <= n < 500) if n % 2 else 0 for n in range(5_000)
    ]
    assert actual == [
        (n + 10_000, 1 + copies) for n, copies in enumerate(indexed_counts)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
