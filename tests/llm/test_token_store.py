"""Round-trip tests for token IDs stored in ORC files."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, spark_partition_id, transform
from tokenizers import Tokenizer

from nichemap.llm import queries
from nichemap.llm.byte_pairs import encode_tokens
from nichemap.llm.token_store import (
    StoreLayout,
    read_tokens,
    with_start_offsets,
    write_tokens,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, load_sample_texts
from tests.support import session_settings


def rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_sample_documents_round_trip_in_order(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    expected, offset = [], 0
    for doc_id, text in sorted(load_sample_texts(data_dir).items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.stored_tokens(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_match_full_text_tokenization(spark, tmp_path, name):
    tokenizer_path = queries.resolve_tokenizer_path(name)
    store_dir = str(tmp_path / "store")
    unicode_text = " ".join(f"a{chr(code)}b" for code in range(0x80, 0x600))
    rows = [
        (None, "first"),
        *enumerate([*EDGE_CASE_TEXTS, unicode_text]),
        (99, "twice"),
        (99, "twice"),
    ]
    write_tokens(
        documents(spark, rows),
        encode_tokens("text", tokenizer_path, end_id=7),
        store_dir,
    )
    actual = (
        with_start_offsets(read_tokens(spark, store_dir)).orderBy("sequence").collect()
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for _, text in rows
    ]
    assert [(row.doc_id, row.ids) for row in actual] == [
        (row[0], ids) for row, ids in zip(rows, expected_ids)
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(map(len, expected_ids[:-1])),
    ]


def test_stripes_are_read_in_parallel_and_pruned_by_metadata(spark, tmp_path):
    store_dir = tmp_path / "store"
    n_rows = 8_000 * spark.sparkContext.defaultParallelism
    docs_df = spark.range(n_rows).selectExpr("id * 2 AS doc_id", "string(id) AS text")
    ids = transform(
        sequence(lit(1), lit(60)), lambda n: F.abs(F.hash("text", n) % 50_000)
    )
    write_tokens(docs_df, ids, str(store_dir), StoreLayout(stripe_bytes=1 << 16))
    files = [orc.ORCFile(path) for path in store_dir.glob("*.orc")]
    assert all(f.nstripes > 1 and f.row_index_stride == 1_000 for f in files)

    assert rows_scanned(read_tokens(spark, str(store_dir), [3_002])) <= 1_000
    assert rows_scanned(read_tokens(spark, str(store_dir), [3_003])) == 0
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        partition_counts = (
            read_tokens(spark, str(store_dir))
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_counts) > len(files)
        and sum(n for _, n in partition_counts) == n_rows
    )


def test_empty_input_produces_empty_store(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.stored_tokens(spark, str(tmp_path)).collect() == []
