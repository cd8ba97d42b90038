"""Predefined queries that run the corpus operators on the ``documents`` and ``pages`` tables.

Each query returns one row per input row, with digests in place of large outputs. Tokenizer files
are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
)

from nichemap.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    repeats,
    simhash,
    token_store,
    warc,
)
from nichemap.llm.byte_pairs import encode_tokens
from nichemap.llm.corpus import store
from nichemap.llm.pieces import load_piece_model, round_trip
from nichemap.session import ensure_min_partitions
from nichemap.sources.scratch import scratch_folder
from nichemap.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's SentencePiece ``ids``, token count, and digests of ids and decoded text.

    Null text is treated as empty and encodes to just the end token. Text is never truncated.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    texts = ensure_min_partitions(docs.select("doc_id", "text"))
    encoded = texts.select("doc_id", round_trip("text", model).alias("pieces"))
    return encoded.select("doc_id", "pieces.*").select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids and decode it again."""
    return encode_and_decode(
        read_table(spark, sf_dir, "documents"), tokenizer_dir
    ).drop("ids")


def stored_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write byte-level token ids to ORC and return each document's start offset and checksum."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(map(zlib.crc32, packed), pa.int64())

    folder = scratch_folder(spark, "tokens")
    ids = encode_tokens(
        "text", resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    token_store.write_tokens(read_table(spark, sf_dir, "documents"), ids, folder)
    tokens_df = token_store.read_tokens(spark, folder)
    checksums_df = tokens_df.withColumn(
        "ids_crc32", arrow_udf(compute_checksums, "bigint")("ids")
    ).drop("ids")
    return token_store.with_start_offsets(checksums_df).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id to keep."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, sf_dir, "documents")
    ).drop("text_hash")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document with round-robin source weights of 1, 2, 3."""
    docs = read_table(spark, sf_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    doc_sizes = store(doc_sizes.withColumn("sequence", monotonically_increasing_id()))
    rates = mixing.compute_sampling_rates(
        doc_sizes, col("size"), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled = mixing.mix_sources(doc_sizes, rates).withColumn("taken", col("size"))
    zero_counts = doc_sizes.withColumn("taken", lit(0))
    totals = (
        sampled.union(zero_counts)
        .groupBy(*doc_sizes.columns)
        .agg(F.sum("taken").alias("taken"))
    )
    totals_with_rates = mixing.with_rates(totals, rates)
    return totals_with_rates.select("doc_id", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and return per-document statistics."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, sf_dir, "documents"), keep_first=False
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language_id.fit_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(
        ensure_min_partitions(docs.select("doc_id", "text")), model
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard threshold 0.8)."""
    groups = jaccard_join.find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents")
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group (Hamming distance at most 2)."""
    groups = simhash.find_simhash_groups(read_table(spark, sf_dir, "documents"))
    fingerprint = simhash.as_hex("fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata."""
    folder = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    records = warc.read_archives(spark, folder).select(
        *["page_id", "record_type", "record_id", "refers_to_record", "payload_digest"],
        length("payload").cast("bigint").alias("payload_bytes"),
    )
    resolved = warc.resolve_revisits(records, "payload_bytes")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
