"""Read and write web pages as Zstandard-compressed WARC archives.

I/O uses Spark's built-in readers and writers, so any file system that Spark supports works, and a
failed task leaves no partial archive. Spark can only load a binary file whole, so large files are
streamed within the task instead and must be on a file system that PyArrow supports.
"""

import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    length,
    lit,
    sha1,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nichemap.llm.batches import SLAB_BYTES, iter_slab_slices
from nichemap.llm.corpus import or_empty, store
from nichemap.llm.warc_format import (
    EMPTY_FRAME,
    MAX_RECORD_BYTES,
    bare_sha1,
    compress_archive,
    decompress_archive,
    format_record,
    labelled_sha1,
    parse_record,
)
from nichemap.operators.joins import broadcast_if_small
from nichemap.sources import filesystem

SUFFIX = ".warc.zst"
MIN_REVISIT_BYTES = 1_000
ARCHIVE_BYTES = 32 << 20

RECORD_SCHEMA = """archive string, offset bigint, record_type string, record_id string, url string,
             page_id bigint, refers_to_record string, payload_digest string, payload binary,
             fields map<string, string>, error string"""

_PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` becomes a response record and the others become revisit records. A new archive is
    started after ``archive_bytes`` of records; records are never split across archives.

    Null HTML is written as an empty payload and a null URL as ``about:blank``. URL characters that
    are invalid in a header are percent-encoded. A null ID sorts below all other IDs, and duplicate
    rows produce duplicate records. Other columns are ignored; empty input produces no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_slab_slices(batch["payload"])
        )
        records = (
            _format_page_record(page, date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for archive_records in _batch_by_size(
            ((record, len(record)) for record in records), archive_bytes
        ):
            yield pa.record_batch({"archive": [compress_archive(archive_records)]})

    # The text writer preserves raw bytes. The line separator is a skippable Zstandard frame.
    archives = _plan_records(pages, min_revisit_bytes).mapInArrow(
        encode_archives, "archive binary"
    )
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep=EMPTY_FRAME.decode())
    filesystem.rename_part_suffixes(pages.sparkSession, output_dir, ".txt", SUFFIX)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    max_buffered_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Read ``.warc.zst`` files of any size into a DataFrame with one row per record.

    The result follows ``RECORD_SCHEMA``. ``payload`` excludes the HTTP header. ``payload_digest``
    is the declared SHA-1 in hexadecimal, verified except for revisit records. An invalid record
    fails the job if ``strict`` is set, and otherwise produces a row with only ``archive``,
    ``offset`` and ``error``. Records larger than ``max_record_bytes`` are invalid, so lowering the
    limit guards against decompression bombs.

    Files larger than ``max_buffered_bytes`` are streamed, so a task only holds the records it is
    currently processing in memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def iter_sized_rows(
        uri: str, content: pa.BinaryScalar
    ) -> Iterator[tuple[dict[str, Any], int]]:
        with (
            pa.BufferReader(content.as_buffer())
            if content.is_valid
            else _open_input_stream(uri)
        ) as archive:
            for offset, frame in decompress_archive(archive, max_record_bytes):
                row = _frame_to_row(frame)
                if strict and "error" in row:
                    raise ValueError(f"{uri}, byte {offset}: {row['error']}")
                yield row | {"archive": uri, "offset": offset}, len(
                    row.get("error", frame)
                )

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
                for rows in _batch_by_size(iter_sized_rows(uri, content), SLAB_BYTES):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    buffered = files.where(col("length") <= max_buffered_bytes).select(
        "path", "content"
    )
    streamed = files.where(col("length") > max_buffered_bytes).select("path", lit(None))
    return buffered.union(streamed).mapInArrow(decode_archives, RECORD_SCHEMA)


def _open_input_stream(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(quote(uri, safe=":/@"))
    return fs.open_input_stream(path, compression=None, buffer_size=SLAB_BYTES)


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Copy ``inherited_cols`` to each revisit record from the response it references.

    Also adds ``refers_to``, the response's page ID. These columns are null if the response is
    missing or its digest differs. ``records`` is materialized first, so drop the payloads
    beforehand unless they are needed.
    """
    materialized = store(records.drop("refers_to", "response"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = materialized.where(~is_revisit)
    responses = non_revisits.groupBy("record_id", "payload_digest").agg(
        first(struct(col("page_id").alias("refers_to"), *inherited_cols)).alias(
            "values"
        )
    )
    join_condition = expr(
        "refers_to_record = response.record_id AND payload_digest = response.payload_digest"
    )
    resolved = (
        materialized.where(is_revisit)
        .join(
            store(responses.select(struct("*").alias("response"))),
            join_condition,
            "left",
        )
        .withColumns(
            {
                name: col("response.values")[name]
                for name in ("refers_to", *inherited_cols)
            }
        )
    )
    return non_revisits.unionByName(resolved.drop("response"), allowMissingColumns=True)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate payloads, replacing each duplicate with a reference to its ``original`` page."""
    payloads = pages.select(
        col("page_id").cast("bigint"),
        coalesce("url", lit("about:blank")).alias("url"),
        or_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256 because a crawl may contain crafted SHA-1 collisions.
    hashed = payloads.withColumn("content", sha2("payload", 256))
    originals = store(
        hashed.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    is_revisit = expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    return hashed.join(broadcast_if_small(originals), "content", "left").select(
        "page_id",
        "url",
        sha1("payload").alias("digest"),
        length("payload").alias("n_bytes"),
        when(is_revisit, col("original")).alias("original"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _batch_by_size(
    sized_items: Iterable[tuple[Any, int]], limit: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        if (batch_size := batch_size + size) >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _record_id(page: dict[str, Any], digest: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_page_record(page: dict[str, Any], date: str) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        _PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": labelled_sha1(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, page["digest"])
        fields["WARC-Refers-To-Target-URI"] = quote(
            original["url"], safe=string.punctuation
        )
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % page["n_bytes"] + page["payload"]
    )


def _parse_page_id(value: str) -> int | None:
    """Parse a page ID header as a 64-bit integer, or return ``None`` if it is invalid.

    Archives written by other tools may contain arbitrary values in this header.
    """
    is_valid = (
        re.fullmatch(r"-?[0-9]{1,19}", value) and -(1 << 63) <= int(value) < 1 << 63
    )
    return int(value) if is_valid else None


def _frame_to_row(frame: bytes | ValueError) -> dict[str, Any]:
    if isinstance(frame, ValueError):
        return {"error": str(frame)}
    try:
        fields, payload = parse_record(frame)
        digest = bare_sha1(fields.get("warc-payload-digest"))
    except ValueError as error:
        return {"error": str(error)}
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get(_PAGE_ID_FIELD.lower(), "")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
        "fields": fields,
    }
