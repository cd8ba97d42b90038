"""Test WARC round trips and the handling of corrupt archives."""

import io
import struct
import tracemalloc
from collections import Counter
from hashlib import sha1

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from nichemap.llm import queries, queries_sql, warc, warc_format
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows, run_sql, values

PAGES_SCHEMA = "page_id bigint, url string, html string"

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\n"
    b"WARC-Date: 2020-01-01T00:00:00Z\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def test_sample_pages_match_sql_and_python_references(spark, data_dir):
    actual_df = queries.archived_pages(spark, data_dir)
    assert_same_rows(actual_df, run_sql(queries_sql.ARCHIVED_PAGES, data_dir))
    pages = pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    last_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    expected = []
    for page_id, payload in payloads.items():
        is_revisit = len(payload) >= 1_000 and last_id_by_payload[payload] != page_id
        type_and_ref = (
            ("revisit", last_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref)
        )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_archive_over_row_size_limit_is_streamed_by_frame(spark, tmp_path):
    path = tmp_path / "a b%20é.warc.zst"
    padding_bytes = 4 << 20
    # Write the skippable frames as sparse file holes so they use no disk space.
    with path.open("wb") as archive:
        for _ in range(520):
            archive.write(struct.pack("<II", 0x184D2A50, padding_bytes))
            archive.seek(padding_bytes, io.SEEK_CUR)
            archive.write(zstandard.compress(RECORD))
    actual = warc.read_archives(spark, str(tmp_path)).collect()
    assert [row.payload for row in actual] == [b"hello"] * 520 and actual[
        -1
    ].offset > 2**31

    tracemalloc.start()
    with path.open("rb") as archive:
        assert sum(1 for _ in warc_format.decompress_archive(archive)) == 520
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * padding_bytes


def test_max_record_size_is_configurable(spark, tmp_path):
    unsized_frame = zstandard.ZstdCompressor(write_content_size=False).compress(RECORD)
    (tmp_path / "a.warc.zst").write_bytes(zstandard.compress(RECORD) + unsized_frame)
    for limit, payload in ((len(RECORD), b"hello"), (len(RECORD) - 1, None)):
        actual_df = warc.read_archives(
            spark, str(tmp_path), strict=False, max_record_bytes=limit
        )
        assert values(actual_df, "payload") == [payload] * 2


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path, as_if_large):
    large_html = "é" * 500
    small_html = "x" * 999
    archive_dir = str(tmp_path / "archives")
    rows = [
        (-n, "http://a/\r\nWARC-Type: é", html)
        for n, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (1, None, large_html),
        (3, "u", large_html),
        (3, "u", large_html),
        (None, "u", large_html),
    ]
    rows += [
        (4, "u", small_html),
        (5, "u", small_html),
        (6, "", RECORD.decode() + random_text(400_000, 1)),
    ]
    warc.write_archives(
        documents(spark, rows, PAGES_SCHEMA), archive_dir, archive_bytes=5_000
    )
    actual = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir), "payload"
    ).collect()
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in rows)
    assert Counter((row.page_id, row.payload) for row in actual) == expected
    revisits = {
        (row.page_id, row.record_type, row.refers_to) for row in actual if row.refers_to
    }
    assert revisits == {(1, "revisit", 3), (None, "revisit", 3)}
    expected_urls = {"", "u", "about:blank", "http://a/%0D%0AWARC-Type:%20%C3%A9"}
    assert {row.url for row in actual} == expected_urls


def test_archive_has_dictionary_frame_and_one_frame_per_record(spark, tmp_path):
    pages_df = documents(
        spark, [(n, "u", random_text(200, n, 300)) for n in range(300)], PAGES_SCHEMA
    )
    warc.write_archives(pages_df.coalesce(1), str(tmp_path / "archives"))
    [path] = (tmp_path / "archives").glob("part-*.warc.zst")
    content = path.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    raw_dict = zstandard.decompress(content[8 : 8 + size])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(raw_dict))
    decompressed = decompressor.stream_reader(
        io.BytesIO(content), read_across_frames=True
    ).read()
    offsets = values(warc.read_archives(spark, str(path)), "offset")
    assert magic == 0x184D2A5D and len(offsets) == 300
    assert (
        b"".join(decompressor.decompress(content[offset:]) for offset in offsets)
        == decompressed
    )

    raw_dict_archive = tmp_path / "raw-dictionary.warc.zst"
    raw_dict_archive.write_bytes(
        struct.pack("<II", magic, len(raw_dict)) + raw_dict + content[8 + size :]
    )
    assert values(warc.read_archives(spark, str(raw_dict_archive)), "page_id") == list(
        range(300)
    )


def test_corrupt_records_report_errors_without_affecting_others(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    frames_by_error = {
        "malformed header": compress(RECORD.replace(b"WARC/1.0", b"WARC/9")),
        "malformed warc-date": compress(RECORD.replace(b"2020-", b"May ")),
        "malformed content-length": compress(
            RECORD.replace(b"Length: 5", b"Length: -5")
        ),
        "does not end": compress(RECORD.replace(b"Length: 5", b"Length: 4")),
        "content-length does not end": compress(RECORD + RECORD),
        "digest does not match": compress(RECORD.replace(b"hello", b"jello")),
        "damaged frame": compress(RECORD)[:-4] + b"oops",
    }
    frames = [*frames_by_error.values(), compress(RECORD), compress(RECORD)[:-9]]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(frames))
    *corrupt, valid, truncated = warc.read_archives(
        spark, str(tmp_path), strict=False
    ).collect()
    assert all(
        error in row.error for error, row in zip(frames_by_error, corrupt, strict=True)
    )
    assert (valid.error, valid.record_id, valid.payload) == (
        None,
        "<urn:x:1>",
        b"hello",
    )
    assert "cut off" in truncated.error
    with pytest.raises(PythonException, match="byte 0: malformed header"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_non_int64_page_id_is_read_as_null(spark, tmp_path):
    page_ids = [2**63 - 1, -(2**63), 2**63, "9" * 5_000, "home"]
    headers = [
        f"WARC-Page-ID: {page_id}\r\nContent-Length".encode() for page_id in page_ids
    ]
    frames = [
        zstandard.compress(RECORD.replace(b"Content-Length", header))
        for header in headers
    ]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(frames))
    actual = [row.page_id for row in warc.read_archives(spark, str(tmp_path)).collect()]
    assert actual == [*page_ids[:2], None, None, None]


def test_empty_input_returns_no_records(spark, tmp_path):
    documents(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
