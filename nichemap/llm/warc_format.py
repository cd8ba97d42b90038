"""Encode and decode WARC records (ISO 28500) and Zstandard archives (RFC 8878)."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
# Matches the maximum value size in a Spark row, so every written record can be read back.
MAX_RECORD_BYTES = (1 << 31) - 1

_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_BYTES = 32 << 10
_TRAINING_RECORDS = 256
_TRAINING_BYTES_PER_RECORD = 8 << 10

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]+"),
}
_PARTIAL_PAYLOAD_FIELDS = {"warc-truncated", "warc-segment-number"}
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block length and digest and omitting ``None`` fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_sha1(hashlib.sha1(block).hexdigest()),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join([_VERSIONS[-1], *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one WARC record into header fields, keyed by lowercase name, and a payload.

    Raises ``ValueError`` if the header is malformed, or a length or SHA-1 digest does not match.
    """
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = _FOLDED_LINE_PATTERN.sub(" ", header.decode()).split("\r\n")
    if version not in _VERSIONS or not all(":" in line for line in lines):
        raise ValueError("malformed header")
    fields = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    for name, pattern in _REQUIRED_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise ValueError(f"missing or malformed {name}")
    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError("content-length does not end the record")

    block = body[:length]
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    digest_inputs = {"warc-block-digest": block}
    if fields["warc-type"] != "revisit" and _PARTIAL_PAYLOAD_FIELDS.isdisjoint(fields):
        digest_inputs["warc-payload-digest"] = payload
    for name, content in digest_inputs.items():
        if (expected := bare_sha1(fields.get(name))) and expected != hashlib.sha1(
            content
        ).hexdigest():
            raise ValueError(f"{name} does not match")
    return fields, payload


def labelled_sha1(hex_digest: str) -> str:
    """Convert a hex digest to the ``sha1:<base32>`` format used in WARC headers."""
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def bare_sha1(labelled_digest: str | None) -> str | None:
    """Convert a WARC header digest to lowercase hex, or return ``None`` if it is not SHA-1."""
    algorithm, _, value = (labelled_digest or "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()


def compress_archive(records: Sequence[bytes]) -> bytes:
    """Compress each record into its own frame.

    If there is enough data to train a dictionary, the archive starts with a dictionary frame.
    """
    sampled_records = records[:: len(records) // _TRAINING_RECORDS + 1]
    samples = [record[:_TRAINING_BYTES_PER_RECORD] for record in sampled_records]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        dictionary, frames = None, []
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        frames = [
            struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)),
            compressed_dict,
        ]
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([*frames, *map(compressor.compress, records)])


def decompress_archive(
    archive: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, bytes | ValueError]]:
    """Yield each record's frame offset with either its decompressed content or an error.

    The archive is streamed one frame at a time. A corrupt frame only affects its own record. If a
    frame boundary or the dictionary cannot be read, the rest of the archive is unrecoverable, so
    that error is the last item yielded.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while magic_bytes := archive.read(4):
        magic = int.from_bytes(magic_bytes, "little")
        try:
            frame = b"".join(_read_frame_chunks(archive, magic_bytes))
            if magic == DICTIONARY_MAGIC:
                if offset:
                    raise ValueError("dictionary frame after the start of the archive")
                decompressor = _create_decompressor(frame[8:])
        except (ValueError, zstandard.ZstdError) as error:
            yield offset, ValueError(f"unreadable frame: {error}")
            return
        if magic not in _SKIPPABLE_MAGICS:
            try:
                yield offset, _decompress(decompressor, frame, max_record_bytes)
            except (ValueError, zstandard.ZstdError) as error:
                yield offset, ValueError(f"damaged frame: {error}")
        offset += len(frame)


def _read_frame_chunks(archive: BinaryIO, magic_bytes: bytes) -> Iterator[bytes]:
    """Yield the frame starting with ``magic_bytes``, finding its end from frame and block headers."""

    def read_exact(n_bytes: int) -> bytes:
        if len(chunk := archive.read(n_bytes)) < n_bytes:
            raise ValueError("the archive is cut off")
        return chunk

    if int.from_bytes(magic_bytes, "little") in _SKIPPABLE_MAGICS:
        yield from (
            magic_bytes,
            size := read_exact(4),
            read_exact(int.from_bytes(size, "little")),
        )
        return
    header = magic_bytes + read_exact(1)
    header += read_exact(zstandard.frame_header_size(header) - len(header))
    has_checksum = zstandard.get_frame_parameters(header).has_checksum
    is_last = False
    yield header
    while not is_last:
        header_bits = int.from_bytes(block_header := read_exact(3), "little")
        is_last = header_bits & 1
        is_rle_block = header_bits >> 1 & 3 == 1
        yield from (block_header, read_exact(1 if is_rle_block else header_bits >> 3))
    yield read_exact(4 * has_checksum)


def _create_decompressor(dict_bytes: bytes) -> zstandard.ZstdDecompressor:
    if dict_bytes[:4] == zstandard.FRAME_HEADER:
        dict_bytes = _decompress(
            zstandard.ZstdDecompressor(), dict_bytes, MAX_RECORD_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_bytes))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ValueError(f"it claims more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)
