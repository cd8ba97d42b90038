"""Compute 63-bit hashes of word and byte shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nichemap.kernels.arrow import ArrowColumn
from nichemap.llm.batches import slabs

SHINGLE_WORDS = 5
# About two or three words. Much shorter byte shingles also match across unrelated texts.
SHINGLE_BYTES = 16

_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def shingle_sets(
    texts: ArrowColumn, n_words: int = SHINGLE_WORDS
) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each non-null text, in ascending order.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n_words`` words
    produces a single shingle containing all of them, and a text with no words produces none.
    """
    for batch in slabs([texts]):
        hashes, counts = _word_hashes(batch)

        # Zero-pad each text to keep shingles from spanning texts and to complete short shingles.
        bounds = np.concatenate([[0], np.cumsum(counts + n_words)])
        padded = np.zeros(bounds[-1] + n_words, np.uint64)
        padded[
            np.arange(len(hashes)) + np.repeat(np.arange(len(batch)) * n_words, counts)
        ] = hashes
        shingles = np.zeros(bounds[-1], np.uint64)
        for offset in range(n_words):
            shingles += padded[offset : offset + len(shingles)]
            shingles *= _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(29)
        shingles = (shingles >> np.uint64(1)).view(np.int64)

        sizes = np.maximum(counts - n_words + 1, counts > 0)
        for start, size in zip(bounds.tolist(), sizes.tolist()):
            sorted_shingles = np.sort(shingles[start : start + size])
            is_first = np.ones(size, bool)
            is_first[1:] = sorted_shingles[1:] != sorted_shingles[:-1]
            yield sorted_shingles[is_first]


def plain_texts(texts: ArrowColumn) -> Iterator[bytes]:
    """Normalize each non-null text by ASCII-lowercasing and joining words with single spaces."""
    return (b" ".join(text.as_buffer().to_pybytes().lower().split()) for text in texts)


def byte_shingles(text: bytes, n_bytes: int = SHINGLE_BYTES) -> np.ndarray:
    """Hash each ``n_bytes`` window of a normalized text, in order. Shorter text gives no hashes."""
    uint64_windows = np.ndarray(len(text), "<u8", text + bytes(7), strides=(1,))
    shingles = np.zeros(max(len(text) - n_bytes + 1, 0), np.uint64)
    for offset in range(0, n_bytes, 8):
        mask = np.uint64((1 << 8 * min(n_bytes - offset, 8)) - 1)
        shingles += uint64_windows[offset : offset + len(shingles)] & mask
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(29)
    shingles *= _HASH_MULTIPLIER
    return (shingles >> np.uint64(1)).view(np.int64)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    is_word = codes != encoded.dictionary.index(b"").as_py()
    cumulative_counts = np.concatenate([[0], np.cumsum(is_word)])
    return hashes[codes[is_word]], np.diff(cumulative_counts[tokens.offsets.to_numpy()])
