"""Byte-level views of Arrow text columns, split into chunks (slabs) to bound memory per task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nichemap.kernels.arrow import ArrowColumn, from_lengths, to_contiguous_array

SLAB_BYTES = 2 << 20

# A task clears its word cache once the cached token ids exceed this size.
_REMEMBERED_BYTES = 64 << 20

# A word of up to 15 bytes and its length pack into two uint64s. Token ids go in a shared pool.
_MAX_KEY_BYTES = 15
_CACHE_ENTRY_DTYPE = np.dtype(
    [("head", "u8"), ("tail", "u8"), ("start", "u4"), ("n_ids", "u4")]
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_texts(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    texts = to_contiguous_array(texts).cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild an Arrow array from the output of :func:`flatten_texts` without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slab_slices(
    texts: ArrowColumn, slab_bytes: int = SLAB_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices, each at most ``slab_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slab_ids = (np.cumsum(sizes) - sizes) // slab_bytes
    boundaries = [*np.flatnonzero(np.diff(slab_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slabs(
    columns: Iterable[ArrowColumn], slab_bytes: int = SLAB_BYTES
) -> Iterator[pa.Array]:
    """Split batches of texts into contiguous arrays of about ``slab_bytes`` each."""
    return (
        to_contiguous_array(texts[rows])
        for texts in columns
        for rows in iter_slab_slices(texts, slab_bytes)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


class CachedWordEncoder:
    """Tokenizes texts with a per-word cache, since most words in a corpus repeat.

    ``breaks[a, b]`` is true if a text can be split between bytes a and b without changing its
    tokens; the resulting segments are the words. ``encode_words`` returns each word's token ids as
    packed 32-bit integers and is only called for cache misses. Short words are stored in a
    direct-mapped hash table, so lookups are vectorized over a slab and compare the full word. The
    table has ``2 ** slot_bits`` slots of 24 bytes.
    """

    def __init__(
        self,
        breaks: np.ndarray,
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
        slot_bits: int = 22,
    ) -> None:
        self._breaks = breaks.ravel()
        self._encode_words = encode_words
        self._slot_bits = slot_bits
        self._forget()

    def encode(self, texts: pa.Array, end_id: int | None) -> pa.ListArray:
        """Return the token ids of each text, with ``end_id`` appended unless it is ``None``."""
        data, text_offsets = flatten_texts(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._breaks.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        entries = self._look_up(data, word_offsets)
        starts, n_ids = (entries[name].astype(np.int64) for name in ("start", "n_ids"))
        ids = np.frombuffer(self._pool, np.int32).take(concat_ranges(starts, n_ids))
        id_offsets = np.append(0, np.cumsum(n_ids))[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if end_id is None:
            return from_lengths(np.diff(id_offsets), ids)
        return from_lengths(
            np.diff(id_offsets) + 1, np.insert(ids, id_offsets[1:], end_id)
        )

    def _forget(self) -> None:
        self._table, self._pool = (
            np.zeros(1 << self._slot_bits, _CACHE_ENTRY_DTYPE),
            bytearray(),
        )

    def _look_up(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a cache entry for each word delimited by ``offsets``, evicting on collision."""
        if len(self._pool) > _REMEMBERED_BYTES:
            self._forget()
        head, tail = _word_keys(data, offsets)
        head_hash = head * _HASH_MULTIPLIER
        slots = (
            (head_hash ^ head_hash >> 32 ^ tail) * _HASH_MULTIPLIER
            >> 64 - self._slot_bits
        ).view(np.int64)
        entries = self._table.take(slots)
        misses = np.flatnonzero((entries["head"] != head) | (entries["tail"] != tail))

        words = unflatten_texts(data, offsets).take(misses).dictionary_encode()
        packed_ids = list(
            self._encode_words(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        )
        n_ids = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        starts = len(self._pool) // 4 + np.cumsum(n_ids) - n_ids
        codes = words.indices.to_numpy()
        self._pool += b"".join(packed_ids)
        for name, values in zip(
            _CACHE_ENTRY_DTYPE.names,
            (head[misses], tail[misses], starts[codes], n_ids[codes]),
        ):
            entries[name][misses] = values
        cacheable = misses[offsets[misses + 1] - offsets[misses] <= _MAX_KEY_BYTES]
        self._table.put(slots[cacheable], entries.take(cacheable))
        return entries


def _word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word into two uint64s: bytes 0-7, and bytes 8-14 with the length in the high byte."""
    padded = np.append(data, np.zeros(16, np.uint8))
    windows = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), _MAX_KEY_BYTES + 1)
    head = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    tail = windows[starts + 8] & _LOW_BYTE_MASKS[:-1].take(lengths - 8, mode="clip")
    return head, tail | lengths.astype(np.uint64) << 56
