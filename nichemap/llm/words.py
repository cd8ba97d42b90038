"""Split batches of texts into words on ASCII whitespace, and join words back into texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nichemap.kernels.arrow import from_lengths


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat word array and ``len(texts) + 1`` offsets into it."""
    tokens = pc.ascii_split_whitespace(texts)
    flat_tokens = tokens.flatten()
    is_word = pc.binary_length(flat_tokens).to_numpy() > 0
    word_offsets = np.append(0, np.cumsum(is_word))
    return flat_tokens.filter(is_word), word_offsets[tokens.offsets.to_numpy()]


def join_words(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Join consecutive words with single spaces, using ``lengths`` as the word count per text."""
    return pc.binary_join(from_lengths(lengths, words), pa.scalar(" ", words.type))
