"""Count unigrams and bigrams in a block of texts, using integer ids instead of strings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps every ASCII character other than a letter, digit or underscore to a space.
_SEPARATOR_TO_SPACE_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() or chr(b) == "_" else 32 for b in range(256)
)


def count_terms(
    texts: pa.Array, doc_ids: np.ndarray, group_ids: np.ndarray, stop_words: pa.Array
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Count term occurrences per group, returning parallel arrays of group ids, terms and counts.

    ``texts`` must come from :func:`nichemap.functions.text.normalize_separators`, in reading order.
    Bigrams can span consecutive texts of the same document and count toward the later text's group.
    """
    rows, token_ids, vocabulary = _tokenize(texts, stop_words)
    bigram_ends = np.flatnonzero(np.diff(doc_ids[rows]) == 0) + 1
    encoded_bigrams = pa.array(
        token_ids[bigram_ends - 1] << 32 | token_ids[bigram_ends]
    ).dictionary_encode()
    bigram_tokens = (
        vocabulary.take(ids)
        for ids in np.divmod(encoded_bigrams.dictionary.to_numpy(), 1 << 32)
    )
    bigrams = make_bigrams(*bigram_tokens)

    term_ids = np.append(
        token_ids, len(vocabulary) + encoded_bigrams.indices.to_numpy()
    )
    term_group_ids = group_ids[np.append(rows, rows[bigram_ends])]
    keys, counts = np.unique(term_group_ids << 32 | term_ids, return_counts=True)
    return (
        keys >> 32,
        pa.concat_arrays([vocabulary, bigrams]).take(keys.astype(np.int32)),
        counts,
    )


def find_boundary_words(
    texts: pa.Array, doc_ids: np.ndarray, stop_words: pa.Array
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Find the first and last token of each document that has any tokens.

    Returns the index of the text containing the first token, the first token and the last token.
    """
    rows, token_ids, vocabulary = _tokenize(texts, stop_words)
    first_indices = np.flatnonzero(np.diff(doc_ids[rows], prepend=-1))
    last_indices = np.flatnonzero(np.diff(doc_ids[rows], append=-1))
    return (
        rows[first_indices],
        vocabulary.take(token_ids[first_indices]),
        vocabulary.take(token_ids[last_indices]),
    )


def make_bigrams(first_tokens: pa.Array, second_tokens: pa.Array) -> pa.Array:
    """Join two token arrays element-wise into space-separated bigrams."""
    return pc.binary_join_element_wise(
        first_tokens, second_tokens, pa.scalar(" ", first_tokens.type)
    )


def _tokenize(
    texts: pa.Array, stop_words: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index and id of each token in order, and the vocabulary indexed by id."""
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(bytes(data or b"").translate(_SEPARATOR_TO_SPACE_TABLE)),
    ]
    normalized_texts = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    token_lists = pc.ascii_split_whitespace(normalized_texts)
    encoded = token_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    token_ids = encoded.indices.to_numpy().astype(np.int64)
    is_stop_word = pc.is_in(vocabulary, stop_words).to_numpy(zero_copy_only=False)
    is_valid = ((pc.utf8_length(vocabulary).to_numpy() > 1) & ~is_stop_word)[token_ids]
    return (
        pc.list_parent_indices(token_lists).to_numpy()[is_valid],
        token_ids[is_valid],
        vocabulary,
    )
