"""Reference implementation of a single text's sketch, without Spark."""

import xxhash

from nichemap.llm.shingles import byte_shingles


def expected_sketch(text: str) -> list[int]:
    """Return the distinct shingle hashes in the lowest eighth of the hash range, sorted.

    Non-blank text with no such hashes falls back to one negative hash of the normalized text.
    """
    normalized = b" ".join(text.encode().lower().split())
    hashes = sorted({h for h in byte_shingles(normalized).tolist() if h < 2**63 // 8})
    return (
        hashes
        if hashes or not normalized
        else [-1 - xxhash.xxh3_64_intdigest(normalized) // 2]
    )
