"""A column function that encodes text to token ids using a Hugging Face tokenizers file."""

import codecs
import string
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nichemap.llm.batches import CachedWordEncoder, slabs
from nichemap.llm.corpus import or_empty

# All Unicode versions in use agree on which characters up to this code point are letters.
_LAST_CYRILLIC_CHAR = "\u052f"

# The final UTF-8 byte of every whitespace character.
_WHITESPACE_FINAL_BYTES = sorted(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)


def encode_tokens(text: Column | str, tokenizer_path: str, end_id: int) -> Column:
    """Encode a text as ``array<int>`` token ids followed by ``end_id``, treating null as empty.

    No other special tokens are added, and padding and truncation are disabled. The tokenizer file
    is read on the driver. A byte-level tokenizer is called once per distinct word in each task.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        cached_encoder = (
            _build_cached_encoder(tokenizer)
            if _supports_word_caching(tokenizer)
            else None
        )
        for texts in slabs(batches):
            if cached_encoder:
                yield cached_encoder.encode(texts, end_id)
            else:
                encodings = tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                )
                yield pa.array(
                    [[*encoding.ids, end_id] for encoding in encodings],
                    pa.list_(pa.int32()),
                )

    # Mark the UDF nondeterministic so Spark does not rerun it for each expression that uses the ids.
    return arrow_udf(encode, "array<int>").asNondeterministic()(
        make_valid_utf8(or_empty(text))
    )


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Return whether a word's tokens cover its bytes exactly and are independent of context."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(set(token.content) & set(string.punctuation) for token in added_tokens)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
    )


def _build_cached_encoder(tokenizer: Tokenizer) -> CachedWordEncoder:
    # The byte-level pre-tokenizer always splits where whitespace begins and where letters end.
    breaks = np.zeros((256, 256), bool)
    breaks[:, list(string.whitespace.encode())] = True
    breaks[_WHITESPACE_FINAL_BYTES] = False
    breaks[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(token.content.encode())
        breaks[token_bytes[:-1], token_bytes[1:]] = False
    tokenize = tokenizer.model.tokenize
    alphabet = _byte_alphabet()

    def encode_word(word: bytes) -> bytes:
        """Encode one word. Alphabetic words skip pre-tokenization, which is over twice as fast."""
        text = word.decode()
        if text.removeprefix(" ").isalpha() and (
            text.isascii() or max(text) <= _LAST_CYRILLIC_CHAR
        ):
            byte_level_text, _ = codecs.charmap_decode(word, "strict", alphabet)
            return array(
                "i", [token.id for token in tokenize(byte_level_text)]
            ).tobytes()
        return array(
            "i", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    return CachedWordEncoder(breaks, partial(map, encode_word))


def _byte_alphabet() -> str:
    """Map each byte to a character: itself if printable, otherwise the next code point above 255."""
    alphabet = sorted(ByteLevel.alphabet())
    substitutes = (character for character in alphabet if ord(character) > 255)
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    )
