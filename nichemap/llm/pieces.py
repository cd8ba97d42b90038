"""SentencePiece encoding and decoding as column functions.

Both run within each partition, without a shuffle. The sentencepiece package is only used to load
the model file; tokenisation is done by :class:`~nichemap.llm.prefix_table.PrefixTable`.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from nichemap.llm.batches import CachedWordEncoder, flatten_texts, slabs
from nichemap.llm.corpus import or_empty
from nichemap.llm.prefix_table import PrefixTable

SPACE_MARK = "▁"

# Detects models that normalise text, trim spaces, or use an algorithm other than BPE.
_PROBE_TEXT = (
    "  The ﬁrst\tunsegmentable   antidisestablishmentarianism, 2048 \U0001fae0\n"
)
_UNDECODED_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")
_DECODE_BATCH_SIZE = 256
_WORD_SLOT_BITS = 20
# Encoding and decoding use about 50 times the size of the text in memory.
_SLAB_BYTES = 512 << 10


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE vocabulary with byte fallback."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: np.ndarray
    surfaces: list[bytes]
    end_id: int


def load_piece_model(model_file: str) -> PieceModel:
    """Load a ``.model`` file on the driver. Executors do not need a copy of the file.

    Raises ``ValueError`` unless it is a BPE model with byte fallback that leaves text unnormalised.
    """
    processor = SentencePieceProcessor(model_file=model_file)
    ids = {}
    scores = {}
    byte_ids = np.zeros(256, np.int32)
    surfaces = []
    for token_id in range(len(processor)):
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1][0]] = token_id
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            surfaces.append(processor.decode([token_id]).encode())
        else:
            surfaces.append(piece.replace(SPACE_MARK, " ").encode())
            ids[piece], scores[piece] = token_id, processor.get_score(token_id)
    model = PieceModel(ids, scores, byte_ids, surfaces, processor.eos_id())
    [probe_ids] = (
        _build_encoder(model)
        .encode(_escape_spaces(pa.array([_PROBE_TEXT])), None)
        .to_pylist()
    )
    if probe_ids != processor.encode(_PROBE_TEXT):
        raise ValueError(
            f"{model_file} is no unnormalised BPE model with byte fallback"
        )
    return model


def encode_pieces(
    text: Column | str, model: PieceModel, add_eos: bool = True
) -> Column:
    """Encode a whole text as an ``array<int>`` of token ids.

    Null or empty text yields no ids other than the EOS id. Invalid UTF-8 bytes are treated as
    U+FFFD. Runs in linear time, even for text without spaces.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _build_encoder(model)
        for texts in slabs(batches, _SLAB_BYTES):
            yield encoder.encode(
                _escape_spaces(texts), model.end_id if add_eos else None
            )

    # Marking the UDF nondeterministic stops Spark from rerunning it for each use of the ids.
    return arrow_udf(encode, "array<int>").asNondeterministic()(
        make_valid_utf8(or_empty(text))
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text.

    Control ids are skipped, each invalid UTF-8 byte becomes U+FFFD, and a null array decodes to an
    empty string. An out-of-vocabulary id fails the job.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _build_decoder(model)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield decoder(batch[start : start + _DECODE_BATCH_SIZE])

    return arrow_udf(decode, "string")(ids)


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Return a struct of a text's token ``ids``, including EOS, and the text ``decoded`` from them.

    Equivalent to :func:`encode_pieces` followed by :func:`decode_pieces`, but uses one Python
    worker per task instead of two.
    """

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _build_encoder(model)
        decoder = _build_decoder(model)
        for texts in slabs(batches, _SLAB_BYTES):
            ids = encoder.encode(_escape_spaces(texts), model.end_id)
            yield pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    round_trip_udf = arrow_udf(encode_and_decode, "ids array<int>, decoded string")
    return round_trip_udf.asNondeterministic()(make_valid_utf8(or_empty(text)))


def _build_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.Array]:
    surfaces = model.surfaces
    surface_lookup = pa.array(model.surfaces, pa.large_binary())
    word_start_ids = frozenset(
        token_id
        for piece, token_id in model.ids.items()
        if piece.startswith(SPACE_MARK)
    )

    def decode_row(token_ids: np.ndarray, row_bytes: np.ndarray) -> str:
        first_id = next(
            (int(token_id) for token_id in token_ids if surfaces[token_id]), None
        )
        raw = (row_bytes[1:] if first_id in word_start_ids else row_bytes).tobytes()
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return _UNDECODED_BYTE_PATTERN.sub(
                "�", raw.decode(errors="surrogateescape")
            )

    def decode(id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten().to_numpy()
        row_offsets = id_lists.offsets.to_numpy()
        data, byte_offsets = flatten_texts(surface_lookup.take(flat_ids))
        row_ranges = pairwise(row_offsets - row_offsets[0])
        return pa.array(
            [
                decode_row(flat_ids[a:b], data[byte_offsets[a] : byte_offsets[b]])
                for a, b in row_ranges
            ]
        )

    return decode


def _escape_spaces(texts: pa.Array) -> pa.Array:
    """Replace each space with ``SPACE_MARK`` and prefix non-empty texts with one."""
    escaped = pc.replace_substring(
        pc.binary_replace_slice(texts, 0, 0, " "), " ", SPACE_MARK
    )
    return pc.if_else(pc.equal(texts, ""), texts, escaped)


def _build_encoder(model: PieceModel) -> CachedWordEncoder:
    prefix_table = PrefixTable(model.scores)
    packed_ids = {
        piece: np.int32(token_id).tobytes() for piece, token_id in model.ids.items()
    }

    def encode_byte_fallback(character: str) -> bytes:
        return model.byte_ids[list(character.encode())].tobytes()

    def encode_words(words: list[bytes]) -> Iterator[bytes]:
        for word in words:
            pieces = prefix_table.split(word.decode())
            yield b"".join(
                [
                    packed_ids.get(piece) or encode_byte_fallback(piece)
                    for piece in pieces
                ]
            )

    return CachedWordEncoder(
        _splittable_byte_pairs(list(model.ids)), encode_words, _WORD_SLOT_BITS
    )


def _splittable_byte_pairs(pieces: list[str]) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and occur in no piece."""
    data, offsets = flatten_texts(pa.array(pieces))
    inner_positions = np.delete(np.arange(len(data)), offsets[:-1])
    is_splittable = np.ones((256, 256), bool)
    is_splittable[:, 0x80:0xC0] = False
    is_splittable[data[inner_positions - 1], data[inner_positions]] = False
    return is_splittable
