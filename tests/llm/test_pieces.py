"""Tests comparing SentencePiece encoding and decoding with the library and naive BPE merging."""

import random
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from nichemap.llm import queries
from nichemap.llm.pieces import decode_pieces, load_piece_model
from nichemap.llm.prefix_table import PrefixTable
from nichemap.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, load_sample_texts
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def compute_token_digests(tokenizer, text):
    ids = tokenizer.encode(text or "", add_eos=True)
    digest_inputs = " ".join(map(str, ids)), tokenizer.decode(ids)
    return len(ids), *(sha256(value.encode()).hexdigest() for value in digest_inputs)


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("aaabbbc", max_size=40),
)
def test_prefix_table_matches_naive_bpe_including_tied_scores(scores, text):
    symbols = list(text)
    while merges := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        pos = min(merges)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    assert PrefixTable(scores).split(text) == symbols


def test_sample_documents_match_sentencepiece(spark, data_dir, library):
    actual = {
        row[0]: row[1:] for row in queries.piece_round_trip(spark, data_dir).collect()
    }
    assert actual == {
        i: compute_token_digests(library, text)
        for i, text in load_sample_texts(data_dir).items()
    }


def test_edge_case_texts_and_concatenated_pieces_match_sentencepiece(spark, library):
    pieces = [
        library.id_to_piece(n)
        for n in random.Random(1).choices(range(32_000), k=30_000)
    ]
    texts = [*EDGE_CASE_TEXTS, "".join(pieces), "".join(pieces).replace("▁", "")]
    rows = [*enumerate(texts), (0, None), (None, "one")]
    result_df = queries.encode_and_decode(documents(spark, rows))
    assert get_physical_plan(result_df).count("encode_and_decode(") == 1
    expected = [
        (doc_id, *compute_token_digests(library, text)) for doc_id, text in rows
    ]
    assert sorted((row[:4] for row in result_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(2)
    id_sequences = [[], [1, 2], [1, 261, 261], [0, 261], [35, 261], [259, 2, 261]]
    id_sequences += [rng.choices([0, *range(3, 600)], k=12) for _ in range(600)]
    model = load_piece_model(queries.resolve_tokenizer_path(queries.PIECE_MODEL))
    df = create_local_df(
        spark, [[ids] for ids in [None, *id_sequences]], "ids array<int>"
    )
    for ids, text in df.withColumn("text", decode_pieces("ids", model)).collect():
        assert text == (library.decode(ids) if ids else "")


def test_empty_input_returns_no_rows(spark):
    assert queries.encode_and_decode(documents(spark, [])).collect() == []
