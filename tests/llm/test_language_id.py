"""Tests for GRU gradients and language identification on held-out texts."""

import numpy as np
import pytest

from nichemap.llm import gru, language_id, queries
from nichemap.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, load_sample_texts
from tests.support import values


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return language_id.fit_language_model(read_table(spark, data_dir, "documents"))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.init_network(3, 2, rng))
    )
    windows = rng.integers(0, 3, (7, 4))
    labels = np.array([0, 1, 1, 0])
    windows[4:, 1] = gru.PADDING

    def compute_loss():
        target_probs = gru.predict_probabilities(network, windows)[
            labels, :, np.arange(4)
        ]
        return -np.log(target_probs[windows.T != gru.PADDING]).mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, windows, labels)
    ):
        delta = rng.normal(0, 1e-7, weights.shape)
        if weights is network.inputs:
            delta[:, [gru.PADDING, -1]] = 0
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )


def test_forward_pass_matches_per_byte_reference():
    rng = np.random.default_rng(3)
    network = gru.init_network(5, 3, rng)
    text = rng.integers(0, 256, 12)
    logits = np.tile(network.prior, (12, 1))
    for direction, positions in enumerate([range(12), range(11, -1, -1)]):
        state = np.zeros(5)
        for pos in positions:
            input_proj = network.inputs[:, direction * (gru.PADDING + 1) + text[pos]]
            hidden_proj = [
                state @ weights for weights in network.recurrent[:, direction]
            ]
            update, reset = (
                np.clip(input_proj[gate] + hidden_proj[gate], 0, 1) for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[pos] += network.readout[direction] @ state
    expected = np.exp(logits.T) / np.exp(logits).sum(axis=1)
    actual = gru.predict_probabilities(network, text[:, None])[..., 0]
    assert actual == pytest.approx(expected, rel=1e-4)


def test_training_excerpts_cover_entire_sampled_text(spark):
    text = " ".join(f"w{n:04d}" for n in range(2_000))
    docs = documents(spark, [(1, text, "xx"), (2, "other words", "yy")])
    long_doc, short_doc = language_id.sample_training_excerpts(
        docs, language_id.Training()
    ).collect()
    assert len(long_doc.excerpts) == len(short_doc.excerpts) == 250 * 48 / 2
    sampled_words = set(b" ".join(long_doc.excerpts).decode().split())
    assert len(sampled_words & set(text.split())) > 1_990


def test_hidden_size_scales_with_language_count_and_clean_texts_pass_filter(spark):
    # Each synthetic language builds words from its own small set of syllables.
    rng = np.random.default_rng(4)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    rows = []
    for lang in range(30):
        syllables = ["".join(rng.choice(letters, 2)) for _ in range(12)] + [" "] * 4
        rows += [
            (None, "".join(rng.choice(syllables, 200)), f"l{lang}") for _ in range(20)
        ]
    model = language_id.fit_language_model(documents(spark, rows[::2]))
    assert model.network.inputs.shape[-1] == 24
    assert (
        language_id.filter_by_language_score(
            documents(spark, rows[1::2]), model
        ).count()
        >= 0.99 * 300
    )


def test_padding_does_not_affect_predictions():
    rng = np.random.default_rng(2)
    network = gru.init_network(8, 3, rng)
    windows = rng.integers(0, 256, (9, 2))
    padded_probs = gru.predict_probabilities(
        network, np.vstack([windows, np.full((5, 2), gru.PADDING)])
    )
    assert padded_probs[:, :9] == pytest.approx(
        gru.predict_probabilities(network, windows), rel=1e-5
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    true_langs = load_sample_texts(data_dir, "lang")
    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(true_langs) and all(
        0 <= row.score <= 1 for row in predictions
    )
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in predictions if row.held_out
    ]
    assert 200 < len(is_correct) < 300 and np.mean(is_correct) > 0.97


def test_prediction_uses_full_text_and_labels_every_byte(spark, data_dir, model):
    texts = load_sample_texts(data_dir)
    true_langs = load_sample_texts(data_dir, "lang")
    english, german = (
        " ".join(texts[i] for i in texts if true_langs[i] == x) for x in ("en", "de")
    )
    prefix = english[:20_000]
    docs = documents(spark, [(1, prefix + german)])
    predictions_df = language_id.identify_languages(docs, model)
    [row] = predictions_df.withColumn(
        "labels", language_id.predict_byte_languages("text", model)
    ).collect()
    labels = np.array(model.languages)[row.labels]
    assert row.lang_pred == "de" and len(labels) == len(row.text.encode())
    head, tail = np.split(labels, [len(prefix.encode())])
    assert np.mean(head == "en") > 0.9 and np.mean(tail == "de") > 0.9


def test_training_sample_is_capped_per_language_and_deduplicated(spark):
    config = language_id.Training(documents_per_language=20)
    rows = [(n, random_text(3, seed=n % 300), "xx") for n in range(9_000)] + [
        (-1, "rare words", "yy")
    ]

    def collect_sample(docs):
        sample = language_id.sample_training_excerpts(docs, config).collect()
        return [(row.lang, bytes(row.excerpts[0])) for row in sample]

    sample = collect_sample(documents(spark, rows))
    assert len(sample) == len(set(sample)) == 21 and ("yy", b"rare words") in sample
    assert collect_sample(documents(spark, rows[-301:]).repartition(7)) == sample


def test_handles_edge_case_rows(spark, model):
    docs = documents(
        spark, [*enumerate([*EDGE_CASE_TEXTS, "12 + 3"]), (None, "the"), (None, "the")]
    )
    predictions = language_id.identify_languages(docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 3
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    filtered_df = language_id.filter_by_language_score(docs, model, min_score=0.9)
    assert filtered_df.columns == docs.columns
    expected = sorted((row.text, "extra") for row in predictions if row.score >= 0.9)
    assert values(filtered_df, "text", "score") == expected


def test_handles_single_language_and_empty_training_data(spark, model):
    docs = documents(spark, [(1, "words", "xx"), (2, "more", None), (3, "?", "yy")])
    single_lang_df = language_id.identify_languages(
        docs, language_id.fit_language_model(docs)
    )
    assert values(single_lang_df, "lang_pred", "score") == [
        ("und", 0),
        ("xx", 1),
        ("xx", 1),
    ]
    empty_model = language_id.fit_language_model(docs.limit(0))
    assert (
        values(language_id.identify_languages(docs, empty_model), "lang_pred")
        == ["und"] * 3
    )
    assert values(
        language_id.filter_by_language_score(docs, empty_model), "doc_id"
    ) == [1, 2]
    assert (
        language_id.filter_by_language_score(documents(spark, []), model).collect()
        == []
    )
