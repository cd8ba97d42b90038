"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample and shipped to executors in the task closure. It
classifies every byte, and the probabilities are averaged per document. Full texts are processed in
batched windows of ``INFERENCE_WINDOW_BYTES``, so time per byte and memory do not grow with length.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    col,
    element_at,
    first,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from nichemap.kernels.arrow import from_lengths, from_matrix, to_contiguous_array
from nichemap.llm.batches import flatten_texts, concat_ranges
from nichemap.llm.corpus import or_empty
from nichemap.llm.gru import (
    PADDING,
    Network,
    predict_probabilities,
    init_network,
    train,
)
from nichemap.operators.ranking import top_rows
from nichemap.sources.tables import create_local_df

UNDETERMINED = "und"
INFERENCE_WINDOW_BYTES = 256
MIN_SCORE = 0.5

_WINDOW_BATCH_SIZE = 768


@dataclass(frozen=True)
class Training:
    """Network size and training hyperparameters.

    The sample has at most ``max_documents`` labelled texts, with up to ``documents_per_language``
    per language. Each step trains on ``excerpts_per_step`` new excerpts of ``excerpt_bytes``,
    which may start at any offset. By default, ``n_units`` and ``n_steps`` scale with the number of
    languages.
    """

    documents_per_language: int = 1_000
    max_documents: int = 50_000
    n_units: int | None = None
    n_steps: int | None = None
    excerpts_per_step: int = 48
    excerpt_bytes: int = 64
    learning_rate: float = 0.02
    seed: int = 42

    def sized_for(self, n_languages: int) -> "Training":
        """Return a copy with defaults filled in: 8 units and 250 steps for up to four languages."""
        scale = max(math.ceil(math.sqrt(n_languages)), 2)
        return replace(
            self, n_units=self.n_units or 4 * scale, n_steps=self.n_steps or 125 * scale
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language of each label, in code point order."""

    languages: tuple[str, ...]
    network: Network


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a letter in any script; false for null."""
    return or_empty(text).rlike(r"\p{L}")


def fit_language_model(
    labelled_docs: DataFrame, config: Training = Training()
) -> LanguageModel:
    """Train a model on rows whose ``text`` contains a letter and whose ``lang`` is not null.

    Sampling is based on a hash of the text, so it is independent of ids and partitioning.
    If no rows qualify, the model has no languages.
    """
    sample = sample_training_excerpts(labelled_docs, config).toArrow()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    config, rng = config.sized_for(len(languages)), np.random.default_rng(config.seed)
    network = init_network(config.n_units, len(languages), rng)
    if len(languages) > 1:
        excerpts = to_contiguous_array(sample["excerpts"])
        labels = np.repeat(labels, excerpts.value_lengths().to_numpy())
        batches = _iter_training_batches(excerpts.flatten(), labels, config, rng)
        train(network, batches, config.n_steps, config.learning_rate)
    return LanguageModel(tuple(languages), network)


def language_probabilities(text: Column | str, model: LanguageModel) -> Column:
    """Return the mean per-byte probability of each of ``model.languages``; 0 for empty text."""

    def mean_pool(texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(texts), len(model.languages)))
        for row_indices, probabilities in _predict_windows(model.network, texts):
            np.add.at(totals, row_indices, probabilities.sum(axis=1).T)
        return from_matrix(totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5))

    # Mark the UDF nondeterministic so Spark does not rerun inference when filtering on its result.
    return arrow_udf(mean_pool, "array<double>").asNondeterministic()(or_empty(text))


def predict_byte_languages(text: Column | str, model: LanguageModel) -> Column:
    """Return the most likely language index per byte, for segmenting mixed-language text."""

    def predict_labels(texts: pa.Array) -> pa.Array:
        labels = [np.empty(0, np.int16)]
        for _, probabilities in _predict_windows(model.network, texts):
            predictions = probabilities.argmax(axis=0).astype(np.int16)
            labels.append(predictions.T[probabilities.any(axis=0).T])
        return from_lengths(np.diff(flatten_texts(texts)[1]), np.concatenate(labels))

    return arrow_udf(predict_labels, "array<smallint>")(or_empty(text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, overwriting these columns if they exist.

    Predictions depend only on ``text``, and ties go to the first language. Text that is null or
    has no letters gets ``und`` and 0, as does all text if the model has no languages. Duplicate
    rows are each scored, other columns pass through, and empty input yields no rows.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    max_score = array_max("score")
    is_scorable = has_letter("text")
    best_position = array_position("score", max_score).cast("int")
    language = element_at(lit(list(model.languages)), best_position)
    return docs.withColumn("score", language_probabilities("text", model)).withColumns(
        {
            "lang_pred": when(is_scorable, language).otherwise(UNDETERMINED),
            "score": when(is_scorable, max_score).otherwise(0.0),
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that contain a letter and score at least ``min_score``, unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    scorable_docs = docs.filter(has_letter("text"))
    if not model.languages:
        return scorable_docs
    scored_docs = identify_languages(
        scorable_docs.select("text", struct("*").alias("row")), model
    )
    return scored_docs.filter(col("score") >= min_score).select("row.*")


def sample_training_excerpts(labelled_docs: DataFrame, config: Training) -> DataFrame:
    """Return ``lang`` and ``excerpts`` for each sampled training text.

    The excerpts needed for training are split evenly across languages. They are extracted on the
    executors, so the amount collected depends on the number of steps rather than on text length.
    """
    eligible_docs = labelled_docs.filter(
        col("lang").isNotNull() & has_letter("text")
    ).select(
        col("lang").cast("string"),
        col("text").cast("binary").alias("bytes"),
        xxhash64("text", lit(config.seed)).alias("draw"),
    )
    sample = _sample_texts(eligible_docs, config).collect()
    lang_counts = Counter(lang for lang, _ in sample)
    n_excerpts = config.sized_for(len(lang_counts)).n_steps * config.excerpts_per_step
    quotas = [
        (*row, math.ceil(n_excerpts / len(lang_counts) / lang_counts[row.lang]))
        for row in sample
    ]
    quotas_df = create_local_df(
        labelled_docs.sparkSession, quotas, "lang string, draw bigint, quota int"
    )

    def extract_excerpt(index: Column) -> Column:
        n_starts = greatest(F.length("bytes") - config.excerpt_bytes + 1, lit(1))
        start = pmod(F.hash("draw", index), n_starts)
        return substring("bytes", start + 1, config.excerpt_bytes)

    return (
        eligible_docs.join(broadcast(quotas_df), ["lang", "draw"])
        .groupBy(quotas_df.columns)
        .agg(first("bytes").alias("bytes"))
        .withColumn("excerpts", transform(sequence(lit(1), "quota"), extract_excerpt))
        .orderBy("lang", "draw")
        .select("lang", "excerpts")
    )


def _sample_texts(eligible_docs: DataFrame, config: Training) -> DataFrame:
    """Sample at most ``max_documents`` texts, returning their ``lang`` and hash (``draw``).

    Texts are hashed into ``documents_per_language`` buckets per language, keeping the lowest hash
    in each. Map-side partial aggregation avoids shuffling a whole language to one partition, and
    duplicates of a text fill at most one bucket.
    """
    bucket = pmod("draw", lit(config.documents_per_language)).alias("seat")
    min_hashes = eligible_docs.groupBy("lang", bucket).agg(F.min("draw").alias("draw"))
    ranked = top_rows(min_hashes, ["seat"], config.documents_per_language, by=["lang"])
    return (
        ranked.orderBy("rank", "lang")
        .limit(config.max_documents)
        .select("lang", "draw")
    )


def _iter_training_batches(
    excerpts: pa.Array, labels: np.ndarray, config: Training, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one batch of windows and labels per step, randomly truncating some excerpts."""
    (data, offsets), length = flatten_texts(excerpts), config.excerpt_bytes
    shape = config.n_steps, config.excerpts_per_step
    for indices in rng.choice(len(labels), shape, replace=False):
        starts = offsets[indices]
        max_lengths = rng.integers(4, 3 * length, len(indices))
        ends = np.minimum(offsets[indices + 1], starts + max_lengths)
        yield _build_padded_windows(data, starts, ends, length), labels[indices]


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )


def _predict_windows(
    network: Network, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split texts into windows and yield source row indices and probabilities for each batch."""
    data, offsets = flatten_texts(texts)
    n_windows = -(-np.diff(offsets) // INFERENCE_WINDOW_BYTES)
    row_indices = np.repeat(np.arange(len(texts)), n_windows)
    starts = offsets[row_indices] + INFERENCE_WINDOW_BYTES * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    for batch_start in range(0, len(row_indices), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        windows = _build_padded_windows(
            data, starts[batch], offsets[row_indices[batch] + 1], INFERENCE_WINDOW_BYTES
        )
        yield row_indices[batch], predict_probabilities(network, windows)
