"""Encode businesses as feature matrices: z-scores, category flags and TF-IDF weights.

A sparse matrix is a table of ``business_id``, ``size`` (its width), ``indices`` and ``values``.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from nichemap.functions import vectors
from nichemap.functions.evaluation import evaluate_once
from nichemap.functions.strings import primary_category, split_categories
from nichemap.operators.categories import (
    INDEX_COLUMNS,
    MAX_CATEGORIES,
    get_top_categories,
)
from nichemap.operators.joins import join_group_summary, broadcast_if_small, union_all
from nichemap.operators.numeric_features import NUMERIC_FEATURES, business_features
from nichemap.operators.scaling import fit_scaling, z_scores
from nichemap.operators.terms import term_counts
from nichemap.operators.tfidf import (
    VocabularyLimits,
    choose_vocabulary,
    entries,
    text_vectors,
)
from nichemap.session import run_concurrently
from nichemap.sources.scratch import materialize, spool

MATRICES = ("dense", "text", "combined")
MANIFEST_SCHEMA = (
    "idx int, block string, feature string, mean double, std double, idf double"
)


class Corpus(NamedTuple):
    """Materialized aggregates of enriched reviews, computed before fitting."""

    businesses: DataFrame
    terms: DataFrame


def build_corpus(
    enriched: DataFrame, stop_words: Collection[str], by: Sequence[str] = ()
) -> Corpus:
    """Compute each business's numeric features and term counts."""
    businesses = materialize(business_features(enriched, by))
    return Corpus(businesses, spool(term_counts(enriched, stop_words, businesses, by)))


def fit_dense(
    businesses: DataFrame, by: Sequence[str] = (), n_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Fit the numeric feature ``means`` and ``stds`` and the top category ``labels`` per group."""
    top_categories = get_top_categories(businesses, n_categories, by)
    sorted_categories = sort_array(collect_list(struct("rank", "category")))["category"]
    labels = top_categories.groupBy(*by).agg(sorted_categories.alias("labels"))
    return materialize(
        join_group_summary(fit_scaling(businesses, NUMERIC_FEATURES, by), labels, by)
    )


def encode_dense(
    businesses: DataFrame, fitted_params: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the index columns and a ``vector`` of z-scores followed by unscaled category flags."""
    flags = transform(
        "labels", lambda label: array_contains("listed", label).cast("double")
    )
    return (
        join_group_summary(businesses, fitted_params, by)
        .withColumn("listed", evaluate_once(split_categories("categories")))
        .withColumn("primary_category", primary_category("categories"))
        .select(
            *by,
            *INDEX_COLUMNS,
            concat(z_scores(NUMERIC_FEATURES), flags).alias("vector"),
        )
    )


def build_feature_table(dense: DataFrame) -> DataFrame:
    """Return the index columns, one column per z-score, and the ``category_flags`` array."""
    flags = F.slice("vector", len(NUMERIC_FEATURES) + 1, F.size("vector")).cast(
        "array<int>"
    )
    z_columns = vectors.unpack_vector("vector", NUMERIC_FEATURES)
    return dense.select(*INDEX_COLUMNS, *z_columns, flags.alias("category_flags"))


def with_flag_columns(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Expand ``category_flags`` into one column per label.

    Spark cannot write an empty column name, or two that differ only in case, so such labels get
    a numeric suffix, as in ``eateries (2)``.
    """
    names = [name for name in df.columns if name != "category_flags"]
    expanded = df.selectExpr(
        *names, *[f"category_flags[{i}]" for i in range(len(labels))]
    )
    for label in labels:
        reserved_names = {"", *map(str.lower, names)}
        candidates = (
            f"{label} ({suffix})" if suffix > 1 else label for suffix in count(1)
        )
        names.append(
            next(name for name in candidates if name.lower() not in reserved_names)
        )
    return expanded.toDF(*names)


@dataclass(frozen=True)
class Encoder:
    """Encoding parameters fitted on a corpus per ``by`` group, held in two materialized tables."""

    dense: DataFrame
    vocabulary: DataFrame
    by: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        corpus: Corpus,
        by: Sequence[str] = (),
        limits: VocabularyLimits = VocabularyLimits(),
        n_categories: int = MAX_CATEGORIES,
    ) -> "Encoder":
        """Fit the scaling parameters, category labels and vocabulary."""
        dense, vocabulary = run_concurrently(
            corpus.businesses.sparkSession,
            lambda: fit_dense(corpus.businesses, by, n_categories),
            lambda: materialize(
                choose_vocabulary(corpus.terms, corpus.businesses, limits, by)
            ),
        )
        return cls(dense, vocabulary, by)

    @classmethod
    def from_manifest(cls, manifest: DataFrame) -> "Encoder":
        """Rebuild an encoder from a saved :meth:`manifest`."""

        def collect_block_values(block: str, column: str) -> Column:
            entry = when(col("block") == block, struct("idx", column))
            return sort_array(collect_list(entry))[column]

        dense = manifest.agg(
            collect_block_values("numeric", "mean").alias("means"),
            collect_block_values("numeric", "std").alias("stds"),
            collect_block_values("category", "feature").alias("labels"),
        )
        dense = materialize(dense)
        terms = join_group_summary(
            manifest.filter("block = 'text'"), dense.select(_dense_width())
        )
        return cls(
            dense,
            terms.selectExpr("feature AS term", "idx - dense_width AS idx", "idf"),
        )

    def manifest(self) -> DataFrame:
        """Return one row per combined-matrix column with its index, name and fitted parameters."""
        n_numeric = len(NUMERIC_FEATURES)
        numeric = self.dense.select(
            "*", posexplode(lit(list(NUMERIC_FEATURES))).alias("idx", "feature")
        ).selectExpr(
            "*", "'numeric' AS block", "means[idx] AS mean", "stds[idx] AS std"
        )
        categories = self.dense.select(*self.by, posexplode("labels")).selectExpr(
            *self.by,
            f"pos + {n_numeric} AS idx",
            "'category' AS block",
            "col AS feature",
        )
        widths = self.dense.select(*self.by, _dense_width())
        terms = join_group_summary(self.vocabulary, widths, self.by).selectExpr(
            *self.by,
            "idx + dense_width AS idx",
            "'text' AS block",
            "term AS feature",
            "idf",
        )
        columns = [*self.by, "idx", "block", "feature", "mean", "std", "idf"]
        return union_all([numeric, categories, terms]).select(*columns)

    def encode(self, corpus: Corpus) -> DataFrame:
        """Return one row per business with all its features, as input for :func:`matrix`.

        Unseen labels and out-of-vocabulary terms are ignored.
        """
        dense = encode_dense(corpus.businesses, self.dense, self.by)
        text = text_vectors(corpus.terms, self.vocabulary, self.by)
        # Every group has a row in ``dense``, so a group with an empty vocabulary gets a count of 0.
        groups_and_terms = union_all([self.dense.select(*self.by), self.vocabulary])
        n_terms = F.count("term").cast("int").alias("n_terms")
        widths = groups_and_terms.groupBy(*self.by).agg(n_terms)
        encoded = join_group_summary(dense, widths, self.by).join(
            text.hint("merge"), "business_id", "left"
        )
        filled_columns = {
            name: coalesce(name, array()) for name in ("indices", "values")
        }
        return encoded.withColumns(filled_columns)


def matrix(encoded: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``dense``, ``text`` or ``combined`` matrix in sparse format.

    Z-scores are stored explicitly even when zero.
    """
    width, vector = F.size("vector"), col("vector")
    dense_indices = F.filter(
        sequence(lit(0), width - 1),
        lambda i: (i < len(NUMERIC_FEATURES)) | (vector[i] != 0),
    )
    values = transform(dense_indices, lambda i: vector[i])
    size, indices, values = {
        "dense": (width, dense_indices, values),
        "text": (col("n_terms"), col("indices"), col("values")),
        "combined": (
            width + col("n_terms"),
            concat(dense_indices, transform("indices", lambda i: i + width)),
            concat(values, "values"),
        ),
    }[name]
    return encoded.select(
        *by,
        "business_id",
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )


def as_dense(sparse: DataFrame) -> DataFrame:
    """Convert a low-dimensional sparse matrix to ``business_id`` and a dense ``vector``."""
    with_value_map = sparse.withColumn(
        "listed", evaluate_once(map_from_arrays("indices", "values"))
    )
    indices = sequence(lit(0), col("size") - 1)
    vector = transform(indices, lambda i: coalesce(col("listed")[i], lit(0.0)))
    return with_value_map.select("business_id", vector.alias("vector"))


def to_long_format(combined: DataFrame, manifest: DataFrame) -> DataFrame:
    """Convert the combined matrix to long format, adding each value's ``block`` and ``feature``."""
    feature_lookup = broadcast_if_small(manifest.select("idx", "block", "feature"))
    joined = entries(combined).join(feature_lookup, "idx")
    return joined.select("business_id", "idx", "block", "feature", "value")


def _dense_width() -> Column:
    return (F.size("labels") + len(NUMERIC_FEATURES)).alias("dense_width")
