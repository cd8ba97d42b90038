"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nichemap.operators.factorization import FactorizationSettings
from nichemap.operators.kmeans import K
from nichemap.operators.separation import OUTLIER_SHARE
from nichemap.operators.tfidf import VocabularyLimits
from nichemap.plans import (
    audiences,
    cities,
    clustering,
    deliveries,
    features,
    preparation,
    ratings,
    reduction,
    relabelling,
    reports,
    segmentation,
)
from nichemap.session import build_session
from nichemap.settings import SEED, Region, Thresholds
from nichemap.sources import schemas
from nichemap.sources.scratch import scratch_scope
from nichemap.sources.tables import english_stop_words, read_stop_words, read_table
from nichemap.streaming import activity, reviews, segments
from nichemap.streaming.runner import read_parquet_stream

JOBS: dict[str, Callable[..., Any]] = {
    "segment": segmentation.segment_region,
    "prepare": segmentation.prepare_region,
    "export-raw": preparation.export_raw_files,
    "ingest": preparation.ingest,
    "thresholds": preparation.analyse_thresholds,
    "clean": preparation.clean,
    "enrich": preparation.enrich,
    "features": features.build_features,
    "reduce": reduction.reduce_features,
    "compare": reduction.compare_reductions,
    "kmeans": clustering.segment_by_kmeans,
    "tune-kmeans": clustering.tune_kmeans,
    "suggest-radii": clustering.suggest_radii,
    "dbscan": clustering.segment_by_dbscan,
    "tune-dbscan": clustering.tune_dbscan,
    "validate": reports.validate,
    "profile": reports.profile,
    "graph": audiences.build_graph,
    "centrality": audiences.report_centrality,
    "recommend": audiences.recommend,
    "evaluate": audiences.evaluate,
    "predict-ratings": ratings.predict_ratings,
    "export-businesses": preparation.export_businesses,
    "audit-drops": preparation.audit_drops,
    "encode-other-regions": features.encode_other_regions,
    "split-cities": cities.split_cities,
    "segment-cities": cities.segment_cities,
    "load-lines": deliveries.load_lines,
    "load-files": deliveries.load_files,
    "merge-reviews": deliveries.merge_reviews,
    "refresh-features": deliveries.refresh_features,
    "fit-segments": relabelling.fit_segments,
    "refresh-segments": relabelling.refresh_segments,
    "save-model": segments.save_model,
    "stream-ingest": reviews.ingest,
    "stream-enrich": reviews.enrich,
    "stream-upsert": reviews.upsert,
    "stream-features": activity.track_features,
    "stream-crossings": activity.track_crossings,
    "stream-assign": segments.assign,
    "stream-centres": segments.learn_centres,
}

_PREVIEW_ROWS = 20


@dataclass(frozen=True)
class _JobParameter:
    """CLI flags and value resolver for a job parameter. A ``None`` value uses the job's default."""

    flags: dict[str, dict[str, Any]]
    value: Callable[[SparkSession, argparse.Namespace], Any]


def _simple_parameter(flag: str, **options: Any) -> _JobParameter:
    dest = flag.removeprefix("--").replace("-", "_")
    return _JobParameter({flag: options}, lambda _, given: getattr(given, dest))


def _table_parameter(name: str) -> _JobParameter:
    flags = {
        "--tables": {
            "required": True,
            "help": "folder with businesses and their accounts",
        }
    }
    return _JobParameter(
        flags, lambda spark, given: read_table(spark, given.tables, name)
    )


def _stream_parameter(schema: StructType) -> _JobParameter:
    flags = {
        "--input": {"required": True, "help": "folder in which Parquet files arrive"},
        "--files-per-batch": {"type": int},
    }
    return _JobParameter(
        flags,
        lambda spark, given: read_parquet_stream(
            spark, given.input, schema, given.files_per_batch
        ),
    )


def _load_stop_words(spark: SparkSession, given: argparse.Namespace) -> list[str]:
    return (
        read_stop_words(spark, given.stop_words)
        if given.stop_words
        else english_stop_words()
    )


_PARAMETERS = {
    "spark": _JobParameter({}, lambda spark, _: spark),
    "input_dir": _simple_parameter("--input", required=True, help="input folder"),
    "input_dirs": _simple_parameter(
        "--input", required=True, nargs="+", help="folders to search, in order"
    ),
    "output_dir": _simple_parameter("--output", required=True, help="output folder"),
    "features_dir": _simple_parameter(
        "--features", required=True, help="output folder of 'features'"
    ),
    "reduced_dir": _simple_parameter(
        "--reduced", required=True, help="output folder of 'reduce'"
    ),
    "model_dir": _simple_parameter(
        "--model", required=True, help="folder of the saved model"
    ),
    "seed": _simple_parameter("--seed", type=int, default=SEED),
    "k": _simple_parameter("--k", type=int, default=K, help="number of segments"),
    "share": _simple_parameter("--outlier-share", type=float, default=OUTLIER_SHARE),
    "layout": _simple_parameter(
        "--layout", choices=reduction.LAYOUTS, default="pca", help="kind of map"
    ),
    "perplexity": _simple_parameter(
        "--perplexity", type=float, help="neighbours that a t-SNE map weighs"
    ),
    "tune": _simple_parameter(
        "--tune", action="store_true", help="also tune k-means width and scaling"
    ),
    "only": _simple_parameter(
        "--only", nargs=2, metavar=("STATE", "CITY"), help="replace just this city"
    ),
    "every": _simple_parameter(
        "--every", help="keep running, with batches this far apart, as '1 minute'"
    ),
    "cluster_counts": _simple_parameter(
        "--sweep-k", type=int, nargs="+", help="numbers of segments to sweep"
    ),
    "tuning_counts": _simple_parameter(
        "--tune-k", type=int, nargs="+", help="numbers of segments to tune"
    ),
    "widths": _simple_parameter(
        "--widths", type=int, nargs="+", help="rising numbers of components to try"
    ),
    "eps": _simple_parameter(
        "--eps", type=float, nargs="+", help="rising radii to try"
    ),
    "min_samples": _simple_parameter(
        "--min-samples", type=int, nargs="+", help="rising core sizes to try"
    ),
    "curve_limit": _simple_parameter(
        "--curve-limit", type=float, help="where the k-distance curve ends"
    ),
    "compression": _simple_parameter(
        "--compression", help="codec of written JSON Lines, as gzip or none"
    ),
    "n_categories": _simple_parameter(
        "--max-categories", type=int, help="categories that get a flag"
    ),
    "min_shared": _simple_parameter(
        "--min-shared", type=int, help="shared reviewers that make an edge"
    ),
    "test_days": _simple_parameter(
        "--test-days", type=int, help="the last days, held out for the test"
    ),
    "limits": _JobParameter(
        {
            "--max-terms": {"type": int, "default": VocabularyLimits.max_terms},
            "--min-term-businesses": {
                "type": int,
                "default": VocabularyLimits.min_businesses,
            },
            "--max-term-share": {"type": float, "default": VocabularyLimits.max_share},
        },
        lambda _, given: VocabularyLimits(
            given.max_terms, given.min_term_businesses, given.max_term_share
        ),
    ),
    "factorization": _JobParameter(
        {
            "--factors": {"type": int, "default": FactorizationSettings.n_factors},
            "--penalty": {"type": float, "default": FactorizationSettings.penalty},
            "--seed": {"type": int, "default": SEED},
        },
        lambda _, given: FactorizationSettings(
            given.factors, given.penalty, seed=given.seed
        ),
    ),
    "region": _JobParameter(
        {"--state": {"default": Region.state}, "--city": {"default": Region.city}},
        lambda _, given: Region(given.state, given.city),
    ),
    "thresholds": _JobParameter(
        {
            "--min-business-reviews": {"type": int, "default": Thresholds.business},
            "--min-user-reviews": {"type": int, "default": Thresholds.user},
        },
        lambda _, given: Thresholds(given.min_business_reviews, given.min_user_reviews),
    ),
    "stop_words": _JobParameter(
        {
            "--stop-words": {
                "help": "folder with a stop_words table; else Spark's English list"
            }
        },
        _load_stop_words,
    ),
    "businesses": _table_parameter("businesses"),
    "reviewers": _table_parameter("reviewers"),
    "lines": _stream_parameter(schemas.REVIEW_LINES),
    "reviews": _stream_parameter(schemas.REVIEWS),
    "components": _stream_parameter(schemas.BUSINESS_VECTORS),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand help."""
    parser = argparse.ArgumentParser(
        "nichemap", description="Segment businesses by their reviews."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        flag_specs = [
            _PARAMETERS[parameter].flags
            for parameter in inspect.signature(job).parameters
        ]
        for flag, options in {
            k: v for flags in flag_specs for k, v in flags.items()
        }.items():
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, show the first rows of its result, and delete its scratch tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nichemap").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: _PARAMETERS[name].value(spark, args) for name in parameters}
    with scratch_scope(spark):
        result = job(
            **{name: value for name, value in job_kwargs.items() if value is not None}
        )
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame):
            result.show(_PREVIEW_ROWS)
