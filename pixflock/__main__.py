"""Command-line interface. Run with ``python -m pixflock COMMAND ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pixflock import queries
from pixflock.names import RUN_KEYS, SCORES
from pixflock.operators.archive import best_cluster_count, run_leaderboard
from pixflock.operators.features import (
    FEATURES,
    NETWORK_INPUTS,
    DEFAULT_SETTINGS,
    FeatureSettings,
)
from pixflock.operators.layout import USUAL_LAYOUT, LayoutSettings
from pixflock.operators.preparation import DEFAULT_COMPONENTS
from pixflock.plans.bundle import write_bundle
from pixflock.plans.grid import GridOptions
from pixflock.plans.image_folder import cluster_image_folder
from pixflock.plans.models import GRID_MODELS, MODELS
from pixflock.plans.refresh import IncrementalClusterStore
from pixflock.plans.run_view import view_run
from pixflock.plans.sweep import SWEEP_COUNTS
from pixflock.plans.unlabelled import cluster_unlabelled_folder
from pixflock.session import build_session
from pixflock.sources.decoder import DEFAULT_FORMATS, SIGNATURES
from pixflock.sources.models import load_onnx
from pixflock.sources.page_index import DEFAULT_PAGE_SIZE, PAGE_SIZES
from pixflock.sources.result_files import metric_profiles, result_files, sweep_curves
from pixflock.sources.result_store import ResultStore

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pixflock").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pixflock", description="Describe, cluster and score image collections."
    )
    subparsers = parser.add_subparsers(required=True)

    cluster = subparsers.add_parser(
        "cluster", help="cluster a folder of class folders with every feature and model"
    )
    _add_image_options(cluster, "the folder for assignments, scores and sweeps")
    _add_layout_options(cluster)
    cluster.add_argument(
        "--features",
        nargs="+",
        choices=FEATURES,
        help="default: all that have what they need",
    )
    cluster.add_argument("--models", nargs="+", choices=MODELS, default=GRID_MODELS)
    cluster.add_argument("--clusters", type=int, help="default: the number of classes")
    cluster.add_argument(
        "--exact", action="store_true", help="exact graph, hierarchy and silhouettes"
    )
    cluster.add_argument(
        "--resume",
        action="store_true",
        help="keep the finished runs and fits in the output folder",
    )
    cluster.set_defaults(run=_run_cluster)

    discover = subparsers.add_parser(
        "discover", help="find the best model and cluster count for unlabelled pictures"
    )
    _add_image_options(discover, "the folder for the best run and all sweeps")
    _add_layout_options(discover)
    discover.add_argument("--feature", required=True, choices=FEATURES)
    discover.add_argument("--models", nargs="+", choices=MODELS, default=GRID_MODELS)
    discover.add_argument(
        "--counts",
        type=int,
        nargs="+",
        default=SWEEP_COUNTS,
        help="the cluster counts to try",
    )
    discover.set_defaults(run=_run_discover)

    refresh = subparsers.add_parser(
        "refresh",
        help="update a folder's descriptors and clusters for what has changed",
    )
    _add_image_options(
        refresh, "the folder that keeps descriptors and clusters between calls"
    )
    refresh.add_argument(
        "--features",
        nargs="+",
        choices=FEATURES,
        help="default: all that have what they need",
    )
    refresh.set_defaults(run=_run_refresh)

    bundle = subparsers.add_parser(
        "bundle",
        help="pack the finished runs and their pictures into a folder of its own",
    )
    bundle.add_argument(
        "-d", "--data", required=True, help="the dataset that was clustered"
    )
    bundle.add_argument(
        "-o",
        "--output",
        required=True,
        help="the folder that the cluster command wrote",
    )
    bundle.add_argument("--to", required=True, help="a new folder for the bundle")
    bundle.set_defaults(run=_run_bundle)

    browse = subparsers.add_parser(
        "browse", help="show a finished run's scores, clusters and one page of members"
    )
    browse.add_argument("feature")
    browse.add_argument("model")
    browse.add_argument(
        "-o",
        "--output",
        required=True,
        help="the folder that the cluster command wrote",
    )
    browse.add_argument("--cluster", type=int, help="default: the lowest")
    browse.add_argument("--page", type=int, default=0)
    browse.add_argument(
        "--page-size", type=int, choices=PAGE_SIZES, default=DEFAULT_PAGE_SIZE
    )
    browse.set_defaults(run=_run_browse)

    rank = subparsers.add_parser(
        "rank", help="compare the finished runs in a folder, or in all folders below it"
    )
    rank.add_argument(
        "-o",
        "--output",
        required=True,
        help="what the cluster command wrote, or flat result files",
    )
    rank.set_defaults(run=_rank)

    query = subparsers.add_parser(
        "query", help="run a named query on a folder of Parquet tables"
    )
    query.add_argument(
        "name",
        choices=sorted(queries.get_queries_by_name()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    query.add_argument(
        "-d", "--data", required=True, help="the folder that holds the tables"
    )
    query.add_argument(
        "-o",
        "--output",
        help="a new folder for the result as Parquet; default: show its first rows",
    )
    query.set_defaults(run=_run_query)
    return parser


def _add_image_options(parser: argparse.ArgumentParser, output_help: str) -> None:
    parser.add_argument("-d", "--data", required=True, help="the folder of pictures")
    parser.add_argument("-o", "--output", required=True, help=output_help)
    parser.add_argument(
        "--formats", nargs="+", choices=SIGNATURES, default=DEFAULT_FORMATS
    )
    parser.add_argument(
        "--max-pixels", type=int, help="report larger pictures instead of decoding them"
    )
    parser.add_argument(
        "--components",
        type=int,
        default=DEFAULT_COMPONENTS,
        help="0 switches the reduction off",
    )
    parser.add_argument(
        "--words",
        type=int,
        default=DEFAULT_SETTINGS.words,
        help="the size of the visual vocabulary",
    )
    parser.add_argument(
        "--sift-size",
        type=int,
        nargs=2,
        default=DEFAULT_SETTINGS.sift_size,
        help="rows and columns",
    )
    parser.add_argument(
        "--hog-size",
        type=int,
        nargs=2,
        default=DEFAULT_SETTINGS.hog_size,
        help="rows and columns",
    )
    parser.add_argument(
        "--network-size",
        type=int,
        default=DEFAULT_SETTINGS.network_size,
        help="a network's input side",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        default=DEFAULT_SETTINGS.batch_size,
        help="pictures per network call",
    )
    for feature in NETWORK_INPUTS:
        parser.add_argument(
            f"--{feature}",
            metavar="ONNX_FILE",
            help=f"the network for the feature {feature}",
        )


def _add_layout_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--perplexity", type=float, default=USUAL_LAYOUT.perplexity)
    parser.add_argument("--exaggeration", type=float, default=USUAL_LAYOUT.exaggeration)
    parser.add_argument("--layout-steps", type=int, default=USUAL_LAYOUT.max_steps)
    parser.add_argument("--layout-seed", type=int, default=USUAL_LAYOUT.seed)
    parser.add_argument(
        "--no-early-stop", action="store_true", help="take all steps of the layout"
    )


def _build_image_job_args(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Build the keyword arguments shared by all image jobs."""
    networks = {
        feature: load_onnx(spark, path)
        for feature in NETWORK_INPUTS
        if (path := getattr(options, feature))
    }
    settings = FeatureSettings(
        words=options.words,
        sift_size=tuple(options.sift_size),
        hog_size=tuple(options.hog_size),
        network_size=options.network_size,
        batch_size=options.batch_size,
    )
    passthrough_args = {
        name: getattr(options, name) for name in ("components", "formats", "max_pixels")
    }
    return {"networks": networks, "settings": settings, **passthrough_args}


def _build_layout_settings(options: argparse.Namespace) -> LayoutSettings:
    min_gain = None if options.no_early_stop else USUAL_LAYOUT.min_gain
    return LayoutSettings(
        options.perplexity,
        options.exaggeration,
        options.layout_steps,
        min_gain,
        options.layout_seed,
    )


def _resolve_features(options: argparse.Namespace) -> list[str]:
    available_features = [
        name
        for name in FEATURES
        if name not in NETWORK_INPUTS or getattr(options, name)
    ]
    return list(dict.fromkeys(options.features or available_features))


def _run_cluster(spark: SparkSession, options: argparse.Namespace) -> None:
    grid_args = {
        "exact": options.exact,
        "resume": options.resume,
        "layout_settings": _build_layout_settings(options),
    }
    grid = GridOptions(options.models, options.clusters, **grid_args)
    image_args = _build_image_job_args(spark, options)
    store = cluster_image_folder(
        spark,
        options.data,
        options.output,
        _resolve_features(options),
        grid,
        **image_args,
    )
    store.metrics().select(*RUN_KEYS, *SCORES).orderBy(*RUN_KEYS).show(MAX_DISPLAY_ROWS)


def _run_discover(spark: SparkSession, options: argparse.Namespace) -> None:
    job_args = (
        options.data,
        options.output,
        options.feature,
        options.models,
        options.counts,
    )
    selection = cluster_unlabelled_folder(
        spark,
        *job_args,
        layout=_build_layout_settings(options),
        **_build_image_job_args(spark, options),
    )
    for trial in selection.trials:
        print(
            f"{trial.model} with {trial.k} clusters: silhouette {trial.silhouette:.3f}"
        )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    store = IncrementalClusterStore(
        spark,
        options.output,
        _resolve_features(options),
        **_build_image_job_args(spark, options),
    )
    store.refresh(options.data).groupBy("status").count().orderBy("status").show()


def _run_bundle(spark: SparkSession, options: argparse.Namespace) -> None:
    store = ResultStore(spark, options.output)
    write_bundle(store.only_finished(store.assignments()), options.data, options.to)


def _run_browse(spark: SparkSession, options: argparse.Namespace) -> None:
    store = ResultStore(spark, options.output)
    view = view_run(
        store,
        options.feature,
        options.model,
        options.cluster,
        options.page,
        options.page_size,
    )
    for title, df in view._asdict().items():
        print(title)
        df.drop(*RUN_KEYS).show(MAX_DISPLAY_ROWS, truncate=False)


def _rank(spark: SparkSession, options: argparse.Namespace) -> None:
    files = result_files(spark, options.output)
    run_leaderboard(metric_profiles(files)).orderBy("metric", "rank").show(
        len(SCORES) * MAX_DISPLAY_ROWS
    )
    best_cluster_count(sweep_curves(files)).filter("recommended").orderBy(
        *RUN_KEYS
    ).show(MAX_DISPLAY_ROWS)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = queries.get_queries_by_name()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS)


if __name__ == "__main__":
    main()
