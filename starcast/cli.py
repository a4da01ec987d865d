"""Command-line interface: `python -m starcast <command> ...`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.jobs import predict
from starcast.operators.evaluation import build_accuracy_report, join_scores_to_labels
from starcast.session import build_session
from starcast.settings import (
    STAR_SCALE,
    HybridSettings,
    NeighbourSettings,
    TreeSettings,
)
from starcast.sources.files import InputFolder, read_requests, read_scores
from starcast.sources.tables import read_profile_tables
from starcast.storage.scratch import resolve_job_folder

_DEFAULTS = HybridSettings()


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    tree_options = (
        "trees",
        "learning_rate",
        "depth",
        "seed",
        "flags",
        "max_bins",
        "absent_profile_weight",
    )
    settings = HybridSettings(
        NeighbourSettings(args.k, args.min_coraters, similarity=args.similarity),
        TreeSettings(**{name: getattr(args, name) for name in tree_options}),
        args.cf_weight,
        args.clip,
    )
    folder = InputFolder(
        args.input_folder,
        args.ratings_name,
        args.users_name,
        args.businesses_name,
        args.multiline,
    )
    paths = (folder, args.request_file, args.output)
    if args.command == "predict-cf":
        predict.predict_item_cf(spark, *paths, settings.neighbours, args.single_file)
    elif args.command == "predict-model":
        predict.predict_model_based(spark, *paths, settings.model, args.single_file)
    elif args.command == "predict-raw":
        work_dir = resolve_job_folder(spark, args.work_dir)
        predict.predict_from_raw_files(
            spark, *paths, settings, args.single_file, work_dir
        )
        print(f"Quarantined lines: {work_dir}/*/*/quarantine")
    else:
        run = predict.HybridRun(
            spark, folder, args.request_file, args.work_dir, settings
        )
        run.finish(args.output, args.single_file)
        print(
            f"Neighbourhood scores: {run.score_files['cf_scores']}\nModel scores: {run.score_files['model_scores']}"
        )


def _blend(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = HybridSettings(cf_weight=args.cf_weight, clip=args.clip)
    paths = (args.cf_file, args.model_file, args.request_file, args.output)
    predict.blend_score_files(spark, *paths, settings, args.single_file, args.multiline)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    scores_df = read_scores(spark, args.score_file).withColumn(
        "scorer", lit(args.score_file)
    )
    labelled_df = join_scores_to_labels(
        scores_df, read_requests(spark, args.request_file)
    )
    build_accuracy_report(labelled_df, {args.score_file: col("score")}).show(
        truncate=False, vertical=True
    )


def _bucket_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    read_profile_tables(spark, args.data_dir).in_buckets(args.output_dir, args.buckets)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = args.query(
        spark, args.data_dir, **({"work_dir": args.work_dir} if args.work_dir else {})
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _find_query(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"starcast.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"starcast.plans has no query {name}"
        ) from error


def _blend_and_file_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--cf-weight",
        type=float,
        default=_DEFAULTS.cf_weight,
        help="share of the neighbourhood score in a blend",
    )
    add(
        "--clip",
        action="store_const",
        const=STAR_SCALE,
        help="keep blended predictions between 1 and 5",
    )
    add(
        "--multiline",
        action="store_true",
        help="allow line breaks in quoted CSV fields; files are then not split",
    )
    add(
        "--single-file",
        action="store_true",
        help="write a plain file instead of a folder of parts",
    )
    return parser


def _training_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    neighbours = _DEFAULTS.neighbours
    model = _DEFAULTS.model
    add(
        "--ratings-name",
        default=InputFolder.ratings_name,
        help="the ratings CSV in the input folder",
    )
    add(
        "--users-name",
        default=InputFolder.users_name,
        help="the user profiles in the input folder",
    )
    add(
        "--businesses-name",
        default=InputFolder.businesses_name,
        help="the business profiles in the input folder",
    )
    add(
        "--k",
        type=int,
        default=neighbours.k,
        help="most neighbours behind a prediction",
    )
    add(
        "--min-coraters",
        type=int,
        default=neighbours.min_coraters,
        help="fewest common raters for a correlation",
    )
    add(
        "--similarity",
        choices=("pearson", "constant"),
        default=neighbours.similarity,
        help="neighbour weighting",
    )
    add("--trees", type=int, default=model.trees, help="number of boosted trees")
    add(
        "--learning-rate",
        type=float,
        default=model.learning_rate,
        help="share of the error that a tree corrects",
    )
    add("--depth", type=int, default=model.depth, help="depth of each tree")
    add("--seed", type=int, default=model.seed, help="seed of the tree learner")
    add(
        "--max-bins",
        type=int,
        default=model.max_bins,
        help="most ranges into which a feature is cut",
    )
    add(
        "--absent-profile-weight",
        type=float,
        default=model.absent_profile_weight,
        help="also train on each row without its profiles, at this weight, to score unknown ids better",
    )
    add(
        "--flags",
        choices=("value", "presence"),
        default=model.flags,
        help="what a service flag means",
    )
    add(
        "--work-dir",
        help="folder for branch scores and quarantined lines; give it again to resume",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starcast", description="Predict how users will rate businesses."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        summary: str,
        run: Callable,
        paths: Sequence[str],
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name,
            help=summary,
            parents=parents,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=run)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    for name, summary in {
        "predict": "blend neighbourhood and model scores for every request",
        "predict-cf": "neighbourhood scores only",
        "predict-model": "boosted-tree scores only",
        "predict-raw": "like predict, on a dirty export whose bad lines are set aside",
    }.items():
        paths = ("input_folder", "request_file", "output")
        add_command(
            name,
            summary,
            _predict,
            paths,
            _training_options(),
            _blend_and_file_options(),
        )
    paths = ("cf_file", "model_file", "request_file", "output")
    add_command(
        "blend", "blend two score files", _blend, paths, _blend_and_file_options()
    )
    add_command(
        "evaluate",
        "RMSE and error histogram of a score file",
        _evaluate,
        ("score_file", "request_file"),
    )

    summary = "copy the two profile tables of a data folder into buckets, so that no query shuffles them"
    bucket_parser = add_command(
        "bucket-profiles", summary, _bucket_profiles, ("data_dir", "output_dir")
    )
    bucket_parser.add_argument(
        "--buckets", type=int, help="how many; otherwise as many as shuffle partitions"
    )

    query_parser = add_command(
        "query",
        "run a query of starcast.plans on a folder of Parquet tables",
        _query,
        (),
    )
    query_parser.add_argument(
        "query",
        type=_find_query,
        help="module and function, such as similarity.similar_businesses",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="a new Parquet folder for the result, which is otherwise shown"
    )
    query_parser.add_argument(
        "--work-dir", help="where a query that stores tables keeps them"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "query"
        and args.work_dir
        and "work_dir" not in inspect.signature(args.query).parameters
    ):
        parser.error(f"{args.query.__name__} stores nothing, so it takes no --work-dir")
    start_time = time.monotonic()
    args.run(build_session(), args)
    print(f"Finished in {time.monotonic() - start_time:.1f} s")
