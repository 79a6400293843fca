"""Run a study from the command line, locally or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.ml import Pipeline
from pyspark.sql import SparkSession

from tickerloom.columns import FEATURE_PERIOD, STUDY_PERIOD, Period
from tickerloom.evaluation.scored import MODEL_KEY
from tickerloom.learning.estimators import EstimatorLearner
from tickerloom.market import CsvMarketSource, TableMarket
from tickerloom.plans.study import STAGE_CHOICES, choose_settings, run_study
from tickerloom.sources.dated_tables import MONTHS_PER_SPAN, DEFAULT_SPAN

log = logging.getLogger("tickerloom")

SUMMARY_ROWS_SHOWN = 100
# Recording the Python call site of every column expression slows down building wide plans.
SESSION_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": False}


def build_parser() -> argparse.ArgumentParser:
    """Build the command-line argument parser."""
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Run a stock selection study."
    )
    inputs = parser.add_mutually_exclusive_group(required=True)
    inputs.add_argument(
        "--tables", metavar="DIR", help="folder with the raw Parquet tables"
    )
    inputs.add_argument(
        "--csv",
        nargs=3,
        metavar=("PRICES", "PIT", "SNAPSHOT"),
        help="raw CSV files or folders",
    )
    parser.add_argument(
        "--work-dir", required=True, help="folder for stage tables and results"
    )
    parser.add_argument(
        "--stage", choices=STAGE_CHOICES, default="all", help="what to run"
    )
    parser.add_argument(
        "--single-target", action="store_true", help="train the main target only"
    )
    parser.add_argument(
        "--fast", action="store_true", help="recent rows, two folds, no boosting"
    )
    parser.add_argument(
        "--shapley", action="store_true", help="explain the boosted model"
    )
    parser.add_argument(
        "--classifier",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "DIR"),
        help="also train the unfitted MLlib pipeline saved in DIR; may be repeated",
    )
    parser.add_argument(
        "--span",
        choices=MONTHS_PER_SPAN,
        default=DEFAULT_SPAN,
        help="dates per table partition",
    )
    for kind, period in (("price", STUDY_PERIOD), ("feature", FEATURE_PERIOD)):
        parser.add_argument(
            f"--{kind}-period",
            nargs=2,
            type=date.fromisoformat,
            default=(period.first, period.last),
            metavar=("FIRST", "LAST"),
            help=f"dates for which {kind}s are kept",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected stages and, after training, print the summary."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    settings = choose_settings(args.single_target, args.fast, args.shapley)
    if args.shapley and not settings.shapley:
        log.warning("--shapley has no effect with --fast")

    spark = (
        SparkSession.builder.appName("tickerloom")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    extra_learners = [
        EstimatorLearner(Pipeline.load(path), name) for name, path in args.classifier
    ]
    settings = replace(settings, learners=(*settings.learners, *extra_learners))
    market = (
        CsvMarketSource(spark, *args.csv)
        if args.csv
        else TableMarket(spark, args.tables)
    )
    periods = Period(*args.price_period), Period(*args.feature_period)
    results = run_study(
        market, args.work_dir, settings, args.stage, *periods, args.span
    )
    if results:
        results["summary"].orderBy(*MODEL_KEY).show(SUMMARY_ROWS_SHOWN, truncate=False)
