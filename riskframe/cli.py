"""Command-line interface: one subcommand per job, with arguments derived from the job function's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.columns import MissingColumnsError
from riskframe.models.serving import NoProductionModelError
from riskframe.plans import (
    end_to_end,
    features,
    incremental,
    ingest,
    labels,
    reports,
    scoring,
    training,
    whole_model,
)
from riskframe.queries import catalog
from riskframe.sources.plain_csv import MalformedCsvError
from riskframe.sources.storage import PathOverlapError
from riskframe.sources.tables import InvalidTimeError
from riskframe.streaming import files, requests, transactions

JOBS: dict[str, Callable] = {
    "load": ingest.load_exports,
    "load-csv": ingest.load_csv,
    "profile": reports.profile_transactions,
    "activity": reports.report_activity,
    "features": features.build_matrix,
    "encode-delivery": features.encode_delivery,
    "enrich": features.enrich,
    "enrich-delivery": features.enrich_delivery,
    "label-transactions": labels.label_transactions,
    "label-matrix": labels.label_matrix,
    "assign-segments": labels.assign_segments,
    "train": training.train_forest,
    "compare": training.compare_families,
    "train-unseen": training.train_on_unseen_customers,
    "train-scorecard": training.train_scorecard,
    "train-requests": training.train_request_model,
    "promote": training.promote_request_model,
    "score-matrix": scoring.score_matrix,
    "credit-scores": scoring.award_credit_scores,
    "explain": scoring.explain_scores,
    "stability": scoring.check_stability,
    "evaluate": scoring.evaluate_model,
    "score-customers": scoring.score_customers,
    "merge-rfm": incremental.merge_rfm,
    "merge-behavior": incremental.merge_behavior,
    "run-all": end_to_end.run_all,
    "fit-stages": whole_model.fit_stages,
    "score-stages": whole_model.score_with_stages,
    "stream-load": files.stream_exports,
    "stream-volume": transactions.stream_volume,
    "stream-behavior": transactions.stream_behavior,
    "stream-labels": transactions.stream_labels,
    "stream-risk": transactions.stream_customer_risk,
    "stream-scores": requests.stream_scores,
    "stream-monitor": requests.stream_monitor,
    "query": catalog.run_query,
}

# Errors caused by invalid input or paths are reported as a message instead of a stack trace.
_USAGE_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    PathOverlapError,
    MissingColumnsError,
    MalformedCsvError,
    InvalidTimeError,
    NoProductionModelError,
    catalog.UnknownQueryError,
)


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add `parameter` as a positional argument, or as an option if it has a default."""
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": datetime.fromisoformat if arg_type is datetime else arg_type}
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, **kwargs)
    else:
        option = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all `JOBS`. Keyword-only parameters, such as tuning grids, are for Python callers only."""
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Credit-risk scoring from payment transactions."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=catalog.format_query_list() if job is catalog.run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_argument(subparser, parameter)
    return parser


def _get_spark_session(app_name: str) -> SparkSession:
    """Get or create the Spark session. Master, memory and directory settings come from `spark-submit`.

    Each application runs a single job, so artifact isolation is disabled to let its batches reuse generated code.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    name = args.pop("job")
    try:
        result = JOBS[name](_get_spark_session(f"riskframe {name}"), **args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
    except _USAGE_ERRORS as error:
        print(f"riskframe {name}: {error}", file=sys.stderr)
        return 1
    return 0
