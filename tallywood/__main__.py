"""The command line. Run `python -m tallywood --help` to list the jobs."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallywood.jobs import (
    analysis,
    cleaning,
    importing,
    inspection,
    intake,
    mapped_scoring,
    reporting,
    retraining,
    saved_scoring,
    selection,
    training,
)
from tallywood.jobs.options import Options
from tallywood.passengers import SMALL_TREE_SETTINGS, SURVIVAL_TARGET, make_target
from tallywood.plans import feeds
from tallywood.session import build_session

INPUTS = {
    "train": "labelled CSV file, folder or glob pattern, or a Parquet table of its lines",
    "test": "unlabelled CSV file, folder or glob pattern, or a Parquet table of its files",
    "evaluation": "labelled input like --train, or a Parquet table of passengers",
    "files": "CSV file, folder or glob pattern with any columns, or a Parquet table of its files",
    "table": "Parquet table of labelled passengers",
    "feed": "Parquet table of new and corrected passenger records",
    "model": "folder of a saved model",
    "input": "CSV file, folder or glob pattern, or a Parquet table of rows or of files",
    "data": "folder of Parquet tables: passengers, passenger_feed and train_csv",
}

LIMITS = {
    "max_depth": "the greatest depth of a leaf",
    "min_leaf_rows": "the fewest training rows in a leaf",
    "max_leaves": "the most leaves",
}

TREE_JOBS = ("train", "study", "select", "score", "score-mapped", "analyse", "retrain")

_TRAIN = ("train",)
_BOTH = ("train", "test")
_DATA = ("data",)


class Job(NamedTuple):
    """A function of a session, its inputs and an output folder."""

    run: Callable[..., DataFrame]
    inputs: Sequence[str]
    summary: str


JOBS = {
    "load": Job(importing.run, ("files",), "load CSV files of any size or compression"),
    "inspect": Job(inspection.run, _BOTH, "take a first look at both inputs"),
    "intake": Job(
        intake.run, ("files",), "unite and profile CSV files of unknown schemas"
    ),
    "report": Job(reporting.run, _TRAIN, "write five CSV reports"),
    "clean": Job(cleaning.run, _TRAIN, "fill age and embarked, and drop cabin"),
    "train": Job(training.run_training, _TRAIN, "fit and save the survival tree"),
    "study": Job(
        training.run_pruning_study, _TRAIN, "compare tree size and accuracy by alpha"
    ),
    "select": Job(
        selection.run, ("train", "evaluation"), "save the pruning that scores best"
    ),
    "score": Job(
        training.run_scoring, _BOTH, "train on one input and predict for the other"
    ),
    "score-mapped": Job(
        mapped_scoring.run, _BOTH, "score files whose column names differ"
    ),
    "predict": Job(
        saved_scoring.run, ("model", "input"), "score new data with a saved model"
    ),
    "analyse": Job(analysis.run, _BOTH, "inspect, clean, train and study in one run"),
    "retrain": Job(
        retraining.run, ("table", "feed"), "publish a new tree beside the old one"
    ),
    "rules": Job(training.run_rules, ("model",), "spell out a saved tree as rules"),
    "feed-ingest": Job(feeds.stream_csv_ingest, _DATA, "load newly arrived CSV lines"),
    "feed-upsert": Job(
        feeds.stream_passenger_upsert, _DATA, "update the passenger table"
    ),
    "feed-survival": Job(
        feeds.stream_survival_by_sex_class, _DATA, "update the survival report"
    ),
    "feed-ages": Job(
        feeds.incremental_age_distribution, _DATA, "update the age report"
    ),
    "feed-gaps": Job(feeds.stream_daily_missing, _DATA, "update the gaps per day"),
    "feed-summary": Job(
        feeds.stream_numeric_summary, _DATA, "update the numeric summary"
    ),
    "feed-correlation": Job(
        feeds.stream_correlation, _DATA, "update the correlation matrix"
    ),
    "feed-score": Job(
        feeds.stream_score_passengers, _DATA, "predict for newly arrived records"
    ),
    "feed-accuracy": Job(
        feeds.stream_daily_accuracy, _DATA, "update the accuracy per day"
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallywood", description="Analyse passenger lists."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        command = commands.add_parser(name, help=job.summary, description=job.summary)
        for option in job.inputs:
            command.add_argument(f"--{option}", required=True, help=INPUTS[option])
        command.add_argument(
            "--output", required=True, help="folder for the job's outputs"
        )
        if "train" in job.inputs:
            _add_header_mapping_option(
                command, "--headers", "what the files call a column, if not by its name"
            )
        if name in TREE_JOBS:
            _add_tree_options(command)
        if name == "load":
            command.add_argument(
                "--schema", help="such as 'id bigint, name string'; else inferred"
            )
        if name == "study":
            command.add_argument(
                "--evaluate", help="labelled input on which to measure accuracy"
            )
        if name == "score-mapped":
            _add_header_mapping_option(
                command, "--aliases", "what some of the --test files call a column"
            )
    return parser


def _add_header_mapping_option(
    command: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    def column_and_header(text: str) -> tuple[str, str]:
        column, header = text.split("=", 1)
        return column, header

    command.add_argument(
        flag,
        nargs="+",
        default=[],
        type=column_and_header,
        metavar="COLUMN=HEADER",
        help=meaning,
    )


def _add_tree_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--label", default=SURVIVAL_TARGET.label, help="the column to predict"
    )
    command.add_argument(
        "--features", nargs="+", default=SURVIVAL_TARGET.features, metavar="COLUMN"
    )
    command.add_argument(
        "--criterion",
        choices=("gini", "entropy"),
        default=SMALL_TREE_SETTINGS.criterion,
    )
    for limit, meaning in LIMITS.items():
        flag = "--" + limit.replace("_", "-")
        default = getattr(SMALL_TREE_SETTINGS, limit)
        command.add_argument(
            flag, type=int, default=default, help=f"{meaning} (default {default})"
        )


def _build_options(given: argparse.Namespace) -> Options:
    headers = dict(getattr(given, "headers", []))
    if given.job not in TREE_JOBS:
        return Options(headers)
    limits = {name: getattr(given, name) for name in (*LIMITS, "criterion")}
    return Options(
        headers,
        make_target(given.label, given.features),
        replace(SMALL_TREE_SETTINGS, **limits),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = _build_parser()
    given = parser.parse_args(argv)
    job = JOBS[given.job]
    arguments = [getattr(given, name) for name in (*job.inputs, "output")]
    try:
        arguments += (
            [_build_options(given)]
            if "train" in job.inputs or given.job in TREE_JOBS
            else []
        )
    except ValueError as mistake:
        parser.error(str(mistake))
    arguments += [
        getattr(given, name) for name in ("evaluate", "schema") if name in given
    ]
    if "aliases" in given:
        arguments.append({header: column for column, header in given.aliases})
    job.run(build_session(f"tallywood {given.job}"), *arguments).show(n=30, truncate=40)


if __name__ == "__main__":
    main()
