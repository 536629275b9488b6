"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from pricemart.catalog import JOBS
from pricemart.plans.revisions import REPORTS
from pricemart.session import build_session
from pricemart.streaming.runner import TriggerConfig

Job = Callable[..., DataFrame]

# argparse settings for each job parameter.
_OPTIONS = {
    "data_dir": {"help": "folder with the raw tables"},
    "csv_dir": {
        "help": "folder with prices.csv, stations.csv, fuel_types.csv and brand_entities.csv"
    },
    "response_dir": {
        "help": "folder with the sub-folders reference, prices and prices_new"
    },
    "warehouse_dir": {"help": "folder of the warehouse"},
    "output_dir": {"help": "folder for the extracts and archives"},
    "tokenizer_dir": {"help": "folder with vocabulary files; default: $TOKENIZER_DIR"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "default: the date of the newest price load",
    },
    "snapshot_time": {
        "type": datetime.fromisoformat,
        "help": "default: when the list was loaded",
    },
    "lookback_days": {
        "type": int,
        "help": "days for which late prices are still merged",
    },
    "full_refresh": {
        "action": "store_true",
        "help": "rebuild the fact instead of merging into it",
    },
    "despite_faults": {
        "action": "store_true",
        "help": "load the lookups even if their checks fail",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "default: the time of the newest price load",
    },
    "report": {"choices": REPORTS, "help": "the report to rebuild"},
    "statement": {"help": "a Spark SQL query"},
    "consumer": {"help": "whose cursor to use"},
    "test_days": {"type": int, "help": "days held out of training and predicted"},
    "review_days": {"type": int, "help": "days of loads to score"},
    "max_age_days": {"type": int, "help": "days after which a price no longer counts"},
    "files_per_batch": {"type": int, "help": "default: all waiting files"},
    "poll_interval": {
        "help": 'keep running and look for files this often, such as "5 minutes"'
    },
}
_TRIGGER_OPTIONS = ("files_per_batch", "poll_interval")


def _add_job(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        name, help=summary, description=description, argument_default=argparse.SUPPRESS
    )
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        for option in (
            _TRIGGER_OPTIONS if parameter.name == "pace" else [parameter.name]
        ):
            required = parameter.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=required, **_OPTIONS[option]
            )
    subparser.add_argument(
        "--save-to",
        help="new folder for the result as Parquet; default: show its start",
    )


def build_parser(
    jobs: Mapping[str, Job] = JOBS, program: str = "pricemart"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        _add_job(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "pricemart",
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = jobs[options.pop("job")]
    save_to = options.pop("save_to", None)
    if trigger_options := {
        name: options.pop(name) for name in _TRIGGER_OPTIONS if name in options
    }:
        options["pace"] = TriggerConfig(**trigger_options)
    result = job(build_session(), **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(50, truncate=40)
