"""Command-line interface: ``python -m chatsieve JOB DATA_DIR [options]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from chatsieve.catalog import all_jobs
from chatsieve.jobs.exchange import UnfinishedMessages
from chatsieve.jobs.ingest import StoppedOnBadInput
from chatsieve.operators.policy import Clock
from chatsieve.session import build_session
from chatsieve.sources.tables import write_table
from chatsieve.streaming.runner import Pace

logger = logging.getLogger("chatsieve")

_OPTIONS = {
    "state_dir": {"help": "what a restart needs (default: OUTPUT_DIR/state)"},
    "broker": {"help": "also send the records to kafka://host:port"},
    "policy_dir": {"help": "where the word topic is (default: DATA_DIR)"},
    "records_per_batch": {
        "type": int,
        "help": "the most messages in a batch from Kafka",
    },
    "since": {"type": date.fromisoformat, "help": "the first UTC day of the period"},
    "before": {
        "type": date.fromisoformat,
        "help": "the first UTC day after the period",
    },
    "day": {"type": date.fromisoformat, "help": "rebuild only this UTC day"},
    "clock": {
        "choices": ["timestamp", "snapshot"],
        "help": "which updates a message sees",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status, which is 1 if the job reports a data error."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    parameters = inspect.signature(job).parameters
    report_dir = None if "output_dir" in parameters else options.pop("output_dir", None)
    if "pace" in parameters:
        options["pace"] = Pace(
            *(options.pop(field.name, None) for field in fields(Pace))
        )
    if "clock" in options:
        options["clock"] = Clock[options["clock"].upper()]

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = job(build_session(f"chatsieve {job.__name__}"), **options)
    except (StoppedOnBadInput, UnfinishedMessages) as error:
        logger.error("%s", error)
        return 1
    if report_dir is not None:
        result = write_table(result, report_dir, job.__name__)
    if rows_to_show:
        result.show(rows_to_show, truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "chatsieve", description="Chat moderation on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    subparser.add_argument("data_dir", help="the folder of the input tables")
    subparser.add_argument(
        "--output-dir",
        required="output_dir" in parameters,
        help="the folder to write to",
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    for name, parameter in parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name in _OPTIONS:
            subparser.add_argument(flag, **_OPTIONS[name])
        elif name == "pace":
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                default=None,
                help="take the backlog in portions",
            )
            subparser.add_argument(
                "--interval-seconds",
                type=int,
                default=None,
                help="keep running at this interval",
            )
            subparser.add_argument(
                "--records-per-batch", **_OPTIONS["records_per_batch"]
            )
        elif default is False:
            subparser.add_argument(flag, action="store_true")
        elif isinstance(default, (int, float)):
            subparser.add_argument(flag, type=type(default), help=f"default: {default}")
