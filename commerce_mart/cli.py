"""Run any job from the command line. A job's parameters are its options."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args

from commerce_mart.plans.catalogue import Job, discover_jobs
from commerce_mart.runs import Run
from commerce_mart.session import build_session

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping[str, float]: json.loads,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result = job(build_session(), **options)
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show(num_rows)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. `jobs` defaults to the marketplace jobs."""
    parser = argparse.ArgumentParser(prog="commerce-mart", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    # Default to the current time so a scheduled run does not overwrite another run's records.
    current_run = Run(datetime.now(UTC).replace(tzinfo=None, microsecond=0))
    run_defaults = {
        "run_time": current_run.time,
        "execution_id": current_run.execution_id,
    }
    for name, job in sorted((jobs or discover_jobs()).items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the job's input")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(
                subparser,
                parameter,
                run_defaults.get(parameter.name, parameter.default),
            )
        subparser.add_argument(
            "--save-as", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, default
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in _PARSERS:
        parser.add_argument(
            flag, type=_PARSERS[param_type], default=default, help="[%(default)s]"
        )
    else:
        parser.add_argument(
            flag, type=pkgutil.resolve_name, required=True, metavar="MODULE:NAME"
        )
