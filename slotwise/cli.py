"""Command-line interface: ``python -m slotwise JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from slotwise.plans import (
    auctions,
    bidding,
    budgets,
    calibration,
    evaluation,
    features,
    preparation,
    reports,
    rollout,
    serving,
    training,
)
from slotwise.session import build_session
from slotwise.streaming import campaigns, listings, monitor

JOB_MODULES = (
    preparation,
    features,
    reports,
    training,
    serving,
    rollout,
    evaluation,
    calibration,
    auctions,
    bidding,
    budgets,
    listings,
    campaigns,
    monitor,
)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return inspect.getfullargspec(member).args == ["spark", "data_dir"]


def jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__ and _is_job(member)
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=value_type,
        nargs="*" if get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="slotwise", description="Run a sponsored-listings job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save-as", help="new Parquet folder for the result (default: show)"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, and save its result or show its first rows."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("slotwise").setLevel(logging.INFO)
    options = vars(build_parser(modules).parse_args(argv))
    name = options.pop("job")
    data_dir = options.pop("data_dir")
    save_as = options.pop("save_as")
    result_df = jobs(modules)[name](
        build_session(f"slotwise {name}"), data_dir, **options
    )
    if save_as is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(save_as)
