"""Run any job from the command line: ``python -m panelwatch <job> <data folder> [options]``.

Each job's options are derived from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from panelwatch import streaming
from panelwatch.plans import (
    changes,
    estimates,
    ingest,
    market,
    models,
    quality,
    reports,
)
from panelwatch.runtime import build_session

JOBS: dict[str, Callable] = {
    name: getattr(package, name)
    for package in (
        reports,
        ingest,
        quality,
        changes,
        market,
        estimates,
        models,
        streaming,
    )
    for name in package.__all__
}

_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "+"},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, then write its result to ``--result`` or show its first rows."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = jobs[arguments.pop("job")]
    result_path = arguments.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("panelwatch").setLevel(logging.INFO)
    try:
        result = job(build_session(), **arguments)
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"panelwatch: {error}") from error
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="panelwatch", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None"), {}
            )
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **type_kwargs)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **type_kwargs,
                )
        subparser.add_argument(
            "--result", help="a new folder for the returned rows, as Parquet"
        )
    return parser
