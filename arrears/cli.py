"""Command-line interface to list, describe and run jobs, and to show or export their results."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from arrears import jobs
from arrears.plans.search import Search
from arrears.publishing import JSON_NAMES
from arrears.session import get_session
from arrears.sources.json_records import export_json

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the ``arrears.jobs`` modules, keyed by name."""
    modules = (
        importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(jobs.__path__)
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_job_arguments(job: Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` pairs into keyword arguments, decoding non-string parameters as JSON."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    types = {p.name: p.annotation for p in parameters if p.kind is not p.VAR_KEYWORD}
    if len(types) < len(parameters):
        types |= Search.__annotations__
    arguments = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in types:
            raise ValueError(
                f"{job.__name__} takes {', '.join(types) or 'nothing'}, not {name}"
            )
        try:
            arguments[name] = (
                value if types[name].startswith("str") else json.loads(value)
            )
        except json.JSONDecodeError:
            raise ValueError(f"{name} must be {types[name]}, not {value!r}") from None
    return arguments


def _format_job_list(jobs_by_name: dict[str, Job]) -> str:
    """Format the jobs grouped by module, each with the first line of its docstring."""
    lines = []
    for module, members in groupby(jobs_by_name.values(), inspect.getmodule):
        lines += ["", inspect.getdoc(module).splitlines()[0]]
        lines += [
            f"  {job.__name__:30} {inspect.getdoc(job).splitlines()[0]}"
            for job in members
        ]
    return "\n".join(lines[1:])


def _format_job_help(job: Job) -> str:
    settings = []
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.kind is parameter.VAR_KEYWORD:
            settings += Search.__annotations__
        else:
            settings.append(f"{parameter.name}={parameter.default}")
    return f"{inspect.getdoc(job)}\n\nSettings: {', '.join(settings) or 'none'}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="arrears", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    commands.add_parser("describe", help="tell what a job does and takes").add_argument(
        "job"
    )
    run = commands.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument(
        "source", help="a folder of input tables, a loaded store or a JDBC URL"
    )
    run.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="arguments of the job"
    )
    output = run.add_mutually_exclusive_group()
    output.add_argument(
        "--json", metavar="FOLDER", help="write the result to a new folder"
    )
    output.add_argument(
        "--parquet", metavar="FOLDER", help="write the result to a new folder"
    )
    output.add_argument("--rows", type=int, default=100, help="rows to show instead")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Any error exits the process with a non-zero status."""
    parser = _build_parser()
    jobs_by_name = discover_jobs()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(_format_job_list(jobs_by_name))
        return
    if options.job not in jobs_by_name:
        parser.error(f"there is no job {options.job}; see 'arrears list'")
    job = jobs_by_name[options.job]
    if options.command == "describe":
        print(_format_job_help(job))
        return
    try:
        arguments = parse_job_arguments(job, options.settings)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("arrears").setLevel(logging.INFO)
    result = job(get_session(f"arrears {options.job}"), options.source, **arguments)
    if options.json:
        export_json(result, options.json, JSON_NAMES)
    elif options.parquet:
        result.write.parquet(options.parquet)
    else:
        result.show(options.rows, truncate=False)
