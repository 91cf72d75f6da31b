"""Run one job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from importlib import import_module
from pathlib import Path
from types import ModuleType
from typing import Any

import yaml
from pyspark.sql import DataFrame

from platewise import plans, streaming
from platewise.cluster import session_builder
from platewise.config import JobConfig
from platewise.workspace import Workspace

log = logging.getLogger(__name__)


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions whose first parameters are ``spark`` and ``source``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(import_module(module.name))
    return jobs


def _format_job_list(available: Mapping[str, Callable[..., DataFrame]]) -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(available.items())
    )


def _parameter(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, yaml.safe_load(value)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platewise", description=__doc__)
    parser.add_argument(
        "job",
        nargs="?",
        choices=job_names,
        metavar="JOB",
        help="the job to run; leave out to list them",
    )
    parser.add_argument(
        "--config", type=Path, help="a YAML or JSON file of settings on this machine"
    )
    parser.add_argument(
        "--data-dir", help="the folder of input tables, in place of the configured one"
    )
    parser.add_argument(
        "--output-dir", help="the folder for all output, in place of the configured one"
    )
    parser.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="print N rows of the result (default 20)",
    )
    parser.add_argument(
        "--save",
        action="store_true",
        help="store the whole result as the table results/JOB",
    )
    return parser


def _resolve_config(args: argparse.Namespace) -> JobConfig:
    settings = (
        yaml.safe_load(args.config.read_text(encoding="utf-8")) if args.config else None
    )
    config = JobConfig.from_mapping(settings or {})
    return replace(
        config,
        data_dir=args.data_dir or config.data_dir,
        output_dir=args.output_dir or config.output_dir,
    )


def main(
    argv: Sequence[str] | None = None,
    available: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    available = available or discover_jobs()
    parser = _build_parser(list(available))
    args = parser.parse_args(argv)
    if args.job is None:
        print(_format_job_list(available))
        return

    job = available[args.job]
    config = _resolve_config(args)
    parameters = dict(args.set)
    try:
        inspect.signature(job).bind(None, config, **parameters)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    if args.save and config.output_dir is None:
        parser.error("--save needs an output folder")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("platewise").setLevel(logging.INFO)
    spark = session_builder(f"platewise {args.job}").getOrCreate()
    result = job(spark, config, **parameters)
    if args.save:
        table = Workspace(spark, config).export(f"results/{args.job}").replace(result)
        log.info("the result is in %s", table.path)
        result = table.read()
    if args.show:
        result.show(args.show)
