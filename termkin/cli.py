"""Command-line interface: `python -m termkin <job> [options]`.

Each job is a function in this package. Its parameters become the job's options and its docstring
becomes the help text.
"""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType

from pyspark.sql import DataFrame

from termkin.models import (
    category,
    clusters,
    hybrid,
    latent,
    propensity,
    rating,
    semantic,
    topics,
)
from termkin.plans import (
    book_lists,
    catalog,
    customers,
    diagnostics,
    documents,
    ingest,
    jobs,
    offers,
    readers,
    stages,
    title_graph,
    updates,
    vendors,
)
from termkin.session import build_session
from termkin.sources.store import Store
from termkin.streaming import books, orders

_JOB_MODULES = (
    *(jobs, ingest, updates, catalog, book_lists, title_graph, readers, documents),
    *(offers, vendors, customers, diagnostics, books, orders),
    *(category, clusters, hybrid, latent, propensity, rating, semantic, topics, stages),
)

_MAX_DISPLAY_CHARS = 200


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` that take a `spark` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="termkin", description="Run a job on Spark.")
    parser.add_argument(
        "--master", help="such as local[8]; by default spark-submit decides"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="<job>")
    for name, function in discover_jobs(modules).items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        hints = typing.get_type_hints(function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name not in ("spark", "output"):
                _add_option(subparser, parameter, hints[parameter.name])
        subparser.add_argument("--output", help="the folder to publish the result in")
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run a job, publish its result if an output is given, and print a preview and the path."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    n_preview_rows = options.pop("show")
    spark = build_session(options.pop("master"))
    output = options.pop("output")
    if "output" in inspect.signature(job).parameters:
        result = job(spark, output=output, **options)
    else:
        result = job(spark, **options)
        if output:
            result = Store(spark, output).publish(result)
    if n_preview_rows:
        result.show(n_preview_rows, truncate=_MAX_DISPLAY_CHARS)
    if output and Store(spark, output).versions():
        print(f"Published in {Store(spark, output).current()}")


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    if isinstance(hint, UnionType):
        hint = next(
            member for member in typing.get_args(hint) if member is not NoneType
        )
    if hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_args(hint):
        kwargs = {"type": typing.get_args(hint)[0], "nargs": "+"}
    else:
        kwargs = {"type": hint}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(default=parameter.default, help="default: %(default)s")
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
