"""CLI: ``python -m roadflow <name> --input FOLDER [--output FOLDER] [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from roadflow.catalog import MODULES, discover_entry_points
from roadflow.session import build_session
from roadflow.sources.results import write_table

SHARED_ARGUMENTS = ("spark", "data_dir", "output_dir")

OPTION_HELP = {
    "count": "how many rows to list",
    "deliveries": "how many deliveries to cut the readings into",
    "depth": "the greatest depth of a tree",
    "every": "keep following the inbox at this interval, such as '1 minute'",
    "hidden": "the number of hidden units",
    "inbox": "folder in which new files arrive; without it, the input table is replayed",
    "model_dir": "output folder of the job that saved the model; without it, one is trained",
    "percentile": "the share of a site's rows that lie at or below its threshold",
    "replicas": "how many copies of the network train side by side between merges",
    "requested": "the features, in order",
    "run": "the number of the run to publish",
    "runs_dir": "folder with a folder per past run; without it, each month stands in for a run",
    "seed": "the seed of the random draw",
    "site": "the site's id; without it, the first site to report",
    "stop_after": "the epoch after which the second training stops",
    "trees": "the number of trees",
}


def _get_option_defaults(function: Callable[..., DataFrame]) -> dict[str, object]:
    """Map a function's parameters to their defaults, excluding ``SHARED_ARGUMENTS``."""
    parameters = inspect.signature(function).parameters
    return {
        name: p.default
        for name, p in parameters.items()
        if name not in SHARED_ARGUMENTS
    }


def _accepts_output_dir(function: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(function).parameters


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query or job, deriving options from its signature."""
    parser = argparse.ArgumentParser(
        prog="roadflow", description="Run a query or job on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, function in discover_entry_points(modules).items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output",
            required=_accepts_output_dir(function),
            help="folder to publish results in",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for option, default in _get_option_defaults(function).items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                type=type(default) if isinstance(default, int | float) else str,
                nargs="+" if isinstance(default, tuple) else None,
                help=OPTION_HELP[option]
                + ("" if default is None else " (default: %(default)s)"),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    """Run the selected query or job from ``modules`` and print the first rows of its result.

    Jobs write their own output. A query's result is written as Parquet if ``--output`` is set.
    """
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadflow").setLevel(logging.INFO)

    function = discover_entry_points(modules)[args.name]
    options = {name: getattr(args, name) for name in _get_option_defaults(function)}
    if _accepts_output_dir(function):
        result = function(build_session(), args.input, args.output, **options)
    else:
        result = function(build_session(), args.input, **options)
        if args.output:
            result = write_table(result, args.output, args.name)
    if args.show:
        result.show(args.show)
