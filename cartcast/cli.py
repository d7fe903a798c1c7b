"""Command-line interface. Run ``python -m cartcast --help`` for usage."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import DataFrame

from cartcast.models.learners import FULL_SIZES, ModelSizes
from cartcast.plans.ingest import ingest_events
from cartcast.plans.monthly import monthly_run
from cartcast.queries import (
    carts,
    customers,
    evaluation,
    events,
    features,
    streams,
    traffic,
    training,
)
from cartcast.schemas import InvalidInput
from cartcast.session import start_session
from cartcast.sources.event_csv import HEADER
from cartcast.sources.tables import write_table
from cartcast.streaming.ingest import read_file_summary, start_ingest

_QUERY_MODULES = (
    events,
    traffic,
    carts,
    customers,
    features,
    training,
    evaluation,
    streams,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries in ``cartcast.queries``, keyed by name."""
    return {
        name: query_fn
        for module in _QUERY_MODULES
        for name, query_fn in vars(module).items()
        if inspect.isfunction(query_fn)
        and query_fn.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    try:
        result_df = options.run(options)
    except (InvalidInput, FileExistsError) as exc:
        raise SystemExit(f"cartcast: {exc}") from exc
    if result_df is not None:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartcast", description="Clickstream analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, reads_csv: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if reads_csv:
            subparser.add_argument(
                "--input", required=True, help="folder of raw event CSV files"
            )
            subparser.add_argument(
                "--output",
                required=True,
                help="folder for everything that the job writes",
            )
            subparser.add_argument(
                "--header",
                default=HEADER,
                help="the files' header line (default: %(default)s)",
            )
        return subparser

    add_command("list", _list)

    query = add_command("query", _query)
    query.add_argument(
        "name",
        choices=available_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )
    query.add_argument("--data", required=True, help="folder of Parquet tables")
    query.add_argument(
        "--output",
        help="folder for the table `result` and whatever else the query writes",
    )

    add_command("ingest", _ingest, reads_csv=True)

    watch = add_command("watch", _watch, reads_csv=True)
    watch.add_argument(
        "--every", help="keep running, and look for files this often, e.g. '1 minute'"
    )

    monthly = add_command("monthly", _monthly, reads_csv=True)
    monthly.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="UTC time for recency",
    )
    monthly.add_argument(
        "--seed",
        type=int,
        default=5,
        help="seed of the split, the folds and the models",
    )
    monthly.add_argument(
        "--folds",
        type=int,
        default=5,
        help="cross-validation folds (default: %(default)s)",
    )
    monthly.add_argument(
        "--full-size",
        action="store_true",
        help="train full-size models instead of quick ones",
    )
    for name, default in asdict(ModelSizes()).items():
        help_text = (
            f"(default: {default}, or {getattr(FULL_SIZES, name)} with --full-size)"
        )
        monthly.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), help=help_text
        )
    return parser


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in available_queries().items():
        print(f"{name:31}{query_fn.__doc__}")


def _query(options: argparse.Namespace) -> DataFrame:
    """Run a built-in query against a directory of tables."""
    query_fn = available_queries()[options.name]
    writes_output = "output_dir" in inspect.signature(query_fn).parameters
    result_df = query_fn(
        start_session(options.name),
        options.data,
        *([options.output] if writes_output else []),
    )
    return (
        write_table(result_df, f"{options.output}/result")
        if options.output
        else result_df
    )


def _ingest(options: argparse.Namespace) -> DataFrame:
    """Load a directory of CSV files into an event table, overwriting the previous load."""
    return ingest_events(
        start_session("ingest"), options.input, options.output, options.header
    )


def _watch(options: argparse.Namespace) -> DataFrame:
    """Incrementally load the CSV files added since the last run."""
    spark = start_session("watch")
    start_ingest(
        spark, options.input, options.output, every=options.every, header=options.header
    ).awaitTermination()
    return read_file_summary(spark, options.output)


def _monthly(options: argparse.Namespace) -> DataFrame:
    """Run the pipeline from CSV ingestion to the ensemble's confusion report, resuming an interrupted run."""
    overrides = {
        name: getattr(options, name)
        for name in asdict(FULL_SIZES)
        if getattr(options, name) is not None
    }
    sizes = replace(FULL_SIZES if options.full_size else ModelSizes(), **overrides)
    settings = (options.as_of, options.seed, options.header, sizes, options.folds)
    return monthly_run(
        start_session("monthly"), options.input, options.output, *settings
    )
