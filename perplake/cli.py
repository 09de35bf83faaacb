"""Command-line interface. See `python -m perplake --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from perplake.catalog import DESTINATIONS, discover_batch_jobs, discover_stream_jobs
from perplake.ingest.entities import find_entity
from perplake.ingest.sync import sync_entity
from perplake.ingest.warehouse import register_stored_tables, create_reporting_session
from perplake.plans.accounts.adhoc import query_feeds
from perplake.session import build_session
from perplake.streaming.ingest import run_warehouse_streams
from perplake.streaming.supervision import StreamSupervisor

ENTITY_HELP = "a built-in table, such as trades or balances, or a JSON file that configures another"
PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
}


def _add_command(
    subparsers: Any, name: str, target: Callable, handler: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand with `target`'s docstring as its help and an option for each parameter of a supported type.

    Output locations are always required: without one, a job writes to scratch storage and its output would be lost.
    """
    description = inspect.getdoc(target) or ""
    parser = subparsers.add_parser(
        name,
        help=description.split("\n")[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(run=handler, target=target)
    for parameter in inspect.signature(target).parameters.values():
        flag, annotation = f"--{parameter.name.replace('_', '-')}", parameter.annotation
        value_type = next(
            (type_arg for type_arg in get_args(annotation) if type_arg is not NoneType),
            annotation,
        )
        if annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif value_type in PARSERS and (
            parameter.default is parameter.empty or parameter.name in DESTINATIONS
        ):
            parser.add_argument(flag, type=PARSERS[value_type], required=True)
        elif value_type in PARSERS:
            nargs = "+" if get_origin(annotation) is Sequence else None
            parser.add_argument(
                flag,
                type=PARSERS[value_type],
                nargs=nargs,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def _call_target(spark: SparkSession, options: argparse.Namespace) -> Any:
    parameters = inspect.signature(options.target).parameters
    return options.target(
        spark,
        **{name: value for name, value in vars(options).items() if name in parameters},
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        metavar="URI",
        help="write the whole result to this new folder as Parquet",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print if the result is not saved",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    parser.add_argument("--max-files-per-batch", type=int)
    parser.add_argument(
        "--restarts",
        type=int,
        default=0,
        help="how often in a row a failed stream is started again",
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    session = (
        create_reporting_session(spark, options.from_warehouse)
        if options.from_warehouse
        else spark
    )
    _output_result(_call_target(session, options), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    supervisor = StreamSupervisor(
        spark,
        {options.target.__name__: _call_target(spark, options)},
        restarts=options.restarts,
    )
    supervisor.run(options.data_dir, options.every, options.max_files_per_batch)


def _sync(spark: SparkSession, options: argparse.Namespace) -> None:
    entity = find_entity(options.entity)
    raw_df = entity.source.raw(spark, options.data_dir)
    sync_entity(
        entity,
        raw_df,
        options.warehouse,
        backfill=options.backfill,
        strict=options.strict,
        overlap=options.overlap,
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    entities = [find_entity(name) for name in options.entities]
    trigger_args = (options.every, options.max_files_per_batch)
    run_warehouse_streams(
        spark,
        options.data_dir,
        options.warehouse,
        entities,
        *trigger_args,
        restarts=options.restarts,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.warehouse:
        register_stored_tables(spark, options.warehouse)
        _output_result(spark.sql(options.query), options)
    else:
        _output_result(query_feeds(spark, options.data_dir, options.query), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="perplake", description="Load and analyse perpetual-futures exchange data."
    )
    subparsers = parser.add_subparsers(required=True)

    batch_subparsers = subparsers.add_parser(
        "run", help="run a batch job"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_batch_jobs().items()):
        job_parser = _add_command(batch_subparsers, name, job, _run)
        job_parser.add_argument(
            "--from-warehouse",
            metavar="URI",
            help="read the tables stored here, not their feeds",
        )
        _add_result_options(job_parser)

    stream_subparsers = subparsers.add_parser(
        "stream", help="run a streaming job"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_stream_jobs().items()):
        _add_stream_options(_add_command(stream_subparsers, name, job, _stream))

    follow_parser = subparsers.add_parser(
        "follow", help="keep entity tables current from the files that arrive"
    )
    follow_parser.add_argument(
        "entities", nargs="+", metavar="entity", help=ENTITY_HELP
    )
    follow_parser.add_argument("--warehouse", required=True)
    _add_stream_options(follow_parser)
    follow_parser.set_defaults(run=_follow)

    sync_parser = subparsers.add_parser(
        "sync", help="refresh or backfill one entity table"
    )
    sync_parser.add_argument("entity", help=ENTITY_HELP)
    sync_parser.add_argument("--data-dir", required=True)
    sync_parser.add_argument("--warehouse", required=True)
    sync_parser.add_argument(
        "--backfill",
        action="store_true",
        help="replace the table instead of refreshing it",
    )
    sync_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail, and keep the old table, if any value is bad",
    )
    sync_parser.add_argument(
        "--overlap",
        type=int,
        default=0,
        help="seconds before the cursor to read again, for late rows",
    )
    sync_parser.set_defaults(run=_sync)

    sql_parser = subparsers.add_parser("sql", help="ask a question of the typed tables")
    sql_parser.add_argument("query")
    source_group = sql_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data-dir", help="decode the raw feeds in this folder")
    source_group.add_argument(
        "--warehouse", help="read the stored tables in this folder"
    )
    _add_result_options(sql_parser)
    sql_parser.set_defaults(run=_sql)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("perplake").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)
