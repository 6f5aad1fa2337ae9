"""Command-line interface. See `python -m lakeferry --help`."""

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.logger import PySparkLogger
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.config import Settings, open_deployment, read_settings
from lakeferry.jobs import replicate
from lakeferry.jobs.drain import drain_backlog
from lakeferry.jobs.initial_load import load_all_history
from lakeferry.jobs.loader import LoadResult
from lakeferry.jobs.repair import repair_mapped_slices
from lakeferry.jobs.rollback import roll_back
from lakeferry.jobs.setup import Start, set_up
from lakeferry.registry import AREAS, get_all_queries, get_area_queries
from lakeferry.session import build_session, get_local_settings
from lakeferry.sinks.outcome_log import log_outcomes
from lakeferry.sources.dataset import Dataset
from lakeferry.streaming.replication import load_on_workflow_run
from lakeferry.streaming.status import StatusTable, watch
from lakeferry.streaming.streams import catch_up, stream_table

log = logging.getLogger(__name__)

EXIT_LOADS_FAILED = 3

Command = Callable[[SparkSession, Settings, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0, or `EXIT_LOADS_FAILED` if it finished but some loads failed."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        return _list_queries()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeferry").setLevel(logging.INFO)
    # An invalid select list is already reported with its load, so suppress Spark's duplicate stack trace.
    PySparkLogger.getLogger("SQLQueryContextLogger").setLevel(logging.CRITICAL)

    settings = read_settings(args.config) if args.config else {}
    spark = build_session(
        (get_local_settings(args.local) if args.local else {})
        | settings.get("spark", {})
    )
    return args.command(spark, settings, args)


def _replicate(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> int:
    """replicate one batch of one source system"""
    deployment = open_deployment(spark, settings)
    report = replicate.replicate_batch(
        deployment, args.source_system, args.batch, args.environment
    )
    return _finish_run(report, settings, args)


def _workflow(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> int:
    """replicate using the source system, batch and environment of a workflow run"""
    runs_df = Dataset(spark, args.tables)["workflow_runs"]
    report = replicate.replicate_workflow_run(
        open_deployment(spark, settings), runs_df, args.run_id
    )
    return _finish_run(report, settings, args)


def _nightly(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> int:
    """replicate one batch of every source system"""
    report = replicate.replicate_all_sources(
        open_deployment(spark, settings), args.batch, args.environment
    )
    return _finish_run(report, settings, args)


def _backlog(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> int:
    """replicate every pending batch"""
    return _finish_run(
        replicate.replicate_backlog(open_deployment(spark, settings), args.environment),
        settings,
        args,
    )


def _drain(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> int:
    """replicate each source's pending batches in order, stopping at the first that remains pending"""
    runs, reports = drain_backlog(open_deployment(spark, settings), args.environment)
    for run in runs:
        if run.blocked:
            log.warning(
                "%s is blocked by %d files of %s",
                run.source_system,
                run.files_left,
                run.batch_id,
            )
    return max([_finish_run(report, settings, args) for report in reports])


def _setup(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> int:
    """create the Parquet journal and targets that do not exist yet, from the tables of a dataset"""
    deployment = open_deployment(spark, settings)
    dataset = Dataset(spark, args.tables)
    set_up(deployment, dataset, args.environment, start=args.start)
    return 0


def _initial_load(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> int:
    """load all published history of every usable mapping"""
    return _exit_code(
        load_all_history(open_deployment(spark, settings), args.environment)
    )


def _rollback(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> int:
    """delete a source's batch from its incremental targets and reset its files to pending"""
    report = roll_back(
        open_deployment(spark, settings),
        args.source_system,
        args.batch,
        args.environment,
    )
    log.info(
        "Reopened %d journal rows; deleted %s",
        report.reopened_rows,
        report.deleted_rows,
    )
    return 0


def _repair(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> int:
    """reload the batches whose target rows differ from the mapped lake rows"""
    log.info(
        "Reloaded %d batches",
        repair_mapped_slices(open_deployment(spark, settings), args.environment),
    )
    return 0


def _follow(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> int:
    """load batches as new workflow runs arrive"""
    runs_df = stream_table(spark, args.tables, "workflow_runs")
    writer = load_on_workflow_run(
        runs_df, open_deployment(spark, settings), args.environment, args.checkpoint
    )
    return _run_stream(writer, args.every)


def _watch(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> int:
    """keep a status table up to date as rows arrive"""
    return _run_stream(
        watch(Dataset(spark, args.tables), args.table, args.output, args.checkpoint),
        args.every,
    )


def _query(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> int:
    """run a built-in query without modifying the input dataset"""
    result_df = get_all_queries()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
    return 0


def _list_queries() -> int:
    for area in AREAS:
        print(f"{area}:")
        for name, query in get_area_queries(area).items():
            print(f"  {name:33}{query.__doc__.splitlines()[0]}")
    return 0


def _run_stream(writer: DataStreamWriter, interval: str | None) -> int:
    if interval:
        writer.trigger(processingTime=interval).start().awaitTermination()
    else:
        catch_up(writer)
    return 0


def _finish_run(
    report: replicate.RunReport, settings: Settings, args: argparse.Namespace
) -> int:
    if "outcome_log" in settings and report.results:
        log_outcomes(
            report.as_load_results(args.run_id, datetime.now()), settings["outcome_log"]
        )
    return _exit_code(report.results)


def _exit_code(results: Sequence[LoadResult]) -> int:
    failed_count = sum(not result.succeeded for result in results)
    log.info("%d loads succeeded, %d failed", len(results) - failed_count, failed_count)
    return EXIT_LOADS_FAILED if failed_count else 0


_OPTION_HELP = {
    "--config": "TOML file that says where control tables, lake and warehouse are",
    "--environment": "selects the warehouse database; exactly 'prod' is production",
    "--source-system": "the source system as the file log names it",
    "--batch": "the batch id",
    "--tables": "folder that holds the dataset's tables as <name>.parquet",
    "--checkpoint": "shared folder in which the stream keeps its progress",
    "--output": "folder of the table to keep",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lakeferry", description="Replicate published lake tables into a warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, config=None)
        for option in required_options:
            subparser.add_argument(option, required=True, help=_OPTION_HELP[option])
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        return subparser

    job_options = ("--config", "--environment")
    replication_parsers = [
        add_command(
            "replicate", _replicate, *job_options, "--source-system", "--batch"
        ),
        add_command("nightly", _nightly, *job_options, "--batch"),
        add_command("backlog", _backlog, *job_options),
        add_command("drain", _drain, *job_options),
    ]
    for subparser in replication_parsers:
        subparser.add_argument(
            "--run-id",
            type=int,
            default=time.time_ns() // 1000,
            help="id for the outcome log; must rise with time",
        )
    add_command("workflow", _workflow, "--config", "--tables").add_argument(
        "--run-id",
        type=int,
        required=True,
        help="the run's id in the table workflow_runs",
    )
    add_command("rollback", _rollback, *job_options, "--source-system", "--batch")
    add_command("repair", _repair, *job_options)
    setup_parser = add_command("setup", _setup, *job_options, "--tables")
    setup_parser.add_argument(
        "--start",
        type=Start,
        choices=Start,
        default=Start.COPY,
        help="copy the dataset's rows (the default) or create empty tables",
    )
    add_command("initial-load", _initial_load, *job_options)
    watch_parser = add_command("watch", _watch, "--tables", "--output", "--checkpoint")
    watch_parser.add_argument("table", type=StatusTable, choices=StatusTable)
    for subparser in (
        watch_parser,
        add_command("follow", _follow, *job_options, "--tables", "--checkpoint"),
    ):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running and look this often: '5 minutes'",
        )
    query_parser = add_command("query", _query, "--tables")
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing the first",
    )
    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=None
    )
    return parser
