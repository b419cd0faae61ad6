"""Command-line interface: `python -m cinetally COMMAND` or `spark-submit cinetally/__main__.py COMMAND`."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from cinetally.config import Settings, load_settings
from cinetally.jobs import BATCH_JOBS, STREAM_JOBS
from cinetally.periods import Period
from cinetally.plans.dashboard import Dashboard
from cinetally.plans.ingest import publish_events
from cinetally.plans.installation import catch_up, describe, run_setup
from cinetally.registry import DatasetJob, dataset_jobs
from cinetally.serving.database import DatabaseTables
from cinetally.serving.store import ServingStore
from cinetally.session import build_session
from cinetally.sources.dataset import read_history, read_lines
from cinetally.sources.landing import land_events
from cinetally.streaming.runner import await_queries
from cinetally.workspace import temporary_scratch

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cinetally").setLevel(logging.INFO)
    if arguments.command == "list":
        print(
            _format_job_list(
                {"run": dataset_jobs(), "batch": BATCH_JOBS, "stream": STREAM_JOBS}[
                    arguments.kind
                ]
            )
        )
        return 0

    # Validate arguments and settings before starting a Spark session.
    try:
        settings = load_settings(arguments.config) if arguments.config else None
        if arguments.command == "run":
            arguments.options = _parse_job_options(
                dataset_jobs()[arguments.job], arguments.options
            )
        if (
            arguments.command == "dashboard"
            and arguments.from_database
            and not settings.database
        ):
            raise ValueError("--from-database needs a database in the settings")
    except (OSError, ValueError) as error:
        parser.error(str(error))
    spark = build_session(
        f"cinetally {arguments.command}", settings.spark_options() if settings else None
    )
    with temporary_scratch(spark):
        result = arguments.action(spark, settings, arguments)
        if result is not None and arguments.output:
            result.write.parquet(arguments.output)
        elif result is not None:
            result.show(arguments.rows, truncate=100)
    return 0


def _setup(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Create the serving tables and the landing folder if they do not exist."""
    return describe(run_setup(spark, settings, _read_delivered_lines(spark, arguments)))


def _batch(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    """Run batch jobs. The default job overwrites the four batch tables."""
    for name in arguments.jobs or ["statistics"]:
        BATCH_JOBS[name](spark, settings)


def _stream(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    """Run streaming jobs until interrupted. The default job maintains the four window tables."""
    if arguments.drain:
        settings = replace(settings, stream=replace(settings.stream, drain=True))
    handlers = {
        signum: signal.signal(signum, signal.default_int_handler)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    queries = []
    try:
        for name in arguments.jobs or ["windows"]:
            queries.append(STREAM_JOBS[name](spark, settings))
        logger.info("running %s", ", ".join(query.name for query in queries))
        await_queries(*queries)
    except KeyboardInterrupt:
        logger.info("interrupted; the next start goes on from the saved progress")
    finally:
        for query in queries:
            query.stop()
        for signum, handler in handlers.items():
            signal.signal(signum, handler)


def _catch_up(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Run setup and the batch job, then stream the topic's backlog."""
    return describe(catch_up(spark, settings, _read_delivered_lines(spark, arguments)))


def _dashboard(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Query the serving tables for every dashboard panel."""
    tables = (
        DatabaseTables(spark, settings.database)
        if arguments.from_database
        else ServingStore(spark, settings)
    )
    return Dashboard(tables, arguments.as_of).refresh().orderBy("panel", "place")


def _sql(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> DataFrame:
    """Run a SQL query against the eight serving tables."""
    return ServingStore(spark, settings).sql(arguments.statement)


def _land(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    """Write a dataset's event history to the landing folder."""
    land_events(read_history(spark, arguments.data_dir), settings.landing_folder)


def _publish(
    spark: SparkSession, settings: Settings, arguments: argparse.Namespace
) -> None:
    """Publish a dataset's event history to the topic."""
    publish_events(read_history(spark, arguments.data_dir), settings)


def _run(
    spark: SparkSession, settings: Settings | None, arguments: argparse.Namespace
) -> DataFrame:
    """Run a job on a recorded dataset. Use `list` to see the available jobs."""
    return dataset_jobs()[arguments.job](spark, arguments.data_dir, **arguments.options)


def _read_delivered_lines(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame | None:
    return read_lines(spark, arguments.deliver) if arguments.deliver else None


def _format_job_list(jobs: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name:28}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cinetally", description="Analytics for movie viewing events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, has_result: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--config",
            required=action is not _run,
            help="the installation's TOML settings",
        )
        if has_result:
            subparser.add_argument(
                "--output",
                help="write the result to this new Parquet folder instead of showing it",
            )
            subparser.add_argument(
                "--rows", type=int, default=200, help="how many rows to show"
            )
        return subparser

    for name, action in (("setup", _setup), ("catch-up", _catch_up)):
        add_command(name, action, has_result=True).add_argument(
            "--deliver", metavar="DATA_DIR", help="land its files"
        )
    add_command("batch", _batch).add_argument("jobs", nargs="*", choices=BATCH_JOBS)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("jobs", nargs="*", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--drain",
        action="store_true",
        help="stop once the topic has been read to its end",
    )
    dashboard_parser = add_command("dashboard", _dashboard, has_result=True)
    dashboard_parser.add_argument("--as-of", type=instant, help="default: now")
    dashboard_parser.add_argument(
        "--from-database",
        action="store_true",
        help="read the copies in the SQL database",
    )
    add_command("sql", _sql, has_result=True).add_argument("statement")
    add_command("land", _land).add_argument("data_dir")
    add_command("publish", _publish).add_argument("data_dir")
    list_parser = subparsers.add_parser(
        "list", help="Explain the jobs that `run`, `batch` or `stream` accepts."
    )
    list_parser.add_argument(
        "kind", nargs="?", choices=("run", "batch", "stream"), default="run"
    )
    run_parser = add_command("run", _run, has_result=True)
    run_parser.add_argument("job", choices=dataset_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="such as period=2025-03-03..2025-03-30",
    )
    return parser


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def period(text: str) -> Period:
    """Parse a `FIRST..LAST` date range or a single date."""
    first, _, last = text.partition("..")
    return Period(date.fromisoformat(first), date.fromisoformat(last or first))


def _parse_job_options(
    job: DatasetJob, assignments: Sequence[str]
) -> dict[str, object]:
    parsers = {datetime: instant, date: date.fromisoformat, Period: period}
    option_parsers = {
        name: parsers[hint]
        for name, hint in inspect.get_annotations(job).items()
        if hint in parsers
    }
    options = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in option_parsers:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has: {', '.join(option_parsers) or 'none'}"
            )
        options[name] = option_parsers[name](text)
    return options
