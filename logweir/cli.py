"""Access-log ETL and analytics on Spark."""

import argparse
import importlib
import logging
import sys
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.etl import ROUTES, EtlJob, get_route_backend
from logweir.jobs.expiry import RETAINED_DATES, TrafficArchive, expire_records
from logweir.jobs.progress import Progress, ProgressLines
from logweir.jobs.resumable_load import ResumableLoad, Waves
from logweir.operators import run_audit, run_display, run_history
from logweir.operators.batches import DEFAULT_BATCH_SIZE, AdaptiveBatches, batching_for
from logweir.report_kinds import select_reports
from logweir.schemas import RUN_TABLE_SCHEMAS
from logweir.session import build_session
from logweir.sources.csv_export import CsvExport
from logweir.sources.database import JdbcDatabase, publish_runs
from logweir.sources.log_input import ListedFiles
from logweir.sources.tables import read_run_tables
from logweir.storage.files import SharedPath
from logweir.storage.scratch import scratch_scope
from logweir.storage.warehouse import Warehouse
from logweir.streaming import ingest, reports, sessions
from logweir.streaming.inbox import Inbox

STREAM_JOBS = {
    "ingest": ingest.LineIngest,
    "watch": ingest.FileIngest,
    "distinct-records": ingest.DistinctRecords,
    "daily-traffic": reports.DailyTraffic,
    "top-resources": reports.TopResources,
    "hourly-errors": reports.HourlyErrors,
    "error-alerts": reports.ErrorAlerts,
    "sessions": sessions.VisitorSessions,
}

Options = argparse.Namespace


class CheckFailed(Exception):
    """A command did its work and found something wrong."""


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Runs one command and returns the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logweir").setLevel(options.log_level)
    try:
        with scratch_scope():
            options.command(spark or build_session(), options)
    except (CheckFailed, FileNotFoundError, LookupError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: Options) -> None:
    """Run reports over plain and gzip log files and save the run; repeat it with its id to resume."""
    if options.report_only:
        backend = options.backend or (
            options.route and get_route_backend(options.route)
        )
        return _report(spark, Options(**{**vars(options), "backend": backend}))
    if not options.files:
        raise ValueError("name at least one log file")
    if options.max_batch_bytes:
        batching = AdaptiveBatches(options.max_batch_bytes, options.batch_size)
    else:
        batching = batching_for(options.batch_size)
    chosen = select_reports(options.query)
    run_id = options.run_id or str(uuid.uuid4())
    waves, progress = _build_load_settings(options)
    job = EtlJob(
        _warehouse(spark, options),
        options.route or "stored",
        batching,
        chosen,
        options.keep,
        waves,
        progress,
    )
    if options.progress:
        print(f"if this run stops, resume it with --run-id {run_id}", file=sys.stderr)
    summary = job.run_files(options.files, run_id)
    for name, value in vars(summary).items():
        print(f"{name}: {value}")
    if options.report:
        _report(spark, Options(**{**vars(options), "run_id": run_id, "backend": None}))


def _load(spark: SparkSession, options: Options) -> None:
    """Replace the record store with the records of log files; repeat the command to resume."""
    files = ListedFiles(spark, options.files)
    batching = batching_for(options.batch_size)
    ResumableLoad(
        _warehouse(spark, options),
        options.run_id,
        files,
        batching,
        *_build_load_settings(options),
    ).run()


def _expire(spark: SparkSession, options: Options) -> None:
    """Archive the daily totals of old dates, drop their records, and list the folders that are no longer read."""
    warehouse = _warehouse(spark, options)
    expire_records(
        warehouse.record_store(), TrafficArchive(warehouse.archive), options.keep_dates
    )
    _list_superseded(warehouse)


def _report(spark: SparkSession, options: Options) -> None:
    """Show one run: by its id, or the newest of a back end or of all."""
    tables = _read_run_tables(spark, options)
    sections = run_display.build_run_report(tables, options.run_id, options.backend)
    for title, rows in sections.items():
        print(title)
        shown = rows if title == "Run" else rows.drop("id", "run_id")
        _show(shown, options.rows, vertical="position" not in rows.columns)
    if options.csv:
        _write_csv(spark, options.csv, {**tables, "etl_runs": sections["Run"]})


def _runs(spark: SparkSession, options: Options) -> None:
    """List the runs, newest first."""
    runs = run_history.find_runs(
        _read_run_tables(spark, options)["etl_runs"], options.run_id, options.backend
    )
    run_history.list_runs(runs).show(options.rows, truncate=False)


def _compare(spark: SparkSession, options: Options) -> None:
    """Put the newest runs of some back ends side by side."""
    runs = _read_run_tables(spark, options)["etl_runs"]
    _show(
        run_history.compare_latest_runs(runs, options.backends), len(options.backends)
    )


def _export(spark: SparkSession, options: Options) -> None:
    """Export the reports of all finished runs as CSV."""
    _write_csv(spark, options.folder, _read_run_tables(spark, options))


def _publish(spark: SparkSession, options: Options) -> None:
    """Copy the finished runs that it lacks into a relational database."""
    for table, count in publish_runs(
        _read_run_tables(spark, options), JdbcDatabase(spark, options.jdbc_url)
    ).items():
        print(f"{table}: {count} rows inserted")


def _init(spark: SparkSession, options: Options) -> None:
    """Create the run tables that are absent, and optionally import earlier runs."""
    store = _warehouse(spark, options).results
    outcomes = store.create()
    for table, outcome in outcomes.items():
        print(f"{table}: {outcome}")
    if "failed" in outcomes.values():
        raise CheckFailed("some tables could not be created")
    if options.history:
        store.import_history(read_run_tables(spark, options.history), options.history)


def _validate(spark: SparkSession, options: Options) -> None:
    """Fail unless all run tables exist with all their columns."""
    _require_passed(_warehouse(spark, options).results.validate())


def _audit(spark: SparkSession, options: Options) -> None:
    """Fail if the run tables hold nulls, repeated keys, rows of unknown runs or wrong tags."""
    _require_passed(run_audit.audit_constraints(_read_run_tables(spark, options)))


def _delete(spark: SparkSession, options: Options) -> None:
    """Delete runs with all their rows, and list the folders that are no longer read."""
    store = _warehouse(spark, options).results
    if options.all:
        store.truncate()
    elif options.run_id is not None:
        store.delete_run(options.run_id)
    else:
        store.delete_runs_older_than(options.older_than)
    _list_superseded(_warehouse(spark, options))


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge the small files of the run tables, and list the folders that are no longer read."""
    warehouse = _warehouse(spark, options)
    warehouse.results.compact()
    _list_superseded(warehouse)


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a result current from the files that arrive in a folder."""
    job = STREAM_JOBS[options.job](
        _warehouse(spark, options).path / "streams" / options.job
    )
    inbox = Inbox(
        SharedPath(spark, options.inbox), options.log_files, options.max_files
    )
    if options.once:
        job.catch_up(inbox)
        job.result().show(options.rows, truncate=False)
    else:
        job.follow(inbox, options.every)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query, such as traffic.daily_traffic, over a folder of Parquet tables."""
    module, _, name = options.name.partition(".")
    try:
        query = getattr(importlib.import_module(f"logweir.plans.{module}"), name)
    except (ModuleNotFoundError, AttributeError):
        raise LookupError(f"there is no query {options.name}") from None
    rows = query(spark, options.data_dir)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse.at(spark, options.warehouse)


def _read_run_tables(spark: SparkSession, options: Options) -> dict[str, DataFrame]:
    return _warehouse(spark, options).results.read_all()


def _build_load_settings(options: Options) -> tuple[Waves, Progress]:
    return Waves(options.wave_lines), (
        ProgressLines(options.progress_every) if options.progress else Progress()
    )


def _show(rows: DataFrame, most: int, vertical: bool = False) -> None:
    if rows.isEmpty():
        print("(no rows)\n")
    else:
        rows.show(most, truncate=False, vertical=vertical)


def _list_superseded(warehouse: Warehouse) -> None:
    for table in (
        *warehouse.results.every_table(),
        warehouse.record_store(),
        TrafficArchive(warehouse.archive).table,
    ):
        for folder in table.superseded():
            print(f"superseded: {folder}")


def _require_passed(checks: DataFrame) -> None:
    _show(checks, len(RUN_TABLE_SCHEMAS))
    failed = [row.table_name for row in checks.where("not passed").collect()]
    if failed:
        raise CheckFailed(f"these tables did not pass: {', '.join(failed)}")


def _write_csv(spark: SparkSession, folder: str, tables: run_history.RunTables) -> None:
    export = CsvExport(SharedPath(spark, folder))
    for report, count in export.write(tables).items():
        print(f"{count} rows in {export.folders[report].path}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logweir", description=__doc__)
    parser.add_argument(
        "--log-level", default="WARNING", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(command=action, run_id=None, backend=None)
        if needs_warehouse:
            added.add_argument(
                "--warehouse",
                "-w",
                required=True,
                help="the folder that holds all tables",
            )
        return added

    run, load, report, runs = map(command, (_run, _load, _report, _runs))
    run.add_argument(
        "files", nargs="*", help="log files, in the order in which they count"
    )
    run.add_argument(
        "--route",
        choices=ROUTES,
        help="stored by default; with --report-only, whose run to show",
    )
    run.add_argument(
        "--batch-size",
        "-b",
        type=int,
        default=DEFAULT_BATCH_SIZE,
        help="0 or -1: one per file",
    )
    run.add_argument(
        "--max-batch-bytes", type=int, help="also end a batch at this estimated size"
    )
    run.add_argument(
        "--query",
        "-q",
        action="append",
        default=[],
        help="q1, q2, q3 or all; may be repeated",
    )
    run.add_argument(
        "--keep-store",
        dest="keep",
        action="store_true",
        help="keep the store or staged files",
    )
    run.add_argument(
        "--report", action="store_true", help="show the run's report afterwards"
    )
    run.add_argument(
        "--report-only", action="store_true", help="only show the newest run's report"
    )
    load.add_argument("files", nargs="+")
    load.add_argument(
        "--run-id", required=True, help="the name under which the load can be resumed"
    )
    load.add_argument("--batch-size", "-b", type=int, default=DEFAULT_BATCH_SIZE)
    for loading in (run, load):
        loading.add_argument(
            "--wave-lines", type=int, help="save progress about every so many lines"
        )
        loading.add_argument(
            "--progress-every", type=int, default=10, metavar="BATCHES"
        )
        loading.add_argument(
            "--no-progress",
            dest="progress",
            action="store_false",
            help="show no progress",
        )
    for reporting in (run, report):
        reporting.add_argument(
            "--csv", metavar="FOLDER", help="also export the report that is shown"
        )
        reporting.add_argument(
            "--rows",
            type=int,
            default=10_000,
            help="the most rows to print of each report",
        )
    for choosing in (run, report, runs):
        choosing.add_argument("--run-id")
        choosing.add_argument("--backend")

    command(_compare).add_argument("backends", nargs="+")
    command(_export).add_argument("folder")
    command(_publish).add_argument("jdbc_url")
    command(_init).add_argument(
        "--history", metavar="FOLDER", help="Parquet run tables to import"
    )
    command(_validate)
    command(_audit)
    command(_compact)
    command(_expire).add_argument(
        "--keep-dates", type=int, default=RETAINED_DATES, help="how many dates stay"
    )
    doomed = command(_delete).add_mutually_exclusive_group(required=True)
    doomed.add_argument("--run-id")
    doomed.add_argument(
        "--older-than",
        type=int,
        metavar="DAYS",
        help="counted back from the newest run",
    )
    doomed.add_argument("--all", action="store_true")

    stream = command(_stream)
    query = command(_query, needs_warehouse=False)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("inbox")
    stream.add_argument(
        "--log-files", action="store_true", help="the inbox gets log files, not Parquet"
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to take in at a time"
    )
    stream.add_argument(
        "--every",
        type=float,
        default=60,
        metavar="SECONDS",
        help="how often to look for new files",
    )
    stream.add_argument(
        "--once", action="store_true", help="take in what has arrived, then stop"
    )
    query.add_argument("name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows as Parquet to this new folder",
    )
    for listing in (runs, stream, query):
        listing.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
    return parser
