"""The command line: `python -m quayhouse <command>`.

The status is 0 on success, 1 if a check has findings or an input is missing, and 2 for a wrong call.
"""

import argparse
import datetime
import inspect
import sys
import textwrap
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse import catalog, filesystem
from quayhouse.functions.dates import CALENDAR_END, CALENDAR_START
from quayhouse.functions.file_names import FAMILY_PREFIXES
from quayhouse.model import tables
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.plans import outcomes
from quayhouse.plans.bulk import prepare_bulk_load
from quayhouse.plans.file_counts import table_counts_by_file
from quayhouse.plans.load import prepare
from quayhouse.plans.ranges import ResumableLoad, require_folder
from quayhouse.profiling.structure import infer_structure, write_schemas
from quayhouse.quality import integrity, validation
from quayhouse.quality.repair import repair_tables
from quayhouse.quality.schema_sets import MissingSchemaError, read_schema
from quayhouse.session import build_session
from quayhouse.sources.folders import FolderInbox
from quayhouse.sources.inbox import Inbox, Selection, TableInbox
from quayhouse.streaming import balances, feed, loading, matching, progress, runner
from quayhouse.warehouse import export, setup
from quayhouse.warehouse.calendar import populate_calendar
from quayhouse.warehouse.store import Warehouse, open_tables

STREAMS = {
    "load": loading.LOAD_JOB,
    "deliveries": feed.DELIVERY_LOG_JOB,
    "hours": feed.HOURLY_FILES_JOB,
    "progress": progress.SHIPMENT_STATUS_JOB,
    "balances": balances.BALANCES_JOB,
    "matches": matching.MATCHES,
}

# What the monitors write. These can be queried like the tables of the star.
MONITOR_TABLES = (
    feed.DELIVERY_LOG,
    feed.HOURLY_FILES,
    progress.SHIPMENT_STATUS,
    balances.OPEN_BALANCES,
    matching.INVOICE_MATCHES,
)

_MONITOR_STATE_TABLES = (
    feed.DELIVERED_CONTENTS,
    balances.OPEN_AMOUNTS,
    matching.JOB_ARRIVALS,
)
COMPACTABLE_TABLES = tables.TABLES_BY_NAME | {
    table.name: table for table in (*MONITOR_TABLES, *_MONITOR_STATE_TABLES)
}


def _open_inbox(spark: SparkSession, location: str) -> Inbox:
    if not filesystem.exists(spark, location):
        raise FileNotFoundError(f"No inbox at {location}")
    return (
        TableInbox(spark, location)
        if location.rstrip("/").endswith(".parquet")
        else FolderInbox(spark, location)
    )


def _write_tsv(rows: DataFrame, folder: str | None = None) -> None:
    """Write tab-separated text to a folder, or print it one partition at a time."""
    if folder:
        export.write_tsv(rows, folder)
    else:
        for row in export.to_tsv_lines(rows).toLocalIterator():
            print(row.line)


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the 44 tables and the calendar."""
    take_over = open_tables(spark, args.take_over) if args.take_over else None
    setup.initialize(
        Warehouse(spark, args.warehouse), take_over, args.calendar, args.reset
    )


def calendar(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add missing days to the calendar."""
    populate_calendar(
        Warehouse(spark, args.warehouse), args.start, args.end, args.replace
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one day folder or an inclusive range of them."""
    if bool(args.day) == bool(args.first_day or args.last_day):
        raise ValueError("Give either --day or both --from and --to")
    selection = Selection(
        args.day or args.first_day, args.day or args.last_day, args.only, args.limit
    )
    warehouse = Warehouse(spark, args.warehouse)
    inbox = _open_inbox(spark, args.inbox)
    started = datetime.datetime.now()
    if args.day:
        require_folder(inbox, args.day)
    if args.days_per_commit:
        runs = ResumableLoad(warehouse, inbox, selection).steps(args.days_per_commit)
    else:
        runs = [prepare(warehouse, inbox.files(selection))]
    files = documents = 0
    for run in runs:
        summary = outcomes.write_change_summary(run) if args.summary else None
        run.commit()
        files = files + run.notes["last_run"]["files"]
        documents = documents + run.notes["last_run"]["documents"]
        if args.verbose:
            _write_tsv(
                table_counts_by_file(run).orderBy(*LOAD_ORDER, "table_name"),
                args.out and f"{args.out}/{run.name}",
            )
        if summary is not None:
            _write_tsv(summary)
    ended = datetime.datetime.now()
    print(
        f"Started {started:%F %T}, ended {ended:%F %T}, took {(ended - started).total_seconds():.1f} s"
    )
    print(
        f"Processed {files} files: {documents} loaded, {files - documents} quarantined"
    )


def bulk_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare an insert-only load of all invoice headers, and with --apply commit it."""
    run = prepare_bulk_load(
        Warehouse(spark, args.warehouse),
        _open_inbox(spark, args.inbox).files(Selection(family="AR")),
    )
    _write_tsv(
        run.written(tables.BULK_FILES).groupBy("action").count().orderBy("action")
    )
    if args.apply:
        run.commit()
    print(
        f"{'Applied' if args.apply else 'Not applied'}. Each file is listed in {run.folder_of(tables.BULK_FILES)}"
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in the files that land in a folder, resuming from a checkpoint."""
    job = STREAMS[args.job]
    warehouse = Warehouse(spark, args.warehouse)
    if args.xml:
        inbox = FolderInbox(spark, args.landing)
        runner.follow_folders(
            job, inbox, warehouse, args.checkpoint, args.files_per_batch, args.every
        )
    else:
        files = runner.read_landing(spark, args.landing, args.files_per_batch)
        runner.start(
            job, files, warehouse, args.checkpoint, args.every
        ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the tables and give the answer as tab-separated text."""
    _write_tsv(
        export.run_sql(open_tables(spark, args.warehouse), args.sql, MONITOR_TABLES),
        args.out,
    )


def _parse_job_settings(job: Callable, settings: Sequence[str]) -> dict:
    """Keyword arguments from NAME=VALUE texts, each of the type of its parameter's default."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        each.name: each.default for each in parameters if each.default is not each.empty
    }
    chosen = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has {sorted(defaults) or 'none'}"
            )
        is_date = isinstance(defaults[name], datetime.date)
        chosen[name] = (
            datetime.date.fromisoformat(value)
            if is_date
            else type(defaults[name])(value)
        )
    return chosen


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job and give its report as tab-separated text."""
    job = catalog.JOBS[args.name]
    _write_tsv(job(spark, args.data, **_parse_job_settings(job, args.set)), args.out)


def jobs(args: argparse.Namespace) -> None:
    """List the ready-made jobs and what each is for."""
    for name, job in catalog.JOBS.items():
        print(name, textwrap.indent(inspect.getdoc(job), "    "), "", sep="\n")


def describe(args: argparse.Namespace) -> None:
    """Print the data dictionary: every column, its type, what it refers to and the elements that feed it."""
    print("table", "column", "type", "refers_to", "elements", sep="\t")
    for entry in catalog.iter_data_dictionary():
        print(*entry, sep="\t")


def audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check unique keys, parents, required values and foreign keys of all tables."""
    findings = sorted(
        integrity.audit(open_tables(spark, args.warehouse)).fillna("").collect()
    )
    for finding in findings:
        print(*finding, sep="\t")
    return 1 if findings else 0


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the rows without a parent or repeated, and clear the keys that find nothing."""
    changes = repair_tables(Warehouse(spark, args.warehouse))
    _write_tsv(
        changes.groupBy("table_name", "reason").count().orderBy("table_name", "reason")
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite changed tables as one folder each, and list the folders that are no longer used."""
    warehouse = Warehouse(spark, args.warehouse)
    setup.compact(
        warehouse,
        [COMPACTABLE_TABLES[name] for name in args.table]
        or (*tables.STAR_TABLES, *MONITOR_TABLES),
    )
    print(*setup.list_unreferenced_folders(warehouse), sep="\n")


def validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate the XML files with a name prefix, in any folder, against a schema and the files it includes."""
    schemas = {args.prefix: read_schema(spark, args.schema)}
    name = F.col("file_name")
    files = (
        _open_inbox(spark, args.inbox)
        .files()
        .where(name.startswith(args.prefix) & name.endswith(".xml"))
    )
    files = files.withColumn("family", F.lit(args.prefix))
    if args.proposed:
        compared = validation.compare_validation_results(
            files, schemas, {args.prefix: read_schema(spark, args.proposed)}
        )
        _write_tsv(
            compared.where("current_status != proposed_status")
            .drop("family")
            .orderBy(*LOAD_ORDER),
            args.out,
        )
        return 0
    summary = validation.summarize_validation(
        validation.validate_files(files, schemas), with_messages=True
    ).first()
    if summary is None:
        raise FileNotFoundError(f"No {args.prefix}*.xml files in {args.inbox}")
    print(f"{summary.passed} of {summary.total} files passed")
    if summary.first_failures:
        print(
            summary.first_failures
            + (f"\nand {summary.more_failures} more" if summary.more_failures else "")
        )
    return 0 if summary.passed == summary.total else 1


def infer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Infer a strict XML Schema for each family from all its files."""
    inference = infer_structure(_open_inbox(spark, args.inbox).files())
    write_schemas(inference, args.out)
    for family, counts in sorted(inference.families.items()):
        print(
            f"{family}: {counts['files_read']} files read, {counts['files_skipped']} skipped"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if not the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    places = {
        "warehouse": "folder of the warehouse",
        "inbox": "root of the day folders, or an inbox table *.parquet",
        "data": "a data folder or, for a job that needs no inbox, a warehouse",
    }
    iso_date = datetime.date.fromisoformat

    def command(action: Callable, *positionals: str) -> Callable:
        word = action.__name__.replace("_", "-")
        subparser = commands.add_parser(
            word, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name in positionals:
            subparser.add_argument(name, help=places.get(name))
        return subparser.add_argument

    option = command(init, "warehouse")
    option(
        "--take-over",
        metavar="FOLDER",
        help="copy in the <table>.parquet exports of an earlier system",
    )
    option(
        "--reset", action="store_true", help="start again even if the warehouse exists"
    )
    option(
        "--calendar",
        nargs=2,
        type=iso_date,
        metavar="YYYY-MM-DD",
        default=(CALENDAR_START, CALENDAR_END),
    )
    option("--no-calendar", dest="calendar", action="store_const", const=None)

    option = command(calendar, "warehouse")
    option("start", type=iso_date)
    option("end", type=iso_date)
    option("--replace", action="store_true", help="delete the interval first")

    option = command(load, "warehouse", "inbox")
    option("--day", metavar="YYYYMMDD")
    option("--from", dest="first_day", metavar="YYYYMMDD")
    option("--to", dest="last_day", metavar="YYYYMMDD")
    option("--only", choices=FAMILY_PREFIXES, help="load one family")
    option("--limit", type=int, help="at most this many files per day, invoices first")
    option(
        "--days-per-commit",
        type=int,
        help="commit in steps, and resume after the last committed one",
    )
    option(
        "--summary",
        action="store_true",
        help="count and keep the rows added, updated and unchanged",
    )
    option(
        "--verbose",
        action="store_true",
        help="list the rows added and updated per file and table",
    )
    option(
        "--out",
        metavar="FOLDER",
        help="write that list there, in a subfolder per commit, instead of printing it",
    )

    command(bulk_load, "warehouse", "inbox")("--apply", action="store_true")

    option = command(stream, "warehouse", "landing", "checkpoint")
    option("--job", choices=STREAMS, default="load")
    option("--files-per-batch", type=int, default=1000)
    option(
        "--xml",
        action="store_true",
        help="XML files land in day folders, instead of Parquet files of inbox rows",
    )
    option(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for files this often, such as '5 minutes'",
    )

    command(query, "warehouse", "sql")("--out", metavar="FOLDER")

    option = command(run_job, "data")
    option(
        "name",
        choices=catalog.JOBS,
        metavar="name",
        help="one of those that the command `jobs` lists",
    )
    option(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting, such as as_of=2025-08-31",
    )
    option("--out", metavar="FOLDER")

    command(jobs)
    command(describe)
    command(audit, "warehouse")
    command(compact, "warehouse")(
        "--table",
        action="append",
        default=[],
        choices=COMPACTABLE_TABLES,
        metavar="NAME",
    )
    command(repair, "warehouse")
    command(infer, "inbox", "out")

    option = command(validate, "inbox", "schema")
    option("--prefix", default=FAMILY_PREFIXES["AR"])
    option(
        "--proposed",
        metavar="SCHEMA",
        help="list the files whose status would change under this schema",
    )
    option("--out", metavar="FOLDER", help="write that list there")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    if args.action in (jobs, describe):
        return args.action(args) or 0
    try:
        return (
            args.action(
                SparkSession.getActiveSession() or build_session(args.master), args
            )
            or 0
        )
    except FileNotFoundError as missing:
        print(missing, file=sys.stderr)
        return 1
    except (ValueError, MissingSchemaError) as wrong:
        print(wrong, file=sys.stderr)
        return 2
