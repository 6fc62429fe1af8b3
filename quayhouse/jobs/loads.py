"""Warehouse load jobs: daily loads, backfills, trial runs, recovery, reruns and load reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.model import tables
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.joins import union_all
from quayhouse.plans import dimensions, headers, intake, outcomes
from quayhouse.plans.bulk import prepare_bulk_load
from quayhouse.plans.control_totals import write_control_totals
from quayhouse.plans.file_counts import table_counts_by_file
from quayhouse.plans.load import load, prepare
from quayhouse.plans.ranges import ResumableLoad, require_folder
from quayhouse.sources.inbox import Selection, open_inbox
from quayhouse.warehouse import views
from quayhouse.warehouse.setup import create_working_copy
from quayhouse.warehouse.store import Snapshot, Warehouse


def load_day(spark: SparkSession, data_dir: str, day: str = "20250731") -> DataFrame:
    """Run the daily load of one day's folder into every table. Raises an error if the folder is missing.

    Returns one row per invoice or shipment file with its business key and outcome: `added`, `updated`
    or `quarantined`.
    """
    inbox = open_inbox(spark, data_dir)
    require_folder(inbox, day)
    run = load(create_working_copy(spark, data_dir), inbox.files(Selection(day, day)))
    return outcomes.file_outcomes(run).where("family IS NOT NULL").drop("folder")


def load_range(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "20250707",
    last_day: str = "20250812",
) -> DataFrame:
    """Backfill an inclusive date range in a single load, with the same result as loading each day in order.

    Returns one row per day and document family with file counts by outcome. Missing days have zero counts.
    """
    days = Selection(first_day, last_day)
    return outcomes.daily_outcomes(
        load(
            create_working_copy(spark, data_dir),
            open_inbox(spark, data_dir).files(days),
        ),
        days,
    )


def load_with_file_limit(
    spark: SparkSession, data_dir: str, limit: int = 8
) -> DataFrame:
    """Load the first `limit` files of each day, invoices first, to test a change on a small sample.

    Returns one row per selected file with its position in its folder and, for valid documents, its business key.
    """
    selection = Selection(limit=limit)
    run = load(
        create_working_copy(spark, data_dir),
        open_inbox(spark, data_dir).files(selection),
    )
    position_expr = (
        "row_number() OVER (PARTITION BY folder ORDER BY file_name) AS place"
    )
    return outcomes.file_outcomes(run).selectExpr(
        *LOAD_ORDER, "family", position_expr, "business_key"
    )


def bulk_load_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the invoice fact table from all folders, inserting headers for new invoice numbers and updating nothing.

    Returns one row per invoice document, with codes instead of keys, marked as `inserted` or `duplicate`.
    """
    run = prepare_bulk_load(
        create_working_copy(spark, data_dir),
        open_inbox(spark, data_dir).files(Selection(family="AR")),
    )
    run.commit()
    return run.written(tables.BULK_FILES).drop("updated_at")


def summarize_applied_versions(stored: Snapshot) -> DataFrame:
    """Return the applied version count and current fact values for each invoice and shipment that has documents."""
    version_counts = (
        stored.read(tables.DOCUMENTS)
        .groupBy("family", "business_key")
        .agg(F.expr("count(1) AS versions"), F.expr("min(folder) AS first_folder"))
    )
    facts = views.union_headers(stored).selectExpr(
        "if(entity = 'invoice', 'AR', 'CSL') AS family",
        "business_key",
        "folder AS last_folder",
        "file_name AS last_file_name",
        "amount",
    )
    facts = stored.for_join(facts, tables.DOCUMENTS, tables.INVOICES, tables.SHIPMENTS)
    return version_counts.join(facts, ["family", "business_key"])


def resume_stopped_load(
    spark: SparkSession, data_dir: str, stop_after: str = "20250720"
) -> DataFrame:
    """Simulate failure recovery: interrupt a full load between write and commit, then resume it in a new run.

    Returns one row per invoice and shipment that has documents, with the applied version count, the first and last
    version, and its total or weight. The result is the same as for an uninterrupted load.
    """
    inbox = open_inbox(spark, data_dir)
    interrupted_load = ResumableLoad(create_working_copy(spark, data_dir), inbox)
    folders = interrupted_load.pending_folders()
    folders_to_commit = [folder for folder in folders if folder <= stop_after]
    if folders_to_commit:
        interrupted_load.prepare(folders_to_commit).commit()
    if len(folders_to_commit) < len(folders):
        interrupted_load.prepare([folders[len(folders_to_commit)]])

    reopened_warehouse = Warehouse(spark, interrupted_load.warehouse.root)
    ResumableLoad(reopened_warehouse, inbox).finish()
    return summarize_applied_versions(reopened_warehouse.snapshot())


def _count_duplicate_prone_rows(stored: Snapshot) -> DataFrame:
    table_dfs = {
        "invoices": stored.read(tables.INVOICES),
        "shipments": stored.read(tables.SHIPMENTS),
        "sub_shipments": views.join_shipments(
            stored, stored.read(tables.SUB_SHIPMENTS)
        ),
        "shipment_legs": views.join_shipments(
            stored, views.under(stored, tables.TRANSPORT_LEGS, "shipment_key")
        ),
        "additional_references": stored.read(tables.ADDITIONAL_REFERENCES).where(
            "sub_shipment_key IS NULL"
        ),
        "file_log": stored.read(tables.FILE_LOG),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(1) AS rows")
        for name, df in table_dfs.items()
    )


def reload_day(spark: SparkSession, data_dir: str, day: str = "20250731") -> DataFrame:
    """Load the same day twice to show that the load is idempotent and safe for a scheduler to rerun.

    Returns row counts before and after each run for six tables that are prone to duplicates.
    """
    warehouse = create_working_copy(spark, data_dir)
    inbox = open_inbox(spark, data_dir)
    first, second = (
        load(warehouse, inbox.files(Selection(day, day))) for _ in range(2)
    )
    snapshots = {
        "rows_before": first.before,
        "rows_after_first": first.after,
        "rows_after_second": second.after,
    }
    counts = union_all(
        _count_duplicate_prone_rows(snapshot).withColumnRenamed("rows", name)
        for name, snapshot in snapshots.items()
    )
    return counts.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in snapshots)
    )


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the inbox into the keyed tables and summarize actual changes, since many files only repeat existing data.

    Returns added, updated and unchanged row counts per table. The summary is also committed with the load.
    """
    plans = [
        dimensions.CODES,
        dimensions.ORGANIZATIONS,
        dimensions.REGISTRATIONS,
        dimensions.JOBS,
        headers.INVOICES,
        headers.SHIPMENTS,
        intake.FILE_LOG,
    ]
    run = prepare(
        create_working_copy(spark, data_dir), open_inbox(spark, data_dir).files(), plans
    )
    summary = outcomes.write_change_summary(run)
    run.commit()
    return summary


def per_file_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole inbox and report row counts by source file for lineage tracking.

    Returns added and updated row counts for each file and each of the 18 tracked tables, including zero counts.
    """
    return table_counts_by_file(
        load(create_working_copy(spark, data_dir), open_inbox(spark, data_dir).files())
    )


def load_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine mapped amounts, counts, dates and text that do not fit their column type, as every full load does.

    Returns one row per value and violated type, with the value's location, the failed rule and the full raw text.
    """
    run = load(
        create_working_copy(spark, data_dir),
        open_inbox(spark, data_dir).files(),
        [intake.QUARANTINED_VALUES],
    )
    return run.written(tables.QUARANTINED_VALUES).selectExpr(
        "folder",
        "file_name",
        "element_no",
        "field AS path",
        "declared_type",
        "rule AS problem",
        "raw_text",
    )


def load_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and commit control totals with it, for reconciling the written tables against the documents.

    Returns the row count, non-null count and sum of values (or of their lengths) for each mapped fact column.
    """
    run = prepare(
        create_working_copy(spark, data_dir), open_inbox(spark, data_dir).files()
    )
    totals = write_control_totals(run)
    run.commit()
    return totals
