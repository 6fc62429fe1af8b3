"""Warehouse initialization, branching and maintenance."""

import datetime
from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from quayhouse import filesystem
from quayhouse.functions.dates import CALENDAR_END, CALENDAR_START
from quayhouse.model import tables
from quayhouse.model.codes import CODE_DIMENSIONS
from quayhouse.scratch import new_scratch_path
from quayhouse.session import run_concurrently
from quayhouse.warehouse.calendar import (
    compute_calendar_changes,
    build_calendar_days,
    populate_calendar,
)
from quayhouse.warehouse.store import (
    Run,
    Snapshot,
    Warehouse,
    cluster_by_lookup_keys,
    open_tables,
)


def initialize(
    warehouse: Warehouse,
    take_over: Snapshot | None = None,
    calendar_range: tuple[datetime.date, datetime.date] | None = (
        CALENDAR_START,
        CALENDAR_END,
    ),
    reset: bool = False,
) -> Snapshot:
    """Create all star schema tables with their declared columns and import the rows of `take_over`, preserving keys.

    Unless `reset` is set, an existing warehouse is left unchanged apart from backfilling missing calendar days.
    """
    spark = warehouse.spark
    run = warehouse.begin()
    if run.before.version and not reset:
        is_calendar_complete = (
            calendar_range is None
            or compute_calendar_changes(run.before, *calendar_range).rows.isEmpty()
        )
        return (
            run.before
            if is_calendar_complete
            else populate_calendar(warehouse, *calendar_range)
        )
    source = take_over or Snapshot(spark)
    target_tables = [
        *tables.STAR_TABLES,
        *filter(source.has, [tables.ELEMENT_MAPPINGS]),
    ]
    rows_by_table = {
        table: source.read(table).drop("updated_at") for table in target_tables
    }
    rows_by_table |= {
        table: cluster_by_lookup_keys(table, rows_by_table[table])
        for table in target_tables
        if not source.is_small(table)
    }
    if calendar_range:
        rows_by_table[tables.CALENDAR] = build_calendar_days(spark, *calendar_range)
    run.clear()
    run_concurrently(
        spark,
        [
            partial(run.overwrite, table, rows_by_table[table])
            for table in target_tables
        ],
    )
    _write_empty_code_dimensions(run)
    return run.commit()


def _write_empty_code_dimensions(run: Run) -> None:
    """Write empty partitions for dimensions with no members, which a partitioned write skips."""
    spark, (folder,) = run.warehouse.spark, run.folders[tables.CODES.name]
    missing_partitions = {f"dim_name={name}" for name in CODE_DIMENSIONS} - set(
        filesystem.list_names(spark, folder)
    )
    empty_df = Snapshot(spark).read(tables.CODES).drop("dim_name")
    run_concurrently(
        spark,
        [
            partial(empty_df.write.parquet, f"{folder}/{partition}")
            for partition in missing_partitions
        ],
    )


def create_branch(source: Snapshot, location: str) -> Warehouse:
    """Create a warehouse as a shallow clone of `source`. Loads into the branch never modify the source's files."""
    warehouse = Warehouse(source.spark, location)
    if warehouse.latest_version():
        raise FileExistsError(f"There is a warehouse at {location} already")
    Run(warehouse, source).commit()
    return warehouse


def create_working_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a branch of the tables in `data_dir` under the shared scratch folder."""
    return create_branch(
        open_tables(spark, data_dir), new_scratch_path(spark, "warehouse")
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def compact(
    warehouse: Warehouse, target_tables: Iterable[tables.Table] = tables.STAR_TABLES
) -> Snapshot:
    """Compact each target table that has deltas into one sorted folder, so that reads need no join."""
    run = warehouse.begin()
    changed_tables = [
        table for table in target_tables if len(run.folders.get(table.name, [])) > 1
    ]
    run_concurrently(
        warehouse.spark, [partial(run.compact, table) for table in changed_tables]
    )
    return run.commit() if changed_tables else run.before


def list_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """List data folders from earlier versions and aborted runs that the latest commit does not reference.

    Nothing is deleted; the retention policy is up to the warehouse operator.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    referenced_folders = {
        folder for folders in snapshot.folders.values() for folder in folders
    }
    table_folders = [
        f"{warehouse.root}/{name}"
        for name in sorted({*tables.TABLES_BY_NAME, *snapshot.folders})
    ]
    existing_folders = [
        f"{folder}/{name}"
        for folder in table_folders
        for name in sorted(filesystem.list_names(spark, folder))
    ]
    return [folder for folder in existing_folders if folder not in referenced_folders]
