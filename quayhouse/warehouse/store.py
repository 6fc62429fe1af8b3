"""Parquet storage with atomic multi-table commits.

Data folders are immutable. A table consists of a base folder plus delta folders of upserts and
tombstones added by later runs, all listed in a versioned JSON commit file. Publishing that file
commits a run; data written by an aborted run is never referenced.
"""

import datetime
import json
import re
import uuid
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from quayhouse import filesystem
from quayhouse.model import tables
from quayhouse.model.codes import CODE_DIMENSIONS
from quayhouse.model.tables import Table
from quayhouse.operators.joins import join_null_safe, shuffled, union_all
from quayhouse.operators.merges import Changes
from quayhouse.operators.pruning import ColumnRanges, in_ranges
from quayhouse.scratch import write_with_metrics

COMMITS_DIR = "_commits"

# Below this size, shuffling a few columns of a table is faster than pre-filtering it with a semi join.
SMALL_TABLE_BYTES = 8 << 20


class ConcurrentCommitError(RuntimeError):
    """Another run committed first. None of this run's writes are visible, and it is safe to retry."""


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of all tables at one version. `notes` holds small metadata such as load progress."""

    spark: SparkSession
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def _scan(self, table: Table, folders: slice = slice(None)) -> DataFrame:
        """Read all rows in the selected folders, with the `_run` that wrote them and the `_removed` tombstone flag."""
        paths = self.folders.get(table.name, [])[folders]
        schema = table.schema.add("_run", "string").add("_removed", "boolean")
        if not paths:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def _narrowed(
        self,
        table: Table,
        rows: DataFrame,
        among: DataFrame | None,
        within: ColumnRanges | None,
    ) -> DataFrame:
        if within is not None and not any(within.values()):
            return rows.limit(0)
        if within is not None and not self.is_small(table):
            rows = rows.where(in_ranges(within))
        return (
            rows
            if among is None
            else join_null_safe(rows, among, among.columns, "left_semi")
        )

    def versions(
        self,
        table: Table,
        among: DataFrame | None = None,
        within: ColumnRanges | None = None,
        folders: slice = slice(None),
    ) -> DataFrame:
        """Return the current rows and all versions superseded since the last compaction.

        This needs no merge-on-read join, and is enough to look up keys or check whether a row was ever inserted.
        `among` filters the rows with a semi join. `within` provides column ranges for data skipping;
        if it contains no ranges, nothing is read.
        """
        rows = self._scan(table, folders).where("_removed IS NULL").drop("_removed")
        return self._narrowed(table, rows, among, within)

    def is_small(self, table: Table, folders: slice = slice(None)) -> bool:
        """Check if a table is under `SMALL_TABLE_BYTES`. Sizes newest folders first, so a large base may be skipped."""
        paths = self.folders.get(table.name, [])[folders]
        cumulative_sizes = accumulate(
            filesystem.size(self.spark, folder) for folder in reversed(paths)
        )
        return all(size < SMALL_TABLE_BYTES for size in cumulative_sizes)

    def for_join(self, rows: DataFrame, *source_tables: Table) -> DataFrame:
        """Prepare `rows` for a join, allowing a broadcast only if all source tables are small."""
        return rows if all(map(self.is_small, source_tables)) else shuffled(rows)

    def versions_near(
        self, table: Table, among: DataFrame, within: ColumnRanges | None = None
    ) -> DataFrame:
        """Like `versions`, but skips the `among` filter on small tables. For merges that tolerate extra rows."""
        return self.versions(table, None if self.is_small(table) else among, within)

    def removals(self, table: Table, folders: slice = slice(None)) -> DataFrame:
        """Return the keys of the tombstones in the selected folders."""
        return self._scan(table, folders).where("_removed").select(*table.key)

    def read(
        self,
        table: Table,
        among: DataFrame | None = None,
        within: ColumnRanges | None = None,
    ) -> DataFrame:
        """Read the current rows with the declared schema. Columns missing from older files are null.

        `among` and `within` are applied at the scan, before superseded rows are dropped. If they use only the
        table's key or lookup columns, they also filter the deltas, so a small batch never shuffles a
        large table.
        """
        rows = self.versions(table, among, within)
        if len(self.folders.get(table.name, [])) > 1:
            changes = self._scan(table, slice(1, None))
            filter_columns = {
                *(among.columns if among is not None else ()),
                *(within or ()),
            }
            if filter_columns and filter_columns <= set(table.key):
                changes = self._narrowed(table, changes, among, within)
            elif filter_columns and filter_columns <= set(table.looked_up_by):
                # A tombstone may contain only the key, so the lookup filter alone could miss it.
                is_key_only_tombstone = " AND ".join(
                    [
                        "_removed",
                        *(
                            f"{name} IS NULL"
                            for name in sorted(filter_columns - {*table.key})
                        ),
                    ]
                )
                changes = self._narrowed(table, changes, among, within).union(
                    changes.where(is_key_only_tombstone)
                )
            changes = changes.selectExpr(*table.key, "_run AS _changed_in")
            if not self.is_small(table, slice(1, None)):
                changes = shuffled(changes)
            rows = join_null_safe(
                rows,
                changes,
                table.key,
                "left_anti",
                "_changed_in > coalesce(_run, '')",
            )
        return rows.drop("_run")

    def columns_on_disk(self, table: Table) -> list[str]:
        """Return the declared columns present in the table's files. Imported tables may have only a subset."""
        folders = self.folders.get(table.name, [])
        file_columns = {
            name
            for folder in folders
            for name in self.spark.read.parquet(folder).columns
        }
        return [name for name in table.fields.names if name in file_columns]

    def table(self, name: str) -> DataFrame:
        """Read a table by its SQL name."""
        if name in tables.TABLES_BY_NAME:
            return self.read(tables.TABLES_BY_NAME[name])
        dimension = CODE_DIMENSIONS[name.removeprefix("dim_")]
        members = self.read(tables.CODES).where(f"dim_name = '{dimension.name}'")
        return members.selectExpr(*dimension.columns, "updated_at")


class Warehouse:
    """A folder of tables on any file system that Spark can write to. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = filesystem.qualify(spark, location)

    def commit_file(self, version: int) -> str:
        return f"{self.root}/{COMMITS_DIR}/{version:08}.json"

    def latest_version(self) -> int:
        names = filesystem.list_names(self.spark, f"{self.root}/{COMMITS_DIR}")
        return max(
            (int(name[:8]) for name in names if re.fullmatch(r"[0-9]{8}\.json", name)),
            default=0,
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest commit. Version 0 is the empty warehouse."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark)
        commit = json.loads(filesystem.read_text(self.spark, self.commit_file(version)))
        folders = {
            name: [
                folder if ":" in folder else f"{self.root}/{folder}" for folder in paths
            ]
            for name, paths in commit["folders"].items()
        }
        return Snapshot(self.spark, version, folders, commit["notes"])

    def begin(self) -> "Run":
        return Run(self, self.snapshot())


class Run:
    """A multi-table write transaction, invisible to readers until `commit`.

    Deletes apply only to rows stored before this run. Different tables may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse, base_snapshot: Snapshot):
        self.warehouse = warehouse
        self.before = base_snapshot
        self.version = self.before.version + 1
        self.name = f"{self.version:08}-{uuid.uuid4().hex[:12]}"
        self.started_at = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
        self.notes = dict(self.before.notes)
        self.folders = dict(self.before.folders)
        self._made: list[str] = []

    @property
    def after(self) -> Snapshot:
        """The snapshot that would be published if the run committed now."""
        return Snapshot(
            self.warehouse.spark, self.version, dict(self.folders), dict(self.notes)
        )

    @property
    def timestamp(self) -> str:
        """SQL expression for the run's start time in UTC.

        A bare literal would be inlined into the generated code for each table's projection. Wrapped in an
        array, it is passed by reference instead, so later runs can reuse the compiled code.
        """
        return f"get(array(TIMESTAMP_NTZ '{self.started_at:%Y-%m-%d %H:%M:%S.%f}'), least(spark_partition_id(), 0))"

    def folder_of(self, table: Table) -> str:
        """Return the output path of this run's first write to a table."""
        return f"{self.warehouse.root}/{table.name}/{self.name}"

    def _own_folders(self, table: Table) -> slice:
        """Return the slice of a table's folders written by this run."""
        folder_count = sum(
            folder.startswith(self.folder_of(table))
            for folder in self.folders.get(table.name, [])
        )
        return slice(-folder_count, None) if folder_count else slice(0)

    def written(self, table: Table) -> DataFrame:
        """Return the rows upserted by this run."""
        return self.after.versions(table, folders=self._own_folders(table)).drop("_run")

    def removed(self, table: Table) -> DataFrame:
        """Return the keys of the existing rows deleted by this run."""
        return self.after.removals(table, self._own_folders(table))

    def _write(
        self, table: Table, rows: DataFrame, **metric_exprs: str
    ) -> tuple[str, dict]:
        write_count = sum(
            folder.startswith(self.folder_of(table)) for folder in list(self._made)
        )
        folder = self.folder_of(table) + (f"-{write_count + 1}" if write_count else "")
        self._made.append(folder)
        return folder, write_with_metrics(
            rows, folder, table.partitioned_by, **metric_exprs
        )

    def apply(self, table: Table, changes: Changes, **metric_exprs: str) -> dict:
        """Write `changes` as a delta and return the values of `metric_exprs`, SQL aggregates over the written rows."""
        change_dfs = (
            [] if changes.rows is None else [self._conform(table, changes.rows)]
        )
        if changes.removed is not None and self.before.has(table):
            lookup_columns = [
                name for name in table.looked_up_by if name in changes.removed.columns
            ]
            change_dfs.append(
                changes.removed.selectExpr(
                    *lookup_columns, f"'{self.name}' AS _run", "true AS _removed"
                )
            )
        if not change_dfs:
            return {}
        rows = union_all(change_dfs)
        if table in tables.STAR_TABLES and not self.before.is_small(table):
            rows = rows.sortWithinPartitions(
                *(name for name in table.looked_up_by if name in rows.columns)
            )
        folder, metrics = self._write(table, rows, **metric_exprs)
        self.folders[table.name] = [*self.folders.get(table.name, []), folder]
        return metrics

    def compact(self, table: Table) -> None:
        self.overwrite(table, cluster_by_lookup_keys(table, self.after.read(table)))

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Replace the entire table with `rows`."""
        self.folders[table.name] = [self._write(table, self._conform(table, rows))[0]]

    def discard(self) -> None:
        """Roll back an uncommitted run and delete the folders it created."""
        while self._made:
            filesystem.remove(self.warehouse.spark, self._made.pop())
        self.folders = dict(self.before.folders)

    def clear(self) -> None:
        """Start from an empty warehouse. The files of earlier versions stay readable."""
        self.folders, self.notes = {}, {}

    def commit(self) -> Snapshot:
        """Atomically publish this run's writes and `notes` as the next version."""
        root_prefix = f"{self.warehouse.root}/"
        folders = {
            name: [folder.removeprefix(root_prefix) for folder in paths]
            for name, paths in self.folders.items()
        }
        commit = {
            "run": self.name,
            "started_at": self.started_at.isoformat(),
            "folders": folders,
            "notes": self.notes,
        }
        commit_json = json.dumps(commit, indent=1, sort_keys=True)
        try:
            filesystem.write_text_atomically(
                self.warehouse.spark,
                self.warehouse.commit_file(self.version),
                commit_json,
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"Version {self.version} was committed by another run"
            ) from exc
        self._made = []
        return self.after

    def _conform(self, table: Table, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the declared schema. Missing columns are null; `updated_at` defaults to the run's start."""
        input_types = {column.name: column.dataType for column in rows.schema}

        def build_column_expr(column) -> str:
            if column.name not in input_types:
                value = self.timestamp if column.name == "updated_at" else "NULL"
            elif input_types[column.name] != column.data_type and isinstance(
                column.data_type, AtomicType
            ):
                value = column.name
            else:
                return column.name
            return (
                f"CAST({value} AS {column.data_type.simpleString()}) AS {column.name}"
            )

        return rows.selectExpr(
            *map(build_column_expr, table.fields), f"'{self.name}' AS _run"
        )


def cluster_by_lookup_keys(table: Table, rows: DataFrame) -> DataFrame:
    """Range-partition and sort rows by the table's lookup keys, so that each file covers one key range."""
    return rows.repartitionByRange(*table.looked_up_by).sortWithinPartitions(
        *table.looked_up_by
    )


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Open a snapshot of a warehouse's latest commit, or of a folder of `<table>.parquet` exports."""
    names = filesystem.list_names(spark, location)
    if COMMITS_DIR in names:
        return Warehouse(spark, location).snapshot()
    if not names:
        raise FileNotFoundError(f"No tables at {location}")
    root = filesystem.qualify(spark, location)
    exported_names = [
        table.name
        for table in (*tables.STAR_TABLES, tables.ELEMENT_MAPPINGS)
        if f"{table.name}.parquet" in names
    ]
    return Snapshot(
        spark, folders={name: [f"{root}/{name}.parquet"] for name in exported_names}
    )
