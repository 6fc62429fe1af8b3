"""Expose delivered files as (folder, file_name, content) rows and select which ones to load."""

import datetime
import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from quayhouse import filesystem
from quayhouse.functions import file_names
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.picking import top_n_per_group
from quayhouse.scratch import materialize_with_count

INBOX_SCHEMA = (
    "file_name STRING, folder STRING, landed_at TIMESTAMP_NTZ, content STRING"
)

# XML compresses so well that a Parquet file below this size per core has too few row groups to use every core.
MIN_BYTES_PER_CORE = 4 << 20

# By default, a file stream skips files more than a week older than the newest one.
MAX_FILE_AGE = "36500d"

# Above this threshold, Spark no longer applies the window group limit before sorting a group in a single task.
_GROUP_LIMIT = 1000


def parse_day(day: str) -> datetime.date:
    """Parse a yyyymmdd folder name into a date."""
    if not isinstance(day, str) or not re.fullmatch("[0-9]{8}", day):
        raise ValueError(f"A day is written yyyymmdd, not {day!r}")
    return datetime.date(int(day[:4]), int(day[4:6]), int(day[6:]))


@dataclass(frozen=True)
class Selection:
    """Input file filters for a job: an inclusive range of day folders, a family and a per-day file `limit`.

    The default selects everything, so that unexpected files and folders are quarantined.
    """

    first_day: str | None = None
    last_day: str | None = None
    family: str | None = None
    limit: int | None = None

    def __post_init__(self):
        if (self.first_day is None) != (self.last_day is None):
            raise ValueError("A range needs both its first and its last day")
        if self.first_day is not None and parse_day(self.first_day) > parse_day(
            self.last_day
        ):
            raise ValueError(
                f"The range {self.first_day} to {self.last_day} ends before it starts"
            )
        if self.family not in (None, *file_names.FAMILY_PREFIXES):
            raise ValueError(f"Unknown family {self.family!r}")
        if self.limit is not None and self.limit < 1:
            raise ValueError("A file limit is at least 1")

    def covers(self, folder: str) -> bool:
        return self.first_day is None or self.first_day <= folder <= self.last_day

    def _filter(self, files: DataFrame) -> DataFrame:
        if self.first_day is not None:
            files = files.where(
                f"folder >= '{self.first_day}' AND folder <= '{self.last_day}'"
            )
            files = files.where(file_names.is_day_folder("folder"))
        if self.family is not None:
            files = files.where(
                f"startswith(file_name, '{file_names.FAMILY_PREFIXES[self.family]}')"
            )
        return files

    def places(self, files: DataFrame) -> DataFrame:
        """Return the first `limit` file names per folder, with their rank in `place`, without reading content."""
        names = day_files(self._filter(files)).select(*LOAD_ORDER)
        if self.limit > _GROUP_LIMIT:
            names = top_n_per_group(
                names,
                ["folder", "hash(file_name) % 32"],
                ["file_name"],
                self.limit,
                "place",
            ).drop("place")
        return top_n_per_group(names, ["folder"], ["file_name"], self.limit, "place")

    def apply(self, files: DataFrame) -> DataFrame:
        """Filter `files` to this selection. With a limit, count the selected names first to avoid shuffling content."""
        if self.limit is None:
            return self._filter(files)
        selected_names = materialize_with_count(self.places(files), "places")
        return self._filter(files).join(
            selected_names.few(selected_names.rows), list(LOAD_ORDER), "left_semi"
        )


def day_files(files: DataFrame) -> DataFrame:
    """Return the files in day folders that belong to a known family, adding a `family` column."""
    in_day_folders = files.where(file_names.is_day_folder("folder"))
    return in_day_folders.selectExpr(
        "*", f"{file_names.family('file_name')} AS family"
    ).where("family IS NOT NULL")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition the files to spread parsing evenly across all cores."""
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, *LOAD_ORDER
    )


class Inbox(Protocol):
    def names(self, selection: Selection = ...) -> DataFrame:
        """Return the `folder` and `file_name` of the selected files."""

    def files(self, selection: Selection = ...) -> DataFrame:
        """Return the `folder`, `file_name` and `content` of the selected files."""


class TableInbox:
    """Inbox backed by a Parquet table with one row per delivered file."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.rows = spark.read.schema(INBOX_SCHEMA).parquet(location)
        self.is_one_file = filesystem.is_file(spark, location)

    def names(self, selection: Selection = Selection()) -> DataFrame:
        return selection.apply(self.rows).select(*LOAD_ORDER)

    def files(self, selection: Selection = Selection()) -> DataFrame:
        """Return the selected files, repartitioning only if the input partitions would leave cores idle."""
        files = selection.apply(self.rows)
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            self.is_one_file
            and filesystem.size(self.spark, self.location)
            < num_cores * MIN_BYTES_PER_CORE
        ):
            return repartition_files(files)
        num_nonempty_partitions = (
            files.selectExpr("spark_partition_id()").distinct().count()
        )
        return (
            files if num_nonempty_partitions >= num_cores else repartition_files(files)
        )


def open_inbox(spark: SparkSession, data_dir: str) -> TableInbox:
    """Open the inbox table in `data_dir`."""
    return TableInbox(spark, f"{data_dir}/inbox_files.parquet")
