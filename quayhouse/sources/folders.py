"""Inbox backed by a directory tree with one XML file per document.

Spark's file sources silently skip empty files and hold the full listing in a single process.
Instead, this module lists folders in tasks, filters and repartitions the listing as a DataFrame, and reads
the files in separate tasks. Any location supported by `pyarrow.fs` works: a mount, hdfs://, s3://, gs://.
"""

import posixpath
import re
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from quayhouse import filesystem
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.scratch import materialize_with_metrics
from quayhouse.sources.inbox import MAX_FILE_AGE, Selection, repartition_files

BYTES_PER_BATCH = 8 << 20
BYTES_PER_TASK = 128 << 20

_LISTING_SPARK_SCHEMA = (
    "folder STRING, file_name STRING, size_bytes BIGINT, landed_at TIMESTAMP_NTZ"
)
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "landed_at": pa.timestamp("us"),
    }
)


def _open(location: str) -> tuple[fs.FileSystem, str]:
    if "://" in location:
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
    return fs.LocalFileSystem(), location.removeprefix("file:")


def _read_bytes(file_system: fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_file(path) as file:
        return file.read()


def _transcode_to_utf8(data: bytes) -> bytes:
    """Transcode to UTF-8 based on a UTF-16 BOM or the declared encoding. Return undecodable data unchanged."""
    encoding_match = re.match(rb"<\?xml[^>]*encoding=[\"'](?!(?i:utf-))([\w-]+)", data)
    encoding = (
        "utf-16"
        if data[:2] in (b"\xff\xfe", b"\xfe\xff")
        else encoding_match and encoding_match[1].decode()
    )
    try:
        return data.decode(encoding).encode() if encoding else data
    except (LookupError, UnicodeError):
        return data


def _with_contents(root: str, listing: DataFrame) -> DataFrame:
    """Read each file in the listing into a new `content` column."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = _open(root)
        for batch in batches:
            slice_ids = np.cumsum(batch["size_bytes"].to_numpy()) // BYTES_PER_BATCH
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(batch)]
            ):
                entries = batch[start:stop]
                paths = (
                    posixpath.join(base, *row.values())
                    for row in entries.select(list(LOAD_ORDER)).to_pylist()
                )
                contents = [
                    _transcode_to_utf8(_read_bytes(file_system, path)) for path in paths
                ]
                yield entries.append_column("content", pa.array(contents, pa.binary()))

    binary_files = listing.mapInArrow(
        read_files, f"{listing.schema.toDDL()}, content BINARY"
    )
    return binary_files.selectExpr(
        "* EXCEPT (content)", "CAST(content AS STRING) AS content"
    )


class FolderInbox:
    """Inbox of files at any depth under `root`. A file's `folder` is its directory relative to the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify(spark, root)

    def _listed(self, selection: Selection) -> DataFrame:
        root = self.root
        file_system, base = _open(root)
        root_entries = file_system.get_file_info(fs.FileSelector(base))
        folders = [""] + [
            entry.base_name
            for entry in root_entries
            if entry.type == fs.FileType.Directory
        ]
        folders = [folder for folder in folders if selection.covers(folder)]

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, base = _open(root)
            for folder in (
                folders[index] for batch in batches for index in batch["id"].to_pylist()
            ):
                entries = file_system.get_file_info(
                    fs.FileSelector(f"{base}/{folder}", recursive=bool(folder))
                )
                for files in batched(
                    (entry for entry in entries if entry.is_file), 10_000
                ):
                    paths = [
                        entry.path[len(base) :].lstrip("/").rpartition("/")
                        for entry in files
                    ]
                    rows = [
                        (path[0], path[2], entry.size, entry.mtime_ns // 1000)
                        for path, entry in zip(paths, files)
                    ]
                    yield pa.record_batch(
                        list(map(list, zip(*rows))), schema=_LISTING_ARROW_SCHEMA
                    )

        num_partitions = max(
            1, min(len(folders), self.spark.sparkContext.defaultParallelism)
        )
        return selection.apply(
            self.spark.range(0, len(folders), 1, num_partitions).mapInArrow(
                list_folders, _LISTING_SPARK_SCHEMA
            )
        )

    def names(self, selection: Selection = Selection()) -> DataFrame:
        return self._listed(selection).select(*LOAD_ORDER)

    def files(self, selection: Selection = Selection()) -> DataFrame:
        """Read the selected files with their `size_bytes`, scaling the partition count to their total size."""
        listing = self._listed(selection).drop("landed_at")
        listing, metrics = materialize_with_metrics(
            listing, "listing", size="coalesce(sum(size_bytes), 0)"
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            metrics["size"] // BYTES_PER_TASK,
        )
        return _with_contents(
            self.root, listing.repartition(num_partitions, *LOAD_ORDER)
        )

    def announce(self, journal: str, files_per_batch: int) -> None:
        """Append newly discovered files to the journal, with at most `files_per_batch` entries per part file."""
        new_files = self._listed(Selection()).where("file_name NOT RLIKE '^[._]'")
        if filesystem.exists(self.spark, journal):
            new_files = new_files.join(
                self.spark.read.schema(_LISTING_SPARK_SCHEMA).parquet(journal),
                list(LOAD_ORDER),
                "left_anti",
            )
            if new_files.isEmpty():
                return
        new_files.orderBy(*LOAD_ORDER).write.mode("append").option(
            "maxRecordsPerFile", files_per_batch
        ).parquet(journal)

    def stream(self, journal: str) -> DataFrame:
        """Stream the journaled files, including empty ones, as inbox rows, one journal part file per micro-batch.

        Deliver each file by writing it under a dot-prefixed name, then renaming it to an unused name. Each path is
        read only once, so an overwritten file is not picked up until its day is loaded again.
        """
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=1, maxFileAge=MAX_FILE_AGE
        ).schema(_LISTING_SPARK_SCHEMA)
        return _with_contents(
            self.root, repartition_files(reader.parquet(journal))
        ).drop("size_bytes")

    def write(self, files: DataFrame) -> None:
        """Write each row as a UTF-8 file, empty if the content is null. Task retries overwrite the same files."""
        root = self.root

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, base = _open(root)
            for batch in batches:
                for folder, name, content in zip(*batch.columns):
                    folder, name = folder.as_py(), name.as_py()
                    if (
                        "/" in name
                        or folder.startswith("/")
                        or ".." in (*folder.split("/"), name)
                    ):
                        raise ValueError(
                            f"{folder}/{name} is not a place inside the tree"
                        )
                    file_system.create_dir(posixpath.join(base, folder))
                    with file_system.open_output_stream(
                        posixpath.join(base, folder, name), compression=None
                    ) as file:
                        file.write(content.as_py() or b"")
            yield from ()

        file_system, base = _open(root)
        file_system.create_dir(base)
        binary_files = files.selectExpr(*LOAD_ORDER, "CAST(content AS BINARY)")
        binary_files.mapInArrow(write_files, "nothing INT").write.format("noop").mode(
            "overwrite"
        ).save()
