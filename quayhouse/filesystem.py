"""Helpers for small control files on any Hadoop file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def resolve(spark: SparkSession, base_file: str, relative_path: str) -> str:
    """Resolve `relative_path` against the parent folder of `base_file`."""
    parent_dir = _get_fs_and_path(spark, qualify(spark, base_file))[1].getParent()
    return spark._jvm.org.apache.hadoop.fs.Path(parent_dir, relative_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, or return an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        fs.delete(temp_path, False)
        raise FileExistsError(location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written file or folder to `target` with a single rename."""
    fs, path = _get_fs_and_path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_get_fs_and_path(spark, source)[1], path):
        raise OSError(f"Cannot rename {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Only use this on folders named and created by this process."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)


class TempFolder:
    """Context manager for a uniquely named temporary folder under `parent`, deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "work"):
        self._spark = spark
        self.location = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        remove(self._spark, self.location)

    def __enter__(self) -> str:
        return self.location

    def __exit__(self, *exc_info) -> None:
        self.remove()
