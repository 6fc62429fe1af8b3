"""Index the records of WARC files (ISO 28500), uncompressed or gzipped per record, by offset and hash.

Tasks stream byte ranges one chunk at a time, so there is no limit on file or record size. Corruption never aborts
a scan: unreadable bytes are reported as a separate record that extends to the next readable one.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayhouse import filesystem
from quayhouse.operators.joins import union_all

SPLIT_BYTES = 32 * 2**20

_CHUNK_BYTES = 2**14
_MAX_HEADER_BYTES = 2**16
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n(.*?\r\n)\r\n", re.DOTALL)
_HEADER_FIELD_PATTERN = re.compile(rb"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "sound": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


class _Record(NamedTuple):
    end: int
    fields: dict[str, str]
    sound: bool


def _read_chunks(file: BinaryIO, start: int, stop: int) -> Iterator[bytes]:
    file.seek(start)
    while start < stop and (chunk := file.read(min(_CHUNK_BYTES, stop - start))):
        start += len(chunk)
        yield chunk


def _hash_range(algorithm: str, file: BinaryIO, start: int, stop: int) -> bytes:
    hasher = hashlib.new(algorithm)
    for chunk in _read_chunks(file, start, stop):
        hasher.update(chunk)
    return hasher.digest()


def _fields(header: re.Match) -> dict[str, str]:
    return {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in _HEADER_FIELD_PATTERN.findall(header[1])
    }


def _read_plain_record(file: BinaryIO, offset: int, size: int) -> _Record | None:
    """Read the uncompressed record at `offset`, or return None if its header or terminator is invalid.

    `sound` is false only on a block digest mismatch.
    """
    file.seek(offset)
    header = _HEADER_PATTERN.match(file.read(2**10))
    if not header:
        file.seek(offset)
        header = _HEADER_PATTERN.match(file.read(_MAX_HEADER_BYTES))
    fields = _fields(header) if header else {}
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None
    start = offset + header.end()
    stop = start + int(fields["content-length"])
    if stop > size or b"".join(_read_chunks(file, stop, stop + 4)) != b"\r\n\r\n":
        return None
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return _Record(stop + 4, fields, True)
    actual_digest = _hash_range(algorithm, file, start, stop)
    encoded_digests = (
        actual_digest.hex(),
        base64.b32encode(actual_digest).decode().lower().rstrip("="),
    )
    return _Record(stop + 4, fields, expected_digest.rstrip("=") in encoded_digests)


def _read_gzip_record(file: BinaryIO, offset: int, size: int) -> _Record | None:
    """Read the gzip member at `offset`. Return None unless it passes its checksum and starts with a WARC header."""
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    end = offset
    for chunk in _read_chunks(file, offset, size):
        try:
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
        end += len(chunk) - len(decompressor.unused_data)
        if decompressor.eof:
            header = _HEADER_PATTERN.match(prefix)
            return _Record(end, _fields(header), True) if header else None
    return None


def scan_range(
    file: BinaryIO, start: int, stop: int, size: int, gzipped: bool
) -> Iterator[dict]:
    """Yield the records that begin in [`start`, `stop`), plus any corrupt byte range that follows each one."""
    read_record, magic = (
        (_read_gzip_record, b"\x1f\x8b\x08")
        if gzipped
        else (_read_plain_record, b"WARC/1.")
    )

    def find_next_record(offset: int, limit: int) -> int:
        while offset < limit:
            file.seek(offset)
            index = file.read(_CHUNK_BYTES + len(magic)).find(magic)
            if (
                index >= 0
                and offset + index < limit
                and read_record(file, offset + index, size)
            ):
                return offset + index
            offset += index + 1 if index >= 0 else _CHUNK_BYTES
        return size

    offset = find_next_record(start, stop) if start else 0
    while offset < size:
        record = read_record(file, offset, size)
        if record and offset >= stop:
            return
        end, fields, is_valid = record or _Record(
            find_next_record(offset + 1, size), {}, False
        )
        yield {
            "offset": offset,
            "length": end - offset,
            "digest": _hash_range("sha256", file, offset, end),
            "sound": is_valid,
            "record_id": fields.get("warc-record-id"),
            "target_uri": fields.get("warc-target-uri"),
        }
        offset = end


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for replica, archive, uri, size, start, stop in zip(
            *batch.to_pydict().values()
        ):
            arrow_fs, path = fs.FileSystem.from_uri(uri)
            with io.BufferedReader(arrow_fs.open_input_file(path), 2**20) as file:
                records = scan_range(
                    file, start, stop, size, gzipped=archive.endswith(".gz")
                )
                rows = [
                    {"replica": replica, "archive": archive, **record}
                    for record in records
                ]
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _list_archives(spark: SparkSession, replica: str, root: str) -> DataFrame:
    """List the WARC files under `root`, identified by relative path, without reading their contents."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    depth = (
        unquote(urlsplit(filesystem.qualify(spark, root)).path).rstrip("/").count("/")
    )
    relative_path = F.regexp_replace(
        "path", rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    archive = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    files_df = reader.load(root).selectExpr("_metadata.file_path AS path", "length")
    return files_df.select(
        F.lit(replica).alias("replica"), archive.alias("archive"), "path", "length"
    )


def read_records(
    spark: SparkSession, replicas: Mapping[str, str], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row per record in the `*.warc` and `*.warc.gz` files under each replica root, covering every byte.

    `offset`, `length` and the SHA-256 `digest` refer to the bytes as stored. `sound` is false for records that fail
    their checksum and for unreadable byte ranges, which have no `record_id` or `target_uri`. Empty files produce no
    rows. Roots must be on a file system that both Spark and pyarrow can open.
    """
    files_df = union_all(
        _list_archives(spark, replica, root) for replica, root in replicas.items()
    )
    splits_df = files_df.selectExpr(
        "*", f"explode(sequence(0, length - 1, {int(split_bytes)})) AS start"
    )
    splits_df = splits_df.selectExpr(
        "*", f"least(start + {int(split_bytes)}, length) AS stop"
    )
    total_bytes = files_df.selectExpr("coalesce(sum(length), 0)").first()[0]
    num_partitions = max(
        total_bytes // SPLIT_BYTES, 2 * spark.sparkContext.defaultParallelism
    )
    return splits_df.repartition(num_partitions).mapInArrow(
        _scan, from_arrow_schema(_RECORD_SCHEMA)
    )
