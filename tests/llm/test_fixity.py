import base64
import gzip
import hashlib
import io
import random
from itertools import accumulate

import pytest

from quayhouse.llm.fixity import (
    MerkleTreeConfig,
    audit_records,
    audit_replicas,
    build_merkle_levels,
)
from quayhouse.llm.warc import scan_range

TREE_SHAPE = MerkleTreeConfig(range_bytes=1024, fanout=4, height=2)
RECORD_SCHEMA = (
    "replica STRING, archive STRING, offset BIGINT, length BIGINT, digest BINARY, sound BOOLEAN, record_id STRING, "
    "target_uri STRING, node STRING, parent STRING"
)


def record(record_id, body):
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(body)}"
    return f"{header}\r\n\r\n".encode() + body + b"\r\n\r\n"


def generate_records(gzipped):
    rng = random.Random(1)
    bodies = [rng.randbytes(rng.randrange(200, 900)) for _ in range(60)] + [
        b"",
        rng.randbytes(200_000),
        b"end",
    ]
    records = [record(record_id, body) for record_id, body in enumerate(bodies)]
    return (
        [gzip.compress(raw_record, mtime=0) for raw_record in records]
        if gzipped
        else records
    )


def corrupt_byte(records, index, byte_offset=-20):
    """Return a copy of `records` with one bit flipped in the record at `index`."""
    corrupted = bytearray(records[index])
    corrupted[byte_offset] ^= 1
    return [*records[:index], bytes(corrupted), *records[index + 1 :]]


def scan_splits(data, split_bytes, gzipped):
    starts = range(0, len(data), split_bytes)
    return [
        row
        for start in starts
        for row in scan_range(
            io.BytesIO(data),
            start,
            min(start + split_bytes, len(data)),
            len(data),
            gzipped,
        )
    ]


@pytest.mark.parametrize("gzipped", [False, True])
def test_scan_covers_every_byte_of_corrupt_file_for_any_split_size(gzipped):
    records = corrupt_byte(
        corrupt_byte(corrupt_byte(generate_records(gzipped), 0, 0), 7, 1), 30
    )
    records[-1] = records[-1][:-9]
    full_scan = scan_splits(b"".join(records), 10**9, gzipped)
    assert [row["digest"] for row in full_scan] == [
        hashlib.sha256(raw_record).digest() for raw_record in records
    ]
    assert [row["offset"] for row in full_scan] == list(
        accumulate(map(len, records[:-1]), initial=0)
    )
    assert [i for i, row in enumerate(full_scan) if not row["sound"]] == [0, 7, 30, 62]
    assert all(
        scan_splits(b"".join(records), size, gzipped) == full_scan
        for size in (97, 1000, full_scan[7]["offset"], 70_000)
    )


def test_scan_ignores_record_nested_in_payload():
    data = record(1, record(2, b"inner")) + record(3, b"WARC/1.0\r\n")
    assert [row["record_id"] for row in scan_splits(data, 10**9, False)] == [
        "<1>",
        "<3>",
    ]


def test_audit_locates_each_corruption_type(spark, tmp_path):
    plain = generate_records(False)
    gzipped = generate_records(True)
    intact = {
        "same.warc": plain,
        "a b/c+d.warc": plain,
        "z.warc.gz": gzipped,
        "cut.warc": plain[:5],
        "lost.warc": plain[:2],
    }
    corruptions = {
        "first": {
            "a b/c+d.warc": corrupt_byte(plain, 9),
            "cut.warc": plain[:3] + plain[4:5],
        },
        "second": {"z.warc.gz": corrupt_byte(gzipped, 61), "lost.warc": []},
        "third": {"z.warc.gz": [*gzipped, b"junk"]},
    }
    for replica, corrupted in corruptions.items():
        for name, records in (intact | corrupted).items():
            path = tmp_path / "my site" / replica / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(b"".join(records))

    audit = audit_replicas(
        spark,
        {name: str(tmp_path / "my site" / name) for name in corruptions},
        TREE_SHAPE,
        split_bytes=20_000,
    )

    def get_offset(records, index):
        return sum(map(len, records[:index]))

    findings = audit.findings.select(
        "archive", "replica", "offset", "record_id", "finding", "repair_from"
    ).collect()
    assert sorted(map(tuple, findings)) == [
        ("a b/c+d.warc", "first", get_offset(plain, 9), "<9>", "altered", "second"),
        ("cut.warc", "first", get_offset(plain, 3), "<3>", "missing", "second"),
        ("cut.warc", "first", get_offset(plain, 3), "<4>", "moved", None),
        ("lost.warc", "second", 0, "<0>", "missing", "first"),
        ("lost.warc", "second", get_offset(plain, 1), "<1>", "missing", "first"),
        ("z.warc.gz", "second", get_offset(gzipped, 61), "<61>", "altered", "first"),
        ("z.warc.gz", "third", get_offset(gzipped, 63), None, "unexpected", None),
    ]
    assert {row.archive for row in audit.roots.where("agree").collect()} == {
        "same.warc"
    }
    # Of the 100+ byte ranges, only the corrupted ones should be inspected.
    assert audit.disputed_nodes[0] == 4 and audit.disputed_nodes[-1] <= 8


def test_checksum_breaks_tie_between_two_replicas(spark):
    rows = [
        ("first", "a", 0, 9, b"bad", False, None, None, "x", "x"),
        ("second", "a", 0, 9, b"good", None, "<1>", "http://example.org", "x", "x"),
        *[
            (replica, "a", 9, 5, b"same", True, None, None, "x", "x")
            for replica in ("first", "first", "second")
        ],
        *[
            (replica, "a", 2**50, None, b"same", True, None, None, "x", "x")
            for replica in ("first", "second")
        ],
        ("other", "a", 3, 9, b"ignored", True, None, None, "x", "x"),
        ("first", None, None, None, None, None, None, None, None, None),
    ]
    findings = audit_records(
        spark.createDataFrame(rows, RECORD_SCHEMA), ["first", "second"], TREE_SHAPE
    ).findings.collect()
    assert list(map(tuple, findings)) == [
        ("a", "first", 0, 9, "<1>", "http://example.org", "altered", "second")
    ]


def test_merkle_root_matches_hash_of_ordered_tree(spark):
    leaves = {
        offset: hashlib.sha256(str(offset).encode()).digest()
        for offset in range(0, 30_000, 700)
    }
    rows = [
        ("first", "a", offset, 700, digest, True, None, None, None, None)
        for offset, digest in leaves.items()
    ]
    nodes = leaves
    for level, divisor in enumerate([TREE_SHAPE.range_bytes, TREE_SHAPE.fanout, 10**9]):
        children = {}
        for node, digest in sorted(nodes.items()):
            children.setdefault(node // divisor, [f"level {level}"]).append(
                f"{node}:{digest.hex().upper()}"
            )
        nodes = {
            node: hashlib.sha256(",".join(parts).encode()).digest()
            for node, parts in children.items()
        }
    root = build_merkle_levels(
        spark.createDataFrame(rows[::-1], RECORD_SCHEMA), TREE_SHAPE
    )[-1].collect()
    assert [(row.node, bytes(row.digest)) for row in root] == list(nodes.items())


def test_empty_replicas_produce_no_findings(spark, tmp_path):
    audit = audit_replicas(
        spark,
        {"first": str(tmp_path), "second": str(tmp_path)},
        MerkleTreeConfig(height=1),
    )
    assert audit.findings.isEmpty() and audit.roots.isEmpty()
