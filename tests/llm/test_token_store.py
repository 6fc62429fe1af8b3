import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from quayhouse.llm.queries import STORE_TOKENIZER, stored_tokens
from quayhouse.llm.token_store import ParquetLayout, write_token_store
from quayhouse.llm.tokens import resolve_tokenizer_path
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    sample_folder,
    read_sample_rows,
)
from tests.llm.test_tokens import encode_with_reference


def count_scanned_rows(df):
    """Execute the query and return the number of rows output by its token file scan."""
    df.collect()
    leaf_nodes = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaf_nodes.head().metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_layout_and_selective_reads(
    spark, tmp_path, many_partitions, configure, encoding, stored_as
):
    rng = random.Random(14)
    rows = [
        (i * 13 % 1009, generate_text(rng, rng.randrange(120)), "s")
        for i in range(1009)
    ] + make_edge_case_rows()
    layout = ParquetLayout(
        encoding, row_group_bytes=20_000, page_bytes=4096, page_documents=8
    )
    store = write_token_store(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(STORE_TOKENIZER),
        ["text", "tokens"],
        layout,
    )

    stored_rows = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.tokens for row in stored_rows] == encode_with_reference(
        STORE_TOKENIZER, [row.metadata.text for row in stored_rows]
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )

    files = [
        pq.ParquetFile(path) for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == [row.doc_id for row in stored_rows]
    assert 1 < len(files) < sum(file.num_row_groups for file in files)
    row_group = files[0].metadata.row_group(0)
    columns = {
        row_group.column(i).path_in_schema: row_group.column(i)
        for i in range(row_group.num_columns)
    }
    assert (
        stored_as in columns["tokens.list.element"].encodings
        and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    )
    assert (
        columns["doc_id"].has_column_index
        and columns["tokens.list.element"].has_offset_index
    )

    configure({"spark.sql.adaptive.enabled": "false"})
    all_tokens = [token for row in stored_rows for token in row.tokens]
    for start, stop in [
        (0, 1),
        (5000, 90_000),
        (stored_rows[9].start, stored_rows[11].start),
        (7, 7),
        (len(all_tokens) - 3, 10**12),
    ]:
        pieces = store.token_range(start, stop).orderBy("start").collect()
        assert [token for piece in pieces for token in piece.tokens] == all_tokens[
            start:stop
        ]
    assert count_scanned_rows(store.documents().where("doc_id = 500")) <= 16
    assert count_scanned_rows(store.token_range(60_000, 60_010)) <= 32
    assert (
        "tokens:array"
        not in store.documents()
        .select("doc_id", "start")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_sample_corpus_round_trip(spark):
    rows = sorted(
        read_sample_rows("documents", "sf0.001"), key=lambda row: row["doc_id"]
    )
    encoded_docs = encode_with_reference(STORE_TOKENIZER, [row["text"] for row in rows])
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row["doc_id"], offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for row, token_ids, offset in zip(rows, encoded_docs, offsets)
    ]
    assert (
        sorted(map(tuple, stored_tokens(spark, sample_folder("sf0.001")).collect()))
        == expected
    )


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(STORE_TOKENIZER)
    )
    assert store.documents().isEmpty() and store.token_range(0, 10).isEmpty()
