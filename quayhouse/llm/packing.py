"""Pack tokenized documents into fixed-length training sequences, with little padding and few splits.

Token ids are stored as little-endian uint32 values in binary columns, which Spark can slice, concatenate and checksum.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.llm.batches import slice_by_text_size
from quayhouse.llm.corpus import document_key
from quayhouse.llm.packing_plan import plan_packing
from quayhouse.llm.steps import with_positions, workspace
from quayhouse.llm.tokens import END_ID, make_encoder_factory
from quayhouse.scratch import materialize

ID_BYTES = 4

_RUN_SCHEMA = "length BIGINT, first_rank BIGINT, pieces BIGINT, position BIGINT, abreast INT, stride INT, placed_by STRING"


def _chunk_documents(
    docs: DataFrame, tokenizer_path: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document and split its token ids into full windows plus a remainder."""
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches):
            tokens = get_encoder().encode(batch["text"], end_id)
            doc_lengths = np.diff(tokens.offsets.to_numpy()).astype(np.int64)
            piece_counts = -(-doc_lengths // window)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            start = (
                np.arange(len(doc_idx))
                - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
            ) * window
            length = np.minimum(doc_lengths[doc_idx] - start, window)
            byte_offsets = np.cumsum(np.append(0, length * ID_BYTES), dtype=np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(tokens.values.to_numpy().astype("<u4")),
            ]
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
                }
            )

    keyed_docs = docs.select(document_key(), "text")
    schema = f"{keyed_docs.drop('text').schema.toDDL()}, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    return keyed_docs.mapInArrow(tokenize_and_chunk, schema).withColumn(
        "piece_id", F.monotonically_increasing_id()
    )


def _assign_positions(
    pieces: DataFrame, window: int, depth: int, max_padding: float, work_dir: str
) -> DataFrame:
    """Return each `piece_id` with its `position` in the concatenated sequences and its packing method, `placed_by`."""
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = pieces.sparkSession.createDataFrame(
        plan_packing(histogram, window, depth, max_padding), _RUN_SCHEMA
    )
    sort_cols = ["length", "doc_key", "start", "piece_id"]
    ranked = with_positions(pieces.select(*sort_cols), sort_cols, "rank", work_dir).rows
    return (
        ranked.join(F.broadcast(plan), "length")
        .withColumn("k", F.expr("rank - first_rank"))
        .where("k >= 0 AND k < pieces")
        .selectExpr(
            "piece_id",
            "position + k div abreast * stride + k % abreast * length AS position",
            "placed_by",
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    depth: int = 3,
    max_padding: float = 0.02,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack every token once into sequences of at most `window` tokens.

    Documents are split into full windows plus a remainder. Non-negative least squares chooses how often to repeat
    each combination of up to `depth` lengths that fills a window, and pieces left after rounding are packed greedily.
    Pieces that would still leave more than the fraction `max_padding` of a window empty are concatenated and split
    at window boundaries; set it to 1 to disable this. Only the length histogram (at most `window` rows) is collected
    to the driver. Sequences with the same piece lengths have consecutive ids, so shuffle them before training.

    Returns one row per piece: `doc_id`, `start` in the document, `length`, `doc_tokens`, `sequence_id`, `offset` in
    the sequence (contiguous from 0), `placed_by` and `ids`.

    Null or empty text produces only `end_id`. Every row is packed, even if its id is null or duplicated. Pieces of
    equal length are assigned in document order, so the output is deterministic. Other columns are ignored. Empty
    input produces no pieces.
    """
    if window < 1 or not 1 <= depth <= 3:
        raise ValueError("The window must be positive and the depth from 1 to 3")
    with workspace(docs.sparkSession) as work_dir:
        pieces = materialize(
            _chunk_documents(docs, tokenizer_path, window, end_id), "pieces"
        )
        positions = materialize(
            _assign_positions(pieces, window, depth, max_padding, work_dir), "places"
        )
    capacity_sql = f"{window} - position % {window}"
    # Positions grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the token data.
    parts = pieces.join(positions.hint("shuffle_hash"), "piece_id").selectExpr(
        "*",
        f"stack(2, 0L, least(length, {capacity_sql}), {capacity_sql}, length - ({capacity_sql})) AS (skipped, part_length)",
    )
    return parts.where("part_length > 0").selectExpr(
        "doc_key.doc_id",
        "start + skipped AS start",
        "part_length AS length",
        "doc_tokens",
        f"(position + skipped) div {window} AS sequence_id",
        f"(position + skipped) % {window} AS offset",
        "placed_by",
        f"substring(ids, int(skipped * {ID_BYTES} + 1), int(part_length * {ID_BYTES})) AS ids",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return each `sequence_id` with `ids` padded to `window`, and its pieces' `doc_ids` and `lengths` for masking."""
    pad_literal = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    sequences = pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts")
    )
    concat_sql = "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    padded_sql = f"rpad({concat_sql}, {window * ID_BYTES}, {pad_literal}) AS ids"
    return sequences.selectExpr(
        "sequence_id", padded_sql, "parts.doc_id AS doc_ids", "parts.length AS lengths"
    )
