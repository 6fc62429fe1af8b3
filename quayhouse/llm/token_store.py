"""Store a tokenized corpus as Parquet list columns, optimized for selective reads.

`<folder>/tokens` has one row per document, sorted by document within and across its files (shards).
`<folder>/shards` has one row per shard. It is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.llm.batches import slice_by_text_size
from quayhouse.llm.corpus import pack_columns, document_key
from quayhouse.llm.tokens import END_ID, make_encoder_factory


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet encoding and sizing options. Readers skip row groups using statistics and pages using the page index."""

    token_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_documents: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the writer options. Parquet v2 delta-encodes integer columns that are not dictionary-encoded."""
        monotonic_columns = ("doc_id", "shard_start", "shard_stop")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
            "parquet.enable.dictionary#tokens.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.token_encoding],
            **{
                f"parquet.enable.dictionary#{column}": False
                for column in monotonic_columns
            },
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store. The `start` column is a token offset into the whole corpus."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Return `shard`, `documents`, `first_doc_id`, `last_doc_id`, `first_token` and `shard_tokens` per file."""
        return self.spark.read.parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens`, `tokens` and `metadata` (if stored) for each document.

        Filters on `doc_id` and metadata are pushed down to Parquet, and `tokens` is pruned when unused.
        """
        return self._placed(self._stored())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the token IDs at corpus offsets [`start`, `stop`) as `doc_id`, `start` and `tokens`."""
        shards_df = self.shards().where(
            f"first_token < {int(stop)} AND first_token + shard_tokens > {int(start)}"
        )
        first, last = shards_df.selectExpr(
            *(f"{agg}(struct(shard, first_token))" for agg in ("min", "max"))
        ).first()
        predicate = "false"
        if first and start < stop:
            predicate = (
                f"(shard > {first.shard} OR shard = {first.shard} AND shard_stop > {start - first.first_token}) AND "
                f"(shard < {last.shard} OR shard = {last.shard} AND shard_start < {stop - last.first_token})"
            )
        start_expr = f"greatest(start, {int(start)})"
        stop_expr = f"least(start + n_tokens, {int(stop)})"
        tokens_expr = f"slice(tokens, int({start_expr} - start + 1), int({stop_expr} - {start_expr})) AS tokens"
        return self._placed(self._stored().where(predicate)).selectExpr(
            "doc_id", f"{start_expr} AS start", tokens_expr
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/tokens")

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per file is smaller than the file listing Spark already holds.
        shard_offsets_df = F.broadcast(self.shards().select("shard", "first_token"))
        return tokens_df.join(shard_offsets_df, "shard").selectExpr(
            "doc_id",
            "first_token + shard_start AS start",
            "shard_stop - shard_start AS n_tokens",
            *(
                column
                for column in ("tokens", "metadata")
                if column in tokens_df.columns
            ),
        )


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    metadata_columns: Sequence[str] = (),
    layout: ParquetLayout = ParquetLayout(),
    end_id: int = END_ID,
) -> TokenStore:
    """Tokenize each `text` in full, append `end_id` and write the token IDs to a new folder, sorted by `doc_id`.

    Texts are shuffled once and tokenized once. Each task computes offsets relative to its own file, and the shard
    table converts them to global offsets, which avoids a second pass over the tokens.

    A null or empty text yields only `end_id`, and each text is one row regardless of length. Null `doc_id` values
    sort last. Rows with a duplicate `doc_id` are all written, ordered by a hash of their text. `metadata_columns`
    are nested in a `metadata` struct, so they may have any name; other columns are ignored. Empty input produces
    an empty store.
    """
    spark = docs_df.sparkSession
    get_encoder = make_encoder_factory(spark, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_by_text_size(batches):
            tokens = get_encoder().encode(batch["text"], end_id)
            offsets = tokens_written + tokens.offsets.to_numpy().astype(np.int64)
            tokens_written = offsets[-1]
            columns = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(
                {
                    **columns,
                    "shard_start": offsets[:-1],
                    "shard_stop": offsets[1:],
                    "tokens": tokens,
                }
            )

    keyed_df = docs_df.select(
        document_key(),
        "doc_id",
        "text",
        *([pack_columns(metadata_columns, "metadata")] if metadata_columns else []),
    )
    sorted_df = (
        keyed_df.repartitionByRange("doc_key")
        .sortWithinPartitions("doc_key")
        .drop("doc_key")
    )
    schema = f"{sorted_df.drop('text').schema.toDDL()}, shard_start BIGINT, shard_stop BIGINT, tokens ARRAY<INT>"
    encoded_df = sorted_df.mapInArrow(encode_batches, schema).withColumn(
        "shard", F.spark_partition_id()
    )
    encoded_df.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")

    shards_df = (
        spark.read.parquet(f"{folder}/tokens")
        .groupBy("shard")
        .agg(
            F.expr("count(1) AS documents"),
            F.expr("min(doc_id) AS first_doc_id"),
            F.expr("max(doc_id) AS last_doc_id"),
            F.expr("max(shard_stop) AS shard_tokens"),
        )
    )
    first_token_expr = (
        "sum(shard_tokens) OVER (ORDER BY shard) - shard_tokens AS first_token"
    )
    shards_df.selectExpr("*", first_token_expr).write.parquet(f"{folder}/shards")
    return TokenStore(spark, folder)
