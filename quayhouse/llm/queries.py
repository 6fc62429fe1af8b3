"""Predefined jobs over the corpus tables in a data directory. Each job takes `(spark, data_dir)`."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayhouse.llm.corpus import read_table
from quayhouse.llm.host_quality import evaluate_quality_by_host
from quayhouse.llm.line_dedup import dedup_lines
from quayhouse.llm.main_text import extract_main_text
from quayhouse.llm.mixing import assign_cyclic_weights, mix_sources
from quayhouse.llm.near_duplicates import find_near_duplicate_groups
from quayhouse.llm.neighbours import build_index
from quayhouse.llm.packing import pack_documents
from quayhouse.llm.pii import detect_pii
from quayhouse.llm.pii_patterns import RECOGNIZERS
from quayhouse.llm.token_store import write_token_store
from quayhouse.llm.tokens import resolve_tokenizer_path
from quayhouse.scratch import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
STORE_TOKENIZER = "word_bpe_49k.json"


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages"), carry=("page_id", "url")
    )
    return extracted.select("carried.*", "text", "n_chars", "n_blocks", "n_main_blocks")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and failed rules, and whether it and its host pass the filter."""
    return evaluate_quality_by_host(
        read_table(spark, data_dir, "documents")
    ).documents.selectExpr(
        *(
            "carried.doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        *(
            "kept",
            "array_join(failed_rules, ',') AS failed_rules",
            "host",
            "host_rate",
            "host_rejected",
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs)).documents()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that share 80% of their words with an earlier line."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "carried.doc_id",
        "text",
        "n_lines",
        "n_removed",
        "array_join(removed_lines, ',') AS removed_lines",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC32 checksum."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "placed_by",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return piece_checksums(
        pack_documents(
            read_table(spark, data_dir, "documents"),
            resolve_tokenizer_path(PACKING_TOKENIZER),
        )
    )


def _token_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["tokens"].values.to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:stop])
            for start, stop in pairwise(batch["tokens"].offsets.to_pylist())
        ]
        yield batch.drop_columns("tokens").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, token count and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    store_dir = new_scratch_path(spark, "token-store")
    metadata_cols = [column for column in ("lang", "source") if column in docs.columns]
    stored_docs = write_token_store(
        docs, store_dir, resolve_tokenizer_path(STORE_TOKENIZER), metadata_cols
    ).documents()
    stored_docs = stored_docs.select("doc_id", "start", "n_tokens", "tokens")
    return stored_docs.mapInArrow(
        _token_checksums, stored_docs.drop("tokens").schema.add("ids_crc32", "long")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, plus per-kind counts and a hash of its `certain` spans."""
    detections = detect_pii(read_table(spark, data_dir, "documents")).documents
    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]
    spans_template = "array_join(transform({}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')"
    return detections.selectExpr(
        "*", "filter(spans, it -> it.certain) AS base"
    ).selectExpr(
        "carried.doc_id",
        *(
            f"bigint(size(filter(base, it -> it.kind = '{kind}'))) AS n_{kind}"
            for kind in certain_kinds
        ),
        f"sha2({spans_template.format('base')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose `vec_id` is a multiple of 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return build_index(embeddings).search(embeddings.where("vec_id % 20 = 0"), k=20)
