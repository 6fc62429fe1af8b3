"""Find groups of near-duplicate documents with b-bit MinHash LSH and verify them on full shingle sets."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.llm.batches import to_list_array, to_matrix, slice_by_text_size
from quayhouse.llm.corpus import document_key, deduplicate_by_key
from quayhouse.llm.minhash import MinHash, iter_shingle_sets
from quayhouse.llm.steps import workspace
from quayhouse.llm.tiles import Matcher, find_matching_components
from quayhouse.operators.joins import join_group_aggregate
from quayhouse.operators.picking import first_per_group
from quayhouse.scratch import materialize, materialize_with_count

# A pair remains a candidate unless its estimated similarity is this many standard errors below the threshold.
MARGIN = 5.0

# Block sizes for splitting LSH buckets (in signatures) and candidate clusters (in shingles).
BLOCK_SIGNATURES = 1024
BLOCK_SHINGLES = 200_000

# Minimum weight of a document, in shingles. Limits the number of short documents in a block.
_MIN_SHINGLES = 400


def _compute_signatures(
    texts: DataFrame, shingle_words: int, minhash: MinHash
) -> DataFrame:
    """Compute each row's `n_shingles`, shingle set `fingerprint` (null if empty), LSH `buckets` and `signature`."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches):
            shingle_sets = list(iter_shingle_sets(batch["text"], shingle_words))
            minima = minhash.minima(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "fingerprint": pa.array(
                        [
                            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                            for shingles in shingle_sets
                        ],
                        pa.binary(),
                    ),
                    "buckets": to_list_array(minhash.band_keys(minima).view(np.int64)),
                    "signature": to_list_array(
                        minhash.signatures(minima).view(np.int64)
                    ),
                }
            )

    added_columns_ddl = "n_shingles BIGINT, fingerprint BINARY, buckets ARRAY<BIGINT>, signature ARRAY<BIGINT>"
    return texts.mapInArrow(
        hash_batches, f"{texts.drop('text').schema.toDDL()}, {added_columns_ddl}"
    )


def _make_minhash_matcher(minhash: MinHash, threshold: float) -> Matcher:
    min_similarity = (
        threshold - MARGIN * minhash.standard_error(threshold) - 1 / minhash.hashes
    )

    def matcher(tile: pa.RecordBatch):
        signatures = to_matrix(tile["signature"]).view(np.uint64)
        return (
            lambda row, other_rows: minhash.similarity(
                signatures[row], signatures[other_rows]
            )
            >= min_similarity
        )

    return matcher


def _make_exact_matcher(shingle_words: int, threshold: float) -> Matcher:
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )

    def matcher(tile: pa.RecordBatch):
        shingle_sets = list(iter_shingle_sets(tile["text"], shingle_words))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        ids_by_row = np.split(shingle_ids, np.cumsum(sizes))
        membership = np.zeros(len(vocabulary), np.int32)

        def meets_threshold(row: int, other_rows: np.ndarray) -> np.ndarray:
            membership[ids_by_row[row]] = 1
            is_shared = membership[
                np.concatenate([ids_by_row[other] for other in other_rows.tolist()])
            ]
            membership[ids_by_row[row]] = 0
            intersection_sizes = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[other_rows]) - sizes[other_rows],
                dtype=np.int64,
            )
            return denominator * intersection_sizes >= numerator * (
                sizes[row] + sizes[other_rows] - intersection_sizes
            )

        return meets_threshold

    return matcher


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least `threshold`.

    Identical shingle sets are deduplicated first. Sets that share an LSH band and pass the signature filter form
    candidate clusters. Only the candidates' texts are read again, and every link within a cluster is verified on
    the full shingle sets. Buckets and clusters are never capped; large ones are split into tiles.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the group), `kept`
    (whether `doc_id` equals `component_id`), `doc_key` and `first_key` (the key of the group's first document).

    A null, empty or blank text has no shingles and forms its own group. A text with fewer than `shingle_words` words
    is a single shingle, and long texts are never truncated. The threshold is inclusive. Null ids sort last, so
    `component_id` is null only if every id in the group is. Rows with duplicate ids are each grouped by their own
    text. Other columns are ignored. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and the threshold above 0 and at most 1"
        )
    texts = docs.select(document_key(), "text")
    with workspace(docs.sparkSession) as work_dir:
        signatures = materialize(
            _compute_signatures(texts, shingle_words, minhash), "signatures", work_dir
        )
        unique_sets = first_per_group(
            signatures.where("n_shingles > 0"), ["fingerprint"], ["doc_key"]
        )
        unique_sets = materialize(
            unique_sets.withColumn("node", F.monotonically_increasing_id()),
            "sets",
            work_dir,
        )

        buckets = unique_sets.selectExpr(
            "explode(buckets) AS group_id", "node", "1L AS weight"
        )
        minhash_matcher = _make_minhash_matcher(minhash, threshold)
        clusters = find_matching_components(
            buckets,
            unique_sets.select("node", "signature"),
            minhash_matcher,
            BLOCK_SIGNATURES,
            work_dir,
        )
        candidates = unique_sets.join(clusters, "node").selectExpr(
            "root AS group_id",
            "node",
            f"greatest(n_shingles, {_MIN_SHINGLES}) AS weight",
            "doc_key",
        )
        candidates = materialize_with_count(candidates, "candidates", work_dir)

        candidate_texts = texts.join(
            candidates.few(candidates.rows.select("doc_key", "node")), "doc_key"
        )
        candidate_texts = materialize(
            first_per_group(candidate_texts.drop("doc_key"), ["node"], ["node"]),
            "texts",
            work_dir,
        )
        exact_matcher = _make_exact_matcher(shingle_words, threshold)
        members = candidates.rows.select("group_id", "node", "weight")
        components = candidates.rows.join(
            find_matching_components(
                members, candidate_texts, exact_matcher, BLOCK_SHINGLES, work_dir
            ),
            "node",
        )
        components = join_group_aggregate(
            components,
            components.groupBy("root").agg(F.expr("min(doc_key) AS first_key")),
            ["root"],
        )

        canonical_keys = unique_sets.join(
            components.select("node", "first_key"), "node", "left"
        )
        canonical_keys = canonical_keys.selectExpr(
            "fingerprint", "coalesce(first_key, doc_key) AS first_key"
        )
        grouped_docs = signatures.join(canonical_keys, "fingerprint", "left")
        grouped_docs = grouped_docs.selectExpr(
            "doc_key", "n_shingles", "coalesce(first_key, doc_key) AS first_key"
        )
        return materialize(grouped_docs, "near-duplicates").selectExpr(
            *("doc_key.doc_id", "n_shingles", "first_key.doc_id AS component_id"),
            *("doc_key.doc_id <=> first_key.doc_id AS kept", "doc_key", "first_key"),
        )


def remove_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the first row of each `find_near_duplicate_groups` group, with all its columns. Duplicate rows appear once."""
    canonical_keys = (
        find_near_duplicate_groups(docs, **options)
        .where("doc_key = first_key")
        .select("doc_key")
        .distinct()
    )
    return (
        deduplicate_by_key(docs)
        .join(canonical_keys, "doc_key", "left_semi")
        .select("row.*")
    )
