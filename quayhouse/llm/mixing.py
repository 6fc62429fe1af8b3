"""Mix sources to target weights by apportioning fixed-size blocks of words among them.

A source's *stream* is its documents in seeded random order, repeated for each allowed epoch and split into blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.llm.corpus import document_key, deduplicate_by_key, words
from quayhouse.llm.steps import with_positions, workspace
from quayhouse.operators.joins import join_group_aggregate, join_null_safe
from quayhouse.operators.numbering import running_total
from quayhouse.scratch import CountedFrame, materialize, materialize_with_count

# The block size is reduced until sources average this many blocks, which keeps the rounding error under 1%.
BLOCKS_PER_SOURCE = 256


@dataclass(frozen=True)
class MixResult:
    """Result of `mix_sources`: `quotas` counts `blocks` per `source` and `shard`, and `spans` lists their contents.

    A span covers `words` words of document `doc_id`, starting at `first_word`, in the given `epoch`.
    """

    quotas: DataFrame
    spans: DataFrame
    block_words: int
    _documents: DataFrame

    def documents(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, source `target`, words `taken` and `source`."""
        sampled_words = self.spans.groupBy("row_id").agg(F.expr("sum(words) AS taken"))
        return self._documents.join(sampled_words, "row_id", "left").selectExpr(
            "doc_key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "source",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of the mixed `docs` in full, once per epoch that samples at least half of its words."""
        words_per_epoch = self.spans.groupBy("row_id", "doc_key", "size", "epoch").agg(
            F.expr("sum(words) AS words")
        )
        return (
            deduplicate_by_key(docs, "source")
            .join(words_per_epoch.where("2 * words >= size"), "doc_key")
            .select("row.*")
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with nulls last."""
    sources = with_positions(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "position", None
    ).rows
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", weights[(F.col("position") % len(cycle)).cast("int")].alias("weight")
    )


def _with_targets(sources: DataFrame, word_budget: int) -> DataFrame:
    """Allocate `word_budget` by `weight`, capping each target at its `supply` and redistributing the excess."""
    scale = 0.0
    while True:
        is_exhausted = F.col("supply") <= F.col("weight") * scale
        exhausted_supply, active_weight = sources.select(
            F.sum(F.when(is_exhausted, F.col("supply"))),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        next_scale = (
            (word_budget - (exhausted_supply or 0)) / active_weight
            if active_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumns(
                {
                    "target": F.least("supply", F.col("weight") * scale),
                    "exhausted": is_exhausted,
                }
            )
        scale = next_scale


def apportion(
    sources: DataFrame, block_words: int, shard_blocks: int, work_dir: str | None = None
) -> DataFrame:
    """Allocate blocks to sources and shards with the Sainte-Laguë method.

    A source's successive blocks have the quotients `target` / 1, / 3, / 5 ..., and the highest are selected, with
    ties broken by source in code point order. An `exhausted` source gets its whole `supply`. Selected blocks fill
    shards in quotient order. The method is house-monotone (a larger total never reduces a source's allocation), so
    every prefix of the shards is also apportioned proportionally.

    Returns `shard`, `source`, the source's quota of `blocks` in that shard, and its block count in `earlier` shards.
    """
    n_active_sources, active_target = (
        sources.where("NOT exhausted")
        .selectExpr("count(1)", "coalesce(sum(target), 0)")
        .first()
    )
    block_budget = round(active_target / block_words)
    # Upper bound: a source gets at most its share of a budget increased by half a block per active source.
    max_blocks = f"ceil(target * {(block_budget + n_active_sources / 2 + 1) / max(active_target, 1)}D)"
    available_blocks = f"ceil(supply / {block_words})"
    quotients = (
        sources.where("target > 0")
        .selectExpr(
            "source",
            "target",
            "exhausted",
            f"if(exhausted, {available_blocks}, least({available_blocks}, {max_blocks})) AS bids",
        )
        .selectExpr("*", "ceil(sqrt(bids)) AS step")
        .selectExpr("*", "explode(sequence(0, bids - 1, step)) AS first")
        .repartition("source", "first")
        .selectExpr(
            "*", "explode(sequence(first, least(first + step, bids) - 1)) AS seat"
        )
        .selectExpr(
            "source", "exhausted", "seat", "target / (2 * seat + 1) AS quotient"
        )
    )
    sort_keys = [F.desc("quotient"), F.asc_nulls_last("source")]
    ranked = with_positions(quotients, ["exhausted", *sort_keys], "rank", work_dir).rows
    allocations = with_positions(
        ranked.where(f"exhausted OR rank < {block_budget}").drop("rank"),
        sort_keys,
        "rank",
        work_dir,
    ).rows
    return allocations.groupBy(
        F.expr(f"rank div {shard_blocks} AS shard"), "source"
    ).agg(F.expr("count(1) AS blocks"), F.expr("min(seat) AS earlier"))


def _select_blocks(
    quotas: DataFrame, sources: CountedFrame, block_words: int, seed: int
) -> DataFrame:
    """Return `source`, `block` and `shard`, filling quotas with consecutive stream blocks from a seeded offset.

    Consecutive blocks split only a few documents per source and sample all documents about equally often. The
    partial block at the end of a stream is selected last.
    """
    full_block_counts = sources.few(
        sources.rows.selectExpr("source", f"supply div {block_words} AS full_blocks")
    )
    allocations = join_group_aggregate(
        quotas, full_block_counts, ["source"]
    ).selectExpr("*", "explode(sequence(earlier, earlier + blocks - 1)) AS k")
    block_expr = f"if(k < full_blocks, (pmod(xxhash64({seed}L, source), full_blocks) + k) % full_blocks, k) AS block"
    return allocations.selectExpr("source", block_expr, "shard")


def _assign_offsets(sizes: CountedFrame, sources: CountedFrame, seed: int) -> DataFrame:
    """Add each document's source statistics and its word `offset` in the first epoch of the stream."""
    hashed_docs = sizes.rows.selectExpr("*", f"xxhash64({seed}L, doc_key) AS draw")
    # Bucket by hash range so that even the largest source is split into buckets of about sqrt(total rows) rows.
    bucket_expr = (
        f"shiftright(draw, {64 - max(10, math.ceil(sizes.count.bit_length() / 2))})"
    )
    running_totals = running_total(
        hashed_docs,
        ["source"],
        ["draw", "doc_key", "row_id"],
        bucket_expr,
        "size",
        "stop",
    )
    source_stats = sources.few(sources.rows.select("source", "source_size", "target"))
    return join_group_aggregate(
        running_totals.selectExpr("*", "stop - size AS offset").drop("draw", "stop"),
        source_stats,
        ["source"],
    )


def _compute_spans(
    documents: DataFrame, blocks: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    overlaps = (
        documents.where("size > 0")
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr(
            "row_id",
            "doc_key",
            "source",
            "size",
            "epoch",
            "epoch * source_size + offset AS begin",
        )
        .selectExpr(
            "*",
            f"explode(sequence(begin div {block_words}, (begin + size - 1) div {block_words})) AS block",
        )
    )
    return join_null_safe(overlaps, blocks, ["source", "block"]).selectExpr(
        *("shard", "source", "block", "doc_key.doc_id", "epoch"),
        f"greatest(block * {block_words} - begin, 0) AS first_word",
        f"least((block + 1) * {block_words} - begin, size) - first_word AS words",
        *("size", "row_id", "doc_key"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixResult:
    """Sample `total_words` words (default: the word count of `docs`) in proportion to the `weight` of each `source`.

    No word is sampled more than `max_epochs` times; a small source's shortfall is redistributed by weight. Blocks
    have at most `block_words` words, and every shard but the last has `shard_blocks` blocks. Texts are scanned once,
    to count their words. The result is deterministic for a given seed, regardless of partitioning.

    Null or empty texts have size 0 and are never sampled; long texts span multiple blocks. Null is a valid source.
    A source without a positive weight is not sampled, and one with several weights uses the largest. Each row is a
    document, even if its id is null or duplicated. Other columns are ignored. Empty input returns an empty mix.
    """
    if min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError("max_epochs, block_words and shard_blocks must be positive")
    with workspace(docs.sparkSession) as work_dir:
        sizes = docs.select(
            document_key("source"),
            "source",
            F.expr(f"bigint(size({words('text')})) AS size"),
        )
        sizes = materialize_with_count(
            sizes.withColumn("row_id", F.monotonically_increasing_id()),
            "sizes",
            work_dir,
        )
        sources = join_null_safe(
            sizes.rows.groupBy("source").agg(F.expr("sum(size) AS source_size")),
            weights.groupBy("source").agg(F.expr("double(max(weight)) AS weight")),
            ["source"],
            "left",
        ).selectExpr(
            "source",
            "source_size",
            "greatest(weight, 0D) AS weight",
            f"source_size * {max_epochs} AS supply",
        )
        sources = materialize_with_count(sources, "sources")
        word_budget = (
            (sources.rows.selectExpr("sum(source_size)").first()[0] or 0)
            if total_words is None
            else total_words
        )
        sources = CountedFrame(_with_targets(sources.rows, word_budget), sources.count)
        block_words = max(
            1,
            min(
                block_words, word_budget // (BLOCKS_PER_SOURCE * max(sources.count, 1))
            ),
        )
        quotas = materialize(
            apportion(sources.rows, block_words, shard_blocks, work_dir), "quotas"
        )
        documents = materialize(_assign_offsets(sizes, sources, int(seed)), "streams")
    blocks = _select_blocks(quotas, sources, block_words, int(seed))
    return MixResult(
        quotas,
        _compute_spans(documents, blocks, block_words, max_epochs),
        block_words,
        documents,
    )
