"""Approximate maximum inner product search, using one pruned proximity graph per shard."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.llm.batches import to_list_array, to_matrix
from quayhouse.llm.graph_index import (
    GraphConfig,
    build_graph,
    insertion_order,
    search_graph,
)
from quayhouse.operators.picking import top_n_per_group
from quayhouse.scratch import materialize

_NODE_SCHEMA = "shard INT, node INT, vec_ids ARRAY<BIGINT>, vector ARRAY<DOUBLE>, neighbours ARRAY<INT>"


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.where(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)"
    )


def _resize_vector(dimensions: int) -> str:
    """Return SQL to zero-pad or truncate `vector` to `dimensions`. Truncated components would only multiply zeros."""
    return f"slice(concat(vector, array_repeat(0D, {dimensions} - size(vector))), 1, {dimensions}) AS vector"


def _partition_by_group(df: DataFrame, num_groups: int, group_col: str):
    """Group by an integer id below `num_groups`, with one partition per group because the work is compute-bound."""
    return df.repartitionById(num_groups, group_col).groupBy(group_col)


def _select_top_k(
    nodes: np.ndarray,
    scores: np.ndarray,
    vec_ids: pa.Array,
    query_ids: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the top `k` vector ids from each query's candidate `nodes`, excluding the query's own id."""
    # One node may hold only the query's own id, so keep nodes scoring at least as high as the (k + 1)th best.
    sorted_scores = np.sort(np.where(nodes >= 0, scores, -np.inf), axis=1)
    query_idx, beam_idx = np.nonzero(
        (nodes >= 0) & ~(scores < sorted_scores[:, [-min(k + 1, nodes.shape[1])]])
    )
    ids = pc.list_slice(vec_ids, 0, k + 1).take(nodes[query_idx, beam_idx])
    hit_idx = pc.list_parent_indices(ids).to_numpy()
    ids = pc.list_flatten(ids).to_numpy()
    query_idx, score = query_idx[hit_idx], scores[query_idx, beam_idx][hit_idx]
    order = np.lexsort([ids, -score, query_idx])
    order = order[(ids != query_ids[query_idx])[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[order]],
            "vec_id": ids[order],
            "score": score[order],
        }
    )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded graph index for inner product search.

    `nodes` can be saved as a regular table. It has one row per shard and distinct vector, with that vector's
    `vec_ids` and `neighbours`.
    """

    nodes: DataFrame
    shards: int
    dimensions: int

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        beam: int = 128,
        block_queries: int = 4096,
    ) -> DataFrame:
        """Return the approximate top `k` matches by inner product for each query, excluding its own `vec_id`.

        Queries are split into blocks of about `block_queries` rows. Each task searches one shard for one block,
        with a beam width of `beam`. Returns `query_id`, a 1-based `rank`, `vec_id` and the exact `score`. Ties go to
        the smaller id, and all candidates are returned if there are at most `k`. Queries that are not valid for
        indexing return no rows. If an id has several vectors, its highest score is used.
        """
        queries = (
            _filter_valid_vectors(queries)
            .selectExpr("vec_id", _resize_vector(self.dimensions))
            .distinct()
        )
        num_blocks = max(1, -(-queries.count() // block_queries))
        beam_width = max(beam, k + 1)
        block_id_sql = f"int(pmod(xxhash64(vec_id, vector), {num_blocks}))"
        task_queries = queries.selectExpr(
            "*",
            f"explode(sequence({block_id_sql}, {num_blocks * self.shards - 1}, {num_blocks})) AS task",
        )
        task_nodes = self.nodes.selectExpr(
            "*",
            f"explode(sequence(shard * {num_blocks}, (shard + 1) * {num_blocks} - 1)) AS task",
        )

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(block) or not len(shard):
                return pa.schema(
                    {
                        "query_id": pa.int64(),
                        "vec_id": pa.int64(),
                        "score": pa.float64(),
                    }
                ).empty_table()
            shard = shard.sort_by("node")
            graph = to_matrix(shard["neighbours"])
            vectors = to_matrix(shard["vector"])
            candidates, scores = search_graph(
                vectors, graph, to_matrix(block["vector"]), beam_width
            )
            return _select_top_k(
                candidates,
                scores,
                shard["vec_ids"].combine_chunks(),
                block["vec_id"].to_numpy(),
                k,
            )

        cogrouped = _partition_by_group(
            task_queries, num_blocks * self.shards, "task"
        ).cogroup(_partition_by_group(task_nodes, num_blocks * self.shards, "task"))
        hits = cogrouped.applyInArrow(
            search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        ).repartition("query_id")
        hits = hits.groupBy("query_id", "vec_id").agg(F.expr("max(score) AS score"))
        ranked = top_n_per_group(
            hits, ["query_id"], ["score DESC", "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def build_index(
    embeddings: DataFrame, shard_rows: int = 8192, config: GraphConfig = GraphConfig()
) -> VectorIndex:
    """Index each `embedding` by `vec_id`, building one graph per shard of about `shard_rows` rows.

    Rows are hash-partitioned into shards, so clusters of vectors do not cause skew. Larger shards make searches
    cheaper but reduce build parallelism.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or have a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated, and identical vectors in a shard share one
    node. Other columns are ignored. Empty input produces an index that returns no matches.
    """
    vectors = _filter_valid_vectors(embeddings)
    num_rows, dimensions = vectors.selectExpr(
        "count(1)", "coalesce(max(size(vector)), 1)"
    ).first()
    num_shards = max(1, -(-num_rows // shard_rows))
    vectors = vectors.selectExpr("vec_id", _resize_vector(dimensions)).distinct()

    def build_shard(table: pa.Table) -> pa.Table:
        unique_vectors, vector_idx = np.unique(
            to_matrix(table["vector"]), axis=0, return_inverse=True
        )
        order = insertion_order(unique_vectors)
        ids = table["vec_id"].to_numpy()
        offsets = np.append(0, np.cumsum(np.bincount(vector_idx))).astype(np.int32)
        return pa.table(
            {
                "shard": table["shard"][: len(order)],
                "node": np.arange(len(order), dtype=np.int32),
                "vec_ids": pa.ListArray.from_arrays(
                    offsets, ids[np.lexsort([ids, vector_idx])]
                ).take(order),
                "vector": to_list_array(unique_vectors[order]),
                "neighbours": to_list_array(build_graph(unique_vectors[order], config)),
            }
        )

    sharded = vectors.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id, vector), {num_shards})) AS shard"
    )
    nodes = _partition_by_group(sharded, num_shards, "shard").applyInArrow(
        build_shard, _NODE_SCHEMA
    )
    return VectorIndex(materialize(nodes, "vector-index"), num_shards, dimensions)
