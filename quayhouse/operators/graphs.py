"""Connected components and shortest paths using iterative joins. Each iteration is materialized to shared storage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.filesystem import TempFolder
from quayhouse.operators.joins import (
    broadcast_if_small,
    join_group_aggregate,
    union_all,
)
from quayhouse.scratch import materialize_with_metrics, get_scratch_root

# Number of edges that a task buffers and contracts at once.
EDGES_IN_MEMORY = 1_000_000

# Maximum candidate paths per iteration for path doubling. Above this, extending by a single edge is cheaper.
DOUBLING_BUDGET = 50_000_000


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Contract edges into stars, linking each node directly to the smallest node in its component."""
    endpoints = np.array(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    (left, right), roots = node_indices.reshape(endpoints.shape), np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.record_batch({"node": nodes, "other": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_IN_MEMORY:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def _run_large_small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to the smallest node in its neighbourhood."""

    def with_min_neighbour(df: DataFrame, neighbours: DataFrame) -> DataFrame:
        min_neighbours = neighbours.groupBy("node").agg(
            F.expr("least(node, min(other)) AS lowest")
        )
        return join_group_aggregate(
            df, broadcast_if_small(min_neighbours, 2 * edge_count), ["node"]
        )

    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    large_star = with_min_neighbour(
        symmetric_edges.where("other > node"), symmetric_edges
    ).selectExpr("other AS node", "lowest AS other")
    return (
        with_min_neighbour(large_star, large_star)
        .selectExpr("if(other = lowest, node, other) AS node", "lowest AS other")
        .distinct()
    )


def connected_components(
    edges: DataFrame, edge_count: int | None = None, scratch_dir: str | None = None
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` are pairs of long integers. This uses the alternating large-star and small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It shortens paths
    geometrically, never adds edges, and handles high-degree nodes by partial aggregation. Between steps, each
    task contracts the edges in its own partition. Once the measured edge count shows that all remaining edges
    fit in one task, a final contraction completes the result. Pass `edge_count` if the count is already known.
    """
    spark = edges.sparkSession
    edges = edges.toDF("node", "other").where("node != other")
    previous_metrics = None
    previous_folder = None
    while True:
        fits_in_memory = edge_count is not None and edge_count <= EDGES_IN_MEMORY
        if fits_in_memory:
            edges = edges.coalesce(1)
        elif previous_metrics:
            edges = _run_large_small_star(edges, edge_count)
        folder = TempFolder(spark, scratch_dir or get_scratch_root(spark), "components")
        edges, metrics = materialize_with_metrics(
            edges.mapInArrow(_contract_partition, "node BIGINT, other BIGINT"),
            "edges",
            folder.location,
            edges="count(1)",
            ends="sum(CAST(node AS DECIMAL(20)) + other)",
        )
        if previous_folder:
            previous_folder.remove()
        # Any step that changes the edges lowers their count or endpoint sum, so unchanged metrics mean convergence.
        if fits_in_memory or metrics == previous_metrics:
            return edges.toDF("node", "root")
        previous_metrics = metrics
        edge_count = metrics["edges"]
        previous_folder = folder


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return `source`, `target` and shortest path `length` for every pair of nodes connected by directed `edges`.

    Runs a breadth-first search from all nodes at once. Within `DOUBLING_BUDGET`, the frontier is extended
    by all paths found so far instead of by a single edge, which doubles the search depth per iteration.
    """
    unit_edges = (
        edges.toDF("source", "target")
        .where("source != target")
        .distinct()
        .withColumn("length", F.lit(1))
    )
    direct_paths, edge_metrics = materialize_with_metrics(
        unit_edges, "chains", links="count(1)", targets="approx_count_distinct(target)"
    )
    path_dfs = [direct_paths]
    path_count = edge_metrics["links"]
    frontier = direct_paths
    frontier_count = edge_metrics["links"]
    depth = 1
    while frontier_count:
        use_doubling = frontier_count * edge_metrics["targets"] <= DOUBLING_BUDGET
        extensions, extension_count = (
            (union_all(path_dfs), path_count)
            if use_doubling
            else (direct_paths, edge_metrics["links"])
        )
        depth += depth if use_doubling else 1
        new_paths = (
            frontier.toDF("source", "via", "so_far")
            .join(
                broadcast_if_small(
                    extensions.toDF("via", "target", "more"), extension_count
                ),
                "via",
            )
            .where("source != target")
            .groupBy("source", "target")
            .agg(F.expr("min(so_far + more) AS length"))
            .join(
                broadcast_if_small(union_all(path_dfs), path_count),
                ["source", "target"],
                "left_anti",
            )
        )
        frontier_filter = f"length = {depth}"
        new_paths, metrics = materialize_with_metrics(
            new_paths, "chains", new="count(1)", frontier=f"count_if({frontier_filter})"
        )
        path_dfs.append(new_paths)
        path_count += metrics["new"]
        frontier = new_paths.where(frontier_filter)
        frontier_count = metrics["frontier"]
    return union_all(path_dfs)
