"""Find connected components of matching nodes that share a group, even if a group is too large for one task.

Groups are split into blocks, and tasks process *tiles* of at most two blocks. Each tile emits only a spanning
forest, so matching pairs are never enumerated. A group of duplicates takes linear time. Only members outside a
group's largest component need to be compared against every block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.llm.batches import group_consecutive_rows
from quayhouse.operators.graphs import connected_components
from quayhouse.operators.joins import join_group_aggregate
from quayhouse.scratch import materialize_with_count, materialize_with_metrics

# Takes a tile's rows and returns a function that maps (row index, candidate indices) to a boolean match mask.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

# One in this many members is replicated to a second block, which connects the blocks of a group of duplicates.
PROBE_BLOCK_FACTOR = 8

_EDGES_PER_BATCH = 100_000


def _find_spanning_edges(
    count: int, matches: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest, comparing each row only with unvisited rows."""
    unvisited, frontier = np.arange(count), []
    while len(unvisited) > (0 if frontier else 1):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        row = frontier.pop()
        is_match = matches(row, unvisited)
        neighbours, unvisited = unvisited[is_match].tolist(), unvisited[~is_match]
        frontier += neighbours
        yield from ((row, neighbour) for neighbour in neighbours)


def _link_tiles(placed: DataFrame, payload: DataFrame, matcher: Matcher) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
            )

        edges = []
        for tile in group_consecutive_rows(batches, "tile"):
            nodes = tile["node"].to_pylist()
            edges += (
                (nodes[src], nodes[dst])
                for src, dst in _find_spanning_edges(len(nodes), matcher(tile))
            )
            if len(edges) >= _EDGES_PER_BATCH:
                yield to_batch(edges)
                edges = []
        yield to_batch(edges)

    tiles = (
        placed.select("tile", "node")
        .join(payload, "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(find_edges, "node BIGINT, other BIGINT")


def _find_candidate_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Return the members of groups of two or more, with their `blocks` count. Groups are deduplicated by membership."""
    groups = members.groupBy("group_id").agg(
        F.expr("count(1) AS members"),
        F.expr("min(node) AS first"),
        F.expr("bit_xor(xxhash64(node)) AS membership"),
        F.expr(f"ceil(sum(weight) / {block_weight}) AS blocks"),
    )
    distinct_groups = groups.where("members > 1").groupBy(
        "members", "first", "membership", "blocks"
    )
    distinct_groups = distinct_groups.agg(F.expr("min(group_id) AS group_id"))
    return members.join(
        distinct_groups.selectExpr("group_id", "least(blocks, members) AS blocks"),
        "group_id",
    )


def _build_remaining_tiles(
    split_groups: DataFrame, roots: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component with every other member of the group."""
    member_roots = split_groups.join(roots, "node", "left").selectExpr(
        "group_id", "node", "weight", "coalesce(root, node) AS root"
    )
    groups = (
        member_roots.groupBy("group_id", "root")
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy("group_id")
        .agg(
            F.expr("max(struct(weight, root)).root AS largest"),
            F.expr(f"ceil(max(weight) / {block_weight}) AS inner_blocks"),
            F.expr(
                f"ceil((sum(weight) - max(weight)) / {block_weight}) AS outer_blocks"
            ),
        )
        .where("outer_blocks > 0")
    )
    block_pairs = join_group_aggregate(member_roots, groups, ["group_id"]).selectExpr(
        "group_id",
        "node",
        "if(root = largest, outer_blocks + pmod(hash(node), inner_blocks), pmod(hash(node), outer_blocks)) AS block",
        "explode(sequence(0, outer_blocks + if(root = largest, 0, inner_blocks) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "xxhash64(group_id, least(block, other), greatest(block, other)) AS tile",
        "node",
    )


def find_matching_components(
    members: DataFrame,
    payload: DataFrame,
    matcher: Matcher,
    block_weight: int,
    work_dir: str,
) -> DataFrame:
    """Return each matched `node`, including roots, with its `root`: the smallest node id in its component.

    `members` has the BIGINT columns `group_id`, `node` and a positive `weight`. Each block's total weight is about
    `block_weight`. `payload` holds the columns that `matcher` reads, keyed by `node`. The result does not depend on
    how groups are split into blocks.
    """
    candidates, metrics = materialize_with_metrics(
        _find_candidate_groups(members, block_weight),
        "groups",
        work_dir,
        blocks="max(blocks)",
    )
    primary_block, probe_block = (
        f"pmod(xxhash64(group_id, node, {salt}), blocks)" for salt in (1, 2)
    )
    blocks_sql = f"array_distinct(array({primary_block}, if(xxhash64(group_id, node) % {PROBE_BLOCK_FACTOR} = 0, {probe_block}, {primary_block})))"
    tiles = candidates.selectExpr("*", f"explode({blocks_sql}) AS block").withColumn(
        "tile", F.xxhash64("group_id", "block")
    )
    edges = materialize_with_count(
        _link_tiles(tiles, payload, matcher), "links", work_dir
    )
    roots = connected_components(edges.rows, edges.count, work_dir)
    if (metrics["blocks"] or 0) > 1:
        tiles = materialize_with_count(
            _build_remaining_tiles(candidates.where("blocks > 1"), roots, block_weight),
            "tiles",
            work_dir,
        )
        if tiles.count:
            extra_edges = materialize_with_count(
                _link_tiles(tiles.rows, payload, matcher), "links", work_dir
            )
            roots = connected_components(
                roots.union(extra_edges.rows), edges.count + extra_edges.count, work_dir
            )
    return roots.union(roots.selectExpr("root AS node", "root").distinct())
