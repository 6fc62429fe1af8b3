"""Test the generic operators against pure Python references, using skewed data with a hot key in a third of the rows."""

import random

import pytest

from quayhouse.operators import graphs, joins, numbering
from quayhouse.operators.joins import join_skewed, add_lookup_columns
from quayhouse.operators.lists import explode_distinct, explode_duplicates
from quayhouse.operators.merges import count_changes, insert_if_absent
from quayhouse.operators.picking import first_per_group, last_per_group
from tests.brute_force.reports import compute_distances
from tests.brute_force.terms import group_by
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(5)
    return [
        (rng.choice(["hot", None, f"k{rng.randrange(40)}"]), key)
        for key in rng.sample(range(-500, 500), 600)
    ]


def create_df(spark, rows, schema="name STRING, key BIGINT"):
    return spark.createDataFrame(rows, schema)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def add_row_numbers(rows):
    return [
        (*row, row_number)
        for group in group_by(rows, lambda row: row[0]).values()
        for row_number, row in enumerate(sorted(group), 1)
    ]


def test_first_and_last_per_group_apply_limit_before_shuffle(spark, skewed):
    first_df = first_per_group(create_df(spark, skewed), ["name"], ["key"])
    assert_rows_equal(
        first_df, [row[:2] for row in add_row_numbers(skewed) if row[2] == 1]
    )
    for result_df in (
        first_df,
        last_per_group(create_df(spark, skewed), ["name"], ["key"]),
    ):
        assert "1, Partial" in get_executed_plan(result_df)


@pytest.mark.parametrize("at_most", [600, None], ids=["one task", "range blocks"])
def test_number_rows(spark, skewed, at_most, many_partitions):
    assert_rows_equal(
        numbering.number_rows(
            create_df(spark, skewed), ["name"], ["key"], "place", at_most
        ),
        add_row_numbers(skewed),
    )


def test_number_by_key_accumulates_offsets_across_blocks(spark, skewed, monkeypatch):
    monkeypatch.setattr(numbering, "KEY_BLOCK_BITS", 4)
    assert_rows_equal(
        numbering.number_by_key(create_df(spark, skewed), ["name"], "key", "place"),
        add_row_numbers(skewed),
    )


@pytest.mark.parametrize("hot_members", [3, 10, 1000])
def test_join_skewed_matches_inner_join(spark, skewed, monkeypatch, hot_members):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", hot_members)
    lookup_rows = [
        (name, name.upper(), len(group))
        for name, group in group_by(skewed, lambda row: row[0]).items()
        if name
    ]
    lookup_df = create_df(spark, lookup_rows, "name STRING, label STRING, uses BIGINT")
    joined_df = join_skewed(
        create_df(spark, skewed), lookup_df, "name", len(lookup_rows), len(skewed)
    )
    assert_rows_equal(
        joined_df, [(name, key, name.upper()) for name, key in skewed if name]
    )


def test_lookup_preserves_rows_with_null_and_unmatched_keys(spark):
    legs_df = create_df(spark, [(1, 2), (None, 9)], "origin INT, target INT")
    ports_df = create_df(spark, [("one", 1), ("two", 2)])
    enriched_df = add_lookup_columns(
        add_lookup_columns(legs_df, "origin", ports_df, "key", start="name"),
        "target",
        ports_df,
        "key",
        end="name",
    )
    assert_rows_equal(enriched_df, [(1, 2, "one", "two"), (None, 9, None, None)])


def test_insert_if_absent_keeps_earliest_row_regardless_of_arrival_order(spark):
    schema = "name STRING, origin STRING, key INT"
    existing_df = create_df(
        spark,
        [("old", None, 1), ("same", "2", 2), ("later", "3", 3), (None, "1", 4)],
        schema,
    )
    incoming_rows = [
        ("old", "1", 11),
        ("same", "2", 12),
        ("later", "2", 13),
        (None, "2", 14),
        ("new", "2", 15),
    ]
    changes = insert_if_absent(
        existing_df,
        create_df(spark, [*incoming_rows, ("new", "1", 16)], schema),
        ["name"],
        ["origin"],
        key="key",
    )
    # A late-arriving row with an earlier origin replaces the existing row and reuses its surrogate key.
    assert_rows_equal(changes.rows, [("later", "2", 3), ("new", "1", 16)])


def test_count_changes_distinguishes_null_from_empty_string(spark):
    schema = "name STRING, value STRING"
    before_df = create_df(
        spark, [("same", None), ("blanked", None), (None, "x")], schema
    )
    after_df = create_df(
        spark, [("same", None), ("blanked", ""), (None, "x"), ("new", None)], schema
    )
    assert_rows_equal(
        count_changes(before_df, after_df, ["name"], ["value"]), [(1, 1, 2)]
    )


def test_explode_distinct_and_duplicate_array_elements(spark):
    arrays_df = create_df(
        spark,
        [(["b", None, "A", "B", None, "c"], ["C"]), ([], None)],
        "own ARRAY<STRING>, known ARRAY<STRING>",
    )

    def dedup_key_sql(element):
        return f"struct(upper({element}))"

    def assert_elements(df, expected):
        assert_rows_equal(df.select("place", "member"), enumerate(expected))

    assert_elements(
        explode_distinct(arrays_df, "own", dedup_key_sql), ["b", None, "A", "c"]
    )
    assert_elements(
        explode_distinct(arrays_df, "own", dedup_key_sql, known="known"),
        ["b", None, "A"],
    )
    assert_elements(
        explode_distinct(arrays_df, "own", dedup_key_sql, when="false"),
        ["b", None, "A", "B", None, "c"],
    )
    assert_elements(explode_duplicates(arrays_df, "own", dedup_key_sql), ["B", None])


@pytest.mark.parametrize(
    "held", [2, 1000], ids=["hardly contracted", "contracted per task"]
)
def test_connected_components_on_path_star_and_disjoint_pairs(
    spark, many_partitions, configure, monkeypatch, held
):
    monkeypatch.setattr(graphs, "EDGES_IN_MEMORY", held)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(held)})
    nodes = random.Random(3).sample(range(-400, 400), 600)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], node) for node in nodes[300:500]),
        *zip(nodes[500::2], nodes[501::2]),
    ]
    adjacency = {
        node: [b for a, b in edges if a == node] + [a for a, b in edges if b == node]
        for node in nodes
    }
    roots = {node: min(compute_distances(adjacency, node)) for node in nodes}
    components_df = graphs.connected_components(
        create_df(spark, edges, "a BIGINT, b BIGINT")
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize(
    "budget", [0, 150, 10**9], ids=["single steps", "mixed", "doubling"]
)
def test_shortest_path_lengths(spark, monkeypatch, budget):
    monkeypatch.setattr(graphs, "DOUBLING_BUDGET", budget)
    edges = [(n, n + 1) for n in range(11)] + [(3, 0), (2, 6), (5, 5), (0, 1), (20, 4)]
    adjacency = {source: [b for a, b in edges if a == source] for source, _ in edges}
    expected = [
        (source, *node_distance)
        for source in adjacency
        for node_distance in compute_distances(adjacency, source).items()
        if node_distance[1]
    ]
    assert_rows_equal(
        graphs.shortest_path_lengths(
            create_df(spark, [*edges, (None, 1)], "a INT, b INT")
        ),
        expected,
    )
