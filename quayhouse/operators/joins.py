"""Helpers for null-safe joins, attribute lookups and broadcasting only DataFrames known to be small."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of narrow rows (keys and codes) to broadcast.
BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def is_broadcastable(max_rows: int | None) -> bool:
    return max_rows is not None and max_rows <= BROADCAST_ROWS


def shuffled(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that neither side of the next join is broadcast.

    Spark estimates a projection's size as a share of the compressed files, which can be 100 times too low.
    """
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint to narrow rows if their measured upper bound is small; otherwise let Spark choose."""
    return rows.hint("broadcast") if is_broadcastable(max_rows) else rows


def broadcast_or_shuffle(rows: DataFrame, max_rows: int) -> DataFrame:
    """Like `broadcast_if_small`, but force a sort-merge join above the threshold, ignoring Spark's size estimate."""
    return rows.hint("broadcast") if is_broadcastable(max_rows) else shuffled(rows)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: str | None = None,
) -> DataFrame:
    """Perform a null-safe inner or left join, with an optional extra join condition."""
    renamed = {column: f"_other_{column}" for column in on}
    conditions = [f"{column} <=> {alias}" for column, alias in renamed.items()] + (
        [f"({where})"] if where else []
    )
    joined = left.join(
        right.withColumnsRenamed(renamed), F.expr(" AND ".join(conditions)), how
    )
    return (
        joined if how in ("left_semi", "left_anti") else joined.drop(*renamed.values())
    )


def join_group_aggregate(
    rows: DataFrame,
    aggregate_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: str | None = None,
) -> DataFrame:
    """Join rows to an aggregate with one row per group, allowing a skewed group to be split across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A plain
    join would reuse the aggregation's partitioning instead, while a null-safe join cannot.
    """
    return join_null_safe(rows, aggregate_df, on, how, where)


def add_lookup_columns(
    rows: DataFrame, column: str, table: DataFrame, key: str, **attributes: str
) -> DataFrame:
    """Add attributes from a lookup `table` by left joining `column` to its unique `key`.

    Each keyword argument maps a new column name to an expression over `table`. Rows with a null or unmatched
    key are kept and get nulls. The same table can be looked up in any number of roles. If it is too large
    to broadcast, adaptive query execution splits the rows of a hot key.
    """
    lookup_df = table.selectExpr(
        f"{key} AS _looked_up",
        *(f"{expr} AS {name}" for name, expr in attributes.items()),
    )
    return rows.join(lookup_df, F.expr(f"{column} = _looked_up"), "left").drop(
        "_looked_up"
    )


def join_skewed(
    rows: DataFrame, members: DataFrame, on: str, member_count: int, total_uses: int
) -> DataFrame:
    """Inner join to unique `members` on a join key that may be heavily skewed.

    The `uses` column holds each member's reference count, and these sum to at most `total_uses`. Fewer than
    `BROADCAST_ROWS` members can exceed 1 / `BROADCAST_ROWS` of that total. These hot members are broadcast to
    avoid shuffling their rows, and a shuffle join distributes the rest evenly.
    """
    if is_broadcastable(member_count):
        return rows.join(F.broadcast(members.drop("uses")), on)
    hot_members = F.broadcast(
        members.where(f"uses > {total_uses // BROADCAST_ROWS}").drop("uses")
    )
    return rows.join(hot_members, on).unionByName(
        rows.join(hot_members, on, "left_anti").join(shuffled(members.drop("uses")), on)
    )
