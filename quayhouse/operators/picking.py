"""Select the first, last or top N rows of each group.

Spark optimizes a filter on `row_number` into a window group limit that also runs before the shuffle, so each
map task emits only its own top rows and a skewed group costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    `group_by` and `order_by` hold SQL expressions; a sort expression may end in DESC.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number_expr} AS {rank_col}").where(
        f"{rank_col} <= {int(limit)}"
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Nulls are grouped like any other value."""
    return top_n_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")


def last_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group (last-write-wins deduplication)."""
    return first_per_group(df, group_by, [f"{column} DESC" for column in order_by])
