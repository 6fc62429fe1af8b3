"""Consecutive row numbers and running totals within groups of any size.

A window partitioned by group processes each group in a single task. To avoid that, each group is split into
consecutive blocks: one window runs per block, and a second, much smaller one aggregates the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.operators.joins import join_null_safe
from quayhouse.scratch import materialize

# How many narrow rows a single task can number in a few seconds.
ROWS_PER_TASK = 250_000

# A block of unique integer keys holds at most 2 ** KEY_BLOCK_BITS rows.
KEY_BLOCK_BITS = 16


def fits_one_task(max_rows: int | None) -> bool:
    return max_rows is not None and max_rows <= ROWS_PER_TASK


def _running_window_sql(group_by: Sequence[str], order_by: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(group_by)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"


def running_total(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    block_expr: str,
    value: str,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of the integer `value` within each group, including the current row.

    `block_expr` must be non-decreasing when rows are sorted by `order_by`, and must produce small blocks.
    """
    with_block_df = rows.selectExpr("*", f"{block_expr} AS _block")
    block_keys = [*group_by, "_block"]
    offsets_df = (
        with_block_df.groupBy(*block_keys)
        .agg(F.expr(f"sum({value}) AS _total"))
        .selectExpr(
            *block_keys,
            f"sum(_total) {_running_window_sql(group_by, ['_block'])} - _total AS _earlier",
        )
    )
    partial_sums_df = with_block_df.selectExpr(
        "*", f"sum({value}) {_running_window_sql(block_keys, order_by)} AS _partial"
    )
    return (
        join_null_safe(partial_sums_df, offsets_df, block_keys)
        .selectExpr("*", f"_earlier + _partial AS {name}")
        .drop("_block", "_earlier", "_partial")
    )


def running_max(
    rows: DataFrame,
    group_by: Sequence[str],
    block_col: str,
    order_by: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add the running maximum of `value` within each group, ordered by `block_col` and then `order_by`."""
    preceding_window = f"PARTITION BY {', '.join(group_by)} ORDER BY {block_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_max_df = rows.groupBy(*group_by, block_col).agg(
        F.expr(f"max({value}) AS _most")
    )
    block_max_df = block_max_df.selectExpr(
        *group_by, block_col, f"max(_most) OVER ({preceding_window}) AS _earlier"
    )
    partial_max_df = rows.selectExpr(
        "*",
        f"max({value}) {_running_window_sql([*group_by, block_col], order_by)} AS _partial",
    )
    joined_df = join_null_safe(partial_max_df, block_max_df, [*group_by, block_col])
    return joined_df.selectExpr(
        "* EXCEPT (_earlier, _partial)", f"greatest(_earlier, _partial) AS {name}"
    )


def number_by_key(
    rows: DataFrame, group_by: Sequence[str], key: str, name: str
) -> DataFrame:
    """Number each group's rows from 1 by a unique integer key with runs of consecutive values, such as a surrogate key."""
    numbered_df = running_total(
        rows, group_by, [key], f"shiftright({key}, {KEY_BLOCK_BITS})", "1", name
    )
    return numbered_df.withColumn(name, F.expr(f"CAST({name} AS INT)"))


def number_rows(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    name: str,
    max_rows: int | None = None,
    work_folder: str | None = None,
    increment: str = "1",
) -> DataFrame:
    """Number each group's rows from 1 by columns of any type that define a total ordering.

    Each row advances the number by its `increment`. Spark's range partitions serve as blocks. They are
    materialized first, because their sampled boundaries could change on recomputation. Range partitioning
    is skipped if `max_rows`, a known upper bound on the row count, is small enough for a single task.
    """
    if fits_one_task(max_rows):
        return rows.selectExpr(
            "*", f"sum({increment}) {_running_window_sql(group_by, order_by)} AS {name}"
        )
    partitioned_df = rows.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return running_total(
        materialize(partitioned_df, "ranges", work_folder),
        group_by,
        order_by,
        "_range",
        increment,
        name,
    ).drop("_range")
