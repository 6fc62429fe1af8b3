"""Helpers for operators that materialize each step to shared storage, so executor loss reruns at most one step."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.scratch import CountedFrame, materialize_with_count, work_folder

# Shuffle files are not needed once a step is materialized, and they accumulate unless cleanup is enabled.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a directory for an operator's intermediate tables. It is deleted on exit, so write results elsewhere."""
    original_conf = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    try:
        for key, value in _STEP_SETTINGS.items():
            spark.conf.set(key, value)
        with work_folder(spark) as work_dir:
            yield work_dir
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def with_increasing_ids(
    df: DataFrame,
    sort_cols: Sequence[Column | str],
    output_col: str,
    work_dir: str | None,
) -> CountedFrame:
    """Materialize `df` with a unique BIGINT `output_col` that increases in `sort_cols` order and may have gaps."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize_with_count(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id()),
        output_col,
        work_dir,
    )


def with_positions(
    df: DataFrame,
    sort_cols: Sequence[Column | str],
    output_col: str,
    work_dir: str | None,
) -> CountedFrame:
    """Materialize `df` and add a 0-based row number in `sort_cols` order. Collects one count per partition."""
    materialized = with_increasing_ids(df, sort_cols, output_col, work_dir)
    partition_sql = f"int(shiftright({output_col}, {_ROW_BITS}))"
    partition_sizes = dict(
        materialized.rows.groupBy(F.expr(partition_sql)).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    position_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_sql}] + {output_col} % {2**_ROW_BITS}"
    return CountedFrame(
        materialized.rows.withColumn(output_col, F.expr(position_sql)),
        materialized.count,
    )
