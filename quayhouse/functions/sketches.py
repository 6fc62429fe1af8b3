"""Approximate distinct counts using HyperLogLog sketches, which are mergeable and bounded in size."""

# 2 ** 14 registers give a standard error of 0.8%. Small sets are counted exactly.
REGISTER_BITS = 14

# By default, a task with more than 128 groups falls back to sort-based aggregation for its remaining rows.
# Raise the threshold: a sketch takes a few bytes per value and at most 16 KB, far less than those rows.
SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**16)
}


def distinct_sketch(value: str) -> str:
    """Aggregate non-null values into a HyperLogLog sketch."""
    return (
        f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {REGISTER_BITS})"
    )


def distinct_estimate(sketch: str) -> str:
    return f"hll_sketch_estimate({sketch})"
