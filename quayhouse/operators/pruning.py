"""Range and Bloom filters that cheaply prune a large table before it is joined to a small batch.

Both may return false positives, but never drop a matching row.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each column to the inclusive (min, max) ranges that contain the rows to read.
ColumnRanges = Mapping[str, Sequence[tuple]]

# The number of key buckets, and the maximum number of ranges they are merged into.
BUCKETS, MAX_SPANS = 1024, 16

# Min and max Bloom filter size in 64-bit words. With 16 million values, the false positive rate is about 1 in 30.
BLOOM_WORDS = (2**16, 2**21)


def in_ranges(column_ranges: ColumnRanges) -> Column:
    """Build a predicate that is true if any column is in one of its ranges. Parquet uses it to skip row groups and pages."""
    return reduce(
        or_,
        (
            F.col(name).between(*bounds)
            for name, ranges in column_ranges.items()
            for bounds in ranges
        ),
        F.lit(False),
    )


def key_buckets_sql(key: str, max_key: int) -> str:
    """Build a SQL aggregate listing the min key, the max key and which of the `BUCKETS` buckets up to `max_key` hold keys."""
    bucket_expr = f"if({key} IS NULL, NULL, least(greatest({key} DIV {max_key // BUCKETS + 1}, 0), {BUCKETS}))"
    return f"concat_ws(' ', min({key}), max({key}), array_join(sort_array(collect_set({bucket_expr})), ' '))"


def buckets_to_ranges(bucket_summary: str, max_key: int) -> list[tuple[int, int]]:
    """Convert the result of the `key_buckets_sql` aggregate to covering key ranges, split at the widest gaps."""
    if not bucket_summary.strip():
        return []
    lower_bound, upper_bound, *buckets = map(int, bucket_summary.split())
    width = max_key // BUCKETS + 1
    gaps = sorted(
        (pair for pair in pairwise(buckets) if pair[1] > pair[0] + 1),
        key=lambda pair: pair[0] - pair[1],
    )
    gaps = sorted(gaps[: MAX_SPANS - 1])
    starts = [next_bucket * width for _, next_bucket in gaps]
    ends = [(prev_bucket + 1) * width - 1 for prev_bucket, _ in gaps]
    return list(zip([lower_bound, *starts], [*ends, upper_bound]))


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, column: str, max_key_count: int
) -> DataFrame:
    """Prune `df` with a Bloom filter of up to `max_key_count` values from `keys_df`. The filter is size-capped and broadcast."""
    num_words = min(max(max_key_count // 4, BLOOM_WORDS[0]), BLOOM_WORDS[1])
    bitmask = " | ".join(
        f"shiftleft(1L, hash({column}, {salt}) & 63)" for salt in range(3)
    )
    word_index = f"pmod(xxhash64({column}), {num_words})"
    bloom_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )
