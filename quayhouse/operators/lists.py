"""Explode an array column into its distinct elements, or only its duplicates, without a shuffle.

Each array comes from one document, so the cost of sorting it is bounded by the file size. Each function
replaces the array with one row per element (`member`) and its zero-based position (`place`) among the
output rows from that array.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

_IS_FIRST = "(i = 0 OR entry.identity != get(_ranked, i - 1).identity)"


def _explode_ranked(
    df: DataFrame,
    column: str,
    key_fn: Callable[[str], str],
    predicate: str,
    candidates: str,
    when: str,
) -> DataFrame:
    """Sort `candidates` by key and position, then explode the elements of `column` that match `predicate`.

    The `candidates` array must end with the elements of `column`.
    """
    position = f"i - size(_pool) + size({column})"
    ranked = f"sort_array(transform(_pool, (member, i) -> struct({key_fn('member')} AS identity, {position} AS place)))"
    positions = f"sort_array(filter(_ranked, (entry, i) -> entry.place >= 0 AND {predicate}).place)"
    filtered = f"if(_ranked IS NULL, {column}, transform({positions}, place -> {column}[place]))"
    return (
        df.selectExpr("*", f"{candidates} AS _pool")
        .selectExpr(
            "* EXCEPT (_pool)", f"CASE WHEN {when} THEN {ranked} END AS _ranked"
        )
        .selectExpr(
            f"* EXCEPT ({column}, _ranked)",
            f"posexplode({filtered}) AS (place, member)",
        )
    )


def explode_members(df: DataFrame, column: str) -> DataFrame:
    """Explode all elements in array order."""
    return df.selectExpr(
        f"* EXCEPT ({column})", f"posexplode({column}) AS (place, member)"
    )


def explode_distinct(
    df: DataFrame,
    column: str,
    key_fn: Callable[[str], str],
    when: str = "true",
    known: str | None = None,
) -> DataFrame:
    """Explode the first element for each key, in array order. Only rows matching `when` are deduplicated.

    Elements whose key already appears in the `known` array are also dropped.
    """
    candidates = f"coalesce(concat({known}, {column}), {column})" if known else column
    return _explode_ranked(
        df, column, key_fn, _IS_FIRST, candidates, f"({when}) AND size(_pool) > 1"
    )


def explode_duplicates(
    df: DataFrame, column: str, key_fn: Callable[[str], str]
) -> DataFrame:
    """Explode only the duplicates that `explode_distinct` drops."""
    return _explode_ranked(df, column, key_fn, f"NOT {_IS_FIRST}", column, "true")
