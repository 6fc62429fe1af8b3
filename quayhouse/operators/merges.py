"""Strategies for merging incoming rows into existing tables.

A merge returns `Changes` instead of a full copy of the table, so a load's writes are proportional to its
input and it scans only the existing columns needed to resolve conflicts. Each merge is a union and one
aggregation, and Spark's partial aggregation before the shuffle keeps hot keys from causing skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.operators.joins import union_all


@dataclass(frozen=True)
class Changes:
    """A change set: `rows` to upsert by key and `removed` rows to delete."""

    rows: DataFrame | None = None
    removed: DataFrame | None = None

    def __add__(self, other: "Changes") -> "Changes":
        def union_optional(*dfs: DataFrame | None) -> DataFrame | None:
            present_dfs = [df for df in dfs if df is not None]
            return union_all(present_dfs) if present_dfs else None

        return Changes(
            union_optional(self.rows, other.rows),
            union_optional(self.removed, other.removed),
        )


def _struct(columns: Sequence[str]) -> str:
    return f"struct({', '.join(columns)})"


def insert_if_absent(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    natural_key: Sequence[str],
    load_order: Sequence[str],
    tie_breakers: Sequence[str] = (),
    key: str | None = None,
) -> Changes:
    """Keep only the first row for each `natural_key`, using null-safe matching.

    Rows are ordered by `load_order`, then `tie_breakers`. An existing row whose load order is equal, earlier
    or null is left unchanged. One with a later load order is replaced but keeps its surrogate `key`, so the
    result does not depend on the order in which batches arrive.
    """
    value_columns = [
        column for column in incoming_df.columns if column not in natural_key
    ]
    candidates_df = incoming_df.selectExpr(
        *natural_key,
        f"{_struct(value_columns)} AS _row",
        f"{_struct([*load_order, *tie_breakers])} AS _turn",
    )
    existing_keys_df = existing_df.selectExpr(
        *natural_key, f"{_struct(load_order)} AS _stored", f"{key or 0} AS _stored_key"
    )
    upserts_df = (
        union_all([candidates_df, existing_keys_df])
        .groupBy(*natural_key)
        .agg(
            F.expr("min_by(_row, _turn) AS _row"),
            F.expr("min(_stored) AS _stored"),
            F.expr("min(_stored_key) AS _stored_key"),
        )
        .where(
            f"_row IS NOT NULL AND (_stored IS NULL OR {_struct([f'_row.{name}' for name in load_order])} < _stored)"
        )
    )
    value_exprs = (
        (
            f"coalesce(_stored_key, _row.{name}) AS {name}"
            if name == key
            else f"_row.{name}"
        )
        for name in value_columns
    )
    return Changes(upserts_df.selectExpr(*natural_key, *value_exprs))


def version_stamp_sql(source: str, position: str | int) -> str:
    """Build SQL for an update's version stamp: a sortable source name and a position within that source."""
    return f"named_struct('source', {source}, 'place', {position})"


def attribute_update_sql(
    version_stamp: str, values: Mapping[str, str], condition: str = "true"
) -> str:
    """Build SQL for an update to one attribute group in `merge_attributes`.

    The update is null unless `condition` holds. Updates sort by version stamp, so the latest is the greatest.
    """
    fields = (f"{value} AS {name}" for name, value in values.items())
    return f"CASE WHEN {condition} THEN {_struct([f'{version_stamp} AS stamp', *fields])} END"


def get_latest_updates(
    updates_df: DataFrame,
    key_columns: Sequence[str],
    groups: Sequence[str],
    load_order: Sequence[str],
) -> DataFrame:
    """Return one row per key, with the latest update for each attribute group and the earliest `load_order`."""
    return (
        updates_df.groupBy(*key_columns)
        .agg(
            F.expr(f"min({_struct(load_order)}) AS _origin"),
            *(F.expr(f"max({group}) AS {group}") for group in groups),
        )
        .selectExpr(*key_columns, "_origin.*", *groups)
    )


def merge_attributes(
    existing_df: DataFrame,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    groups: Mapping[str, Sequence[str]],
    load_order: Sequence[str],
) -> DataFrame:
    """Merge dimension members, taking each attribute group from the latest source that provides it.

    `updates_df` has the `key_columns`, the `load_order` columns and, for any of the `groups`, a column built
    by `attribute_update_sql`. An explicit null clears an attribute, while an omitted group leaves it
    unchanged. The `set_by` map tracks the source of each group, so a late-arriving older source cannot
    overwrite a newer one.
    """

    def existing_as_update(group: str) -> str:
        source = f"coalesce(set_by['{group}'], '')"
        return f"{attribute_update_sql(version_stamp_sql(source, 0), {column: column for column in groups[group]})} AS {group}"

    combined_df = union_all(
        [
            existing_df.selectExpr(
                *key_columns, *load_order, *map(existing_as_update, groups)
            ),
            updates_df,
        ]
    )
    sources = ", ".join(f"'{group}', {group}.stamp.source" for group in groups)
    return get_latest_updates(
        combined_df, key_columns, list(groups), load_order
    ).selectExpr(
        *key_columns,
        *(
            f"{group}.{column}"
            for group, columns in groups.items()
            for column in columns
        ),
        *load_order,
        f"map_filter(map({sources}), (name, source) -> source != '') AS set_by",
    )


def count_changes(
    before_df: DataFrame,
    after_df: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Compare two table snapshots by value and return one row of `added`, `updated` and `unchanged` counts."""
    values = _struct(value_columns)
    combined_df = union_all(
        [
            before_df.selectExpr(*key, f"{values} AS old"),
            after_df.selectExpr(*key, f"{values} AS new"),
        ]
    )
    return (
        combined_df.groupBy(*key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .selectExpr(
            "count_if(old IS NULL) AS added",
            "count_if(old != new) AS updated",
            "count_if(old = new) AS unchanged",
        )
    )
