"""Repair migrated tables to satisfy the model's constraints, quarantining every removed row and value."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions.dates import is_calendar_date
from quayhouse.functions.values import one_of
from quayhouse.model import tables
from quayhouse.model.sequences import referenced_table
from quayhouse.model.tables import Table
from quayhouse.operators.joins import join_group_aggregate, union_all
from quayhouse.operators.merges import Changes
from quayhouse.quality.integrity import (
    STORED_CHILDREN,
    STORED_FACTS,
    audit,
    member_kind_sql,
    natural_key,
)
from quayhouse.scratch import materialize, work_folder
from quayhouse.session import run_concurrently
from quayhouse.warehouse.setup import create_working_copy
from quayhouse.warehouse.store import Run, Snapshot, Warehouse

REPAIRABLE_TABLES = (
    tables.CODES,
    tables.ORGANIZATIONS,
    tables.REGISTRATIONS,
    *STORED_FACTS,
)


def _parent_columns(table: Table) -> Sequence[str]:
    return ("org_key",) if table is tables.REGISTRATIONS else table.parents


def _check_foreign_keys(
    run: Run, table: Table, columns: Sequence[str], ref_table: Table
) -> DataFrame:
    """Return one row per non-null key in `columns`, with a `reason` if it has no valid match in `ref_table`."""
    stored = run.before
    stack_rows = (
        f"'{name}', '{table.fields[name].entity if ref_table is tables.CODES else ''}', bigint({name})"
        for name in columns
    )
    unpivot_sql = f"stack({len(columns)}, {', '.join(stack_rows)}) AS (column_name, wanted, value)"
    keys_df = (
        stored.read(table)
        .selectExpr(*table.key, unpivot_sql)
        .where("value IS NOT NULL")
    )
    if ref_table is tables.CALENDAR:
        reason_sql = (
            f"if({is_calendar_date('value')}, NULL, 'not_in_calendar') AS reason"
        )
        return keys_df.selectExpr(*table.key, "column_name", reason_sql)
    ref_keys_df = stored.read(ref_table).selectExpr(
        f"{ref_table.key[0]} AS value", member_kind_sql(ref_table)
    )
    if ref_table is tables.SUB_SHIPMENTS:
        ref_keys_df = ref_keys_df.union(
            run.removed(ref_table).selectExpr("*", "'removed' AS kind")
        )
    ref_keys_df = stored.for_join(
        ref_keys_df.groupBy("value").agg(F.expr("max(kind) AS kind")), ref_table
    )
    reason_sql = """CASE WHEN kind IS NULL THEN 'unknown'
                     WHEN kind = 'removed' THEN 'parent_removed'
                     WHEN kind != wanted THEN 'wrong_dimension' END AS reason"""
    return join_group_aggregate(keys_df, ref_keys_df, ["value"], "left").selectExpr(
        *table.key, "column_name", reason_sql
    )


def _find_invalid_foreign_keys(
    run: Run, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return the key of each row with invalid foreign keys, plus `faults`, a map from column name to reason."""
    columns_by_ref_table = {}
    for name in columns:
        columns_by_ref_table.setdefault(referenced_table(table, name), []).append(name)
    return (
        union_all(
            _check_foreign_keys(run, table, foreign_keys, ref_table)
            for ref_table, foreign_keys in columns_by_ref_table.items()
        )
        .where("reason IS NOT NULL")
        .groupBy(*table.key)
        .agg(
            F.expr(
                "map_from_entries(collect_set(struct(column_name, reason))) AS faults"
            )
        )
    )


def _removal_reason_sql(table: Table) -> str:
    """Build the SQL for a row's removal reason, or null if there is none. Duplicates are handled separately."""
    if not _parent_columns(table):
        return "string(NULL)"
    parent_count = " + ".join(
        f"int({parent} IS NOT NULL)" for parent in _parent_columns(table)
    )
    parent_error = f"coalesce({', '.join(f'faults[{parent!r}]' for parent in _parent_columns(table))})"
    is_source_missing = (
        "doc_source IS NULL" if "doc_source" in table.required else "false"
    )
    return f"""CASE WHEN {parent_count} != 1 THEN 'parent_count' WHEN {parent_error} = 'unknown' THEN 'orphan'
                    WHEN {parent_error} IS NOT NULL THEN {parent_error} WHEN {is_source_missing} THEN 'no_source' END"""


def _repair_table(run: Run, table: Table, work: str) -> DataFrame:
    """Stage a table's repairs in the run and return them as quarantine records."""
    (key,), columns = table.key, run.before.columns_on_disk(table)
    foreign_keys = [name for name in columns if referenced_table(table, name)]
    cleaned_keys = {
        name: F.expr(f"if(faults['{name}'] IS NULL, {name}, NULL)")
        for name in foreign_keys
    }
    flagged_df = (
        run.before.read(table)
        .select(*dict.fromkeys([*columns, *table.required, *_parent_columns(table)]))
        .join(
            run.before.for_join(
                _find_invalid_foreign_keys(run, table, foreign_keys), table
            ),
            key,
            "left",
        )
        .selectExpr(
            "*",
            f"struct({', '.join(columns)}) AS original",
            f"{_removal_reason_sql(table)} AS removal",
        )
        .withColumns(
            {
                name: value
                for name, value in cleaned_keys.items()
                if name not in _parent_columns(table)
            }
        )
    )
    if table in STORED_CHILDREN:
        dedup_columns = [name for name in natural_key(table)[0] if name in columns]
        flagged_df = materialize(flagged_df, "judged", work)
        groups_df = (
            flagged_df.where("removal IS NULL")
            .groupBy(*dedup_columns)
            .agg(F.min(key).alias("kept"), F.count("*").alias("n"))
        )
        flagged_df = join_group_aggregate(
            flagged_df,
            run.before.for_join(groups_df.where("n > 1"), table),
            dedup_columns,
            "left",
        )
        flagged_df = flagged_df.withColumn(
            "removal", F.expr(f"coalesce(removal, if({key} > kept, 'duplicate', NULL))")
        )
    changed_df = materialize(
        flagged_df.where("removal IS NOT NULL OR faults IS NOT NULL"), "changed", work
    )
    updated_df = changed_df.where("removal IS NULL")
    removed_df = changed_df.where("removal IS NOT NULL")
    if table.partitioned_by:
        run.overwrite(table, flagged_df.where("removal IS NULL"))
    else:
        run.apply(table, Changes(updated_df.drop("updated_at"), removed_df))

    old_values = ", ".join(
        f"'{name}', string(original.{name})" for name in foreign_keys
    )
    updated_df = updated_df.selectExpr(
        key, "original", "explode(faults) AS (column_name, reason)"
    )
    return union_all(
        [
            removed_df.selectExpr(
                key,
                "'' AS column_name",
                "removal AS reason",
                "to_json(original) AS content",
            ),
            updated_df.selectExpr(
                key,
                "column_name",
                "reason",
                f"map({old_values})[column_name] AS content",
            ),
        ]
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"{key} AS row_key",
        "column_name",
        "reason",
        "content",
    )


def _verify_repair(snapshot: Snapshot, present: Sequence[Table]) -> None:
    is_child_duplicate = f"rule = 'unique' AND {one_of('table_name', [table.name for table in STORED_CHILDREN])}"
    is_repairable = f"rule IN ('one_parent', 'foreign_key') OR column_name = 'doc_source' OR {is_child_duplicate}"
    if remaining_violations := audit(snapshot, present).where(is_repairable).collect():
        raise RuntimeError(
            f"The repair would leave constraints broken: {remaining_violations}"
        )


def repair_tables(warehouse: Warehouse) -> DataFrame:
    """Repair all tables in one commit, verifying the staged data first, and return the new `quarantined_rows` records.

    A row is removed if it does not have exactly one parent, its parent is missing or also removed, it lacks a
    required source, or it duplicates an earlier row. In the remaining rows, foreign keys with no match in their
    own dimension or in the calendar are set to null.
    """
    run = warehouse.begin()
    spark = warehouse.spark
    quarantine_dfs = []
    present = list(filter(run.before.has, REPAIRABLE_TABLES))
    with work_folder(spark) as work:
        for is_child_batch in (False, True):
            batch = [
                table
                for table in present
                if (table in STORED_CHILDREN) == is_child_batch
            ]
            quarantine_dfs += run_concurrently(
                spark, [partial(_repair_table, run, table, work) for table in batch]
            )
        if quarantine_dfs:
            run.apply(
                tables.QUARANTINED_ROWS,
                Changes(union_all(quarantine_dfs).withColumn("run", F.lit(run.name))),
            )
            _verify_repair(run.after, present)
    run.commit()
    return run.written(tables.QUARANTINED_ROWS)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphaned and duplicate rows, and null out keys with no match in their dimension or the calendar.

    Returns one record per removed row (with an empty column name) and per nulled key, each with its reason.
    """
    return repair_tables(create_working_copy(spark, data_dir)).select(
        "table_name", "row_key", "column_name", "reason"
    )
