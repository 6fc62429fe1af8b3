"""Post-load checks of the data model's constraints, since Parquet does not enforce any."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions.dates import is_calendar_date
from quayhouse.model import tables
from quayhouse.model.sequences import referenced_table
from quayhouse.model.tables import Table
from quayhouse.operators.joins import union_all
from quayhouse.session import run_concurrently
from quayhouse.warehouse.store import Snapshot, open_tables

STORED_CHILDREN = (tables.CHARGE_LINES, tables.TRANSPORT_LEGS, tables.MILESTONES)
STORED_FACTS = (
    tables.INVOICES,
    tables.SHIPMENTS,
    tables.SUB_SHIPMENTS,
    *STORED_CHILDREN,
)


def natural_key(table: Table) -> tuple[Sequence[str], str]:
    """Return the natural key columns and a SQL predicate for the rows that must be unique on them."""
    if table is tables.SUB_SHIPMENTS:
        return (
            "shipment_key",
            "waybill_number",
        ), "shipment_key IS NOT NULL AND waybill_number IS NOT NULL"
    if table is tables.POSTING_JOURNALS:
        return ("invoice_key", "seq_no"), "seq_no IS NOT NULL"
    if table.parents and table.unique:
        return table.unique, f"coalesce({', '.join(table.parents)}) IS NOT NULL"
    if table.parents:
        return [
            name
            for name in table.fields.names
            if name not in (*table.key, "updated_at")
        ], "true"
    return table.unique or table.key, "true"


def find_duplicate_groups(stored: Snapshot, table: Table) -> DataFrame:
    """Return one row per duplicate group, matching on the natural key or, if there is none, the whole row."""
    columns, predicate = natural_key(table)
    key = table.key[0]
    return (
        stored.read(table)
        .where(predicate)
        .groupBy(*columns)
        .agg(
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
            F.expr("count(1) AS row_count"),
        )
        .where("row_count > 1")
        .selectExpr(
            f"'{table.name}' AS table_name", "first_key", "last_key", "row_count"
        )
    )


def find_invalid_parent_rows(stored: Snapshot, table: Table) -> DataFrame:
    """Return the rows that do not have exactly one parent key."""
    count_sql = " + ".join(
        f"CAST({parent} IS NOT NULL AS INT)" for parent in table.parents
    )
    names_sql = ", ".join(
        f"if({parent} IS NULL, NULL, '{parent}')" for parent in table.parents
    )
    return (
        stored.read(table)
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key[0]} AS row_key",
            f"{count_sql} AS parent_count",
            f"concat_ws(',', {names_sql}) AS parents",
        )
        .where("parent_count != 1")
    )


def member_kind_sql(ref_table: Table) -> str:
    """Build the SQL for `kind`: the dimension name for the codes table, and '' for other tables."""
    return (
        "coalesce(dim_name, '') AS kind" if ref_table is tables.CODES else "'' AS kind"
    )


def count_orphans(
    stored: Snapshot, columns: dict[Table, Iterable[str]], by_dimension: bool = False
) -> DataFrame:
    """Count nulls and orphans for each foreign key in `columns`. Date keys must be valid calendar dates.

    Each table is scanned once, regardless of how many keys it has. Values are aggregated before the join,
    so a skewed key, such as a debtor on a third of all rows, costs one lookup. With `by_dimension`, a key that
    references a code in the wrong dimension for its column also counts as an orphan.
    """
    references = {
        (table, name): ref_table
        for table, names in columns.items()
        for name in names
        if (ref_table := referenced_table(table, name))
    }
    checks = list(references)
    lookup_tables = [
        ref_table
        for ref_table in dict.fromkeys(references.values())
        if ref_table is not tables.CALENDAR
    ]

    def unpivot_foreign_keys(table: Table) -> DataFrame:
        stack_rows = [
            f"{index}, CAST({name} AS BIGINT)"
            for index, (source_table, name) in enumerate(checks)
            if source_table is table
        ]
        return stored.read(table).selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (check_no, value)"
        )

    def lookup_by_check_sql(values: Iterable) -> str:
        return f"array({', '.join(map(repr, values))})[check_no]"

    table_index_sql = lookup_by_check_sql(
        lookup_tables.index(ref_table) if ref_table in lookup_tables else -1
        for ref_table in references.values()
    )
    ref_keys_df = union_all(
        stored.read(ref_table).selectExpr(
            f"{index} AS owner_no",
            f"{ref_table.key[0]} AS value",
            member_kind_sql(ref_table),
        )
        for index, ref_table in enumerate(lookup_tables)
    )
    expected_kinds = (
        table.fields[name].entity if ref_table is tables.CODES else ""
        for (table, name), ref_table in references.items()
    )
    is_unmatched = (
        f"NOT kind <=> {lookup_by_check_sql(expected_kinds)}"
        if by_dimension
        else "kind IS NULL"
    )
    is_unknown = f"if(owner_no < 0, NOT {is_calendar_date('value')}, {is_unmatched})"
    flagged_df = (
        union_all(
            map(unpivot_foreign_keys, dict.fromkeys(table for table, _ in checks))
        )
        .groupBy("check_no", "value")
        .count()
        .withColumn("owner_no", F.expr(table_index_sql))
        .join(
            stored.for_join(ref_keys_df, *lookup_tables), ["owner_no", "value"], "left"
        )
        .withColumn("is_orphan", F.expr(f"value IS NOT NULL AND {is_unknown}"))
    )
    zero_counts_df = stored.spark.range(0, len(checks), 1, 1).selectExpr(
        "CAST(id AS INT) AS check_no", "0L AS count"
    )
    return (
        union_all([flagged_df, zero_counts_df])
        .groupBy("check_no")
        .agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS null_rows"),
            F.expr("sum(if(value IS NULL, 0, count)) AS checked_rows"),
            F.expr("sum(if(is_orphan, count, 0)) AS orphan_rows"),
            F.expr("count_if(is_orphan) AS orphan_values"),
        )
        .selectExpr(
            f"{lookup_by_check_sql(table.name for table, _ in checks)} AS table_name",
            f"{lookup_by_check_sql(name for _, name in checks)} AS column_name",
            "* EXCEPT (check_no)",
        )
    )


def audit(
    stored: Snapshot, tables_to_audit: Sequence[Table] = tables.STAR_TABLES
) -> DataFrame:
    """Return each violated star schema constraint as table_name, rule, column_name and the violation count."""
    existing_tables = [table for table in tables_to_audit if stored.has(table)]
    # Duplicate waybills within a shipment are worth reviewing, but the model allows them.
    unique_key_tables = [
        table for table in existing_tables if table is not tables.SUB_SHIPMENTS
    ]

    def to_findings(
        df: DataFrame,
        table: Table,
        rule: str,
        column: str = "NULL",
        violations: str = "1",
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{rule}' AS rule",
            f"{column} AS column_name",
            f"{violations} AS violations",
        )

    findings = [
        to_findings(
            find_duplicate_groups(stored, table),
            table,
            "unique",
            violations="row_count - 1",
        )
        for table in unique_key_tables
    ]
    findings += [
        to_findings(find_invalid_parent_rows(stored, table), table, "one_parent")
        for table in existing_tables
        if table.parents
    ]
    for table in existing_tables:
        null_checks = ", ".join(
            f"if({name} IS NULL, '{name}', NULL)" for name in table.required
        )
        findings.append(
            to_findings(
                stored.read(table),
                table,
                "not_null",
                f"explode(array_compact(array({null_checks})))",
            )
        )
    columns = {table: table.fields.names for table in existing_tables}
    orphans_df = count_orphans(stored, columns, by_dimension=True).where(
        "orphan_rows > 0"
    )
    findings.append(
        orphans_df.selectExpr("*", "'foreign_key' AS rule", "orphan_rows AS violations")
    )
    return (
        union_all(findings)
        .groupBy("table_name", "rule", "column_name")
        .agg(F.sum("violations").alias("violations"))
    )


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all constraints on all stored tables, including dimensions, as a quality gate after a load or migration.

    Returns one row per violated constraint (`unique`, `one_parent`, `not_null` or `foreign_key`) with its count.
    """
    return audit(open_tables(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored child rows that share a natural key or were duplicated by a non-idempotent rerun.

    Returns one row per duplicate group, with its table, minimum and maximum key, and row count.
    """
    stored = open_tables(spark, data_dir)
    return union_all(
        find_duplicate_groups(stored, table)
        for table in (tables.SUB_SHIPMENTS, *STORED_CHILDREN)
    )


def check_one_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charge lines, legs and milestones with zero or multiple parent keys, which reports would miss.

    Returns each invalid row's table and key, and which parent keys are set.
    """
    stored = open_tables(spark, data_dir)
    return union_all(
        find_invalid_parent_rows(stored, table) for table in STORED_CHILDREN
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each foreign key in the stored fact files against its referenced table, and date keys against the calendar.

    Returns one row per table and column with counts of null rows, checked rows, orphan rows and orphan values.
    """
    stored = open_tables(spark, data_dir)
    columns = run_concurrently(
        spark, [partial(stored.columns_on_disk, table) for table in STORED_FACTS]
    )
    return count_orphans(stored, dict(zip(STORED_FACTS, columns)))
