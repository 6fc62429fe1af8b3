"""Control totals for every mapped fact column, for reconciliation against the source system or another copy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.functions import dates
from quayhouse.model import records, tables
from quayhouse.model.fields import STRING
from quayhouse.model.tables import Table
from quayhouse.operators.joins import union_all
from quayhouse.operators.merges import Changes
from quayhouse.warehouse.store import Run

_MAPPED_COLUMN = ("target_table", "field", "declared_type")

# Explicit target columns for mapped fields that cannot be matched by source path.
_COLUMNS = {
    (tables.INVOICES, "Number"): "invoice_number",
    (
        tables.INVOICES,
        "DataContext/DataSourceCollection/DataSource/Type",
    ): "source_type",
    (tables.INVOICES, "DataContext/DataSourceCollection/DataSource/Key"): "source_key",
    (tables.MESSAGE_NUMBERS, "MessageNumber"): "message_value",
    **{
        (tables.JOB_COSTING, measure.paths[0]): measure.name
        for measure in records.COSTING_MEASURES
    },
}


def _control_value_sql(table: Table, field: str, declared_type: str) -> str:
    """Return the SQL expression to sum for a mapped field: its numeric or boolean value, or its string length."""
    path = field.removeprefix("DataContext/").removeprefix("MessageNumber/")
    matching_columns = [
        column
        for column in table.fields
        if column.name == _COLUMNS.get((table, field))
        or {path, f"../{path}"} & {*column.paths}
        if not column.entity
        and column.name.endswith("date_key") == (declared_type == "date")
    ]
    if not matching_columns:
        return "NULL"
    column = min(
        matching_columns,
        key=lambda candidate: (candidate.rule is dates.time_text, len(candidate.paths)),
    )
    return f"length({column.name})" if column.data_type == STRING else column.name


def _compute_table_totals(
    run: Run, table: Table, mappings: list[tuple[str, str, str]]
) -> DataFrame:
    """Compute the totals for all mapped columns of a table with one scan and one partial aggregation."""
    value_cols = [
        F.expr(_control_value_sql(table, field, declared_type)).cast("decimal(32,6)")
        for _, field, declared_type in mappings
    ]
    total_structs = (
        F.struct(
            *(F.lit(value).alias(name) for name, value in zip(_MAPPED_COLUMN, mapping)),
            F.count("*").alias("row_count"),
            F.count(value_col).alias("filled"),
            F.sum(value_col).alias("total"),
        )
        for mapping, value_col in zip(mappings, value_cols)
    )
    ingested_df = run.after.read(table).where("file_name IS NOT NULL")
    return ingested_df.agg(F.array(*total_structs).alias("totals")).select(
        F.inline("totals")
    )


def write_control_totals(run: Run) -> DataFrame:
    """Compute totals over document-sourced rows in a prepared run's resulting snapshot, and write them in that run."""
    mappings = sorted(
        run.before.read(tables.ELEMENT_MAPPINGS)
        .select(*_MAPPED_COLUMN)
        .dropna()
        .distinct()
        .collect()
    )
    mappings_by_table = {
        table: [
            mapping
            for mapping in mappings
            if f"fact_{mapping.target_table}" == table.name
        ]
        for table in tables.FACTS
    }
    if totals := [
        _compute_table_totals(run, table, table_mappings)
        for table, table_mappings in mappings_by_table.items()
        if table_mappings
    ]:
        run.apply(
            tables.CONTROL_TOTALS,
            Changes(union_all(totals).withColumn("run", F.lit(run.name))),
        )
    return run.written(tables.CONTROL_TOTALS).drop("run", "updated_at")
