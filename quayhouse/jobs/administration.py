"""Jobs for warehouse initialization, calendar maintenance and exports."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions.dates import CALENDAR_END, CALENDAR_START
from quayhouse.model import tables
from quayhouse.operators.joins import add_lookup_columns, union_all
from quayhouse.scratch import new_scratch_path
from quayhouse.warehouse.calendar import populate_calendar
from quayhouse.warehouse.export import run_sql, format_tsv_line, write_tsv
from quayhouse.warehouse.setup import (
    create_empty_warehouse,
    initialize,
    create_working_copy,
)
from quayhouse.warehouse.store import Snapshot, open_tables

INVOICE_REGISTER_SQL = """
SELECT invoice.invoice_number, debtor.org_code, debtor.company_name, currency.code AS currency_code,
       invoice.transaction_date_key, invoice.local_total, invoice.is_cancelled
FROM fact_invoices AS invoice
LEFT JOIN dim_organizations AS debtor ON debtor.org_key = invoice.org_key
LEFT JOIN dim_codes AS currency ON currency.code_key = invoice.local_currency_key
"""


def count_table_rows(stored: Snapshot) -> DataFrame:
    """Return the row count of each non-empty table in the star schema."""
    name_exprs = {table: repr(table.name) for table in tables.STAR_TABLES} | {
        tables.CODES: "concat('dim_', dim_name)"
    }
    rows_df = union_all(
        stored.read(table).selectExpr(f"{expr} AS table_name")
        for table, expr in name_exprs.items()
    )
    return rows_df.groupBy("table_name").agg(F.expr("count(1) AS row_count"))


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all 44 tables, populate the calendar and migrate existing rows with their keys, including invalid rows.

    Returns the row count of each non-empty table, read back from the written data.
    """
    return count_table_rows(
        initialize(
            create_empty_warehouse(spark), take_over=open_tables(spark, data_dir)
        )
    )


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two years of the calendar, extend it to its full range, then delete and reload one year.

    Returns each day in the resulting calendar with the number of stored invoices for that date.
    """
    warehouse = create_working_copy(spark, data_dir)
    populate_calendar(warehouse, datetime.date(2024, 1, 1), datetime.date(2025, 12, 31))
    populate_calendar(warehouse, CALENDAR_START, CALENDAR_END)
    stored = populate_calendar(
        warehouse, datetime.date(2025, 1, 1), datetime.date(2025, 12, 31), replace=True
    )
    daily_counts_df = (
        stored.read(tables.INVOICES).groupBy("transaction_date_key").count()
    )
    calendar_df = stored.read(tables.CALENDAR).drop("updated_at")
    return add_lookup_columns(
        calendar_df,
        "date_key",
        daily_counts_df,
        "transaction_date_key",
        invoices="count",
    ).fillna(0, "invoices")


def export_query_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the invoice register SQL query against the warehouse tables and export the result as TSV.

    Returns the exported line for each invoice.
    """
    register_df = run_sql(open_tables(spark, data_dir), INVOICE_REGISTER_SQL)
    write_tsv(register_df, new_scratch_path(spark, "invoice-register"))
    return register_df.select(
        "invoice_number", format_tsv_line(register_df).alias("line")
    )
