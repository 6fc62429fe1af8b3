"""Load outcome reports, derived from the tables that the load wrote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.functions.file_names import FAMILY_PREFIXES
from quayhouse.model import tables
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.joins import union_all
from quayhouse.operators.merges import Changes, count_changes
from quayhouse.sources.inbox import Selection, parse_day
from quayhouse.warehouse import views
from quayhouse.warehouse.calendar import build_calendar_days
from quayhouse.warehouse.store import Run

# The views that the change summary compares, and their business keys.
_SUMMARY_VIEWS = {
    "invoices": (views.invoices, ["invoice_number"]),
    "shipments": (views.shipments, ["shipment_ref"]),
    "organizations": (views.organizations, ["org_code"]),
    "registrations": (views.registrations, ["org_code", "address_type", "reg_value"]),
    "file_log": (views.file_log, ["file_name"]),
}

# A change to these lineage columns alone does not count as an update.
_LINEAGE_COLUMNS = ("file_name", "source_key", "origin")


def file_outcomes(run: Run) -> DataFrame:
    """Return one row per file of a full load, with its `action`.

    A document's action is `added` if it created its invoice or shipment, or `updated` if that already
    existed at that point in the load order. All other files are `quarantined`.
    """
    action_expr = "if(if(family = 'AR', adds_invoice, adds_shipment), 'added', 'updated') AS action"
    loaded = run.written(tables.DOCUMENTS).selectExpr(
        *LOAD_ORDER, "family", "business_key", action_expr
    )
    quarantined = run.written(tables.QUARANTINED_FILES).selectExpr(
        *LOAD_ORDER, "family", "'quarantined' AS action"
    )
    return union_all([loaded, quarantined])


def daily_outcomes(run: Run, selection: Selection) -> DataFrame:
    """Count actions per day and family, with zeros for days that have no folder."""
    actions = ("quarantined", "added", "updated")
    date_spine = build_calendar_days(
        run.warehouse.spark,
        parse_day(selection.first_day),
        parse_day(selection.last_day),
    ).selectExpr(
        "CAST(date_key AS STRING) AS folder",
        f"explode(array{tuple(FAMILY_PREFIXES)}) AS family",
    )
    return (
        union_all([file_outcomes(run).where("family IS NOT NULL"), date_spine])
        .groupBy("folder", "family")
        .agg(
            F.expr("count(action) AS files"),
            *(F.expr(f"count_if(action = '{name}') AS {name}") for name in actions),
        )
    )


def write_change_summary(run: Run) -> DataFrame:
    """Count a prepared run's net added, updated and unchanged rows, and write the summary as part of the run."""
    counts = []
    for name, (view, key_columns) in _SUMMARY_VIEWS.items():
        before, after = view(run.before), view(run.after)
        value_columns = [
            column
            for column in after.columns
            if column not in (*key_columns, *_LINEAGE_COLUMNS)
        ]
        counts.append(
            count_changes(before, after, key_columns, value_columns).selectExpr(
                f"'{name}' AS table_name", "*"
            )
        )
    run.apply(
        tables.CHANGE_SUMMARY,
        Changes(union_all(counts).withColumn("run", F.lit(run.name))),
    )
    return run.written(tables.CHANGE_SUMMARY).select(
        "table_name", "added", "updated", "unchanged"
    )
