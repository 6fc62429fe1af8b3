"""Per-file, per-table row counts for a full load, computed as if the files were loaded sequentially.

A load writes only the winning versions. These counts also replay superseded versions from the staged files, so
they do not depend on how the files are split into consecutive loads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.functions.values import one_of
from quayhouse.model import records, tables
from quayhouse.model.tables import LOAD_ORDER, Table
from quayhouse.operators.joins import join_group_aggregate, union_all
from quayhouse.operators.numbering import running_max
from quayhouse.operators.picking import last_per_group
from quayhouse.plans.load import ALL_PLANS
from quayhouse.plans.outcomes import file_outcomes
from quayhouse.plans.sets import INVOICE_LEVEL, SHIPMENT_LEVEL, explode_set_members
from quayhouse.scratch import materialize
from quayhouse.warehouse import views
from quayhouse.warehouse.store import Run

TRACKED_TABLES = (*tables.FACTS, tables.SHIPMENT_ORGANIZATIONS)

_SET_PLANS = [
    plan for plan in ALL_PLANS if plan.sets and plan.table is not tables.INVOICES
]

# Insert-only rows are attributed to the first file that contains them, whichever load it is part of.
_INSERTED = {
    tables.FILE_LOG: "true",
    tables.MESSAGE_NUMBERS: "true",
    tables.POSTING_JOURNALS: "true",
    tables.SHIPMENT_ORGANIZATIONS: "true",
    tables.CHARGE_LINES: "invoice_key IS NOT NULL",
}

_LOAD_ORDER_STRUCT = f"struct({', '.join(LOAD_ORDER)})"
_MIN_LOAD_ORDER = tuple(f"'' AS {column}" for column in LOAD_ORDER)


def _select_counts(
    df: DataFrame, table: Table | None, added: str, updated: str = "0"
) -> DataFrame:
    table_name_expr = f"'{table.name}' AS table_name" if table else "table_name"
    return df.selectExpr(
        *LOAD_ORDER,
        table_name_expr,
        f"bigint({added}) AS added",
        f"bigint({updated}) AS updated",
    )


def _with_join_hint(run: Run, df: DataFrame) -> DataFrame:
    """Add a hint to one side of a join whose inputs grow with the number of files in the load."""
    return run.after.for_join(df, tables.STAGED_FILES)


def _set_sizes(documents: DataFrame) -> DataFrame:
    """Return each document's candidate sets, with the `parent` invoice or shipment and retained row count (`size`)."""
    columns = (*LOAD_ORDER, "family", "table_name", "level", "waybill", "parent")
    parent_expr = f"if(level = {INVOICE_LEVEL}, invoice_number, shipment_ref) AS parent"
    candidates = (
        documents.selectExpr("*", "inline(offers)")
        .selectExpr("*", parent_expr)
        .where("parent IS NOT NULL")
    )
    member_dfs = (
        explode_set_members(
            candidates.where(f"table_name = '{plan.table.name}'").select(
                *columns, *plan.parts
            ),
            plan,
        )
        for plan in _SET_PLANS
    )
    return (
        union_all(df.select(*columns) for df in member_dfs)
        .groupBy(*columns)
        .agg(F.expr("count(1) AS size"))
    )


def _sub_shipment_sets(run: Run, sets: DataFrame) -> DataFrame:
    """Return the sets applied to sub-shipments: all from their source document, plus later invoice refreshes by waybill."""
    stored = views.join_shipments(
        run.before, run.before.read(tables.SUB_SHIPMENTS)
    ).selectExpr(
        *_MIN_LOAD_ORDER,
        "'stored' AS family",
        "shipment_ref AS parent",
        "coalesce(waybill_number, '') AS waybill",
    )
    incoming = sets.where(f"table_name = '{tables.SUB_SHIPMENTS.name}'").select(
        *stored.columns
    )
    candidates = union_all(
        [
            incoming,
            stored.join(
                _with_join_hint(run, incoming.select("parent").distinct()),
                "parent",
                "left_semi",
            ),
        ]
    )
    candidates = candidates.groupBy(*LOAD_ORDER, "family", "parent").agg(
        F.expr("collect_set(waybill) AS waybills")
    )
    first_seen = candidates.groupBy("parent").agg(
        F.expr(f"min({_LOAD_ORDER_STRUCT}) AS earliest")
    )
    candidates = join_group_aggregate(
        candidates, _with_join_hint(run, first_seen), ["parent"]
    )
    candidates = materialize(
        candidates.selectExpr(
            "*", f"family = 'CSL' OR {_LOAD_ORDER_STRUCT} = earliest AS brings"
        ),
        "claims",
    )
    active_version_expr = (
        f"if(brings, struct({_LOAD_ORDER_STRUCT} AS turn, waybills), NULL)"
    )
    candidates = running_max(
        candidates, ["parent"], "folder", ["file_name"], active_version_expr, "standing"
    )
    sets = sets.join(
        _with_join_hint(
            run, candidates.select(*LOAD_ORDER, "brings", "standing.waybills")
        ),
        list(LOAD_ORDER),
    )
    is_refreshable = one_of(
        "table_name", [plan.table.name for plan in _SET_PLANS if plan.sets.refreshed]
    )
    refreshes = sets.where(
        f"NOT brings AND {is_refreshable} AND array_contains(waybills, waybill)"
    )
    return sets.where("brings").union(
        last_per_group(refreshes, [*LOAD_ORDER, "table_name", "waybill"], ["level"])
    )


def _count_costings(run: Run, sets: DataFrame) -> DataFrame:
    """Count costing changes. Each invoice or shipment has one costing: the first file adds it, later files update it."""
    level_expr = (
        f"if(parent_kind = 'invoice', {INVOICE_LEVEL}, {SHIPMENT_LEVEL}) AS level"
    )
    stored = views.join_headers(
        run.before, views.get_header_children(run.before, tables.JOB_COSTING)
    )
    candidates = union_all(
        [
            sets,
            stored.selectExpr(*_MIN_LOAD_ORDER, level_expr, "business_key AS parent"),
        ]
    )
    first_seen = _with_join_hint(
        run,
        candidates.groupBy("level", "parent").agg(
            F.expr(f"min({_LOAD_ORDER_STRUCT}) AS earliest")
        ),
    )
    return _select_counts(
        join_group_aggregate(sets, first_seen, ["level", "parent"]),
        None,
        f"{_LOAD_ORDER_STRUCT} = earliest",
        f"{_LOAD_ORDER_STRUCT} != earliest",
    )


def _count_posting_details(documents: DataFrame) -> DataFrame:
    """Count posting details, using the last non-empty detail list for each journal in a document."""
    seq_no_expr = records.POSTING_JOURNAL["seq_no"].value("journal")
    journals = documents.selectExpr(
        *LOAD_ORDER, "posexplode(journal_details) AS (place, journal)"
    )
    journals = journals.selectExpr(
        "*",
        f"coalesce({seq_no_expr}, -1 - place) AS identity",
        "size(journal.details) AS size",
    )
    latest = last_per_group(
        journals.drop("journal").where("size > 0"), [*LOAD_ORDER, "identity"], ["place"]
    )
    return _select_counts(latest, tables.POSTING_DETAILS, "size")


def table_counts_by_file(run: Run) -> DataFrame:
    """Return added and updated row counts for every file and tracked table, including zero counts.

    Only invoices, shipments and costings can be updated. Other rows are replaced and count as added.
    """
    documents = run.written(tables.STAGED_FILES).where("reason IS NULL")
    loaded = run.written(tables.DOCUMENTS)
    sets = materialize(_set_sizes(documents), "sets")
    is_costing = f"table_name = '{tables.JOB_COSTING.name}'"
    header_sets = sets.where(f"level <= {SHIPMENT_LEVEL}")
    table_names = ", ".join(repr(table.name) for table in TRACKED_TABLES)
    counts = [
        _select_counts(
            file_outcomes(run).selectExpr(
                "*", f"explode(array({table_names})) AS table_name"
            ),
            None,
            "0",
        ),
        _select_counts(
            loaded.where("family = 'AR'"),
            tables.INVOICES,
            "adds_invoice",
            "NOT adds_invoice",
        ),
        _select_counts(
            loaded,
            tables.SHIPMENTS,
            "adds_shipment",
            "family = 'CSL' AND NOT adds_shipment",
        ),
        *(
            _select_counts(run.written(table).where(condition), table, "1")
            for table, condition in _INSERTED.items()
        ),
        _select_counts(header_sets.where(f"NOT {is_costing}"), None, "size"),
        _select_counts(
            _sub_shipment_sets(run, sets.where(f"level > {SHIPMENT_LEVEL}")),
            None,
            "size",
        ),
        _count_costings(run, header_sets.where(is_costing)),
        _count_posting_details(documents),
    ]
    totals = (F.sum(name).alias(name) for name in ("added", "updated"))
    return union_all(counts).groupBy(*LOAD_ORDER, "table_name").agg(*totals)
