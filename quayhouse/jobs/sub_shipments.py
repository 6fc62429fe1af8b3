"""Merge, match, delete and refresh sub-shipments (the house shipments within a shipment)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions.values import blank_to_null
from quayhouse.jobs.common import merge_inbox_into_stored
from quayhouse.model import layout, tables
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.joins import add_lookup_columns, union_all
from quayhouse.operators.merges import Changes
from quayhouse.operators.numbering import number_by_key
from quayhouse.plans import accounting, operations, sub_shipments
from quayhouse.plans.batch import Step
from quayhouse.plans.load import ALL_PLANS
from quayhouse.scratch import materialize_with_count
from quayhouse.session import run_concurrently
from quayhouse.sources.documents import read_inbox_documents
from quayhouse.warehouse import views
from quayhouse.warehouse.setup import create_working_copy
from quayhouse.warehouse.store import open_tables


def merge_sub_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each shipment's sub-shipments as a complete set, along with all eight child record types.

    Shipment documents replace the set; invoices insert one only if the shipment has none. Returns each
    shipment's sub-shipments in order, with their `origin`: csl, stored or ar.
    """
    snapshot = merge_inbox_into_stored(
        spark, data_dir, *(plan for plan in ALL_PLANS if plan.after is Step.SUBS)
    )
    subs = views.with_codes(
        snapshot,
        views.sub_shipments(snapshot),
        origin_port="origin_port_key",
        destination_port="destination_port_key",
    )
    return subs.select(
        "shipment_ref",
        "sub_position",
        "origin",
        "waybill_number",
        "transport_mode",
        "origin_port",
        "destination_port",
        "goods_value",
        "total_weight",
        "pack_count",
    )


def load_sub_shipment_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the child rows of new sub-shipments by surrogate key, since waybills may be duplicated or missing.

    Returns one row per loaded sub-shipment with its child row counts and job costing totals.
    """
    child_plans = {
        "packing_lines": operations.PACKING_LINES,
        "containers": operations.CONTAINERS,
        "additional_references": operations.ADDITIONAL_REFERENCES,
        "milestones": operations.MILESTONES,
    }
    measures = ("total_cost", "total_revenue", "total_job_profit")
    plans = (
        sub_shipments.SUB_SHIPMENTS,
        accounting.JOB_COSTING,
        operations.EVENT_DATES,
        *child_plans.values(),
    )
    snapshot = merge_inbox_into_stored(spark, data_dir, *plans)
    children = union_all(
        snapshot.read(plan.table).selectExpr("sub_shipment_key", f"'{name}' AS kind")
        for name, plan in child_plans.items()
    )
    child_summary = (
        union_all(
            [
                children,
                snapshot.read(tables.JOB_COSTING).select("sub_shipment_key", *measures),
            ]
        )
        .groupBy("sub_shipment_key")
        .agg(
            *(F.expr(f"count_if(kind = '{name}') AS {name}") for name in child_plans),
            *(
                F.expr(f"CAST(max({name}) AS DECIMAL(18,4)) AS {name}")
                for name in measures
            ),
        )
    )
    loaded_subs = views.join_shipments(
        snapshot, snapshot.read(tables.SUB_SHIPMENTS).where("doc_source IS NOT NULL")
    )
    return loaded_subs.join(child_summary, "sub_shipment_key", "left").selectExpr(
        "shipment_ref",
        "position AS sub_position",
        views.ORIGIN_EXPR,
        *(f"coalesce({name}, 0) AS {name}" for name in child_plans),
        *measures,
    )


def match_invoice_sub_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match invoice sub-shipments to existing ones by waybill. This is a dry run and writes nothing.

    Returns one row per incoming sub-shipment with its planned action: `insert` if the shipment has no sub-shipments
    yet, `refresh` if its waybill matches an existing one (using the first match), otherwise `skip`.
    """
    snapshot = open_tables(spark, data_dir)
    existing_subs = snapshot.read(tables.SUB_SHIPMENTS)
    waybill_lookup = existing_subs.groupBy(
        "shipment_key", F.expr("coalesce(waybill_number, '') AS waybill")
    ).agg(F.expr("min(sub_shipment_key) AS sub_shipment_key"))
    incoming_subs = (
        read_inbox_documents(spark, data_dir, "AR", subs=layout.subs("WayBillNumber"))
        .where("shipment_ref IS NOT NULL")
        .selectExpr(
            *LOAD_ORDER,
            "shipment_ref",
            "posexplode(subs.WayBillNumber) AS (place, waybill)",
        )
        .fillna("", "waybill")
    )
    shipments_with_subs = views.join_shipments(
        snapshot, existing_subs.select("shipment_key").distinct()
    )
    matched = add_lookup_columns(
        incoming_subs,
        "shipment_ref",
        shipments_with_subs,
        "shipment_ref",
        has_subs="true",
    ).join(
        views.join_shipments(snapshot, waybill_lookup),
        ["shipment_ref", "waybill"],
        "left",
    )
    return matched.selectExpr(
        *LOAD_ORDER,
        "place + 1 AS sub_position",
        "shipment_ref",
        f"{blank_to_null('waybill')} AS waybill_number",
        "CASE WHEN sub_shipment_key IS NOT NULL THEN 'refresh' WHEN has_subs THEN 'skip' ELSE 'insert' END AS action",
        "sub_shipment_key",
    )


def cascade_sub_shipment_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete sub-shipments superseded by shipment documents, cascading to all child tables to avoid orphaned rows.

    All tables change in one commit. Returns the table name, key and shipment reference of each deleted row.
    """
    run = create_working_copy(spark, data_dir).begin()
    superseded = (
        read_inbox_documents(spark, data_dir, "CSL", subs=layout.subs())
        .where("size(subs) > 0")
        .select("shipment_ref")
    )
    shipments = run.before.read(tables.SHIPMENTS).join(
        superseded.distinct(), "shipment_ref", "left_semi"
    )
    subs = run.before.read(tables.SUB_SHIPMENTS).join(
        shipments.select("shipment_key", "shipment_ref"), "shipment_key"
    )
    keys_to_delete = materialize_with_count(
        subs.select("sub_shipment_key", "shipment_ref"), "superseded"
    )
    deletes_by_table = {
        table: run.before.read(table).join(
            keys_to_delete.few(keys_to_delete.rows), "sub_shipment_key"
        )
        for table in tables.FACTS
        if "sub_shipment_key" in table.fields.names and run.before.has(table)
    }
    run_concurrently(
        spark,
        [
            partial(run.apply, table, Changes(removed=df))
            for table, df in deletes_by_table.items()
        ],
    )
    run.commit()
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key[0]} AS row_key",
            "shipment_ref",
        )
        for table, df in deletes_by_table.items()
    )


def refresh_sub_shipment_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Let later invoices refresh the legs and dates of sub-shipments by waybill, as they often know newer times.

    Returns the legs that each sub ends with, in order per source.
    """
    plans = (
        sub_shipments.SUB_SHIPMENTS,
        operations.TRANSPORT_LEGS,
        operations.EVENT_DATES,
    )
    snapshot = merge_inbox_into_stored(spark, data_dir, *plans)
    legs = views.under(snapshot, tables.TRANSPORT_LEGS, "sub_shipment_key").drop(
        "position"
    )
    legs = number_by_key(
        legs, ["sub_shipment_key", "doc_source"], "leg_key", "position"
    )
    legs = views.with_codes(
        snapshot,
        legs,
        loading_port="loading_port_key",
        discharge_port="discharge_port_key",
    )
    return views.join_sub_shipments(snapshot, legs).select(
        "shipment_ref",
        "sub_position",
        "doc_source",
        "position",
        "leg_order",
        "loading_port",
        "discharge_port",
        "est_arrival_date_key",
        "est_arrival_time",
    )
