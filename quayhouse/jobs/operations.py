"""Merge the inbox into the operational child fact tables and the bridge tables."""

from pyspark.sql import DataFrame, SparkSession

from quayhouse.jobs.common import build_from_inbox, merge_inbox_into_stored
from quayhouse.model import tables
from quayhouse.model.tables import Table
from quayhouse.operators.joins import union_all
from quayhouse.operators.numbering import number_by_key
from quayhouse.plans import bridges, operations
from quayhouse.warehouse import views

_LEG_CODES = {
    "loading_port": "loading_port_key",
    "discharge_port": "discharge_port_key",
    "carrier_code": "carrier_org_key",
}


def merge_invoice_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transport legs listed outside any shipment in each invoice's latest version.

    Senders duplicate legs with different spellings, so only the first is kept. Returns each invoice's legs in order.
    """
    snapshot = build_from_inbox(
        spark, data_dir, operations.TRANSPORT_LEGS.above_subs, family="AR"
    )
    legs = views.join_invoices(snapshot, snapshot.read(tables.TRANSPORT_LEGS))
    return views.with_codes(snapshot, legs, **_LEG_CODES).select(
        "invoice_number",
        "position",
        "leg_order",
        "loading_port",
        "discharge_port",
        "transport_mode",
        "vessel_name",
        "voyage_no",
        "carrier_code",
        "est_arrival_date_key",
        "est_arrival_time",
        "act_arrival_date_key",
    )


def merge_shipment_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each shipment's legs per document family, so one family's route never overwrites the other's.

    Returns the legs in order for each shipment and source. Legs from shipment documents are flagged `is_preferred`;
    other legs are preferred only when the shipment has none of those.
    """
    snapshot = merge_inbox_into_stored(
        spark, data_dir, operations.TRANSPORT_LEGS.above_subs
    )
    legs = views.under(snapshot, tables.TRANSPORT_LEGS, "shipment_key").drop("position")
    legs = views.with_preferred_flag(
        snapshot,
        number_by_key(legs, ["shipment_key", "doc_source"], "leg_key", "position"),
    )
    return views.with_codes(
        snapshot, views.join_shipments(snapshot, legs), **_LEG_CODES
    ).select(
        "shipment_ref",
        "doc_source",
        "position",
        "file_name",
        "is_preferred",
        "leg_order",
        "loading_port",
        "discharge_port",
        "transport_mode",
        "carrier_code",
        "est_arrival_date_key",
        "act_arrival_date_key",
    )


def merge_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event dates from both document families into one fact table, whether their type is plain text or a code.

    Returns each invoice's and shipment's dates from the latest version that has any. Invoice dates are deduplicated.
    """
    snapshot = build_from_inbox(spark, data_dir, operations.EVENT_DATES.above_subs)
    return views.get_family_children(snapshot, tables.EVENT_DATES).select(
        "family",
        "business_key",
        "position",
        "type_code",
        "type_description",
        "date_key",
        "time_text",
        "date_time_text",
        "value_text",
        "time_zone",
        "is_estimate",
    )


def merge_embedded_shipment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach an invoice's dates to its embedded shipment, excluding dates already on its sub-shipments.

    Dates from shipment documents are unchanged. Returns each shipment's invoice-sourced dates.
    """
    snapshot = build_from_inbox(
        spark, data_dir, operations.EVENT_DATES.above_subs, family="AR"
    )
    return views.join_shipments(snapshot, snapshot.read(tables.EVENT_DATES)).select(
        "shipment_ref", "position", "type_code", "date_key", "time_text", "is_estimate"
    )


def merge_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the milestones of each invoice and shipment that has incoming milestones, leaving the rest unchanged.

    Returns all invoice and shipment milestones in order, with their source file.
    """
    snapshot = merge_inbox_into_stored(
        spark, data_dir, operations.MILESTONES.above_subs
    )
    milestones = views.get_header_children(snapshot, tables.MILESTONES).drop("position")
    numbered = number_by_key(
        milestones,
        ["parent_key", "parent_kind", "doc_source"],
        "milestone_key",
        "position",
    )
    return views.join_headers(snapshot, numbered).select(
        "parent_kind",
        "business_key",
        "doc_source",
        "position",
        "file_name",
        "event_code",
        "seq_no",
        "estimated_date_key",
        "estimated_time",
        "actual_date_key",
        "actual_time",
    )


def merge_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load operational exceptions from any nesting level, including those on sub-shipments and containers.

    Returns each invoice's and shipment's exceptions from the latest version that has any.
    """
    snapshot = build_from_inbox(spark, data_dir, operations.EXCEPTIONS)
    return views.get_family_children(snapshot, tables.EXCEPTIONS).select(
        "family",
        "business_key",
        "position",
        "exception_id",
        "code",
        "severity",
        "description",
        "is_resolved",
        "actioned",
        "raised_date_key",
        "raised_time",
        "resolved_date_key",
        "duration_hours",
        "location_code",
        "staff_code",
    )


def merge_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load free-text notes from any nesting level, verbatim and untruncated.

    Returns each invoice's and shipment's notes from the latest version that has any.
    """
    snapshot = build_from_inbox(spark, data_dir, operations.NOTES)
    return views.get_family_children(snapshot, tables.NOTES).select(
        "family",
        "business_key",
        "position",
        "description",
        "note_text",
        "is_custom",
        "context_code",
        "visibility_code",
        "collection_content",
    )


def merge_message_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate message numbers across all versions, so any message can be traced to its invoice or shipment.

    Returns the distinct numbers per parent and type, with the file and context of their first occurrence.
    """
    snapshot = build_from_inbox(spark, data_dir, operations.MESSAGE_NUMBERS)
    context_cols = {
        "company_code": "company_key",
        "department_code": "department_key",
        "user_code": "user_key",
        "data_provider": "data_provider_key",
    }
    return views.with_codes(
        snapshot,
        views.get_family_children(snapshot, tables.MESSAGE_NUMBERS),
        **context_cols,
    ).selectExpr(
        "family",
        "business_key",
        "message_type",
        "message_value",
        "folder AS first_folder",
        "file_name AS first_file_name",
        *context_cols,
    )


def merge_additional_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase order, booking and customs numbers that customers use to look up their freight.

    Returns each invoice's and shipment's references from the latest version that has any.
    """
    snapshot = build_from_inbox(
        spark, data_dir, operations.ADDITIONAL_REFERENCES.above_subs
    )
    return views.get_family_children(snapshot, tables.ADDITIONAL_REFERENCES).select(
        "family",
        "business_key",
        "position",
        "type_code",
        "reference_number",
        "context_information",
        "country_code",
        "issue_date_key",
        "issue_time",
    )


def merge_packing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load packing lines. A shipment gets its own; an invoice gets those of its shipment and all sub-shipments.

    Returns the lines of each invoice and shipment in order, with their goods, weights and volumes.
    """
    snapshot = build_from_inbox(spark, data_dir, operations.PACKING_LINES.above_subs)
    lines = views.get_family_children(snapshot, tables.PACKING_LINES)
    return views.with_codes(
        snapshot, lines, pack_type="pack_type_key", weight_unit="weight_unit_key"
    ).select(
        "family",
        "business_key",
        "position",
        "line_id",
        "commodity_code",
        "goods_description",
        "harmonised_code",
        "pack_type",
        "weight_unit",
        "container_link",
        "pack_qty",
        "weight",
        "volume",
        "needs_temperature_control",
    )


def merge_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load containers. A shipment gets its own; an invoice gets those from all nesting levels, deduplicated.

    Returns the containers of each invoice and shipment in order, with their type, seal, weights and gate-in time.
    """
    snapshot = build_from_inbox(spark, data_dir, operations.CONTAINERS.above_subs)
    return views.get_family_children(snapshot, tables.CONTAINERS).select(
        "family",
        "business_key",
        "position",
        "container_job_id",
        "container_number",
        "link",
        "type_code",
        "seal",
        "tare_weight",
        "gross_weight",
        "is_damaged",
        "gate_in_date_key",
        "gate_in_time",
    )


def merge_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link invoices and shipments to all their organizations, and invoices to their recipient roles.

    The bridge tables are append-only. Returns the rows of all three with keys resolved to codes and each party's role.
    """
    plans = (
        bridges.INVOICE_ORGANIZATIONS,
        bridges.SHIPMENT_ORGANIZATIONS,
        bridges.INVOICE_RECIPIENT_ROLES,
    )
    snapshot = build_from_inbox(spark, data_dir, *plans)

    def read_bridge_with_codes(bridge: Table) -> DataFrame:
        parent_key, member_key = bridge.unique[:2]
        links = views.with_codes(
            snapshot,
            snapshot.read(bridge),
            business_key=parent_key,
            member_code=member_key,
        )
        return links.selectExpr(
            f"'{bridge.name.removeprefix('bridge_')}' AS bridge", "*"
        )

    return union_all(map(read_bridge_with_codes, tables.BRIDGES)).selectExpr(
        "bridge",
        "business_key",
        "member_code",
        "coalesce(address_type, '') AS address_type",
    )
