"""The stored star in business terms: codes and numbers in place of surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.model import tables
from quayhouse.model.sequences import SEQUENCES, key_owner, token_code
from quayhouse.model.tables import LOAD_ORDER, PARENT_KEYS, Table
from quayhouse.operators.joins import (
    join_group_aggregate,
    add_lookup_columns,
    union_all,
)
from quayhouse.operators.numbering import number_by_key
from quayhouse.operators.picking import first_per_group, last_per_group
from quayhouse.warehouse.store import Snapshot

# Where a row came from. Rows that were taken over name no source and no file.
ORIGIN_EXPR = "CASE doc_source WHEN 'AR' THEN 'ar' WHEN 'CSL' THEN 'csl' ELSE 'stored' END AS origin"
IS_NEW_EXPR = "folder IS NOT NULL AS is_new"


def members(stored: Snapshot, table: Table) -> DataFrame:
    """`key` and `code` of each member of a keyed table, including those whose key is only reserved."""
    sequence = next(
        sequence for sequence in SEQUENCES.values() if sequence.table is table
    )
    rows = stored.read(table).selectExpr(
        f"{sequence.key} AS key", f"{sequence.code} AS code"
    )
    if not stored.has(tables.RESERVED_KEYS):
        return rows
    reserved = stored.read(tables.RESERVED_KEYS).where(f"sequence = '{sequence.name}'")
    return rows.union(reserved.selectExpr("key", token_code("token")))


def with_codes(stored: Snapshot, rows: DataFrame, **key_columns: str) -> DataFrame:
    """Add the code behind each key column, as in `with_codes(stored, legs, carrier="carrier_org_key")`."""
    sides = {
        owner: members(stored, owner)
        for owner in set(map(key_owner, key_columns.values()))
    }
    for name, column in key_columns.items():
        rows = add_lookup_columns(
            rows, column, sides[key_owner(column)], "key", **{name: "code"}
        )
    return rows


def with_port_countries(stored: Snapshot, rows: DataFrame) -> DataFrame:
    """Add `origin_country` and `destination_country`, those of the loading and the discharge port."""
    ports = with_codes(
        stored,
        stored.read(tables.CODES).select("code_key", "country_key"),
        country="country_key",
    )
    rows = add_lookup_columns(
        rows, "loading_port_key", ports, "code_key", origin_country="country"
    )
    return add_lookup_columns(
        rows, "discharge_port_key", ports, "code_key", destination_country="country"
    )


def sole_parent_condition(parent: str, table: Table | None = None) -> str:
    """SQL for whether a child row has this parent key and no other."""
    keys = table.parents if table else PARENT_KEYS
    return (
        "("
        + " AND ".join(
            f"{key} IS {'NOT NULL' if key == parent else 'NULL'}" for key in keys
        )
        + ")"
    )


def under(stored: Snapshot, table: Table, parent: str) -> DataFrame:
    """The rows of a child fact whose only parent key is `parent`."""
    return stored.read(table).where(sole_parent_condition(parent, table))


def join_invoices(stored: Snapshot, rows: DataFrame) -> DataFrame:
    """The rows whose invoice exists, with its `invoice_number`."""
    return rows.join(
        members(stored, tables.INVOICES).toDF("invoice_key", "invoice_number"),
        "invoice_key",
    )


def join_shipments(stored: Snapshot, rows: DataFrame) -> DataFrame:
    """The rows whose shipment exists, with its `shipment_ref`."""
    shipments = members(stored, tables.SHIPMENTS).toDF("shipment_key", "shipment_ref")
    return rows.join(stored.for_join(shipments, tables.SHIPMENTS), "shipment_key")


def get_header_children(stored: Snapshot, table: Table) -> DataFrame:
    """The rows directly under an invoice or a shipment, with its `parent_kind` and `parent_key`."""
    rows = stored.read(table).where(
        f"{sole_parent_condition('invoice_key', table)} OR {sole_parent_condition('shipment_key', table)}"
    )
    return rows.selectExpr(
        "*",
        "if(invoice_key IS NULL, 'shipment', 'invoice') AS parent_kind",
        "coalesce(invoice_key, shipment_key) AS parent_key",
    )


def join_headers(stored: Snapshot, rows: DataFrame) -> DataFrame:
    """The rows from `under_headers` whose parent exists, with its `business_key`."""
    parents = union_all(
        members(stored, owner).selectExpr(
            f"'{kind}' AS parent_kind", "key AS parent_key", "code AS business_key"
        )
        for kind, owner in (
            ("invoice", tables.INVOICES),
            ("shipment", tables.SHIPMENTS),
        )
    )
    return rows.join(
        stored.for_join(parents, tables.INVOICES, tables.SHIPMENTS),
        ["parent_key", "parent_kind"],
    )


def get_family_children(stored: Snapshot, table: Table) -> DataFrame:
    """The rows that each `family` gave its own parents: invoices from AR, shipments from CSL."""
    own = get_header_children(stored, table).where(
        "doc_source = if(parent_kind = 'invoice', 'AR', 'CSL')"
    )
    return join_headers(stored, own).withColumnRenamed("doc_source", "family")


def union_headers(stored: Snapshot) -> DataFrame:
    """Invoices and shipments in one list, each with where it came from and, as `amount`, its total or its weight."""
    invoiced = stored.read(tables.INVOICES).selectExpr(
        "'invoice' AS entity",
        "invoice_number AS business_key",
        "if(folder IS NULL, 'stored', 'ar') AS origin",
        *LOAD_ORDER,
        "local_total AS amount",
    )
    return invoiced.union(
        stored.read(tables.SHIPMENTS).selectExpr(
            "'shipment'", "shipment_ref", ORIGIN_EXPR, *LOAD_ORDER, "total_weight"
        )
    )


def invoices(stored: Snapshot) -> DataFrame:
    in_codes = with_codes(
        stored,
        stored.read(tables.INVOICES),
        company_code="company_key",
        branch_code="branch_key",
        currency_code="local_currency_key",
        org_code="org_key",
    )
    return in_codes.select(
        "invoice_number",
        "invoice_key",
        "file_name",
        "source_key",
        "company_code",
        "branch_code",
        "currency_code",
        "org_code",
        "job_number",
        "transaction_date_key",
        "due_date_key",
        "term_days",
        "local_total",
        "outstanding",
        "exchange_rate",
        "is_cancelled",
    )


def shipments(stored: Snapshot) -> DataFrame:
    in_codes = with_codes(
        stored,
        stored.read(tables.SHIPMENTS),
        loading_port="loading_port_key",
        discharge_port="discharge_port_key",
        container_mode="container_mode_key",
        co2e_unit="co2e_unit_key",
    )
    return in_codes.selectExpr(
        "shipment_ref",
        ORIGIN_EXPR,
        "file_name",
        "consol_job",
        "loading_port",
        "discharge_port",
        "container_mode",
        "total_weight",
        "co2e",
        "co2e_unit",
        "is_hazardous",
    )


def organizations(stored: Snapshot) -> DataFrame:
    located = with_codes(
        stored,
        stored.read(tables.ORGANIZATIONS),
        country_code="country_key",
        port_code="port_key",
    )
    return located.select(
        "org_code",
        "org_key",
        "company_name",
        "country_code",
        "port_code",
        "address_type",
        "address1",
        "city",
        "email",
        "gov_reg_num",
    )


def registrations(stored: Snapshot) -> DataFrame:
    distinct = first_per_group(
        stored.read(tables.REGISTRATIONS),
        tables.REGISTRATIONS.unique,
        ["registration_key"],
    )
    owned = distinct.join(
        members(stored, tables.ORGANIZATIONS).toDF("org_key", "org_code"), "org_key"
    )
    return owned.selectExpr(
        "org_code",
        "address_type",
        "reg_value",
        "type_code",
        "country_code",
        IS_NEW_EXPR,
    )


def file_log(stored: Snapshot) -> DataFrame:
    return stored.read(tables.FILE_LOG).selectExpr(
        "file_name", "doc_source", "file_date_key", "file_time", IS_NEW_EXPR
    )


def sub_shipments(stored: Snapshot) -> DataFrame:
    """The sub-shipments whose shipment exists, with `shipment_ref`, `sub_position` and `origin`."""
    numbered = number_by_key(
        stored.read(tables.SUB_SHIPMENTS),
        ["shipment_key"],
        "sub_shipment_key",
        "sub_position",
    )
    return join_shipments(stored, numbered).selectExpr("*", ORIGIN_EXPR)


def join_sub_shipments(stored: Snapshot, rows: DataFrame) -> DataFrame:
    """The rows whose sub-shipment exists, with its `shipment_ref` and `sub_position`."""
    subs = sub_shipments(stored).select(
        "sub_shipment_key", "shipment_ref", "sub_position"
    )
    return rows.join(subs, "sub_shipment_key")


def with_preferred_flag(stored: Snapshot, legs: DataFrame) -> DataFrame:
    """Mark a shipment's legs as preferred if they are from shipment documents, or if it has none that are."""
    documented = (
        under(stored, tables.TRANSPORT_LEGS, "shipment_key")
        .where("doc_source = 'CSL'")
        .select("shipment_key")
    )
    flagged = join_group_aggregate(
        legs,
        documented.distinct().selectExpr("*", "true AS is_documented"),
        ["shipment_key"],
        "left",
    )
    return flagged.withColumn(
        "is_preferred", F.expr("doc_source <=> 'CSL' OR is_documented IS NULL")
    )


def get_route_legs(stored: Snapshot) -> DataFrame:
    """The route of each shipment: of its preferred legs, the newest for each leg order."""
    legs = under(stored, tables.TRANSPORT_LEGS, "shipment_key")
    newest = last_per_group(
        legs, ["shipment_key", "leg_order"], ["doc_source <=> 'CSL'", "leg_key"]
    )
    return join_shipments(
        stored, with_preferred_flag(stored, newest).where("is_preferred")
    )
