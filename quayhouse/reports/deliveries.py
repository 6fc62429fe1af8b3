"""Reports built from the raw XML in the inbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions import dates
from quayhouse.functions.freight import to_kilograms
from quayhouse.functions.totals import ratio, total, total_or_zero
from quayhouse.functions.values import text_or_empty
from quayhouse.jobs.common import build_from_inbox, merge_inbox_into_stored
from quayhouse.model import layout, records, tables
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.joins import join_group_aggregate, add_lookup_columns
from quayhouse.operators.numbering import number_rows
from quayhouse.operators.picking import first_per_group, last_per_group
from quayhouse.plans import accounting, dimensions, headers, operations
from quayhouse.reports.receivables import get_active_invoices
from quayhouse.scratch import materialize, materialize_with_count
from quayhouse.sources.documents import read_inbox_documents
from quayhouse.sources.selectors import members, within
from quayhouse.sources.xml_reader import NormalizedPath, ArrayOf
from quayhouse.warehouse import views


def invoiced_by_country_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge organizations and invoices from raw XML, then aggregate invoiced amounts by country.

    Returns the count and total amount of active invoices per debtor country, currency and quarter.
    """
    plans = (
        dimensions.code_plan(["country", "currency"]),
        dimensions.ORGANIZATIONS,
        headers.INVOICES,
    )
    snapshot = merge_inbox_into_stored(spark, data_dir, *plans)
    debtor_totals = (
        get_active_invoices(snapshot)
        .where(dates.is_calendar_date("transaction_date_key"))
        .groupBy(
            "org_key",
            "local_currency_key",
            F.expr(f"{dates.year_of('transaction_date_key')} AS year"),
            F.expr(f"{dates.quarter_of('transaction_date_key')} AS quarter"),
        )
        .agg(F.expr("count(1) AS invoices"), F.expr("sum(local_total) AS invoiced"))
    )
    totals_with_country = add_lookup_columns(
        debtor_totals,
        "org_key",
        snapshot.read(tables.ORGANIZATIONS),
        "org_key",
        country_key="country_key",
    )
    return (
        views.with_codes(
            snapshot,
            totals_with_country,
            country_code="country_key",
            currency_code="local_currency_key",
        )
        .groupBy("country_code", "currency_code", "year", "quarter")
        .agg(
            F.expr("sum(invoices) AS invoices"),
            F.expr(f"{total('invoiced')} AS invoiced"),
        )
    )


def ledger_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trial balance of the loaded posting details, for reconciliation with the general ledger.

    Returns debits, credits and balance per period, currency and account. Each period's balances sum to zero.
    """
    snapshot = build_from_inbox(
        spark, data_dir, accounting.POSTING_DETAILS, family="AR"
    )
    details = views.with_codes(
        snapshot, snapshot.read(tables.POSTING_DETAILS), currency_code="currency_key"
    )
    stack_args = "debit_account, amount, NULL, credit_account, NULL, amount"
    return (
        details.where("amount IS NOT NULL")
        .selectExpr("*", f"stack(2, {stack_args}) AS (account, debit, credit)")
        .groupBy("posting_period", "currency_code", "account")
        .agg(
            F.expr("count(1) AS postings"),
            F.expr(f"{total_or_zero('debit')} AS debits"),
            F.expr(f"{total_or_zero('credit')} AS credits"),
        )
        .selectExpr("*", "CAST(debits - credits AS DECIMAL(28,4)) AS balance")
    )


def invoiced_by_party_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoiced amounts by organization and party role, such as debtor, shipper or consignee.

    Returns the count and total amount of active invoices per organization, role and currency. An invoice counts in
    full for every party referenced by any of its versions.
    """
    invoice_fields = records.INVOICE.only("local_total", "is_cancelled")
    parts = {
        "header": layout.header(
            NormalizedPath("LocalCurrency/Code"), *invoice_fields.paths
        ),
        "roles": layout.PARTS["party_roles"],
    }
    versions = read_inbox_documents(spark, data_dir, "AR", **parts).selectExpr(
        *LOAD_ORDER,
        "invoice_number",
        "roles",
        "header.`LocalCurrency/Code` AS currency_code",
        *invoice_fields.columns("header"),
    )
    versions = materialize(versions, "versions")
    active_invoices = last_per_group(versions, ["invoice_number"], LOAD_ORDER).where(
        "is_cancelled IS NOT TRUE"
    )
    roles = (
        versions.selectExpr("invoice_number", "inline(roles)")
        .selectExpr(
            "invoice_number",
            "OrganizationCode AS org_code",
            f"{text_or_empty('AddressType')} AS address_type",
        )
        .distinct()
    )
    return (
        join_group_aggregate(roles, active_invoices, ["invoice_number"])
        .groupBy("org_code", "address_type", "currency_code")
        .agg(
            F.expr("count(1) AS invoices"),
            F.expr(f"{total('local_total')} AS invoiced"),
        )
    )


def invoice_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the change history of re-delivered invoices, which the merge overwrites.

    Returns a row per version whose total, outstanding amount, due date or cancellation flag differs from the previous
    version. Uses a self-join on version number, so no task has to hold all versions of an invoice.
    """
    tracked_fields = records.INVOICE.only(
        "local_total", "outstanding", "due_date_key", "is_cancelled"
    )
    documents = read_inbox_documents(
        spark, data_dir, "AR", header=layout.header(*tracked_fields.paths)
    )
    parsed_invoices = documents.selectExpr(
        "invoice_number", *LOAD_ORDER, *tracked_fields.columns("header")
    )
    versions = materialize_with_count(parsed_invoices, "versions")
    numbered_versions = number_rows(
        versions.rows, ["invoice_number"], LOAD_ORDER, "version_no", versions.count
    )
    previous_versions = numbered_versions.selectExpr(
        "invoice_number",
        "version_no + 1 AS version_no",
        f"struct({', '.join(tracked_fields.names)}) AS previous",
    )
    changed_fields_sql = ", ".join(
        f"if({name} <=> previous.{name}, NULL, '{name}')"
        for name in tracked_fields.names
    )
    return (
        numbered_versions.join(previous_versions, ["invoice_number", "version_no"])
        .selectExpr(
            "invoice_number",
            "CAST(version_no AS INT) AS version_no",
            *LOAD_ORDER,
            f"concat_ws(',', {changed_fields_sql}) AS changed",
            "previous.local_total AS previous_total",
            *tracked_fields.names,
        )
        .where("changed != ''")
    )


def container_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute container utilization for the latest version of each shipment, to find paid but unused capacity.

    Returns a row per container with the weight in kilograms of its linked packing lines, relative to its capacity.
    """
    container_fields = records.CONTAINER.only(
        "link", "container_number", "type_code", "weight_capacity"
    )
    line_fields = records.PACKING_LINE.only("container_link", "weight")
    parts = {
        "boxes": ArrayOf(
            within(layout.MAIN_SHIPMENT, members("Container")),
            container_fields.shape(NormalizedPath("WeightUnit/Code")),
        ),
        "lines": ArrayOf(
            within(layout.SHIPMENT_LEVELS, members("PackingLine")),
            line_fields.shape(NormalizedPath("WeightUnit/Code")),
        ),
    }
    latest_versions = last_per_group(
        read_inbox_documents(spark, data_dir, "CSL", **parts),
        ["shipment_ref"],
        LOAD_ORDER,
    )
    shipments = materialize(
        latest_versions.where("size(boxes) > 0").select("shipment_ref", *parts),
        "shipments",
    )
    unit_sql = "member.`WeightUnit/Code` AS unit"
    containers = shipments.selectExpr(
        "shipment_ref", "posexplode(boxes) AS (place, member)"
    ).selectExpr("shipment_ref", "place", unit_sql, *container_fields.columns("member"))
    packing_totals = (
        shipments.selectExpr("shipment_ref", "explode(lines) AS member")
        .selectExpr("shipment_ref", unit_sql, *line_fields.columns("member"))
        .groupBy("shipment_ref", F.col("container_link").alias("link"))
        .agg(
            F.expr("count(1) AS packing_lines"),
            F.expr(f"sum({to_kilograms('weight', 'unit')}) AS packed"),
        )
    )
    return (
        first_per_group(
            containers.where("link IS NOT NULL"), ["shipment_ref", "link"], ["place"]
        )
        .join(packing_totals, ["shipment_ref", "link"], "left")
        .withColumn("capacity", F.expr(to_kilograms("weight_capacity", "unit")))
        .selectExpr(
            *"shipment_ref link container_number type_code".split(),
            "coalesce(packing_lines, 0) AS packing_lines",
            "CAST(packed AS DOUBLE) AS packed_kg",
            "CAST(capacity AS DOUBLE) AS capacity_kg",
            f"CASE WHEN capacity > 0 THEN {ratio('packed', 'capacity')} END AS utilization",
        )
    )


def job_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute branch profitability from each shipment's current job costing.

    Returns the shipment count, loss-making count, revenue, cost, profit, margin and work in progress per costing
    branch and currency. Invoice costings are excluded because they duplicate the shipment costings.
    """
    snapshot = build_from_inbox(
        spark, data_dir, accounting.JOB_COSTING.above_subs, family="CSL"
    )
    costings = snapshot.read(tables.JOB_COSTING)
    measures = {
        "revenue": "total_revenue",
        "cost": "total_cost",
        "profit": "total_job_profit",
        "in_progress": "total_wip",
    }
    return (
        views.with_codes(
            snapshot, costings, branch_code="branch_key", currency_code="currency_key"
        )
        .groupBy("branch_code", "currency_code")
        .agg(
            F.expr("count(1) AS shipments"),
            F.expr("count_if(total_job_profit < 0) AS loss_making"),
            *(
                F.expr(f"{total(measure)} AS {name}")
                for name, measure in measures.items()
            ),
        )
        .withColumn("margin_rate", F.expr(ratio("profit", "revenue")))
    )


def exception_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current invoice and shipment exceptions and their resolution times.

    Returns the total count, unresolved count, date the oldest unresolved exception was raised, and mean days to
    resolution of the resolved ones, per document family, code and severity.
    """
    snapshot = build_from_inbox(spark, data_dir, operations.EXCEPTIONS)
    is_unresolved = "is_resolved IS NOT TRUE"
    has_raised_date = dates.is_calendar_date("raised_date_key")
    resolution_days_sql = dates.days_between("raised_date_key", "resolved_date_key")
    return (
        snapshot.read(tables.EXCEPTIONS)
        .groupBy(F.col("doc_source").alias("family"), "code", "severity")
        .agg(
            F.expr("count(1) AS exceptions"),
            F.expr(f"count_if({is_unresolved}) AS unresolved"),
            F.expr(
                f"min(if({is_unresolved} AND {has_raised_date}, raised_date_key, NULL)) AS oldest_unresolved_date_key"
            ),
            F.expr(
                f"avg(if(is_resolved, {resolution_days_sql}, NULL)) AS mean_days_to_resolve"
            ),
        )
    )


def arrival_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each shipment's ETA slippage since its first document. The merged legs do not retain this history.

    A document's ETA is the latest estimated arrival of its legs. Returns a row per shipment whose ETA changed, with
    the number of estimates, the first, last and worst ETA, and the days between the first and the last.
    """
    leg_fields = records.TRANSPORT_LEG.only("est_arrival_date_key")
    legs = ArrayOf(
        within(layout.MAIN_SHIPMENT, members("TransportLeg")), leg_fields.shape()
    )
    leg_etas_sql = (
        f"transform(legs, leg -> {leg_fields['est_arrival_date_key'].value('leg')})"
    )
    latest_eta_sql = f"slice(sort_array(filter({leg_etas_sql}, day -> {dates.is_calendar_date('day')}), false), 1, 1)"
    load_order_sql = f"struct({', '.join(LOAD_ORDER)})"
    return (
        read_inbox_documents(spark, data_dir, "CSL", legs=legs)
        .selectExpr(
            "shipment_ref", *LOAD_ORDER, f"explode({latest_eta_sql}) AS promised"
        )
        .groupBy("shipment_ref")
        .agg(
            F.expr("count(1) AS promises"),
            F.expr(f"min_by(promised, {load_order_sql}) AS first_date_key"),
            F.expr(f"max_by(promised, {load_order_sql}) AS last_date_key"),
            F.expr("max(promised) AS worst_date_key"),
            F.expr("min(promised) AS best"),
        )
        .where("best < worst_date_key")
        .selectExpr(
            "* EXCEPT (best)",
            f"{dates.days_between('first_date_key', 'last_date_key')} AS slipped_days",
        )
    )
