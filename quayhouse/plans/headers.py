"""Invoice and shipment facts: one row per business key, fully replaced by a higher-precedence version."""

from pyspark.sql import DataFrame

from quayhouse.functions import freight
from quayhouse.model import records, tables
from quayhouse.model.fields import key_of
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.joins import union_all
from quayhouse.operators.merges import Changes
from quayhouse.operators.picking import first_per_group
from quayhouse.plans.batch import Batch, CandidateSet, Plan, SetReplacementRule, Step
from quayhouse.plans.sets import get_winning_documents


def merge_invoices(batch: Batch, plan: Plan) -> Changes:
    """Upsert each invoice's latest version, including its nulls. The debtor is the first address with a code."""
    latest_versions = batch.with_parts(
        get_winning_documents(batch, plan.table), "invoice_number", *plan.parts
    )
    invoices = latest_versions.selectExpr(
        *LOAD_ORDER,
        "invoice_key",
        "invoice_number",
        "invoice_source.Type AS source_type",
        "invoice_source.Key AS source_key",
        f"{key_of('organization', 'debtor.OrganizationCode')} AS org_key",
        *records.CONTEXT_KEYS.names,
        *records.TRIGGER.columns("context"),
        *records.INVOICE.columns("header"),
    )
    return Changes(invoices)


def select_by_precedence(candidates: DataFrame) -> DataFrame:
    """Select the highest-precedence version of each shipment from incoming and stored (`is_stored`) candidates.

    Shipment documents are the richer source, so the latest one wins. Otherwise the stored row is
    kept, unless it came from an invoice. Among invoices, the earliest wins.
    """
    order_by = [
        "CASE WHEN doc_source = 'AR' THEN 3 WHEN is_stored THEN 2 ELSE 1 END",
        *(f"if(doc_source = 'CSL', {column}, NULL) DESC" for column in LOAD_ORDER),
        *LOAD_ORDER,
        "is_stored",
    ]
    return first_per_group(candidates, ["shipment_key"], order_by)


def merge_shipments(batch: Batch, plan: Plan) -> Changes:
    """Upsert shipments. An embedded shipment inherits its invoice's context and branch, and has no emissions unit."""
    documents = batch.documents.rows.where("shipment_key IS NOT NULL")
    stored = batch.ever_stored(plan.table, documents.select("shipment_key"))
    candidates = [
        documents.selectExpr("*", "family AS doc_source", "false AS is_stored"),
        stored.selectExpr(
            *LOAD_ORDER, "shipment_key", "doc_source", "true AS is_stored"
        ),
    ]
    winners = select_by_precedence(union_all(candidates)).where("NOT is_stored")
    column_exprs = records.TRIGGER.values("context") | records.SHIPMENT.values(
        "shipment"
    )
    column_exprs |= {
        "job_key": key_of(
            "job", freight.job_code(repr(freight.SHIPMENT_JOB), "shipment_job")
        ),
        "consol_job_key": key_of(
            "job", freight.job_code(repr(freight.CONSOL_JOB), "consol_job")
        ),
        "branch_key": key_of(
            "branch",
            "if(family = 'AR', branch.`Branch/Code`, context.`EventBranch/Code`)",
        ),
        "co2e_unit_key": f"if(family = 'CSL', {column_exprs['co2e_unit_key']}, NULL)",
    }
    shipments = batch.with_parts(
        winners, "shipment_ref", "shipment_job", "consol_job", *plan.parts
    ).selectExpr(
        *LOAD_ORDER,
        "shipment_key",
        "shipment_ref",
        "consol_job",
        "doc_source",
        *records.CONTEXT_KEYS.names,
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
    )
    return Changes(shipments)


INVOICES = Plan(
    tables.INVOICES,
    Step.DOCUMENTS,
    merge_invoices,
    parts=("context", "header", "invoice_source", "debtor"),
    sets=SetReplacementRule(
        records.INVOICE, to_invoice=CandidateSet("array(header)", when="true")
    ),
    entities=tables.INVOICES.fields.entities,
)

SHIPMENTS = Plan(
    tables.SHIPMENTS,
    Step.DOCUMENTS,
    merge_shipments,
    parts=("context", "shipment", "branch"),
    entities=tables.SHIPMENTS.fields.entities,
)
