"""The accounting child facts: charge lines, job costing and the posting journals with their details."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.functions import freight
from quayhouse.functions.values import blank_to_null
from quayhouse.model import records, tables
from quayhouse.model.sequences import UNDER_INVOICE, row_key
from quayhouse.model.tables import LOAD_ORDER, PARENT_KEYS, Table
from quayhouse.operators.joins import join_null_safe, union_all
from quayhouse.operators.merges import Changes
from quayhouse.plans import sets
from quayhouse.plans.batch import Batch, CandidateSet, Plan, SetReplacementRule, Step

# Journals are identified by invoice and sequence number, falling back to the journal key if the number is null.
_JOURNAL_IDENTITY = ("invoice_key", "seq_no", "unnumbered")
_UNNUMBERED = "if(seq_no IS NULL, journal_key, NULL) AS unnumbered"


def _flatten_sub_shipments_sql(part: str) -> str:
    return f"flatten(slice({part}, 2, size({part})))"


def add_invoice_charge_lines(batch: Batch, plan: Plan) -> Changes:
    """Insert each invoice's new charge lines, followed by those of its sub-shipments. Existing lines are never changed."""
    lines_df = sets.explode_document_members(
        batch,
        plan,
        f"concat(invoice_charge_lines, {_flatten_sub_shipments_sql('charge_lines')})",
        "AR",
    )
    existing_df = batch.ever_stored(
        plan.table, sets.get_document_parents(batch, "AR").select(*PARENT_KEYS)
    )
    return sets.insert_new_children(
        plan.table,
        existing_df.withColumn("charge_code", F.expr(blank_to_null("charge_code"))),
        sets.build_child_rows(lines_df, plan.table, records.CHARGE_LINE),
    )


def merge_charge_lines(batch: Batch, plan: Plan) -> Changes:
    """Append invoice charge lines, and replace the lines of each shipment or sub-shipment as a set.

    The lines of an invoice's sub-shipments are also stored under the invoice, so sums over this table must
    filter to one parent type to avoid double counting.
    """
    return add_invoice_charge_lines(batch, plan) + sets.replace_sets(batch, plan)


def merge_job_costing(batch: Batch, plan: Plan) -> Changes:
    """Merge one costing row per parent. An invoice without its own costing gets a rollup of its sub-shipments."""
    basis_expr = f"if(level = {sets.INVOICE_LEVEL} AND size(invoice_costings) = 0, 'rollup', 'header') AS basis"
    costings_df = sets.build_child_rows(
        sets.explode_winning_sets(batch, plan, basis_expr),
        plan.table,
        records.JOB_COSTING,
        basis="basis",
    )
    context_cols = (
        name
        for name in records.CHILD_CONTEXT.names
        if name not in records.JOB_COSTING.names
    )
    attribute_cols = (
        F.expr(f"if(basis = 'header', {name}, NULL) AS {name}")
        for name in records.COSTING_ATTRIBUTES.names
    )
    aggregated_df = costings_df.groupBy(
        *PARENT_KEYS, *LOAD_ORDER, "doc_source", "basis", *context_cols, *attribute_cols
    ).agg(
        F.expr("min(costing_key) AS costing_key"),
        F.expr("min(position) AS position"),
        *(F.expr(f"sum({name}) AS {name}") for name in records.COSTING_MEASURES.names),
    )
    return Changes(aggregated_df, sets.get_replaced_rows(batch, plan.table))


def _read_existing_invoice_rows(batch: Batch, table: Table) -> DataFrame:
    return batch.ever_stored(
        table, sets.get_document_parents(batch, "AR").select("invoice_key")
    ).selectExpr("*", _UNNUMBERED)


def merge_posting_journals(batch: Batch, plan: Plan) -> Changes:
    """Insert new posting journals. Later versions of an invoice never update an existing journal."""
    journals_df = sets.build_child_rows(
        sets.explode_document_members(batch, plan, "journals", "AR"),
        plan.table,
        records.POSTING_JOURNAL,
    )
    existing_df = _read_existing_invoice_rows(batch, plan.table)
    return sets.insert_new_children(
        plan.table,
        existing_df,
        journals_df.selectExpr("*", _UNNUMBERED),
        _JOURNAL_IDENTITY,
    )


def merge_posting_details(batch: Batch, plan: Plan) -> Changes:
    """Replace each journal's details with the latest non-empty set, even if it comes from a later invoice version.

    Details reference the existing journal key or, for a new journal, the key of its first occurrence.
    """
    incoming_df = (
        sets.explode_document_members(batch, plan, "journal_details", "AR")
        .selectExpr(
            "invoice_key",
            f"{records.POSTING_JOURNAL['seq_no'].value('member')} AS seq_no",
            f"{row_key('member._no', UNDER_INVOICE)} AS journal_key",
            f"struct({', '.join(LOAD_ORDER)}, place + 1 AS journal_position) AS turn",
            "if(size(member.details) > 0, struct(document_key, currency_keys, member.details), NULL) AS delivered",
        )
        .selectExpr("*", _UNNUMBERED)
    )
    existing_journals_df = _read_existing_invoice_rows(batch, tables.POSTING_JOURNALS)
    details_df = (
        union_all(
            [
                incoming_df,
                existing_journals_df.selectExpr(
                    *_JOURNAL_IDENTITY, "journal_key AS stored_key"
                ),
            ]
        )
        .groupBy(*_JOURNAL_IDENTITY)
        .agg(
            F.expr(
                "coalesce(min(stored_key), min_by(journal_key, turn)) AS journal_key"
            ),
            F.expr(
                "max_by(struct(turn, delivered), if(delivered IS NULL, NULL, turn)) AS last"
            ),
        )
        .selectExpr(
            "journal_key", "invoice_key", "seq_no", "last.turn.*", "last.delivered.*"
        )
        .selectExpr("* EXCEPT (details)", "posexplode(details) AS (place, detail)")
        .selectExpr(
            f"{row_key('detail._no')} AS detail_key",
            "journal_key",
            "invoice_key",
            "seq_no",
            *LOAD_ORDER,
            "journal_position",
            "place + 1 AS position",
            *records.POSTING_DETAIL.columns("detail"),
        )
    )
    if not batch.stored.has(plan.table):
        return Changes(details_df)
    updated_journals_df = (
        incoming_df.where("delivered IS NOT NULL").select(*_JOURNAL_IDENTITY).distinct()
    )
    existing_df = _read_existing_invoice_rows(batch, plan.table)
    return Changes(
        details_df,
        join_null_safe(
            existing_df,
            batch.documents.few(updated_journals_df),
            _JOURNAL_IDENTITY,
            "left_semi",
        ),
    )


INVOICE_CHARGE_LINES = Plan(
    tables.CHARGE_LINES,
    Step.DOCUMENTS,
    add_invoice_charge_lines,
    parts=("charge_lines", "invoice_charge_lines"),
)

SHIPMENT_CHARGE_LINES = sets.build_replacement_plan(
    tables.CHARGE_LINES,
    ("charge_lines",),
    SetReplacementRule(
        records.CHARGE_LINE,
        to_shipment=CandidateSet("get(charge_lines, 0)"),
        to_subs="charge_lines",
        identity=freight.charge_identity,
    ),
)

CHARGE_LINES = replace(
    SHIPMENT_CHARGE_LINES, merge=merge_charge_lines, parts=INVOICE_CHARGE_LINES.parts
)

JOB_COSTING = Plan(
    tables.JOB_COSTING,
    Step.SUBS,
    merge_job_costing,
    parts=("costings", "invoice_costings"),
    sets=SetReplacementRule(
        records.JOB_COSTING,
        to_invoice=CandidateSet(
            f"if(size(invoice_costings) > 0, invoice_costings, {_flatten_sub_shipments_sql('costings')})"
        ),
        to_shipment=CandidateSet("get(costings, 0)"),
        to_subs="costings",
    ),
)

POSTING_JOURNALS = Plan(
    tables.POSTING_JOURNALS, Step.DOCUMENTS, merge_posting_journals, parts=("journals",)
)
POSTING_DETAILS = Plan(
    tables.POSTING_DETAILS,
    Step.DOCUMENTS,
    merge_posting_details,
    parts=("journal_details",),
)
