"""Operational child facts. A newer set replaces the rows with the same parent and family."""

from quayhouse.functions import freight
from quayhouse.model import records, tables
from quayhouse.operators.merges import Changes
from quayhouse.plans.batch import Batch, CandidateSet, Plan, SetReplacementRule, Step
from quayhouse.plans.sets import (
    INVOICE_LEVEL,
    SHIPMENT_LEVEL,
    insert_new_children,
    build_child_rows,
    explode_document_members,
    get_document_parents,
    build_replacement_plan,
)

EXCEPTIONS = build_replacement_plan(
    tables.EXCEPTIONS,
    ("exceptions",),
    SetReplacementRule(
        records.EXCEPTION,
        to_invoice=CandidateSet("exceptions"),
        to_shipment=CandidateSet("exceptions"),
    ),
)

NOTES = build_replacement_plan(
    tables.NOTES,
    ("notes",),
    SetReplacementRule(
        records.NOTE,
        to_invoice=CandidateSet("notes"),
        to_shipment=CandidateSet("notes"),
    ),
)

# An invoice owns all milestones in its document, so sub-shipment milestones come only from shipment documents.
MILESTONES = build_replacement_plan(
    tables.MILESTONES,
    ("milestones", "sub_milestones"),
    SetReplacementRule(
        records.MILESTONE,
        to_invoice=CandidateSet("milestones"),
        to_shipment=CandidateSet("milestones"),
        to_subs="sub_milestones",
    ),
)

ADDITIONAL_REFERENCES = build_replacement_plan(
    tables.ADDITIONAL_REFERENCES,
    ("additional_references", "invoice_references"),
    SetReplacementRule(
        records.ADDITIONAL_REFERENCE,
        to_invoice=CandidateSet("invoice_references"),
        to_shipment=CandidateSet("get(additional_references, 0)"),
        to_subs="additional_references",
    ),
)

# An invoice gets the packing lines from all levels. A version whose embedded shipment has none clears them.
PACKING_LINES = build_replacement_plan(
    tables.PACKING_LINES,
    ("packing_lines",),
    SetReplacementRule(
        records.PACKING_LINE,
        to_invoice=CandidateSet(
            "flatten(packing_lines)", when="size(packing_lines) > 0"
        ),
        to_shipment=CandidateSet("get(packing_lines, 0)"),
        to_subs="packing_lines",
    ),
)

# Same as packing lines, except that an invoice's containers are deduplicated across levels.
CONTAINERS = build_replacement_plan(
    tables.CONTAINERS,
    ("containers",),
    SetReplacementRule(
        records.CONTAINER,
        to_invoice=CandidateSet("flatten(containers)", when="size(containers) > 0"),
        to_shipment=CandidateSet("get(containers, 0)"),
        to_subs="containers",
        identity=freight.container_identity,
        distinct_if=f"level = {INVOICE_LEVEL}",
    ),
)

# A shipment's route is stored per document family. An invoice gets its latest version's legs, even if there are none.
TRANSPORT_LEGS = build_replacement_plan(
    tables.TRANSPORT_LEGS,
    ("legs", "invoice_legs"),
    SetReplacementRule(
        records.TRANSPORT_LEG,
        to_invoice=CandidateSet("invoice_legs", when="true"),
        to_embedded=CandidateSet("get(legs, 0)"),
        to_shipment=CandidateSet("get(legs, 0)"),
        to_subs="legs",
        refreshed=True,
        identity=freight.leg_identity,
        distinct_if="family = 'AR'",
    ),
)

# An embedded shipment also inherits its invoice's dates. Dates found on any of its sub-shipments are excluded.
EVENT_DATES = build_replacement_plan(
    tables.EVENT_DATES,
    ("dates", "invoice_dates"),
    SetReplacementRule(
        records.EVENT_DATE,
        to_invoice=CandidateSet("invoice_dates"),
        to_embedded=CandidateSet("concat(get(dates, 0), invoice_dates)"),
        to_shipment=CandidateSet("get(dates, 0)"),
        to_subs="dates",
        refreshed=True,
        identity=freight.event_date_identity,
        distinct_if="family = 'AR'",
        unless_in=f"if(level = {SHIPMENT_LEVEL} AND family = 'AR', flatten(slice(dates, 2, size(dates))), NULL)",
    ),
)


def merge_message_numbers(batch: Batch, plan: Plan) -> Changes:
    """Insert new message numbers. Unlike the other operational facts, they accumulate across all versions."""
    incoming = build_child_rows(
        explode_document_members(batch, plan, "message_numbers"),
        plan.table,
        records.MESSAGE_NUMBER,
    )
    stored = batch.ever_stored(
        plan.table, get_document_parents(batch).select(*plan.table.parents)
    )
    return insert_new_children(
        plan.table, stored, incoming.where("message_value IS NOT NULL")
    )


MESSAGE_NUMBERS = Plan(
    tables.MESSAGE_NUMBERS,
    Step.DOCUMENTS,
    merge_message_numbers,
    parts=("message_numbers",),
)
