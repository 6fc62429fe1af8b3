"""XML selectors and all-string read schemas for each part of a document.

Only the parts that a job requests are read. Parts common to a Shipment and its sub-shipments are
arrays indexed by *level*: index 0 is the Shipment and index n is its nth sub-shipment.
"""

from collections.abc import Collection

from quayhouse.functions.freight import CONSOL_JOB, SHIPMENT_JOB
from quayhouse.model import limits, records
from quayhouse.model.codes import CODE_DIMENSIONS, mention_pattern
from quayhouse.sources.selectors import (
    Selector,
    anywhere,
    child,
    children,
    first,
    filter_by_child_text,
    last,
    members,
    select_members,
    named,
    concat_selectors,
    filter_by_name,
    outside,
    within,
)
from quayhouse.sources.xml_reader import NormalizedPath, ArrayOf, FirstMatch, TextStruct

# The root element of each document family.
ROOTS = {"AR": "UniversalTransaction", "CSL": "UniversalShipment"}


def by_family(**selectors: Selector) -> Selector:
    """Apply each family's selector under that family's root element. Other roots match nothing."""
    return concat_selectors(
        *(
            within(filter_by_name(ROOTS[family]), selector)
            for family, selector in selectors.items()
        )
    )


MAIN_SHIPMENT = by_family(AR=first(anywhere("Shipment")), CSL=child("Shipment"))
SUBS = within(MAIN_SHIPMENT, members("SubShipment"))
SHIPMENT_LEVELS = concat_selectors(MAIN_SHIPMENT, SUBS)
DATA_CONTEXT = within(
    by_family(AR=child("TransactionInfo"), CSL=child("Shipment")), child("DataContext")
)

MENTION = TextStruct(
    "_name",
    NormalizedPath("Code"),
    NormalizedPath("Name"),
    NormalizedPath("Description"),
    NormalizedPath("Country/Code"),
)


def header_element(name: str) -> Selector:
    """Select the named child of an invoice's TransactionInfo, falling back to the first match at any depth."""
    return first(
        concat_selectors(
            within(child("TransactionInfo"), children(name)), anywhere(name)
        )
    )


def header(*paths: str) -> FirstMatch:
    """Select the given header values from an invoice."""
    return FirstMatch(
        filter_by_name(ROOTS["AR"]), TextStruct(*paths, start=header_element)
    )


def context(*paths: str) -> FirstMatch:
    return FirstMatch(DATA_CONTEXT, TextStruct(*paths))


def shipment(*paths: str) -> FirstMatch:
    return FirstMatch(MAIN_SHIPMENT, TextStruct(*paths))


def subs(*paths: str) -> ArrayOf:
    return ArrayOf(SUBS, TextStruct(*paths))


def first_collection(name: str) -> Selector:
    """Select the `<name>` children of the first `<name>Collection` at any depth."""
    return within(first(anywhere(f"{name}Collection")), children(name))


def mentions(dimension_names: Collection[str]) -> ArrayOf:
    """Select the elements that reference a member of the given code dimensions."""
    selectors = [named(mention_pattern(dimension_names))]
    if "company" in dimension_names:
        selectors.append(within(DATA_CONTEXT, child("Company")))
    if "branch" in dimension_names:
        selectors.append(by_family(CSL=within(DATA_CONTEXT, child("EventBranch"))))
    return ArrayOf(filter_by_child_text(concat_selectors(*selectors), "Code"), MENTION)


def _by_level(
    selector: Selector, schema: TextStruct, levels: Selector = SHIPMENT_LEVELS
) -> ArrayOf:
    return ArrayOf(levels, ArrayOf(selector, schema))


def _source_key(source_type: str) -> FirstMatch:
    sources = within(MAIN_SHIPMENT, child("DataContext"), members("DataSource"))
    return FirstMatch(
        last(filter_by_child_text(sources, "Type", source_type)),
        TextStruct("Type", "Key"),
    )


def _mentions_by_label(label: str) -> ArrayOf:
    """Select only the code and label from mentions of the dimensions whose label element is `label`."""
    dimension_names = [
        name for name, dimension in CODE_DIMENSIONS.items() if dimension.label == label
    ]
    return ArrayOf(mentions(dimension_names).select, TextStruct("Code", label))


def _length_limited_texts(field: str) -> Selector:
    parent, name = field.split("/")
    return within(anywhere(parent), children(name))


_SUB = filter_by_name("SubShipment")
_JOURNALS = by_family(AR=first_collection("PostingJournal"))
_INVOICE_COSTING = by_family(AR=first(outside("JobCosting", "SubShipment")))

# Parts that every read needs to distinguish documents from other files and extract their business keys.
IDENTITY = {
    "invoice": header("Number"),
    "job": _source_key(SHIPMENT_JOB),
    "consol": _source_key(CONSOL_JOB),
}

PARTS = {
    # Headers
    "context": context(*records.CONTEXT.paths, NormalizedPath("EventBranch/Code")),
    "header": header(*records.INVOICE.paths),
    "invoice_source": FirstMatch(
        by_family(
            AR=filter_by_child_text(within(DATA_CONTEXT, members("DataSource")), "Type")
        ),
        TextStruct("Type", "Key"),
    ),
    "debtor": FirstMatch(
        filter_by_child_text(anywhere("OrganizationAddress"), "OrganizationCode"),
        TextStruct(NormalizedPath("OrganizationCode")),
    ),
    "shipment": shipment(*records.SHIPMENT.paths),
    "subs": subs("WayBillNumber"),
    # Dimension members
    "mentions": mentions(CODE_DIMENSIONS),
    "branch": header(NormalizedPath("Branch/Code")),
    "branch_address": FirstMatch(
        by_family(AR=header_element("BranchAddress")),
        records.ADDRESS.shape(*records.LOCATION.paths, *records.SCREENING.paths),
    ),
    "parties": ArrayOf(
        named("OrganizationAddress|Carrier|Creditor|Debtor|Organization"),
        records.PARTY.shape(*records.LOCATION.paths),
    ),
    "party_roles": ArrayOf(
        filter_by_child_text(anywhere("OrganizationAddress"), "OrganizationCode"),
        TextStruct(NormalizedPath("OrganizationCode"), "AddressType"),
    ),
    "addresses": ArrayOf(
        by_family(AR=anywhere("OrganizationAddress")),
        records.ADDRESS.shape(
            *records.PARTY["org_code"].paths, *records.GOVERNMENT_NUMBER.paths
        ),
    ),
    "registrations": ArrayOf(
        by_family(
            AR=within(anywhere("OrganizationAddress"), members("RegistrationNumber"))
        ),
        records.REGISTRATION.shape(
            NormalizedPath("../../OrganizationCode"),
            NormalizedPath("../../AddressType"),
        ),
    ),
    "jobs": ArrayOf(by_family(AR=anywhere("Job")), TextStruct("Type", "Key")),
    "recipient_roles": ArrayOf(
        by_family(AR=within(DATA_CONTEXT, members("RecipientRole"))),
        TextStruct(NormalizedPath("Code")),
    ),
    # Collections by shipment level
    "sub_shipments": _by_level(_SUB, records.SUB_SHIPMENT.shape()),
    "dates": _by_level(members("Date"), records.EVENT_DATE.shape()),
    "legs": _by_level(members("TransportLeg"), records.TRANSPORT_LEG.shape()),
    "packing_lines": _by_level(members("PackingLine"), records.PACKING_LINE.shape()),
    "containers": _by_level(members("Container"), records.CONTAINER.shape()),
    "additional_references": _by_level(
        members("AdditionalReference"), records.ADDITIONAL_REFERENCE.shape()
    ),
    "sub_milestones": _by_level(
        within(_SUB, members("Milestone")),
        records.MILESTONE.shape(),
        by_family(CSL=SHIPMENT_LEVELS),
    ),
    "costings": _by_level(child("JobCosting"), records.JOB_COSTING.shape()),
    "charge_lines": _by_level(
        within(child("JobCosting"), members("ChargeLine")), records.CHARGE_LINE.shape()
    ),
    # Invoice collections
    "invoice_costings": ArrayOf(_INVOICE_COSTING, records.JOB_COSTING.shape()),
    "invoice_charge_lines": ArrayOf(
        within(_INVOICE_COSTING, members("ChargeLine")), records.CHARGE_LINE.shape()
    ),
    "invoice_dates": ArrayOf(
        by_family(AR=within(header_element("DateCollection"), children("Date"))),
        records.EVENT_DATE.shape(),
    ),
    "invoice_legs": ArrayOf(
        by_family(
            AR=select_members(
                outside("TransportLegCollection", "Shipment", "SubShipment"),
                "TransportLeg",
            )
        ),
        records.TRANSPORT_LEG.shape(),
    ),
    "invoice_references": ArrayOf(
        by_family(
            AR=select_members(
                anywhere("AdditionalReferenceCollection"), "AdditionalReference"
            )
        ),
        records.ADDITIONAL_REFERENCE.shape(),
    ),
    "journals": ArrayOf(_JOURNALS, records.POSTING_JOURNAL.shape()),
    "journal_details": ArrayOf(
        _JOURNALS,
        TextStruct(
            "Sequence",
            details=ArrayOf(
                members("PostingJournalDetail"), records.POSTING_DETAIL.shape()
            ),
        ),
    ),
    # Document-wide collections
    "milestones": ArrayOf(
        by_family(AR=anywhere("Milestone"), CSL=first_collection("Milestone")),
        records.MILESTONE.shape(),
    ),
    "exceptions": ArrayOf(anywhere("Exception"), records.EXCEPTION.shape()),
    "notes": ArrayOf(
        select_members(anywhere("NoteCollection"), "Note"), records.NOTE.shape()
    ),
    "message_numbers": ArrayOf(
        first_collection("MessageNumber"), records.MESSAGE_NUMBER.shape()
    ),
}

# STORED_PARTS excludes values that are read only because several tables share a part: the unused label element,
# and an embedded Shipment's own costing, which is stored only if it is also the invoice's costing.
_COSTED_LEVELS = concat_selectors(by_family(CSL=MAIN_SHIPMENT), SUBS)
STORED_PARTS = (
    IDENTITY
    | PARTS
    | {
        "mentions": TextStruct(
            names=_mentions_by_label("Name"),
            descriptions=_mentions_by_label("Description"),
            of=context("Company/Country/Code"),
        ),
        "costings": ArrayOf(_COSTED_LEVELS, PARTS["costings"].shape),
        "charge_lines": ArrayOf(_COSTED_LEVELS, PARTS["charge_lines"].shape),
    }
)

# The values that senders most often get wrong, selected at any depth for validation checks that run without a load.
_LENGTH_LIMITED_TEXTS = concat_selectors(
    *map(_length_limited_texts, limits.TEXT_LIMITS)
)
VALIDATION_PARTS = {
    "long_texts": ArrayOf(
        _LENGTH_LIMITED_TEXTS, TextStruct("../_name", "_name", "_text")
    ),
    "typed_texts": ArrayOf(
        named("|".join(limits.AMOUNTS + limits.DATES)), TextStruct("_name", "_text")
    ),
}
