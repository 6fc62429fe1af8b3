"""Warehouse table definitions: 24 dimensions, 17 facts, 3 bridges and the load control tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayhouse.model import records
from quayhouse.model.codes import CODE_DIMENSIONS
from quayhouse.model.fields import BIGINT, BOOLEAN, INT, STRING, Field, Record, derived
from quayhouse.model.layout import PARTS

# Files are applied by folder, invoices before shipments, then by name. Invoice names sort before shipment
# names, so two columns define the order. Every loaded row stores them; migrated rows have nulls.
LOAD_ORDER = ("folder", "file_name")

PARENT_KEYS = ("shipment_key", "sub_shipment_key", "invoice_key")

_REQUIRED_COLUMNS = (
    "dim_name",
    "org_code",
    "reg_value",
    "invoice_number",
    "shipment_ref",
    "display_sequence",
    "message_value",
)
_SOURCE_OPTIONAL_TABLES = (
    "fact_shipments",
    "fact_sub_shipments",
    "fact_transport_legs",
    "fact_posting_journals",
)


class Table:
    """A table definition.

    `key` is the primary key. `unique` is the natural key, if any, and `parents` are the parent
    foreign key columns, exactly one of which is set in each row.
    """

    def __init__(
        self,
        name: str,
        *fields: Iterable[Field],
        key: tuple[str, ...] = (),
        unique: tuple[str, ...] = (),
        parents: tuple[str, ...] = (),
        partitioned_by: tuple[str, ...] = (),
    ):
        self.name = name
        self.fields = Record(*fields, derived(TimestampNTZType(), "updated_at"))
        self.key = key or self.fields.names[:1]
        self.unique = unique
        self.parents = parents
        self.partitioned_by = partitioned_by

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def looked_up_by(self) -> tuple[str, ...]:
        """The columns used to look up rows and sort data files. They are the same in all versions of a row."""
        parents = [
            name
            for name in PARENT_KEYS
            if name in self.fields.names and name not in self.key
        ]
        return (*parents, *self.key)

    @property
    def required(self) -> list[str]:
        """The columns that must not be null."""
        non_nullable = (
            *self.key,
            *_REQUIRED_COLUMNS,
            *(self.unique if self.name.startswith("bridge_") else ()),
        )
        if self.name not in _SOURCE_OPTIONAL_TABLES:
            non_nullable += ("doc_source",)
        return [name for name in self.fields.names if name in non_nullable]


_ORIGIN = derived(STRING, *LOAD_ORDER)
_SOURCE = derived(STRING, "doc_source")
_SET_BY = derived(MapType(STRING, STRING), "set_by")
_INVOICE_KEY = derived(BIGINT, "invoice_key", entity="invoice")
_SHIPMENT_KEY = derived(BIGINT, "shipment_key", entity="shipment")
_ORG_KEY = derived(BIGINT, "org_key", entity="organization")
_PARENTS = Record(_SHIPMENT_KEY, derived(BIGINT, "sub_shipment_key"), _INVOICE_KEY)
_HEADER_PARENTS = ("shipment_key", "invoice_key")


def _child_fact(
    name: str, key: str, *fields: Iterable[Field], parents=PARENT_KEYS, unique=None
) -> Table:
    """Define a fact table whose rows each belong to one parent and carry their document's context keys."""
    return Table(
        name,
        derived(BIGINT, key),
        _PARENTS.only(*parents),
        _SOURCE,
        derived(INT, "position"),
        records.CHILD_CONTEXT,
        *fields,
        _ORIGIN,
        parents=parents,
        unique=() if unique is None else (*parents, *unique),
    )


def _bridge(name: str, *fields: Iterable[Field]) -> Table:
    return Table(
        name,
        derived(BIGINT, "link_key"),
        *fields,
        _ORIGIN,
        unique=Record(*fields).names,
    )


CALENDAR = Table(
    "dim_date",
    derived(INT, "date_key"),
    derived(DateType(), "calendar_date"),
    derived(INT, "year", "quarter", "month", "day_of_month", "day_of_week"),
    derived(STRING, "month_name", "day_name"),
)

# The twenty code dimensions share one key sequence and one dataset, partitioned by dimension, so a
# single job merges them all. For example, `dim_port` is the `port` partition with only the port columns.
CODES = Table(
    "dim_codes",
    derived(BIGINT, "code_key"),
    derived(STRING, "dim_name", "code", "label", "code_type"),
    records.LOCATION,
    records.SCREENING,
    records.ADDRESS,
    _ORIGIN,
    _SET_BY,
    unique=("dim_name", "code"),
    partitioned_by=("dim_name",),
)

ORGANIZATIONS = Table(
    "dim_organizations",
    _ORG_KEY,
    records.PARTY,
    records.GOVERNMENT_NUMBER,
    records.ADDRESS,
    records.LOCATION,
    _ORIGIN,
    _SET_BY,
    unique=("org_code",),
)

REGISTRATIONS = Table(
    "dim_registrations",
    derived(BIGINT, "registration_key"),
    _ORG_KEY,
    derived(STRING, "address_type"),
    records.REGISTRATION,
    _ORIGIN,
    unique=("org_key", "address_type", "reg_value"),
)

JOBS = Table(
    "dim_job",
    derived(BIGINT, "job_key", entity="job"),
    derived(STRING, "job_type", "job_number"),
    _ORIGIN,
    unique=("job_type", "job_number"),
)

FILE_LOG = Table(
    "file_log",
    derived(STRING, "file_name", "doc_source"),
    derived(INT, "file_date_key"),
    derived(STRING, "file_time", "folder"),
    derived(TimestampNTZType(), "loaded_at"),
)

INVOICES = Table(
    "fact_invoices",
    _INVOICE_KEY,
    derived(STRING, "invoice_number", "source_type", "source_key"),
    _ORG_KEY,
    records.CONTEXT,
    records.INVOICE,
    _ORIGIN,
    unique=("invoice_number",),
)

SHIPMENTS = Table(
    "fact_shipments",
    _SHIPMENT_KEY,
    derived(STRING, "shipment_ref", "consol_job"),
    derived(BIGINT, "job_key", "consol_job_key", entity="job"),
    derived(BIGINT, "branch_key", entity="branch"),
    records.CONTEXT,
    records.SHIPMENT,
    _SOURCE,
    _ORIGIN,
    unique=("shipment_ref",),
)

SUB_SHIPMENTS = _child_fact(
    "fact_sub_shipments",
    "sub_shipment_key",
    records.SUB_SHIPMENT,
    parents=("shipment_key",),
)
TRANSPORT_LEGS = _child_fact("fact_transport_legs", "leg_key", records.TRANSPORT_LEG)
MILESTONES = _child_fact("fact_milestones", "milestone_key", records.MILESTONE)
EVENT_DATES = _child_fact("fact_event_dates", "event_key", records.EVENT_DATE)
ADDITIONAL_REFERENCES = _child_fact(
    "fact_additional_references", "reference_key", records.ADDITIONAL_REFERENCE
)
PACKING_LINES = _child_fact(
    "fact_packing_lines", "packing_line_key", records.PACKING_LINE
)
CONTAINERS = _child_fact("fact_containers", "container_key", records.CONTAINER)
EXCEPTIONS = _child_fact(
    "fact_exceptions", "exception_key", records.EXCEPTION, parents=_HEADER_PARENTS
)
NOTES = _child_fact("fact_notes", "note_key", records.NOTE, parents=_HEADER_PARENTS)

CHARGE_LINES = _child_fact(
    "fact_charge_lines",
    "charge_line_key",
    records.CHARGE_LINE,
    unique=("display_sequence", "charge_code"),
)

JOB_COSTING = _child_fact(
    "fact_job_costing",
    "costing_key",
    derived(STRING, "basis"),
    records.COSTING_ATTRIBUTES,
    derived(DecimalType(28, 4), *records.COSTING_MEASURES.names),
    unique=(),
)

MESSAGE_NUMBERS = _child_fact(
    "fact_message_numbers",
    "message_key",
    records.MESSAGE_NUMBER,
    parents=_HEADER_PARENTS,
    unique=records.MESSAGE_NUMBER.names,
)

POSTING_JOURNALS = _child_fact(
    "fact_posting_journals",
    "journal_key",
    records.POSTING_JOURNAL,
    parents=("invoice_key",),
)

POSTING_DETAILS = Table(
    "fact_posting_details",
    derived(BIGINT, "detail_key", "journal_key"),
    _INVOICE_KEY,
    derived(INT, "seq_no", "journal_position", "position"),
    records.POSTING_DETAIL,
    _ORIGIN,
    parents=("journal_key",),
)

_PARTY_ROLE = Record(_ORG_KEY, derived(STRING, "address_type"))

INVOICE_ORGANIZATIONS = _bridge(
    "bridge_invoice_organization", _INVOICE_KEY, _PARTY_ROLE
)
SHIPMENT_ORGANIZATIONS = _bridge(
    "bridge_shipment_organization", _SHIPMENT_KEY, _PARTY_ROLE
)
INVOICE_RECIPIENT_ROLES = _bridge(
    "bridge_invoice_recipient_role",
    _INVOICE_KEY,
    derived(BIGINT, "recipient_role_key", entity="recipient_role"),
)

DIMENSIONS = (CALENDAR, CODES, ORGANIZATIONS, REGISTRATIONS, JOBS)

FACTS = (
    FILE_LOG,
    INVOICES,
    SHIPMENTS,
    SUB_SHIPMENTS,
    TRANSPORT_LEGS,
    CHARGE_LINES,
    JOB_COSTING,
    MILESTONES,
    EVENT_DATES,
    ADDITIONAL_REFERENCES,
    PACKING_LINES,
    CONTAINERS,
    EXCEPTIONS,
    NOTES,
    MESSAGE_NUMBERS,
    POSTING_JOURNALS,
    POSTING_DETAILS,
)

BRIDGES = (INVOICE_ORGANIZATIONS, SHIPMENT_ORGANIZATIONS, INVOICE_RECIPIENT_ROLES)

STAR_TABLES = DIMENSIONS + FACTS + BRIDGES

# The 44 table names used to query the star schema.
STAR_TABLE_NAMES = (
    *(f"dim_{name}" for name in CODE_DIMENSIONS),
    *(table.name for table in STAR_TABLES if table is not CODES),
)

# One row per loaded document. `adds_invoice` and `adds_shipment` flag the first document for an invoice or shipment.
DOCUMENTS = Table(
    "loaded_documents",
    _ORIGIN,
    derived(STRING, "family", "business_key", "invoice_number", "shipment_ref"),
    derived(BIGINT, "content_hash", "document_key"),
    derived(BOOLEAN, "adds_invoice", "adds_shipment"),
    key=LOAD_ORDER,
)

_CANDIDATE_SET_SCHEMA = (
    StructType()
    .add("table_name", STRING)
    .add("level", INT)
    .add("element_no", INT)
    .add("waybill", STRING)
)

DECLARED_VALUE_SCHEMA = (
    StructType()
    .add("element_no", INT)
    .add("path", STRING)
    .add("declared_type", STRING)
    .add("raw_text", STRING)
)

# Every file of a full load in parsed form. A late-arriving file is merged together with the later versions stored here.
STAGED_FILES = Table(
    "staged_files",
    _ORIGIN,
    derived(BIGINT, "content_hash", "content_bytes"),
    derived(INT, "element_count"),
    derived(STRING, "family", "reason", "rejected_content"),
    derived(
        STRING,
        "business_key",
        "invoice_number",
        "shipment_ref",
        "shipment_job",
        "consol_job",
    ),
    derived(ArrayType(STRING), "tokens"),
    derived(ArrayType(_CANDIDATE_SET_SCHEMA), "offers"),
    [Field(name, part.data_type) for name, part in PARTS.items()],
    derived(ArrayType(DECLARED_VALUE_SCHEMA), "unusual_values"),
    key=(*LOAD_ORDER, "content_hash"),
)

# Keys that a load of selected tables assigned to members whose own table it did not write.
RESERVED_KEYS = Table(
    "reserved_keys", derived(STRING, "token", "sequence"), derived(BIGINT, "key")
)

QUARANTINED_FILES = Table(
    "quarantined_files",
    _ORIGIN,
    derived(STRING, "family", "reason", "content"),
    key=LOAD_ORDER,
)

QUARANTINED_VALUES = Table(
    "quarantined_values",
    _ORIGIN,
    derived(INT, "element_no"),
    derived(STRING, "rule", "field", "declared_type", "raw_text"),
    derived(INT, "max_allowed", "length"),
    key=(*LOAD_ORDER, "element_no"),
)

QUARANTINED_CHARGE_LINES = Table(
    "quarantined_charge_lines",
    _ORIGIN,
    derived(INT, "element_no", "sub_position"),
    derived(STRING, "shipment_ref", "rule"),
    records.CHARGE_LINE,
    key=(*LOAD_ORDER, "element_no"),
)

# The insert-only bulk load's action for each file, with codes instead of surrogate keys, for review before it is applied.
BULK_FILES = Table(
    "bulk_files",
    _ORIGIN,
    derived(
        STRING,
        "invoice_number",
        "action",
        "company_code",
        "company_country",
        "currency_code",
        "account_group",
    ),
    records.INVOICE.only("ledger", "post_date_key"),
    records.CONTEXT.only("trigger_date_key"),
    records.INVOICE.only("local_ex_vat", "local_vat", "is_printed"),
    key=LOAD_ORDER,
)

CHANGE_SUMMARY = Table(
    "change_summary",
    derived(STRING, "run", "table_name"),
    derived(BIGINT, "added", "updated", "unchanged"),
    key=("run", "table_name"),
)

# Source-to-target mappings with each column's declared type and length. Loads validate against these.
ELEMENT_MAPPINGS = Table(
    "element_mappings",
    derived(BIGINT, "mapping_key"),
    derived(
        STRING, "family", "scope", "path", "target_table", "field", "declared_type"
    ),
)

# The rows that a repair removed, as JSON, and the keys that it cleared.
QUARANTINED_ROWS = Table(
    "quarantined_rows",
    derived(STRING, "run", "table_name"),
    derived(BIGINT, "row_key"),
    derived(STRING, "column_name", "reason", "content"),
    key=("run", "table_name", "row_key", "column_name"),
)

CONTROL_TOTALS = Table(
    "control_totals",
    derived(STRING, "run", "target_table", "field", "declared_type"),
    derived(BIGINT, "row_count", "filled"),
    derived(DecimalType(38, 6), "total"),
    key=("run", "target_table", "field", "declared_type"),
)

CONTROL_TABLES = (
    CONTROL_TOTALS,
    ELEMENT_MAPPINGS,
    QUARANTINED_ROWS,
    DOCUMENTS,
    STAGED_FILES,
    RESERVED_KEYS,
    QUARANTINED_FILES,
    QUARANTINED_VALUES,
    QUARANTINED_CHARGE_LINES,
    BULK_FILES,
    CHANGE_SUMMARY,
)

TABLES_BY_NAME = {table.name: table for table in STAR_TABLES + CONTROL_TABLES}
