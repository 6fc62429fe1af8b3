"""Ingestion audit tables: loaded documents, the ingestion log and the quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.functions import file_names, freight
from quayhouse.model import records, tables
from quayhouse.model.tables import LOAD_ORDER, Table
from quayhouse.operators.lists import explode_duplicates
from quayhouse.operators.merges import Changes, insert_if_absent
from quayhouse.plans.batch import Batch, Plan, Step
from quayhouse.plans.keys import DOCUMENT_ENTITIES
from quayhouse.quality import value_rules


def record_documents(batch: Batch, plan: Plan) -> Changes:
    """Record each document with its key and whether it adds a new invoice or shipment."""
    document_flags = (
        batch.members.rows.where(f"entity IN {DOCUMENT_ENTITIES}")
        .groupBy(*LOAD_ORDER)
        .agg(
            F.expr("max(if(entity = 'document', key, NULL)) AS document_key"),
            F.expr("bool_or(entity = 'invoice' AND NOT has_row) AS adds_invoice"),
            F.expr("bool_or(entity = 'shipment' AND NOT has_row) AS adds_shipment"),
        )
    )
    return Changes(
        batch.files.rows.where("reason IS NULL").join(
            batch.parsed.few(document_flags), list(LOAD_ORDER)
        )
    )


def log_files(batch: Batch, plan: Plan) -> Changes:
    """Log each loaded file name once. The log is an audit trail and does not prevent a file from being reloaded."""
    documents = batch.files.rows.where("reason IS NULL")
    entries = documents.selectExpr(
        *LOAD_ORDER,
        "family AS doc_source",
        f"coalesce({file_names.named_date_key('file_name')}, try_cast(folder AS INT)) AS file_date_key",
        f"{file_names.named_time('file_name')} AS file_time",
    )
    loaded_names = batch.files.few(documents.select("file_name"))
    existing_entries = batch.stored.versions_near(
        plan.table, loaded_names, batch.within("file_name")
    )
    new_entries = insert_if_absent(
        existing_entries, entries, ["file_name"], ["folder"]
    ).rows
    return Changes(new_entries.withColumn("loaded_at", F.expr(batch.run.timestamp)))


def _get_previously_quarantined(batch: Batch, table: Table) -> DataFrame | None:
    """Return quarantine rows from earlier loads of this batch's files, which may have been fixed since."""
    if not batch.stored.has(table):
        return None
    return batch.stored.versions(
        table,
        batch.files.few(batch.files.rows.select(*LOAD_ORDER)),
        batch.within("folder"),
    )


def quarantine_files(batch: Batch, plan: Plan) -> Changes:
    """Quarantine files that are not valid documents, with their content and rejection reason."""
    rejected = batch.files.rows.where("reason IS NOT NULL").withColumnRenamed(
        "rejected_content", "content"
    )
    return Changes(rejected, _get_previously_quarantined(batch, plan.table))


def quarantine_values(batch: Batch, plan: Plan) -> Changes:
    """Report unparseable and overlong values. Their rows are still loaded, with null or the full text respectively."""
    violations = value_rules.find_type_violations(
        batch.files.rows.where("reason IS NULL"), "unusual_values"
    )
    return Changes(violations, _get_previously_quarantined(batch, plan.table))


def quarantine_charge_lines(batch: Batch, plan: Plan) -> Changes:
    """Quarantine charge lines with a duplicate sequence and code within a shipment or sub-shipment."""
    line_arrays = (
        batch.files.rows.where("reason IS NULL AND shipment_ref IS NOT NULL")
        .selectExpr(
            *LOAD_ORDER,
            "family",
            "shipment_ref",
            "posexplode(charge_lines) AS (sub_position, lines)",
        )
        .where("size(lines) > 1 AND (family = 'CSL' OR sub_position > 0)")
    )
    duplicates = explode_duplicates(line_arrays, "lines", freight.charge_identity)
    quarantined = duplicates.join(
        batch.documents.few(batch.documents.rows), list(LOAD_ORDER)
    ).selectExpr(
        *LOAD_ORDER,
        "shipment_ref",
        "sub_position",
        "member._no AS element_no",
        "'repeated_charge_line' AS rule",
        *records.CHARGE_LINE.columns("member"),
    )
    return Changes(quarantined, _get_previously_quarantined(batch, plan.table))


DOCUMENTS = Plan(
    tables.DOCUMENTS, Step.MEMBERS, record_documents, entities=DOCUMENT_ENTITIES
)
FILE_LOG = Plan(tables.FILE_LOG, Step.FILES, log_files)
QUARANTINED_FILES = Plan(tables.QUARANTINED_FILES, Step.FILES, quarantine_files)
QUARANTINED_VALUES = Plan(tables.QUARANTINED_VALUES, Step.FILES, quarantine_values)
QUARANTINED_CHARGE_LINES = Plan(
    tables.QUARANTINED_CHARGE_LINES,
    Step.DOCUMENTS,
    quarantine_charge_lines,
    parts=("charge_lines",),
)
