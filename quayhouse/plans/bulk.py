"""Insert-only bulk load of invoice headers from a directory tree, used to seed a warehouse quickly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.model import codes, layout, records, tables
from quayhouse.model.sequences import SEQUENCES, token
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.joins import add_lookup_columns, union_all
from quayhouse.operators.merges import (
    Changes,
    merge_attributes,
    version_stamp_sql,
    attribute_update_sql,
)
from quayhouse.plans import intake
from quayhouse.plans.batch import Batch, Plan, Step
from quayhouse.plans.dimensions import (
    CODE_GROUPS,
    CODE_MEMBER,
    extract_code_references,
    system_code_updates,
    with_surrogate_key,
)
from quayhouse.plans.load import merge_files
from quayhouse.scratch import materialize
from quayhouse.sources.selectors import child, concat_selectors, within
from quayhouse.sources.xml_reader import ArrayOf
from quayhouse.warehouse.store import Run, Warehouse
from quayhouse.warehouse.views import with_codes

HEADER = records.INVOICE.only(
    "local_currency_key",
    "account_group_key",
    "ledger",
    "transaction_date_key",
    "post_date_key",
    "due_date_key",
    "local_ex_vat",
    "local_vat",
    "local_tax_transactions_amount",
    "local_total",
    "is_cancelled",
    "is_created_by_matching_process",
    "is_printed",
)

# The eleven dimensions of an invoice header.
DIMENSIONS = (
    "country",
    "company",
    "department",
    "event_type",
    "action_purpose",
    "user",
    "currency",
    "account_group",
)
DIMENSIONS += tuple(codes.SYSTEMS)

_CONTEXT_ELEMENTS = (
    "Company",
    "EventDepartment",
    "EventType",
    "ActionPurpose",
    "EventUser",
)

_PARTS = {
    "header": layout.header(*HEADER.paths),
    "mentions": ArrayOf(
        concat_selectors(
            *(within(layout.DATA_CONTEXT, child(name)) for name in _CONTEXT_ELEMENTS),
            within(layout.DATA_CONTEXT, child("Company"), child("Country")),
            layout.header_element("LocalCurrency"),
            layout.header_element("ARAccountGroup"),
        ),
        layout.MENTION,
    ),
}


def _aggregate_codes(batch: Batch) -> DataFrame:
    """Return one row per dimension member with its latest `naming` and, for companies, the minimum country code."""
    grouped_codes = (
        extract_code_references(batch)
        .where("code IS NOT NULL")
        .groupBy("code", "dim_name")
    )
    return grouped_codes.agg(
        F.expr(f"min(struct({', '.join(LOAD_ORDER)})) AS origin"),
        F.expr("max(naming) AS naming"),
        F.expr(
            "min(if(dim_name = 'company', mention.`Country/Code`, NULL)) AS lowest_country"
        ),
    )


def _merge_aggregated_codes(batch: Batch, plan: Plan) -> DataFrame:
    """Upsert each distinct member once, setting a company's country only if it is missing.

    The updates have an empty source in their version stamp, so they overwrite the labels of migrated members
    but not those set by daily loads.
    """
    codes_df = with_surrogate_key(
        batch, _aggregate_codes(batch), "code", SEQUENCES["code"].token, "code_key"
    )
    codes_df = with_surrogate_key(
        batch,
        codes_df,
        "code",
        token("'country'", "lowest_country"),
        "lowest_country_key",
    )
    codes_df = materialize(codes_df, "pool", batch.work_folder)
    naming_expr = attribute_update_sql(
        version_stamp_sql("''", 1),
        {name: f"naming.{name}" for name in CODE_GROUPS["naming"]},
    )
    updates_df = union_all(
        [
            codes_df.selectExpr("origin.*", *CODE_MEMBER, f"{naming_expr} AS naming"),
            system_code_updates(batch),
        ]
    )
    existing_df = batch.stored.read(plan.table)
    merged_df = merge_attributes(
        existing_df, updates_df, CODE_MEMBER, CODE_GROUPS, LOAD_ORDER
    )
    merged_df = add_lookup_columns(
        merged_df, "code_key", codes_df, "code_key", offered="lowest_country_key"
    )
    merged_df = add_lookup_columns(
        merged_df, "country_key", existing_df, "code_key", known="code_key"
    )
    return merged_df.withColumn(
        "country_key", F.expr("coalesce(known, offered, country_key)")
    )


def _with_action(batch: Batch, documents_df: DataFrame) -> DataFrame:
    """Add an `action` column: `inserted` for the first file with a new invoice number, otherwise `duplicate`."""
    invoices = batch.members.of("invoice")
    new_invoices_df = invoices.rows.where("NOT has_row").selectExpr(
        *LOAD_ORDER, "'inserted' AS action"
    )
    return documents_df.join(
        invoices.few(new_invoices_df), list(LOAD_ORDER), "left"
    ).fillna("duplicate", "action")


def _insert_invoices(batch: Batch, plan: Plan) -> Changes:
    documents_df = batch.with_parts(
        batch.documents.rows, "invoice_number", "context", "header"
    )
    inserts_df = _with_action(batch, documents_df).where("action = 'inserted'")
    columns = [
        *records.CONTEXT_KEYS.names,
        *records.TRIGGER.columns("context"),
        *HEADER.columns("header"),
    ]
    return Changes(
        inserts_df.selectExpr(*LOAD_ORDER, "invoice_key", "invoice_number", *columns)
    )


def _report_files(batch: Batch, plan: Plan) -> Changes:
    files_df = _with_action(batch, batch.parsed.rows).selectExpr(
        *LOAD_ORDER,
        "invoice_number",
        "action",
        "context.`Company/Code` AS company_code",
        "header.`LocalCurrency/Code` AS currency_code",
        "header.`ARAccountGroup/Code` AS account_group",
        *records.CONTEXT.only("trigger_date_key").columns("context"),
        *HEADER.only(
            *(name for name in HEADER.names if name in plan.table.fields.names)
        ).columns("header"),
    )
    companies_df = with_codes(
        batch.stored, batch.stored.table("dim_company"), country="country_key"
    )
    files_df = add_lookup_columns(
        files_df, "company_code", companies_df, "code", known="country"
    )
    files_df = add_lookup_columns(
        files_df,
        "company_code",
        _aggregate_codes(batch).where("dim_name = 'company'"),
        "code",
        offered="lowest_country",
    )
    return Changes(
        files_df.withColumn("company_country", F.expr("coalesce(known, offered)"))
    )


def _quarantine_bulk_files(batch: Batch, plan: Plan) -> Changes:
    duplicates_df = _with_action(batch, batch.parsed.rows).where("action = 'duplicate'")
    quarantined_df = duplicates_df.selectExpr(
        *LOAD_ORDER, "family", "'duplicate_number' AS reason"
    )
    return Changes(quarantined_df) + intake.quarantine_files(batch, plan)


_PLANS = (
    Plan(tables.CODES, Step.MEMBERS, _merge_aggregated_codes, entities=DIMENSIONS),
    Plan(
        tables.INVOICES,
        Step.DOCUMENTS,
        _insert_invoices,
        entities=("invoice", *DIMENSIONS),
    ),
    Plan(tables.BULK_FILES, Step.MEMBERS, _report_files),
    Plan(tables.QUARANTINED_FILES, Step.MEMBERS, _quarantine_bulk_files),
)


def prepare_bulk_load(warehouse: Warehouse, invoice_files_df: DataFrame) -> Run:
    """Stage the bulk load without committing it. Use `run.written(tables.BULK_FILES)` to preview the result.

    The first file for each new invoice number is inserted; nothing is overwritten. Files with a duplicate
    invoice number and unreadable files are quarantined.
    """
    run = warehouse.begin()
    merge_files(run, invoice_files_df, _PLANS, _PARTS)
    return run
