"""Jobs that merge the inbox into the charge line, job costing and posting journal tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions.values import blank_to_null
from quayhouse.jobs.common import build_from_inbox, merge_inbox_into_stored
from quayhouse.model import tables
from quayhouse.operators.joins import union_all
from quayhouse.operators.picking import first_per_group
from quayhouse.plans import accounting, intake, sub_shipments
from quayhouse.warehouse import views
from quayhouse.warehouse.store import Snapshot


def _deduplicate_charge_lines(
    stored: Snapshot, parent_key: str, *extra_keys: str
) -> DataFrame:
    """Keep the oldest charge line per parent, extra keys, sequence and code. Migrated rows may contain duplicates."""
    lines_df = views.under(stored, tables.CHARGE_LINES, parent_key)
    normalized_df = lines_df.withColumn(
        "charge_code", F.expr(blank_to_null("charge_code"))
    )
    return first_per_group(
        normalized_df,
        [parent_key, *extra_keys, "display_sequence", "charge_code"],
        ["charge_line_key"],
    )


def merge_invoice_charge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each invoice's new charge lines, including those found only under its sub-shipments.

    The merge is insert-only to preserve billing history. Returns one row per invoice, display sequence and charge
    code, with the source file it first appeared in.
    """
    stored = merge_inbox_into_stored(
        spark, data_dir, accounting.INVOICE_CHARGE_LINES, family="AR"
    )
    lines_df = views.join_invoices(
        stored, _deduplicate_charge_lines(stored, "invoice_key")
    )
    return views.with_codes(
        stored, lines_df, debtor_code="debtor_org_key", creditor_code="creditor_org_key"
    ).select(
        "invoice_number",
        "display_sequence",
        "charge_code",
        "file_name",
        "description",
        "debtor_code",
        "creditor_code",
        "cost_local_amount",
        "sell_local_amount",
        "sell_is_posted",
        "posted_number",
        "paid_date_key",
    )


def merge_shipment_charge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace shipment and sub-shipment charge lines with those from the authoritative document.

    Lines with a duplicate sequence and code are quarantined. Returns the lines of each shipment (at
    `sub_position` 0) and of its sub-shipments.
    """
    plans = (
        sub_shipments.SUB_SHIPMENTS,
        accounting.SHIPMENT_CHARGE_LINES,
        intake.QUARANTINED_CHARGE_LINES,
    )
    stored = merge_inbox_into_stored(spark, data_dir, *plans)
    shipment_lines_df = views.join_shipments(
        stored, _deduplicate_charge_lines(stored, "shipment_key", "doc_source")
    )
    sub_lines_df = views.join_sub_shipments(
        stored, _deduplicate_charge_lines(stored, "sub_shipment_key", "doc_source")
    )
    return union_all(
        [shipment_lines_df.withColumn("sub_position", F.lit(0)), sub_lines_df]
    ).select(
        "shipment_ref",
        "sub_position",
        "doc_source",
        "display_sequence",
        "charge_code",
        "file_name",
        "description",
        "cost_local_amount",
        "sell_local_amount",
        "sell_is_posted",
    )


def merge_job_costing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one job costing record per invoice and shipment, from the latest version that has one.

    An invoice without its own costing falls back to the totals of its sub-shipments. Returns one row per invoice
    and shipment, with `basis` indicating which source was used.
    """
    stored = build_from_inbox(spark, data_dir, accounting.JOB_COSTING.above_subs)
    costings_df = views.get_family_children(stored, tables.JOB_COSTING)
    return views.with_codes(
        stored, costings_df, currency_code="currency_key", branch_code="branch_key"
    ).select(
        "family",
        "business_key",
        "file_name",
        "basis",
        "currency_code",
        "branch_code",
        "total_cost",
        "total_revenue",
        "total_job_profit",
        "total_wip",
        "total_accrual",
        "agent_revenue",
    )


def merge_posting_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load journals, deduplicating by invoice and sequence number so a re-sent invoice is not posted twice.

    Journals without a sequence number cannot be matched, so all are kept. Returns each journal with its source
    file and position.
    """
    stored = build_from_inbox(spark, data_dir, accounting.POSTING_JOURNALS, family="AR")
    return views.join_invoices(stored, stored.read(tables.POSTING_JOURNALS)).select(
        "folder",
        "file_name",
        "position",
        "invoice_number",
        "seq_no",
        "charge_code",
        "gl_account",
        "gl_post_date_key",
        "local_amount",
        "local_vat",
        "local_total",
        "tax_code",
        "tax_rate",
        "is_final_charge",
    )


def merge_posting_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the most recently delivered debit and credit details for each journal.

    A later delivery without details does not delete existing ones. Returns each detail with its source file,
    journal and position.
    """
    stored = build_from_inbox(spark, data_dir, accounting.POSTING_DETAILS, family="AR")
    details_df = views.join_invoices(stored, stored.read(tables.POSTING_DETAILS))
    return views.with_codes(stored, details_df, currency_code="currency_key").select(
        "folder",
        "file_name",
        "journal_position",
        "position",
        "invoice_number",
        "seq_no",
        "debit_account",
        "credit_account",
        "amount",
        "currency_code",
        "posting_date_key",
        "posting_period",
    )
