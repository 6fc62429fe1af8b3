"""Invoicing, receivables and margin reports built from the fact tables. Currencies are never converted or mixed."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions import dates
from quayhouse.functions.freight import SHIPMENT_JOB
from quayhouse.functions.sketches import distinct_estimate, distinct_sketch
from quayhouse.functions.totals import ratio, total, total_or_zero
from quayhouse.model import tables
from quayhouse.operators.picking import top_n_per_group
from quayhouse.warehouse import views
from quayhouse.warehouse.store import Snapshot, open_tables

# Maximum days overdue (inclusive) for each bucket.
AGING_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}


def get_active_invoices(stored: Snapshot) -> DataFrame:
    """Return the invoices that are not cancelled."""
    return stored.read(tables.INVOICES).where("is_cancelled IS NOT TRUE")


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: datetime.date = datetime.date(2025, 7, 6)
) -> DataFrame:
    """Bucket outstanding balances by days overdue on `as_of`. Credit notes keep their sign.

    Returns the invoice count, outstanding amount and oldest due date per debtor, currency and aging bucket.
    """
    snapshot = open_tables(spark, data_dir)
    bucket_cases_sql = " ".join(
        f"WHEN overdue <= {max_days} THEN '{name}'"
        for name, max_days in AGING_BUCKETS.items()
    )
    bucket_totals = (
        get_active_invoices(snapshot)
        .where("outstanding != 0")
        .withColumn(
            "overdue",
            F.expr(f"datediff(DATE '{as_of}', {dates.calendar_date('due_date_key')})"),
        )
        .withColumn(
            "bucket",
            F.expr(
                f"CASE WHEN overdue IS NULL THEN 'unknown' {bucket_cases_sql} ELSE 'over_90' END"
            ),
        )
        .groupBy("org_key", "local_currency_key", "bucket")
        .agg(
            F.expr("count(1) AS invoices"),
            F.expr("sum(outstanding) AS outstanding"),
            F.expr("min(due_date_key) AS due"),
        )
    )
    return (
        views.with_codes(
            snapshot,
            bucket_totals,
            org_code="org_key",
            currency_code="local_currency_key",
        )
        .groupBy("org_code", "currency_code", "bucket")
        .agg(
            F.expr("sum(invoices) AS invoices"),
            F.expr(f"{total('outstanding')} AS outstanding"),
            F.expr("if(bucket = 'unknown', NULL, min(due)) AS oldest_due_date_key"),
        )
    )


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exchange rate exposure of open invoices billed in a foreign currency.

    Returns the open invoice count, outstanding amount in local currency and range of booked exchange rates per
    company and currency pair.
    """
    snapshot = open_tables(spark, data_dir)
    open_fx_invoices = get_active_invoices(snapshot).where(
        "outstanding != 0 AND local_currency_key != os_currency_key"
    )
    code_lookups = {
        "company_code": "company_key",
        "local_currency": "local_currency_key",
        "billing_currency": "os_currency_key",
    }
    return (
        views.with_codes(snapshot, open_fx_invoices, **code_lookups)
        .groupBy(*code_lookups)
        .agg(
            F.expr("count(1) AS open_invoices"),
            F.expr(f"{total('outstanding')} AS outstanding"),
            F.expr("min(exchange_rate) AS lowest_rate"),
            F.expr("max(exchange_rate) AS highest_rate"),
        )
    )


def monthly_invoicing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active invoices into monthly sales figures.

    Returns net, tax and total per month, currency and account group, with year-to-date and prior-year month totals.
    """
    snapshot = open_tables(spark, data_dir)
    dated_invoices = get_active_invoices(snapshot).where(
        dates.is_calendar_date("transaction_date_key")
    )
    monthly_totals = (
        views.with_codes(
            snapshot,
            dated_invoices,
            currency_code="local_currency_key",
            account_group="account_group_key",
        )
        .groupBy(
            F.expr(f"{dates.year_of('transaction_date_key')} AS year"),
            F.expr(f"{dates.month_of('transaction_date_key')} AS month"),
            "currency_code",
            "account_group",
        )
        .agg(
            F.expr("count(1) AS invoices"),
            F.expr(f"{total('local_ex_vat')} AS net"),
            F.expr(f"{total('local_vat')} AS vat"),
            F.expr(f"{total('local_total')} AS total"),
        )
    )
    # Ordered by yyyymm, 11 PRECEDING covers the year to date and 100 PRECEDING is the same month of the prior year.
    window_spec = (
        "PARTITION BY currency_code, account_group ORDER BY year * 100 + month"
    )
    return monthly_totals.selectExpr(
        "*",
        f"CAST(sum(total) OVER ({window_spec} RANGE 11 PRECEDING) AS DECIMAL(28,4)) AS year_to_date",
        f"max(total) OVER ({window_spec} RANGE BETWEEN 100 PRECEDING AND 100 PRECEDING) AS total_year_before",
    )


def top_debtors(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank each company's debtors by invoiced amount.

    Returns the top `places` debtors per company and currency, with their share of the total.
    """
    snapshot = open_tables(spark, data_dir)
    group_cols = ["company_code", "currency_code"]
    invoices_with_total = get_active_invoices(snapshot).where("local_total IS NOT NULL")
    debtor_totals = (
        views.with_codes(
            snapshot,
            invoices_with_total,
            company_code="company_key",
            currency_code="local_currency_key",
        )
        .groupBy(*group_cols, "org_key")
        .agg(F.expr(f"{total('local_total')} AS invoiced"))
        .join(
            snapshot.read(tables.ORGANIZATIONS).select(
                "org_key", "org_code", "company_name"
            ),
            "org_key",
        )
    )
    company_totals = debtor_totals.groupBy(*group_cols).agg(
        F.expr("sum(invoiced) AS whole")
    )
    return (
        top_n_per_group(
            debtor_totals,
            group_cols,
            ["invoiced DESC", "org_code"],
            places,
            "debtor_rank",
        )
        .join(company_totals, group_cols)
        .withColumn("share", F.expr(ratio("invoiced", "whole")))
        .select(
            *group_cols, "debtor_rank", "org_code", "company_name", "invoiced", "share"
        )
    )


def _operational_charge_lines(stored: Snapshot) -> DataFrame:
    """Return shipment and sub-shipment charge lines. Invoice charge lines duplicate them and are excluded."""
    is_operational = f"{views.sole_parent_condition('shipment_key')} OR {views.sole_parent_condition('sub_shipment_key')}"
    return (
        stored.read(tables.CHARGE_LINES)
        .where(is_operational)
        .selectExpr(
            "* EXCEPT (shipment_key)",
            "shipment_key IS NULL AS under_sub",
            "coalesce(shipment_key, sub_shipment_key) AS parent_key",
        )
    )


def _operational_parents(stored: Snapshot) -> DataFrame:
    """Map every shipment and sub-shipment to its top-level shipment key."""
    shipments = stored.read(tables.SHIPMENTS).selectExpr(
        "false", "shipment_key AS parent_key", "shipment_key"
    )
    sub_shipments = stored.read(tables.SUB_SHIPMENTS).selectExpr(
        "true", "sub_shipment_key", "shipment_key"
    )
    return shipments.union(sub_shipments).toDF(
        "under_sub", "parent_key", "shipment_key"
    )


def charge_margin_by_debtor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins by debtor and service, counting each billed charge once.

    Returns revenue, cost, margin and the number of lines sold at a loss per company, debtor and charge code.
    """
    snapshot = open_tables(spark, data_dir)
    charge_totals = (
        _operational_charge_lines(snapshot)
        .join(_operational_parents(snapshot), ["under_sub", "parent_key"], "left_semi")
        .groupBy("company_key", "debtor_org_key", "charge_code")
        .agg(
            F.expr("count(1) AS lines"),
            F.expr("sum(sell_local_amount) AS revenue"),
            F.expr("sum(cost_local_amount) AS cost"),
            F.expr("count_if(cost_local_amount > sell_local_amount) AS loss_lines"),
        )
    )
    return (
        views.with_codes(
            snapshot,
            charge_totals,
            company_code="company_key",
            debtor_code="debtor_org_key",
        )
        .groupBy("company_code", "debtor_code", "charge_code")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr(f"{total_or_zero('revenue')} AS revenue"),
            F.expr(f"{total_or_zero('cost')} AS cost"),
            F.expr("sum(loss_lines) AS loss_lines"),
        )
        .selectExpr(
            "* EXCEPT (loss_lines)",
            "CAST(revenue - cost AS DECIMAL(28,4)) AS margin",
            f"{ratio('revenue - cost', 'revenue')} AS margin_rate",
            "loss_lines",
        )
    )


def shipment_billing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shipment's charged and invoiced amounts to find unbilled and under-billed work.

    Returns every shipment with a status of `unbilled`, `under`, `even` or `over`. Each fact is aggregated to its
    parent's grain before joining, to avoid fan-out.
    """
    snapshot = open_tables(spark, data_dir)
    lines_by_parent = _operational_charge_lines(snapshot).groupBy(
        "under_sub", "parent_key"
    )
    parent_charges = lines_by_parent.agg(F.expr("sum(sell_local_amount) AS charged"))
    shipment_charges = (
        _operational_parents(snapshot)
        .join(parent_charges, ["under_sub", "parent_key"], "left")
        .groupBy("shipment_key")
        .agg(
            F.expr("count_if(under_sub) AS sub_shipments"),
            F.expr(f"{total_or_zero('charged')} AS charged"),
        )
    )
    invoice_totals = (
        get_active_invoices(snapshot)
        .where(f"job_type = '{SHIPMENT_JOB}'")
        .groupBy(F.col("job_number").alias("shipment_ref"))
        .agg(
            F.expr("count(1) AS invoices"),
            F.expr(f"{total('local_ex_vat')} AS invoiced"),
        )
    )
    status_sql = """CASE WHEN invoices = 0 THEN 'unbilled' WHEN invoiced < charged THEN 'under'
                     WHEN invoiced = charged THEN 'even' ELSE 'over' END AS status"""
    return (
        views.join_shipments(snapshot, shipment_charges)
        .join(invoice_totals, "shipment_ref", "left")
        .fillna(0, ["invoices", "invoiced"])
        .selectExpr(
            "shipment_ref",
            "sub_shipments",
            "charged",
            "invoices",
            "invoiced",
            status_sql,
        )
    )


def reconcile_invoice_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices, including cancelled ones, whose net amount does not exactly match the sum of their charge lines.

    Returns each with both amounts, their difference and the finding: `no_lines`, `no_amount` or `differs`.
    """
    snapshot = open_tables(spark, data_dir)
    line_totals = (
        views.under(snapshot, tables.CHARGE_LINES, "invoice_key")
        .groupBy("invoice_key")
        .agg(
            F.expr("count(1) AS lines"),
            F.expr(f"{total('sell_local_amount')} AS line_total"),
        )
    )
    finding_sql = """CASE WHEN lines = 0 THEN 'no_lines' WHEN local_ex_vat IS NULL THEN 'no_amount'
                      WHEN local_ex_vat != line_total THEN 'differs' END AS finding"""
    difference_sql = "CAST(local_ex_vat - line_total AS DECIMAL(28,4)) AS difference"
    return (
        snapshot.read(tables.INVOICES)
        .join(line_totals, "invoice_key", "left")
        .fillna(0, ["lines", "line_total"])
        .selectExpr(
            "invoice_number",
            finding_sql,
            "lines",
            "local_ex_vat",
            "line_total",
            difference_sql,
        )
        .where("finding IS NOT NULL")
    )


def approx_distinct_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct debtor and invoice counts with HLL sketches, avoiding a distinct over all charge lines.

    Returns a row per company and month, plus a rollup row (month 0) that merges the company's monthly sketches.
    """
    snapshot = open_tables(spark, data_dir)
    monthly_sketches = (
        snapshot.read(tables.CHARGE_LINES)
        .where(dates.is_calendar_date("sell_date_key"))
        .groupBy("company_key", F.expr("CAST(sell_date_key DIV 100 AS INT) AS month"))
        .agg(
            F.expr("count(1) AS lines"),
            F.expr(f"{distinct_sketch('debtor_org_key')} AS debtors"),
            F.expr(f"{distinct_sketch('posted_number')} AS invoices"),
        )
    )
    return (
        views.with_codes(snapshot, monthly_sketches, company_code="company_key")
        .selectExpr("*", "explode(array(month, 0)) AS year_month")
        .groupBy("company_code", "year_month")
        .agg(
            F.expr("sum(lines) AS lines"),
            *(
                F.expr(f"{distinct_estimate(f'hll_union_agg({name})')} AS {name}")
                for name in ("debtors", "invoices")
            ),
        )
    )
