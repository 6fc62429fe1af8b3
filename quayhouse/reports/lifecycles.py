"""Historical reports reconstructed from fact table dates, since overwritten facts retain no history."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions import dates
from quayhouse.functions.freight import SHIPMENT_JOB
from quayhouse.functions.totals import total_or_zero
from quayhouse.model import tables
from quayhouse.model.fields import INT, STRING, derived
from quayhouse.operators.joins import union_all
from quayhouse.reports.receivables import get_active_invoices
from quayhouse.warehouse import views
from quayhouse.warehouse.setup import create_working_copy
from quayhouse.warehouse.store import open_tables

STAGES = ("booked", "departed", "arrived", "delivered", "invoiced", "paid")

LIFECYCLES = tables.Table(
    "shipment_lifecycles",
    derived(STRING, "shipment_ref"),
    derived(INT, *(f"{stage}_date_key" for stage in STAGES)),
    derived(STRING, "stage"),
    derived(INT, "days_to_invoice", "days_to_cash"),
)


def _valid_date_key_sql(key: str) -> str:
    return f"if({dates.is_calendar_date(key)}, {key}, NULL)"


def receivables_roll_forward(
    spark: SparkSession, data_dir: str, as_of: datetime.date = datetime.date(2025, 7, 6)
) -> DataFrame:
    """Rebuild each debtor's monthly balance up to `as_of` from the billing and payment dates of its charges.

    Returns the opening and closing balance and the billed, collected and overdue amounts per company, debtor and
    month since the first billing. Each line emits deltas only for the months in which it enters or leaves a total,
    and the deltas are aggregated before missing months are filled in.
    """
    snapshot = open_tables(spark, data_dir)
    as_of_sql = f"DATE '{as_of}'"

    def month_index_sql(key: str, offset_days: int = 0) -> str:
        date_sql = f"date_add({dates.calendar_date(key)}, {offset_days})"
        return f"if({date_sql} <= {as_of_sql}, year({date_sql}) * 12 + month({date_sql}) - 1, NULL)"

    key_cols = ("company_key", "debtor_org_key")
    group_cols = ("company_code", "debtor_code")
    charge_lines = (
        views.under(snapshot, tables.CHARGE_LINES, "invoice_key")
        .join(get_active_invoices(snapshot), "invoice_key", "left_semi")
        .selectExpr(
            *key_cols,
            "sell_local_amount AS amount",
            f"{month_index_sql('sell_date_key')} AS sold",
            f"{month_index_sql('paid_date_key')} AS paid",
            f"{month_index_sql('sell_due_date_key', 1)} AS late",
        )
        .where("amount IS NOT NULL AND sold IS NOT NULL")
    )
    deltas_sql = """stack(4,
        sold, amount, NULL, NULL,
        if(paid IS NULL, NULL, greatest(sold, paid)), NULL, amount, NULL,
        if(late IS NULL, NULL, greatest(sold, late)), NULL, NULL, amount,
        if(late IS NULL OR paid IS NULL, NULL, greatest(sold, late, paid)), NULL, NULL, -amount
    ) AS (period, billed, collected, fell_due)"""
    agg_exprs = [
        F.expr(f"{total_or_zero(name)} AS {name}")
        for name in ("billed", "collected", "fell_due")
    ]
    monthly_deltas = (
        charge_lines.selectExpr(*key_cols, deltas_sql)
        .where("period IS NOT NULL")
        .groupBy(*key_cols, "period")
        .agg(*agg_exprs)
    )
    monthly_deltas = views.with_codes(
        snapshot, monthly_deltas, **dict(zip(group_cols, key_cols))
    )
    month_range_sql = (
        f"explode(sequence(since, {as_of.year * 12 + as_of.month - 1})) AS period"
    )
    month_spine = (
        monthly_deltas.groupBy(*group_cols)
        .agg(F.expr("min(period) AS since"))
        .selectExpr(*group_cols, month_range_sql)
    )
    cumulative_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY period)"
    return (
        union_all([monthly_deltas, month_spine])
        .groupBy(*group_cols, "period")
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            f"sum(billed - collected) {cumulative_window} AS closing",
            f"sum(fell_due) {cumulative_window} AS overdue",
        )
        .selectExpr(
            *group_cols,
            "int(period DIV 12 * 100 + period % 12 + 1) AS month",
            "CAST(CAST(closing AS DECIMAL(28,4)) - billed + collected AS DECIMAL(28,4)) AS opening",
            *(
                f"CAST({name} AS DECIMAL(28,4)) AS {name}"
                for name in ("billed", "collected", "closing", "overdue")
            ),
        )
    )


def shipment_order_to_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the shipment lifecycle table, covering booking, transport, invoicing and payment.

    Returns every shipment with the date of each stage, the latest stage reached, and the days from delivery to invoice
    and from booking to cash. A shipment is paid once all of its invoices have a zero outstanding balance.
    """
    transaction = create_working_copy(spark, data_dir).begin()
    snapshot = transaction.before
    milestones = views.under(snapshot, tables.MILESTONES, "shipment_key").where(
        "event_code IN ('BKD', 'DLV')"
    )
    milestones = milestones.groupBy("shipment_key").agg(
        *(
            F.expr(
                f"max_by({_valid_date_key_sql('actual_date_key')}, if(event_code = '{code}', milestone_key, NULL)) AS {stage}_date_key"
            )
            for code, stage in (("BKD", "booked"), ("DLV", "delivered"))
        )
    )
    routes = (
        views.get_route_legs(snapshot)
        .groupBy("shipment_key")
        .agg(
            F.expr(
                f"min_by({_valid_date_key_sql('act_departure_date_key')}, leg_order) AS departed_date_key"
            ),
            F.expr(
                f"max_by({_valid_date_key_sql('act_arrival_date_key')}, leg_order) AS arrived_date_key"
            ),
        )
    )
    lines_by_invoice = views.under(
        snapshot, tables.CHARGE_LINES, "invoice_key"
    ).groupBy("invoice_key")
    billing_dates = (
        get_active_invoices(snapshot)
        .where(f"job_type = '{SHIPMENT_JOB}'")
        .join(
            lines_by_invoice.agg(
                F.expr(f"max({_valid_date_key_sql('paid_date_key')}) AS paid")
            ),
            "invoice_key",
            "left",
        )
        .groupBy(F.col("job_number").alias("shipment_ref"))
        .agg(
            F.expr(
                f"min({_valid_date_key_sql('transaction_date_key')}) AS invoiced_date_key"
            ),
            F.expr("if(bool_and(outstanding <=> 0), max(paid), NULL) AS paid_date_key"),
        )
    )
    stage_cases_sql = " ".join(
        f"WHEN {stage}_date_key IS NOT NULL THEN '{stage}'"
        for stage in reversed(STAGES)
    )
    lifecycles = (
        snapshot.read(tables.SHIPMENTS)
        .select("shipment_key", "shipment_ref")
        .join(milestones, "shipment_key", "left")
        .join(routes, "shipment_key", "left")
        .join(billing_dates, "shipment_ref", "left")
        .selectExpr(
            "*",
            f"CASE {stage_cases_sql} END AS stage",
            f"{dates.days_between('delivered_date_key', 'invoiced_date_key')} AS days_to_invoice",
            f"{dates.days_between('booked_date_key', 'paid_date_key')} AS days_to_cash",
        )
    )
    transaction.overwrite(LIFECYCLES, lifecycles)
    return transaction.commit().read(LIFECYCLES).drop("updated_at")
