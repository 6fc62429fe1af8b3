"""Forecast late arrivals and payment times. Both models train on data before a cutoff date and score the rest."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions import dates
from quayhouse.learning.effects import fit_effects
from quayhouse.model import tables
from quayhouse.reports.receivables import get_active_invoices
from quayhouse.scratch import materialize
from quayhouse.warehouse import views
from quayhouse.warehouse.store import open_tables

LEG_FEATURES = ("carrier_org_key", "mode", "discharge_port_key", "month")
INVOICE_FEATURES = ("terms", "org_key")


def predict_late_arrival(
    spark: SparkSession, data_dir: str, cut_off: int = 20250101
) -> DataFrame:
    """Predict the probability that a planned leg arrives late from its carrier, mode, discharge port and month.

    Returns each route leg due on or after `cut_off`, with the prediction and the actual outcome, if known.
    """
    planned_legs = views.get_route_legs(open_tables(spark, data_dir)).where(
        dates.is_calendar_date("est_arrival_date_key")
    )
    legs = planned_legs.selectExpr(
        "leg_key",
        "est_arrival_date_key",
        "carrier_org_key",
        "discharge_port_key",
        "lower(transport_mode) AS mode",
        f"{dates.month_of('est_arrival_date_key')} AS month",
        f"{dates.days_between('est_arrival_date_key', 'act_arrival_date_key')} > 0 AS was_late",
    )
    legs = materialize(legs, "legs")
    train_df = legs.where(f"est_arrival_date_key < {cut_off} AND was_late IS NOT NULL")
    model = fit_effects(train_df, "CAST(was_late AS DOUBLE)", LEG_FEATURES, default=0.5)
    # The effects are on the probability scale. Converting them to log-odds around the base rate preserves the
    # ranking and keeps the final probabilities between 0 and 1.
    base_rate = min(max(model.mean, 0.01), 0.99)
    log_odds = (F.col("share") - base_rate) / (base_rate * (1 - base_rate)) + math.log(
        base_rate / (1 - base_rate)
    )
    scored_df = model.predict(legs.where(f"est_arrival_date_key >= {cut_off}"), "share")
    return scored_df.select(
        "leg_key", "was_late", (1 / (1 + F.exp(-log_odds))).alias("late_probability")
    )


def predict_days_to_pay(
    spark: SparkSession, data_dir: str, cut_off: int = 20250101
) -> DataFrame:
    """Predict days to pay as an invoice's payment terms plus the typical delay for those terms and that debtor.

    A few very late payers skew the mean, so predictions are shifted by the median training residual. Returns each
    active invoice dated on or after `cut_off`, with the prediction and, if paid, the actual days to pay.
    """
    warehouse_tables = open_tables(spark, data_dir)
    payments = (
        views.under(warehouse_tables, tables.CHARGE_LINES, "invoice_key")
        .where(dates.is_calendar_date("paid_date_key"))
        .groupBy("invoice_key")
        .agg(F.expr("max(paid_date_key) AS paid_date_key"))
    )
    invoices = (
        get_active_invoices(warehouse_tables)
        .where(dates.is_calendar_date("transaction_date_key"))
        .join(payments, "invoice_key", "left")
        .selectExpr(
            "invoice_number",
            "transaction_date_key",
            "org_key",
            "CAST(coalesce(term_days, 0) AS BIGINT) AS terms",
            f"{dates.days_between('transaction_date_key', 'paid_date_key')} AS actual_days",
        )
    )
    invoices = materialize(invoices, "invoices")
    train_df = invoices.where(
        f"transaction_date_key < {cut_off} AND actual_days IS NOT NULL"
    )
    model = fit_effects(train_df, "actual_days - terms", INVOICE_FEATURES)
    median_residual_df = model.predict(train_df, "overrun").selectExpr(
        "percentile_approx(actual_days - terms - overrun, 0.5)"
    )
    forecast = (
        F.col("terms") + F.col("overrun") + (median_residual_df.first()[0] or 0.0)
    )
    scored_df = model.predict(
        invoices.where(f"transaction_date_key >= {cut_off}"), "overrun"
    )
    return scored_df.select(
        "invoice_number", "actual_days", forecast.alias("predicted_days")
    )
