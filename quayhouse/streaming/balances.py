"""Incrementally maintain open balances per company and currency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quayhouse.functions.totals import total
from quayhouse.model import layout, records, tables
from quayhouse.model.fields import BIGINT, STRING, derived
from quayhouse.model.tables import LOAD_ORDER, Table
from quayhouse.operators.joins import union_all
from quayhouse.operators.merges import Changes
from quayhouse.operators.picking import last_per_group
from quayhouse.scratch import work_folder
from quayhouse.sources.inbox import open_inbox
from quayhouse.sources.xml_reader import NormalizedPath
from quayhouse.streaming.runner import (
    BY_BACKLOG,
    StreamJob,
    documents_in,
    replay,
    with_state,
)
from quayhouse.warehouse import views
from quayhouse.warehouse.setup import create_working_copy
from quayhouse.warehouse.store import Run, Warehouse

# Each invoice's current contribution to the balance, stored so it can be retracted when a new version arrives.
OPEN_AMOUNTS = Table(
    "open_amounts",
    derived(STRING, "invoice_number", *LOAD_ORDER, "company_code", "currency_code"),
    derived(DecimalType(18, 4), "open_amount"),
)

OPEN_BALANCES = Table(
    "open_balances",
    derived(STRING, "company_code", "currency_code"),
    derived(BIGINT, "open_invoices"),
    derived(DecimalType(28, 4), "outstanding"),
    key=("company_code", "currency_code"),
)

_OPEN_AMOUNT = "CASE WHEN is_cancelled IS NOT TRUE AND outstanding != 0 THEN outstanding END AS open_amount"


def _to_balance_deltas(amounts: DataFrame, sign: int = 1) -> DataFrame:
    return amounts.where("open_amount IS NOT NULL").selectExpr(
        *OPEN_BALANCES.key,
        f"{sign}L AS open_invoices",
        f"{sign} * open_amount AS outstanding",
    )


def _write_balances(run: Run, *contributions: DataFrame) -> None:
    balances = (
        union_all(contributions)
        .groupBy(*OPEN_BALANCES.key)
        .agg(
            F.expr("sum(open_invoices) AS open_invoices"),
            F.expr(f"{total('outstanding')} AS outstanding"),
        )
    )
    run.overwrite(OPEN_BALANCES, balances.where("open_invoices > 0"))


def _seed_balances(warehouse: Warehouse) -> None:
    """Initialize the open amounts and balances from the stored invoices on the first run."""
    run = warehouse.begin()
    if run.before.has(OPEN_BALANCES):
        return
    invoices = views.with_codes(
        run.before,
        run.before.read(tables.INVOICES),
        company_code="company_key",
        currency_code="local_currency_key",
    )
    run.overwrite(
        OPEN_AMOUNTS,
        invoices.selectExpr(
            "invoice_number", *LOAD_ORDER, *OPEN_BALANCES.key, _OPEN_AMOUNT
        ),
    )
    _write_balances(run, _to_balance_deltas(run.written(OPEN_AMOUNTS)))
    run.commit()


def _extract_open_amounts(files: DataFrame) -> DataFrame:
    invoice_fields = records.INVOICE.only("outstanding", "is_cancelled")
    parts = {
        "context": layout.context(NormalizedPath("Company/Code")),
        "header": layout.header(
            NormalizedPath("LocalCurrency/Code"), *invoice_fields.paths
        ),
    }
    return (
        documents_in(files, "AR", **parts)
        .selectExpr("*", *invoice_fields.columns("header"))
        .selectExpr(
            "invoice_number",
            *LOAD_ORDER,
            "context.`Company/Code` AS company_code",
            "header.`LocalCurrency/Code` AS currency_code",
            _OPEN_AMOUNT,
        )
    )


def _update_balances(run: Run, files: DataFrame) -> None:
    """Retract the previous amounts of the batch's invoices and add the amounts from their latest versions."""
    with work_folder(run.warehouse.spark) as scratch_dir:
        incoming, existing = with_state(
            run, _extract_open_amounts(files), OPEN_AMOUNTS, scratch_dir
        )
        run.apply(
            OPEN_AMOUNTS,
            Changes(
                last_per_group(
                    union_all([existing, incoming]), ["invoice_number"], LOAD_ORDER
                )
            ),
        )
        retractions = _to_balance_deltas(existing, -1)
        additions = _to_balance_deltas(run.written(OPEN_AMOUNTS))
        _write_balances(run, run.before.read(OPEN_BALANCES), retractions, additions)


BALANCES_JOB = StreamJob(_update_balances, set_up=_seed_balances, family="AR")


def stream_open_receivables(
    spark: SparkSession, data_dir: str, files_per_batch: int = BY_BACKLOG
) -> DataFrame:
    """Maintain open balances, seeded from the stored invoices. A new invoice version retracts the previous amount.

    Returns the open invoice count and total outstanding amount per company and currency.
    """
    snapshot = replay(
        BALANCES_JOB,
        open_inbox(spark, data_dir),
        create_working_copy(spark, data_dir),
        files_per_batch,
    )
    return snapshot.read(OPEN_BALANCES).drop("updated_at")
