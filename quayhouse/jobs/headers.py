"""Merge the inbox into the invoice and shipment fact tables."""

from pyspark.sql import DataFrame, SparkSession

from quayhouse.jobs.common import merge_inbox_into_stored
from quayhouse.model import tables
from quayhouse.model.codes import CODE_DIMENSIONS
from quayhouse.plans import dimensions, headers, intake
from quayhouse.plans.batch import Plan
from quayhouse.warehouse import views


def _with_dimension_plans(plan: Plan) -> list[Plan]:
    """Return the header plan, the plans for all dimensions it references, and the quarantine plan."""
    entities = plan.keyed_entities
    organization_plans = (
        [dimensions.ORGANIZATIONS] if "organization" in entities else []
    )
    code_plan = dimensions.code_plan(
        [name for name in CODE_DIMENSIONS if name in entities]
    )
    return [
        plan,
        code_plan,
        *organization_plans,
        dimensions.JOBS,
        intake.QUARANTINED_FILES,
    ]


def load_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert invoice documents only. The latest version per invoice number overwrites the whole row but keeps its key.

    Returns every existing and new invoice with its current source file and its keys resolved to codes.
    """
    return views.invoices(
        merge_inbox_into_stored(
            spark, data_dir, *_with_dimension_plans(headers.INVOICES), family="AR"
        )
    )


def load_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert shipment documents only. The latest version per job overwrites the whole row but keeps its key.

    Returns every existing and new shipment with its current source file and its keys resolved to codes.
    """
    snapshot = merge_inbox_into_stored(
        spark, data_dir, *_with_dimension_plans(headers.SHIPMENTS), family="CSL"
    )
    shipments = views.with_codes(
        snapshot,
        snapshot.read(tables.SHIPMENTS),
        company_code="company_key",
        branch_code="branch_key",
        loading_port="loading_port_key",
        discharge_port="discharge_port_key",
        container_mode="container_mode_key",
        weight_unit="weight_unit_key",
        co2e_unit="co2e_unit_key",
    )
    return shipments.select(
        "shipment_ref",
        "shipment_key",
        "file_name",
        "consol_job",
        "company_code",
        "branch_code",
        "trigger_date_key",
        "loading_port",
        "discharge_port",
        "container_mode",
        "weight_unit",
        "total_weight",
        "total_volume",
        "co2e",
        "co2e_unit",
        "container_count",
        "is_hazardous",
    )


def merge_shipment_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge shipments from both document families: shipment documents upsert, invoices only insert missing rows.

    An invoice embeds only a partial shipment, which must never overwrite the full document. Returns every
    shipment with its `origin`: csl, stored or ar.
    """
    return views.shipments(merge_inbox_into_stored(spark, data_dir, headers.SHIPMENTS))
