"""Streaming shipment status: the last milestone reached and the next one due."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions import dates
from quayhouse.model import layout, records
from quayhouse.model.fields import INT, STRING, derived
from quayhouse.model.tables import LOAD_ORDER, Table
from quayhouse.operators.joins import union_all
from quayhouse.operators.merges import Changes
from quayhouse.operators.picking import last_per_group
from quayhouse.scratch import work_folder
from quayhouse.sources.inbox import open_inbox
from quayhouse.sources.xml_reader import ArrayOf
from quayhouse.streaming.runner import (
    BY_BACKLOG,
    StreamJob,
    documents_in,
    replay,
    with_state,
)
from quayhouse.warehouse.setup import create_empty_warehouse
from quayhouse.warehouse.store import Run

SHIPMENT_STATUS = Table(
    "shipment_status",
    derived(STRING, "shipment_ref", *LOAD_ORDER),
    derived(INT, "milestones", "reached"),
    derived(STRING, "last_event"),
    derived(INT, "last_date_key"),
    derived(STRING, "next_event"),
)


def _extract_shipment_statuses(files: DataFrame) -> DataFrame:
    """Return one status per shipment document with milestones. A milestone is reached once it has an actual date."""
    milestone_fields = records.MILESTONE.only("actual_date_key", "event_code")
    date_expr, event_expr = (field.value("step") for field in milestone_fields)
    steps_expr = f"transform(listed, (step, place) -> struct({date_expr} AS day, place, {event_expr} AS event))"
    is_reached = dates.is_calendar_date("step.day")
    return (
        documents_in(
            files,
            "CSL",
            listed=ArrayOf(
                layout.first_collection("Milestone"), milestone_fields.shape()
            ),
        )
        .where("size(listed) > 0")
        .withColumn("steps", F.expr(steps_expr))
        .withColumn("done", F.expr(f"filter(steps, step -> {is_reached})"))
        .selectExpr(
            "shipment_ref",
            *LOAD_ORDER,
            "size(steps) AS milestones",
            "size(done) AS reached",
            "array_max(done).event AS last_event",
            "array_max(done).day AS last_date_key",
            f"get(filter(steps, step -> {is_reached} IS NOT TRUE), 0).event AS next_event",
        )
    )


def _update_shipment_status(run: Run, files: DataFrame) -> None:
    with work_folder(run.warehouse.spark) as scratch_dir:
        incoming, existing = with_state(
            run, _extract_shipment_statuses(files), SHIPMENT_STATUS, scratch_dir
        )
        candidates = union_all(
            [existing, incoming.withColumn("is_arrival", F.lit(True))]
        )
        run.apply(
            SHIPMENT_STATUS,
            Changes(
                last_per_group(candidates, ["shipment_ref"], LOAD_ORDER).where(
                    "is_arrival"
                )
            ),
        )


SHIPMENT_STATUS_JOB = StreamJob(_update_shipment_status, family="CSL")


def stream_shipment_milestones(
    spark: SparkSession, data_dir: str, files_per_batch: int = BY_BACKLOG
) -> DataFrame:
    """Update each shipment's status as its documents arrive, ignoring older versions that arrive out of order.

    Returns, per shipment, the total and reached milestone counts, the last event and its date, and the next event.
    """
    snapshot = replay(
        SHIPMENT_STATUS_JOB,
        open_inbox(spark, data_dir),
        create_empty_warehouse(spark),
        files_per_batch,
    )
    return snapshot.read(SHIPMENT_STATUS).drop("folder", "updated_at")
