"""Load orchestration: merge any number of files into the selected tables and commit atomically.

A load has four shared steps, and each table is written as soon as the step it depends on completes:

1. `staging.stage` parses the files. The ingestion log and quarantine tables follow.
2. `keys.issue_keys` assigns a surrogate key to every member. The dimensions follow.
3. `keys.key_documents` attaches the keys to the documents and finds the latest versions. Most facts follow.
4. `sub_shipments.settle_subs` resolves which sub-shipments are current. Their child facts follow.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from quayhouse.operators.merges import Changes
from quayhouse.plans import (
    accounting,
    bridges,
    dimensions,
    headers,
    intake,
    keys,
    operations,
    sub_shipments,
)
from quayhouse.plans.batch import Batch, Plan, Step
from quayhouse.plans.staging import stage
from quayhouse.scratch import work_folder
from quayhouse.session import run_concurrently
from quayhouse.sources.xml_reader import Shape
from quayhouse.warehouse.store import Run, Warehouse

ALL_PLANS = (
    dimensions.CODES,
    dimensions.ORGANIZATIONS,
    dimensions.REGISTRATIONS,
    dimensions.JOBS,
    headers.INVOICES,
    headers.SHIPMENTS,
    sub_shipments.SUB_SHIPMENTS,
    accounting.CHARGE_LINES,
    accounting.JOB_COSTING,
    accounting.POSTING_JOURNALS,
    accounting.POSTING_DETAILS,
    operations.TRANSPORT_LEGS,
    operations.EVENT_DATES,
    operations.MILESTONES,
    operations.ADDITIONAL_REFERENCES,
    operations.PACKING_LINES,
    operations.CONTAINERS,
    operations.EXCEPTIONS,
    operations.NOTES,
    operations.MESSAGE_NUMBERS,
    bridges.INVOICE_ORGANIZATIONS,
    bridges.SHIPMENT_ORGANIZATIONS,
    bridges.INVOICE_RECIPIENT_ROLES,
    intake.DOCUMENTS,
    intake.FILE_LOG,
    intake.QUARANTINED_FILES,
    intake.QUARANTINED_VALUES,
    intake.QUARANTINED_CHARGE_LINES,
)

_STEPS = {
    Step.MEMBERS: keys.issue_keys,
    Step.DOCUMENTS: keys.key_documents,
    Step.SUBS: sub_shipments.settle_subs,
}


def _write(batch: Batch, plan: Plan) -> None:
    merged = plan.merge(batch, plan)
    if isinstance(merged, Changes):
        batch.run.apply(plan.table, merged)
    else:
        batch.run.overwrite(plan.table, merged)


def _write_and_advance(step: Step, batch: Batch) -> None:
    """Write the tables that depend on `step` while running the next step concurrently."""
    jobs = [partial(_write, batch, plan) for plan in batch.plans if plan.after is step]
    if any(plan.after > step for plan in batch.plans):
        next_step = Step(step + 1)
        jobs.insert(0, lambda: _write_and_advance(next_step, _STEPS[next_step](batch)))
    run_concurrently(batch.stored.spark, jobs)


def merge_files(
    run: Run,
    files: DataFrame,
    plans: Sequence[Plan] = ALL_PLANS,
    custom_parts: Mapping[str, Shape] | None = None,
) -> None:
    """Write all changes from loading `files` to `run`."""
    spark = run.warehouse.spark
    plans = [*plans, *keys.reservation_plans(plans, run.before)]

    def record_highest_keys() -> None:
        if keys.get_plan_sequences(plans):
            run.notes["highest_keys"] = keys.highest_keys(run.before)

    try:
        with work_folder(spark) as folder:
            batch, _ = run_concurrently(
                spark,
                [
                    partial(stage, run, files, plans, folder, custom_parts),
                    record_highest_keys,
                ],
            )
            _write_and_advance(Step.FILES, batch)
            sub_shipments.remove_orphans(run, plans, folder)
    except Exception:
        run.discard()
        raise


def prepare(
    warehouse: Warehouse, files: DataFrame, plans: Sequence[Plan] = ALL_PLANS
) -> Run:
    """Write all changes from loading `files` and return the uncommitted run."""
    run = warehouse.begin()
    merge_files(run, files, plans)
    return run


def load(
    warehouse: Warehouse, files: DataFrame, plans: Sequence[Plan] = ALL_PLANS
) -> Run:
    """Load `files` (columns: folder, file_name, content) and commit.

    With all plans, loads are idempotent and the final warehouse state does not depend on how files are
    batched or the order the batches run in. A subset of `plans` reads only what those tables need and
    is meant for rebuilds or backfills. Such partial loads do not persist their documents, so they
    should run in load order relative to each other.
    """
    run = prepare(warehouse, files, plans)
    run.commit()
    return run
