"""Load sub-shipments. All of a shipment's sub-shipments come from one source, and child rows are replaced with them."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.functions.values import one_of
from quayhouse.model import records, tables
from quayhouse.model.sequences import last_row_key, row_key
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.joins import join_group_aggregate, union_all
from quayhouse.operators.merges import Changes
from quayhouse.operators.picking import first_per_group, last_per_group
from quayhouse.operators.pruning import ColumnRanges, buckets_to_ranges, key_buckets_sql
from quayhouse.plans.batch import Batch, Plan, SetReplacementRule, Step
from quayhouse.plans.headers import select_by_precedence
from quayhouse.plans.sets import build_child_rows, explode_winning_sets
from quayhouse.scratch import (
    CountedFrame,
    CountedBatch,
    materialize,
    materialize_with_metrics,
)
from quayhouse.session import run_concurrently
from quayhouse.warehouse.store import Run

_ORIGIN = f"struct({', '.join(LOAD_ORDER)})"


def _get_sub_shipment_candidates(batch: Batch) -> DataFrame:
    """Return a narrow row per document, sub-shipment and table, with the key the sub-shipment would be assigned."""
    return (
        batch.documents.rows.where("shipment_key IS NOT NULL")
        .selectExpr(
            *LOAD_ORDER,
            "shipment_key",
            "document_key",
            "family AS doc_source",
            "inline(sub_offers)",
        )
        .selectExpr("*", f"{row_key('element_no')} AS sub_shipment_key")
    )


def _classify_sub_shipments(batch: Batch, candidates_df: DataFrame) -> DataFrame:
    """Return each sub-shipment affected by the batch, with its `state`: new, kept or removed."""
    incoming_df = candidates_df.where(
        f"table_name = '{tables.SUB_SHIPMENTS.name}'"
    ).selectExpr("*", "false AS is_stored")
    shipments_df = batch.documents.rows.where(
        "size(sub_offers) > 0 AND shipment_key IS NOT NULL"
    ).select("shipment_key")
    stored_df = batch.stored.read(
        tables.SUB_SHIPMENTS,
        batch.documents.key_set(shipments_df),
        batch.within("shipment_key"),
    )
    stored_df = stored_df.selectExpr(
        *LOAD_ORDER,
        "shipment_key",
        "sub_shipment_key",
        "doc_source",
        "coalesce(waybill_number, '') AS waybill",
        "true AS is_stored",
    )
    combined_df = union_all([incoming_df, stored_df])
    winners_df = select_by_precedence(combined_df).selectExpr(
        "shipment_key", "document_key AS winner"
    )
    state = "CASE WHEN is_stored THEN if(winner IS NULL, 'kept', 'removed') WHEN document_key = winner THEN 'new' END"
    return (
        join_group_aggregate(
            combined_df, batch.documents.few(winners_df), ["shipment_key"]
        )
        .selectExpr(
            *LOAD_ORDER,
            "shipment_key",
            "sub_shipment_key",
            "waybill",
            f"{state} AS state",
        )
        .where("state IS NOT NULL")
    )


def _match_invoice_refreshes(
    candidates_df: DataFrame, subs: CountedFrame, refresh_tables: list[str]
) -> DataFrame:
    """Match invoice candidates to the first active sub-shipment with their waybill, if they follow it in load order."""
    active_df = first_per_group(
        subs.rows.where("state != 'removed'"),
        ["shipment_key", "waybill"],
        ["sub_shipment_key"],
    )
    lookup_df = active_df.selectExpr(
        "shipment_key", "waybill", "sub_shipment_key", f"{_ORIGIN} AS since"
    )
    invoice_sets_df = candidates_df.where(
        f"doc_source = 'AR' AND {one_of('table_name', refresh_tables)}"
    ).drop("sub_shipment_key")
    return join_group_aggregate(
        invoice_sets_df,
        subs.few(lookup_df),
        ["shipment_key", "waybill"],
        where=f"{_ORIGIN} > since",
    )


def _materialize_with_key_ranges(
    run: Run, subs_df: DataFrame, stored_key: str, work_folder: str
) -> tuple[CountedFrame, ColumnRanges]:
    """Materialize the sub-shipments and return them with the key ranges of those already stored."""
    max_key = last_row_key(run.notes["highest_keys"]["document"])
    buckets_sql = key_buckets_sql(stored_key, max_key)
    subs_df, metrics = materialize_with_metrics(
        subs_df, "subs", work_folder, count="count(1)", known=buckets_sql
    )
    return CountedBatch(subs_df, metrics["count"]), {
        "sub_shipment_key": buckets_to_ranges(metrics["known"], max_key)
    }


def settle_subs(batch: Batch) -> Batch:
    """Add `subs` to the batch, and extend each document's `targets` with the sub-shipments it supplies a set for."""
    candidates_df = _get_sub_shipment_candidates(batch)
    stored_key = "if(state = 'new', NULL, sub_shipment_key)"
    subs, key_ranges = _materialize_with_key_ranges(
        batch.run,
        _classify_sub_shipments(batch, candidates_df),
        stored_key,
        batch.work_folder,
    )
    new_keys_df = subs.rows.where("state = 'new'").select("sub_shipment_key")
    winners_df = candidates_df.join(
        subs.few(new_keys_df), "sub_shipment_key", "left_semi"
    )
    if refresh_tables := [
        plan.table.name
        for plan in batch.plans
        if plan.after is Step.SUBS and plan.sets.refreshed
    ]:
        combined_df = union_all(
            [winners_df, _match_invoice_refreshes(candidates_df, subs, refresh_tables)]
        )
        winners_df = last_per_group(
            combined_df,
            ["sub_shipment_key", "table_name", "doc_source"],
            [*LOAD_ORDER, "level"],
        )
    targets_df = winners_df.groupBy("document_key").agg(
        F.expr(
            "collect_list(struct(table_name, level, sub_shipment_key)) AS sub_targets"
        )
    )
    documents = batch.documents.rows.join(
        batch.documents.few(targets_df), "document_key", "left"
    ).selectExpr(
        "* EXCEPT (targets, sub_targets, sub_offers)",
        "coalesce(concat(targets, sub_targets), targets) AS targets",
    )
    documents = materialize(documents, "documents", batch.work_folder)
    documents = replace(batch.documents, rows=documents)
    return replace(
        batch, subs=subs, spans={**batch.spans, **key_ranges}, documents=documents
    )


def merge_sub_shipments(batch: Batch, plan: Plan) -> Changes:
    """Insert each new sub-shipment as a single-member set under its shipment, and delete the removed ones."""
    new_df = build_child_rows(
        explode_winning_sets(batch, plan),
        plan.table,
        records.SUB_SHIPMENT,
        sub_shipment_key="sub_shipment_key",
        shipment_key="shipment_key",
        position="level",
    )
    return Changes(new_df, batch.subs.rows.where("state = 'removed'"))


def remove_orphans(run: Run, plans: Sequence[Plan], work_folder: str) -> None:
    """Cascade a run's sub-shipment deletes to the child tables whose plans have not already handled them."""
    handled_tables = {plan.table for plan in plans if plan.after is Step.SUBS}
    child_tables = [
        table
        for table in tables.FACTS
        if "sub_shipment_key" in table.parents and table not in handled_tables
    ]
    child_tables = list(filter(run.before.has, child_tables))
    if tables.SUB_SHIPMENTS not in handled_tables or not child_tables:
        return
    removed, key_ranges = _materialize_with_key_ranges(
        run, run.removed(tables.SUB_SHIPMENTS), "sub_shipment_key", work_folder
    )

    def remove_children(table: tables.Table) -> None:
        run.apply(
            table,
            Changes(
                removed=run.before.versions(
                    table, removed.few(removed.rows), key_ranges
                )
            ),
        )

    run_concurrently(
        run.warehouse.spark,
        [partial(remove_children, table) for table in child_tables if removed.count],
    )


SUB_SHIPMENTS = Plan(
    tables.SUB_SHIPMENTS,
    Step.SUBS,
    merge_sub_shipments,
    parts=("sub_shipments",),
    sets=SetReplacementRule(records.SUB_SHIPMENT, to_subs="sub_shipments"),
)
