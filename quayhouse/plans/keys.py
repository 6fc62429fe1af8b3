"""Surrogate key steps: assign a key to every member a batch references, then attach the keys to the documents.

The fact tables have about 150 foreign keys. To avoid one join per key, each document lists the distinct
members it references as tokens. The tokens are resolved in a single join and attached to the document as
small maps, so each foreign key becomes a map lookup.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayhouse.functions import freight
from quayhouse.functions.values import one_of
from quayhouse.model import codes, records, tables
from quayhouse.model.fields import BIGINT, Record
from quayhouse.model.sequences import (
    SEQUENCES,
    document_key_from_row_key,
    document_keys_needed,
    referenced_table,
    sequence_name_sql,
    token,
    token_code,
    token_entity,
)
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.joins import is_broadcastable, join_skewed, shuffled, union_all
from quayhouse.operators.merges import Changes
from quayhouse.operators.numbering import fits_one_task, number_rows
from quayhouse.operators.pruning import (
    ColumnRanges,
    buckets_to_ranges,
    key_buckets_sql,
    apply_bloom_filter,
)
from quayhouse.plans import sets
from quayhouse.plans.batch import Batch, Members, Plan, Step
from quayhouse.scratch import CountedBatch, materialize_with_metrics
from quayhouse.warehouse.store import Snapshot

# Entities that occur at most once per document, including the document itself.
DOCUMENT_ENTITIES = ("document", "invoice", "shipment")

# Identifier columns that increase over time, so a batch covers only a narrow range of each.
_NAME_COLUMN_BY_ENTITY = {
    "document": "folder",
    "invoice": "invoice_number",
    "shipment": "shipment_ref",
    "job": "job_number",
}


def get_plan_entities(plans: Iterable[Plan]) -> set[str]:
    return {entity for plan in plans for entity in plan.keyed_entities}


def get_plan_sequences(plans: Iterable[Plan]) -> list[str]:
    in_use = {
        entity if entity in SEQUENCES else "code" for entity in get_plan_entities(plans)
    }
    return [name for name in SEQUENCES if name in in_use]


def referenced_tokens_sql(entities: Collection[str]) -> str:
    """Build SQL for the distinct code, organization and job tokens that a parsed document references."""
    scalar_exprs = ["CAST(NULL AS STRING)"]
    scalar_exprs += [
        token(repr(name), f"context.{path}")
        for name, path in codes.SYSTEMS.items()
        if name in entities
    ]
    element_exprs = {}
    if "job" in entities:
        scalar_exprs.append(
            token("'job'", freight.job_code(repr(freight.SHIPMENT_JOB), "shipment_job"))
        )
        scalar_exprs.append(
            token("'job'", freight.job_code(repr(freight.CONSOL_JOB), "consol_job"))
        )
        element_exprs["jobs"] = token(
            "'job'", freight.job_code("each.Type", "each.Key")
        )
    if "organization" in entities:
        element_exprs["parties"] = token(
            "'organization'", records.PARTY["org_code"].value("each")
        )
    if any(name in entities for name in codes.CODE_DIMENSIONS):
        element_exprs["mentions"] = token(
            codes.mentioned_dimension("each"), "each.Code"
        )
    array_exprs = [
        f"array({', '.join(scalar_exprs)})",
        *(f"transform({part}, each -> {expr})" for part, expr in element_exprs.items()),
    ]
    return f"array_compact(array_distinct(concat({', '.join(array_exprs)})))"


def extract_member_references(
    documents: DataFrame, entities: Collection[str], tokens: str = "tokens"
) -> DataFrame:
    """Return one row per document and `token`, from the `tokens` array and the document's own entities.

    `width` is the number of keys to allocate for the member.
    """
    document_tokens = ", ".join(
        SEQUENCES[name].token for name in DOCUMENT_ENTITIES if name in entities
    )
    mentions = documents.selectExpr(
        *LOAD_ORDER,
        "element_count",
        f"explode(concat({tokens}, array({document_tokens}))) AS token",
    )
    width_expr = f"if({token_entity('token')} = 'document', {document_keys_needed('element_count')}, 1L) AS width"
    return mentions.where("token IS NOT NULL").selectExpr(
        *LOAD_ORDER, "token", width_expr
    )


def highest_keys(stored: Snapshot) -> dict[str, int]:
    """Return the high-water mark of each key sequence.

    Loads record it in their commit metadata. For imported tables it is computed once, and includes
    foreign key values so that a new invoice cannot inherit the orphaned rows of a missing one.
    """
    if "highest_keys" in stored.notes:
        return stored.notes["highest_keys"]
    existing_tables = [table for table in tables.STAR_TABLES if stored.has(table)]
    sequence_by_table = {sequence.table: name for name, sequence in SEQUENCES.items()}
    sequence_by_column = {
        field.name: sequence_by_table.get(referenced_table(table, field.name) or table)
        for table in existing_tables
        for field in table.fields
        if field.data_type == BIGINT
    }
    if not sequence_by_column:
        return dict.fromkeys(SEQUENCES, 0)
    key_exprs = {name: ["0L", "0L"] for name in SEQUENCES}
    for column, name in sequence_by_column.items():
        key_exprs[name or "document"].append(
            column if name else document_key_from_row_key(column)
        )
    # Key columns mean the same in every table, so one scan covers them all; each file contains only a subset.
    reader = stored.spark.read.schema(
        ", ".join(f"{column} BIGINT" for column in sequence_by_column)
    )
    folders = [
        folder for table in existing_tables for folder in stored.folders[table.name]
    ]
    max_exprs = (
        f"coalesce(max(greatest({', '.join(columns)})), 0) AS {name}"
        for name, columns in key_exprs.items()
    )
    return (
        reader.parquet(*folders, recursiveFileLookup=True)
        .selectExpr(*max_exprs)
        .first()
        .asDict()
    )


def read_issued_keys(
    stored: Snapshot, sequences: Collection[str], spans: ColumnRanges | None = None
) -> DataFrame:
    """Read `token`, `key` and `has_row` for all keyed members, or at least those with identifiers within `spans`.

    Keys are immutable, so duplicate rows are harmless.
    """
    ranges_by_entity = {
        name: {column: spans[column]}
        for name, column in _NAME_COLUMN_BY_ENTITY.items()
        if column in (spans or ())
    }
    stored_keys = [
        stored.versions(sequence.table, within=ranges_by_entity.get(name)).selectExpr(
            f"{sequence.token} AS token", f"{sequence.key} AS key", "true AS has_row"
        )
        for name, sequence in SEQUENCES.items()
        if name in sequences and stored.has(sequence.table)
    ]
    return union_all(
        [
            *stored_keys,
            stored.versions(tables.RESERVED_KEYS).selectExpr(
                "token", "key", "false AS has_row"
            ),
        ]
    )


def assign_keys(
    mentions: DataFrame,
    issued: DataFrame,
    highest: Mapping[str, int],
    at_most: int | None = None,
    work_folder: str | None = None,
) -> DataFrame:
    """Assign surrogate keys, returning one row per referenced token with the columns of `Members`.

    Existing keys are preserved. New members continue their sequence without gaps, ordered by the first
    file that references them, so the keys do not depend on how the rows are partitioned.
    """
    members = (
        union_all(
            [
                mentions.selectExpr(
                    "token", "width", f"struct({', '.join(LOAD_ORDER)}) AS origin"
                ),
                issued,
            ]
        )
        .groupBy("token")
        .agg(
            F.expr("min(origin) AS origin"),
            F.expr("count(origin) AS uses"),
            F.expr("max(key) AS issued"),
            F.expr("max(width) AS width"),
            F.expr("count_if(has_row) > 0 AS has_row"),
        )
        .where("uses > 0")
        .selectExpr(
            "* EXCEPT (origin)",
            "origin.*",
            f"{token_code('token')} AS code",
            f"{token_entity('token')} AS entity",
            f"{sequence_name_sql(token_entity('token'))} AS sequence",
            "issued IS NULL AS is_new",
        )
    )
    partition_by = ["sequence", "is_new"]
    order_by = [*LOAD_ORDER, "token"]
    if fits_one_task(at_most):
        numbered = number_rows(
            members, partition_by, order_by, "place", at_most, work_folder, "width"
        )
    else:
        members, metrics = materialize_with_metrics(
            members, "members", work_folder, new="count_if(is_new)"
        )
        new_members = number_rows(
            members.where("is_new"),
            partition_by,
            order_by,
            "place",
            metrics["new"],
            work_folder,
            "width",
        )
        numbered = union_all([new_members, members.where("NOT is_new")])
    offsets = ", ".join(f"'{name}', {max_key}L" for name, max_key in highest.items())
    key_expr = f"coalesce(issued, map({offsets})[sequence] + place - width + 1) AS key"
    return numbered.selectExpr("* EXCEPT (issued, place)", key_expr)


def read_batch_keys(
    batch: Batch, mentions: DataFrame, sequences: Collection[str]
) -> DataFrame:
    """Read a small superset of the issued keys a batch references, so its shuffle does not grow with table history."""
    issued = read_issued_keys(batch.stored, sequences, batch.spans)
    if all(batch.stored.is_small(SEQUENCES[name].table) for name in sequences):
        return issued
    if is_broadcastable(batch.mention_count):
        return issued.join(
            F.broadcast(mentions.select("token").distinct()), "token", "left_semi"
        )
    return apply_bloom_filter(issued, mentions, "token", batch.mention_count)


def issue_keys(batch: Batch) -> Batch:
    """Add `members` and their surrogate keys to the batch, and advance the run's `highest_keys`."""
    all_highest = batch.run.notes["highest_keys"]
    highest = {name: all_highest[name] for name in get_plan_sequences(batch.plans)}
    mentions = extract_member_references(
        batch.parsed.rows, get_plan_entities(batch.plans)
    )
    issued = read_batch_keys(batch, mentions, highest)
    members, metrics = materialize_with_metrics(
        assign_keys(mentions, issued, highest, batch.mention_count, batch.work_folder),
        "members",
        batch.work_folder,
        **{f"{name}_count": f"count_if(sequence = '{name}')" for name in highest},
        **{
            f"{name}_added": f"coalesce(sum(if(sequence = '{name}' AND is_new, width, 0)), 0)"
            for name in highest
        },
        **{
            f"{name}_known": key_buckets_sql(
                f"if(sequence = '{name}' AND NOT is_new, key, NULL)", max_key
            )
            for name, max_key in highest.items()
        },
    )
    batch.run.notes["highest_keys"] = all_highest | {
        name: max_key + metrics[f"{name}_added"] for name, max_key in highest.items()
    }
    key_ranges = {
        SEQUENCES[name].key: buckets_to_ranges(metrics[f"{name}_known"], max_key)
        for name, max_key in highest.items()
    }
    counts = {name: metrics[f"{name}_count"] for name in highest}
    return replace(
        batch, members=Members(members, counts), spans={**batch.spans, **key_ranges}
    )


def key_documents(batch: Batch) -> Batch:
    """Add `documents` to the batch, each with the keys it references and its winning candidate sets."""
    entities = get_plan_entities(
        plan for plan in batch.plans if plan.after >= Step.DOCUMENTS
    )
    members = batch.members.rows.where(one_of("entity", sorted(entities)))
    resolved = join_skewed(
        extract_member_references(batch.parsed.rows, entities),
        members.selectExpr(
            "token", "uses", "struct(entity, struct(code, key) AS entry) AS member"
        ),
        on="token",
        member_count=sum(batch.members.counts.values()),
        total_uses=batch.mention_count,
    )
    per_document = (
        union_all([resolved, sets.get_latest_candidate_sets(batch.parsed.rows)])
        .groupBy(*LOAD_ORDER)
        .agg(
            F.expr("collect_list(member) AS members"),
            F.expr("collect_list(target) AS targets"),
        )
    )

    def map_entries_sql(entity: str) -> str:
        return f"filter(members, member -> member.entity = '{entity}').entry"

    context = Record(
        field for field in records.CONTEXT_KEYS if field.entity in entities
    )
    map_columns = {
        entity: f"{entity}_keys" for entity in sorted(entities - {*DOCUMENT_ENTITIES})
    }
    parsed = (
        batch.parsed.rows
        if is_broadcastable(batch.mention_count)
        else shuffled(batch.parsed.rows)
    )
    keyed = (
        per_document.join(parsed, list(LOAD_ORDER))
        .selectExpr(
            "*",
            *(
                f"map_from_entries({map_entries_sql(entity)}) AS {name}"
                for entity, name in map_columns.items()
            ),
        )
        .selectExpr(
            *LOAD_ORDER,
            "family",
            *(
                f"get({map_entries_sql(entity)}, 0).key AS {entity}_key"
                for entity in DOCUMENT_ENTITIES
            ),
            *context.columns("context"),
            *(
                name
                for entity, name in map_columns.items()
                if entity not in records.CONTEXT_ONLY_ENTITIES
            ),
            f"filter(offers, offer -> offer.level > {sets.SHIPMENT_LEVEL}) AS sub_offers",
            "targets",
        )
    )
    documents, metrics = materialize_with_metrics(
        keyed,
        "documents",
        batch.work_folder,
        sets="coalesce(sum(size(targets) + size(sub_offers)), 0)",
    )
    return replace(
        batch, documents=CountedBatch(documents, batch.mention_count + metrics["sets"])
    )


def _reserve_keys(batch: Batch, plan: Plan) -> Changes:
    """Reserve new keys for tables this load does not write, and release reservations for the rows it does write."""
    target_tables = {batch_plan.table for batch_plan in batch.plans}
    written_sequences = [
        name for name, sequence in SEQUENCES.items() if sequence.table in target_tables
    ]
    is_written = one_of("sequence", written_sequences) if written_sequences else "false"
    members = CountedBatch(batch.members.rows, sum(batch.members.counts.values()))
    released = batch.stored.versions(
        plan.table, among=members.few(members.rows.where(is_written).select("token"))
    )
    return Changes(members.rows.where(f"is_new AND NOT {is_written}"), released)


def reservation_plans(plans: Collection[Plan], stored: Snapshot) -> list[Plan]:
    """Return the plan that maintains `reserved_keys`, if running `plans` may reserve or release keys."""
    sequence_tables = {SEQUENCES[name].table for name in get_plan_sequences(plans)}
    is_needed = sequence_tables and (
        stored.has(tables.RESERVED_KEYS)
        or sequence_tables - {plan.table for plan in plans}
    )
    return (
        [Plan(tables.RESERVED_KEYS, Step.MEMBERS, _reserve_keys)] if is_needed else []
    )
