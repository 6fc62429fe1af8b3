"""The first step of a load: parse the files once and stage them as Parquet, so each plan reads only its columns."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayhouse.functions.freight import CONSOL_JOB
from quayhouse.model import layout, tables
from quayhouse.model.codes import CODE_DIMENSIONS
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.joins import join_null_safe
from quayhouse.operators.merges import Changes
from quayhouse.operators.pruning import ColumnRanges
from quayhouse.plans import keys, sets
from quayhouse.plans.batch import Batch, Plan, Step
from quayhouse.quality.declarations import DeclaredValues, get_declarations
from quayhouse.quality.value_rules import suspect_values_sql
from quayhouse.scratch import (
    CountedFrame,
    CountedBatch,
    materialize_with_count,
    new_scratch_path,
    write_with_metrics,
)
from quayhouse.sources.documents import classify_files
from quayhouse.sources.xml_reader import Shape
from quayhouse.warehouse.store import Run, Snapshot

# Target minimum of XML bytes per task, so that a small load writes few files per table.
BYTES_PER_TASK = 11 << 20

_PATH = "concat(folder, '/', file_name)"

# All rows of a load share one timestamp, so `updated_at` distinguishes separate deliveries of the same document.
_STAGED_ROW = (*LOAD_ORDER, "updated_at")

_JOB_NUMBERS = r"transform(filter(tokens, it -> endswith(it, '\tjob') AND {}), it -> split_part(it, '\t', 2))"

# Each pruning column, with SQL for the array of its values in a file. Each identifier series gets its own range.
_PRUNING_COLUMNS = (
    ("folder", "array(folder)"),
    ("invoice_number", "array(invoice_number)"),
    *(
        ("file_name", f"array(if(family = '{family}', file_name, NULL))")
        for family in layout.ROOTS
    ),
    *(
        (
            "shipment_ref",
            f"array(if(shipment_job IS {negation} NULL, shipment_ref, NULL))",
        )
        for negation in ("", "NOT")
    ),
    *(
        (
            "job_number",
            _JOB_NUMBERS.format(f"{negation} startswith(it, '{CONSOL_JOB}')"),
        )
        for negation in ("", "NOT")
    ),
)

_MEASURES = {
    **{
        f"{agg}_{i}": f"{agg}(array_{agg}({expr}))"
        for i, (_, expr) in enumerate(_PRUNING_COLUMNS)
        for agg in ("min", "max")
    },
    "files": "count(1)",
    "bytes": "coalesce(sum(content_bytes), 0)",
    "documents": "count_if(reason IS NULL)",
    "mentions": f"coalesce(sum(if(reason IS NULL, size(tokens) + {len(keys.DOCUMENT_ENTITIES)}, 0)), 0)",
    "first_path": f"min(if(reason IS NULL, {_PATH}, NULL))",
    "last_path": f"max(if(reason IS NULL, {_PATH}, NULL))",
}


def _get_required_parts(plans: Sequence[Plan]) -> dict[str, Shape]:
    """Return the document parts that the plans read, plus those that reference the plans' entities."""
    entities = keys.get_plan_entities(plans)
    names = {name for plan in plans for name in plan.parts}
    names |= {
        part
        for entity, part in (("organization", "parties"), ("job", "jobs"))
        if entity in entities
    }
    if any(plan.after is Step.SUBS for plan in plans):
        names.add("subs")
    if entities & CODE_DIMENSIONS.keys():
        names |= {"context", "mentions"}
    declared_parts = layout.PARTS | {"mentions": layout.mentions(entities)}
    return {name: part for name, part in declared_parts.items() if name in names}


def _with_summaries(parsed: DataFrame, plans: Sequence[Plan]) -> DataFrame:
    """Add the two narrow columns that later steps use: `tokens` (entity references) and `offers` (candidate sets)."""
    tokens_sql = keys.referenced_tokens_sql(keys.get_plan_entities(plans))
    return parsed.withColumns(
        {"tokens": F.expr(tokens_sql), "offers": F.expr(sets.candidate_sets_sql(plans))}
    )


def find_later_versions(
    incoming: CountedFrame, stored: Snapshot, first_folder: str
) -> DataFrame:
    """Find the stored documents that follow, in load order, an incoming document of the same invoice or shipment.

    Replaying them after the late-arriving document gives the same result as loading everything in order.
    Each keeps only the business key it matched on: an invoice that is replayed for its embedded
    shipment must not overwrite a newer version of itself.
    """

    def unpivot_parents(documents_df: DataFrame) -> DataFrame:
        parents_sql = "stack(2, true, invoice_number, false, shipment_ref) AS (is_invoice, parent)"
        return documents_df.selectExpr("*", parents_sql).where("parent IS NOT NULL")

    earliest_df = (
        unpivot_parents(incoming.rows)
        .groupBy("parent", "is_invoice")
        .agg(F.expr(f"min({_PATH}) AS first_path"))
    )
    loaded_df = unpivot_parents(
        stored.read(tables.DOCUMENTS, within={"folder": [(first_folder, "99999999")]})
    )
    return (
        join_null_safe(
            loaded_df,
            incoming.few(earliest_df),
            ["parent", "is_invoice"],
            "left_semi",
            f"{_PATH} > first_path",
        )
        .join(
            incoming.few(incoming.rows.select(*LOAD_ORDER)),
            list(LOAD_ORDER),
            "left_anti",
        )
        .groupBy(*_STAGED_ROW)
        .agg(
            F.expr("max(if(is_invoice, parent, NULL)) AS invoice_number"),
            F.expr("max(if(is_invoice, NULL, parent)) AS shipment_ref"),
        )
    )


def _read_staged(
    spark: SparkSession, schema: StructType, xml_bytes: int, *folders: str
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .parquet(*folders)
        .coalesce(max(xml_bytes // BYTES_PER_TASK, 1))
    )


def _build_pruning_ranges(*metrics: Mapping) -> ColumnRanges:
    ranges = {column: [] for column, _ in _PRUNING_COLUMNS}
    for i, (column, _) in enumerate(_PRUNING_COLUMNS):
        ranges[column] += [
            (stats[f"min_{i}"], stats[f"max_{i}"])
            for stats in metrics
            if stats[f"min_{i}"] is not None
        ]
    return ranges


def _with_later_versions(batch: Batch, batch_folder: str, own: Mapping) -> Batch:
    """Extend a batch with the later versions of its documents, read from the rows staged by earlier loads."""
    spark = batch.stored.spark
    first_folder = own["first_path"].partition("/")[0]
    later = materialize_with_count(
        find_later_versions(batch.parsed, batch.stored, first_folder),
        "later",
        batch.work_folder,
    )
    if not later.count:
        return batch
    replay_df = (
        batch.stored.versions(tables.STAGED_FILES)
        .where(F.col("folder") >= first_folder)
        .drop(
            "invoice_number",
            "shipment_ref",
            *(layout.PARTS.keys() - _get_required_parts(batch.plans).keys()),
        )
        .join(later.few(later.rows), list(_STAGED_ROW))
    )
    folder = new_scratch_path(spark, "parsed", batch.work_folder)
    count = batch.parsed.count + later.count
    metrics = write_with_metrics(
        _with_summaries(replay_df, batch.plans), folder, **_MEASURES
    )
    xml_bytes = own["bytes"] + metrics["bytes"]
    combined_df = _read_staged(
        spark, batch.parsed.rows.schema, xml_bytes, batch_folder, folder
    ).where("reason IS NULL")
    mention_count = batch.mention_count + metrics["mentions"]
    return replace(
        batch,
        parsed=CountedBatch(combined_df, count),
        mention_count=mention_count,
        spans=_build_pruning_ranges(own, metrics),
    )


def stage(
    run: Run,
    files: DataFrame,
    plans: Sequence[Plan],
    work_folder: str,
    own_parts: Mapping[str, Shape] | None = None,
) -> Batch:
    """Parse and stage `files` for the given plans, and record the load metrics in the run's notes.

    A load of all tables persists the parsed files in the warehouse. `own_parts` overrides the declared parts
    of the same names; such a load bypasses load order tracking and accepts files from any folder.
    """
    spark = run.warehouse.spark
    parts = _get_required_parts(plans) | dict(own_parts or {})
    should_validate = any(plan.table is tables.QUARANTINED_VALUES for plan in plans)
    validation_parts = (
        {"unusual_values": DeclaredValues(get_declarations(run.before))}
        if should_validate
        else {}
    )
    hashed_df = files.selectExpr(
        *LOAD_ORDER,
        "content",
        "xxhash64(content) AS content_hash",
        "bigint(octet_length(content)) AS content_bytes",
    )
    parsed_df = _with_summaries(
        classify_files(hashed_df, parts | validation_parts, any_folder=bool(own_parts)),
        plans,
    )
    parsed_df = parsed_df.withColumns(
        {
            name: F.expr(suspect_values_sql(name, shape.types))
            for name, shape in validation_parts.items()
        }
    )
    if should_validate and parts.keys() == layout.PARTS.keys():
        folder = run.folder_of(tables.STAGED_FILES)
        metrics = run.apply(tables.STAGED_FILES, Changes(parsed_df), **_MEASURES)
    else:
        folder = new_scratch_path(spark, "parsed", work_folder)
        metrics = write_with_metrics(parsed_df, folder, **_MEASURES)
    run.notes["last_run"] = {
        "files": metrics["files"],
        "documents": metrics["documents"],
    }

    incoming = CountedBatch(
        _read_staged(spark, parsed_df.schema, metrics["bytes"], folder),
        metrics["files"],
    )
    documents = CountedBatch(
        incoming.rows.where("reason IS NULL"), metrics["documents"]
    )
    batch = Batch(
        run,
        tuple(plans),
        work_folder,
        incoming,
        documents,
        metrics["mentions"],
        _build_pruning_ranges(metrics),
    )
    if own_parts or not documents.count:
        return batch
    watermark = run.before.notes.get("last_loaded", "")
    run.notes["last_loaded"] = max(watermark, metrics["last_path"])
    is_late = metrics["first_path"] < watermark and run.before.has(tables.STAGED_FILES)
    return _with_later_versions(batch, folder, metrics) if is_late else batch
