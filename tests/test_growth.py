"""Test that load cost scales with the batch, regardless of document or history size. All documents are synthetic."""

import random

from quayhouse.model import sequences, tables
from quayhouse.operators import joins
from quayhouse.operators.pruning import (
    MAX_SPANS,
    buckets_to_ranges,
    key_buckets_sql,
    apply_bloom_filter,
)
from quayhouse.plans import headers, intake, keys, operations
from quayhouse.plans.load import load
from quayhouse.warehouse import store
from quayhouse.warehouse.setup import create_empty_warehouse
from tests.documents import collection_xml, create_inbox_df, invoice

PLANS = [headers.INVOICES, operations.NOTES, intake.DOCUMENTS]


def make_invoice_with_notes(number, *texts):
    return invoice(
        number,
        collection_xml("Note", *(f"<NoteText>{text}</NoteText>" for text in texts)),
    )


def create_populated_warehouse(spark, num_invoices):
    """Create a warehouse with `num_invoices` invoices, each with one note."""
    run = create_empty_warehouse(spark).begin()
    ids_df = spark.range(1, num_invoices + 1, numPartitions=4)
    run.overwrite(
        tables.INVOICES,
        ids_df.selectExpr(
            "id AS invoice_key", "format_string('N%08d', id) AS invoice_number"
        ),
    )
    run.overwrite(
        tables.NOTES,
        ids_df.selectExpr("id AS note_key", "id AS invoice_key", "'AR' AS doc_source"),
    )
    run.notes["highest_keys"] = keys.highest_keys(run.after)
    run.commit()
    return run.warehouse


def test_large_document_keys_are_unique_and_stable_across_reloads(spark, monkeypatch):
    monkeypatch.setattr(sequences, "ELEMENTS_PER_KEY", 16)
    contents = {
        "20250701/AR_1.xml": make_invoice_with_notes(
            "N1", "x" * (65 << 20), *range(40)
        ),
        "20250701/AR_2.xml": make_invoice_with_notes("N2", *range(40)),
    }
    warehouse = create_empty_warehouse(spark)
    files_df = create_inbox_df(spark, contents)

    def load_notes():
        notes_df = load(warehouse, files_df, PLANS[1:]).after.read(tables.NOTES)
        return sorted(
            notes_df.selectExpr(
                "note_key", "file_name", "position", "octet_length(note_text)"
            ).collect()
        )

    initial_rows = load_notes()
    assert (
        len({row.note_key for row in initial_rows}) == 81
        and initial_rows[0][3] == 65 << 20
    )
    assert [row[1:3] for row in initial_rows] == sorted(
        row[1:3] for row in initial_rows
    ) and load_notes() == initial_rows


def test_incremental_load_scan_stays_bounded_as_history_grows(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(store, "SMALL_TABLE_BYTES", 0)
    original_narrowed = store.Snapshot._narrowed
    scans = []

    def spy_narrowed(snapshot, table, df, among, within):
        if table in (tables.INVOICES, tables.NOTES):
            scans.append(
                original_narrowed(snapshot, table, df, None, within).select(*table.key)
            )
        return original_narrowed(snapshot, table, df, among, within)

    def count_scanned_rows(scan_df):
        scan_df.collect()
        return (
            scan_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    monkeypatch.setattr(store.Snapshot, "_narrowed", spy_narrowed)
    for size in (100_000, 1_000_000):
        scans.clear()
        batch = {
            f"20250701/AR_{number}.xml": make_invoice_with_notes(f"N{number:08}", "new")
            for number in range(size - 2, size + 5)
        }
        run = load(
            create_populated_warehouse(spark, size),
            create_inbox_df(spark, batch),
            PLANS,
        )
        assert len(scans) == 2 and sum(map(count_scanned_rows, scans)) <= 40_000
        assert sorted(row.note_key for row in run.removed(tables.NOTES).collect()) == [
            size - 2,
            size - 1,
            size,
        ]


def test_shuffled_existing_key_count_scales_with_batch_size(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(store, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    original_assign_keys = keys.assign_keys
    shuffled_counts = []

    def spy_assign_keys(references_df, existing_keys_df, *args):
        shuffled_counts.append(existing_keys_df.count())
        return original_assign_keys(references_df, existing_keys_df, *args)

    monkeypatch.setattr(keys, "assign_keys", spy_assign_keys)
    batch = {
        f"20250701/AR_{number}.xml": invoice(f"N{number:08}")
        for number in range(1, 200_002, 1000)
    }
    written_rows = (
        load(
            create_populated_warehouse(spark, 200_000),
            create_inbox_df(spark, batch),
            PLANS[:1],
        )
        .written(tables.INVOICES)
        .collect()
    )
    assert len(written_rows) == 201 and all(
        row.invoice_key == int(row.invoice_number[1:]) for row in written_rows
    )
    assert 200 <= shuffled_counts[0] < 300


def test_bloom_filter_near_capacity_has_no_false_negatives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(2_000_000), spark.range(0, 2_000_000, 7), "id", 300_000
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 7 = 0)", "count_if(id % 7 != 0)"
    ).first()
    assert true_positives == 285_715 and false_positives < 30_000


def test_key_ranges_cover_all_keys_within_max_spans(spark):
    key_values = [-7, 10**13, *random.Random(1).sample(range(10**12), 40)]
    buckets_df = spark.createDataFrame(
        zip([*key_values, None]), "key BIGINT"
    ).selectExpr(key_buckets_sql("key", 10**12))
    ranges = buckets_to_ranges(buckets_df.first()[0], 10**12)
    assert len(ranges) == MAX_SPANS and all(
        any(low <= key <= high for low, high in ranges) for key in key_values
    )


def test_large_batch_is_not_broadcast_despite_small_file_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    original_write = store.Run._write
    executed_plans = {}

    def spy_write(run, table, df, **metrics):
        executed_plans[table] = df._jdf.queryExecution().executedPlan().toString()
        return original_write(run, table, df, **metrics)

    monkeypatch.setattr(store.Run, "_write", spy_write)
    batch = {
        f"20250701/AR_{number}.xml": make_invoice_with_notes(f"N{number:08}", "new")
        for number in range(8, 13)
    }
    assert (
        load(
            create_populated_warehouse(spark, 10), create_inbox_df(spark, batch), PLANS
        )
        .after.read(tables.NOTES)
        .count()
        == 12
    )
    assert not any("BroadcastExchange" in executed_plans[plan.table] for plan in PLANS)


def test_large_change_set_is_not_broadcast_on_read(spark, monkeypatch):
    batch_df = create_inbox_df(spark, {"20250701/AR_1.xml": invoice("N00000001")})
    snapshot = load(create_populated_warehouse(spark, 10), batch_df, PLANS[:1]).after
    monkeypatch.setattr(store, "SMALL_TABLE_BYTES", 0)
    df = snapshot.read(tables.INVOICES)
    assert (
        len(df.collect()) == 10
        and "BroadcastExchange"
        not in df._jdf.queryExecution().executedPlan().toString()
    )
