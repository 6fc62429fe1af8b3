"""Test that the final warehouse state is the same regardless of how files are batched, ordered or reloaded."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from quayhouse.model import records, tables
from quayhouse.model.sequences import key_owner, referenced_table
from quayhouse.operators import joins, numbering
from quayhouse.plans import accounting, operations, staging, sub_shipments
from quayhouse.plans.batch import Plan, Step
from quayhouse.plans.file_counts import TRACKED_TABLES, table_counts_by_file
from quayhouse.plans.load import ALL_PLANS, load
from quayhouse.quality.integrity import audit
from quayhouse.session import run_concurrently
from quayhouse.sources.inbox import open_inbox, repartition_files
from quayhouse.warehouse import store, views
from quayhouse.warehouse.setup import (
    compact,
    create_empty_warehouse,
    list_unreferenced_folders,
    create_working_copy,
)
from tests.brute_force import facts as plain_facts
from tests.compare import assert_rows_equal
from tests.documents import (
    collection_xml,
    embedded_shipment_xml,
    create_inbox_df,
    invoice,
    shipment,
)

COMPARED_TABLES = (
    *tables.STAR_TABLES,
    tables.QUARANTINED_FILES,
    tables.QUARANTINED_VALUES,
    tables.QUARANTINED_CHARGE_LINES,
)

# Natural keys of the tables referenced by foreign keys. Migrated rows without one fall back to their surrogate key.
NATURAL_KEYS = {
    table: table.unique
    for table in (
        tables.CODES,
        tables.ORGANIZATIONS,
        tables.JOBS,
        tables.INVOICES,
        tables.SHIPMENTS,
    )
}
NATURAL_KEYS |= dict.fromkeys(
    [tables.SUB_SHIPMENTS, tables.POSTING_JOURNALS], ("folder", "file_name", "position")
)

NEVER_REPLACED_TABLES = (
    tables.FILE_LOG,
    tables.INVOICES,
    tables.SHIPMENTS,
    tables.MESSAGE_NUMBERS,
    tables.POSTING_JOURNALS,
    tables.SHIPMENT_ORGANIZATIONS,
)


def collect_all_rows(snapshot):
    def collect_table(table):
        return [
            row.asDict()
            for row in snapshot.read(table)
            .drop("updated_at", "loaded_at", "set_by")
            .collect()
        ]

    return dict(
        zip(
            COMPARED_TABLES,
            run_concurrently(
                snapshot.spark,
                [partial(collect_table, table) for table in COMPARED_TABLES],
            ),
        )
    )


def without_surrogate_keys(snapshot):
    """Return each table's rows with surrogate primary keys dropped and foreign keys resolved to natural keys."""
    rows_by_table = collect_all_rows(snapshot)
    natural_keys = {
        table: {
            row[table.key[0]]: tuple(row[column] for column in columns)
            for row in rows_by_table[table]
            if row[columns[0]]
        }
        for table, columns in NATURAL_KEYS.items()
    }

    def resolve_key(table, column, value):
        is_surrogate = referenced_table(table, column) not in (None, tables.CALENDAR)
        return (
            natural_keys[key_owner(column)].get(value, value) if is_surrogate else value
        )

    return {
        table: [
            tuple(
                resolve_key(table, *cell)
                for cell in row.items()
                if not (cell[0].endswith("_key") and cell[0] in table.key)
            )
            for row in rows
        ]
        for table, rows in rows_by_table.items()
    }


def assert_same_business_content(snapshot, expected):
    for table, rows in without_surrogate_keys(snapshot).items():
        try:
            assert_rows_equal(rows, expected[table])
        except AssertionError as error:
            raise AssertionError(f"{table.name}: {error}") from None


@pytest.fixture(scope="module")
def files(spark, hostile):
    return open_inbox(spark, hostile.location).rows


@pytest.fixture(scope="module")
def at_once(spark, hostile, files):
    return load(create_working_copy(spark, hostile.location), files)


@pytest.fixture(scope="module")
def expected(at_once):
    rows_by_table = without_surrogate_keys(at_once.after)
    assert all(
        rows for table, rows in rows_by_table.items() if table is not tables.CALENDAR
    )
    return rows_by_table


def test_load_is_idempotent(at_once, files):
    rerun = load(at_once.warehouse, files)
    before = collect_all_rows(at_once.after)
    for table, rows in collect_all_rows(rerun.after).items():
        assert_rows_equal(
            [row.values() for row in rows], [row.values() for row in before[table]]
        )
    assert (
        rerun.written(tables.FILE_LOG).isEmpty()
        and rerun.written(tables.REGISTRATIONS).isEmpty()
    )


@pytest.mark.parametrize(
    "batch_of_file",
    [
        "CASE WHEN folder < '20250714' THEN 0 WHEN folder < '20250731' THEN 1 ELSE 2 END",
        "CASE WHEN folder < '20250714' THEN 2 WHEN folder < '20250731' THEN 1 ELSE 0 END",
        "pmod(hash(folder, file_name), 3)",
    ],
    ids=["in order", "newest first", "shuffled"],
)
def test_batches_in_any_order_match_single_load(
    spark, hostile, files, at_once, expected, monkeypatch, batch_of_file
):
    if "hash" in batch_of_file:
        monkeypatch.setattr(store, "SMALL_TABLE_BYTES", 0)
    warehouse = create_working_copy(spark, hostile.location)
    runs = [
        load(warehouse, files.where(f"{batch_of_file} = {batch}")) for batch in range(3)
    ]
    assert_same_business_content(warehouse.snapshot(), expected)
    if batch_of_file.endswith("ELSE 2 END"):
        counts = [row for run in runs for row in table_counts_by_file(run).collect()]
        assert_rows_equal(table_counts_by_file(at_once), counts)


def test_large_batch_plans_produce_same_results(
    spark, hostile, files, expected, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(numbering, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(staging, "BYTES_PER_TASK", 50_000)
    monkeypatch.setattr(store, "SMALL_TABLE_BYTES", 0)
    warehouse = create_working_copy(spark, hostile.location)
    for file_filter in ("file_name >= 'C'", "file_name < 'C'"):
        load(warehouse, repartition_files(files.where(file_filter)))
    assert_same_business_content(compact(warehouse), expected)


def test_later_load_reuses_keys_reserved_by_single_table_load(
    spark, hostile, files, expected
):
    warehouse = create_working_copy(spark, hostile.location)
    load(warehouse, files, [operations.NOTES])
    snapshot = load(
        warehouse, files, [plan for plan in ALL_PLANS if plan is not operations.NOTES]
    ).after
    assert_same_business_content(snapshot, expected)
    assert snapshot.read(tables.RESERVED_KEYS).where("sequence != 'document'").isEmpty()


def test_load_violates_no_constraints_except_date_foreign_keys(spark, files):
    violations = audit(load(create_empty_warehouse(spark), files).after).collect()
    assert violations and all(
        row.rule == "foreign_key" and row.column_name.endswith("date_key")
        for row in violations
    )


def test_later_invoices_update_sub_shipment_dates(at_once, hostile):
    snapshot = at_once.after
    dates_df = views.join_sub_shipments(
        snapshot, views.under(snapshot, tables.EVENT_DATES, "sub_shipment_key")
    )
    columns = "shipment_ref sub_position doc_source position type_code date_key time_text".split()
    assert_rows_equal(dates_df.select(columns), plain_facts.sub_shipment_dates(hostile))


def test_update_uses_last_sub_shipment_with_duplicate_waybill(spark):
    def make_sub_shipment(vessel):
        return "<WayBillNumber>W</WayBillNumber>" + collection_xml(
            "TransportLeg", f"<VesselName>{vessel}</VesselName>"
        )

    contents = {
        "20250701/CSL1.xml": shipment(
            "S1", collection_xml("SubShipment", make_sub_shipment("planned"))
        ),
        "20250702/AR_1.xml": invoice(
            "N1",
            embedded_shipment_xml(
                "S1",
                collection_xml(
                    "SubShipment",
                    make_sub_shipment("first"),
                    make_sub_shipment("second"),
                ),
            ),
        ),
    }
    plans = [sub_shipments.SUB_SHIPMENTS, operations.TRANSPORT_LEGS]
    legs_df = load(
        create_empty_warehouse(spark), create_inbox_df(spark, contents), plans
    ).after.read(tables.TRANSPORT_LEGS)
    assert_rows_equal(
        legs_df.select("doc_source", "vessel_name"),
        [("CSL", "planned"), ("AR", "second")],
    )


def test_per_file_counts_reconcile_with_inserted_rows(at_once, hostile):
    counts = table_counts_by_file(at_once).collect()
    before = collect_all_rows(at_once.before)
    after = collect_all_rows(at_once.after)
    assert Counter((row.folder, row.file_name) for row in counts) == dict.fromkeys(
        (file.place for file in hostile.files), 18
    )
    assert min(min(row.added, row.updated) for row in counts) == 0
    for table in TRACKED_TABLES:
        new_keys = {row[table.key[0]] for row in after[table]} - {
            row[table.key[0]] for row in before[table]
        }
        added_count = sum(row.added for row in counts if row.table_name == table.name)
        # Rows replaced by a later file still count as added.
        assert (
            added_count == len(new_keys)
            if table in NEVER_REPLACED_TABLES
            else added_count >= len(new_keys)
        ), table.name
    assert sum(
        row.added + row.updated for row in counts if row.table_name == "fact_invoices"
    ) == len(hostile.documents("AR"))


@pytest.mark.parametrize(
    "plans",
    [
        [],
        [operations.TRANSPORT_LEGS, operations.EVENT_DATES],
        [accounting.INVOICE_CHARGE_LINES],
    ],
    ids=["no children", "legs and dates", "charges of invoices"],
)
def test_partial_load_cascades_sub_shipment_deletes(spark, plans):
    child_tables = [
        table for table in tables.FACTS if "sub_shipment_key" in table.parents
    ]
    run = create_empty_warehouse(spark).begin()
    ids_df = spark.range(1, 3, numPartitions=1)
    run.overwrite(
        tables.SHIPMENTS,
        ids_df.selectExpr("id AS shipment_key", "concat('S', id) AS shipment_ref"),
    )
    run.overwrite(
        tables.SUB_SHIPMENTS,
        ids_df.selectExpr("id AS sub_shipment_key", "id AS shipment_key"),
    )
    for table in child_tables:
        run.overwrite(
            table, ids_df.selectExpr(f"id AS {table.key[0]}", "id AS sub_shipment_key")
        )
    run.commit()
    files_df = create_inbox_df(
        spark, {"20250701/CSL1.xml": shipment("S1", collection_xml("SubShipment", ""))}
    )
    snapshot = load(
        run.warehouse, files_df, [sub_shipments.SUB_SHIPMENTS, *plans]
    ).after
    assert_rows_equal(
        joins.union_all(
            snapshot.read(table).select("sub_shipment_key") for table in child_tables
        ),
        [(2,)] * 8,
    )


def test_table_failure_rolls_back_entire_load(spark, files):
    def build_failing_df(batch, plan):
        return batch.files.rows.select(
            F.raise_error(F.lit("lost the disk")).cast("bigint").alias("job_key")
        )

    warehouse = create_empty_warehouse(spark)
    with pytest.raises(Exception, match="lost the disk"):
        load(
            warehouse,
            files,
            [operations.NOTES, Plan(tables.JOBS, Step.FILES, build_failing_df)],
        )
    assert warehouse.snapshot().folders == {} and not list_unreferenced_folders(
        warehouse
    )


def test_corrected_file_clears_quarantine_and_replaces_rows(spark):
    def make_invoice(total, *messages):
        return invoice(
            "N1",
            f"<LocalTotal>{total}</LocalTotal>{collection_xml('MessageNumber', *messages)}",
        )

    warehouse = create_empty_warehouse(spark)
    # The first shipment file is intentionally truncated.
    load(
        warehouse,
        create_inbox_df(
            spark,
            {
                "20250701/AR_1.xml": make_invoice("12,50", "a"),
                "20250701/CSL1.xml": "<Universal",
            },
        ),
    )
    corrected_files = {
        "20250701/AR_1.xml": make_invoice("12.50", "b", "a"),
        "20250701/CSL1.xml": shipment("S1"),
    }
    rows = collect_all_rows(
        load(warehouse, create_inbox_df(spark, corrected_files)).after
    )
    assert not rows[tables.QUARANTINED_FILES] and not rows[tables.QUARANTINED_VALUES]
    assert [float(row["local_total"]) for row in rows[tables.INVOICES]] == [12.5]
    assert sorted(row["message_value"] for row in rows[tables.MESSAGE_NUMBERS]) == [
        "a",
        "b",
    ]


def build_populated_xml(*record_schemas):
    """Build XML with a parseable value at every element path in the given record schemas."""
    tree = {}
    for field in (field for schema in record_schemas for field in schema):
        is_temporal = field.name.endswith(("date_key", "_time", "time_text"))
        for path in (
            path for path in field.paths if "@" not in path and path != "_text"
        ):
            node = tree
            for name in path.split("/"):
                node = node.setdefault(name, {})
            node.setdefault(
                "",
                (
                    "2025-07-09T10:00:00"
                    if is_temporal
                    else "true" if field.data_type.typeName() == "boolean" else "1"
                ),
            )

    def to_xml(node):
        return node.get("", "") + "".join(
            f"<{name}>{to_xml(child)}</{name}>" for name, child in node.items() if name
        )

    return to_xml(tree)


def test_complete_documents_populate_every_declared_column(spark):
    costing = f"<JobCosting>{build_populated_xml(records.JOB_COSTING)}{collection_xml('ChargeLine', build_populated_xml(records.CHARGE_LINE))}</JobCosting>"
    collection_schemas = {
        "Date": records.EVENT_DATE,
        "TransportLeg": records.TRANSPORT_LEG,
        "Milestone": records.MILESTONE,
        "Exception": records.EXCEPTION,
        "AdditionalReference": records.ADDITIONAL_REFERENCE,
        "PackingLine": records.PACKING_LINE,
        "Container": records.CONTAINER,
    }
    address = build_populated_xml(
        records.PARTY,
        records.ADDRESS,
        records.LOCATION,
        records.SCREENING,
        records.GOVERNMENT_NUMBER,
    )
    children = costing + "".join(
        collection_xml(name, build_populated_xml(schema))
        for name, schema in collection_schemas.items()
    )
    registrations = collection_xml(
        "RegistrationNumber", build_populated_xml(records.REGISTRATION)
    )
    children += f"<OrganizationAddress>{address}{registrations}</OrganizationAddress>"
    children += f'<NoteCollection Content="All"><Note>{build_populated_xml(records.NOTE)}</Note></NoteCollection>'
    children += '<MessageNumberCollection><MessageNumber Type="T">1</MessageNumber></MessageNumberCollection>'
    sources = collection_xml(
        "DataSource",
        "<Type>ForwardingConsol</Type><Key>C1</Key>",
        "<Type>ForwardingShipment</Type><Key>S1</Key>",
    )
    branch_and_roles = "<EventBranch><Code>1</Code></EventBranch>" + collection_xml(
        "RecipientRole", "<Code>R</Code>"
    )
    context = f"<DataContext>{build_populated_xml(records.CONTEXT)}{sources}{branch_and_roles}</DataContext>"
    shipment_body = (
        context
        + build_populated_xml(records.SHIPMENT)
        + children
        + collection_xml(
            "SubShipment", build_populated_xml(records.SUB_SHIPMENT) + children
        )
    )
    journal = build_populated_xml(records.POSTING_JOURNAL) + collection_xml(
        "PostingJournalDetail", build_populated_xml(records.POSTING_DETAIL)
    )
    header = (
        context
        + build_populated_xml(records.INVOICE)
        + f"<BranchAddress>{address}</BranchAddress>"
        + collection_xml("PostingJournal", journal)
    )
    contents = {
        "20250709/AR_1_A_20250709100000.xml": invoice(
            "N1", header + children + embedded_shipment_xml("S1", shipment_body)
        ),
        "20250709/CSL1.xml": f"<UniversalShipment><Shipment>{shipment_body}</Shipment></UniversalShipment>",
    }
    rows = collect_all_rows(
        load(create_empty_warehouse(spark), create_inbox_df(spark, contents)).after
    )
    loaded_tables = [
        table for table in tables.STAR_TABLES if table is not tables.CALENDAR
    ]
    assert [
        (t.name, column)
        for t in loaded_tables
        for column in rows[t][0]
        if all(row[column] is None for row in rows[t])
    ] == []
