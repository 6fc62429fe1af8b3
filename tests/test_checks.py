"""Tests for the constraint audit, unmapped elements and arrival slippage, using synthetic documents."""

from collections import Counter

from quayhouse.model import tables
from quayhouse.profiling.elements import unmapped_elements
from quayhouse.quality.integrity import audit, audit_warehouse
from quayhouse.reports.deliveries import arrival_slippage, exception_resolution
from quayhouse.warehouse.setup import create_empty_warehouse
from tests.brute_force.terms import calendar
from tests.compare import assert_rows_equal
from tests.documents import collection_xml, embedded_shipment_xml, invoice, shipment
from tests.made_up import write_inbox
from tests.test_against_sql import SQL_FILES, run_in_duckdb


def test_audit_matches_individual_checks_and_covers_dimensions(spark, hostile):
    def run_check(check_name):
        return run_in_duckdb(hostile, SQL_FILES[check_name].read_text())

    expected = Counter(
        (table, "one_parent", None) for table, *_ in run_check("check_one_parent")
    )
    expected["fact_sub_shipments", "one_parent", None] = sum(
        s.shipment_key is None for s in hostile.fact_sub_shipments
    )
    for table, _, _, row_count in run_check("check_unique_keys"):
        expected[table, "unique", None] += (
            0 if table == "fact_sub_shipments" else row_count - 1
        )
    for table, column, _, _, orphan_count, _ in run_check("check_references"):
        expected[table, "foreign_key", column] = orphan_count
    natural_keys = [
        (row.org_key, row.address_type, row.reg_value)
        for row in hostile.dim_registrations
    ]
    expected["dim_registrations", "unique", None] = len(natural_keys) - len(
        set(natural_keys)
    )
    for table, column, lookup in [
        ("dim_codes", "country_key", hostile.code),
        ("dim_organizations", "country_key", hostile.code),
        ("dim_organizations", "port_key", hostile.code),
        ("dim_registrations", "org_key", hostile.org),
        ("file_log", "file_date_key", calendar),
    ]:
        keys = [getattr(row, column) for row in getattr(hostile, table)]
        expected[table, "foreign_key", column] = sum(
            key is not None and lookup(key) is None for key in keys
        )
    dim_name_by_key = {row.code_key: row.dim_name for row in hostile.dim_codes}
    for table in {table for table, _, _ in expected}:
        for column, value in (
            cell
            for row in getattr(hostile, table)
            for cell in list(vars(row).items())[1:]
        ):
            if column.endswith("_key") and not column.endswith(
                ("date_key", "org_key", "shipment_key", "invoice_key")
            ):
                is_wrong_dimension = value in dim_name_by_key and not column.endswith(
                    f"{dim_name_by_key[value]}_key"
                )
                expected[table, "foreign_key", column] += is_wrong_dimension
            if column == "doc_source" and table != "fact_transport_legs":
                expected[table, "not_null", column] += value is None
    assert_rows_equal(
        audit_warehouse(spark, hostile.location),
        [(*rule, count) for rule, count in (+expected).items()],
    )


def test_unknown_duplicate_and_too_deeply_nested_elements_are_unmapped(spark, tmp_path):
    nested_xml = collection_xml("SubShipment", "<WayBillNumber>inner</WayBillNumber>")
    contents = {
        "AR_1.xml": invoice(
            "N1",
            "<Ledger>first</Ledger><Ledger>second</Ledger><Colour>red</Colour><Blank/>",
        ),
        "AR_2.xml": invoice("N2", "<Colour>blue</Colour>"),
        "CSL1.xml": shipment(
            "S1",
            collection_xml(
                "SubShipment", f"<WayBillNumber>outer</WayBillNumber>{nested_xml}"
            ),
        ),
    }
    write_inbox(
        tmp_path / "inbox_files.parquet",
        [(name, "20250701", None, text) for name, text in contents.items()],
    )
    assert_rows_equal(
        unmapped_elements(spark, str(tmp_path)),
        [
            ("AR", "UniversalTransaction/TransactionInfo/Ledger", 1, "second"),
            ("AR", "UniversalTransaction/TransactionInfo/Colour", 2, "blue"),
            (
                "CSL",
                f"UniversalShipment/Shipment{'/SubShipmentCollection/SubShipment' * 2}/WayBillNumber",
                1,
                "inner",
            ),
        ],
    )


def test_values_parsed_but_not_stored_are_unmapped(spark, tmp_path):
    costing = f"<JobCosting><TotalCost>{{0}}</TotalCost>{collection_xml('ChargeLine', '<Description>{0}</Description>')}</JobCosting>"
    currency = "<LocalCurrency><Code>EUR</Code><Name>name</Name><Description>Euro</Description></LocalCurrency>"
    content = invoice(
        "N1",
        currency + costing.format(1) + embedded_shipment_xml("S1", costing.format(2)),
    )
    write_inbox(
        tmp_path / "inbox_files.parquet", [("AR_1.xml", "20250701", None, content)]
    )
    unmapped_df = unmapped_elements(spark, str(tmp_path)).selectExpr(
        "substring_index(path, '/', -2)", "example"
    )
    assert_rows_equal(
        unmapped_df,
        [
            ("LocalCurrency/Name", "name"),
            ("JobCosting/TotalCost", "2"),
            ("ChargeLine/Description", "2"),
        ],
    )


def test_audit_detects_wrong_dimension_key_and_null_doc_source(spark):
    run = create_empty_warehouse(spark).begin()
    run.overwrite(
        tables.CODES,
        spark.sql("SELECT 7 AS code_key, 'currency' AS dim_name, 'EUR' AS code"),
    )
    run.overwrite(
        tables.SHIPMENTS,
        spark.sql(
            "SELECT 1 AS shipment_key, 'S1' AS shipment_ref, 7 AS loading_port_key"
        ),
    )
    run.overwrite(
        tables.MILESTONES, spark.sql("SELECT 1 AS milestone_key, 1 AS shipment_key")
    )
    expected = [
        ("fact_shipments", "foreign_key", "loading_port_key", 1),
        ("fact_milestones", "not_null", "doc_source", 1),
    ]
    assert_rows_equal(audit(run.after), expected)


def test_exception_resolution_counts_both_families_and_excludes_unresolved_from_duration(
    spark, tmp_path
):
    def make_exceptions(*states):
        template = "<Code>LATE</Code><RaisedDate>2025-07-01</RaisedDate><ResolvedDate>2025-07-0{}</ResolvedDate>"
        return collection_xml(
            "Exception",
            *(
                f"{template.format(day)}<IsResolved>{is_resolved}</IsResolved>"
                for day, is_resolved in states
            ),
        )

    contents = {
        "AR_1.xml": invoice("N1", make_exceptions((3, "true"), (9, "false"))),
        "CSL1.xml": shipment("S1", make_exceptions((5, "true"))),
    }
    write_inbox(
        tmp_path / "inbox_files.parquet",
        [(name, "20250701", None, text) for name, text in contents.items()],
    )
    expected = [
        ("AR", "LATE", None, 2, 1, 20250701, 2.0),
        ("CSL", "LATE", None, 1, 0, None, 4.0),
    ]
    assert_rows_equal(exception_resolution(spark, str(tmp_path)), expected)


def test_slippage_uses_last_leg_and_skips_versions_without_valid_eta(spark, tmp_path):
    versions = [
        ("S1", ["2025-07-10", "2025-07-20T08:00"]),
        ("S1", ["2025-07-30", "soon"]),
        ("S1", ["2025-07-18"]),
        ("S1", ["2025-02-30", ""]),
        ("S1", []),
        ("S2", ["2025-07-10"]),
        ("S2", ["2025-07-10T23:00"]),
    ]
    files = []
    for index, (shipment_ref, etas) in enumerate(versions):
        legs = collection_xml(
            "TransportLeg",
            *(f"<EstimatedArrival>{eta}</EstimatedArrival>" for eta in etas),
        )
        files.append(
            (f"CSL{index}.xml", "20250701", None, shipment(shipment_ref, legs))
        )
    write_inbox(tmp_path / "inbox_files.parquet", files[::-1])
    assert_rows_equal(
        arrival_slippage(spark, str(tmp_path)),
        [("S1", 3, 20250720, 20250718, 20250730, -2)],
    )
