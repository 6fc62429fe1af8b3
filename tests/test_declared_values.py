"""Check that loads report every value that violates its column type. Inline XML is synthetic, with deliberate errors."""

import re
import shutil
from pathlib import Path

import pytest

from quayhouse.jobs.loads import load_control_totals, load_value_report
from quayhouse.model import tables
from tests.brute_force.terms import (
    DataFolder,
    calendar,
    day,
    is_number,
    number,
    squeeze,
    whole,
)
from tests.brute_force.totals import control_totals
from tests.compare import assert_rows_equal
from tests.documents import collection_xml, invoice
from tests.made_up import write_inbox


def classify_value_error(declared_type, value):
    base_type, *type_args = re.findall(r"\w+", declared_type)
    if base_type == "decimal":
        return (
            "not_number"
            if not is_number(value)
            else number(value, int(type_args[1]), int(type_args[0])) is None
            and "too_large"
        )
    if base_type == "date":
        return (
            "not_date"
            if day(value) is None
            else calendar(day(value)) is None and "not_in_calendar"
        )
    if base_type == "integer":
        return whole(value) is None and "not_integer"
    stored_value = squeeze(value) if base_type == "clean" else value
    has_max_length = base_type in ("text", "clean") and type_args
    return (
        has_max_length
        and len(stored_value.encode("utf-16-le")) > 2 * int(type_args[0])
        and "too_long"
    )


def select_elements(document, scope, path_segments):
    matches = {
        "root": lambda name: document.root.findall(name)[:1],
        "header": lambda name: [
            node for node in [document.header(name)] if node is not None
        ],
        "first": lambda name: document.all(name)[:1],
        "anywhere": document.all,
        "outside_subs": lambda name: [
            node for node in document.all(name) if document.outside(node, "SubShipment")
        ][:1],
        "outside_shipments": lambda name: [
            node
            for node in document.all(name)
            if document.outside(node, "Shipment", "SubShipment")
        ],
    }[scope](path_segments[0])
    for name in path_segments[1:]:
        matches = [
            child
            for node in matches
            for child in node.findall(name)[
                : None if node.tag == f"{name}Collection" else 1
            ]
        ]
    return matches


def test_value_report_matches_reference_for_all_mappings(spark, sample):
    expected = set()
    for document in sample.documents():
        positions = {
            element: position
            for position, element in enumerate(document.root.iter(), 1)
        }
        for mapping in (
            row for row in sample.element_mappings if row.family == document.family
        ):
            path, separator, attribute = mapping.path.partition("/@")
            for element in select_elements(document, mapping.scope, path.split("/")):
                value = (
                    (element.get(attribute) if attribute else element.text) or ""
                ).strip()
                if value and (
                    error := classify_value_error(mapping.declared_type, value)
                ):
                    location = (
                        *document.place,
                        positions[element],
                        document.path(element) + separator + attribute,
                    )
                    expected.add((*location, mapping.declared_type, error, value))
    assert len({row[5] for row in expected}) == 6
    assert_rows_equal(load_value_report(spark, sample.location), expected)


def test_value_report_falls_back_to_model_types_without_mappings(spark, tmp_path):
    cases = {
        "LocalExVATAmount": ("12,50", "not_number"),
        "LocalVATAmount": ("-0099999999999999.99995", "too_large"),
        "LocalTotal": ("99999999999999.99994", None),
        "ExchangeRate": ("1000000000000", "too_large"),
        "InvoiceTermDays": ("2147483648", "not_integer"),
        "DueDate": ("2025-02-30", "not_in_calendar"),
    }
    body = "".join(f"<{name}>{value}</{name}>" for name, (value, _) in cases.items())
    write_inbox(
        tmp_path / "inbox_files.parquet",
        [("AR_1.xml", "20250701", None, invoice("N1", body))],
    )
    report_df = load_value_report(spark, str(tmp_path)).select("raw_text", "problem")
    assert_rows_equal(report_df, [case for case in cases.values() if case[1]])


def test_fact_column_source_paths_exist_in_mappings(sample):
    """Catch misspelled paths in the model by comparing it with the independently written mappings."""
    # Invoices denormalize their job's type and key, and shipments store all trigger fields, as invoices do.
    unmapped_paths = []
    shared_with = {"invoices": "dim_job", "shipments": "invoices"}
    for target in {
        row.target_table
        for row in sample.element_mappings
        if f"fact_{row.target_table}" in tables.TABLES_BY_NAME
    }:
        target_tables = target, shared_with.get(target)
        mapped_paths = {
            f"/{row.path}"
            for row in sample.element_mappings
            if row.target_table in target_tables
        }
        fields = [
            field
            for field in tables.TABLES_BY_NAME[f"fact_{target}"].fields
            if not field.entity
        ]
        paths = {
            path.removeprefix("../") for field in fields for path in field.paths
        } - {"_text"}
        unmapped_paths += [
            (target, path)
            for path in paths
            if not any(mapped.endswith(f"/{path}") for mapped in mapped_paths)
        ]
    assert unmapped_paths == []


def test_control_totals_for_handwritten_invoice(spark, sample, tmp_path):
    event = "<Type><Code>ETA</Code><Description>Arrival</Description></Type><DateTime>2025-07-09T08:00</DateTime>"
    body = f"""<DataContext><TriggerCount>4</TriggerCount>{collection_xml("DataSource", "<Type>Ab</Type><Key>K</Key>")}
        </DataContext><LocalTotal>12.5</LocalTotal><LocalVATAmount>2.25</LocalVATAmount><IsPrinted>true</IsPrinted>
        <DueDate>2025-08-01</DueDate>{collection_xml("Date", event)}<JobCosting><TotalCost>7.5</TotalCost></JobCosting>
        <NoteCollection Content="Partial"><Note><NoteText>né😀</NoteText></Note><Note/></NoteCollection>
        <MessageNumberCollection><MessageNumber Type="T1">12345</MessageNumber></MessageNumberCollection>"""
    write_inbox(
        tmp_path / "inbox_files.parquet",
        [("AR_1.xml", "20250701", None, invoice("N00001", body))],
    )
    shutil.copy(f"{sample.location}/element_mappings.parquet", tmp_path)
    totals_df = load_control_totals(spark, str(tmp_path))
    assert totals_df.select("target_table").distinct().count() == 16
    assert_rows_equal(
        totals_df.where("filled > 0").selectExpr(
            "field", "row_count", "filled", "double(total)"
        ),
        [
            ("Number", 1, 1, 6.0),
            ("DataContext/TriggerCount", 1, 1, 4.0),
            ("DataContext/DataSourceCollection/DataSource/Type", 1, 1, 2.0),
            ("DataContext/DataSourceCollection/DataSource/Key", 1, 1, 1.0),
            ("LocalTotal", 1, 1, 12.5),
            ("LocalVATAmount", 1, 1, 2.25),
            ("IsPrinted", 1, 1, 1.0),
            ("DueDate", 1, 1, 20250801.0),
            ("TotalCost", 1, 1, 7.5),
            ("Type/Code", 1, 1, 3.0),
            ("Type/Description", 1, 1, 7.0),
            ("DateTime", 1, 1, 16.0),
            ("DateTime", 1, 1, 20250709.0),
            ("@Content", 2, 2, 14.0),
            ("NoteText", 2, 1, 3.0),
            ("MessageNumber", 1, 1, 5.0),
            ("MessageNumber/@Type", 1, 1, 2.0),
        ],
    )


@pytest.mark.parametrize("name", ["sample", "hostile"])
def test_control_totals_match_source_documents(spark, request, sample, tmp_path, name):
    dataset = DataFolder(tmp_path)
    mappings_path = Path(sample.location, "element_mappings.parquet")
    for table_path in {
        *Path(request.getfixturevalue(name).location).iterdir(),
        mappings_path,
    }:
        (tmp_path / table_path.name).symlink_to(table_path)
    assert_rows_equal(
        load_control_totals(spark, dataset.location), control_totals(dataset)
    )
