"""Tests for schema validation and inference. The files are synthetic, and most are intentionally invalid."""

import re

import pytest
from pyspark.sql import functions as F

from quayhouse.profiling.structure import infer_structure, write_schemas
from quayhouse.quality.schema_sets import MissingSchemaError, read_schema
from quayhouse.quality.validation import (
    schema_change_impact,
    validate_documents,
    validate_files,
    validation_report,
)
from tests.brute_force.terms import group_by
from tests.compare import assert_rows_equal
from tests.documents import collection_xml, create_inbox_df, invoice

SCHEMA = """<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"
    targetNamespace="urn:x" elementFormDefault="qualified">
  <xs:element name="R"><xs:complexType>
    <xs:all><xs:element name="A" type="xs:int"/><xs:element name="B" type="xs:string" minOccurs="0"/></xs:all>
    <xs:attribute name="version" type="xs:string"/>
  </xs:complexType></xs:element>
</xs:schema>"""

CASES = [
    ('<R xmlns="urn:x" version="1"><B/><A>1</A></R>', "valid", None),
    (
        '\ufeff<?xml version="1.0"?><!-- <!DOCTYPE R> --><u:R xmlns:u="urn:x"><u:A>1</u:A></u:R>',
        "valid",
        None,
    ),
    ("<R><A>1</A></R>", "invalid", "/R: the namespace"),
    ('<Other xmlns="urn:x"/>', "invalid", "/Other: this element is not declared"),
    (
        '<R xmlns="urn:x"><A>1</A><C/><A>2</A></R>',
        "invalid",
        "/R/C: this element is not declared",
    ),
    (
        '<R xmlns="urn:x"><A>1</A><A>2</A></R>',
        "invalid",
        "/R/A: this element occurs too often",
    ),
    ('<R xmlns="urn:x" action="x"><A>1</A></R>', "invalid", "attribute action"),
    ('<R xmlns="urn:x"><B/></R>', "invalid", "required element A"),
    ('<R xmlns="urn:x"><A>one</A></R>', "invalid", "not allowed by the schema"),
    ('<R xmlns="urn:x"><A>one</A><C/></R>', "invalid", "/R/A: the text 'one'"),
    ('<R xmlns="urn:x"><A>1</A>stray<C/></R>', "invalid", "/R: the text 'stray'"),
    ('<R xmlns="urn:x"><C/><A>1</A>', "malformed", "not well-formed"),
    ('<R xmlns="urn:x"><A>1</A></R><R/>', "malformed", "not well-formed"),
    (
        '<!-- c --><!DOCTYPE R><R xmlns="urn:x"><A>1</A></R>',
        "malformed",
        "not well-formed",
    ),
    (" \n", "malformed", "not well-formed"),
    ("", "malformed", "not well-formed"),
    (None, "malformed", "not well-formed"),
]


def collect_validation_results(spark, schema, contents):
    files_df = create_inbox_df(
        spark, {f"any/AR_{i:02}.xml": content for i, content in enumerate(contents)}
    )
    return sorted(
        validate_files(
            files_df.withColumn("family", F.lit("AR")), {"AR": schema}
        ).collect()
    )


def test_validation_reports_status_and_first_error(spark):
    for row, (content, expected_status, expected_message) in zip(
        collect_validation_results(spark, SCHEMA, [case[0] for case in CASES]),
        CASES,
        strict=True,
    ):
        assert row.status == expected_status, content
        assert (
            expected_message in row.message if expected_message else row.message is None
        )


def test_rejects_non_xsd_schema(spark):
    with pytest.raises(MissingSchemaError):
        collect_validation_results(spark, "<schema/>", [])


def test_rejects_schema_that_fails_to_compile(spark):
    with pytest.raises(MissingSchemaError, match="nothing"):
        collect_validation_results(spark, SCHEMA.replace("xs:int", "xs:nothing"), [])


def test_schema_includes_resolve_relative_to_including_file(spark, tmp_path):
    def write_xsd(name, attributes, body):
        (tmp_path / name).write_text(
            f'<s:schema xmlns:s="http://www.w3.org/2001/XMLSchema" {attributes}>{body}</s:schema>'
        )

    (tmp_path / "parts").mkdir()
    namespace_attrs = 'targetNamespace="urn:x" xmlns:x="urn:x"'
    write_xsd(
        "main.xsd",
        namespace_attrs,
        '<s:include schemaLocation="parts/a.xsd"/><s:element name="R" type="x:T"/>',
    )
    write_xsd(
        "parts/a.xsd",
        namespace_attrs,
        '<s:include schemaLocation="b.xsd"/><s:include schemaLocation="../main.xsd"/>',
    )
    with pytest.raises(MissingSchemaError, match="parts/b.xsd"):
        read_schema(spark, str(tmp_path / "main.xsd"))
    sequence_xsd = '<s:sequence><s:element name="A" type="s:int"/><s:element name="B" type="s:string"/></s:sequence>'
    write_xsd(
        "parts/b.xsd",
        'elementFormDefault="qualified"',
        f'<s:complexType name="T">{sequence_xsd}</s:complexType>',
    )
    contents = [
        '<R xmlns="urn:x"><A>1</A><B/></R>',
        '<R xmlns="urn:x"><B/><A>1</A><C/></R>',
    ]
    results = collect_validation_results(
        spark, read_schema(spark, str(tmp_path / "main.xsd")), contents
    )
    assert [row.message for row in results] == [
        None,
        "/R/B: this element is out of order",
    ]


def test_stricter_shared_types_reject_only_files_missing_required_child(spark, sample):
    statuses = {
        (row.folder, row.file_name): row.status
        for row in validate_documents(spark, sample.location).collect()
    }
    rows = schema_change_impact(spark, sample.location).collect()
    assert {(row.folder, row.file_name): row.current_status for row in rows} == statuses
    changed_rows = [row for row in rows if row.current_status != row.proposed_status]
    assert changed_rows and changed_rows == [row for row in rows if row.message]
    files_by_path = {file.place: file for file in sample.files}
    for row in changed_rows:
        element_path, child_tag = re.fullmatch(
            r"/\w+/(.*): the required element (\w+) is missing", row.message
        ).groups()
        assert any(
            element.find(child_tag) is None
            for element in files_by_path[row.folder, row.file_name].root.findall(
                element_path
            )
        )
    assert (
        schema_change_impact(spark, sample.location, types="")
        .where("current_status != proposed_status")
        .isEmpty()
    )


def test_validation_report_summarizes_results_by_family(spark, sample):
    rows = validate_documents(spark, sample.location).collect()
    expected = [
        (*file.place, file.root is None) for file in sample.files if file.family
    ]
    assert_rows_equal(
        [(row.folder, row.file_name, row.status == "malformed") for row in rows],
        expected,
    )
    assert {row.status for row in rows} == {"valid", "invalid", "malformed"}
    assert all(row.message.startswith("/") for row in rows if row.status == "invalid")
    expected_summary = []
    for family, family_rows in group_by(rows, lambda row: row.family).items():
        failed_paths = sorted(
            f"{row.folder}/{row.file_name}"
            for row in family_rows
            if row.status != "valid"
        )
        expected_summary.append(
            (
                family,
                len(family_rows),
                len(family_rows) - len(failed_paths),
                "\n".join(failed_paths[:20]),
                len(failed_paths[20:]),
            )
        )
    assert_rows_equal(validation_report(spark, sample.location), expected_summary)


def test_inferred_schema_accepts_samples_and_rejects_unseen_structures(spark, tmp_path):
    def build_document(body):
        return invoice("N1", body).replace(
            "<UniversalTransaction>", '<UniversalTransaction xmlns="urn:a&amp;b" v="1">'
        )

    sample_docs = [
        build_document(collection_xml("Note", "a", "b") + "<Total>1</Total>"),
        build_document('<Total unit="x">2</Total>'),
    ]
    files = {
        f"any/AR_{i}.xml": content for i, content in enumerate([*sample_docs, "<cut"])
    }
    inference = infer_structure(create_inbox_df(spark, files))
    write_schemas(inference, str(tmp_path))
    assert (
        inference.families["AR"]["files_read"],
        inference.families["AR"]["files_skipped"],
    ) == (2, 1)
    invalid_docs = [
        build_document(""),
        build_document("<Total/><Total/>"),
        build_document("<Total/><New/>"),
    ]
    statuses = [
        row.status
        for row in collect_validation_results(
            spark, (tmp_path / "AR.xsd").read_text(), sample_docs + invalid_docs
        )
    ]
    assert statuses == ["valid"] * 2 + ["invalid"] * 3
