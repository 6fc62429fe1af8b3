"""Tests for XML parsing and folder sources. All file contents are synthetic, and malformed inputs are intentional."""

import pytest
from pyspark.sql import functions as F

from quayhouse.model import layout
from quayhouse.sources.documents import classify_files
from quayhouse.sources.elements import extract_document_elements
from quayhouse.sources.folders import FolderInbox
from quayhouse.sources.inbox import Selection
from quayhouse.sources.selectors import anywhere, members, select_members, outside
from quayhouse.sources.xml_reader import ArrayOf, KeepBlankPath, TextStruct, parse_xml
from tests.compare import assert_rows_equal
from tests.documents import create_inbox_df, invoice, shipment


def parsed(spark, shape, *contents):
    df = spark.createDataFrame(list(enumerate(contents)), "number INT, content STRING")
    return [
        row[1]
        for row in sorted(
            df.select("number", parse_xml(F.col("content"), shape)).collect()
        )
    ]


def test_extracts_leading_text_of_first_matching_element(spark):
    content = """<u:R xmlns:u="urn:x" kind=" k "><u:A>\u00a0 a<!-- c -->&amp;<![CDATA[<b>]]> <B/>tail</u:A><A>second</A>
                 <C/><C><D>deep</D></C></u:R>"""
    (row,) = parsed(
        spark,
        TextStruct(
            "A",
            KeepBlankPath("A/B"),
            "C",
            "C/D",
            KeepBlankPath("Missing"),
            "@kind",
            "_name",
        ),
        content,
    )
    assert tuple(row) == (1, "a&<b>", "", None, "deep", None, " k ", "R", "urn:x", 7)


def test_parses_only_well_formed_xml_without_doctype(spark):
    invalid_docs = [
        None,
        "",
        "<R>",
        "<R/><R/>",
        "<R/>x",
        "<x:R/>",
        "<R>&nbsp;</R>",
        '<!DOCTYPE R [<!ENTITY e "x">]><R>&e;</R>',
    ]
    valid_docs = [
        "\ufeff<R/>",
        '<?xml version="1.0" encoding="utf-16"?><R/>',
        "<!-- <!DOCTYPE R> --><R/>\n",
    ]
    assert [
        row is not None
        for row in parsed(spark, TextStruct(), *invalid_docs, *valid_docs)
    ] == [False] * 8 + [True] * 3


def test_selectors_preserve_document_order(spark):
    content = """<R><XCollection><X>1<XCollection><X>2</X></XCollection></X><X>3</X></XCollection>
                 <XCollection><X>4</X></XCollection><Sub><X>5</X></Sub></R>"""
    selectors = {
        "own": members("X"),
        "collected": select_members(anywhere("XCollection"), "X"),
        "outer": outside("X", "Sub"),
    }
    (row,) = parsed(
        spark,
        TextStruct(
            **{
                name: ArrayOf(selector, TextStruct("_text"))
                for name, selector in selectors.items()
            }
        ),
        content,
    )
    assert ["".join(x["_text"] for x in row[name]) for name in selectors] == [
        "13",
        "1234",
        "1234",
    ]


def test_header_field_falls_back_to_nested_element_only_when_missing(spark):
    content = invoice(
        "N1",
        "<Posted><Ledger>nested</Ledger><Category>nested</Category></Posted><Ledger/>",
    )
    files_df = create_inbox_df(spark, {"20250701/AR_1.xml": content})
    header = (
        classify_files(
            files_df, {"header": layout.header(KeepBlankPath("Ledger"), "Category")}
        )
        .first()
        .header
    )
    assert (header.Ledger, header.Category) == ("", "nested")


def test_parses_deeply_nested_xml(spark):
    files_df = create_inbox_df(
        spark, {"20250701/AR_1.xml": invoice("N1", "<a>" * 3000 + "</a>" * 3000)}
    )
    assert extract_document_elements(files_df).count() == 3003


def test_classify_files_assigns_first_matching_rejection_reason(spark):
    cases = {
        "manual/other.xml": ("", "stray_name"),
        "manual/AR_1.xml": ("", "not_day_folder"),
        "20250701/AR_2.xml": ("\u00a0\n", "empty"),
        "20250701/AR_3.xml": (invoice("N1")[:-1], "malformed"),
        "20250701/AR_4.xml": (shipment("S1"), "wrong_root"),
        "20250701/AR_5.xml": (invoice(" "), "no_number"),
        "20250701/AR_6.xml": (invoice("N1", "<a/>" * 300), None),
        "20250701/AR_7.xml": (invoice("N1"), None),
    }
    files_df = create_inbox_df(
        spark, {path: content for path, (content, _) in cases.items()}
    )
    reasons_df = classify_files(files_df).selectExpr(
        "concat(folder, '/', file_name)", "reason"
    )
    assert_rows_equal(
        reasons_df, [(path, reason) for path, (_, reason) in cases.items()]
    )


def test_folder_inbox_round_trips_all_files(spark, tmp_path):
    contents = {
        "20250701/AR_1.xml": "añejo 😀",
        "20250701/_AR [1]:%20.xml.gz": "x",
        "a/b/AR_2.xml": "",
        "/top.xml": None,
    }
    inbox = FolderInbox(spark, str(tmp_path / "tree"))
    inbox.write(create_inbox_df(spark, contents))
    expected = [
        (*path.rsplit("/", 1), len((text or "").encode()), text or "")
        for path, text in contents.items()
    ]
    assert_rows_equal(inbox.files(), expected)


def test_decodes_files_using_declared_encoding(spark, tmp_path):
    xml_template = '<?xml version="1.0" encoding="{}"?>' + invoice("Nº1")
    (tmp_path / "20250701").mkdir()
    for i, (declared_encoding, actual_encoding) in enumerate(
        [("UTF-16", "utf-16"), ("ISO-8859-1", "latin-1"), ("UTF-8", "latin-1")]
    ):
        (tmp_path / "20250701" / f"AR_{i}.xml").write_bytes(
            xml_template.format(declared_encoding).encode(actual_encoding)
        )
    classified_df = classify_files(FolderInbox(spark, str(tmp_path)).files()).select(
        "file_name", "business_key", "reason"
    )
    assert_rows_equal(
        classified_df,
        [
            ("AR_0.xml", "Nº1", None),
            ("AR_1.xml", "Nº1", None),
            ("AR_2.xml", None, "malformed"),
        ],
    )


def test_folder_inbox_write_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a place inside the tree"):
        FolderInbox(spark, str(tmp_path / "tree")).write(
            create_inbox_df(spark, {"../AR_1.xml": "x"})
        )
    assert not (tmp_path / "AR_1.xml").exists()


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection("20250701", "20250703"), ["AR_2", "AR_3", "CSL1", "CSL4"]),
        (Selection("20250701", "20250701", "CSL"), ["CSL1"]),
        (Selection(limit=2), ["AR_2", "AR_3", "AR_5", "CSL4"]),
        (Selection("20250702", "20250702"), []),
    ],
)
def test_selects_files_by_date_range_family_and_limit(
    spark, tmp_path, selection, expected
):
    paths = [
        "20250701/CSL1",
        "20250701/AR_2",
        "20250701/AR_3",
        "20250703/CSL4",
        "20250704/AR_5",
        "20250702x/AR_6",
    ]
    inbox = FolderInbox(spark, str(tmp_path))
    inbox.write(create_inbox_df(spark, {f"{path}.xml": "" for path in paths}))
    assert sorted(row.file_name for row in inbox.names(selection).collect()) == [
        f"{name}.xml" for name in expected
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ("20250701",),
        ("20250702", "20250701"),
        ("2025-07-01", "2025-07-02"),
        ("20250230", "20250301"),
        (None, None, "AP"),
    ],
)
def test_file_selection_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Selection(*arguments)
