"""Classify files as valid documents or rejects, and extract the declared parts in a single parse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions import file_names
from quayhouse.functions.values import matches
from quayhouse.model import layout
from quayhouse.sources.inbox import Selection, open_inbox
from quayhouse.sources.xml_reader import (
    Shape,
    TextStruct,
    parse_xml,
    configure_arrow_batch_size,
)

_IS_BLANK = f"content IS NULL OR {matches('content', r'(?U)\s*')}"
_EXPECTED_ROOT = f"if(family = 'AR', '{layout.ROOTS['AR']}', '{layout.ROOTS['CSL']}')"
_IS_DOCUMENT = f"_xml._name = {_EXPECTED_ROOT} AND (family = 'CSL' OR _xml.invoice.Number IS NOT NULL)"
_SHIPMENT_REF = "coalesce(_xml.job.Key, if(family = 'CSL', file_name, NULL))"


def classify_files(
    files: DataFrame, parts: Mapping[str, Shape] | None = None, any_folder: bool = False
) -> DataFrame:
    """Return one row per file, with `reason` set to the first failed validation rule, or null if valid.

    Valid documents get their business keys and one column per entry in `parts`. Rejected files keep their text in
    `rejected_content`. Invoices are keyed by number. Shipments are keyed by job, falling back to the file name so
    that a reload matches the same record. A shipment embedded in an invoice is ignored unless it has a job.
    Set `any_folder` to accept files outside the day folders.
    """
    configure_arrow_batch_size(files.sparkSession)
    parts = parts or {}
    is_valid_folder = "true" if any_folder else file_names.is_day_folder("folder")
    path_rejection_expr = f"""CASE WHEN family IS NULL THEN 'stray_name'
                       WHEN NOT {is_valid_folder} THEN 'not_day_folder' END"""
    shape = TextStruct("_name", **layout.IDENTITY, **parts)
    parsed = (
        files.withColumn("family", F.expr(file_names.family("file_name")))
        .withColumn("_refused", F.expr(path_rejection_expr))
        .withColumn(
            "_xml", parse_xml(F.expr("if(_refused IS NULL, content, NULL)"), shape)
        )
    )
    return parsed.selectExpr(
        "* EXCEPT (content, _refused, _xml)",
        f"""CASE WHEN {_IS_DOCUMENT} THEN NULL
                 WHEN _refused IS NOT NULL THEN _refused
                 WHEN _xml IS NULL THEN if({_IS_BLANK}, 'empty', 'malformed')
                 WHEN _xml._name != {_EXPECTED_ROOT} THEN 'wrong_root'
                 ELSE 'no_number' END AS reason""",
        f"if({_IS_DOCUMENT}, NULL, content) AS rejected_content",
        f"if({_IS_DOCUMENT}, if(family = 'AR', _xml.invoice.Number, {_SHIPMENT_REF}), NULL) AS business_key",
        "_xml.invoice.Number AS invoice_number",
        f"{_SHIPMENT_REF} AS shipment_ref",
        "_xml.job.Key AS shipment_job",
        "_xml.consol.Key AS consol_job",
        "_xml._namespace AS namespace",
        "_xml._elements AS element_count",
        *(f"_xml.{name}" for name in parts),
    )


def read_documents(
    files: DataFrame, parts: Mapping[str, Shape] | None = None
) -> DataFrame:
    """Parse `files` and return only the valid documents."""
    return (
        classify_files(files, parts)
        .where("business_key IS NOT NULL")
        .drop("reason", "rejected_content")
    )


def read_inbox_documents(
    spark: SparkSession, data_dir: str, family: str | None = None, **parts: Shape
) -> DataFrame:
    """Read the valid documents from the inbox in `data_dir`, extracting the given parts."""
    return read_documents(
        open_inbox(spark, data_dir).files(Selection(family=family)), parts
    )
