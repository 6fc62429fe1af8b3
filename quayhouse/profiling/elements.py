"""Flatten documents into elements and profile the elements by path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.functions.dates import DATE_PATTERN
from quayhouse.functions.sketches import (
    SKETCH_AGGREGATION_SETTINGS,
    distinct_estimate,
    distinct_sketch,
)
from quayhouse.functions.values import matches
from quayhouse.model import layout
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.scratch import materialize, materialize_with_count
from quayhouse.session import tuned
from quayhouse.sources.documents import read_documents
from quayhouse.sources.elements import (
    AllElements,
    ConsumedElements,
    extract_document_elements,
)
from quayhouse.sources.inbox import open_inbox
from quayhouse.sources.xml_reader import TextStruct

# Patterns for values that start with a sign or a digit, in the order they are tried.
NUMERIC_PATTERNS = {
    "date_times": DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?",
    "dates": DATE_PATTERN,
    "integers": r"[+-]?\d+",
    "decimals": r"[+-]?\d+\.\d+",
}

ELEMENT_KINDS = ("with_children", "blanks", "booleans", *NUMERIC_PATTERNS, "strings")


def shred_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every document without a schema, so that unmapped content can be queried.

    Returns one row per element with its number, parent, depth, path, text and attributes.
    """
    fields = ("element_no", "parent_no", "depth", "child_count", "text", "attributes")
    attributes_sql = "array_join(sort_array(transform(attributes, pair -> concat(pair.name, '=', pair.value))), ';')"
    return extract_document_elements(
        open_inbox(spark, data_dir).files(), *fields
    ).selectExpr(
        *LOAD_ORDER,
        "element_no",
        "parent_no",
        "depth",
        "path",
        "child_count",
        "if(child_count = 0, text, NULL) AS leaf_text",
        f"CASE WHEN size(attributes) > 0 THEN {attributes_sql} END AS attributes",
    )


def element_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every element path, to help choose its column type before it is mapped.

    Returns, per family and path, the element count, the document count and element counts by content type:
    child elements, blank, boolean, datetime, date, integer, decimal or other string.
    """
    rules = [
        ("child_count > 0", "with_children"),
        ("text IS NULL", "blanks"),
        ("text IN ('true', 'false')", "booleans"),
        ("substr(text, 1, 1) > '9'", "strings"),
        *(
            (matches("text", pattern), name)
            for name, pattern in NUMERIC_PATTERNS.items()
        ),
        ("true", "strings"),
    ]
    kind_cases = " ".join(
        f"WHEN {condition} THEN {ELEMENT_KINDS.index(name)}"
        for condition, name in rules
    )
    return (
        extract_document_elements(
            open_inbox(spark, data_dir).files(), "child_count", "text", "first_in_file"
        )
        .selectExpr("family", "path", "first_in_file", f"CASE {kind_cases} END AS kind")
        .groupBy("family", "path")
        .agg(
            F.expr("count(1) AS instances"),
            F.expr("count_if(first_in_file) AS documents"),
            *(
                F.expr(f"count_if(kind = {i}) AS {name}")
                for i, name in enumerate(ELEMENT_KINDS)
            ),
        )
    )


def unmapped_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the text values that the load does not store, to show which mappings are worth adding.

    Returns, per family and path, the number of elements whose text maps to no column, and the minimum value as an
    example. This covers unknown elements, duplicate elements and those nested deeper than the model supports.
    """
    parts = {
        "elements": AllElements("text"),
        "stored": ConsumedElements(TextStruct(**layout.STORED_PARTS)),
    }
    unmapped_sql = "transform(array_except(sequence(1, size(elements)), stored), number -> elements[number - 1])"
    return (
        read_documents(open_inbox(spark, data_dir).files(), parts)
        .selectExpr("family", f"inline({unmapped_sql})")
        .where("text IS NOT NULL")
        .groupBy("family", "path")
        .agg(F.expr("count(1) AS elements"), F.expr("min(text) AS example"))
    )


def _distinct_paths(files: DataFrame) -> DataFrame:
    """Return one row per document and distinct element or attribute `path`."""
    attribute_paths_sql = """flatten(transform(filter(elements, each -> size(each.attributes) > 0),
                       each -> transform(each.attributes, attribute -> concat(each.path, '/@', attribute.name))))"""
    return read_documents(files, {"elements": AllElements("attributes")}).selectExpr(
        *LOAD_ORDER,
        "family",
        f"explode(array_union(elements.path, {attribute_paths_sql})) AS path",
    )


def schema_drift(
    spark: SparkSession, data_dir: str, baseline_until: str = "20250713"
) -> DataFrame:
    """Find the elements and attributes first seen after `baseline_until`, so schemas and mappings can be updated.

    Returns one row per family and new path, with the first file and last day it appears in and its document count.
    """
    files = open_inbox(spark, data_dir).files()
    in_baseline = F.col("folder") <= baseline_until
    baseline = materialize_with_count(
        _distinct_paths(files.where(in_baseline)).select("family", "path").distinct(),
        "paths",
    )
    return (
        _distinct_paths(files.where(~in_baseline))
        .join(baseline.few(baseline.rows), ["family", "path"], "left_anti")
        .groupBy("family", "path")
        .agg(
            F.expr(
                "min(struct(folder AS first_folder, file_name AS first_file_name)) AS first"
            ),
            F.expr("max(folder) AS last_folder"),
            F.expr("count(1) AS documents"),
        )
        .select("family", "path", "first.*", "last_folder", "documents")
    )


def approx_element_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each path, to distinguish codes, which belong in a dimension, from identifiers.

    Returns, per family and path, the exact value count, the maximum length and the approximate distinct count.
    """
    profile_df = (
        extract_document_elements(
            open_inbox(spark, data_dir).files(), "child_count", "text"
        )
        .where("child_count = 0 AND text IS NOT NULL")
        .groupBy("family", "path")
        .agg(
            F.expr("count(1) AS value_count"),
            F.expr("max(length(text)) AS max_length"),
            F.expr(f"{distinct_estimate(distinct_sketch('text'))} AS distinct_values"),
        )
    )
    with tuned(spark, SKETCH_AGGREGATION_SETTINGS):
        return materialize(profile_df, "cardinality")
