"""Data quality checks for values in incoming documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse.model import layout, tables
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.merges import Changes
from quayhouse.quality.value_rules import VIOLATION_FINDERS
from quayhouse.sources.documents import classify_files, read_inbox_documents
from quayhouse.sources.inbox import open_inbox
from quayhouse.sources.selectors import named
from quayhouse.sources.xml_reader import ArrayOf, TextStruct
from quayhouse.warehouse.setup import create_empty_warehouse

# Maps each rule to the elements the load skips when a required value is missing, and the path to that value.
REQUIRED_VALUES = {
    "message_value": ("MessageNumber", "_text"),
    "registration_value": ("RegistrationNumber", "Value"),
    "organization_code": ("OrganizationAddress", "OrganizationCode"),
    "dimension_code": (
        "Company|Branch|Country|Port|PortOfLoading|PortOfDischarge|LocalCurrency|RecipientRole",
        "Code",
    ),
}


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing values that make the load reject a file or silently skip one of its items.

    Returns the number of violations per file and rule, for reporting to the sender.
    """
    parts = {
        rule: ArrayOf(named(elements), TextStruct(path))
        for rule, (elements, path) in REQUIRED_VALUES.items()
    }
    stack_rows = ["'invoice_number', CAST(reason IS NOT NULL AS BIGINT)"] + [
        f"'{rule}', CAST(size(filter({rule}.{path}, value -> value IS NULL)) AS BIGINT)"
        for rule, (_, path) in REQUIRED_VALUES.items()
    ]
    return (
        classify_files(open_inbox(spark, data_dir).files(), parts)
        .where("reason IS NULL OR reason = 'no_number'")
        .selectExpr(
            *LOAD_ORDER,
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (rule, violations)",
        )
        .where("violations > 0")
    )


def _run_value_quarantine(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    documents = read_inbox_documents(
        spark, data_dir, **{part: layout.VALIDATION_PARTS[part]}
    )
    run = create_empty_warehouse(spark).begin()
    run.apply(tables.QUARANTINED_VALUES, Changes(VIOLATION_FINDERS[part](documents)))
    return run.commit().read(tables.QUARANTINED_VALUES)


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine, untruncated, text values that exceed their column's declared length and would fail a downstream copy.

    Returns the violation count and maximum length per file and field.
    """
    return (
        _run_value_quarantine(spark, data_dir, "long_texts")
        .groupBy(*LOAD_ORDER, "field", "max_allowed")
        .agg(F.expr("count(1) AS violations"), F.expr("max(length) AS longest"))
    )


def check_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine amounts that load as null and dates that have no match in the calendar.

    Returns each distinct raw value per file and element name, with the violated rule and occurrence count.
    """
    return (
        _run_value_quarantine(spark, data_dir, "typed_texts")
        .groupBy(
            *LOAD_ORDER,
            F.col("field").alias("element_name"),
            "raw_text",
            F.col("rule").alias("problem"),
        )
        .agg(F.expr("count(1) AS occurrences"))
    )
