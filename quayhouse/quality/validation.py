"""Validate files against the XML Schema of their family."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse import filesystem
from quayhouse.functions import file_names
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.picking import top_n_per_group
from quayhouse.quality.schema_faults import describe_first_error
from quayhouse.quality.schema_sets import (
    MissingSchemaError,
    read_schema,
    require_valid_schema,
    write_with_shared_types,
)
from quayhouse.scratch import materialize, new_scratch_path
from quayhouse.sources.forest import parse_tree
from quayhouse.sources.inbox import open_inbox

MALFORMED_MESSAGE = "The file is not well-formed XML without a DOCTYPE"

MAX_LISTED_FAILURES = 20

# Complex types with two child elements that both document families use.
COMMON_TYPES = "CodeAndDescription,CodeAndName,DataSource"


def _is_schema_valid(spark: SparkSession, schema: str) -> Column:
    """Return a boolean column that validates `_text` in the JVM. Executors read the schema from shared storage."""
    xsd_path = f"{new_scratch_path(spark, 'schema')}/schema.xsd"
    filesystem.write_text_atomically(spark, xsd_path, schema)
    options = {
        "rowValidationXSDPath": filesystem.qualify(spark, xsd_path),
        "columnNameOfCorruptRecord": "_rejected",
    }
    return F.from_xml("_text", "_rejected STRING", options)["_rejected"].isNull()


def validate_files(
    files: DataFrame, schemas: Mapping[str, str], *carried: str
) -> DataFrame:
    """Return `status` (valid, invalid or malformed) and `message` for files whose `family` is a key of `schemas`.

    Files with a DOCTYPE never reach the validator, so they cannot make an executor fetch external resources.
    Only the content of failed files is sent to Python, to build the error message.
    """
    for family, schema in schemas.items():
        require_valid_schema(files.sparkSession, schema, f"The schema for {family}")
    schema_trees = {
        family: parse_tree(schema.encode()) for family, schema in schemas.items()
    }

    def describe_error(family: str, content: bytes | None) -> str:
        root = parse_tree(content)
        return (
            MALFORMED_MESSAGE
            if root is None
            else describe_first_error(root, schema_trees[family])
        )

    @F.arrow_udf("string")
    def describe_error_udf(families: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array(
            map(
                describe_error,
                families.to_pylist(),
                contents.cast(pa.large_binary()).to_pylist(),
            ),
            pa.string(),
        )

    has_doctype = (
        r"content RLIKE r'(?s)\A\x{FEFF}?(?>\s+|<\?.*?\?>|<!--.*?-->)*+<!DOCTYPE'"
    )
    text_sql = rf"CASE WHEN NOT {has_doctype} THEN if(startswith(content, '\uFEFF'), substr(content, 2), content) END"
    is_valid = F.when(F.col("_text").isNull(), False)
    for family, schema in schemas.items():
        is_valid = is_valid.when(
            F.col("family") == family, _is_schema_valid(files.sparkSession, schema)
        )
    return (
        files.withColumn("_text", F.expr(text_sql))
        .withColumn("passed", is_valid)
        .withColumn(
            "fault", describe_error_udf("family", F.expr("if(passed, NULL, content)"))
        )
        .selectExpr(
            *LOAD_ORDER,
            "family",
            *carried,
            "passed",
            f"CASE WHEN passed THEN 'valid' WHEN fault = '{MALFORMED_MESSAGE}' THEN 'malformed' ELSE 'invalid' END AS status",
            "if(passed, NULL, fault) AS message",
        )
    )


def summarize_validation(
    results_df: DataFrame,
    listed: int = MAX_LISTED_FAILURES,
    with_messages: bool = False,
) -> DataFrame:
    """Return per family the total and passed counts, the first `listed` failed paths and the remaining failure count."""
    results_df = materialize(
        results_df.selectExpr("*", "concat(folder, '/', file_name) AS path"), "verdicts"
    )
    totals_df = results_df.groupBy("family").agg(
        F.expr("count(1) AS total"), F.expr("count_if(passed) AS passed")
    )
    failures_df = top_n_per_group(
        results_df.where("NOT passed"), ["family"], ["path"], listed, "place"
    )
    entry_sql = "concat(path, ': ', message)" if with_messages else "path"
    failed_paths_df = failures_df.groupBy("family").agg(
        F.expr(f"sort_array(collect_list({entry_sql})) AS paths")
    )
    return totals_df.join(failed_paths_df, "family", "left").selectExpr(
        "family",
        "total",
        "passed",
        r"concat_ws('\n', paths) AS first_failures",
        f"greatest(total - passed - {listed}, 0) AS more_failures",
    )


def compare_validation_results(
    files: DataFrame, current: Mapping[str, str], proposed: Mapping[str, str]
) -> DataFrame:
    """Return each file's status under both schema sets in one pass, with the first error if it becomes invalid."""
    current_results_df = validate_files(files, current, "content").withColumnRenamed(
        "status", "current_status"
    )
    return validate_files(current_results_df, proposed, "current_status").selectExpr(
        *LOAD_ORDER,
        "family",
        "current_status",
        "status AS proposed_status",
        "if(current_status = 'valid', message, NULL) AS message",
    )


def _read_inbox_and_schemas(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    schemas_df = spark.read.schema("family STRING, content STRING").parquet(
        f"{data_dir}/xsd_files.parquet"
    )
    schemas = dict(
        schemas_df.where(F.col("family").isin(*file_names.FAMILY_PREFIXES)).collect()
    )
    if missing_families := file_names.FAMILY_PREFIXES.keys() - schemas.keys():
        raise MissingSchemaError(f"No schema for {', '.join(sorted(missing_families))}")
    files = (
        open_inbox(spark, data_dir)
        .files()
        .withColumn("family", F.expr(file_names.family("file_name")))
    )
    return files.where("family IS NOT NULL"), schemas


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every invoice and shipment file, in any folder, against its family's schema in `xsd_files`.

    Returns each file as `valid`, `invalid` or `malformed`, with its first error message. Invalid files still load.
    """
    return validate_files(*_read_inbox_and_schemas(spark, data_dir)).drop("passed")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schema validation in a report short enough for a daily email.

    Returns per family the total and passed counts, the first twenty failed paths and the remaining failure count.
    """
    return summarize_validation(
        validate_files(*_read_inbox_and_schemas(spark, data_dir))
    )


def schema_change_impact(
    spark: SparkSession, data_dir: str, types: str = COMMON_TYPES
) -> DataFrame:
    """Dry-run stricter schemas in which the common `types` move to one shared file and require all their children.

    Returns each file's current and proposed status, with the first error for files that would become invalid.
    """
    files, current = _read_inbox_and_schemas(spark, data_dir)
    proposed_paths = write_with_shared_types(
        spark, current, types.split(","), new_scratch_path(spark, "proposed-schemas")
    )
    return compare_validation_results(
        files,
        current,
        {family: read_schema(spark, path) for family, path in proposed_paths.items()},
    )
