"""Infer the strict structure of each document family from all its files, and write it as an XML Schema."""

import json
from dataclasses import dataclass
from xml.sax.saxutils import quoteattr

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse import filesystem
from quayhouse.model.tables import LOAD_ORDER
from quayhouse.operators.joins import union_all
from quayhouse.scratch import materialize, new_scratch_path
from quayhouse.session import run_concurrently
from quayhouse.sources.documents import classify_files
from quayhouse.sources.elements import AllElements
from quayhouse.sources.inbox import open_inbox


@dataclass(frozen=True)
class Inference:
    """The result of schema inference.

    `structure` has one row per family and path. `families` holds each family's most common namespace and file counts.
    """

    structure: DataFrame
    families: dict[str, dict]


def _aggregate_path_stats(files: DataFrame) -> DataFrame:
    """Compute path statistics in a single aggregation over all elements. Skipped files yield rows with a null path.

    Taking the minimum of file names would make Spark sort every element. Instead, each task numbers its files in name
    order and takes the minimum number. Root elements are grouped per file, so their rows map numbers back to names.
    """
    parts = {
        "elements": AllElements(
            "element_no", "attributes", "first_in_file", "first_in_parent"
        )
    }
    numbered_df = files.sortWithinPartitions(*LOAD_ORDER).selectExpr(
        "*", "spark_partition_id() AS task", "monotonically_increasing_id() AS file_no"
    )
    is_readable = "reason IS NULL OR reason = 'no_number'"
    root_cols = (
        F.expr(f"CASE WHEN element_no = 1 THEN {name} END AS {name}")
        for name in (*LOAD_ORDER, "namespace")
    )
    return (
        classify_files(numbered_df, parts, any_folder=True)
        .where("family IS NOT NULL")
        .selectExpr("*", f"inline_outer(CASE WHEN {is_readable} THEN elements END)")
        .groupBy(
            "task",
            "family",
            "path",
            F.expr("attributes.name AS attributes"),
            *root_cols,
        )
        .agg(
            F.expr("count(1) AS instances"),
            F.expr("count_if(first_in_parent) AS parents"),
            F.expr("min(if(first_in_file, file_no, NULL)) AS file_no"),
            F.expr(
                "min_by(element_no, if(first_in_file, file_no, NULL)) AS element_no"
            ),
        )
    )


def _summarize_paths(stats_df: DataFrame) -> DataFrame:
    file_names_df = stats_df.where("element_no = 1").select("file_no", *LOAD_ORDER)
    return (
        stats_df.where("path IS NOT NULL")
        .drop(*LOAD_ORDER)
        .join(file_names_df, "file_no", "left")
        .groupBy("family", "path")
        .agg(
            F.expr("sum(instances) AS instances"),
            F.expr("sum(parents) AS parents"),
            F.expr(
                "min(if(file_no IS NULL, NULL, struct(folder, file_name, element_no))) AS first_seen"
            ),
            F.expr(
                "array_join(sort_array(array_distinct(flatten(collect_set(attributes)))), ',') AS attributes"
            ),
        )
        .selectExpr(
            "*",
            "instances > parents AS repeats",
            "regexp_extract(path, '(.*)/', 1) AS parent_path",
        )
    )


def _build_structure(paths_df: DataFrame) -> DataFrame:
    content_models_df = paths_df.groupBy(
        "family", F.col("parent_path").alias("path")
    ).agg(F.expr("if(bool_or(repeats), 'sequence', 'all') AS model"))
    parents_df = paths_df.selectExpr(
        "family", "path AS parent_path", "instances AS parent_instances"
    )
    return (
        paths_df.join(content_models_df, ["family", "path"], "left")
        .join(parents_df, ["family", "parent_path"], "left")
        .selectExpr(
            "family",
            "path",
            "if(parents < parent_instances, 0, 1) AS min_occurs",
            "repeats",
            "row_number() OVER (PARTITION BY family, parent_path ORDER BY first_seen) AS child_rank",
            "coalesce(model, 'leaf') AS model",
            "attributes",
        )
    )


def _summarize_families(stats_df: DataFrame) -> dict[str, dict]:
    families_df = (
        stats_df.where("path IS NULL OR namespace IS NOT NULL")
        .groupBy("family", "namespace")
        .agg(F.expr("sum(instances) AS files"))
        .groupBy("family")
        .agg(
            F.expr(
                "max_by(namespace, struct(namespace IS NOT NULL, files, namespace)) AS namespace"
            ),
            F.expr("sum(if(namespace IS NULL, 0, files)) AS files_read"),
            F.expr("sum(if(namespace IS NULL, files, 0)) AS files_skipped"),
        )
    )
    return {row.family: row.asDict() for row in families_df.collect()}


def infer_structure(files: DataFrame) -> Inference:
    """Infer the element structure of each document family.

    A child is required if every parent has it, and repeated if any parent has it more than once.
    Siblings are ranked by first occurrence.
    """
    stats_df = materialize(_aggregate_path_stats(files), "census")
    jobs = [
        lambda: materialize(_summarize_paths(stats_df), "paths"),
        lambda: _summarize_families(stats_df),
    ]
    paths_df, families = run_concurrently(files.sparkSession, jobs)
    return Inference(materialize(_build_structure(paths_df), "structure"), families)


def _type_definitions(structure_df: DataFrame) -> DataFrame:
    """Return an XSD `line` for each path's named type and one for the root. Named types need no nesting or ordering."""
    declaration = """concat('<xs:element name="', substring_index(path, '/', -1), '" type="T', md5(path), '"',
                            if(min_occurs = 0, ' minOccurs="0"', ''),
                            if(repeats, ' maxOccurs="unbounded"', ''), '/>')"""
    children_df = structure_df.groupBy(
        "family", F.expr("regexp_extract(path, '(.*)/', 1) AS path")
    ).agg(
        F.expr(
            f"array_join(sort_array(collect_list(struct(child_rank, {declaration} AS xml))).xml, '') AS children"
        )
    )
    attributes = """regexp_replace(attributes, '([^,]+),?', '<xs:attribute name="$1" type="xs:string"/>')"""
    content = f"""if(model = 'leaf',
        concat('<xs:simpleContent><xs:extension base="xs:string">', {attributes}, '</xs:extension></xs:simpleContent>'),
        concat('<xs:', model, '>', children, '</xs:', model, '>', {attributes}))"""
    definition = f"""concat('<xs:complexType name="T', md5(path), '">', {content}, '</xs:complexType>')"""
    return structure_df.join(children_df, ["family", "path"], "full").selectExpr(
        "family",
        "1 AS section",
        "path",
        f"if(path = '', children, {definition}) AS line",
    )


def write_schemas(inference: Inference, folder: str) -> None:
    """Write `<family>.xsd` and `files.json` to a new folder. Leaves are strings and attributes are optional."""
    spark = inference.structure.sparkSession
    namespaces = {
        family: stats["namespace"]
        for family, stats in inference.families.items()
        if stats["files_read"]
    }
    line_dfs = [_type_definitions(inference.structure)]
    for family, namespace in namespaces.items():
        ns_attrs = (
            f" xmlns={quoteattr(namespace)} targetNamespace={quoteattr(namespace)}"
            if namespace
            else ""
        )
        start_tag = f'<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"{ns_attrs} elementFormDefault="qualified">'
        tag = F.when(F.col("section") == 0, start_tag).otherwise("</xs:schema>")
        line_dfs.append(
            spark.range(0, 3, 2, 1)
            .toDF("section")
            .withColumns({"family": F.lit(family), "line": tag})
        )
    with filesystem.TempFolder(spark, folder) as temp_folder:
        sorted_df = (
            union_all(line_dfs)
            .repartition("family")
            .sortWithinPartitions("family", "section", "path")
        )
        sorted_df.select("family", "line").write.partitionBy("family").text(temp_folder)
        for family in namespaces:
            (part_file,) = filesystem.list_names(
                spark, f"{temp_folder}/family={family}"
            )
            filesystem.rename(
                spark,
                f"{temp_folder}/family={family}/{part_file}",
                f"{folder}/{family}.xsd",
            )
    filesystem.write_text_atomically(
        spark,
        f"{folder}/files.json",
        json.dumps(inference.families, indent=1, sort_keys=True),
    )


def infer_document_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and write a strict XML Schema for each family from all its files, since the source system provides none.

    Returns one row per family and path: whether it is required, whether it repeats, its rank among its siblings,
    its content model and its attributes.
    """
    inference = infer_structure(open_inbox(spark, data_dir).files())
    write_schemas(inference, new_scratch_path(spark, "schemas"))
    return inference.structure
