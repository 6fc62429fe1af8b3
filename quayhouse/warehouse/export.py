"""Run ad-hoc SQL against the warehouse and export the results as TSV."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from quayhouse.model import tables
from quayhouse.model.tables import Table
from quayhouse.warehouse.store import Snapshot


def run_sql(
    snapshot: Snapshot, sql: str, extra_tables: Iterable[Table] = ()
) -> DataFrame:
    """Run Spark SQL against a snapshot, registering each table named in the query as a temporary view."""
    tokens = set(re.findall(r"\w+", sql.lower()))
    for name in tokens & {*tables.STAR_TABLE_NAMES, *tables.TABLES_BY_NAME}:
        snapshot.table(name).createOrReplaceTempView(name)
    for table in (table for table in extra_tables if table.name in tokens):
        snapshot.read(table).createOrReplaceTempView(table.name)
    return snapshot.spark.sql(sql)


def format_tsv_line(df: DataFrame) -> Column:
    """Format each row as an unquoted TSV line, with nulls as empty strings and booleans as True or False."""
    fields = []
    for column in df.schema:
        string_col = df[column.name].cast("string")
        if isinstance(column.dataType, BooleanType):
            string_col = F.when(df[column.name], "True").when(~df[column.name], "False")
        fields.append(F.coalesce(string_col, F.lit("")))
    return F.concat_ws("\t", *fields)


def to_tsv_lines(df: DataFrame) -> DataFrame:
    """Return a single `line` column containing the header followed by all rows in their original order."""
    header = df.sparkSession.range(0, 1, 1, 1).select(
        F.lit("\t".join(df.columns)).alias("line")
    )
    renamed_df = df.toDF(*(f"field_{index}" for index in range(len(df.columns))))
    return header.union(renamed_df.select(format_tsv_line(renamed_df)))


def write_tsv(df: DataFrame, output_dir: str) -> None:
    """Write rows in parallel to a new folder. Concatenated in name order, the parts form one TSV with one header."""
    to_tsv_lines(df).write.text(output_dir)
