"""Tokenization and document identity shared by all corpus operators.

Every row is a document, regardless of its `doc_id`. Documents are ordered by key: first by `doc_id` (nulls
last), then by a hash of the text. Rows that match on both have the same key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayhouse import filesystem
from quayhouse.operators.picking import first_per_group

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A Parquet file under this size is assumed to have a single row group, which cannot be split across tasks.
UNSPLIT_FILE_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`, repartitioning to use all cores if it has only a few small files."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        2 * len(df.inputFiles()) <= parallelism
        and filesystem.size(spark, path) < UNSPLIT_FILE_BYTES
    ):
        return df.repartition(parallelism)
    return df


def split_on_whitespace(text: str) -> str:
    """Build SQL that splits `text` on ASCII whitespace, keeping empty tokens.

    Splitting on a single character is much faster than matching `WORD_PATTERN`, and checking for a character is
    much faster than replacing it. `text` is evaluated several times, so it should be a cheap expression.
    """
    has_rare_whitespace = " OR ".join(
        f"contains({text}, char({ord(char)}))" for char in "\t\v\f\r"
    )
    normalized_text = rf"""CASE WHEN {has_rare_whitespace} THEN regexp_replace({text}, r'[\x09-\x0D]', ' ')
                       WHEN contains({text}, '\n') THEN replace({text}, '\n', ' ')
                       ELSE coalesce({text}, '') END"""
    return f"split({normalized_text}, ' ')"


def words(text: str) -> str:
    """Build SQL that tokenizes `text` into non-empty words on ASCII whitespace. Null yields an empty array."""
    return f"array_remove({split_on_whitespace(text)}, '')"


def bind(body: str, **bindings: str) -> str:
    """Build SQL for `body` with each named binding evaluated once. Later bindings may reference earlier ones.

    A plain column is not enough: the optimizer may inline its expression into a lambda, which runs per element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def document_key(*extra_cols: str) -> Column:
    """Build the non-null `doc_key` column that defines document order. `extra_cols` are hashed with the text."""
    digest = F.xxhash64(F.isnull("text"), "text", *extra_cols).alias("digest")
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("doc_id"), digest
    ).alias("doc_key")


def pack_columns(columns: Sequence[str], name: str) -> Column:
    """Pack the caller's columns into a struct to avoid name collisions with an operator's internal columns."""
    return F.struct(*(f"`{column.replace('`', '``')}`" for column in columns)).alias(
        name
    )


def deduplicate_by_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one full `row` struct per `doc_key`, keeping the row whose non-text columns sort first as JSON."""
    tiebreaker = F.to_json(
        pack_columns([column for column in docs.columns if column != "text"], "others")
    )
    keyed_df = docs.select(
        document_key(*extra_cols),
        pack_columns(docs.columns, "row"),
        tiebreaker.alias("others"),
    )
    return first_per_group(keyed_df, ["doc_key"], ["others"]).drop("others")
